"""Raw data audits: column profiling and quarantining of invalid expense rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.domains import (
    CORE_DOMAINS,
    COUNT_PREFIX,
    DATE_PREFIX,
    EXPENSES,
    MONEY_PREFIX,
    RECEIPTS,
)
from tallylake.functions import parsing
from tallylake.functions.amounts import as_column
from tallylake.operators.cleaning import PUBLISHED_CONVENTIONS, clean_for_silver
from tallylake.operators.joins import union_all
from tallylake.operators.quality import is_negative
from tallylake.runtime.actions import run_concurrently, collect_years
from tallylake.runtime.workspace import new_temp_path
from tallylake.sources.bronze import read_raw
from tallylake.sources.lake import Lake, table_path
from tallylake.sources.silver import read_silver, replace_silver_years


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Count the raw values that cleaning nullifies, by year, string column and cause, in a single scan.

    Each value is counted in exactly one of ``raw_nulls``, ``text_markers``, ``malformed``, ``number_markers`` and
    ``kept``. All date columns are validated, including those that silver stores as strings.
    """
    profiles = [
        _profile_column(name)
        for name, data_type in raw_df.dtypes
        if data_type == "string"
    ]
    yearly_stats = raw_df.groupBy("ano").agg(
        F.count("*").alias("row_count"), F.array(*profiles).alias("profiles")
    )
    non_null_count = F.col("present")
    parsed_count = F.col("readable")
    return yearly_stats.select("*", F.inline("profiles")).select(
        "ano",
        "column_name",
        "row_count",
        (F.col("row_count") - non_null_count).alias("raw_nulls"),
        (non_null_count - F.col("unmarked")).alias("text_markers"),
        (F.col("unmarked") - parsed_count).alias("malformed"),
        "number_markers",
        (parsed_count - F.col("number_markers")).alias("kept"),
        "max_length",
    )


def with_rejection_reasons(raw_expenses: DataFrame) -> DataFrame:
    """Add ``reasons``, a comma-separated list of the rules each raw expense row fails (empty string if none)."""
    amount_col = "vr_despesa_contratada"
    rules = {
        "null_key": _nullify_text_markers("sq_candidato").isNull(),
        "null_name": _nullify_text_markers("nm_candidato").isNull(),
        "malformed_amount": _nullify_text_markers(amount_col).isNotNull()
        & parsing.parse_number(amount_col).isNull(),
        "negative_amount": is_negative(parsing.parse_money(amount_col)),
    }
    return raw_expenses.withColumn(
        "reasons", F.concat_ws(",", *(F.when(rules[name], name) for name in rules))
    )


def split_expenses(
    raw_expenses: DataFrame, silver_path: str, quarantine_path: str
) -> DataFrame:
    """Write cleaned valid rows to silver and raw invalid rows to ``quarantine_path``. Return the invalid rows.

    Every input year is overwritten in both tables, so corrected rows are removed from quarantine.
    """
    spark = raw_expenses.sparkSession
    validated = with_rejection_reasons(raw_expenses)
    is_valid = F.col("reasons") == ""
    outputs = {
        table_path(silver_path, EXPENSES): clean_for_silver(
            validated.where(is_valid).drop("reasons")
        ),
        quarantine_path: validated.where(~is_valid),
    }
    years = collect_years(raw_expenses)
    run_concurrently(
        spark, lambda path: replace_silver_years(outputs[path], path, years), outputs
    )
    return (
        read_silver(spark, quarantine_path, typed=False).select(
            *map(as_column, validated.columns)
        )
        if years
        else validated
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column of the candidates table and the four fact tables by year."""

    def profile_domain(domain: str) -> DataFrame:
        return profile_columns(read_raw(spark, data_dir, domain)).select(
            F.lit(domain).alias("dominio"), "*"
        )

    return union_all(run_concurrently(spark, profile_domain, (*CORE_DOMAINS, RECEIPTS)))


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid expense rows and return the quarantined rows with their raw values and rejection reasons."""
    raw_df = read_raw(spark, data_dir, EXPENSES)
    return split_expenses(
        raw_df, Lake.temporary(spark).silver, new_temp_path(spark, "quarantine")
    ).select(
        "ano",
        "ingestion_date",
        "sq_despesa",
        "sq_candidato",
        "nm_candidato",
        "vr_despesa_contratada",
        "reasons",
    )


def _nullify_text_markers(name: str) -> Column:
    text = as_column(name)
    return F.when(~text.isin(*parsing.TEXT_MARKERS), text)


def _parse_column(name: str) -> Column | None:
    if name.startswith(MONEY_PREFIX):
        return parsing.parse_number(name)
    if name.startswith(COUNT_PREFIX):
        return parsing.parse_integer(name)
    if name.startswith(DATE_PREFIX):
        return parsing.parse_day(name)
    return (
        parsing.parse_integer(name, "int")
        if name in PUBLISHED_CONVENTIONS.integer_columns
        else None
    )


def _profile_column(name: str) -> Column:
    """Build a struct of aggregates counting the values that remain after each cleaning step."""
    text = as_column(name)
    parsed = _parse_column(name)
    non_marker_count = F.count(_nullify_text_markers(name))
    is_money = name.startswith(MONEY_PREFIX)
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count(text).alias("present"),
        non_marker_count.alias("unmarked"),
        (non_marker_count if parsed is None else F.count(parsed)).alias("readable"),
        (
            F.count_if(parsed.isin(*parsing.NUMBER_MARKERS)) if is_money else F.lit(0)
        ).alias("number_markers"),
        F.max(F.length(text)).alias("max_length"),
    )
