"""Quality and completeness checks for deliveries. A delivery is one domain's rows for one ingestion date."""

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.domains import CORE_DOMAINS, RECEIPTS
from tallylake.errors import MissingDataError
from tallylake.operators.joins import union_all
from tallylake.operators.quality import check_rules, enforce_rules
from tallylake.plans.inputs import read_raw_tables
from tallylake.plans.silver import clean_tables, store_silver_unchecked
from tallylake.runtime.actions import run_concurrently
from tallylake.sources.lake import Lake, list_domains, table_path
from tallylake.sources.silver import read_ingestion_dates, read_silver


def check_deliveries(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Validate cleaned tables keyed by domain. Return one row per delivery and rule, with the delivery's status."""
    rule_results = union_all(
        check_rules(df, ["ingestion_date"]).select(F.lit(domain).alias("dominio"), "*")
        for domain, df in tables.items()
    )
    error_count = (
        F.count_if(~F.col("passed"))
        .over(Window.partitionBy("dominio", "ingestion_date"))
        .cast("int")
    )
    return rule_results.withColumns(
        {"delivery_errors": error_count, "delivery_passed": error_count == 0}
    )


def enforce_delivery(
    spark: SparkSession,
    silver_path: str,
    day: datetime.date,
    domains: Sequence[str] = (),
) -> None:
    """Validate one ingestion date for the given domains, or for all silver domains by default.

    Raises :class:`QualityError` listing every failed rule. Raises :class:`MissingDataError` if the date has no
    data at all, or none for one of the given domains.
    """
    selected = domains or list_domains(spark, silver_path)

    def read(domain: str) -> DataFrame | None:
        df = read_ingestion_dates(spark, table_path(silver_path, domain), [day])
        return None if df is None or df.isEmpty() else df

    tables = {
        domain: df
        for domain, df in zip(selected, run_concurrently(spark, read, selected))
        if df is not None
    }
    missing = [domain for domain in selected if domain not in tables]
    if not tables or (domains and missing):
        raise MissingDataError(
            f"No delivery of {day} under {silver_path}: {', '.join(missing) or 'it is empty'}"
        )
    enforce_rules(check_deliveries(tables))


def compute_cumulative_completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the cumulative share of each year's rows by ingestion date, for tables keyed by domain.

    Past elections show how long totals take to stabilize, and therefore when the wide table becomes reliable.
    """
    daily_counts = union_all(
        df.groupBy(F.lit(domain).alias("dominio"), "ano", "ingestion_date").agg(
            F.count("*").alias("row_count")
        )
        for domain, df in tables.items()
    )
    # The input is pre-aggregated, so each window partition holds one row per day.
    election_window = Window.partitionBy("dominio", "ano")
    running_total = F.sum("row_count").over(election_window.orderBy("ingestion_date"))
    return daily_counts.withColumns(
        {
            "days_after_first": F.datediff(
                "ingestion_date", F.min("ingestion_date").over(election_window)
            ),
            "rows_so_far": running_total,
            "share_so_far": running_total / F.sum("row_count").over(election_window),
        }
    )


def delivery_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness per election and delivery for the candidates table and the four fact tables."""
    return compute_cumulative_completeness(
        read_raw_tables(spark, data_dir, (*CORE_DOMAINS, RECEIPTS))
    )


def quality_check_by_ingestion_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all rows to silver and check every delivery for negative amounts and missing names."""
    silver_path = Lake.temporary(spark).silver
    cleaned = clean_tables(read_raw_tables(spark, data_dir, (*CORE_DOMAINS, RECEIPTS)))
    store_silver_unchecked(cleaned, silver_path)
    silver_dfs = run_concurrently(
        spark,
        lambda domain: read_silver(spark, table_path(silver_path, domain)),
        cleaned,
    )
    return check_deliveries(dict(zip(cleaned, silver_dfs)))
