"""Cleaning job: cast raw rows, validate them per year, and write the accepted years to silver.

A single job validates all domains and years, reading only the key column. Each domain is then written once for
all its accepted years, partitioned by ingestion date. This requires no shuffle for landed CSV files.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallylake.domains import (
    ALL_DOMAINS,
    ASSETS,
    CANDIDATES,
    COLUMNS,
    EXPENSES,
    RECEIPTS,
    SEATS,
    VOTES,
)
from tallylake.functions.amounts import ratio
from tallylake.operators.cleaning import (
    PUBLISHED_CONVENTIONS,
    SourceConventions,
    clean_for_silver,
    without_exact_money,
)
from tallylake.operators.joins import union_all
from tallylake.operators.quality import check_keys, key_column
from tallylake.plans.inputs import read_raw_tables
from tallylake.plans.landing import land_archives
from tallylake.runtime.actions import run_concurrently, create_local_df, collect_years
from tallylake.sources.bronze import read_archives, read_bronze, read_raw
from tallylake.sources.lake import Lake, read_table, list_years, table_path
from tallylake.sources.silver import replace_silver_years

logger = logging.getLogger(__name__)

_STATUS_BY_VERDICT = {
    "empty": "failed_empty",
    "null_keys": "failed_null_keys",
    "no_key": "written_without_key",
    "passed": "written",
}


class CleanResult(NamedTuple):
    """Result of the cleaning job for one domain and year."""

    year: int
    domain: str
    key_column: str | None
    row_count: int | None
    null_keys: int | None
    status: str

    @property
    def written(self) -> bool:
        return self.status.startswith("written")

    @property
    def failed(self) -> bool:
        return self.status.startswith("failed")

    def __str__(self) -> str:
        null_summary = (
            f" ({self.null_keys} of {self.row_count} {self.key_column} are null)"
            if self.null_keys
            else ""
        )
        return f"{self.domain} of {self.year}: {self.status}{null_summary}"


def publish_silver(
    cleaned_tables: Mapping[str, DataFrame],
    silver: str,
    years: Sequence[int] | None = None,
    require_key: bool = False,
) -> list[CleanResult]:
    """Validate cleaned tables, keyed by domain, and overwrite silver for each accepted domain and year.

    A domain fails for a year if it has no rows or too many null keys. A failure cancels that year's remaining domains,
    in input order; their existing silver data and all other years are unaffected. A domain without a candidate
    identifier is written with a warning, or fails if ``require_key`` is set. If ``years`` is omitted, all years
    found in any table are processed.
    """
    spark = next(iter(cleaned_tables.values())).sparkSession
    checks_df = union_all(
        check_keys(
            df if years is None else _filter_years(df, years), ["ano"]
        ).withColumn("domain", F.lit(domain))
        for domain, df in cleaned_tables.items()
    )
    key_checks = {(row.ano, row.domain): row for row in checks_df.collect()}
    years = sorted({year for year, _ in key_checks} if years is None else set(years))
    results = [
        result
        for year in years
        for result in _evaluate_domains(year, cleaned_tables, key_checks, require_key)
    ]
    if not results:
        logger.warning(
            "Nothing is written for %s: there are no rows", ", ".join(cleaned_tables)
        )
    for result in results:
        logger.log(
            logging.INFO if result.status == "written" else logging.WARNING,
            "%s",
            result,
        )

    def write_domain(domain: str) -> None:
        accepted_years = [
            result.year
            for result in results
            if result.domain == domain and result.written
        ]
        if accepted_years:
            replace_silver_years(
                cleaned_tables[domain], table_path(silver, domain), accepted_years
            )

    run_concurrently(spark, write_domain, cleaned_tables)
    return results


def store_silver_unchecked(
    cleaned_tables: Mapping[str, DataFrame], silver: str
) -> None:
    """Write cleaned tables to silver without validation, for a backfill or an audit.

    If a domain has no rows for a year present in other tables, that year is stored as an empty table. Gold then
    shows zeros for the domain instead of omitting it as never delivered.
    """
    spark = next(iter(cleaned_tables.values())).sparkSession
    years = collect_years(union_all(df.select("ano") for df in cleaned_tables.values()))
    run_concurrently(
        spark,
        lambda domain: replace_silver_years(
            cleaned_tables[domain], table_path(silver, domain), years
        ),
        cleaned_tables,
    )


def clean_tables(
    raw_tables: Mapping[str, DataFrame],
    conventions: SourceConventions = PUBLISHED_CONVENTIONS,
) -> dict[str, DataFrame]:
    """Clean raw tables, keyed by domain, into their silver format."""
    return {
        domain: clean_for_silver(df, conventions) for domain, df in raw_tables.items()
    }


def silver_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the candidate registry to silver and return the rows for the accepted years."""
    return _round_trip_silver(
        read_raw(spark, data_dir, CANDIDATES), CANDIDATES, Lake.temporary(spark)
    )


def silver_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish declared assets to silver and return the rows for the accepted years."""
    return _round_trip_silver(
        read_raw(spark, data_dir, ASSETS), ASSETS, Lake.temporary(spark)
    )


def silver_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish contracted expenses to silver and return the rows for the accepted years."""
    return _round_trip_silver(
        read_raw(spark, data_dir, EXPENSES), EXPENSES, Lake.temporary(spark)
    )


def silver_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish polling section results to silver and return the rows for the accepted years."""
    return _round_trip_silver(
        read_raw(spark, data_dir, VOTES), VOTES, Lake.temporary(spark)
    )


def silver_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish receipts to silver and return the rows for the accepted years."""
    return _round_trip_silver(
        read_raw(spark, data_dir, RECEIPTS), RECEIPTS, Lake.temporary(spark)
    )


def silver_keyless_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish seats per contest to silver and return them, logging a warning because they have no candidate key."""
    return _round_trip_silver(
        read_raw(spark, data_dir, SEATS), SEATS, Lake.temporary(spark)
    )


def silver_from_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land expenses from the downloaded archives, publish them to silver and return them as one table."""
    lake = Lake.temporary(spark)
    land_archives(
        read_archives(spark, data_dir).where(F.col("dominio") == EXPENSES), lake.bronze
    )
    bronze_df = read_bronze(spark, lake.bronze, EXPENSES, columns=COLUMNS[EXPENSES])
    landed_years = list_years(spark, table_path(lake.bronze, EXPENSES))
    return _round_trip_silver(bronze_df, EXPENSES, lake, landed_years).select(
        "ano", "id_remessa", *COLUMNS[EXPENSES]
    )


def silver_all_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on every domain and return one row per year and domain with its silver row count."""
    silver = Lake.temporary(spark).silver
    cleaned_tables = clean_tables(read_raw_tables(spark, data_dir, ALL_DOMAINS))
    results_df = create_local_df(
        spark,
        publish_silver(cleaned_tables, silver),
        "ano int, dominio string, key_column string, row_count bigint, null_keys bigint, status string",
    )
    silver_df = union_all(
        read_table(spark, table_path(silver, domain), df.schema).select(
            "ano", F.lit(domain).alias("dominio")
        )
        for domain, df in cleaned_tables.items()
    )
    return results_df.join(
        silver_df.groupBy("ano", "dominio").count(), ["ano", "dominio"], "left"
    ).select(
        "ano",
        "dominio",
        "key_column",
        "row_count",
        "null_keys",
        ratio("null_keys", "row_count").alias("null_rate"),
        "status",
        F.zeroifnull("count").alias("silver_rows"),
    )


def _round_trip_silver(
    raw_df: DataFrame, domain: str, lake: Lake, years: Sequence[int] | None = None
) -> DataFrame:
    cleaned_df = clean_for_silver(raw_df)
    publish_silver({domain: cleaned_df}, lake.silver, years)
    return read_table(
        raw_df.sparkSession,
        table_path(lake.silver, domain),
        without_exact_money(cleaned_df).schema,
    )


def _filter_years(df: DataFrame, years: Sequence[int]) -> DataFrame:
    return df.where(F.col("ano").isin(list(years)))


def _evaluate_domains(
    year: int,
    cleaned_tables: Mapping[str, DataFrame],
    key_checks: Mapping[tuple[int, str], Row],
    require_key: bool,
) -> Iterator[CleanResult]:
    cancelled = False
    for domain, df in cleaned_tables.items():
        key = key_column(df.columns)
        if cancelled:
            yield CleanResult(year, domain, key, None, None, "cancelled")
            continue
        key_check = key_checks.get(
            (year, domain),
            Row(row_count=0, null_keys=0 if key else None, verdict="empty"),
        )
        status = (
            "failed_no_key"
            if require_key and key_check.verdict == "no_key"
            else _STATUS_BY_VERDICT[key_check.verdict]
        )
        result = CleanResult(
            year, domain, key, key_check.row_count, key_check.null_keys, status
        )
        cancelled = result.failed
        yield result
