"""End-to-end pipeline runs: landing, cleaning, quality gate, gold and catalog registration, in that order.

Each year stops at its first failing stage without blocking other years. Every stage overwrites its output,
so rerunning the pipeline is the way to recover from a failure.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.domains import COLUMNS, CORE_DOMAINS, bronze_schema
from tallylake.errors import ColumnsError
from tallylake.functions.amounts import cents
from tallylake.operators.joins import union_all
from tallylake.operators.quality import check_rules, format_violation
from tallylake.operators.wide import (
    DEFAULT_WIDE_SPEC,
    WideSpec,
    build_wide,
    reorder_columns,
)
from tallylake.plans.gold import publish_gold, register_gold, temporary_table
from tallylake.plans.inputs import read_raw_tables
from tallylake.plans.landing import land_archives
from tallylake.plans.silver import CleanResult, clean_tables, publish_silver
from tallylake.runtime.actions import run_concurrently, create_local_df
from tallylake.runtime.workspace import materialize
from tallylake.sources.bronze import read_archives, read_bronze
from tallylake.sources.lake import Lake, list_years, table_path
from tallylake.sources.silver import read_years_with_schema

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunSettings:
    """Input and failure-handling settings for a pipeline run.

    ``further_domains`` are cleaned and validated after the core domains and the facts in ``spec``. Each year's columns
    are inferred from its files unless ``columns`` specifies them per domain. If ``stop_on_broken_rules`` is false,
    the quality gate only reports violations.
    """

    spec: WideSpec = DEFAULT_WIDE_SPEC
    further_domains: Sequence[str] = ()
    columns: Mapping[str, Sequence[str]] | None = None
    stop_on_broken_rules: bool = True

    @property
    def domains(self) -> list[str]:
        """All domains in the run, in validation order."""
        return list(
            dict.fromkeys((*CORE_DOMAINS, *self.spec.domains, *self.further_domains))
        )


@dataclass(frozen=True)
class YearResult:
    """Pipeline result for one year: ``clean_failed``, ``quality_failed``, ``gold_failed`` or ``published``.

    ``broken_rules`` is ``None`` if the year did not reach the quality gate.
    """

    year: int
    status: str
    domains: tuple[CleanResult, ...]
    broken_rules: tuple[str, ...] | None = None
    gold_error: str | None = None
    files_landed: int = 0

    @property
    def published(self) -> bool:
        return self.status == "published"

    def __str__(self) -> str:
        failures = (str(result) for result in self.domains if result.failed)
        reasons = [*failures, *(self.broken_rules or ()), self.gold_error]
        return "; ".join([f"{self.year}: {self.status}", *filter(None, reasons)])


def run_years(
    raw_tables: Mapping[str, DataFrame],
    lake: Lake,
    table_name: str,
    years: Sequence[int] | None = None,
    settings: RunSettings = RunSettings(),
) -> list[YearResult]:
    """Run the pipeline on raw tables, keyed by domain in validation order, and publish to ``table_name``."""
    return _register_gold_table(
        next(iter(raw_tables.values())).sparkSession,
        _publish_years(raw_tables, lake, years, settings),
        lake,
        table_name,
    )


def run_from_bronze(
    spark: SparkSession,
    lake: Lake,
    table_name: str,
    years: Sequence[int] | None = None,
    settings: RunSettings = RunSettings(),
) -> list[YearResult]:
    """Run the pipeline from bronze for the given years, or for all years by default."""
    domains = settings.domains
    if years is None:
        years = {
            year
            for domain in domains
            for year in list_years(spark, table_path(lake.bronze, domain))
        }

    def publish_batch(batch_years: list[int]) -> list[YearResult]:
        def read_domain(domain: str) -> DataFrame:
            return read_bronze(
                spark,
                lake.bronze,
                domain,
                batch_years,
                (settings.columns or {}).get(domain),
            )

        return _publish_years(
            dict(zip(domains, run_concurrently(spark, read_domain, domains))),
            lake,
            batch_years,
            settings,
        )

    # With a fixed schema, all years can be batched into the same Spark jobs.
    batches = (
        [sorted(set(years))]
        if settings.columns
        else [[year] for year in sorted(set(years))]
    )
    results = [
        result
        for batch in run_concurrently(spark, publish_batch, batches)
        for result in batch
    ]
    return _register_gold_table(spark, results, lake, table_name)


def run_from_archives(
    archives: DataFrame,
    lake: Lake,
    table_name: str,
    years: Sequence[int] | None = None,
    settings: RunSettings = RunSettings(),
    run_id: str | None = None,
) -> list[YearResult]:
    """Land the configured domains' archives and run the pipeline for the given years, or all years in those archives."""
    year_filter = F.lit(True) if years is None else F.col("ano").isin(list(years))
    selected_archives = archives.where(
        year_filter & F.col("dominio").isin(settings.domains)
    )
    report = land_archives(selected_archives, lake.bronze, run_id=run_id)
    landed_counts = dict(
        report.groupBy("ano").agg(F.count_if(F.col("status") == "landed")).collect()
    )
    results = run_from_bronze(
        archives.sparkSession, lake, table_name, years or list(landed_counts), settings
    )
    return [
        replace(result, files_landed=landed_counts.get(result.year, 0))
        for result in results
    ]


def read_published_campaigns(spark: SparkSession, table_name: str) -> DataFrame:
    """Read the registered wide table, or return an empty DataFrame with its default schema if nothing was published."""
    if spark.catalog.tableExists(table_name):
        return reorder_columns(spark.table(table_name))
    return build_wide(
        clean_tables(
            {
                domain: create_local_df(spark, [], bronze_schema(domain))
                for domain in CORE_DOMAINS
            }
        )
    )


def with_gold_totals(years_df: DataFrame, table_name: str) -> DataFrame:
    """Add the registered table's current ``gold_rows`` and ``gold_spending`` totals, joined on ``ano``."""
    campaigns = read_published_campaigns(years_df.sparkSession, table_name)
    spending_col = "total_vr_despesa_contratada"
    spending = F.sum(spending_col) if spending_col in campaigns.columns else F.lit(0)
    totals = campaigns.groupBy("ano").agg(
        F.count("*").alias("gold_rows"), spending.alias("gold_spending")
    )
    filled_cols = {
        "gold_rows": F.zeroifnull("gold_rows"),
        "gold_spending": cents(F.zeroifnull("gold_spending")),
    }
    return materialize(
        years_df.join(totals, "ano", "left")
        .withColumns(filled_cols)
        .select(*years_df.columns, *filled_cols)
    )


def archives_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process downloaded archives using the known columns and return the registered wide table for the years that pass."""
    archives = read_archives(spark, data_dir)
    with temporary_table(spark) as table_name:
        run_from_archives(
            archives,
            Lake.temporary(spark),
            table_name,
            settings=RunSettings(columns=COLUMNS),
        )
        return materialize(read_published_campaigns(spark, table_name))


def year_run_with_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on the raw tables and return one row per year with its failed stage or published totals."""
    with temporary_table(spark) as table_name:
        results = run_years(
            read_raw_tables(spark, data_dir, CORE_DOMAINS),
            Lake.temporary(spark),
            table_name,
        )
        schema = "ano int, outcome string, failed_domain string, silver_domains int, quality_errors int"
        return with_gold_totals(
            create_local_df(spark, map(_to_report_row, results), schema), table_name
        )


def _publish_years(
    raw_tables: Mapping[str, DataFrame],
    lake: Lake,
    years: Sequence[int] | None,
    settings: RunSettings,
) -> list[YearResult]:
    spark = next(iter(raw_tables.values())).sparkSession
    cleaned_tables = clean_tables(raw_tables)
    results_by_year: dict[int, list[CleanResult]] = {}
    for result in publish_silver(cleaned_tables, lake.silver, years):
        results_by_year.setdefault(result.year, []).append(result)
    complete_years = [
        year
        for year, domain_results in results_by_year.items()
        if all(domain_result.written for domain_result in domain_results)
    ]
    violations_by_year = (
        _run_quality_gate(spark, cleaned_tables, lake.silver, complete_years)
        if complete_years
        else {}
    )

    def finalize_year(year: int) -> YearResult:
        domain_results = tuple(results_by_year[year])
        if year not in violations_by_year:
            return YearResult(year, "clean_failed", domain_results)
        if violations_by_year[year] and settings.stop_on_broken_rules:
            return YearResult(
                year, "quality_failed", domain_results, violations_by_year[year]
            )
        try:
            publish_gold(spark, lake.silver, lake.gold, [year], settings.spec)
        except ColumnsError as error:
            return YearResult(
                year,
                "gold_failed",
                domain_results,
                violations_by_year[year],
                str(error),
            )
        return YearResult(year, "published", domain_results, violations_by_year[year])

    return run_concurrently(spark, finalize_year, results_by_year)


def _register_gold_table(
    spark: SparkSession, results: list[YearResult], lake: Lake, table_name: str
) -> list[YearResult]:
    if any(result.published for result in results):
        register_gold(spark, lake.gold, table_name)
    for result in results:
        logger.log(
            (
                logging.INFO
                if result.published and not result.broken_rules
                else logging.WARNING
            ),
            "%s",
            result,
        )
    return results


def _run_quality_gate(
    spark: SparkSession,
    cleaned_tables: Mapping[str, DataFrame],
    silver: str,
    years: list[int],
) -> dict[int, tuple[str, ...]]:
    """Validate the stored silver data for all domains and years in one job, and return the violations by year."""

    def check_domain(domain: str) -> DataFrame:
        silver_df = read_years_with_schema(
            spark, table_path(silver, domain), years, cleaned_tables[domain].schema
        )
        return check_rules(silver_df, ["ano"]).withColumn("domain", F.lit(domain))

    violations = (
        union_all(map(check_domain, cleaned_tables)).where(~F.col("passed")).collect()
    )
    return {
        year: tuple(
            sorted(
                f"{violation.domain}: {format_violation(violation)}"
                for violation in violations
                if violation.ano == year
            )
        )
        for year in years
    }


def _to_report_row(result: YearResult) -> tuple:
    failed_domain = next(
        (
            domain_result.domain
            for domain_result in result.domains
            if domain_result.failed
        ),
        None,
    )
    written_count = sum(domain_result.written for domain_result in result.domains)
    error_count = None if result.broken_rules is None else len(result.broken_rules)
    return result.year, result.status, failed_domain, written_count, error_count
