"""The gold job: builds each year's wide table from silver and publishes it, partitioned by state and office."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tallylake.domains import CAMPAIGNS, CANDIDATES, CONTEST_KEY
from tallylake.errors import MissingDataError
from tallylake.operators.wide import (
    PARTITION_COLUMNS,
    RECEIPTS_FACT,
    DEFAULT_WIDE_SPEC,
    WideSpec,
    build_wide,
    reorder_columns,
)
from tallylake.plans.inputs import read_raw_tables, read_campaigns
from tallylake.plans.silver import clean_tables, store_silver_unchecked
from tallylake.runtime.actions import run_concurrently, collect_years
from tallylake.runtime.workspace import materialize
from tallylake.sources.bronze import read_raw
from tallylake.sources.catalog import register_table, temporary_database
from tallylake.sources.lake import (
    Lake,
    overwrite_year,
    read_with_merged_schema,
    list_years,
    table_path,
)
from tallylake.sources.merging import recover_interrupted_rewrite
from tallylake.sources.silver import read_silver_year

_PARTITION_TOTALS_SQL = """
    SELECT ano, sg_uf, ds_cargo,
           count(*) AS candidates,
           coalesce(sum(total_vr_despesa_contratada), 0) AS spending,
           try_sum(coalesce(total_qt_votos_nominais, 0)) AS votes
    FROM IDENTIFIER(:table)
    GROUP BY ano, sg_uf, ds_cargo
"""

# Each task keeps only its local top rows, and row_number() runs only on the rows left after the limit.
_CHEAPEST_VOTES_SQL = """
    SELECT row_number() OVER (ORDER BY custo_por_voto_reais NULLS LAST, ano, sq_candidato NULLS LAST) AS position, *
    FROM (
        SELECT ano, sq_candidato, nm_candidato, sg_uf, ds_cargo,
               total_qt_votos_nominais, total_vr_despesa_contratada, custo_por_voto_reais
        FROM IDENTIFIER(:table)
        ORDER BY custo_por_voto_reais NULLS LAST, ano, sq_candidato NULLS LAST
        LIMIT :limit
    )
    ORDER BY position
"""


def publish_gold(
    spark: SparkSession,
    silver_dir: str,
    gold_dir: str,
    years: Sequence[int] | None = None,
    spec: WideSpec = DEFAULT_WIDE_SPEC,
) -> None:
    """Build the wide table for the given years (default: all years with candidates) and overwrite them in gold.

    Each year is overwritten in full, so no stale partitions remain. If its rebuild fails, the year is left
    unchanged. Other years are not touched.
    """
    candidates_dir = table_path(silver_dir, CANDIDATES)
    if years is None and not (years := list_years(spark, candidates_dir)):
        raise MissingDataError(f"No data under {candidates_dir}")

    def publish_year(year: int) -> None:
        tables = {
            domain: read_silver_year(spark, table_path(silver_dir, domain), year)
            for domain in spec.domains
        }
        if tables[CANDIDATES] is None:
            raise MissingDataError(f"No data for {year} under {candidates_dir}")
        overwrite_year(
            build_wide(tables, spec),
            recover_gold_table(spark, gold_dir),
            year,
            PARTITION_COLUMNS,
        )

    run_concurrently(spark, publish_year, years)


def replace_years(campaigns: DataFrame, gold_dir: str, years: Sequence[int]) -> None:
    """Overwrite the given years in gold with their rows from a wide table."""
    table_dir = recover_gold_table(campaigns.sparkSession, gold_dir)

    def publish_year(year: int) -> None:
        overwrite_year(
            campaigns.where(F.col("ano") == year), table_dir, year, PARTITION_COLUMNS
        )

    run_concurrently(campaigns.sparkSession, publish_year, years)


def recover_gold_table(spark: SparkSession, gold_dir: str) -> str:
    """Complete any interrupted refresh so it cannot undo a later write, and return the wide table's path."""
    table_dir = table_path(gold_dir, CAMPAIGNS)
    recover_interrupted_rewrite(spark, table_dir, CONTEST_KEY)
    return table_dir


def read_gold(spark: SparkSession, gold_dir: str) -> DataFrame:
    """Read the published wide table. Columns missing from a year's schema are null for that year."""
    return reorder_columns(
        read_with_merged_schema(
            spark, table_path(gold_dir, CAMPAIGNS), PARTITION_COLUMNS
        )
    )


def register_gold(
    spark: SparkSession,
    gold_dir: str,
    table_name: str,
    required_fields: Iterable[StructField] = (),
) -> None:
    """Register the published wide table and its current partitions in the catalog as ``table_name``.

    ``required_fields`` are available to queries even if no published year contains them yet.
    """
    register_table(
        spark,
        table_name,
        table_path(gold_dir, CAMPAIGNS),
        PARTITION_COLUMNS,
        required_fields,
    )


@contextmanager
def temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a catalog name for the wide table of a temporary lake, valid until the context exits."""
    with temporary_database(spark) as database:
        yield f"{database}.{CAMPAIGNS}"


def rank_by_cost_per_vote(
    spark: SparkSession, table_name: str, limit: int = 10
) -> DataFrame:
    """Return the candidates with the lowest cost per vote in a registered wide table, with nulls last."""
    return spark.sql(_CHEAPEST_VOTES_SQL, args={"table": table_name, "limit": limit})


def gold_campaign_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the wide table: each candidate's assets, expenses, first-round votes and cost per vote."""
    lake = Lake.temporary(spark)
    store_silver_unchecked(
        clean_tables(read_raw_tables(spark, data_dir, DEFAULT_WIDE_SPEC.domains)),
        lake.silver,
    )
    publish_gold(spark, lake.silver, lake.gold)
    return read_gold(spark, lake.gold)


def gold_zero_votes_as_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide table, treating zero votes as one when computing the cost per vote."""
    return read_campaigns(spark, data_dir, zero_votes_as_one=True)


def gold_with_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the wide table with receipts as an additional fact, plus each campaign's balance."""
    gold_dir = Lake.temporary(spark).gold
    wide = read_campaigns(spark, data_dir, *DEFAULT_WIDE_SPEC.facts, RECEIPTS_FACT)
    balance = (F.col("total_vr_receita") - F.col("total_vr_despesa_contratada")).alias(
        "balance"
    )
    campaigns = materialize(
        wide.select(*wide.drop("total_vr_receita").columns, "total_vr_receita", balance)
    )
    replace_years(campaigns, gold_dir, collect_years(campaigns))
    return read_gold(spark, gold_dir)


def gold_catalog_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query totals per partition from a catalog table first registered before the latest election was added."""
    gold_dir = Lake.temporary(spark).gold
    campaigns = materialize(read_campaigns(spark, data_dir))
    years = collect_years(campaigns)
    with temporary_table(spark) as table_name:
        for batch in [years[:-1], years[-1:]] if len(years) > 1 else [years]:
            replace_years(campaigns, gold_dir, batch)
            register_gold(spark, gold_dir, table_name)
        return materialize(spark.sql(_PARTITION_TOTALS_SQL, args={"table": table_name}))


def cheapest_votes_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and register the wide table, then query the ten candidates with the lowest cost per vote."""
    gold_dir = Lake.temporary(spark).gold
    replace_years(
        read_campaigns(spark, data_dir),
        gold_dir,
        collect_years(read_raw(spark, data_dir, CANDIDATES)),
    )
    with temporary_table(spark) as table_name:
        register_gold(spark, gold_dir, table_name)
        return materialize(rank_by_cost_per_vote(spark, table_name)).orderBy("position")
