"""Incrementally refresh the published wide table without rereading historical facts.

Exact running totals per candidate are stored by year in a state directory. This includes candidates who are not
registered yet, so their early-arriving facts count once they are. Each load reads and updates the totals of its
candidates, rebuilds their rows from those totals, and rewrites only the partitions with changed rows.
"""

import hashlib
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.domains import (
    CAMPAIGNS,
    CANDIDATE_KEY,
    CANDIDATES,
    CONTEST_KEY,
    COUNT_PREFIX,
)
from tallylake.errors import ColumnsError, LakeError
from tallylake.functions.amounts import as_column
from tallylake.operators.joins import lookup_join, union_all
from tallylake.operators.wide import (
    DEFAULT_WIDE_SPEC,
    WideSpec,
    build_wide,
    preaggregate_fact,
    deduplicate_candidates,
)
from tallylake.runtime import folders
from tallylake.runtime.actions import run_concurrently, collect_years
from tallylake.runtime.workspace import materialize, passing_tables, release
from tallylake.sources.lake import (
    load_path,
    overwrite_partitions,
    soft_delete,
    list_years,
    table_path,
    write_once,
    year_path,
)
from tallylake.sources.merging import (
    KeyedTable,
    recover_interrupted_rewrite,
    rewrite_partitions,
)
from tallylake.sources.silver import read_silver


def initialize_state(
    spark: SparkSession,
    silver: str,
    state: str,
    gold: str,
    spec: WideSpec = DEFAULT_WIDE_SPEC,
) -> None:
    """Initialize a new state directory for incremental loads from the silver data that gold was built from."""
    if folders.find_data_file(spark, state):
        raise LakeError(f"{state} is in use: a state is seeded in a new folder")

    def initialize_domain(domain: str) -> None:
        totals = _aggregate_by_candidate(
            read_silver(spark, table_path(silver, domain)), domain, spec
        ).withColumn("load", F.lit(""))
        KeyedTable(table_path(state, domain), CANDIDATE_KEY, totals.schema).upsert(
            totals
        )

    run_concurrently(spark, initialize_domain, spec.domains)
    table_dir = table_path(gold, CAMPAIGNS)
    for year in list_years(spark, table_path(state, CANDIDATES)):
        folders.touch(spark, _state_marker_path(spark, table_dir, year, state))


def apply_load(
    load: Mapping[str, DataFrame],
    load_id: str,
    state: str,
    gold: str,
    spec: WideSpec = DEFAULT_WIDE_SPEC,
) -> DataFrame:
    """Merge cleaned DataFrames, keyed by domain, into the wide table.

    Totals come only from ``state``, so a published year that was not built from this state, or has since been rebuilt,
    is rejected until :func:`initialize_state` is run for it. A domain may be omitted once the state has rows for it.
    Returns the keys of the affected rows, with ``change`` set to ``inserted`` or ``updated``.
    Loads are idempotent: reapplying a ``load_id`` is a no-op. After an interruption, retry the same load
    before applying the next one.
    """
    spark = next(iter(load.values())).sparkSession
    table_dir = table_path(gold, CAMPAIGNS)
    changelog_path = load_path(f"{state}/changes", load_id)
    if not folders.exists(spark, f"{changelog_path}/_APPLIED"):
        recover_interrupted_rewrite(spark, table_dir, CONTEST_KEY)
        load_totals = dict(
            zip(
                load,
                run_concurrently(
                    spark,
                    lambda domain: materialize(
                        _aggregate_by_candidate(load[domain], domain, spec)
                    ),
                    load,
                ),
            )
        )
        with passing_tables():
            candidate_keys = materialize(
                union_all(
                    df.select(*CANDIDATE_KEY) for df in load_totals.values()
                ).distinct()
            )
            years = collect_years(candidate_keys)
            _claim_years(spark, table_dir, years, state)

            def update_domain_state(domain: str) -> DataFrame:
                return _merge_into_state(
                    spark, load_totals.get(domain), domain, load_id, state, years, spec
                ).rows_for(candidate_keys, years)

            rebuilt = build_wide(
                dict(
                    zip(
                        spec.domains,
                        run_concurrently(spark, update_domain_state, spec.domains),
                    )
                ),
                spec,
            )
            if folders.find_data_file(spark, table_dir) is None:
                changes = write_once(
                    rebuilt.withColumn("change", F.lit("inserted")), changelog_path
                )
                overwrite_partitions(changes.drop("change"), table_dir, CONTEST_KEY)
            else:
                published = _read_published_rows(rebuilt, table_dir, years)
                # A retry reuses the first attempt's changelog, since some changes may already be in the table.
                _rewrite_changed_partitions(
                    write_once(_detect_changes(rebuilt, published), changelog_path),
                    published,
                    table_dir,
                )
        release(*load_totals.values())
        folders.touch(spark, f"{changelog_path}/_APPLIED")
    return spark.read.parquet(changelog_path).select(*CANDIDATE_KEY, "change")


def _state_marker_path(
    spark: SparkSession, table_dir: str, year: int, state: str
) -> str:
    """Return the path of the file marking a published year as in sync with a state. Rebuilding the year removes it."""
    return f"{year_path(table_dir, year)}/_state-{hashlib.sha256(folders.qualify_path(spark, state).encode()).hexdigest()}"


def _claim_years(
    spark: SparkSession, table_dir: str, years: Sequence[int], state: str
) -> None:
    unmarked_years = [
        year
        for year in years
        if not folders.exists(spark, _state_marker_path(spark, table_dir, year, state))
    ]
    if conflicting_years := [
        str(year)
        for year in unmarked_years
        if folders.find_data_file(spark, year_path(table_dir, year))
    ]:
        raise LakeError(
            f"{state} does not hold the sums behind the published {', '.join(conflicting_years)}: seed a new state"
        )
    for year in unmarked_years:
        folders.touch(spark, _state_marker_path(spark, table_dir, year, state))


def _aggregate_by_candidate(df: DataFrame, domain: str, spec: WideSpec) -> DataFrame:
    """Aggregate cleaned rows or previous totals to one row per candidate."""
    if domain == CANDIDATES:
        return deduplicate_candidates(df)
    # Widen the counts so an overflowing sum propagates to the total instead of being skipped as a null.
    widened_counts = {
        name: as_column(name).cast("decimal(38,0)")
        for name in df.columns
        if name.startswith(COUNT_PREFIX)
    }
    return preaggregate_fact(
        df.withColumns(widened_counts),
        next(fact for fact in spec.facts if fact.domain == domain),
    )


def _merge_into_state(
    spark: SparkSession,
    load_totals: DataFrame | None,
    domain: str,
    load_id: str,
    state: str,
    years: Sequence[int],
    spec: WideSpec,
) -> KeyedTable:
    """Add a load's totals to a domain's state table and return it. Rows track their last ``load`` to avoid double counting."""
    path = table_path(state, domain)
    if load_totals is None:
        return KeyedTable.stored(spark, path, CANDIDATE_KEY)
    state_table = KeyedTable(
        path, CANDIDATE_KEY, load_totals.withColumn("load", F.lit(load_id)).schema
    )
    existing_table = (
        KeyedTable.stored(spark, path, CANDIDATE_KEY)
        if folders.find_data_file(spark, path)
        else state_table
    )
    if set(existing_table.schema.names) != set(state_table.schema.names):
        raise ColumnsError(
            f"{domain} has other metrics than in the loads before: rebuild gold and seed a new state"
        )
    stored_totals = state_table.rows_for(load_totals, years)
    is_applied = F.col("load") == load_id
    pending = lookup_join(
        load_totals,
        stored_totals.where(is_applied).select(*CANDIDATE_KEY),
        CANDIDATE_KEY,
        "left_anti",
    )
    combined = pending.unionByName(stored_totals.where(~is_applied).drop("load"))
    state_table.upsert(
        _aggregate_by_candidate(combined, domain, spec).withColumn(
            "load", F.lit(load_id)
        )
    )
    return state_table


def _read_published_rows(
    template_df: DataFrame, table_dir: str, years: list[int]
) -> DataFrame:
    """Read the published rows for the given years, adding each row's relative partition path as ``folder``."""
    published = (
        template_df.sparkSession.read.schema(template_df.schema)
        .parquet(table_dir)
        .where(F.col("ano").isin(years))
    )
    return published.withColumn(
        "folder",
        F.regexp_extract("_metadata.file_path", "/(ano=[^/]*/[^/]*/[^/]*)/[^/]*$", 1),
    )


def _detect_changes(rebuilt: DataFrame, published: DataFrame) -> DataFrame:
    row_struct = F.struct(*map(as_column, rebuilt.columns))
    joined = lookup_join(
        rebuilt,
        published.select(*CANDIDATE_KEY, row_struct.alias("before")),
        CANDIDATE_KEY,
        "left",
    )
    change_type = F.when(F.isnull("before"), "inserted").when(
        row_struct != F.col("before"), "updated"
    )
    return (
        joined.withColumn("change", change_type).dropna(subset="change").drop("before")
    )


def _rewrite_changed_partitions(
    changes: DataFrame, published: DataFrame, table_dir: str
) -> None:
    """Rewrite the old and new partitions of every changed row."""
    flagged = lookup_join(
        published, changes.select(*CANDIDATE_KEY, "change"), CANDIDATE_KEY, "left"
    )
    merged = flagged.unionByName(changes, allowMissingColumns=True)
    is_current = F.isnull("change") | F.isnull("folder")
    partition_stats = merged.groupBy(*CONTEST_KEY).agg(
        F.count("change").alias("changes"),
        F.count_if(is_current).alias("rows"),
        F.max("folder").alias("folder"),
    )
    changed_partitions = materialize(partition_stats.where(F.col("changes") > 0))
    rows_to_write = lookup_join(
        merged.where(is_current),
        changed_partitions.select(*CONTEST_KEY),
        CONTEST_KEY,
        "left_semi",
    )
    rewrite_partitions(rows_to_write.drop("change", "folder"), table_dir, CONTEST_KEY)

    # A partitioned write skips partitions with no remaining candidates, so delete those explicitly.
    empty_partitions = (
        changed_partitions.where(F.col("rows") == 0).select("folder").toLocalIterator()
    )
    soft_delete(
        changes.sparkSession,
        table_dir,
        (f"{table_dir}/{unquote(partition.folder)}" for partition in empty_partitions),
    )
