"""Compare a rebuilt year of the wide table with its published version before replacing it."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.domains import CANDIDATE_KEY
from tallylake.functions.amounts import as_column
from tallylake.operators.joins import union_all
from tallylake.operators.wide import PARTITION_COLUMNS
from tallylake.plans.gold import read_gold, recover_gold_table
from tallylake.runtime import folders
from tallylake.runtime.actions import run_concurrently
from tallylake.runtime.workspace import materialize
from tallylake.sources.lake import drafted_year, read_table


def compare_versions(published: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return one row per ``added``, ``removed`` or ``changed`` candidate, with ``old_`` and ``new_`` value columns.

    ``changed_columns`` lists the columns that differ. Comparisons are null-safe, including on keys, and a column
    missing from one version is treated as null in that version.
    """
    value_cols = [
        name
        for name in dict.fromkeys([*rebuilt.columns, *published.columns])
        if name not in CANDIDATE_KEY
    ]

    def pack_into_structs(df: DataFrame, other_df: DataFrame, alias: str) -> DataFrame:
        aligned = union_all([df, other_df.limit(0)], fill=True)
        return aligned.select(
            F.struct(*CANDIDATE_KEY).alias("key"),
            F.struct(*map(as_column, value_cols)).alias(alias),
        )

    old, new = F.col("old"), F.col("new")
    joined = pack_into_structs(published, rebuilt, "old").join(
        pack_into_structs(rebuilt, published, "new"), "key", "full"
    )
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_cols = F.concat_ws(
        ",", *(F.when(~F.equal_null(old[name], new[name]), name) for name in value_cols)
    )
    return joined.where(~F.equal_null(old, new)).select(
        "key.*",
        change_type.alias("change"),
        F.when(change_type == "changed", changed_cols).alias("changed_columns"),
        *(
            F.col(side)[name].alias(f"{side}_{name}")
            for name in value_cols
            for side in ("old", "new")
        ),
    )


def replace_after_review(
    campaigns: DataFrame,
    gold: str,
    years: Sequence[int],
    review: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Publish the given years of a wide table and return the diff against the previous version.

    Each year is staged where readers cannot see it, then read back for comparison. ``review`` receives that year's diff
    and may raise to reject it. If a year's rebuild, comparison or review fails, its published version is unchanged.
    """
    spark = campaigns.sparkSession
    table_dir = recover_gold_table(campaigns.sparkSession, gold)
    empty_df = campaigns.limit(0)
    published = (
        read_gold(spark, gold) if folders.find_data_file(spark, table_dir) else empty_df
    )

    def replace_year(year: int) -> DataFrame:
        year_filter = F.col("ano") == year
        with drafted_year(
            campaigns.where(year_filter), table_dir, year, PARTITION_COLUMNS
        ) as staging_path:
            rebuilt = read_table(spark, staging_path, campaigns.schema).withColumn(
                "ano", F.lit(year)
            )
            diff = materialize(compare_versions(published.where(year_filter), rebuilt))
            if review:
                review(diff)
            return diff

    return union_all(
        [
            compare_versions(empty_df, empty_df),
            *run_concurrently(spark, replace_year, years),
        ],
        fill=True,
    )
