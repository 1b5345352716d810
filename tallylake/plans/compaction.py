"""Compaction of the small files that incremental writes leave in a silver table, without changing any rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.runtime import folders
from tallylake.runtime.actions import run_concurrently, create_local_df, collect_years
from tallylake.runtime.settings import batched_listing, max_split_size
from tallylake.runtime.workspace import materialize
from tallylake.sources.lake import read_year, list_years, year_path
from tallylake.sources.merging import recover_interrupted_rewrite, compact_partitions
from tallylake.sources.silver import INGESTION_DATE, DELIVERY_KEY

TARGET_BYTES = 128 << 20


def count_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Snapshot the number of data ``files`` and total ``bytes`` per delivery partition, without opening any file."""
    year_paths = [year_path(table_dir, year) for year in list_years(spark, table_dir)]
    if not (
        partitioned_paths := [
            path
            for path in year_paths
            if f"/{INGESTION_DATE}=" in (folders.find_data_file(spark, path) or "")
        ]
    ):
        return create_local_df(
            spark, [], f"ano int, {INGESTION_DATE} date, files bigint, bytes bigint"
        )
    with batched_listing(spark):
        files = (
            spark.read.format("binaryFile")
            .option("basePath", table_dir)
            .load(partitioned_paths)
        )
    return materialize(
        files.groupBy(*DELIVERY_KEY).agg(
            F.count("*").alias("files"), F.sum("length").alias("bytes")
        )
    )


def compact_silver(
    spark: SparkSession, table_dir: str, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Compact each delivery partition that has more files than its size requires, leaving the others untouched.

    Returns ``files_before``, ``files_after`` and ``bytes_before`` for every delivery. Rewrites are journaled, so the
    next job that writes the table completes an interrupted compaction without losing or duplicating rows.
    """
    recover_interrupted_rewrite(spark, table_dir, DELIVERY_KEY)
    stats_before = count_files(spark, table_dir)
    target_file_count = F.greatest(F.ceil(F.col("bytes") / target_bytes), F.lit(1))
    fragmented = stats_before.where(F.col("files") > target_file_count).select(
        *DELIVERY_KEY, target_file_count
    )

    def compact_year(year: int) -> None:
        file_counts = fragmented.where(F.col("ano") == year).collect()
        compact_partitions(
            read_year(spark, table_dir, year), table_dir, DELIVERY_KEY, file_counts
        )

    with max_split_size(spark, min(target_bytes, TARGET_BYTES)):
        run_concurrently(spark, compact_year, collect_years(fragmented))
    stats_after = count_files(spark, table_dir).select(
        *DELIVERY_KEY, F.col("files").alias("files_after")
    )
    report = stats_before.toDF(*DELIVERY_KEY, "files_before", "bytes_before").join(
        stats_after, list(DELIVERY_KEY)
    )
    return report.select(*DELIVERY_KEY, "files_before", "files_after", "bytes_before")
