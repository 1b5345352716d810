"""Crash-safe, in-place rewrites and upserts for Parquet tables.

Rewritten partitions are derived from the partitions they replace, so they are staged in a hidden write-ahead
journal before the table is overwritten. If a run is interrupted in between, the next run replays the journal.
"""

import operator
import threading
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.errors import MissingDataError
from tallylake.operators.joins import lookup_join, union_all
from tallylake.runtime import folders
from tallylake.runtime.actions import collect_years
from tallylake.runtime.settings import (
    batched_listing,
    separate_union_tasks,
    concurrent_file_writers,
)
from tallylake.sources.lake import (
    overwrite_partitions,
    read_table,
    list_years,
    write_once,
    year_path,
)

# If a rewrite includes this column, each partition gets at most one file per distinct value.
FILE_NUMBER = "_file"

_JOURNAL = "_journal"
_BATCH = "_batch"

_recovery_lock = threading.Lock()


def rewrite_partitions(df: DataFrame, table: str, partition_by: Sequence[str]) -> None:
    """Overwrite the partitions present in ``df``, which may be derived from the target table itself."""
    with folders.scratch_folder(
        df.sparkSession, table, _JOURNAL, keep_on_error=True
    ) as journal_dir:
        _apply_journal(write_once(df, f"{journal_dir}/rows"), table, partition_by)


def compact_partitions(
    df: DataFrame,
    table: str,
    partition_by: Sequence[str],
    file_counts: Sequence[Sequence],
) -> None:
    """Compact selected partitions of the table's data, ``df``, into fewer files without a shuffle or a sort.

    Each entry in ``file_counts`` holds one partition's values, followed by its maximum file count.
    """
    spark = df.sparkSession
    with folders.scratch_folder(
        spark, table, _JOURNAL, keep_on_error=True
    ) as journal_dir:
        with separate_union_tasks(spark), concurrent_file_writers(
            spark
        ), batched_listing(spark):
            compacted_df = _coalesce_to_file_counts(
                df, partition_by, file_counts
            ).withColumn(FILE_NUMBER, F.spark_partition_id())
            compacted_df = write_once(compacted_df, f"{journal_dir}/rows", partition_by)
        _apply_journal(compacted_df, table, partition_by)


def recover_interrupted_rewrite(
    spark: SparkSession, table: str, partition_by: Sequence[str]
) -> None:
    """Replay any fully written journal left by an interrupted run. Call before reading or overwriting the table."""
    for journal_name in (
        name
        for name in folders.list_child_names(spark, table)
        if name.startswith(_JOURNAL)
    ):
        data_path = f"{table}/{journal_name}/rows"
        applied_marker = f"{table}/{journal_name}/_APPLIED"
        # Years are processed concurrently, and none may be overwritten while another thread replays the journal.
        with _recovery_lock:
            if folders.is_complete(spark, data_path) and not folders.exists(
                spark, applied_marker
            ):
                if folders.find_data_file(spark, data_path):
                    _apply_journal(spark.read.parquet(data_path), table, partition_by)
                folders.touch(spark, applied_marker)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table, partitioned by year and upserted by key. Supports only one writer at a time.

    The key includes ``ano``, and key matching is null-safe. An upsert appends its rows under the next batch
    number and reads select the latest batch per key, so upsert cost scales with the size of the change. Every
    ``compact_every`` batches, the modified years are compacted to remove superseded rows.
    """

    path: str
    key: tuple[str, ...]
    schema: StructType
    compact_every: int = 100

    @classmethod
    def stored(
        cls, spark: SparkSession, path: str, key: tuple[str, ...]
    ) -> "KeyedTable":
        """Open an existing, non-empty table. All its files share a schema, so it is inferred from just one."""
        sample_files = (
            folders.find_data_file(spark, year_path(path, year))
            for year in reversed(list_years(spark, path))
        )
        if (sample_file := next(filter(None, sample_files), None)) is None:
            raise MissingDataError(f"No data under {path}")
        return cls(
            path,
            key,
            spark.read.parquet(sample_file).drop(_BATCH).schema.add("ano", "integer"),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current snapshot of the table, which is empty before the first upsert."""
        return self._latest(self._all_batches(spark)).drop(_BATCH)

    def upsert(self, df: DataFrame) -> None:
        """Insert the rows of ``df``, replacing all existing rows with the same key."""
        spark = df.sparkSession
        recover_interrupted_rewrite(spark, self.path, ["ano"])
        batch_id = self._next_batch(spark)
        # Repartition so that each key's rows share a file and an interrupted write never exposes only some of them.
        batch_df = (
            df.to(self.schema.toNullable())
            .repartition(*self.key)
            .withColumn(_BATCH, F.lit(batch_id))
        )
        batch_df.write.partitionBy("ano").parquet(
            self.path, mode="append", compression="snappy"
        )
        if batch_id % self.compact_every == 0:
            self.compact(spark)

    def insert_missing(self, df: DataFrame) -> None:
        """Insert only the rows whose key is not already in the table."""
        recover_interrupted_rewrite(df.sparkSession, self.path, ["ano"])
        self.upsert(
            lookup_join(
                df,
                self._all_batches(df.sparkSession).select(*self.key),
                self.key,
                "left_anti",
            )
        )

    def rows_for(
        self, keys: DataFrame, years: Sequence[int] | None = None
    ) -> DataFrame:
        """Return the current rows matching ``keys``. Scans only ``years``, which defaults to the years in ``keys``."""
        spark = keys.sparkSession
        recover_interrupted_rewrite(spark, self.path, ["ano"])
        if folders.find_data_file(spark, self.path) is None:
            return self.read(spark).limit(0)
        batches_df = self._all_batches(spark).where(
            F.col("ano").isin(collect_years(keys) if years is None else list(years))
        )
        return self._latest(
            lookup_join(
                batches_df, keys.select(*self.key).distinct(), self.key, "left_semi"
            )
        ).drop(_BATCH)

    def compact(self, spark: SparkSession) -> None:
        """Compact each year partition that contains multiple batches into a single batch."""
        recover_interrupted_rewrite(spark, self.path, ["ano"])
        batches_df = self._all_batches(spark)
        batch_ranges = (
            batches_df.groupBy("ano").agg(F.min(_BATCH), F.max(_BATCH)).collect()
        )
        if years := [
            year for year, min_batch, max_batch in batch_ranges if min_batch < max_batch
        ]:
            latest_df = self._latest(batches_df.where(F.col("ano").isin(years)))
            rewrite_partitions(
                latest_df.withColumn(_BATCH, F.lit(0)), self.path, ["ano"]
            )

    def _all_batches(self, spark: SparkSession) -> DataFrame:
        return read_table(
            spark, self.path, StructType(list(self.schema)).add(_BATCH, "integer")
        ).fillna({_BATCH: 0})

    def _latest(self, df: DataFrame) -> DataFrame:
        batch_rank = F.rank().over(
            Window.partitionBy(*self.key).orderBy(F.desc(_BATCH))
        )
        return df.withColumn("_age", batch_rank).where(F.col("_age") == 1).drop("_age")

    def _next_batch(self, spark: SparkSession) -> int:
        """Allocate the next batch number. The counter is persisted in the name of an empty marker file."""
        prefix = f"{_BATCH}-"
        markers = (
            name
            for name in folders.list_child_names(spark, self.path)
            if name.startswith(prefix)
        )
        if last_batch_id := max(
            (int(name.removeprefix(prefix)) for name in markers), default=0
        ):
            folders.move(
                spark,
                f"{self.path}/{prefix}{last_batch_id}",
                f"{self.path}/{prefix}{last_batch_id + 1}",
            )
        else:
            folders.touch(spark, f"{self.path}/{prefix}1")
        return last_batch_id + 1


def _apply_journal(
    journal_df: DataFrame, table: str, partition_by: Sequence[str]
) -> None:
    if FILE_NUMBER not in journal_df.columns:
        overwrite_partitions(journal_df, table, partition_by)
        return
    if (
        file_counts := journal_df.groupBy(*partition_by)
        .agg(F.count_distinct(FILE_NUMBER))
        .collect()
    ):
        with separate_union_tasks(journal_df.sparkSession), concurrent_file_writers(
            journal_df.sparkSession
        ):
            coalesced_df = _coalesce_to_file_counts(
                journal_df.drop(FILE_NUMBER), partition_by, file_counts
            )
            overwrite_partitions(coalesced_df, table, partition_by, gather=False)


def _coalesce_to_file_counts(
    df: DataFrame, partition_by: Sequence[str], file_counts: Sequence[Sequence]
) -> DataFrame:
    """Coalesce each listed partition to its file count. Each task reads directly from one partition directory."""

    def filter_partition(values: Sequence) -> DataFrame:
        predicates = (
            F.col(name) == value
            for name, value in zip(partition_by, values, strict=True)
        )
        return df.where(reduce(operator.and_, predicates))

    return union_all(
        filter_partition(values).coalesce(num_files)
        for *values, num_files in file_counts
    )
