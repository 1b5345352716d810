"""Streaming ingestion: land archives in bronze and write cleaned rows to silver."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.functions.amounts import as_column, sum_counts
from tallylake.operators.cleaning import clean_for_silver, without_exact_money
from tallylake.plans.landing import FAILED_STATUSES, REPORT_SCHEMA, land_archives
from tallylake.runtime.settings import rocksdb_state_store
from tallylake.sources.lake import load_path, read_table
from tallylake.streaming.arrivals import LiveTable, StreamConfig


def start_landing(
    archives_df: DataFrame, bronze_path: str, log_table: str, config: StreamConfig
) -> LiveTable:
    """Start landing archives, which must arrive in download order, and record each one's status in ``log_table``.

    Idempotent: a micro-batch replayed after a restart detects the files it already wrote and logs the same statuses.
    """

    def land_batch(batch_df: DataFrame, batch_id: int) -> None:
        land_archives(
            batch_df, bronze_path, load_path(log_table, batch_id), repeat_report=True
        )

    query = config.writer(archives_df, "landing").foreachBatch(land_batch).start()
    return LiveTable(
        lambda: read_table(
            archives_df.sparkSession, log_table, StructType.fromDDL(REPORT_SCHEMA)
        ),
        (query,),
    )


def summarize_landing(log_df: DataFrame) -> DataFrame:
    """Aggregate the landing log by domain and year."""
    status = F.col("status")
    return log_df.groupBy("dominio", "ano").agg(
        F.count("*").alias("archives"),
        F.count_if(status == "landed").alias("landed"),
        F.count_if(status == "skipped").alias("skipped"),
        F.count_if(status.isin(*FAILED_STATUSES)).alias("failed"),
        sum_counts("file_bytes").alias("landed_bytes"),
        F.max(F.when(status == "landed", F.col("ts_download"))).alias("last_landed"),
    )


def start_deduplicated_silver(
    raw_df: DataFrame, table: str, config: StreamConfig
) -> LiveTable:
    """Start a stream that cleans and deduplicates rows, then appends them to a silver table partitioned by year.

    Duplicates can arrive months after the original, so state must not be evicted by a watermark. It is kept in
    RocksDB and stores a 32-byte hash of each row instead of the full row.
    """
    cleaned_df = clean_for_silver(raw_df).drop("ingestion_date")
    row_hash = F.unhex(
        F.sha2(
            F.to_json(
                F.struct(*map(as_column, without_exact_money(cleaned_df).columns))
            ),
            256,
        )
    )
    hashed_df = cleaned_df.withColumn("_digest", row_hash)
    deduplicated_df = (
        hashed_df.mapInArrow(_deduplicate_locally, hashed_df.schema)
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )
    writer = (
        config.writer(deduplicated_df, "silver")
        .format("parquet")
        .option("compression", "snappy")
    )
    with rocksdb_state_store(raw_df.sparkSession):
        query = writer.partitionBy("ano").start(table)
    return LiveTable(
        lambda: read_table(
            raw_df.sparkSession, table, without_exact_money(cleaned_df).schema
        ),
        (query,),
    )


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle to limit skew.

    Streaming ``dropDuplicates`` runs only after the shuffle, so every copy of a hot row would otherwise reach one task.
    """
    for batch in batches:
        yield batch.take(pc.index_in(batch["_digest"].unique(), batch["_digest"]))
