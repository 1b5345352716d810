"""Readers for raw data in the bronze layer or in a directory with one Parquet table per domain."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallylake.runtime import folders
from tallylake.runtime.actions import create_local_df
from tallylake.sources.archives import ARCHIVES_SCHEMA
from tallylake.sources.delimited import DelimitedFiles
from tallylake.sources.lake import list_years, table_path, year_path

# Marks an ingestion date column as constant per file, so writes can partition by it without a shuffle.
FILE_CONSTANT_METADATA = {"same_in_each_file": True}


def read_raw(
    spark: SparkSession, data_dir: str, domain: str, schema: StructType | None = None
) -> DataFrame:
    """Read the raw table ``<data_dir>/<domain>.parquet``, inferring the schema unless one is given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{data_dir}/{domain}.parquet")


def read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The downloaded archives, ``<data_dir>/arquivos_zip.parquet``."""
    return read_raw(
        spark, data_dir, "arquivos_zip", StructType.fromDDL(ARCHIVES_SCHEMA)
    )


def read_bronze(
    spark: SparkSession,
    bronze: str,
    domain: str,
    years: Sequence[int] | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a domain for the given years (all by default). Return an empty DataFrame if nothing has landed.

    Bronze contains either the original CSV files or Parquet copies of them. For CSV files, ``columns`` selects
    the columns to read and ``ingestion_date`` is derived from the file modification time.
    """
    table = table_path(bronze, domain)
    paths = [
        year_path(table, year)
        for year in (list_years(spark, table) if years is None else years)
    ]
    sample_files = {
        path: sample
        for path in paths
        if (sample := folders.find_data_file(spark, path))
    }
    if not sample_files:
        data_schema = StructType(
            [StructField(name, StringType()) for name in columns or ()]
        )
        metadata_schema = StructType.fromDDL(
            "ano int, id_remessa bigint, ingestion_date date"
        )
        return create_local_df(
            spark, [], StructType(data_schema.fields + metadata_schema.fields)
        )
    if any(sample.endswith(".parquet") for sample in sample_files.values()):
        return spark.read.options(basePath=table, mergeSchema=True).parquet(
            *sample_files
        )

    df = DelimitedFiles(spark, list(sample_files), basePath=table).records(columns)
    if "id_remessa" in df.columns:
        df = df.withColumn("id_remessa", F.col("id_remessa").try_cast("bigint"))
    ingestion_date = F.to_date("file_modified").alias(
        "ingestion_date", metadata=FILE_CONSTANT_METADATA
    )
    return (
        df.drop("ingestion_date")
        .select("*", ingestion_date)
        .drop("file", "file_modified")
    )
