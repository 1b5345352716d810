"""Read and write silver tables, partitioned by year and ingestion date. A delivery is one such partition of a table."""

import datetime
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.errors import ColumnsError, MissingDataError
from tallylake.operators.cleaning import with_typed_numbers
from tallylake.operators.joins import union_all
from tallylake.runtime import folders
from tallylake.runtime.actions import run_concurrently, create_local_df
from tallylake.runtime.settings import batched_listing
from tallylake.sources.bronze import FILE_CONSTANT_METADATA
from tallylake.sources.lake import (
    overwrite_partitions,
    overwrite_year,
    read_year,
    soft_delete,
    list_years,
    year_path,
)
from tallylake.sources.merging import recover_interrupted_rewrite

INGESTION_DATE = "ingestion_date"
DELIVERY_KEY = ("ano", INGESTION_DATE)

Delivery = tuple[int, datetime.date]


def read_silver_year(spark: SparkSession, table: str, year: int) -> DataFrame | None:
    """Read one year, parsing numeric columns that other tools wrote as strings. Return ``None`` if it has no data."""
    df = read_year(spark, table, year)
    return None if df is None else with_typed_numbers(df)


def read_silver(spark: SparkSession, table: str, typed: bool = True) -> DataFrame:
    """Read all years of a table, raising :class:`MissingDataError` if it has no data.

    Schema and partition layout may vary by year; missing columns are filled with null.
    If ``typed`` is false, numeric columns stored as strings are left unparsed.
    """
    read_fn = read_silver_year if typed else read_year
    year_dfs = run_concurrently(
        spark, lambda year: read_fn(spark, table, year), list_years(spark, table)
    )
    if not (existing_dfs := [df for df in year_dfs if df is not None]):
        raise MissingDataError(f"No data under {table}")
    return union_all(existing_dfs, fill=True)


def read_years_with_schema(
    spark: SparkSession, table: str, years: Sequence[int], schema: StructType
) -> DataFrame:
    """Read the given years with a known schema, without listing any other year's files."""
    if not years:
        return create_local_df(spark, [], schema)
    with batched_listing(spark):
        df = (
            spark.read.schema(schema)
            .option("basePath", table)
            .parquet(*(year_path(table, year) for year in years))
        )
    return df.to(schema.toNullable())


def read_ingestion_dates(
    spark: SparkSession, table: str, dates: Collection[datetime.date]
) -> DataFrame | None:
    """Read the rows ingested on the given dates, or return ``None`` if no partition matches.

    Other date partitions are never opened or listed. Only years not partitioned by date need a row filter.
    """
    partition_names = {f"{INGESTION_DATE}={date}" for date in dates}

    def read_dates_in_year(year: int) -> DataFrame | None:
        year_dir = year_path(table, year)
        names = folders.list_child_names(spark, year_dir)
        if paths := [f"{year_dir}/{name}" for name in names if name in partition_names]:
            with batched_listing(spark):
                return with_typed_numbers(
                    spark.read.option("basePath", table).parquet(*paths)
                )
        df = (
            None
            if any(name.startswith(f"{INGESTION_DATE}=") for name in names)
            else read_silver_year(spark, table, year)
        )
        return (
            df.where(F.col(INGESTION_DATE).isin(list(dates)))
            if df is not None and INGESTION_DATE in df.columns
            else None
        )

    year_dfs = [
        df
        for df in run_concurrently(spark, read_dates_in_year, list_years(spark, table))
        if df is not None
    ]
    return union_all(year_dfs, fill=True) if year_dfs else None


def replace_silver_years(df: DataFrame, table: str, years: Sequence[int]) -> None:
    """Fully overwrite the given years, soft-deleting their ingestion date partitions that are absent from ``df``.

    A year with no rows is written as an empty table. Data without an ingestion date column is written directly
    to the year directory.
    """
    spark = df.sparkSession
    recover_interrupted_rewrite(spark, table, DELIVERY_KEY)
    year_dirs = [year_path(table, year) for year in years]
    children = (
        (year_dir, name)
        for year_dir in year_dirs
        for name in folders.list_child_names(spark, year_dir)
    )
    existing_paths = [
        f"{year_dir}/{name}"
        for year_dir, name in children
        if not folders.is_hidden(name)
    ]
    _replace(df.where(F.col("ano").isin(list(years))), table, existing_paths)
    for year, year_dir in zip(years, year_dirs):
        if folders.find_data_file(spark, year_dir) is None:
            overwrite_year(df.limit(0), table, year)


def replace_deliveries(
    df: DataFrame, table: str, deliveries: Collection[Delivery]
) -> None:
    """Overwrite only the given delivery partitions, soft-deleting those that have no rows in ``df``.

    Raises :class:`ColumnsError` if a target year has a different schema or is not partitioned by ingestion date.
    """
    spark = df.sparkSession
    recover_interrupted_rewrite(spark, table, DELIVERY_KEY)
    for year in {year for year, _ in deliveries}:
        sample_file = folders.find_data_file(spark, year_path(table, year))
        if sample_file and set(spark.read.parquet(sample_file).dtypes) != set(
            df.drop(*DELIVERY_KEY).dtypes
        ):
            raise ColumnsError(
                f"The rows do not fit {year_path(table, year)}: clean the whole year again"
            )
    paths = [
        f"{year_path(table, year)}/{INGESTION_DATE}={date}" for year, date in deliveries
    ]
    _replace(df.where(in_deliveries(deliveries)), table, paths)


def in_deliveries(deliveries: Collection[Delivery]) -> Column:
    """Return a predicate that matches rows in any of the given deliveries."""
    return F.concat_ws(" ", *DELIVERY_KEY).isin(
        [f"{year} {date}" for year, date in deliveries]
    )


def _replace(df: DataFrame, table: str, existing_paths: Sequence[str]) -> None:
    """Overwrite the partitions in ``df``, then soft-delete any ``existing_paths`` that still contain stale files."""
    spark = df.sparkSession
    old_files = {path: folders.find_data_file(spark, path) for path in existing_paths}
    if INGESTION_DATE in df.columns:
        overwrite_partitions(
            df,
            table,
            DELIVERY_KEY,
            gather=df.schema[INGESTION_DATE].metadata != FILE_CONSTANT_METADATA,
        )
    else:
        overwrite_partitions(df, table)
    soft_delete(
        spark,
        table,
        [
            path
            for path, file in old_files.items()
            if file and folders.exists(spark, file)
        ],
    )
