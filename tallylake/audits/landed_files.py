"""File-level checks that detect schema drift and bad downloads before they affect a whole year's data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.domains import COUNT_PREFIX, MONEY_PREFIX
from tallylake.operators.cleaning import PUBLISHED_CONVENTIONS, clean
from tallylake.operators.joins import lookup_join
from tallylake.operators.quality import IDENTIFIERS, key_check_status
from tallylake.operators.wide import COST_INPUTS
from tallylake.plans.landing import land_archives
from tallylake.sources.archives import archive_id
from tallylake.sources.bronze import read_archives
from tallylake.sources.delimited import DelimitedFiles
from tallylake.sources.lake import Lake


def describe_headers(landing: DataFrame, bronze_path: str) -> DataFrame:
    """Return the normalized column name and role of each header field of the files in a landing report.

    ``ratio_input`` flags the two columns that would be used to compute cost per vote. A ``files_with_column``
    value below the year's file count indicates schema drift.
    """
    names, name = F.col("names"), F.col("column_name")
    fields = _filter_landed_files(landing).join(
        _select_headers(_open_bronze_files(landing, bronze_path)), "id_arquivo"
    )
    fields = fields.select("*", F.posexplode("raw_names").alias("index", "raw_name"))
    fields = fields.withColumns(
        {"position": F.col("index") + 1, "column_name": F.get(names, "index")}
    )

    is_first = F.array_position(names, name) == F.col("position")
    role = (
        F.when(~is_first, "duplicate")
        .when(name == F.col("key_column"), "key")
        .when(name.startswith(MONEY_PREFIX), "money")
        .when(name.startswith(COUNT_PREFIX), "count")
        .when(name.isin(*PUBLISHED_CONVENTIONS.integer_columns), "round")
        .when(name.isin(*PUBLISHED_CONVENTIONS.date_columns), "date")
        .otherwise("text")
    )
    cost_inputs = F.array_compact(
        F.array(*(_find_metric_column(names, *pattern) for pattern in COST_INPUTS))
    )
    join_keys = ["dominio", "ano", "column_name"]
    file_counts = fields.groupBy(*join_keys).agg(
        F.count_if(is_first).alias("files_with_column")
    )
    return lookup_join(fields, file_counts, join_keys).select(
        "id_arquivo",
        "position",
        "dominio",
        "ano",
        "raw_name",
        "column_name",
        role.alias("role"),
        (is_first & F.array_contains(cost_inputs, name)).alias("ratio_input"),
        "files_with_column",
    )


def check_files(landing: DataFrame, bronze_path: str) -> DataFrame:
    """Run the key check on each file in a landing report and return one row per file.

    A file with no key column is ``accepted``, because the clean job only warns about it, but not
    ``accepted_strict``.
    """
    files = _open_bronze_files(landing, bronze_path)
    by_file = clean(files.records(IDENTIFIERS)).groupBy("file")
    counts = by_file.agg(
        F.count("*").alias("records"),
        *(F.count(name).alias(name) for name in IDENTIFIERS)
    )
    counts = counts.withColumn("id_arquivo", archive_id("file"))
    file_stats = (
        _filter_landed_files(landing)
        .join(_select_headers(files), "id_arquivo", "left")
        .join(counts, "id_arquivo", "left")
    )

    non_null_keys = F.coalesce(
        *(
            F.when(F.col("key_column") == name, F.zeroifnull(name))
            for name in IDENTIFIERS
        )
    )
    record_count = F.zeroifnull("records")
    status = key_check_status(record_count, record_count - non_null_keys)
    return file_stats.select(
        "id_arquivo",
        "dominio",
        "ano",
        "key_column",
        record_count.alias("records"),
        (record_count - non_null_keys).alias("null_keys"),
        status.alias("verdict"),
        status.isin("passed", "no_key").alias("accepted"),
        (status == "passed").alias("accepted_strict"),
    )


def archive_header_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the downloaded archives and report how each file's header is normalized, typed and used."""
    bronze_path = Lake.temporary(spark).bronze
    return describe_headers(
        land_archives(read_archives(spark, data_dir), bronze_path), bronze_path
    )


def archive_file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the downloaded archives and apply the volume and key checks to each file."""
    bronze_path = Lake.temporary(spark).bronze
    return check_files(
        land_archives(read_archives(spark, data_dir), bronze_path), bronze_path
    )


def _filter_landed_files(landing: DataFrame) -> DataFrame:
    return landing.where(F.col("status") == "landed").select(
        "id_arquivo", "dominio", "ano"
    )


def _open_bronze_files(landing: DataFrame, bronze_path: str) -> DelimitedFiles:
    return DelimitedFiles(landing.sparkSession, [bronze_path], recursiveFileLookup=True)


def _select_headers(files: DelimitedFiles) -> DataFrame:
    key = F.coalesce(
        *(F.when(F.array_contains("names", name), name) for name in IDENTIFIERS)
    )
    return files.headers.select(
        archive_id("file").alias("id_arquivo"),
        "raw_names",
        "names",
        key.alias("key_column"),
    )


def _find_metric_column(names: Column, prefix: str, keyword: str) -> Column:
    return F.get(
        F.filter(names, lambda name: name.startswith(prefix) & name.contains(keyword)),
        0,
    )
