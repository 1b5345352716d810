"""Paths and Parquet table I/O for the three lake layers, laid out as ``<layer>/<domain>/ano=<year>``.

For other layouts, specify a layer as a path template such as ``/lake/{domain}/silver``.
"""

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructType

from tallylake.errors import MissingDataError
from tallylake.runtime import folders
from tallylake.runtime.actions import create_local_df
from tallylake.runtime.settings import batched_listing, small_write_tasks
from tallylake.runtime.workspace import new_temp_path

_DOMAIN_PLACEHOLDER = "{domain}"


@dataclass(frozen=True)
class Lake:
    """Root directories or path templates of the raw, cleaned and published layers."""

    bronze: str
    silver: str
    gold: str

    @classmethod
    def under(cls, root: str) -> "Lake":
        """Return a lake with all three layers directly under ``root``."""
        return cls(f"{root}/bronze", f"{root}/silver", f"{root}/gold")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Return an empty lake in the shared workspace. It is deleted when the application exits."""
        return cls.under(new_temp_path(spark, "lake"))


def table_path(layer: str, domain: str) -> str:
    """Return the path of a domain's table in a layer."""
    return _path_template(layer).replace(_DOMAIN_PLACEHOLDER, domain)


def layer_root(layer: str) -> str:
    """Return the deepest directory that contains all domains of a layer."""
    return _path_template(layer).partition(_DOMAIN_PLACEHOLDER)[0].rpartition("/")[0]


def list_domains(spark: SparkSession, layer: str) -> list[str]:
    """List the domains that have data in a layer."""
    root = layer_root(layer)
    prefix, _, suffix = (
        _path_template(layer)[len(root) + 1 :]
        .split("/")[0]
        .partition(_DOMAIN_PLACEHOLDER)
    )
    names = (
        name
        for name in folders.list_child_names(spark, root)
        if not folders.is_hidden(name)
    )
    domains = dict.fromkeys(
        name.removeprefix(prefix).removesuffix(suffix) for name in names
    )
    return [
        domain
        for domain in domains
        if folders.find_data_file(spark, table_path(layer, domain))
    ]


def year_path(table: str, year: int) -> str:
    """Return a table's partition path for an election year."""
    return f"{table}/ano={year}"


def load_path(table: str, load_id: str | int) -> str:
    """Return the partition path for ``load_id`` in a table partitioned by load."""
    return f"{table}/load={quote(str(load_id), safe='')}"


def list_years(spark: SparkSession, table: str) -> list[int]:
    """List the years that have a partition directory in the table."""
    matches = (
        re.fullmatch(r"ano=(-?\d+)", name)
        for name in folders.list_child_names(spark, table)
    )
    return sorted(int(match[1]) for match in matches if match)


def read_year(spark: SparkSession, table: str, year: int) -> DataFrame | None:
    """Read a year partition, or return ``None`` if it is missing or has no data files. Other read errors propagate."""
    if folders.find_data_file(spark, year_path(table, year)) is None:
        return None
    with batched_listing(spark):
        return spark.read.option("basePath", table).parquet(year_path(table, year))


def infer_table_schema(
    spark: SparkSession, table: str, partition_by: Sequence[str] = ()
) -> StructType:
    """Return the merged schema of all years, followed by ``ano`` and the ``partition_by`` columns as strings.

    Each year is written with a single schema, so sampling one file per year is enough. Partition types are
    explicit because inference would parse a code such as ``01`` as a number.
    """
    sample_files = [
        folders.find_data_file(spark, year_path(table, year))
        for year in list_years(spark, table)
    ]
    if not any(sample_files):
        raise MissingDataError(f"No data under {table}")
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", sample) for sample in sample_files if sample
    ]
    schema = (
        spark.read.option("mergeSchema", True)
        .parquet(*escaped_paths)
        .schema.add("ano", IntegerType())
    )
    for name in partition_by:
        schema = schema.add(name, StringType())
    return schema


def read_table(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Read all years of a table with the given schema. Return an empty DataFrame if the table does not exist."""
    if not folders.exists(spark, table):
        return create_local_df(spark, [], schema)
    with batched_listing(spark):
        return spark.read.schema(schema).parquet(table).to(schema.toNullable())


def read_with_merged_schema(
    spark: SparkSession, table: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Read all years of a table, which must exist. Columns missing from a year are null for that year."""
    return read_table(spark, table, infer_table_schema(spark, table, partition_by))


def overwrite_year(
    rows: DataFrame, table: str, year: int, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite an entire year partition, subpartitioned by ``partition_by``. See :func:`drafted_year`."""
    with drafted_year(rows, table, year, partition_by):
        pass


@contextmanager
def drafted_year(
    rows: DataFrame, table: str, year: int, partition_by: Sequence[str] = ()
) -> Iterator[str]:
    """Write a year to a hidden staging directory, yield its path for validation, and publish it on success.

    Readers see the previous version until the swap, which soft-deletes it. If a run is interrupted mid-swap,
    the next run for that year completes the swap first.
    """
    spark = rows.sparkSession
    current_path = year_path(table, year)
    pending_path = f"{table}/_next-{year}"

    def swap_partition() -> None:
        soft_delete(spark, table, [current_path])
        folders.move(spark, pending_path, current_path)

    if folders.exists(spark, pending_path):
        swap_partition()
    with folders.scratch_folder(spark, table, "_draft") as scratch_dir:
        staging_path = f"{scratch_dir}/year"
        _overwrite(
            rows.drop("ano"),
            staging_path,
            partition_by,
            "static",
            gather=bool(partition_by),
        )
        yield staging_path
        folders.move(spark, staging_path, pending_path)
    swap_partition()


def soft_delete(spark: SparkSession, table: str, paths: Iterable[str]) -> None:
    """Move paths to a timestamped directory under the table's hidden ``_retired``. Missing paths are ignored."""
    trash_dir = (
        f"{table}/_retired/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    for path in paths:
        if folders.exists(spark, path):
            folders.move(spark, path, trash_dir + path.removeprefix(table))


def overwrite_partitions(
    rows: DataFrame,
    table: str,
    partition_by: Sequence[str] = ("ano",),
    gather: bool = True,
) -> None:
    """Replace only the partitions present in ``rows``, using dynamic partition overwrite.

    Spark stages the output in a hidden directory, so an interrupted write leaves existing data intact. Year
    partitions are few and need no shuffle. Finer partitions are rebalanced; disable ``gather`` to skip this when
    each task already writes to only a few of them.
    """
    _overwrite(
        rows,
        table,
        partition_by,
        "dynamic",
        gather and any(name != "ano" for name in partition_by),
    )


def overwrite_folder(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite an entire directory and write a ``_SUCCESS`` marker, even if the cluster disables markers."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    ).partitionBy(*partition_by)
    writer.option("partitionOverwriteMode", "static").parquet(
        folder, mode="overwrite", compression="snappy"
    )


def write_once(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a directory unless a previous write completed, then read the directory back."""
    if not folders.is_complete(rows.sparkSession, folder):
        overwrite_folder(rows, folder, partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _path_template(layer: str) -> str:
    return (
        layer.rstrip("/")
        if _DOMAIN_PLACEHOLDER in layer
        else f"{layer.rstrip('/')}/{_DOMAIN_PLACEHOLDER}"
    )


def _overwrite(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str],
    overwrite_mode: str,
    gather: bool,
) -> None:
    """Overwrite as Parquet. With ``gather``, rebalance so small partitions get one file and large ones get several."""
    writer = (
        rows.hint("rebalance", *partition_by) if gather else rows
    ).write.partitionBy(*partition_by)
    with small_write_tasks(rows.sparkSession) if gather else nullcontext():
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(
            folder, mode="overwrite", compression="snappy"
        )
