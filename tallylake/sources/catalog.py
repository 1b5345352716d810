"""Register published directories as catalog tables so users can query them by name in SQL."""

import logging
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from tallylake.errors import LakeError
from tallylake.runtime import folders
from tallylake.runtime.settings import batched_listing
from tallylake.runtime.workspace import new_temp_path
from tallylake.sources.lake import infer_table_schema

logger = logging.getLogger(__name__)


def register_table(
    spark: SparkSession,
    name: str,
    table: str,
    partition_by: Sequence[str] = (),
    declared: Iterable[StructField] = (),
) -> None:
    """Create or refresh the external table ``name`` over a directory, without copying data.

    The schema merges the columns of all years with the ``declared`` fields; columns missing from a year are null.
    New partitions are added and stale ones dropped, so call this after every publish.
    """
    partition_cols = ["ano", *partition_by]
    inferred_schema = infer_table_schema(spark, table, partition_by)
    fields = [
        *inferred_schema,
        *(field for field in declared if field.name not in inferred_schema.names),
    ]
    schema = StructType(
        sorted(fields, key=lambda field: field.name in partition_cols)
    ).toNullable()
    location = folders.qualify_path(spark, table)
    if spark.catalog.tableExists(name) and not _is_table_up_to_date(
        spark, name, schema, location
    ):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise LakeError(
                f"{name} exists and is not an external table, so it is left as it is"
            )
        logger.info(
            "Declaring %s anew, as its columns or its folder have changed", name
        )
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema.toDDL()}) USING parquet "
        f"PARTITIONED BY ({', '.join(partition_cols)}) LOCATION '{escaped_location}'",
        args={"name": name},
    )
    spark.sql(
        "MSCK REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", args={"name": name}
    )
    # Read the table once to verify it and warm the file listing cache for the session's first query.
    with batched_listing(spark):
        if spark.table(name).isEmpty():
            logger.warning("%s is registered, but has no rows", name)


@contextmanager
def temporary_database(spark: SparkSession) -> Iterator[str]:
    """Create a uniquely named database in the workspace for a temporary lake's tables, and drop it on exit."""
    name = f"tallylake_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION :location",
        args={"location": new_temp_path(spark, "database")},
    )
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")


def _is_table_up_to_date(
    spark: SparkSession, name: str, schema: StructType, location: str
) -> bool:
    details = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", args={"name": name}
    ).collect()
    locations = [row.data_type for row in details if row.col_name == "Location"]
    return (
        locations == [location]
        and spark.table(name).schema.simpleString() == schema.simpleString()
    )
