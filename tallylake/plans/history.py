"""SCD Type 2 history of each candidate's party, office and outcome across candidate register deliveries.

Each version stores the ingestion dates on which it was delivered. This allows deliveries to be merged in
any order, including a late-arriving one that splits an existing version.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.domains import CANDIDATE_KEY
from tallylake.sources.merging import KeyedTable

_TRACKED_COLUMNS = ("sg_partido", "ds_cargo", "ds_sit_tot_turno")
_SCHEMA_DDL = (
    "ano int, sq_candidato string, version int, sg_partido string, ds_cargo string, ds_sit_tot_turno string, "
    "valid_from date, valid_to date, is_current boolean, delivered_on array<date>"
)


def merge_register(delivery_df: DataFrame, table_dir: str) -> None:
    """Merge cleaned candidate rows into the history, recomputing only the affected candidates."""
    history = _history_table(table_dir)
    incoming = delivery_df.dropna(subset="sq_candidato")
    existing = history.rows_for(incoming).withColumn(
        "ingestion_date", F.explode("delivered_on")
    )
    columns = (*CANDIDATE_KEY, "ingestion_date", *_TRACKED_COLUMNS)
    history.upsert(
        _build_scd2_versions(existing.select(*columns).union(incoming.select(*columns)))
    )


def read_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read one row per candidate and version, valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive)."""
    return _history_table(table_dir).read(spark).drop("delivered_on")


def _history_table(path: str) -> KeyedTable:
    return KeyedTable(path, CANDIDATE_KEY, StructType.fromDDL(_SCHEMA_DDL))


def _build_scd2_versions(df: DataFrame) -> DataFrame:
    """Collapse consecutive equal states into versions. Deduplicating per candidate and day keeps the windows small."""
    daily = df.groupBy(*CANDIDATE_KEY, "ingestion_date").agg(
        F.min(F.struct(*_TRACKED_COLUMNS)).alias("state")
    )
    date_window = Window.partitionBy(*CANDIDATE_KEY).orderBy("ingestion_date")
    flagged = daily.withColumn(
        "starts", ~F.equal_null("state", F.lag("state").over(date_window))
    )
    versions = (
        flagged.withColumn(
            "version", F.count_if("starts").over(date_window).cast("int")
        )
        .groupBy(*CANDIDATE_KEY, "version", "state")
        .agg(
            F.min("ingestion_date").alias("valid_from"),
            F.collect_list("ingestion_date").alias("days"),
        )
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy(*CANDIDATE_KEY).orderBy("version")
    )
    return versions.select(
        *CANDIDATE_KEY,
        "version",
        "state.*",
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        F.sort_array("days").alias("delivered_on"),
    )
