"""A table of current expenses, maintained by upserting each load's new and amended records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.functions.amounts import EXACT_TYPE, Money, cents, excess_column_name
from tallylake.operators.cleaning import with_exact_money
from tallylake.sources.lake import load_path, write_once
from tallylake.sources.merging import KeyedTable

_KEY = ("ano", "sq_despesa")
_AMOUNT = "vr_despesa_contratada"
_SCHEMA_DDL = (
    f"ano int, sq_despesa string, sq_candidato string, {_AMOUNT} {EXACT_TYPE}, {excess_column_name(_AMOUNT)} double, "
    "first_seen date, last_seen date"
)


def merge_expenses(
    load_df: DataFrame, load_id: str, table_dir: str, quarantine_dir: str
) -> None:
    """Upsert cleaned expenses into the table. Rows without an id go to the load's directory in ``quarantine_dir``.

    The current version of an expense is the one with the latest ingestion date. Ties are broken by highest amount,
    then lowest candidate id. The same ordering applies to existing and incoming rows, so the merge is idempotent
    and independent of load order. ``load_id`` must be unique per load.
    """
    has_id = F.col("sq_despesa").isNotNull()
    write_once(load_df.where(~has_id), load_path(quarantine_dir, load_id))
    incoming = with_exact_money(load_df.where(has_id)).select(
        *_KEY,
        "sq_candidato",
        *Money.of(_AMOUNT).named(_AMOUNT),
        F.col("ingestion_date").alias("first_seen"),
        F.col("ingestion_date").alias("last_seen"),
    )
    target = _expenses_table(table_dir)
    target.upsert(_get_changed_rows(target.rows_for(incoming), incoming))


def read_current_expenses(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read one row per expense, with its current candidate and amount and its first and last ingestion dates."""
    return (
        _expenses_table(table_dir)
        .read(spark)
        .withColumn(_AMOUNT, cents(_AMOUNT))
        .drop(excess_column_name(_AMOUNT))
    )


def _expenses_table(path: str) -> KeyedTable:
    return KeyedTable(path, _KEY, StructType.fromDDL(_SCHEMA_DDL))


def _get_changed_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the new or changed expenses. A replayed load yields none, so nothing is written."""
    amount = Money.of(_AMOUNT)
    candidate_id = F.col("sq_candidato")
    amount_desc = Money(-amount.exact, -amount.excess).order
    sort_keys = (
        -F.unix_date("last_seen"),
        ~amount.is_known,
        amount_desc,
        candidate_id.isNull(),
        candidate_id,
        "is_new",
    )
    precedence = F.struct(*sort_keys, *amount.named(_AMOUNT))
    versions = existing.withColumn("is_new", F.lit(False)).unionByName(
        incoming.withColumn("is_new", F.lit(True))
    )
    # Ties resolve to the existing row, so an incoming row sorts first only if it changes something.
    grouped = versions.groupBy(*_KEY).agg(
        F.min(precedence).alias("current"),
        F.min(F.struct("first_seen", "is_new")).alias("earliest"),
        F.max("last_seen").alias("last_seen"),
    )
    return grouped.where(F.col("current.is_new") | F.col("earliest.is_new")).select(
        *_KEY,
        *(
            f"current.{name}"
            for name in ("sq_candidato", _AMOUNT, excess_column_name(_AMOUNT))
        ),
        "earliest.first_seen",
        "last_seen",
    )
