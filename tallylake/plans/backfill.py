"""Backfill of silver deliveries that failed data quality checks, using corrected data."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.operators.quality import check_rules, enforce_rules
from tallylake.sources.silver import (
    DELIVERY_KEY,
    Delivery,
    in_deliveries,
    read_ingestion_dates,
    read_silver,
    replace_deliveries,
)


def find_failed_deliveries(spark: SparkSession, table_dir: str) -> list[Delivery]:
    """Return the year and ingestion date of each stored delivery that fails a quality rule and must be resent."""
    check_results = check_rules(read_silver(spark, table_dir), DELIVERY_KEY)
    return sorted(
        map(
            tuple,
            check_results.where(~F.col("passed"))
            .select(*DELIVERY_KEY)
            .distinct()
            .collect(),
        )
    )


def backfill(
    corrected: DataFrame, table_dir: str, deliveries: Collection[Delivery]
) -> None:
    """Overwrite each of the given deliveries with its rows in ``corrected``, then validate the stored result.

    Expects rows cleaned to the silver format. A delivery with no corrected rows is deleted, and the files of all
    other deliveries are neither written nor read. The backfill is idempotent. Raises :class:`QualityError` if
    a replaced delivery still fails a rule.
    """
    if not deliveries:
        return
    replace_deliveries(corrected, table_dir, deliveries)
    stored = read_ingestion_dates(
        corrected.sparkSession,
        table_dir,
        {ingestion_date for _, ingestion_date in deliveries},
    )
    if stored is not None:
        enforce_rules(
            check_rules(stored.where(in_deliveries(deliveries)), DELIVERY_KEY)
        )
