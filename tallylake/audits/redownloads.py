"""Detect corrections missing from bronze because re-downloads of a release are skipped regardless of content."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.operators.joins import lookup_join
from tallylake.plans.landing import TARGET_KEY, land_archives
from tallylake.runtime import folders
from tallylake.runtime.actions import create_local_df
from tallylake.runtime.workspace import (
    materialize,
    materialize_result,
    passing_tables,
    get_workspace,
)
from tallylake.sources.archives import archive_id, inspect_targets, target_folder
from tallylake.sources.bronze import read_archives
from tallylake.sources.delimited import DelimitedFiles
from tallylake.sources.lake import Lake


def compare_with_bronze(skipped: DataFrame, bronze_path: str) -> DataFrame:
    """Diff each skipped archive's records against the file already landed in its target folder.

    Equal records are matched one to one, ignoring record order, column order, quoting and header case.
    The ``verdict`` is ``unusable`` (no readable national file, so counts are null), ``identical`` (byte for byte),
    ``same_records`` or ``changed``. Archives are extracted to the workspace; bronze is not modified.
    """
    spark = skipped.sparkSession
    with passing_tables(), folders.scratch_folder(
        spark, get_workspace(spark), "downloads"
    ) as scratch_dir:
        # Use the archive id as the release id, so each archive is extracted to its own target folder.
        extracted = land_archives(
            skipped.withColumn("id_remessa", F.col("id_arquivo")), scratch_dir
        )
        archive_keys = skipped.select("id_arquivo", *TARGET_KEY)
        landed = inspect_targets(
            archive_keys.select(*TARGET_KEY).distinct(), bronze_path, with_file=True
        )
        archive_digests = extracted.select(
            "id_arquivo", F.col("file_sha256").alias("own_sha256")
        )
        pairs = lookup_join(
            archive_keys.join(archive_digests, "id_arquivo"), landed, TARGET_KEY
        )
        pairs = materialize(pairs.withColumn("landed_id", archive_id("file")))

        # The reader needs a list of paths on the driver. This collects only one small row per re-downloaded release.
        targets = pairs.where(
            F.col("own_sha256").isNotNull() & (F.col("data_files") > 0)
        ).select(*TARGET_KEY)
        paths = [
            target_folder(bronze_path, *target)
            for target in targets.distinct().toLocalIterator()
        ]
        stats = _count_records(
            pairs,
            _count_records_by_digest(spark, [scratch_dir, *paths] if paths else []),
        )

        is_unusable = F.col("own_sha256").isNull()
        matched = F.zeroifnull("kept")
        counts = {
            "kept": matched,
            "added": F.zeroifnull("own") - matched,
            "removed": F.zeroifnull("landed") - matched,
        }
        status = (
            F.when(is_unusable, "unusable")
            .when(F.col("own_sha256") == F.col("file_sha256"), "identical")
            .when(counts["added"] + counts["removed"] == 0, "same_records")
            .otherwise("changed")
        )
        metrics = (
            F.when(~is_unusable, count).alias(f"records_{name}")
            for name, count in counts.items()
        )
        return materialize_result(
            stats.select(
                *archive_keys.columns, "landed_id", status.alias("verdict"), *metrics
            )
        )


def skipped_download_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all archives and compare each skipped archive with the file landed for the same release."""
    archives = read_archives(spark, data_dir)
    bronze_path = Lake.temporary(spark).bronze
    skipped = land_archives(archives, bronze_path).where(F.col("status") == "skipped")
    return compare_with_bronze(
        archives.join(skipped, "id_arquivo", "left_semi"), bronze_path
    )


def _count_records_by_digest(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Count the occurrences (``copies``) of each record ``digest`` per archive."""
    if not paths:
        return create_local_df(
            spark, [], "id_arquivo bigint, digest binary, copies bigint"
        )
    digests = DelimitedFiles(spark, paths, recursiveFileLookup=True).digests()
    by_digest = digests.groupBy(archive_id("file").alias("id_arquivo"), "digest")
    return materialize(by_digest.agg(F.count("*").alias("copies")))


def _count_records(pairs: DataFrame, digest_counts: DataFrame) -> DataFrame:
    """Add record counts for the archive (``own``), the landed file (``landed``) and their intersection (``kept``)."""
    incoming = lookup_join(
        digest_counts, pairs.select("id_arquivo", "landed_id"), ["id_arquivo"]
    )
    matched = lookup_join(
        incoming,
        digest_counts.toDF("landed_id", "digest", "landed_copies"),
        ["landed_id", "digest"],
    )
    match_counts = matched.groupBy("id_arquivo").agg(
        F.sum(F.least("copies", "landed_copies")).alias("kept")
    )
    totals = digest_counts.groupBy("id_arquivo").agg(F.sum("copies").alias("own"))
    pair_counts = pairs.join(match_counts, "id_arquivo", "left").join(
        totals, "id_arquivo", "left"
    )
    return lookup_join(
        pair_counts, totals.toDF("landed_id", "landed"), ["landed_id"], "left"
    )
