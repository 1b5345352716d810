"""The landing job: ingests the national CSV file from downloaded archives into bronze, once per target.

A target is a release of one domain and year. Archives are extracted to a staging directory by the tasks that
read them, so their content is read once and never shuffled. Only small status rows are compared to find
each target's first valid archive, whose complete file is then moved into place.
"""

import hashlib
import logging
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.errors import LandingError
from tallylake.operators.joins import lookup_join
from tallylake.runtime import folders
from tallylake.runtime.workspace import new_temp_path
from tallylake.sources.archives import (
    DOMAIN_KEYWORDS,
    promote_staged_files,
    stage_national_files,
)
from tallylake.sources.bronze import read_archives
from tallylake.sources.lake import Lake, layer_root, overwrite_folder, write_once

logger = logging.getLogger(__name__)

TARGET_KEY = ("dominio", "ano", "id_remessa")
FAILED_STATUSES = ("unreadable", "no_member")
STORAGE_FAILURES = ("read_failed", "write_failed")
REPORT_SCHEMA = (
    "id_arquivo bigint, dominio string, ano int, id_remessa bigint, ts_download timestamp, "
    "status string, file_name string, file_bytes bigint, file_sha256 string"
)


def land_archives(
    archives: DataFrame,
    bronze_dir: str,
    report_dir: str | None = None,
    domain_keywords: Mapping[str, str] = DOMAIN_KEYWORDS,
    repeat_report: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Land the archives and report each one's ``status``, with the name, size and SHA-256 of each landed file.

    A target's archives are considered in download order. The first with a readable national file is ``landed``,
    earlier ones are ``unreadable`` or ``no_member``, and the rest are ``skipped``. If a target already has a
    file, all its archives are skipped, so an interrupted run is safe to retry. With
    ``repeat_report``, resubmitted archives are reported with their original statuses instead.

    The report overwrites ``report_dir``, which defaults to a new directory. If an archive hits a storage error, its
    target stays empty, and the other targets are loaded before :class:`LandingError` is raised. A killed run that is
    resumed with the same ``run_id`` reuses its staging directory, so it leaves no orphaned files.
    """
    spark = archives.sparkSession
    bronze_dir = folders.qualify_path(spark, bronze_dir)
    report_dir = report_dir or new_temp_path(spark, "landing")
    staging_dir = staging_folder(bronze_dir, run_id or uuid.uuid4().hex)
    folders.make_folder(spark, staging_dir)
    try:
        # Persist statuses before moving any files, so a retried task never sees this run's own output.
        staged = stage_national_files(
            archives, bronze_dir, staging_dir, domain_keywords, open_all=repeat_report
        )
        staged = write_once(staged, f"{staging_dir}/statuses-{uuid.uuid4().hex}")
        return _write_report(
            promote_staged_files(_skip_later_archives(staged), bronze_dir), report_dir
        )
    finally:
        folders.remove_temp_folder(spark, staging_dir)


def staging_folder(bronze_dir: str, run_id: str) -> str:
    """Return a run's staging directory. The run id is hashed so it cannot resolve to any other directory."""
    return f"{layer_root(bronze_dir)}/_staging-{hashlib.sha256(run_id.encode()).hexdigest()}"


def ingest_archives_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all downloaded archives in an empty bronze layer and return one status row per archive."""
    return land_archives(
        read_archives(spark, data_dir), Lake.temporary(spark).bronze
    ).drop("ts_download")


def _skip_later_archives(staged: DataFrame) -> DataFrame:
    """Mark archives as skipped if they follow their target's first valid archive or a storage failure."""
    download_order = F.struct("ts_download", "id_arquivo")
    eligible = staged.where(F.col("status").isin("ready", *STORAGE_FAILURES))
    first_per_target = eligible.groupBy(*TARGET_KEY).agg(
        F.min(download_order).alias("first")
    )
    should_skip = F.coalesce(download_order > F.col("first"), "target_filled")
    status = F.when(should_skip, "skipped").otherwise(F.col("status"))
    return (
        lookup_join(staged, first_per_target, TARGET_KEY, "left")
        .withColumn("status", status)
        .drop("first")
    )


def _write_report(results: DataFrame, report_dir: str) -> DataFrame:
    status = F.col("status")
    file_metadata = (
        F.when(status == "landed", F.col(c)).alias(c)
        for c in ("file_name", "file_bytes", "file_sha256")
    )
    overwrite_folder(
        results.select(
            "id_arquivo", *TARGET_KEY, "ts_download", "status", *file_metadata
        ),
        report_dir,
    )
    report = results.sparkSession.read.schema(REPORT_SCHEMA).parquet(report_dir)
    failure_counts = report.agg(
        F.count_if(status.isin(*FAILED_STATUSES)),
        F.count_if(status.isin(*STORAGE_FAILURES)),
    )
    invalid_count, storage_failure_count = failure_counts.first()
    if invalid_count:
        logger.warning(
            "%d archives have no readable national file, see %s",
            invalid_count,
            report_dir,
        )
    if storage_failure_count:
        raise LandingError(
            f"{storage_failure_count} national files could not be read or written, see {report_dir}"
        )
    return report
