"""Extract the national CSV file from a folder of downloaded zip archives and land it in bronze."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallylake.cli.common import add_layers, execute
from tallylake.errors import MissingDataError
from tallylake.plans.landing import FAILED_STATUSES, land_archives
from tallylake.sources.archives import list_archives


def main(argv: Sequence[str] | None = None) -> int:
    """Run the landing job. Fails if the release is still missing from bronze afterwards."""
    parser = argparse.ArgumentParser(prog="tallylake-land", description=__doc__)
    parser.add_argument(
        "--archives",
        required=True,
        help="zip file, or folder of downloads of one release",
    )
    parser.add_argument("--domain", required=True, help="dataset, such as candidatos")
    parser.add_argument("--year", required=True, type=int, help="election year")
    parser.add_argument(
        "--release",
        type=int,
        default=0,
        help="number of the release, if a year has several",
    )
    add_layers(parser, "bronze")
    return execute(parser, _land, argv)


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    archives = list_archives(spark, args.archives, args.domain, args.year, args.release)
    report = land_archives(archives, args.bronze_bucket)
    if report.where(~F.col("status").isin(*FAILED_STATUSES)).isEmpty():
        raise MissingDataError(
            f"No archive in {args.archives} has a readable national file"
        )


if __name__ == "__main__":
    sys.exit(main())
