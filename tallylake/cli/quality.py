"""Check one ingestion date in silver for negative amounts and missing names."""

import argparse
import datetime
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallylake.audits.deliveries import enforce_delivery
from tallylake.cli.common import add_layers, execute


def main(argv: Sequence[str] | None = None) -> int:
    """Run the quality checks. Fails on any rule violation, or if the delivery is missing or unreadable."""
    parser = argparse.ArgumentParser(prog="tallylake-quality", description=__doc__)
    parser.add_argument(
        "--date",
        required=True,
        type=datetime.date.fromisoformat,
        help="day of arrival, YYYY-MM-DD",
    )
    parser.add_argument(
        "--domain", action="append", default=[], help="dataset to check; all by default"
    )
    add_layers(parser, "silver")
    return execute(parser, _check, argv)


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    enforce_delivery(spark, args.silver_bucket, args.date, args.domain)


if __name__ == "__main__":
    sys.exit(main())
