"""Compact small files in silver without changing the data."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallylake.cli.common import add_layers, execute
from tallylake.errors import MissingDataError
from tallylake.plans.compaction import TARGET_BYTES, compact_silver
from tallylake.sources.lake import list_domains, table_path


def main(argv: Sequence[str] | None = None) -> int:
    """Run the compaction job. Fails if no domain is specified and silver is empty."""
    parser = argparse.ArgumentParser(prog="tallylake-compact", description=__doc__)
    parser.add_argument(
        "--domain",
        action="append",
        default=[],
        help="dataset to compact; all by default",
    )
    parser.add_argument(
        "--target_bytes",
        type=int,
        default=TARGET_BYTES,
        help="size of a file to aim for",
    )
    add_layers(parser, "silver")
    return execute(parser, _compact, argv)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    silver_path = args.silver_bucket
    if not (domains := args.domain or list_domains(spark, silver_path)):
        raise MissingDataError(f"No data under {silver_path}")
    for domain in domains:
        compact_silver(spark, table_path(silver_path, domain), args.target_bytes)


if __name__ == "__main__":
    sys.exit(main())
