"""Run the full pipeline: land archives in bronze, build and validate silver, and publish and register the wide table."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallylake.cli.common import add_layers, execute
from tallylake.domains import CAMPAIGNS
from tallylake.errors import MissingDataError, QualityError
from tallylake.operators.wide import WideSpec
from tallylake.plans.runs import RunSettings, run_from_archives, run_from_bronze
from tallylake.sources.archives import list_downloads
from tallylake.sources.lake import Lake


def main(argv: Sequence[str] | None = None) -> int:
    """Run the pipeline. Fails if any year cannot be published; the remaining years are still published."""
    parser = argparse.ArgumentParser(prog="tallylake-run", description=__doc__)
    parser.add_argument(
        "--year",
        type=int,
        action="append",
        help="election year; all that are found by default",
    )
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--archives", help="zip files to land first, in folders <domain>/ano=<year>"
    )
    source_group.add_argument(
        "--archives_table", help="Parquet table of archives to land first"
    )
    parser.add_argument("--run_id", help="name under which a killed landing is resumed")
    parser.add_argument(
        "--report_only",
        action="store_true",
        help="report broken quality rules, and publish anyway",
    )
    parser.add_argument(
        "--zero_votes_as_one",
        action="store_true",
        help="give campaigns without votes a cost",
    )
    parser.add_argument(
        "--also",
        action="append",
        default=[],
        metavar="DOMAIN",
        help="further dataset to clean",
    )
    parser.add_argument(
        "--table", default=CAMPAIGNS, help="catalog name of the wide table"
    )
    add_layers(parser, "bronze", "silver", "gold")
    return execute(parser, _run, argv)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = Lake(args.bronze_bucket, args.silver_bucket, args.gold_bucket)
    spec = WideSpec(zero_votes_as_one=args.zero_votes_as_one)
    settings = RunSettings(spec, args.also, stop_on_broken_rules=not args.report_only)
    run_args = (lake, args.table, args.year, settings)
    if args.archives:
        archives = list_downloads(spark, args.archives, settings.domains)
        outcomes = run_from_archives(archives, *run_args, args.run_id)
    elif args.archives_table:
        outcomes = run_from_archives(
            spark.read.parquet(args.archives_table), *run_args, args.run_id
        )
    else:
        outcomes = run_from_bronze(spark, *run_args)
    if not outcomes:
        raise MissingDataError(f"No data under {lake.bronze}")
    if failed_years := [
        str(outcome.year) for outcome in outcomes if not outcome.published
    ]:
        raise QualityError(f"Not published: {', '.join(failed_years)}")


if __name__ == "__main__":
    sys.exit(main())
