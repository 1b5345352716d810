"""Build one year of the wide table from silver, and overwrite it in gold."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallylake.cli.common import add_layers, execute
from tallylake.operators.wide import WideSpec
from tallylake.plans.gold import publish_gold, register_gold


def main(argv: Sequence[str] | None = None) -> int:
    """Run the gold job. Fails if the year has no candidates; missing fact tables are skipped with a warning."""
    parser = argparse.ArgumentParser(prog="tallylake-gold", description=__doc__)
    parser.add_argument("--year", required=True, type=int, help="election year")
    parser.add_argument(
        "--zero_votes_as_one",
        action="store_true",
        help="give campaigns without votes a cost",
    )
    parser.add_argument("--table", help="catalog name to register the wide table under")
    add_layers(parser, "silver", "gold")
    return execute(parser, _build, argv)


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    spec = WideSpec(zero_votes_as_one=args.zero_votes_as_one)
    publish_gold(spark, args.silver_bucket, args.gold_bucket, [args.year], spec)
    if args.table:
        register_gold(spark, args.gold_bucket, args.table)


if __name__ == "__main__":
    sys.exit(main())
