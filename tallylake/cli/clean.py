"""Clean and validate one domain and year from bronze, and overwrite it in silver."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallylake.cli.common import add_layers, execute
from tallylake.errors import QualityError
from tallylake.operators.cleaning import clean
from tallylake.plans.silver import publish_silver
from tallylake.sources.bronze import read_bronze


def main(argv: Sequence[str] | None = None) -> int:
    """Run the clean job. Fails without writing if the year has no rows or too many null keys."""
    parser = argparse.ArgumentParser(prog="tallylake-clean", description=__doc__)
    parser.add_argument("--domain", required=True, help="dataset, such as candidatos")
    parser.add_argument("--year", required=True, type=int, help="election year")
    parser.add_argument(
        "--require_key",
        action="store_true",
        help="fail if no column identifies a candidate",
    )
    add_layers(parser, "bronze", "silver")
    return execute(parser, _clean, argv)


def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    years = [args.year]
    cleaned = {
        args.domain: clean(read_bronze(spark, args.bronze_bucket, args.domain, years))
    }
    (outcome,) = publish_silver(cleaned, args.silver_bucket, years, args.require_key)
    if outcome.failed:
        raise QualityError(str(outcome))


if __name__ == "__main__":
    sys.exit(main())
