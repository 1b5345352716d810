"""Analysis inputs loaded directly from a directory of raw tables and cleaned on read."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tallylake.domains import bronze_schema
from tallylake.operators.cleaning import clean
from tallylake.operators.wide import DEFAULT_WIDE_SPEC, Fact, WideSpec, build_wide
from tallylake.runtime.actions import run_concurrently
from tallylake.sources.bronze import read_raw


def read_raw_tables(
    spark: SparkSession, data_dir: str, domains: Iterable[str]
) -> dict[str, DataFrame]:
    """Read raw tables keyed by domain, each with its source schema."""
    return dict(
        run_concurrently(
            spark, lambda domain: (domain, read_raw(spark, data_dir, domain)), domains
        )
    )


def read_clean(
    spark: SparkSession, data_dir: str, domain: str, exact_money: bool = True
) -> DataFrame:
    """Read and clean a domain's rows for all years, with exact amounts by default."""
    return clean(
        read_raw(spark, data_dir, domain, bronze_schema(domain)),
        exact_money=exact_money,
    )


def read_campaigns(
    spark: SparkSession, data_dir: str, *facts: Fact, zero_votes_as_one: bool = False
) -> DataFrame:
    """Build the wide table without publishing it, using the default facts if none are given."""
    spec = WideSpec(
        facts or DEFAULT_WIDE_SPEC.facts, zero_votes_as_one=zero_votes_as_one
    )
    return build_wide(
        {domain: read_clean(spark, data_dir, domain) for domain in spec.domains}, spec
    )
