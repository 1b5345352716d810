"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.runtime.actions import create_local_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that collide with the operators' internal columns or require escaping.
CLASHING_NAMES = "key _key place measures label weight copies size node block toxic quality a.b odd`name".split()

# Disable AQE partition coalescing and automatic broadcast joins to force multi-task shuffles.
FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_keyed_documents(spark, enumerate(texts))


def make_keyed_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from partial rows, padding missing trailing columns with null."""
    return create_local_df(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns with collision-prone names that operators must pass through unchanged."""
    return df.select("*", *(F.lit("theirs").alias(name) for name in CLASHING_NAMES))


def assert_clashing_columns_preserved(df: DataFrame) -> None:
    """Assert that every row retains the values added by :func:`with_clashing_columns`."""
    assert {row[name] for row in df.collect() for name in CLASHING_NAMES} == {"theirs"}


def random_words(
    rng: random.Random, count: int, alphabet: str = "abdeghiklmnoprstu"
) -> list[str]:
    """Generate random words with a very low probability of duplicates."""
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 11))) for _ in range(count)]


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}
