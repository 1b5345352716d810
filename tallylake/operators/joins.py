"""Join and union helpers shared across jobs."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table using null-safe equality on the join keys.

    Use this when the keys of ``df`` may be skewed. A regular join to an aggregate reuses the aggregate's shuffle,
    which prevents adaptive query execution (AQE) from splitting a hot key. Null-safe keys give each side its own
    shuffle, so AQE can split skewed partitions or broadcast a side that turns out to be small.
    """
    key_aliases = {name: f"_other_{name}" for name in join_keys}
    join_condition = reduce(
        operator.and_,
        (F.equal_null(name, alias) for name, alias in key_aliases.items()),
    )
    return df.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that the next join does not broadcast ``df``.

    Use this for tables that grow with the input and are joined iteratively. A broadcast is first collected on
    the driver, and Spark estimates a join side from its compressed size.
    """
    return df.hint("merge")


def join_exploded(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner join without broadcasting, since Spark's size estimates ignore the rows added by ``explode``."""
    return left.join(right.hint("merge"), list(join_keys))


def union_all(dfs: Iterable[DataFrame], fill: bool = False) -> DataFrame:
    """Union one or more DataFrames by column name. With ``fill``, missing columns are allowed and set to null."""
    return reduce(lambda left, right: left.unionByName(right, fill), dfs)
