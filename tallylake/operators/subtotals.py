"""Aggregation at several named levels in one pass, using grouping sets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_levels(
    df: DataFrame,
    levels: Mapping[str, Sequence[str]],
    *aggregates: Column,
    always: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by each level's columns plus the ``always`` columns, labeling each row with its ``level``.

    Columns that a level does not group by are null, so use ``level`` to distinguish a subtotal from a group
    whose key is null in the data.
    """
    group_cols = list(
        dict.fromkeys(name for level_cols in levels.values() for name in level_cols)
    )
    label_exprs = []
    for label, level_cols in levels.items():
        bitmask = "".join(
            "0" if name in (*level_cols, *always) else "1"
            for name in (*group_cols, *always)
        )
        label_exprs.append(F.when(F.grouping_id() == int(bitmask, 2), label))
    grouping_sets = [[*level_cols, *always] for level_cols in levels.values()]
    return df.groupingSets(grouping_sets, *group_cols, *always).agg(
        F.coalesce(*label_exprs).alias("level"), *aggregates
    )
