"""Ranks, running totals and exact quantiles within groups of any size.

A window over a whole group sorts it in a single task. To avoid that, rows are range-partitioned into slices
of roughly equal size. Each slice is summed independently, then offset by the totals of the preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.runtime.workspace import materialize


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    weight_cols: Sequence[str],
) -> DataFrame:
    """Add each weight's exclusive running sum (``<weight>_before``) and group total (``<weight>_total``).

    Rows must be unique on ``group_cols`` and ``order_cols``. Pre-aggregate repeated values into counts,
    which also reduces a heavily skewed value to a single row.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "_slice", F.spark_partition_id()
    )
    # Struct equality is null-safe for its fields, so the window and the join can share one shuffle.
    sliced = materialize(partitioned).withColumn("_group", F.struct(*group_cols))
    slice_key = ["_slice", "_group"]

    group_window = Window.partitionBy("_group")
    preceding_slices = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy(*slice_key)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sliced.groupBy(*slice_key).agg(
        *(
            F.sum(F.sum(name)).over(preceding_slices).alias(f"_{name}_offset")
            for name in weight_cols
        ),
        *(
            F.sum(F.sum(name)).over(group_window).alias(f"{name}_total")
            for name in weight_cols
        ),
    )
    local_sums = sliced.withColumns(
        {f"{name}_before": F.sum(name).over(preceding_rows) for name in weight_cols}
    )
    sum_exprs = {
        f"{name}_before": F.zeroifnull(f"{name}_before")
        + F.zeroifnull(f"_{name}_offset")
        for name in weight_cols
    }
    return (
        local_sums.join(offsets, slice_key)
        .withColumns(sum_exprs)
        .drop(*slice_key, *(f"_{name}_offset" for name in weight_cols))
    )


def numbered(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_cols`` must break all ties."""
    running_counts = with_running_totals(
        df.withColumn("_rows", F.lit(1)), group_cols, order_cols, ["_rows"]
    )
    return running_counts.select(
        *df.columns, (F.col("_rows_before") + 1).alias(output_col)
    )


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    k: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1. ``order_cols`` must break all ties.

    If ``k`` is within the window group limit threshold, Spark limits each task to ``k`` rows per group before the shuffle.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            output_col,
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols)),
        )
    else:
        ranked = numbered(df, group_cols, order_cols, output_col)
    return ranked.where(F.col(output_col) <= k).withColumn(
        output_col, F.col(output_col).cast("int")
    )


def value_at(position: Column, value_col: str, weight_col: str) -> Column:
    """Aggregate value counts from :func:`with_running_totals` to the value at a 1-based position."""
    preceding_count = F.col(f"{weight_col}_before")
    return F.max(
        F.when(
            (preceding_count < position)
            & (position <= preceding_count + F.col(weight_col)),
            F.col(value_col),
        )
    )


def median(value_col: str, weight_col: str) -> Column:
    """Aggregate value counts from :func:`with_running_totals` to their exact median, as a double."""
    count = F.col(f"{weight_col}_total")
    lower, upper = (
        value_at(ceil_div(position, 2), value_col, weight_col)
        for position in (count, count + 1)
    )
    return (lower + upper).cast("double") / 2


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact quotient of two non-negative numbers, rounded down."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact quotient of two non-negative numbers, rounded up."""
    return floor_div(dividend, divisor) + (dividend % divisor != 0).cast("int")
