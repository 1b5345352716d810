"""Tests that ranks and quantiles match an in-memory sort, even when a group spans many partitions."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallylake.operators.joins import lookup_join
from tallylake.operators.ranking import median, with_running_totals, top_k
from tallylake.operators.subtotals import aggregate_levels
from tallylake.runtime.actions import create_local_df
from tests.support import assert_rows, session_settings


@pytest.fixture(autouse=True)
def many_tasks(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="module")
def groups() -> dict[str | None, list[int]]:
    """Return skewed test data: a hot key where a third of the values are equal, a null key and small groups."""
    rng = random.Random(3)
    values = defaultdict(list, {"hot": [7] * 400, "single": [1]})
    for _ in range(1000):
        values[rng.choice(["hot"] * 12 + [None, "", "small"])].append(
            rng.randint(-300, 300)
        )
    return values


def _build_value_counts(spark, groups):
    rows = [(name, value) for name, values in groups.items() for value in values]
    return (
        create_local_df(spark, rows, "name string, value int")
        .groupBy("name", "value")
        .count()
    )


def test_running_totals_count_lower_values_per_group(spark, groups):
    totals = with_running_totals(
        _build_value_counts(spark, groups), ["name"], ["value"], ["count"]
    )
    expected = [
        (name, value, sum(other < value for other in values), len(values))
        for name, values in groups.items()
        for value in set(values)
    ]
    assert_rows(totals.select("name", "value", "count_before", "count_total"), expected)


def test_medians_are_exact(spark, groups):
    totals = with_running_totals(
        _build_value_counts(spark, groups), ["name"], ["value"], ["count"]
    )
    medians = totals.groupBy("name").agg(median("value", "count"))
    assert_rows(
        medians,
        [(name, float(statistics.median(values))) for name, values in groups.items()],
    )


@pytest.mark.parametrize("largest_cut", ["1000", "2"])
def test_top_k_matches_with_and_without_window_group_limit(spark, groups, largest_cut):
    expected = [
        (name, value, rank)
        for name, values in groups.items()
        for rank, value in enumerate(sorted(set(values), reverse=True)[:200], start=1)
    ]
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": largest_cut}
    ):
        assert_rows(
            top_k(
                _build_value_counts(spark, groups),
                ["name"],
                [F.desc("value")],
                200,
                "place",
            ).drop("count"),
            expected,
        )


def test_lookup_join_is_null_safe(spark):
    df = create_local_df(spark, [[None], [""], ["a"]], "name string")
    lookup_df = create_local_df(spark, [(None, 1), ("", 2)], "name string, value int")
    assert_rows(
        lookup_join(df, lookup_df, ["name"], "left"), [(None, 1), ("", 2), ("a", None)]
    )


def test_level_distinguishes_subtotal_from_null_group(spark):
    df = create_local_df(spark, [(1, None), (1, "a"), (2, "a")], "ano int, name string")
    totals = aggregate_levels(
        df, {"name": ["name"], "all": []}, F.count("*").alias("rows"), always=["ano"]
    )
    expected = [(1, "name", None, 1), (1, "name", "a", 1), (1, "all", None, 2)]
    expected += [(2, "name", "a", 1), (2, "all", None, 1)]
    assert_rows(totals.select("ano", "level", "name", "rows"), expected)
