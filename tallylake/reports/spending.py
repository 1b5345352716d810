"""Expense audit reports: spending limit breaches, outliers, price benchmarks and a stratified sample."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.domains import CANDIDATE_KEY, CANDIDATES, EXPENSES
from tallylake.functions.amounts import Money
from tallylake.functions.parsing import parse_day
from tallylake.operators.cleaning import as_double
from tallylake.operators.joins import lookup_join
from tallylake.operators.ranking import ceil_div, with_running_totals, top_k, value_at
from tallylake.plans.inputs import read_clean
from tallylake.runtime.workspace import materialize

_AMOUNT = "vr_despesa_contratada"
_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def find_breaches(expenses: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find campaigns over their highest declared limit, and the first date cumulative spending exceeded it.

    Undated expenses count towards ``spending``, so ``crossed_on`` is null if dated ones stay within the limit.
    """
    declared_limit, limit, spent = map(
        Money.of, ("vr_despesa_max_campanha", "limit", "spent")
    )
    max_limit = Money.from_order(F.max(declared_limit.order))
    limits = (
        candidates.where(declared_limit.is_positive)
        .groupBy(*CANDIDATE_KEY)
        .agg(*max_limit.named("limit"))
    )
    by_day = expenses.groupBy(*CANDIDATE_KEY, parse_day("dt_despesa").alias("day"))
    # The window runs over daily totals. Null dates sort last, so undated expenses never affect the breach date.
    running_total = spent.sum(
        Window.partitionBy(*CANDIDATE_KEY).orderBy(F.asc_nulls_last("day"))
    )
    breach_date = F.min(F.when(Money.of("so_far").minus(limit).size > 0, F.col("day")))
    totals = (
        by_day.agg(*Money.of(_AMOUNT).sum().named("spent"))
        .select("*", *running_total.named("so_far"))
        .join(limits, list(CANDIDATE_KEY))
        .groupBy(*limits.columns)
        .agg(*spent.sum().named("spent"), breach_date.alias("crossed_on"))
    )
    return totals.where(spent.minus(limit).size > 0).select(
        *CANDIDATE_KEY,
        limit.cents().alias("spending_limit"),
        spent.cents().alias("spending"),
        spent.minus(limit).cents().alias("excess"),
        "crossed_on",
    )


def find_outliers(expenses: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Find expenses above their peer group's upper Tukey fence, ``Q3 + iqr_multiplier * IQR``.

    Quartiles are exact and computed over the positive expenses of the same year, state and category.
    """
    group_key = ["ano", "sg_uf", "ds_origem_despesa"]
    amount, q1, q3 = map(Money.of, (_AMOUNT, "q1", "q3"))
    amount_counts = (
        expenses.where(amount.is_positive)
        .groupBy(*group_key, amount.order.alias("amount"))
        .count()
    )
    size = F.col("count_total")
    quartiles = (
        with_running_totals(amount_counts, group_key, ["amount"], ["count"])
        .groupBy(*group_key)
        .agg(
            *Money.from_order(value_at(ceil_div(size, 4), "amount", "count")).named(
                "q1"
            ),
            *Money.from_order(value_at(ceil_div(size * 3, 4), "amount", "count")).named(
                "q3"
            ),
            F.max(size).alias("group_rows"),
        )
    )
    iqr = q3.minus(q1)
    amount_over_fence = amount.minus(q3).minus(
        Money(iqr.exact * iqr_multiplier, iqr.excess * iqr_multiplier)
    )
    outliers = lookup_join(expenses, materialize(quartiles), group_key).where(
        amount_over_fence.size > 0
    )
    return outliers.select(
        *group_key,
        "sq_despesa",
        "sq_candidato",
        amount.cents().alias("amount"),
        q1.cents().alias("q1"),
        q3.cents().alias("q3"),
        "group_rows",
    )


def estimate_percentiles(expenses: DataFrame) -> DataFrame:
    """Compute the exact minimum and maximum and approximate percentiles of amounts per year and category."""
    amount = as_double(expenses, _AMOUNT)
    category_stats = expenses.groupBy("ano", "ds_origem_despesa").agg(
        F.count(amount).alias("expenses"),
        F.min(amount).alias("min_amount"),
        F.percentile_approx(
            amount, list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
        ).alias("percentiles"),
        F.max(amount).alias("max_amount"),
    )
    percentiles = (
        F.col("percentiles")[index].alias(name)
        for index, name in enumerate(_PERCENTILES)
    )
    return category_stats.where(F.col("expenses") > 0).select(
        "ano", "ds_origem_despesa", "expenses", "min_amount", *percentiles, "max_amount"
    )


def draw_sample(expenses: DataFrame, size: int = 50, seed: int = 0) -> DataFrame:
    """Draw a stratified sample of up to ``size`` expense IDs per year and state, with amounts and sampling weights.

    The IDs with the smallest hashes are selected, so sampling is uniform per stratum and independent of row order.
    """
    stratum_key = ["ano", "sg_uf"]
    expense_key = [*stratum_key, "sq_despesa"]
    expense_ids = expenses.dropna(subset="sq_despesa").select(*expense_key).distinct()
    stratum_sizes = expense_ids.groupBy(*stratum_key).agg(
        F.count("*").alias("stratum_size")
    )
    sampled_ids = top_k(
        expense_ids,
        stratum_key,
        [F.xxhash64(F.lit(seed), *expense_key), "sq_despesa"],
        size,
        "draw",
    )
    sampled = lookup_join(
        expenses,
        materialize(lookup_join(sampled_ids, stratum_sizes, stratum_key)),
        expense_key,
    )
    stratum_size = F.max("stratum_size")
    return sampled.groupBy(*expense_key).agg(
        Money.of(_AMOUNT).sum().cents().alias("amount"),
        stratum_size.alias("stratum_size"),
        (stratum_size / F.least(stratum_size, F.lit(size))).alias("weight"),
    )


def spending_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report campaigns that exceeded their legal spending limit, with the date of the breach."""
    return find_breaches(
        read_clean(spark, data_dir, EXPENSES), read_clean(spark, data_dir, CANDIDATES)
    )


def expense_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report expenses that are high outliers for their category, state and election."""
    return find_outliers(read_clean(spark, data_dir, EXPENSES))


def approx_expense_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report price benchmarks per expense category: approximate median, 90th and 99th percentiles."""
    return estimate_percentiles(
        read_clean(spark, data_dir, EXPENSES, exact_money=False)
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of expenses from every state and election for manual review."""
    return draw_sample(read_clean(spark, data_dir, EXPENSES))
