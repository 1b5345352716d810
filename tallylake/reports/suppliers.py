"""Reports on campaign suppliers."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.domains import CANDIDATE_KEY, EXPENSES
from tallylake.functions.amounts import Money, ratio
from tallylake.operators.joins import lookup_join
from tallylake.operators.ranking import top_k
from tallylake.operators.similar_sets import SimilarityThreshold, find_similar_pairs
from tallylake.operators.subtotals import aggregate_levels
from tallylake.plans.inputs import read_clean
from tallylake.runtime.workspace import materialize

_SUPPLIER = "nr_cpf_cnpj_fornecedor"

# Minimum supplier overlap for flagging two campaigns as a possible joint operation.
JOINT_OPERATION_THRESHOLD = SimilarityThreshold(
    min_shared=6, min_jaccard=Fraction(3, 10)
)


def rank_suppliers(expenses: DataFrame, places: int = 10) -> DataFrame:
    """Rank the top suppliers per year and category, with their most common name, candidate count and market share.

    Suppliers are identified by tax number because name spellings vary. They are ranked by the sum of positive
    amounts, and ties are broken by the lowest tax number.
    """
    market_key = ["ano", "ds_origem_despesa"]
    supplier_key = [*market_key, _SUPPLIER]
    amount = Money.of("vr_despesa_contratada")
    sales = Money.of("sales")
    valid_expenses = expenses.dropna(subset=_SUPPLIER).where(amount.is_positive)
    supplier_totals = valid_expenses.groupBy(*supplier_key).agg(
        *amount.sum().named("sales")
    )
    market_totals = supplier_totals.groupBy(*market_key).agg(
        sales.sum().size.alias("market_sales")
    )
    ranked = top_k(
        supplier_totals, market_key, [sales.order.desc(), _SUPPLIER], places, "position"
    )
    ranked = materialize(lookup_join(ranked, market_totals, market_key))

    # Count name variants and candidates for the top suppliers only.
    grouping_sets = {"spelling": ["nm_fornecedor"], "customer": ["sq_candidato"]}
    top_supplier_expenses = lookup_join(
        valid_expenses, ranked, supplier_key, "left_semi"
    )
    counts = aggregate_levels(
        top_supplier_expenses,
        grouping_sets,
        F.count("*").alias("rows"),
        always=supplier_key,
    )
    variant = F.when(
        F.isnotnull("nm_fornecedor"), F.struct(-F.col("rows"), "nm_fornecedor")
    )
    stats = counts.groupBy(*supplier_key).agg(
        F.min(variant).alias("usual"), F.count("sq_candidato").alias("candidates")
    )
    return lookup_join(ranked, stats, supplier_key).select(
        *market_key,
        "position",
        _SUPPLIER,
        "usual.nm_fornecedor",
        sales.cents().alias("amount"),
        "candidates",
        ratio(sales.size, "market_sales").alias("market_share"),
    )


def pair_campaigns(
    expenses: DataFrame, similarity: SimilarityThreshold = JOINT_OPERATION_THRESHOLD
) -> DataFrame:
    """Find all pairs of campaigns in the same year with similar supplier sets.

    ``shared`` is the intersection size, and ``jaccard`` is that size divided by the union size. High-frequency
    suppliers are not filtered out, and every pair that meets ``similarity`` is returned.
    """
    campaign_suppliers = (
        expenses.select(*CANDIDATE_KEY, _SUPPLIER)
        .dropna()
        .toDF("scope", "owner", "item")
    )
    pairs = find_similar_pairs(campaign_suppliers, similarity)
    pairs = pairs.toDF(
        "ano", "candidate_a", "candidate_b", "suppliers_a", "suppliers_b", "shared"
    )
    return pairs.withColumn(
        "jaccard",
        ratio("shared", F.col("suppliers_a") + F.col("suppliers_b") - F.col("shared")),
    )


def find_frequent_suppliers(expenses: DataFrame, share: float = 0.005) -> DataFrame:
    """Find suppliers on at least ``share`` of a year's rows, using one frequent-items sketch per year and task.

    The sketch's error is under 10% of ``share``, and the cutoff is lowered by that margin. There are therefore no
    false negatives, and no supplier below 80% of ``share`` is reported.
    """
    cutoff = share * 0.9
    k = math.ceil(2 / share)
    max_items_tracked = math.ceil(40 / share)
    sketch = F.call_function(
        "approx_top_k", F.col(_SUPPLIER), F.lit(k), F.lit(max_items_tracked)
    )
    by_year = (
        expenses.dropna(subset=_SUPPLIER)
        .groupBy("ano")
        .agg(sketch.alias("top"), F.count("*").alias("year_rows"))
    )
    estimates = by_year.select(
        "ano", F.inline("top").alias(_SUPPLIER, "estimated_rows"), "year_rows"
    )
    return estimates.where(F.col("estimated_rows") >= F.col("year_rows") * cutoff)


def top_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten highest-paid suppliers per election and expense category."""
    return rank_suppliers(read_clean(spark, data_dir, EXPENSES))


def shared_supplier_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairs of campaigns with high supplier overlap, a sign of joint operation."""
    return pair_campaigns(read_clean(spark, data_dir, EXPENSES))


def approx_frequent_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report suppliers estimated to appear on at least 0.5% of an election's expense records."""
    return find_frequent_suppliers(read_clean(spark, data_dir, EXPENSES))
