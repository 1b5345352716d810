"""Rank campaigns for audit by how far their finances and votes deviate from those of their peers.

Peers are the campaigns for the same office in the same election. Each signal is converted to a robust z-score
around the peer median, so outliers do not mask each other and an auditor can see which signal raised a score.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.domains import (
    ASSETS,
    CANDIDATE_KEY,
    CANDIDATES,
    EXPENSES,
    RECEIPTS,
    VOTES,
)
from tallylake.functions.amounts import Money, ratio
from tallylake.operators.joins import lookup_join
from tallylake.operators.ranking import (
    ceil_div,
    numbered,
    with_running_totals,
    value_at,
)
from tallylake.operators.wide import (
    ASSETS_FACT,
    RECEIPTS_FACT,
    VOTES_FACT,
    build_candidate_dimension,
    preaggregate_fact,
)
from tallylake.plans.inputs import read_clean
from tallylake.reports.measures import log_scale
from tallylake.runtime.workspace import materialize

_PEER_GROUP_KEY = ("ano", "ds_cargo")

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Lower bound on the log-scale spread, so small deviations are not inflated in low-variance peer groups.
_MIN_SPREAD = 0.25


def score_campaigns(
    candidates: DataFrame,
    assets: DataFrame,
    expenses: DataFrame,
    votes: DataFrame,
    receipts: DataFrame,
) -> DataFrame:
    """Compute anomaly scores from cleaned tables, returning one row per registered candidate.

    ``anomaly_score`` is the L2 norm of the campaign's z-scores. ``main_signal`` names the signal with the largest
    absolute z-score, and ``main_deviation`` is its signed z-score. ``audit_rank`` ranks campaigns within a year.
    """
    signals = _signals()
    campaigns = _compute_totals(candidates, assets, expenses, votes, receipts)
    campaigns = materialize(campaigns.withColumn("signals", F.array(*signals.values())))

    def compute_z_score(value: Column, index: Column) -> Column:
        baseline = F.try_element_at("norms", index)
        return F.zeroifnull((value - baseline["median"]) / baseline["spread"])

    joined = lookup_join(
        campaigns,
        materialize(_compute_peer_baselines(campaigns)),
        _PEER_GROUP_KEY,
        "left",
    )
    joined = joined.withColumn("deviations", F.transform("signals", compute_z_score))
    abs_deviations = F.transform("deviations", lambda value: F.abs(value))
    main_index = F.array_position(abs_deviations, F.array_max(abs_deviations)).cast(
        "int"
    )
    score = F.aggregate(
        "deviations", F.lit(0.0), lambda acc, value: acc + value * value, F.sqrt
    )
    scored = joined.select(
        *campaigns.drop("signals").columns,
        score.alias("anomaly_score"),
        F.when(score > 0, F.element_at(F.lit(list(signals)), main_index)).alias(
            "main_signal"
        ),
        F.element_at("deviations", main_index).alias("main_deviation"),
    )
    return numbered(
        scored, ["ano"], [F.desc("anomaly_score"), "sq_candidato"], "audit_rank"
    )


def campaign_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every campaign by how unusual its assets, receipts, suppliers, spending and votes are."""
    domains = (CANDIDATES, ASSETS, EXPENSES, VOTES, RECEIPTS)
    return score_campaigns(*(read_clean(spark, data_dir, domain) for domain in domains))


def _signals() -> dict[str, Column]:
    """Return the signals to compare across peers. Uninformative values, such as a ratio of two zeros, are null."""

    def log_ratio(dividend: str, divisor: str) -> Column:
        return F.when(
            F.greatest(dividend, divisor) > 0, log_scale(dividend) - log_scale(divisor)
        )

    has_spending = F.col("spending") > 0
    return {
        "assets": F.when(F.col("assets") > 0, log_scale("assets")),
        "spending": F.when(has_spending, log_scale("spending")),
        "spending_to_receipts": log_ratio("spending", "receipts"),
        "spending_per_vote": F.when(has_spending, log_ratio("spending", "votes")),
        "spending_per_supplier": F.when(
            has_spending, log_ratio("spending", "suppliers")
        ),
        "top_supplier_share": F.col("top_supplier_share"),
    }


def _compute_totals(
    candidates: DataFrame,
    assets: DataFrame,
    expenses: DataFrame,
    votes: DataFrame,
    receipts: DataFrame,
) -> DataFrame:
    """Compute campaign totals in wider types than the gold layer, since totals that overflow there need auditing."""
    supplier_col = "nr_cpf_cnpj_fornecedor"
    paid = Money.of("paid")
    payments = expenses.groupBy(*CANDIDATE_KEY, supplier_col).agg(
        *Money.of("vr_despesa_contratada").sum().named("paid")
    )
    supplier_amount = F.when(F.isnotnull(supplier_col) & (paid.size > 0), paid.size)
    expense_totals = payments.groupBy(*CANDIDATE_KEY).agg(
        *paid.sum().named("paid"),
        F.count(supplier_col).alias("suppliers"),
        ratio(
            F.max(supplier_amount), paid.only(supplier_amount.isNotNull()).sum().size
        ).alias("top_supplier_share"),
    )
    joined = build_candidate_dimension(candidates.dropna(subset="sq_candidato"))
    facts = ((assets, ASSETS_FACT), (votes, VOTES_FACT), (receipts, RECEIPTS_FACT))
    for totals in (
        expense_totals,
        *(preaggregate_fact(df, fact) for df, fact in facts),
    ):
        joined = joined.join(totals, list(CANDIDATE_KEY), "left")
    return joined.select(
        *CANDIDATE_KEY,
        "nm_candidato",
        "sg_uf",
        "ds_cargo",
        Money.of("vr_bem_candidato").cents().alias("assets"),
        Money.of("vr_receita").cents().alias("receipts"),
        Money.of("paid").cents().alias("spending"),
        F.zeroifnull("qt_votos_nominais").alias("votes"),
        F.zeroifnull("suppliers").alias("suppliers"),
        "top_supplier_share",
    )


def _compute_peer_baselines(campaigns: DataFrame) -> DataFrame:
    """Compute ``norms`` per peer group: each signal's median and spread, from values rounded to two decimals."""
    keys = [*_PEER_GROUP_KEY, "signal"]
    values = campaigns.select(
        *_PEER_GROUP_KEY, F.posexplode("signals").alias("signal", "value")
    ).dropna(subset="value")
    histogram = values.groupBy(*keys, F.round("value", 2).alias("value")).count()
    q1, q2, q3 = (
        value_at(ceil_div(F.col("count_total") * quartile, 4), "value", "count")
        for quartile in (1, 2, 3)
    )
    baseline = F.struct(
        q2.alias("median"),
        F.greatest((q3 - q1) / _NORMAL_IQR, F.lit(_MIN_SPREAD)).alias("spread"),
    )
    baselines = (
        with_running_totals(histogram, keys, ["value"], ["count"])
        .groupBy(*keys)
        .agg(baseline.alias("norm"))
    )
    return baselines.groupBy(*_PEER_GROUP_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("signal", "norm"))).alias("norms")
    )
