"""Audits for issues masked by the wide table: conflicting candidate rows, and dropped or double-counted facts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.domains import (
    ASSETS,
    CANDIDATE_KEY,
    CANDIDATES,
    EXPENSES,
    MONEY_PREFIX,
    VOTES,
)
from tallylake.functions.amounts import EXACT_TYPE, Money, cents, sum_cents
from tallylake.operators.cleaning import clean
from tallylake.operators.joins import union_all
from tallylake.operators.wide import (
    ASSETS_FACT,
    ATTRIBUTES,
    EXPENSES_FACT,
    DEFAULT_WIDE_SPEC,
    VOTES_FACT,
    Fact,
    build_wide,
)
from tallylake.plans.inputs import read_raw_tables, read_clean
from tallylake.runtime.actions import run_concurrently
from tallylake.runtime.workspace import materialize

# The metric column used to reconcile each fact table.
MAIN_METRIC = {
    ASSETS: "vr_bem_candidato",
    EXPENSES: "vr_despesa_contratada",
    VOTES: "qt_votos_nominais",
}


def find_key_conflicts(candidates: DataFrame) -> DataFrame:
    """Return one row per duplicate key in the cleaned candidates table, listing its conflicting attributes.

    ``variants`` counts the key's distinct rows, treating null as a distinct value. ``conflicting`` is empty if all
    attributes match, as they do for the two rounds of one candidacy.
    """
    variants = (
        candidates.dropna(subset="sq_candidato")
        .groupBy(*CANDIDATE_KEY, *ATTRIBUTES)
        .count()
    )
    conflicts = (
        F.when(
            (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1),
            name,
        )
        for name in ATTRIBUTES
    )
    key_stats = variants.groupBy(*CANDIDATE_KEY).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("variants"),
        F.concat_ws(",", *conflicts).alias("conflicting"),
    )
    return key_stats.where(F.col("row_count") > 1)


def reconcile(
    campaigns: DataFrame, assets: DataFrame, expenses: DataFrame, votes: DataFrame
) -> DataFrame:
    """Classify every cleaned fact row by outcome and reconcile the counted totals with gold.

    A row's ``fate`` is the first match among ``other_round``, ``null_key``, ``orphan`` and ``counted``. A nonzero
    ``difference`` means that gold is stale or that a gold total overflowed.
    """
    facts = {ASSETS_FACT: assets, EXPENSES_FACT: expenses, VOTES_FACT: votes}
    return _reconcile_with_gold(
        {fact: _aggregate_by_candidate(fact, df) for fact, df in facts.items()},
        campaigns,
    )


def measure_duplicates(raw_df: DataFrame, metric: str) -> DataFrame:
    """Count duplicate raw rows per candidate and measure how much they inflate ``metric``.

    Rows are duplicates if all raw columns except ``ingestion_date`` match. Of n copies, n - 1 are surplus.
    """
    counts = raw_df.groupBy(*raw_df.drop("ingestion_date").columns).agg(
        F.count("*").alias("copies")
    )
    duplicates = clean(
        counts.where(F.col("copies") > 1).select(*CANDIDATE_KEY, metric, "copies"),
        exact_money=True,
    )
    surplus = F.col("copies") - 1
    value = _as_money(metric)
    return duplicates.groupBy(*CANDIDATE_KEY).agg(
        F.count("*").alias("repeated_rows"),
        F.sum(surplus).alias("surplus_rows"),
        F.max("copies").alias("most_copies"),
        Money(value.exact * surplus, value.excess * surplus)
        .sum()
        .cents()
        .alias("surplus_total"),
    )


def find_conflicting_results(votes: DataFrame) -> DataFrame:
    """Find per-candidate section results with conflicting vote counts, or more valid votes than total votes.

    The wide table sums every report for a section, so ``surplus_votes`` is a lower bound on its overcount.
    """
    section_key = [*CANDIDATE_KEY, "nr_turno", "cd_municipio", "nr_zona", "nr_secao"]
    vote_count = F.col(MAIN_METRIC[VOTES])
    results = votes.dropna(subset=[*section_key, MAIN_METRIC[VOTES]]).groupBy(
        *section_key
    )
    results = results.agg(
        F.count("*").alias("reports"),
        F.min(vote_count).alias("least_votes"),
        F.max(vote_count).alias("most_votes"),
        F.try_subtract(F.try_sum(vote_count), F.max(vote_count)).alias("surplus_votes"),
        F.count_if(F.col("qt_votos_nominais_validos") > vote_count).alias(
            "impossible_reports"
        ),
    )
    return results.where(
        (F.col("least_votes") < F.col("most_votes")) | (F.col("impossible_reports") > 0)
    )


def candidate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate candidate keys and the attribute conflicts that deduplication resolves silently."""
    return find_key_conflicts(read_clean(spark, data_dir, CANDIDATES))


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile fact rows as counted in gold or dropped due to the round filter, a null key or an unknown candidate."""

    def aggregate_fact(fact: Fact) -> tuple[Fact, DataFrame]:
        return fact, materialize(
            _aggregate_by_candidate(fact, read_clean(spark, data_dir, fact.domain))
        )

    # Reuse these aggregates to build the wide table, so each fact table is scanned only once.
    aggregates = dict(run_concurrently(spark, aggregate_fact, DEFAULT_WIDE_SPEC.facts))
    in_round = {fact.domain: df.where("in_round") for fact, df in aggregates.items()}
    return _reconcile_with_gold(
        aggregates,
        build_wide({CANDIDATES: read_clean(spark, data_dir, CANDIDATES), **in_round}),
    )


def repeated_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much exact duplicates in assets, expenses and votes inflate each candidate's totals."""
    return union_all(
        measure_duplicates(raw_df, MAIN_METRIC[domain]).select(
            F.lit(domain).alias("dominio"), "*"
        )
        for domain, raw_df in read_raw_tables(spark, data_dir, MAIN_METRIC).items()
    )


def section_result_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report polling sections with inconsistent vote counts."""
    return find_conflicting_results(read_clean(spark, data_dir, VOTES))


def _as_money(metric: str) -> Money:
    """Wrap a metric as ``Money``, so counts and amounts can share the same output columns."""
    if metric.startswith(MONEY_PREFIX):
        return Money.of(metric)
    return Money(F.col(metric).cast(EXACT_TYPE), F.lit(0.0))


def _aggregate_by_candidate(fact: Fact, df: DataFrame) -> DataFrame:
    """Count rows and sum the main metric per candidate, split by whether they belong to the counted round."""
    metric = MAIN_METRIC[fact.domain]
    in_round = F.coalesce(fact.counts(df), F.lit(False))
    return df.groupBy(*CANDIDATE_KEY, in_round.alias("in_round")).agg(
        F.count("*").alias("rows"), *_as_money(metric).sum().named(metric)
    )


def _reconcile_with_gold(
    aggregates: Mapping[Fact, DataFrame], campaigns: DataFrame
) -> DataFrame:
    fact_totals = union_all(
        df.select(
            *CANDIDATE_KEY,
            "in_round",
            "rows",
            *Money.of(MAIN_METRIC[fact.domain]).named("amount"),
        ).withColumn("dominio", F.lit(fact.domain))
        for fact, df in aggregates.items()
    )
    registered_keys = campaigns.select(*CANDIDATE_KEY, F.lit(True).alias("registered"))
    outcome = (
        F.when(~F.col("in_round"), "other_round")
        .when(F.isnull("sq_candidato"), "null_key")
        .when(F.isnull("registered"), "orphan")
        .otherwise("counted")
    )
    outcome_totals = (
        fact_totals.join(registered_keys, list(CANDIDATE_KEY), "left")
        .groupBy("ano", "dominio", outcome.alias("fate"))
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("sq_candidato").alias("distinct_keys"),
            Money.of("amount").sum().cents().alias("total"),
        )
    )
    gold_totals = campaigns.groupBy("ano").agg(
        *(
            sum_cents(
                F.col(f"total_{MAIN_METRIC[fact.domain]}").cast(EXACT_TYPE)
            ).alias(fact.domain)
            for fact in aggregates
        )
    )
    gold_totals = gold_totals.unpivot("ano", None, "dominio", "gold_total").withColumn(
        "fate", F.lit("counted")
    )
    comparison = outcome_totals.join(gold_totals, ["ano", "dominio", "fate"], "left")
    return comparison.withColumn(
        "difference", cents(F.col("total") - F.col("gold_total"))
    )
