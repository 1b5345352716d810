"""Return on spending: relationships between wealth, spending and votes per election and office."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.domains import CANDIDATE_KEY, CANDIDATES
from tallylake.functions.amounts import ratio, has_multiple_values
from tallylake.operators.joins import lookup_join
from tallylake.operators.ranking import floor_div, with_running_totals
from tallylake.operators.wide import EXPENSES_FACT, VOTES_FACT
from tallylake.plans.inputs import read_campaigns, read_clean
from tallylake.reports.measures import (
    TOTAL_ASSETS,
    TOTAL_SPENDING,
    TOTAL_VOTES,
    campaign_aggregates,
    election_outcomes,
    campaign_rollup_aggregates,
)
from tallylake.runtime.workspace import materialize

_OFFICE_KEY = ("ano", "ds_cargo")
_MEASURES = {"assets": TOTAL_ASSETS, "spending": TOTAL_SPENDING, "votes": TOTAL_VOTES}


def correlate_measures(campaigns: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations for each pair of measures, over rows where both are non-null.

    Tied values get their average rank. Both correlations are null where a measure is constant.
    """
    measures = (
        F.col(column).cast("decimal(21,2)").alias(name)
        for name, column in _MEASURES.items()
    )
    ranked = _with_mean_ranks(materialize(campaigns.select(*_OFFICE_KEY, *measures)))

    def correlate_pair(first: str, second: str) -> Column:
        both_present = F.isnotnull(first) & F.isnotnull(second)
        x = F.when(both_present, F.col(first))
        y = F.when(both_present, F.col(second))
        return F.struct(
            F.lit(f"{first}_{second}").alias("pair"),
            F.count_if(both_present).alias("n"),
            _pearson(x, y).alias("pearson"),
            _pearson(
                F.col(f"{first}_ranks.{second}"), F.col(f"{second}_ranks.{first}")
            ).alias("spearman"),
        )

    pair_stats = F.array(
        *(correlate_pair(*pair) for pair in combinations(_MEASURES, 2))
    )
    return (
        ranked.groupBy(*_OFFICE_KEY)
        .agg(pair_stats.alias("pairs"))
        .select(*_OFFICE_KEY, F.inline("pairs"))
    )


def return_by_decile(campaigns: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute votes per thousand spent and the share of candidates elected, by spending decile.

    Deciles are computed per year and office over campaigns with positive spending. Ties fall in the same decile.
    """
    spenders = campaigns.where(F.col(TOTAL_SPENDING) > 0).join(
        election_outcomes(candidates), list(CANDIDATE_KEY)
    )
    histogram = spenders.groupBy(*_OFFICE_KEY, TOTAL_SPENDING).agg(
        *campaign_aggregates(), F.count_if("elected").alias("elected")
    )
    cumulative = with_running_totals(
        histogram, _OFFICE_KEY, [TOTAL_SPENDING], ["candidates"]
    )
    decile = floor_div(F.col("candidates_before") * 10, F.col("candidates_total")) + 1
    candidate_count, spending, votes = campaign_rollup_aggregates()
    deciles = cumulative.groupBy(*_OFFICE_KEY, decile.cast("int").alias("decile")).agg(
        candidate_count,
        F.min(TOTAL_SPENDING).alias("min_spending"),
        F.max(TOTAL_SPENDING).alias("max_spending"),
        spending,
        votes,
        F.sum("elected").alias("elected"),
    )
    return deciles.select(
        *deciles.drop("elected").columns,
        (ratio("votes", "spending") * 1000).alias("votes_per_thousand"),
        "elected",
        ratio("elected", "candidates").alias("elected_share"),
    )


def wealth_spending_votes_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report correlations between declared assets, spending and votes per election and office."""
    return correlate_measures(read_campaigns(spark, data_dir))


def return_by_spending_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the electoral return on spending for each spending decile."""
    campaigns = read_campaigns(spark, data_dir, EXPENSES_FACT, VOTES_FACT)
    return return_by_decile(campaigns, read_clean(spark, data_dir, CANDIDATES))


def _with_mean_ranks(df: DataFrame) -> DataFrame:
    """Add ``<measure>_ranks.<other>``: the measure's average rank among rows where ``<other>`` is also non-null."""
    flagged = df.withColumns({f"has_{name}": F.isnotnull(name) for name in _MEASURES})
    values = flagged.unpivot(
        [*_OFFICE_KEY, *(f"has_{name}" for name in _MEASURES)],
        list(_MEASURES),
        "measure",
        "value",
    )
    value_counts = values.dropna(subset="value").groupBy(
        *_OFFICE_KEY, "measure", "value"
    )
    value_counts = value_counts.agg(
        *(F.count_if(f"has_{name}").alias(name) for name in _MEASURES)
    )
    cumulative = with_running_totals(
        value_counts, [*_OFFICE_KEY, "measure"], ["value"], list(_MEASURES)
    )
    mean_ranks = F.struct(
        *(
            (F.col(f"{name}_before") + (F.col(name) + 1) / 2).alias(name)
            for name in _MEASURES
        )
    )
    ranks = materialize(
        cumulative.select(*_OFFICE_KEY, "measure", "value", mean_ranks.alias("ranks"))
    )
    for name in _MEASURES:
        measure_ranks = (
            ranks.where(F.col("measure") == name)
            .drop("measure")
            .toDF(*_OFFICE_KEY, name, f"{name}_ranks")
        )
        df = lookup_join(df, measure_ranks, [*_OFFICE_KEY, name], "left")
    return df


def _pearson(x: Column, y: Column) -> Column:
    """Return the Pearson correlation over rows where both values are non-null, or null if either is constant."""
    denominator = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    correlation = F.greatest(
        F.lit(-1.0), F.least(F.lit(1.0), F.regr_sxy(y, x) / denominator)
    )
    return F.when(
        has_multiple_values(x) & has_multiple_values(y) & (denominator > 0), correlation
    )
