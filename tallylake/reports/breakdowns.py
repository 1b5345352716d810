"""Spending and votes aggregated by location, party, alliance, gender and race."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.domains import ALLIANCES, CONTEST_KEY
from tallylake.functions.amounts import ratio, sum_cents
from tallylake.operators.ranking import median, with_running_totals
from tallylake.operators.subtotals import aggregate_levels
from tallylake.operators.wide import EXPENSES_FACT, VOTES_FACT
from tallylake.plans.inputs import read_campaigns, read_clean
from tallylake.reports.measures import (
    COST_PER_VOTE,
    TOTAL_ASSETS,
    campaign_aggregates,
    campaign_rollup_aggregates,
)
from tallylake.runtime.actions import collect_years
from tallylake.runtime.workspace import materialize


def totals_by_place(campaigns: DataFrame) -> DataFrame:
    """Compute totals, pooled cost and exact median cost per vote by contest, by state, by year and overall.

    ``pooled_cost`` divides a group's spending by its votes, so large campaigns dominate. ``median_cost`` reflects the
    typical campaign. Campaigns are pre-aggregated by distinct cost to avoid sorting them all at any level.
    """
    levels = {
        "contest": CONTEST_KEY,
        "state": ("ano", "sg_uf"),
        "year": ("ano",),
        "all": (),
    }
    group_cols = ["level", *CONTEST_KEY]
    totals_by_cost = aggregate_levels(
        campaigns,
        levels,
        *campaign_aggregates(),
        F.sum(TOTAL_ASSETS).alias("assets"),
        F.count(COST_PER_VOTE).alias("costed"),
        always=[COST_PER_VOTE],
    )
    cumulative = with_running_totals(
        totals_by_cost, group_cols, [COST_PER_VOTE], ["costed"]
    )
    totals = cumulative.groupBy(*group_cols).agg(
        *campaign_rollup_aggregates(),
        sum_cents("assets").alias("assets"),
        median(COST_PER_VOTE, "costed").alias("median_cost"),
    )
    pooled_cost = ratio("spending", "votes").alias("pooled_cost")
    return totals.select(
        *group_cols,
        "candidates",
        "assets",
        "spending",
        "votes",
        pooled_cost,
        "median_cost",
    )


def totals_by_gender_and_race(campaigns: DataFrame) -> DataFrame:
    """Compute yearly totals, shares and exact median assets by gender, by race, by both and overall."""
    levels = {
        "both": ("ds_genero", "ds_cor_raca"),
        "gender": ("ds_genero",),
        "race": ("ds_cor_raca",),
        "all": (),
    }
    group_cols = ["ano", "level", "ds_genero", "ds_cor_raca"]
    totals_by_assets = aggregate_levels(
        campaigns,
        levels,
        *campaign_aggregates(),
        F.count(TOTAL_ASSETS).alias("valued"),
        always=["ano", TOTAL_ASSETS],
    )
    cumulative = with_running_totals(
        totals_by_assets, group_cols, [TOTAL_ASSETS], ["valued"]
    )
    totals = cumulative.groupBy(*group_cols).agg(
        *campaign_rollup_aggregates(),
        median(TOTAL_ASSETS, "valued").alias("median_assets"),
    )
    year_window = Window.partitionBy("ano", "level")
    return totals.withColumns(
        {
            "candidate_share": ratio(
                "candidates", F.sum("candidates").over(year_window)
            ),
            "spending_share": ratio("spending", F.sum("spending").over(year_window)),
            "cost_per_vote": ratio("spending", "votes"),
        }
    )


def compare_parties(campaigns: DataFrame) -> DataFrame:
    """Compute each party's share of spending and votes per office, and its vote share in the previous election.

    ``previous_vote_share`` is null if the party did not contest the office in the immediately preceding election.
    """
    party_totals = materialize(
        campaigns.groupBy("ano", "ds_cargo", "sg_partido").agg(*campaign_aggregates())
    )
    office_window = Window.partitionBy("ano", "ds_cargo")
    shares = party_totals.withColumns(
        {
            "spending_share": ratio("spending", F.sum("spending").over(office_window)),
            "vote_share": ratio(
                "votes", F.sum(F.col("votes").cast("decimal(20,0)")).over(office_window)
            ),
            "cost_per_vote": ratio("spending", "votes"),
        }
    )
    election_index = F.array_position(
        F.lit(collect_years(party_totals)).cast("array<int>"), F.col("ano")
    )
    previous_election_window = (
        Window.partitionBy("ds_cargo", "sg_partido")
        .orderBy(election_index)
        .rangeBetween(-1, -1)
    )
    return shares.withColumn(
        "previous_vote_share", F.max("vote_share").over(previous_election_window)
    )


def totals_by_alliance(campaigns: DataFrame, alliances: DataFrame) -> DataFrame:
    """Compute totals per state and alliance. A party in several alliances is assigned to the one with the lowest ID.

    Candidates of unlisted parties are grouped under a null alliance, so every campaign is counted exactly once.
    """
    party_key = ["ano", "sg_uf", "sg_partido"]
    membership = alliances.groupBy(*party_key).agg(
        F.min("sq_coligacao").alias("sq_coligacao")
    )
    party_totals = (
        campaigns.groupBy(*party_key)
        .agg(*campaign_aggregates())
        .join(membership, party_key, "left")
    )
    candidates, spending, votes = campaign_rollup_aggregates()
    totals = party_totals.groupBy("ano", "sg_uf", "sq_coligacao").agg(
        candidates, F.count("sg_partido").alias("parties"), spending, votes
    )
    return totals.withColumn("cost_per_vote", ratio("spending", "votes"))


def cost_per_vote_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report assets, spending, votes and cost per vote by contest, with subtotals and a grand total."""
    return totals_by_place(read_campaigns(spark, data_dir))


def gender_race_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report candidates, assets, spending and votes for each election, broken down by gender and race."""
    return totals_by_gender_and_race(read_campaigns(spark, data_dir))


def party_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each party's vote share with its spending share."""
    return compare_parties(read_campaigns(spark, data_dir, EXPENSES_FACT, VOTES_FACT))


def coalition_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spending, votes and cost per vote for each party alliance."""
    campaigns = read_campaigns(spark, data_dir, EXPENSES_FACT, VOTES_FACT)
    return totals_by_alliance(campaigns, read_clean(spark, data_dir, ALLIANCES))
