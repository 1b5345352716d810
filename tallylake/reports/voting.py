"""Vote distribution reports. Section results are pre-aggregated by municipality or state to keep later steps small."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.domains import CANDIDATE_KEY, CONTEST_KEY, VOTES
from tallylake.functions.amounts import ratio, sum_counts, sum_subtotals
from tallylake.operators.joins import lookup_join
from tallylake.operators.ranking import top_k
from tallylake.plans.inputs import read_clean
from tallylake.runtime.workspace import materialize

_VOTES = "qt_votos_nominais"


def lead_per_town(votes: DataFrame) -> DataFrame:
    """Return the top two candidates and the winning margin per year, round, office and municipality.

    Only positive counts are summed, and ties are broken by the lowest candidate ID. ``margin`` is the winner's
    lead as a share of the group's total votes.
    """
    race_key = ["ano", "nr_turno", "ds_cargo", "cd_municipio"]
    valid_rows = votes.dropna(subset=[*race_key, "sq_candidato"]).where(
        F.col(_VOTES) > 0
    )
    results = valid_rows.groupBy(*race_key, "sq_candidato").agg(
        F.try_sum(_VOTES).alias("votes")
    )

    def value_at_rank(rank: int, column: str) -> Column:
        return F.max(F.when(F.col("place") == rank, F.col(column)))

    # A null total means the sum overflowed, so it ranks highest.
    top_two = top_k(
        results, race_key, [F.desc_nulls_first("votes"), "sq_candidato"], 2, "place"
    ).groupBy(*race_key)
    top_two = top_two.agg(
        value_at_rank(1, "sq_candidato").alias("winner"),
        value_at_rank(1, "votes").alias("winner_votes"),
        value_at_rank(2, "sq_candidato").alias("runner_up"),
        F.when(F.count("*") > 1, value_at_rank(2, "votes"))
        .otherwise(0)
        .alias("runner_up_votes"),
    )
    totals = results.groupBy(*race_key).agg(sum_subtotals("votes").alias("total_votes"))
    margin = ratio(F.col("winner_votes") - F.col("runner_up_votes"), "total_votes")
    return top_two.join(totals, race_key).withColumn("margin", margin)


def measure_concentration(votes: DataFrame) -> DataFrame:
    """Return each candidate's top first-round municipality and the Herfindahl-Hirschman index across municipalities.

    ``concentration`` is 1 when all votes come from one municipality, and 1 / ``towns`` when they are evenly spread.
    """
    valid_rows = votes.where((F.col("nr_turno") == 1) & (F.col(_VOTES) > 0))
    valid_rows = valid_rows.dropna(subset=["sq_candidato", "cd_municipio"])
    municipality_totals = valid_rows.groupBy(*CANDIDATE_KEY, "cd_municipio").agg(
        F.try_sum(_VOTES).alias("local")
    )
    total_votes = sum_subtotals("local")
    return municipality_totals.groupBy(*CANDIDATE_KEY).agg(
        total_votes.alias("votes"),
        F.count("*").alias("towns"),
        F.min(F.struct(-F.col("local"), "cd_municipio"))["cd_municipio"].alias(
            "stronghold"
        ),
        ratio(F.max("local"), total_votes).alias("stronghold_share"),
        ratio(F.sum(F.pow("local", 2)), F.pow(total_votes, 2)).alias("concentration"),
    )


def compare_rounds(votes: DataFrame) -> DataFrame:
    """Compare runoff candidates' votes and vote shares across both rounds, per state and office.

    Shares are relative to all candidates' votes in that round, and ``swing`` is ``share_2`` minus ``share_1``.
    """
    round_col = F.col("nr_turno")
    valid_rows = votes.dropna(subset=["sq_candidato", *CONTEST_KEY]).where(
        round_col.isin(1, 2) & (F.col(_VOTES) >= 0)
    )
    results = valid_rows.groupBy(*CANDIDATE_KEY, "sg_uf", "ds_cargo").agg(
        *(
            sum_counts(F.when(round_col == number, F.col(_VOTES))).alias(
                f"votes_{number}"
            )
            for number in (1, 2)
        ),
        F.bool_or(round_col == 2).alias("in_runoff"),
    )
    results = materialize(results)
    contest_totals = results.groupBy(*CONTEST_KEY).agg(
        sum_subtotals("votes_1").alias("all_1"), sum_subtotals("votes_2").alias("all_2")
    )
    finalists = results.join(
        results.where("in_runoff").select(*CANDIDATE_KEY),
        list(CANDIDATE_KEY),
        "left_semi",
    )
    share_1 = ratio("votes_1", "all_1")
    share_2 = ratio("votes_2", "all_2")
    return lookup_join(finalists, contest_totals, CONTEST_KEY).select(
        *results.drop("in_runoff").columns,
        share_1.alias("share_1"),
        share_2.alias("share_2"),
        (share_2 - share_1).alias("swing"),
    )


def municipality_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the leading candidate and margin in every municipality, per office and round."""
    return lead_per_town(read_clean(spark, data_dir, VOTES))


def vote_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the geographic concentration of each candidate's votes."""
    return measure_concentration(read_clean(spark, data_dir, VOTES))


def runoff_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the change in runoff candidates' vote shares between rounds, per state."""
    return compare_rounds(read_clean(spark, data_dir, VOTES))
