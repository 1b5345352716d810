"""Comparisons within a contest: one office of one state in one election."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.domains import CANDIDATE_KEY, CONTEST_KEY, SEATS
from tallylake.functions.amounts import cents, ratio, sum_cents
from tallylake.operators.joins import lookup_join
from tallylake.operators.ranking import ceil_div, with_running_totals, top_k
from tallylake.operators.wide import EXPENSES_FACT, VOTES_FACT
from tallylake.plans.inputs import read_campaigns, read_clean
from tallylake.reports.measures import COST_PER_VOTE, TOTAL_SPENDING, TOTAL_VOTES
from tallylake.runtime.workspace import materialize
from tallylake.terms import PROPORTIONAL_OFFICES


def cheapest_campaigns(campaigns: DataFrame, places: int = 3) -> DataFrame:
    """Return the campaigns with the lowest cost per vote in each contest. Ties share a rank and are all included.

    Only campaigns with positive spending and votes are eligible. Each row includes the contest's number of
    ``eligible`` campaigns and their pooled cost per vote, ``contest_cost``.
    """
    eligible = campaigns.where((F.col(TOTAL_SPENDING) > 0) & (F.col(TOTAL_VOTES) > 0))
    eligible = materialize(eligible.dropna(subset=[*CONTEST_KEY, COST_PER_VOTE]))
    contests = eligible.groupBy(*CONTEST_KEY).agg(
        F.count("*").alias("eligible"),
        ratio(
            F.sum(TOTAL_SPENDING), F.sum(F.col(TOTAL_VOTES).cast("decimal(20,0)"))
        ).alias("contest_cost"),
    )
    # Rank distinct costs rather than campaigns to avoid sorting large groups of tied rows.
    costs = top_k(
        eligible.groupBy(*CONTEST_KEY, COST_PER_VOTE).count(),
        CONTEST_KEY,
        [COST_PER_VOTE],
        places,
        "step",
    )
    cheaper_count = F.sum("count").over(
        Window.partitionBy(*CONTEST_KEY).orderBy("step")
    ) - F.col("count")
    ranks = costs.withColumn("cost_rank", cheaper_count + 1).where(
        F.col("cost_rank") <= places
    )
    return lookup_join(
        eligible, ranks.join(contests, list(CONTEST_KEY)), [*CONTEST_KEY, COST_PER_VOTE]
    ).select(
        *CANDIDATE_KEY,
        "sg_uf",
        "ds_cargo",
        "nm_candidato",
        "sg_partido",
        COST_PER_VOTE,
        F.col("cost_rank").cast("int"),
        "eligible",
        "contest_cost",
    )


def measure_inequality(campaigns: DataFrame) -> DataFrame:
    """Compute each contest's spending Gini index, top-decile share and fewest candidates covering half the total.

    Negative and null totals are excluded. Running counts and sums over the distinct totals, in descending order,
    give each total's difference from all higher ones, so the index needs no self-join of candidates.
    """
    spending = F.col(TOTAL_SPENDING)
    count = F.col("count")
    amount = F.col("amount")
    histogram = campaigns.where(spending >= 0).groupBy(*CONTEST_KEY, TOTAL_SPENDING)
    histogram = histogram.agg(
        F.count("*").alias("count"), F.sum(spending).alias("amount")
    )
    cumulative = with_running_totals(
        histogram, CONTEST_KEY, [spending.desc()], ["count", "amount"]
    )

    higher_count = F.col("count_before")
    higher_amount = F.col("amount_before")
    pairwise_diff_sum = (higher_amount - higher_count * spending).cast("double") * count
    top_decile_count = F.least(
        count, F.greatest(ceil_div(F.col("count_total"), 10) - higher_count, F.lit(0))
    )
    twice_shortfall = F.col("amount_total") - higher_amount * 2
    needed_for_half = (
        F.when(twice_shortfall <= 0, 0)
        .when(twice_shortfall >= amount * 2, count)
        .otherwise(ceil_div(twice_shortfall, spending * 2))
    )
    contest_spending = F.sum(amount)
    return cumulative.groupBy(*CONTEST_KEY).agg(
        F.sum(count).alias("candidates"),
        cents(contest_spending).alias("spending"),
        (ratio(F.sum(pairwise_diff_sum), contest_spending) / F.sum(count)).alias(
            "gini"
        ),
        ratio(F.sum(top_decile_count * spending), contest_spending).alias(
            "top_tenth_share"
        ),
        F.when(contest_spending > 0, F.sum(needed_for_half)).alias("half_count"),
    )


def seats_per_contest(seats: DataFrame) -> DataFrame:
    """Return the maximum positive ``seats`` per listed contest, or null. Duplicate rows are not summed."""
    by_contest = seats.dropna(subset=CONTEST_KEY).groupBy(*CONTEST_KEY)
    return by_contest.agg(
        F.max(F.when(F.col("qt_vaga") > 0, F.col("qt_vaga"))).alias("seats")
    )


def relate_to_seats(campaigns: DataFrame, seats: DataFrame) -> DataFrame:
    """Compute candidates and spending per seat for every contest present in either input."""
    contests = campaigns.dropna(subset=CONTEST_KEY).groupBy(*CONTEST_KEY)
    contests = contests.agg(
        F.count("*").alias("candidates"), sum_cents(TOTAL_SPENDING).alias("spending")
    )
    joined = seats_per_contest(seats).join(contests, list(CONTEST_KEY), "full")
    joined = joined.withColumns(
        {name: F.zeroifnull(name) for name in ("candidates", "spending")}
    )
    return joined.withColumns(
        {
            f"{name}_per_seat": ratio(name, "seats")
            for name in ("candidates", "spending")
        }
    )


def allocate_seats(campaigns: DataFrame, seats: DataFrame) -> DataFrame:
    """Allocate deputy seats by the D'Hondt method, without thresholds or coalitions, returning one row per seat won.

    Each party list is ordered by personal votes, and its n-th candidate's quotient is the party's votes divided
    by n. Tied quotients go to the party with more votes. Outcomes reported in the candidate register are ignored.
    """
    party_key = [*CONTEST_KEY, "sg_partido"]
    eligible = campaigns.where(
        F.col("ds_cargo").isin(*PROPORTIONAL_OFFICES) & (F.col(TOTAL_VOTES) > 0)
    )
    eligible = eligible.dropna(subset=party_key).select(
        *party_key, "sq_candidato", TOTAL_VOTES, TOTAL_SPENDING
    )
    eligible = materialize(
        eligible.withColumnsRenamed({TOTAL_VOTES: "votes", TOTAL_SPENDING: "spending"})
    )
    max_seats = max(seats.agg(F.max("qt_vaga")).first()[0] or 0, 1)

    party_totals = eligible.groupBy(*party_key).agg(
        F.sum(F.col("votes").cast("decimal(20,0)")).alias("party_votes")
    )
    party_lists = top_k(
        eligible,
        party_key,
        [F.desc("votes"), "sq_candidato"],
        max_seats,
        "list_position",
    )
    party_lists = lookup_join(
        party_lists,
        party_totals.join(seats_per_contest(seats), list(CONTEST_KEY)),
        party_key,
    )

    # Compare integer and fractional parts separately. The fraction is precise enough to order any distinct quotients.
    party_votes = F.col("party_votes")
    position = F.col("list_position")
    remainder = party_votes % position
    quotient = [
        ((party_votes - remainder) / position).desc(),
        (remainder.cast("decimal(20,10)") / position).desc(),
    ]
    contenders = party_lists.where(position <= F.col("seats"))
    ranked = top_k(
        contenders,
        CONTEST_KEY,
        [*quotient, party_votes.desc(), "sg_partido"],
        max_seats,
        "seat",
    )
    return ranked.where(F.col("seat") <= F.col("seats")).select(
        *CONTEST_KEY,
        "seat",
        "sq_candidato",
        "sg_partido",
        "list_position",
        "votes",
        party_votes.try_cast("bigint").alias("party_votes"),
        "spending",
    )


def cheapest_per_contest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each contest's three eligible campaigns with the lowest cost per vote, alongside its pooled cost."""
    return cheapest_campaigns(
        read_campaigns(spark, data_dir, EXPENSES_FACT, VOTES_FACT)
    )


def spending_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spending inequality among the candidates of each contest."""
    return measure_inequality(read_campaigns(spark, data_dir, EXPENSES_FACT))


def cost_per_seat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report candidates and spending per seat for each contest."""
    return relate_to_seats(
        read_campaigns(spark, data_dir, EXPENSES_FACT),
        read_clean(spark, data_dir, SEATS),
    )


def seat_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the winner of each deputy seat, based on votes alone, and their spending."""
    campaigns = read_campaigns(spark, data_dir, EXPENSES_FACT, VOTES_FACT)
    return allocate_seats(campaigns, read_clean(spark, data_dir, SEATS))
