"""Electoral audit indicators: gender quota violations, suspected front candidacies and unexplained self-funding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.domains import CANDIDATE_KEY, CONTEST_KEY, RECEIPTS
from tallylake.functions.amounts import Money, cents, ratio, sum_exact
from tallylake.operators.joins import lookup_join
from tallylake.operators.ranking import ceil_div
from tallylake.operators.wide import ASSETS_FACT, EXPENSES_FACT, VOTES_FACT
from tallylake.plans.inputs import read_campaigns, read_clean
from tallylake.reports.measures import TOTAL_ASSETS, TOTAL_SPENDING, TOTAL_VOTES
from tallylake.runtime.workspace import materialize
from tallylake.terms import (
    GENDER_MALE,
    SELF_FUNDING,
    PROPORTIONAL_OFFICES,
    PUBLIC_SOURCES,
    GENDER_FEMALE,
)


def check_gender_quota(campaigns: DataFrame, quota_percent: int = 30) -> DataFrame:
    """Check whether women and men each meet the quota on every party list for a deputy's office.

    Candidates of unknown gender count toward neither. ``shortfall`` is the number of candidates of the underrepresented
    gender that the list would have to add. ``women_spending_share`` shows whether spending matches representation.
    """
    party_list_key = [*CONTEST_KEY, "sg_partido"]
    list_candidates = campaigns.dropna(subset=[*party_list_key, "sq_candidato"]).where(
        F.col("ds_cargo").isin(*PROPORTIONAL_OFFICES)
    )
    is_woman = F.col("ds_genero") == GENDER_FEMALE
    spending = F.col(TOTAL_SPENDING)
    list_totals = list_candidates.groupBy(*party_list_key).agg(
        F.count("*").alias("candidates"),
        F.count_if(is_woman).alias("women"),
        F.count_if(F.col("ds_genero") == GENDER_MALE).alias("men"),
        ratio(sum_exact(F.when(is_woman, spending)), F.sum(spending)).alias(
            "women_spending_share"
        ),
    )
    known_gender_count = F.col("women") + F.col("men")
    deficit = F.greatest(
        known_gender_count * quota_percent - F.least("women", "men") * 100, F.lit(0)
    )
    return list_totals.withColumns(
        {
            "women_share": ratio("women", known_gender_count),
            "shortfall": ceil_div(deficit, 100 - quota_percent),
            "compliant": F.when(known_gender_count > 0, deficit == 0),
        }
    )


def find_front_candidacies(
    campaigns: DataFrame, receipts: DataFrame, factor: float = 10.0
) -> DataFrame:
    """Find candidates whose public funding per vote exceeds ``factor`` times that of the rest of their contest.

    High public funding with very few votes suggests a candidacy that exists only to channel funds elsewhere.
    A vote count of zero is treated as one, so candidates with no votes are also detected.
    """
    amount = Money.of("vr_receita")
    funds = Money.of("funds")
    votes = F.col(TOTAL_VOTES)
    public_receipts = receipts.where(
        F.col("ds_fonte_receita").isin(*PUBLIC_SOURCES) & amount.is_positive
    )
    funds_by_candidate = public_receipts.groupBy(*CANDIDATE_KEY).agg(
        *amount.sum().named("funds")
    )
    valid_campaigns = campaigns.dropna(subset=[*CONTEST_KEY, "sq_candidato"]).where(
        F.col(TOTAL_VOTES) >= 0
    )
    candidate_cols = [
        *CANDIDATE_KEY,
        "nm_candidato",
        "sg_uf",
        "ds_cargo",
        "sg_partido",
        "ds_genero",
    ]
    campaign_funds = materialize(
        valid_campaigns.select(*candidate_cols, votes).join(
            funds_by_candidate, list(CANDIDATE_KEY), "left"
        )
    )
    rounded_funds = Money(cents(funds.exact, 28), funds.excess)
    contest_totals = campaign_funds.groupBy(*CONTEST_KEY).agg(
        *rounded_funds.sum().named("all_funds"),
        F.sum(votes.cast("decimal(20,0)")).alias("all_votes"),
    )
    funds_per_vote = ratio(rounded_funds.size, F.greatest(votes, F.lit(1)))
    rivals_funds_per_vote = ratio(
        Money.of("all_funds").minus(rounded_funds).size, F.col("all_votes") - votes
    )
    flagged = lookup_join(campaign_funds, contest_totals, CONTEST_KEY).where(
        (rivals_funds_per_vote > 0) & (funds_per_vote > rivals_funds_per_vote * factor)
    )
    report = flagged.select(
        *candidate_cols, funds.cents(), votes, funds_per_vote, rivals_funds_per_vote
    )
    return report.toDF(
        *candidate_cols,
        "public_funds",
        "votes",
        "funds_per_vote",
        "rivals_funds_per_vote",
    )


def find_unexplained_self_funding(
    campaigns: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Find candidates whose self-funding exceeds their total declared assets."""
    self_funding = receipts.where(F.col("ds_origem_receita") == SELF_FUNDING).groupBy(
        *CANDIDATE_KEY
    )
    self_funding = self_funding.agg(*Money.of("vr_receita").sum().named("own_funds"))
    own_funds = Money(cents("own_funds", 28), Money.of("own_funds").excess)
    assets = F.col(TOTAL_ASSETS)
    unexplained_funds = own_funds.minus(Money(assets, F.lit(0.0)))
    flagged = campaigns.join(self_funding, list(CANDIDATE_KEY))
    flagged = flagged.where(
        assets.isNotNull() & (own_funds.size > 0) & (unexplained_funds.size > 0)
    )
    return flagged.select(
        *CANDIDATE_KEY,
        "nm_candidato",
        "sg_uf",
        "sg_partido",
        own_funds.cents().alias("own_funds"),
        assets.alias("assets"),
        unexplained_funds.cents().alias("excess"),
    )


def gender_quota_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each party list has at least 30% women and 30% men."""
    return check_gender_quota(read_campaigns(spark, data_dir, EXPENSES_FACT))


def front_candidacies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report candidacies with high public funding and very few votes."""
    return find_front_candidacies(
        read_campaigns(spark, data_dir, VOTES_FACT),
        read_clean(spark, data_dir, RECEIPTS),
    )


def self_funding_beyond_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report candidates whose self-funding exceeds their declared assets."""
    campaigns = read_campaigns(spark, data_dir, ASSETS_FACT)
    return find_unexplained_self_funding(
        campaigns, read_clean(spark, data_dir, RECEIPTS)
    )
