"""Reports on campaign funding sources."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.domains import CANDIDATE_KEY, CANDIDATES, EXPENSES, RECEIPTS
from tallylake.functions.amounts import Money, ratio
from tallylake.functions.parsing import parse_day
from tallylake.operators.subtotals import aggregate_levels
from tallylake.operators.wide import build_candidate_dimension
from tallylake.plans.inputs import read_clean
from tallylake.terms import (
    BLACK_RACE_CATEGORIES,
    PRIVATE_FUNDING,
    PUBLIC_SOURCES,
    GENDER_FEMALE,
)

# Relative standard deviation of the donor counts. A 5% error is then about four standard deviations.
_DONOR_COUNT_RSD = 0.0125


def trace_fundraising(receipts: DataFrame) -> DataFrame:
    """Compute the daily, rolling 7-day and cumulative amounts for each candidate and day with receipts.

    Receipts without a key, date or amount are excluded. The rolling window covers the current day and the six
    preceding calendar days.
    """
    daily_key = [*CANDIDATE_KEY, "dt_receita"]
    amount = Money.of("vr_receita")
    raised = Money.of("raised")
    daily_totals = (
        receipts.dropna(subset=daily_key).where(amount.is_known).groupBy(*daily_key)
    )
    daily_totals = daily_totals.agg(
        F.count("*").alias("receipts"), *amount.sum().named("raised")
    )
    # Pre-aggregation limits each window partition to one row per day, regardless of the number of receipts.
    date_window = Window.partitionBy(*CANDIDATE_KEY).orderBy("day")
    return daily_totals.withColumn("day", F.unix_date("dt_receita")).select(
        *daily_key,
        "receipts",
        raised.cents().alias("amount"),
        raised.sum(date_window.rangeBetween(-6, 0)).cents().alias("week_amount"),
        raised.sum(date_window).cents().alias("running_amount"),
    )


def share_public_funds(receipts: DataFrame, candidate_dim: DataFrame) -> DataFrame:
    """Compute the public share of each party's receipts, and the shares of it going to women and Black candidates.

    ``candidate_dim`` has one row per candidate, like the wide table, and supplies party, gender and race. Funds
    for candidates of unknown gender or race still count towards the denominators.
    """
    amount, raised, public = map(Money.of, ("vr_receita", "raised", "public"))
    public_amount = amount.only(F.col("ds_fonte_receita").isin(*PUBLIC_SOURCES))
    candidate_totals = receipts.groupBy(*CANDIDATE_KEY).agg(
        *amount.sum().named("raised"), *public_amount.sum().named("public")
    )

    def share_of_public_funds(condition: Column) -> Column:
        return ratio(public.only(condition).sum().size, public.sum().size)

    by_party = candidate_dim.join(candidate_totals, list(CANDIDATE_KEY)).groupBy(
        "ano", "sg_partido"
    )
    return by_party.agg(
        raised.sum().cents().alias("receipts"),
        public.sum().cents().alias("public_funds"),
        ratio(public.sum().size, raised.sum().size).alias("public_share"),
        share_of_public_funds(F.col("ds_genero") == GENDER_FEMALE).alias("women_share"),
        share_of_public_funds(F.col("ds_cor_raca").isin(*BLACK_RACE_CATEGORIES)).alias(
            "black_share"
        ),
    )


def find_paid_donors(
    receipts: DataFrame, expenses: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Find donors who also supply the campaign, and the amount contracted up to ``lookback_days`` after a donation.

    Donations and expenses are unioned into one daily timeline. Each expense is compared only with the latest
    donation on or before its date, which avoids a range join.
    """
    key = [*CANDIDATE_KEY, "tax_number"]
    donated = Money.of("given")
    paid = Money.of("paid")

    def to_events(
        df: DataFrame,
        counterparty_col: str,
        day: Column,
        amount: Money,
        amount_name: str,
    ) -> DataFrame:
        event_cols = (
            *CANDIDATE_KEY,
            F.col(counterparty_col).alias("tax_number"),
            day.alias("day"),
        )
        return (
            df.where(amount.is_positive)
            .select(*event_cols, *amount.named(amount_name))
            .dropna(subset=key)
        )

    donations = to_events(
        receipts,
        "nr_cpf_cnpj_doador",
        F.col("dt_receita"),
        Money.of("vr_receita"),
        "given",
    )
    contracted = Money.of("vr_despesa_contratada")
    payments = to_events(
        expenses, "nr_cpf_cnpj_fornecedor", parse_day("dt_despesa"), contracted, "paid"
    )
    daily_totals = donations.unionByName(payments, allowMissingColumns=True).groupBy(
        *key, "day"
    )
    daily_totals = daily_totals.agg(
        F.count_if(donated.is_known).alias("donations"),
        *donated.sum().named("given"),
        F.count_if(paid.is_known).alias("expenses"),
        *paid.sum().named("paid"),
    )
    last_donation = F.max(F.when(F.col("donations") > 0, F.col("day"))).over(
        Window.partitionBy(*key).orderBy("day")
    )
    timeline = daily_totals.withColumn(
        "soon", F.datediff("day", last_donation) <= lookback_days
    )
    totals = timeline.groupBy(*key).agg(
        F.sum("donations").alias("donations"),
        donated.sum().cents().alias("donated"),
        F.sum("expenses").alias("expenses"),
        paid.sum().cents().alias("contracted"),
        paid.only(F.col("soon")).sum().cents().alias("contracted_soon_after"),
    )
    return totals.where((F.col("donations") > 0) & (F.col("expenses") > 0))


def measure_donor_dependence(receipts: DataFrame) -> DataFrame:
    """Return each campaign's largest private donor and its effective number of private donors.

    ``effective_donors`` is the inverse Herfindahl-Hirschman index: one over the sum of squared donor shares. It is
    close to 1 when one donor dominates, regardless of the number of small donations.
    """
    donor_col = "nr_cpf_cnpj_doador"
    amount = Money.of("vr_receita")
    donor_total = Money.of("given")
    private_receipts = receipts.where(
        F.col("ds_origem_receita").isin(*PRIVATE_FUNDING) & amount.is_positive
    )
    by_donor = private_receipts.dropna(subset=["sq_candidato", donor_col]).groupBy(
        *CANDIDATE_KEY, donor_col
    )
    by_donor = by_donor.agg(*amount.sum().named("given"))
    campaign_total = donor_total.sum()
    largest_first = Money(-donor_total.exact, -donor_total.excess).order
    return by_donor.groupBy(*CANDIDATE_KEY).agg(
        F.count("*").alias("donors"),
        campaign_total.cents().alias("donated"),
        F.min(F.struct(largest_first, donor_col))[donor_col].alias("top_donor"),
        ratio(F.max(donor_total.size), campaign_total.size).alias("top_donor_share"),
        ratio(F.pow(campaign_total.size, 2), F.sum(F.pow(donor_total.size, 2))).alias(
            "effective_donors"
        ),
    )


def estimate_donors(receipts: DataFrame) -> DataFrame:
    """Estimate distinct donors per party and state, per party and per year, using fixed-size sketches."""
    grouping_sets = {
        "state": ("sg_partido", "sg_uf"),
        "party": ("sg_partido",),
        "year": (),
    }
    estimates = aggregate_levels(
        receipts.dropna(subset="nr_cpf_cnpj_doador"),
        grouping_sets,
        F.count("*").alias("receipts"),
        F.approx_count_distinct("nr_cpf_cnpj_doador", _DONOR_COUNT_RSD).alias("donors"),
        always=["ano"],
    )
    return estimates.select("level", "ano", "sg_partido", "sg_uf", "receipts", "donors")


def receipts_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's fundraising over time."""
    return trace_fundraising(read_clean(spark, data_dir, RECEIPTS))


def public_funds_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each party's funding is public, and how much of that goes to women and Black candidates."""
    candidate_dim = build_candidate_dimension(read_clean(spark, data_dir, CANDIDATES))
    return share_public_funds(read_clean(spark, data_dir, RECEIPTS), candidate_dim)


def donor_supplier_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report donors who are also suppliers of the campaign they donated to."""
    return find_paid_donors(
        read_clean(spark, data_dir, RECEIPTS), read_clean(spark, data_dir, EXPENSES)
    )


def donor_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the concentration of each campaign's private funding among its donors."""
    return measure_donor_dependence(read_clean(spark, data_dir, RECEIPTS))


def approx_distinct_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate number of distinct donors per party."""
    return estimate_donors(read_clean(spark, data_dir, RECEIPTS))
