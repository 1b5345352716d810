"""Declared wealth reports: asset composition and growth between elections."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.domains import ASSETS, CANDIDATE_KEY, CANDIDATES
from tallylake.functions.amounts import Money, ratio
from tallylake.functions.parsing import parse_day
from tallylake.operators.wide import ASSETS_FACT
from tallylake.plans.inputs import read_campaigns, read_clean
from tallylake.reports.measures import TOTAL_ASSETS


def split_by_kind(assets: DataFrame) -> DataFrame:
    """Sum each candidate's positive assets by type, with each type's share and a flag for the largest.

    Null types form their own group. Ties for ``is_main`` go to the type that sorts first.
    """
    declared_value = Money.of("vr_bem_candidato")
    type_total = Money.of("value")
    type_key = [*CANDIDATE_KEY, "ds_tipo_bem_candidato"]
    by_type = (
        assets.dropna(subset="sq_candidato")
        .where(declared_value.is_positive)
        .groupBy(*type_key)
    )
    by_type = by_type.agg(
        F.count("*").alias("entries"), *declared_value.sum().named("value")
    )
    # Pre-aggregation limits each window partition to one row per asset type, regardless of the number of assets.
    rank_window = Window.partitionBy(*CANDIDATE_KEY).orderBy(
        type_total.order.desc(), F.asc_nulls_last(type_key[-1])
    )
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return by_type.select(
        *type_key,
        "entries",
        type_total.cents().alias("amount"),
        ratio(type_total.size, type_total.sum(unbounded_window).size).alias("share"),
        (F.row_number().over(rank_window) == 1).alias("is_main"),
    )


def follow_wealth(campaigns: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compare each candidacy's assets and party with the same person's previous candidacy.

    Tax numbers are masked in recent years, so people are matched on name and birth date. Candidates who share
    both within a year are ambiguous and are excluded.
    """
    birth_dates = candidates.groupBy(*CANDIDATE_KEY).agg(
        F.min(parse_day("dt_nascimento")).alias("born")
    )
    identified = campaigns.where(F.col("nm_candidato") != "").join(
        birth_dates.dropna(), list(CANDIDATE_KEY)
    )
    person_years = identified.groupBy(
        F.lower("nm_candidato").alias("name"), "born", "ano"
    ).agg(
        F.count("*").alias("namesakes"),
        F.first(
            F.struct(
                "ano", "sq_candidato", "sg_partido", F.col(TOTAL_ASSETS).alias("assets")
            )
        ).alias("now"),
    )
    # Each window partition has one row per election.
    lagged = F.lag("now").over(Window.partitionBy("name", "born").orderBy("ano"))
    history = person_years.where(F.col("namesakes") == 1).withColumn("before", lagged)
    curr, prev = F.col("now"), F.col("before")
    return history.where(prev.isNotNull()).select(
        "ano",
        "now.sq_candidato",
        prev["ano"].alias("previous_ano"),
        prev["sq_candidato"].alias("previous_sq_candidato"),
        "now.assets",
        prev["assets"].alias("previous_assets"),
        F.when(
            prev["assets"] > 0, ratio(curr["assets"] - prev["assets"], prev["assets"])
        ).alias("growth"),
        (curr["sg_partido"] != prev["sg_partido"]).alias("changed_party"),
    )


def asset_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each candidate's declared wealth by asset type."""
    return split_by_kind(read_clean(spark, data_dir, ASSETS))


def asset_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes in the declared wealth and party of returning candidates."""
    return follow_wealth(
        read_campaigns(spark, data_dir, ASSETS_FACT),
        read_clean(spark, data_dir, CANDIDATES),
    )
