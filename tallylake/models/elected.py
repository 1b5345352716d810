"""Predict which candidates will be elected, using features known before the vote."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.domains import CANDIDATE_KEY, CANDIDATES, CONTEST_KEY
from tallylake.operators.joins import lookup_join
from tallylake.operators.wide import ASSETS_FACT, EXPENSES_FACT
from tallylake.plans.inputs import read_campaigns, read_clean
from tallylake.reports.measures import (
    TOTAL_ASSETS,
    TOTAL_SPENDING,
    election_outcomes,
    log_scale,
)
from tallylake.runtime.actions import get_latest_year
from tallylake.runtime.workspace import materialize

_FEATURES = ["spending", "assets", "lead_over_rivals", "gap_to_richest", "field_size"]
_REG_PARAM = 0.01


def predict_election(
    campaigns: DataFrame, candidates: DataFrame, year: int | None = None
) -> DataFrame:
    """Score the candidates in ``year`` (default: latest) with a logistic regression trained on earlier years.

    Unless the training data contains both winners and losers, every candidate gets the same probability.
    """
    year = get_latest_year(candidates) if year is None else year
    labelled_df = campaigns.join(election_outcomes(candidates), list(CANDIDATE_KEY))
    features_df = materialize(_with_features(labelled_df))
    train_df = features_df.where(F.col("ano") < year).dropna(subset="elected")
    train_df = train_df.withColumn("label", F.col("elected").cast("double"))
    scoring_df = features_df.where(F.col("ano") == year)

    base_rate = train_df.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
    if base_rate in (0.0, 1.0):
        return scoring_df.select(
            *CANDIDATE_KEY, F.lit(base_rate).alias("probability"), "elected"
        )
    stages = [
        VectorAssembler(inputCols=_FEATURES, outputCol="features"),
        LogisticRegression(regParam=_REG_PARAM),
    ]
    predictions = Pipeline(stages=stages).fit(train_df).transform(scoring_df)
    return predictions.select(
        *CANDIDATE_KEY,
        vector_to_array("probability")[1].alias("probability"),
        "elected",
    )


def elected_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's predicted probability of winning and actual outcome for the latest election."""
    campaigns = read_campaigns(spark, data_dir, ASSETS_FACT, EXPENSES_FACT)
    return predict_election(campaigns, read_clean(spark, data_dir, CANDIDATES))


def _with_features(campaigns: DataFrame) -> DataFrame:
    """Build the model features. Candidates compete for seats, so spending is also measured relative to the contest."""
    df = materialize(
        campaigns.select(
            *CONTEST_KEY,
            "sq_candidato",
            "elected",
            log_scale(TOTAL_SPENDING).alias("spending"),
            log_scale(TOTAL_ASSETS).alias("assets"),
        )
    )
    contests = df.groupBy(*CONTEST_KEY).agg(
        F.avg("spending").alias("usual"),
        F.max("spending").alias("most"),
        F.ln(F.count("*")).alias("field_size"),
    )
    spending = F.col("spending")
    relative = {
        "lead_over_rivals": spending - F.col("usual"),
        "gap_to_richest": F.col("most") - spending,
    }
    return (
        lookup_join(df, contests, CONTEST_KEY)
        .withColumns(relative)
        .select(*CANDIDATE_KEY, "elected", *_FEATURES)
    )
