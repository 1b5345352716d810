"""Predict the category of an expense from its description."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.domains import EXPENSES
from tallylake.plans.inputs import read_clean
from tallylake.runtime.actions import get_latest_year

# Feature hashing keeps the model size independent of the vocabulary.
_NUM_HASH_FEATURES = 1 << 15

# Additive smoothing per hash bucket. Most buckets are empty, so the default of 1 would dominate a small training set.
_SMOOTHING = 0.001


def predict_categories(expenses: DataFrame, year: int | None = None) -> DataFrame:
    """Return the expenses in ``year`` (default: latest) that have a description, with a ``predicted_category``.

    A naive Bayes model over the words of the full descriptions is trained on earlier years in a single aggregation,
    and scoring needs no shuffle. The prediction is null if those years have no labels.
    """
    year = get_latest_year(expenses) if year is None else year
    # Uppercase first to case-fold letters such as "ß", which lowercasing alone does not map to "ss".
    words = F.regexp_extract_all(
        F.lower(F.upper("ds_despesa")), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    tokenized_df = expenses.dropna(subset="ds_despesa").withColumn("words", words)
    train_df = tokenized_df.where(F.col("ano") < year).dropna(
        subset="ds_origem_despesa"
    )
    scoring_df = tokenized_df.where(F.col("ano") == year)

    indexer = StringIndexer(inputCol="ds_origem_despesa", outputCol="label").fit(
        train_df
    )
    if not indexer.labels:
        return scoring_df.select(
            *expenses.columns, F.lit(None).cast("string").alias("predicted_category")
        )
    stages = [
        HashingTF(
            inputCol="words", outputCol="features", numFeatures=_NUM_HASH_FEATURES
        ),
        NaiveBayes(smoothing=_SMOOTHING, probabilityCol="", rawPredictionCol=""),
        IndexToString(
            inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
        ),
    ]
    model = Pipeline(stages=stages).fit(indexer.transform(train_df))
    return model.transform(scoring_df).select(*expenses.columns, "predicted_category")


def expense_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for the latest election's expenses, to impute or cross-check the reported category."""
    expenses = read_clean(spark, data_dir, EXPENSES)
    reported_df = expenses.select(
        "ano", "sq_despesa", "sq_candidato", "ds_despesa", "ds_origem_despesa"
    )
    return predict_categories(reported_df)
