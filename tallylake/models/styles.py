"""K-means clustering of campaigns by their share of spending in each expense category."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.domains import CANDIDATE_KEY, EXPENSES
from tallylake.functions.amounts import Money, ratio, has_multiple_values
from tallylake.operators.joins import lookup_join
from tallylake.operators.ranking import numbered
from tallylake.plans.inputs import read_clean
from tallylake.runtime.actions import run_concurrently
from tallylake.runtime.workspace import materialize

_CATEGORY_COLUMN = "ds_origem_despesa"


def cluster_campaigns(
    expenses: DataFrame, styles: int = 5, seeds: Sequence[int] = (0, 1, 2)
) -> DataFrame:
    """Return the k-means ``cluster`` and the ``distance`` to its centroid for each campaign with spending.

    The features are spending profiles: each category's share of a campaign's positive, categorized spending.
    Profiles are sparse, so any number of categories is supported. A single initialization can merge two distinct
    clusters, so one model with ``k=styles`` is fitted per seed and the one with the lowest training cost is used.
    """
    profiles, num_categories = _build_spending_profiles(expenses)
    if not num_categories:
        return profiles.select(
            *CANDIDATE_KEY,
            "spending",
            F.lit(0).alias("cluster"),
            F.lit(0.0).alias("distance"),
        )
    training_data = profiles.withColumn("features", _sparse_vector(num_categories))
    estimators = [
        KMeans(k=styles, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster")
        for seed in seeds
    ]
    models = run_concurrently(
        training_data.sparkSession,
        lambda estimator: estimator.fit(training_data),
        estimators,
    )
    assignments = (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(training_data)
        .drop("features")
    )

    # K-means can leave a cluster empty. Move the profile farthest from its centroid there, unless all fit exactly.
    scored = _with_distance(assignments)
    for empty_cluster in sorted(
        set(range(styles))
        - {row.cluster for row in scored.select("cluster").distinct().collect()}
    ):
        farthest = (
            scored.where("mixed")
            .orderBy(F.desc("distance"), "profile")
            .select(F.xxhash64("profile"))
            .first()
        )
        if farthest is None:
            break
        updated_cluster = F.when(
            F.xxhash64("profile") == farthest[0], empty_cluster
        ).otherwise(F.col("cluster"))
        scored = _with_distance(
            scored.select(*profiles.columns, updated_cluster.alias("cluster"))
        )
    return scored.select(*CANDIDATE_KEY, "spending", "cluster", "distance")


def spending_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group campaigns from all elections into five clusters by spending profile."""
    return cluster_campaigns(read_clean(spark, data_dir, EXPENSES))


def _build_spending_profiles(expenses: DataFrame) -> tuple[DataFrame, int]:
    """Return each campaign's ``profile`` (a sorted array of ``category`` index and share) and the category count."""
    amount = Money.of("vr_despesa_contratada")
    total = Money.of("total")
    spending = expenses.dropna(subset=["sq_candidato", _CATEGORY_COLUMN]).where(
        amount.is_positive
    )
    spending = materialize(
        spending.groupBy(*CANDIDATE_KEY, _CATEGORY_COLUMN).agg(
            *amount.sum().named("total")
        )
    )
    categories = spending.select(_CATEGORY_COLUMN, F.lit(0).alias("all")).distinct()
    category_index = materialize(
        numbered(categories, ["all"], [_CATEGORY_COLUMN], "number").drop("all")
    )

    def to_integer_units(money: Money) -> Column:
        # Integers convert to doubles exactly, so equal proportions produce identical profiles.
        return Money(money.exact * 10_000, money.excess * 10_000).size

    entry = F.struct(
        (F.col("number") - 1).cast("int").alias("category"),
        to_integer_units(total).alias("share"),
    )
    campaigns = lookup_join(spending, category_index, [_CATEGORY_COLUMN]).groupBy(
        *CANDIDATE_KEY
    )
    campaigns = campaigns.agg(
        *total.sum().named("total"),
        F.sort_array(F.collect_list(entry)).alias("entries"),
    )
    profile = F.transform(
        "entries",
        lambda x: x.withField("share", ratio(x["share"], to_integer_units(total))),
    )
    profiles = campaigns.select(
        *CANDIDATE_KEY, total.cents().alias("spending"), profile.alias("profile")
    )
    return materialize(profiles), category_index.count()


def _sparse_vector(size: int) -> Column:
    """Convert ``profile`` to a sparse vector via JSON, since Spark has no SQL function that builds one."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": "profile.category",
        "values": "profile.share",
    }
    vector_struct = F.named_struct(
        *(arg for name, value in fields.items() for arg in (F.lit(name), value))
    )
    return F.from_json(
        F.to_json(F.struct(vector_struct.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]


def _with_distance(assignments: DataFrame) -> DataFrame:
    """Add the Euclidean ``distance`` to the centroid and a ``mixed`` flag for clusters whose profiles differ."""
    assignments = materialize(assignments)
    cluster_stats = assignments.groupBy("cluster").agg(
        F.count("*").alias("size"),
        has_multiple_values(F.xxhash64("profile")).alias("mixed"),
    )
    shares = assignments.select(*CANDIDATE_KEY, "cluster", F.inline("profile"))
    share_sums = shares.groupBy("cluster", "category").agg(F.sum("share").alias("sum"))
    centroids = materialize(
        lookup_join(share_sums, cluster_stats, ["cluster"]).withColumn(
            "mean", F.col("sum") / F.col("size")
        )
    )

    def summarize_centroid(alias: str) -> Column:
        return F.struct(
            F.count("*").alias("categories"), F.sum(F.pow("mean", 2)).alias("squares")
        ).alias(alias)

    centroid_stats = centroids.groupBy("cluster", "mixed").agg(
        summarize_centroid("whole")
    )
    deviations = lookup_join(shares, centroids, ["cluster", "category"]).groupBy(
        *CANDIDATE_KEY
    )
    deviations = deviations.agg(
        F.sum(F.pow(F.col("share") - F.col("mean"), 2)).alias("squares"),
        summarize_centroid("own"),
    )
    # A category missing from a profile has a share of zero, so it contributes the squared centroid value.
    has_missing_categories = F.col("own.categories") < F.col("whole.categories")
    missing_squares = F.greatest(
        F.when(has_missing_categories, F.col("whole.squares") - F.col("own.squares")),
        F.lit(0.0),
    )
    joined = lookup_join(
        assignments.join(deviations, list(CANDIDATE_KEY)), centroid_stats, ["cluster"]
    )
    return materialize(
        joined.select(
            *assignments.columns,
            "mixed",
            F.sqrt(F.col("squares") + missing_squares).alias("distance"),
        )
    )
