"""Log-log regression of votes on campaign spending and candidate assets.

A single aggregation computes the covariances for each election and office, and OLS with two predictors has a
closed-form solution. All groups are fitted at once, without collecting any group's rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.amounts import has_multiple_values
from tallylake.plans.inputs import read_campaigns
from tallylake.reports.measures import TOTAL_ASSETS, TOTAL_SPENDING, TOTAL_VOTES

# Minimum sample size and maximum squared correlation between predictors for a valid fit.
MIN_CAMPAIGNS = 10
MAX_COLLINEARITY = 0.999999


def fit_vote_elasticities(campaigns: DataFrame) -> DataFrame:
    """Fit ``ln(votes) = a + b ln(spending) + c ln(1 + assets)`` per year and office; ill-posed fits yield nulls."""
    valid_campaigns = campaigns.dropna(subset="ds_cargo").where(
        (F.col(TOTAL_SPENDING) > 0)
        & (F.col(TOTAL_VOTES) > 0)
        & (F.col(TOTAL_ASSETS) >= 0)
    )
    # s = spending, a = assets, v = votes. Two-letter names are covariances.
    log_columns = {
        "s": F.ln(TOTAL_SPENDING),
        "a": F.log1p(TOTAL_ASSETS),
        "v": F.ln(TOTAL_VOTES),
    }
    covariance_pairs = ("ss", "aa", "vv", "sa", "sv", "av")
    moments = valid_campaigns.groupBy("ano", "ds_cargo").agg(
        F.count("*").alias("n"),
        (
            has_multiple_values(log_columns["s"])
            & has_multiple_values(log_columns["a"])
            & has_multiple_values(log_columns["v"])
        ).alias("all_vary"),
        *(F.avg(value).alias(f"mean_{name}") for name, value in log_columns.items()),
        *(
            F.covar_pop(log_columns[pair[0]], log_columns[pair[1]]).alias(pair)
            for pair in covariance_pairs
        ),
    )

    ss, aa, vv, sa, sv, av = map(F.col, covariance_pairs)
    is_well_posed = (
        (F.col("n") >= MIN_CAMPAIGNS)
        & F.col("all_vary")
        & (sa * sa <= ss * aa * MAX_COLLINEARITY)
    )
    determinant = F.when(is_well_posed, ss * aa - sa * sa)
    spending_coef = (sv * aa - av * sa) / determinant
    assets_coef = (av * ss - sv * sa) / determinant
    return moments.select(
        "ano",
        "ds_cargo",
        "n",
        (
            F.col("mean_v")
            - spending_coef * F.col("mean_s")
            - assets_coef * F.col("mean_a")
        ).alias("intercept"),
        spending_coef.alias("spending_elasticity"),
        assets_coef.alias("assets_elasticity"),
        F.try_divide(spending_coef * sv + assets_coef * av, vv).alias("r_squared"),
    )


def votes_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the elasticity of votes with respect to spending and assets, per election and office."""
    return fit_vote_elasticities(read_campaigns(spark, data_dir))
