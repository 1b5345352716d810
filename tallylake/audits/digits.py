"""Benford's law test: naturally occurring amounts have first digit d with probability log10(1 + 1/d).

Fabricated or capped amounts tend to deviate from this distribution, so large deviations help prioritize audits.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.domains import EXPENSES
from tallylake.functions.amounts import Money
from tallylake.plans.inputs import read_clean

_EXPECTED_SHARES = {digit: math.log10(1 + 1 / digit) for digit in range(1, 10)}

# Smaller amounts reflect retail price points rather than Benford's law.
_LEAST_TESTED_AMOUNT = 10


def compare_first_digits(expenses: DataFrame) -> DataFrame:
    """Return the count and share of each first digit (1-9) per year and party, with the party's ``mean_deviation``."""
    amount = Money.of("vr_despesa_contratada")
    amount_str = F.coalesce(amount.exact.cast("string"), amount.excess.cast("string"))
    eligible = expenses.where(amount.size >= _LEAST_TESTED_AMOUNT).withColumn(
        "digit", amount_str.substr(1, 1)
    )
    counts = {
        digit: F.count_if(F.col("digit") == str(digit)) for digit in _EXPECTED_SHARES
    }
    shares = {digit: count / F.count("*") for digit, count in counts.items()}
    digit_stats = (
        F.struct(F.lit(digit), counts[digit], shares[digit], F.lit(expected))
        for digit, expected in _EXPECTED_SHARES.items()
    )
    deviations = [
        F.abs(shares[digit] - expected) for digit, expected in _EXPECTED_SHARES.items()
    ]
    party_stats = eligible.groupBy("ano", "sg_partido").agg(
        F.array(*digit_stats).alias("digits"),
        (sum(deviations) / len(deviations)).alias("mean_deviation"),
    )
    digit_columns = F.inline("digits").alias(
        "digit", "expenses", "share", "expected_share"
    )
    return party_stats.select("ano", "sg_partido", digit_columns, "mean_deviation")


def expense_first_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each party's expenses deviate from Benford's law."""
    return compare_first_digits(read_clean(spark, data_dir, EXPENSES))
