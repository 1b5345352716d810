"""Data quality checks. All checks on a table share one scan and one partial aggregation.

The key check gates promotion to silver, and the value rules gate promotion to gold.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallylake.domains import MONEY_PREFIX
from tallylake.errors import QualityError
from tallylake.functions.amounts import as_column

# Candidate identifier columns in order of preference, and the maximum null percentage for the selected one.
IDENTIFIERS = ("sq_candidato", "nm_candidato")
MAX_NULL_KEY_PERCENT = 5

# Columns that must be non-null in every table that has them.
REQUIRED_COLUMNS = ("nm_candidato",)

# Amounts are compared at four decimal places, so anything closer to zero than this rounds to zero.
_NEGATIVE_THRESHOLD = -0.00005


def key_column(columns: Sequence[str]) -> str | None:
    """Return the preferred candidate identifier in ``columns``, or None if there is none."""
    return next((name for name in IDENTIFIERS if name in columns), None)


def exceeds_null_key_threshold(row_count: Column, null_key_count: Column) -> Column:
    """Check whether the null key rate strictly exceeds the threshold. Integer arithmetic keeps the boundary exact."""
    return null_key_count * 100 > row_count * MAX_NULL_KEY_PERCENT


def key_check_status(row_count: Column, null_key_count: Column) -> Column:
    """Return the status: ``empty``, ``no_key`` (``null_key_count`` is null), ``null_keys`` or ``passed``."""
    return (
        F.when(row_count == 0, "empty")
        .when(null_key_count.isNull(), "no_key")
        .when(exceeds_null_key_threshold(row_count, null_key_count), "null_keys")
        .otherwise("passed")
    )


def check_keys(df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return ``key_column``, ``row_count``, ``null_keys`` and ``verdict`` per group, reading only the key."""
    key = key_column(df.columns)
    null_key_count = F.count_if(F.isnull(key)) if key else F.lit(None).cast("bigint")
    counts = df.groupBy(*group_by).agg(
        F.lit(key).cast("string").alias("key_column"),
        F.count("*").alias("row_count"),
        null_key_count.alias("null_keys"),
    )
    return counts.withColumn(
        "verdict", key_check_status(F.col("row_count"), F.col("null_keys"))
    )


def is_negative(amount: Column | str) -> Column:
    """Check whether a cleaned amount is negative. Cleaning has already replaced the markers -1 and -3 with null."""
    return as_column(amount) <= _NEGATIVE_THRESHOLD


@dataclass(frozen=True)
class Rule:
    """A data quality rule on one column. ``broken`` is true for rows that violate it."""

    name: str
    column: str
    broken: Column


def value_rules(columns: Sequence[str]) -> list[Rule]:
    """Return the default rules for the given columns: non-negative amounts and non-null names."""
    return [
        *(
            Rule("non_negative", name, is_negative(name))
            for name in columns
            if name.startswith(MONEY_PREFIX)
        ),
        *(
            Rule("not_null", name, F.isnull(name))
            for name in REQUIRED_COLUMNS
            if name in columns
        ),
    ]


def check_rules(
    df: DataFrame, group_by: Sequence[str] = (), rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Return one row per group and rule: ``rule``, ``column_name``, ``rows_checked``, ``violations``, ``passed``."""
    rules = value_rules(df.columns) if rules is None else rules
    rule_results = F.array(
        *(
            F.struct(F.lit(rule.name), F.lit(rule.column), F.count_if(rule.broken))
            for rule in rules
        )
    )
    counts = df.groupBy(*group_by).agg(
        F.count("*").alias("rows_checked"),
        rule_results.cast(
            "array<struct<rule string, column_name string, violations bigint>>"
        ).alias("findings"),
    )
    return counts.select(*group_by, "rows_checked", F.inline("findings")).select(
        *group_by,
        "rule",
        "column_name",
        "rows_checked",
        "violations",
        (F.col("violations") == 0).alias("passed"),
    )


def format_violation(failure: Row) -> str:
    """Format a failed rule from a :func:`check_rules` report as a readable message."""
    return f"{failure.column_name} breaks {failure.rule} in {failure.violations} of {failure.rows_checked} rows"


def enforce_rules(report: DataFrame) -> None:
    """Raise a single ``QualityError`` listing every failed rule in a :func:`check_rules` report, if any."""
    group_by = report.columns[: report.columns.index("rule")]
    failures = report.where(~F.col("passed")).collect()
    if failures:
        messages = (
            ": ".join(
                [*(str(failure[name]) for name in group_by), format_violation(failure)]
            )
            for failure in failures
        )
        raise QualityError("; ".join(sorted(messages)))
