"""Wide-table measures shared by reports and models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.domains import CANDIDATE_KEY
from tallylake.functions.amounts import sum_cents, sum_counts, sum_subtotals
from tallylake.terms import ELECTED_PREFIX

TOTAL_ASSETS = "total_vr_bem_candidato"
TOTAL_SPENDING = "total_vr_despesa_contratada"
TOTAL_VOTES = "total_qt_votos_nominais"
COST_PER_VOTE = "custo_por_voto_reais"


def campaign_aggregates() -> list[Column]:
    """Return the ``candidates``, ``spending`` and ``votes`` aggregate expressions for the wide table."""
    return [
        F.count("*").alias("candidates"),
        sum_cents(TOTAL_SPENDING).alias("spending"),
        sum_counts(TOTAL_VOTES).alias("votes"),
    ]


def campaign_rollup_aggregates() -> list[Column]:
    """Return expressions that roll up :func:`campaign_aggregates` results to a coarser grain."""
    return [
        F.sum("candidates").alias("candidates"),
        sum_cents("spending").alias("spending"),
        sum_subtotals("votes").alias("votes"),
    ]


def election_outcomes(candidates: DataFrame) -> DataFrame:
    """Flag a candidate as ``elected`` if any of their rows has an elected status; null if none has an outcome."""
    is_elected = F.bool_or(F.col("ds_sit_tot_turno").startswith(ELECTED_PREFIX))
    return candidates.groupBy(*CANDIDATE_KEY).agg(is_elected.alias("elected"))


def log_scale(column: str) -> Column:
    """Return ``ln(1 + column)``, treating null and negative values as zero."""
    return F.log1p(F.greatest(F.col(column).cast("double"), F.lit(0.0)))
