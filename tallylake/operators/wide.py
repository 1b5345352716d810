"""The wide table: one row per candidate, with the totals of every fact and the cost per vote.

Each fact is aggregated to one row per candidate before it is joined to the candidate dimension. Partial
aggregation handles skew from candidates with millions of rows, and the joins reuse the aggregation shuffles.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.domains import (
    ASSETS,
    CANDIDATE_KEY,
    CANDIDATES,
    COUNT_PREFIX,
    EXPENSES,
    MONEY_PREFIX,
    RECEIPTS,
    VOTES,
)
from tallylake.errors import ColumnsError, MissingDataError
from tallylake.functions.amounts import Money, as_column, cost_per_vote, sum_counts
from tallylake.operators.cleaning import with_exact_money
from tallylake.operators.joins import lookup_join
from tallylake.operators.quality import key_column

logger = logging.getLogger(__name__)

# Candidate attributes included in the wide table, and its partition columns within a year.
ATTRIBUTES = (
    "nm_candidato",
    "sg_uf",
    "sg_partido",
    "ds_cargo",
    "ds_cor_raca",
    "ds_genero",
)
PARTITION_COLUMNS = ("sg_uf", "ds_cargo")

# Cost per vote divides the first expense amount column by the first vote count column.
COST_INPUTS = ((MONEY_PREFIX, "despesa"), (COUNT_PREFIX, "votos"))

_NAME_KEY = ("ano", "nm_candidato")


@dataclass(frozen=True)
class Fact:
    """A domain whose columns starting with ``prefix`` are summed per candidate, as ``total_<column>``."""

    domain: str
    prefix: str
    first_round_only: bool = False

    def metrics(self, df: DataFrame) -> list[str]:
        """Return the names of the columns to sum."""
        return [name for name in df.columns if name.startswith(self.prefix)]

    def counts(self, df: DataFrame) -> Column:
        """Return the filter for rows to include in the sums. Including a runoff would double-count voters."""
        if self.first_round_only and "nr_turno" in df.columns:
            return F.col("nr_turno") == 1
        return F.lit(True)


ASSETS_FACT = Fact(ASSETS, MONEY_PREFIX)
EXPENSES_FACT = Fact(EXPENSES, MONEY_PREFIX)
VOTES_FACT = Fact(VOTES, COUNT_PREFIX, first_round_only=True)
RECEIPTS_FACT = Fact(RECEIPTS, MONEY_PREFIX)


@dataclass(frozen=True)
class WideSpec:
    """Configuration of the wide table's facts and cost per vote column."""

    facts: tuple[Fact, ...] = (ASSETS_FACT, EXPENSES_FACT, VOTES_FACT)
    cost_column: str = "custo_por_voto_reais"
    zero_votes_as_one: bool = False

    @property
    def domains(self) -> tuple[str, ...]:
        """The candidates domain, followed by the domain of each fact."""
        return (CANDIDATES, *(fact.domain for fact in self.facts))


DEFAULT_WIDE_SPEC = WideSpec()


def build_wide(
    tables: Mapping[str, DataFrame | None], spec: WideSpec = DEFAULT_WIDE_SPEC
) -> DataFrame:
    """Build the wide table from cleaned tables keyed by domain.

    A fact that is missing, or has no metric or no identifier, is skipped with a warning. The cost per vote
    is omitted if it depends on that fact. A fact without candidate ids is joined by name.
    """
    if tables.get(CANDIDATES) is None:
        raise MissingDataError(f"The wide table cannot be built without {CANDIDATES}")
    if missing_cols := sorted(
        {*CANDIDATE_KEY, *ATTRIBUTES}.difference(tables[CANDIDATES].columns)
    ):
        raise ColumnsError(f"{CANDIDATES} lacks {', '.join(missing_cols)}")
    wide = build_candidate_dimension(tables[CANDIDATES])
    for fact in spec.facts:
        fact_df = tables.get(fact.domain)
        if skip_reason := _get_skip_reason(fact, fact_df):
            logger.warning(
                "Leaving %s out of the wide table: %s", fact.domain, skip_reason
            )
        elif key_column(fact_df.columns) == "sq_candidato":
            wide = _join_by_id(wide, compute_fact_totals(fact_df, fact))
        else:
            logger.warning("Attaching %s by name: namesakes get no totals", fact.domain)
            wide = _join_by_name(
                wide, compute_fact_totals(fact_df, fact), name_match_column(fact)
            )
    return with_cost_per_vote(wide, spec)


def deduplicate_candidates(candidates: DataFrame) -> DataFrame:
    """Keep one row per candidate key, choosing the minimum by ``ATTRIBUTES`` so reruns are deterministic."""
    deduplicated = candidates.groupBy(*CANDIDATE_KEY).agg(
        F.min(F.struct(*ATTRIBUTES)).alias("least")
    )
    return deduplicated.select(*CANDIDATE_KEY, "least.*")


def build_candidate_dimension(candidates: DataFrame) -> DataFrame:
    """Return one row per candidate. Empty partition values become null, as partition paths cannot distinguish them."""
    partition_values = {name: F.nullif(name, F.lit("")) for name in PARTITION_COLUMNS}
    return deduplicate_candidates(candidates).withColumns(partition_values)


def preaggregate_fact(df: DataFrame, fact: Fact) -> DataFrame:
    """Compute unrounded sums per year and identifier. Column names are kept, so the result is a smaller fact table."""
    sums = []
    for name in fact.metrics(df):
        if name.startswith(MONEY_PREFIX):
            sums += Money.of(name).sum().named(name)
        else:
            sums.append(sum_counts(as_column(name)).alias(name))
    return (
        with_exact_money(df)
        .where(fact.counts(df))
        .groupBy("ano", key_column(df.columns))
        .agg(*sums)
    )


def published_total(metric: str) -> Column:
    """Convert a metric from :func:`preaggregate_fact` to its name and type in the wide table."""
    if metric.startswith(MONEY_PREFIX):
        return Money.of(metric).cents(15).alias(f"total_{metric}")
    return as_column(metric).try_cast("bigint").alias(f"total_{metric}")


def compute_fact_totals(df: DataFrame, fact: Fact) -> DataFrame:
    """Compute a fact's published totals per year and identifier."""
    return preaggregate_fact(df, fact).select(
        "ano", key_column(df.columns), *map(published_total, fact.metrics(df))
    )


def with_cost_per_vote(
    wide: DataFrame, spec: WideSpec = DEFAULT_WIDE_SPEC
) -> DataFrame:
    """Add the first expense total divided by the first vote total, if the table has both."""

    def find_total_column(prefix: str, keyword: str) -> str | None:
        total_cols = [
            name
            for name in wide.columns
            if name.startswith(f"total_{prefix}") and keyword in name
        ]
        return total_cols[0] if total_cols else None

    spending_col, votes_col = (
        find_total_column(prefix, keyword) for prefix, keyword in COST_INPUTS
    )
    if spending_col is None or votes_col is None:
        return wide
    return wide.withColumn(
        spec.cost_column, cost_per_vote(spending_col, votes_col, spec.zero_votes_as_one)
    )


def name_match_column(fact: Fact) -> str:
    """Return the name of the status column (``matched``, ``unmatched`` or ``ambiguous``) for a fact joined by name."""
    return f"{fact.domain}_name_match"


def reorder_columns(wide: DataFrame) -> DataFrame:
    """Put the key and attributes first. Reading a partitioned table moves its partition columns to the end."""
    leading_cols = (*CANDIDATE_KEY, *ATTRIBUTES)
    return wide.select(
        *leading_cols,
        *(as_column(name) for name in wide.columns if name not in leading_cols),
    )


def _get_skip_reason(fact: Fact, df: DataFrame | None) -> str | None:
    if df is None:
        return "it has no data"
    if not fact.metrics(df):
        return f"it has no {fact.prefix} column"
    if key_column(df.columns) is None:
        return "it has no candidate identifier"
    return None


def _join_by_id(wide: DataFrame, totals: DataFrame) -> DataFrame:
    joined = wide.join(
        totals.withColumn("_found", F.lit(True)), list(CANDIDATE_KEY), "left"
    )
    return joined.withColumns(_zero_fill_exprs(wide, totals)).drop("_found")


def _join_by_name(wide: DataFrame, totals: DataFrame, status_col: str) -> DataFrame:
    name_counts = (
        wide.dropna(subset="nm_candidato")
        .groupBy(*_NAME_KEY)
        .agg(F.count("*").alias("_bearers"))
    )
    totals_by_name = name_counts.join(
        totals.withColumn("_found", F.lit(True)), list(_NAME_KEY), "left"
    )
    status = (
        F.when(F.col("_bearers") > 1, "ambiguous")
        .when(F.col("_found"), "matched")
        .otherwise("unmatched")
    )
    total_exprs = {
        name: F.when(status != "ambiguous", total)
        for name, total in _zero_fill_exprs(wide, totals).items()
    }
    joined = lookup_join(wide, totals_by_name, _NAME_KEY, "left")
    return joined.withColumns({**total_exprs, status_col: status}).drop(
        "_bearers", "_found"
    )


def _zero_fill_exprs(wide: DataFrame, totals: DataFrame) -> dict[str, Column]:
    """Build expressions that default totals to zero for candidates without fact rows. Overflowed totals stay null."""
    total_cols = [name for name in totals.columns if name.startswith("total_")]
    if duplicate_cols := set(total_cols) & set(wide.columns):
        raise ColumnsError(
            f"More than one fact gives {', '.join(sorted(duplicate_cols))}"
        )
    return {
        name: F.when(F.col("_found"), as_column(name)).otherwise(0)
        for name in total_cols
    }
