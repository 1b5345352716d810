"""Streaming aggregations that maintain tables of running totals.

Each job upserts its updated groups after every micro-batch. The state store counts each row exactly once
and the upserts are idempotent, so a job can be stopped safely at any point.
Filings can arrive months late and must still be counted, so there is no watermark. State grows with the
number of groups rather than rows, and is kept on disk in RocksDB.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.domains import CANDIDATE_KEY
from tallylake.functions.amounts import Money, ratio, sum_counts
from tallylake.functions.parsing import parse_day
from tallylake.operators.cleaning import clean
from tallylake.operators.quality import is_negative, exceeds_null_key_threshold
from tallylake.operators.wide import VOTES_FACT, published_total, with_cost_per_vote
from tallylake.runtime.settings import rocksdb_state_store
from tallylake.runtime.workspace import materialize
from tallylake.sources.merging import KeyedTable
from tallylake.streaming.arrivals import LiveTable, StreamConfig

_AMOUNT = "vr_despesa_contratada"
_VOTES = "qt_votos_nominais"


def start_vote_totals(
    raw_votes_df: DataFrame, table: str, config: StreamConfig
) -> LiveTable:
    """Start a stream that aggregates votes by candidate, round and state."""
    key_columns = ("ano", "nr_turno", "sg_uf", "sq_candidato")
    votes_df = clean(raw_votes_df).dropna(subset=["sq_candidato", "nr_turno"])
    totals_df = votes_df.groupBy(*key_columns).agg(
        F.count("*").alias("reports"),
        sum_counts(_VOTES).alias("votes"),
        sum_counts("qt_votos_nominais_validos").alias("valid_votes"),
        F.max("ingestion_date").alias("last_report"),
    )
    return _start_upsert_stream(totals_df, key_columns, table, config)


def start_weekly_spending(
    raw_expenses_df: DataFrame,
    table: str,
    quarantine_table: str,
    config: StreamConfig,
    late_after_days: int = 30,
) -> LiveTable:
    """Start a stream that aggregates total and late-filed spending by party and week of the expense date.

    A second query appends raw rows without a valid date to ``quarantine_table``.
    """
    key_columns = ("ano", "sg_partido", "week_start")
    expense_date = parse_day("dt_despesa")
    valid_df = (
        clean(raw_expenses_df, exact_money=True)
        .withColumn("day", expense_date)
        .dropna(subset="day")
    )
    is_late = F.datediff("ingestion_date", "day") > late_after_days
    weekly_spending = valid_df.withColumn("week_start", F.trunc("day", "week")).groupBy(
        *key_columns
    )
    weekly_spending = weekly_spending.agg(
        F.count("*").alias("expenses"),
        Money.of(_AMOUNT).sum().cents().alias("amount"),
        F.count_if(is_late).alias("late_expenses"),
        Money.of(_AMOUNT).only(is_late).sum().cents().alias("late_amount"),
    )
    quarantine_writer = config.writer(
        raw_expenses_df.where(expense_date.isNull()), "undated"
    ).format("parquet")
    live_table = _start_upsert_stream(weekly_spending, key_columns, table, config)
    return replace(
        live_table,
        queries=(*live_table.queries, quarantine_writer.start(quarantine_table)),
    )


def start_quality_monitor(
    raw_expenses_df: DataFrame, table: str, config: StreamConfig
) -> LiveTable:
    """Start a stream of expense quality metrics by ingestion date, setting ``alert`` where a quality gate would fail.

    Alerts are re-evaluated as more of a delivery arrives, so an early null-rate alert may clear later.
    """
    key_columns = ("ano", "ingestion_date")
    counts_df = (
        clean(raw_expenses_df)
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("sq_candidato")).alias("null_keys"),
            F.count_if(F.isnull("nm_candidato")).alias("null_names"),
            F.count_if(is_negative(_AMOUNT)).alias("negative_amounts"),
        )
    )
    has_violations = (F.col("null_names") > 0) | (F.col("negative_amounts") > 0)
    alert = (
        exceeds_null_key_threshold(F.col("row_count"), F.col("null_keys"))
        | has_violations
    )
    metrics_df = counts_df.withColumns(
        {"null_key_rate": ratio("null_keys", "row_count"), "alert": alert}
    )
    return _start_upsert_stream(metrics_df, key_columns, table, config)


def start_cost_per_vote(
    raw_expenses_df: DataFrame,
    raw_votes_df: DataFrame,
    candidates_df: DataFrame,
    table: str,
    config: StreamConfig,
) -> LiveTable:
    """Start a stream that maintains spending, first-round votes and cost per vote for each candidate.

    ``candidates_df`` must be static and already cleaned. The two streams are unioned into one aggregation
    instead of using a stream-stream join, so either may lag behind the other.
    """

    def finalize_totals(df: DataFrame) -> DataFrame:
        return with_cost_per_vote(
            df.select(*CANDIDATE_KEY, published_total(_AMOUNT), published_total(_VOTES))
        )

    candidate_keys_df = materialize(
        candidates_df.select(*CANDIDATE_KEY).dropna().distinct()
    )
    amount, zero = Money.of(_AMOUNT), F.lit(0)
    zero_totals_df = finalize_totals(
        candidate_keys_df.select(
            "*", *Money(zero, zero).named(_AMOUNT), zero.alias(_VOTES)
        )
    )
    KeyedTable(table, CANDIDATE_KEY, zero_totals_df.schema).insert_missing(
        zero_totals_df
    )

    votes_df = clean(raw_votes_df)
    votes_df = votes_df.where(VOTES_FACT.counts(votes_df)).select(
        *CANDIDATE_KEY, _VOTES
    )
    expenses_df = clean(raw_expenses_df, exact_money=True).select(
        *CANDIDATE_KEY, *amount.named(_AMOUNT)
    )
    totals = expenses_df.unionByName(votes_df, allowMissingColumns=True).groupBy(
        *CANDIDATE_KEY
    )
    totals = totals.agg(*amount.sum().named(_AMOUNT), sum_counts(_VOTES).alias(_VOTES))

    def filter_registered_candidates(updates_df: DataFrame) -> DataFrame:
        return updates_df.join(candidate_keys_df, list(CANDIDATE_KEY), "left_semi")

    return _start_upsert_stream(
        finalize_totals(totals),
        CANDIDATE_KEY,
        table,
        config,
        filter_registered_candidates,
    )


def _start_upsert_stream(
    totals_df: DataFrame,
    key_columns: Sequence[str],
    table: str,
    config: StreamConfig,
    transform_batch: Callable[[DataFrame], DataFrame] = lambda updates_df: updates_df,
) -> LiveTable:
    target_table = KeyedTable(table, tuple(key_columns), totals_df.schema)
    writer = config.writer(totals_df, "totals").outputMode("update")
    with rocksdb_state_store(totals_df.sparkSession):
        query = writer.foreachBatch(
            lambda updates_df, _batch_id: target_table.upsert(
                transform_batch(updates_df)
            )
        ).start()
    return LiveTable(lambda: target_table.read(totals_df.sparkSession), (query,))
