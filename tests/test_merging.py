"""Tests for incremental loads into keyed tables, current expenses, candidate history and the gold wide table."""

from itertools import permutations
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.domains import CANDIDATES, EXPENSES
from tallylake.errors import ColumnsError, LakeError
from tallylake.operators.wide import EXPENSES_FACT, WideSpec
from tallylake.plans.amendments import read_current_expenses, merge_expenses
from tallylake.plans.gold import publish_gold, read_gold, replace_years
from tallylake.plans.history import merge_register, read_history
from tallylake.plans.refresh import apply_load, initialize_state
from tallylake.plans.silver import publish_silver
from tallylake.reports.measures import TOTAL_SPENDING
from tallylake.runtime.actions import run_concurrently, create_local_df
from tallylake.runtime.workspace import materialize, new_temp_path
from tallylake.sources import merging
from tallylake.sources.lake import overwrite_partitions
from tallylake.sources.merging import KeyedTable
from tests.support import assert_rows, make_clean_df, day, get_file_mtimes

_SCHEMA = (
    StructType().add("ano", "integer").add("name", "string").add("value", "integer")
)


class _SimulatedCrash(Exception):
    pass


def _crash_during_partition_overwrite(rows, table, partition_by):
    """Simulate a worst-case crash, after the old partitions are deleted but before the new ones are committed."""
    mtimes_before = get_file_mtimes(table)
    overwrite_partitions(rows, table, partition_by)
    for new_file in get_file_mtimes(table).keys() - mtimes_before.keys():
        Path(table, new_file).unlink()
    raise _SimulatedCrash


def test_upsert_replaces_by_key_and_writes_only_incoming_rows(spark, tmp_path):
    table = KeyedTable(str(tmp_path), ("ano", "name"), _SCHEMA)
    table.upsert(
        create_local_df(
            spark, [(2018, "a", 1), (2022, "a", 1), (2022, None, 1)], _SCHEMA
        )
    )
    mtimes_before = get_file_mtimes(tmp_path)

    table.upsert(create_local_df(spark, [(2022, None, 2), (2022, "b", 2)], _SCHEMA))
    table.upsert(create_local_df(spark, [], _SCHEMA))
    table.insert_missing(
        create_local_df(spark, [(2022, "b", 3), (2022, "c", 3)], _SCHEMA)
    )
    assert_rows(
        table.read(spark),
        [
            (2018, "a", 1),
            (2022, "a", 1),
            (2022, None, 2),
            (2022, "b", 2),
            (2022, "c", 3),
        ],
    )
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
    assert spark.read.parquet(str(tmp_path)).count() == 6


def test_compaction_drops_superseded_rows_and_skips_unchanged_partitions(
    spark, tmp_path
):
    table = KeyedTable(str(tmp_path), ("ano", "name"), _SCHEMA, compact_every=3)
    table.upsert(
        create_local_df(
            spark, [(2018, "a", 1), (2022, "a", 1), (2022, "b", 1)], _SCHEMA
        )
    )
    mtimes_2018 = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path).items()
        if "ano=2018" in path
    }
    for value in (2, 3, 4):
        table.upsert(create_local_df(spark, [(2022, "a", value)], _SCHEMA))
    assert_rows(table.read(spark), [(2018, "a", 1), (2022, "a", 4), (2022, "b", 1)])
    assert spark.read.parquet(str(tmp_path)).count() == 4
    assert mtimes_2018.items() < get_file_mtimes(tmp_path).items()


def test_next_upsert_recovers_interrupted_merge_exactly_once(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(str(tmp_path), ("ano", "name"), _SCHEMA, compact_every=2)
    table.upsert(create_local_df(spark, [(2022, "a", 1)], _SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(_SimulatedCrash):
        patch.setattr(
            merging, "overwrite_partitions", _crash_during_partition_overwrite
        )
        table.upsert(create_local_df(spark, [(2022, "b", 2)], _SCHEMA))

    table.upsert(create_local_df(spark, [(2022, "c", 3)], _SCHEMA))
    table.upsert(create_local_df(spark, [(2022, "d", 4)], _SCHEMA))
    assert_rows(table.read(spark).drop("ano"), [("a", 1), ("b", 2), ("c", 3), ("d", 4)])


@pytest.mark.parametrize(
    "order", [("early", "late", "early"), ("late", "early", "late")]
)
def test_merge_expenses_keeps_latest_version_regardless_of_load_order(
    spark, tmp_path, order
):
    expenses_path = str(tmp_path / "expenses")
    quarantine_path = str(tmp_path / "aside")
    columns = "sq_despesa sq_candidato vr_despesa_contratada ingestion_date"
    early = [
        ("a", "1", "90", day(0)),
        ("b", "2", "5", day(0)),
        ("b", None, "7", day(0)),
        (None, "1", "1", day(0)),
    ]
    late = [
        ("a", None, None, day(9)),
        ("b", "3", "7", day(0)),
        ("b", "1", None, day(0)),
        ("c", "1", "-2", day(9)),
    ]
    for load_id in order:
        mtimes_before = get_file_mtimes(tmp_path)
        load_df = make_clean_df(
            spark, EXPENSES, columns, early if load_id == "early" else late
        )
        merge_expenses(load_df, load_id, expenses_path, quarantine_path)
    assert get_file_mtimes(tmp_path) == mtimes_before
    expected = [
        ("a", None, None, day(0), day(9)),
        ("b", "3", 7, day(0), day(0)),
        ("c", "1", -2, day(9), day(9)),
    ]
    assert_rows(read_current_expenses(spark, expenses_path).drop("ano"), expected)
    assert spark.read.parquet(quarantine_path).count() == 1


def test_history_is_independent_of_load_order(spark):
    loads = [
        [
            ("1", "PA", day(0)),
            ("1", "PB", day(0)),
            ("1", "PA", day(1)),
            ("1", "PA", day(9)),
            (None, "PA", day(0)),
        ],
        [("1", None, day(5)), ("2", None, day(5))],
        [("1", None, day(6)), ("2", None, day(2))],
    ]

    def build_history(ordered_loads):
        path = new_temp_path(spark, "history")
        for rows in ordered_loads:
            merge_register(
                make_clean_df(
                    spark, CANDIDATES, "sq_candidato sg_partido ingestion_date", rows
                ),
                path,
            )
        return read_history(spark, path).drop("ano", "ds_cargo", "ds_sit_tot_turno")

    expected = [
        ("1", 1, "PA", day(0), day(5), False),
        ("1", 2, None, day(5), day(9), False),
        ("1", 3, "PA", day(9), None, True),
        ("2", 1, None, day(2), None, True),
    ]
    for history_df in run_concurrently(spark, build_history, permutations(loads)):
        assert_rows(history_df, expected)


class TestIncrementalGold:
    EARLY = (
        [("still", "AC"), ("paid", "SP"), ("moved", "TO"), (None, "SP")],
        [("paid", "0,004"), ("late", "5")],
    )
    LATE = (
        [("late", "SP"), ("moved", "RJ"), ("still", "AC"), (None, "SP")],
        [("paid", "0,004"), ("unknown", "9")],
    )
    REFRESHED = [
        ("still", "AC", "0.00"),
        ("paid", "SP", "0.01"),
        ("moved", "RJ", "0.00"),
        ("late", "SP", "5.00"),
        (None, "SP", "0.00"),
    ]

    @pytest.fixture
    def apply(self, spark, lake, tmp_path):
        def run(load_id, candidates, expenses):
            candidates_df = make_clean_df(
                spark, CANDIDATES, "sq_candidato sg_uf", candidates
            )
            load = {
                CANDIDATES: candidates_df.withColumn(
                    "ds_cargo", F.lit("SUPLENTE/SENADOR 1")
                ),
                EXPENSES: make_clean_df(
                    spark, EXPENSES, "sq_candidato vr_despesa_contratada", expenses
                ),
            }
            return apply_load(
                load,
                load_id,
                str(tmp_path / "state"),
                lake.gold,
                WideSpec((EXPENSES_FACT,)),
            ).drop("ano")

        return run

    def _published(self, spark, lake):
        return read_gold(spark, lake.gold).select(
            "sq_candidato", "sg_uf", F.col(TOTAL_SPENDING).cast("string")
        )

    def test_load_rewrites_only_affected_partitions_and_is_idempotent(
        self, spark, lake, apply
    ):
        apply("early", *self.EARLY)
        unaffected_mtimes = {
            path: mtime
            for path, mtime in get_file_mtimes(lake.gold).items()
            if "sg_uf=AC" in path
        }

        assert_rows(
            apply("late", *self.LATE),
            [("late", "inserted"), ("moved", "updated"), ("paid", "updated")],
        )
        assert_rows(self._published(spark, lake), self.REFRESHED)
        mtimes_after_load = get_file_mtimes(lake.gold)
        assert (
            unaffected_mtimes and unaffected_mtimes.items() < mtimes_after_load.items()
        )

        apply("late", *self.LATE)
        assert apply("nothing new", [], []).isEmpty()
        assert get_file_mtimes(lake.gold) == mtimes_after_load

    def test_interrupted_load_can_be_retried(self, spark, lake, apply, monkeypatch):
        apply("early", *self.EARLY)
        with monkeypatch.context() as patch, pytest.raises(_SimulatedCrash):
            patch.setattr(
                merging, "overwrite_partitions", _crash_during_partition_overwrite
            )
            apply("late", *self.LATE)
        assert apply("late", *self.LATE).count() == 3
        assert_rows(self._published(spark, lake), self.REFRESHED)

    def test_load_into_gold_built_from_silver_requires_initialized_state(
        self, spark, lake, tmp_path, apply
    ):
        spec = WideSpec((EXPENSES_FACT,))
        state_dir = tmp_path / "state"
        rows = [(year, key, "SP", "100") for year in (2018, 2022) for key in "ab"]
        silver_tables = {
            CANDIDATES: make_clean_df(
                spark,
                CANDIDATES,
                "ano sq_candidato sg_uf vr_despesa_max_campanha",
                rows,
            ),
            EXPENSES: make_clean_df(
                spark, EXPENSES, "ano sq_candidato sg_uf vr_despesa_contratada", rows
            ),
        }
        publish_silver(silver_tables, lake.silver)
        publish_gold(spark, lake.silver, lake.gold, spec=spec)
        late_load = ([("a", "SP")], [("a", "5"), ("b", "5")])
        with pytest.raises(LakeError, match="published 2022"):
            apply("late", *late_load)

        initialize_state(spark, lake.silver, str(state_dir), lake.gold, spec)
        # Corrupt the 2018 state files to verify that a 2022 load does not read them.
        for path in state_dir.glob("*/ano=2018/*.parquet"):
            path.write_bytes(b"no Parquet")
        apply("late", *late_load)
        expected = [
            (key, "SP", total) for key in "ab" for total in ("100.00", "105.00")
        ]
        assert_rows(self._published(spark, lake), expected)

        publish_gold(spark, lake.silver, lake.gold, [2022], spec)
        with pytest.raises(LakeError, match="published 2022"):
            apply("after a rebuild", *late_load)

    def test_retrying_interrupted_load_does_not_overwrite_later_rebuild(
        self, spark, lake, apply, monkeypatch
    ):
        apply("early", *self.EARLY)
        rebuilt_df = materialize(
            read_gold(spark, lake.gold).where("sq_candidato = 'paid'")
        )
        with monkeypatch.context() as patch, pytest.raises(_SimulatedCrash):
            patch.setattr(
                merging, "overwrite_partitions", _crash_during_partition_overwrite
            )
            apply("late", *self.LATE)
        replace_years(rebuilt_df, lake.gold, [2022])
        with pytest.raises(LakeError):
            apply("late", *self.LATE)
        assert_rows(self._published(spark, lake), [("paid", "SP", "0.00")])

    def test_later_load_allows_missing_domain_but_rejects_metric_schema_drift(
        self, spark, lake, tmp_path, apply
    ):
        apply("early", *self.EARLY)
        target_args = (str(tmp_path / "state"), lake.gold, WideSpec((EXPENSES_FACT,)))
        expenses_df = make_clean_df(
            spark, EXPENSES, "sq_candidato vr_despesa_contratada", [("still", "7")]
        )
        with pytest.raises(ColumnsError):
            apply_load(
                {EXPENSES: expenses_df.withColumn("vr_outra", F.lit(1.0))},
                "drifted",
                *target_args
            )
        assert_rows(
            apply_load({EXPENSES: expenses_df}, "expenses only", *target_args),
            [(2022, "still", "updated")],
        )
        assert ("still", "AC", "7.00") in self._published(spark, lake).collect()
