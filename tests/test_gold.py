"""Tests for publishing the gold wide table and registering it in the catalog."""

from decimal import Decimal
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import StructType

from tallylake.domains import CANDIDATES, CORE_DOMAINS, EXPENSES, VOTES, bronze_schema
from tallylake.errors import LakeError, MissingDataError
from tallylake.plans.gold import (
    rank_by_cost_per_vote,
    gold_campaign_table,
    gold_zero_votes_as_one,
    publish_gold,
    read_gold,
    register_gold,
    temporary_table,
)
from tallylake.plans.silver import publish_silver
from tallylake.reports.measures import COST_PER_VOTE, TOTAL_SPENDING, TOTAL_VOTES
from tallylake.runtime import folders
from tallylake.sources.lake import Lake, table_path
from tallylake.sources.silver import read_silver
from tests.support import (
    assert_rows,
    make_clean_df,
    get_file_mtimes,
    make_raw_df,
    records,
    write_file,
    write_raw,
)


def _write_silver(spark, lake, domain, columns, rows):
    publish_silver({domain: make_clean_df(spark, domain, columns, rows)}, lake.silver)


def _publish_register(spark, lake, rows, years=None):
    _write_silver(spark, lake, CANDIDATES, "ano sq_candidato sg_uf ds_cargo", rows)
    publish_gold(spark, lake.silver, lake.gold, years)


def test_year_rebuild_drops_stale_partitions_from_storage_and_catalog(
    spark, lake, table_name
):
    _publish_register(
        spark,
        lake,
        [(2018, "1", "SP", "A"), (2022, "1", "SP", "A"), (2022, "2", "RJ", "A")],
    )
    register_gold(spark, lake.gold, table_name)
    mtimes_2018 = {
        path: mtime
        for path, mtime in get_file_mtimes(lake.gold).items()
        if "ano=2018" in path
    }

    _publish_register(spark, lake, [(2022, "1", "MG", "A")], [2022])
    register_gold(spark, lake.gold, table_name)
    assert mtimes_2018.items() < get_file_mtimes(lake.gold).items()
    assert len(get_file_mtimes(lake.gold)) == 2
    partitions = [["ano=2018/sg_uf=SP/ds_cargo=A"], ["ano=2022/sg_uf=MG/ds_cargo=A"]]
    assert_rows(spark.sql(f"SHOW PARTITIONS {table_name}"), partitions)
    assert_rows(
        spark.table(table_name).select("ano", "sg_uf"), [(2018, "SP"), (2022, "MG")]
    )


def test_partition_values_round_trip(spark, lake, table_name):
    rows = [
        (2022, "1", "01", "SUPLENTE/SENADOR"),
        (2022, "2", "02", " #NE# 1º%"),
        (2022, "3", None, None),
    ]
    _publish_register(spark, lake, rows)
    register_gold(spark, lake.gold, table_name)
    for gold_df in (read_gold(spark, lake.gold), spark.table(table_name)):
        assert_rows(gold_df.select("ano", "sq_candidato", "sg_uf", "ds_cargo"), rows)


def test_catalog_schema_evolves_with_columns_from_later_years(spark, lake, table_name):
    _publish_register(
        spark, lake, [(2018, "1", "SP", "A"), (2022, "1", "SP", "A")], [2018]
    )
    register_gold(spark, lake.gold, table_name)
    assert TOTAL_VOTES not in spark.table(table_name).columns
    register_gold(
        spark, lake.gold, table_name, StructType.fromDDL(f"{TOTAL_VOTES} bigint")
    )
    assert_rows(spark.table(table_name).select("ano", TOTAL_VOTES), [(2018, None)])

    _write_silver(
        spark, lake, VOTES, "sq_candidato nr_turno qt_votos_nominais", [("1", "1", "5")]
    )
    publish_gold(spark, lake.silver, lake.gold, [2022])
    register_gold(spark, lake.gold, table_name)
    totals_df = spark.table(table_name).select(
        "ano", TOTAL_VOTES, f"{TOTAL_VOTES}_validos"
    )
    assert_rows(totals_df, [(2018, None, None), (2022, 5, 0)])


def test_register_gold_does_not_drop_managed_table_with_same_name(
    spark, lake, table_name
):
    spark.range(3).write.saveAsTable(table_name)
    _publish_register(spark, lake, [(2022, "1", "SP", "A")])
    with pytest.raises(LakeError, match="not an external table"):
        register_gold(spark, lake.gold, table_name)
    assert spark.table(table_name).count() == 3


def test_rank_by_cost_per_vote_sorts_nulls_last(spark, lake, table_name):
    _write_silver(
        spark,
        lake,
        EXPENSES,
        "sq_candidato vr_despesa_contratada",
        [("20", "8"), ("110", "8"), ("3", "-8")],
    )
    votes = [(key, "1", "2") for key in ("20", "110", "3")]
    _write_silver(spark, lake, VOTES, "sq_candidato nr_turno qt_votos_nominais", votes)
    _publish_register(
        spark, lake, [(2022, key, "SP", "A") for key in ("1", "2", "20", "110", "3")]
    )
    register_gold(spark, lake.gold, table_name)
    ranked_df = rank_by_cost_per_vote(spark, table_name, limit=4).select(
        "position", "sq_candidato", COST_PER_VOTE
    )
    assert_rows(ranked_df, [(1, "3", -4), (2, "110", 4), (3, "20", 4), (4, "1", None)])


def test_publish_skips_empty_fact_partition_but_raises_on_missing_or_corrupt_data(
    spark, lake
):
    with pytest.raises(MissingDataError):
        publish_gold(spark, lake.silver, lake.gold, [2022])

    votes_dir = Path(lake.silver, VOTES, "ano=2022")
    write_file(votes_dir / "_SUCCESS", "")
    _publish_register(spark, lake, [(2022, "1", "SP", "A")])
    mtimes_before = get_file_mtimes(lake.gold)
    assert TOTAL_VOTES not in read_gold(spark, lake.gold).columns

    # Simulate a corrupt Parquet file.
    write_file(votes_dir / "part-0.parquet", "no Parquet")
    with pytest.raises(Py4JJavaError):
        publish_gold(spark, lake.silver, lake.gold)
    assert get_file_mtimes(lake.gold) == mtimes_before


def test_write_failure_during_rebuild_preserves_published_year(spark, lake):
    _publish_register(spark, lake, [(2022, "1", "SP", "A")])
    mtimes_before = get_file_mtimes(lake.gold)
    # The write fails because the partition directory name exceeds the filesystem's length limit.
    with pytest.raises(Py4JJavaError):
        _publish_register(
            spark, lake, [(2022, "1", "SP", "A"), (2022, "2", "SP", "x" * 300)]
        )
    assert get_file_mtimes(lake.gold) == mtimes_before


def test_interrupted_swap_is_recovered_even_if_next_run_fails(spark, lake, monkeypatch):
    def interrupt_swap(spark, source, target, original_move=folders.move):
        if "_next" in source:
            raise InterruptedError
        original_move(spark, source, target)

    _publish_register(spark, lake, [(2022, "old", "SP", "A")])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "move", interrupt_swap)
        _publish_register(spark, lake, [(2022, "new", "RJ", "A")])
    with pytest.raises(Py4JJavaError):
        _publish_register(spark, lake, [(2022, "doomed", "SP", "x" * 300)])
    assert_rows(read_gold(spark, lake.gold).select("sq_candidato"), [["new"]])


def test_accepts_silver_with_string_typed_vote_counts_and_rounds(spark, lake):
    votes = [
        ("1", "1", "5"),
        ("1", " 01", "2"),
        ("1", "1º", "70"),
        ("1", "2", "900"),
        ("1", "1", "many"),
    ]
    raw_df = make_raw_df(
        spark, VOTES, "sq_candidato nr_turno qt_votos_nominais", votes
    ).drop("ano", "ingestion_date")
    raw_df.write.parquet(f"{lake.silver}/{VOTES}/ano=2022")
    _publish_register(spark, lake, [(2022, "1", "SP", "A")])
    assert read_gold(spark, lake.gold).first()[TOTAL_VOTES] == 7


def test_totals_are_exact_or_null_and_silver_retains_all_columns(
    spark, lake, tmp_path, monkeypatch
):
    amounts = {
        "cents": ["99999999999999,99", "-99999999999999,00"],
        "huge": ["1e30", "-1e25"],
    }
    amounts["reversed"] = ["1e30", "5", "-1e30"]
    expenses = [(key, amount) for key in amounts for amount in amounts[key]]
    tables = {CANDIDATES: records("sq_candidato", zip(amounts))}
    tables[EXPENSES] = records("sq_candidato vr_despesa_contratada", expenses)
    for domain in CORE_DOMAINS:
        write_raw(tmp_path / f"{domain}.parquet", domain, tables.get(domain, []))
    monkeypatch.setattr(Lake, "temporary", lambda spark: lake)

    for query in (gold_campaign_table, gold_zero_votes_as_one):
        totals_df = query(spark, str(tmp_path)).select("sq_candidato", TOTAL_SPENDING)
        assert_rows(
            totals_df, [("cents", Decimal("0.99")), ("huge", None), ("reversed", 5)]
        )
    for domain in CORE_DOMAINS:
        assert set(bronze_schema(domain).names) <= set(
            read_silver(spark, table_path(lake.silver, domain)).columns
        )


def test_temporary_table_cleans_up_catalog_but_keeps_data_files(spark, lake):
    _publish_register(spark, lake, [(2022, "1", "SP", "A")])
    with temporary_table(spark) as name:
        register_gold(spark, lake.gold, name)
    assert not spark.catalog.databaseExists(name.partition(".")[0])
    assert read_gold(spark, lake.gold).count() == 1
