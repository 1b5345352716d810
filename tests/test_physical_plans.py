"""Tests for the physical plan properties that determine whether jobs scale to large datasets."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallylake.domains import CANDIDATES, RECEIPTS, VOTES
from tallylake.networks.transfers import find_rings
from tallylake.operators.cleaning import clean
from tallylake.operators.joins import lookup_join
from tallylake.operators.quality import check_keys, check_rules
from tallylake.operators.similar_names import fuzzy_match_names
from tallylake.operators.wide import DEFAULT_WIDE_SPEC, build_wide
from tallylake.plans.gold import rank_by_cost_per_vote, publish_gold, register_gold
from tallylake.plans.inputs import read_raw_tables, read_clean
from tallylake.plans.silver import clean_tables, publish_silver
from tallylake.reports.voting import lead_per_town
from tallylake.sources.bronze import read_raw
from tallylake.sources.lake import Lake, read_year, table_path
from tallylake.sources.silver import read_ingestion_dates, read_silver
from tests.support import (
    assert_rows,
    make_clean_df,
    get_file_mtimes,
    physical_plan,
    session_settings,
)


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="module")
def published(spark, datasets) -> Lake:
    lake = Lake.temporary(spark)
    publish_silver(
        clean_tables(
            read_raw_tables(spark, datasets["odd"], DEFAULT_WIDE_SPEC.domains)
        ),
        lake.silver,
        [2022],
    )
    publish_gold(spark, lake.silver, lake.gold)
    return lake


def test_cleaning_uses_single_scan_without_shuffle_or_python_udfs(spark, datasets):
    plan = physical_plan(clean(read_raw(spark, datasets["odd"], VOTES)))
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_quality_checks_use_single_scan_with_column_pruning(spark, datasets):
    votes_df = read_clean(spark, datasets["odd"], VOTES)
    assert re.findall("ReadSchema: (.*)", physical_plan(check_keys(votes_df))) == [
        "struct<sq_candidato:string>"
    ]
    assert re.findall("ReadSchema: (.*)", physical_plan(check_rules(votes_df))) == [
        "struct<nm_candidato:string>"
    ]


def test_wide_table_shuffles_each_input_once_after_partial_aggregation(
    spark, published
):
    tables = {
        domain: read_year(spark, table_path(published.silver, domain), 2022)
        for domain in DEFAULT_WIDE_SPEC.domains
    }
    plan = physical_plan(build_wide(tables))
    assert (
        plan.count("Exchange") == len(re.findall(r"Exchange .*\n.*partial_", plan)) == 4
    )
    assert "EqualTo(nr_turno,1)" in plan
    assert "ds_despesa" not in plan and "nm_municipio" not in plan


def test_silver_reads_prune_partitions_by_ingestion_date(spark, published):
    path = table_path(published.silver, VOTES)
    silver_df = read_silver(spark, path)
    max_date = silver_df.agg(F.max("ingestion_date")).first()[0]
    plan = physical_plan(silver_df.where(F.col("ingestion_date") == max_date))
    assert re.search(rf"PartitionFilters: \[.*ingestion_date#\d+ = {max_date}", plan)
    partition_files = {
        file for file in silver_df.inputFiles() if f"={max_date}/" in file
    }
    assert (
        set(read_ingestion_dates(spark, path, [max_date]).inputFiles())
        == partition_files
        < set(silver_df.inputFiles())
    )


def test_small_gold_partition_is_written_as_single_file(published):
    partition_dirs = [
        path.rsplit("/", 1)[0] for path in get_file_mtimes(published.gold)
    ]
    assert len(partition_dirs) == len(set(partition_dirs)) > 1


def test_catalog_queries_prune_partitions_and_avoid_global_sort(
    spark, published, table_name
):
    register_gold(spark, published.gold, table_name)
    single_state_df = spark.table(table_name).where("sg_uf = 'SP'")
    assert re.search(
        r"PartitionFilters: \[.*sg_uf#\d+ = SP", physical_plan(single_state_df)
    )
    plan = physical_plan(rank_by_cost_per_vote(spark, table_name))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_lead_per_town_applies_window_group_limit_before_shuffle(spark, datasets):
    plan = physical_plan(lead_per_town(read_clean(spark, datasets["odd"], VOTES)))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* 2, Partial", plan)


def test_fuzzy_match_does_not_broadcast_signatures_based_on_input_size(spark):
    names_df = spark.range(10).selectExpr("2022 AS ano", "string(id) AS name")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert "Broadcast" not in physical_plan(
            fuzzy_match_names(names_df, names_df, ["ano"])
        )


def test_find_rings_never_broadcasts_graph(spark, monkeypatch):
    transfers = [
        (donor, recipient, "1")
        for donor, recipient in ("ab", "bc", "ca", "cd", "de", "ed", "ef")
    ]
    receipts_df = make_clean_df(
        spark, RECEIPTS, "sq_candidato_doador sq_candidato vr_receita", transfers
    )
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, path):
        writer._df.collect()
        plans.append(physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        rings_df = find_rings(
            receipts_df, make_clean_df(spark, CANDIDATES, "sq_candidato", "abcdef")
        )
        expected = [
            (2022, key, ring[0], len(ring), 1, len(ring))
            for ring in ("abc", "de")
            for key in ring
        ]
        assert_rows(rings_df, expected)
    assert plans and not any(
        "Broadcast" in plan for plan in [*plans, physical_plan(rings_df)]
    )


def test_lookup_join_with_group_totals_splits_skewed_partition(spark):
    df = spark.range(300_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id") % 5000).alias("key"), F.xxhash64("id")
    )
    skew_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.shuffle.partitions": "32",
    }
    with session_settings(spark, skew_settings):
        joined_df = lookup_join(
            df.toDF("key", "payload"), df.groupBy("key").count(), ["key"]
        )
        summary_df = joined_df.agg(F.count("*"), F.max("count"), F.max("payload"))
        assert summary_df.collect()[0][:2] == (300_000, 100_000)
    assert "skew=true" in physical_plan(summary_df)
