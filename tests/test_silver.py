"""Tests for which partitions the silver job writes, rejects and leaves unchanged."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallylake.domains import ASSETS, CANDIDATES, SEATS, VOTES
from tallylake.plans.silver import publish_silver
from tallylake.sources.lake import read_with_merged_schema, list_years, table_path
from tests.support import assert_rows, make_clean_df, get_file_mtimes


def _create_keys_df(spark, domain, *rows):
    return make_clean_df(spark, domain, "ano sq_candidato", rows)


def _read_stored_keys(spark, lake, domain):
    return read_with_merged_schema(spark, table_path(lake.silver, domain)).select(
        "ano", "sq_candidato"
    )


def test_overwrites_only_year_partitions_that_pass_validation(spark, lake, caplog):
    publish_silver(
        {
            VOTES: _create_keys_df(
                spark, VOTES, (2014, "old"), (2018, "old"), (2022, "old")
            )
        },
        lake.silver,
    )
    preserved_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(lake.silver).items()
        if "ano=2022" not in path
    }

    results = publish_silver(
        {
            VOTES: _create_keys_df(
                spark, VOTES, (2018, "new"), (2018, None), (2022, "new")
            )
        },
        lake.silver,
    )
    assert [(result.year, result.status) for result in results] == [
        (2018, "failed_null_keys"),
        (2022, "written"),
    ]
    assert_rows(
        _read_stored_keys(spark, lake, VOTES),
        [(2014, "old"), (2018, "old"), (2022, "new")],
    )
    assert preserved_mtimes.items() < get_file_mtimes(lake.silver).items()
    assert all(
        path.endswith(".snappy.parquet") for path in get_file_mtimes(lake.silver)
    )
    assert "2018: failed_null_keys (1 of 2 sq_candidato are null)" in caplog.text


def test_failed_domain_cancels_remaining_domains_for_same_year_only(spark, lake):
    both_years = [(2018, "1"), (2022, "1")]
    tables = {
        CANDIDATES: _create_keys_df(spark, CANDIDATES, *both_years),
        ASSETS: _create_keys_df(spark, ASSETS, (2022, "1")),
        VOTES: _create_keys_df(spark, VOTES, *both_years),
    }
    statuses = [result.status for result in publish_silver(tables, lake.silver)]
    assert statuses == [
        "written",
        "failed_empty",
        "cancelled",
        "written",
        "written",
        "written",
    ]
    assert list_years(spark, table_path(lake.silver, VOTES)) == [2022]


def test_rejects_empty_year(spark, lake):
    (result,) = publish_silver(
        {VOTES: _create_keys_df(spark, VOTES, (2018, "1"))}, lake.silver, [2022]
    )
    assert result.status == "failed_empty"
    assert not get_file_mtimes(lake.silver)


@pytest.mark.parametrize(
    ("require_key", "status"), [(False, "written_without_key"), (True, "failed_no_key")]
)
def test_domain_without_key_column_warns_or_fails(
    spark, lake, caplog, require_key, status
):
    seats = make_clean_df(spark, SEATS, "qt_vaga", [[None]])
    (result,) = publish_silver({SEATS: seats}, lake.silver, require_key=require_key)
    assert result.status == status and status in caplog.text
    assert bool(get_file_mtimes(lake.silver)) is not require_key


def test_partial_write_failure_preserves_existing_partition(spark, lake):
    publish_silver({VOTES: _create_keys_df(spark, VOTES, (2022, "old"))}, lake.silver)
    df = _create_keys_df(spark, VOTES, (2022, "new"), (2022, "fatal")).repartition(2)
    failing_df = df.withColumn(
        "nr_zona",
        F.when(F.col("sq_candidato") == "fatal", F.raise_error("stop")).cast("string"),
    )
    with pytest.raises(PySparkException, match="stop"):
        publish_silver({VOTES: failing_df}, lake.silver)
    assert_rows(_read_stored_keys(spark, lake, VOTES), [(2022, "old")])
