"""Check that sketches and stratified sampling match exact results within their documented error bounds."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallylake.domains import EXPENSES
from tallylake.plans.inputs import read_clean
from tallylake.reports.funding import approx_distinct_donors, estimate_donors
from tallylake.reports.spending import (
    approx_expense_quantiles,
    audit_sample,
    draw_sample,
)
from tallylake.reports.suppliers import (
    approx_frequent_suppliers,
    find_frequent_suppliers,
)
from tests.support import assert_rows, sample_data_dir, select


@pytest.fixture(scope="module")
def datasets(datasets):
    """Override the sample dataset with one large enough for the sketches to return approximate results."""
    return {**datasets, "sample": sample_data_dir("sf0.1")}


def test_donor_counts_are_within_five_percent(spark, data_dir):
    sql = """
        SELECT CASE grouping(sg_partido, sg_uf) WHEN 0 THEN 'state' WHEN 1 THEN 'party' ELSE 'year' END,
               ano, sg_partido, sg_uf, count(*), count(DISTINCT nr_cpf_cnpj_doador)
        FROM receipts
        WHERE nr_cpf_cnpj_doador IS NOT NULL
        GROUP BY ano, ROLLUP (sg_partido, sg_uf)
    """
    exact_counts = {row[:-1]: row[-1] for row in select(data_dir, sql)}
    estimates = {
        row[:-1]: row.donors
        for row in approx_distinct_donors(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_donor_in_multiple_states_is_counted_once_per_year(spark):
    receipts_df = spark.range(600_000).selectExpr(
        "2022 AS ano",
        "'PA' AS sg_partido",
        "string(id % 2) AS sg_uf",
        "string(id div 2) AS nr_cpf_cnpj_doador",
    )
    assert [
        row.donors for row in estimate_donors(receipts_df).collect()
    ] == pytest.approx([300_000] * 4, rel=0.05)


def test_percentiles_are_observed_amounts_within_rank_error_bound(spark, data_dir):
    sql = """
        SELECT ano, ds_origem_despesa, list(vr_despesa_contratada::VARCHAR::DOUBLE)
        FROM expenses
        WHERE vr_despesa_contratada IS NOT NULL
        GROUP BY ALL
    """
    amounts_by_group = {
        (year, category): amounts for year, category, amounts in select(data_dir, sql)
    }
    for row in approx_expense_quantiles(spark, data_dir).collect():
        amounts = amounts_by_group.pop((row.ano, row.ds_origem_despesa))
        assert (row.expenses, row.min_amount, row.max_amount) == (
            len(amounts),
            min(amounts),
            max(amounts),
        )
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert estimate in amounts
            assert (
                sum(amount < estimate for amount in amounts)
                <= (quantile + 0.001) * len(amounts) + 1
            )
            assert (
                sum(amount <= estimate for amount in amounts)
                >= (quantile - 0.001) * len(amounts) - 1
            )
    assert not amounts_by_group


def test_reports_all_frequent_suppliers_and_excludes_rare_ones(spark, data_dir):
    sql = """
        SELECT ano, nr_cpf_cnpj_fornecedor, count(*), (sum(count(*)) OVER (PARTITION BY ano))::BIGINT
        FROM expenses
        WHERE nr_cpf_cnpj_fornecedor IS NOT NULL
        GROUP BY ano, nr_cpf_cnpj_fornecedor
    """
    estimates = {
        row[:2]: row for row in approx_frequent_suppliers(spark, data_dir).collect()
    }
    for year, supplier, row_count, year_row_count in select(data_dir, sql):
        if estimate := estimates.pop((year, supplier), None):
            assert (
                estimate.year_rows == year_row_count
                and row_count >= 0.004 * year_row_count
            )
            assert abs(estimate.estimated_rows - row_count) <= math.ceil(
                year_row_count / 1000
            )
        else:
            assert row_count < 0.005 * year_row_count
    assert not estimates


def test_finds_frequent_suppliers_when_cardinality_exceeds_sketch_capacity(spark):
    supplier_expr = "CASE WHEN id % 1000 < 5 THEN 'frequent' WHEN id < 3900 THEN 'rare' ELSE string(id) END"
    expenses_df = spark.range(1_000_000).selectExpr(
        "2022 AS ano", f"{supplier_expr} AS nr_cpf_cnpj_fornecedor"
    )
    (row,) = find_frequent_suppliers(expenses_df).collect()
    assert row.nr_cpf_cnpj_fornecedor == "frequent"
    assert row.estimated_rows == pytest.approx(5000, abs=1000)


def test_stratified_sample_is_uniform_with_correct_totals_and_weights(spark, data_dir):
    sql = """
        SELECT ano, sg_uf, sq_despesa, coalesce(sum(vr_despesa_contratada), 0)::DECIMAL(25, 2),
               count(*) OVER stratum, row_number() OVER (stratum ORDER BY sq_despesa)
        FROM expenses
        WHERE sq_despesa IS NOT NULL
        GROUP BY ano, sg_uf, sq_despesa
        WINDOW stratum AS (PARTITION BY ano, sg_uf)
    """
    population = {row[:3]: row[3:] for row in select(data_dir, sql)}
    stratum_sizes = Counter(key[:2] for key in population)
    sample = audit_sample(spark, data_dir).collect()
    assert Counter(row[:2] for row in sample) == {
        stratum: min(size, 50) for stratum, size in stratum_sizes.items()
    }

    relative_ranks = []
    for row in sample:
        amount, size, rank = population.pop(row[:3])
        assert (row.amount, row.stratum_size, row.weight) == (
            amount,
            size,
            size / min(size, 50),
        )
        relative_ranks.append((rank - 0.5) / size)
    assert sum(relative_ranks) / len(relative_ranks) == pytest.approx(
        0.5, abs=1.2 / math.sqrt(len(relative_ranks))
    )


def test_sample_depends_on_seed_but_not_row_order(spark, datasets):
    expenses_df = read_clean(spark, datasets["odd"], EXPENSES)
    sample = draw_sample(expenses_df).collect()
    assert_rows(
        draw_sample(
            expenses_df.repartition(5).sortWithinPartitions(F.desc("dt_despesa"))
        ),
        sample,
    )
    assert set(draw_sample(expenses_df, seed=1).collect()) != set(sample)
