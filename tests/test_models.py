"""Tests that evaluate the models on a held-out election year and on degenerate inputs."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallylake.domains import ASSETS, CANDIDATES, EXPENSES, RECEIPTS, VOTES
from tallylake.models.anomalies import campaign_anomaly_scores, score_campaigns
from tallylake.models.categories import expense_category_classifier, predict_categories
from tallylake.models.elected import elected_classifier, predict_election
from tallylake.models.styles import cluster_campaigns, spending_profile_clusters
from tallylake.plans.inputs import read_campaigns, read_clean
from tests.support import assert_rows, make_clean_df, select


def _area_under_curve(scores: list[float], labels: list[bool]) -> float:
    scores = np.array(scores, dtype=float)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_election_forecast_auc_is_no_worse_than_spending_baseline(spark, datasets):
    data_dir = datasets["sample"]
    predicate = "ano = (SELECT max(ano) FROM campaigns) AND sq_candidato IS NOT NULL"
    spending = dict(
        select(
            data_dir,
            f"SELECT sq_candidato, total_vr_despesa_contratada FROM campaigns WHERE {predicate}",
        )
    )
    predictions = elected_classifier(spark, data_dir).collect()
    assert sorted(row.sq_candidato for row in predictions) == sorted(spending)

    labelled = [row for row in predictions if row.elected is not None]
    labels = [row.elected for row in labelled]
    baseline_auc = _area_under_curve(
        [spending[row.sq_candidato] or 0 for row in labelled], labels
    )
    assert (
        _area_under_curve([row.probability for row in labelled], labels)
        >= baseline_auc - 0.05
    )


def test_election_forecast_has_no_label_leakage_from_target_year(spark, datasets):
    campaigns_df = read_campaigns(spark, datasets["odd"])
    candidates_df = read_clean(spark, datasets["odd"], CANDIDATES)
    predictions = (
        predict_election(campaigns_df, candidates_df).drop("elected").collect()
    )
    assert all(0 <= row.probability <= 1 for row in predictions)
    masked_df = candidates_df.withColumn(
        "ds_sit_tot_turno", F.when(F.col("ano") < 2022, F.col("ds_sit_tot_turno"))
    )
    assert_rows(predict_election(campaigns_df, masked_df).drop("elected"), predictions)


def test_election_forecast_is_constant_without_training_data(spark, datasets):
    campaigns_df = read_campaigns(spark, datasets["odd"])
    candidates_df = read_clean(spark, datasets["odd"], CANDIDATES)
    assert_rows(
        predict_election(campaigns_df, candidates_df, 2010)
        .select("probability")
        .distinct(),
        [[0.0]],
    )


def test_category_classifier_outperforms_majority_class_baseline(spark, datasets):
    data_dir = datasets["sample"]
    train_filter = "ds_despesa IS NOT NULL AND ano < (SELECT max(ano) FROM expenses)"
    ((majority_class,),) = select(
        data_dir, f"SELECT mode(ds_origem_despesa) FROM expenses WHERE {train_filter}"
    )
    labelled = (
        expense_category_classifier(spark, data_dir)
        .dropna(subset="ds_origem_despesa")
        .collect()
    )
    error_count = sum(
        row.predicted_category != row.ds_origem_despesa for row in labelled
    )
    assert len(labelled) > 1000
    assert 3 * error_count <= sum(
        row.ds_origem_despesa != majority_class for row in labelled
    )


def test_category_classifier_learns_rare_class_from_few_examples(spark):
    rows = (
        [(2018, "diesel", "Fuel")] * 200
        + [(2018, "palanque", "Events")] * 2
        + [(2022, "palanque", None)]
    )
    predictions_df = predict_categories(
        make_clean_df(spark, EXPENSES, "ano ds_despesa ds_origem_despesa", rows)
    )
    assert predictions_df.first().predicted_category == "Events"


def test_category_is_predicted_for_every_expense_with_description(spark, datasets):
    predictions_df = expense_category_classifier(spark, datasets["odd"])
    columns = "ano, sq_despesa, sq_candidato, ds_despesa, ds_origem_despesa"
    expected = select(
        datasets["odd"],
        f"SELECT {columns} FROM expenses WHERE ano = 2022 AND ds_despesa IS NOT NULL",
    )
    assert_rows(
        predictions_df.dropna(subset="predicted_category").drop("predicted_category"),
        expected,
    )


def test_category_classifier_uses_full_text_ignores_case_and_trains_on_prior_years(
    spark,
):
    long_text = "misc " * 5000 + "Panfleto"
    rows = [
        (2018, "óleo diesel", "Fuel"),
        (2018, "panfleto cartaz", "Print"),
        (2018, "óleo", None),
    ] * 3
    rows += [
        (2022, "ÓLEO", "New"),
        (2022, "óleo", "New"),
        (2022, long_text, None),
        (2022, None, "Fuel"),
    ]
    expenses_df = make_clean_df(
        spark, EXPENSES, "ano ds_despesa ds_origem_despesa", rows
    )
    predictions_df = predict_categories(expenses_df).select(
        "ds_despesa", "predicted_category"
    )
    assert_rows(
        predictions_df, [("ÓLEO", "Fuel"), ("óleo", "Fuel"), (long_text, "Print")]
    )
    assert_rows(
        predict_categories(expenses_df, 2018).select("predicted_category"), [[None]] * 9
    )


def test_clusters_are_compact_and_report_distance_to_centroid(spark, data_dir):
    query = """
        SELECT ano, sq_candidato, ds_origem_despesa, sum(vr_despesa_contratada)::DOUBLE
        FROM expenses
        WHERE sq_candidato IS NOT NULL AND ds_origem_despesa IS NOT NULL AND vr_despesa_contratada > 0
        GROUP BY ALL
    """
    spending = defaultdict(dict)
    for year, key, category, amount in select(data_dir, query):
        spending[year, key][category] = amount
    categories = sorted(set().union(*spending.values()))
    rows = spending_profile_clusters(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(spending)

    amounts = np.array(
        [
            [spending[row[:2]].get(category, 0) for category in categories]
            for row in rows
        ]
    )
    profiles = amounts / amounts.sum(axis=1, keepdims=True)
    clusters = np.array([row.cluster for row in rows])
    assert set(clusters) == set(range(5))
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), clusters]
    assert [row.distance for row in rows] == pytest.approx(
        assigned_distances.tolist(), abs=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.95
    assert (assigned_distances**2).sum() <= 0.75 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("styles", [0, 1, 3, 5])
def test_few_distinct_profiles_form_separate_clusters(spark, styles):
    rows = []
    for profile in range(styles):
        for scale in range(1, 300 if profile == 0 else 3):
            rows += [
                (f"{profile}-{scale}", "Fuel", str(scale * 7)),
                (f"{profile}-{scale}", "Rent", str(scale * profile)),
            ]
    expenses_df = make_clean_df(
        spark, EXPENSES, "sq_candidato ds_origem_despesa vr_despesa_contratada", rows
    )
    assignments = cluster_campaigns(expenses_df).collect()
    assert len({(row.sq_candidato[0], row.cluster) for row in assignments}) == styles
    assert len({row.cluster for row in assignments}) == styles
    assert all(row.distance < 1e-12 for row in assignments)


def test_clustering_handles_high_cardinality_categories(spark):
    rows = [(str(i % 7), f"category {i}", "1") for i in range(10_003)]
    expenses_df = make_clean_df(
        spark, EXPENSES, "sq_candidato ds_origem_despesa vr_despesa_contratada", rows
    )
    assignments = cluster_campaigns(expenses_df).collect()
    sizes = Counter(row.cluster for row in assignments)
    assert len(sizes) == 5
    # The seven profiles have disjoint categories, and each splits its spending equally across 1,429 of them.
    assert all(
        row.distance == pytest.approx(((1 - 1 / sizes[row.cluster]) / 1429) ** 0.5)
        for row in assignments
    )


def test_injected_anomaly_has_top_audit_rank(spark):
    keys = [str(i) for i in range(10, 70)]
    votes = [(key, "1", "1" if key == "42" else f"{key}0") for key in keys]
    expenses = [(key, supplier, f"{key}00") for key in keys for supplier in "abc"]
    scores_df = score_campaigns(
        make_clean_df(spark, CANDIDATES, "sq_candidato", [[key] for key in keys]),
        make_clean_df(
            spark,
            ASSETS,
            "sq_candidato vr_bem_candidato",
            [(key, f"{key}000") for key in keys],
        ),
        make_clean_df(
            spark,
            EXPENSES,
            "sq_candidato nr_cpf_cnpj_fornecedor vr_despesa_contratada",
            expenses,
        ),
        make_clean_df(spark, VOTES, "sq_candidato nr_turno qt_votos_nominais", votes),
        make_clean_df(
            spark,
            RECEIPTS,
            "sq_candidato vr_receita",
            [(key, f"{key}00") for key in keys] * 3,
        ),
    )
    top_anomaly = scores_df.where("audit_rank = 1").first()
    assert (top_anomaly.sq_candidato, top_anomaly.main_signal) == (
        "42",
        "spending_per_vote",
    )
    assert top_anomaly.main_deviation > 10


def test_every_campaign_has_finite_score_and_unique_rank_within_year(spark, data_dir):
    rows = campaign_anomaly_scores(spark, data_dir).collect()
    expected_keys = select(
        data_dir,
        "SELECT ano, sq_candidato FROM register WHERE sq_candidato IS NOT NULL",
    )
    assert_rows((row[:2] for row in rows), expected_keys)
    assert all(math.isfinite(row.anomaly_score) for row in rows)
    rank_by_year = Counter()
    for row in sorted(rows, key=lambda row: (-row.anomaly_score, row.sq_candidato)):
        rank_by_year[row.ano] += 1
        assert row.audit_rank == rank_by_year[row.ano]
