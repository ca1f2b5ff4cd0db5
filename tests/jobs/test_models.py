"""Model tests: exact labels on all datasets, and holdout accuracy on realistic data."""

import math
from datetime import datetime, timedelta

import numpy as np
import pytest

from gradewell.plans import models
from gradewell.plans.entities_sql import CURRENT_ACCOUNTS
from gradewell.plans.features import NUMERIC_FEATURES
from gradewell.plans.features_sql import HOSPITAL_FEATURE_MASTER
from gradewell.plans.rfm import VIP
from gradewell.plans.rfm_sql import RFM_SEGMENTS
from tests.support import brute_force as plain
from tests.support import textbook
from tests.support.checks import assert_rows
from tests.support.odd_tables import write_input_tables

CUTOFF = datetime(2025, 1, 1)


def group_dated_sales_by_client(tables):
    return plain.group_by_key(
        (
            row
            for row in tables["sales_transactions"]
            if None not in (row.ykiho, row.sales_date)
        ),
        lambda row: row.ykiho,
    )


def assert_better_than_chance(labels, probabilities, min_auc, max_brier_ratio):
    assert textbook.area_under_roc(labels, probabilities) >= min_auc
    assert np.mean(
        (np.array(labels) - np.array(probabilities)) ** 2
    ) < max_brier_ratio * np.var(labels)


def test_revenue_model_labels(spark, tables):
    sales = group_dated_sales_by_client(tables)
    expected = []
    for hospital in tables.sql(HOSPITAL_FEATURE_MASTER):
        start = min(
            (row.sales_date for row in sales[hospital.ykiho]), default=datetime.max
        )
        split = (
            "train"
            if start < datetime(2023, 7, 1)
            else "test" if start < datetime(2024, 7, 1) else "score"
        )
        revenue = sum(
            row.amount or 0
            for row in sales[hospital.ykiho]
            if row.sales_date - start < timedelta(days=365)
        )
        expected.append(
            (
                hospital.ykiho,
                split,
                None if split == "score" else math.log1p(max(revenue, 0)),
            )
        )
    result = models.new_client_revenue_model(spark, tables.folder).collect()
    assert_rows([row[:3] for row in result], expected)
    assert all(math.isfinite(row.predicted) for row in result)


def test_revenue_model_beats_mean_baseline_and_can_be_reloaded(spark, sample, tmp_path):
    result = models.new_client_revenue_model(
        spark, sample.folder, str(tmp_path)
    ).collect()
    baseline = np.mean([row.actual for row in result if row.data_split == "train"])
    actual, predicted = np.array(
        [row[2:] for row in result if row.data_split == "test"]
    ).T
    assert abs(actual - predicted).mean() <= 0.85 * abs(actual - baseline).mean()
    rescored_df = models.predict_revenue(
        spark, sample.folder, str(tmp_path / "revenue_model.json")
    )
    assert_rows(rescored_df, [(row.ykiho, row.predicted) for row in result])


def test_churn_model_has_correct_labels_and_no_future_data_leakage(
    spark, tables, tmp_path
):
    expected = [
        (
            ykiho,
            not any(
                CUTOFF <= row.sales_date < CUTOFF + timedelta(days=180) for row in rows
            ),
        )
        for ykiho, rows in group_dated_sales_by_client(tables).items()
        if any(row.sales_date < CUTOFF for row in rows)
    ]
    result = models.client_churn_model(spark, tables.folder)
    assert_rows(result.drop("churn_probability"), expected)
    assert all(0 <= row.churn_probability <= 1 for row in result.collect())

    pre_cutoff_sales = [
        row
        for row in tables["sales_transactions"]
        if row.sales_date and row.sales_date < CUTOFF
    ]
    pre_cutoff_result = models.client_churn_model(
        spark, write_input_tables(tmp_path, sales_transactions=pre_cutoff_sales)
    )
    assert_rows(pre_cutoff_result.drop("churned"), result.drop("churned").collect())


def test_churn_model_beats_chance_and_can_be_reloaded(spark, sample, tmp_path):
    result = models.client_churn_model(spark, sample.folder, str(tmp_path))
    _, labels, probabilities = zip(*result.collect())
    assert_better_than_chance(labels, probabilities, 0.8, 0.8)
    rescored_df = models.predict_churn(
        spark, sample.folder, str(tmp_path / "churn_model.json"), "2025-01-01"
    )
    assert_rows(rescored_df, result.drop("churned").collect())


def test_link_model_labels(spark, tables):
    accounts = {row.client_id: row for row in tables.sql(CURRENT_ACCOUNTS)}
    expected = []
    for pair in plain.shortlists(tables):
        account = accounts[pair.client_id]
        split = (
            "score"
            if account.ykiho is None
            else "train" if account.updated_at < datetime(2024, 7, 1) else "test"
        )
        expected.append(
            (
                pair.client_id,
                pair.ykiho,
                split,
                None if split == "score" else pair.ykiho == account.ykiho,
            )
        )
    result = models.client_link_model(spark, tables.folder).collect()
    assert_rows([row[:4] for row in result], expected)
    assert all(0 <= row.match_probability <= 1 for row in result)


def test_link_model_beats_chance_and_can_be_reloaded(spark, sample, tmp_path):
    result = models.client_link_model(spark, sample.folder, str(tmp_path))
    *_, labels, probabilities = zip(*result.filter("data_split = 'test'").collect())
    assert_better_than_chance(labels, probabilities, 0.97, 0.2)
    rescored_df = models.predict_links(
        spark, sample.folder, str(tmp_path / "link_model.json")
    )
    assert_rows(rescored_df, result.drop("data_split", "is_match").collect())


def test_high_grade_factor_model_converges_to_regularized_optimum(spark, tables):
    clients = tables.sql(
        f"SELECT * FROM ({RFM_SEGMENTS}) JOIN ({HOSPITAL_FEATURE_MASTER}) USING (ykiho) WHERE segment IS NOT NULL"
    )
    terms = ("intercept", "has_dialysis_machine", *NUMERIC_FEATURES)
    is_vip = np.array([row.segment == VIP for row in clients])
    result = {
        row.term: row
        for row in models.high_grade_factor_model(spark, tables.folder).collect()
    }
    assert {term: row.n for term, row in result.items()} == dict.fromkeys(
        terms, len(clients)
    )
    if len(set(is_vip)) < 2:
        assert all(row.odds_ratio is None for row in result.values())
        return
    design_matrix = np.array(
        [
            [
                1,
                row.has_dialysis_machine == "Y",
                *(
                    math.log1p(max(getattr(row, name) or 0, 0))
                    for name in NUMERIC_FEATURES
                ),
            ]
            for row in clients
        ]
    )
    weights = np.log([result[term].odds_ratio for term in terms])
    gradient = (
        design_matrix.T @ (is_vip - 1 / (1 + np.exp(-design_matrix @ weights)))
        - np.r_[0, weights[1:]]
    )
    assert gradient == pytest.approx(0, abs=1e-7)


def test_rfm_clusters(spark, tables):
    result = sorted(models.rfm_clusters(spark, tables.folder).collect())
    clients = tables.sql(
        f"SELECT * FROM ({RFM_SEGMENTS}) WHERE recency IS NOT NULL ORDER BY ykiho"
    )
    assert [row[:2] for row in result] == [(row.ykiho, row.segment) for row in clients]
    if not clients:
        return
    log_rfm = np.log1p(np.array([row[1:4] for row in clients], float).clip(0))
    points = np.array([row[2:5] for row in result])
    labels = np.array([row.cluster_no for row in result])
    assert points == pytest.approx(
        (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    )

    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in (1, 2, 3, 4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (np.diff(centroids[:, 2]) <= 0).all()
    assert (squared_distances.argmin(axis=1) + 1 == labels).mean() >= 0.99
    assert (
        squared_distances[range(len(points)), labels - 1].sum()
        <= 0.42 * (points**2).sum()
    )
