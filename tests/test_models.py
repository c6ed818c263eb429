"""Evaluate the forecast and fault models on held-out data, and clustering against k-means."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from sightcount.plans.devices.faults import device_fault_scores
from sightcount.plans.devices.forecast import device_traffic_forecast
from sightcount.plans.devices.profiles import device_profile_clusters
from tests.odd_tables import odd_tables
from tests.support import (
    START,
    assert_same_rows,
    make_message,
    make_payload,
    query,
    collect_sorted_rows,
    write_tables,
)


@pytest.mark.parametrize("tables", ["small_dir", "large_dir", "odd_dir"])
def test_forecast_beats_seasonal_naive_baseline(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    expected_sql = """
        SELECT device_id, day, count(DISTINCT capture_id) FILTER (capture_date = day),
            count(DISTINCT capture_id) FILTER (capture_date = day - 7)
        FROM (SELECT *, DATE '2024-12-16' + unnest(range(7))::INT AS day FROM archive)
        GROUP BY ALL
        HAVING bool_or(capture_date BETWEEN DATE '2024-09-30' AND DATE '2024-12-15')
    """
    result = device_traffic_forecast(spark, data_dir, str(tmp_path))
    assert_same_rows(result.drop("forecast"), query(data_dir, expected_sql))

    actual, last_week, forecast = np.array(
        [row[2:] for row in collect_sorted_rows(result)]
    ).T
    errors = (abs(forecast - actual).mean(), abs(last_week - actual).mean())
    assert (forecast >= 0).all()
    assert errors[0] <= (0.9 if len(actual) >= 1_000 else 1) * errors[1]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/errors"), [errors])


def test_forecast_has_no_leakage_from_holdout_week(spark, odd_dir, tmp_path):
    history = [
        row
        for row in odd_tables()["capture_archive"]
        if (row[2] or 0) < START - 7 * 86_400
    ]
    history_only_df = device_traffic_forecast(
        spark, write_tables(tmp_path, capture_archive=history)
    )
    full_data_df = device_traffic_forecast(spark, odd_dir)
    assert collect_sorted_rows(history_only_df.drop("actual")) == collect_sorted_rows(
        full_data_df.drop("actual")
    )


def squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def kmeans_cost(points, rng):
    centroids = points[[rng.integers(len(points))]]
    while (
        len(centroids) < 8
        and (sq_dists := squared_distances(points, centroids).min(axis=1)).any()
    ):
        candidates = [
            np.vstack([centroids, point])
            for point in rng.choice(points, 4, p=sq_dists / sq_dists.sum())
        ]
        centroids = min(
            candidates,
            key=lambda candidate: squared_distances(points, candidate)
            .min(axis=1)
            .sum(),
        )
    for _ in range(50):
        labels = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return squared_distances(points, centroids).min(axis=1).sum()


@pytest.mark.parametrize("tables", ["small_dir", "sample_dir", "large_dir", "odd_dir"])
def test_profile_cluster_cost_is_close_to_reference_kmeans(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    hours_sql = """
        SELECT device_id, list(capture_time % 86400 // 3600)
        FROM (SELECT DISTINCT capture_id, device_id, capture_time, capture_date FROM archive)
        WHERE capture_date IS NOT NULL GROUP BY ALL HAVING count(*) >= 20 ORDER BY device_id
    """
    hours_by_device = dict(query(data_dir, hours_sql))
    counts = np.array(
        [np.bincount(hours, minlength=24) for hours in hours_by_device.values()]
    )
    points = counts / counts.sum(axis=1, keepdims=True)

    rows = collect_sorted_rows(device_profile_clusters(spark, data_dir))
    expected_stats = zip(hours_by_device, counts.sum(axis=1), counts.argmax(axis=1))
    assert [row[:3] for row in rows] == list(expected_stats)
    cluster_ids, labels = np.unique([row[3] for row in rows], return_inverse=True)
    assert set(cluster_ids) <= set(range(8))

    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(len(cluster_ids))]
    )
    sq_dists = squared_distances(points, centroids)
    assigned_sq_dists = sq_dists[np.arange(len(points)), labels]
    assert [row[4] for row in rows] == pytest.approx(np.sqrt(assigned_sq_dists))
    assert (assigned_sq_dists <= sq_dists.min(axis=1) + 1e-12).mean() >= 0.95
    best_cost = min(
        kmeans_cost(points, np.random.default_rng(seed)) for seed in range(10)
    )
    assert (
        assigned_sq_dists.sum()
        <= (1.25 if len(points) >= 100 else 1.5) * best_cost + 1e-12
    )


@pytest.mark.parametrize("captures", [19, 20])
def test_profile_clusters_with_at_most_one_device(spark, tmp_path, captures):
    archive = [
        (capture_id, "cam", START, None, None) for capture_id in range(captures)
    ] * 2
    result = device_profile_clusters(
        spark, write_tables(tmp_path, capture_archive=archive)
    )
    assert collect_sorted_rows(result) == (
        [("cam", 20, 0, 0, 0.0)] if captures == 20 else []
    )


def test_faulty_devices_score_higher_than_healthy_devices(spark, large_dir, tmp_path):
    rows = collect_sorted_rows(device_fault_scores(spark, large_dir, str(tmp_path)))
    faulty_scores, healthy_scores = (
        np.array([row[4] for row in rows if row[2] is label]) for label in (True, False)
    )
    auc = (np.sign(faulty_scores[:, None] - healthy_scores[None]).mean() + 1) / 2
    assert auc >= 0.75
    assert spark.read.parquet(
        f"{tmp_path}/quality"
    ).first().area_under_roc == pytest.approx(auc)
    assert len(PipelineModel.load(f"{tmp_path}/model").stages) == 2


def test_fault_scores_count_messages_on_inspection_date(spark, odd_dir):
    expected_sql = """
        SELECT inspection_id, device_id, faulty, count(msg_key) FROM device_inspections
        LEFT JOIN capture_messages ON msg_key = device_id AND arrived_at::DATE = inspected_on
        WHERE inspected_on >= DATE '2025-01-01' GROUP BY ALL
    """
    result = device_fault_scores(spark, odd_dir)
    assert_same_rows(result.drop("score"), query(odd_dir, expected_sql))
    assert all(0 <= row[4] <= 1 for row in collect_sorted_rows(result))


def test_fault_scores_have_no_leakage_from_future_labels_or_messages(
    spark, odd_dir, tmp_path
):
    cutoff, tables = date(2024, 12, 26), odd_tables()
    data_dir = write_tables(
        tmp_path,
        capture_messages=[
            row for row in tables["capture_messages"] if row[5].date() <= cutoff
        ],
        device_inspections=[
            row if row[2] < cutoff else (*row[:3], not row[3])
            for row in tables["device_inspections"]
        ],
    )
    cutoff_inspection_ids = {
        row[0] for row in tables["device_inspections"] if row[2] == cutoff
    }
    results = [
        device_fault_scores(spark, input_dir, score_from=cutoff)
        for input_dir in (odd_dir, data_dir)
    ]
    scores = [
        [
            row[4]
            for row in collect_sorted_rows(result)
            if row[0] in cutoff_inspection_ids
        ]
        for result in results
    ]
    assert scores[0]
    assert scores[0] == pytest.approx(scores[1])


@pytest.mark.parametrize("verdict", [None, False, True])
def test_fault_scores_with_minimal_training_data(spark, tmp_path, verdict):
    data_dir = write_tables(
        tmp_path,
        capture_messages=[make_message(0, make_payload(["v"]))],
        device_inspections=[
            (1, "cam", date(2024, 12, 23), verdict),
            (2, "x", date(2025, 1, 1), None),
        ],
    )
    [(*inspection, score)] = collect_sorted_rows(device_fault_scores(spark, data_dir))
    assert inspection == [2, "x", None, 0]
    assert 0 <= score <= 1
