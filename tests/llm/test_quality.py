"""Tests for the quality classifier, using synthetic high- and low-quality text."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from sightcount.llm.kernels.byte_network import (
    CHUNK_SIZE,
    ByteNetwork,
    chunk_starts,
    extract_chunks,
)
from sightcount.llm.quality import score_quality, train_quality_model
from sightcount.llm.queries import document_quality
from sightcount.llm.tables import is_held_out, read_table
from tests.llm.corpus import prose, table, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows

pytestmark = pytest.mark.concurrent

LABELS_SCHEMA = "doc_id long, quality int"


def junk(rng, words):
    return prose(rng, words).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    docs = [(doc_id, (junk, prose)[doc_id % 2](rng, 60)) for doc_id in range(60)] + [
        (60, None),
        (None, "x"),
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(61)] + [
        (0, 1),
        (1, 1),
        (2, None),
        (None, 0),
        (99, 0),
    ]
    return train_quality_model(
        with_conflicting_columns(table(spark, docs + docs[:3]), "quality"),
        with_conflicting_columns(table(spark, labels, LABELS_SCHEMA), "text"),
        steps=60,
    )


def test_held_out_accuracy_per_class(spark, sample_dir):
    result = document_quality(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(result)
    eval_df = result.filter("held_out").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    is_correct = expr("int(quality = predicted)")
    accuracy = dict(eval_df.groupBy("quality").agg(avg(is_correct)).collect())
    assert accuracy[0] >= 0.9 and accuracy[1] >= 0.98


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    docs = table(spark, [(doc_id, "some words") for doc_id in range(40)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = docs.select("doc_id", is_held_out().cast("int").alias("quality"))
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    [(score,)] = collect_sorted_rows(
        document_quality(spark, str(tmp_path)).select("score").distinct()
    )
    assert score == pytest.approx(1 / (labels.filter("quality = 0").count() + 2))


@pytest.mark.parametrize("length", [0, 1, CHUNK_SIZE, CHUNK_SIZE + 1, 1_000, 54_321])
def test_overlapping_chunks_cover_entire_text(length):
    _, starts = chunk_starts(np.array([length]))
    assert (starts[0], starts[-1]) == (0, max(length - CHUNK_SIZE, 0))
    assert np.all(np.diff(starts) <= CHUNK_SIZE - 8)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork()
    network.weights = {
        name: rng.normal(0, 0.2, initial.shape)
        for name, initial in network.weights.items()
    }
    data = rng.integers(0, 20, 3 * CHUNK_SIZE, np.uint8)
    offsets = CHUNK_SIZE * np.arange(4)
    labels = np.array([0.0, 1.0, 1.0])
    gradients = network.gradients(
        extract_chunks(data, offsets[:-1], offsets[1:])[:, None], labels
    )

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.probabilities(data, offsets))).mean()

    for name, weights in network.weights.items():
        base_loss = compute_loss()
        delta = rng.normal(0, 1e-8, weights.shape)
        weights += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-3
        )


def test_long_text_is_scored_without_truncation(spark, model):
    rng = random.Random(2)
    good_text = prose(rng, 2_000)
    bad_text = junk(rng, 2_000)
    docs = table(
        spark, [(1, good_text + bad_text * 100), (2, bad_text + good_text * 100)]
    )
    assert collect_sorted_rows(
        score_quality(docs, model).select("doc_id", "predicted")
    ) == [(1, 0), (2, 1)]


def test_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        table(spark, [(None, None), (1, ""), (1, ""), (2, "é")]), "predicted"
    )
    rows = score_quality(docs, model).collect()
    assert len(rows) == 4 and rows[0].score == pytest.approx(rows[1].score)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    assert rows[0]["doc"] == {"extra": 1}


def test_empty_inputs(spark, model):
    assert score_quality(table(spark, []), model).collect() == []
    untrained_model = train_quality_model(
        table(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    assert collect_sorted_rows(
        score_quality(table(spark, [(1, "x")]), untrained_model, 0.5)
    ) == [(1, "x", 0.5, 1)]
