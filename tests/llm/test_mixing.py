"""Tests for mixing a corpus to target shares by raking (iterative proportional fitting)."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from sightcount.llm.mixing import (
    BALANCED,
    Target,
    mix_to_targets,
    add_token_count_and_topic,
)
from sightcount.llm.queries import balanced_mixture
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

pytestmark = pytest.mark.concurrent

SOURCE_DOCS_SCHEMA = "doc_id long, source string, n_tokens long"


def sum_tokens_by(df, column, weight_expr):
    return dict(
        df.groupBy(column).agg(F.sum(col("n_tokens") * expr(weight_expr))).collect()
    )


def test_sample_documents_meet_every_target(spark, sample_dir):
    result = balanced_mixture(spark, sample_dir)
    assert "Python" not in get_physical_plan(result)
    for target in BALANCED:
        totals = sum_tokens_by(result, target.column, "1")
        scale = (
            sum(totals.values())
            / 2
            / sum(tokens**target.exponent for tokens in totals.values())
        )
        expected = {
            value: scale * tokens**target.exponent for value, tokens in totals.items()
        }
        assert sum_tokens_by(result, target.column, "probability") == pytest.approx(
            expected, rel=0.01
        )


def test_probabilities_and_sample_match_reference_raking(spark):
    counts = np.array([[30_000, 5_000], [4_000, 9_000], [6_000, 6_000]])
    cells = [(*index, int(count)) for index, count in np.ndenumerate(counts)]
    docs = table(spark, cells, "source int, lang int, docs int").selectExpr(
        "*", "explode(sequence(1, docs)) AS no"
    )
    docs = docs.selectExpr(
        "no * 10 + source * 2 + lang AS doc_id", "source", "lang", "1 n_tokens"
    )
    targets = [
        Target("source", {"0": 0.4}, exponent=0),
        Target("lang", {"0": 0.25, "1": 0.25}),
    ]
    result = mix_to_targets(docs, targets, token_share=0.2, tolerance=1e-4)

    fitted = counts.astype(float)
    for _ in range(100):
        fitted *= np.array([[4_800], [3_600], [3_600]]) / fitted.sum(
            axis=1, keepdims=True
        )
        fitted *= 6_000 / fitted.sum(axis=0)
    rates = [
        row[2]
        for row in collect_sorted_rows(
            result.select("source", "lang", "probability").distinct()
        )
    ]
    assert rates == pytest.approx((fitted / counts).ravel(), abs=1e-3)
    selected_tokens = sum_tokens_by(result, "source", "int(selected)")
    assert selected_tokens == pytest.approx({0: 4_800, 1: 3_600, 2: 3_600}, rel=0.05)


def test_edge_case_rows_and_infeasible_targets(at_scale):
    rows = [
        (1, None, 40),
        (1, None, 40),
        (None, "rare", 5),
        (3, "banned", 15),
        (4, "mute", None),
    ]
    rows += [(5, "rare", 0)]
    docs = with_conflicting_columns(
        table(at_scale, rows, SOURCE_DOCS_SCHEMA), "probability", "weight", "tokens"
    )
    result = mix_to_targets(docs, [Target("source", {"rare": 0.6, "banned": 0})])
    expected = [(1, 0.25), (1, 0.25), (None, 1.0), (3, 0.0), (4, 0.0), (5, 0.0)]
    assert_same_rows(result.select("doc_id", "probability"), expected)


def test_adds_token_count_and_topic(spark):
    texts = [
        None,
        "",
        "Été, 2 fois!",
        "The PRICE of a server, an API",
        "price court",
        "a " * 10**6,
    ]
    result = add_token_count_and_topic(
        with_conflicting_columns(table(spark, enumerate(texts)), "topic")
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(result.select("doc_id", "n_tokens", "topic"))
    ] == [
        *((0, "general"), (0, "general"), (3, "general")),
        *((7, "software"), (2, "commerce"), (10**6, "general")),
    ]


def test_empty_input(spark):
    assert (
        mix_to_targets(
            table(spark, [], SOURCE_DOCS_SCHEMA), [Target("source")]
        ).collect()
        == []
    )


def test_rejects_shares_summing_to_more_than_one():
    with pytest.raises(ValueError, match="source"):
        Target("source", {"a": 0.7, "b": 0.7})
