"""Tests for line-level deduplication."""

from __future__ import annotations

import pytest

from sightcount.llm.line_dedup import drop_repeated_lines
from sightcount.llm.queries import repeated_lines
from tests.llm.corpus import assert_matches_sql, table, with_conflicting_columns
from tests.support import sort_rows, get_physical_plan, collect_sorted_rows

pytestmark = pytest.mark.concurrent

LINE = "é" + "x" * 39


def run_line_dedup(docs):
    return collect_sorted_rows(
        drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", "kept_text")
    )


def test_sample_documents_match_sql_reference(spark, sample_dir):
    assert_matches_sql(spark, sample_dir, repeated_lines)


def test_line_length_and_document_count_thresholds(spark):
    short_line, rare_line = LINE[:-1], "y" * 40
    rows = [
        (doc_id, f"{LINE}\n {short_line} \n{rare_line}\n{rare_line}")
        for doc_id in range(4)
    ]
    rows += [(4, f"{LINE}\n{short_line}\n{LINE}")]
    expected = [
        (doc_id, 4, 1, f" {short_line} \n{rare_line}\n{rare_line}")
        for doc_id in range(4)
    ]
    assert run_line_dedup(table(spark, rows)) == [*expected, (4, 3, 0, rows[4][1])]


def test_dedup_keys_ignore_only_ascii_case_and_ascii_whitespace(spark):
    duplicates = [f"\t\x0b{LINE}\x0c\r", f" é{'X' * 39}", LINE, LINE]
    retained = [LINE.upper(), f"\xa0{LINE}", LINE]
    result = run_line_dedup(table(spark, enumerate(duplicates + retained)))
    assert [kept_text for *_, kept_text in result] == ["", "", "", "", *retained]


def test_edge_case_rows(at_scale):
    rare_line = "z" * 50
    rows = [(1, f"{LINE}\n{rare_line}")] * 3 + [
        (1, f"a\n{LINE}\n"),
        (None, f"{rare_line}\n{LINE}"),
    ]
    rows += [(doc_id, f"{LINE}\n{rare_line}") for doc_id in (2, 3, 4)] + [
        (5, LINE),
        (6, None),
        (7, ""),
    ]
    expected = [(doc_id, 2, 1, rare_line) for doc_id in (1, 1, 1, None, 2, 3, 4)]
    expected += [(1, 3, 1, "a\n"), (5, 1, 0, LINE), (6, 1, 0, ""), (7, 1, 0, "")]
    assert run_line_dedup(
        with_conflicting_columns(table(at_scale, rows), "n_lines", "dropped")
    ) == sort_rows(expected)


def test_line_shared_by_all_documents_and_very_long_text(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", f"'{LINE}\n' || id AS text")
    result = drop_repeated_lines(
        docs.union(table(spark, [(-1, f"{LINE}\nown\n" * 100_000)]))
    )
    assert "Python" not in get_physical_plan(result)
    outliers_df = result.filter("kept_text != string(doc_id)").select(
        "doc_id", "kept_text"
    )
    assert collect_sorted_rows(outliers_df) == [
        (-1, "own\n" * 100_000),
        (19_999, f"{LINE}\n19999"),
    ]


def test_empty_input(spark):
    assert run_line_dedup(table(spark, [])) == []
