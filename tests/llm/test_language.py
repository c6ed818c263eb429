"""Tests for language identification, using two small synthetic languages."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, when

from sightcount.llm.kernels.arrays import flatten_bytes
from sightcount.llm.kernels.suffix_automaton import SuffixAutomaton
from sightcount.llm.language import identify_language, train_language_model
from sightcount.llm.queries import document_languages
from sightcount.llm.tables import is_held_out, read_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCS_SCHEMA,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

pytestmark = pytest.mark.concurrent

LABELLED_SCHEMA = f"{DOCS_SCHEMA}, lang string"
SYLLABLES = {"north": "brr sk tho gry ul", "south": "la mé ño ci ва"}


def count_phrases_brute_force(exemplar, text):
    count = 0
    while text:
        length = 1
        while length < len(text) and text[: length + 1] in exemplar:
            length += 1
        count, text = count + 1, text[length:]
    return count


@settings(deadline=None)
@given(
    st.text("ab é", max_size=60), st.lists(st.text("abc é", max_size=50), max_size=4)
)
def test_suffix_automaton_finds_longest_matches(exemplar, texts):
    texts = [*texts, "".join(texts) * 30]
    counts = SuffixAutomaton(exemplar.encode()).count_phrases(
        *flatten_bytes(pa.array(texts))
    )
    assert counts.tolist() == [
        count_phrases_brute_force(exemplar.encode(), t.encode()) for t in texts
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, prose(rng, 80, SYLLABLES[lang]), lang)
        for doc_id in range(9)
        for lang in SYLLABLES
    ]
    rows += [
        (None, prose(rng, 9), None),
        (1, None, "mute"),
        (2, "123", "mute"),
        (3, "x", "tiny"),
    ]
    return train_language_model(
        with_conflicting_columns(table(spark, rows, LABELLED_SCHEMA))
    )


def test_held_out_accuracy(spark, sample_dir):
    result = document_languages(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(result)
    eval_df = result.filter("held_out").join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert eval_df.agg(avg(expr("int(lang = lang_pred)"))).first()[0] >= 0.98


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    docs = table(spark, [(doc_id, "some words") for doc_id in range(40)])
    docs = docs.withColumn("lang", when(is_held_out(), "secret").otherwise("open"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    result = (
        document_languages(spark, str(tmp_path))
        .select("held_out", "lang_pred")
        .distinct()
    )
    assert collect_sorted_rows(result) == [(False, "open"), (True, "open")]


def test_edge_case_rows(spark, model):
    rng = random.Random(2)
    north, south = (prose(rng, 30, SYLLABLES[lang]) for lang in SYLLABLES)
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 — !?", "und"),
        (north, "north"),
        (north, "north"),
    ]
    cases += [(south.upper(), "south")]
    docs = with_conflicting_columns(
        table(spark, [(None, *case) for case in cases], LABELLED_SCHEMA)
    )
    result = identify_language(docs, model)

    assert list(model.automata) == ["north", "south", "tiny"]
    assert set(result.columns) >= set(CONFLICTING_COLUMNS)
    rows = result.select("lang", "lang_pred", F.round("score", 1)).collect()
    assert list(map(tuple, rows)) == [
        (lang, lang, float(lang != "und")) for _, lang in cases
    ]


def test_long_mixed_text_returns_dominant_language_and_its_share(spark, model):
    north, south = (prose(random.Random(3), 400, SYLLABLES[lang]) for lang in SYLLABLES)
    text = north * 300 + south * 700
    _, _, lang, score, _ = identify_language(table(spark, [(1, text)]), model).first()
    assert lang == "south"
    assert score == pytest.approx(
        700 * len(south.encode()) / len(text.encode()), abs=0.03
    )


def test_tie_break_prefers_language_with_more_documents(spark):
    rows = [(1, "same", "rare"), (2, "same", "usual"), (3, "same", "usual")]
    docs = table(spark, rows, LABELLED_SCHEMA)
    result = identify_language(docs, train_language_model(docs, exemplar_bytes=5))
    assert collect_sorted_rows(result.select("lang_pred", "score").distinct()) == [
        ("usual", 0.5)
    ]


def test_empty_inputs(spark, model):
    empty_df = table(spark, [], LABELLED_SCHEMA)
    assert identify_language(empty_df, model).collect() == []
    untrained_result = identify_language(
        table(spark, [(1, "words")]), train_language_model(empty_df)
    )
    assert collect_sorted_rows(untrained_result) == [(1, "words", "und", 0.0, None)]


def test_rejects_too_many_languages(spark):
    docs = table(
        spark, [(doc_id, "text", str(doc_id)) for doc_id in range(3)], LABELLED_SCHEMA
    )
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(docs, all_exemplar_bytes=2_048)
