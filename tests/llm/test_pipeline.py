"""Per-stage and end-to-end tests for the corpus pipeline, using a synthetic corpus."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from sightcount.llm.queries import document_quality
from sightcount.llm.tables import read_table
from sightcount.workspace import materialize
from tests.llm.corpus import prose, table, with_conflicting_columns
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.concurrent

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_documents(spark, rows):
    records = [
        (doc_id, text, None, f"s{len(text or '') % 2}", len(text or ""))
        for doc_id, text in rows
    ]
    return with_conflicting_columns(
        table(spark, records, DOCUMENTS_SCHEMA),
        "predicted",
        "kept_text",
        "contaminated",
    )


def write_corpus(spark, folder, docs, labels=(), items=()):
    docs.write.parquet(f"{folder}/documents.parquet")
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    table(spark, items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rng = random.Random(1)
    footer, item = prose(rng, 15), prose(rng, 25)
    clean = {doc_id: prose(rng, 120) for doc_id in range(60)}
    junk = {doc_id: prose(rng, 80).replace(" ", "!! ") for doc_id in range(100, 120)}
    injected = {
        200: footer,
        201: clean[1],
        202: f"{clean[2]} more",
        203: f"{prose(rng, 90)} {item}",
    }
    rows = [(doc_id, f"{text}\n{footer}") for doc_id, text in clean.items()] + [
        *(junk | injected).items()
    ]
    rows += [rows[0], (None, prose(rng, 99)), (300, f"{footer}\n{prose(rng, 99)}")]
    labels = [(doc_id, int(doc_id in clean)) for doc_id in clean | junk]
    docs = make_documents(spark, rows)
    data_dir = write_corpus(spark, tmp_path, docs, labels, [(1, item)])

    removed_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, data_dir), name)
        assert result.dtypes == docs.dtypes
        removed_ids.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_rows(
                    docs[["doc_id"]].exceptAll(result[["doc_id"]])
                )
            ]
        )
        docs = result
    assert removed_ids == [list(junk), [200], [0, 201, 202], [203]]
    actual = collect_sorted_rows(
        docs.filter("doc_id < 100").select("doc_id", "text", "n_chars")
    )
    assert actual == [(doc_id, text, len(text)) for doc_id, text in clean.items()]
    assert 15 < corpus_pipeline.draw_mixture(spark, docs, data_dir).count() < 45


@pytest.mark.concurrent
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_null_and_empty_text(spark, small_dir, name):
    docs = make_documents(spark, [(None, None), (1, None), (2, ""), (3, "")])
    row_count = dict(corpus_pipeline.STAGES)[name](spark, docs, small_dir).count()
    assert row_count in {"quality_classifier": (0, 4), "source_mixing": (0,)}.get(
        name, (4,)
    )


def test_quality_filter_treats_unlabelled_and_labelled_documents_equally(
    spark, small_dir
):
    unlabelled_df = read_table(spark, small_dir, "documents").selectExpr(
        "-1 - doc_id doc_id", "text"
    )
    result = corpus_pipeline.keep_good_quality(spark, unlabelled_df, small_dir)
    expected = collect_sorted_rows(
        document_quality(spark, small_dir).filter("predicted = 1").select("doc_id")
    )
    assert 0 < len(expected) < unlabelled_df.count()
    assert collect_sorted_rows(result.selectExpr("-1 - doc_id")) == expected


@pytest.mark.parametrize("quality", [0, 1, None])
def test_single_class_labels_keep_all_documents(spark, tmp_path, quality):
    docs = make_documents(
        spark, [(doc_id, prose(random.Random(doc_id), 30)) for doc_id in range(5)]
    )
    data_dir = write_corpus(spark, tmp_path, docs, [(1, quality)])
    assert corpus_pipeline.keep_good_quality(spark, docs, data_dir).count() == 5


def test_end_to_end_on_sample_documents(spark, small_dir):
    ids = [
        doc_id
        for (doc_id,) in collect_sorted_rows(
            corpus_pipeline.run(spark, small_dir).select("doc_id")
        )
    ]
    assert 50 < len(ids) == len(set(ids)) < 120


def test_empty_corpus(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, make_documents(spark, []))
    assert corpus_pipeline.run(spark, data_dir).collect() == []
