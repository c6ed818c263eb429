"""Tests that results are unaffected by task retries or by repartitioning the input."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

from sightcount.llm.decontamination import flag_contamination
from sightcount.llm.jaccard_join import jaccard_components
from sightcount.llm.line_dedup import drop_repeated_lines
from sightcount.llm.substring_dedup import remove_repeated_substrings
from sightcount.llm.tables import read_table


def against_itself(docs):
    return flag_contamination(
        docs, docs.selectExpr("doc_id AS item_id", "left(text, 200) AS text")
    )


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "operator",
    [
        jaccard_components,
        remove_repeated_substrings,
        drop_repeated_lines,
        against_itself,
    ],
)
def test_task_retries_do_not_change_results(spark, small_dir, operator):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a loss made up for the test")

    docs = read_table(spark, small_dir, "documents")
    flaky_df = docs.repartition(3).mapInArrow(fail_once, docs.schema)
    assert sorted(operator(flaky_df).collect()) == sorted(operator(docs).collect())
