"""Build a training mixture from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes a session, the previous stage's output, and the corpus table directory. All stages
except the last preserve the input columns. See each stage's operator for how it handles nulls,
duplicate rows and empty input.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, struct, when

from sightcount.llm.decontamination import flag_contamination
from sightcount.llm.jaccard_join import keep_one_per_component
from sightcount.llm.line_dedup import drop_repeated_lines
from sightcount.llm.mixing import mix_to_targets, add_token_count_and_topic
from sightcount.llm.quality import score_quality, train_quality_model
from sightcount.llm.tables import is_held_out, read_table
from sightcount.session import build_session
from sightcount.workspace import materialize, scratch_tables

log = logging.getLogger(__name__)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects. Null text is treated as empty.

    The classifier is trained on the corpus tables, so ``docs`` needn't contain labelled documents.
    If the training data lacks either class, all documents are kept.
    """
    corpus, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    model = train_quality_model(corpus, labels.filter(~is_held_out()))
    if not model.is_fitted:
        log.warning(
            "the labels lack good or bad examples, so no document is dropped for quality"
        )
        return docs
    return (
        score_quality(_pack_rows(docs), model).filter("predicted = 1").select("row.*")
    )


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines from the texts and update ``n_chars`` to match.

    A document is dropped if all of its lines are removed. One with no lines removed is returned
    unchanged, even if its text is null or empty.
    """
    updated_row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        length = char_length("kept_text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    row = when(col("n_dropped") > 0, updated_row).otherwise(col("row"))
    deduplicated = drop_repeated_lines(_pack_rows(docs)).filter("n_dropped < n_lines")
    return deduplicated.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster. Rows with no words or no id are all kept."""
    return keep_one_per_component(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item. Null or empty text never matches."""
    flagged = flag_contamination(
        _pack_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter("NOT contaminated").select("row.*")


def draw_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, balanced by source, language and topic.

    Adds ``n_tokens``, ``topic`` and each document's sampling ``probability``. A null source or
    language is its own category, and a text with no words is never sampled.
    """
    return (
        mix_to_targets(add_token_count_and_topic(docs))
        .filter("selected")
        .drop("selected")
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", strip_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", draw_mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with scratch_tables(spark, "pipeline") as store:
        for _, stage in STAGES[:-1]:
            docs = store(stage(spark, docs, sf_dir))
        name, final_stage = STAGES[-1]
        return materialize(final_stage(spark, docs, sf_dir), name)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder of the corpus tables")
    parser.add_argument("result", help="a new folder for the mixture")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.result)


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and pack all columns into ``row`` to avoid name collisions."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


if __name__ == "__main__":
    main()
