"""A quality classifier: a byte-level convolutional network applied to each full document."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, struct

from sightcount.llm.frames import count_by_class, sample_per_class, unpack_doc
from sightcount.llm.kernels.arrays import flatten_bytes
from sightcount.llm.kernels.byte_network import (
    CHUNK_SIZE,
    ByteNetwork,
    chunk_starts,
    extract_chunks,
)
from sightcount.workspace import scratch_tables

_CHUNKS_PER_EXAMPLE = 16


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs_per_class: int = 2_000,
    steps: int = 600,
) -> ByteNetwork:
    """Fit the network on at most ``max_docs_per_class`` documents per ``quality`` label, 0 and 1.

    ``labels`` has ``doc_id`` and ``quality``. Other label values and ids with conflicting labels
    are ignored. Classes are weighted equally in training, and the prior log-odds over all labelled
    documents are added afterwards. If either class has no examples, the model predicts the prior.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .filter(col("quality") == col("highest"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    with scratch_tables(docs.sparkSession, "quality") as store:
        valid_labels = store(valid_labels)
        class_counts = count_by_class(valid_labels, "quality", most_classes=2)
        sampled_labels = store(
            sample_per_class(
                valid_labels, "quality", class_counts, max_docs_per_class, by=["doc_id"]
            )
        )
        # The sample size is bounded, so broadcast it to avoid shuffling text for the join.
        texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
        texts = texts.groupBy("doc_id", "quality").agg(
            F.min("text").cast("binary").alias("text")
        )
        excerpts = arrow_udf(_extract_excerpts, "binary")("text").alias("chunks")
        examples = sorted(texts.select("doc_id", "quality", excerpts).collect())

    network = ByteNetwork()
    network.prior_logit = math.log(
        (class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1)
    )
    chunks_by_label = [
        b"".join(row.chunks for row in examples if row.quality == y) for y in (0, 1)
    ]
    if all(chunks_by_label):
        shape = (-1, _CHUNKS_PER_EXAMPLE, CHUNK_SIZE)
        network.fit(
            *(
                np.frombuffer(chunks, np.int16).reshape(shape)
                for chunks in chunks_by_label
            ),
            steps,
        )
    return network


def score_quality(
    docs: DataFrame, model: ByteNetwork, threshold: float = 0.7
) -> DataFrame:
    """Score each ``text`` without truncation or a shuffle.

    Returns every row of ``docs``, including duplicates, with two columns added or replaced:
    ``score``, the probability of label 1, and ``predicted``, which is 1 if ``score >= threshold``
    and 0 otherwise. Null text is treated as empty and scored as a single chunk of padding.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(*flatten_bytes(texts)))

    scored_docs = docs.select(
        struct("*").alias("doc"), score(docs.text.cast("binary")).alias("score")
    )
    return unpack_doc(
        scored_docs,
        score=scored_docs.score,
        predicted=(scored_docs.score >= threshold).cast("int"),
    )


def _extract_excerpts(texts: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    text_indices, starts = chunk_starts(np.diff(offsets), _CHUNKS_PER_EXAMPLE)
    chunks = extract_chunks(
        data, offsets[text_indices] + starts, offsets[text_indices + 1]
    )
    return pa.array([example.tobytes() for example in chunks.reshape(len(texts), -1)])
