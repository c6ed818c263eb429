"""Queries that apply each operator to its full input table, using the pipeline's settings."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    size,
)

from sightcount.llm.decontamination import flag_contamination
from sightcount.llm.jaccard_join import jaccard_components
from sightcount.llm.language import identify_language, train_language_model
from sightcount.llm.licences import scan_licences, train_licence_model
from sightcount.llm.line_dedup import drop_repeated_lines
from sightcount.llm.mixing import mix_to_targets, add_token_count_and_topic
from sightcount.llm.quality import score_quality, train_quality_model
from sightcount.llm.substring_dedup import remove_repeated_substrings
from sightcount.llm.tables import is_held_out, read_table
from sightcount.llm.top_k import top_k_by_inner_product
from sightcount.llm.warc import read_warc, write_warc
from sightcount.workspace import materialize, create_scratch_folder


def get_reference_sql(query_name: str) -> str:
    """Return the equivalent DuckDB SQL for the named query, intended for small tables."""
    return Path(__file__).with_name(f"{query_name}.sql").read_text(encoding="utf-8")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~is_held_out()))
    return identify_language(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model fitted on the training split's labels."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a hash of the remaining text."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in long repeated substrings and hash the remaining bytes."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, identified by its smallest document id."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item and report the item with the highest coverage."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark).select(
        "doc_id", "contaminated", "n_items", "item_id", "coverage"
    )


def balanced_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampling probabilities and selection flags, balanced by source, language and topic."""
    profiles = add_token_count_and_topic(read_table(spark, data_dir, "documents"))
    profiles = profiles.select("doc_id", "source", "lang", "topic", "n_tokens")
    return mix_to_targets(materialize(profiles, "profiles"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC, with revisit records for duplicate payloads, and read them back."""
    archive_dir = create_scratch_folder(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    return read_warc(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence and its counts of candidate and confirmed notices."""
    docs = read_table(spark, data_dir, "documents")
    return scan_licences(docs, train_licence_model(docs)).select(
        "doc_id",
        "family",
        "licence",
        "probability",
        size("findings").alias("n_notices"),
        size(array_remove("findings.confirmed", False)).alias("n_confirmed"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five inner-product matches for each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k_by_inner_product(vectors.filter(col("vec_id") % 50 == 0), vectors)


QUERIES = (
    document_languages,
    document_quality,
    repeated_lines,
    repeated_substrings,
    near_duplicate_groups,
    benchmark_contamination,
    balanced_mixture,
    archived_pages,
    document_licences,
    nearest_vectors,
)
