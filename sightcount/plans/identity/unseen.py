"""Detect ids in the live feed that are absent from the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from sightcount.operators.bloom import build_filter, find_definitely_absent
from sightcount.operators.decode import filter_readable
from sightcount.operators.unnest import extract_identified_sightings
from sightcount.sinks.files import replace_table
from sightcount.sources.captures import read_archive, read_decoded
from sightcount.workspace import resolve_output_folder


def approx_unseen_entities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the live ids absent from the archive, using a persisted Bloom filter of archived ids.

    Archived ids are never returned. Fewer than 1 in 500 unseen ids are missed due to Bloom filter
    false positives.
    """
    archived_sightings = extract_identified_sightings(read_archive(spark, data_dir))
    path = f"{resolve_output_folder(spark, out_dir, 'known-ids')}/known_ids"
    bloom_filter = replace_table(build_filter(archived_sightings, "entity_id"), path)

    live_sightings = extract_identified_sightings(
        filter_readable(read_decoded(spark, data_dir))
    )
    entity_counts = live_sightings.groupBy("entity_id").agg(
        count("*").alias("num"), count_distinct("device_id").alias("devices")
    )
    return find_definitely_absent(entity_counts, "entity_id", bloom_filter)
