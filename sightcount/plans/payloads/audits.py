"""Payload profiling to detect producers whose data would be miscounted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    col,
    collect_set,
    concat,
    count,
    inline,
    length,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    substr,
    when,
)

from sightcount.functions.faces import face_count, sighting_count
from sightcount.functions.keys import DAY_KEY
from sightcount.functions.numbers import is_integer_text
from sightcount.functions.times import (
    arrival_date,
    epoch_to_date,
    is_valid_epoch_seconds,
    is_valid_epoch_millis,
)
from sightcount.operators.counting import get_keyed_sightings
from sightcount.operators.decode import parse_json_fields, filter_readable
from sightcount.operators.joins import join_lookup
from sightcount.sources.captures import read_decoded, read_messages
from sightcount.workspace import materialize

# Matches a double- or single-quoted string, capturing the opening quote and the rest separately.
_STRING_LITERAL_PATTERN = r"""(?s)(")((?:[^"\\]++|\\.)*+"?)|(')((?:[^'\\]++|\\.)*+'?)"""
_STRING_MARKER = "s"
_TYPE_BY_FIRST_CHARACTER = {
    _STRING_MARKER: "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def face_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's distribution of faces per message, with the resulting sighting counts."""
    device_total = F.sum("messages").over(Window.partitionBy("device_id"))
    return (
        filter_readable(read_decoded(spark, data_dir))
        .filter(col("faces").isNotNull())
        .select(
            "device_id",
            sighting_count().alias("sightings"),
            face_count().alias("faces"),
        )
        .groupBy("device_id", "faces")
        .agg(count("*").alias("messages"), F.sum("sightings").alias("sightings"))
        .withColumn("share", col("messages") / device_total)
    )


def capture_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each device's messages by timestamp format; only ``seconds`` yields correct dates."""
    raw_time = col("event_time")
    epoch = col("event_seconds")
    time_format = (
        when(~col("has_time"), "absent")
        .when(~is_integer_text(raw_time), "not_integer")
        .when(is_valid_epoch_seconds(epoch), "seconds")
        .when(is_valid_epoch_millis(epoch), "millis")
        .otherwise("out_of_range")
    )
    return (
        filter_readable(read_decoded(spark, data_dir))
        .select(
            "device_id",
            time_format.alias("time_form"),
            sighting_count().alias("sightings"),
            raw_time,
        )
        .groupBy("device_id", "time_form")
        .agg(
            count("*").alias("messages"),
            F.sum("sightings").alias("sightings"),
            F.min(raw_time).alias("example"),
        )
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each topic's top-level payload fields by JSON type, including unknown fields."""
    # "7" and 7 are identical once parsed as text, so prefix every string literal with a marker.
    marked_payload = regexp_replace(
        "payload", _STRING_LITERAL_PATTERN, f"$1$3{_STRING_MARKER}$2$4"
    )
    # Append a null entry to emit one extra row per object, which gives topic totals in the same pass.
    entries = concat(_deduplicate_fields(col("fields")), array(lit(None)))
    name = col("name")
    profile = materialize(
        read_messages(spark, data_dir)
        .select(
            "topic",
            arrival_date().alias("date"),
            parse_json_fields(marked_payload).alias("fields"),
        )
        .select("topic", "date", inline(entries).alias("name", "text"))
        .groupBy("topic", name, _infer_json_type(col("text")).alias("json_type"))
        .agg(
            count("*").alias("messages"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        ),
        "field-profile",
    )
    totals = profile.filter(name.isNull()).select(
        "topic", col("messages").alias("objects")
    )
    return join_lookup(profile.filter(name.isNotNull()), totals, ["topic"]).select(
        "topic",
        substr(name, lit(len(_STRING_MARKER) + 1)).alias("field_name"),
        "json_type",
        "messages",
        "first_date",
        "last_date",
        (col("messages") / col("objects")).alias("share"),
    )


def _deduplicate_fields(fields: Column) -> Column:
    """Return the entries of a parsed object, keeping the last occurrence of each key."""
    names = map_keys(fields)
    entries = map_entries(fields)
    size = array_size(names)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(names, index + 2, size), entry["key"])

    has_duplicates = array_size(array_distinct(names)) < size
    return when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )


def _infer_json_type(marked_text: Column) -> Column:
    json_type = when(marked_text.isNull(), "null")
    for first_character, type_name in _TYPE_BY_FIRST_CHARACTER.items():
        json_type = json_type.when(marked_text.startswith(first_character), type_name)
    return json_type.otherwise("number")


def day_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find day keys that collide across years, or across entity/device pairs containing tabs."""
    year = F.year(epoch_to_date(col("event_seconds")))
    # For a given key string, the entity id length determines where the device id starts.
    entity_id_length = length("entity_id")
    variants = get_keyed_sightings(read_decoded(spark, data_dir), DAY_KEY).select(
        DAY_KEY.text().alias("k"), entity_id_length.alias("split"), year.alias("year")
    )
    return (
        variants.groupBy("k")
        .agg(
            F.size(collect_set("split")).cast("bigint").alias("pairs"),
            F.size(collect_set("year")).cast("bigint").alias("year_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            count("*").alias("num"),
        )
        .filter((col("pairs") > 1) | (col("year_count") > 1))
    )
