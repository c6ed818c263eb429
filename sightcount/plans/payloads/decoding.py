"""Decoding stages from raw bytes to sightings, each exposed as a separate table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, when

from sightcount.operators.decode import decode_bytes, is_readable, filter_readable
from sightcount.operators.unnest import find_defective_faces, explode_sightings
from sightcount.sources.captures import read_decoded
from sightcount.sources.tables import POSITION_COLUMNS, WIRE_MESSAGES


def decode_message_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message's key and payload as UTF-8 and flag invalid encodings."""
    decoded = decode_bytes(WIRE_MESSAGES.read(spark, data_dir))
    return decoded.select(*POSITION_COLUMNS, "msg_key", "payload", "damaged")


def decode_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's status and, if it is readable, its header fields and face count."""
    fields = {name: col(name) for name in ("device_id", "event_time", "org_text")}
    fields["faces"] = array_size("faces")
    output_columns = [
        when(is_readable(), value).alias(name) for name, value in fields.items()
    ]
    return read_decoded(spark, data_dir, with_orgs=True).select(
        *POSITION_COLUMNS, "status", *output_columns
    )


def unnest_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sighting, with its message position, payload indexes and header fields."""
    sightings = explode_sightings(filter_readable(read_decoded(spark, data_dir)))
    return sightings.select(
        *POSITION_COLUMNS, "face_no", "id_no", "entity_id", "device_id", "event_time"
    )


def faces_without_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the faces that have no id list and are therefore excluded from all counts."""
    faces = find_defective_faces(filter_readable(read_decoded(spark, data_dir)))
    reason = col("defect").alias("reason")
    return faces.select(*POSITION_COLUMNS, "face_no", "device_id", reason).distinct()
