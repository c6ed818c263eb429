"""Explode captures into faces and sightings. Supports batch and streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    arrays_zip,
    col,
    explode,
    posexplode,
    posexplode_outer,
    size,
)

from sightcount.functions.faces import entity_id, is_real_id
from sightcount.operators.decode import PayloadFields, extract_face_json


def explode_sightings(captures_df: DataFrame) -> DataFrame:
    """Return one row per ID, as ``entity_id``, with its array indexes ``face_no`` and ``id_no``."""
    return (
        captures_df.select("*", posexplode("faces").alias("face_no", "_ids"))
        .select("*", posexplode("_ids").alias("id_no", "_id"))
        .withColumn("entity_id", entity_id(col("_id")))
        .drop("faces", "face_defects", "_ids", "_id")
    )


def extract_identified_sightings(captures_df: DataFrame) -> DataFrame:
    """Return the sightings whose ID is not a placeholder."""
    return explode_sightings(captures_df).filter(is_real_id(col("entity_id")))


def extract_identified_faces(captures_df: DataFrame) -> DataFrame:
    """Return one row per face with non-placeholder IDs, listed in ``ids`` without deduplication."""
    return (
        captures_df.withColumn("ids", explode("faces"))
        .withColumn("ids", F.filter("ids", is_real_id))
        .filter(array_size("ids") > 0)
        .drop("faces", "face_defects")
    )


def find_defective_faces(decoded_df: DataFrame) -> DataFrame:
    """Return one row per face that has no ID array, with its ``face_no`` and ``defect``."""
    faces_df = decoded_df.select(
        "*", posexplode_outer("face_defects").alias("face_no", "defect")
    )
    return faces_df.filter(col("defect").isNotNull()).drop("faces", "face_defects")


def find_defective_faces_with_json(
    decoded_df: DataFrame, fields: PayloadFields
) -> DataFrame:
    """Like ``find_defective_faces``, but replace the payload with each ``face`` as compact JSON."""
    defective_df = decoded_df.filter(size(array_compact("face_defects")) > 0)
    pairs = arrays_zip(
        col("face_defects").alias("defect"), extract_face_json(fields).alias("face")
    )
    faces_df = defective_df.select(
        "*", posexplode_outer(pairs).alias("face_no", "_pair")
    )
    faces_df = faces_df.select("*", "_pair.*").drop(
        "_pair", "payload", "faces", "face_defects"
    )
    return faces_df.filter(col("defect").isNotNull())
