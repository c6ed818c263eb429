"""Enrich rows with attributes from the device registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sightcount.functions.times import zone_or_utc
from sightcount.operators.joins import join_lookup


def with_owner(df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Add the device's owner as ``org_id``, or an empty string if it has none or isn't registered."""
    owners_df = registry_df.select("device_id", "org_id")
    return join_lookup(df, owners_df, ["device_id"], "left").fillna({"org_id": ""})


def with_time_zone(df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Add the device's ``time_zone``, defaulting to UTC if it has no valid one or isn't registered."""
    zones_df = registry_df.select(
        "device_id", zone_or_utc(col("time_zone")).alias("time_zone")
    )
    return join_lookup(df, zones_df, ["device_id"], "left").fillna({"time_zone": "UTC"})
