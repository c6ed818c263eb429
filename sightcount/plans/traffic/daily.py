"""Daily and weekly traffic metrics per device."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    max_by,
    posexplode_outer,
    row_number,
    when,
    zeroifnull,
)

from sightcount.functions.faces import (
    entity_id,
    face_count,
    identified_face_count,
    all_face_ids,
    sighting_count,
)
from sightcount.functions.numbers import sum_columns
from sightcount.functions.times import (
    epoch_to_date,
    epoch_to_hour,
    to_local_seconds,
    week_start,
)
from sightcount.operators.decode import filter_valid_dates
from sightcount.operators.registry import with_time_zone
from sightcount.operators.unnest import explode_sightings
from sightcount.sources.captures import read_dated_archive, read_decoded
from sightcount.sources.tables import REGISTRY


def device_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived and live captures, faces, sightings and entities per device and day."""
    group_keys = ["device_id", "capture_date"]
    archive_df = read_dated_archive(spark, data_dir)
    live_df = filter_valid_dates(read_decoded(spark, data_dir))
    capture_metrics = {
        "captures": lit(1),
        "faces": face_count(),
        "identified_faces": identified_face_count(),
    }
    # To aggregate in a single pass, count capture-level metrics only on each capture's first
    # exploded row (or its null row if it has no ids).
    position = col("place")
    is_first_row = zeroifnull(position) == 0
    is_sighting = position.isNotNull()
    return (
        archive_df.select(*group_keys, "faces")
        .unionByName(live_df.select(*group_keys, "faces"))
        .withColumns({"ids": all_face_ids(), **capture_metrics})
        .select(
            *group_keys, *capture_metrics, posexplode_outer("ids").alias("place", "id")
        )
        .groupBy(
            *group_keys, when(is_sighting, entity_id(col("id"))).alias("entity_id")
        )
        .agg(
            *(
                F.sum(when(is_first_row, col(name))).alias(name)
                for name in capture_metrics
            ),
            count(position).alias("sightings"),
        )
        .groupBy(*group_keys)
        .agg(
            *sum_columns(*capture_metrics, "sightings"),
            count("entity_id").alias("entities"),
        )
    )


def local_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sightings and entities per device and local date, and find the earliest peak hour."""
    day_keys = ["device_id", "local_date", "time_zone"]
    local_time, hour = col("clock"), col("hour")
    captures = (
        with_time_zone(
            read_dated_archive(spark, data_dir), REGISTRY.read(spark, data_dir)
        )
        .withColumn("clock", to_local_seconds(col("capture_time"), col("time_zone")))
        .withColumns(
            {"local_date": epoch_to_date(local_time), "hour": epoch_to_hour(local_time)}
        )
    )
    # Grouping sets count each day by entity and by hour in a single pass. Entity rows have a null
    # hour, and hourly rows have a null entity_id.
    hourly_count = when(hour.isNotNull(), col("count"))
    return (
        explode_sightings(captures)
        .groupingSets(
            [[*day_keys, "entity_id"], [*day_keys, "hour"]],
            *day_keys,
            "entity_id",
            "hour",
        )
        .count()
        .groupBy(*day_keys)
        .agg(
            F.sum(hourly_count).alias("sightings"),
            count("entity_id").alias("entities"),
            max_by(hour, hourly_count * 24 - hour).alias("peak_hour"),
        )
    )


def top_entities_per_device(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Rank the most frequent ids per device and week, to detect stuck ids that inflate totals."""
    week_keys = ["device_id", "week_start"]
    captures = read_dated_archive(spark, data_dir).withColumn(
        "week_start", week_start(col("capture_date"))
    )
    totals = captures.groupBy(*week_keys).agg(F.sum(sighting_count()).alias("total"))
    # Spark applies the rank limit in each task before the shuffle, avoiding a full sort per device.
    rank_window = Window.partitionBy(*week_keys).orderBy(desc("num"), "entity_id")
    return (
        explode_sightings(captures)
        .groupBy(*week_keys, "entity_id")
        .agg(count("*").alias("num"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .join(totals, week_keys)
        .select(
            *week_keys,
            "place",
            "entity_id",
            "num",
            (col("num") / col("total")).alias("share"),
        )
    )
