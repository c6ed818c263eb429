"""Read captures from the message table and the typed archive into a common schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, unix_micros

from sightcount.functions.times import epoch_to_date, is_valid_epoch_seconds
from sightcount.operators.decode import decode
from sightcount.sources.tables import ARCHIVE, MESSAGES, POSITION_COLUMNS

# Session config for the number of partitions to shuffle messages into before parsing. Unset by
# default, since it only helps when a table has fewer row groups than the cluster has cores.
PARSE_TASKS_CONF = "spark.sightcount.parseTasks"


def repartition_for_parsing(messages: DataFrame) -> DataFrame:
    """Repartition the messages according to ``PARSE_TASKS_CONF``, if it is set."""
    num_partitions = messages.sparkSession.conf.get(PARSE_TASKS_CONF, None)
    return (
        messages
        if num_partitions is None
        else messages.repartition(int(num_partitions))
    )


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all messages, repartitioned for payload parsing if configured."""
    return repartition_for_parsing(MESSAGES.read(spark, data_dir))


def read_decoded(
    spark: SparkSession, data_dir: str, with_orgs: bool = False
) -> DataFrame:
    """Read all messages and decode their payloads."""
    return decode(read_messages(spark, data_dir), with_orgs)


def read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each message's position and its arrival time in epoch microseconds (``micros``)."""
    messages = MESSAGES.read(spark, data_dir)
    return messages.select(*POSITION_COLUMNS, unix_micros("arrived_at").alias("micros"))


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all archived captures, with columns renamed to match decoded messages."""
    return ARCHIVE.read(spark, data_dir).select(
        "capture_id",
        coalesce("camera_id", lit("")).alias("device_id"),
        "capture_time",
        "org_ids",
        col("capture_faces.vids").alias("faces"),
    )


def read_dated_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived captures from the years 2000 to 2099 and add their UTC ``capture_date``."""
    captures = read_archive(spark, data_dir)
    capture_time = col("capture_time")
    return captures.filter(is_valid_epoch_seconds(capture_time)).withColumn(
        "capture_date", epoch_to_date(capture_time)
    )
