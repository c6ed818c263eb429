"""A date-partitioned table for streaming appends, and a time index of its batches."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from sightcount.functions.numbers import floor_div
from sightcount.functions.times import HOUR, MICROS_PER_SECOND
from sightcount.sinks.files import empty_table, read_table, replace_partitions
from sightcount.workspace import Folder

_HOUR_MICROS = HOUR * MICROS_PER_SECOND
_EPOCH = date(1970, 1, 1)

# For longer time ranges, listing the index's hour directories is cheaper than probing each one.
_MAX_HOURS_PROBED = 100


class TimeRange(NamedTuple):
    """An inclusive time range in epoch microseconds."""

    first: int
    last: int

    @classmethod
    def of_hours(cls, start_hour: int, num_hours: int = 1) -> TimeRange:
        return cls(
            start_hour * _HOUR_MICROS, (start_hour + num_hours) * _HOUR_MICROS - 1
        )

    @property
    def hours(self) -> range:
        return range(self.first // _HOUR_MICROS, self.last // _HOUR_MICROS + 1)


class BatchPartition(NamedTuple):
    """A log partition, identified by date and batch id."""

    day: date
    batch_id: int


def get_hourly_time_ranges(df: DataFrame, micros: Column) -> list[TimeRange]:
    """Return the range from the earliest to the latest timestamp for each hour in ``df``."""
    hourly_bounds = df.groupBy(floor_div(micros, _HOUR_MICROS)).agg(
        F.min(micros), F.max(micros)
    )
    return [TimeRange(first, last) for _, first, last in hourly_bounds.collect()]


class DatePartitionedLog:
    """A log partitioned as ``<date_column>=.../batch_id=...``. Replays overwrite their own rows."""

    def __init__(self, spark: SparkSession, path: str, schema: str, date_column: str):
        self.spark = spark
        self.path = path
        self.schema = f"{schema}, batch_id bigint"
        self.date_column = date_column

    def append(self, df: DataFrame, batch_id: int) -> None:
        batch_df = df.withColumn("batch_id", lit(batch_id))
        replace_partitions(batch_df, self.path, self.date_column, "batch_id")

    def read(self) -> DataFrame:
        return read_table(self.spark, self.path, self.schema)

    def read_parts(self, partitions: Iterable[BatchPartition]) -> DataFrame:
        """Read the given partitions without listing any others. Missing ones are skipped."""
        paths = (
            f"{self.path}/{self.date_column}={day}/batch_id={batch_id}"
            for day, batch_id in sorted(partitions)
        )
        if not (
            existing_paths := [
                path for path in paths if Folder(self.spark, path).exists()
            ]
        ):
            return empty_table(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*existing_paths)
        )


class BatchIndex:
    """An index of batches by time range that keeps lookup cost independent of log size.

    Each hour has a directory whose entry names encode a batch id and its time range in that hour.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def record(self, time_ranges: Iterable[TimeRange], batch_id: int) -> None:
        """Index a batch's ranges from ``get_hourly_time_ranges``. This is idempotent."""
        root = Folder(self.spark, self.path)
        for time_range in time_ranges:
            root.create(
                f"{time_range.hours[0]}/{batch_id}_{time_range.first}_{time_range.last}"
            )

    def overlapping(self, time_ranges: Iterable[TimeRange]) -> set[BatchPartition]:
        """Return the (UTC date, batch id) partitions that may have rows in any of the ranges."""
        root = Folder(self.spark, self.path)
        partitions = set()
        for time_range in time_ranges if root.exists() else ():
            hours = time_range.hours
            if len(hours) > _MAX_HOURS_PROBED:
                hours = [
                    hour for hour in map(int, root.names()) if hour in time_range.hours
                ]
            for hour in hours:
                for name in Folder(self.spark, f"{self.path}/{hour}").names():
                    batch_id, first, last = map(int, name.split("_"))
                    if first <= time_range.last and time_range.first <= last:
                        partitions.add(
                            BatchPartition(_EPOCH + timedelta(hours=hour), batch_id)
                        )
        return partitions
