"""Upserts on plain Parquet."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from sightcount.functions.numbers import sum_columns
from sightcount.sinks.files import (
    empty_table,
    create_partitioned_writer,
    read_date_partitions,
)
from sightcount.workspace import Folder, OwnedFolder, cached

DELETED_COLUMN = "_deleted"

# A write triggers compaction when readers would otherwise merge more directories than this.
MOST_FOLDERS = 16

_FOLDER_NAME_PATTERN = re.compile(r"(\d{12})-(\d{12})")


class _VersionRange(NamedTuple):
    """The versions stored in one directory. A range starting at 0 is a full snapshot."""

    first: int
    last: int


class KeyedTable:
    """A single-writer, merge-on-read table with one row per key and atomic, versioned writes.

    Each write goes to its own directory and becomes visible once Spark marks it complete. It holds
    only the changed rows, so its cost scales with the batch rather than the table. Writes with an
    already committed ``version`` are skipped, so passing a stream's batch id makes replays
    idempotent. In that case, the table and the stream's checkpoint must be kept or dropped together.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        date_column: str | None = None,
    ):
        """Keys must be non-null. ``date_column`` optionally partitions the files for lookups."""
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self.date_column = date_column
        self._stored_schema = f"{schema}, {DELETED_COLUMN} boolean"
        self._own_folders: dict[_VersionRange, OwnedFolder] = {}

    @property
    def version(self) -> int:
        """The latest committed version, or -1 before the first write."""
        return max((versions.last for versions in self._current()), default=-1)

    def read(self) -> DataFrame:
        return self._visible_rows(self._layers(self._current()))

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching ``keys_df``, whose columns must be a subset of the keys."""
        active_ranges = self._current()
        if active_ranges and self.date_column in keys_df.columns:
            dates = keys_df.agg(collect_set(self.date_column)).first()[0]
            layers = [
                read_date_partitions(
                    self.spark,
                    folder.path,
                    self._stored_schema,
                    self.date_column,
                    dates,
                )
                for folder in map(self._folder, active_ranges)
            ]
        else:
            layers = self._layers(active_ranges)
        return self._visible_rows(
            [layer.join(keys_df, keys_df.columns, "semi") for layer in layers]
        )

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite the entire table with ``df``."""
        if version > self.version:
            self._write(self._stored_form(df), _VersionRange(0, version))

    def upsert(self, changes: DataFrame, version: int) -> None:
        """Insert or replace one row per key. A row with ``DELETED_COLUMN`` true deletes its key."""
        next_version = self.version + 1
        if version >= next_version:
            to_compact = self._to_take_in()
            merged_df = self._newest(
                [self._stored_form(changes), *self._layers(to_compact)]
            )
            self._write(
                merged_df,
                _VersionRange(
                    to_compact[-1].first if to_compact else next_version, version
                ),
            )

    def add(self, increments: DataFrame, version: int) -> None:
        """Upsert one row per key, adding its non-key values to those already stored."""
        if self.version < 0:
            self.replace(increments, version)
        elif version > self.version:
            value_columns = [
                name for name in self.schema.names if name not in self.keys
            ]
            with cached(increments):
                combined_df = self.matching(increments.select(*self.keys)).unionByName(
                    increments
                )
                self.upsert(
                    combined_df.groupBy(*self.keys).agg(*sum_columns(*value_columns)),
                    version,
                )

    def _current(self) -> list[_VersionRange]:
        """Return the committed version ranges that have not been superseded, newest first."""
        matches = map(
            _FOLDER_NAME_PATTERN.fullmatch, Folder(self.spark, self.path).names()
        )
        all_ranges = [
            _VersionRange(int(match[1]), int(match[2])) for match in matches if match
        ]
        active_ranges: list[_VersionRange] = []
        for versions in sorted(all_ranges, key=lambda versions: -versions.last):
            is_older = not active_ranges or versions.last < active_ranges[-1].first
            if is_older and self._folder(versions).is_complete():
                active_ranges.append(versions)
        return active_ranges

    def _to_take_in(self) -> list[_VersionRange]:
        """Select the version ranges to compact once the directory limit is reached.

        Selection runs newest first and stops at a directory over twice the size selected so far, so
        a large directory is only rewritten once newer changes reach at least half its size.
        """
        active_ranges = self._current()
        if len(active_ranges) < MOST_FOLDERS:
            return []
        total_size = 0
        for index, versions in enumerate(active_ranges):
            size = self._folder(versions).size()
            if index > 0 and size > 2 * total_size:
                return active_ranges[:index]
            total_size += size
        return active_ranges

    def _folder(self, versions: _VersionRange) -> Folder:
        return Folder(
            self.spark, f"{self.path}/{versions.first:012d}-{versions.last:012d}"
        )

    def _layers(self, version_ranges: list[_VersionRange]) -> list[DataFrame]:
        reader = self.spark.read.schema(self._stored_schema)
        return [
            reader.parquet(self._folder(versions).path) for versions in version_ranges
        ]

    def _newest(self, layers: list[DataFrame]) -> DataFrame:
        """Return the latest row or tombstone per key, given ``layers`` ordered newest first."""
        if len(layers) == 1:
            return layers[0]
        layers_with_age = [
            layer.withColumn("_age", lit(age)) for age, layer in enumerate(layers)
        ]
        row_number = F.row_number().over(Window.partitionBy(*self.keys).orderBy("_age"))
        ranked_df = reduce(DataFrame.unionByName, layers_with_age).withColumn(
            "_place", row_number
        )
        return ranked_df.filter(col("_place") == 1).drop("_age", "_place")

    def _visible_rows(self, layers: list[DataFrame]) -> DataFrame:
        if not layers:
            return empty_table(self.spark, self.schema)
        *deltas, df = layers
        if deltas:
            # The base layer is most of the table. It needs no shuffle when few keys have changed.
            changed_keys = reduce(DataFrame.unionByName, deltas).select(*self.keys)
            df = df.join(changed_keys, self.keys, "anti").unionByName(
                self._newest(deltas)
            )
        return df.filter(~col(DELETED_COLUMN)).select(*self.schema.names)

    def _stored_form(self, df: DataFrame) -> DataFrame:
        is_deleted = col(DELETED_COLUMN) if DELETED_COLUMN in df.columns else lit(False)
        columns = [col(field.name).cast(field.dataType) for field in self.schema]
        return df.select(*columns, is_deleted.alias(DELETED_COLUMN))

    def _write(self, df: DataFrame, versions: _VersionRange) -> None:
        """Write a version directory, then delete those from this run that were already obsolete."""
        obsolete_ranges = self._own_folders.keys() - set(self._current())
        if versions.first == 0:
            df = df.filter(~col(DELETED_COLUMN))
        writer = (
            create_partitioned_writer(df, self.date_column)
            if self.date_column
            else df.write
        )
        self._own_folders[versions] = OwnedFolder(
            self.spark, self._folder(versions).path, writer
        )
        for obsolete_range in obsolete_ranges:
            self._own_folders.pop(obsolete_range).remove()
