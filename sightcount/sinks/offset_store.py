"""Consumer offset storage, independent of streaming checkpoints."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit, when

from sightcount.operators.offsets import GROUP_PARTITION_KEY, get_latest_commits
from sightcount.sinks.keyed_table import KeyedTable
from sightcount.sources.tables import PARTITION_COLUMNS
from sightcount.workspace import Folder

_SCHEMA = "group_id string, topic string, partition_id bigint, saved_offset bigint, read_from bigint"


class OffsetStore:
    """A table of the next offset to read, per consumer group and partition.

    Each group writes to its own directory, so jobs can share a store without overwriting each
    other's progress. Each save is atomic across its partitions.

    For partitions that a group started consuming with this store, ``read_from`` is the lowest
    offset consumed. This identifies a late-arriving file with lower offsets as unread.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._imported = KeyedTable(
            spark, f"{path}/imported", _SCHEMA, GROUP_PARTITION_KEY
        )
        self._groups: dict[str, KeyedTable] = {}

    def import_commits(self, commits: DataFrame) -> DataFrame:
        """Run a one-time import of another store's latest commits and return the offsets."""
        self._imported.replace(
            _with_null_read_from(get_latest_commits(commits)), version=0
        )
        return self._imported.read()

    def import_group(self, group_id: str, commits: DataFrame) -> None:
        """Import a group's offsets unless it has already saved some. Jobs may import in parallel."""
        group_commits = commits.filter(col("group_id") == group_id)
        self._group(group_id).replace(
            _with_null_read_from(get_latest_commits(group_commits)), version=0
        )

    def is_empty(self) -> bool:
        return not Folder(self.spark, self.path).names()

    def entries(self, group_id: str) -> DataFrame:
        """Return a group's offsets. ``saved_offset`` is null if it couldn't be parsed on import."""
        imported = self._imported.read().filter(col("group_id") == group_id)
        return _upsert_offsets(imported, self.saved_by(group_id))

    def saved_by(self, group_id: str) -> DataFrame:
        """Return the offsets written by the group itself."""
        return self._group(group_id).read()

    def last_saved(self, group_id: str) -> int | None:
        """Return the time of the group's last save in epoch milliseconds, if any."""
        folder = Folder(self.spark, self._group(group_id).path)
        return folder.last_written() if folder.exists() else None

    def save(self, group_id: str, offsets: DataFrame) -> None:
        """Set the group's ``saved_offset`` for the partitions in ``offsets``, allowing rewinds."""
        self._put(group_id, _with_null_read_from(offsets))

    def advance(self, group_id: str, offset_ranges: DataFrame) -> None:
        """Mark each range in ``offset_ranges`` as consumed up to its ``saved_offset``.

        An entry's consumed range only grows, and never extends across unread offsets.
        """
        previous = self.entries(group_id).selectExpr(
            *PARTITION_COLUMNS, "read_from", "saved_offset AS before"
        )
        is_contiguous = col("saved_offset") >= least("read_from", "log_end")
        extends_start = col("before").isNull() | (
            is_contiguous & (col("log_start") < col("read_from"))
        )
        updated_bounds = {
            "read_from": when(extends_start, col("log_start")).otherwise(
                col("read_from")
            ),
            "saved_offset": greatest("saved_offset", "before"),
        }
        self._put(
            group_id,
            offset_ranges.join(previous, PARTITION_COLUMNS, "left").withColumns(
                updated_bounds
            ),
        )

    def _put(self, group_id: str, offsets: DataFrame) -> None:
        table = self._group(group_id)
        group_column = lit(group_id).alias("group_id")
        entries = offsets.select(
            group_column, *PARTITION_COLUMNS, "saved_offset", "read_from"
        )
        table.replace(
            _upsert_offsets(table.read(), entries).coalesce(1), table.version + 1
        )

    def _group(self, group_id: str) -> KeyedTable:
        if group_id not in self._groups:
            path = f"{self.path}/group-{quote(group_id, safe='')}"
            self._groups[group_id] = KeyedTable(
                self.spark, path, _SCHEMA, GROUP_PARTITION_KEY
            )
        return self._groups[group_id]


def _with_null_read_from(offsets: DataFrame) -> DataFrame:
    return offsets.withColumn("read_from", lit(None).cast("bigint"))


def _upsert_offsets(existing: DataFrame, updates: DataFrame) -> DataFrame:
    return existing.join(updates, GROUP_PARTITION_KEY, "left_anti").unionByName(updates)
