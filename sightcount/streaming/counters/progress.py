"""Track a counting job's progress within a trigger, which Spark's checkpoint doesn't record."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession

from sightcount.workspace import Folder, OwnedFolder


class ProgressMarker(NamedTuple):
    """A trigger's id, next uncommitted batch, first batch and per-partition batch size limit."""

    trigger_id: int
    next_batch: int
    first_batch: int
    cap: int


class BatchProgress:
    """Assigns batch numbers across triggers and tracks which batches are committed.

    Each marker is encoded in the name of an empty directory, so writing it is atomic.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        markers = (
            ProgressMarker(*map(int, name.split("-")))
            for name in Folder(spark, path).names()
        )
        self._latest = max(markers, default=ProgressMarker(-1, 0, 0, 0))
        self._own_folder: OwnedFolder | None = None

    def begin(self, trigger_id: int, cap: int) -> ProgressMarker:
        """Start or resume a trigger and return its marker. A replay keeps its original cap."""
        if trigger_id != self._latest.trigger_id:
            self._store(
                ProgressMarker(
                    trigger_id, self._latest.next_batch, self._latest.next_batch, cap
                )
            )
        return self._latest

    def advance(self, next_batch: int) -> None:
        """Record that all batches before ``next_batch`` are written and their offsets committed."""
        self._store(self._latest._replace(next_batch=next_batch))

    def _store(self, marker: ProgressMarker) -> None:
        previous_dir = self._own_folder
        self._own_folder = OwnedFolder(
            self.spark, f"{self.path}/{'-'.join(map(str, marker))}"
        )
        self._latest = marker
        if previous_dir is not None:
            previous_dir.remove()
