"""Table and Kafka batch readers for the counting jobs, with offset tracking and reporting."""

from __future__ import annotations

import logging
from collections import Counter
from contextlib import AbstractContextManager, nullcontext
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, timestamp_millis

from sightcount.operators import offsets
from sightcount.settings import CountSettings
from sightcount.sinks.files import read_table, replace_table
from sightcount.sinks.offset_store import OffsetStore
from sightcount.sources.feed import Feed
from sightcount.sources.kafka import Broker, records_to_messages
from sightcount.sources.tables import PARTITION_COLUMNS, POSITION_COLUMNS
from sightcount.workspace import Folder, cached, collect_to_local_relation

log = logging.getLogger(__name__)


class Run(NamedTuple):
    """A counting job run, backed by one checkpoint in the job's output directory ``out``."""

    settings: CountSettings
    store: OffsetStore
    out: str
    name: str

    def path(self, table: str) -> str:
        return f"{self.out}/{table}/run={self.name}"

    def entries(self) -> DataFrame:
        return self.store.entries(self.settings.group_id)

    def plan_starts(self, ranges: DataFrame) -> DataFrame:
        group_ranges = ranges.withColumn("group_id", lit(self.settings.group_id))
        return offsets.plan_starts(
            group_ranges, self.entries(), self.settings.check_offsets
        )

    def warn_of_fallbacks(self, start_offsets: DataFrame) -> None:
        fallbacks = start_offsets.filter(
            ~col("status").isin(offsets.FIRST_RUN, offsets.RESUME)
        )
        for status, count in Counter(row.status for row in fallbacks.collect()).items():
            log.warning(
                "%d partition(s) %s, see %s",
                count,
                status,
                self.path("start_positions"),
            )


class Batch(NamedTuple):
    """A batch's number, source files and inclusive offset bounds."""

    batch_no: int
    files: list[str]
    lowest: int | None = None
    highest: int | None = None


class TableBatchReader:
    """Reads batches from a table's files, which may contain offsets in any order.

    Each trigger lists all new files, which are processed together in offset order. Batches are
    therefore independent of the file layout, and a saved offset never advances past an
    unprocessed message in those files.
    """

    def __init__(self, run: Run, feed: Feed, data_dir: str, is_new: bool):
        self._run = run
        self._feed = feed
        self._data_dir = data_dir
        self._spark = run.store.spark
        starts_dir = Folder(self._spark, run.path("start_positions"))
        if is_new and not run.store.is_empty():
            self._starts = self._write_start_positions(starts_dir.path)
        else:
            self._starts = (
                self._spark.read.parquet(starts_dir.path)
                if starts_dir.exists()
                else None
            )

    def stream(self) -> DataFrame:
        return self._feed.positions(self._spark, self._data_dir)

    def waiting(self, trigger_df: DataFrame) -> AbstractContextManager[DataFrame]:
        return nullcontext(self._unread(trigger_df))

    def fetch(self, pending: DataFrame, batch: Batch) -> DataFrame:
        """Read a superset of the batch from only its files, pushing down the offset bounds."""
        messages = self._feed.fetch(self._spark, self._data_dir, batch.files)
        in_bounds = col("msg_offset").between(batch.lowest, batch.highest)
        return self._unread(messages.filter(in_bounds))

    def report(self, ranges: DataFrame, batch_no: int) -> None:
        """Record partitions with late messages (below the saved offset) in ``stragglers``."""
        if self._run.store.is_empty():
            return
        late_ranges = ranges.join(self._run.entries(), PARTITION_COLUMNS).filter(
            "log_start < saved_offset"
        )
        if not late_ranges.isEmpty():
            path = f"{self._run.path('stragglers')}/batch_no={batch_no}"
            replace_table(
                late_ranges.select(*PARTITION_COLUMNS, "log_start", "saved_offset"),
                path,
            )
            log.warning(
                "Counting messages that came after later ones were saved, see %s", path
            )

    def save(self, positions: DataFrame) -> None:
        self._run.store.advance(self._run.settings.group_id, positions)

    def _unread(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self._starts is None
            else offsets.filter_from_start_offsets(df, self._starts)
        )

    def _write_start_positions(self, path: str) -> DataFrame:
        """Write the run's start offsets. With ``check_offsets``, reset offsets past the log end."""
        run = self._run
        messages = self._feed.message_table.read(self._spark, self._data_dir)
        planned = run.plan_starts(offsets.get_offset_ranges(messages))
        read_from = run.entries().select(*PARTITION_COLUMNS, "read_from")
        start_offsets = collect_to_local_relation(
            planned.join(read_from, PARTITION_COLUMNS, "left")
        )
        replace_table(start_offsets.coalesce(1), path)
        run.warn_of_fallbacks(start_offsets)
        self._report_passed_over(messages, start_offsets)
        past_log_end = start_offsets.filter(col("status") == offsets.AHEAD)
        if run.settings.check_offsets and not past_log_end.isEmpty():
            reset_offsets = past_log_end.withColumn("saved_offset", col("start_offset"))
            run.store.save(run.settings.group_id, reset_offsets)
        return start_offsets

    def _report_passed_over(
        self, messages: DataFrame, start_offsets: DataFrame
    ) -> None:
        """Record skipped messages from files modified since the last commit in ``passed_over``.

        Offsets alone can't distinguish late data that fills a gap from a rewritten file.
        """
        last_saved = self._run.store.last_saved(self._run.settings.group_id)
        is_newer = col("_metadata.file_modification_time") > timestamp_millis(
            lit(last_saved)
        )
        newer = messages.filter(is_newer).join(
            broadcast(start_offsets), PARTITION_COLUMNS
        )
        skipped = newer.filter(
            "msg_offset < start_offset AND (msg_offset < read_from) IS NOT TRUE"
        )
        if not skipped.isEmpty():
            replace_table(
                skipped.select(*POSITION_COLUMNS), path := self._run.path("passed_over")
            )
            log.warning(
                "Not counting newer messages below the saved offsets, see %s", path
            )


class KafkaBatchReader:
    """Reads batches from Kafka, which guarantees ordering within each partition."""

    def __init__(self, run: Run, broker: Broker):
        self._run, self._broker = run, broker

    def stream(self) -> DataFrame:
        settings = self._run.settings
        broker = self._broker
        entries = self._run.entries().filter(col("topic").isin(*broker.topics))
        # The connector takes its starting offsets as a single option, with one per partition.
        saved_offsets = {
            (row.topic, row.partition_id): row.saved_offset for row in entries.collect()
        }
        options = broker.source_options(
            saved_offsets, settings.intake_cap, settings.check_offsets
        )
        messages = records_to_messages(broker.records(entries.sparkSession, options))
        return messages.withColumn("file", lit(None).cast("string"))

    def waiting(self, trigger_df: DataFrame) -> AbstractContextManager[DataFrame]:
        return cached(trigger_df)

    def fetch(self, pending: DataFrame, batch: Batch) -> DataFrame:
        return pending

    def report(self, ranges: DataFrame, batch_no: int) -> None:
        """Append partitions that are new to this run to ``start_positions``.

        The connector resets offsets silently, so the status is inferred from the first delivered
        offset: if higher than the saved offset, that offset had expired; if lower, it was ahead.
        """
        path = self._run.path("start_positions")
        first_offset = col("log_start")
        planned = self._run.plan_starts(ranges.withColumn("log_end", first_offset))
        existing = read_table(ranges.sparkSession, path, planned.schema)
        new_partitions = collect_to_local_relation(
            planned.join(existing, PARTITION_COLUMNS, "left_anti").withColumn(
                "start_offset", first_offset
            )
        )
        if not new_partitions.isEmpty():
            self._run.warn_of_fallbacks(new_partitions)
            new_partitions.coalesce(1).write.mode("append").parquet(path)

    def save(self, positions: DataFrame) -> None:
        self._run.store.save(self._run.settings.group_id, positions)


BatchReader = TableBatchReader | KafkaBatchReader
