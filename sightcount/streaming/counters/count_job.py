"""Streaming count job: aggregate each batch independently, write it, then commit its offsets."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, count, lit
from pyspark.sql.streaming import StreamingQuery

from sightcount.functions.faces import face_count
from sightcount.operators import counting, offsets
from sightcount.operators.decode import decode
from sightcount.operators.message_log import build_message_log
from sightcount.operators.unnest import find_defective_faces_with_json
from sightcount.settings import CountSettings
from sightcount.sinks.files import empty_table, overwrite_lines, replace_table
from sightcount.sinks.offset_store import OffsetStore
from sightcount.sources.feed import BACKLOG, Feed
from sightcount.sources.tables import MESSAGES, PARTITION_COLUMNS, POSITION_COLUMNS
from sightcount.streaming.counters.intake import (
    Batch,
    KafkaBatchReader,
    BatchReader,
    Run,
    TableBatchReader,
)
from sightcount.streaming.counters.progress import BatchProgress
from sightcount.streaming.runner import start_foreach_batch, await_streams
from sightcount.workspace import Folder, cached, collect_to_local_relation, run_together

log = logging.getLogger(__name__)


class BatchLimitReached(Exception):
    """Raised to stop a stream mid-trigger without Spark committing that trigger."""


class CountJob:
    """A streaming count job and its output directory.

    A *run* corresponds to one Spark checkpoint. Restarting a run resumes exactly where it stopped;
    a run with a new name starts from the group's saved offsets only. Output tables are partitioned
    as ``run=<run>/batch_no=<n>``. A failure replays at most one batch, which overwrites its own
    partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: CountSettings,
        out: str,
        store: OffsetStore | None = None,
        run_name: str = "main",
    ):
        self.spark = spark
        self.settings = settings
        self.out = out
        self.store = store or OffsetStore(
            spark, settings.offset_store or f"{out}/offsets"
        )
        self.run_name = run_name
        self.reached_limit = False
        self._run = Run(settings, self.store, out, run_name)

    def start(self, data_dir: str, feed: Feed = BACKLOG) -> StreamingQuery:
        """Start the streaming query without blocking."""
        checkpoint = Folder(self.spark, f"{self.out}/checkpoint/{self.run_name}")
        if feed.broker is not None:
            reader = KafkaBatchReader(self._run, feed.broker)
        else:
            reader = TableBatchReader(
                self._run, feed, data_dir, is_new=not checkpoint.exists()
            )
        progress = BatchProgress(self.spark, f"{self.out}/progress/{self.run_name}")

        def process_trigger(trigger_df: DataFrame, trigger_id: int) -> None:
            with reader.waiting(trigger_df) as pending:
                self._work_off(pending, trigger_id, reader, progress)

        self.reached_limit = False
        interval_feed = replace(feed, interval=self.settings.batch_interval)
        return start_foreach_batch(
            reader.stream(), process_trigger, checkpoint.path, interval_feed
        )

    def run(self, data_dir: str, feed: Feed = BACKLOG) -> None:
        """Start the stream and block until the feed ends or ``max_batches`` is reached."""
        try:
            await_streams([self.start(data_dir, feed)], feed)
        except StreamingQueryException:
            if not self.reached_limit:
                raise

    def read(self, table: str) -> DataFrame:
        """Read an output table (e.g. ``counts``, ``ranges``, ``quarantine``) across all runs."""
        path = f"{self.out}/{table}"
        if Folder(self.spark, path).exists():
            return self.spark.read.parquet(path)
        empty_df = self._outputs(
            self._decode(empty_table(self.spark, MESSAGES.schema))
        )[table]
        return empty_df.withColumns({"run": lit(self.run_name), "batch_no": lit(0)})

    def totals(self) -> DataFrame:
        """Sum the written counts by key text across all batches."""
        return counting.sum_by_key_text(self.read("counts"), self.settings.key)

    def _work_off(
        self,
        pending: DataFrame,
        trigger_id: int,
        reader: BatchReader,
        progress: BatchProgress,
    ) -> None:
        """Split a trigger's pending messages into batches and process the uncommitted ones."""
        settings = self.settings
        ranges = collect_to_local_relation(offsets.get_offset_ranges(pending))
        if (max_range_size := offsets.get_max_range_size(ranges)) == 0:
            return
        _, next_batch, first_batch, cap = progress.begin(
            trigger_id, settings.intake_cap or max_range_size
        )
        if next_batch == first_batch:
            reader.report(ranges, first_batch)
        end_batch = first_batch + (max_range_size + cap - 1) // cap
        end_batch = min(end_batch, settings.max_batches or end_batch)

        def with_batch_no(df: DataFrame) -> DataFrame:
            # Safe to broadcast: the offset ranges have one row per topic partition.
            joined = df.join(broadcast(ranges), PARTITION_COLUMNS)
            return joined.withColumn("batch_no", offsets.batch_no(cap) + first_batch)

        plan_aggs = [collect_set("file"), F.min("msg_offset"), F.max("msg_offset")]
        with cached(with_batch_no(pending).groupBy("batch_no").agg(*plan_aggs)) as plan:
            for batch in _iter_planned_batches(plan, next_batch, end_batch):
                messages = with_batch_no(reader.fetch(pending, batch))
                self._write(
                    messages.filter(col("batch_no") == batch.batch_no), batch.batch_no
                )
                num_batches = (
                    batch.batch_no
                    - first_batch
                    + (0 if settings.save_batch_start else 1)
                )
                commit_offset = offsets.offset_after_batches(lit(num_batches), cap)
                reader.save(ranges.withColumn("saved_offset", commit_offset))
                progress.advance(batch.batch_no + 1)

        if end_batch == settings.max_batches:
            self.reached_limit = True
            raise BatchLimitReached(
                f"{settings.group_id} stops after {end_batch} batches"
            )

    def _decode(self, messages: DataFrame) -> DataFrame:
        key = self.settings.key
        return counting.select_cache_columns(
            decode(messages, key.with_orgs, self.settings.fields), key
        )

    def _outputs(self, decoded: DataFrame) -> dict[str, DataFrame]:
        settings, key = self.settings, self.settings.key
        tables = {
            "ranges": decoded.groupBy(*PARTITION_COLUMNS).agg(
                F.min("msg_offset").alias("from_offset"),
                (F.max("msg_offset") + 1).alias("until_offset"),
                *counting.volume_aggregates(key),
            ),
            "counts": counting.count_sightings(
                decoded, key, PARTITION_COLUMNS, settings.time_zone
            ),
            "quarantine": counting.get_rejected_messages(decoded, key),
        }
        if settings.report_faces:
            countable = decoded.filter(
                counting.is_countable(key) & col("faces").isNotNull()
            )
            by_face_count = countable.groupBy(face_count().alias("faces"))
            tables["face_counts"] = by_face_count.agg(count("*").alias("messages"))
            tables["faces_without_ids"] = find_defective_faces_with_json(
                countable, settings.fields
            ).select(*POSITION_COLUMNS, "face_no", "defect", "face")
        if settings.write_log:
            tables["log"] = build_message_log(decoded, key, settings.fields)
        return tables

    def _write(self, messages: DataFrame, batch_no: int) -> None:
        settings = self.settings
        partition_dir = f"run={self.run_name}/batch_no={batch_no}"
        with cached(self._decode(messages)) as decoded:
            # This action materializes the cache so the writes below don't each parse the payloads.
            stats = decoded.agg(
                count("*"), count(counting.reject_reason(settings.key))
            ).first()
            log.info(
                "%s, %s: %d messages, %d rejected",
                settings.group_id,
                partition_dir,
                *stats,
            )
            if settings.strict:
                counting.fail_on_poison(decoded, settings.key)
            tables = self._outputs(decoded)
            write_tasks = [
                partial(replace_table, df, f"{self.out}/{name}/{partition_dir}")
                for name, df in tables.items()
            ]
            written = dict(
                zip(tables, run_together(self.spark, write_tasks), strict=True)
            )
        if settings.write_lines or settings.lines_dir:
            lines_dir = settings.lines_dir or f"{self.out}/lines"
            lines = counting.format_result_lines(written["counts"], settings.key)
            overwrite_lines(lines, f"{lines_dir}/{partition_dir}")


def _iter_planned_batches(
    plan: DataFrame, next_batch: int, end_batch: int
) -> Iterator[Batch]:
    """Yield the planned batches in ``[next_batch, end_batch)``, fetching one at a time.

    A batch that falls in an offset gap in every partition is skipped, unless it is the last.
    """
    while next_batch < end_batch:
        row = (
            plan.filter(col("batch_no").between(next_batch, end_batch - 1))
            .orderBy("batch_no")
            .first()
        )
        batch = Batch(*row) if row else Batch(end_batch - 1, files=[])
        yield batch
        next_batch = batch.batch_no + 1
