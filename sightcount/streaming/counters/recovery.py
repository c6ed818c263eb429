"""Recovery scenarios: interrupt a counting job, restart it and reconcile its counts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from sightcount.functions.numbers import sum_columns
from sightcount.operators.offsets import get_offset_ranges, get_max_range_size
from sightcount.settings import DAY_COUNTER, RATE_LIMITED_RAW_COUNTER, RAW_COUNTER
from sightcount.sinks.offset_store import OffsetStore
from sightcount.sources.feed import BACKLOG, Feed
from sightcount.sources.tables import MESSAGES, PARTITION_COLUMNS
from sightcount.streaming.counters.count_job import CountJob
from sightcount.workspace import resolve_output_folder


def restart_with_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure double counting when a job commits each batch's start offsets and then restarts.

    The raw-key job is stopped after its second batch. A new run with no checkpoint then reads from
    the saved offsets to the end. Returns, per device, the sightings written by the first run, by
    the second run, and by both.
    """
    out = resolve_output_folder(spark, out_dir, "replay")
    settings = replace(RAW_COUNTER, save_batch_start=True, report_faces=False)

    limited_settings = replace(
        settings, intake_cap=RATE_LIMITED_RAW_COUNTER.intake_cap, max_batches=2
    )
    first_job = CountJob(spark, limited_settings, out, run_name="before_stop")
    first_job.run(data_dir)
    if not first_job.reached_limit:
        # The first batch consumed all input. The second is empty and starts at the log end offsets.
        ranges = get_offset_ranges(MESSAGES.read(spark, data_dir))
        first_job.store.save(
            settings.group_id, ranges.withColumn("saved_offset", col("log_end"))
        )

    restarted_job = CountJob(spark, settings, out, run_name="after_restart")
    restarted_job.run(data_dir)

    is_first_run = col("run") == first_job.run_name
    conditions = {
        "before_stop": is_first_run,
        "after_restart": ~is_first_run,
        "replayed": is_first_run
        & (col("batch_no") >= _find_first_reprocessed_batch(first_job, restarted_job)),
    }
    count_cols = {
        name: when(cond, col("num")).otherwise(0) for name, cond in conditions.items()
    }
    return (
        restarted_job.read("counts")
        .withColumns(count_cols)
        .groupBy("device_id")
        .agg(*sum_columns(*count_cols))
    )


def _find_first_reprocessed_batch(
    first_job: CountJob, restarted_job: CountJob
) -> int | None:
    """Return the first run's earliest batch number whose offsets overlap the restarted run's."""
    ranges = restarted_job.read("ranges")
    restart_offsets = (
        ranges.filter(col("run") == restarted_job.run_name)
        .groupBy(*PARTITION_COLUMNS)
        .agg(F.min("from_offset").alias("restart_offset"))
    )
    overlapping = ranges.filter(col("run") == first_job.run_name).join(
        restart_offsets, PARTITION_COLUMNS
    )
    overlapping = overlapping.filter(col("until_offset") > col("restart_offset"))
    return overlapping.agg(F.min("batch_no")).first()[0]


class _FailingOffsetStore(OffsetStore):
    """An offset store that simulates a connection failure on commit number ``failing_save``."""

    def __init__(self, spark: SparkSession, path: str, failing_save: int):
        super().__init__(spark, path)
        self._saves_until_outage = failing_save

    @property
    def has_failed(self) -> bool:
        return self._saves_until_outage <= 0

    def advance(self, group_id: str, ranges: DataFrame) -> None:
        self._saves_until_outage -= 1
        if self._saves_until_outage == 0:
            raise ConnectionError(
                "restart drill: the batch is written, but its offsets aren't"
            )
        super().advance(group_id, ranges)


def restart_exactly_once(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = BACKLOG,
    batches: int = 3,
    stop_in_batch: int = 2,
) -> DataFrame:
    """Demonstrate exactly-once output when a job fails between the write and the offset commit.

    The day-key job is rate-limited to split the backlog into about ``batches`` batches, and one
    offset commit fails. The job is restarted, then run a third time with no input left. Returns
    the written offset range and totals for each partition.
    """
    out = resolve_output_folder(spark, out_dir, "exactly-once")
    max_range_size = get_max_range_size(
        get_offset_ranges(MESSAGES.read(spark, data_dir))
    )
    settings = replace(DAY_COUNTER, intake_cap=max_range_size // batches + 1)
    store = _FailingOffsetStore(spark, f"{out}/offsets", failing_save=stop_in_batch)

    try:
        CountJob(spark, settings, out, store).run(data_dir, feed)
    except StreamingQueryException:
        if not store.has_failed:
            raise
    job = CountJob(spark, settings, out)
    job.run(data_dir, feed)
    job.run(data_dir, feed)

    return (
        job.read("ranges")
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.min("from_offset").alias("from_offset"),
            F.max("until_offset").alias("until_offset"),
            *sum_columns("messages", "sightings"),
        )
    )
