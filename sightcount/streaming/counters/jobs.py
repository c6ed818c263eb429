"""Entry points for the streaming count jobs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from sightcount.functions.keys import DAY_KEY, LINE_PREFIX
from sightcount.functions.numbers import floor_to
from sightcount.functions.times import arrival_seconds
from sightcount.operators.counting import get_keyed_sightings
from sightcount.settings import DAY_COUNTER, RAW_COUNTER, CountSettings
from sightcount.sinks.files import read_table, replace_table
from sightcount.sources.feed import BACKLOG, LIVE, WIRE_BACKLOG, Feed
from sightcount.sources.tables import COMMITS
from sightcount.streaming.counters.count_job import CountJob
from sightcount.streaming.runner import run_foreach_batch, await_streams
from sightcount.workspace import resolve_output_folder

UNCHECKED_RAW_COUNTER = replace(RAW_COUNTER, check_offsets=False)
SERVER_DAY_COUNTER = replace(DAY_COUNTER, write_lines=True, time_zone="Asia/Shanghai")


def raw_key_count_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = BACKLOG,
    settings: CountSettings = RAW_COUNTER,
) -> DataFrame:
    """Count each batch by entity, device, organisations and unparsed capture time.

    Returns the total written count ``num`` for each key text ``k``.
    """
    return _run_count_job(spark, data_dir, out_dir, feed, settings)


def day_key_count_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = BACKLOG,
    settings: CountSettings = DAY_COUNTER,
) -> DataFrame:
    """Count each batch by entity, device and the capture time's month and day.

    Returns the total written count ``num`` for each key text ``k``.
    """
    return _run_count_job(spark, data_dir, out_dir, feed, settings)


def wire_topic_count_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = WIRE_BACKLOG,
    settings: CountSettings = DAY_COUNTER,
) -> DataFrame:
    """Run the day-key job on raw binary messages, as a broker would deliver them.

    Invalid UTF-8 becomes U+FFFD, so a corrupt message may be counted under a different key.
    """
    return _run_count_job(spark, data_dir, out_dir, feed, settings)


def raw_key_job_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = BACKLOG,
    settings: CountSettings = UNCHECKED_RAW_COUNTER,
) -> DataFrame:
    """Resume the raw-key job from its group's offsets in the commit log, without validating them.

    In a topic the group has already consumed, partitions without a usable offset are skipped and
    listed in ``start_positions`` with a null ``start_offset``.
    """
    return _run_count_job(
        spark, data_dir, out_dir, feed, settings, COMMITS.read(spark, data_dir)
    )


def day_key_job_checked_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = BACKLOG,
    settings: CountSettings = DAY_COUNTER,
) -> DataFrame:
    """Resume the day-key job from its group's offsets in the commit log, without data loss.

    A partition whose offset is missing, malformed or out of range is read from the earliest
    offset; the ``start_positions`` table records the reason.
    """
    return _run_count_job(
        spark, data_dir, out_dir, feed, settings, COMMITS.read(spark, data_dir)
    )


def live_count_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = LIVE,
    settings: CountSettings = DAY_COUNTER,
) -> DataFrame:
    """Run either counting job indefinitely against a Kafka broker.

    With an ``offset_store`` outside its output directory, the job can be redeployed elsewhere and
    resume every partition that has a saved offset. If ``data_dir`` contains a legacy system's
    commit log, the group's offsets are imported into the store on first start.
    """
    if feed.broker is None:
        raise ValueError("A live count needs a feed with a broker.")
    commits = COMMITS.read(spark, data_dir) if COMMITS.exists(spark, data_dir) else None
    return _run_count_job(spark, data_dir, out_dir, feed, settings, commits)


def server_day_lines_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = BACKLOG,
    settings: CountSettings = SERVER_DAY_COUNTER,
) -> DataFrame:
    """Write each batch's day-key counts as text lines, using dates in the server's time zone.

    Returns the total count ``num`` for each ``label`` (the line without its colon and count).
    """
    totals = _run_count_job(spark, data_dir, out_dir, feed, settings)
    return totals.select(concat(lit(LINE_PREFIX), "k").alias("label"), "num")


def message_log_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = BACKLOG,
    settings: CountSettings = RAW_COUNTER,
) -> DataFrame:
    """Run the raw-key job, logging malformed payloads, face counts and faces without ids.

    Returns the stored log, which keeps full payloads and faces beyond the topic's retention period.
    """
    job = CountJob(
        spark,
        replace(settings, write_log=True),
        resolve_output_folder(spark, out_dir, "log"),
    )
    job.run(data_dir, feed)
    return job.read("log").drop("run", "batch_no")


def _run_count_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    feed: Feed,
    settings: CountSettings,
    commits: DataFrame | None = None,
) -> DataFrame:
    job = CountJob(spark, settings, resolve_output_folder(spark, out_dir, "counter"))
    if commits is not None:
        job.store.import_group(settings.group_id, commits)
    job.run(data_dir, feed)
    return job.totals()


def both_jobs_side_by_side(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, feed: Feed = BACKLOG
) -> DataFrame:
    """Run both counting jobs concurrently and compare their totals per device.

    Each job uses a subdirectory named after its consumer group, where it can also run standalone.
    """
    out = resolve_output_folder(spark, out_dir, "counters")
    raw_job, day_job = (
        CountJob(spark, settings, f"{out}/{settings.group_id}")
        for settings in (RAW_COUNTER, DAY_COUNTER)
    )
    await_streams((job.start(data_dir, feed) for job in (raw_job, day_job)), feed)

    raw_counts = raw_job.read("counts").selectExpr(
        "device_id", "num AS raw_num", "0 AS day_num"
    )
    day_counts = day_job.read("counts").selectExpr(
        "device_id", "0 AS raw_num", "num AS day_num"
    )
    return (
        raw_counts.unionByName(day_counts)
        .groupBy("device_id")
        .agg(F.sum("raw_num").alias("raw_num"), F.sum("day_num").alias("day_num"))
        .withColumn("difference", col("raw_num") - col("day_num"))
    )


def ten_second_batch_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = BACKLOG,
    seconds: int = 10,
) -> DataFrame:
    """Count day keys in tumbling arrival-time windows of ``seconds``, as a job with no lag would.

    The stream is stateless. Each trigger writes partial counts, and windows that span multiple
    triggers are summed on read.
    """
    out = resolve_output_folder(spark, out_dir, "span-counts")
    group_keys = ["batch_start", *DAY_KEY.columns]
    windowed = feed.decoded(spark, data_dir).withColumn(
        "batch_start", floor_to(arrival_seconds(), seconds)
    )
    sightings = get_keyed_sightings(windowed, DAY_KEY).select(
        *group_keys, lit(1).cast("bigint").alias("num")
    )

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_keys).agg(F.sum("num").alias("num"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        replace_table(sum_counts(batch), f"{out}/counts/batch_id={batch_id}")

    run_foreach_batch(sightings, write_batch, out, feed)
    return sum_counts(read_table(spark, f"{out}/counts", sightings.schema))
