"""Capacity planning for rate limits and partitions, based on observed arrivals."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    sequence,
    sha2,
    struct,
    substring,
    zeroifnull,
)

from sightcount.functions.numbers import floor_div
from sightcount.operators.joins import join_lookup
from sightcount.operators.ordered import (
    BLOCK_COLUMN,
    get_block_id,
    with_block,
    with_running_sums,
)
from sightcount.settings import RATE_LIMITED_COUNTERS
from sightcount.sources.captures import read_arrivals
from sightcount.sources.tables import MESSAGES, PARTITION_COLUMNS
from sightcount.workspace import materialize

_BLOCK_KEY_COLUMNS = [*PARTITION_COLUMNS, BLOCK_COLUMN]


@dataclass(frozen=True)
class RateLimit:
    """A job's rate limit: at most ``cap`` messages per partition per time slot of ``slot_micros``."""

    job: str
    slot_micros: int
    cap: int

    def arrival_slot(self) -> Column:
        return floor_div(col("micros"), self.slot_micros)

    def columns(self) -> list[Column]:
        """Return the ``job``, ``cap`` and ``arrival_slot`` columns for a message."""
        return [
            lit(self.job).alias("job"),
            lit(self.cap).alias("cap"),
            self.arrival_slot().alias("arrival_slot"),
        ]


JOB_RATE_LIMITS = tuple(
    RateLimit(
        job.key.name, job.batch_interval // timedelta(microseconds=1), job.intake_cap
    )
    for job in RATE_LIMITED_COUNTERS.values()
)


def rate_cap_wait(
    spark: SparkSession, data_dir: str, intakes: tuple[RateLimit, ...] = JOB_RATE_LIMITS
) -> DataFrame:
    """Compute the queueing delay, in slots, that each job's rate limit would add to observed arrivals.

    Queue positions are numbered consecutively, ``cap`` per slot. In offset order, each message gets
    the first position of its arrival slot or the previous message's position + 1, whichever is greater.
    """
    previous_position = col("previous_seat")
    cap = col("cap")
    wait_slots = col("slot") - col("arrival_slot")
    return (
        _with_previous_queue_position(
            read_arrivals(spark, data_dir).distinct(), intakes
        )
        .withColumn(
            "slot", greatest("arrival_slot", floor_div(previous_position + 1, cap))
        )
        .groupBy("job", *PARTITION_COLUMNS)
        .agg(
            count("*").alias("messages"),
            count_if(~col("slot").eqNullSafe(floor_div(previous_position, cap))).alias(
                "batches"
            ),
            count_if(wait_slots > 0).alias("delayed_messages"),
            F.max(wait_slots).alias("max_wait"),
        )
    )


def _with_previous_queue_position(
    arrivals: DataFrame, rate_limits: tuple[RateLimit, ...]
) -> DataFrame:
    """Return one row per message and rate limit, with the previous queue position in its partition.

    That position is returned as ``previous_seat``. Unrolling the recurrence, the position of
    message i is i plus the maximum *lead*, (first position of j's arrival slot) - j, over all j <= i.
    This running maximum is computed per offset block and then carried forward to later blocks.
    """
    block_window = Window.partitionBy(*_BLOCK_KEY_COLUMNS).orderBy("msg_offset")
    preceding_rows_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    row_number = col("place")
    leads = {
        limit.job: limit.arrival_slot() * limit.cap - row_number
        for limit in rate_limits
    }
    queue = with_block(arrivals, get_block_id("msg_offset"))
    queue = queue.withColumn("place", F.row_number().over(block_window))

    def build_position_struct(limit: RateLimit) -> Column:
        max_lead = greatest(
            limit.job, F.max(leads[limit.job]).over(preceding_rows_window)
        )
        return struct(
            *limit.columns(), (max_lead + row_number - 1).alias("previous_seat")
        )

    return (
        queue.join(
            _compute_prior_block_max_leads(queue, leads).hint("merge"),
            _BLOCK_KEY_COLUMNS,
        )
        .select(
            *PARTITION_COLUMNS,
            array(*map(build_position_struct, rate_limits)).alias("seats"),
        )
        .select(*PARTITION_COLUMNS, inline_outer("seats"))
    )


def _compute_prior_block_max_leads(
    queue: DataFrame, leads: dict[str, Column]
) -> DataFrame:
    """Return each job's maximum lead over all prior blocks, relative to the current block's start."""
    window = Window.partitionBy(*PARTITION_COLUMNS).orderBy(BLOCK_COLUMN)
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    prior_count = col("ahead")
    return (
        queue.groupBy(*_BLOCK_KEY_COLUMNS)
        .agg(
            count("*").alias("size"),
            *(F.max(lead).alias(job) for job, lead in leads.items()),
        )
        .withColumn("ahead", zeroifnull(F.sum("size").over(window)))
        .withColumns(
            {
                job: F.max(col(job) - prior_count).over(window) + prior_count
                for job in leads
            }
        )
        .select(*_BLOCK_KEY_COLUMNS, *leads)
    )


def intake_cap_sizing(
    spark: SparkSession, data_dir: str, intakes: tuple[RateLimit, ...] = JOB_RATE_LIMITS
) -> DataFrame:
    """Return the cap each job would need to process every message in its arrival slot.

    ``overfull_slots`` counts the slots in which arrivals exceeded the current ``cap``.
    """
    exploded_limits = inline(array(*(struct(*limit.columns()) for limit in intakes)))
    return (
        read_arrivals(spark, data_dir)
        .distinct()
        .select(*PARTITION_COLUMNS, exploded_limits)
        .groupBy("job", *PARTITION_COLUMNS, "cap", "arrival_slot")
        .count()
        .groupBy("job", *PARTITION_COLUMNS, "cap")
        .agg(
            count("*").alias("busy_slots"),
            count_if(col("count") > col("cap")).alias("overfull_slots"),
            F.max("count").alias("needed_cap"),
        )
    )


def partition_rebalance_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a producer-to-partition assignment that balances each topic's load.

    Messages are ordered by producer and split into equal ranges (McNaughton's wrap-around rule,
    1959). A producer gets multiple partitions only if it spans a range boundary; ``messages`` is
    the count assigned to each. Partitions are numbered from 0.
    """
    messages = MESSAGES.read(spark, data_dir)
    topic_totals = messages.groupBy("topic").agg(
        count("*").alias("total"), count_distinct("partition_id").alias("partitions")
    )
    producers = messages.groupBy("topic", "msg_key").count()
    producers = producers.withColumn("digest", coalesce(sha2("msg_key", 256), lit("")))
    running_counts = with_running_sums(
        producers, ["topic"], "digest", substring("digest", 1, 3), ["count"]
    )

    end = col("running_count")
    total = col("total")
    num_partitions = col("partitions")
    start = end - col("count")
    partition_no = col("partition_no")

    def get_partition(index: Column) -> Column:
        return floor_div(index * num_partitions, total)

    def get_start_index(partition: Column) -> Column:
        return floor_div(partition * total + num_partitions - 1, num_partitions)

    assigned_count = least(end, get_start_index(partition_no + 1)) - greatest(
        start, get_start_index(partition_no)
    )
    return (
        join_lookup(running_counts, materialize(topic_totals, "topic-loads"), ["topic"])
        .withColumn(
            "partition_no",
            explode(sequence(get_partition(start), get_partition(end - 1))),
        )
        .select("topic", "msg_key", partition_no, assigned_count.alias("messages"))
    )
