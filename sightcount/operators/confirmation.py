"""Match each message with the first commit that confirms it."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, when

from sightcount.functions.numbers import floor_div, sum_columns
from sightcount.functions.times import HOUR, MICROS_PER_SECOND
from sightcount.operators.offsets import GROUP_PARTITION_KEY
from sightcount.operators.ordered import get_block_id
from sightcount.sources.tables import PARTITION_COLUMNS

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HOUR_MICROS = HOUR * MICROS_PER_SECOND
ARRIVAL_HOUR_KEY = [*PARTITION_COLUMNS, "hour"]

_CELL_KEY = [*PARTITION_COLUMNS, "day_no", "block"]
_SLICE_MICROS = 10 * MICROS_PER_SECOND

DELAYS_SCHEMA = (
    "group_id string, topic string, partition_id bigint, hour bigint, confirmed bigint,"
    " total_delay double, max_delay double"
)


def with_arrival_hour(messages: DataFrame) -> DataFrame:
    """Add ``hour``, in hours since the epoch, derived from the ``micros`` timestamp."""
    return messages.withColumn("hour", floor_div(col("micros"), HOUR_MICROS))


def with_confirmable_hours(commits: DataFrame) -> DataFrame:
    """Explode each commit into two rows, one for each arrival ``hour`` it can confirm."""
    hour = floor_div(col("micros"), HOUR_MICROS)
    return commits.withColumn("hour", explode(array(hour - 1, hour)))


def compute_confirmation_delays(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Aggregate confirmation counts and delays per consumer group, partition and arrival hour.

    Both inputs have a partition, an ``offset`` and a ``micros`` timestamp; commits also have a
    ``group_id``. A commit confirms the messages below its offset that arrived at or before it.
    Only messages confirmed within an hour are counted.

    A join would pair each message with an hour's worth of commits. Instead, messages are grouped
    into cells by partition, day and offset block. Each cell is cogrouped with the commits that
    could be the first to confirm one of its messages, which are then matched by binary search.
    """
    bucketed_messages = with_arrival_hour(messages).withColumns(
        {
            "day_no": floor_div(col("hour"), 24),
            "block": get_block_id("offset"),
            "slice": _time_slice(),
        }
    )
    sliced_commits = commits.withColumn("slice", _time_slice())
    candidates = sliced_commits.join(
        _find_relevant_slices(bucketed_messages, commits),
        [*GROUP_PARTITION_KEY, "slice"],
    )
    by_cell = (
        bucketed_messages.select(*_CELL_KEY, "offset", "micros")
        .distinct()
        .groupBy(*_CELL_KEY)
    )
    return (
        by_cell.cogroup(
            candidates.select(*_CELL_KEY, "group_id", "offset", "micros").groupBy(
                *_CELL_KEY
            )
        )
        .applyInArrow(_compute_cell_delays, DELAYS_SCHEMA)
        .groupBy("group_id", *ARRIVAL_HOUR_KEY)
        .agg(
            *sum_columns("confirmed", "total_delay"),
            F.max("max_delay").alias("max_delay"),
        )
    )


def _time_slice() -> Column:
    return floor_div(col("micros"), _SLICE_MICROS)


def _find_relevant_slices(
    bucketed_messages: DataFrame, commits: DataFrame
) -> DataFrame:
    """Find the commit time slices needed per cell and consumer group, pruning by maximum offset.

    Once an hour's messages have all arrived, a slice is relevant only if its maximum offset covers
    more of them than any earlier slice since then. Each cell of a busy partition thus needs only a
    few slices.
    """
    max_offset = col("peak")
    prev_max_offset = col("reached")
    slice_id = col("slice")
    arrivals = bucketed_messages.groupBy(*_CELL_KEY, "hour").agg(
        F.min(slice_id).alias("first_slice"),
        F.max(slice_id).alias("last_slice"),
        F.min("offset").alias("lowest"),
        F.max("offset").alias("highest"),
    )
    by_slice = with_confirmable_hours(commits).groupBy(
        *GROUP_PARTITION_KEY, "hour", _time_slice().alias("slice")
    )
    preceding_window = Window.partitionBy("group_id", *_CELL_KEY, "hour").orderBy(
        slice_id
    )
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        by_slice.agg(F.max("offset").alias("peak"))
        .join(arrivals, ARRIVAL_HOUR_KEY)
        .filter((slice_id >= col("first_slice")) & (max_offset > col("lowest")))
        .withColumn(
            "reached",
            F.max(when(slice_id > col("last_slice"), max_offset)).over(
                preceding_window
            ),
        )
        .filter(
            prev_max_offset.isNull()
            | ((prev_max_offset < max_offset) & (prev_max_offset <= col("highest")))
        )
        # Re-alias the columns, since attributes shared by both sides of a cogroup are ambiguous.
        .select(*(col(name).alias(name) for name in ("group_id", *_CELL_KEY, "slice")))
        .distinct()
    )


def find_first_above(
    values: np.ndarray, starts: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return the first index at or after each start whose value exceeds the matching threshold.

    The index is ``len(values)`` if there is none. The values need not be sorted, since committed
    offsets can go backwards: the search uses a sparse table of range maxima to skip 2^k values at
    a time.
    """
    sparse_table = [values]
    while len(sparse_table[-1]) > (width := 1 << (len(sparse_table) - 1)):
        sparse_table.append(
            np.maximum(sparse_table[-1][:-width], sparse_table[-1][width:])
        )

    indices = starts.copy()
    for level, maxima in reversed(list(enumerate(sparse_table))):
        can_skip = (indices < len(maxima)) & (
            maxima.take(indices, mode="clip") <= thresholds
        )
        indices[can_skip] += 1 << level
    return indices


def _compute_cell_delays(messages: pa.Table, commits: pa.Table) -> pa.Table:
    arrival_times = messages["micros"].to_numpy()
    message_offsets = messages["offset"].to_numpy()
    partition = {name: messages[name][0].as_py() for name in PARTITION_COLUMNS}

    rows = []
    for group_id in commits["group_id"].unique().to_pylist():
        group_commits = commits.filter(pc.equal(commits["group_id"], group_id)).sort_by(
            "micros"
        )
        commit_times = group_commits["micros"].to_numpy()
        commit_offsets = group_commits["offset"].to_numpy()
        commit_indices = find_first_above(
            commit_offsets,
            np.searchsorted(commit_times, arrival_times),
            message_offsets,
        )
        delays = commit_times.take(commit_indices, mode="clip") - arrival_times
        is_confirmed = (commit_indices < len(commit_times)) & (delays <= HOUR_MICROS)
        delays = delays[is_confirmed]
        hours = arrival_times[is_confirmed] // HOUR_MICROS
        for hour in np.unique(hours):
            hour_delays = delays[hours == hour]
            rows.append(
                {
                    "group_id": group_id,
                    **partition,
                    "hour": hour,
                    "confirmed": len(hour_delays),
                    "total_delay": hour_delays.sum() / MICROS_PER_SECOND,
                    "max_delay": hour_delays.max() / MICROS_PER_SECOND,
                }
            )
    return pa.Table.from_pylist(rows)
