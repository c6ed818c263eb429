"""Helpers for starting streaming queries and awaiting their termination."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sightcount.sinks.keyed_table import KeyedTable
from sightcount.sources.feed import Feed
from sightcount.workspace import Folder, OwnedFolder, get_expected_cores

BatchHandler = Callable[[DataFrame, int], None]

_STREAM_DEFAULTS = {
    # Allow Spark to coalesce a batch's small cached results into a few partitions.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # These jobs accept arbitrarily late data, so their state is kept on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Start queries one at a time, since each temporarily modifies the shared session config.
_START_LOCK = threading.Lock()


def start_foreach_batch(
    stream_df: DataFrame, batch_handler: BatchHandler, checkpoint_path: str, feed: Feed
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or changed rows and id to ``batch_handler``.

    After a failure, a batch is replayed with the same rows and id, so ``batch_handler`` must be
    idempotent. Restarting a query whose checkpoint is missing raises ``FileNotFoundError``: batch
    ids would be reused, and new batches would be mistaken for replays.
    """
    spark = stream_df.sparkSession
    start_marker = Folder(spark, f"{checkpoint_path}-started")
    if start_marker.exists() and not Folder(spark, checkpoint_path).exists():
        raise FileNotFoundError(
            f"{checkpoint_path} is gone. Start the job anew in another folder."
        )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(batch_handler)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**feed.trigger())
    )
    with _START_LOCK, _apply_stream_defaults(spark):
        query = writer.start()
    if not start_marker.exists():
        OwnedFolder(spark, start_marker.path)
    return query


def await_streams(pending_queries: Iterable[StreamingQuery], feed: Feed) -> None:
    """Wait for all queries to finish, then raise the first failure, if any.

    A query that fails while running does not stop the others. If one fails to start, those
    already started are stopped.
    """
    queries, failures = [], []
    try:
        queries.extend(pending_queries)
        for query in queries:
            try:
                if feed.follow and feed.until_idle:
                    query.processAllAvailable()
                else:
                    query.awaitTermination()
            except StreamingQueryException as failure:
                failures.append(failure)
    finally:
        for query in queries:
            query.stop()
    if failures:
        raise failures[0]


def run_foreach_batch(
    stream_df: DataFrame, batch_handler: BatchHandler, output_path: str, feed: Feed
) -> None:
    """Run a streaming query to completion, with its checkpoint under ``output_path``."""
    await_streams(
        [
            start_foreach_batch(
                stream_df, batch_handler, f"{output_path}/checkpoint", feed
            )
        ],
        feed,
    )


def run_upserts(
    aggregated_df: DataFrame,
    table: KeyedTable,
    output_path: str,
    feed: Feed,
    batch_writer: BatchHandler | None = None,
) -> DataFrame:
    """Write a streaming aggregation to ``table`` and return the table's contents.

    Each batch's changed rows are upserted as is, unless a custom ``batch_writer`` is given.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.version:
            (batch_writer or table.upsert)(batch_df, batch_id)
        else:
            # This replayed batch is already written, but Spark only commits its state if it is executed.
            batch_df.write.format("noop").mode("overwrite").save()

    run_foreach_batch(aggregated_df, process_batch, output_path, feed)
    return table.read()


@contextmanager
def _apply_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so that a new query inherits them."""
    # The number of state partitions is fixed on a query's first run, and Spark never coalesces them.
    partition_conf = {"spark.sql.shuffle.partitions": str(get_expected_cores(spark))}
    defaults = {**_STREAM_DEFAULTS, **partition_conf}
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
