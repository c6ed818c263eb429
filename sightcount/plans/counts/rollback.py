"""Roll back a bad run by subtracting counts added since a point in time from the stored totals."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, least, max_by, when

from sightcount.operators.counting import DAILY_KEY, count_daily_sightings
from sightcount.operators.decode import filter_valid_dates, decode
from sightcount.operators.joins import join_lookup
from sightcount.operators.offsets import get_offset_ranges, filter_valid_commits
from sightcount.settings import DAY_COUNTER
from sightcount.sinks.files import replace_table
from sightcount.sinks.keyed_table import DELETED_COLUMN, KeyedTable
from sightcount.sinks.offset_store import OffsetStore
from sightcount.sources.captures import read_messages
from sightcount.sources.tables import COMMITS, MESSAGES, PARTITION_COLUMNS
from sightcount.workspace import cached, resolve_output_folder

_COUNTS_SCHEMA = "capture_date date, device_id string, entity_id string, num bigint"


def daily_counts_rollback(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    group_id: str = DAY_COUNTER.group_id,
    moment: datetime = datetime(2025, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Roll back a consumer group's offsets and daily counts to their state before ``moment``.

    Each partition is reset to its last valid commit before ``moment``, or to its earliest offset if
    there is none. A naive ``moment`` is treated as UTC. The table is built from all messages unless
    it already exists in ``out_dir``. Each table version records the offset ranges it covers, so no
    count is subtracted twice. Returns ``old_num`` and ``new_num`` per key; ``new_num`` is null for
    deleted keys.
    """
    output_path = resolve_output_folder(spark, out_dir, "rollback")
    table = KeyedTable(
        spark, f"{output_path}/daily_counts", _COUNTS_SCHEMA, DAILY_KEY, "capture_date"
    )
    commits = COMMITS.read(spark, data_dir)

    def count_between_offsets(
        ranges: DataFrame, start_expr: str, end_expr: str
    ) -> DataFrame:
        messages = join_lookup(
            read_messages(spark, data_dir), ranges, PARTITION_COLUMNS
        )
        messages = messages.filter(
            f"msg_offset >= {start_expr} AND msg_offset < {end_expr}"
        )
        return count_daily_sightings(filter_valid_dates(decode(messages)))

    if table.version < 0:
        initial_ranges = get_offset_ranges(MESSAGES.read(spark, data_dir)).selectExpr(
            "*", "bigint(NULL) restored"
        )
        initial_ranges = replace_table(initial_ranges, f"{output_path}/covered/0")
        table.replace(
            count_between_offsets(initial_ranges, "log_start", "log_end"), version=0
        )

    old_counts = table.read()
    next_version = table.version + 1
    offset_ranges = spark.read.parquet(f"{output_path}/covered/{table.version}")
    offset_ranges = _rewind_offsets(
        offset_ranges, commits.filter(col("group_id") == group_id), moment
    )
    offset_ranges = replace_table(
        offset_ranges, f"{output_path}/covered/{next_version}"
    )
    with cached(
        count_between_offsets(offset_ranges, "greatest(restored, log_start)", "until")
    ) as rollback_counts:
        stored_counts = table.matching(rollback_counts.select(*DAILY_KEY))
        joined = stored_counts.join(
            rollback_counts.withColumnRenamed("num", "undone"), DAILY_KEY
        )
        update_exprs = {
            "num": expr("num - undone"),
            DELETED_COLUMN: expr("num <= undone"),
        }
        table.upsert(joined.withColumns(update_exprs), next_version)

    offset_store = OffsetStore(spark, f"{output_path}/offsets")
    offset_store.import_commits(commits)
    offset_store.save(
        group_id, offset_ranges.withColumnRenamed("restored", "saved_offset")
    )
    new_counts = table.read().withColumnRenamed("num", "new_num")
    return old_counts.withColumnRenamed("num", "old_num").join(
        new_counts, DAILY_KEY, "left"
    )


def _rewind_offsets(
    offset_ranges: DataFrame, commits: DataFrame, moment: datetime
) -> DataFrame:
    """Rewind each partition's ``restored`` offset and return its previous end offset as ``until``."""
    is_before_cutoff = col("committed_at") < moment.replace(tzinfo=moment.tzinfo or UTC)
    last_offset = max_by("offset", when(is_before_cutoff, col("commit_id")))
    target_offsets = (
        filter_valid_commits(commits)
        .groupBy(*PARTITION_COLUMNS)
        .agg(last_offset.alias("target"))
    )
    return offset_ranges.join(target_offsets, PARTITION_COLUMNS, "full").select(
        *PARTITION_COLUMNS,
        "log_start",
        "log_end",
        least("restored", "log_end").alias("until"),
        least("restored", coalesce("target", "log_start")).alias("restored"),
    )
