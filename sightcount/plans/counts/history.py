"""Backfill the daily counts table from the archive and expire old partitions."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count

from sightcount.functions.numbers import sum_columns
from sightcount.functions.times import DAY, is_valid_epoch_seconds
from sightcount.operators.counting import DAILY_KEY, count_daily_sightings
from sightcount.sinks.files import (
    create_partitioned_writer,
    read_table,
    replace_partitions,
    replace_table,
)
from sightcount.sources.captures import read_dated_archive
from sightcount.sources.tables import ARCHIVE
from sightcount.workspace import Folder, OwnedFolder, cached, resolve_output_folder

_DETAIL_SCHEMA = "device_id string, entity_id string, num bigint, capture_date date"
_SUMMARY_SCHEMA = "device_id string, entities bigint, num bigint, capture_date date"
_DEVICE_DAY_COLUMNS = ["capture_date", "device_id"]
_DATE_PREFIX = "capture_date="
_EPOCH = date(1970, 1, 1)


class ExpiredDetailError(RuntimeError):
    """Raised when expired detail partitions have been summarised but still need to be deleted."""


class DailyCountTables:
    """Manage the ``detail`` counts per date, device and entity, and the ``summary`` of expired dates."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.detail_path = f"{out}/detail"
        self.summary_path = f"{out}/summary"
        self._own_detail: OwnedFolder | None = None
        self._own_dates: set[date] = set()

    def detail(self) -> DataFrame:
        return read_table(self.spark, self.detail_path, _DETAIL_SCHEMA).select(
            *DAILY_KEY, "num"
        )

    def summary(self) -> DataFrame:
        return read_table(self.spark, self.summary_path, _SUMMARY_SCHEMA)

    def detail_dates(self) -> list[date]:
        return self._dates(self.detail_path)

    def load(self, captures: DataFrame) -> None:
        """Overwrite the detail table with the daily counts of the dated ``captures``."""
        writer = create_partitioned_writer(
            count_daily_sightings(captures), "capture_date"
        )
        self._own_detail = OwnedFolder(self.spark, self.detail_path, writer)
        self._own_dates = set(self.detail_dates())

    def rebuild(
        self, captures: DataFrame, first_date: date | None, last_date: date | None
    ) -> None:
        """Overwrite the partitions in the inclusive date range with counts of the dated ``captures``."""
        # Filter on capture_time so predicate pushdown can skip Parquet row groups.
        if first_date is not None:
            captures = captures.filter(
                col("capture_time") >= (first_date - _EPOCH).days * DAY
            )
        if last_date is not None:
            captures = captures.filter(
                col("capture_time") < ((last_date - _EPOCH).days + 1) * DAY
            )
        with cached(count_daily_sightings(captures)) as counts:
            replace_partitions(counts, self.detail_path, "capture_date")
            written_dates = counts.agg(collect_set("capture_date")).first()[0]
        for day in set(self.detail_dates()).difference(written_dates):
            if (first_date or day) <= day <= (last_date or day):
                replace_table(
                    counts.drop("capture_date").limit(0),
                    _get_partition_path(self.detail_path, day),
                )

    def expire(
        self, cutoff: date, remove: Callable[[str], object] | None = None
    ) -> None:
        """Roll up the detail partitions before ``cutoff`` into the summary, then delete them.

        Each partition is summarised before deletion starts, and is summarised again only if it has
        since been rewritten. Rerunning after an interruption never loses or double-counts a total.

        Only partitions loaded by this run are deleted directly. Other expired partition paths are
        passed to ``remove``, or reported in an ``ExpiredDetailError`` if no callback is given.
        """
        expired_dates = {day for day in self.detail_dates() if day < cutoff}
        summarised_dates = (
            expired_dates.intersection(self._dates(self.summary_path)) - self._own_dates
        )
        if pending_dates := expired_dates.difference(
            filter(self._is_summary_current, summarised_dates)
        ):
            pending_detail = self.detail().filter(
                col("capture_date").isin(pending_dates)
            )
            replace_partitions(
                _aggregate_device_totals(pending_detail),
                self.summary_path,
                "capture_date",
            )

        for day in sorted(expired_dates & self._own_dates):
            self._own_detail.remove(f"{_DATE_PREFIX}{day}")
        unowned_paths = [
            _get_partition_path(self.detail_path, day)
            for day in sorted(expired_dates - self._own_dates)
        ]
        if unowned_paths and remove is None:
            raise ExpiredDetailError(
                f"Summarised, and now to be removed: {' '.join(unowned_paths)}"
            )
        for path in unowned_paths:
            remove(path)

    def _is_summary_current(self, day: date) -> bool:
        detail_mtime, summary_mtime = (
            Folder(self.spark, _get_partition_path(table_path, day)).last_written()
            for table_path in (self.detail_path, self.summary_path)
        )
        return detail_mtime <= summary_mtime

    def _dates(self, path: str) -> list[date]:
        partition_names = [
            name
            for name in Folder(self.spark, path).names()
            if name.startswith(_DATE_PREFIX)
        ]
        return [
            date.fromisoformat(name.removeprefix(_DATE_PREFIX))
            for name in partition_names
        ]


def _get_partition_path(table_path: str, day: date) -> str:
    return f"{table_path}/{_DATE_PREFIX}{day}"


def _aggregate_device_totals(detail: DataFrame) -> DataFrame:
    return detail.groupBy(*_DEVICE_DAY_COLUMNS).agg(
        count("*").alias("entities"), *sum_columns("num")
    )


def archive_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Backfill the daily counts from the archive, or rebuild a date range in the existing table.

    A full load also writes rows with a null or invalid capture time to ``undated``. It then
    recomputes the latest partition, since the archive may have gained rows for that date meanwhile.
    """
    output_path = resolve_output_folder(spark, out_dir, "backfill")
    tables = DailyCountTables(spark, output_path)
    captures = read_dated_archive(spark, data_dir)
    if first_date or last_date:
        tables.rebuild(captures, first_date, last_date)
        return tables.detail()

    tables.load(captures)
    capture_time = col("capture_time")
    undated = ARCHIVE.read(spark, data_dir).filter(
        capture_time.isNull() | ~is_valid_epoch_seconds(capture_time)
    )
    replace_table(undated, f"{output_path}/undated")
    if latest_date := max(tables.detail_dates(), default=None):
        tables.rebuild(read_dated_archive(spark, data_dir), latest_date, latest_date)
    return tables.detail()


def count_table_expiry(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = date(2024, 11, 23),
    load: bool = True,
    remove: Callable[[str], object] | None = None,
) -> DataFrame:
    """Retain only per-device totals, without entity ids, for dates before ``cutoff``.

    If ``load`` is true, the detail table is first loaded from the archive. Otherwise the table in
    ``out_dir`` is used. The library doesn't delete partitions written by an earlier run: it passes
    each expired path to the table owner's ``remove`` callback, or raises ``ExpiredDetailError``
    listing them. Returns the totals per device and date, with their storage ``tier``.
    """
    tables = DailyCountTables(spark, resolve_output_folder(spark, out_dir, "expiry"))
    if load:
        tables.load(read_dated_archive(spark, data_dir))
    tables.expire(cutoff, remove)

    def with_tier(totals: DataFrame, tier: str, detail_rows_expr: str) -> DataFrame:
        columns = (
            f"'{tier}' AS tier",
            "entities",
            "num",
            f"{detail_rows_expr} AS detail_rows",
        )
        return totals.selectExpr(*_DEVICE_DAY_COLUMNS, *columns)

    detail_totals = with_tier(
        _aggregate_device_totals(tables.detail()), "detail", "entities"
    )
    return detail_totals.union(with_tier(tables.summary(), "summary", "0L"))
