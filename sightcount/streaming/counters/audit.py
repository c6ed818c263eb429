"""Reconcile a counting job's output with the messages below its saved offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from sightcount.functions.numbers import sum_columns
from sightcount.operators.counting import volume_aggregates
from sightcount.operators.decode import decode
from sightcount.operators.joins import join_lookup
from sightcount.settings import DAY_COUNTER, CountSettings
from sightcount.sources.captures import read_messages
from sightcount.sources.tables import PARTITION_COLUMNS
from sightcount.streaming.counters.count_job import CountJob
from sightcount.workspace import resolve_output_folder

_VOLUME_COLUMNS = ["messages", "sightings", "written_messages", "written_sightings"]


def count_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: CountSettings = DAY_COUNTER,
) -> DataFrame:
    """Recount the messages below a stopped job's saved offsets and compare with its output.

    ``written_sightings`` is summed directly from the stored counts.

    A partition's ``verdict`` is ``short`` if the job skipped messages or lost output, ``surplus``
    if it double-counted, and ``ok`` otherwise. ``out_dir`` is the job's output directory; if
    omitted, a fresh run of the job is audited.
    """
    job = CountJob(spark, settings, resolve_output_folder(spark, out_dir, "counter"))
    if out_dir is None:
        job.run(data_dir)

    saved_offsets = job.store.entries(settings.group_id)
    consumed = join_lookup(
        read_messages(spark, data_dir), saved_offsets, PARTITION_COLUMNS
    )
    consumed = consumed.filter(col("msg_offset") < col("saved_offset"))
    decoded = decode(consumed, settings.key.with_orgs, settings.fields)
    expected = decoded.groupBy(*PARTITION_COLUMNS).agg(*volume_aggregates(settings.key))
    ranges = job.read("ranges").selectExpr(
        *PARTITION_COLUMNS, "messages AS written_messages"
    )
    counts = job.read("counts").selectExpr(
        *PARTITION_COLUMNS, "num AS written_sightings"
    )

    verdict = (
        when(
            expr("written_messages < messages OR written_sightings < sightings"),
            "short",
        )
        .when(
            expr("written_messages > messages OR written_sightings > sightings"),
            "surplus",
        )
        .otherwise("ok")
    )
    return (
        expected.unionByName(ranges, allowMissingColumns=True)
        .unionByName(counts, allowMissingColumns=True)
        .fillna(0, _VOLUME_COLUMNS)
        .groupBy(*PARTITION_COLUMNS)
        .agg(*sum_columns(*_VOLUME_COLUMNS))
        .withColumn("verdict", verdict)
    )
