"""Export counts as text lines, and aggregate result logs back into totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from sightcount.functions.keys import DAY_KEY, RAW_KEY, CountKey
from sightcount.functions.numbers import floor_to
from sightcount.operators.counting import get_keyed_sightings, format_result_lines
from sightcount.operators.decode import decode
from sightcount.operators.offsets import get_offset_ranges, with_batch_no
from sightcount.settings import RATE_LIMITED_RAW_COUNTER
from sightcount.sinks.files import overwrite_lines, replace_table
from sightcount.sources.captures import read_messages
from sightcount.sources.result_log import parse_result_lines, read_log
from sightcount.sources.tables import MESSAGES
from sightcount.workspace import materialize, resolve_output_folder

_BATCHES_PER_FOLDER = 1_000


def result_lines_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    intake_cap: int = RATE_LIMITED_RAW_COUNTER.intake_cap,
    keep_rows: bool = True,
) -> DataFrame:
    """Export the lines the raw-key job logs while processing its backlog, overwriting any prior export.

    Output is partitioned by ranges of 1,000 batches, then by batch. Values may contain line breaks,
    so the returned rows can't be parsed back from the text and are materialized separately. Set
    ``keep_rows=False`` to skip that second copy; the rows are then recomputed if read.
    """
    offset_ranges = materialize(
        get_offset_ranges(MESSAGES.read(spark, data_dir)), "held"
    )
    batched = with_batch_no(read_messages(spark, data_dir), offset_ranges, intake_cap)
    decoded = decode(batched, with_orgs=True)
    sightings = get_keyed_sightings(decoded, RAW_KEY).withColumn("num", lit(1))
    lines = format_result_lines(sightings, RAW_KEY, ["batch_no"])
    if keep_rows:
        lines = materialize(lines, "lines")
    output_lines = lines.withColumn(
        "batches_from", floor_to(col("batch_no"), _BATCHES_PER_FOLDER)
    )
    path = f"{resolve_output_folder(spark, out_dir, 'export')}/lines"
    overwrite_lines(output_lines, path, "batches_from", "batch_no")
    return lines


def total_result_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    key: CountKey = DAY_KEY,
) -> DataFrame:
    """Aggregate the result lines in a log directory, writing unparsed lines to ``other_lines``.

    The line format has no escaping, so results whose values contain tabs or line breaks can't be
    parsed and are also written to ``other_lines``.
    """
    return write_result_totals(
        read_log(spark, data_dir), resolve_output_folder(spark, out_dir, "log"), key
    )


def write_result_totals(
    lines: DataFrame, output_path: str, key: CountKey = DAY_KEY
) -> DataFrame:
    """Write and return ``totals``: the line count (``log_lines``) and sum of ``num`` per key."""
    parsed = parse_result_lines(lines, key)
    replace_table(
        parsed.filter(col("num").isNull()).select("line"), f"{output_path}/other_lines"
    )
    totals = (
        parsed.filter(col("num").isNotNull())
        .groupBy(*key.columns)
        .agg(count("*").alias("log_lines"), F.sum("num").alias("num"))
    )
    return replace_table(totals, f"{output_path}/totals")
