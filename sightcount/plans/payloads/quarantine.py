"""Quarantine, strict-mode impact analysis and repair of invalid messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    inline,
    is_valid_utf8,
    lit,
    struct,
    substr,
    when,
)

from sightcount.functions.faces import sighting_count
from sightcount.functions.keys import DAY_KEY, RAW_KEY
from sightcount.functions.numbers import floor_div, sum_columns
from sightcount.functions.offset_bits import count_offsets_from, offset_mask, word_index
from sightcount.functions.times import (
    arrival_date,
    arrival_seconds,
    is_valid_epoch_seconds,
    is_valid_epoch_millis,
)
from sightcount.operators.counting import (
    fatal_reason,
    reject_reason,
    invalid_time_reason,
)
from sightcount.operators.decode import (
    BLANK,
    decode,
    decode_bytes,
    filter_readable,
    with_capture_date,
)
from sightcount.operators.joins import join_lookup
from sightcount.sinks.files import replace_table
from sightcount.sources.captures import read_decoded
from sightcount.sources.tables import PARTITION_COLUMNS, POSITION_COLUMNS, WIRE_MESSAGES
from sightcount.workspace import cached, materialize, resolve_output_folder

_JOB_KEYS = (RAW_KEY, DAY_KEY)

_BYTE_ORDER_MARK = "\ufeff"

# Control codes or a UTF-8 sequence indicate that bytes decoded as Latin-1 use another encoding.
_NOT_LATIN_1_PATTERN = r"[\x80-\x9f]|[\xc2-\xf4][\x80-\xbf]"


def rejected_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the messages that either counting job rejects, with each job's reason."""
    reasons = {f"{key.name}_reason": reject_reason(key) for key in _JOB_KEYS}
    rejected = (
        read_decoded(spark, data_dir, with_orgs=True)
        .withColumns(reasons)
        .dropna(how="all", subset=list(reasons))
        .select(*POSITION_COLUMNS, *reasons, "payload")
        .distinct()
    )
    return replace_table(
        rejected, f"{resolve_output_folder(spark, out_dir, 'rejected')}/quarantine"
    )


def message_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile message counts by outcome for each counting job, topic and arrival date.

    ``outcome`` is ``counted``, ``no_sightings``, ``blank`` or a rejection reason. A job's
    ``messages`` sum to the topic's row count, and its counted ``sightings`` sum to its output total.
    For other outcomes, ``sightings`` counts the dropped sightings whose faces can still be parsed.
    """
    num_sightings = col("sightings")
    accepted_outcome = when(col("status") == BLANK, BLANK).when(
        num_sightings > 0, "counted"
    )
    outcomes = {
        key.name: coalesce(
            reject_reason(key), accepted_outcome.otherwise("no_sightings")
        )
        for key in _JOB_KEYS
    }
    group_keys = ["topic", "arrival_date"]
    return (
        read_decoded(spark, data_dir, with_orgs=True)
        .withColumns({"sightings": sighting_count(), "arrival_date": arrival_date()})
        .withColumns(outcomes)
        .unpivot([*group_keys, "sightings"], list(outcomes), "job", "outcome")
        .groupBy("job", *group_keys, "outcome")
        .agg(count("*").alias("messages"), *sum_columns("sightings"))
    )


def strict_mode_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the poison messages that would fail a strict job and count the messages they block."""
    offset = col("msg_offset")
    fatal_offsets = {
        key.name: when(fatal_reason(key).isNotNull(), offset) for key in _JOB_KEYS
    }
    job_aggregates = [
        struct(
            lit(job).alias("job"),
            bit_count(offset_mask(col(job))).alias("fatal"),
            F.min(job).alias("first_fatal"),
        )
        for job in fatal_offsets
    ]
    bitmaps = materialize(
        read_decoded(spark, data_dir, with_orgs=True)
        .withColumns(fatal_offsets)
        .groupBy(*PARTITION_COLUMNS, word_index(offset).alias("word"))
        .agg(offset_mask(offset).alias("held"), array(*job_aggregates).alias("jobs"))
        .select(*PARTITION_COLUMNS, "word", "held", inline("jobs")),
        "fatal-offsets",
    )

    keys = ["job", *PARTITION_COLUMNS]
    first_fatal_offsets = bitmaps.groupBy(*keys).agg(
        F.min("first_fatal").alias("first_fatal_offset")
    )
    blocked_count = count_offsets_from(
        col("word"), col("held"), col("first_fatal_offset")
    )
    return (
        join_lookup(bitmaps, first_fatal_offsets, keys)
        .groupBy(*keys)
        .agg(
            F.sum("fatal").alias("fatal_messages"),
            F.min("first_fatal").alias("first_fatal_offset"),
            F.sum(blocked_count).alias("blocked_messages"),
        )
    )


def quarantine_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair messages with a null device id or an invalid timestamp using message metadata.

    A null device id falls back to the message key. Millisecond timestamps are converted to seconds,
    and other invalid ones are replaced by the arrival time. Repaired rows are written to
    ``repaired`` with their original payloads, and unrepairable rows to ``quarantine``.
    """
    output_path = resolve_output_folder(spark, out_dir, "repair")
    epoch = col("event_seconds")
    is_seconds = is_valid_epoch_seconds(epoch)
    is_millis = is_valid_epoch_millis(epoch)
    repairs = {
        "device_id": coalesce("device_id", "msg_key"),
        "capture_time": when(is_seconds, epoch)
        .when(is_millis, floor_div(epoch, 1000))
        .otherwise(arrival_seconds()),
        "time_source": when(is_seconds, "payload")
        .when(is_millis, "millis")
        .otherwise("arrival"),
        "sightings": sighting_count(),
    }
    is_repairable = col("is_object") & col("faces_ok") & col("device_id").isNotNull()
    candidates = (
        with_capture_date(read_decoded(spark, data_dir))
        .withColumn("reason", invalid_time_reason())
        .filter(col("reason").isNotNull())
        .withColumns(repairs)
        .select(
            *POSITION_COLUMNS,
            *repairs,
            is_repairable.alias("usable"),
            "reason",
            "payload",
        )
        .distinct()
    )
    with cached(candidates):
        unrepairable = candidates.filter(~col("usable")).select(
            *POSITION_COLUMNS, "reason", "payload"
        )
        replace_table(unrepairable, f"{output_path}/quarantine")
        repaired = candidates.filter("usable").select(
            *POSITION_COLUMNS, *repairs, "payload"
        )
        return replace_table(repaired, f"{output_path}/repaired").drop("payload")


def encoding_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair raw messages that are encoded as Latin-1 or start with a byte-order mark (BOM).

    Decoded as UTF-8, Latin-1 messages are counted under garbled names and BOM messages not at all.
    Messages readable after the ``repair`` are written to ``repaired``, one row per message position.
    """
    latin_1_text = F.decode("original", "ISO-8859-1")
    is_latin_1 = ~is_valid_utf8(col("original").cast("string")) & ~latin_1_text.rlike(
        _NOT_LATIN_1_PATTERN
    )
    has_bom = col("payload").startswith(_BYTE_ORDER_MARK)
    repairs = {
        "repair": when(has_bom, "byte_order_mark").otherwise("latin_1"),
        "payload": when(has_bom, substr("payload", lit(2))).otherwise(latin_1_text),
    }
    raw_messages = WIRE_MESSAGES.read(spark, data_dir).withColumn(
        "original", col("payload_bytes")
    )
    candidates = (
        decode_bytes(raw_messages).filter(has_bom | is_latin_1).withColumns(repairs)
    )
    repaired = filter_readable(decode(candidates)).select(
        *POSITION_COLUMNS,
        "repair",
        "device_id",
        sighting_count().alias("sightings"),
        "payload",
    )
    output_path = resolve_output_folder(spark, out_dir, "encoding-repair")
    return replace_table(repaired.distinct(), f"{output_path}/repaired")
