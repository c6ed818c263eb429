"""Kafka source for capture messages. Requires ``spark-sql-kafka-0-10`` on the classpath."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sightcount.operators.decode import decode_bytes
from sightcount.sources.tables import POSITION_COLUMNS
from sightcount.workspace import get_expected_cores

# The connector's sentinel value for a partition's earliest available offset.
_EARLIEST = -2

_RECORDS_PER_TASK = 500_000

SavedOffsets = Mapping[tuple[str, int], int | None]


@dataclass(frozen=True)
class Broker:
    """Kafka connection settings, and the topics to read with their partition counts.

    A count may be ``None``: the first run discovers partitions from the broker, and later runs
    infer them from the saved offsets. With ``checked``, the connector rejects starting offsets that
    omit a partition, so set the count after adding a topic or partitions, or if some partitions
    have never received a message.

    ``options`` are passed through to the connector, for example for authentication.
    """

    servers: str
    topics: Mapping[str, int | None]
    options: Mapping[str, str] = field(default_factory=dict)

    def source_options(
        self,
        saved_offsets: SavedOffsets | None = None,
        intake_cap: int | None = None,
        checked: bool = True,
    ) -> dict[str, str]:
        """Build connector options to start from ``saved_offsets``, or from the earliest offsets.

        With ``checked``, read every partition and fall back to the earliest offset where the saved
        one is missing or has expired. Otherwise, for topics with saved offsets, read only the
        partitions that have one, and fail if it has expired.
        """
        saved_offsets = saved_offsets or {}
        starting_offsets = {
            topic: self._starts(topic, saved_offsets, checked) for topic in self.topics
        }

        options = {
            "kafka.bootstrap.servers": self.servers,
            "startingOffsets": (
                json.dumps(starting_offsets) if saved_offsets else "earliest"
            ),
            "failOnDataLoss": json.dumps(not checked),
        }
        if checked or not saved_offsets:
            options["subscribe"] = ",".join(self.topics)
        else:
            options["assign"] = json.dumps(
                {topic: list(offsets) for topic, offsets in starting_offsets.items()}
            )
        if intake_cap is not None:
            # The connector limits the whole trigger; the counting job applies the per-partition cap.
            num_partitions = max(sum(map(len, starting_offsets.values())), 1)
            options["maxOffsetsPerTrigger"] = str(intake_cap * num_partitions)
        return {**options, **self.options}

    def records(self, spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
        """Return a stream of raw Kafka records with binary keys and values.

        Unless overridden by ``options``, each trigger is limited to one task's worth of records
        per core, and high-volume partitions are split across multiple tasks.
        """
        reader = spark.readStream.format("kafka").options(
            maxOffsetsPerTrigger=get_expected_cores(spark) * _RECORDS_PER_TASK,
            maxRecordsPerPartition=_RECORDS_PER_TASK,
        )
        return reader.options(**options).load()

    def _starts(
        self, topic: str, saved_offsets: SavedOffsets, checked: bool
    ) -> dict[int, int]:
        topic_offsets = {
            partition: offset
            for (name, partition), offset in saved_offsets.items()
            if name == topic
        }
        num_partitions = max(
            self.topics[topic] or 0, max(topic_offsets, default=-1) + 1
        )
        if saved_offsets and not num_partitions:
            raise ValueError(
                f"{topic} has no saved offsets yet, so give its number of partitions."
            )
        starting_offsets = (
            dict.fromkeys(range(num_partitions), _EARLIEST)
            if checked or not topic_offsets
            else {}
        )
        for partition, offset in topic_offsets.items():
            if offset is not None:
                starting_offsets[partition] = offset if offset >= 0 else _EARLIEST
        return starting_offsets


def records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message table schema."""
    raw_messages = records.select(
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("key").alias("key_bytes"),
        col("value").alias("payload_bytes"),
        col("timestamp").alias("arrived_at"),
    )
    return decode_bytes(raw_messages).select(
        *POSITION_COLUMNS, "msg_key", "payload", "arrived_at"
    )
