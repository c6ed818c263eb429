"""Source, batch size and trigger configuration for streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sightcount.operators.decode import decode, decode_bytes
from sightcount.sources.captures import repartition_for_parsing
from sightcount.sources.kafka import Broker, records_to_messages
from sightcount.sources.tables import MESSAGES, POSITION_COLUMNS, WIRE_MESSAGES, Table
from sightcount.workspace import get_expected_cores

# By default a trigger reads one file split per core, so a backlog is processed in micro-batches
# that fit in cluster memory, and a failure replays only one of them.
_TRIGGER_BYTES_PER_CORE = 128 * 2**20


@dataclass(frozen=True)
class Feed:
    """Streaming input options. By default, read the table's available files and then stop.

    ``follow``
        Keep running and poll for new input every ``interval``. Runs indefinitely unless
        ``until_idle`` is set, which stops the job once a poll finds no new data.
    ``max_files``, ``max_bytes``
        Limit how much one trigger reads from a table. Counting jobs use ``intake_cap`` instead.
    ``wire``, ``broker``
        Read messages from the raw bytes table or from Kafka instead of the message table.
    """

    follow: bool = False
    until_idle: bool = False
    interval: timedelta = timedelta(seconds=10)
    max_files: int | None = None
    max_bytes: int | None = None
    wire: bool = False
    broker: Broker | None = None

    @property
    def message_table(self) -> Table:
        return WIRE_MESSAGES if self.wire else MESSAGES

    def trigger(self) -> dict[str, str | bool]:
        if not self.follow:
            return {"availableNow": True}
        return {
            "processingTime": f"{self.interval // timedelta(milliseconds=1)} milliseconds"
        }

    def table(self, spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
        if self.max_files is not None:
            return table.stream(spark, data_dir, maxFilesPerTrigger=self.max_files)
        max_bytes = (
            self.max_bytes or get_expected_cores(spark) * _TRIGGER_BYTES_PER_CORE
        )
        return table.stream(spark, data_dir, maxBytesPerTrigger=max_bytes)

    def messages(self, spark: SparkSession, data_dir: str) -> DataFrame:
        if self.broker is not None:
            return records_to_messages(
                self.broker.records(spark, self.broker.source_options())
            )
        return self._as_messages(self.table(spark, data_dir, self.message_table))

    def decoded(
        self, spark: SparkSession, data_dir: str, with_orgs: bool = False
    ) -> DataFrame:
        return decode(self.messages(spark, data_dir), with_orgs)

    def positions(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Stream each message's position and source ``file``. Each trigger reads all new files."""
        messages = self.message_table.stream(spark, data_dir)
        return messages.select(
            *POSITION_COLUMNS, col("_metadata.file_path").alias("file")
        )

    def fetch(
        self, spark: SparkSession, data_dir: str, files: Sequence[str]
    ) -> DataFrame:
        """Read messages from the given file paths, as returned by ``positions``."""
        return self._as_messages(self.message_table.read_files(spark, data_dir, files))

    def _as_messages(self, df: DataFrame) -> DataFrame:
        return (
            decode_bytes(repartition_for_parsing(df))
            if self.wire
            else repartition_for_parsing(df)
        )


BACKLOG = Feed()
WIRE_BACKLOG = Feed(wire=True)
LIVE = Feed(follow=True)
