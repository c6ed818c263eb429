"""Input table definitions. Each is a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from sightcount.workspace import Folder

PARTITION_COLUMNS = ["topic", "partition_id"]
POSITION_COLUMNS = [*PARTITION_COLUMNS, "msg_offset"]

# By default, the file source skips newly added files whose modification time is over a week old.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Table:
    """A table's name and schema. Timezone-naive timestamps in the files are read as UTC."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def exists(self, spark: SparkSession, data_dir: str) -> bool:
        return Folder(spark, self.path(data_dir)).exists()

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str, **options: int) -> DataFrame:
        path = self.path(data_dir)
        if Folder(spark, path).is_file():
            # The file source accepts a directory or a glob pattern, but not a single file path.
            path = re.sub(r"t\Z", "[t]", path)
        reader = spark.readStream.schema(self.schema)
        return reader.options(maxFileAge=_MAX_FILE_AGE, **options).parquet(path)

    def read_files(
        self, spark: SparkSession, data_dir: str, uris: Sequence[str]
    ) -> DataFrame:
        """Read a subset of the table's files, given their URIs from the ``_metadata`` column."""
        if not uris:
            return self.read(spark, data_dir).limit(0)
        reader = spark.read.schema(self.schema)
        location = Folder(spark, self.path(data_dir))
        if not location.is_file():
            reader = reader.option("basePath", location.path)
        return reader.parquet(
            *(re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri)) for uri in uris)
        )


MESSAGES = Table(
    "capture_messages",
    "topic string, partition_id bigint, msg_offset bigint, msg_key string, payload string,"
    " arrived_at timestamp",
)
WIRE_MESSAGES = Table(
    "wire_messages",
    "topic string, partition_id bigint, msg_offset bigint, key_bytes binary,"
    " payload_bytes binary, arrived_at timestamp",
)
COMMITS = Table(
    "offset_commits",
    "commit_id bigint, group_id string, topic string, partition_id bigint, offset_text string,"
    " committed_at timestamp",
)
ARCHIVE = Table(
    "capture_archive",
    "capture_id bigint, camera_id string, capture_time bigint, org_ids array<string>,"
    " capture_faces array<struct<vids: array<string>>>",
)
REGISTRY = Table(
    "device_registry",
    "device_id string, org_id string, model string, time_zone string",
)
ORG_UNITS = Table(
    "org_units",
    "org_id string, parent_org_id string, org_name string",
)
INSPECTIONS = Table(
    "device_inspections",
    "inspection_id bigint, device_id string, inspected_on date, faulty boolean",
)
ERASURE_REQUESTS = Table(
    "erasure_requests",
    "request_id bigint, entity_id string, requested_at timestamp",
)
