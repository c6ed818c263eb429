"""Utilities for managing folders and intermediate results on the cluster's shared file system."""

from __future__ import annotations

import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

T = TypeVar("T")
Materializer = Callable[[DataFrame], DataFrame]

_MIN_CLUSTER_CORES = 200
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Overwrite all partitions and write a _SUCCESS marker, regardless of the session config.
_STATIC_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


class Folder:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def create(self, entry: str | None = None) -> None:
        """Create the folder, or its subfolder ``entry``, if it doesn't exist."""
        self._fs.mkdirs(self._path.suffix(f"/{entry}") if entry else self._path)

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toString()

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def is_complete(self) -> bool:
        """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
        return self._fs.exists(self._path.suffix("/_SUCCESS"))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def last_written(self) -> int:
        """Return the latest modification time of the folder's entries, in epoch milliseconds."""
        entries = self._fs.listStatus(self._path)
        return max((entry.getModificationTime() for entry in entries), default=0)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._fs.getContentSummary(self._path).getLength()


class OwnedFolder(Folder):
    """A folder created by this process. The library never deletes any other folder."""

    def __init__(
        self, spark: SparkSession, path: str, table: DataFrameWriter | None = None
    ):
        """Overwrite ``path`` with ``table`` if given; otherwise create it empty, failing if it exists."""
        super().__init__(spark, path)
        if table is not None:
            table.mode("overwrite").options(**_STATIC_OVERWRITE_OPTIONS).parquet(path)
        elif self.exists():
            raise FileExistsError(path)
        else:
            self.create()

    def remove(self, entry: str | None = None) -> None:
        """Remove one of the folder's entries, or the whole folder."""
        self._fs.delete(self._path.suffix(f"/{entry}") if entry else self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_expected_cores(spark: SparkSession) -> int:
    """Return the core count to size a long-running job for.

    A minimum applies on a cluster, where executors may still be starting.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores if _is_local(spark) else max(cores, _MIN_CLUSTER_CORES)


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors share, named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sightcount-"))
    return sc.getCheckpointDir()


def _create_folder(spark: SparkSession, name: str) -> OwnedFolder:
    return OwnedFolder(
        spark, f"{get_shared_root(spark)}/sightcount-{name}-{uuid.uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession, name: str) -> str:
    """Create a folder under the shared root that is deleted when the application exits."""
    folder = _create_folder(spark, name)
    folder.remove_at_exit()
    return folder.path


def resolve_output_folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return the path for a job's tables and checkpoints: ``out_dir``, or a scratch folder if unset."""
    return out_dir.rstrip("/") if out_dir else create_scratch_folder(spark, name)


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Materialize ``rows`` in shared scratch space, so that the result survives executor loss."""
    return _written(rows, f"{create_scratch_folder(rows.sparkSession, name)}/rows")


@contextmanager
def scratch_tables(spark: SparkSession, name: str) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames as temporary tables, deleted when the block exits.

    Each step's shuffle files are cleaned up as soon as its table is written, so peak shuffle disk
    usage is that of the largest step. Results needed after the block must be passed to
    ``materialize`` inside it.
    """
    folder = _create_folder(spark, name)
    step_ids = itertools.count()

    def materialize_step(rows: DataFrame) -> DataFrame:
        previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return _written(rows, f"{folder.path}/{next(step_ids)}")
        finally:
            if previous_value != "true":
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)

    try:
        yield materialize_step
    finally:
        folder.remove()


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def collect_to_local_relation(rows: DataFrame) -> DataFrame:
    """Collect a DataFrame known to be small into a local relation, for reuse without recomputation."""
    java_rows = rows._jdf.collectAsList()
    schema = rows._jdf.schema()
    spark = rows.sparkSession
    return DataFrame(spark._jsparkSession.createDataFrame(java_rows, schema), spark)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_together(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
