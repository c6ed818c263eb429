"""Parquet and text outputs that reruns overwrite, either fully or by partition."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from sightcount.workspace import Folder, OwnedFolder


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(1).select(*columns).limit(0)


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it doesn't exist yet."""
    if not Folder(spark, path).exists():
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path)


def read_date_partitions(
    spark: SparkSession, path: str, schema: str, date_column: str, dates: Iterable[date]
) -> DataFrame:
    """Read the given date partitions without listing the files in any others."""
    requested_names = {f"{date_column}={day}" for day in dates}
    existing_names = requested_names.intersection(Folder(spark, path).names())
    if not existing_names:
        return empty_table(spark, schema)
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(*(f"{path}/{name}" for name in sorted(existing_names)))


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    writer = create_partitioned_writer(rows, *partition_by).mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)


def rewrite_in_place(
    staging_dir: Folder,
    schema: str,
    date_column: str,
    build_rows: Callable[[], DataFrame],
    publish: Callable[[DataFrame], None],
    laid_out: bool = False,
) -> None:
    """Rewrite date partitions by staging the output of ``build_rows`` and calling ``publish``.

    Rows stay in ``staging_dir`` until published. Any left by an interrupted run are published
    first, so a failure during the overwrite never loses a partition. Set ``laid_out`` to stage
    without a shuffle when the rows are already clustered, with few dates per task.
    """
    if staging_dir.is_complete():
        publish(read_table(staging_dir.spark, staging_dir.path, schema))
    rows = build_rows()
    writer = (
        rows.write.partitionBy(date_column)
        if laid_out
        else create_partitioned_writer(rows, date_column)
    )
    staged = OwnedFolder(staging_dir.spark, staging_dir.path, writer)
    publish(read_table(staging_dir.spark, staging_dir.path, schema))
    staged.remove("_SUCCESS")
    staged.remove()


def overwrite_lines(lines: DataFrame, path: str, *partition_by: str) -> None:
    """Write the ``line`` column as UTF-8 text, overwriting everything at ``path``."""
    lines = lines.select(*partition_by, "line")
    writer = (
        create_partitioned_writer(lines, *partition_by) if partition_by else lines.write
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "static").text(path)


def create_partitioned_writer(rows: DataFrame, *partition_by: str) -> DataFrameWriter:
    """Return a writer that rebalances to limit small files and split skewed partitions."""
    return rows.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
