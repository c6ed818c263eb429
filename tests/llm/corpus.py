"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sightcount.llm.queries import get_reference_sql
from tests.support import assert_same_rows

DOCS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "key",
    "doc",
    "row",
    "place",
    "size",
    "data",
    "spans",
    "score",
    "rate",
    "_salt",
    "a.b",
]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        3
    )


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns with conflicting names and a map type, which Spark can neither hash nor compare."""
    map_column = create_map(lit("extra"), lit(1))
    return df.select(
        "*", *(map_column.alias(name) for name in [*CONFLICTING_COLUMNS, *extra_names])
    )


def prose(
    rng: random.Random, words: int, syllables: str = "ka lo mi ne su ta ri vo pe du"
) -> str:
    choices = syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], [prose(rng, 1)], [words[index], "and"]]
        )
    return " ".join(words)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
            name
        )
    return connection


def assert_matches_sql(spark: SparkSession, data_dir: str, query: Callable) -> None:
    result = query(spark, data_dir)
    expected = connect_duckdb(data_dir).sql(get_reference_sql(query.__name__))
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())
