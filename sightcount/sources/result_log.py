"""Read and parse the text output of counting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    explode_outer,
    get,
    regexp_extract,
    split,
    substring_index,
    when,
)

from sightcount.functions.keys import (
    COUNT_SEPARATOR,
    KEY_SEPARATOR,
    LINE_PREFIX,
    CountKey,
)


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Recursively read the text files under ``log_dir`` into a ``line`` column."""
    return spark.read.text(log_dir, recursiveFileLookup=True).withColumnRenamed(
        "value", "line"
    )


def parse_result_lines(lines: DataFrame, key: CountKey) -> DataFrame:
    """Parse the key columns and ``num`` from each ``line``; all are null for non-result lines.

    The result may be preceded by a logger prefix, such as a timestamp and log level.
    """
    field_pattern = f"[^{KEY_SEPARATOR}]*"
    last_field_pattern = "[0-9]{4}" if key.by_day else field_pattern
    key_pattern = KEY_SEPARATOR.join(
        [f"{field_pattern}+"] * (len(key.columns) - 1) + [last_field_pattern]
    )
    pattern = rf"\A(?>{field_pattern}?{LINE_PREFIX})({key_pattern}){COUNT_SEPARATOR}[0-9]{{1,18}}\z"
    # The explode blocks predicate pushdown, so downstream filters don't re-evaluate the regex.
    key_parts = explode_outer(
        array(split(regexp_extract("line", pattern, 1), KEY_SEPARATOR))
    )
    is_result = array_size("_parts") > 1
    columns = {name: get("_parts", index) for index, name in enumerate(key.columns)}
    columns["num"] = substring_index("line", COUNT_SEPARATOR, -1).try_cast("bigint")
    return (
        lines.withColumn("_parts", key_parts)
        .withColumns(
            {name: when(is_result, column) for name, column in columns.items()}
        )
        .drop("_parts")
    )
