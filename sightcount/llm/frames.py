"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    char_length,
    coalesce,
    col,
    desc,
    greatest,
    lit,
    make_valid_utf8,
    map_from_arrays,
    row_number,
    sha2,
    shiftrightunsigned,
    struct,
    substr,
    substring,
    try_element_at,
    unhex,
    xxhash64,
)

from sightcount.operators.joins import fits_broadcast, join_salted


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(column), lit(""))


def sanitize_utf8(column: str = "text") -> Column:
    """Apply ``text_or_empty`` and replace invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(text_or_empty(column))


def digest(content: Column) -> Column:
    """Return a 128-bit content hash, which is the same for identical texts."""
    return substring(unhex(sha2(content, 256)), 1, 16)


def deterministic_uniform(seed: int, *columns: str | Column) -> Column:
    """Hash the seed and columns to a uniform value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(2**53)


def random_excerpt(length: Column) -> Column:
    """Return up to ``length`` characters of ``text``, starting at a pseudorandom offset."""
    start = deterministic_uniform(1, "text") * greatest(
        char_length("text") - length, lit(0)
    )
    return substr("text", start.cast("int") + 1, length.cast("int"))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions, before any coalescing."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether a materialized table fits within the session's broadcast join threshold."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return fits_broadcast(df, conf.autoBroadcastJoinThreshold())


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join a materialized ``lookup``: broadcast it if it fits, otherwise salt to handle skew."""
    if is_broadcastable(lookup):
        return df.join(broadcast(lookup), key, how)
    return join_salted(df, lookup, [key], how, spread_by)


def join_doc_results(docs: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left join ``results`` on ``doc_id`` and ``key``, packing ``docs`` into the struct ``doc``.

    The struct prevents name collisions between the caller's columns and the operator's. Including
    the id in the join key distributes duplicate texts across tasks, and heavily duplicated rows
    are split by Spark's skew join handling.
    """
    aliases = _positional_aliases(docs.columns)
    df = docs.select(struct("doc_id", key.alias("key")), "*").toDF("row", *aliases)
    results = results.withColumn("row", struct("doc_id", "key")).drop("doc_id", "key")
    # Without a hint, Spark would use the compressed size and broadcast many times the threshold.
    df = df.join(
        results.hint("broadcast" if is_broadcastable(results) else "merge"),
        "row",
        "left",
    )
    # Build the struct after the join so unused columns can be pruned before the shuffle.
    doc = struct(*(col(alias).alias(name) for alias, name in aliases.items()))
    return df.withColumn("doc", doc).drop(*aliases)


def unpack_doc(df: DataFrame, **new_cols: Column) -> DataFrame:
    """Flatten the struct ``doc`` and add ``new_cols``, replacing any fields of the same name."""
    names = [
        name for name in df.schema["doc"].dataType.names if name.lower() not in new_cols
    ]
    results = struct(*(column.alias(name) for name, column in new_cols.items())).alias(
        "added"
    )
    # Unpack the struct immediately so Spark can prune unused columns.
    aliases = _positional_aliases(names)
    doc_cols = (col("doc")[name].alias(alias) for alias, name in aliases.items())
    return (
        df.select(*doc_cols, results)
        .select(*aliases, "added.*")
        .toDF(*names, *new_cols)
    )


def _positional_aliases(names: Sequence[str]) -> dict[str, str]:
    return {f"field_{i}": name for i, name in enumerate(names)}


def count_by_class(df: DataFrame, column: str, most_classes: int) -> dict:
    """Return the row count for each value of ``column``, most frequent first."""
    counts = (
        df.groupBy(column).count().orderBy(desc("count"), column).take(most_classes + 1)
    )
    if len(counts) > most_classes:
        raise ValueError(f"{column} has more than {most_classes} values")
    return dict(counts)


def sample_per_class(
    df: DataFrame, column: str, class_counts: dict, per_class: int, by: Sequence[str]
) -> DataFrame:
    """Sample up to ``per_class`` rows per class in ``class_counts``, ranked from 1 in ``place``.

    The sample is determined by a hash of the ``by`` columns. Rows are filtered to about twice the
    target size before the shuffle.
    """
    rate = lit(0.0)
    if class_counts:
        rates = lit([2 * per_class / count for count in class_counts.values()])
        rate = try_element_at(
            map_from_arrays(lit(list(class_counts)), rates), col(column)
        )
    rand = deterministic_uniform(0, *by)
    rank = row_number().over(Window.partitionBy(column).orderBy(rand))
    return (
        df.filter(rand < rate)
        .withColumn("place", rank)
        .filter(col("place") <= per_class)
    )
