"""Join a large, possibly skewed table to a lookup table of unknown size."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from sightcount.workspace import Folder, collect_to_local_relation

BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_VALUE = 16

# Allowance for per-file Parquet overhead, so that many small files don't inflate the size estimate.
_FOOTER_BYTES = 4_096

# Hot keys are detected from a sample. Sampling only affects the salting; every row is joined.
_SAMPLE_FRACTION = 0.01


def fits_broadcast(rows: DataFrame, limit: int | None = None) -> bool:
    """Return whether stored or cached ``rows`` fit in ``limit`` bytes (default ``BROADCAST_BYTES``).

    Scans the data to estimate its size, unless the input files alone already exceed the limit.
    """
    limit = BROADCAST_BYTES if limit is None else limit
    file_sizes = (
        Folder(rows.sparkSession, unquote(uri)).size() for uri in rows.inputFiles()
    )
    if any(
        total > limit
        for total in accumulate(size - _FOOTER_BYTES for size in file_sizes)
    ):
        return False
    row_text = concat_ws("", *(col(name).cast("string") for name in rows.columns))
    size = rows.agg(
        F.sum(octet_length(row_text) + _BYTES_PER_VALUE * len(rows.columns))
    ).first()[0]
    return (size or 0) <= limit


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to ``lookup``, avoiding skew with a broadcast join if it is small or a salted join if not.

    ``how`` must be inner or any left join type. The size of ``lookup`` is estimated first, so it
    should be stored or cached.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    return join_salted(rows, lookup, keys, how)


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run a sort-merge join, salting each hot key in proportion to its share of the rows.

    Lookup rows are replicated only for hot keys. The salt is a hash of the input partition ID and
    the ``spread_by`` columns (all columns by default). Detecting hot keys evaluates ``rows`` an
    extra time, unless ``keys_from`` provides a cheaper DataFrame with the same keys.
    """
    keys = list(keys)
    row_hash = xxhash64(
        spark_partition_id(), *(rows.columns if spread_by is None else spread_by)
    )
    hot_keys_df = broadcast(_hot_keys(rows if keys_from is None else keys_from, keys))
    rows = rows.join(hot_keys_df, keys, "left")
    lookup = lookup.join(hot_keys_df, keys, "left")
    bucket_count = coalesce("_salts", lit(1))
    salted_df = _with_salt(rows, pmod(row_hash, bucket_count))
    replicated_df = _with_salt(
        lookup, explode(sequence(lit(0).cast("bigint"), bucket_count - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def _with_salt(rows: DataFrame, salt: Column) -> DataFrame:
    return rows.withColumn("_salt", salt).drop("_salts")


def _hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return keys that would fill over half a shuffle partition, with a bucket count in ``_salts``.

    There are fewer hot keys than twice the number of shuffle partitions. They are collected into a
    local relation so that both sides of the join, and any retried task, see the same values.
    """
    total_buckets = 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts_df = (
        rows.select(*keys).sample(_SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
    )
    fraction = col("count") / counts_df.agg(F.sum("count")).scalar()
    hot_keys_df = counts_df.select(
        *keys, ceil(fraction * total_buckets).alias("_salts")
    ).filter(col("_salts") > 1)
    return collect_to_local_relation(hot_keys_df)
