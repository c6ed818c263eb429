"""Corpus tables, each stored as a Parquet file or directory at ``<data_dir>/<name>.parquet``.

``documents``: doc_id, text, lang, source, n_chars. ``labels``: doc_id, quality. ``benchmark``:
item_id, text. ``pages``: page_id, url, html. ``embeddings``: vec_id, embedding. Any table may
have additional columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

_FOLDS, _HELD_OUT_FOLD = 4, 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 25% held out from training. False for a null id."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % _FOLDS
    return fold.eqNullSafe(_HELD_OUT_FOLD)
