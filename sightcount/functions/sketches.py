"""Mergeable sketches for approximate distinct counts of ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, xxhash64

# 2^13 registers: at most 8 KB, and a standard error of about 1.1%.
_REGISTER_BITS = 13


def distinct_sketch(column: str) -> Column:
    """Aggregate strings into a HyperLogLog sketch, hashing first so empty ones aren't skipped."""
    return hll_sketch_agg(xxhash64(column), _REGISTER_BITS)
