"""Exact deduplication of long substrings, using run-length indexes over shards of the corpus.

A *window* is a substring of the minimum length that counts as a repeat. Each window has a
content-defined anchor, so identical windows can be co-located without pairwise comparison:

1. Windows whose anchor occurs only once in the corpus can't repeat, and are filtered out.
2. The rest are assigned a partition key (*route*) by anchor. Adjacent windows with the same route
   are shuffled as a single *segment* of text.
3. Each shard of routes is indexed, and its matching statistics identify the repeated windows.
4. A route too large for one index is split into parts. Indexing resolves the repeats within each
   part and leaves one occurrence of each window per part to compare across parts. This smaller
   problem is solved recursively with longer anchors, and finally with whole windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    first,
    flatten,
    floor,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    substr,
    transform,
    xxhash64,
    zip_with,
)

from sightcount.functions.binding import let
from sightcount.llm.frames import (
    join_doc_results,
    digest,
    join_lookup,
    get_shuffle_partitions,
    unpack_doc,
    text_or_empty,
)
from sightcount.llm.kernels.anchors import TILE_SIZE, find_anchor_runs
from sightcount.llm.kernels.arrays import (
    split_batches,
    blocks,
    flatten_bytes,
    counts_to_offsets,
    is_run_start,
)
from sightcount.llm.kernels.run_length_index import MAX_SYMBOLS, RunLengthIndex
from sightcount.workspace import Materializer, materialize, scratch_tables

# Anchors within a span of this many bytes share a route, so near-duplicates aren't fragmented.
_ROUTE_SPAN_LENGTH = 4096
# Small routes share a shard and are indexed together, up to a size that fits the CPU cache.
_SHARD_BYTES = 2**16

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_SPAN_FIELDS = ("start", "end")
_ARROW_SPANS_TYPE = pa.list_(pa.struct(dict.fromkeys(_SPAN_FIELDS, pa.int32())))


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, route_bytes: int = _SHARD_BYTES
) -> DataFrame:
    """Remove from ``text`` all substrings of at least ``min_bytes`` bytes that occur elsewhere.

    Texts are compared as UTF-8 bytes, with null treated as empty. A match never crosses a document
    boundary, but its occurrences may be in the same document and may overlap. All occurrences are
    removed, including the first. Each row is a separate document regardless of ``doc_id``, so
    duplicate rows match each other. ``route_bytes`` controls the amount of text per index, and
    therefore task memory; it doesn't affect the result.

    Returns every row of ``docs`` with two columns added or replaced: ``removed_spans``, the maximal
    removed byte ranges as ``start`` and exclusive ``end``, and ``kept_bytes``, which may contain
    partial UTF-8 characters. Empty input gives an empty result.
    """
    if not (1 <= min_bytes <= TILE_SIZE and 1 <= route_bytes <= MAX_SYMBOLS // 8):
        raise ValueError(
            f"min_bytes must be 1 to {TILE_SIZE}, and route_bytes 1 to {MAX_SYMBOLS // 8}"
        )
    data = text_or_empty().cast("binary")
    chunks = docs.select(col("doc_id").cast("bigint"), digest(data), data)
    chunks = chunks.toDF("doc_id", "key", "data").filter(
        octet_length("data") >= min_bytes
    )
    with scratch_tables(docs.sparkSession, "substrings") as store:
        anchor_lengths = sorted({-(-min_bytes // 3), -(-min_bytes * 7 // 8), min_bytes})
        search = _SubstringSearch(store, min_bytes, route_bytes, anchor_lengths)
        runs = search.runs(chunks)
        doc_rows = runs.filter("low = 0").select("doc_id", "key").distinct()
        repeats = materialize(
            join_lookup(doc_rows, store(search.repeats(chunks, runs)), "key"), "repeats"
        )

    doc_rows = join_doc_results(docs, digest(data), repeats)
    spans = coalesce("spans", array().cast(_SPANS_TYPE))
    kept_bytes = let(
        text_or_empty("doc.text").cast("binary"),
        lambda text_bytes: _remove_spans(text_bytes, spans),
    )
    return unpack_doc(doc_rows, removed_spans=spans, kept_bytes=kept_bytes)


@dataclass(frozen=True)
class _SubstringSearch:
    store: Materializer
    window: int
    route_bytes: int
    anchor_lengths: list[int]

    def runs(self, chunks: DataFrame) -> DataFrame:
        """Find each chunk's runs of windows with the same anchor. Duplicates share a ``key``."""
        extract_runs = partial(
            _extract_anchor_runs, window=self.window, anchor=self.anchor_lengths[0]
        )
        schema = (
            "doc_id long, key binary, low int, high int, anchor long, periodic boolean"
        )
        return self.store(chunks.mapInArrow(extract_runs, schema))

    def repeats(self, chunks: DataFrame, runs: DataFrame) -> DataFrame:
        """Return the ``key`` and ``spans`` of each chunk that contains a repeated substring."""
        occurrences = self.store(self._cut(chunks.drop("doc_id"), runs.drop("doc_id")))
        segments = self.store(_deduplicate_chunks(occurrences.drop("piece", "low")))
        search_results = self.store(self._indexed(segments))

        # A duplicate segment repeats in full. It is indexed only to match others on its route.
        full_span = struct(lit(0).alias("start"), octet_length("data").alias("end"))
        repeated_spans = segments.filter("copied").select(
            "key", array(full_span).alias("spans")
        )
        matches = search_results.filter(isnull("data"))
        repeated_spans = repeated_spans.union(
            matches.select("key", array(struct("start", "end")))
        )

        unresolved = search_results.dropna(subset="data").selectExpr(
            "key AS piece", "start AS low", "data"
        )
        unresolved = unresolved.withColumn("key", digest(col("data")))
        if not unresolved.isEmpty():
            next_search = replace(
                self, anchor_lengths=self.anchor_lengths[1:] or [self.window]
            )
            next_chunks = unresolved.selectExpr("bigint(NULL) AS doc_id", "key", "data")
            cross_part_spans = next_search.repeats(
                next_chunks, next_search.runs(next_chunks)
            )
            repeated_spans = repeated_spans.union(
                self._in_pieces(cross_part_spans, unresolved)
            )
        return self._in_pieces(repeated_spans, occurrences)

    def _cut(self, chunks: DataFrame, runs: DataFrame) -> DataFrame:
        """Extract segments with their key, route, parent chunk (``piece``) and offset (``low``)."""
        span_hash = xxhash64("key", floor(col("low") / _ROUTE_SPAN_LENGTH))
        routes = runs.groupBy("anchor").agg(
            F.min(span_hash if len(self.anchor_lengths) > 1 else col("anchor")).alias(
                "route"
            ),
            ((count("*") > 1) | bool_or("periodic")).alias("recurs"),
        )
        routes = self.store(routes.filter("recurs").drop("recurs"))
        runs_by_chunk = (
            join_lookup(runs, routes, "anchor")
            .groupBy("key")
            .agg(sort_array(collect_set(struct("low", "high", "route"))).alias("runs"))
        )
        return (
            _deduplicate_chunks(chunks.withColumn("copied", lit(False)))
            .join(runs_by_chunk, "key")
            .mapInArrow(
                partial(_build_segments, window=self.window),
                "piece binary, copied boolean, low int, route long, data binary",
            )
            .withColumn("key", digest(col("data")))
        )

    def _indexed(self, segments: DataFrame) -> DataFrame:
        """Index the routes that still have unresolved segments. See ``_search_shard``."""
        window = self.window

        def search(shard: pa.Table) -> pa.Table:
            return _search_shard(shard, window)

        route_size = F.sum(octet_length("data") + 1)
        routes = segments.groupBy("route").agg(
            route_size.alias("size"),
            least(ceil(route_size / self.route_bytes), count("*")).alias("parts"),
            bool_and("copied").alias("settled"),
        )
        routes = self.store(routes.filter("NOT settled"))
        n_shards = (routes.agg(F.sum("size")).first()[0] or 0) // _SHARD_BYTES + 1
        return (
            join_lookup(
                segments, routes.select("route", "parts"), "route", spread_by=["key"]
            )
            .withColumn("route", xxhash64("route", pmod(xxhash64("key"), "parts")))
            .withColumn("shard", pmod("route", lit(n_shards)))
            .repartition(min(n_shards, get_shuffle_partitions(segments)), "shard")
            .groupBy("shard")
            .applyInArrow(search, "key binary, start int, end int, data binary")
        )

    def _in_pieces(self, segment_spans: DataFrame, occurrences: DataFrame) -> DataFrame:
        """Map segment spans to parent chunk offsets and merge overlapping or adjacent spans."""
        joined = join_lookup(
            occurrences.select("key", "piece", "low"), self.store(segment_spans), "key"
        )
        shifted_spans = transform(
            "spans",
            lambda span: struct(
                *((span[field] + joined.low).alias(field) for field in _SPAN_FIELDS)
            ),
        )
        spans = sort_array(flatten(collect_list(shifted_spans))).alias("spans")
        spans_by_chunk = joined.groupBy(col("piece").alias("key")).agg(spans)
        return spans_by_chunk.withColumn(
            "spans", arrow_udf(_merge_spans, _SPANS_TYPE)("spans")
        )


def _deduplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Return one row per key, setting ``copied`` if the key had duplicates.

    Partial aggregation combines duplicates before the shuffle.
    """
    first_values = (
        first(name).alias(name)
        for name in chunks.columns
        if name not in ("key", "copied")
    )
    is_duplicate = (count("*") > 1) | bool_or("copied")
    return chunks.groupBy("key").agg(*first_values, is_duplicate.alias("copied"))


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], octet_length(data))
    parts = zip_with(
        starts, ends, lambda start, end: substr(data, start + 1, end - start)
    )
    # array_join only accepts strings; casting between binary and string preserves the bytes.
    return array_join(parts.cast("array<string>"), "").cast("binary")


def _extract_anchor_runs(
    batches: Iterable[pa.RecordBatch], window: int, anchor: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for runs in find_anchor_runs(*flatten_bytes(batch["data"]), window, anchor):
            chunks = batch.select(["doc_id", "key"]).take(runs.pop("text"))
            yield pa.record_batch(
                {"doc_id": chunks["doc_id"], "key": chunks["key"], **runs}
            )


def _build_segments(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Merge each chunk's adjacent runs that share a route and tile, and extract their bytes."""
    for batch in split_batches(batches, "data"):
        data, offsets = flatten_bytes(batch["data"])
        chunk_idx = np.repeat(np.arange(len(batch)), batch["runs"].value_lengths())
        low, high, route = (
            field.to_numpy() for field in batch["runs"].flatten().flatten()
        )
        is_start = (
            is_run_start(chunk_idx)
            | is_run_start(route)
            | (low != np.roll(high, 1))
            | (low % TILE_SIZE == 0)
        )
        chunk_idx = chunk_idx[is_start]
        low = low[is_start]
        route = route[is_start]
        high = high[np.roll(is_start, -1)]
        starts = offsets[chunk_idx] + low
        ends = offsets[chunk_idx] + high + window - 1
        for rows in blocks(counts_to_offsets(ends - starts)):
            bounds = zip(starts[rows], ends[rows], strict=True)
            yield pa.record_batch(
                {
                    "piece": batch["key"].take(chunk_idx[rows]),
                    "copied": batch["copied"].take(chunk_idx[rows]),
                    "low": low[rows],
                    "route": route[rows],
                    "data": [data[start:end].tobytes() for start, end in bounds],
                }
            )


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Index and search a shard in batches of complete routes.

    Returns the spans of repeated windows in non-duplicate segments. For a route split into parts,
    also returns spans, with their ``data``, that cover each distinct window of the part once.
    """
    shard = shard.sort_by("route")
    data, offsets = flatten_bytes(shard["data"].combine_chunks())
    route_starts = np.append(
        np.flatnonzero(is_run_start(shard["route"].to_numpy())), len(shard)
    )
    is_duplicate = shard["copied"].to_numpy()
    is_split = shard["parts"].to_numpy() > 1
    repeated, distinct = [], []
    for routes in blocks(offsets[route_starts], _SHARD_BYTES):
        first_row = route_starts[routes.start]
        bounds = offsets[first_row : route_starts[routes.stop] + 1]
        index = RunLengthIndex(data[bounds[0] : bounds[-1]], bounds - bounds[0])
        for matches in index.matching_statistics():
            repeated.append(matches.repeated(window) + [first_row, 0, 0])
            distinct.append(matches.distinct(window) + [first_row, 0, 0])

    repeated, distinct = np.concatenate(repeated), np.concatenate(distinct)
    repeated, distinct = (
        repeated[~is_duplicate[repeated[:, 0]]],
        distinct[is_split[distinct[:, 0]]],
    )
    texts = [data[offsets[row] :][start:end].tobytes() for row, start, end in distinct]
    rows, starts, ends = np.concatenate([repeated, distinct]).T.astype(
        np.int32, order="C"
    )
    texts = pa.array([None] * len(repeated) + texts, pa.binary())
    return pa.table(
        {"key": shard["key"].take(rows), "start": starts, "end": ends, "data": texts}
    )


def _merge_spans(sorted_spans: pa.Array) -> pa.Array:
    merged_by_row = []
    for spans in sorted_spans.to_pylist():
        merged_by_row.append(merged := spans[:1])
        for span in spans[1:]:
            if span["start"] > merged[-1]["end"]:
                merged.append(span)
            else:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
    return pa.array(merged_by_row, _ARROW_SPANS_TYPE)
