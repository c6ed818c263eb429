"""Detect benchmark items in documents by greedy string tiling, even if their parts are reordered.

A *seed* is a word n-gram of the minimum tile length. Document text is never shuffled: a scan keeps
only the seeds that may occur in the benchmark, along with their positions. These are joined with
the items' seeds, and each candidate pair that could reach the threshold is tiled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    array_position,
    array_repeat,
    arrays_zip,
    arrow_udf,
    bit_or,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from sightcount.functions.binding import let
from sightcount.llm.frames import (
    join_doc_results,
    digest,
    join_lookup,
    get_shuffle_partitions,
    unpack_doc,
    sanitize_utf8,
    text_or_empty,
)
from sightcount.llm.kernels.arrays import (
    split_batches,
    to_list_array,
    counts_to_offsets,
)
from sightcount.llm.kernels.tiling import SeededText, Tile
from sightcount.llm.kernels.words import tokenize_alphanumeric
from sightcount.workspace import Materializer, materialize, scratch_tables

# The Bloom filter has one 64-bit cell per seed, capped at 32 MB. Beyond the cap, more false
# positives reach the join. A seed's bit positions come from shifting its hash by these amounts.
_MAX_BLOOM_CELLS = 2**22
_BIT_SHIFTS = (32, 38, 44, 50)

# Items are hashed into buckets of about this many seeds. A text is tiled one bucket at a time.
_SEEDS_PER_BUCKET = 2**16

_TILES = "array<struct<item_word: int, doc_word: int, words: int>>"
_ARROW_TILES = pa.list_(
    pa.struct(dict.fromkeys(("item_word", "doc_word", "words"), pa.int32()))
)


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    threshold: float = 0.5,
    min_covered: int = 8,
) -> DataFrame:
    """Flag each document whose tiles cover at least ``threshold`` of a benchmark item's words.

    Words are lowercased alphanumeric tokens, and a tile spans at least ``min_match`` words, so
    shorter or null items and texts never match. A common phrase can make up half of a short item,
    so the tiles must also cover ``min_covered`` words, or the whole item if it is shorter.
    Duplicate items count once.

    Returns every row of ``docs``, including duplicates, with these columns added or replaced:
    ``contaminated``, ``n_items`` (the number of matched items), and the ``item_id``, ``coverage``
    and ``tiles`` of the best-covered item (ties go to the lowest id). A clean document has 0 items,
    a coverage of 0 and nulls for the rest. If the benchmark is empty, all documents are clean.
    """
    if min_match < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "min_match must be positive, and threshold above 0 and at most 1"
        )
    key = digest(text_or_empty()).alias("key")
    with scratch_tables(docs.sparkSession, "contamination") as store:
        items = benchmark.select(
            col("item_id").cast("bigint"), sanitize_utf8().alias("text")
        )
        by_text = items.distinct().groupBy("text")
        items = by_text.agg(
            F.min("item_id").alias("item_id"), count("*").alias("copies")
        )
        items = items.mapInArrow(
            partial(_tokenize_items, min_match=min_match),
            "item_id long, copies long, item_words array<long>, seeds array<long>",
        )
        items = store(items.withColumn("item", monotonically_increasing_id()))
        n_seeds = items.agg(zeroifnull(F.sum(size("seeds")))).first()[0]

        scanned = docs.select(
            col("doc_id").cast("bigint"), key, sanitize_utf8().alias("text")
        )
        scanned = store(
            scanned.mapInArrow(
                partial(
                    _extract_matching_seeds,
                    cells=_build_seed_bloom_filter(items, n_seeds),
                    min_match=min_match,
                ),
                "doc_id long, key binary, places array<int>, seeds array<long>",
            )
        )
        text_seeds = store(scanned.drop("doc_id").dropDuplicates(["key"]))

        pairs = store(
            _find_candidate_pairs(store, text_seeds, items, min_match, threshold)
        )
        n_buckets = n_seeds // _SEEDS_PER_BUCKET + 1
        tiled = store(
            _tile_pairs(
                join_lookup(pairs, items, "item"), text_seeds, n_buckets, min_match
            )
        )
        scores = store(_score_contamination(tiled, threshold, min_covered))
        scores = join_lookup(scanned.select("doc_id", "key").distinct(), scores, "key")
        scores = materialize(scores, "leaks")

    return unpack_doc(
        join_doc_results(docs, key, scores),
        contaminated=col("n_items").isNotNull(),
        n_items=zeroifnull("n_items"),
        item_id=col("item_id"),
        coverage=zeroifnull("coverage"),
        tiles=col("tiles"),
    )


def _build_seed_bloom_filter(items: DataFrame, n_seeds: int) -> np.ndarray:
    """Build a Bloom filter of the items' seeds, as an array of 64-bit cells."""
    seeds = items.select(explode("seeds").alias("seed"))
    cells = np.zeros(min(1 << n_seeds.bit_length(), _MAX_BLOOM_CELLS), np.int64)
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    by_cell = seeds.groupBy(col("seed").bitwiseAND(len(cells) - 1)).agg(
        bit_or(expr(mask))
    )
    indices, values = (column.to_numpy() for column in by_cell.toArrow().columns)
    cells[indices] = values
    return cells


def _find_candidate_pairs(
    store: Materializer,
    text_seeds: DataFrame,
    items: DataFrame,
    min_match: int,
    threshold: float,
) -> DataFrame:
    """Return the (``key``, ``item``) pairs whose shared seeds could reach the coverage threshold.

    An item's most frequent seeds are excluded from the join as long as they can't reach the
    threshold alone, so a phrase shared by all items and many documents produces no candidates.
    """
    doc_seeds = text_seeds.select("key", explode(array_distinct("seeds")).alias("seed"))
    doc_freqs = store(doc_seeds.groupBy("seed").agg(count("*").alias("docs")))
    item_seeds = items.select("item", posexplode("seeds").alias("place", "seed"))
    seed_with_freq = struct("place", "seed", zeroifnull("docs").alias("docs"))
    by_item = join_lookup(item_seeds, doc_freqs, "seed", "left").groupBy("item")
    by_item = by_item.agg(sort_array(collect_list(seed_with_freq)).alias("seeds"))

    # For each word, take the highest document frequency among the seeds that cover it.
    padded_freqs = concat(
        array_repeat(lit(0).cast("bigint"), min_match - 1), "seeds.docs"
    )
    max_freq_per_word = let(
        padded_freqs,
        lambda freqs: transform(
            freqs, lambda _, i: array_max(F.slice(freqs, i + 1, min_match))
        ),
    )
    required_words = greatest(floor(threshold * size("spread")), lit(1)).cast("int")
    by_item = by_item.withColumn("spread", sort_array(max_freq_per_word, asc=False))
    cutoff = element_at("spread", required_words)
    probes = by_item.select(
        "item",
        cutoff.alias("cutoff"),
        (required_words - array_position("spread", cutoff) + 1).alias("lacking"),
        "seeds",
    ).select("item", "cutoff", "lacking", inline("seeds"))
    probes = store(
        probes.filter("docs BETWEEN 1 AND cutoff").select("seed", "item", "lacking")
    )
    hits = (
        join_lookup(doc_seeds, probes, "seed").groupBy("key", "item", "lacking").count()
    )
    return hits.filter(col("count") * min_match >= col("lacking")).select("key", "item")


def _tile_pairs(
    pairs: DataFrame, text_seeds: DataFrame, n_buckets: int, min_match: int
) -> DataFrame:
    """Compute each pair's ``tiles``, shuffling a text's seeds once per bucket, not per item."""

    @arrow_udf(f"array<{_TILES}>")
    def compute_tiles(
        items: pa.Array, seeds: pa.Array, positions: pa.Array
    ) -> pa.Array:
        tiles = [
            list(_tile_row(*row, min_match))
            for row in zip(items, seeds, positions, strict=True)
        ]
        return pa.array(tiles, pa.list_(_ARROW_TILES))

    bucket = pmod(xxhash64("item"), lit(n_buckets)).alias("lane")
    return (
        pairs.groupBy("key", bucket)
        .agg(
            collect_list(struct("item_id", "copies", "item_words", "seeds")).alias(
                "items"
            )
        )
        .join(text_seeds, "key")
        .repartition(get_shuffle_partitions(pairs), "key", "lane")
        .select(
            "key", "items", compute_tiles("items", "seeds", "places").alias("tiles")
        )
        .select("key", inline(arrays_zip("items", "tiles")))
        .select("key", "items.*", "tiles")
        .select(
            "key", "item_id", "copies", size("item_words").alias("item_size"), "tiles"
        )
    )


def _tile_row(
    items: pa.ListScalar, seeds: pa.ListScalar, positions: pa.ListScalar, min_match: int
) -> Iterator[list[Tile]]:
    text = SeededText(seeds.values.to_numpy(), positions.values.to_numpy(), min_match)
    for item in items:
        words, item_seeds = (
            item[name].values.to_numpy() for name in ("item_words", "seeds")
        )
        yield sorted(text.tiles(words.view(np.uint64), item_seeds))


def _score_contamination(
    tiled: DataFrame, threshold: float, min_covered: int
) -> DataFrame:
    covered_words = aggregate("tiles.words", lit(0), lambda acc, n_words: acc + n_words)
    sort_key = struct(-col("coverage"), "item_id")
    best_match = min_by(struct("item_id", "coverage", "tiles"), sort_key)
    return (
        tiled.withColumn("coverage", covered_words / col("item_size"))
        .filter(col("coverage") >= threshold)
        .filter(covered_words >= least("item_size", lit(min_covered)))
        .groupBy("key")
        .agg(F.sum("copies").alias("n_items"), best_match.alias("best"))
        .select("key", "n_items", "best.*")
    )


def _tokenize_items(
    batches: Iterable[pa.RecordBatch], min_match: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        words = tokenize_alphanumeric(batch["text"])
        seeds, row_ids, _ = words.ngrams(min_match)
        yield pa.record_batch(
            {
                "item_id": batch["item_id"],
                "copies": batch["copies"],
                "item_words": to_list_array(words.hashes.view(np.int64), words.offsets),
                "seeds": _group_by_row(seeds.view(np.int64), row_ids, len(batch)),
            }
        )


def _extract_matching_seeds(
    batches: Iterable[pa.RecordBatch], cells: np.ndarray, min_match: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's seeds that pass the Bloom filter, with their starting word positions."""
    for batch in split_batches(batches, "text"):
        words = tokenize_alphanumeric(batch["text"])
        seeds, row_ids, starts = words.ngrams(min_match)
        seeds = seeds.view(np.int64)
        for shift in _BIT_SHIFTS:
            hits = np.flatnonzero(
                cells[seeds & (len(cells) - 1)] >> (seeds >> shift & 63) & 1
            )
            seeds = seeds[hits]
            row_ids = row_ids[hits]
            starts = starts[hits]

        columns = {
            "doc_id": batch["doc_id"],
            "key": batch["key"],
            "places": _group_by_row(
                (starts - words.offsets[row_ids]).astype(np.int32), row_ids, len(batch)
            ),
            "seeds": _group_by_row(seeds, row_ids, len(batch)),
        }
        yield pa.record_batch(columns).take(np.unique(row_ids))


def _group_by_row(values: np.ndarray, row_ids: np.ndarray, n_rows: int) -> pa.ListArray:
    return to_list_array(
        values, counts_to_offsets(np.bincount(row_ids, minlength=n_rows))
    )
