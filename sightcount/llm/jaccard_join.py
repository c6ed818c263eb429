"""Exact Jaccard self-join on word shingles, using blocking and T-occurrence search.

Texts are tokenized on ASCII whitespace, with A-Z lowercased. Each text is represented by its set of
distinct shingles, as 64-bit hashes. A text shorter than one shingle yields a single shingle, and a
text with no words yields the empty set and has no links. Exact duplicates are searched only once.
None of the following steps introduces false negatives:

1. Prefix filtering drops a set if too many of its lowest hashes are in no other set's prefix.
2. Shingle frequencies are computed for the remaining sets. Linked sets share one of the rarest
   shingles of each, so a set is assigned only to the *blocks* of those shingles. A shingle's block
   key comes from one of the smallest sets containing it, so near duplicates land in a single block
   rather than one block per shingle.
3. Each block is split into partitions (*parts*) of bounded size and searched with DivideSkip. Every
   partition includes the block's most typical set as a *pivot*, so a large cluster of near
   duplicates is connected in linear time.
4. Only the *outliers* still outside the block's largest component are then compared across
   partitions, and only against sets that are small enough to match them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log2,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from sightcount.llm.frames import (
    digest,
    join_lookup,
    get_shuffle_partitions,
    text_or_empty,
)
from sightcount.llm.kernels.arrays import (
    split_batches,
    expand_counts,
    to_list_array,
    counts_to_offsets,
    is_run_start,
)
from sightcount.llm.kernels.divide_skip import END_SENTINEL, InvertedIndex
from sightcount.llm.kernels.words import tokenize_whitespace
from sightcount.operators.components import connected_components, relabel
from sightcount.workspace import Materializer, materialize, scratch_tables

Size = TypeVar("Size", Column, np.ndarray)

_SHINGLES_PER_PART = 2**19
_MEMBER_COLUMNS = ["block", "parts", "set_id", "reach"]
_SEARCH_COLUMNS = [*_MEMBER_COLUMNS, "size", "doc_id"]
_LINKS_TYPE = "array<struct<b: long, shared: long, united: long>>"
_ARROW_LINKS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(("b", "shared", "united"), pa.int64()))
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length, Jaccard threshold and the number of sets searched per task."""

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    sets_per_part: int = 200

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.sets_per_part) < 1
        ):
            raise ValueError(f"out of range: {self}")

    def least_overlap(self, size: Size) -> Size:
        """Return the minimum overlap between a set of this size and any set it matches."""
        return _multiply_ceil(size, self.threshold)

    def needed_overlap(self, size_sum: Size) -> Size:
        """Return the overlap required for two sets to match, given the sum of their sizes."""
        return _multiply_ceil(size_sum, self.threshold / (1 + self.threshold))


NEAR_DUPLICATE_CONFIG = SimilarityConfig()


def jaccard_components(
    docs: DataFrame, similarity: SimilarityConfig = NEAR_DUPLICATE_CONFIG
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum connected id) per row.

    Null text is treated as empty. Rows with the same id count as one document and their links are
    combined. A row with a null id has no links and a null component. Empty input gives an empty
    result.
    """
    with scratch_tables(docs.sparkSession, "jaccard") as store:
        join = _JaccardJoin(store, similarity, every_link=False)
        members, ranked = join.prepare(docs)
        search_results = join.search_parts(ranked)
        duplicate_edges = members.selectExpr(
            "doc_id AS a", "representative AS b"
        ).filter("a != b")
        labels = connected_components(
            _explode_links(search_results).select("a", "b").union(duplicate_edges)
        )

        labeled = relabel(
            search_results.withColumn("root", col("doc_id")), ["root"], labels
        )
        cross_edges = _explode_links(join.search_across_parts(labeled, ranked)).select(
            "a", "b"
        )
        if not cross_edges.isEmpty():
            labels = connected_components(
                cross_edges.union(labels.select("node", "label"))
            )
    return members.join(labels, members.doc_id == labels.node, "left").select(
        "doc_id", "n_shingles", coalesce("label", "doc_id").alias("component_id")
    )


def find_jaccard_links(
    docs: DataFrame, similarity: SimilarityConfig = NEAR_DUPLICATE_CONFIG
) -> tuple[DataFrame, DataFrame]:
    """Return the members of each exact-duplicate group, and all links between groups.

    Members have each row's ``doc_id``, ``n_shingles`` and ``representative`` (the minimum id with
    the same text). Links are pairs of representatives ``a`` < ``b`` with their intersection size
    (``shared``) and union size (``united``). Nulls and repeated ids are handled as in
    ``jaccard_components``. Prefer that function for large clusters, since the number of links is
    quadratic in cluster size.
    """
    with scratch_tables(docs.sparkSession, "jaccard") as store:
        join = _JaccardJoin(store, similarity, every_link=True)
        members, ranked = join.prepare(docs)
        search_results = join.search_parts(ranked)
        cross_results = join.search_across_parts(
            search_results.withColumn("root", col("set_id")), ranked
        )
        links = _explode_links(search_results).union(_explode_links(cross_results))
        ordered = links.withColumns({"a": least("a", "b"), "b": greatest("a", "b")})
        return members, materialize(ordered.filter("a != b").distinct(), "links")


def keep_one_per_component(
    docs: DataFrame, similarity: SimilarityConfig = NEAR_DUPLICATE_CONFIG
) -> DataFrame:
    """Keep one row for the minimum ``doc_id`` in each component, plus all rows with a null id."""
    duplicates = jaccard_components(docs, similarity).filter("doc_id != component_id")
    canonical_row = min_by(struct("*"), xxhash64("text")).alias("doc")
    deduplicated = docs.dropna(subset="doc_id").groupBy("doc_id").agg(canonical_row)
    deduplicated = deduplicated.join(duplicates, "doc_id", "left_anti").select("doc.*")
    return deduplicated.union(docs.filter(col("doc_id").isNull()))


@dataclass(frozen=True)
class _JaccardJoin:
    """Stages of the self-join. Pairs already connected are skipped unless ``every_link`` is set."""

    store: Materializer
    similarity: SimilarityConfig
    every_link: bool

    def prepare(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the exact-duplicate group members and the candidate sets from ``_ranked``."""
        text = text_or_empty().cast("binary")
        texts = docs.select(
            col("doc_id").cast("bigint"), digest(text).alias("key"), text.alias("text")
        )
        sketches = self.store(self._shingled(texts, lowest_only=True))
        eligible = sketches.filter(col("doc_id").isNotNull() & (col("size") > 0))
        groups = self.store(
            eligible.groupBy("key", "size").agg(F.min("doc_id").alias("doc_id"))
        )
        members = join_lookup(
            sketches.selectExpr("key", "doc_id", "size AS n_shingles"),
            groups.selectExpr("key", "doc_id AS least"),
            "key",
            "left",
        ).select(
            "doc_id", "n_shingles", coalesce("least", "doc_id").alias("representative")
        )

        distinct_texts = texts.drop("doc_id").dropDuplicates(["key"])
        candidates = distinct_texts.join(
            self.store(self._hopeful(eligible, groups)), "key"
        )
        sets = self._shingled(
            candidates.select("doc_id", "key", "text"), lowest_only=False
        )
        sets = self.store(sets.withColumn("set_id", monotonically_increasing_id()))
        return materialize(members, "members"), self.store(self._ranked(sets))

    def search_parts(self, ranked: DataFrame) -> DataFrame:
        """Return each block member with the links found within its own partition."""
        return self._search(self._parts(ranked), ranked)

    def search_across_parts(
        self, search_results: DataFrame, ranked: DataFrame
    ) -> DataFrame:
        """Return the outliers and their links. Members sharing a ``root`` are already connected."""
        multi_part = search_results.filter("parts > 1")
        if multi_part.isEmpty():
            return multi_part
        members = self.store(
            multi_part.select("block", "set_id", "reach", "size", "root").distinct()
        )
        components = members.groupBy("block", "root").count()
        largest = components.groupBy("block").agg(max_by("root", "count").alias("main"))
        outliers = self.store(
            join_lookup(members, self.store(largest), "block").filter("root != main")
        )
        if outliers.isEmpty():
            return multi_part.limit(0)
        return self._search(self.store(self._visits(members, outliers)), ranked)

    def _shingled(self, texts: DataFrame, lowest_only: bool) -> DataFrame:
        return texts.mapInArrow(
            partial(
                _build_shingle_sets, similarity=self.similarity, lowest_only=lowest_only
            ),
            "doc_id long, key binary, size long, shingles array<long>",
        )

    def _hopeful(self, sketches: DataFrame, groups: DataFrame) -> DataFrame:
        """Filter out duplicate groups with too many unshared prefix hashes to have a match."""
        tag = xxhash64("key").alias("tag")
        unshared_counts = (
            sketches.select(tag, "shingles")
            .select("tag", explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("tag").alias("tag"), F.max("tag").alias("last_tag"))
            .filter("tag = last_tag")
            .groupBy("tag")
            .count()
        )
        max_unshared = col("size") - self.similarity.least_overlap(col("size"))
        with_counts = groups.select("*", tag).join(unshared_counts, "tag", "left")
        return with_counts.filter(zeroifnull("count") <= max_unshared).select(
            "key", "doc_id"
        )

    def _ranked(self, sets: DataFrame) -> DataFrame:
        """Return each set's shared ``shingles``, rarest first, and the ``blocks`` of its prefix."""
        # Order by size magnitude first, or one long text quoting many would merge all their blocks.
        magnitude = shiftleft(floor(log2("size")), 56)
        block_key = magnitude.bitwiseOR(
            shiftrightunsigned(xxhash64("set_id"), 8)
        ).alias("name")
        exploded = sets.select("set_id", block_key, "shingles").withColumn(
            "shingle", explode("shingles")
        )
        shingle_stats = exploded.groupBy("shingle").agg(
            count("*").alias("holders"), F.min("name").alias("block")
        )
        postings = exploded.select("set_id", "shingle")
        ranked = (
            join_lookup(
                postings, self.store(shingle_stats.filter("holders > 1")), "shingle"
            )
            .groupBy("set_id")
            .agg(
                sort_array(collect_list(struct("holders", "shingle", "block"))).alias(
                    "all"
                ),
                F.sum(log("holders")).alias("company"),
            )
            .join(sets.select("set_id", "doc_id", "size"), "set_id")
        )
        prefix_length = F.size("all") - self.similarity.least_overlap(col("size")) + 1
        return ranked.filter(prefix_length > 0).select(
            "set_id",
            "doc_id",
            "size",
            (col("company") / col("size")).alias("typicality"),
            col("all.shingle").alias("shingles"),
            F.slice("all.block", 1, prefix_length.cast("int")).alias("blocks"),
        )

    def _parts(self, ranked: DataFrame) -> DataFrame:
        """Hash-partition each block's sets, replicating the pivot to every partition.

        A block is responsible for the pairs whose rarest common shingle belongs to it. A set's
        ``reach``, its shingle count from the first shingle in that block onward, is therefore an
        upper bound on the overlap.
        """
        set_columns = ["set_id", "size", "typicality"]
        entries = ranked.select(
            *set_columns, F.size("blocks").alias("rarest"), posexplode("blocks")
        )
        max_overlap = (
            self.similarity.least_overlap(col("size")) + col("rarest") - col("pos") - 1
        )
        entries = self.store(
            entries.groupBy(col("col").alias("block"), *set_columns).agg(
                F.max(max_overlap).alias("reach")
            )
        )
        blocks = entries.groupBy("block").agg(
            count("*").alias("sets"),
            self._portions(lit(1)).alias("parts"),
            F.min("size").alias("smallest"),
            F.max(struct("typicality", "set_id"))["set_id"].alias("pivot"),
        )
        is_pivot = col("set_id") == col("pivot")
        assigned_parts = when(is_pivot, _all_buckets("parts")).otherwise(
            array(_hash_bucket("parts"))
        )
        return (
            join_lookup(entries, self.store(blocks.filter("sets > 1")), "block")
            .filter(is_pivot | self._reaches_smallest())
            .withColumn("part", explode(assigned_parts))
            .selectExpr(
                *_MEMBER_COLUMNS,
                "part AS task",
                "set_id AS root",
                "true asks",
                "true answers",
            )
        )

    def _visits(self, members: DataFrame, outliers: DataFrame) -> DataFrame:
        """Co-locate outliers with their block's members, splitting both into bounded buckets.

        An outlier that is too far from the pivot can only match a smaller set. Members are therefore
        grouped into *tiers* by size, each holding about twice as many sets as the previous one.
        """
        size_window = Window.partitionBy("block").orderBy("size")
        cumulative_parts = (
            F.sum("count").over(size_window) / self.similarity.sets_per_part
        )
        tier_no = greatest(ceil(log2(cumulative_parts)), lit(0)).alias("tier_no")
        size_counts = members.groupBy("block", "size").count().select("*", tier_no)
        tiers = size_counts.groupBy(
            "block", xxhash64("block", "tier_no").alias("tier")
        ).agg(
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
            self._portions(col("count")).alias("parts"),
        )
        tiers = self.store(tiers)
        candidates = join_lookup(members, tiers, "block").filter(
            "size BETWEEN smallest AND largest"
        )
        queries = join_lookup(outliers, tiers, "block").filter(self._reaches_smallest())
        query_bucket_counts = self.store(
            queries.groupBy("tier").agg(self._portions(lit(1)).alias("waves"))
        )

        def assign_tasks(
            df: DataFrame, hash_col: str, replicate_col: str, is_query: bool
        ) -> DataFrame:
            df = join_lookup(df, query_bucket_counts, "tier").withColumn(
                hash_col, _hash_bucket(f"{hash_col}s")
            )
            df = df.withColumn(
                replicate_col, explode(_all_buckets(f"{replicate_col}s"))
            )
            task = struct("tier", "part", "wave").alias("task")
            roles = lit(is_query).alias("asks"), lit(not is_query).alias("answers")
            return df.select(*_MEMBER_COLUMNS, task, "root", *roles)

        return assign_tasks(candidates, "part", "wave", is_query=False).union(
            assign_tasks(queries, "wave", "part", True)
        )

    def _reaches_smallest(self) -> Column:
        return col("reach") >= self.similarity.needed_overlap(expr("size + smallest"))

    def _portions(self, set_count: Column) -> Column:
        """Return the number of buckets for a group whose rows each represent ``set_count`` sets."""
        buckets_by_size = least(
            F.sum(set_count * col("size")) / _SHINGLES_PER_PART, F.sum(set_count)
        )
        return ceil(
            greatest(F.sum(set_count) / self.similarity.sets_per_part, buckets_by_size)
        )

    def _search(self, assignments: DataFrame, ranked: DataFrame) -> DataFrame:
        similarity = self.similarity
        every_link = self.every_link

        def search(partition: pa.Table) -> pa.Table:
            return _search_partition(partition, similarity, every_link)

        sets = join_lookup(assignments, ranked.drop("blocks"), "set_id")
        schema = ", ".join(
            [*(f"{name} long" for name in _SEARCH_COLUMNS), f"links {_LINKS_TYPE}"]
        )
        # This stage is CPU-heavy for its data size, so fix the partition count to avoid coalescing.
        tasks = sets.repartition(get_shuffle_partitions(sets), "block", "task").groupBy(
            "block", "task"
        )
        return self.store(tasks.applyInArrow(search, schema))


def _explode_links(search_results: DataFrame) -> DataFrame:
    return search_results.select(col("doc_id").alias("a"), inline("links"))


def _multiply_ceil(size: Size, factor: Fraction) -> Size:
    scaled = size * factor.numerator + factor.denominator - 1
    if isinstance(scaled, np.ndarray):
        return scaled // factor.denominator
    return call_function("div", scaled, lit(factor.denominator))


def _hash_bucket(count_col: str) -> Column:
    return pmod(xxhash64("set_id"), count_col)


def _all_buckets(count_col: str) -> Column:
    return sequence(lit(0).cast("bigint"), col(count_col) - 1)


def _build_shingle_sets(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig, lowest_only: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each ``text`` with its set's ``size`` and sorted ``shingles``.

    With ``lowest_only``, keep only a prefix of the lowest hashes. Its length is the number of
    shingles a match may leave unshared, plus an eighth of the minimum overlap. That eighth is then
    guaranteed to appear in the prefix of every matching set.
    """
    for batch in split_batches(batches, "text"):
        words = tokenize_whitespace(batch["text"]).padded(similarity.shingle_words)
        shingles, row_idx, _ = words.ngrams(similarity.shingle_words)
        for text_shingles in np.split(shingles, np.flatnonzero(is_run_start(row_idx))):
            text_shingles.sort()
        is_distinct = is_run_start(shingles) | is_run_start(row_idx)
        shingles = shingles[is_distinct].view(np.int64)
        sizes = output_sizes = np.bincount(row_idx[is_distinct], minlength=len(batch))
        if lowest_only:
            output_sizes = sizes - similarity.least_overlap(sizes) * 7 // 8
            row_idx, position = expand_counts(sizes)
            shingles = shingles[position < output_sizes[row_idx]]
        columns = {
            "size": sizes,
            "shingles": to_list_array(shingles, counts_to_offsets(output_sizes)),
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "key": batch["key"], **columns}
        )


def _search_partition(
    partition: pa.Table, similarity: SimilarityConfig, every_link: bool
) -> pa.Table:
    """Match each query (``asks``) against preceding candidates (``answers``), most typical first.

    Return the query rows with their links. Sets with the same ``root`` aren't compared.
    """
    partition = partition.sort_by(
        [(name, "descending") for name in ("answers", "typicality", "set_id")]
    )
    doc_ids, sizes, max_overlap, is_query, is_candidate, roots = (
        partition[name].to_numpy().copy()
        for name in ("doc_id", "size", "reach", "asks", "answers", "root")
    )
    shingles = partition["shingles"].combine_chunks()
    index = InvertedIndex(
        shingles.flatten().to_numpy(), shingles.value_lengths().to_numpy()
    )
    links_per_query = []
    for query in np.flatnonzero(is_query):
        required_overlap = similarity.needed_overlap(sizes + sizes[query])
        eligible = is_candidate & (
            np.minimum(max_overlap, max_overlap[query]) >= required_overlap
        )
        # Check the pivot even if another block owns the pair, to reduce cross-partition searches.
        eligible[0], eligible[query:] = True, False
        required_overlap[~eligible | (roots == roots[query])] = END_SENTINEL
        links_per_query.append(links := [])
        for candidate, overlap in index.search(query, required_overlap):
            links.append(
                (doc_ids[candidate], overlap, sizes[query] + sizes[candidate] - overlap)
            )
            if not every_link:
                roots[roots == roots[query]] = roots[candidate]
                required_overlap[roots == roots[query]] = END_SENTINEL
    return (
        partition.select(_SEARCH_COLUMNS)
        .filter(is_query)
        .append_column("links", pa.array(links_per_query, _ARROW_LINKS_TYPE))
    )
