"""Tests for ID clustering, organisation hierarchy and set similarity against brute-force results."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, floor, spark_partition_id, when

from sightcount import workspace
from sightcount.operators import components, joins, similarity
from sightcount.operators.hierarchy import find_ancestors
from sightcount.plans.identity.clusters import (
    entity_id_clusters,
    id_cluster_update,
    merged_entity_day_counts,
)
from sightcount.sinks.keyed_table import KeyedTable
from tests.support import (
    assert_same_rows,
    make_message,
    make_payload,
    get_physical_plan,
    query,
    collect_sorted_rows,
    session_conf,
    write_tables,
)


def compute_expected_clusters(faces):
    """Merge overlapping ID sets and map each ID to the smallest ID in its cluster."""
    clusters = {}
    for ids in faces:
        groups = sorted(
            (clusters.setdefault(entity, {entity}) for entity in ids), key=len
        )
        for group in groups[:-1]:
            if group is not groups[-1]:
                groups[-1].update(group)
                clusters.update(dict.fromkeys(group, groups[-1]))
    labels = {
        key: min(group)
        for key, group in {id(group): group for group in clusters.values()}.items()
    }
    return {entity: labels[id(group)] for entity, group in clusters.items()}


def read_faces(data_dir, source):
    """Return (ids, device, date) per face, dropping placeholder IDs and faces with no valid IDs."""
    rows = query(
        data_dir, f"SELECT unnest(id_lists), device_id, capture_date FROM {source}"
    )
    cleaned_faces = [
        ([i for i in ids or [] if i not in ("null", "")], *rest) for ids, *rest in rows
    ]
    return [face for face in cleaned_faces if face[0]]


def read_archive_faces(data_dir):
    return read_faces(data_dir, "archive")


def read_live_faces(data_dir):
    return read_faces(data_dir, "messages WHERE status = 'readable'")


@pytest.fixture(scope="module")
def linked_dir(tmp_path_factory):
    archive_id_lists = [
        ["b", "c"],
        ["c", "d", None],
        ["x", "y"],
        ["lone", "lone"],
        ["", "null", "m"],
        None,
    ]
    archive_id_lists += [["\uffff", "😀"], ["q", "r"]]
    undated_payload = make_payload(["a", "q", "q"], time="unset")
    live_payloads = [
        make_payload(["d", "x"], ["new"]),
        undated_payload,
        make_payload(["r", ""]),
    ]
    return write_tables(
        tmp_path_factory.mktemp("linked"),
        capture_archive=[
            (1, None, None, None, [{"vids": ids} for ids in archive_id_lists])
        ]
        * 2,
        capture_messages=[
            *(
                make_message(offset, payload)
                for offset, payload in enumerate(live_payloads)
            ),
            make_message(0, live_payloads[0]),
            make_message(9, make_payload(["lone", "b"], device=None)),
        ],
    )


@pytest.fixture(params=["sample_dir", "linked_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_archive_clusters(spark, data_dir):
    labels = compute_expected_clusters(ids for ids, *_ in read_archive_faces(data_dir))
    sizes = Counter(labels.values())
    expected = [(entity, label, sizes[label]) for entity, label in labels.items()]
    assert_same_rows(entity_id_clusters(spark, data_dir), expected)


def test_cluster_update_upserts_changes_idempotently(spark, data_dir, tmp_path):
    old_labels = compute_expected_clusters(
        ids for ids, *_ in read_archive_faces(data_dir)
    )
    new_labels = compute_expected_clusters(
        ids for ids, *_ in read_archive_faces(data_dir) + read_live_faces(data_dir)
    )
    changes = [
        (i, old_labels.get(i), label)
        for i, label in new_labels.items()
        if old_labels.get(i) != label
    ]

    assert_same_rows(id_cluster_update(spark, data_dir, str(tmp_path)), changes)
    assert id_cluster_update(spark, data_dir, str(tmp_path)).count() == 0
    schema = "entity_id string, cluster_id string"
    mapping_table = KeyedTable(spark, f"{tmp_path}/mapping", schema, ["entity_id"])
    assert_same_rows(mapping_table.read(), new_labels.items())


def test_counts_by_cluster(spark, data_dir):
    faces = read_live_faces(data_dir)
    labels = compute_expected_clusters(ids for ids, *_ in faces)
    groups = defaultdict(list)
    for ids, device, day in faces:
        if day is not None:
            groups[labels[ids[0]], device, day].append(ids)
    expected = [
        (*key, len(id_lists), sum(map(len, id_lists)), len(set().union(*id_lists)))
        for key, id_lists in groups.items()
    ]
    assert_same_rows(merged_entity_day_counts(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("links", "broadcast_bytes"), [(5_000, joins.BROADCAST_BYTES), (12, -1)]
)
def test_connected_components_on_chain_and_star_graphs(
    spark, monkeypatch, links, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    edges = [(f"chain-{i:04}", f"chain-{i + 1:04}") for i in range(links)]
    edges += [("zhub", f"leaf-{i}") for i in range(300)]
    edges += [(f"pair-{i}", f"pair-{i}b") for i in range(30)]
    edges += [("leaf-7", "leaf-7"), ("lone", "lone"), ("pair-0b", "pair-0")]
    result_df = components.connected_components(
        spark.createDataFrame(edges, "a string, b string")
    )
    labels = compute_expected_clusters(edges)
    sizes = Counter(labels.values())
    assert_same_rows(
        result_df, [(node, label, sizes[label]) for node, label in labels.items()]
    )


def test_isolated_nodes_and_stars_are_not_repeatedly_materialised(spark, monkeypatch):
    row_counts = []
    original_write = workspace._written

    def spy_write(df, path):
        written_df = original_write(df, path)
        row_counts.append(written_df.count())
        return written_df

    monkeypatch.setattr(workspace, "_written", spy_write)
    edges_df = spark.range(4_000).selectExpr(
        "if(id < 400, id - id % 4, id) AS a", "id AS b"
    )
    expected = [
        (node, node - node % 4, 4) if node < 400 else (node, node, 1)
        for node in range(4_000)
    ]
    assert_same_rows(components.connected_components(edges_df), expected)
    assert sum(row_counts) < 2.1 * 4_000


def test_large_and_small_component_sizes_are_joined_only_when_selected(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "LARGE_COMPONENT", 3)
    rng = random.Random(4)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(160)]
    result_df = components.connected_components(
        spark.createDataFrame(edges, "a int, b int")
    )
    labels = compute_expected_clusters(edges)
    sizes = Counter(labels.values())
    assert_same_rows(
        result_df, [(node, label, sizes[label]) for node, label in labels.items()]
    )
    assert "Join" not in get_physical_plan(result_df.select("node", "label"))


def test_relabel_detects_hot_keys_without_recomputing_joins(spark, monkeypatch):
    sampled_plans = []
    original_hot_keys = joins._hot_keys

    def spy_hot_keys(df, keys):
        sampled_plans.append(get_physical_plan(df))
        return original_hot_keys(df, keys)

    monkeypatch.setattr(joins, "_hot_keys", spy_hot_keys)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    edges_df = spark.range(3).selectExpr("id AS a", "id + 1 AS b")
    labels_df = spark.range(3).selectExpr("id AS node", "0L AS label")
    assert collect_sorted_rows(components.relabel(edges_df, ["a", "b"], labels_df)) == [
        (0, 0),
        (0, 0),
        (0, 3),
    ]
    assert ["Join" in plan for plan in sampled_plans] == [False, False]


def test_find_ancestors_handles_deep_hierarchies_and_cycles(spark):
    chain = [(i, i - 1) for i in range(40)]
    cycle = [(100 + i, 100 + (i + 1) % 5) for i in range(5)]
    hierarchy_df = spark.createDataFrame(
        [*chain, *cycle, (200, None), (201, 201)], "id int, parent int"
    )
    expected = [(node, ancestor) for node in range(40) for ancestor in range(node + 1)]
    expected += [*itertools.product(range(100, 105), repeat=2), (200, 200), (201, 201)]
    assert_same_rows(find_ancestors(hierarchy_df, "id", "parent"), expected)


@pytest.mark.parametrize(
    ("rare_up_to", "threshold"),
    [(0, Fraction(1, 10)), (4, Fraction(1, 10)), (4, Fraction(1, 2))],
)
def test_finds_similar_sets_regardless_of_frequency_cutoff(
    spark, monkeypatch, rare_up_to, threshold
):
    monkeypatch.setattr(similarity, "RARE_UP_TO", rare_up_to)
    monkeypatch.setattr(similarity, "SETS_PER_LANE", 8)
    rng = random.Random(3)
    sets = {
        set_id: {
            int(rng.paretovariate(0.4)) for _ in range(rng.choice([1, 2, 5, 6, 11, 40]))
        }
        for set_id in range(60)
    }
    ids_by_size = sorted(sets, key=lambda set_id: (len(sets[set_id]), set_id))
    expected = [
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for a, b in itertools.combinations(ids_by_size, 2)
        if Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= threshold
    ]
    members = [
        (set_id, str(element))
        for set_id, elements in sets.items()
        for element in elements
    ]
    members_df = spark.createDataFrame(members, "set int, element string")
    assert_same_rows(similarity.find_similar_sets(members_df, threshold), expected)


def test_skewed_set_pairs_are_distributed_across_partitions(spark):
    candidates_df = spark.range(1, 5_000).selectExpr("0L AS set_a", "id AS set_b")
    frequent_df = spark.range(10_000).selectExpr("id div 2 AS set", "id % 2 AS element")
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        matches_df = similarity.match_frequent_elements(candidates_df, frequent_df)
        partition_sizes = [
            count
            for _, count in matches_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_sizes) == 2 * 4_999
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_element_shared_by_all_sets_generates_no_pairs(spark):
    """An all-pairs join of these 100,000 sets would require five billion comparisons."""
    element = when(col("id") % 6 == 0, -1).otherwise(col("id"))
    members_df = (
        spark.range(600_000)
        .select(floor(col("id") / 6), element)
        .toDF("set", "element")
    )
    assert (
        collect_sorted_rows(similarity.find_similar_sets(members_df, Fraction(1, 10)))
        == []
    )
