from collections import Counter

import numpy as np
import pytest

from hoopmart.llm import embedding_dedup
from hoopmart.llm.components import compute_spanning_edges
from hoopmart.llm.embedding_dedup import cluster_embeddings
from hoopmart.llm.multi_index import MultiIndex, normalize_rows
from hoopmart.model import Table
from tests.comparing import collect_tuples
from tests.llm.corpus import connected_components, frame

EMBEDDINGS = Table("embeddings", {"vec_id": "bigint", "embedding": "array<double>"})


def make_test_vectors() -> np.ndarray:
    """Generate random vectors, neighbours on both sides of the threshold, a dense cluster and exact duplicates."""
    rng = np.random.default_rng(0)
    base = normalize_rows(rng.normal(size=(1500, 32)))
    neighbours = base[:600] + rng.normal(size=(600, 32)) * rng.uniform(
        0.03, 0.07, (600, 1)
    )
    dense_cluster = base[700] + rng.normal(size=(300, 32)) * 0.035
    return np.concatenate(
        [base, 3 * neighbours, dense_cluster, np.repeat(dense_cluster[:1], 900, axis=0)]
    )


def brute_force_dedup(vectors: np.ndarray) -> tuple[np.ndarray, list[int]]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    return adjacency.sum(axis=1) - 1, connected_components(
        len(vectors), np.argwhere(np.triu(adjacency, 1)).tolist()
    )


def test_nearest_cells_are_ordered_by_distance():
    unit_vectors = normalize_rows(np.random.default_rng(1).normal(size=(200, 8)))
    index = MultiIndex.train(unit_vectors, 5)
    centroids = np.array(
        [
            np.concatenate([left, right])
            for left in index.codebooks[0]
            for right in index.codebooks[1]
        ]
    )
    by_distance = np.linalg.norm(unit_vectors[:, None] - centroids, axis=2).argsort(
        axis=1
    )
    for n_probes in (1, 4, 25):
        assert (
            index.nearest_cells(unit_vectors, n_probes).tolist()
            == by_distance[:, :n_probes].tolist()
        )


def test_spanning_edges_preserve_connected_components():
    edges = np.random.default_rng(2).integers(0, 300, (2, 250))
    expected = connected_components(300, edges.T.tolist())
    root_by_node = dict(
        zip(
            *(endpoints.tolist() for endpoints in compute_spanning_edges(*edges)),
            strict=True,
        )
    )
    assert [root_by_node.get(node, node) for node in range(300)] == expected


@pytest.mark.parametrize("nodes_per_cell", [1, embedding_dedup.NODES_PER_CELL])
def test_clustering_has_high_recall_and_no_false_positives(
    spark, monkeypatch, nodes_per_cell
):
    monkeypatch.setattr(embedding_dedup, "NODES_PER_CELL", nodes_per_cell)
    vectors = make_test_vectors()
    degrees, labels = brute_force_dedup(vectors)
    actual = sorted(
        cluster_embeddings(
            frame(spark, EMBEDDINGS, enumerate(vectors.tolist()))
        ).collect()
    )
    assert all(
        row.n_links <= degrees[row.vec_id]
        and labels[row.component_id] == labels[row.vec_id]
        for row in actual
    )
    assert sum(row.n_links for row in actual[:600]) >= 0.97 * degrees[:600].sum()
    assert (
        sum(row.n_links for row in actual) >= 0.99 * degrees.sum()
        and actual[0].recall >= 0.99
    )


def test_target_recall_holds_for_unsampled_pairs_at_threshold(spark):
    rng = np.random.default_rng(4)
    base = normalize_rows(rng.normal(size=(10_000, 64)))
    noise = rng.normal(size=(10_000, 64))
    orthogonal = normalize_rows(
        noise - base * (noise * base).sum(axis=1, keepdims=True)
    )
    vectors = np.concatenate(
        [base, 0.9501 * base + np.sqrt(1 - 0.9501**2) * orthogonal]
    )
    clusters_df = cluster_embeddings(
        frame(spark, EMBEDDINGS, enumerate(vectors.tolist()))
    )
    assert 0.98 <= clusters_df.selectExpr("avg(n_links)").first()[0] <= 1


@pytest.mark.parametrize("tile_side", [150, 5000])
def test_probing_all_cells_matches_brute_force_for_any_tile_size(spark, tile_side):
    vectors = make_test_vectors()[np.r_[:200, 1500:1700, 2100:2500]]
    degrees, labels = brute_force_dedup(vectors)
    embeddings_df = frame(spark, EMBEDDINGS, enumerate(vectors.tolist()))
    clusters_df = cluster_embeddings(
        embeddings_df, target_recall=float("inf"), tile_side=tile_side
    )
    assert sorted(collect_tuples(clusters_df)) == [
        (i, degrees[i], labels[i], labels[i] == i, 1) for i in range(len(vectors))
    ]


def test_dense_cluster_edges_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    base = normalize_rows(rng.normal(size=(1200, 32)))
    noise_scale = np.r_[np.full(560, 0.015), np.linspace(0.02, 0.07, 40)][:, None]
    vectors = np.concatenate([base, base[0] + rng.normal(size=(600, 32)) * noise_scale])
    comparison_count = spark.sparkContext.accumulator(0)
    original_compare_tile = embedding_dedup._compare_tile

    def count_comparisons(queries, candidates, threshold):
        comparison_count.add(queries.num_rows * candidates.num_rows)
        return original_compare_tile(queries, candidates, threshold)

    monkeypatch.setattr(embedding_dedup, "_compare_tile", count_comparisons)
    clusters_df = cluster_embeddings(
        frame(spark, EMBEDDINGS, enumerate(vectors.tolist())),
        target_recall=float("inf"),
    )
    assert [row[1:3] for row in sorted(collect_tuples(clusters_df))] == list(
        zip(*brute_force_dedup(vectors), strict=True)
    )
    assert 0 < comparison_count.value <= len(vectors) ** 2 - 560**2


def test_handles_edge_case_vectors_and_ids(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 0.0],
        [1.0, float("nan"), 0.0],
        [float("inf"), 1.0, 0.0],
    ] * 2
    rows = [
        (20, [1.0, 0.0, 0.0]),
        (20, [1.0, -0.0, 0.0]),
        (21, [1e300, 1e298, 0.0]),
        (None, [1e-300, 0.0, 0.0]),
    ]
    rows += [
        (22, [1.0, 0.0]),
        (23, [2.0, 0.1]),
        (24, [-1.0, 0.0, 0.0]),
        (25, [1.0]),
        *enumerate(invalid),
    ]
    expected = [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    expected += [
        (22, 1, 22, True),
        (23, 1, 22, False),
        *((i, 0, i, True) for i in [24, 25, *range(len(invalid))]),
    ]
    assert Counter(
        collect_tuples(
            cluster_embeddings(frame(spark, EMBEDDINGS, rows)).drop("recall")
        )
    ) == Counter(expected)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0])]])
def test_handles_empty_and_single_row_input(spark, rows):
    assert collect_tuples(cluster_embeddings(frame(spark, EMBEDDINGS, rows))) == [
        (1, 0, 1, True, 1)
    ] * len(rows)
