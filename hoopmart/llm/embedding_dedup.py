"""Near-duplicate embedding detection: generate candidates with an inverted multi-index, verify by exact cosine.

Identical vectors are first deduplicated into one *node*. Each node is indexed in its nearest cell (as a *resident*)
and probes enough cells to meet the target recall (as a *visitor*). Large cells are compared in bounded-size tiles.
Each tile emits only edge counts and a spanning forest, so the pairs of a large cluster are never shuffled.

Very large near-duplicate clusters are detected from the sample. Nodes within half the threshold angle of such a
cluster's centroid form a *clique*: the triangle inequality guarantees every edge, so they are counted without comparison.
"""

import logging
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.scalars import double_literal, is_finite
from hoopmart.llm.components import label_components, compute_spanning_edges
from hoopmart.llm.multi_index import (
    BATCH_ROWS,
    MultiIndex,
    shares_probed_cell,
    normalize_rows,
)
from hoopmart.operators.frames import aggregate, lookup_join, union_by_name
from hoopmart.operators.sampling import bounded_sample
from hoopmart.runtime import materialize_as_table, staging

log = logging.getLogger(__name__)

COSINE_THRESHOLD = 0.95
TARGET_RECALL = 0.99
SAMPLE_VALUES = 1 << 22
SAMPLE_PER_CENTROID = 64
RECALL_QUERIES = 1024
NODES_PER_CELL = 256
TILE_SIZE = 1024
MIN_SAMPLED_CLIQUE_SIZE = 16

_CELL_KEY = ("width", "cell")


def cluster_embeddings(
    embeddings_df: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    target_recall: float = TARGET_RECALL,
    max_sample_values: int = SAMPLE_VALUES,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Cluster by ``embedding``, returning ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``recall`` per row.

    Two rows share an edge only if their double-precision cosine similarity is at least ``threshold``. ``n_links``
    is the row's degree, ``component_id`` is the minimum ``vec_id`` in its connected component, and ``kept`` marks
    the row with that ID. ``recall`` is the same in every row: the mean fraction of true neighbours found by
    probing, measured for up to ``RECALL_QUERIES`` vectors against a brute-force search of all the others.

    The codebooks are trained on a sample of at most ``max_sample_values`` scalars, but every row is indexed.
    Vectors that are null, empty or zero, or contain a null or non-finite element, match nothing, and vectors
    of different dimensions never match. Duplicate rows match each other and each appear in the output. A
    row with a null ``vec_id`` is matched normally, but is kept only if no row in its component has an ID.
    """
    is_valid = (
        f"forall(embedding, x -> {is_finite('x')}) AND exists(embedding, x -> x != 0)"
    )
    vectors_df = embeddings_df.selectExpr(
        "vec_id", f"IF({is_valid}, embedding, NULL) AS vector"
    )
    distinct_df = aggregate(
        vectors_df.filter("vector IS NOT NULL"),
        ["vector"],
        "min(vec_id) AS least_id",
        "count(*) AS copies",
    )
    nodes_df = materialize_as_table(
        distinct_df.selectExpr(
            "*", "size(vector) AS width", "monotonically_increasing_id() AS node"
        )
    )

    with staging(embeddings_df.sparkSession) as materialize:
        indexed_df, recall = _index(
            nodes_df, threshold, target_recall, max_sample_values
        )
        indexed_df = materialize(indexed_df)
        matches_df = materialize(
            union_by_name(
                [
                    _compare_cells(indexed_df, threshold, tile_side),
                    _count_clique_edges(indexed_df),
                ]
            )
        )
        degrees_df = lookup_join(
            nodes_df, aggregate(matches_df, ["node"], "sum(links) AS links"), ["node"]
        )
        node_results_df = materialize_as_table(
            degrees_df.selectExpr(
                "node", "coalesce(links, 0) + copies - 1 AS n_links"
            ).join(
                label_components(nodes_df, matches_df.filter("other IS NOT NULL")),
                "node",
            )
        )
    members_df = lookup_join(
        vectors_df, nodes_df.select("vector", "node"), ["vector"]
    ).drop("vector")
    return lookup_join(members_df, node_results_df, ["node"]).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(component_id, vec_id) <=> vec_id AS kept",
        f"{double_literal(recall)} AS recall",
    )


def _index(
    nodes_df: DataFrame, threshold: float, target_recall: float, max_sample_values: int
) -> tuple[DataFrame, float]:
    """Return the nodes with their probed ``cells`` and ``clique`` (-1 if none), along with the measured recall.

    The probe count grows until the target recall is met, first on worst-case synthetic pairs exactly at the
    threshold and then on the true neighbours of the sampled queries. The queries are held out from codebook
    training to avoid overestimating recall.
    """
    dominant_width_row = (
        aggregate(nodes_df, ["width"], "count(*) AS nodes")
        .orderBy(F.desc("nodes"), "width")
        .first()
    )
    if dominant_width_row is None:
        return _assign_default_cell(nodes_df), 1.0
    codebook_size = math.ceil(math.sqrt(dominant_width_row.nodes / NODES_PER_CELL))
    sample_size = min(
        RECALL_QUERIES + codebook_size * SAMPLE_PER_CENTROID,
        max(max_sample_values // dominant_width_row.width, 1),
    )
    same_width_df = nodes_df.filter(f"width = {dominant_width_row.width}")
    sample = bounded_sample(
        same_width_df.select("node", "vector"), "vector", sample_size
    ).toArrow()
    unit_vectors = normalize_rows(_to_matrix(sample["vector"]))
    holdout_size = min(RECALL_QUERIES, sample.num_rows * 3 // 4)
    index = MultiIndex.train(unit_vectors[holdout_size:], codebook_size)
    queries = unit_vectors[: max(holdout_size, 1)]

    n_probes = 1
    while True:
        is_exhaustive = n_probes == index.size**2
        if (
            is_exhaustive
            or index.recall_at(queries, threshold, n_probes) >= target_recall
        ):
            recall = _measure_recall(
                same_width_df,
                index,
                n_probes,
                sample["node"].to_numpy(),
                queries,
                threshold,
            )
            if is_exhaustive or recall >= target_recall:
                break
        n_probes = min(math.ceil(n_probes * 1.25), index.size**2)
    log.info(
        "Visiting %d of %d cells gives a recall of %.4f",
        n_probes,
        index.size**2,
        recall,
    )

    centres = _find_dense_centroids(queries, threshold)
    return (
        _assign_cells(
            nodes_df, index, n_probes, centres, math.sqrt((1 + threshold) / 2)
        ),
        recall,
    )


def _find_dense_centroids(unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    centres = []
    while (degrees := adjacency.sum(axis=1)).max() >= MIN_SAMPLED_CLIQUE_SIZE:
        member_mask = adjacency[degrees.argmax()].copy()
        centres.append(unit_vectors[member_mask].mean(axis=0))
        adjacency[member_mask] = adjacency[:, member_mask] = False
    return normalize_rows(np.reshape(centres, (-1, unit_vectors.shape[1])))


def _assign_cells(
    nodes_df: DataFrame,
    index: MultiIndex,
    n_probes: int,
    centres: np.ndarray,
    clique_threshold: float,
) -> DataFrame:
    def assign_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, unit_vectors in _iter_vector_batches(batches):
            cells = index.nearest_cells(unit_vectors, n_probes)
            clique_ids = np.full(len(unit_vectors), -1, np.int32)
            if len(centres) and unit_vectors.shape[1] == centres.shape[1]:
                member_idx, clique_idx = np.nonzero(
                    unit_vectors @ centres.T > clique_threshold + 1e-9
                )
                clique_ids[member_idx] = clique_idx
            cell_lists = pa.ListArray.from_arrays(
                np.arange(len(cells) + 1) * n_probes, cells.ravel()
            )
            yield batch.append_column("cells", cell_lists).append_column(
                "clique", pa.array(clique_ids)
            )

    return nodes_df.mapInArrow(
        assign_partition, _assign_default_cell(nodes_df).schema.toNullable()
    )


def _assign_default_cell(nodes_df: DataFrame) -> DataFrame:
    return nodes_df.selectExpr("*", "array(0) AS cells", "-1 AS clique")


def _iter_vector_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield small batches of nodes with the same vector dimension, each paired with its unit vectors."""
    for batch in batches:
        for width in batch["width"].unique():
            same_width_batch = batch.filter(pc.equal(batch["width"], width))
            for start in range(0, same_width_batch.num_rows, BATCH_ROWS):
                chunk = same_width_batch.slice(start, BATCH_ROWS)
                yield chunk, normalize_rows(_to_matrix(chunk["vector"]))


def _measure_recall(
    nodes_df: DataFrame,
    index: MultiIndex,
    n_probes: int,
    query_nodes: np.ndarray,
    queries: np.ndarray,
    threshold: float,
) -> float:
    query_cells = index.nearest_cells(queries, n_probes)

    def count_matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, unit_vectors in _iter_vector_batches(batches):
            is_not_self = query_nodes[: len(queries), None] != batch["node"].to_numpy()
            is_match = (queries @ unit_vectors.T >= threshold) & is_not_self
            has_match = is_match.any(axis=0)
            is_match, cells = is_match[:, has_match], index.nearest_cells(
                unit_vectors[has_match], n_probes
            )
            matched_queries = np.flatnonzero(is_match.any(axis=1))
            hit_counts = np.array(
                [
                    shares_probed_cell(cells[is_match[i]], query_cells[i, None]).sum()
                    for i in matched_queries
                ],
                np.int64,
            )
            yield pa.record_batch(
                {
                    "query": matched_queries,
                    "links": is_match[matched_queries].sum(axis=1),
                    "found": hit_counts,
                }
            )

    counts_df = nodes_df.mapInArrow(count_matches, "query long, links long, found long")
    query_recall_df = aggregate(
        counts_df, ["query"], "sum(found) / sum(links) AS share"
    )
    return query_recall_df.selectExpr("coalesce(round(avg(share), 6), 1)").first()[0]


def _count_clique_edges(indexed_df: DataFrame) -> DataFrame:
    members_df = indexed_df.filter("clique >= 0").select("clique", "node", "copies")
    cliques_df = aggregate(
        members_df, ["clique"], "sum(copies) AS size", "min(node) AS other"
    )
    return lookup_join(members_df, cliques_df, ["clique"]).selectExpr(
        "node", "size - copies AS links", "other"
    )


def _compare_cells(
    indexed_df: DataFrame, threshold: float, tile_side: int
) -> DataFrame:
    """Compare nodes per cell, returning partial edge counts (``node``, ``links``) and edges (``node``, ``other``)."""
    node_columns = ("node", "copies", "vector", "width", "clique")
    visitors_df = indexed_df.selectExpr(
        *node_columns, "explode(cells) AS cell", "slice(cells, 1, 1) AS cells"
    )
    residents_df = indexed_df.selectExpr(*node_columns, "cells[0] AS cell", "cells")
    # Split each cell into one part per clique plus one for all other nodes, and count each part's tile rows and columns.
    cell_parts_df = aggregate(
        visitors_df,
        [*_CELL_KEY, "clique"],
        f"ceil(count(*) / {tile_side}) AS rows",
        f"ceil(count_if(cell = cells[0]) / {tile_side}) AS columns",
    )
    is_split = "bool_or(rows > 1 OR clique >= 0) AS is_split"
    cells_df = aggregate(
        cell_parts_df,
        _CELL_KEY,
        "collect_list(struct(clique, rows, columns)) AS parts",
        is_split,
    )
    split_cells_df = materialize_as_table(cells_df.filter("is_split"))

    def assign_tiles(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        parts_expr = (
            "coalesce(parts, array(struct(-1 AS clique, 1L AS rows, 1L AS columns)))"
        )
        block_expr = f"pmod(xxhash64(node), filter({parts_expr}, each -> each.clique = clique)[0].{hash_axis}s)"
        exploded_df = lookup_join(df, split_cells_df, _CELL_KEY).selectExpr(
            *df.columns, f"{block_expr} AS block", f"explode({parts_expr}) AS part"
        )
        replicated_df = exploded_df.filter(
            f"(clique < 0 OR clique != part.clique) AND part.{replicate_axis}s > 0"
        ).selectExpr(
            "*", f"explode(sequence(0L, part.{replicate_axis}s - 1)) AS other_block"
        )
        return replicated_df.selectExpr(
            *df.columns,
            f"array(clique, block) AS tile_{hash_axis}",
            f"array(part.clique, other_block) AS tile_{replicate_axis}",
            f"{df is residents_df} AS is_resident",
        )

    def process_tile(tile: pa.Table) -> pa.Table:
        is_resident = tile["is_resident"]
        return _compare_tile(
            tile.filter(pc.invert(is_resident)), tile.filter(is_resident), threshold
        )

    tiles_df = union_by_name(
        [
            assign_tiles(visitors_df, "row", "column"),
            assign_tiles(residents_df, "column", "row"),
        ]
    )
    return tiles_df.groupBy(*_CELL_KEY, "tile_row", "tile_column").applyInArrow(
        process_tile, "node long, links long, other long"
    )


def _compare_tile(
    visitors: pa.Table, residents: pa.Table, threshold: float
) -> pa.Table:
    results = [
        pa.schema(dict.fromkeys(["node", "links", "other"], pa.int64())).empty_table()
    ]
    if visitors.num_rows and residents.num_rows:
        visitor_nodes = visitors["node"].to_numpy()
        resident_nodes = residents["node"].to_numpy()
        similarities = (
            normalize_rows(_to_matrix(visitors["vector"]))
            @ normalize_rows(_to_matrix(residents["vector"])).T
        )
        visitor_idx, resident_idx = np.nonzero(
            (similarities >= threshold) & (visitor_nodes[:, None] != resident_nodes)
        )

        # Nodes that probe each other's cells are paired twice. Keep the pair whose visitor has the lower node ID.
        resident_probe_keys = _to_matrix(residents["cells"]) + (
            np.arange(residents.num_rows)[:, None] << 32
        )
        is_mutual = np.isin(
            _to_matrix(visitors["cells"])[visitor_idx, 0] + (resident_idx << 32),
            resident_probe_keys,
        )
        keep_mask = ~is_mutual | (
            visitor_nodes[visitor_idx] < resident_nodes[resident_idx]
        )
        visitor_idx = visitor_idx[keep_mask]
        resident_idx = resident_idx[keep_mask]

        for nodes, node_idx, neighbours, neighbour_idx in (
            (visitor_nodes, visitor_idx, residents, resident_idx),
            (resident_nodes, resident_idx, visitors, visitor_idx),
        ):
            edge_counts = np.bincount(
                node_idx, neighbours["copies"].to_numpy()[neighbour_idx], len(nodes)
            ).astype(np.int64)
            results.append(
                pa.table(
                    {
                        "node": nodes[edge_counts > 0],
                        "links": edge_counts[edge_counts > 0],
                    }
                )
            )
        spanning_edges = compute_spanning_edges(
            visitor_nodes[visitor_idx], resident_nodes[resident_idx]
        )
        results.append(pa.table(list(spanning_edges), ["node", "other"]))
    return pa.concat_tables(results, promote_options="default").combine_chunks()


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)
