"""Exact k-nearest-neighbour search for low-dimensional data.

The space is partitioned into cells with roughly equal point counts. The first pass finds neighbours within
each point's own cell, giving an upper bound on its search radius. The second pass replicates the point to
the few cells within that radius and keeps the nearest candidates across them.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from hoopmart.operators.frames import (
    aggregate,
    top_n_per_group,
    lookup_join,
    union_by_name,
)
from hoopmart.operators.sampling import pilot_sample
from hoopmart.runtime import materialize, register_module_by_value, get_task_slots

register_module_by_value(__name__)

MIN_POINTS_PER_CELL = 500
MAX_POINTS_PER_CELL = 100_000
CELLS_PER_TASK = 2
MAX_CELLS = 1 << 16
SAMPLED_POINTS_PER_CELL = 32
POINTS_PER_BLOCK = 128


class Cells:
    """A k-d tree. ``splits`` maps each internal node to its axis, split value and the first of its two children."""

    def __init__(self, splits: dict[int, tuple[int, float, int]]) -> None:
        self.splits = splits

    @classmethod
    def around(cls, points: np.ndarray, leaf_size: int) -> "Cells":
        """Build a tree by splitting along the widest axis until no cell has more than ``leaf_size`` points."""
        splits, stack = {}, [(0, points)]
        while stack:
            node, node_points = stack.pop()
            if (
                len(node_points) <= leaf_size
                or not (spread := np.ptp(node_points, axis=0)).any()
            ):
                continue
            axis = int(spread.argmax())
            values = node_points[:, axis]
            split_value = float(
                max(np.median(values), values[values > values.min()].min())
            )
            left_child = 2 * len(splits) + 1
            splits[node] = (axis, split_value, left_child)
            stack += [
                (left_child, node_points[values < split_value]),
                (left_child + 1, node_points[values >= split_value]),
            ]
        return cls(splits)

    def reached_by(
        self, points: np.ndarray, radii: np.ndarray | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the indexes of the points that lie in it or whose search radius overlaps it."""
        radii = np.zeros(len(points)) if radii is None else radii
        stack = [(0, np.arange(len(points)), np.zeros_like(points))]
        while stack:
            node, indexes, node_offsets = stack.pop()
            if node not in self.splits:
                yield node, indexes
                continue
            axis, split_value, left_child = self.splits[node]
            split_offsets = points[indexes, axis] - split_value
            for child, is_outside in (
                (left_child, split_offsets >= 0),
                (left_child + 1, split_offsets < 0),
            ):
                child_offsets = node_offsets.copy()
                child_offsets[is_outside, axis] = split_offsets[is_outside]
                overlaps = ~is_outside | (
                    np.linalg.norm(child_offsets, axis=1) < radii[indexes]
                )
                if overlaps.any():
                    stack.append((child, indexes[overlaps], child_offsets[overlaps]))


def find_nearest_neighbours(
    df: DataFrame, key_col: str, feature_cols: Sequence[str], k: int
) -> DataFrame:
    """Return each unique key's ``k`` nearest neighbours: ``place`` (rank), ``neighbour`` and Euclidean ``distance``."""
    spark, feature_cols = df.sparkSession, list(feature_cols)
    df = materialize(df.selectExpr(f"{key_col} AS id", *feature_cols))
    row_count = df.count()
    cells_for_parallelism = min(
        CELLS_PER_TASK * get_task_slots(spark), row_count // MIN_POINTS_PER_CELL
    )
    cell_count = min(
        max(cells_for_parallelism, row_count // MAX_POINTS_PER_CELL + 1), MAX_CELLS
    )
    sample = pilot_sample(
        df, "id", feature_cols, cell_count * SAMPLED_POINTS_PER_CELL, row_count
    )
    # The tree is small enough to broadcast: it has a few nodes per cell, and MAX_CELLS bounds the cell count.
    broadcast_splits = spark.sparkContext.broadcast(
        Cells.around(sample, SAMPLED_POINTS_PER_CELL * 3 // 2).splits
    )

    def assign_cells(
        points: pd.DataFrame, radii: np.ndarray | None = None
    ) -> pd.DataFrame:
        indexes_by_cell = dict(
            Cells(broadcast_splits.value).reached_by(
                points[feature_cols].to_numpy(), radii
            )
        )
        replicated = points.iloc[np.concatenate(list(indexes_by_cell.values()))]
        return replicated.assign(
            cell=np.repeat(
                list(indexes_by_cell),
                [len(indexes) for indexes in indexes_by_cell.values()],
            )
        )

    def replicate_queries(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        radii = _compute_search_radii(cell_pdf[feature_cols].to_numpy(), k + 1)
        return assign_cells(cell_pdf.assign(home=cell_pdf["cell"], radius=radii), radii)

    def search_cell(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        local_points = cell_pdf[cell_pdf["home"] == cell_pdf["cell"]].sort_values("id")
        distances, neighbour_indexes = _search_within_radii(
            local_points[feature_cols].to_numpy(),
            cell_pdf[feature_cols].to_numpy(),
            cell_pdf["radius"].to_numpy(),
            k + 1,
        )
        query_indexes, slots = np.nonzero(neighbour_indexes >= 0)
        return pd.DataFrame(
            {
                "id": cell_pdf["id"].to_numpy()[query_indexes],
                "neighbour": local_points["id"].to_numpy()[
                    neighbour_indexes[query_indexes, slots]
                ],
                "distance": distances[query_indexes, slots],
            }
        )

    # No split can separate identical points. Keeping k + 1 from each duplicate group is enough for every query,
    # and the remaining duplicates skip the search because the retained points are their nearest neighbours.
    search_points = top_n_per_group(df, feature_cols, ["id"], k + 1)
    duplicate_groups = aggregate(
        search_points.where("place > 1"), feature_cols, "collect_list(id) AS ids"
    ).where(f"size(ids) = {k}")
    excess_duplicates = lookup_join(df, duplicate_groups, feature_cols, "inner").where(
        "id > array_max(ids)"
    )

    point_schema = f"id bigint, {', '.join(f'{column} double' for column in feature_cols)}, cell bigint"
    # The search is compute-heavy for its input size, so set the task count explicitly instead of relying on AQE.
    task_count = math.ceil(cell_count / CELLS_PER_TASK)
    candidates = (
        search_points.drop("place")
        .mapInPandas(
            lambda batches: (assign_cells(batch) for batch in batches if len(batch)),
            point_schema,
        )
        .repartition(task_count, "cell")
        .groupBy("cell")
        .applyInPandas(replicate_queries, f"{point_schema}, home bigint, radius double")
        .repartition(task_count, "cell")
        .groupBy("cell")
        .applyInPandas(search_cell, "id bigint, neighbour bigint, distance double")
    )
    all_candidates = union_by_name(
        [
            candidates,
            excess_duplicates.selectExpr(
                "id", "explode(ids) AS neighbour", "0D AS distance"
            ),
        ]
    )
    nearest = top_n_per_group(
        all_candidates.where("id <> neighbour"), ["id"], ["distance", "neighbour"], k
    )
    return nearest.selectExpr(f"id AS {key_col}", "place", "neighbour", "distance")


def _pairwise_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(
        sum(
            (queries[:, axis, None] - points[:, axis]) ** 2
            for axis in range(points.shape[1])
        )
    )


def _compute_search_radii(points: np.ndarray, k: int) -> np.ndarray:
    """Return a radius per point that is guaranteed to contain ``k`` points, based on the point's own block."""
    radii = np.full(len(points), np.inf)
    for _, block_indexes in Cells.around(points, POINTS_PER_BLOCK).reached_by(points):
        # Any k points give a valid upper bound, so an undersized block falls back to arbitrary points.
        candidate_indexes = (
            block_indexes
            if len(block_indexes) >= k
            else np.arange(min(len(points), POINTS_PER_BLOCK + k))
        )
        if len(candidate_indexes) >= k:
            radii[block_indexes] = np.partition(
                _pairwise_distances(points[block_indexes], points[candidate_indexes]),
                k - 1,
            )[:, k - 1]
    return np.nextafter(radii * (1 + 1e-9), np.inf)


def _search_within_radii(
    points: np.ndarray, queries: np.ndarray, radii: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distances and indexes of each query's ``k`` nearest points within its radius, padding indexes with -1."""
    tree = Cells.around(points, POINTS_PER_BLOCK)
    indexes_by_block = dict(tree.reached_by(points))
    distances = np.repeat(radii[:, None], k, axis=1)
    neighbour_indexes = np.full(distances.shape, -1)

    def search_block(block: int, query_indexes: np.ndarray) -> None:
        block_points = points[indexes_by_block[block]]
        query_points = queries[query_indexes]
        bbox_distances = np.linalg.norm(
            query_points
            - query_points.clip(block_points.min(axis=0), block_points.max(axis=0)),
            axis=1,
        )
        query_indexes = query_indexes[bbox_distances < distances[query_indexes, -1]]
        candidate_distances = np.hstack(
            [
                distances[query_indexes],
                _pairwise_distances(queries[query_indexes], block_points),
            ]
        )
        candidate_indexes = np.hstack(
            [
                neighbour_indexes[query_indexes],
                np.tile(indexes_by_block[block], (len(query_indexes), 1)),
            ]
        )
        top_k = np.argpartition(candidate_distances, k - 1, axis=1)[:, :k]
        distances[query_indexes] = np.take_along_axis(
            candidate_distances, top_k, axis=1
        )
        neighbour_indexes[query_indexes] = np.take_along_axis(
            candidate_indexes, top_k, axis=1
        )

    own_block = np.empty(len(queries), dtype=int)
    for block, query_indexes in tree.reached_by(queries):
        own_block[query_indexes] = block
        search_block(block, query_indexes)
    # The last column is a view of each query's current k-th distance, so the radii shrink as the search proceeds.
    for block, query_indexes in tree.reached_by(queries, distances[:, -1]):
        search_block(block, query_indexes[own_block[query_indexes] != block])
    return distances, neighbour_indexes
