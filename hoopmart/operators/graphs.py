"""Graph algorithms built on iterative joins. No step collects adjacency lists, so high-degree nodes are safe."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame

from hoopmart.operators.frames import aggregate, lookup_join, union_by_name
from hoopmart.runtime import iterate, materialize_as_table

JUMPS_PER_PASS = 3
LEVELS_PER_TABLE = 32


def find_connected_components(
    links: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return each linked ``id`` with its ``group_id`` (the minimum id in its component) and ``group_size``.

    Uses the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and iterations are logarithmic in chain length.
    """

    def with_min_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
        return lookup_join(
            edges,
            aggregate(edges, [f"high AS {node_col}"], "min(low) AS least"),
            [node_col],
        )

    def run_star_steps(edges: DataFrame) -> DataFrame:
        large_star = with_min_neighbour(edges, "low").selectExpr(
            "high", "coalesce(least, low) AS low"
        )
        small_star = with_min_neighbour(large_star, "high").selectExpr(
            "IF(low = least, high, low) AS high", "least AS low"
        )
        return small_star.distinct()

    def has_converged(edges: DataFrame) -> bool:
        endpoints = edges.selectExpr(
            "stack(2, high, true, low, false) AS (id, is_leaf)"
        )
        return (
            aggregate(
                endpoints, ["id"], "bool_or(is_leaf) AND count(*) > 1 AS unsettled"
            )
            .filter("unsettled")
            .isEmpty()
        )

    initial_edges = links.selectExpr(
        f"greatest({src_col}, {dst_col}) AS high", f"least({src_col}, {dst_col}) AS low"
    )
    stars = iterate(
        initial_edges.filter("high > low").distinct(), run_star_steps, has_converged
    )
    leaves = stars.selectExpr("high AS id", "low AS group_id")
    component_sizes = aggregate(leaves, ["group_id"], "count(*) + 1 AS group_size")
    return union_by_name(
        [
            lookup_join(leaves, component_sizes, ["group_id"]),
            component_sizes.selectExpr("group_id AS id", "*"),
        ]
    )


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Follow the ``next_id`` chain of each unique ``id`` and add ``final_id``, ``hops`` and ``endless``.

    Uses pointer jumping, so each iteration multiplies the distance covered. A path contains a subpath of
    every shorter length, so once an iteration resolves no path, all remaining paths lead into cycles.
    """

    def jump_pointers(paths: DataFrame) -> DataFrame:
        successors = paths.selectExpr(
            "id AS reached", "struct(reached, hops, ended) AS onward"
        )
        active_paths = paths.filter("NOT ended")
        for _ in range(JUMPS_PER_PASS):
            active_paths = lookup_join(
                active_paths, successors, ["reached"]
            ).selectExpr(
                "id",
                "next_id",
                "coalesce(onward.reached, reached) AS reached",
                "hops + coalesce(onward.hops, 0) AS hops",
                "coalesce(onward.ended, true) AS ended",
            )
        return union_by_name(
            [
                active_paths.selectExpr("*", "ended AS progressed"),
                paths.filter("ended").drop("progressed"),
            ]
        )

    initial_paths = pointers.selectExpr(
        "*", "next_id AS reached", "1L AS hops", "false AS ended", "true AS progressed"
    )
    return iterate(
        initial_paths, jump_pointers, lambda paths: paths.filter("progressed").isEmpty()
    ).selectExpr(
        "id",
        "next_id",
        "IF(ended, reached, NULL) AS final_id",
        "int(IF(ended, hops, NULL)) AS hops",
        "NOT ended AS endless",
    )


def compute_hop_distances(
    memberships: DataFrame,
    origins: DataFrame,
    member_cols: Sequence[str],
    group_cols: Sequence[str],
) -> DataFrame:
    """Return the groups reachable from the origin members, with their distance in ``steps``.

    An origin's own groups have distance 1, and two groups are one step apart if they share a member.
    The breadth-first search alternates between groups and members to avoid a self-join of each group's
    members. Each iteration drops the memberships of visited members and groups, shrinking the next input.
    """

    def with_match_flag(
        df: DataFrame, lookup: DataFrame, join_cols: Sequence[str], flag_col: str
    ) -> DataFrame:
        return lookup_join(
            df,
            lookup.selectExpr(*join_cols)
            .distinct()
            .selectExpr("*", f"true AS {flag_col}"),
            join_cols,
        )

    levels = [memberships.selectExpr(*group_cols, "0 AS steps").limit(0)]
    step_counter = count(1)

    def expand_frontier(remaining: DataFrame) -> DataFrame:
        frontier = materialize_as_table(
            remaining.filter("is_reached").selectExpr(*group_cols).distinct()
        )
        levels.append(frontier.selectExpr("*", f"{next(step_counter)} AS steps"))
        if len(levels) == LEVELS_PER_TABLE:
            levels[:] = [materialize_as_table(union_by_name(levels))]
        flagged = with_match_flag(
            remaining.filter("is_reached IS NULL").drop("is_reached"),
            frontier,
            group_cols,
            "in_frontier",
        )
        unvisited = flagged.filter("in_frontier IS NULL").drop("in_frontier")
        return with_match_flag(
            unvisited, flagged.filter("in_frontier"), member_cols, "is_reached"
        )

    initial_state = with_match_flag(memberships, origins, member_cols, "is_reached")
    iterate(
        initial_state,
        expand_frontier,
        lambda remaining: remaining.filter("is_reached").isEmpty(),
    )
    return union_by_name(levels)
