"""Compute key metrics for many tables in a single query.

Row counts, duplicate and null key checks, reconciliation and foreign key checks all derive from per-key
row counts on two sides. Comparisons with a side in common, such as a primary key and the foreign keys that
reference it, share one shuffle, which includes that side once and no columns from unrelated comparisons.
Keys are pre-aggregated in each task, so hot keys cost nothing extra.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from hoopmart.functions.scalars import any_null, struct_of
from hoopmart.operators.frames import aggregate, union_by_name


class Keys(NamedTuple):
    """A DataFrame and its key columns."""

    rows: DataFrame
    columns: Sequence[str]


class KeyComparison(NamedTuple):
    """The keys to count, optional keys to compare them with, and the results to report.

    Each entry of ``reports`` is a SQL struct that becomes a row of the result. It may reference the metrics in
    ``KEY_METRICS``. Keys are compared with null-safe equality.
    """

    own: Keys
    other: Keys | None
    reports: Sequence[str]


class _ComparisonSide(NamedTuple):
    """A DataFrame's key columns and the types they are cast to for comparison."""

    rows: DataFrame
    columns: tuple[str, ...]
    types: tuple[str, ...]


# Metrics for each comparison, aggregated from the per-key row counts ``own`` and ``other``.
KEY_METRICS = {
    "own_rows": "sum(own)",
    "other_rows": "sum(other)",
    "distinct_keys": "count_if(own > 0)",
    "complete_keys": "count_if(own > 0 AND NOT has_null)",
    "repeated_keys": "count_if(own > 1)",
    "null_key_rows": "sum(IF(has_null, own, 0))",
    "only_own_keys": "count_if(own > 0 AND other = 0)",
    "only_other_keys": "count_if(own = 0 AND other > 0)",
    "unmatched_rows": "sum(IF(other = 0 AND NOT has_null, own, 0))",
}


def compare_keys(comparisons: Sequence[KeyComparison]) -> DataFrame:
    """Run all comparisons and return their report rows, sorted by the first column.

    Each DataFrame is scanned once per set of key columns, so pass a table rather than an expensive plan.
    """
    key_counts = union_by_name(
        map(_count_keys, _group_related_comparisons(comparisons))
    )
    # Add zero counts so that comparisons of empty tables still produce report rows.
    zero_counts = key_counts.sparkSession.sql(
        f"SELECT explode(sequence(0, {len(comparisons) - 1})) AS number, 0L AS own, 0L AS other"
    )
    metrics = aggregate(
        union_by_name([key_counts, zero_counts]),
        ["number"],
        *(f"{expr} AS {name}" for name, expr in KEY_METRICS.items()),
    )
    cases = " ".join(
        f"WHEN {i} THEN array({', '.join(comparison.reports)})"
        for i, comparison in enumerate(comparisons)
    )
    reports = metrics.coalesce(1).selectExpr(f"inline(CASE number {cases} END)")
    return reports.sortWithinPartitions(reports.columns[0])


def _group_related_comparisons(
    comparisons: Sequence[KeyComparison],
) -> list[dict[int, list[_ComparisonSide]]]:
    """Group comparisons that share a side. Each group maps a comparison's index to its sides."""
    groups: dict[int, dict[int, list[_ComparisonSide]]] = {}
    group_id_by_side: dict[_ComparisonSide, int] = {}
    for index, sides in enumerate(map(_resolve_sides, comparisons)):
        group_id = next(
            (group_id_by_side[side] for side in sides if side in group_id_by_side),
            index,
        )
        groups.setdefault(group_id, {})[index] = sides
        group_id_by_side.update(dict.fromkeys(sides, group_id))
    return list(groups.values())


def _resolve_sides(comparison: KeyComparison) -> list[_ComparisonSide]:
    """Return ``own`` and, if set, ``other``, both with the key types of ``own``. Integers widen to ``bigint``."""
    own, other, _ = comparison
    dtypes = dict(own.rows.dtypes)
    types = [
        "bigint" if dtypes[name] in ("tinyint", "smallint", "int") else dtypes[name]
        for name in own.columns
    ]
    return [
        _ComparisonSide(keys.rows, tuple(keys.columns), tuple(types))
        for keys in (own, other)
        if keys
    ]


def _count_keys(group: Mapping[int, Sequence[_ComparisonSide]]) -> DataFrame:
    """Return ``has_null`` and the ``own`` and ``other`` row counts per comparison ``number`` and key in the group."""
    sides = list(
        dict.fromkeys(
            side for comparison_sides in group.values() for side in comparison_sides
        )
    )
    key_aliases = [f"key_{i}" for i in range(len(sides[0].types))]
    count_columns = {side: f"rows_{i}" for i, side in enumerate(sides)}

    def select_keys(side_index: int, side: _ComparisonSide) -> DataFrame:
        key_specs = zip(side.columns, side.types, key_aliases, strict=True)
        casts = [
            f"try_cast(`{column}` AS {sql_type}) AS {alias}"
            for column, sql_type, alias in key_specs
        ]
        return side.rows.selectExpr(
            *casts, f"{any_null(side.columns)} AS has_null", f"{side_index} AS side"
        )

    def build_count_struct(
        index: int, own: _ComparisonSide, other: _ComparisonSide | None = None
    ) -> str:
        return struct_of(
            [
                f"{index} AS number",
                f"{count_columns[own]} AS own",
                f"{count_columns.get(other, '0L')} AS other",
            ]
        )

    key_counts = aggregate(
        union_by_name(select_keys(i, side) for i, side in enumerate(sides)),
        ["has_null", *key_aliases],
        *(
            f"count_if(side = {i}) AS {count_columns[side]}"
            for i, side in enumerate(sides)
        ),
    )
    structs = ", ".join(
        build_count_struct(index, *comparison_sides)
        for index, comparison_sides in group.items()
    )
    return key_counts.selectExpr("has_null", f"inline(array({structs}))")
