"""Skew-resistant running aggregates over ordered groups.

A window function processes each group in a single task, which fails when one player, team or league
dominates a table. This module range-partitions rows by group and order into slices of roughly equal size.
Windows run within each slice, and a group that spans several slices gets an extra carry-in row in each,
holding the aggregate of the preceding slices.
"""

import json
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.scalars import struct_of
from hoopmart.operators.frames import (
    aggregate,
    compute_once,
    null_safe_lookup_join,
    union_by_name,
)
from hoopmart.runtime import materialize, get_task_slots

SLICES_PER_TASK = 4
MAX_SLICES = 1 << 15
SAMPLED_ROWS_PER_SLICE = 16

_MICROSECOND_TIMESTAMP_OPTIONS = (
    "map('timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSSXXX', 'timeZone', 'UTC')"
)


class RunningAggregate(NamedTuple):
    """A running aggregate, defined by an input SQL expression and an aggregate function."""

    value: str
    function: str

    def over(self, column: str, window: str) -> str:
        return f"{self.function}({column}){' IGNORE NULLS' if self.function == 'last' else ''} OVER ({window})"

    def total(self, column: str, order_cols: Sequence[str]) -> str:
        if self.function == "last":
            return f"max_by({column}, {struct_of(order_cols)}) FILTER (WHERE {column} IS NOT NULL)"
        return f"{self.function}({column})"


def running_sum(expr: str) -> RunningAggregate:
    return RunningAggregate(expr, "sum")


def running_max(expr: str) -> RunningAggregate:
    return RunningAggregate(expr, "max")


def running_last(expr: str) -> RunningAggregate:
    """Return a running aggregate for the last non-null value."""
    return RunningAggregate(expr, "last")


class RangeSlicer:
    """Range-partitions rows by group and then by order into slices of roughly equal size.

    ``order_cols`` sort ascending and must uniquely identify each row within a group. Boundaries come from
    a sample of bounded size. They affect only how work is distributed, never the result of a scan.
    """

    def __init__(
        self, rows: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> None:
        self.groups = list(group_cols)
        self.order = list(order_cols)
        slice_count = min(
            SLICES_PER_TASK * get_task_slots(rows.sparkSession), MAX_SLICES
        )
        fraction = min(1.0, slice_count * SAMPLED_ROWS_PER_SLICE / max(rows.count(), 1))
        sample = rows.sample(fraction, seed=0).selectExpr(*group_cols, *order_cols)
        self._types = dict(sample.dtypes)

        boundaries_expr = f"filter(sort_array(collect_list(struct(*))), (row, n) -> (n + 1) % {SAMPLED_ROWS_PER_SLICE} = 0)"
        self._cuts_as_json = sample.selectExpr(
            f"to_json({boundaries_expr}, {_MICROSECOND_TIMESTAMP_OPTIONS})"
        ).first()[0]
        boundary_groups = [
            [boundary.get(column) for column in group_cols]
            for boundary in json.loads(self._cuts_as_json)
        ]
        self._cut_count = len(boundary_groups)
        # A group with at most one boundary spans at most two slices, which is small enough for one task.
        self.is_needed = any(
            group == next_group for group, next_group in pairwise(boundary_groups)
        )

    def scan(self, rows: DataFrame, **running_aggs: RunningAggregate) -> DataFrame:
        """Add a column per aggregate, computed over the preceding rows in each group (null if there are none).

        ``rows`` must be the DataFrame that was sampled, or a subset of it. It is read twice if slicing is needed.
        """
        input_exprs = [
            f"{agg.value} AS _into_{name}" for name, agg in running_aggs.items()
        ]

        def build_window_exprs(
            partition_cols: Sequence[str], order_cols: Sequence[str], prefix: str = ""
        ) -> list[str]:
            window = f"PARTITION BY {', '.join(partition_cols or ['true'])} ORDER BY {', '.join(order_cols)}"
            preceding_window = (
                f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
            )
            return [
                f"{agg.over(f'_into_{name}', preceding_window)} AS {prefix}{name}"
                for name, agg in running_aggs.items()
            ]

        if not self.is_needed:
            return rows.selectExpr("*", *input_exprs).selectExpr(
                *rows.columns, *build_window_exprs(self.groups, self.order)
            )

        sliced = self._with_slices(rows.selectExpr("*", *input_exprs))
        # Only a slice's first and last groups can span other slices, so this yields at most two rows per slice.
        total_exprs = [
            f"{agg.total(f'_into_{name}', self.order)} AS _into_{name}"
            for name, agg in running_aggs.items()
        ]
        carry_in_rows = aggregate(
            sliced.filter("_at_edge"), [*self.groups, "_slice"], *total_exprs
        ).selectExpr(
            *self.groups,
            "_slice",
            "true AS _carried",
            *build_window_exprs(self.groups, ["_slice"], prefix="_into_"),
        )
        scanned = union_by_name([sliced, carry_in_rows]).selectExpr(
            *rows.columns,
            "_carried",
            *build_window_exprs(
                [*self.groups, "_slice"], ["_carried NULLS LAST", *self.order]
            ),
        )
        return scanned.filter("_carried IS NULL").drop("_carried")

    def _with_slices(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice`` (number of boundaries below the row) and ``_at_edge`` (an adjacent one is in its group)."""
        # The boundaries are a literal in the query plan, so slice assignment is deterministic across tasks and retries.
        fields = ", ".join(
            f"{column}: {sql_type}" for column, sql_type in self._types.items()
        )
        boundaries = F.from_json(F.lit(self._cuts_as_json), f"array<struct<{fields}>>")
        strides = ", ".join(
            str(1 << bit) for bit in reversed(range(self._cut_count.bit_length()))
        )
        is_above = f"{struct_of(self._types)} > get(_cuts, below + stride - 1)"

        def build_same_group_expr(boundary_index: str) -> str:
            return (
                " AND ".join(
                    f"{column} <=> get(_cuts, {boundary_index}).{column}"
                    for column in self.groups
                )
                or "true"
            )

        sliced = rows.withColumn("_cuts", boundaries).selectExpr(
            "* EXCEPT (_cuts)",
            f"aggregate(array({strides}), 0, (below, stride) -> IF({is_above}, below + stride, below)) AS _slice",
            f"{build_same_group_expr('_slice - 1')} OR {build_same_group_expr('_slice')} AS _touched",
        )
        return compute_once(sliced, "_touched AS _at_edge")


def with_running_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    **running_aggs: RunningAggregate,
) -> DataFrame:
    """Add a column per aggregate, computed over the preceding rows in each group (null if there are none)."""
    rows = materialize(rows)
    return RangeSlicer(rows, group_cols, order_cols).scan(rows, **running_aggs)


def with_running_sums(
    rows: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], **exprs: str
) -> DataFrame:
    """Add ``<name>_before`` (sum over the group's preceding rows) and ``<name>_total`` per named SQL expression."""
    rows = materialize(rows)
    scanned = RangeSlicer(rows, group_cols, order_cols).scan(
        rows, **{f"_{name}": running_sum(expr) for name, expr in exprs.items()}
    )
    prefix_sums = scanned.selectExpr(
        *rows.columns, *(f"coalesce(_{name}, 0) AS {name}_before" for name in exprs)
    )
    totals = aggregate(
        rows,
        group_cols,
        *(f"sum({expr}) AS {name}_total" for name, expr in exprs.items()),
    )
    return null_safe_lookup_join(prefix_sums, totals, group_cols)


def with_row_number(
    rows: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group."""
    counted = with_running_aggregates(
        rows, group_cols, order_cols, _before=running_sum("1L")
    )
    return counted.selectExpr("* EXCEPT (_before)", "coalesce(_before, 0) + 1 AS place")


def stretches(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Collapse consecutive rows in a group with the same ``value_col`` into one row (gaps and islands).

    Each island has the group and value columns, a 1-based ``stretch_no`` and a ``length``. The structs
    ``first_row``, ``last_row`` and ``next_row`` hold the order columns of its first row, its last row and
    the following row, if any.
    """
    position_expr = struct_of(order_cols)
    rows = materialize(
        rows.selectExpr(*group_cols, "false AS _closing", *order_cols, value_col)
    )
    slicer = RangeSlicer(rows, group_cols, ["_closing", *order_cols])

    # Each island is emitted by the row that follows it, so add a sentinel row to close each group's last island.
    with_sentinels = union_by_name(
        [rows, rows.selectExpr(*group_cols, "true AS _closing").distinct()]
    )
    changes = slicer.scan(
        with_sentinels,
        _index=running_sum("1L"),
        _previous=running_last(f"struct({value_col}, {position_expr} AS place)"),
    )
    changes = changes.filter(
        f"_closing OR _previous IS NULL OR NOT _previous.{value_col} <=> {value_col}"
    )
    island_ends = slicer.scan(
        materialize(changes) if slicer.is_needed else changes,
        stretch_no=running_sum("1L"),
        _start=running_last(
            f"struct({value_col}, {position_expr} AS place, coalesce(_index, 0) AS index)"
        ),
    )
    return island_ends.filter("_start IS NOT NULL").selectExpr(
        *group_cols,
        f"_start.{value_col} AS {value_col}",
        "stretch_no",
        "_index - _start.index AS length",
        "_start.place AS first_row",
        "_previous.place AS last_row",
        f"IF(_closing, NULL, {position_expr}) AS next_row",
    )
