"""Approximate aggregations using fixed-size sketches, for monitoring where exact results would shuffle every key."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from hoopmart.functions.scalars import is_finite, utc_week
from hoopmart.model import FACT_KEY
from hoopmart.operators.frames import aggregate, melt
from hoopmart.runtime import get_task_slots

# 2^14 HyperLogLog registers give a standard error of 0.8%.
LOG2_REGISTERS = 14

QUANTILE_STATS = ("gp", "min", "pts", "reb", "ast")
PERCENTILES = (25, 50, 75, 90, 99)
# A KLL sketch of this size has a rank error of about 0.05%.
QUANTILE_SKETCH_SIZE = 6000


def estimate_weekly_distinct_counts(careers: DataFrame) -> DataFrame:
    """Count typed career rows per UTC week and estimate the distinct players, keys and cumulative keys."""
    weekly_sketches = _aggregate_in_two_stages(
        careers.selectExpr("*", f"{utc_week('fetched_at')} AS week_start"),
        ["week_start"],
        row_count=("count(*)", "sum"),
        players=(f"hll_sketch_agg(player_id, {LOG2_REGISTERS})", "hll_union_agg"),
        keys=(
            f"hll_sketch_agg(xxhash64({', '.join(FACT_KEY)}), {LOG2_REGISTERS})",
            "hll_union_agg",
        ),
    )

    def estimate_expr(sketch: str) -> str:
        # Union the sketch with itself; otherwise its estimate can depend on insertion order.
        return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"

    # This unpartitioned window processes only one sketch per calendar week, regardless of the input size.
    cumulative = weekly_sketches.selectExpr(
        "*", "hll_union_agg(keys) OVER (ORDER BY week_start) AS keys_so_far"
    )
    return cumulative.selectExpr(
        "week_start",
        "row_count",
        f"{estimate_expr('players')} AS week_players",
        f"{estimate_expr('keys')} AS week_keys",
        f"{estimate_expr('keys_so_far')} AS keys_to_date",
    )


def estimate_stat_percentiles(facts: DataFrame) -> DataFrame:
    """Estimate percentiles of the finite values per league and main stat.

    Each estimate is an observed value whose rank is approximate.
    """
    quantiles = ", ".join(f"{percentile / 100}D" for percentile in PERCENTILES)
    stats = facts.selectExpr(
        "league_id", *(f"double({stat}) AS {stat}" for stat in QUANTILE_STATS)
    )
    sketches = _aggregate_in_two_stages(
        melt(stats, ["league_id"], QUANTILE_STATS).filter(is_finite("value")),
        ["league_id", "stat"],
        value_count=("count(*)", "sum"),
        sketch=(
            f"kll_sketch_agg_double(value, {QUANTILE_SKETCH_SIZE})",
            "kll_merge_agg_double",
        ),
    )
    estimates = sketches.selectExpr(
        "*", f"posexplode(kll_sketch_get_quantile_double(sketch, array({quantiles})))"
    )
    return estimates.selectExpr(
        "league_id",
        "stat",
        f"array{PERCENTILES}[pos] AS percentile",
        "value_count",
        "col AS estimate",
    )


def find_heavy_hitters(df: DataFrame, key: str, share: float = 0.001) -> DataFrame:
    """Return every key with at least ``share`` of the rows, with estimated counts.

    Keys below half of ``share`` are never returned. A frequent-items sketch that tracks ``16 / share`` keys
    has an error below a quarter of ``share``, so three quarters of ``share`` is a safe threshold.
    """
    sketch = f"approx_top_k_accumulate({key}, {math.ceil(16 / share)})"
    merged = _aggregate_in_two_stages(
        df, [], total_rows=("count(*)", "sum"), sketch=(sketch, "approx_top_k_combine")
    )
    counts = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / share)})) AS ({key}, estimated_rows)",
        "total_rows",
    )
    return counts.filter(f"estimated_rows >= {0.75 * share!r}D * total_rows")


def _aggregate_in_two_stages(
    df: DataFrame, keys: Sequence[str], /, **measures: tuple[str, str]
) -> DataFrame:
    """Pre-aggregate per task slot and then merge, so that no single task merges a sketch from every other task.

    Each measure is a pair: the partial aggregate expression and the name of the function that merges its results.
    """
    slot_expr = f"spark_partition_id() % {get_task_slots(df.sparkSession)} AS _slot"
    partial_exprs = (
        f"{agg_expr} AS {name}" for name, (agg_expr, _) in measures.items()
    )
    by_slot = aggregate(df.selectExpr("*", slot_expr), [*keys, "_slot"], *partial_exprs)
    merge_exprs = (
        f"{merge_func}({name}) AS {name}" for name, (_, merge_func) in measures.items()
    )
    return aggregate(by_slot, keys or ["true"], *merge_exprs)
