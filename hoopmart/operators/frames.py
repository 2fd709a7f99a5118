"""Generic DataFrame transformations shared by the other operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.scalars import any_null, struct_of


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by SQL expressions and compute SQL aggregates."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, agg_exprs))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def compute_once(df: DataFrame, *column_exprs: str) -> DataFrame:
    """Add expensive columns, given as ``expression AS name``, evaluating each only once per row.

    Catalyst inlines a projected expression into every downstream filter that references it. Generator
    output is never inlined, and filters on the other columns are still pushed down to the scan.
    """
    return df.selectExpr("*", f"inline(array({struct_of(column_exprs)}))")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``.

    Uses an aggregate instead of a window, so each task shuffles one row per key regardless of skew.
    """
    value_columns = [column for column in df.columns if column not in keys]
    latest = aggregate(
        df, keys, f"max_by({struct_of(value_columns)}, {struct_of(order_by)}) AS picked"
    )
    return latest.selectExpr(*keys, "picked.*")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table that has at most one row per key. Null keys never match.

    See ``null_safe_lookup_join`` for how skewed keys are handled.
    """
    return null_safe_lookup_join(
        df, lookup_df.filter(f"NOT {any_null(keys)}"), keys, how
    )


def null_safe_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table that has at most one row per key, using null-safe equality.

    There is no broadcast hint: Spark broadcasts the lookup table if it is small, and otherwise splits
    skewed partitions. Skew join optimization only applies when both sides are shuffled for the join
    itself. The null-safe condition ensures this even when the lookup table was just grouped by ``keys``.
    """
    key_aliases = {key: f"_matched_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def top_n_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with the row number in ``place``.

    Spark applies the window group limit in each task before the shuffle, so skewed groups cost no more than others.
    """
    window = f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)}"
    return df.selectExpr("*", f"row_number() OVER ({window}) AS place").filter(
        f"place <= {n}"
    )


def melt(df: DataFrame, keep: Sequence[str], stats: Sequence[str]) -> DataFrame:
    """Unpivot the ``stats`` columns into ``stat`` and ``value``, retaining the columns in ``keep``."""
    stack_args = ", ".join(f"'{stat}', {stat}" for stat in stats)
    return df.selectExpr(*keep, f"stack({len(stats)}, {stack_args}) AS (stat, value)")


def count_rows_per_frame(
    dfs: Mapping[str, DataFrame], per: Sequence[str] = ()
) -> DataFrame:
    """Count rows grouped by ``per``, with one count column per DataFrame."""
    tagged = union_by_name(
        df.selectExpr(*per, f"{index} AS _frame")
        for index, df in enumerate(dfs.values())
    )
    return aggregate(
        tagged,
        per,
        *(f"count_if(_frame = {index}) AS {name}" for index, name in enumerate(dfs)),
    )
