"""Data quality audits for derived stats, overlapping rows, inconsistencies and value distributions."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from hoopmart.functions.cells import NUMERIC_TYPES, parse_cell
from hoopmart.functions.scalars import (
    explode_true_conditions,
    is_finite,
    struct_of,
    text_array,
)
from hoopmart.model import (
    COUNTING_STATS,
    FACT_KEY,
    SOURCE_ORDER,
    TEAM_ATTRIBUTES,
    ResultSet,
)
from hoopmart.operators.frames import aggregate, lookup_join, melt, union_by_name
from hoopmart.operators.ordered import with_running_sums

# Formula and absolute tolerance for each derived stat. The source rounds ratios to three decimal places.
FORMULAS = {
    "fg_pct": ("try_divide(fgm, fga)", 0.001),
    "fg3_pct": ("try_divide(fg3m, fg3a)", 0.001),
    "ft_pct": ("try_divide(ftm, fta)", 0.001),
    "reb": ("double(oreb) + dreb", 0),
}


def find_formula_mismatches(facts: DataFrame) -> DataFrame:
    """Return one row per career row and derived stat outside its formula's tolerance. NaN is never within tolerance."""
    checks = ", ".join(
        f"'{stat}', double({stat}), {formula}, {tolerance}D"
        for stat, (formula, tolerance) in FORMULAS.items()
    )
    compared = facts.selectExpr(
        *FACT_KEY,
        f"stack({len(FORMULAS)}, {checks}) AS (stat, stored_value, expected_value, slack)",
    )
    return compared.filter("abs(stored_value - expected_value) > slack").drop("slack")


def find_overlapping_careers(facts: DataFrame) -> DataFrame:
    """Return careers with both an all-teams row and per-team rows, flagging whether their point totals match."""
    careers = aggregate(
        facts.dropna(subset=list(FACT_KEY)),
        ["player_id", "league_id"],
        "count_if(team_id = 0) AS aggregate_rows",
        "count_if(team_id <> 0) AS team_rows",
        "sum(pts) FILTER (WHERE team_id = 0) AS aggregate_points",
        "sum(pts) FILTER (WHERE team_id <> 0) AS team_points",
    )
    return careers.filter("aggregate_rows > 0 AND team_rows > 0").selectExpr(
        "*", "coalesce(aggregate_points = team_points, false) AS agree"
    )


def find_roster_inconsistencies(players: DataFrame, facts: DataFrame) -> DataFrame:
    """Return one row per player and inconsistency, either within the roster entry or against the career rows."""
    with_games = (
        facts.filter("gp > 0").selectExpr("player_id", "true AS has_games").distinct()
    )
    findings = explode_true_conditions(
        "finding",
        flag_without_games="games_played_flag IN ('Y', 'y') AND has_games IS NULL",
        games_without_flag="games_played_flag IN ('N', 'n') AND has_games",
        years_reversed="from_year > to_year",
        active_without_team="roster_status = 1 AND coalesce(current_team_id, 0) = 0",
    )
    return players.join(with_games, "player_id", "left").selectExpr(
        "player_id", findings, "display_first_last"
    )


def find_team_attribute_conflicts(roster: DataFrame) -> DataFrame:
    """Return conflicting team attribute values in typed roster rows, flagging the one the team dimension uses."""
    team_rows = (
        roster.filter("team_id IS NOT NULL")
        .selectExpr(*SOURCE_ORDER, "team_id", *TEAM_ATTRIBUTES)
        .distinct()
    )
    variants = aggregate(
        melt(team_rows, [*SOURCE_ORDER, "team_id"], TEAM_ATTRIBUTES).filter(
            "value IS NOT NULL"
        ),
        ["team_id", "stat AS attribute", "value AS variant"],
        "count(*) AS row_count",
        f"min({struct_of(SOURCE_ORDER)}) AS first_seen",
    )
    group_keys = ["team_id", "attribute"]
    conflicts = aggregate(
        variants, group_keys, "count(*) AS rivals", "min(first_seen) AS earliest"
    ).filter("rivals > 1")
    return lookup_join(variants, conflicts, group_keys, "inner").selectExpr(
        *group_keys, "variant", "row_count", "first_seen = earliest AS chosen"
    )


def profile_numeric_columns(df: DataFrame, result_set: ResultSet) -> DataFrame:
    """Profile raw numeric columns: empty, unparseable and parseable counts, and the cardinality and range of finite values.

    Cells are grouped by raw string first, so each distinct string is parsed only once.
    """
    numeric_columns = {
        column: sql_type
        for column, sql_type in result_set.cells.items()
        if sql_type in NUMERIC_TYPES
    }

    def parse_if_type(sql_type: str) -> str:
        columns = text_array(
            column for column in numeric_columns if numeric_columns[column] == sql_type
        )
        return f"IF(array_contains({columns}, stat), {parse_cell('value', sql_type)}, NULL)"

    raw_value_counts = aggregate(
        melt(df, [], list(numeric_columns)), ["stat", "value"], "count(*) AS cells"
    )
    parsed = union_by_name(
        [raw_value_counts, _zero_count_rows(df, numeric_columns, "cells")]
    ).selectExpr(
        "*",
        f"coalesce({parse_if_type('bigint')}, {parse_if_type('int')}) AS whole",
        f"coalesce(double(whole), {parse_if_type('double')} + 0D) AS number",
    )
    finite_filter = f"FILTER (WHERE {is_finite('number')})"
    return aggregate(
        aggregate(
            parsed,
            ["stat", "coalesce(value, '') = '' AS is_empty", "whole", "number"],
            "sum(cells) AS cells",
        ),
        ["stat AS column_name"],
        "sum(IF(is_empty, cells, 0)) AS empty_cells",
        "sum(IF(NOT is_empty AND number IS NULL, cells, 0)) AS unreadable_cells",
        "sum(IF(number IS NOT NULL, cells, 0)) AS readable_cells",
        f"count(*) {finite_filter} AS distinct_values",
        f"min(number) {finite_filter} AS least_value",
        f"max(number) {finite_filter} AS greatest_value",
    )


def compute_distribution_shift(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between stored and new values for each counting stat."""
    values = union_by_name(
        [
            melt(stored, ["1 AS in_stored", "0 AS in_new"], COUNTING_STATS).filter(
                "value IS NOT NULL"
            ),
            melt(new, ["0 AS in_stored", "1 AS in_new"], COUNTING_STATS).filter(
                "value IS NOT NULL"
            ),
            _zero_count_rows(stored, COUNTING_STATS, "in_stored", "in_new"),
        ]
    )
    value_counts = aggregate(
        values, ["stat", "value"], "sum(in_stored) AS stored", "sum(in_new) AS new"
    )
    cdf_diff_expr = "try_divide(stored_before + stored, stored_total) - try_divide(new_before + new, new_total)"
    return aggregate(
        with_running_sums(
            value_counts, ["stat"], ["value"], stored="stored", new="new"
        ),
        ["stat", "stored_total AS stored_count", "new_total AS new_count"],
        f"max(abs({cdf_diff_expr})) AS shift",
    )


def _zero_count_rows(
    df: DataFrame, stats: Iterable[str], *count_columns: str
) -> DataFrame:
    """Build one row of zero counts per stat, so stats with no values still appear in the result."""
    zeros = ", ".join(f"0 AS {column}" for column in count_columns)
    return df.sparkSession.sql(f"SELECT explode({text_array(stats)}) AS stat, {zeros}")
