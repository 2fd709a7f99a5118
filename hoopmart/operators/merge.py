"""Upserts and change previews for stored tables."""

from dataclasses import replace

from pyspark.sql import DataFrame

from hoopmart.functions.scalars import any_null, struct_of, text_literal
from hoopmart.model import (
    FACT_KEY,
    FACTS,
    TIME_ORDER_SCHEMA,
    TEAM_ATTRIBUTES,
    TEAMS,
    TIME_ORDER,
    Table,
)
from hoopmart.operators.conform import as_players, first_team_attribute
from hoopmart.operators.frames import (
    aggregate,
    get_latest_per_key,
    lookup_join,
    union_by_name,
)
from hoopmart.runtime import materialize

# Store each attribute with the source position where it was first seen, because an earlier row may arrive late.
FIRST_SEEN_COLUMNS = {
    f"first_{name}": "struct<payload_seq: bigint, row_no: int, text: string>"
    for name in TEAM_ATTRIBUTES
}
MERGED_TEAMS = replace(TEAMS, columns={**TEAMS.columns, **FIRST_SEEN_COLUMNS})


def with_time_order_columns(table: Table) -> Table:
    """Add the time-order columns to a table definition. They are null for full-load rows, which sort as oldest."""
    return replace(table, columns={**table.columns, **TIME_ORDER_SCHEMA})


def get_latest_players(roster: DataFrame, season: str) -> DataFrame:
    """Return each player's latest typed roster row in the players schema, with its time-order columns."""
    return get_latest_per_key(
        as_players(roster, text_literal(season), keep=TIME_ORDER),
        ["player_id"],
        TIME_ORDER,
    )


def get_latest_facts(careers: DataFrame) -> DataFrame:
    """Return the latest typed career row for each fact key, with its time-order columns."""
    return get_latest_per_key(
        careers.selectExpr(*FACTS.columns, *TIME_ORDER), FACT_KEY, TIME_ORDER
    )


def upsert(table: Table, target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert one update per key into a table with time-order columns, tagging each row with its ``action``.

    An update replaces all target rows with the same key, unless one of them is newer. All other target
    rows are kept, including duplicates.
    """
    key_cols = list(table.key)
    version_expr = struct_of(TIME_ORDER)
    joined = updates.selectExpr(*table.columns).join(
        aggregate(target, key_cols, f"max({version_expr}) AS stored"), key_cols, "left"
    )
    applied = materialize(joined.filter(f"stored IS NULL OR stored <= {version_expr}"))
    unchanged = lookup_join(
        target, applied.selectExpr(*key_cols), key_cols, "left_anti"
    )
    return union_by_name(
        [
            applied.selectExpr(
                *table.columns, "IF(stored IS NULL, 'inserted', 'replaced') AS action"
            ),
            unchanged.selectExpr(*table.columns, "'kept' AS action"),
        ]
    )


def with_key_violation(table: Table, df: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each row's primary key violation: ``null_key``, ``repeated_key`` or null."""
    duplicate_keys = aggregate(df, table.key, "count(*) > 1 AS repeats").filter(
        "repeats"
    )
    reason_expr = f"CASE WHEN {any_null(table.key)} THEN 'null_key' WHEN repeats THEN 'repeated_key' END AS reason"
    return lookup_join(df, duplicate_keys, table.key).selectExpr(
        *df.columns, reason_expr
    )


def merge_teams(target: DataFrame, roster: DataFrame, team_ids: DataFrame) -> DataFrame:
    """Merge the teams from typed roster rows and ``team_ids`` into ``target``, in the ``MERGED_TEAMS`` schema.

    Attributes from a full load are preserved. Others take the first value in source order, regardless of merge order.
    """
    full_load_template = "IF({0} IS NULL, NULL, struct(bigint(NULL) AS payload_seq, int(NULL) AS row_no, {0} AS text))"
    target_exprs = (
        f"coalesce(first_{name}, {full_load_template.format(name)}) AS first_{name}"
        for name in TEAM_ATTRIBUTES
    )
    roster_teams = aggregate(
        roster,
        ["team_id"],
        *(f"{first_team_attribute(name)} AS first_{name}" for name in TEAM_ATTRIBUTES),
    )
    return aggregate(
        union_by_name(
            [
                target.selectExpr("team_id", *target_exprs),
                roster_teams,
                team_ids.distinct(),
            ]
        ).filter("team_id IS NOT NULL"),
        ["team_id"],
        *(f"min(first_{name}).text AS {name}" for name in TEAM_ATTRIBUTES),
        *(f"min(first_{name}) AS first_{name}" for name in TEAM_ATTRIBUTES),
    )


def diff_fields(
    old_df: DataFrame, new_df: DataFrame, key_col: str, fields: list[str]
) -> DataFrame:
    """Diff two versions of a uniquely keyed table, returning a row per added key, removed key and changed field."""

    def build_change_expr(change_type: str, field: str | None = None) -> str:
        field_name, old_value, new_value = (
            (f"'{field}'", f"old.{field}", f"new.{field}") if field else ("NULL",) * 3
        )
        return f"""array(struct(string({field_name}) AS field, '{change_type}' AS change,
                                string({old_value}) AS old_value, string({new_value}) AS new_value))"""

    row_struct = f"struct({', '.join(fields)})"
    joined = old_df.selectExpr(key_col, f"{row_struct} AS old").join(
        new_df.selectExpr(key_col, f"{row_struct} AS new"), key_col, "full"
    )
    field_changes_sql = ", ".join(
        f"IF(old.{field} <=> new.{field}, array(), {build_change_expr('changed', field)})"
        for field in fields
    )
    return joined.selectExpr(
        key_col,
        f"""inline(CASE WHEN old IS NULL THEN {build_change_expr("added")}
                        WHEN new IS NULL THEN {build_change_expr("removed")}
                        ELSE concat({field_changes_sql}) END)""",
    )
