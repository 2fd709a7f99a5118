"""Key audits that identify individual violations, whereas ``checks`` only counts them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from hoopmart.functions.scalars import any_null, explode_true_conditions, struct_of
from hoopmart.model import (
    FACT_KEY,
    FACTS,
    PLAYERS,
    SOURCE_ORDER,
    STAR,
    StarSchema,
    Table,
)
from hoopmart.operators.frames import aggregate, lookup_join, union_by_name
from hoopmart.runtime import materialize

SAMPLE_SIZE = 5


def build_source_key_report(
    df: DataFrame, key_cols: Sequence[str], may_be_empty: bool
) -> DataFrame:
    """Validate source keys and return one row with the ``verdict``, supporting counts and first violations.

    ``null_sample`` holds row numbers in source order. Numbering the whole table would require a global sort,
    so the first violations are found separately and numbered by counting the rows that precede them.
    """
    position_expr = struct_of(SOURCE_ORDER)
    has_null_key = any_null(key_cols)
    df = materialize(df.selectExpr(*key_cols, f"{position_expr} AS place"))
    key_counts = aggregate(
        df.filter(f"NOT {has_null_key}"),
        key_cols,
        "count(*) AS copies",
        "min(place) AS place",
    )
    key_casts = ", ".join(f"string({column})" for column in key_cols)
    duplicates = key_counts.filter("copies > 1").selectExpr(
        "place", f"concat_ws('|', {key_casts}) AS spelled"
    )

    def sample_violations(violations: DataFrame) -> Column:
        sample = violations.orderBy("place").limit(SAMPLE_SIZE)
        return sample.selectExpr("sort_array(collect_list(struct(*)))").scalar()

    rows_before_sql = ", ".join(
        f"count_if(place < get(nulls, {index}).place)" for index in range(SAMPLE_SIZE)
    )
    counts = aggregate(
        df.withColumn(
            "nulls", sample_violations(df.filter(has_null_key).selectExpr("place"))
        ),
        [],
        "count(*) AS row_count",
        f"count_if({has_null_key}) AS null_key_rows",
        f"array({rows_before_sql}) AS rows_before",
    ).withColumns(
        {
            "repeats": sample_violations(duplicates),
            "duplicate_key_groups": duplicates.selectExpr("count(place)").scalar(),
        }
    )
    # Duplicate rows tie on the count of preceding rows, so assign them consecutive row numbers.
    row_numbers_expr = f"""transform(slice(rows_before, 1, least(null_key_rows, {SAMPLE_SIZE})),
                            (before, index) -> before + index + 2 - array_position(rows_before, before))"""
    return counts.selectExpr(
        f"""CASE WHEN null_key_rows > 0 THEN 'null_keys'
                 WHEN duplicate_key_groups > 0 THEN 'duplicate_keys'
                 WHEN row_count = 0 AND NOT {may_be_empty} THEN 'empty'
                 ELSE 'passed' END AS verdict""",
        "row_count",
        "null_key_rows",
        f"{row_numbers_expr} AS null_sample",
        "duplicate_key_groups",
        "repeats.spelled AS duplicate_sample",
    )


def repeated_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys, with counts that distinguish redelivered rows from refetched ones."""
    deliveries = aggregate(df, [*key_cols, *SOURCE_ORDER], "count(*) AS copies")
    key_counts = aggregate(
        deliveries,
        key_cols,
        "sum(copies) AS row_count",
        "count(*) AS distinct_rows",
        "count(DISTINCT payload_seq) AS responses",
        "min(payload_seq) AS first_payload_seq",
    )
    return key_counts.filter("row_count > 1")


def find_unreconciled_keys(stored: StarSchema, source: StarSchema) -> DataFrame:
    """Return the keys of each star schema table that exist only in the stored data or only in the source."""

    def select_keys(table: Table, df: DataFrame, is_stored: bool) -> DataFrame:
        return df.selectExpr(
            f"'{table.name}' AS table_name", *table.key, f"{is_stored} AS is_stored"
        )

    all_keys = union_by_name(
        select_keys(table, df, is_stored)
        for star, is_stored in ((stored, True), (source, False))
        for table, df in zip(STAR, star, strict=True)
    )
    side_expr = "CASE WHEN bool_and(is_stored) THEN 'extra_in_db' WHEN NOT bool_or(is_stored) THEN 'missing_in_db' END"
    return aggregate(
        all_keys, ["table_name", *FACT_KEY], f"{side_expr} AS side"
    ).filter("side IS NOT NULL")


def find_constraint_violations(star: StarSchema) -> DataFrame:
    """Return null, duplicate and orphaned fact keys, and players that reference an unknown team."""
    fact_keys = aggregate(star.facts, FACT_KEY, "count(*) AS row_count")
    fact_keys = lookup_join(
        fact_keys,
        star.players.selectExpr("player_id", "true AS has_player"),
        ["player_id"],
    )
    fact_keys = lookup_join(
        fact_keys, star.teams.selectExpr("team_id", "true AS has_team"), ["team_id"]
    )
    fact_violations = fact_keys.selectExpr(
        "*",
        f"'{FACTS.name}' AS table_name",
        explode_true_conditions(
            "violation",
            null_key=any_null(FACT_KEY),
            duplicate_key="row_count > 1",
            unknown_player="player_id IS NOT NULL AND has_player IS NULL",
            unknown_team="team_id IS NOT NULL AND has_team IS NULL",
        ),
    )
    player_teams = star.players.selectExpr(
        "player_id", "current_team_id AS team_id"
    ).filter("team_id IS NOT NULL")
    player_violations = player_teams.join(
        star.teams, "team_id", "left_anti"
    ).selectExpr(
        "*",
        f"'{PLAYERS.name}' AS table_name",
        "'unknown_team' AS violation",
        "1L AS row_count",
    )
    return union_by_name([fact_violations, player_violations]).selectExpr(
        "table_name", "violation", *FACT_KEY, "row_count"
    )
