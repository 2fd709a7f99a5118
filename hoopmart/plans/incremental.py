"""Incremental upserts from extracts into the star schema, preserving key constraints."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from hoopmart.errors import MissingTableError
from hoopmart.functions.scalars import text_literal
from hoopmart.model import (
    DEFAULT_SEASON,
    EXTRACTS,
    FACTS,
    PLAYERS,
    SOURCE_ORDER,
    STAR,
    TIME_ORDER,
    StarSchema,
    Table,
)
from hoopmart.operators import merge
from hoopmart.operators.checks import quality_checks, enforce_quality_gate
from hoopmart.operators.conform import (
    CELL_ERRORS_TYPE,
    as_players,
    cast_and_validate,
    valid_rows,
)
from hoopmart.operators.frames import get_latest_per_key, lookup_join, union_by_name
from hoopmart.runtime import run_concurrently, repartition_if_small, staging
from hoopmart.sources.store import Store, open_tables

MERGED_PLAYERS = merge.with_time_order_columns(PLAYERS)
MERGED_FACTS = merge.with_time_order_columns(FACTS)
PENDING_FACTS = replace(MERGED_FACTS, name="held_facts")
EXCLUDED_FACTS = Table("left_out_facts", {**FACTS.columns, "reason": "string"})
INVALID_ROWS = Table(
    "invalid_rows",
    {
        "dataset": "string",
        "payload_seq": "bigint",
        "row_no": "int",
        "faults": CELL_ERRORS_TYPE,
    },
)


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
    season: str = DEFAULT_SEASON,
) -> DataFrame:
    """Upsert the extracts in ``data_dir`` into a store's three tables and return its players joined to facts.

    An empty store is seeded from ``store_dir``, which defaults to ``data_dir``. The merge keeps the latest row
    per key, inserts new teams, and holds early-arriving facts in ``held_facts`` until their player exists, so it
    is idempotent and independent of extract order and batching. Each version records rejected extract rows in
    ``invalid_rows``, and stored facts with a null or duplicate key in ``left_out_facts``.
    """
    store = Store(spark, output_dir)
    extracts = open_tables(spark, data_dir)
    if not any(extracts.has(table) for table, _ in EXTRACTS):
        raise MissingTableError(f"{data_dir} holds no extract")
    existing_tables = (
        store.current()
        if store.versions()
        else open_tables(spark, store_dir or data_dir)
    )
    roster_df, careers_df = (
        cast_and_validate(
            repartition_if_small(extracts.read_if_present(table)), result_set
        )
        for table, result_set in EXTRACTS
    )

    with staging(spark) as stage, store.draft() as folder:
        *typed_dfs, checked_facts_df = run_concurrently(
            spark,
            lambda: stage(roster_df),
            lambda: stage(careers_df),
            lambda: stage(
                merge.with_key_violation(FACTS, existing_tables.read(MERGED_FACTS))
            ),
        )
        valid_roster_df, valid_careers_df = map(valid_rows, typed_dfs)
        candidate_players_df = union_by_name(
            [
                existing_tables.read(MERGED_PLAYERS),
                as_players(valid_roster_df, text_literal(season), keep=TIME_ORDER),
            ]
        )
        candidate_facts_df = union_by_name(
            [
                checked_facts_df.filter("reason IS NULL"),
                existing_tables.read_if_present(PENDING_FACTS),
                valid_careers_df,
            ]
        )
        referenced_teams_df = union_by_name(
            [
                candidate_players_df.selectExpr("current_team_id AS team_id"),
                candidate_facts_df.selectExpr("team_id"),
            ]
        )

        folder.write(
            MERGED_PLAYERS,
            get_latest_per_key(candidate_players_df, PLAYERS.key, TIME_ORDER),
        )
        known_players_df = folder.read(PLAYERS).selectExpr(
            "player_id", "true AS is_known"
        )
        facts_df = stage(
            lookup_join(
                merge.get_latest_facts(candidate_facts_df),
                known_players_df,
                PLAYERS.key,
            )
        )
        invalid_df = union_by_name(
            df.filter("faults IS NOT NULL").selectExpr(
                f"'{table.name}' AS dataset", *SOURCE_ORDER, "faults"
            )
            for df, (table, _) in zip(typed_dfs, EXTRACTS, strict=True)
        )
        folder.write_all(
            [
                (
                    merge.MERGED_TEAMS,
                    merge.merge_teams(
                        existing_tables.read(merge.MERGED_TEAMS),
                        valid_roster_df,
                        referenced_teams_df,
                    ),
                ),
                (MERGED_FACTS, facts_df.filter("is_known")),
                (PENDING_FACTS, facts_df.filter("is_known IS NULL")),
                (
                    EXCLUDED_FACTS,
                    checked_facts_df.filter("reason IS NOT NULL").hint("rebalance"),
                ),
                (INVALID_ROWS, invalid_df.hint("rebalance")),
            ]
        )
        enforce_quality_gate(quality_checks(STAR, folder.read_star().by_table_name()))
    return _join_players_and_facts(folder.read_star())


def _join_players_and_facts(star: StarSchema) -> DataFrame:
    """Left join players to facts, adding abbreviations for the player's current team and the fact's team."""
    current_teams_df = star.teams.selectExpr(
        "team_id AS current_team_id", "team_abbreviation AS current_team"
    )
    fact_teams_df = star.teams.selectExpr("team_id", "team_abbreviation AS fact_team")
    players_df = lookup_join(star.players, current_teams_df, ["current_team_id"])
    return players_df.join(
        lookup_join(star.facts, fact_teams_df, ["team_id"]), "player_id", "left"
    ).selectExpr(
        *FACTS.key,
        "display_first_last",
        "current_team_id",
        "current_team",
        "fact_team",
        "gp",
        "pts",
    )
