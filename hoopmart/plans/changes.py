"""Incremental jobs: upsert newer rows, preview a full refresh, and track the history that refreshes overwrite."""

from pyspark.sql import DataFrame, SparkSession

from hoopmart.model import (
    CAREER_ROWS,
    DEFAULT_SEASON,
    FACTS,
    PLAYERS,
    STAR,
    TIME_ORDER,
    Table,
)
from hoopmart.operators import history, merge
from hoopmart.operators.audits import compute_distribution_shift
from hoopmart.plans.extracts import read_careers, read_roster
from hoopmart.sources.store import Store, open_tables
from hoopmart.sources.tables import table_like


def upsert_players(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
    season: str = DEFAULT_SEASON,
) -> DataFrame:
    """Upsert each player's latest roster row into the players table in ``output_dir``; other tables are unchanged."""
    updates = merge.get_latest_players(read_roster(spark, data_dir), season)
    return _merge_and_publish(
        Store(spark, output_dir), store_dir or data_dir, PLAYERS, updates
    )


def upsert_career_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Upsert each fact key's latest totals into the fact table in ``output_dir``; other tables are unchanged."""
    updates = merge.get_latest_facts(read_careers(spark, data_dir))
    return _merge_and_publish(
        Store(spark, output_dir), store_dir or data_dir, FACTS, updates
    )


def refresh_diff(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the field-level changes that a full refresh from the roster extract would make to the stored players."""
    stored = open_tables(spark, store_dir or data_dir).read(PLAYERS)
    refreshed = merge.get_latest_players(read_roster(spark, data_dir), DEFAULT_SEASON)
    fields = [
        column
        for column in PLAYERS.columns
        if column not in ("player_id", "source_season")
    ]
    return merge.diff_fields(stored, refreshed, "player_id", fields)


def load_distribution_shift(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Measure each stat's distribution shift between the stored facts and the latest career rows."""
    stored = open_tables(spark, store_dir or data_dir).read(FACTS)
    return compute_distribution_shift(
        stored, merge.get_latest_facts(read_careers(spark, data_dir))
    )


def roster_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each player's team history as validity intervals (SCD Type 2)."""
    return Store(spark, output_dir).replace(
        "roster_history", history.build_team_history(read_roster(spark, data_dir))
    )


def careers_as_of_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each career row to the player's roster team as of the fetch time, since most rows only have team id 0."""
    return history.join_team_as_of(
        read_careers(spark, data_dir), read_roster(spark, data_dir)
    )


def counter_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find career totals that decreased between consecutive fetches, indicating a stale or corrected response."""
    return history.find_decreasing_totals(read_careers(spark, data_dir))


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily arrival lateness of career rows, to help choose how long an incremental load must wait."""
    return history.compute_daily_lateness(
        open_tables(spark, data_dir).read(CAREER_ROWS)
    )


def _merge_and_publish(
    store: Store, seed_dir: str, table: Table, updates: DataFrame
) -> DataFrame:
    """Upsert ``updates`` and publish the result as the store's next version. An empty store is seeded from ``seed_dir``.

    The time-ordering columns are persisted, so merging an older extract later does not overwrite newer rows.
    """
    has_versions = bool(store.versions())
    stored = store.current() if has_versions else open_tables(store.spark, seed_dir)
    merged = merge.upsert(
        merge.with_time_order_columns(table),
        stored.read(merge.with_time_order_columns(table)),
        updates,
    )
    output_table = table_like(table.name, merged)
    tables_to_copy = (
        []
        if has_versions
        else [other for other in STAR if other != table and stored.has(other)]
    )
    with store.draft(amend=has_versions) as folder:
        folder.write_all(
            [
                (output_table, merged),
                *((other, stored.read(other)) for other in tables_to_copy),
            ]
        )
    return folder.read(output_table).drop(*TIME_ORDER)
