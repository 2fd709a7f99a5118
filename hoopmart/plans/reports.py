"""Reports and exports. ``data_dir`` is a store, read at its current version, or a folder of star schema tables.

The six standard reports also support multi-run stores: pass ``season`` and ``league_id`` to select a run.
"""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hoopmart.functions.scalars import text_literal
from hoopmart.model import (
    DEFAULT_LEAGUE_ID,
    FACTS,
    PLAYERS,
    STAR,
    TEAMS,
    StarSchema,
    Table,
)
from hoopmart.operators import rankings, reports
from hoopmart.operators.frames import aggregate, union_by_name
from hoopmart.operators.sampling import subset_star_by_players, stratified_sample
from hoopmart.plans.bulk_loads import read_run
from hoopmart.runtime import materialize_as_table
from hoopmart.sources.store import Store, open_star, open_tables, read_tables

EXAMPLE_REPORTS_DIR = str(Path(__file__).with_name("example_reports"))


def top_career_scorers(
    spark: SparkSession,
    data_dir: str,
    size: int = 10,
    season: str | None = None,
    league_id: str = DEFAULT_LEAGUE_ID,
) -> DataFrame:
    """Return the top career rows by points, with each player's name and current team."""
    return reports.top_scorers(
        StarSchema(*_read_run_tables(spark, data_dir, season, league_id, *STAR)), size
    )


def top_career_games_played(
    spark: SparkSession,
    data_dir: str,
    size: int = 10,
    season: str | None = None,
    league_id: str = DEFAULT_LEAGUE_ID,
) -> DataFrame:
    """Return the top career rows by games played, with the current team and minutes rounded to one decimal."""
    return reports.top_games_played(
        StarSchema(*_read_run_tables(spark, data_dir, season, league_id, *STAR)), size
    )


def current_team_career_summary(
    spark: SparkSession,
    data_dir: str,
    season: str | None = None,
    league_id: str = DEFAULT_LEAGUE_ID,
) -> DataFrame:
    """Count players with career totals and aggregate their points, rebounds and assists by current team."""
    return reports.team_summary(
        StarSchema(*_read_run_tables(spark, data_dir, season, league_id, *STAR))
    )


def career_team_id_distribution(
    spark: SparkSession,
    data_dir: str,
    season: str | None = None,
    league_id: str = DEFAULT_LEAGUE_ID,
) -> DataFrame:
    """Return the distribution of career rows, games and points by the fact table's team ID."""
    return reports.compute_team_id_distribution(
        *_read_run_tables(spark, data_dir, season, league_id, FACTS, TEAMS)
    )


def players_without_career_totals(
    spark: SparkSession,
    data_dir: str,
    season: str | None = None,
    league_id: str = DEFAULT_LEAGUE_ID,
) -> DataFrame:
    """List players with no career row, by name."""
    return reports.find_players_without_careers(
        *_read_run_tables(spark, data_dir, season, league_id, PLAYERS, FACTS)
    )


def data_quality_summary(
    spark: SparkSession,
    data_dir: str,
    season: str | None = None,
    league_id: str = DEFAULT_LEAGUE_ID,
) -> DataFrame:
    """Return ten row, key and coverage counts for the star schema."""
    return reports.build_quality_summary(
        StarSchema(*_read_run_tables(spark, data_dir, season, league_id, *STAR))
    )


def adhoc_sql_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sql_dir: str = EXAMPLE_REPORTS_DIR,
) -> DataFrame:
    """Run each Spark SQL file in the local folder ``sql_dir`` against one load, and publish a table per file.

    Each file contains one query over ``players``, ``teams`` and ``career_totals_regular_season``. These temp views
    use a separate session to isolate them from the caller's. Returns all rows as ``report`` and JSON ``record``.
    """
    sql_files = sorted(Path(sql_dir).glob("*.sql"))
    if not sql_files:
        raise FileNotFoundError(f"there are no .sql files in {sql_dir}")
    store = Store(spark, output_dir)
    session = spark.newSession()
    for name, df in open_star(session, data_dir).by_table_name().items():
        df.createTempView(name)
    published = store.publish(
        {file.stem: session.sql(file.read_text(encoding="utf-8")) for file in sql_files}
    )
    return union_by_name(
        df.selectExpr(f"{text_literal(name)} AS report", "to_json(struct(*)) AS record")
        for name, df in published.items()
    )


def export_career_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a denormalized table of career totals with player and team details, for tools that cannot join."""
    return Store(spark, output_dir).replace(
        "career_wide", reports.denormalize_careers(open_star(spark, data_dir))
    )


def closed_player_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    share: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Publish a player sample stratified by team, with all related facts and teams, as a small test store."""
    star = open_star(spark, data_dir)
    sampled_players_df = materialize_as_table(
        stratified_sample(star.players, "current_team_id", "player_id", share, seed)
    )
    with Store(spark, output_dir).draft() as folder:
        folder.write_star(subset_star_by_players(star, sampled_players_df))
    fact_counts_df = aggregate(
        folder.read(FACTS), ["player_id"], "count(*) AS fact_rows"
    )
    players_with_counts_df = folder.read(PLAYERS).join(
        fact_counts_df, "player_id", "left"
    )
    return players_with_counts_df.selectExpr(
        "player_id", "current_team_id", "coalesce(fact_rows, 0) AS fact_rows"
    )


def consolidated_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career games, points, rebounds and assists without double-counting split or duplicate rows."""
    return reports.deduplicate_careers(open_tables(spark, data_dir).read(FACTS))


def stat_leaderboards(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Build a leaderboard for each counting stat and league. Ties share a rank."""
    return rankings.build_league_leaderboards(
        *read_tables(spark, data_dir, PLAYERS, FACTS), places
    )


def team_top_scorers(spark: SparkSession, data_dir: str, places: int = 3) -> DataFrame:
    """Return the top career scorers on each team's current roster."""
    return rankings.get_top_scorers_by_team(*open_star(spark, data_dir), places)


def career_rates_and_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-game rates and the exact league scoring rank for each career row."""
    return rankings.compute_rates_and_ranks(open_tables(spark, data_dir).read(FACTS))


def league_team_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate career totals by league and current team, with subtotals for each and a grand total."""
    return rankings.compute_league_team_totals(
        *read_tables(spark, data_dir, PLAYERS, FACTS)
    )


def debut_cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each debut cohort: counts of active players and players with totals, and median points."""
    return rankings.summarize_debut_cohorts(
        *read_tables(spark, data_dir, PLAYERS, FACTS)
    )


def _read_run_tables(
    spark: SparkSession,
    data_dir: str,
    season: str | None,
    league_id: str,
    *tables: Table,
) -> list[DataFrame]:
    if season is None:
        return read_tables(spark, data_dir, *tables)
    dfs_by_name = read_run(Store(spark, data_dir), season, league_id).by_table_name()
    return [dfs_by_name[table.name] for table in tables]
