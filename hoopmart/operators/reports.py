"""Standard reports built from the star schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.labels import fact_team_label, summary_team_label, team_label
from hoopmart.model import (
    FACT_KEY,
    FACTS,
    HEADLINE_STATS,
    PLAYERS,
    TEAMS,
    StarSchema,
    Table,
)
from hoopmart.operators.frames import aggregate, lookup_join
from hoopmart.operators.tallies import KeyComparison, Keys, compare_keys

# Stats summed in team summaries, mapped to their output column names.
SUMMED_STATS = {
    "pts": "career_points",
    "reb": "career_rebounds",
    "ast": "career_assists",
}


def build_leaderboard(df: DataFrame, teams: DataFrame) -> DataFrame:
    """Left join team attributes on ``current_team_id``, leaving them null for unknown teams."""
    return df.join(
        teams.withColumnRenamed("team_id", "current_team_id"), "current_team_id", "left"
    )


def leaderboard(
    star: StarSchema, stat: str, tie_breakers: Sequence[str], top_n: int
) -> DataFrame:
    """Return the ``top_n`` career rows of known players by ``stat``, with player names and current teams.

    Ties are broken by name, then fact key, then ``tie_breakers``, so the result is deterministic.
    """
    sort_order = [
        F.desc_nulls_last(stat),
        *map(F.asc_nulls_last, ["display_first_last", *FACT_KEY, *tie_breakers]),
    ]
    facts = star.facts.selectExpr(*FACT_KEY, stat, *tie_breakers)
    players = star.players.selectExpr(
        "player_id", "display_first_last", "current_team_id"
    )

    top_rows = facts.join(players, "player_id").orderBy(*sort_order).limit(top_n)
    return (
        build_leaderboard(top_rows, star.teams)
        .selectExpr("*", f"{team_label()} AS current_team")
        .orderBy(*sort_order)
    )


def top_scorers(star: StarSchema, top_n: int = 10) -> DataFrame:
    """Return the career points leaderboard."""
    leaders = leaderboard(star, "pts", ["gp", "reb", "ast"], top_n)
    return leaders.selectExpr(
        "player_id", "display_first_last", "current_team", "gp", "pts", "reb", "ast"
    )


def top_games_played(star: StarSchema, top_n: int = 10) -> DataFrame:
    """Return the games played leaderboard, with minutes rounded to one decimal place."""
    leaders = leaderboard(star, "gp", ["pts", "min"], top_n)
    return leaders.selectExpr(
        "player_id",
        "display_first_last",
        "current_team",
        "gp",
        "round(min, 1) AS minutes",
        "pts",
    )


def team_summary(star: StarSchema) -> DataFrame:
    """Aggregate coverage and stats by current team. Players count once per career row, or once if they have none."""
    careers = aggregate(
        star.facts,
        ["player_id"],
        "count(*) AS fact_rows",
        *(f"sum({stat}) AS {stat}" for stat in SUMMED_STATS),
    )
    by_team_id = aggregate(
        star.players.join(careers, "player_id", "left"),
        ["current_team_id"],
        "coalesce(sum(fact_rows), 0) AS covered",
        "count_if(fact_rows IS NULL) AS uncovered",
        *(f"sum({stat}) AS {stat}" for stat in SUMMED_STATS),
    )
    by_label = aggregate(
        build_leaderboard(by_team_id, star.teams),
        [f"{summary_team_label()} AS current_team"],
        "sum(covered + uncovered) AS player_count",
        "sum(covered) AS players_with_career_totals",
        "sum(uncovered) AS players_without_career_totals",
        *(f"sum({stat}) AS {alias}" for stat, alias in SUMMED_STATS.items()),
    )
    return by_label.orderBy(F.desc("player_count"), F.asc_nulls_last("current_team"))


def compute_team_id_distribution(facts: DataFrame, teams: DataFrame) -> DataFrame:
    """Aggregate row counts, games and points by the fact table's ``team_id``."""
    totals = aggregate(
        facts, ["team_id"], "count(*) AS fact_rows", "sum(gp) AS gp", "sum(pts) AS pts"
    )
    labelled = totals.join(teams, "team_id", "left").selectExpr(
        "team_id",
        f"{fact_team_label()} AS team_abbreviation",
        "fact_rows AS career_total_rows",
        "gp AS career_games_played",
        "pts AS career_points",
    )
    return labelled.orderBy(F.desc("career_total_rows"), F.asc_nulls_last("team_id"))


def find_players_without_careers(players: DataFrame, facts: DataFrame) -> DataFrame:
    """Return players with no career rows, ordered by name."""
    player_details = players.selectExpr(
        "player_id", "display_first_last", "current_team_id", "source_season"
    )
    fact_player_ids = facts.selectExpr("player_id").distinct()
    return player_details.join(fact_player_ids, "player_id", "left_anti").orderBy(
        "display_first_last", "player_id"
    )


def build_quality_summary(star: StarSchema) -> DataFrame:
    """Return row, key and coverage counts as ``metric`` and ``value`` pairs."""

    def metric_sql(name: str, expr: str) -> str:
        return f"struct('{name}' AS metric, {expr} AS value)"

    def build_key_metrics(
        table: Table, df: DataFrame, **distinct_metrics: str
    ) -> KeyComparison:
        metric_exprs = {
            "row_count": "own_rows",
            "null_key_rows": "null_key_rows",
            **distinct_metrics,
        }
        metrics = [
            metric_sql(f"{table.name}.{name}", expr)
            for name, expr in metric_exprs.items()
        ]
        return KeyComparison(Keys(df, table.key), None, metrics)

    missing_careers_metric = metric_sql(
        "players_without_career_totals", "unmatched_rows + null_key_rows"
    )
    return compare_keys(
        [
            build_key_metrics(
                PLAYERS, star.players, distinct_player_ids="complete_keys"
            ),
            build_key_metrics(TEAMS, star.teams, distinct_team_ids="complete_keys"),
            build_key_metrics(FACTS, star.facts, distinct_keys="distinct_keys"),
            KeyComparison(
                Keys(star.players, PLAYERS.key),
                Keys(star.facts, PLAYERS.key),
                [missing_careers_metric],
            ),
        ]
    )


def denormalize_careers(star: StarSchema) -> DataFrame:
    """Join known players' career rows with the player, the current team and the team on the fact row."""
    fact_teams = star.teams.selectExpr(
        "team_id", "team_abbreviation AS own_abbreviation"
    )
    joined = build_leaderboard(star.facts.join(star.players, "player_id"), star.teams)
    return lookup_join(joined, fact_teams, ["team_id"]).selectExpr(
        *FACTS.columns,
        "display_first_last",
        "current_team_id",
        f"{team_label()} AS current_team",
        "team_city AS current_team_city",
        "team_name AS current_team_name",
        f"{fact_team_label('own_abbreviation')} AS fact_team",
    )


def deduplicate_careers(facts: DataFrame) -> DataFrame:
    """Return headline stats per player and league, from the all-teams row if present, otherwise summed over teams.

    Career totals never decrease, so duplicate keys are resolved by taking the maximum of each stat.
    """
    deduplicated = aggregate(
        facts.dropna(subset=list(FACT_KEY)),
        FACT_KEY,
        *(f"max({stat}) AS {stat}" for stat in HEADLINE_STATS),
    )
    has_total = "bool_or(team_id = 0)"
    return aggregate(
        deduplicated,
        ["player_id", "league_id"],
        f"IF({has_total}, 'all_teams_row', 'summed_teams') AS basis",
        "count_if(team_id <> 0) AS teams",
        *(
            f"IF({has_total}, sum(IF(team_id = 0, {stat}, NULL)), sum({stat})) AS {stat}"
            for stat in HEADLINE_STATS
        ),
    )


def build_standard_reports(star: StarSchema) -> dict[str, DataFrame]:
    """Build the six reports produced for every load, keyed by report name."""
    return {
        "top_career_scorers": top_scorers(star),
        "top_career_games_played": top_games_played(star),
        "current_team_career_summary": team_summary(star),
        "career_team_id_distribution": compute_team_id_distribution(
            star.facts, star.teams
        ),
        "players_without_career_totals": find_players_without_careers(
            star.players, star.facts
        ),
        "data_quality_summary": build_quality_summary(star),
    }
