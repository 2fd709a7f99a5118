"""Rankings and summaries beyond the standard reports.

Data can be heavily skewed toward one league, team or cohort, so none of these functions sorts a whole
group in a single task. Ranks and medians are computed from counts per distinct value.
"""

from pyspark.sql import DataFrame

from hoopmart.functions.labels import team_label
from hoopmart.model import COUNTING_STATS, FACT_KEY
from hoopmart.operators.frames import (
    aggregate,
    top_n_per_group,
    null_safe_lookup_join,
    melt,
)
from hoopmart.operators.ordered import with_running_sums
from hoopmart.operators.reports import build_leaderboard
from hoopmart.runtime import materialize_as_table


def build_league_leaderboards(
    players: DataFrame, facts: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` career rows of known players per league and counting stat, including ties."""
    matched_facts = facts.join(players, "player_id", "left_semi")
    stat_values = melt(matched_facts, FACT_KEY, COUNTING_STATS).filter(
        "value IS NOT NULL"
    )
    group_key = ["league_id", "stat"]
    value_key = ["league_id", "stat", "value"]

    top_values = top_n_per_group(
        aggregate(stat_values, value_key, "count(*) AS holders"),
        group_key,
        ["value DESC"],
        top_n,
    )
    preceding_count = (
        "sum(holders) OVER (PARTITION BY league_id, stat ORDER BY value DESC) - holders"
    )
    ranked_values = top_values.selectExpr(
        *value_key, f"{preceding_count} + 1 AS place"
    ).filter(f"place <= {top_n}")

    ranked = null_safe_lookup_join(
        melt(facts, FACT_KEY, COUNTING_STATS),
        materialize_as_table(ranked_values),
        value_key,
        "inner",
    )
    return ranked.join(players, "player_id").selectExpr(
        *group_key,
        "int(place) AS place",
        "player_id",
        "team_id",
        "display_first_last",
        "value AS stat_value",
    )


def get_top_scorers_by_team(
    players: DataFrame, teams: DataFrame, facts: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` players by career points on each current team."""
    scorers = players.join(_get_career_points(facts), "player_id")
    top_scorers = top_n_per_group(
        scorers.filter("points IS NOT NULL AND current_team_id IS NOT NULL"),
        ["current_team_id"],
        ["points DESC", "display_first_last", "player_id"],
        top_n,
    )
    return build_leaderboard(top_scorers, teams).selectExpr(
        "current_team_id",
        "place",
        f"{team_label()} AS current_team",
        "player_id",
        "display_first_last",
        "points",
    )


def compute_rates_and_ranks(facts: DataFrame) -> DataFrame:
    """Compute per-game rates and league scoring rank for each career row with games played and non-null points."""
    rates = facts.filter("gp > 0 AND pts IS NOT NULL").selectExpr(
        *FACT_KEY,
        "pts / gp AS points_per_game",
        "reb / gp AS rebounds_per_game",
        "ast / gp AS assists_per_game",
    )
    value_key = ["league_id", "points_per_game"]
    value_counts = aggregate(
        rates, value_key, "count(*) AS holders", "-points_per_game AS best_first"
    )
    ranks = with_running_sums(
        value_counts, ["league_id"], ["best_first"], facts="holders"
    ).selectExpr(
        *value_key,
        "facts_before + 1 AS scoring_rank",
        "scoring_rank / facts_total AS top_share",
    )
    return null_safe_lookup_join(rates, ranks, value_key)


def compute_league_team_totals(players: DataFrame, facts: DataFrame) -> DataFrame:
    """Aggregate known players' career rows at four grains: league and current team, league, team, and overall."""
    has_fg_stats = "fgm IS NOT NULL AND fga IS NOT NULL"
    measures = {
        "fact_rows": "1",
        "games": "gp",
        "points": "pts",
        "made": f"IF({has_fg_stats}, fgm, NULL)",
        "attempted": f"IF({has_fg_stats}, fga, NULL)",
    }
    # Pre-aggregate to one row per player per league, plus one across leagues, to count players without DISTINCT.
    careers = aggregate(
        facts.selectExpr("*", "explode(array(true, false)) AS by_league"),
        ["player_id", "by_league", "IF(by_league, league_id, NULL) AS league_id"],
        *(f"sum({expr}) AS {name}" for name, expr in measures.items()),
    )
    totals = aggregate(
        careers.join(players, "player_id").selectExpr(
            "*", "explode(array(true, false)) AS by_team"
        ),
        [
            "by_league",
            "league_id",
            "by_team",
            "IF(by_team, current_team_id, NULL) AS current_team_id",
        ],
        "count(*) AS player_count",
        *(f"sum({name}) AS {name}" for name in measures),
    )
    return totals.selectExpr(
        "IF(by_league, IF(by_team, 'league_team', 'league'), IF(by_team, 'team', 'all')) AS grain",
        "league_id",
        "current_team_id",
        "fact_rows",
        "player_count",
        "games",
        "points",
        "try_divide(made, attempted) AS fg_pct",
    )


def summarize_debut_cohorts(players: DataFrame, facts: DataFrame) -> DataFrame:
    """Return player counts (all, active, with career totals) and exact median and max points per debut season."""
    value_counts = aggregate(
        players.join(_get_career_points(facts), "player_id", "left"),
        ["from_year", "points"],
        "count(*) AS players",
        "count(points) AS scorers",
        "count_if(roster_status = 1) AS active",
        "count(fact_rows) AS with_totals",
    )
    # The zero-based median positions are (n - 1) DIV 2 and n DIV 2. They fall on either one or two distinct values.
    covers_median = "scorers_before <= scorers_total DIV 2 AND scorers_before + scorers > (scorers_total - 1) DIV 2"
    return aggregate(
        with_running_sums(value_counts, ["from_year"], ["points"], scorers="scorers"),
        ["from_year"],
        "sum(players) AS player_count",
        "sum(active) AS active_players",
        "sum(with_totals) AS players_with_totals",
        f"avg(IF({covers_median}, points, NULL)) AS median_points",
        "max(points) AS max_points",
    )


def _get_career_points(facts: DataFrame) -> DataFrame:
    """Return each player's maximum points in any row, since per-team and duplicate rows overlap the all-teams row."""
    return aggregate(
        facts, ["player_id"], "max(pts) AS points", "count(*) AS fact_rows"
    )
