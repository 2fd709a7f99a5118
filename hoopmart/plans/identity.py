"""Player identity resolution and teammate graph analysis."""

from pyspark.sql import DataFrame, SparkSession

from hoopmart.model import CAREER_PAYLOADS, PLAYERS, TIME_ORDER
from hoopmart.operators import graphs
from hoopmart.operators.coverage import season_lines
from hoopmart.operators.frames import aggregate, get_latest_per_key, lookup_join
from hoopmart.operators.names import find_similar_names
from hoopmart.plans.extracts import read_careers
from hoopmart.runtime import materialize_as_table
from hoopmart.sources.store import open_tables


def player_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group player aliases by finding the connected components of requested and returned IDs."""
    components_df = graphs.find_connected_components(
        read_careers(spark, data_dir), "request_key", "player_id"
    )
    return components_df.withColumnRenamed("id", "player_id")


def resolve_id_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each currently redirected player ID to the final ID in its chain, unless the chain has a cycle."""
    responses_df = read_careers(spark, data_dir).selectExpr(
        "request_key AS id", "player_id AS next_id", *TIME_ORDER
    )
    redirects_df = (
        get_latest_per_key(responses_df, ["id"], TIME_ORDER)
        .filter("id <> next_id")
        .drop(*TIME_ORDER)
    )
    return graphs.resolve_pointer_chains(redirects_df).withColumnRenamed(
        "id", "request_key"
    )


def teammate_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's shortest teammate distance from the league's lowest player ID; null if unreachable."""
    player_key = ["league_id", "player_id"]
    team_season_key = ["league_id", "season_id", "team_id"]
    season_lines_df = season_lines(
        open_tables(spark, data_dir).read_for_parsing(CAREER_PAYLOADS)
    )
    memberships_df = materialize_as_table(
        season_lines_df.filter("team_id <> 0 AND season_id IS NOT NULL")
        .selectExpr("player_id", *team_season_key)
        .distinct()
    )
    origins_df = aggregate(memberships_df, ["league_id"], "min(player_id) AS player_id")

    team_distances_df = graphs.compute_hop_distances(
        memberships_df, origins_df, player_key, team_season_key
    )
    player_distances_df = aggregate(
        lookup_join(memberships_df, team_distances_df, team_season_key),
        player_key,
        "min(steps) AS steps",
    )
    return lookup_join(
        player_distances_df,
        origins_df.withColumnRenamed("player_id", "origin_id"),
        ["league_id"],
    ).selectExpr(
        *player_key, "origin_id", "IF(player_id = origin_id, 0, steps) AS separation"
    )


def duplicate_player_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of potential duplicate players with the same debut season and similar names."""
    return find_similar_names(open_tables(spark, data_dir).read(PLAYERS))
