"""Schema definitions for the API's result sets, the landing tables and the star schema."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

DEFAULT_SEASON = "2022-23"
DEFAULT_LEAGUE_ID = "00"

# Responses are numbered in arrival order, which can differ from fetch order.
SOURCE_ORDER = ("payload_seq", "row_no")
TIME_ORDER = ("fetched_at", *SOURCE_ORDER)
PAYLOAD_TIME_ORDER = ("fetched_at", "payload_seq")
TIME_ORDER_SCHEMA = {
    "fetched_at": "timestamp",
    "payload_seq": "bigint",
    "row_no": "int",
}

# A run covers one season of one league. The prefix avoids a collision with league_id in career rows.
RUN_KEY = ("season", "run_league_id")


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that a column's values must exist in a column of the parent table."""

    column: str
    parent: str
    parent_column: str
    nullable: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition: ordered columns with their Spark SQL types, and row constraints.

    ``newest_by`` lists the ordering columns that select the latest row per key in streaming upserts.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    partition_by: tuple[str, ...] = ()
    newest_by: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )


@dataclass(frozen=True)
class ResultSet:
    """The schema of one self-describing table in an API response.

    ``cells`` maps each required header, in lowercase, to the type its values are parsed as: ``bigint``,
    ``int``, ``double``, ``text`` or ``code``. The fields in ``key`` must not be null.
    """

    endpoint: str
    name: str
    cells: dict[str, str]
    key: tuple[str, ...]
    ignored_headers: tuple[str, ...] = ()
    empty_object_is_sound: bool = False

    @property
    def required_headers(self) -> tuple[str, ...]:
        return tuple(column.upper() for column in self.cells)

    @property
    def known_headers(self) -> tuple[str, ...]:
        return self.required_headers + self.ignored_headers


class StarSchema(NamedTuple):
    """DataFrames for the star schema's two dimension tables and its fact table."""

    players: DataFrame
    teams: DataFrame
    facts: DataFrame

    def by_table_name(self) -> dict[str, DataFrame]:
        return {table.name: df for table, df in zip(STAR, self, strict=True)}


# Career measures, in the order the API returns them.
MEASURES = {
    "gp": "int",
    "gs": "int",
    "min": "double",
    "fgm": "int",
    "fga": "int",
    "fg_pct": "double",
    "fg3m": "int",
    "fg3a": "int",
    "fg3_pct": "double",
    "ftm": "int",
    "fta": "int",
    "ft_pct": "double",
    "oreb": "int",
    "dreb": "int",
    "reb": "int",
    "ast": "int",
    "stl": "int",
    "blk": "int",
    "tov": "int",
    "pf": "int",
    "pts": "int",
}
COUNTING_STATS = tuple(name for name, sql_type in MEASURES.items() if sql_type == "int")
HEADLINE_STATS = ("gp", "pts", "reb", "ast")
TEAM_ATTRIBUTES = ("team_abbreviation", "team_city", "team_name")
FACT_KEY = ("player_id", "league_id", "team_id")

# Result set names and headers follow the API's spelling.
ROSTER_SET = ResultSet(
    endpoint="roster",
    name="CommonAllPlayers",
    cells={
        "person_id": "bigint",
        "display_first_last": "text",
        "display_last_comma_first": "text",
        "rosterstatus": "int",
        "from_year": "int",
        "to_year": "int",
        "team_id": "bigint",
        "team_city": "text",
        "team_name": "text",
        "team_abbreviation": "text",
        "games_played_flag": "text",
    },
    key=("person_id",),
    ignored_headers=(
        "PLAYERCODE",
        "PLAYER_SLUG",
        "TEAM_CODE",
        "TEAM_SLUG",
        "OTHERLEAGUE_EXPERIENCE_CH",
    ),
)
CAREER_SET = ResultSet(
    endpoint="career",
    name="CareerTotalsRegularSeason",
    cells={"player_id": "bigint", "league_id": "code", "team_id": "bigint", **MEASURES},
    key=FACT_KEY,
    empty_object_is_sound=True,
)
SEASON_SET = ResultSet(
    endpoint="career",
    name="SeasonTotalsRegularSeason",
    cells={
        "player_id": "bigint",
        "season_id": "text",
        "league_id": "code",
        "team_id": "bigint",
        **MEASURES,
    },
    key=FACT_KEY,
)

TEAMS = Table(
    "teams",
    {"team_id": "bigint", **dict.fromkeys(TEAM_ATTRIBUTES, "string")},
    key=("team_id",),
)
PLAYERS = Table(
    "players",
    {
        "player_id": "bigint",
        "display_first_last": "string",
        "display_last_comma_first": "string",
        "roster_status": "int",
        "from_year": "int",
        "to_year": "int",
        "current_team_id": "bigint",
        "games_played_flag": "string",
        "source_season": "string",
    },
    key=("player_id",),
    required=("display_first_last", "source_season"),
    foreign_keys=(ForeignKey("current_team_id", "teams", "team_id", nullable=True),),
)
FACTS = Table(
    "career_totals_regular_season",
    {"player_id": "bigint", "league_id": "string", "team_id": "bigint", **MEASURES},
    key=FACT_KEY,
    foreign_keys=(
        ForeignKey("player_id", "players", "player_id"),
        ForeignKey("team_id", "teams", "team_id"),
    ),
)
STAR = (PLAYERS, TEAMS, FACTS)

ROSTER_ROWS = Table(
    "roster_rows",
    {
        "payload_seq": "bigint",
        "row_no": "int",
        "fetched_at": "timestamp",
        **dict.fromkeys(ROSTER_SET.cells, "string"),
    },
)
CAREER_ROWS = Table(
    "career_rows",
    {
        "payload_seq": "bigint",
        "row_no": "int",
        "request_key": "bigint",
        "fetched_at": "timestamp",
        **dict.fromkeys(CAREER_SET.cells, "string"),
    },
)
ROSTER_PAYLOADS = Table(
    "roster_payloads",
    {
        "payload_seq": "bigint",
        "season": "string",
        "league_id": "string",
        "fetched_at": "timestamp",
        "payload": "string",
    },
)
CAREER_PAYLOADS = Table(
    "career_payloads",
    {
        "payload_seq": "bigint",
        "request_key": "bigint",
        "season": "string",
        "league_id": "string",
        "fetched_at": "timestamp",
        "payload": "string",
    },
)
FETCH_ATTEMPTS = Table(
    "fetch_attempts",
    {
        "attempt_id": "bigint",
        "request_id": "bigint",
        "request_key": "bigint",
        "sent_at": "timestamp",
        "elapsed_ms": "int",
        "http_status": "int",
        "retry_after": "string",
        "payload": "string",
    },
)
ROSTER_ATTEMPTS = Table(
    "roster_attempts",
    {
        "attempt_id": "bigint",
        "page_id": "bigint",
        "season": "string",
        "league_id": "string",
        "sent_at": "timestamp",
        "elapsed_ms": "int",
        "http_status": "int",
        "retry_after": "string",
        "payload": "string",
    },
)

# The tables that store the raw responses and the weekly extracts of each ingested result set.
ENDPOINTS = ((ROSTER_PAYLOADS, ROSTER_SET), (CAREER_PAYLOADS, CAREER_SET))
EXTRACTS = ((ROSTER_ROWS, ROSTER_SET), (CAREER_ROWS, CAREER_SET))
