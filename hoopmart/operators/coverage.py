"""Roster coverage and internal consistency checks for landed career responses."""

from pyspark.sql import DataFrame

from hoopmart.functions.scalars import struct_of
from hoopmart.model import (
    CAREER_SET,
    HEADLINE_STATS,
    ROSTER_SET,
    RUN_KEY,
    SEASON_SET,
    SOURCE_ORDER,
)
from hoopmart.operators.conform import cast_and_validate
from hoopmart.operators.frames import aggregate
from hoopmart.operators.intake import get_latest_responses, with_run_columns
from hoopmart.operators.ordered import with_row_number
from hoopmart.operators.payloads import (
    inspect_payloads,
    open_additional_result_set,
    extract_typed_rows,
    explode_rows,
)
from hoopmart.runtime import repartition_if_small

LISTING_KEY = (*RUN_KEY, "request_key")
LISTING_OUTPUT_EXPRS = (
    "season",
    "run_league_id AS league_id",
    "request_key AS player_id",
)


def get_listed_players(roster_payloads: DataFrame) -> DataFrame:
    """Return each run's players as ``request_key``, with the source position of their first valid roster row."""
    roster_rows = extract_typed_rows(
        inspect_payloads(with_run_columns(roster_payloads), ROSTER_SET),
        ROSTER_SET,
        [*RUN_KEY, "payload_seq"],
    )
    first_rows = aggregate(
        roster_rows,
        [*RUN_KEY, "person_id AS request_key"],
        f"min({struct_of(SOURCE_ORDER)}) AS first_row",
    )
    return first_rows.selectExpr(*LISTING_KEY, "first_row.*")


def get_latest_response_outcomes(career_payloads: DataFrame) -> DataFrame:
    """Return ``payload_seq``, ``outcome`` and ``row_count`` of the latest career payload per run and requested player."""
    return get_latest_responses(
        inspect_payloads(
            repartition_if_small(with_run_columns(career_payloads)), CAREER_SET
        ),
        "outcome",
        "row_count",
    )


def find_players_without_rows(
    roster_payloads: DataFrame, career_payloads: DataFrame
) -> DataFrame:
    """Return listed players whose own request returned no rows, with the reason, numbered in roster order per run."""
    responses = get_latest_response_outcomes(career_payloads).selectExpr(
        *LISTING_KEY, "outcome", "row_count"
    )
    players_without_rows = (
        get_listed_players(roster_payloads)
        .join(responses, list(LISTING_KEY), "left")
        .filter("coalesce(row_count, 0) = 0")
    )
    reason_expr = """CASE WHEN outcome IS NULL THEN 'not_landed'
                     WHEN row_count IS NULL THEN 'unsound'
                     WHEN outcome = 'empty' THEN 'empty_object'
                     ELSE 'no_rows' END"""
    return with_row_number(players_without_rows, RUN_KEY, SOURCE_ORDER).selectExpr(
        *LISTING_OUTPUT_EXPRS, f"{reason_expr} AS reason", "place"
    )


def find_players_missing_season(
    roster_payloads: DataFrame, career_payloads: DataFrame
) -> DataFrame:
    """Return listed players whose latest response has career totals but no row for the run's season."""
    payload_keys = [*LISTING_KEY, "payload_seq"]
    with_totals = inspect_payloads(
        repartition_if_small(with_run_columns(career_payloads)), CAREER_SET
    ).filter("array_size(lengths) > 0")
    season_sets = open_additional_result_set(with_totals, SEASON_SET, payload_keys)
    season_summary = aggregate(
        cast_and_validate(
            explode_rows(season_sets, SEASON_SET, payload_keys, outer=True), SEASON_SET
        ),
        payload_keys,
        "int(count_if(faults IS NULL)) AS season_lines",
        "max(IF(faults IS NULL, season_id, NULL)) AS latest_season",
        "count_if(faults IS NULL AND season_id = season) AS lines_of_run",
    )
    latest_responses = get_latest_responses(with_run_columns(career_payloads)).join(
        get_listed_players(roster_payloads), list(LISTING_KEY), "left_semi"
    )
    missing_season = season_summary.filter("lines_of_run = 0").join(
        latest_responses.selectExpr(*payload_keys), payload_keys
    )
    return missing_season.selectExpr(
        *LISTING_OUTPUT_EXPRS, "season_lines", "latest_season"
    )


def season_lines(career_payloads: DataFrame) -> DataFrame:
    """Return the valid per-season rows from all well-formed career payloads."""
    season_sets = open_additional_result_set(
        inspect_payloads(career_payloads, CAREER_SET), SEASON_SET, ["payload_seq"]
    )
    return extract_typed_rows(season_sets, SEASON_SET, ["payload_seq"])


def find_season_sum_mismatches(career_payloads: DataFrame) -> DataFrame:
    """Return career totals that differ from the sum of the season rows in the same payload.

    Totals for team 0 are compared with all of the player's season rows in the league; other totals only with
    that team's rows. Windows are partitioned by payload, so no window partition is larger than one input row.
    """
    result_set_columns = "wanted, headers, shape_fault"
    careers = inspect_payloads(career_payloads, CAREER_SET)
    both_sets = open_additional_result_set(
        careers,
        SEASON_SET,
        ["payload_seq", f"struct(false AS is_line, {result_set_columns}) AS totals"],
    )
    exploded_sets = both_sets.selectExpr(
        "payload_seq",
        f"inline(IF(row_count > 0, array(totals, struct(true AS is_line, {result_set_columns})), NULL))",
    )
    typed = extract_typed_rows(exploded_sets, CAREER_SET, ["payload_seq", "is_line"])

    def build_season_sum_expr(stat: str, partition_columns: str) -> str:
        window = f"OVER (PARTITION BY payload_seq, {partition_columns})"
        return f"IF(bool_or(is_line AND {stat} IS NULL) {window}, NULL, sum(IF(is_line, {stat}, NULL)) {window})"

    with_season_sums = typed.selectExpr(
        "*",
        *(
            f"""IF(team_id = 0, {build_season_sum_expr(stat, "player_id, league_id")},
                   {build_season_sum_expr(stat, "player_id, league_id, team_id")}) AS {stat}_of_lines"""
            for stat in HEADLINE_STATS
        ),
    )
    stack_args = ", ".join(
        f"'{stat}', {stat}, {stat}_of_lines" for stat in HEADLINE_STATS
    )
    compared = with_season_sums.filter("NOT is_line").selectExpr(
        "*",
        f"stack({len(HEADLINE_STATS)}, {stack_args}) AS (stat, career_value, season_sum)",
    )
    return compared.filter("career_value <> season_sum").selectExpr(
        *SOURCE_ORDER, "stat", "player_id", "team_id", "career_value", "season_sum"
    )
