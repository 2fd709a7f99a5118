"""Test jobs against hand-computed results on small synthetic inputs covering nulls, ties and boundary values."""

import json
import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from typing import NamedTuple

import pytest

from hoopmart.cli import discover_jobs
from hoopmart.model import FACTS, ROSTER_SET
from tests.building import (
    INPUT_TABLES,
    at,
    call,
    make_career_body,
    make_extract_row,
    make_payload_row,
    listing,
    player,
    make_result_set,
    make_roster_body,
    totals,
    write_tables,
)
from tests.comparing import bag


class Example(NamedTuple):
    """A job's non-empty input tables and its expected rows after filtering by ``where`` and selecting ``columns``."""

    tables: dict[str, list[dict]]
    expected: list[tuple]
    columns: str = "*"
    where: str = "true"


def make_roster_body_with_overrides(**overrides: object) -> str:
    return json.dumps({"resultSets": [make_result_set(ROSTER_SET, []) | overrides]})


def make_season_row(season_id: str, player_id: int = 1, **overrides: object) -> dict:
    return totals(player_id, season_id=season_id, **overrides)


HEADERS = list(ROSTER_SET.required_headers)
BLANKS = [None] * 11
SECOND = 1 / 3600
MAY_1, MAY_2, MAY_3 = (date(2023, 5, day) for day in (1, 2, 3))

SCHEMA_DRIFT_TABLES = {
    "roster_payloads": [
        make_payload_row(
            1,
            make_roster_body_with_overrides(
                headers=[*HEADERS, "x", "x"],
                rowSet=[[*BLANKS, 1, " a"], [*BLANKS, 1, None]],
            ),
        ),
        make_payload_row(
            2,
            make_roster_body_with_overrides(headers=["x", *HEADERS[1:]], rowSet=[[1]]),
            fetched_at=at(0),
        ),
        make_payload_row(3, make_roster_body_with_overrides(headers=[1])),
        make_payload_row(4, make_roster_body_with_overrides(rowSet=None)),
        make_payload_row(
            5, make_roster_body_with_overrides(rowSet=[BLANKS, None, [], {"a": 1}])
        ),
    ]
}
CAREER_RESPONSE_TABLES = {
    "roster_payloads": [
        make_payload_row(
            1, make_roster_body(*map(listing, (5, 4, 3, 2, 1, 6, 5)), listing("?"))
        )
    ],
    "career_payloads": [
        make_payload_row(1, "<html>", 1, fetched_at=at(9)),
        make_payload_row(2, make_career_body(totals(1)), 1),
        make_payload_row(3, "{}", 2),
        make_payload_row(4, make_career_body(lines=[make_season_row("2020-21")]), 3),
        make_payload_row(
            5,
            make_career_body(
                totals(5),
                totals(9),
                lines=[make_season_row("2019-20"), make_season_row("2021-22")],
            ),
            4,
        ),
        make_payload_row(
            6, make_career_body(totals(6), lines=[make_season_row("2022-23")]), 6
        ),
    ],
}
TEAM_CHANGE_TABLES = {
    "roster_rows": [
        *[make_extract_row(1, listing(1, team_id=7, team_city=" "))] * 2,
        make_extract_row(2, listing(1, team_id=7, team_city="Rare"), fetched_at=at(30)),
        make_extract_row(
            3, listing(1, team_id=7, team_city="usual", team_abbreviation="AB")
        ),
        make_extract_row(4, listing(1, team_id=None)),
        make_extract_row(5, listing(2, team_id=8, team_city="Left")),
        make_extract_row(6, listing(2, team_id=7, team_city=" usual ")),
        make_extract_row(7, listing(2, team_id=9, to_year="soon")),
    ],
    "career_rows": [
        make_extract_row(1, totals(1, pts=50), fetched_at=at(0), request_key=1),
        make_extract_row(2, totals(1, pts=40), fetched_at=at(27), request_key=1),
        *[make_extract_row(3, totals("1.0", league_id="0", pts=None), request_key=3)]
        * 2,
        make_extract_row(4, totals(None, pts="3000000000"), request_key=4),
    ],
    "players": [player(1, current_team_id=0), player(3)],
    "teams": [{"team_id": 0}, {"team_id": 5}],
    "facts": [totals(1, pts=30), totals(1, league_id="0", pts=50)],
}
STORED_TABLES = {
    "teams": [{"team_id": 1, "team_abbreviation": "AB"}],
    "players": [
        player(
            1,
            current_team_id=1,
            from_year=2020,
            to_year=2019,
            games_played_flag="n",
            roster_status=1,
        ),
        player(
            2, current_team_id=1, from_year=2020, to_year=2020, display_first_last="Al"
        ),
        player(
            3, current_team_id=0, from_year=2020, games_played_flag="y", roster_status=1
        ),
        player(4, games_played_flag=" Y"),
    ],
    "facts": [
        totals(1, pts=30, fgm=1, fga=2, fg_pct=0.5009, oreb=1, dreb=1, reb=3),
        *[totals(1, team_id=1, gp=5, pts=15, fgm=1, fga=0, fg_pct=9.0)] * 2,
        totals(2, team_id=1, gp=20, pts=35, fgm=9, ftm=1, fta=4, ft_pct=math.nan),
        totals(9, team_id=None, gp=0, pts=99),
    ],
}
LINKED_ID_TABLES = {
    "career_rows": [
        make_extract_row(payload_seq, totals(returned_id), request_key=requested_id)
        for payload_seq, (requested_id, returned_id) in enumerate(
            [(1, 2), (2, 3), (4, 5), (5, 4), (6, 4), (7, 3), (7, 7)]
        )
    ]
}
FETCH_ATTEMPT_TABLES = {
    "fetch_attempts": [
        *[call(1, 1, 429, retry_after=" 2.5 ", elapsed_ms=10)] * 2,
        call(2, 1, 200, "<html>", elapsed_ms=30),
        call(4, 1, 200, "{}"),
        call(5, 2, 200, '{"a": 1}'),
        call(600, 3, 403),
        call(1200, 4, None),
        call(1800, 5, 429),
    ]
}

EXAMPLES = {
    "select_result_set": Example(
        {
            "roster_payloads": [
                make_payload_row(1, "{}"),
                make_payload_row(2, None),
                make_payload_row(3, '{"resultSet": [1, {"Name": " x"}]}'),
            ],
            "career_payloads": [
                make_payload_row(1, "{}"),
                make_payload_row(2, make_career_body()),
            ],
        },
        [
            ("roster", 1, "no_sets", None, None),
            ("roster", 2, "not_object", None, None),
            ("roster", 3, "not_found", None, (" x",)),
            ("career", 1, "empty", None, None),
            ("career", 2, "found", 2, None),
        ],
    ),
    "check_schema_drift": Example(
        SCHEMA_DRIFT_TABLES,
        [
            ("roster", 1, "unknown_header", "x", "warning"),
            ("roster", 2, "missing_header", "PERSON_ID", "error"),
            ("roster", 3, "bad_headers", None, "error"),
            ("roster", 4, "bad_rowset", None, "error"),
        ],
    ),
    "find_malformed_rows": Example(
        SCHEMA_DRIFT_TABLES,
        [
            (5, 2, "not_a_list", None, 11),
            (5, 3, "wrong_length", 0, 11),
            (5, 4, "not_a_list", None, 11),
        ],
        "payload_seq row_no code cell_count header_count",
    ),
    "header_layout_history": Example(
        SCHEMA_DRIFT_TABLES,
        [
            (1, at(1), at(1), (), ("x",)),
            (1, at(0), at(0), ("PERSON_ID",), ("x",)),
            (2, at(4), at(5), (), ()),
        ],
        "payloads first_seen last_seen missing unknown",
    ),
    "result_set_catalog": Example(
        SCHEMA_DRIFT_TABLES, [("roster", "commonallplayers", 5, 5, 7, 4)]
    ),
    "rescue_unknown_cells": Example(
        SCHEMA_DRIFT_TABLES, [("roster", 1, 1, "x", " a"), ("roster", 1, 2, "x", None)]
    ),
    "stream_drift_alerts": Example(
        SCHEMA_DRIFT_TABLES,
        [
            ("roster", "unknown", "x", 2, at(0), 2, at(1)),
            ("roster", "missing", "PERSON_ID", 1, at(0), 2, at(0)),
        ],
    ),
    "missing_responses": Example(
        CAREER_RESPONSE_TABLES,
        [
            (5, "not_landed", 1),
            (3, "no_rows", 2),
            (2, "empty_object", 3),
            (1, "unsound", 4),
        ],
        "player_id reason place",
    ),
    "season_detail_gaps": Example(
        CAREER_RESPONSE_TABLES, [("2022-23", "00", 4, 2, "2021-22")]
    ),
    "ingest_roster": Example(
        CAREER_RESPONSE_TABLES,
        list(enumerate((5, 4, 3, 2, 1, 6, 5), start=1)),
        "row_no player_id",
    ),
    "ingest_career_totals": Example(
        CAREER_RESPONSE_TABLES,
        [(1, 1), (4, 5), (4, 9), (6, 6)],
        "request_key player_id",
    ),
    "ingest_with_quarantine": Example(
        CAREER_RESPONSE_TABLES, [("2022-23", "00", 6, 2, 3, 1, 1, 1, 1)]
    ),
    "stream_career_ingest": Example(
        CAREER_RESPONSE_TABLES, [("2022-23", "00", MAY_1, 6, 1, 2, 4, 0, 400)]
    ),
    "season_sum_reconciliation": Example(
        {
            "career_payloads": [
                make_payload_row(
                    1,
                    make_career_body(
                        totals(1, gp=20, reb=1),
                        totals(1, team_id=7, gp=9),
                        totals(1, team_id=9),
                        lines=[
                            make_season_row("2020-21", team_id=7, reb=5),
                            make_season_row("2021-22", team_id=8),
                        ],
                    ),
                    1,
                )
            ]
        },
        [(1, 1, "pts", 1, 0, 100, 200), (1, 2, "gp", 1, 7, 9, 10)],
    ),
    "teammate_separation": Example(
        {
            "career_payloads": [
                make_payload_row(
                    payload_seq,
                    make_career_body(
                        lines=[make_season_row(season_id, player_id, team_id=team_id)]
                    ),
                    player_id,
                )
                for payload_seq, (player_id, season_id, team_id) in enumerate(
                    [
                        (1, "a", 7),
                        (2, "a", 7),
                        (2, "b", 7),
                        (3, "b", 7),
                        (4, "a", 8),
                        (4, "a", 0),
                        (1, "a", 0),
                    ]
                )
            ]
        },
        [("00", 1, 1, 0), ("00", 2, 1, 1), ("00", 3, 1, 2), ("00", 4, 1, None)],
    ),
    "compact_landed_payloads": Example(
        {
            "career_payloads": [
                make_payload_row(payload_seq, body, 1)
                for payload_seq, body in enumerate([None, None, "{}", "{ }", "{}"])
            ]
        },
        [(0, at(1), 2), (2, at(2), 1), (3, at(3), 1), (4, at(4), 1)],
        "payload_seq last_fetched_at copies",
    ),
    "fetch_career_totals": Example(
        FETCH_ATTEMPT_TABLES,
        [
            (1, 1, "ok", 3, 200, 4.5, "{}"),
            (2, 2, "ok", 1, 200, 0, '{"a": 1}'),
            (3, 3, "rejected", 1, 403, 0, None),
            (4, 4, "exhausted", 3, None, 3, None),
            (5, 5, "exhausted", 3, None, 3, None),
        ],
    ),
    "fetch_live_service": Example(
        FETCH_ATTEMPT_TABLES
        | {
            "roster_attempts": [
                call(1, 1, 200, make_roster_body(listing(1), listing(2), listing(9))),
                call(2, 1, 200, make_roster_body(), season="empty"),
                call(3, 10, 404, season="lost"),
                call(4, 9, 200, "{}", season="lost"),
            ]
        },
        [
            (
                "2022-23",
                "00",
                1,
                "no_rows",
                None,
                3,
                ("http_429", "bad_body"),
                200,
                "{}",
                0,
            ),
            ("2022-23", "00", 2, "failed", "bad_shape", 1, (), 200, None, None),
            (
                "2022-23",
                "00",
                9,
                "failed",
                "no_response",
                3,
                ("no_response",) * 2,
                None,
                None,
                None,
            ),
            ("empty", "00", None, "roster_empty", *[None] * 6),
            ("lost", "00", None, "roster_fetch", "bad_shape", *[None] * 5),
        ],
    ),
    "summarize_failures": Example(
        FETCH_ATTEMPT_TABLES,
        [
            (2, "bad_shape", 200, 4),
            (3, "rejected", 403, 4),
            (4, "exhausted", None, 4),
            (5, "exhausted", None, 4),
        ],
    ),
    "retry_recovery": Example(
        FETCH_ATTEMPT_TABLES,
        [
            (429, 1, 2, 1, 0, 1),
            (200, 2, 1, 1, 1, 2),
            (200, 3, 1, 0, 0, None),
            (200, 1, 1, 0, 0, None),
        ],
        where="after_status IN (200, 429)",
    ),
    "access_denied_episodes": Example(
        FETCH_ATTEMPT_TABLES,
        [(at(0), at(1 / 3), 5, 2, 2), (at(1 / 2), at(2 / 3), 1, 1, 1)],
    ),
    "stream_fetch_health": Example(
        FETCH_ATTEMPT_TABLES,
        [
            (at(-0.75), 5, 0, 1, 1, 20),
            (at(-0.5), 6, 1, 1, 1, 20),
            (at(-0.25), 7, 1, 2, 1, 20),
            (at(0), 7, 1, 2, 1, 20),
            (at(0.25), 2, 1, 1, 0, None),
            (at(0.5), 1, 0, 1, 0, None),
        ],
    ),
    "coercion_issues": Example(
        TEAM_CHANGE_TABLES,
        [
            ("roster_rows", 7, 1, "TO_YEAR", "not_a_number", "soon"),
            ("career_rows", 4, 1, "PLAYER_ID", "required", None),
            ("career_rows", 4, 1, "PTS", "out_of_range", "3000000000"),
        ],
    ),
    "normalize_career_totals": Example(
        TEAM_CHANGE_TABLES,
        [(1, "00", 50), (1, "00", 40), *[(1, "00", None)] * 2],
        "player_id league_id pts",
    ),
    "flag_key_mismatch": Example(
        TEAM_CHANGE_TABLES,
        [(3, 1, 3, 1, "career endpoint for player_id=3 returned PLAYER_ID=1")] * 2,
    ),
    "column_profile": Example(
        TEAM_CHANGE_TABLES,
        [("pts", 2, 1, 2, 2, 40, 50), ("reb", 5, 0, 0, 0, None, None)],
        where="column_name IN ('pts', 'reb')",
    ),
    "build_team_dimension": Example(
        TEAM_CHANGE_TABLES,
        [(0, None, None, None), (7, "AB", "Rare", None), (8, None, "Left", None)],
    ),
    "stream_team_dimension": Example(
        TEAM_CHANGE_TABLES, [(7, "AB", "Rare", None, 2), (8, None, "Left", None, 0)]
    ),
    "team_attribute_conflicts": Example(
        TEAM_CHANGE_TABLES,
        [(7, "team_city", "Rare", 1, True), (7, "team_city", "usual", 2, False)],
    ),
    "validate_source": Example(
        TEAM_CHANGE_TABLES,
        [
            ("roster_rows", "duplicate_keys", 8, 0, (), 2, ("1", "2")),
            ("career_rows", "null_keys", 5, 1, (5,), 1, ("1|00|0",)),
        ],
    ),
    "duplicate_key_groups": Example(TEAM_CHANGE_TABLES, [(1, "00", 0, 4, 3, 3, 1)]),
    "except_keys": Example(
        TEAM_CHANGE_TABLES,
        [
            ("players", 2, None, None, "missing_in_db"),
            ("players", 3, None, None, "extra_in_db"),
            *(("teams", None, None, team_id, "missing_in_db") for team_id in (7, 8)),
            ("teams", None, None, 5, "extra_in_db"),
            (FACTS.name, 1, "0", 0, "extra_in_db"),
        ],
    ),
    "quality_suite": Example(
        TEAM_CHANGE_TABLES,
        [
            (1, "expected=7, actual=2"),
            (2, "expected=3, actual=2"),
            (3, "expected=4, actual=2"),
            (10, "missing_in_db=1, extra_in_db=1"),
            (11, "missing_in_db=2, extra_in_db=1"),
            (12, "missing_in_db=0, extra_in_db=1"),
        ],
        "check_no detail",
        where="NOT passed",
    ),
    "refresh_diff": Example(
        TEAM_CHANGE_TABLES,
        [
            (1, "current_team_id", "changed", "0", "7"),
            (2, None, "added", None, None),
            (3, None, "removed", None, None),
        ],
    ),
    "upsert_players": Example(
        TEAM_CHANGE_TABLES,
        [(1, 7, "replaced"), (2, 7, "inserted"), (3, None, "kept")],
        "player_id current_team_id action",
    ),
    "upsert_career_totals": Example(
        TEAM_CHANGE_TABLES,
        [("00", 40, "replaced"), ("0", 50, "kept")],
        "league_id pts action",
    ),
    "stream_latest_totals": Example(
        TEAM_CHANGE_TABLES, [(1, 40, at(27), 2)], "player_id pts fetched_at payload_seq"
    ),
    "stream_team_summary": Example(
        TEAM_CHANGE_TABLES, [("UNKNOWN_OR_UNASSIGNED", 1, 40, None, None)]
    ),
    "stream_unanswered_roster": Example(
        TEAM_CHANGE_TABLES, [(1, 1), (2, 1), (5, 2), (6, 2)], "payload_seq player_id"
    ),
    "roster_history": Example(
        TEAM_CHANGE_TABLES,
        [
            (1, 1, 7, at(1), at(4), 2),
            (1, 2, None, at(4), at(30), 1),
            (1, 3, 7, at(30), None, 1),
        ],
        where="player_id = 1",
    ),
    "careers_as_of_team": Example(
        TEAM_CHANGE_TABLES,
        [(1, None, None), (2, None, at(4)), (3, 7, at(3))],
        "payload_seq listed_team_id listed_at",
    ),
    "counter_regressions": Example(
        TEAM_CHANGE_TABLES, [(2, 1, "pts", 1, "00", 0, 50, 40)]
    ),
    "load_distribution_shift": Example(
        TEAM_CHANGE_TABLES,
        [("gp", 2, 1, 0), ("pts", 2, 1, 0.5), ("reb", 0, 0, None)],
        where="stat IN ('gp', 'pts', 'reb')",
    ),
    "arrival_lateness": Example(
        {
            "career_rows": [
                make_extract_row(payload_seq, totals(1), fetched_at=at(hours))
                for payload_seq, hours in enumerate(
                    [48, 48 - SECOND / 2, 24, 24 - SECOND]
                )
            ]
        },
        [(MAY_1, 1, 1, 1, 86_401), (MAY_2, 2, 1, 0, 86_400), (MAY_3, 1, 0, 0, 0)],
    ),
    "player_alias_groups": Example(
        LINKED_ID_TABLES,
        [*((n, 1, 4) for n in (1, 2, 3, 7)), *((n, 4, 3) for n in (4, 5, 6))],
    ),
    "resolve_id_redirects": Example(
        LINKED_ID_TABLES,
        [
            (1, 2, 3, 2, False),
            (2, 3, 3, 1, False),
            *((*redirect, None, None, True) for redirect in [(4, 5), (5, 4), (6, 4)]),
        ],
    ),
    "duplicate_player_candidates": Example(
        {
            "players": [
                player(player_id, display_first_last=name, from_year=year)
                for player_id, (name, year) in enumerate(
                    [
                        ("Al Bo", 1),
                        (" al  BO", 1),
                        ("l Bo", 1),
                        ("Al Bo", 2),
                        *[("Al Bo", None), ("12", 1)] * 2,
                    ]
                )
            ]
        },
        [(0, 1, 1, 0), (0, 2, 1, 1), (1, 2, 1, 1)],
    ),
    "check_constraints": Example(
        STORED_TABLES,
        [
            (FACTS.name, "unknown_team", 1, "00", 0, 1),
            (FACTS.name, "duplicate_key", 1, "00", 1, 2),
            (FACTS.name, "null_key", 9, "00", None, 1),
            (FACTS.name, "unknown_player", 9, "00", None, 1),
            ("players", "unknown_team", 3, None, 0, 1),
        ],
    ),
    "check_any_star_schema": Example(
        {
            "customer": [{"c_custkey": 1}],
            "orders": [{"o_orderkey": 1, "o_custkey": 1}, {"o_orderkey": 2}],
            "lineitem": [{"l_orderkey": 1}] * 2,
        },
        [
            ("lineitem.duplicate_keys", "duplicate_key_groups=1"),
            ("lineitem.null_keys", "null_key_rows=2"),
            ("orders.o_custkey_relationship", "missing_parent_rows=1"),
        ],
        "name detail",
        where="NOT passed",
    ),
    "data_quality_summary": Example(
        STORED_TABLES,
        [
            (f"{FACTS.name}.row_count", 5),
            (f"{FACTS.name}.distinct_keys", 4),
            (f"{FACTS.name}.null_key_rows", 1),
            ("players_without_career_totals", 2),
        ],
        where="metric LIKE '%career%'",
    ),
    "stat_formula_audit": Example(
        STORED_TABLES, [(1, "00", 0, "reb", 3, 2), (2, "00", 1, "ft_pct", "NaN", 0.25)]
    ),
    "aggregate_row_overlap": Example(STORED_TABLES, [(1, "00", 1, 2, 30, 30, True)]),
    "roster_consistency_audit": Example(
        STORED_TABLES,
        [
            (1, "years_reversed"),
            (1, "games_without_flag"),
            (3, "flag_without_games"),
            (3, "active_without_team"),
        ],
        "player_id finding",
    ),
    "stat_leaderboards": Example(
        STORED_TABLES,
        [(1, 2, 35), (2, 1, 30), (3, 1, 15), (3, 1, 15)],
        "place player_id stat_value",
        where="stat = 'pts'",
    ),
    "team_top_scorers": Example(
        STORED_TABLES, [(1, 1, "AB", 2, "Al", 35), (1, 2, "AB", 1, "Player 1", 30)]
    ),
    "career_rates_and_ranks": Example(
        STORED_TABLES,
        [*[(1, 3, 1, 0.25)] * 3, (2, 1.75, 4, 1)],
        "player_id points_per_game scoring_rank top_share",
    ),
    "league_team_rollup": Example(
        STORED_TABLES,
        [
            (*grain, 4, 2, 40, 95, 1.5)
            for grain in [
                ("league_team", "00", 1),
                ("league", "00", None),
                ("team", None, 1),
                ("all", None, None),
            ]
        ],
    ),
    "debut_cohort_summary": Example(
        STORED_TABLES, [(2020, 3, 2, 2, 32.5, 35), (None, 1, 0, 0, None, None)]
    ),
    "consolidated_careers": Example(
        STORED_TABLES,
        [(1, "all_teams_row", 1, 30), (2, "summed_teams", 1, 35)],
        "player_id basis teams pts",
    ),
    "export_career_wide": Example(
        STORED_TABLES,
        [(1, "AB", "UNKNOWN"), *[(1, "AB", "AB")] * 2, (2, "AB", "AB")],
        "player_id current_team fact_team",
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, request):
    """Run the selected jobs concurrently and yield their futures, keyed by job name."""

    def run_job(name: str, input_dir: str) -> Counter:
        example = EXAMPLES[name]
        return bag(
            discover_jobs()[name](spark, input_dir)
            .filter(example.where)
            .select(*example.columns.split())
        )

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    empty_tables = dict.fromkeys(INPUT_TABLES, ())
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            name: pool.submit(
                run_job,
                name,
                write_tables(
                    tmp_path_factory.mktemp(name),
                    **empty_tables | EXAMPLES[name].tables,
                ),
            )
            for name in selected_jobs
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(name, results):
    rows = EXAMPLES[name].expected
    expected = [
        tuple(
            value.timestamp() if isinstance(value, datetime) else value for value in row
        )
        for row in rows
    ]
    assert results[name].result() == Counter(expected)
