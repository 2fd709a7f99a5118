"""Generate small versions of all input tables, with far more data quality issues than real data.

All data, including the corrupted text, is synthetic. It is skewed so that one player has about a third of the rows,
timestamps and values often tie, and IDs include the int64 boundary values.
"""

import json
import math
from random import Random

from hoopmart.model import (
    CAREER_SET,
    COUNTING_STATS,
    MEASURES,
    ROSTER_SET,
    SEASON_SET,
    ResultSet,
)
from tests.building import at, make_extract_row, make_payload_row, make_result_set

HOT_PLAYER = 17
PLAYER_IDS = (*range(1, 60), -4, 0, 2**53 + 1, 2**63 - 1, -(2**63))
TEAM_IDS = (0, 0, 0, 1, 2, 3, 4, 9, 2**40, None)
LEAGUES = ("00", "00", "00", "10", "A", "123")
NAMES = (
    *(
        "Ann Lee",
        "ann  lee ",
        "Anne Lee",
        "An Lee",
        "Nan Lee",
        "Ann Lée",
        "Ann Lee\N{COMBINING ACUTE ACCENT}",
    ),
    *("ЖОР", "жар", "a", "b", "😀a", "12"),
)
EDGE_CASE_NUMBERS = (
    *(
        None,
        "",
        " 12 ",
        "\xa012\N{IDEOGRAPHIC SPACE}",
        "12.9",
        "-12.9",
        "+7",
        "007",
        "1.2e1",
        "1E3",
        ".5",
        "5.",
        "-0",
    ),
    *("2147483647.9", "0.99999999999999999999", "9.9e8", "-2147483648", "1e-400"),
    *(
        " ",
        "N/A",
        "1,204",
        "12d",
        "0x1p3",
        "1_0",
        "\x0112",
        "nan",
        "-NaN",
        "inf",
        "-Infinity",
    ),
    *("1e400", "3000000000", "9223372036854775808", "9.3e18", "١٢", "true", ".", "1e"),
)
EDGE_CASE_JSON_NUMBERS = (
    EDGE_CASE_NUMBERS + (True, False, [1], {"a": 1}, 12.5, 1e3, -0.0, 10**30, 1e-7) * 3
)
EDGE_CASE_TEXTS = (None, "", " ", "\tpadded\N{EM SPACE}", "\N{ZERO WIDTH SPACE}kept")
MALFORMED_BODIES = (
    *(None, "", "<html>", "[1]", "null", '"{}"', "{}", " { } "),
    *('{"resultSets": [{"na', '{"resultSets": 3}', '{"a": 1}'),
)


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    return _MessyDataGenerator(seed).tables()


class _MessyDataGenerator(Random):
    def tables(self) -> dict[str, list[dict]]:
        return {
            "teams": [
                {
                    "team_id": team_id,
                    "team_abbreviation": label,
                    "team_city": f"City {team_id}",
                    "team_name": label,
                }
                for team_id, label in {
                    0: None,
                    1: "AAA",
                    2: "AAA",
                    3: None,
                    4: "9",
                    5: "ÄB",
                }.items()
            ],
            "players": [self.stored_player(player_id) for player_id in PLAYER_IDS[3:]],
            "facts": self.with_copies([self.stored_fact() for _ in range(150)]),
            "roster_rows": self.with_copies(self.extract(ROSTER_SET, 70)),
            "career_rows": self.with_copies(self.extract(CAREER_SET, 150)),
            **self.responses(),
            "fetch_attempts": self.with_copies(
                [self.call(attempt_id) for attempt_id in range(400)]
            ),
            "roster_attempts": _MessyDataGenerator(0).roster_calls(),
            "nation": [{"n_nationkey": key} for key in (1, 1, None)],
            "customer": [
                {"c_custkey": key, "c_nationkey": self.choice((1, 2, None))}
                for key in (1, 2, 2, 3, None)
            ],
            "orders": [
                {"o_orderkey": key, "o_custkey": self.choice((1, 2, 8, None))}
                for key in range(9)
            ],
            "lineitem": [
                {
                    "l_orderkey": self.randrange(12),
                    "l_linenumber": self.choice((1, None)),
                }
                for _ in range(30)
            ],
        }

    def sometimes(
        self, probability: float, alternatives: tuple, default: object
    ) -> object:
        return self.choice(alternatives) if self.random() < probability else default

    def player_id(self) -> int:
        return self.sometimes(2 / 3, PLAYER_IDS, HOT_PLAYER)

    def instant(self) -> object:
        return at(self.randrange(40) * 12 + self.choice((0, 0, 0, -1e-6, 1e-6)))

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 4)
        return self.sample(rows, len(rows))

    def stored_player(self, player_id: int) -> dict:
        return {
            "player_id": player_id,
            "display_first_last": self.sometimes(0.05, ("", " "), self.choice(NAMES)),
            "display_last_comma_first": self.choice((None, *NAMES)),
            "roster_status": self.choice((0, 1, 1, 2, None)),
            "from_year": self.choice((2019, 2019, 2020, None)),
            "to_year": self.choice((2019, 2022, None)),
            "current_team_id": self.choice(TEAM_IDS),
            "games_played_flag": self.choice(("Y", "y", "N", "n", " Y", None)),
            "source_season": "2021-22",
        }

    def stored_fact(self) -> dict:
        edge_cases = {
            "int": (None, 0, -3, 2**31 - 1),
            "double": (None, math.nan, math.inf, -math.inf, 0.0, -0.25, 0.45, 1e300),
        }
        return {
            "player_id": self.sometimes(0.05, (None,), self.player_id()),
            "league_id": self.sometimes(0.1, (None, "0"), self.choice(LEAGUES)),
            "team_id": self.choice(TEAM_IDS),
            **{
                name: self.sometimes(0.15, edge_cases[MEASURES[name]], value)
                for name, value in self.measures().items()
            },
        }

    def measures(self) -> dict:
        ratios = {name: self.choice((0.5, 1.0, 0.667)) for name in MEASURES}
        return {
            **ratios,
            **{name: self.randint(1, 4) for name in COUNTING_STATS},
            "min": self.randrange(4000) / 4,
        }

    def row(
        self,
        schema: ResultSet,
        player_id: int,
        dirt: float,
        edge_cases: tuple = EDGE_CASE_NUMBERS,
    ) -> dict:
        defaults = {
            **self.measures(),
            **{name: self.choice(NAMES[:4]) for name in ROSTER_SET.cells},
            **dict.fromkeys(("person_id", "player_id"), player_id),
            **{"rosterstatus": self.randrange(2), "from_year": "2019", "to_year": 2022},
            "team_id": self.choice(TEAM_IDS if schema is ROSTER_SET else TEAM_IDS[:-1]),
            "league_id": self.sometimes(0.2, ("0", " 00", 0), self.choice(LEAGUES)),
            "season_id": self.choice(("2022-23", *(f"19{year}" for year in range(30)))),
        }

        def generate_cell(name: str, cell_type: str) -> object:
            if cell_type == "text":
                return self.sometimes(0.3, EDGE_CASE_TEXTS, defaults[name])
            return self.sometimes(
                dirt * (3 if name in schema.key else 1),
                EDGE_CASE_TEXTS if cell_type == "code" else edge_cases,
                defaults[name],
            )

        return {
            name: generate_cell(name, cell_type)
            for name, cell_type in schema.cells.items()
        }

    def extract(self, schema: ResultSet, num_responses: int) -> list[dict]:
        rows = []
        for payload_seq in self.sample(range(-5, 1000), num_responses):
            requested_id = self.player_id()
            fetched_at = self.instant()
            for row_no in range(1, self.randint(2, 6)):
                returned_id = self.sometimes(
                    1 if schema is ROSTER_SET else 0.2,
                    (self.player_id(),),
                    requested_id,
                )
                cells = self.row(schema, returned_id, dirt=0.025)
                metadata = {
                    "row_no": row_no,
                    "request_key": requested_id,
                    "fetched_at": self.sometimes(0.1, (self.instant(),), fetched_at),
                }
                rows.append(make_extract_row(payload_seq, cells, **metadata))
        return rows

    def drifted_set(
        self, schema: ResultSet, player_ids: list[int], dirt: float
    ) -> dict:
        headers = self.sample(schema.required_headers, len(schema.cells))
        headers = self.sometimes(0.6, (list(schema.required_headers),), headers)
        rows = [
            self.row(schema, player_id, dirt / 10, EDGE_CASE_JSON_NUMBERS)
            for player_id in player_ids
        ]
        result_set = make_result_set(schema, rows, headers)
        for header in self.sometimes(
            0.3, (["Pts"], ["TEAM_ID", "x y", "x y"], ["PLAYERCODE"], [""]), []
        ):
            result_set["headers"].insert(0, header)
            for cells in result_set["rowSet"]:
                cells.insert(
                    0,
                    self.choice(
                        (" a", 5, True, None, 1.5, [1, "b"], {"b": 1, "a": None})
                    ),
                )
        if self.random() < dirt:
            result_set |= self.choice(
                (
                    *(
                        {"headers": invalid}
                        for invalid in (
                            None,
                            "A",
                            [],
                            [1, *headers],
                            [None, *headers],
                            ["NEW", *headers[2:]],
                        )
                    ),
                    *(
                        {"rowSet": invalid}
                        for invalid in (
                            None,
                            {},
                            "[]",
                            [*result_set["rowSet"], None, [1], {"a": 1}, 2, []],
                        )
                    ),
                    *(
                        {"name": invalid, "Name": schema.name}
                        for invalid in (None, 5, f" {schema.name}")
                    ),
                )
            )
        elif self.random() < 0.2:
            result_set["Name"] = result_set.pop("name").upper()
        return result_set

    def body(self, schema: ResultSet, player_ids: list[int], dirt: float) -> str | None:
        target_set = self.drifted_set(schema, player_ids, dirt)
        season_set = self.drifted_set(
            SEASON_SET, player_ids * self.randrange(4), dirt=0.1
        )
        if self.random() < dirt / 2:
            return self.choice(
                (
                    *MALFORMED_BODIES,
                    json.dumps({"resultSets": None, "resultSet": target_set}),
                )
            )
        other_sets = [None, 3, {"name": "ÄRGER", "rowSet": [1, 2]}, season_set]
        envelopes = (
            {"resultSet": target_set},
            {"resultSets": target_set},
            {"resultSet": [target_set, {"name": schema.name}]},
        )
        return json.dumps(
            self.sometimes(
                0.2,
                envelopes,
                {"resultSets": [*other_sets[self.randrange(4) :], target_set]},
            ),
            indent=self.choice((None, 1)),
        )

    def responses(self) -> dict[str, list[dict]]:
        """Generate payloads for one run that is publishable despite its superseded responses, and others that are not."""
        rosters, careers = [], []

        def append_payload(
            table: list[dict],
            body: str | None,
            request_key: int | None,
            season: str,
            league_id: str,
            fetched_at: object,
        ) -> None:
            table.append(
                make_payload_row(
                    len(table) * 7 % 1009,
                    body,
                    request_key,
                    season=season,
                    league_id=league_id,
                    fetched_at=fetched_at,
                )
            )

        for start in range(0, len(PLAYER_IDS) + 3, 3):
            append_payload(
                rosters,
                self.body(ROSTER_SET, list(PLAYER_IDS[start : start + 3]), 0),
                None,
                "2022-23",
                "00",
                self.instant(),
            )
        for requested_id in PLAYER_IDS[2:]:
            append_payload(
                careers,
                self.body(CAREER_SET, [requested_id], 0.5),
                requested_id,
                "2022-23",
                "00",
                at(-1),
            )
            latest_body = self.body(
                CAREER_SET,
                (
                    [1]
                    if requested_id == 3
                    else self.sometimes(0.1, ([],), [requested_id])
                ),
                0,
            )
            append_payload(
                careers,
                self.sometimes(0.1, ("{}",), latest_body),
                requested_id,
                "2022-23",
                "00",
                self.instant(),
            )

        for season, league_id, num_pages, dirt in (
            ("2022-23", "0", 25, 0.3),
            ("it's 9/9", "0+%", 3, 0),
            ("", "00", 1, 0),
            ("none", "1", 0, 0),
        ):
            for _ in range(num_pages):
                player_ids = [self.player_id() for _ in range(self.randrange(5))]
                append_payload(
                    rosters,
                    self.body(ROSTER_SET, player_ids, dirt),
                    None,
                    season,
                    league_id,
                    self.instant(),
                )
            for _ in range(5 * num_pages + 3):
                requested_id = self.player_id()
                body = self.body(
                    CAREER_SET,
                    [self.sometimes(0.2, PLAYER_IDS, requested_id)] * self.randrange(4),
                    0.3,
                )
                for _ in range(self.choice((1, 1, 3))):
                    append_payload(
                        careers, body, requested_id, season, league_id, self.instant()
                    )
        return {"roster_payloads": rosters, "career_payloads": careers}

    def roster_calls(self) -> list[dict]:
        """Generate roster fetch attempts for many small runs, so that some runs pass every pipeline stage."""
        attempts = []
        for run in range(60):
            for page_id in self.sample(range(12), self.choice((1, 1, 1, 2, 7))):
                for status in [
                    self.choice((None, 200, 200, 429, 503)),
                    *self.sometimes(0.2, ([], [403]), [200]),
                ]:
                    player_ids = self.choices(
                        PLAYER_IDS, k=self.choice((0, 1, 1, 1, 1, 12))
                    )
                    page = {
                        "page_id": page_id,
                        "season": f"run {run // 2}",
                        "league_id": "0" * (1 + run % 2),
                    }
                    response = {
                        "http_status": status,
                        "payload": self.body(ROSTER_SET, player_ids, 0.1),
                    }
                    attempts.append(self.call(len(attempts)) | page | response)
        return self.with_copies(attempts)

    def call(self, attempt_id: int) -> dict:
        requested_id = self.player_id()
        return {
            "attempt_id": attempt_id,
            "request_id": self.randrange(3),
            "request_key": requested_id,
            "sent_at": at(attempt_id // 3 / 12),
            "elapsed_ms": self.choice((None, 5, 2**31 - 1)),
            "http_status": self.choice(
                (
                    200,
                    200,
                    200,
                    204,
                    302,
                    600,
                    None,
                    400,
                    403,
                    429,
                    429,
                    500,
                    501,
                    503,
                    599,
                )
            ),
            "retry_after": self.choice(
                (
                    None,
                    "",
                    "0",
                    " 5 ",
                    "2.5",
                    "-1",
                    "1e1",
                    "Mon, 05 Jun 2023 08:00:00 GMT",
                )
            ),
            "payload": self.body(CAREER_SET, [requested_id], 0.4),
        }
