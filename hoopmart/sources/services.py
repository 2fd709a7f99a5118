"""Clients for the statistics service: live HTTP and replay of recorded responses."""

import math
from collections.abc import Mapping
from functools import cached_property
from importlib import import_module
from importlib.util import find_spec
from typing import Any, Protocol

from pyspark.sql import DataFrame

from hoopmart.functions.scalars import text_literal
from hoopmart.operators.fetch import Response, Clock, Transport
from hoopmart.operators.frames import lookup_join
from hoopmart.runtime import register_module_by_value

register_module_by_value(__name__)

# Query string templates for the two endpoints.
ROSTER_QUERY = "?leagueId=%s&season=%s&isOnlyCurrentSeason=1"
CAREER_QUERY = "?perMode=Totals&playerId=%d&leagueId=%s"


class Service(Protocol):
    """Builds request rows, each with a ``target`` to pass to the service's ``transport``."""

    transport: Transport
    clock: Clock

    def roster_requests(self, runs_df: DataFrame) -> DataFrame:
        """Build one request per roster page, with its ``page_id``, for each ``season`` and ``league_id``."""

    def career_requests(self, players_df: DataFrame) -> DataFrame:
        """Build one request per row from its ``request_key`` and ``league_id``."""


class HttpTransport:
    """Sends HTTP GET requests. Each task gets its own copy and reuses its connection across requests."""

    def __init__(self, headers: Mapping[str, str]) -> None:
        self._headers = {"Accept": "application/json", **headers}

    @cached_property
    def session(self) -> Any:
        return import_module("requests").Session()

    def __call__(self, url: str, attempt: int, timeout_seconds: float) -> Response:
        response = self.session.get(url, headers=self._headers, timeout=timeout_seconds)
        body = response.content.decode("utf-8-sig", errors="replace")
        return Response(response.status_code, response.headers.get("Retry-After"), body)


def play_back(
    answers: list[dict] | None, attempt: int, timeout_seconds: float
) -> Response:
    """Return the recorded response for an attempt, or an empty ``Response`` if the recording is exhausted."""
    return (
        Response(**answers[attempt - 1])
        if answers and attempt <= len(answers)
        else Response()
    )


NO_WAIT_CLOCK = Clock(sleep=lambda seconds: None, patience_seconds=math.inf)


class HttpService:
    """Client for the live service. ``headers`` holds any headers the provider requires, sent with every request."""

    clock = Clock()

    def __init__(
        self, roster_url: str, career_url: str, headers: Mapping[str, str] | None = None
    ) -> None:
        if find_spec("requests") is None:
            raise ModuleNotFoundError(
                "fetching over HTTP needs the requests package, on the executors too"
            )
        self.roster_url = roster_url
        self.career_url = career_url
        self.transport = HttpTransport(headers or {})

    def roster_requests(self, runs_df: DataFrame) -> DataFrame:
        query = f"format_string('{ROSTER_QUERY}', url_encode(league_id), url_encode(season))"
        return runs_df.selectExpr(
            "*",
            "1L AS page_id",
            f"concat({text_literal(self.roster_url)}, {query}) AS target",
        )

    def career_requests(self, players_df: DataFrame) -> DataFrame:
        query = f"format_string('{CAREER_QUERY}', request_key, url_encode(league_id))"
        return players_df.selectExpr(
            "*", f"concat({text_literal(self.career_url)}, {query}) AS target"
        )


class RecordedService:
    """Replays recorded responses, so a fetch can run without network access or delays.

    ``careers_df`` has one row per ``request_key``, and ``roster_pages_df`` one per ``page_id``, ``season`` and
    ``league_id``. In both, ``target`` lists the responses in attempt order. Responses are distributed to tasks
    through a join, so a recording can be as large as any table.
    """

    transport = staticmethod(play_back)
    clock = NO_WAIT_CLOCK

    def __init__(
        self, careers_df: DataFrame, roster_pages_df: DataFrame | None = None
    ) -> None:
        self._careers = careers_df.selectExpr("request_key", "target")
        self._roster_pages = roster_pages_df

    def roster_requests(self, runs_df: DataFrame) -> DataFrame:
        if self._roster_pages is None:
            raise ValueError("this recording holds no roster")
        return self._roster_pages.join(runs_df, ["season", "league_id"], "left_semi")

    def career_requests(self, players_df: DataFrame) -> DataFrame:
        return lookup_join(players_df, self._careers, ["request_key"])
