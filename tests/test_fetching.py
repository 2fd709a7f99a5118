"""All responses, URLs and headers in these tests are synthetic. No test uses the network."""

import io
import os
from collections import Counter
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark import TaskContext

from hoopmart import cli
from hoopmart.equivalent_sql import equivalent_sql
from hoopmart.errors import FetchError
from hoopmart.model import CAREER_PAYLOADS, ROSTER_PAYLOADS
from hoopmart.operators.fetch import (
    Response,
    Clock,
    FetchPolicy,
    fetch,
    fetch_with_retries,
)
from hoopmart.plans import bulk_loads, fetching
from hoopmart.plans.loads import ingest_full_refresh
from hoopmart.plans.publishing import QUALITY_CHECKS
from hoopmart.plans.reports import top_career_scorers
from hoopmart.sources.services import (
    NO_WAIT_CLOCK,
    HttpService,
    RecordedService,
    play_back,
)
from hoopmart.sources.store import Store
from hoopmart.sources.tables import TableFolder
from tests.building import (
    at,
    call,
    make_career_body,
    frame,
    make_payload_row,
    listing,
    make_roster_body,
    totals,
    write_tables,
)
from tests.comparing import assert_same_rows, run_sql, collect_tuples

OK = Response(200, None, "{}")


def fetch_with_scripted_responses(*responses, policy=FetchPolicy()):
    delays = []
    result = fetch_with_retries(
        [response._asdict() for response in responses],
        play_back,
        policy,
        Clock(sleep=delays.append),
    )
    return result, delays


def make_spy_transport(calls_dir: Path):
    """Return a transport that replays recorded responses and writes one file per call with the response body."""
    calls_dir.mkdir()

    def transport(responses, attempt, timeout_seconds):
        response = play_back(responses, attempt, timeout_seconds)
        (calls_dir / uuid4().hex).write_text(response.payload or "")
        return response

    return transport


def make_recorded_service(spark, pages, careers):
    """Return a service with one recorded response per ``(page or player ID, status, body)`` tuple."""
    target_expr = (
        "array(struct(http_status, string(NULL) AS retry_after, payload)) AS target"
    )
    pages, careers = (
        frame(spark, "id bigint, http_status int, payload string", rows)
        for rows in (pages, careers)
    )
    return RecordedService(
        careers.selectExpr("id AS request_key", target_expr),
        pages.selectExpr(
            "'2022-23' AS season", "'00' AS league_id", "id AS page_id", target_expr
        ),
    )


def fetch_season(spark, service, landing_dir, calls_dir: Path):
    """Fetch the default run and return its fetch status and the non-empty response bodies received."""
    service.transport = make_spy_transport(calls_dir)
    runs_df = frame(spark, "season string, league_id string", [("2022-23", "00")])
    result = fetching.fetch_runs(service, runs_df, TableFolder(spark, landing_dir))
    return result, sorted(
        filter(None, (path.read_text() for path in calls_dir.iterdir()))
    )


@pytest.mark.parametrize(
    ("answers", "outcome", "attempts"),
    [
        ([OK], "ok", 1),
        ([Response(500), Response(), OK], "ok", 3),
        ([Response(200, None, "[]"), Response(200, None, '{"cut'), OK], "ok", 3),
        ([Response(404, None, "{}"), OK], "rejected", 1),
        ([Response(503), Response(403), OK], "rejected", 2),
        ([Response(429), Response(502), Response(504), OK], "exhausted", 3),
    ],
)
def test_responses_determine_fetch_outcome(answers, outcome, attempts):
    result, delays = fetch_with_scripted_responses(*answers)
    assert (result.outcome, result.attempts, len(delays)) == (
        outcome,
        attempts,
        attempts - 1,
    )
    assert result.payload == ("{}" if outcome == "ok" else None)


def test_uses_exponential_backoff_with_jitter_unless_retry_after_specifies_seconds():
    responses = [
        Response(503, "Mon, 05 Jun 2023 08:00:00 GMT"),
        Response(429, " 7.5 "),
        Response(500, "-1"),
        OK,
    ]
    result, delays = fetch_with_scripted_responses(
        *responses, policy=FetchPolicy(attempts=4)
    )
    assert 1 < delays[0] <= 1.25 and delays[1] == 7.5 and 4 < delays[2] <= 4.25
    assert result.wait_seconds == 12.5


def test_logs_each_retry_and_records_failure_cause(caplog):
    result, _ = fetch_with_scripted_responses(
        Response(), Response(200, None, "<html>"), Response(403, None, "blocked")
    )
    assert (result.retry_errors, result.error) == (
        ["no_response", "bad_body"],
        "http_403",
    )
    assert "blocked" in result.cause
    assert [message.split(",")[0] for message in caplog.messages] == [
        "Attempt 1 failed with no_response",
        "Attempt 2 failed with bad_body",
    ]


def test_excessive_retry_after_fails_only_affected_request(spark):
    def transport(target, attempt, timeout_seconds):
        return Response(429, "9" * 20) if target == 0 else OK

    fetched_df = fetch(
        spark.range(3).selectExpr("id", "id AS target"),
        transport,
        FetchPolicy(concurrency=1),
        Clock(),
    )
    assert sorted(collect_tuples(fetched_df.select("id", "attempts", "error"))) == [
        (0, 1, "http_429"),
        (1, 1, None),
        (2, 1, None),
    ]


def test_fetch_policy_rejects_zero_attempts():
    with pytest.raises(ValueError, match="at least 1"):
        FetchPolicy(attempts=0)


def test_transport_exception_is_isolated_and_concurrency_is_bounded(spark):
    def transport(target, attempt, timeout_seconds):
        if target == 3:
            raise TimeoutError
        return Response(200, None, f'{{"timeout": {timeout_seconds}}}')

    requests_df = spark.range(20).selectExpr("id", "id AS target")
    fetched_df = fetch(
        requests_df,
        transport,
        FetchPolicy(concurrency=3, timeout_seconds=5),
        NO_WAIT_CLOCK,
    )
    rows = fetched_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert Counter((row.outcome, row.payload) for row in rows) == {
        ("ok", '{"timeout": 5}'): 19,
        ("exhausted", None): 1,
    }
    assert [row.cause for row in rows if row.error] == ["TimeoutError()"]
    assert len({row.task for row in rows}) == 3


def test_interrupted_fetch_skips_landed_requests_on_restart(
    spark, tmp_path, output, monkeypatch
):
    calls = [
        {
            "attempt_id": n,
            "request_id": n,
            "request_key": 1,
            "sent_at": at(0),
            "http_status": 200,
            "payload": f'{{"n": {n}}}',
        }
        for n in range(12)
    ]
    data_dir = write_tables(tmp_path, fetch_attempts=calls)
    original_append = TableFolder.append
    fetch_kwargs = {
        "policy": FetchPolicy(wave_size=6),
        "transport": make_spy_transport(tmp_path / "calls"),
    }

    def append_then_interrupt(*args):
        original_append(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(TableFolder, "append", append_then_interrupt)
        fetching.fetch_career_totals(spark, data_dir, output, **fetch_kwargs)
    assert 0 < len(list((tmp_path / "calls").iterdir())) < 12

    results_df = fetching.fetch_career_totals(spark, data_dir, output, **fetch_kwargs)
    expected_bodies = sorted(call["payload"] for call in calls)
    assert sorted(row.payload for row in results_df.collect()) == expected_bodies
    assert (
        sorted(path.read_text() for path in (tmp_path / "calls").iterdir())
        == expected_bodies
    )


def test_worker_crash_does_not_duplicate_results(spark, messy):
    def crashing_transport(responses, attempt, timeout_seconds):
        task_context = TaskContext.get()
        if (task_context.partitionId(), task_context.attemptNumber(), attempt) == (
            0,
            0,
            2,
        ):
            os._exit(1)
        return play_back(responses, attempt, timeout_seconds)

    results_df = fetching.fetch_career_totals(
        spark, messy, transport=crashing_transport
    )
    assert_same_rows(
        results_df, run_sql(equivalent_sql(fetching.fetch_career_totals), messy)
    )


def test_resume_fetches_only_missing_or_invalid_payloads(spark, tmp_path, output):
    roster = make_roster_body(listing(1), listing(2), listing(3))
    existing_payloads = [
        make_payload_row(1, make_career_body(totals(1)), 1),
        make_payload_row(2, "<html>", 2),
    ]
    data_dir = write_tables(
        tmp_path,
        roster_payloads=[make_payload_row(1, roster)],
        career_payloads=existing_payloads,
    )
    service = make_recorded_service(
        spark, [], [(1, 200, "never asked for"), (2, 200, "{}"), (3, 403, "denied")]
    )

    def resume(run_name):
        service.transport = make_spy_transport(tmp_path / run_name)
        actions = (
            fetching.resume_career_fetch(spark, data_dir, output, service)
            .orderBy("player_id")
            .collect()
        )
        return [row.action for row in actions], sorted(
            path.read_text() for path in (tmp_path / run_name).iterdir()
        )

    assert resume("first") == (["kept", "refetched", "failed"], ["denied", "{}"])
    assert resume("second") == (["kept", "kept", "failed"], ["denied"])
    payload_seqs = [
        row.payload_seq
        for row in TableFolder(spark, output).read(CAREER_PAYLOADS).collect()
    ]
    assert len(set(payload_seqs) - {1, 2}) == len(payload_seqs) == 3


def test_load_reads_resumed_payloads_alongside_single_file_table(spark, tmp_path):
    tables = {
        "roster_payloads": [make_payload_row(1, make_roster_body(listing(1)))],
        "fetch_attempts": [call(1, 1, 200, "{}")],
    }
    data_dir = write_tables(tmp_path, **tables)
    (part_file,) = Path(
        write_tables(
            tmp_path / "parts", career_payloads=[make_payload_row(1, "<html>", 1)]
        )
    ).glob("*/*")
    (tmp_path / "career_payloads.parquet").write_bytes(part_file.read_bytes())

    assert ingest_full_refresh(spark, data_dir).first().status == "failed"
    assert [
        fetching.resume_career_fetch(spark, data_dir, data_dir).first().action
        for _ in "12"
    ] == ["refetched", "kept"]
    assert ingest_full_refresh(spark, data_dir).first().status == "published"
    assert (tmp_path / "career_payloads.parquet").read_bytes() == part_file.read_bytes()


@pytest.mark.parametrize(
    ("second_page", "message"),
    [
        (
            (200, "{}"),
            "roster_fetch, and 1 requests failed, beginning with 2: bad_shape",
        ),
        (
            (403, "denied"),
            "roster_fetch, and 1 requests failed, beginning with 2: http_403",
        ),
        ((200, make_roster_body(listing(2, to_year="soon"))), "roster_value"),
        ((200, make_roster_body(listing("1.0"))), "roster_duplicate"),
    ],
)
def test_rejected_roster_skips_career_requests_and_is_refetched(
    spark, tmp_path, output, second_page, message
):
    first_page = (1, 200, make_roster_body(listing(1)))
    careers = [(1, 200, "{ }"), (2, 200, "{ }")]
    service = make_recorded_service(spark, [first_page, (2, *second_page)], careers)
    rejected_result, bodies = fetch_season(spark, service, output, tmp_path / "first")
    with pytest.raises(FetchError, match=f"refused as {message}$"):
        fetching.require_all_fetched(rejected_result)
    assert (
        "{ }" not in bodies
        and TableFolder(spark, output).read(ROSTER_PAYLOADS).isEmpty()
    )

    service = make_recorded_service(
        spark, [first_page, (2, 200, make_roster_body(listing(2)))], careers
    )
    fetching.require_all_fetched(
        fetch_season(spark, service, output, tmp_path / "second")[0]
    )
    assert ingest_full_refresh(spark, output).first().loaded_player_count == 2


def test_season_loads_only_after_all_career_requests_succeed(spark, tmp_path, output):
    pages = [(1, 200, make_roster_body(listing(1), listing(2)))]
    first_career = (1, 200, make_career_body(totals(1)))
    failed_result, _ = fetch_season(
        spark,
        make_recorded_service(spark, pages, [first_career, (2, 403, "denied")]),
        output,
        tmp_path / "first",
    )
    with pytest.raises(
        FetchError, match="1 requests failed, beginning with 2: http_403"
    ):
        fetching.require_all_fetched(failed_result)
    assert (
        "denied"
        in TableFolder(spark, output)
        .read(fetching.LANDED_CAREERS)
        .filter("request_key = 2")
        .first()
        .cause
    )
    assert ingest_full_refresh(spark, output).first().status == "failed"

    retry_result, bodies = fetch_season(
        spark,
        make_recorded_service(spark, pages, [first_career, (2, 200, "{}")]),
        output,
        tmp_path / "second",
    )
    fetching.require_all_fetched(retry_result)
    assert bodies == ["{}"] and sorted(
        collect_tuples(retry_result.players.select("request_key", "row_count"))
    ) == [(1, 1), (2, 0)]
    assert collect_tuples(ingest_full_refresh(spark, output)) == [
        ("published", 2, 2, 2, 1, 1, 1, 0)
    ]


def test_failed_refresh_preserves_previous_load_and_does_not_block_other_runs(
    spark, tmp_path, output
):
    def refresh(run_name, second_player_attempt, points):
        pages = [
            call(
                n,
                1,
                200,
                make_roster_body(listing(n), listing(3)),
                season=f"season {n}",
            )
            for n in (1, 2)
        ]
        careers = [
            call(1, 1, 503),
            call(2, 1, 200, make_career_body(totals(1, pts=points))),
            call(3, 3, 200, "{}"),
        ]
        data_dir = write_tables(
            tmp_path / run_name,
            roster_attempts=pages,
            fetch_attempts=[*careers, second_player_attempt],
        )
        return data_dir, sorted(
            collect_tuples(
                fetching.refresh_from_service(
                    spark, data_dir, output, landing_dir=data_dir
                )
            )
        )

    refresh("first", call(4, 2, 200, make_career_body(totals(2, pts=20))), 10)
    data_dir, outcomes = refresh("second", call(4, 2, 404), 11)
    assert outcomes == [
        ("season 1", "00", "published", 3, 0, [], 2, 2, 1),
        ("season 2", "00", "career_fetch", 2, 1, ["2: http_404"], None, None, None),
    ]
    assert [
        top_career_scorers(spark, output, season=f"season {n}").first().pts
        for n in (1, 2)
    ] == [11, 20]
    current_version = Store(spark, output).current()
    assert [row.passed for row in current_version.read(QUALITY_CHECKS).collect()] == [
        True
    ] * 15
    assert collect_tuples(
        current_version.read(bulk_loads.MISSING_BY_RUN).select("season", "player_id")
    ) == [("season 1", 3)]
    assert [
        cli.main(["run", "refresh_from_service", data_dir, f"season=season {n}"])
        for n in (1, 2, 3)
    ] == [0, 1, 1]


def test_cli_fetches_over_http_and_loads(spark, tmp_path, output, monkeypatch):
    requests = pytest.importorskip("requests")
    bodies_by_url = {
        "https://stats.invalid/roster?leagueId=00&season=2022%2F23&isOnlyCurrentSeason=1": make_roster_body(
            listing(17, display_first_last="Zoë"), listing(18)
        ),
        "https://stats.invalid/career?perMode=Totals&playerId=17&leagueId=00": make_career_body(
            totals(17)
        ),
    }

    class ThrottleOnceAdapter(requests.adapters.BaseAdapter):
        calls = 0

        def send(self, request, timeout, **kwargs):
            self.calls += 1
            has_expected_options = (request.headers["Referer"], timeout) == (
                "https://example.invalid/",
                5,
            )
            response = requests.Response()
            response.status_code = (
                403 if not has_expected_options else 429 if self.calls == 1 else 200
            )
            response.headers["Retry-After"] = "0.1"
            response.raw = io.BytesIO(bodies_by_url[request.url].encode())
            return response

    def make_offline_service(*args):
        service = HttpService(*args)
        session = requests.Session()
        session.mount("https://", ThrottleOnceAdapter())
        service.transport.session = session
        return service

    monkeypatch.setattr(cli, "HttpService", make_offline_service)
    landing_dir = str(tmp_path / "landing")
    options = """--season 2022/23 --max-players 1 --timeout-seconds 5 --header Referer=https://example.invalid/
                 --roster-url https://stats.invalid/roster --career-url https://stats.invalid/career"""
    assert cli.main(["load", landing_dir, output, *options.split()]) == 0

    (fetched_row,) = (
        TableFolder(spark, landing_dir).read(fetching.LANDED_CAREERS).collect()
    )
    assert (
        fetched_row.request_key,
        fetched_row.outcome,
        fetched_row.attempts,
        fetched_row.wait_seconds,
    ) == (17, "ok", 2, 0.1)
    assert collect_tuples(
        top_career_scorers(spark, output).select("display_first_last", "pts")
    ) == [("Zoë", 100)]

    refresh_args = [
        "refresh",
        landing_dir,
        str(tmp_path / "runs"),
        *options.replace("--max-players 1", "").split(),
    ]
    assert cli.main([*refresh_args, "--backoff-seconds", "0"]) == 1
    bodies_by_url[
        "https://stats.invalid/career?perMode=Totals&playerId=18&leagueId=00"
    ] = "{}"
    assert cli.main(refresh_args) == 0
