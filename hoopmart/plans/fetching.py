"""Jobs that fetch from the service and write its responses to the landing directory."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from hoopmart.errors import FetchError
from hoopmart.model import (
    CAREER_PAYLOADS,
    CAREER_SET,
    DEFAULT_LEAGUE_ID,
    FETCH_ATTEMPTS,
    ROSTER_ATTEMPTS,
    ROSTER_PAYLOADS,
    ROSTER_SET,
    RUN_KEY,
    SOURCE_ORDER,
    Table,
)
from hoopmart.operators import attempts, runs
from hoopmart.operators.coverage import (
    LISTING_KEY,
    LISTING_OUTPUT_EXPRS,
    get_latest_response_outcomes,
    get_listed_players,
)
from hoopmart.operators.fetch import Clock, FetchPolicy, Transport, fetch
from hoopmart.operators.frames import (
    aggregate,
    top_n_per_group,
    get_latest_per_key,
    lookup_join,
    union_by_name,
)
from hoopmart.operators.intake import (
    get_accepted_rows,
    read_typed_entries,
    with_run_columns,
    with_shape_errors,
)
from hoopmart.operators.ordered import with_row_number
from hoopmart.plans.bulk_loads import ISSUES, load_runs
from hoopmart.runtime import (
    run_concurrently,
    split_into_batches,
    materialize,
    materialize_as_table,
    staging,
)
from hoopmart.sources.services import NO_WAIT_CLOCK, RecordedService, Service, play_back
from hoopmart.sources.store import Store, open_tables
from hoopmart.sources.tables import TableFolder, literal_table

log = logging.getLogger(__name__)

DEFAULT_POLICY = FetchPolicy()

RUNS = Table("runs", {"season": "string", "league_id": "string"})
_RUN_KEY = list(RUNS.columns)
_PAGE_KEY = [*_RUN_KEY, "page_id"]

_OUTCOME_COLUMNS = {
    "outcome": "string",
    "attempts": "int",
    "http_status": "int",
    "wait_seconds": "double",
}
_ERROR_COLUMNS = {"error": "string", "cause": "string", "retry_errors": "array<string>"}
_AUDIT_COLUMNS = {**_OUTCOME_COLUMNS, **_ERROR_COLUMNS, "row_count": "int"}
FETCH_RESULTS = Table(
    "fetch_results",
    {
        "request_id": "bigint",
        "request_key": "bigint",
        **_OUTCOME_COLUMNS,
        "payload": "string",
        **_ERROR_COLUMNS,
    },
    key=attempts.REQUEST_COLUMNS,
)
LANDED_ROSTERS = replace(
    ROSTER_PAYLOADS,
    columns={**ROSTER_PAYLOADS.columns, "page_id": "bigint", **_AUDIT_COLUMNS},
)
# Failed career requests are written too, so that a load fails on them instead of silently dropping a player.
LANDED_CAREERS = replace(
    CAREER_PAYLOADS, columns={**CAREER_PAYLOADS.columns, **_AUDIT_COLUMNS}
)
# Rejected rosters are not landed. These two tables record their failed pages and validation issues.
FAILED_PAGES = replace(LANDED_ROSTERS, name="failed_roster_pages")
ROSTER_ISSUES = Table("roster_issues", {**ISSUES.columns, "refused_at": "timestamp"})

# Size of the id range that monotonically_increasing_id reserves for each partition.
_IDS_PER_PARTITION = 1 << 33


class FetchSummary(NamedTuple):
    """The fetch status of a set of runs.

    ``players`` has one row per player on an accepted roster, with the columns of ``LANDED_CAREERS``.
    ``runs`` has each run's roster rejection reason if any (``refusal``), its ``career_calls``, and the number of
    ``failed_requests`` with the ``first_errors``; ``page_error`` is the error of the lowest-numbered failed page.
    """

    runs: DataFrame
    players: DataFrame


def fetch_runs(
    service: Service,
    target_runs: DataFrame,
    landing: TableFolder,
    max_players: int | None = None,
    policy: FetchPolicy = DEFAULT_POLICY,
) -> FetchSummary:
    """Fetch and land the roster of each ``season`` and ``league_id`` in ``target_runs``, then its players' careers.

    A roster is rejected if a page fails (``roster_fetch``), a row is invalid (``roster_value``), a player is
    duplicated (``roster_duplicate``) or it has no rows (``roster_empty``). A rejected roster is not landed and
    triggers no career requests. A rerun requests only the rosters and careers that have no valid response in
    ``landing`` yet. A warning is logged for each run with a rejected roster or failed requests.
    """
    with staging(landing.spark) as stage:
        target_runs = stage(target_runs.selectExpr(*_RUN_KEY).distinct())
        existing_rosters = landing.read_if_present(LANDED_ROSTERS)
        requests = service.roster_requests(
            target_runs.join(
                existing_rosters.selectExpr(*_RUN_KEY).distinct(), _RUN_KEY, "left_anti"
            )
        )
        # Assign payload_seq in page order so that the roster's source order is deterministic across fetches.
        numbered = with_row_number(requests, [], _PAGE_KEY).selectExpr(
            *_PAGE_KEY,
            "target",
            f"{_next_payload_seq(existing_rosters)}L + place - 1 AS payload_seq",
        )
        pages = stage(
            with_shape_errors(
                fetch(numbered, service.transport, policy, service.clock), ROSTER_SET
            )
        )

        roster = stage(
            read_typed_entries(
                union_by_name(
                    [
                        lookup_join(
                            existing_rosters, target_runs, _RUN_KEY, "left_semi"
                        ),
                        pages,
                    ]
                ),
                ROSTER_SET,
            )
        )
        issues = stage(runs.roster_issues(roster))
        rejection_expr = "nullif(replace(verdict, 'roster_shape', 'roster_fetch'), 'published') AS refusal"
        statuses = stage(
            runs.get_run_statuses(roster, issues).selectExpr(
                "season", "run_league_id AS league_id", rejection_expr
            )
        )
        accepted_runs = statuses.filter("refusal IS NULL")
        failed_pages = pages.filter("error IS NOT NULL")
        run_concurrently(
            landing.spark,
            lambda: landing.append(
                LANDED_ROSTERS, lookup_join(pages, accepted_runs, _RUN_KEY, "left_semi")
            ),
            lambda: landing.append(FAILED_PAGES, failed_pages),
            lambda: landing.append(
                ROSTER_ISSUES,
                issues.selectExpr("*", "current_timestamp() AS refused_at"),
            ),
        )

        roster_players = lookup_join(
            get_accepted_rows(roster),
            with_run_columns(accepted_runs),
            RUN_KEY,
            "left_semi",
        )
        if max_players is not None:
            roster_players = top_n_per_group(
                roster_players, RUN_KEY, SOURCE_ORDER, max_players
            )
        roster_players = roster_players.selectExpr(*RUN_KEY, "person_id AS request_key")
        reused, fetched = _fetch_missing_careers(
            roster_players, [landing], landing, service, policy
        )
        landed_careers = landing.read_if_present(LANDED_CAREERS).drop("row_count")
        players = union_by_name(
            [
                fetched,
                landed_careers.join(
                    reused.select("payload_seq", "row_count"), "payload_seq"
                ),
            ]
        )
        report = materialize_as_table(
            _build_fetch_report(target_runs, statuses, failed_pages, players)
        )

    for run in report.filter(
        "refusal IS NOT NULL OR failed_requests > 0"
    ).toLocalIterator():
        log.warning("%s", _format_run_failure(run))
    return FetchSummary(report, players)


def require_all_fetched(summary: FetchSummary) -> None:
    """Raise ``FetchError`` if a roster was rejected or a player has no usable response.

    The message describes the first failed run, including its failed request count and first errors.
    """
    if (
        run := summary.runs.filter("refusal IS NOT NULL OR failed_requests > 0")
        .orderBy(*_RUN_KEY)
        .first()
    ):
        raise FetchError(_format_run_failure(run))


def fetch_live_service(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: str | None = None,
    league_id: str = DEFAULT_LEAGUE_ID,
    service: Service | None = None,
    policy: FetchPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Fetch rosters and careers into ``output_dir``. Return one row per player and one per rejected roster.

    A player's ``outcome`` is ``fetched``, ``no_rows`` or ``failed``; see ``fetch_runs`` for details. Without a
    ``service``, the calls recorded in ``data_dir`` are replayed. Without a ``season``, all recorded runs are fetched.
    """
    landing = TableFolder(spark, output_dir)
    summary = fetch_runs(
        *_resolve_source(spark, data_dir, season, league_id, service, policy),
        landing,
        policy=policy,
    )
    players = summary.players.selectExpr(
        *_RUN_KEY,
        "request_key AS player_id",
        "CASE WHEN row_count > 0 THEN 'fetched' WHEN row_count = 0 THEN 'no_rows' ELSE 'failed' END AS outcome",
        "error",
        "attempts",
        "retry_errors",
        "http_status",
        "IF(error IS NULL, payload, NULL) AS payload",
        "row_count",
    )
    rejected_runs = summary.runs.filter("refusal IS NOT NULL").selectExpr(
        *_RUN_KEY, "refusal AS outcome", "page_error AS error"
    )
    return union_by_name([players, rejected_runs])


def refresh_from_service(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: str | None = None,
    league_id: str = DEFAULT_LEAGUE_ID,
    service: Service | None = None,
    policy: FetchPolicy = DEFAULT_POLICY,
    landing_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Fetch, validate and publish runs, and report whether each was published or at which stage it failed.

    Fetching works as in ``fetch_live_service``. Responses go to ``landing_dir``, which defaults to ``landing``
    in the store. Rerun to resume an incomplete fetch, or pass a new directory to fetch fresh data. A failed run
    keeps its previous load and does not block other runs; with ``strict``, the job then raises at the end. The
    standard reports read a published run by its season and league.
    """
    store = Store(spark, output_dir)
    landing = TableFolder(spark, landing_dir or f"{store.root}/landing")
    fetched_runs = fetch_runs(
        *_resolve_source(spark, data_dir, season, league_id, service, policy),
        landing,
        policy=policy,
    ).runs
    loaded_runs = load_runs(
        landing, store, fetched_runs.filter("refusal IS NULL AND failed_requests = 0")
    )
    results = fetched_runs.join(loaded_runs, _RUN_KEY, "left").selectExpr(
        *_RUN_KEY,
        "coalesce(refusal, verdict, 'career_fetch') AS verdict",
        "career_calls",
        "failed_requests",
        "first_errors",
        "player_count",
        "team_count",
        "fact_count",
    )
    if strict and (
        run := results.filter("verdict <> 'published'").orderBy(*_RUN_KEY).first()
    ):
        errors = "".join(f"; {error}" for error in run.first_errors)
        raise FetchError(
            f"season {run.season} of league {run.league_id} stopped at {run.verdict}{errors}"
        )
    return results


def resume_career_fetch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    service: Service | None = None,
    policy: FetchPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Fetch the careers that are missing or unusable in any run, and return the action taken for each player.

    ``action`` is ``kept``, ``refetched`` or ``failed``. New responses are appended to ``career_payloads`` in
    ``output_dir``. Set it to ``data_dir`` so that the next load reads them along with the existing responses,
    which are unchanged. Without a ``service``, each player's latest request in ``fetch_attempts`` is replayed.
    """
    source = open_tables(spark, data_dir)
    landing = TableFolder(spark, output_dir)
    if landing.path == str(data_dir).rstrip("/"):
        landing = source
    service = service or RecordedService(_read_recorded_careers(source, policy))
    roster_players = get_listed_players(source.read_for_parsing(ROSTER_PAYLOADS))
    reused, fetched = _fetch_missing_careers(
        roster_players, list(dict.fromkeys([source, landing])), landing, service, policy
    )
    action_expr = "IF(row_count IS NULL, 'failed', 'refetched') AS action"
    return union_by_name(
        [
            reused.selectExpr(*LISTING_OUTPUT_EXPRS, "'kept' AS action", "row_count"),
            with_run_columns(fetched).selectExpr(
                *LISTING_OUTPUT_EXPRS, action_expr, "row_count"
            ),
        ]
    )


def fetch_career_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: FetchPolicy = DEFAULT_POLICY,
    transport: Transport = play_back,
    clock: Clock = NO_WAIT_CLOCK,
) -> DataFrame:
    """Replay every request in the call log through the fetcher, using its recorded responses.

    This shows how a retry policy behaves on real traffic. Each result is written once to ``fetch_results``, with
    its errors, and a rerun with the same ``output_dir`` skips requests that already have a result.
    """
    landing = TableFolder(spark, output_dir)
    requests = attempts.get_recorded_responses(
        open_tables(spark, data_dir).read(FETCH_ATTEMPTS), policy.attempts
    )
    pending = requests.join(
        landing.read_if_present(FETCH_RESULTS), list(FETCH_RESULTS.key), "left_anti"
    )
    for batch in split_into_batches(pending, FETCH_RESULTS.key, policy.wave_size):
        landing.append(FETCH_RESULTS, fetch(batch, transport, policy, clock))
    return landing.read_if_present(FETCH_RESULTS).drop(*_ERROR_COLUMNS)


def summarize_failures(
    spark: SparkSession, data_dir: str, policy: FetchPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count players whose latest request failed with a fetch or schema error, with the five lowest ids as examples."""
    calls = open_tables(spark, data_dir).read_for_parsing(FETCH_ATTEMPTS)
    return attempts.failure_summary(
        attempts.failed_keys(calls, policy.attempts), "request_key"
    )


def access_denied_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods when the service blocked or throttled the fetcher, and count the players affected by each."""
    return attempts.find_blocked_periods(
        open_tables(spark, data_dir).read(FETCH_ATTEMPTS)
    )


def retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often retries succeeded after each status, to help tune the attempt limit and backoff."""
    return attempts.compute_retry_recovery(
        open_tables(spark, data_dir).read_for_parsing(FETCH_ATTEMPTS)
    )


def _resolve_source(
    spark: SparkSession,
    data_dir: str,
    season: str | None,
    league_id: str,
    service: Service | None,
    policy: FetchPolicy,
) -> tuple[Service, DataFrame]:
    """Return the service and the runs to fetch. Each defaults to the recording in ``data_dir`` if not specified."""
    recording = TableFolder(spark, data_dir)
    if service is None:
        pages = attempts.get_recorded_responses(
            recording.read(ROSTER_ATTEMPTS), policy.attempts, _PAGE_KEY
        )
        service = RecordedService(_read_recorded_careers(recording, policy), pages)
    if season is None:
        return service, recording.read(ROSTER_ATTEMPTS)
    return service, literal_table(spark, RUNS, [(season, league_id)])


def _read_recorded_careers(recording: TableFolder, policy: FetchPolicy) -> DataFrame:
    requests = attempts.get_recorded_responses(
        recording.read(FETCH_ATTEMPTS), policy.attempts
    )
    return get_latest_per_key(requests, ["request_key"], ["request_id"])


def _fetch_missing_careers(
    players: DataFrame,
    folders: Sequence[TableFolder],
    landing: TableFolder,
    service: Service,
    policy: FetchPolicy,
) -> tuple[DataFrame, DataFrame]:
    """Fetch and land careers for the ``players`` whose latest response in ``folders`` is missing or unusable.

    Returns the ``payload_seq`` and ``row_count`` of each player who already had a usable response, and the
    newly landed rows.
    """
    existing_payloads = union_by_name(
        folder.read_if_present(CAREER_PAYLOADS) for folder in folders
    )
    latest_responses = get_latest_response_outcomes(existing_payloads).selectExpr(
        *LISTING_KEY, "payload_seq", "row_count"
    )
    player_statuses, first_seq = run_concurrently(
        landing.spark,
        lambda: materialize(
            players.selectExpr(*LISTING_KEY).join(
                latest_responses, list(LISTING_KEY), "left"
            )
        ),
        lambda: _next_payload_seq(existing_payloads),
    )

    pending = player_statuses.filter("row_count IS NULL").selectExpr(
        "season", "run_league_id AS league_id", "request_key"
    )
    for batch_index, batch in enumerate(
        split_into_batches(
            service.career_requests(pending), pending.columns, policy.wave_size
        )
    ):
        seq_offset = first_seq + batch_index * policy.concurrency * _IDS_PER_PARTITION
        responses = with_shape_errors(
            fetch(batch, service.transport, policy, service.clock), CAREER_SET
        )
        numbered = responses.selectExpr(
            f"{seq_offset}L + monotonically_increasing_id() AS payload_seq", "*"
        )
        landing.append(LANDED_CAREERS, numbered)
        log.info(
            "Landed wave %d of career responses in %s", batch_index + 1, landing.path
        )
    fetched = landing.read_if_present(LANDED_CAREERS).filter(
        f"payload_seq >= {first_seq}"
    )
    return player_statuses.filter("row_count IS NOT NULL"), fetched


def _build_fetch_report(
    target_runs: DataFrame,
    statuses: DataFrame,
    failed_pages: DataFrame,
    players: DataFrame,
) -> DataFrame:
    requests = union_by_name(
        [
            failed_pages.selectExpr(*_RUN_KEY, "page_id AS id", "error", "page_id"),
            players.selectExpr(*_RUN_KEY, "request_key AS id", "error", "attempts"),
        ]
    )
    # A run for which the service has no pages has no status row, so report its roster as empty.
    totals = aggregate(
        union_by_name(
            [target_runs, statuses.selectExpr("*", "true AS is_judged"), requests]
        ),
        _RUN_KEY,
        "IF(count(is_judged) = 0, 'roster_empty', max(refusal)) AS refusal",
        "coalesce(sum(attempts), 0) AS career_calls",
        "min_by(error, page_id) AS page_error",
    )
    failures = attempts.first_errors(
        requests.filter("error IS NOT NULL"), _RUN_KEY, "id"
    )
    return totals.join(failures, _RUN_KEY, "left").selectExpr(
        *totals.columns,
        "coalesce(failed_requests, 0) AS failed_requests",
        "coalesce(first_errors, array()) AS first_errors",
    )


def _format_run_failure(run: Row) -> str:
    reasons = [f"the roster was refused as {run.refusal}"] if run.refusal else []
    if run.failed_requests:
        reasons.append(
            f"{run.failed_requests} requests failed, beginning with {'; '.join(run.first_errors)}"
        )
    return f"season {run.season} of league {run.league_id}: {', and '.join(reasons)}"


def _next_payload_seq(payloads: DataFrame) -> int:
    return payloads.selectExpr("coalesce(max(payload_seq), 0) + 1").first()[0]
