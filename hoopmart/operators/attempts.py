"""Analysis of the request attempt log for the career endpoint."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hoopmart.functions.scalars import MICROS_PER_SECOND, time_bucket
from hoopmart.model import CAREER_SET
from hoopmart.operators.fetch import TRANSIENT_STATUSES, Response
from hoopmart.operators.frames import (
    aggregate,
    top_n_per_group,
    get_latest_per_key,
    lookup_join,
)
from hoopmart.operators.ordered import (
    running_last,
    running_sum,
    with_running_aggregates,
)
from hoopmart.operators.payloads import inspect_payloads, parse_payloads
from hoopmart.runtime import materialize

REQUEST_COLUMNS = ("request_id", "request_key")

# HTTP statuses the service returns when it blocks or throttles a client.
DENIED, THROTTLED = 403, 429
BLOCKING_WINDOW_SECONDS = 600
BLOCKING_RATE_THRESHOLD = 0.25

QUARTER_HOUR_SECONDS = 900
HEALTH_METRICS = {
    "attempts": "count(*)",
    "transport_errors": "count_if(http_status IS NULL)",
    "transient_errors": f"count_if(http_status IN {TRANSIENT_STATUSES})",
    "denied": f"count_if(http_status = {DENIED})",
    "timed_attempts": "count(elapsed_ms)",
    "total_elapsed_ms": "sum(elapsed_ms)",
}


def get_recorded_responses(
    attempts: DataFrame,
    max_attempts: int,
    request_columns: Sequence[str] = REQUEST_COLUMNS,
) -> DataFrame:
    """Return one row per request, with its first ``max_attempts`` responses as an ordered ``target`` array."""
    fields = ", ".join(Response._fields)
    first_attempts = _get_first_attempts(
        attempts.selectExpr(*request_columns, "attempt_id", *Response._fields),
        max_attempts,
        request_columns,
    )
    sorted_responses_expr = (
        f"sort_array(collect_set(struct(place, struct({fields}) AS answer)))"
    )
    return aggregate(
        first_attempts, request_columns, f"{sorted_responses_expr}.answer AS target"
    )


def failed_keys(attempts: DataFrame, max_attempts: int) -> DataFrame:
    """Return players whose latest request got no valid payload within ``max_attempts``, with the ``error``."""
    outcome_expr = f"""CASE WHEN http_status IS NULL OR http_status IN {TRANSIENT_STATUSES} THEN NULL
                       WHEN http_status BETWEEN 400 AND 599 THEN 'rejected'
                       WHEN is_object THEN IF(shape_fault IS NULL, 'ok', 'bad_shape') END"""
    non_error_payload_expr = (
        "IF(http_status NOT BETWEEN 400 AND 599, payload, NULL) AS payload"
    )
    classified = inspect_payloads(
        attempts.selectExpr("* EXCEPT (payload)", non_error_payload_expr), CAREER_SET
    ).selectExpr(
        *REQUEST_COLUMNS, "attempt_id", "http_status", f"{outcome_expr} AS verdict"
    )
    terminal_outcome_expr = "min_by(struct(verdict, http_status), place) FILTER (WHERE verdict IS NOT NULL) AS decisive"
    latest = get_latest_per_key(
        aggregate(
            _get_first_attempts(classified, max_attempts),
            REQUEST_COLUMNS,
            terminal_outcome_expr,
        ),
        ["request_key"],
        ["request_id"],
    )
    errors = latest.selectExpr(
        "request_key",
        "coalesce(decisive.verdict, 'exhausted') AS error",
        "decisive.http_status",
    )
    return errors.filter("error <> 'ok'")


def failure_summary(failures: DataFrame, key: str, max_examples: int = 5) -> DataFrame:
    """Return the failures with the lowest keys, each with the total failure count as ``failed_keys``."""
    failures = materialize(failures)
    with_total = failures.withColumn(
        "failed_keys", failures.selectExpr("count(*)").scalar()
    )
    return with_total.orderBy(key).limit(max_examples)


def first_errors(
    failures: DataFrame, per: Sequence[str], key: str, max_examples: int = 5
) -> DataFrame:
    """Count ``failed_requests`` per group and list the lowest keys in ``first_errors`` as ``key: error``."""
    # Counting separately lets Spark apply the per-group limit before the shuffle.
    counts = aggregate(failures, per, "count(*) AS failed_requests")
    messages_expr = f"sort_array(collect_list(struct(place, concat({key}, ': ', error) AS text))).text AS first_errors"
    return counts.join(
        aggregate(
            top_n_per_group(failures, per, [key], max_examples), per, messages_expr
        ),
        list(per),
    )


def find_blocked_periods(attempts: DataFrame) -> DataFrame:
    """Merge consecutive ten-minute windows with at least 25% denied or throttled attempts into blocked periods."""
    bucketed = attempts.selectExpr(
        "attempt_id",
        "request_key",
        f"{time_bucket('sent_at', BLOCKING_WINDOW_SECONDS)} AS slot",
        f"http_status IN ({DENIED}, {THROTTLED}) AS is_refused",
    )
    windows = aggregate(
        bucketed.distinct(),
        ["slot"],
        "count(*) AS attempts",
        "count_if(is_refused) AS refused",
    )
    blocked = with_running_aggregates(
        windows.filter(f"refused >= {BLOCKING_RATE_THRESHOLD} * attempts"),
        [],
        ["slot"],
        slots_before=running_sum("1L"),
        attempts_before=running_sum("attempts"),
        refused_before=running_sum("refused"),
    ).fillna(0)
    # Gaps and islands: consecutive windows share slot - slots_before. Period totals are differences of running sums.
    return aggregate(
        lookup_join(bucketed.filter("is_refused"), blocked, ["slot"], "inner"),
        ["slot - slots_before AS episode"],
        f"timestamp_seconds(min(slot) * {BLOCKING_WINDOW_SECONDS}) AS started_at",
        f"timestamp_seconds((max(slot) + 1) * {BLOCKING_WINDOW_SECONDS}) AS ended_at",
        "max(attempts_before + attempts) - min(attempts_before) AS attempts",
        "max(refused_before + refused) - min(refused_before) AS refused",
        "count(DISTINCT request_key) AS players_hit",
    ).drop("episode")


def compute_retry_recovery(attempts: DataFrame) -> DataFrame:
    """Count ``calls``, subsequent ``retries`` and ``recovered`` retries per HTTP status and attempt number.

    A retry counts as recovered if the fetcher would accept its response: a JSON object with a non-error status.
    """
    accepted_expr = "coalesce(http_status NOT BETWEEN 400 AND 599 AND is_object, false) AS is_accepted"
    distinct_attempts = (
        parse_payloads(attempts)
        .selectExpr(
            *REQUEST_COLUMNS, "attempt_id", "sent_at", "http_status", accepted_expr
        )
        .distinct()
    )
    with_previous = with_running_aggregates(
        distinct_attempts,
        REQUEST_COLUMNS,
        ["attempt_id"],
        before=running_sum("1L"),
        earlier=running_last("struct(http_status, sent_at)"),
    )
    # Each attempt counts once under its own status and once as a retry of the previous attempt.
    stacked = with_previous.selectExpr(
        """stack(2, http_status, coalesce(before, 0) + 1, NULL, NULL,
                 earlier.http_status, before, is_accepted, unix_micros(sent_at) - unix_micros(earlier.sent_at))
           AS (after_status, calls_so_far, has_recovered, gap)"""
    )
    return aggregate(
        stacked.filter("calls_so_far IS NOT NULL"),
        ["after_status", "calls_so_far"],
        "count_if(gap IS NULL) AS calls",
        "count(gap) AS retries",
        "count_if(has_recovered) AS recovered",
        f"avg(gap) / {MICROS_PER_SECOND} AS mean_gap_seconds",
    )


def compute_hourly_health(attempts: DataFrame) -> DataFrame:
    """Compute ``HEALTH_METRICS`` over one-hour windows sliding every UTC quarter hour. Expects deduplicated attempts."""
    quarter_hour_metrics = aggregate(
        attempts,
        [f"{time_bucket('sent_at', QUARTER_HOUR_SECONDS)} AS quarter"],
        *(f"{metric_expr} AS {name}" for name, metric_expr in HEALTH_METRICS.items()),
    )
    return aggregate(
        quarter_hour_metrics.selectExpr(
            "*", "explode(sequence(quarter - 3, quarter)) AS first_quarter"
        ),
        [f"timestamp_seconds(first_quarter * {QUARTER_HOUR_SECONDS}) AS window_start"],
        *(f"sum({name}) AS {name}" for name in HEALTH_METRICS),
    )


def _get_first_attempts(
    attempts: DataFrame,
    max_attempts: int,
    request_columns: Sequence[str] = REQUEST_COLUMNS,
) -> DataFrame:
    """Return each request's first attempts, ranked in ``place``. Duplicates tie, avoiding a deduplication shuffle."""
    rank_expr = f"dense_rank() OVER (PARTITION BY {', '.join(request_columns)} ORDER BY attempt_id) AS place"
    return attempts.selectExpr("*", rank_expr).filter(f"place <= {max_attempts}")
