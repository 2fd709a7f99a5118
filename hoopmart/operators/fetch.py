"""Send API requests from Spark tasks, with retries."""

import json
import logging
import random
import re
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hoopmart.runtime import register_module_by_value

register_module_by_value(__name__)

# Retryable HTTP error statuses.
TRANSIENT_STATUSES = (429, 500, 502, 503, 504)

_SECONDS_PATTERN = re.compile(r"[0-9]+(\.[0-9]+)?")
_TRANSIENT_ERRORS = {
    "no_response",
    "bad_body",
    *(f"http_{status}" for status in TRANSIENT_STATUSES),
}
_MAX_EXCERPT_CHARS = 200
_RESULT_SCHEMA = """outcome string, attempts int, http_status int, wait_seconds double, payload string,
                    error string, cause string, retry_errors array<string>, ended double"""


class Response(NamedTuple):
    """The response to a single attempt. ``http_status`` is None if no response was received."""

    http_status: int | None = None
    retry_after: str | None = None
    payload: str | None = None


class FetchResult(NamedTuple):
    """The final result of a request: ``ok`` (with a payload), ``rejected`` or ``exhausted``.

    ``error`` is ``no_response``, ``bad_body`` or a status such as ``http_403``, and ``cause`` holds the
    exception or the start of the response body. ``retry_errors`` lists the errors of all attempts but the last.
    ``wait_seconds`` excludes jitter.
    """

    outcome: str
    attempts: int
    http_status: int | None
    wait_seconds: float
    payload: str | None
    error: str | None
    cause: str | None
    retry_errors: list[str]
    ended: float


# Performs one attempt, given the request target, the 1-based attempt number and the timeout in seconds.
Transport = Callable[[Any, int, float], Response]


@dataclass(frozen=True)
class Clock:
    """Injectable time and sleep functions, so replays and tests can skip real delays.

    A request fails if a single retry delay would exceed ``patience_seconds``, so it does not block other requests.
    """

    now: Callable[[], float] = time.time
    sleep: Callable[[float], None] = time.sleep
    patience_seconds: float = 3600.0


@dataclass(frozen=True)
class FetchPolicy:
    """Concurrency, timeout and retry settings. ``wave_size`` caps the number of requests lost if a run is interrupted."""

    concurrency: int = 8
    timeout_seconds: float = 30.0
    attempts: int = 3
    backoff_seconds: float = 1.0
    jitter_seconds: float = 0.25
    wave_size: int = 100_000

    def __post_init__(self) -> None:
        if min(self.concurrency, self.attempts, self.wave_size) < 1:
            raise ValueError("concurrency, attempts and wave_size must be at least 1")
        if (
            self.timeout_seconds <= 0
            or min(self.backoff_seconds, self.jitter_seconds) < 0
        ):
            raise ValueError(
                "the timeout must be positive, and waits cannot be negative"
            )


def fetch(
    requests: DataFrame, transport: Transport, policy: FetchPolicy, clock: Clock
) -> DataFrame:
    """Send each request and replace its ``target`` with the ``FetchResult`` fields, with ``ended`` as ``fetched_at``.

    Each of the ``policy.concurrency`` tasks sends one request at a time. Every action on the result sends the
    requests again, so write it to a table first.
    """
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    arrow_result_schema = to_arrow_schema(result_schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Responses are much larger than requests, so yield them in small batches.
            for chunk in pa.Table.from_batches([batch]).to_batches(max_chunksize=256):
                results = [
                    fetch_with_retries(
                        request.pop("target"), transport, policy, clock, request
                    )
                    for request in chunk.to_pylist()
                ]
                result_batch = pa.RecordBatch.from_pylist(
                    [result._asdict() for result in results], arrow_result_schema
                )
                yield chunk.drop_columns("target").append_column(
                    "result", result_batch.to_struct_array()
                )

    output_schema = StructType([*requests.drop("target").schema]).add(
        "result", result_schema
    )
    fetched = requests.repartition(policy.concurrency).mapInArrow(
        fetch_partition, output_schema
    )
    return fetched.selectExpr(
        "*", "result.*", "timestamp_seconds(result.ended) AS fetched_at"
    ).drop("result", "ended")


def fetch_with_retries(
    target: Any,
    transport: Transport,
    policy: FetchPolicy,
    clock: Clock,
    log_context: object = "",
) -> FetchResult:
    """Send a request, retrying transient errors up to the attempt limit and logging a warning before each retry."""
    retry_errors, wait_seconds = [], 0.0
    for attempt in count(1):
        response, error, cause = _attempt_request(
            transport, target, attempt, policy.timeout_seconds
        )
        if error not in _TRANSIENT_ERRORS or attempt == policy.attempts:
            break
        if _SECONDS_PATTERN.fullmatch(
            retry_after := (response.retry_after or "").strip()
        ):
            delay, jitter = float(retry_after), 0.0
        else:
            delay = policy.backoff_seconds * 2 ** (attempt - 1)
            jitter = random.random() * policy.jitter_seconds
        if delay > clock.patience_seconds:
            cause = f"the next attempt would have to wait {delay:g} seconds"
            break
        logging.getLogger(__name__).warning(
            "Attempt %d failed with %s, trying again: %s", attempt, error, log_context
        )
        clock.sleep(delay + jitter)
        retry_errors.append(error)
        wait_seconds += delay

    outcome = (
        "ok"
        if error is None
        else "exhausted" if error in _TRANSIENT_ERRORS else "rejected"
    )
    payload = None if error else response.payload
    return FetchResult(
        outcome,
        attempt,
        response.http_status,
        wait_seconds,
        payload,
        error,
        cause,
        retry_errors,
        clock.now(),
    )


def _attempt_request(
    transport: Transport, target: Any, attempt: int, timeout: float
) -> tuple[Response, str | None, str | None]:
    """Make one attempt and return ``(response, error, cause)``. Transport exceptions are reported as ``no_response``."""
    try:
        response = transport(target, attempt, timeout)
    except Exception as exception:
        return Response(), "no_response", repr(exception)
    if response.http_status is None:
        return response, "no_response", "nothing came back"
    if 400 <= response.http_status <= 599:
        error = f"http_{response.http_status}"
    else:
        error = None if _is_json_object(response.payload) else "bad_body"
    return (
        response,
        error,
        error and f"the body begins {(response.payload or '')[:_MAX_EXCERPT_CHARS]!r}",
    )


def _is_json_object(payload: str | None) -> bool:
    try:
        return isinstance(json.loads(payload or ""), dict)
    except (ValueError, RecursionError):
        return False
