"""Single-pass parsing of landed responses that records every rejected row and payload.

The output is a *ledger*: one entry per row of each valid payload, plus one entry with a null ``row_no``
for each payload that yields no rows. Accepted rows, rejections and warnings are all filtered from it.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from hoopmart.functions.scalars import text_literal
from hoopmart.model import (
    FACTS,
    PAYLOAD_TIME_ORDER,
    PLAYERS,
    RUN_KEY,
    SOURCE_ORDER,
    ResultSet,
    Table,
)
from hoopmart.operators.conform import cast_and_validate
from hoopmart.operators.frames import get_latest_per_key
from hoopmart.operators.payloads import inspect_payloads, explode_rows

_POSITION_SCHEMA = {"payload_seq": "bigint", "row_no": "int"}
LISTED_PLAYERS = Table(
    "listed_players", {**_POSITION_SCHEMA, "league_id": "string", **PLAYERS.columns}
)
FETCHED_TOTALS = Table(
    "fetched_totals", {**_POSITION_SCHEMA, "request_key": "bigint", **FACTS.columns}
)

_ENTRY_SCHEMA = {
    **dict.fromkeys(RUN_KEY, "string"),
    "endpoint": "string",
    "request_key": "bigint",
    **_POSITION_SCHEMA,
}
ENTRY_COLUMNS = tuple(_ENTRY_SCHEMA)
QUARANTINE = Table(
    "quarantine", {**_ENTRY_SCHEMA, "reason": "string", "detail": "string"}
)
WARNINGS = Table("warnings", {**_ENTRY_SCHEMA, "warning": "string"})

_SHAPE_ERROR_DETAIL = """
    CASE shape_fault
        WHEN 'not_found' THEN concat('not_found: the sets are ', to_json(array_compact(set_names)))
        WHEN 'missing_header' THEN concat('missing_header: ', to_json(missing))
        WHEN 'malformed_row' THEN concat('malformed_row: row ',
            array_position(transform(lengths, length -> length <=> array_size(headers)), false))
        ELSE shape_fault END"""
_WARNING_DETAIL_SQL = """
    CASE WHEN outcome = 'empty' THEN 'the response is an empty object'
         WHEN array_size(unknown) > 0 THEN concat('unknown headers: ', to_json(unknown)) END"""


def filter_by_runs(payloads: DataFrame, runs: Iterable[tuple[str, str]]) -> DataFrame:
    """Filter payloads to a few (season, league) pairs. Unlike a join, this predicate is pushed down to the scan."""
    predicates = (
        f"season = {text_literal(season)} AND league_id = {text_literal(league_id)}"
        for season, league_id in runs
    )
    return payloads.filter(" OR ".join(predicates) or "false")


def filter_by_run(payloads: DataFrame, season: str, league_id: str) -> DataFrame:
    return filter_by_runs(payloads, [(season, league_id)])


def with_run_columns(payloads: DataFrame) -> DataFrame:
    """Rename the league column of landed payloads to match ``RUN_KEY``."""
    return payloads.withColumnRenamed("league_id", "run_league_id")


def get_latest_responses(responses: DataFrame, *columns: str) -> DataFrame:
    """Return the ``payload_seq`` and given columns of the latest response per run and requested player.

    Bodies are too large to sort and shuffle, so parse them before the shuffle and deduplicate the results.
    """
    key_cols = [*RUN_KEY, "request_key"]
    return get_latest_per_key(
        responses.selectExpr(*key_cols, *PAYLOAD_TIME_ORDER, *columns),
        key_cols,
        PAYLOAD_TIME_ORDER,
    )


def read_raw_entries(payloads: DataFrame, result_set: ResultSet) -> DataFrame:
    """Parse payloads into ledger entries with string values, setting ``shape_detail`` for malformed payloads."""
    request_key_expr = (
        "request_key"
        if "request_key" in payloads.columns
        else "bigint(NULL) AS request_key"
    )
    inspected = inspect_payloads(
        with_run_columns(payloads).selectExpr(
            *RUN_KEY, request_key_expr, *PAYLOAD_TIME_ORDER, "payload"
        ),
        result_set,
    ).selectExpr(
        "*",
        f"{_SHAPE_ERROR_DETAIL} AS shape_detail",
        f"{_WARNING_DETAIL_SQL} AS shape_warning",
    )
    passthrough_cols = [
        *RUN_KEY,
        "request_key",
        *PAYLOAD_TIME_ORDER,
        "shape_detail",
        "shape_warning",
    ]
    return explode_rows(inspected, result_set, passthrough_cols, outer=True).selectExpr(
        f"'{result_set.endpoint}' AS endpoint", "*"
    )


def with_shape_errors(responses: DataFrame, result_set: ResultSet) -> DataFrame:
    """Add ``row_count`` to fetched responses. Malformed ones get a ``bad_shape`` error and a ``cause``."""
    inspected = inspect_payloads(
        responses.selectExpr("struct(*) AS fetched", "payload"), result_set
    )
    return inspected.selectExpr(
        *(
            f"fetched.{column}"
            for column in responses.columns
            if column not in ("error", "cause")
        ),
        "coalesce(fetched.error, IF(row_count IS NULL, 'bad_shape', NULL)) AS error",
        f"coalesce(fetched.cause, {_SHAPE_ERROR_DETAIL}) AS cause",
        "row_count",
    )


def read_typed_entries(payloads: DataFrame, result_set: ResultSet) -> DataFrame:
    """Parse landed payloads into a typed, validated ledger.

    Each entry has ``ENTRY_COLUMNS``, ``fetched_at`` and the typed values. For rejected entries, ``reason`` is
    ``unsound_payload`` or ``invalid_row``, and ``detail`` describes the error. ``opens_payload`` flags the
    first entry of each payload, which holds the payload's ``warning``, if any.
    """
    return cast_and_validate(
        read_raw_entries(payloads, result_set), result_set
    ).selectExpr(
        "* EXCEPT (shape_detail, shape_warning, faults)",
        "IF(row_no IS NULL, shape_detail, to_json(faults)) AS detail",
        "IF(detail IS NULL, NULL, IF(row_no IS NULL, 'unsound_payload', 'invalid_row')) AS reason",
        "coalesce(row_no, 1) = 1 AS opens_payload",
        "IF(opens_payload, shape_warning, NULL) AS warning",
    )


def get_accepted_rows(ledger: DataFrame) -> DataFrame:
    """Return the row-level entries that were not rejected."""
    return ledger.filter("row_no IS NOT NULL AND reason IS NULL")


def get_rejected_rows(ledger: DataFrame) -> DataFrame:
    """Return the rejected entries in the ``QUARANTINE`` schema."""
    return ledger.filter("reason IS NOT NULL").selectExpr(*QUARANTINE.columns)


def get_payload_warnings(ledger: DataFrame) -> DataFrame:
    """Return warnings for unknown headers and empty responses in the ``WARNINGS`` schema."""
    warnings = ledger.filter("warning IS NOT NULL").selectExpr(*WARNINGS.columns)
    return warnings.selectExpr("* EXCEPT (row_no)", "int(NULL) AS row_no")


def limit_rows(ledger: DataFrame, max_rows: int) -> DataFrame:
    """Limit the ledger to its first ``max_rows`` rows in source order, keeping all payload-level entries."""
    if max_rows < 0:
        raise ValueError("the number of rows to keep cannot be negative")
    limited_rows = (
        ledger.filter("row_no IS NOT NULL").orderBy(*SOURCE_ORDER).limit(max_rows)
    )
    return ledger.filter("row_no IS NULL").unionByName(limited_rows)
