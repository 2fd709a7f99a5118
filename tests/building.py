"""Helpers for building small input tables. All names, IDs and statistics in the tests are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hoopmart import model
from hoopmart.model import CAREER_SET, ROSTER_SET, SEASON_SET, ResultSet, Table
from hoopmart.plans.quality import ORDER_SCHEMA
from hoopmart.sources.tables import literal_table

INPUT_TABLES = {
    table.name: table
    for table in (
        *model.STAR,
        model.ROSTER_ROWS,
        model.CAREER_ROWS,
        model.ROSTER_PAYLOADS,
        model.CAREER_PAYLOADS,
        model.FETCH_ATTEMPTS,
        model.ROSTER_ATTEMPTS,
        *ORDER_SCHEMA,
    )
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` after midnight UTC on Monday, 2023-05-01."""
    return datetime(2023, 5, 1, tzinfo=UTC) + timedelta(hours=hours)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Append one Parquet file to each named table. ``facts`` aliases the career table; missing values are null."""
    for name, rows in tables.items():
        table = model.FACTS if name == "facts" else INPUT_TABLES[name]
        schema = pa.schema(
            {
                column: _ARROW_TYPES[sql_type]
                for column, sql_type in table.columns.items()
            }
        )
        table_dir = folder / f"{table.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema),
            table_dir / f"{uuid4().hex}.parquet",
        )
    return str(folder)


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema such as ``id bigint, name string``."""
    return literal_table(
        spark,
        Table("rows", dict(column.split() for column in schema.split(", "))),
        rows,
    )


def listing(person_id: object, **cells: object) -> dict:
    return {
        "person_id": person_id,
        "display_first_last": f"Player {person_id}",
        "team_id": 7,
        **cells,
    }


def totals(player_id: object, **cells: object) -> dict:
    return {
        "player_id": player_id,
        "league_id": "00",
        "team_id": 0,
        "gp": 10,
        "pts": 100,
        **cells,
    }


def player(player_id: int, **columns: object) -> dict:
    return {
        "player_id": player_id,
        "display_first_last": f"Player {player_id}",
        "source_season": "2021-22",
        **columns,
    }


def make_result_set(
    result_set: ResultSet, rows: Iterable[dict], headers: Sequence[str] | None = None
) -> dict:
    headers = list(result_set.required_headers if headers is None else headers)
    row_set = [[row.get(header.lower()) for header in headers] for row in rows]
    return {"name": result_set.name, "headers": headers, "rowSet": row_set}


def make_roster_body(*rows: dict) -> str:
    return json.dumps({"resultSets": [make_result_set(ROSTER_SET, rows)]})


def make_career_body(*rows: dict, lines: Iterable[dict] = ()) -> str:
    return json.dumps(
        {
            "resultSets": [
                make_result_set(SEASON_SET, lines),
                make_result_set(CAREER_SET, rows),
            ]
        }
    )


def make_payload_row(
    payload_seq: int,
    payload: str | None,
    request_key: int | None = None,
    **columns: object,
) -> dict:
    """Build a roster or career payload row. ``fetched_at`` defaults to ``payload_seq`` hours after the base time."""
    defaults = {"season": "2022-23", "league_id": "00", "fetched_at": at(payload_seq)}
    return {
        "payload_seq": payload_seq,
        "request_key": request_key,
        "payload": payload,
        **defaults,
        **columns,
    }


def call(
    attempt_id: int,
    key: int,
    http_status: int | None,
    payload: str | None = None,
    **columns: object,
) -> dict:
    """Build an attempt log row sent ``attempt_id`` seconds after the base time. ``key`` is the player or page ID."""
    request = {
        "request_id": key,
        "request_key": key,
        "page_id": key,
        "season": "2022-23",
        "league_id": "00",
    }
    response = {
        "sent_at": at(attempt_id / 3600),
        "http_status": http_status,
        "payload": payload,
    }
    return {"attempt_id": attempt_id, **request, **response, **columns}


def make_extract_row(payload_seq: int, cells: dict, **columns: object) -> dict:
    """Build a roster or career extract row, converting non-null cell values to strings."""
    string_cells = {
        name: None if cell is None else str(cell) for name, cell in cells.items()
    }
    metadata = {
        "payload_seq": payload_seq,
        "row_no": 1,
        "fetched_at": at(payload_seq),
        "request_key": 0,
    }
    return {**metadata, **string_cells, **columns}
