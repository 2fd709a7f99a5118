import json
from collections import Counter

from hoopmart.model import CAREER_PAYLOADS, ROSTER_ROWS, ResultSet
from hoopmart.operators.intake import QUARANTINE, filter_by_run
from hoopmart.operators.payloads import inspect_payloads, extract_typed_rows
from hoopmart.plans.bulk_loads import ingest_career_totals
from hoopmart.plans.extracts import build_extracts, normalize_career_totals
from hoopmart.plans.responses import account_for_roster_files
from hoopmart.sources.store import Store
from hoopmart.sources.tables import TableFolder
from tests.building import (
    frame,
    make_payload_row,
    listing,
    make_roster_body,
    write_tables,
)
from tests.comparing import bag, collect_tuples

SCORES = ResultSet(
    "scores", "Scores", {"id": "bigint", "score": "int", "note": "text"}, key=("id",)
)
HEADERS = ["ID", "SCORE", "NOTE"]


def scores(**overrides):
    return {"name": "Scores", "headers": HEADERS, "rowSet": [[1, 2, "a"]], **overrides}


def inspect_bodies(spark, bodies):
    payloads = [
        body if body is None or isinstance(body, str) else json.dumps(body)
        for body in bodies
    ]
    return inspect_payloads(
        frame(spark, "n int, payload string", enumerate(payloads)), SCORES
    )


def test_classifies_payload_structure_errors(spark):
    # The malformed payloads are synthetic.
    cases = [
        ({"resultSets": [scores()]}, None),
        ({"resultSets": scores()}, None),
        ({"resultSet": scores(name="sCORES", rowSet=[])}, None),
        (
            {
                "resultSets": [
                    3,
                    None,
                    {"Name": "Scores", "headers": HEADERS, "rowSet": []},
                    scores(headers=1),
                ]
            },
            None,
        ),
        *(
            (body, "not_object")
            for body in (
                None,
                "",
                "[]",
                '"{}"',
                '{"resultSets": [',
                "<html>",
                "{'a': 1}",
            )
        ),
        ({}, "no_sets"),
        ({"resultSets": None, "resultSet": scores()}, "no_sets"),
        ({"resultSets": json.dumps([scores()])}, "no_sets"),
        ({"resultSets": [scores(name="Scores ")]}, "not_found"),
        ({"resultSets": [scores(name=None, Name="Scores")]}, "not_found"),
        *(
            ({"resultSet": scores(headers=invalid)}, "bad_headers")
            for invalid in ("ID", [*HEADERS, 1], [*HEADERS, None])
        ),
        *(
            ({"resultSet": scores(headers=invalid)}, "missing_header")
            for invalid in ([], ["id", "SCORE", "NOTE"])
        ),
        *(
            ({"resultSet": scores(rowSet=invalid)}, "bad_rowset")
            for invalid in (None, "[]", {})
        ),
        *(
            ({"resultSet": scores(rowSet=[invalid])}, "malformed_row")
            for invalid in ([1, 2], None, {"ID": 1}, "[1,2,3]")
        ),
    ]
    faults_df = (
        inspect_bodies(spark, [body for body, _ in cases])
        .orderBy("n")
        .select("shape_fault")
    )
    assert collect_tuples(faults_df) == [(fault,) for _, fault in cases]


def test_maps_columns_by_header_name_using_last_duplicate(spark):
    body = {
        "resultSet": scores(
            headers=["SCORE", "NOTE", "NEW", "ID", "SCORE"],
            rowSet=[["x", " a ", 0, 7, 9]],
        )
    }
    assert collect_tuples(
        extract_typed_rows(inspect_bodies(spark, [body]), SCORES, [])
    ) == [(1, 7, 9, "a")]


def test_casts_values_according_to_json_type(spark):
    values = [True, False, 12.9, "12", None, "true", [1], {"a": 1}]
    body = {"resultSet": scores(rowSet=[[2**53 + 1, value, 5] for value in values])}
    expected = [
        (row_no, 2**53 + 1, score, "5")
        for row_no, score in enumerate([1, 0, 12, 12, None], start=1)
    ]
    assert (
        collect_tuples(extract_typed_rows(inspect_bodies(spark, [body]), SCORES, []))
        == expected
    )


def test_normalized_extracts_match_direct_ingestion_for_same_run(spark, messy, output):
    build_extracts(spark, messy, output, "2022-23", "0")
    run_payloads_df = filter_by_run(
        TableFolder(spark, messy).read(CAREER_PAYLOADS), "2022-23", "0"
    )
    expected_df = ingest_career_totals(spark, messy).join(
        run_payloads_df, "payload_seq", "left_semi"
    )
    assert bag(normalize_career_totals(spark, output)) == bag(expected_df) != Counter()


def test_build_extracts_filters_by_run_and_quarantines_malformed_payloads(
    spark, tmp_path, output
):
    rosters = [
        make_payload_row(1, make_roster_body(listing(1))),
        make_payload_row(2, make_roster_body(listing(2)), season="1999"),
        make_payload_row(3, "{}"),
    ]
    careers = [
        make_payload_row(1, "<html>", 1),
        make_payload_row(2, "{}", 1),
        make_payload_row(3, "<html>", 2, season="1999"),
    ]
    build_extracts(
        spark,
        write_tables(tmp_path, roster_payloads=rosters, career_payloads=careers),
        output,
    )

    extracts = Store(spark, output).current()
    assert collect_tuples(extracts.read(ROSTER_ROWS).select("person_id")) == [("1",)]
    assert sorted(
        collect_tuples(
            extracts.read(QUARANTINE).select(
                "endpoint", "payload_seq", "reason", "detail"
            )
        )
    ) == [
        ("career", 1, "unsound_payload", "not_object"),
        ("roster", 3, "unsound_payload", "no_sets"),
    ]


def test_roster_file_audit_reports_every_landed_file(spark, tmp_path):
    partition_dir = tmp_path / "season=2022%2F23" / "league_id=00"
    (partition_dir / "shard 1").mkdir(parents=True)
    multiline_json = json.dumps(
        json.loads(make_roster_body(listing(1), listing("x"))), indent=2
    ).encode()
    # The last three files are intentionally corrupt.
    files = {
        "1.json": multiline_json,
        "_SUCCESS": b"",
        "2.json": b"",
        "3.json": b"\xff\xfe{}",
        "notes.txt": b"hello",
    }
    for name, content in (
        files | {"shard 1/4.json": b"", "shard 1/5.json": b"{}"}
    ).items():
        (partition_dir / name).write_bytes(content)

    assert set(collect_tuples(account_for_roster_files(spark, str(tmp_path)))) == {
        (1, "2022/23", "00", len(multiline_json), True, 2),
        (2, "2022/23", "00", 0, False, None),
        (3, "2022/23", "00", 4, False, None),
        (4, "2022/23", "00", 0, False, None),
        (5, "2022/23", "00", 2, False, None),
        (None, "2022/23", "00", 5, False, None),
    }
