"""Test that streaming results match batch results regardless of arrival order, batching or failures around commits."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from hoopmart.cli import discover_jobs
from hoopmart.equivalent_sql import equivalent_sql
from hoopmart.errors import MissingTableError
from hoopmart.model import CAREER_ROWS
from hoopmart.operators.intake import FETCHED_TOTALS, QUARANTINE
from hoopmart.plans.bulk_loads import ingest_career_totals
from hoopmart.sources.store import Store
from hoopmart.sources.tables import TableFolder
from hoopmart.streaming import batches, rosters
from hoopmart.streaming.monitors import ALERTS, DRIFTS
from tests.building import at, make_extract_row, listing, player, totals, write_tables
from tests.comparing import assert_same_rows, bag, run_sql, collect_tuples
from tests.messy import generate_messy_tables

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}
FILE_COUNT = 4


@pytest.fixture(scope="module")
def arrivals(tmp_path_factory):
    """Write the messy test tables, splitting each table's rows randomly across several files."""
    input_dir = tmp_path_factory.mktemp("arrivals")
    for name, rows in generate_messy_tables(seed=2).items():
        Random(0).shuffle(rows)
        for file_index in range(FILE_COUNT):
            write_tables(input_dir, **{name: rows[file_index::FILE_COUNT]})
    return str(input_dir)


@pytest.fixture(scope="module")
def finished(spark, arrivals, tmp_path_factory):
    """Yield a (result, store) future per stream, restarting it on failures just before and after publishing batch 1."""
    original_draft, failure_points = Store.draft, {}

    @contextmanager
    def draft_with_failures(store, version):
        failure_point = (
            next(failure_points[store.root], None)
            if version == 1 and store.root in failure_points
            else None
        )
        with original_draft(store, version) as draft_folder:
            yield draft_folder
            if failure_point == "before publishing":
                raise OSError(failure_point)
        if failure_point:
            raise OSError(failure_point)

    def run_with_restarts(job, output):
        failure_points[output] = iter(["before publishing", "after publishing"])
        for phase in ("before", "after"):
            with pytest.raises(StreamingQueryException, match=f"{phase} publishing"):
                job(spark, arrivals, output, files_per_batch=1)
        return job(spark, arrivals, output, files_per_batch=1), Store(spark, output)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(STREAMING_JOBS)
    ) as pool:
        patch.setattr(Store, "draft", draft_with_failures)
        patch.setattr(batches, "BATCHES_PER_SNAPSHOT", 2)
        yield {
            name: pool.submit(
                run_with_restarts, job, str(tmp_path_factory.mktemp(name))
            )
            for name, job in STREAMING_JOBS.items()
        }


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_restarted_stream_matches_batch_result(name, finished, arrivals):
    result_df, store = finished[name].result()
    assert list(store.versions()) == list(range(FILE_COUNT))
    assert_same_rows(result_df, run_sql(equivalent_sql(STREAMING_JOBS[name]), arrivals))


def test_facts_and_quarantined_rows_are_appended_exactly_once(finished, arrivals):
    ingest_summary_df, store = finished["stream_career_ingest"].result()
    assert_same_rows(
        store.read_across(FETCHED_TOTALS),
        run_sql(equivalent_sql(ingest_career_totals), arrivals),
    )
    assert (
        store.read_across(QUARANTINE).count()
        == ingest_summary_df.selectExpr("sum(unsound_payloads + invalid_rows)").first()[
            0
        ]
    )


def test_each_drift_raises_one_alert(finished):
    drifts_df, store = finished["stream_drift_alerts"].result()
    assert bag(store.read_across(ALERTS).select(*DRIFTS.key)) == bag(
        drifts_df.select(*DRIFTS.key)
    )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_raises_on_missing_input_table(spark, tmp_path, name):
    with pytest.raises(MissingTableError):
        STREAMING_JOBS[name](spark, write_tables(tmp_path, players=[], teams=[]))


def test_stream_reads_rows_appended_to_source_table(spark, tmp_path, output):
    input_dir = write_tables(
        tmp_path, career_rows=[make_extract_row(1, totals(1, pts=1))]
    )
    updates_folder = TableFolder(
        spark,
        write_tables(
            tmp_path / "later", career_rows=[make_extract_row(2, totals(1, pts=2))]
        ),
    )
    assert (
        STREAMING_JOBS["stream_latest_totals"](spark, input_dir, output).first().pts
        == 1
    )
    TableFolder(spark, input_dir).append(CAREER_ROWS, updates_folder.read(CAREER_ROWS))
    assert (
        STREAMING_JOBS["stream_latest_totals"](spark, input_dir, output).first().pts
        == 2
    )


@pytest.mark.parametrize(
    ("name", "table", "cells", "changed", "expected"),
    [
        (
            "stream_team_summary",
            "career_rows",
            totals,
            {"pts": 101},
            [(None, 1000, 100_001, None, None)],
        ),
        (
            "stream_team_dimension",
            "roster_rows",
            listing,
            {"team_id": None},
            [(7, None, None, None, 999)],
        ),
    ],
)
def test_micro_batch_updates_state_only_for_affected_keys(
    spark, tmp_path, monkeypatch, name, table, cells, changed, expected
):
    rows = [make_extract_row(i, cells(i)) for i in range(1000)]
    output = str(tmp_path / "output")
    input_dir = write_tables(
        tmp_path, players=map(player, range(1000)), teams=[], **{table: rows}
    )
    STREAMING_JOBS[name](spark, input_dir, output)
    write_tables(tmp_path, **{table: [make_extract_row(1000, cells(5, **changed))]})

    progress_reports = []
    original_stop = StreamingQuery.stop
    monkeypatch.setattr(
        StreamingQuery,
        "stop",
        lambda query: (
            progress_reports.append(query.lastProgress),
            original_stop(query),
        ),
    )
    assert collect_tuples(STREAMING_JOBS[name](spark, input_dir, output)) == expected
    (state_operator,) = progress_reports[0].stateOperators
    assert state_operator.numRowsTotal >= 1000 and state_operator.numRowsUpdated <= 4
    assert len(list(Path(Store(spark, output).current().path).iterdir())) == 1


@pytest.mark.parametrize("name", ["stream_team_dimension", "stream_team_summary"])
def test_stream_avoids_python_state_operators(spark, tmp_path, monkeypatch, name):
    extracts = {
        "roster_rows": [make_extract_row(1, listing(1))],
        "career_rows": [make_extract_row(1, totals(1))],
    }
    progress_reports = []
    original_stop = StreamingQuery.stop
    monkeypatch.setattr(
        StreamingQuery,
        "stop",
        lambda query: (
            progress_reports.append(query.lastProgress),
            original_stop(query),
        ),
    )
    STREAMING_JOBS[name](
        spark, write_tables(tmp_path, players=[player(1)], teams=[], **extracts)
    )
    assert [
        state_operator.operatorName
        for state_operator in progress_reports[0].stateOperators
    ] == ["stateStoreSave"]


def test_team_dimension_handles_duplicate_late_null_and_empty_input(
    spark, tmp_path, output
):
    def run_batch(*files):
        for rows in files:
            write_tables(tmp_path, roster_rows=rows)
        return sorted(
            collect_tuples(rosters.stream_team_dimension(spark, str(tmp_path), output))
        )

    roster_rows = [
        make_extract_row(10, listing(1, team_city=" ")),
        make_extract_row(11, listing(2, team_name="Owls")),
    ]
    assert run_batch(roster_rows, roster_rows) == [(7, None, None, "Owls", 2)]

    # Three tasks in the same micro-batch each read an update for player 1.
    update_files = [
        [make_extract_row(20 + i, listing(1, team_id=team_id))]
        for i, team_id in enumerate([0, None, 8])
    ]
    expected = [
        (0, None, None, None, 0),
        (7, None, None, "Owls", 1),
        (8, None, None, None, 1),
    ]
    assert run_batch(*update_files) == expected
    assert run_batch([], [make_extract_row(30, listing(None, team_id=9))]) == expected

    late_row = make_extract_row(5, listing(1, team_name="Larks"))
    null_team_row = make_extract_row(31, listing(2, team_id=None))
    assert run_batch(update_files[-1], [late_row, null_team_row]) == [
        expected[0],
        (7, None, None, "Larks", 0),
        expected[2],
    ]


def test_team_summary_handles_duplicate_late_null_and_empty_input(
    spark, tmp_path, output
):
    def run_batch(*files):
        for rows in files:
            write_tables(tmp_path, career_rows=rows)
        return collect_tuples(
            STREAMING_JOBS["stream_team_summary"](spark, str(tmp_path), output).orderBy(
                "current_team"
            )
        )

    write_tables(
        tmp_path,
        players=[player(1, current_team_id=7), player(2)] * 2,
        teams=[{"team_id": 7}] * 2,
    )
    career_rows = [
        make_extract_row(10, totals(1, reb=5)),
        make_extract_row(11, totals(2, pts=None)),
        make_extract_row(12, totals(3)),
    ]
    assert run_batch(career_rows, career_rows) == [
        (None, 1, None, None, None),
        ("7", 1, 100, 5, None),
    ]

    # Three tasks in the same micro-batch each read an update for player 1, all with null rebounds.
    update_files = [[make_extract_row(20 + i, totals(1, pts=i))] for i in range(3)]
    expected = [(None, 1, None, None, None), ("7", 1, 2, None, None)]
    assert run_batch(*update_files) == expected
    assert (
        run_batch(
            [],
            [
                make_extract_row(30, totals(None)),
                make_extract_row(31, totals(1, league_id=None)),
            ],
        )
        == expected
    )

    late_row = make_extract_row(40, totals(1, pts=9), fetched_at=at(15))
    populated_row = make_extract_row(41, totals(2, ast=0))
    assert run_batch(update_files[-1], [late_row, populated_row]) == [
        (None, 1, 100, None, 0),
        expected[1],
    ]


def test_micro_batch_reads_only_affected_day_partitions(spark, tmp_path, output):
    roster_rows = [
        make_extract_row(i, listing(i), fetched_at=at(i)) for i in range(24 * 30)
    ]
    input_dir = write_tables(tmp_path, roster_rows=roster_rows, career_rows=[])
    rosters.stream_unanswered_roster(spark, input_dir, output)
    partition_files = sorted(
        Path(output).glob("*/waiting_listings.parquet/day=*/*.parquet")
    )
    unaffected_files = {path: path.read_bytes() for path in partition_files[2:]}

    # Temporarily corrupt the other day partitions so the micro-batch fails if it reads them.
    for path, content in unaffected_files.items():
        path.write_bytes(bytes(len(content)))
    write_tables(
        tmp_path, career_rows=[make_extract_row(30, totals(25), request_key=25)]
    )
    unanswered_df = rosters.stream_unanswered_roster(spark, input_dir, output)
    for path, content in unaffected_files.items():
        path.write_bytes(content)

    assert len(unaffected_files) == 28 and unanswered_df.count() == len(roster_rows) - 1
    assert Store(spark, output).current().read(rosters.PENDING_LISTINGS).count() == 1
