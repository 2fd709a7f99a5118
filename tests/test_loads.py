from pathlib import Path

import pytest

from hoopmart.cli import discover_jobs, main
from hoopmart.errors import DataQualityError, NothingPublishedError, ResponseShapeError
from hoopmart.model import FACTS, PLAYERS, STAR, TEAMS
from hoopmart.operators.checks import format_failed_checks, quality_checks
from hoopmart.operators.intake import QUARANTINE, WARNINGS
from hoopmart.operators.reports import build_standard_reports
from hoopmart.plans import bulk_loads, loads
from hoopmart.plans.publishing import QUALITY_CHECKS
from hoopmart.sources.store import Store
from hoopmart.sources.tables import TableFolder
from tests.building import (
    at,
    make_career_body,
    make_payload_row,
    listing,
    make_roster_body,
    totals,
    write_tables,
)
from tests.comparing import bag, collect_tuples

# Maps each validation stage to a synthetic (roster body, career body for player 1) pair that fails at that stage.
FAILING_RUNS = {
    "roster_shape": ("{}", "<html>"),
    "roster_value": (
        make_roster_body(listing(1), listing(1), listing(2, to_year="soon")),
        "<html>",
    ),
    "roster_duplicate": (make_roster_body(listing(1), listing("1.0")), "<html>"),
    "roster_empty": (make_roster_body(), "<html>"),
    "career_shape": (
        make_roster_body(listing(1)),
        '{"resultSets": [{"name": "Other"}]}',
    ),
    "career_value": (
        make_roster_body(listing(1)),
        make_career_body(totals(9), totals(1, team_id=None)),
    ),
    "career_duplicate": (
        make_roster_body(listing(1)),
        make_career_body(totals(9), totals(9, league_id=0)),
    ),
    "orphan_fact": (make_roster_body(listing(1)), make_career_body(totals(9))),
}


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    """Write a valid run, a run with no careers, and one failing run per stage, with the stage name as its season."""
    rosters = [
        make_payload_row(
            2,
            make_roster_body(
                listing(3, team_abbreviation="LATE", team_city="Late"),
                listing(4, team_id=None),
            ),
        ),
        make_payload_row(
            1,
            make_roster_body(
                listing(2, team_city="Early"),
                listing(1, display_first_last=" ", team_abbreviation="AB"),
            ),
        ),
        make_payload_row(3, make_roster_body(listing(1)), season="no careers"),
    ]
    careers = [
        make_payload_row(
            1, make_career_body(totals(1), totals(1, team_id=8)), 1, fetched_at=at(9)
        ),
        make_payload_row(2, "<an older answer that arrived late>", 1),
        make_payload_row(3, make_career_body(totals(3)), 2),
        make_payload_row(4, "{}", 3),
        make_payload_row(5, "<not on the roster>", 99),
    ]
    for payload_seq, (stage, (roster_body, career_body)) in enumerate(
        FAILING_RUNS.items(), start=10
    ):
        rosters.append(make_payload_row(payload_seq, roster_body, season=stage))
        careers.append(make_payload_row(payload_seq, career_body, 1, season=stage))
    return write_tables(
        tmp_path_factory.mktemp("landing"),
        roster_payloads=rosters,
        career_payloads=careers,
    )


@pytest.fixture(scope="module")
def store(spark, landing, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("store"))
    loads.ingest_and_report(spark, landing, root)
    return Store(spark, root)


def test_load_publishes_tables_with_declared_schemas(spark, store):
    version = store.current()
    for table in STAR:
        assert spark.read.parquet(version.location(table)).dtypes == list(
            table.columns.items()
        )
    assert set(collect_tuples(version.read(TEAMS))) == {
        (7, "AB", "Early", None),
        (0, None, None, None),
        (8, None, None, None),
    }
    assert (
        version.read(PLAYERS).filter("player_id = 1").first().display_first_last == "1"
    )
    assert sorted(
        collect_tuples(version.read(FACTS).select("player_id", "team_id"))
    ) == [(1, 0), (1, 8), (3, 0)]


def test_load_writes_side_outputs(store):
    version = store.current()
    assert collect_tuples(version.read(loads.RUN_SUMMARY)) == [
        ("published", 4, 4, 3, 3, 3, 2, 1)
    ]
    assert sorted(collect_tuples(version.read(loads.MISSING_CAREERS))) == [
        (3, 2, 1),
        (4, 2, 2),
    ]
    assert [
        (row.check_no, row.passed) for row in version.read(QUALITY_CHECKS).collect()
    ] == [(n, True) for n in range(1, 16)]
    assert {row.warning for row in version.read(WARNINGS).collect()} == {
        "career endpoint for player_id=2 returned PLAYER_ID=3",
        "the response is an empty object",
    }


def test_standard_reports_are_published_together(spark, store):
    reports_dir = Path(Store(spark, f"{store.root}/reports").current().path)
    assert {path.stem for path in reports_dir.iterdir()} == set(
        build_standard_reports(store.current().read_star())
    )


def test_cli_rerun_produces_identical_tables(store, landing, capsys):
    previous_version = store.current()
    assert main(["load", landing, store.root]) == 0
    assert store.current().path != previous_version.path
    assert list(map(bag, store.current().read_star())) == list(
        map(bag, previous_version.read_star())
    )
    assert "without career rows: 3 4" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("season", "error", "message"),
    [
        (
            "roster_value",
            DataQualityError,
            "roster_value: 1 found.*row 3.*TO_YEAR.*soon",
        ),
        (
            "career_shape",
            ResponseShapeError,
            r'player 1, not_found: the sets are \["Other"\]',
        ),
        ("never landed", DataQualityError, "roster_empty"),
    ],
)
def test_failed_load_reports_cause_and_leaves_store_unchanged(
    spark, store, landing, season, error, message
):
    paths_before = sorted(Path(store.root).iterdir())
    with pytest.raises(error, match=message):
        loads.load_run(TableFolder(spark, landing), store, season, "00")
    assert sorted(Path(store.root).iterdir()) == paths_before


def test_cli_load_exits_with_1_on_failure(spark, landing, output, caplog):
    assert main(["load", landing, output, "--season", "career_duplicate"]) == 1
    assert "key 9|00|0 occurs 2 times" in caplog.text
    with pytest.raises(NothingPublishedError):
        Store(spark, output).current()


@pytest.mark.parametrize(
    "job", ["ingest_full_refresh", "ingest_smoke_run", "ingest_and_report"]
)
def test_cli_run_exits_with_1_on_load_failure(spark, landing, job):
    assert main(["run", job, landing, "season=roster_duplicate"]) == 1


def test_smoke_run_with_zero_players_returns_no_rows(spark, landing):
    smoke_run_df = loads.ingest_smoke_run(spark, landing, max_players=0)
    assert smoke_run_df.isEmpty()


def test_smoke_run_limits_all_three_tables(spark, tmp_path, output):
    roster = make_roster_body(
        listing(5), listing(4), listing(4, team_id=8), listing("?")
    )
    careers = [
        make_payload_row(1, make_career_body(totals(4)), 4),
        make_payload_row(2, make_career_body(totals(6, team_id=9)), 6),
    ]
    landing = write_tables(
        tmp_path, roster_payloads=[make_payload_row(1, roster)], career_payloads=careers
    )

    smoke_run_df = loads.ingest_smoke_run(spark, landing, output, max_players=2)
    assert collect_tuples(smoke_run_df) == [
        (1, 5, "Player 5", 7, None, 0),
        (2, 4, "Player 4", 7, None, 1),
    ]
    assert {
        row.team_id for row in Store(spark, output).current().read(TEAMS).collect()
    } == {0, 7}


def test_interrupted_backfill_resumes_without_duplicating_runs(
    spark, landing, output, monkeypatch
):
    original_backfill = bulk_loads._backfill
    store = Store(spark, output)

    def interrupt_second_batch(*args):
        if store.versions():
            raise KeyboardInterrupt
        original_backfill(*args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(bulk_loads, "_backfill", interrupt_second_batch)
        bulk_loads.backfill_all_runs(spark, landing, output, runs_per_wave=5)
    outcomes_df = bulk_loads.backfill_all_runs(spark, landing, output)

    published_runs = [
        ("2022-23", "00", "published", 4, 3, 3),
        ("no careers", "00", "published", 1, 1, 0),
    ]
    assert sorted(collect_tuples(outcomes_df)) == sorted(
        published_runs
        + [(stage, "00", stage, None, None, None) for stage in FAILING_RUNS]
    )
    assert (
        sorted(
            collect_tuples(
                store.read_across(bulk_loads.BACKFILLED_RUNS).filter(
                    "verdict = 'published'"
                )
            )
        )
        == published_runs
    )
    assert [df.count() for df in bulk_loads.read_run(store, "2022-23", "00")] == [
        4,
        3,
        3,
    ]
    for report in build_standard_reports(bulk_loads.read_run(store, "2022-23", "00")):
        assert discover_jobs()[report](
            spark, output, season="2022-23", league_id="00"
        ).collect()
    assert not list(Path(output).glob("*/*/season=orphan_fact"))
    with pytest.raises(NothingPublishedError):
        bulk_loads.read_run(store, "orphan_fact", "00")


def test_diagnose_runs_reports_issues_beyond_first_failed_stage(spark, landing):
    stages_by_season = {}
    for issue in bulk_loads.diagnose_runs(spark, landing).collect():
        stages_by_season.setdefault(issue.season, set()).add(issue.stage)
    assert stages_by_season == {
        **{stage: {stage} for stage in FAILING_RUNS},
        "roster_value": {"roster_value", "roster_duplicate", "career_shape"},
        "roster_shape": {"roster_shape", "roster_empty"},
        "roster_duplicate": {"roster_duplicate", "career_shape"},
        "career_value": {"career_value", "orphan_fact"},
        "career_duplicate": {"career_duplicate", "orphan_fact"},
    }


def test_unparseable_value_does_not_mask_issues_or_cause_false_positives(
    spark, tmp_path
):
    roster = make_roster_body(
        listing(1, to_year="soon"), listing(2), listing(3), listing(3, from_year="?")
    )
    careers = [
        make_payload_row(1, "<html>", 1),
        make_payload_row(2, make_career_body(totals(1)), 2),
    ]
    landing = write_tables(
        tmp_path, roster_payloads=[make_payload_row(1, roster)], career_payloads=careers
    )
    stages = sorted(
        issue.stage for issue in bulk_loads.diagnose_runs(spark, landing).collect()
    )
    assert stages == [
        "career_shape",
        "roster_duplicate",
        "roster_value",
        "roster_value",
    ]


def test_ingest_with_quarantine_satisfies_primary_and_foreign_key_constraints(
    spark, messy, output
):
    dirty_run = (
        bulk_loads.ingest_with_quarantine(spark, messy, output)
        .filter("league_id = '0'")
        .first()
    )
    store = Store(spark, output)
    star = bulk_loads.read_run(store, dirty_run.season, dirty_run.league_id)

    assert all(dirty_run)
    assert [df.count() for df in star] == [
        dirty_run.player_count,
        dirty_run.team_count,
        dirty_run.fact_count,
    ]
    assert format_failed_checks(quality_checks(STAR, star.by_table_name())) is None
    assert store.current().read(QUARANTINE).filter("detail IS NULL").isEmpty()


def test_ingest_roster_quarantines_invalid_records_with_reasons(
    spark, landing, output, caplog
):
    bulk_loads.ingest_roster(spark, landing, output)
    quarantine_df = Store(spark, output).current().read(QUARANTINE)
    assert sorted(
        collect_tuples(
            quarantine_df.select("payload_seq", "row_no", "reason", "detail")
        )
    ) == [
        (10, None, "unsound_payload", "no_sets"),
        (
            11,
            3,
            "invalid_row",
            '[{"field":"TO_YEAR","code":"not_a_number","raw_value":"soon"}]',
        ),
    ]
    assert "2 payloads or rows were set aside" in caplog.text
