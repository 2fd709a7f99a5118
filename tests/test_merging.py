from random import Random

import pytest

from hoopmart.cli import discover_jobs
from hoopmart.errors import MissingTableError
from hoopmart.model import FACTS, TEAMS
from hoopmart.operators.reports import build_standard_reports
from hoopmart.plans import changes
from hoopmart.plans.incremental import (
    PENDING_FACTS,
    INVALID_ROWS,
    EXCLUDED_FACTS,
    incremental_refresh,
)
from hoopmart.plans.loads import ingest_full_refresh
from hoopmart.sources.store import Store, open_star
from tests.building import (
    make_career_body,
    make_extract_row,
    make_payload_row,
    listing,
    player,
    make_roster_body,
    totals,
    write_tables,
)
from tests.comparing import bag, collect_tuples
from tests.messy import generate_messy_tables


def test_full_refresh_upserts_and_reports_share_one_store(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path,
        roster_payloads=[
            make_payload_row(1, make_roster_body(listing(1, team_abbreviation="AB")))
        ],
        career_payloads=[make_payload_row(1, make_career_body(totals(1, pts=1)), 1)],
        roster_rows=[make_extract_row(5, listing(2)), make_extract_row(6, listing(3))],
        career_rows=[make_extract_row(5, totals(2, pts=200))],
    )
    for job in (
        ingest_full_refresh,
        changes.upsert_players,
        changes.upsert_career_totals,
    ):
        job(spark, data_dir, output)

    reports = {
        name: collect_tuples(discover_jobs()[name](spark, output))
        for name in build_standard_reports(open_star(spark, output))
    }
    assert all(reports.values())
    assert [row[:5] for row in reports["top_career_scorers"]] == [
        (2, "Player 2", "AB", 10, 200),
        (1, "Player 1", "AB", 10, 1),
    ]
    stale_dir = write_tables(
        tmp_path / "older", career_rows=[make_extract_row(4, totals(2, pts=50))]
    )
    merged_df = changes.upsert_career_totals(spark, stale_dir, output)
    assert sorted(collect_tuples(merged_df.select("pts", "action"))) == [
        (1, "kept"),
        (200, "kept"),
    ]


def test_first_upsert_creates_store_with_all_tables(spark, messy, output):
    changes.upsert_players(spark, messy, output)
    original = open_star(spark, messy)
    merged = open_star(spark, output)
    assert (bag(merged.teams), bag(merged.facts)) == (
        bag(original.teams),
        bag(original.facts),
    )


def test_defers_facts_for_late_arriving_players_and_quarantines_invalid_rows(
    spark, tmp_path, output
):
    initial_dir = write_tables(
        tmp_path / "start",
        teams=[{"team_id": 7, "team_city": "Stored"}],
        players=[player(1, current_team_id=6)],
        facts=[
            totals(1, team_id=5),
            totals(1, team_id=5, pts=1),
            totals(1, league_id=None),
            totals(2, pts=20),
        ],
        career_rows=[
            make_extract_row(9, totals(3, team_id=8, pts=30)),
            make_extract_row(10, totals(1, pts="N/A")),
        ],
    )
    assert collect_tuples(incremental_refresh(spark, initial_dir, output)) == [
        (1, None, None, "Player 1", 6, None, None, None, None)
    ]
    first_version = Store(spark, output).current()
    assert sorted(
        collect_tuples(first_version.read(PENDING_FACTS).select("player_id", "pts"))
    ) == [(2, 20), (3, 30)]
    assert sorted(
        row.reason for row in first_version.read(EXCLUDED_FACTS).collect()
    ) == ["null_key", *["repeated_key"] * 2]
    assert collect_tuples(first_version.read(INVALID_ROWS)) == [
        ("career_rows", 10, 1, [("PTS", "not_a_number", "N/A")])
    ]

    newer_roster_rows = [
        make_extract_row(4, listing(3, team_city="Other", team_abbreviation="LATE"))
    ]
    incremental_refresh(
        spark, write_tables(tmp_path / "second", roster_rows=newer_roster_rows), output
    )
    older_extracts = {
        "roster_rows": [
            make_extract_row(
                2, listing(3, display_first_last="Old name", team_abbreviation="EARLY")
            )
        ],
        "career_rows": [make_extract_row(2, totals(3, team_id=8, pts=3))],
    }
    result_df = incremental_refresh(
        spark, write_tables(tmp_path / "third", **older_extracts), output
    )
    assert collect_tuples(result_df.filter("player_id = 3")) == [
        (3, "00", 8, "Player 3", 7, "EARLY", None, 10, 30)
    ]
    teams = sorted(
        collect_tuples(
            Store(spark, output).current().read(TEAMS).select("team_id", "team_city")
        )
    )
    assert teams == [(0, None), (6, None), (7, "Stored"), (8, None)]
    assert Store(spark, output).current().read(FACTS).count() == 1


def test_incremental_refresh_is_idempotent_and_independent_of_order_and_batching(
    spark, messy, tmp_path, output
):
    extracts = {
        name: Random(0).sample(rows, len(rows))
        for name, rows in generate_messy_tables(seed=1).items()
    }
    for batch_index, offset in enumerate([2, 0, 1, 0]):
        batch = {
            name: extracts[name][offset::3] for name in ("roster_rows", "career_rows")
        }
        incremental_refresh(
            spark,
            write_tables(tmp_path / str(batch_index), **batch),
            output,
            store_dir=messy,
        )
    incremental_refresh(spark, messy, str(tmp_path / "at once"))
    assert list(map(bag, open_star(spark, output))) == list(
        map(bag, open_star(spark, str(tmp_path / "at once")))
    )


def test_incremental_refresh_raises_when_extracts_are_missing(spark, tmp_path):
    with pytest.raises(MissingTableError):
        incremental_refresh(spark, str(tmp_path))
