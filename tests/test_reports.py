import json
from collections import Counter

import pytest

from hoopmart.cli import main
from hoopmart.operators.sampling import stratified_sample
from hoopmart.plans import extracts, reports
from hoopmart.sources.store import Store, open_star
from tests.building import player, totals, write_tables
from tests.comparing import bag, collect_tuples


@pytest.fixture(scope="module")
def league(tmp_path_factory):
    """Write tables where teams 1 and 2 share an abbreviation, team 0 has none, and team 5 has no dimension row."""
    return write_tables(
        tmp_path_factory.mktemp("league"),
        teams=[
            {"team_id": 0},
            *({"team_id": team_id, "team_abbreviation": "AB"} for team_id in (1, 2)),
        ],
        players=[
            player(1, current_team_id=1, display_first_last="Zed"),
            player(2, current_team_id=2, display_first_last="élan"),
            player(3, current_team_id=0, display_first_last="Abe"),
            player(4, current_team_id=5, display_first_last="Zoe"),
            player(5, display_first_last="Max"),
        ],
        facts=[
            totals(1, pts=30, gp=3, min=0.25),
            totals(1, team_id=1, pts=20, gp=2, min=0.15),
            totals(3, pts=30, gp=1, min=-0.25),
            totals(5, team_id=None, pts=None, gp=None),
            totals(9, pts=99),
        ],
    )


def test_leaderboards_sort_by_metric_then_name(spark, league):
    assert collect_tuples(
        reports.top_career_scorers(spark, league).select(
            "player_id", "current_team", "pts"
        )
    ) == [
        (3, "0", 30),
        (1, "AB", 30),
        (1, "AB", 20),
        (5, None, None),
    ]
    assert [
        row.minutes
        for row in reports.top_career_games_played(spark, league, size=3).collect()
    ] == [0.3, 0.2, -0.3]


def test_leaderboard_breaks_ties_at_cutoff_by_name(spark, tmp_path):
    player_ids = range(99, 9, -1)
    input_dir = write_tables(
        tmp_path,
        teams=[],
        players=map(player, player_ids),
        facts=[*map(totals, player_ids), totals(50, pts=101)],
    )
    assert [
        row.player_id
        for row in reports.top_career_scorers(spark, input_dir, size=2).collect()
    ] == [50, 10]


def test_team_summary_groups_by_label_and_counts_players_per_joined_row(spark, league):
    assert collect_tuples(
        reports.current_team_career_summary(spark, league).drop(
            "career_rebounds", "career_assists"
        )
    ) == [
        ("AB", 3, 2, 1, 50),
        ("5", 1, 0, 1, None),
        ("UNKNOWN_OR_UNASSIGNED", 1, 1, 0, 30),
        (None, 1, 1, 0, None),
    ]


def test_reports_and_team_dimension_are_sorted(spark, league, messy):
    assert collect_tuples(reports.career_team_id_distribution(spark, league)) == [
        (0, "UNKNOWN", 3, 14, 159),
        (1, "AB", 1, 2, 20),
        (None, "UNKNOWN", 1, None, None),
    ]
    missing_totals_df = reports.players_without_career_totals(spark, league)
    assert [row.display_first_last for row in missing_totals_df.collect()] == [
        "Zoe",
        "élan",
    ]
    for rows in (
        collect_tuples(reports.data_quality_summary(spark, league)),
        collect_tuples(extracts.build_team_dimension(spark, messy)),
    ):
        assert rows == sorted(rows)


def test_adhoc_sql_runs_without_leaking_temp_views(spark, league, tmp_path, output):
    (tmp_path / "best.sql").write_text(
        "-- {braces} stay\nSELECT max(pts) AS best FROM career_totals_regular_season;\n"
    )
    (tmp_path / "labelled.sql").write_text(
        "SELECT count(*) FROM players JOIN teams ON team_id = current_team_id"
    )
    results_df = reports.adhoc_sql_reports(spark, league, output, sql_dir=str(tmp_path))

    assert {report: json.loads(record) for report, record in results_df.collect()} == {
        "best": {"best": 99},
        "labelled": {"count(1)": 3},
    }
    assert not spark.catalog.tableExists("players")


def test_example_reports_run(spark, any_tables, empty):
    report_names = {
        row.report for row in reports.adhoc_sql_reports(spark, any_tables).collect()
    }
    assert len(report_names) == (0 if any_tables == empty else 2)


def test_cli_runs_job_and_saves_result(spark, league, output, capsys):
    assert main(["run", "top_career_scorers", league, "size=1", "--save", output]) == 0
    assert "Abe" in capsys.readouterr().out
    assert (
        spark.read.parquet(
            f"{Store(spark, output).current().path}/top_career_scorers.parquet"
        ).count()
        == 1
    )


def test_player_sample_takes_ten_percent_per_team_with_related_rows(
    spark, any_tables, output
):
    sampled_players = reports.closed_player_sample(spark, any_tables, output).collect()
    players, teams, facts = (df.collect() for df in open_star(spark, any_tables))

    team_sizes = Counter(row.current_team_id for row in players)
    assert Counter(row.current_team_id for row in sampled_players) == {
        team_id: -(-size // 10) for team_id, size in team_sizes.items()
    }
    fact_counts = Counter(fact.player_id for fact in facts)
    assert all(row.fact_rows == fact_counts[row.player_id] for row in sampled_players)
    sampled_ids = {row.player_id for row in sampled_players}
    referenced_team_ids = {row.current_team_id for row in sampled_players} | {
        fact.team_id for fact in facts if fact.player_id in sampled_ids
    }
    assert set(open_star(spark, output).teams.collect()) == {
        team for team in teams if team.team_id in referenced_team_ids
    }


def test_stratified_sample_is_exact_uniform_and_deterministic_per_seed(spark):
    df = spark.range(20_030).selectExpr("id", "id < 20000 AS large")
    sampled_rows = bag(stratified_sample(df, "large", "id", share=0.1, seed=1))

    assert Counter(is_large for _, is_large in sampled_rows) == {True: 2000, False: 3}
    assert 900 < sum(key < 10_000 for key, _ in sampled_rows) < 1100
    assert (
        bag(stratified_sample(df.repartition(5), "large", "id", share=0.1, seed=1))
        == sampled_rows
    )
    assert bag(stratified_sample(df, "large", "id", share=0.1, seed=2)) != sampled_rows
