"""Test the physical plan properties that jobs need to scale to large, skewed tables."""

import re
from types import SimpleNamespace

import pytest

from hoopmart import runtime
from hoopmart.model import (
    CAREER_PAYLOADS,
    CAREER_SET,
    FETCH_ATTEMPTS,
    ROSTER_PAYLOADS,
    ROSTER_SET,
)
from hoopmart.operators import attempts, coverage, graphs, names, runs
from hoopmart.operators.frames import aggregate, lookup_join
from hoopmart.operators.intake import (
    get_accepted_rows,
    filter_by_run,
    read_typed_entries,
)
from hoopmart.operators.ordered import with_row_number
from hoopmart.plans import (
    changes,
    estimates,
    extracts,
    identity,
    quality,
    reports,
    responses,
)
from hoopmart.sources.tables import TableFolder
from tests.building import write_tables
from tests.comparing import bag

ROWS = 90_000


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_sort_and_shuffle_inputs(df) -> list[str]:
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return re.findall(
        r"\) (?:Sort|Exchange)\nInput (.*)\nArguments: (?!RoundRobin)", plan
    )


def count_shuffled_rows(node) -> int:
    """Return the total shuffle records written by a plan, which must have already run with AQE disabled."""
    records_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(node.children().apply(i))
        for i in range(node.children().size())
    )


def largest_partition_fraction(df) -> float:
    partition_sizes = bag(
        df.selectExpr("*", "spark_partition_id() AS task").toArrow().select(["task"])
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with thresholds lowered to reproduce cluster-scale plans on a few megabytes of data."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.debug.maxToStringFields": "1000",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="module")
def skewed(cluster):
    """Return a DataFrame where a third of the rows have key 0 and all rows share the same timestamp."""
    return cluster.range(0, ROWS, 1, 16).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key", "timestamp_micros(1234) AS at"
    )


def test_lookup_join_spreads_hot_key_across_partitions(skewed):
    assert (
        largest_partition_fraction(
            lookup_join(skewed, aggregate(skewed, ["key"], "count(*) AS n"), ["key"])
        )
        < 0.1
    )


@pytest.mark.parametrize("groups", [["key"], []])
def test_row_number_spreads_skewed_group_across_partitions(skewed, groups):
    assert (
        largest_partition_fraction(with_row_number(skewed, groups, ["at", "id"])) < 0.12
    )


def test_payloads_are_parsed_once_with_run_filter_pushed_down(cluster, delivered):
    payloads_df = filter_by_run(
        TableFolder(cluster, delivered).read_for_parsing(CAREER_PAYLOADS),
        "2022-23",
        "00",
    )
    plan = get_executed_plan(
        get_accepted_rows(read_typed_entries(payloads_df, CAREER_SET)).where("pts > 0")
    )
    assert plan.count("parseJson") == 1
    assert "EqualTo(season,2022-23)" in plan


def test_latest_response_lookup_does_not_sort_or_shuffle_payloads_by_key(
    cluster, delivered
):
    rosters_df, careers_df = map(
        TableFolder(cluster, delivered).read, (ROSTER_PAYLOADS, CAREER_PAYLOADS)
    )
    for df in (
        runs.read_career_responses(
            read_typed_entries(rosters_df, ROSTER_SET), careers_df
        ),
        coverage.get_latest_response_outcomes(careers_df),
        coverage.find_players_missing_season(rosters_df, careers_df),
    ):
        operator_inputs = get_sort_and_shuffle_inputs(df)
        assert operator_inputs and not re.search(
            r"\b(payload|document|sets|wanted)#", " ".join(operator_inputs)
        )


def test_recorded_responses_are_shuffled_once(cluster, delivered):
    responses_df = attempts.get_recorded_responses(
        TableFolder(cluster, delivered).read(FETCH_ATTEMPTS), 3
    )
    assert get_executed_plan(responses_df).count("Exchange") == 1


def test_approx_missing_keys_shuffles_only_distinct_keys(cluster, delivered):
    plan = get_executed_plan(estimates.approx_missing_keys(cluster, delivered))
    assert (
        plan.count("hashpartitioning")
        == len(re.findall(r"hashpartitioning.*\n.*HashAggregate", plan))
        == 2
    )


def test_quality_checks_shuffle_each_key_once(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    orders = [{"o_orderkey": order_key, "o_custkey": 0} for order_key in range(1000)]
    line_items = [{"l_orderkey": 0, "l_linenumber": 1}] * 1000
    input_dir = write_tables(
        tmp_path, customer=[], nation=[], orders=orders, lineitem=line_items
    )

    checks_df = quality.check_any_star_schema(session, input_dir)
    assert len(checks_df.collect()) == 9
    assert (
        1000
        <= count_shuffled_rows(checks_df._jdf.queryExecution().executedPlan())
        < 1100
    )


def test_graph_search_prunes_memberships_each_iteration(cluster, monkeypatch):
    membership_counts = []

    def iterate_and_record_counts(initial, step, is_done):
        return runtime.iterate(
            initial,
            step,
            lambda remaining_df: membership_counts.append(remaining_df.count())
            or is_done(remaining_df),
        )

    monkeypatch.setattr(graphs, "iterate", iterate_and_record_counts)
    chain_df = cluster.range(8).selectExpr(
        "(id + 1) DIV 2 AS member", "id DIV 2 AS squad"
    )
    graphs.compute_hop_distances(
        chain_df, chain_df.where("member = 0"), ["member"], ["squad"]
    )
    assert membership_counts == [8, 6, 4, 2, 0]


def test_common_name_pairs_are_spread_across_partitions(cluster):
    players_df = cluster.range(1500).selectExpr(
        "id AS player_id", "'Ann Lee' AS display_first_last", "2020 AS from_year"
    )
    assert largest_partition_fraction(names.find_similar_names(players_df)) < 0.2


def test_leaderboard_prunes_columns_and_avoids_global_sort(cluster, delivered):
    plan = get_executed_plan(reports.top_career_scorers(cluster, delivered))
    assert (
        "TakeOrderedAndProject" in plan
        and "fg_pct" not in plan
        and "from_year" not in plan
    )


def test_team_top_scorers_applies_group_limit_before_shuffle(cluster, delivered):
    assert "row_number(), 3, Partial" in get_executed_plan(
        reports.team_top_scorers(cluster, delivered)
    )


@pytest.mark.parametrize(
    "job",
    [
        changes.careers_as_of_team,
        extracts.build_team_dimension,
        identity.duplicate_player_candidates,
        quality.check_constraints,
        reports.current_team_career_summary,
        reports.data_quality_summary,
        responses.season_sum_reconciliation,
    ],
)
def test_jobs_avoid_python_udfs_forced_broadcasts_and_cross_joins(
    cluster, delivered, job
):
    plan = get_executed_plan(job(cluster, delivered))
    assert not [
        operator
        for operator in ("Python", "Pandas", "Arrow", "Broadcast", "Cartesian")
        if operator in plan
    ]


def test_staging_uses_checkpoint_dir_and_removes_only_its_own_files(spark, tmp_path):
    (tmp_path / "someone else's").mkdir()
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", tmp_path.as_uri())

    with runtime.staging(session) as stage:
        assert stage(session.range(3)).count() == 3
        assert list(tmp_path.rglob("*.parquet"))
    assert (
        not list(tmp_path.glob("hoopmart-*")) and (tmp_path / "someone else's").exists()
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
