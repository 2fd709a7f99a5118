import math
from collections import Counter

import numpy as np
import pytest

from hoopmart.equivalent_sql import prepend_shared_ctes
from hoopmart.operators import sketches
from hoopmart.plans import estimates
from tests.comparing import bag, run_sql, collect_tuples


def query_rows(query, data_dir):
    return run_sql(prepend_shared_ctes(query), data_dir).to_pylist()


def test_weekly_distinct_counts_are_within_tolerance(spark, any_tables):
    careers = query_rows(
        "SELECT *, date_trunc('week', fetched_at AT TIME ZONE 'UTC')::DATE AS week FROM valid_careers",
        any_tables,
    )
    keys = [
        (row["week"], (row["player_id"], row["league_id"], row["team_id"]))
        for row in careers
    ]
    weekly_estimates = estimates.approx_distinct_keys(spark, any_tables).collect()

    assert {row.week_start: row.row_count for row in weekly_estimates} == Counter(
        week for week, _ in keys
    )
    for row in weekly_estimates:
        week_keys = {key for week, key in keys if week == row.week_start}
        cumulative_keys = {key for week, key in keys if week <= row.week_start}
        exact_counts = [
            len({key[0] for key in week_keys}),
            len(week_keys),
            len(cumulative_keys),
        ]
        assert [row.week_players, row.week_keys, row.keys_to_date] == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )


def test_distinct_estimates_ignore_duplicates_and_row_order(spark):
    fetched_at_expr = "timestamp_seconds(CASE WHEN id < 300 THEN 0 WHEN id < 3000 THEN 700000 ELSE 1400000 END) AS fetched_at"
    careers_df = spark.range(0, 60_000, 1, 1).selectExpr(
        "id AS player_id", "'00' AS league_id", "0L AS team_id", fetched_at_expr
    )
    baseline_df = sketches.estimate_weekly_distinct_counts(careers_df).drop("row_count")
    actual_df = sketches.estimate_weekly_distinct_counts(
        careers_df.union(careers_df).repartition(7)
    ).drop("row_count")

    assert bag(baseline_df) == bag(actual_df)
    assert max(row.keys_to_date for row in baseline_df.collect()) == pytest.approx(
        60_000, rel=0.03
    )


def test_percentiles_are_input_values_within_rank_tolerance(spark, any_tables):
    groups = {}
    for fact in query_rows("SELECT * FROM facts", any_tables):
        for stat in sketches.QUANTILE_STATS:
            if fact[stat] is not None and math.isfinite(fact[stat]):
                groups.setdefault((fact["league_id"], stat), []).append(fact[stat])
    results = estimates.approx_stat_quantiles(spark, any_tables).collect()

    assert Counter(row[:3] for row in results) == {
        (*group, p): 1 for group in groups for p in (25, 50, 75, 90, 99)
    }
    for row in results:
        values = np.array(groups[row.league_id, row.stat])
        quantile = row.percentile / 100
        assert row.value_count == len(values) and row.estimate in values
        assert (values < row.estimate).mean() <= quantile + 0.005 and (
            values <= row.estimate
        ).mean() >= quantile - 0.005


def test_percentiles_are_accurate_on_large_input_with_many_partitions(spark):
    stat_exprs = (
        f"int(id * 7919 % 500000) AS {stat}" for stat in sketches.QUANTILE_STATS
    )
    result_df = sketches.estimate_stat_percentiles(
        spark.range(0, 500_000, 1, 40).selectExpr("'00' AS league_id", *stat_exprs)
    )
    for row in result_df.collect():
        assert row.value_count == 500_000 and row.estimate / 500_000 == pytest.approx(
            row.percentile / 100, abs=0.002
        )


def assert_heavy_hitters(heavy_hitters, counts):
    total = counts.total()
    assert {key for key, count in counts.items() if count >= 0.001 * total} <= {
        key for key, _, _ in heavy_hitters
    }
    for key, estimate, total_rows in heavy_hitters:
        assert (
            counts[key] >= 0.0005 * total
            and abs(estimate - counts[key]) <= 0.0005 * total
            and total_rows == total
        )


def test_finds_hot_request_keys(spark, any_tables):
    counts = Counter(
        row["request_key"]
        for row in query_rows("SELECT request_key FROM career_rows", any_tables)
    )
    assert_heavy_hitters(
        collect_tuples(estimates.approx_hot_request_keys(spark, any_tables)), counts
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(400_000).selectExpr(
        "IF(id % 2 = 0, -id, bigint(sqrt(id * 7919 % 400000))) AS key"
    )
    assert_heavy_hitters(
        collect_tuples(sketches.find_heavy_hitters(df, "key")),
        Counter(df.toArrow()["key"].to_pylist()),
    )


def test_approx_missing_keys_matches_exact_set_difference(spark, any_tables):
    select_keys = "SELECT player_id, league_id, team_id"
    expected = bag(
        run_sql(
            prepend_shared_ctes(
                f"{select_keys} FROM valid_careers EXCEPT {select_keys} FROM facts"
            ),
            any_tables,
        )
    )
    assert bag(estimates.approx_missing_keys(spark, any_tables)) == expected
