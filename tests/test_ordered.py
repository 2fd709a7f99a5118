from itertools import groupby
from random import Random

import pytest

from hoopmart.operators.ordered import (
    RangeSlicer,
    running_max,
    running_last,
    stretches,
    running_sum,
)
from tests.building import frame
from tests.comparing import bag, collect_tuples


def make_skewed_rows(hot_share):
    """Return (group, unique position, value) rows with about ``hot_share`` of them on two hot keys, one of them null."""
    rng = Random(0)
    groups = [
        (
            rng.choice([None, "hot"])
            if rng.random() < hot_share
            else str(rng.randrange(500))
        )
        for _ in range(2000)
    ]
    return [
        (group, position, rng.choice([None, 1, 1, 1, position]))
        for position, group in enumerate(groups)
    ]


@pytest.mark.parametrize(
    ("hot_share", "groups", "is_needed"),
    [(0, ["g"], False), (0.7, ["g"], True), (0, [], True)],
)
def test_sliced_scan_matches_window_functions(spark, hot_share, groups, is_needed):
    df = frame(
        spark, "g string, place int, value int", make_skewed_rows(hot_share)
    ).repartition(3)
    slicer = RangeSlicer(df, groups, ["place"])
    scanned_df = slicer.scan(
        df,
        total=running_sum("value"),
        most=running_max("value"),
        known=running_last("value"),
    )

    partition_clause = "PARTITION BY g" if groups else ""
    window = f"OVER ({partition_clause} ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    assert slicer.is_needed == is_needed
    assert bag(scanned_df) == bag(
        df.selectExpr(
            "*",
            f"sum(value) {window}",
            f"max(value) {window}",
            f"last(value, true) {window}",
        )
    )


@pytest.mark.parametrize("hot_share", [0, 0.7])
def test_consecutive_runs_match_sequential_reference(spark, hot_share):
    # The appended rows form a single run of equal values that spans several slices.
    rows = make_skewed_rows(hot_share) + [
        ("hot", position, 5) for position in range(2000, 2000 + int(1000 * hot_share))
    ]
    expected = []
    for group in {group for group, _, _ in rows}:
        runs = [
            list(run)
            for _, run in groupby(
                (row for row in rows if row[0] == group), key=lambda row: row[2]
            )
        ]
        starts = [(run[0][1],) for run in runs] + [None]
        expected += [
            (
                group,
                run[0][2],
                index + 1,
                len(run),
                starts[index],
                (run[-1][1],),
                starts[index + 1],
            )
            for index, run in enumerate(runs)
        ]

    actual = collect_tuples(
        stretches(
            frame(spark, "g string, n int, value int", rows), ["g"], ["n"], "value"
        )
    )
    assert len(actual) == len(expected) and set(actual) == set(expected)
