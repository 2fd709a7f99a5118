"""Change tracking across fetches. Rows are ordered by ``fetched_at``, even when they arrive late."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hoopmart.functions.scalars import MICROS_PER_SECOND, SECONDS_PER_DAY, utc_day
from hoopmart.model import (
    FACT_KEY,
    HEADLINE_STATS,
    PAYLOAD_TIME_ORDER,
    SOURCE_ORDER,
    TIME_ORDER,
)
from hoopmart.operators.frames import aggregate, union_by_name
from hoopmart.operators.ordered import (
    running_max,
    running_last,
    stretches,
    with_running_aggregates,
)


def build_team_history(roster: DataFrame) -> DataFrame:
    """Collapse each player's typed roster rows into team spells with validity intervals (SCD Type 2)."""
    listings = _deduplicate_deliveries(roster, ["person_id AS player_id", "team_id"])
    return stretches(listings, ["player_id"], TIME_ORDER, "team_id").selectExpr(
        "player_id",
        "int(stretch_no) AS spell_no",
        "team_id",
        "first_row.fetched_at AS valid_from",
        "next_row.fetched_at AS valid_to",
        "length AS listings",
    )


def join_team_as_of(careers: DataFrame, roster: DataFrame) -> DataFrame:
    """As-of join each typed career row to the player's latest roster listing at or before its fetch time.

    Both inputs are unioned into one timeline per player, which avoids join fan-out.
    """
    listing_expr = "struct(team_id, fetched_at) AS listing"
    timeline = union_by_name(
        [
            _deduplicate_deliveries(
                roster, ["person_id AS player_id", "false AS is_career", listing_expr]
            ),
            _deduplicate_deliveries(careers, ["player_id", "true AS is_career", "pts"]),
        ]
    )
    order_cols = ["fetched_at", "is_career", *SOURCE_ORDER]
    matched = with_running_aggregates(
        timeline, ["player_id"], order_cols, newest=running_last("listing")
    ).filter("is_career")
    return matched.selectExpr(
        *SOURCE_ORDER,
        "player_id",
        "fetched_at",
        "pts",
        "newest.team_id AS listed_team_id",
        "newest.fetched_at AS listed_at",
    )


def find_decreasing_totals(careers: DataFrame) -> DataFrame:
    """Return one row per typed career row and headline stat that fell below its previous non-null value."""
    running_aggs = {f"previous_{stat}": running_last(stat) for stat in HEADLINE_STATS}
    with_previous = with_running_aggregates(
        _deduplicate_deliveries(careers, [*FACT_KEY, *HEADLINE_STATS]),
        FACT_KEY,
        TIME_ORDER,
        **running_aggs,
    )
    stack_args = ", ".join(
        f"'{stat}', previous_{stat}, {stat}" for stat in HEADLINE_STATS
    )
    unpivoted = with_previous.selectExpr(
        "*",
        f"stack({len(HEADLINE_STATS)}, {stack_args}) AS (stat, previous_value, current_value)",
    )
    return unpivoted.filter("current_value < previous_value").selectExpr(
        *SOURCE_ORDER, "stat", *FACT_KEY, "previous_value", "current_value"
    )


def compute_daily_lateness(df: DataFrame) -> DataFrame:
    """Compute lateness per UTC fetch day, relative to the latest ``fetched_at`` of responses that arrived earlier."""
    arrivals = aggregate(
        df, ["payload_seq", "fetched_at"], "count(DISTINCT row_no) AS row_count"
    )
    # Entries within a response are sorted by fetch time, so they never make each other look late.
    with_watermark = with_running_aggregates(
        arrivals, [], ["payload_seq", "fetched_at"], newest=running_max("fetched_at")
    )
    lateness_expr = f"greatest((unix_micros(newest) - unix_micros(fetched_at)) DIV {MICROS_PER_SECOND}, 0)"
    return aggregate(
        with_watermark.selectExpr("*", f"{lateness_expr} AS lateness"),
        [f"{utc_day('fetched_at')} AS fetch_day"],
        "sum(row_count) AS row_count",
        "sum(IF(lateness > 0, row_count, 0)) AS late_rows",
        f"sum(IF(lateness > {SECONDS_PER_DAY}, row_count, 0)) AS over_one_day",
        "max(lateness) AS max_lateness_seconds",
    )


def deduplicate_consecutive_payloads(career_payloads: DataFrame) -> DataFrame:
    """Keep the payloads that differ from the previous fetch, adding ``copies`` and ``last_fetched_at``.

    Bodies are compared by SHA-256, so only digests are sorted and each body is shuffled at most once.
    """
    request_cols = ["season", "league_id", "request_key"]
    digests = career_payloads.selectExpr(
        *request_cols, *PAYLOAD_TIME_ORDER, "unhex(sha2(payload, 256)) AS digest"
    )
    deduplicated = stretches(
        digests, request_cols, PAYLOAD_TIME_ORDER, "digest"
    ).selectExpr(
        "first_row.payload_seq",
        "last_row.fetched_at AS last_fetched_at",
        "length AS copies",
    )
    return career_payloads.join(deduplicated, "payload_seq")


def _deduplicate_deliveries(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop redelivered rows. Rows with the same source position are identical, so ``distinct`` is sufficient."""
    return df.selectExpr(*TIME_ORDER, *columns).distinct()
