"""Streaming jobs for roster rows."""

from pyspark.sql import DataFrame, SparkSession

from hoopmart.functions.scalars import MICROS_PER_SECOND, SECONDS_PER_DAY, time_bucket
from hoopmart.model import (
    CAREER_ROWS,
    ROSTER_ROWS,
    SOURCE_ORDER,
    TEAM_ATTRIBUTES,
    TEAMS,
    Table,
)
from hoopmart.operators.conform import get_valid_roster_rows
from hoopmart.operators.frames import aggregate, lookup_join, union_by_name
from hoopmart.operators.merge import MERGED_TEAMS, merge_teams
from hoopmart.runtime import run_concurrently
from hoopmart.sources.store import Store
from hoopmart.streaming.batches import (
    FILES_PER_BATCH,
    MicroBatch,
    process_available_batches,
    read_upserted,
    read_overwritten,
    read_stream,
)
from hoopmart.streaming.newest import (
    TIME_ORDER_EXPRS,
    build_latest_changelog,
    get_latest_candidates,
)

LIVE_TEAMS = Table("teams", {**MERGED_TEAMS.columns, "current_players": "bigint"})

_PLAYER_DAY_COLUMNS = {"day": "bigint", "player_id": "bigint"}
_LISTING_COLUMNS = {
    "payload_seq": "bigint",
    "row_no": "int",
    "player_id": "bigint",
    "fetched_at": "timestamp",
}
PENDING_LISTINGS = Table(
    "waiting_listings",
    {**_LISTING_COLUMNS, "is_answered": "boolean", "day": "bigint"},
    key=(*_PLAYER_DAY_COLUMNS, *SOURCE_ORDER),
    partition_by=("day",),
)
# Per player and UTC day: the times of that day's last response and the next day's first, in epoch microseconds.
RESPONSE_TIMES = Table(
    "answer_times",
    {"player_id": "bigint", "today": "bigint", "tomorrow": "bigint", "day": "bigint"},
    key=tuple(_PLAYER_DAY_COLUMNS),
    partition_by=("day",),
)


def stream_team_dimension(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the team dimension, with player counts based on each player's latest roster listing.

    Each listing is unpivoted into four ranking groups: one selects the player's latest listing, and the others
    select the first non-null value of each team attribute. Only changes to a top-ranked row update the table.
    """

    def write_batch(batch: MicroBatch) -> None:
        changes_df = batch.stage(batch.rows)
        existing_df = read_overwritten(batch.store, LIVE_TEAMS)
        count_deltas_df = changes_df.filter("contest = 'player'").selectExpr(
            "team_id", "sign AS current_players"
        )
        counts_df = aggregate(
            union_by_name([existing_df, count_deltas_df]),
            ["team_id"],
            "sum(current_players) AS current_players",
        )
        teams_df = merge_teams(
            existing_df, changes_df, changes_df.select("team_id")
        ).join(counts_df, "team_id", "left")
        batch.folder.write(LIVE_TEAMS, teams_df.fillna(0, "current_players"))

    ranking_exprs = [
        f"person_id, 'player', {', '.join(TIME_ORDER_EXPRS)}",
        *(
            f"team_id, '{name}', bigint({name} IS NOT NULL), ~payload_seq, ~row_no"
            for name in TEAM_ATTRIBUTES
        ),
    ]
    # Put the ID first because Spark sorts fastest when the leading column has high cardinality.
    key_columns = ["about", "contest"]
    order_by = ["major", "middle", "minor"]
    unpivoted_df = get_valid_roster_rows(
        read_stream(spark, data_dir, ROSTER_ROWS, files_per_batch)
    ).selectExpr(
        "*",
        f"stack({len(ranking_exprs)}, {', '.join(ranking_exprs)}) AS ({', '.join(key_columns + order_by)})",
    )
    attribute_exprs = [
        f"IF(contest = '{name}', {name}, NULL) AS {name}" for name in TEAM_ATTRIBUTES
    ]
    candidates_df = get_latest_candidates(
        unpivoted_df,
        key_columns,
        order_by,
        ["team_id", *attribute_exprs, *SOURCE_ORDER],
    )
    store = Store(spark, output_dir)
    process_available_batches(
        build_latest_changelog(candidates_df, key_columns), store, write_batch
    )
    return read_overwritten(store, LIVE_TEAMS).selectExpr(
        *TEAMS.columns, "current_players"
    )


def stream_unanswered_roster(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track roster listings for which no career row was fetched within the following 24 hours.

    Either row may arrive first, and a late-arriving response removes its listing from the table. The 24-hour
    window covers the rest of the listing's day and the start of the next, so only a player's first and last
    response of each day are needed. This bounds the join regardless of how often a player is polled.
    Response times and pending listings are partitioned by day, and each batch reads only the affected partitions.
    """
    day_expr = time_bucket("fetched_at", SECONDS_PER_DAY)
    micros_expr = "unix_micros(fetched_at)"

    def write_batch(batch: MicroBatch) -> None:
        batch_df = batch.stage(batch.rows)
        responses_df = batch_df.filter("is_answer").selectExpr(
            "player_id",
            f"stack(2, {day_expr}, {micros_expr}, NULL, {day_expr} - 1, NULL, {micros_expr}) AS (day, today, tomorrow)",
        )
        listings_df = batch_df.filter("NOT is_answer").selectExpr(
            *_LISTING_COLUMNS, f"{day_expr} AS day"
        )
        affected_keys_df = batch.stage(
            union_by_name([responses_df, listings_df])
            .selectExpr(*_PLAYER_DAY_COLUMNS)
            .distinct()
        )
        all_responses_df = union_by_name(
            [
                read_upserted(batch.store, RESPONSE_TIMES, only=affected_keys_df),
                responses_df,
            ]
        )
        response_times_df = batch.stage(
            aggregate(
                all_responses_df,
                RESPONSE_TIMES.key,
                "max(today) AS today",
                "min(tomorrow) AS tomorrow",
            )
        )

        pending_df = read_upserted(
            batch.store, PENDING_LISTINGS, only=affected_keys_df
        ).filter("NOT is_answered")
        candidates_df = aggregate(
            union_by_name([pending_df, listings_df]),
            [*_LISTING_COLUMNS, "day"],
            "count(is_answered) > 0 AS was_waiting",
        )
        match_condition = f"today >= {micros_expr} OR tomorrow <= {micros_expr} + {SECONDS_PER_DAY * MICROS_PER_SECOND}"
        status_df = lookup_join(
            candidates_df, response_times_df, RESPONSE_TIMES.key
        ).selectExpr("*", f"({match_condition}) IS TRUE AS is_answered")
        run_concurrently(
            spark,
            lambda: batch.upsert(RESPONSE_TIMES, response_times_df),
            lambda: batch.upsert(
                PENDING_LISTINGS,
                status_df.filter("is_answered = was_waiting"),
                obsolete="is_answered",
            ),
        )

    store = Store(spark, output_dir)
    roster_df = get_valid_roster_rows(
        read_stream(spark, data_dir, ROSTER_ROWS, files_per_batch)
    )
    careers_df = read_stream(spark, data_dir, CAREER_ROWS, files_per_batch)
    events_df = union_by_name(
        [
            roster_df.selectExpr(
                "false AS is_answer",
                "person_id AS player_id",
                "fetched_at",
                *SOURCE_ORDER,
            ),
            careers_df.selectExpr(
                "true AS is_answer", "request_key AS player_id", "fetched_at"
            ),
        ]
    )
    process_available_batches(events_df, store, write_batch)
    return (
        read_upserted(store, PENDING_LISTINGS)
        .filter("NOT is_answered")
        .selectExpr(*_LISTING_COLUMNS)
    )
