"""Streaming jobs for career responses and career rows."""

from pyspark.sql import DataFrame, SparkSession

from hoopmart.functions.labels import summary_team_label
from hoopmart.functions.scalars import utc_day
from hoopmart.model import (
    CAREER_PAYLOADS,
    CAREER_ROWS,
    CAREER_SET,
    FACT_KEY,
    FACTS,
    PLAYERS,
    TEAMS,
    TIME_ORDER,
    Table,
)
from hoopmart.operators.conform import get_valid_career_rows
from hoopmart.operators.frames import aggregate, union_by_name
from hoopmart.operators.intake import (
    FETCHED_TOTALS,
    QUARANTINE,
    get_accepted_rows,
    read_typed_entries,
    get_rejected_rows,
)
from hoopmart.operators.merge import with_time_order_columns, get_latest_facts
from hoopmart.operators.reports import SUMMED_STATS, build_leaderboard
from hoopmart.runtime import repartition_if_small
from hoopmart.sources.store import Store, open_tables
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

# SQL expressions for each parsed entry's contribution to the daily intake metrics.
_INTAKE_METRICS = {
    "payloads": "int(opens_payload)",
    "unsound_payloads": "int(reason <=> 'unsound_payload')",
    "empty_payloads": "int(row_no IS NULL AND reason IS NULL)",
    "valid_rows": "int(row_no IS NOT NULL AND reason IS NULL)",
    "invalid_rows": "int(reason <=> 'invalid_row')",
    "points": "IF(reason IS NULL, pts, NULL)",
}
DAILY_INTAKE = Table(
    "daily_intake",
    {
        "season": "string",
        "league_id": "string",
        "fetch_day": "date",
        **dict.fromkeys(_INTAKE_METRICS, "bigint"),
    },
    key=("season", "league_id", "fetch_day"),
)

LATEST_TOTALS = Table(
    "latest_totals",
    with_time_order_columns(FACTS).columns,
    key=FACT_KEY,
    newest_by=TIME_ORDER,
)
# Track a non-null count for each sum, since the sum must revert to null when its last value is retracted.
_SUMMARY_METRICS = (
    "fact_rows",
    *SUMMED_STATS.values(),
    *(f"{stat}_values" for stat in SUMMED_STATS),
)
TEAM_SUMMARY = Table(
    "team_summary",
    {"current_team": "string", **dict.fromkeys(_SUMMARY_METRICS, "bigint")},
)


def stream_career_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Parse career responses as they land, and return the daily intake counts.

    Each batch appends valid rows to ``fetched_totals`` and rejected rows to ``quarantine``. Read either table
    with ``Store.read_across``.
    """

    def write_batch(batch: MicroBatch) -> None:
        entries_df = batch.stage(
            read_typed_entries(repartition_if_small(batch.rows), CAREER_SET)
        )
        metrics_df = entries_df.selectExpr(
            "season",
            "run_league_id AS league_id",
            f"{utc_day('fetched_at')} AS fetch_day",
            *(f"{expr} AS {name}" for name, expr in _INTAKE_METRICS.items()),
        )
        combined_df = union_by_name(
            [read_overwritten(batch.store, DAILY_INTAKE), metrics_df]
        )
        intake_df = aggregate(
            combined_df,
            DAILY_INTAKE.key,
            *(f"sum({name}) AS {name}" for name in _INTAKE_METRICS),
        )
        rejected_df = get_rejected_rows(entries_df).hint("rebalance")
        batch.folder.write_all(
            [
                (FETCHED_TOTALS, get_accepted_rows(entries_df)),
                (QUARANTINE, rejected_df),
                (DAILY_INTAKE, intake_df),
            ]
        )

    store = Store(spark, output_dir)
    process_available_batches(
        read_stream(spark, data_dir, CAREER_PAYLOADS, files_per_batch),
        store,
        write_batch,
    )
    return read_overwritten(store, DAILY_INTAKE)


def stream_latest_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the latest totals for each fact key. A late-arriving row never overwrites a newer one."""

    def write_batch(batch: MicroBatch) -> None:
        batch.upsert(
            LATEST_TOTALS,
            get_latest_facts(get_valid_career_rows(repartition_if_small(batch.rows))),
        )

    store = Store(spark, output_dir)
    process_available_batches(
        read_stream(spark, data_dir, CAREER_ROWS, files_per_batch), store, write_batch
    )
    return read_upserted(store, LATEST_TOTALS).drop("row_no")


def stream_team_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    store_dir: str | None = None,
) -> DataFrame:
    """Maintain career points, rebounds and assists per current team as refetched totals replace older ones.

    Each batch subtracts superseded rows from the sums and adds their replacements, so it reads and writes
    state only for its own keys. Players and teams are read from ``store_dir`` if given.
    """
    tables = open_tables(spark, store_dir or data_dir)
    team_labels_df = build_leaderboard(
        tables.read(PLAYERS), tables.read(TEAMS)
    ).selectExpr("player_id", f"{summary_team_label()} AS current_team")

    def write_batch(batch: MicroBatch) -> None:
        delta_df = batch.rows.selectExpr(
            "current_team",
            "sign AS fact_rows",
            *(f"sign * {stat} AS {total}" for stat, total in SUMMED_STATS.items()),
            *(f"IF({stat} IS NULL, 0, sign) AS {stat}_values" for stat in SUMMED_STATS),
        )
        summary_df = aggregate(
            union_by_name([read_overwritten(batch.store, TEAM_SUMMARY), delta_df]),
            ["current_team"],
            "sum(fact_rows) AS fact_rows",
            *(
                f"IF(sum({stat}_values) > 0, sum({total}), NULL) AS {total}"
                for stat, total in SUMMED_STATS.items()
            ),
            *(f"sum({stat}_values) AS {stat}_values" for stat in SUMMED_STATS),
        )
        batch.folder.write(TEAM_SUMMARY, summary_df.filter("fact_rows > 0"))

    store = Store(spark, output_dir)
    careers_df = get_valid_career_rows(
        read_stream(spark, data_dir, CAREER_ROWS, files_per_batch)
    )
    candidates_df = get_latest_candidates(
        careers_df, FACT_KEY, TIME_ORDER_EXPRS, list(SUMMED_STATS)
    ).join(team_labels_df, "player_id")
    process_available_batches(
        build_latest_changelog(candidates_df, FACT_KEY), store, write_batch
    )
    return read_overwritten(store, TEAM_SUMMARY).selectExpr(
        "current_team", "fact_rows", *SUMMED_STATS.values()
    )
