"""Streaming jobs that monitor the service's schema drift and the fetcher's health."""

from pyspark.sql import DataFrame, SparkSession

from hoopmart.model import ENDPOINTS, FETCH_ATTEMPTS, ResultSet, Table
from hoopmart.operators.attempts import HEALTH_METRICS, compute_hourly_health
from hoopmart.operators.drift import detect_header_drift, with_endpoint
from hoopmart.operators.frames import aggregate, union_by_name
from hoopmart.operators.payloads import inspect_payloads
from hoopmart.runtime import run_concurrently, repartition_if_small
from hoopmart.sources.store import Store
from hoopmart.streaming.batches import (
    FILES_PER_BATCH,
    MicroBatch,
    process_available_batches,
    read_upserted,
    read_overwritten,
    read_stream,
)

_DRIFT_KEY_COLUMNS = {"endpoint": "string", "kind": "string", "header": "string"}
_FIRST_SEEN_COLUMNS = {"first_seen": "timestamp", "first_payload_seq": "bigint"}
DRIFTS = Table(
    "drifts",
    {
        **_DRIFT_KEY_COLUMNS,
        "payloads": "bigint",
        **_FIRST_SEEN_COLUMNS,
        "last_seen": "timestamp",
    },
    key=tuple(_DRIFT_KEY_COLUMNS),
)
ALERTS = Table("alerts", {**_DRIFT_KEY_COLUMNS, **_FIRST_SEEN_COLUMNS})
SEEN_CALLS = Table("seen_calls", {"attempt_id": "bigint"}, key=("attempt_id",))
FETCH_HEALTH = Table(
    "fetch_health",
    {
        "window_start": "timestamp",
        **dict.fromkeys(HEALTH_METRICS, "bigint"),
        "mean_elapsed_ms": "double",
    },
    key=("window_start",),
)


def stream_drift_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain running counts of added and missing headers for both endpoints.

    The first batch to detect a drift appends one row to ``alerts``. Read it with ``Store.read_across``.
    """

    def get_drift_events(batch: MicroBatch, result_set: ResultSet) -> DataFrame:
        payloads_df = repartition_if_small(
            batch.rows.filter(f"endpoint = '{result_set.endpoint}'")
        )
        return detect_header_drift(
            inspect_payloads(payloads_df, result_set)
        ).selectExpr(
            *DRIFTS.key,
            "1L AS payloads",
            "fetched_at AS first_seen",
            "payload_seq AS first_payload_seq",
            "fetched_at AS last_seen",
        )

    def write_batch(batch: MicroBatch) -> None:
        existing_df = read_overwritten(batch.store, DRIFTS).selectExpr(
            "*", "true AS known"
        )
        drifts_df = aggregate(
            union_by_name(
                [
                    existing_df,
                    *(
                        get_drift_events(batch, result_set)
                        for _, result_set in ENDPOINTS
                    ),
                ]
            ),
            DRIFTS.key,
            "sum(payloads) AS payloads",
            "min(first_seen) AS first_seen",
            "min_by(first_payload_seq, struct(first_seen, first_payload_seq)) AS first_payload_seq",
            "max(last_seen) AS last_seen",
            "count(known) = 0 AS is_new",
        )
        drifts_df = batch.stage(drifts_df)
        batch.folder.write_all(
            [(DRIFTS, drifts_df), (ALERTS, drifts_df.filter("is_new"))]
        )

    store = Store(spark, output_dir)
    streams = (
        with_endpoint(read_stream(spark, data_dir, table, files_per_batch), result_set)
        for table, result_set in ENDPOINTS
    )
    process_available_batches(union_by_name(streams), store, write_batch)
    return read_overwritten(store, DRIFTS)


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain fetch error counts and latency over a one-hour sliding window, deduplicating logged attempts."""

    def write_batch(batch: MicroBatch) -> None:
        attempts_df = batch.stage(batch.rows.distinct())
        new_attempts_df = attempts_df.join(
            read_upserted(batch.store, SEEN_CALLS, only=attempts_df),
            "attempt_id",
            "left_anti",
        )
        delta_df = compute_hourly_health(new_attempts_df)
        windows_df = aggregate(
            union_by_name(
                [
                    read_upserted(batch.store, FETCH_HEALTH).join(
                        delta_df, "window_start", "left_semi"
                    ),
                    delta_df,
                ]
            ),
            FETCH_HEALTH.key,
            *(f"sum({name}) AS {name}" for name in HEALTH_METRICS),
            "try_divide(sum(total_elapsed_ms), sum(timed_attempts)) AS mean_elapsed_ms",
        )
        run_concurrently(
            spark,
            lambda: batch.upsert(SEEN_CALLS, new_attempts_df),
            lambda: batch.upsert(FETCH_HEALTH, windows_df),
        )

    store = Store(spark, output_dir)
    attempt_log_df = read_stream(spark, data_dir, FETCH_ATTEMPTS, files_per_batch)
    process_available_batches(
        attempt_log_df.selectExpr("attempt_id", "sent_at", "http_status", "elapsed_ms"),
        store,
        write_batch,
    )
    return read_upserted(store, FETCH_HEALTH).drop("timed_attempts", "total_elapsed_ms")
