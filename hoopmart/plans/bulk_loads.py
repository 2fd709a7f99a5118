"""Bulk load jobs that process landed payloads across all runs."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.errors import NothingPublishedError
from hoopmart.functions.scalars import text_literal
from hoopmart.model import (
    CAREER_PAYLOADS,
    CAREER_SET,
    ENDPOINTS,
    MEASURES,
    ROSTER_PAYLOADS,
    ROSTER_SET,
    RUN_KEY,
    SOURCE_ORDER,
    STAR,
    StarSchema,
    Table,
)
from hoopmart.operators import runs
from hoopmart.operators.conform import as_players
from hoopmart.operators.frames import count_rows_per_frame, lookup_join, union_by_name
from hoopmart.operators.intake import (
    FETCHED_TOTALS,
    LISTED_PLAYERS,
    QUARANTINE,
    WARNINGS,
    get_accepted_rows,
    filter_by_runs,
    get_payload_warnings,
    read_typed_entries,
    get_rejected_rows,
    with_run_columns,
)
from hoopmart.plans.loads import MISSING_CAREERS
from hoopmart.plans.publishing import audit_star
from hoopmart.runtime import (
    run_concurrently,
    split_into_batches,
    materialize,
    repartition_if_small,
    staging,
)
from hoopmart.sources.store import Store, open_tables
from hoopmart.sources.tables import TableFolder, empty_table

log = logging.getLogger(__name__)

RUNS_PER_BATCH = 25

_RUN_COLUMNS = {"season": "string", "league_id": "string"}
_COUNT_COLUMNS = {
    "player_count": "bigint",
    "team_count": "bigint",
    "fact_count": "bigint",
}
_REJECTION_REASONS = ("unsound_payload", "invalid_row", "orphan_row", "duplicate_row")
BACKFILLED_RUNS = Table("runs", {**_RUN_COLUMNS, "verdict": "string", **_COUNT_COLUMNS})
SALVAGED_RUNS = Table(
    "runs",
    {
        **_RUN_COLUMNS,
        **_COUNT_COLUMNS,
        **{f"{reason}s": "bigint" for reason in _REJECTION_REASONS},
    },
)
ISSUES = Table(
    "issues",
    {
        **dict.fromkeys(RUN_KEY, "string"),
        "stage": "string",
        "request_key": "bigint",
        "payload_seq": "bigint",
        "row_no": "int",
        "detail": "string",
    },
)
MISSING_BY_RUN = Table(
    "missing_careers_by_run",
    {**dict.fromkeys(RUN_KEY, "string"), **MISSING_CAREERS.columns},
)
# These tables hold multiple runs, so they have distinct names to keep reports from reading them as a single load.
STAR_BY_RUN = tuple(
    Table(
        f"{table.name}_by_run",
        {**table.columns, **dict.fromkeys(RUN_KEY, "string")},
        partition_by=RUN_KEY,
    )
    for table in STAR
)


def ingest_roster(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the valid rows of all roster responses as typed players. Rejected records go to ``quarantine``."""
    entries = read_typed_entries(
        open_tables(spark, data_dir).read_for_parsing(ROSTER_PAYLOADS), ROSTER_SET
    )
    transform = partial(as_players, keep=[*SOURCE_ORDER, "run_league_id AS league_id"])
    return _publish_entries(
        Store(spark, output_dir), entries, LISTED_PLAYERS, transform
    )


def ingest_career_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the valid rows of all career responses as typed totals. Rejected records go to ``quarantine``."""
    entries = read_typed_entries(
        open_tables(spark, data_dir).read_for_parsing(CAREER_PAYLOADS), CAREER_SET
    )
    return _publish_entries(
        Store(spark, output_dir), entries, FETCHED_TOTALS, lambda df: df
    )


def backfill_all_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs_per_wave: int = RUNS_PER_BATCH,
) -> DataFrame:
    """Load every run with strict validation, and report whether each was published or at which stage it failed.

    Runs are loaded in batches, and each batch creates one store version. A rerun skips published runs
    and retries the rest. Use ``read_run`` to read a published run.
    """
    source = open_tables(spark, data_dir)
    store = Store(spark, output_dir)
    published = store.read_across(BACKFILLED_RUNS).filter("verdict = 'published'")
    pending = (
        source.read(ROSTER_PAYLOADS)
        .selectExpr(*_RUN_COLUMNS)
        .distinct()
        .join(published, list(_RUN_COLUMNS), "left_anti")
    )
    return union_by_name([published, load_runs(source, store, pending, runs_per_wave)])


def load_runs(
    source: TableFolder,
    store: Store,
    target_runs: DataFrame,
    runs_per_wave: int = RUNS_PER_BATCH,
) -> DataFrame:
    """Strictly load each ``season`` and ``league_id`` in ``target_runs``, and return its status and row counts.

    A failed run writes only its ``issues``, so its previous load remains the latest. The other runs in a batch
    go through the 15 checks together, and their missing careers and warnings are written alongside their tables.
    """
    rosters = source.read_if_present(ROSTER_PAYLOADS)
    careers = source.read_if_present(CAREER_PAYLOADS)
    results = [empty_table(store.spark, BACKFILLED_RUNS)]
    for batch in split_into_batches(
        target_runs.selectExpr(*_RUN_COLUMNS), list(_RUN_COLUMNS), runs_per_wave
    ):
        batch_runs = batch.collect()
        with store.draft() as folder:
            _backfill(
                folder,
                repartition_if_small(filter_by_runs(rosters, batch_runs)),
                filter_by_runs(careers, batch_runs),
            )
        results.append(folder.read(BACKFILLED_RUNS))
    return union_by_name(results)


def diagnose_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every issue that would fail a strict load of any run, so that they can all be fixed at once."""
    source = open_tables(spark, data_dir)
    roster = materialize(
        read_typed_entries(source.read_for_parsing(ROSTER_PAYLOADS), ROSTER_SET)
    )
    responses = materialize(
        runs.read_career_responses(roster, source.read(CAREER_PAYLOADS)).drop(*MEASURES)
    )
    return _rename_run_league_id(
        runs.find_load_issues(roster, responses).selectExpr(*ISSUES.columns)
    )


def ingest_with_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the valid data of every run without failing on bad records, and return loaded and rejected counts.

    Uses each player's latest well-formed response and keeps the first row of a duplicate key. Rejected payloads
    and rows go to ``quarantine`` with a reason. Use ``read_run`` to read a loaded run.
    """
    source = open_tables(spark, data_dir)
    with staging(spark) as stage, Store(spark, output_dir).draft() as folder:
        entry_dfs = [
            read_typed_entries(source.read_for_parsing(table), result_set)
            for table, result_set in ENDPOINTS
        ]
        roster_entries, career_entries = run_concurrently(
            spark, *(partial(stage, df) for df in entry_dfs)
        )
        roster, responses = run_concurrently(
            spark,
            lambda: stage(runs.reject_duplicates(roster_entries, ROSTER_SET.key)),
            lambda: stage(
                runs.salvage_career_responses(roster_entries, career_entries)
            ),
        )

        star = runs.build_star(roster, responses)
        rejected = union_by_name(
            [
                get_rejected_rows(roster),
                get_rejected_rows(career_entries).filter("row_no IS NULL"),
                get_rejected_rows(responses),
            ]
        )
        folder.write_all(
            [
                *zip(STAR_BY_RUN, star, strict=True),
                (QUARANTINE, rejected.hint("rebalance")),
            ]
        )
        dfs_to_count = {
            "entries": union_by_name(
                [
                    roster_entries.selectExpr(*RUN_KEY),
                    career_entries.selectExpr(*RUN_KEY),
                ]
            ),
            **dict(zip(_COUNT_COLUMNS, star, strict=True)),
            **{
                f"{reason}s": folder.read(QUARANTINE).filter(f"reason = '{reason}'")
                for reason in _REJECTION_REASONS
            },
        }
        folder.write(
            SALVAGED_RUNS,
            _rename_run_league_id(count_rows_per_frame(dfs_to_count, per=RUN_KEY)),
        )
    return folder.read(SALVAGED_RUNS)


def read_run(store: Store, season: str, league_id: str) -> StarSchema:
    """Read one run's tables from a store written by ``backfill_all_runs`` or ``ingest_with_quarantine``."""
    run_filter = (
        f"season = {text_literal(season)} AND run_league_id = {text_literal(league_id)}"
    )
    for folder in reversed(store.versions().values()):
        if (
            not with_run_columns(folder.read(BACKFILLED_RUNS))
            .filter(f"{run_filter} AND player_count IS NOT NULL")
            .isEmpty()
        ):
            return StarSchema(
                *(df.filter(run_filter).drop(*RUN_KEY) for df in _read_runs(folder))
            )
    raise NothingPublishedError(
        f"season {season} of league {league_id} has not been published to {store.root}"
    )


def _publish_entries(
    store: Store,
    entries: DataFrame,
    table: Table,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    entries = materialize(entries)
    with store.draft() as folder:
        folder.write_all(
            [
                (table, transform(get_accepted_rows(entries))),
                (QUARANTINE, get_rejected_rows(entries).hint("rebalance")),
                (WARNINGS, get_payload_warnings(entries).hint("rebalance")),
            ]
        )
    rejected_count, warning_count = count_rows_per_frame(
        {"rejected": folder.read(QUARANTINE), "warned": folder.read(WARNINGS)}
    ).first()
    if rejected_count or warning_count:
        log.warning(
            "%d payloads or rows were set aside and %d warned about; see %s",
            rejected_count,
            warning_count,
            folder.path,
        )
    return folder.read(table)


def _backfill(
    folder: TableFolder, roster_payloads: DataFrame, career_payloads: DataFrame
) -> None:
    with staging(folder.spark) as stage:
        roster = stage(read_typed_entries(roster_payloads, ROSTER_SET))
        responses = stage(runs.read_career_responses(roster, career_payloads))
        folder.write(ISSUES, runs.find_load_issues(roster, responses).hint("rebalance"))
        statuses = stage(runs.get_run_statuses(roster, folder.read(ISSUES)))

        def filter_to_valid_runs(df: DataFrame) -> DataFrame:
            return lookup_join(
                df, statuses.filter("verdict = 'published'"), RUN_KEY, "left_semi"
            )

        star = StarSchema(
            *map(filter_to_valid_runs, runs.build_star(roster, responses))
        )
        folder.write_all(
            [
                *zip(STAR_BY_RUN, star, strict=True),
                (
                    MISSING_BY_RUN,
                    filter_to_valid_runs(
                        runs.find_players_missing_careers(roster, responses)
                    ),
                ),
                (
                    WARNINGS,
                    filter_to_valid_runs(
                        runs.find_load_warnings(roster, responses)
                    ).hint("rebalance"),
                ),
            ]
        )
        written = _read_runs(folder)
        results = statuses.join(
            count_rows_per_frame(
                dict(zip(_COUNT_COLUMNS, written, strict=True)), per=RUN_KEY
            ),
            list(RUN_KEY),
            "left",
        )
        run_concurrently(
            folder.spark,
            partial(
                audit_star,
                folder,
                _with_run_scoped_ids(star),
                _with_run_scoped_ids(written),
            ),
            partial(folder.write, BACKFILLED_RUNS, _rename_run_league_id(results)),
        )


def _read_runs(folder: TableFolder) -> StarSchema:
    # Empty season or league partition values are read back as null, so restore the empty strings.
    return StarSchema(
        *(folder.read(table).fillna("", list(RUN_KEY)) for table in STAR_BY_RUN)
    )


def _with_run_scoped_ids(star: StarSchema) -> StarSchema:
    """Qualify ids with the run key, so that one set of checks validates primary and foreign keys per run."""

    def qualify_ids(df: DataFrame) -> DataFrame:
        for column in {"player_id", "team_id", "current_team_id"} & set(df.columns):
            df = df.withColumn(
                column,
                F.when(
                    F.isnotnull(column), F.struct(*RUN_KEY, F.col(column).alias("id"))
                ),
            )
        return df

    return StarSchema(*map(qualify_ids, star))


def _rename_run_league_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("run_league_id", "league_id")
