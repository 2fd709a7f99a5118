"""Strict single-run loads that publish landed responses as a star schema or fail with a descriptive error."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.errors import DataQualityError, HoopmartError, ResponseShapeError
from hoopmart.model import (
    CAREER_PAYLOADS,
    DEFAULT_LEAGUE_ID,
    DEFAULT_SEASON,
    ROSTER_PAYLOADS,
    ROSTER_SET,
    RUN_KEY,
    SOURCE_ORDER,
    STAR,
    StarSchema,
    Table,
)
from hoopmart.operators import runs
from hoopmart.operators.frames import aggregate, count_rows_per_frame, top_n_per_group
from hoopmart.operators.intake import (
    WARNINGS,
    get_accepted_rows,
    limit_rows,
    filter_by_run,
    read_typed_entries,
)
from hoopmart.operators.reports import (
    build_standard_reports,
    team_summary,
    build_leaderboard,
)
from hoopmart.plans.publishing import audit_star
from hoopmart.runtime import run_concurrently, staging
from hoopmart.sources.store import Store, open_tables
from hoopmart.sources.tables import TableFolder, empty_star, empty_table, literal_table

log = logging.getLogger(__name__)

RUN_SUMMARY = Table(
    "run_summary",
    {
        "status": "string",
        "source_player_count": "bigint",
        "loaded_player_count": "bigint",
        "loaded_team_count": "bigint",
        "source_career_row_count": "bigint",
        "loaded_career_row_count": "bigint",
        "missing_career_count": "bigint",
        "warning_count": "bigint",
    },
)
MISSING_CAREERS = Table(
    "missing_careers", {"player_id": "bigint", "payload_seq": "bigint", "row_no": "int"}
)
ROSTER_POSITIONS = Table("roster_places", {"person_id": "bigint", "place": "int"})
TRIAL_PLAYERS = Table(
    "trial_players",
    {
        "place": "int",
        "player_id": "bigint",
        "display_first_last": "string",
        "current_team_id": "bigint",
        "team_abbreviation": "string",
        "fact_rows": "bigint",
    },
)
EXAMPLES_PER_FAILURE = 5


def load_run(
    landing_tables: TableFolder,
    store: Store,
    season: str,
    league_id: str,
    max_players: int | None = None,
) -> TableFolder:
    """Publish a run as the store's next version, or raise and leave the store unchanged.

    Writes ``run_summary``, ``missing_careers``, ``warnings`` and ``quality_checks`` alongside the star schema.
    If ``max_players`` is set, only that many leading roster rows are loaded, the other tables are filtered to
    match, and ``roster_places`` records the selected rows.
    """
    with staging(store.spark) as stage:
        roster_df = stage(
            read_typed_entries(
                filter_by_run(
                    landing_tables.read_for_parsing(ROSTER_PAYLOADS), season, league_id
                ),
                ROSTER_SET,
            )
        )
        career_payloads_df = filter_by_run(
            landing_tables.read(CAREER_PAYLOADS), season, league_id
        )
        if max_players is not None:
            roster_df = stage(limit_rows(roster_df, max_players))
            # Semi-join to at most ``max_players`` IDs so that a smoke run skips parsing all other responses.
            career_payloads_df = career_payloads_df.join(
                runs.listed_players(roster_df, "request_key"),
                "request_key",
                "left_semi",
            )
        responses_df = stage(runs.read_career_responses(roster_df, career_payloads_df))
        _raise_on_issues(roster_df, runs.find_load_issues(roster_df, responses_df))

        source = runs.build_star(roster_df, responses_df)
        outputs = [
            *zip(STAR, source, strict=True),
            (
                MISSING_CAREERS,
                runs.find_players_missing_careers(roster_df, responses_df),
            ),
            (
                WARNINGS,
                runs.find_load_warnings(roster_df, responses_df).hint("rebalance"),
            ),
        ]
        if max_players is not None:
            outputs.append(
                (
                    ROSTER_POSITIONS,
                    top_n_per_group(
                        get_accepted_rows(roster_df), RUN_KEY, SOURCE_ORDER, max_players
                    ),
                )
            )
        with store.draft() as folder:
            folder.write_all(outputs)
            run_concurrently(
                store.spark,
                partial(audit_star, folder, source),
                partial(_write_summary, folder, source),
                partial(_log_warnings, folder),
            )
    return folder


def ingest_full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: str = DEFAULT_SEASON,
    league_id: str = DEFAULT_LEAGUE_ID,
    max_players: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load a run and return a one-row summary. On failure, raise if ``strict``, otherwise report status ``failed``."""
    loaded_tables = _try_load(
        data_dir, Store(spark, output_dir), season, league_id, max_players, strict
    )
    if loaded_tables is None:
        return literal_table(
            spark, RUN_SUMMARY, [("failed", *[None] * (len(RUN_SUMMARY.columns) - 1))]
        )
    return loaded_tables.read(RUN_SUMMARY)


def ingest_smoke_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: str = DEFAULT_SEASON,
    league_id: str = DEFAULT_LEAGUE_ID,
    max_players: int = 5,
    strict: bool = False,
) -> DataFrame:
    """Smoke test the load on the first few roster rows and return the published players; empty on failure."""
    loaded_tables = _try_load(
        data_dir, Store(spark, output_dir), season, league_id, max_players, strict
    )
    if loaded_tables is None:
        return empty_table(spark, TRIAL_PLAYERS)
    star = loaded_tables.read_star()
    players_df = (
        build_leaderboard(star.players, star.teams)
        .join(
            loaded_tables.read(ROSTER_POSITIONS).withColumnRenamed(
                "person_id", "player_id"
            ),
            "player_id",
        )
        .join(
            aggregate(star.facts, ["player_id"], "count(*) AS fact_rows"),
            "player_id",
            "left",
        )
    )
    return (
        players_df.fillna({"fact_rows": 0})
        .selectExpr(*TRIAL_PLAYERS.columns)
        .orderBy("place")
    )


def ingest_and_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: str = DEFAULT_SEASON,
    league_id: str = DEFAULT_LEAGUE_ID,
    strict: bool = False,
) -> DataFrame:
    """Load a run, publish its six reports under ``reports``, and return the team summary; empty on failure."""
    store = Store(spark, output_dir)
    loaded_tables = _try_load(data_dir, store, season, league_id, None, strict)
    if loaded_tables is None:
        return team_summary(empty_star(spark))
    reports = Store(spark, f"{store.root}/reports").publish(
        build_standard_reports(loaded_tables.read_star())
    )
    return reports["current_team_career_summary"]


def _try_load(
    data_dir: str,
    store: Store,
    season: str,
    league_id: str,
    max_players: int | None,
    strict: bool,
) -> TableFolder | None:
    try:
        return load_run(
            open_tables(store.spark, data_dir), store, season, league_id, max_players
        )
    except HoopmartError as error:
        if strict:
            raise
        log.error(
            "Season %s of league %s was not published: %s", season, league_id, error
        )
        return None


def _raise_on_issues(roster_df: DataFrame, issues_df: DataFrame) -> None:
    """Raise for the earliest stage with issues, reporting the issue count and the first few examples."""
    first_issues_df = issues_df.orderBy(
        F.expr(runs.STAGE_NUMBER), *SOURCE_ORDER, "detail"
    ).limit(EXAMPLES_PER_FAILURE)
    location_sql = (
        "'payload ' || payload_seq, 'row ' || row_no, 'player ' || request_key"
    )
    messages_df = first_issues_df.selectExpr(
        "stage", f"concat_ws(', ', {location_sql}, detail) AS text"
    )
    examples, is_roster_empty = run_concurrently(
        roster_df.sparkSession, messages_df.collect, roster_df.isEmpty
    )
    if is_roster_empty:
        raise DataQualityError("roster_empty: no roster has landed for this run")
    if examples:
        stage = examples[0].stage
        count = issues_df.filter(f"stage = '{stage}'").count()
        details = "; ".join(
            example.text for example in examples if example.stage == stage
        )
        error_cls = ResponseShapeError if stage.endswith("_shape") else DataQualityError
        raise error_cls(f"{stage}: {count} found, beginning with {details}")


def _log_warnings(folder: TableFolder) -> None:
    count, example = (
        folder.read(WARNINGS).selectExpr("count(*)", "max(warning)").first()
    )
    if count:
        log.warning(
            "%d warnings, such as '%s'; see %s",
            count,
            example,
            folder.location(WARNINGS),
        )


def _write_summary(folder: TableFolder, source: StarSchema) -> None:
    loaded = folder.read_star()
    counts_df = count_rows_per_frame(
        {
            "source_player_count": source.players,
            "loaded_player_count": loaded.players,
            "loaded_team_count": loaded.teams,
            "source_career_row_count": source.facts,
            "loaded_career_row_count": loaded.facts,
            "missing_career_count": folder.read(MISSING_CAREERS),
            "warning_count": folder.read(WARNINGS).filter("row_no IS NOT NULL"),
        }
    )
    folder.write(RUN_SUMMARY, counts_df.selectExpr("'published' AS status", "*"))
