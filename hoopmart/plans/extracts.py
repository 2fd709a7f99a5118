"""Jobs that cast the raw string columns of the weekly extracts and derive the team dimension from them."""

import logging

from pyspark.sql import DataFrame, SparkSession

from hoopmart.functions.scalars import text_literal
from hoopmart.model import (
    CAREER_ROWS,
    CAREER_SET,
    DEFAULT_LEAGUE_ID,
    DEFAULT_SEASON,
    ENDPOINTS,
    EXTRACTS,
    FACTS,
    ROSTER_ROWS,
    ROSTER_SET,
    SOURCE_ORDER,
)
from hoopmart.operators import audits, conform
from hoopmart.operators.frames import union_by_name
from hoopmart.operators.intake import (
    ENTRY_COLUMNS,
    QUARANTINE,
    filter_by_run,
    read_raw_entries,
)
from hoopmart.runtime import staging
from hoopmart.sources.store import Store, open_tables

log = logging.getLogger(__name__)


def read_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the roster extract and return its valid rows with typed columns."""
    return conform.get_valid_roster_rows(
        open_tables(spark, data_dir).read_for_parsing(ROSTER_ROWS)
    )


def read_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the career extract and return its valid rows with typed columns."""
    return conform.get_valid_career_rows(
        open_tables(spark, data_dir).read_for_parsing(CAREER_ROWS)
    )


def build_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: str = DEFAULT_SEASON,
    league_id: str = DEFAULT_LEAGUE_ID,
) -> DataFrame:
    """Flatten one run's responses into ``roster_rows`` and ``career_rows``, and return the latter.

    Values remain strings, so nothing is lost to casting, and malformed responses are recorded in ``quarantine``.
    The output store can be passed to any batch job that reads extracts, with the same ``season``.
    """
    source = open_tables(spark, data_dir)
    extracts = []
    malformed = []
    with staging(spark) as stage, Store(spark, output_dir).draft() as folder:
        for (payload_table, result_set), (extract_table, _) in zip(
            ENDPOINTS, EXTRACTS, strict=True
        ):
            entries = stage(
                read_raw_entries(
                    filter_by_run(
                        source.read_for_parsing(payload_table), season, league_id
                    ),
                    result_set,
                )
            )
            extracts.append((extract_table, entries.filter("row_no IS NOT NULL")))
            malformed.append(
                entries.selectExpr(*ENTRY_COLUMNS, "shape_detail AS detail").filter(
                    "detail IS NOT NULL"
                )
            )
        folder.write_all(
            [
                *extracts,
                (
                    QUARANTINE,
                    union_by_name(malformed).selectExpr(
                        "*", "'unsound_payload' AS reason"
                    ),
                ),
            ]
        )
    if count := folder.read(QUARANTINE).count():
        log.warning(
            "%d unsound responses were left out; see %s",
            count,
            folder.location(QUARANTINE),
        )
    return folder.read(CAREER_ROWS)


def normalize_players(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: str = DEFAULT_SEASON,
) -> DataFrame:
    """Return the valid roster rows as typed players, and publish the rest to ``invalid_rows``."""
    typed_df = conform.cast_and_validate(
        open_tables(spark, data_dir).read_for_parsing(ROSTER_ROWS), ROSTER_SET
    )
    return conform.as_players(
        _quarantine_invalid_rows(typed_df, Store(spark, output_dir)),
        text_literal(season),
        keep=SOURCE_ORDER,
    )


def normalize_career_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the valid career rows as typed facts, and publish the rest to ``invalid_rows``."""
    typed_df = conform.cast_and_validate(
        open_tables(spark, data_dir).read_for_parsing(CAREER_ROWS), CAREER_SET
    )
    return _quarantine_invalid_rows(typed_df, Store(spark, output_dir)).selectExpr(
        *SOURCE_ORDER, "request_key", *FACTS.columns
    )


def coercion_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw value that would fail a load, with its field and the failure reason."""
    extracts = open_tables(spark, data_dir)
    typed_dfs = {
        table.name: conform.cast_and_validate(
            extracts.read_for_parsing(table), result_set
        )
        for table, result_set in EXTRACTS
    }
    return union_by_name(
        conform.explode_cell_errors(df).selectExpr(f"'{name}' AS dataset", "*")
        for name, df in typed_dfs.items()
    )


def flag_key_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a warning for each career row whose player id differs from the requested id."""
    mismatches = conform.find_key_mismatches(read_careers(spark, data_dir))
    return mismatches.selectExpr(*SOURCE_ORDER, "request_key", "player_id", "warning")


def build_team_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the team dimension from the team ids and attributes in the roster and career rows."""
    return conform.team_dimension(
        read_roster(spark, data_dir), read_careers(spark, data_dir)
    ).orderBy("team_id")


def team_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicting team attributes in the roster rows, and which value the team dimension uses."""
    return audits.find_team_attribute_conflicts(read_roster(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, parseability and value range of each numeric column in the raw career extract."""
    return audits.profile_numeric_columns(
        open_tables(spark, data_dir).read_for_parsing(CAREER_ROWS), CAREER_SET
    )


def _quarantine_invalid_rows(typed_df: DataFrame, store: Store) -> DataFrame:
    """Publish the invalid rows and return the valid ones. Scanning the extract twice is cheaper than materializing it."""
    invalid_df = (
        typed_df.filter("faults IS NOT NULL")
        .selectExpr(*SOURCE_ORDER, "faults")
        .hint("rebalance")
    )
    if count := store.replace("invalid_rows", invalid_df).count():
        log.warning("%d invalid rows were set aside in %s", count, store.root)
    return conform.valid_rows(typed_df)
