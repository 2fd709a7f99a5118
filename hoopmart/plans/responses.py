"""Structure validation, schema drift detection, coverage checks and compaction for landed responses."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hoopmart.model import (
    CAREER_PAYLOADS,
    ENDPOINTS,
    ROSTER_PAYLOADS,
    ROSTER_SET,
    ResultSet,
)
from hoopmart.operators import coverage, drift
from hoopmart.operators.frames import union_by_name
from hoopmart.operators.history import deduplicate_consecutive_payloads
from hoopmart.operators.payloads import (
    find_result_set,
    inspect_payloads,
    open_result_set,
    parse_payloads,
)
from hoopmart.sources.landed_files import read_landed_files
from hoopmart.sources.store import Store, open_tables


def account_for_roster_files(spark: SparkSession, files_dir: str) -> DataFrame:
    """Return one row per landed roster response file, including empty and malformed files."""
    return inspect_payloads(read_landed_files(spark, files_dir), ROSTER_SET).selectExpr(
        "payload_seq",
        "season",
        "league_id",
        "byte_count",
        "shape_fault IS NULL AS sound",
        "row_count",
    )


def select_result_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the expected result set in each response, or report why it was not found and which sets are present."""
    return drift.summarize_search_outcomes(
        _process_both_endpoints(spark, data_dir, find_result_set)
    )


def check_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report errors and warnings for each response whose headers or row list differ from the declared schema."""
    return drift.find_schema_issues(
        _process_both_endpoints(spark, data_dir, open_result_set)
    )


def find_malformed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positional rows that cannot be mapped to their headers."""
    return drift.malformed_rows(
        _process_both_endpoints(spark, data_dir, open_result_set)
    )


def header_layout_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each endpoint's header layouts, when they were seen, and how they differ from the declared schema."""
    return drift.summarize_header_layouts(
        _process_both_endpoints(spark, data_dir, open_result_set)
    )


def result_set_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every result set in the responses with its size, to show which data is not ingested."""
    return drift.build_result_set_catalog(
        _process_both_endpoints(spark, data_dir, lambda parsed_df, _: parsed_df)
    )


def rescue_unknown_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the values of undeclared columns to prevent data loss from schema drift."""
    unknown_cells_df = drift.unknown_cells(
        _process_both_endpoints(spark, data_dir, open_result_set)
    )
    return Store(spark, output_dir).replace("unknown_cells", unknown_cells_df)


def missing_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List players with no career rows in a run, in roster order and with the reason."""
    landing_tables = open_tables(spark, data_dir)
    return coverage.find_players_without_rows(
        landing_tables.read_for_parsing(ROSTER_PAYLOADS),
        landing_tables.read(CAREER_PAYLOADS),
    )


def season_detail_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players on a season's roster whose career response has totals but no row for that season."""
    landing_tables = open_tables(spark, data_dir)
    return coverage.find_players_missing_season(
        landing_tables.read_for_parsing(ROSTER_PAYLOADS),
        landing_tables.read(CAREER_PAYLOADS),
    )


def season_sum_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find career totals that differ from the sum of the season rows in the same response."""
    return coverage.find_season_sum_mismatches(
        open_tables(spark, data_dir).read_for_parsing(CAREER_PAYLOADS)
    )


def compact_landed_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the career responses without consecutive duplicates, and return metadata for those retained."""
    deduplicated_df = deduplicate_consecutive_payloads(
        open_tables(spark, data_dir).read(CAREER_PAYLOADS)
    )
    return (
        Store(spark, output_dir)
        .replace(CAREER_PAYLOADS.name, deduplicated_df)
        .drop("payload")
    )


def _process_both_endpoints(
    spark: SparkSession,
    data_dir: str,
    transform: Callable[[DataFrame, ResultSet], DataFrame],
) -> DataFrame:
    """Tag payloads with ``endpoint``, parse them, apply ``transform`` with their result set, and union the output."""
    landing_tables = open_tables(spark, data_dir)
    return union_by_name(
        transform(
            parse_payloads(
                drift.with_endpoint(landing_tables.read_for_parsing(table), result_set)
            ),
            result_set,
        )
        for table, result_set in ENDPOINTS
    )
