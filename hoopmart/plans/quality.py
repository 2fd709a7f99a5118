"""Data quality checks and audits for the stored tables and their source extracts."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hoopmart.errors import DataQualityError
from hoopmart.model import (
    CAREER_ROWS,
    CAREER_SET,
    EXTRACTS,
    FACT_KEY,
    FACTS,
    PLAYERS,
    STAR,
    ForeignKey,
    ResultSet,
    StarSchema,
    Table,
)
from hoopmart.operators import audits, checks, keys
from hoopmart.operators.conform import extract_keys
from hoopmart.operators.frames import union_by_name
from hoopmart.plans.extracts import read_careers, read_roster
from hoopmart.runtime import run_concurrently, materialize
from hoopmart.sources.store import open_star, open_tables, read_tables

log = logging.getLogger(__name__)

# An order-entry schema that declares only primary and foreign keys.
ORDER_SCHEMA = (
    Table(
        "customer",
        {"c_custkey": "bigint", "c_nationkey": "bigint"},
        key=("c_custkey",),
        foreign_keys=(
            ForeignKey("c_nationkey", "nation", "n_nationkey", nullable=True),
        ),
    ),
    Table(
        "orders",
        {"o_orderkey": "bigint", "o_custkey": "bigint"},
        key=("o_orderkey",),
        foreign_keys=(ForeignKey("o_custkey", "customer", "c_custkey"),),
    ),
    Table(
        "lineitem",
        {"l_orderkey": "bigint", "l_linenumber": "bigint"},
        key=("l_orderkey", "l_linenumber"),
        foreign_keys=(ForeignKey("l_orderkey", "orders", "o_orderkey"),),
    ),
    Table("nation", {"n_nationkey": "bigint"}),
)


def validate_source(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate each extract before loading, reporting null keys, duplicate keys or an empty roster with examples.

    A missing declared column always raises. With ``strict``, so does any verdict other than ``passed``.
    """
    extracts = open_tables(spark, data_dir)

    def validate_extract(table: Table, result_set: ResultSet) -> DataFrame:
        checks.require_columns(table, spark.read.parquet(extracts.location(table)))
        keys_df = extract_keys(extracts.read(table), result_set)
        report_df = keys.build_source_key_report(
            keys_df, result_set.key, may_be_empty=table is CAREER_ROWS
        )
        return report_df.selectExpr(f"'{table.name}' AS dataset", "*")

    results_df = union_by_name(
        run_concurrently(
            spark, *(partial(validate_extract, *extract) for extract in EXTRACTS)
        )
    )
    if strict and (
        failures := results_df.filter("verdict <> 'passed'")
        .selectExpr("to_json(struct(*))")
        .collect()
    ):
        raise DataQualityError(
            f"the source cannot be loaded: {'; '.join(report for (report,) in failures)}"
        )
    return results_df


def duplicate_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate fact keys in the extract, distinguishing redelivered rows from refetches."""
    return keys.repeated_keys(
        extract_keys(open_tables(spark, data_dir).read(CAREER_ROWS), CAREER_SET),
        FACT_KEY,
    )


def quality_suite(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the fifteen standard quality checks on the stored tables against the extracts.

    Tables are read from ``store_dir`` if given. Failed checks are listed in a logged warning,
    or in a raised error if ``strict`` is set.
    """
    stored = open_star(spark, store_dir or data_dir)
    source = _read_source_keys(spark, data_dir)
    results_df = materialize(
        checks.quality_checks(STAR, stored.by_table_name(), source.by_table_name())
    )
    if strict:
        checks.enforce_quality_gate(results_df)
    elif failure_summary := checks.format_failed_checks(results_df):
        log.warning("Quality checks failed: %s", failure_summary)
    return results_df


def except_keys(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find keys that exist only in the extracts or only in the stored tables."""
    return keys.find_unreconciled_keys(
        open_star(spark, store_dir or data_dir), _read_source_keys(spark, data_dir)
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of stored rows that violate a primary key, not-null or foreign key constraint."""
    return keys.find_constraint_violations(open_star(spark, data_dir))


def check_any_star_schema(
    spark: SparkSession, data_dir: str, tables: Sequence[Table] = ORDER_SCHEMA
) -> DataFrame:
    """Run key and referential integrity checks on arbitrary tables, given only their primary and foreign keys."""
    folder = open_tables(spark, data_dir)
    dfs_by_name = {table.name: folder.read(table) for table in tables}
    return checks.quality_checks(tables, dfs_by_name).drop("check_no")


def stat_formula_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored percentages and rebound totals that do not match their formulas."""
    return audits.find_formula_mismatches(open_tables(spark, data_dir).read(FACTS))


def aggregate_row_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find careers with both an all-teams row and per-team rows, which summaries double-count."""
    return audits.find_overlapping_careers(open_tables(spark, data_dir).read(FACTS))


def roster_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players whose roster entry is internally inconsistent or conflicts with their career totals."""
    return audits.find_roster_inconsistencies(
        *read_tables(spark, data_dir, PLAYERS, FACTS)
    )


def _read_source_keys(spark: SparkSession, data_dir: str) -> StarSchema:
    """Derive the expected star schema keys from the valid extract rows. Each extract is cast only once."""
    roster_df, careers_df = run_concurrently(
        spark,
        lambda: materialize(
            read_roster(spark, data_dir).selectExpr("person_id AS player_id", "team_id")
        ),
        lambda: materialize(read_careers(spark, data_dir).selectExpr(*FACT_KEY)),
    )
    return StarSchema(
        roster_df,
        union_by_name([roster_df, careers_df])
        .selectExpr("team_id")
        .dropna()
        .distinct(),
        careers_df,
    )
