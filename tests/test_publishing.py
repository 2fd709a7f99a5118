from pathlib import Path

import pytest

from hoopmart.errors import DataQualityError
from hoopmart.model import CAREER_PAYLOADS, FACTS, PLAYERS, ForeignKey, Table
from hoopmart.operators.checks import format_failed_checks, quality_checks
from hoopmart.plans import changes, extracts, quality, responses
from hoopmart.plans.publishing import refresh
from hoopmart.sources.store import Store, open_star
from hoopmart.sources.tables import TableFolder
from tests.building import (
    make_extract_row,
    frame,
    listing,
    player,
    totals,
    write_tables,
)
from tests.comparing import bag, collect_tuples


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    tables = {
        "teams": [{"team_id": 0}],
        "players": [player(1), player(2, current_team_id=0)],
        "facts": [totals(1)],
    }
    return open_star(spark, write_tables(tmp_path_factory.mktemp("star"), **tables))


@pytest.fixture(scope="module")
def store(spark, star, tmp_path_factory):
    versioned_store = Store(spark, str(tmp_path_factory.mktemp("store")))
    refresh(versioned_store, star)
    return versioned_store


@pytest.mark.parametrize(
    ("table", "column", "message"),
    [
        ("facts", "9L AS player_id", "player_id_relationship: missing_parent_rows=1"),
        ("facts", "string(NULL) AS league_id", "null_keys: null_key_rows=1"),
        ("facts", "3000000000 AS pts", "column_types: misfit_rows=1"),
        (
            "players",
            "1L AS player_id",
            "players.duplicate_keys: duplicate_key_groups=1",
        ),
        (
            "players",
            "string(NULL) AS source_season",
            "required_columns: unfilled_rows=2",
        ),
    ],
)
def test_constraint_violation_preserves_previous_version(
    star, store, table, column, message
):
    previous_path = store.current().path
    invalid_df = getattr(star, table).selectExpr(
        f"* EXCEPT ({column.split()[-1]})", column
    )
    with pytest.raises(DataQualityError, match=message):
        refresh(store, star._replace(**{table: invalid_df}))
    assert store.current().path == previous_path


def test_interrupted_write_is_not_visible_to_readers(star, store):
    with pytest.raises(KeyboardInterrupt), store.draft() as draft_folder:
        draft_folder.write(PLAYERS, star.players.limit(1))
        raise KeyboardInterrupt
    assert draft_folder.has(PLAYERS)
    assert [df.count() for df in store.current().read_star()] == [2, 1, 1]


def test_empty_table_preserves_schema(spark, star, output):
    published_version = refresh(
        Store(spark, output), star._replace(facts=star.facts.limit(0))
    )
    assert spark.read.parquet(published_version.location(FACTS)).dtypes == list(
        FACTS.columns.items()
    )


def test_quality_checks_report_all_failures_for_custom_schema(spark):
    parent_table = Table("kinds", {"code": "string"})
    child_table = Table(
        "things",
        {},
        key=("order id",),
        foreign_keys=(ForeignKey("kind", "kinds", "code"),),
    )
    child_df = frame(
        spark, "id int, kind string", [(1, "a"), (1, "A"), (None, None)]
    ).withColumnRenamed("id", "order id")
    target_dfs = {
        "things": child_df,
        "kinds": frame(spark, "code string", [("a",), ("a",), (None,)]),
    }
    source_dfs = {"things": spark.sql("SELECT explode(array(1L, 2L)) AS `order id`")}

    assert format_failed_checks(
        quality_checks([child_table, parent_table], target_dfs, source_dfs)
    ).split("; ") == [
        "things.row_count: expected=2, actual=3",
        "things.duplicate_keys: duplicate_key_groups=1",
        "things.null_keys: null_key_rows=1",
        "things.source_key_reconciliation: missing_in_db=1, extra_in_db=1",
        "things.kind_relationship: missing_parent_rows=2",
    ]


def test_checks_on_shared_key_report_independent_counts(spark):
    def make_staff_fk(column, nullable=False):
        return ForeignKey(column, "staff", "id", nullable)

    tables = [
        Table(
            "staff",
            {},
            key=("id",),
            foreign_keys=(make_staff_fk("boss", nullable=True), make_staff_fk("id")),
        ),
        Table(
            "shifts",
            {},
            key=("worker", "day"),
            foreign_keys=(make_staff_fk("worker"), make_staff_fk("badge")),
        ),
        Table("leave", {}, foreign_keys=(make_staff_fk("worker"),)),
        Table(
            "doors",
            {},
            foreign_keys=(
                ForeignKey("badge", "shifts", "badge"),
                ForeignKey("by", "leave", "worker"),
            ),
        ),
    ]
    shifts = [
        (1, 1, "1"),
        (1, 1, "01"),
        (8, None, "x"),
        (8, None, "x"),
        (None, 1, None),
    ]
    target_dfs = {
        "staff": frame(
            spark,
            "id bigint, boss int",
            [(1, None), (1, 2), (2, 9), (None, 9), (None, 1)],
        ),
        "shifts": frame(spark, "worker int, day int, badge string", shifts),
        "leave": frame(spark, "worker bigint", []),
        "doors": frame(spark, "badge int, by bigint", [(1, 1), (2, 1), (None, None)]),
    }
    assert format_failed_checks(quality_checks(tables, target_dfs)).split("; ") == [
        "staff.duplicate_keys: duplicate_key_groups=2",
        "shifts.duplicate_keys: duplicate_key_groups=2",
        "staff.null_keys: null_key_rows=2",
        "shifts.null_keys: null_key_rows=3",
        "staff.boss_relationship: missing_parent_rows=2",
        "staff.id_relationship: missing_parent_rows=2",
        "shifts.worker_relationship: missing_parent_rows=3",
        "shifts.badge_relationship: missing_parent_rows=4",
        "doors.badge_relationship: missing_parent_rows=2",
        "doors.by_relationship: missing_parent_rows=3",
    ]


@pytest.mark.parametrize(
    ("job", "message"),
    [
        (quality.quality_suite, "players.row_count"),
        (quality.validate_source, "null_keys"),
    ],
)
def test_quality_jobs_raise_in_strict_mode(spark, messy, job, message):
    with pytest.raises(DataQualityError, match=message):
        job(spark, messy, strict=True)


def test_validate_source_rejects_missing_columns(spark, tmp_path):
    input_dir = write_tables(tmp_path, career_rows=[])
    spark.sql("SELECT 1L AS payload_seq").write.parquet(
        f"{input_dir}/roster_rows.parquet"
    )
    with pytest.raises(
        DataQualityError,
        match="roster_rows lacks the columns row_no, fetched_at, person_id",
    ):
        quality.validate_source(spark, input_dir)


def test_normalize_players_reports_invalid_rows(spark, tmp_path, output):
    input_dir = write_tables(
        tmp_path,
        roster_rows=[
            make_extract_row(1, listing(1)),
            make_extract_row(2, listing(None, from_year="x")),
        ],
    )
    normalized_df = extracts.normalize_players(
        spark, input_dir, output, season="1999-00"
    )

    assert collect_tuples(normalized_df.select("player_id", "source_season")) == [
        (1, "1999-00")
    ]
    (invalid_row,) = spark.read.parquet(
        f"{Store(spark, output).current().path}/invalid_rows.parquet"
    ).collect()
    assert tuple(invalid_row) == (
        2,
        1,
        [("PERSON_ID", "required", None), ("FROM_YEAR", "not_a_number", "x")],
    )


@pytest.mark.parametrize(
    "merge", [changes.upsert_players, changes.upsert_career_totals]
)
def test_upsert_is_idempotent(spark, messy, output, merge):
    input_mtimes = {path: path.stat().st_mtime_ns for path in Path(messy).rglob("*")}
    first_df = merge(spark, messy, output)
    second_df = merge(spark, messy, output)

    assert bag(second_df.drop("action")) == bag(first_df.drop("action"))
    assert {row.action for row in first_df.collect()} == {
        "inserted",
        "replaced",
        "kept",
    }
    assert {row.action for row in second_df.collect()} == {"replaced", "kept"}
    assert input_mtimes == {
        path: path.stat().st_mtime_ns for path in Path(messy).rglob("*")
    }


def test_compaction_preserves_retained_payloads_and_is_idempotent(spark, messy, output):
    responses.compact_landed_payloads(spark, messy, output)
    compacted_rows = bag(Store(spark, output).current().read(CAREER_PAYLOADS))
    assert compacted_rows < bag(TableFolder(spark, messy).read(CAREER_PAYLOADS))

    responses.compact_landed_payloads(spark, output, output)
    assert bag(Store(spark, output).current().read(CAREER_PAYLOADS)) == compacted_rows
