"""Build star schemas from the parsed payload entries of any number of runs.

Every key here includes the run, so the number of shuffles does not grow with the number of runs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hoopmart.functions.scalars import struct_of, text_array
from hoopmart.model import (
    CAREER_SET,
    FACT_KEY,
    FACTS,
    RUN_KEY,
    SOURCE_ORDER,
    StarSchema,
)
from hoopmart.operators.conform import as_players, find_key_mismatches, team_dimension
from hoopmart.operators.frames import aggregate, lookup_join, union_by_name
from hoopmart.operators.intake import (
    ENTRY_COLUMNS,
    get_accepted_rows,
    get_latest_responses,
    get_payload_warnings,
    read_typed_entries,
    get_rejected_rows,
    with_run_columns,
)
from hoopmart.runtime import repartition_if_small

# The stages at which a strict load can fail, in validation order.
FAILURE_STAGES = (
    "roster_shape",
    "roster_value",
    "roster_duplicate",
    "roster_empty",
    "career_shape",
    "career_value",
    "career_duplicate",
    "orphan_fact",
)
STAGE_NUMBER = f"array_position({text_array(FAILURE_STAGES)}, stage)"


def listed_players(roster: DataFrame, alias: str) -> DataFrame:
    """Return each run's distinct non-null roster player ids as ``alias``, including those from invalid entries."""
    return (
        roster.filter("person_id IS NOT NULL")
        .selectExpr(*RUN_KEY, f"person_id AS {alias}")
        .distinct()
    )


def read_career_responses(roster: DataFrame, career_payloads: DataFrame) -> DataFrame:
    """Return entries from each roster player's latest career payload. Shuffles typed rows, never payload bodies."""
    latest = get_latest_responses(with_run_columns(career_payloads))
    selected = latest.join(
        listed_players(roster, "request_key"), [*RUN_KEY, "request_key"], "left_semi"
    )
    return read_typed_entries(repartition_if_small(career_payloads), CAREER_SET).join(
        selected.selectExpr("payload_seq"), "payload_seq"
    )


def roster_issues(roster: DataFrame) -> DataFrame:
    """Return roster validation issues with their run, ``stage``, source location and ``detail``."""
    empty_roster_issues = (
        aggregate(roster, RUN_KEY, "count(row_no) AS listed")
        .filter("listed = 0")
        .selectExpr(
            *RUN_KEY, "'roster_empty' AS stage", "'the roster has no rows' AS detail"
        )
    )
    return union_by_name(
        [
            _find_rejection_issues(roster),
            empty_roster_issues,
            _find_duplicate_key_issues(roster, ["person_id"], "roster_duplicate"),
        ]
    )


def find_load_issues(roster: DataFrame, careers: DataFrame) -> DataFrame:
    """Return all issues that fail a strict load, with the same schema as ``roster_issues``.

    Rows with an unparsable cell are still included in key checks, so one error neither masks nor causes another.
    """
    # Only roster players' responses are read, so an orphan's player_id must differ from its request key.
    mismatches = careers.filter("player_id <> request_key")
    orphans = lookup_join(
        mismatches,
        listed_players(roster, "player_id"),
        [*RUN_KEY, "player_id"],
        "left_anti",
    ).selectExpr(
        *RUN_KEY,
        "request_key",
        *SOURCE_ORDER,
        "'orphan_fact' AS stage",
        "concat('player ', player_id, ' is not on the roster') AS detail",
    )
    return union_by_name(
        [
            roster_issues(roster),
            _find_rejection_issues(careers),
            orphans,
            _find_duplicate_key_issues(careers, FACT_KEY, "career_duplicate"),
        ]
    )


def get_run_statuses(roster: DataFrame, issues: DataFrame) -> DataFrame:
    """Return each run's earliest failing stage, or ``published`` if it has no issues."""
    run_stages = union_by_name(
        [roster.selectExpr(*RUN_KEY).distinct(), issues.selectExpr(*RUN_KEY, "stage")]
    )
    return aggregate(
        run_stages,
        RUN_KEY,
        f"coalesce(min_by(stage, {STAGE_NUMBER}), 'published') AS verdict",
    )


def build_star(roster: DataFrame, careers: DataFrame) -> StarSchema:
    """Build the player, team and fact tables from accepted rows, each prefixed with the run key columns."""
    accepted_roster = get_accepted_rows(roster)
    facts = get_accepted_rows(careers)
    return StarSchema(
        players=as_players(accepted_roster, keep=RUN_KEY),
        teams=team_dimension(accepted_roster, facts, per=RUN_KEY),
        facts=facts.selectExpr(*RUN_KEY, *FACTS.columns),
    )


def find_players_missing_careers(roster: DataFrame, careers: DataFrame) -> DataFrame:
    """Return roster players whose own career request yielded no accepted rows, with their position in the roster."""
    players_with_careers = (
        get_accepted_rows(careers)
        .selectExpr(*RUN_KEY, "request_key AS player_id")
        .distinct()
    )
    roster_players = get_accepted_rows(roster).selectExpr(
        *RUN_KEY, "person_id AS player_id", *SOURCE_ORDER
    )
    return roster_players.join(
        players_with_careers, [*RUN_KEY, "player_id"], "left_anti"
    )


def find_load_warnings(roster: DataFrame, careers: DataFrame) -> DataFrame:
    """Return non-fatal load warnings: unknown headers, empty responses and player id mismatches."""
    mismatches = find_key_mismatches(get_accepted_rows(careers)).selectExpr(
        *ENTRY_COLUMNS, "warning"
    )
    return union_by_name(
        [get_payload_warnings(roster), get_payload_warnings(careers), mismatches]
    )


def salvage_career_responses(roster: DataFrame, careers: DataFrame) -> DataFrame:
    """Return entries from each roster player's latest well-formed payload, marking orphans and duplicates rejected."""
    roster = get_accepted_rows(roster)
    well_formed = careers.filter("opens_payload AND NOT reason <=> 'unsound_payload'")
    selected = get_latest_responses(well_formed).join(
        listed_players(roster, "request_key"), [*RUN_KEY, "request_key"], "left_semi"
    )
    entries = reject_duplicates(
        careers.join(selected.selectExpr("payload_seq"), "payload_seq", "left_semi"),
        FACT_KEY,
    )

    roster_players = listed_players(roster, "player_id").selectExpr(
        "*", "true AS _listed"
    )
    # Every row of an orphaned key is marked as an orphan, including those already marked as duplicates.
    is_orphan = (
        "row_no IS NOT NULL AND NOT reason <=> 'invalid_row' AND _listed IS NULL"
    )
    detail = "concat('player ', player_id, ' is not loaded')"
    return _reject_where(
        lookup_join(entries, roster_players, [*RUN_KEY, "player_id"]),
        is_orphan,
        "orphan_row",
        detail,
    ).drop("_listed")


def reject_duplicates(entries: DataFrame, key: Sequence[str]) -> DataFrame:
    """Mark all but the first accepted row per run and key, in source order, with the reason ``duplicate_row``."""
    source_position = struct_of(SOURCE_ORDER)
    key_counts = aggregate(
        get_accepted_rows(entries),
        [*RUN_KEY, *key],
        f"min({source_position}) AS _first",
        "count(*) AS copies",
    )
    joined = lookup_join(
        entries, key_counts.filter("copies > 1").drop("copies"), [*RUN_KEY, *key]
    )
    detail = "format_string('repeats row %d of payload %d', _first.row_no, _first.payload_seq)"
    return _reject_where(
        joined,
        f"reason IS NULL AND {source_position} > _first",
        "duplicate_row",
        detail,
    ).drop("_first")


def _reject_where(
    entries: DataFrame, condition: str, reason: str, detail: str
) -> DataFrame:
    return entries.selectExpr(
        "* EXCEPT (reason, detail)",
        f"IF({condition}, '{reason}', reason) AS reason",
        f"IF({condition}, {detail}, detail) AS detail",
    )


def _find_rejection_issues(entries: DataFrame) -> DataFrame:
    stage = "concat(endpoint, IF(row_no IS NULL, '_shape', '_value')) AS stage"
    return get_rejected_rows(entries).selectExpr(
        *RUN_KEY, "request_key", *SOURCE_ORDER, stage, "detail"
    )


def _find_duplicate_key_issues(
    entries: DataFrame, key: Sequence[str], stage: str
) -> DataFrame:
    keyed_entries = entries.dropna(subset=list(key))
    key_counts = aggregate(
        keyed_entries,
        [*RUN_KEY, *key],
        "count(*) AS copies",
        "min(payload_seq) AS payload_seq",
    )
    key_strings_sql = ", ".join(f"string({column})" for column in key)
    return key_counts.filter("copies > 1").selectExpr(
        *RUN_KEY,
        "payload_seq",
        f"'{stage}' AS stage",
        f"format_string('key %s occurs %d times', concat_ws('|', {key_strings_sql}), copies) AS detail",
    )
