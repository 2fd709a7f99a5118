"""Cast, validate and conform raw string rows to the star schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.cells import (
    NUMERIC_TYPES,
    PLAIN_NUMBER_PATTERNS,
    parse_cell,
    is_empty_cell,
    numeric_error_code,
    cast_plain_number,
)
from hoopmart.functions.labels import display_name
from hoopmart.functions.scalars import struct_of, text_array
from hoopmart.model import (
    CAREER_SET,
    ROSTER_SET,
    SOURCE_ORDER,
    TEAM_ATTRIBUTES,
    ResultSet,
)
from hoopmart.operators.frames import aggregate, compute_once, union_by_name

# Warning template for a career row whose player ID differs from the requested one.
MISMATCH_WARNING = "career endpoint for player_id=%d returned PLAYER_ID=%d"

CELL_ERRORS_TYPE = "array<struct<field: string, code: string, raw_value: string>>"


def cast_and_validate(df: DataFrame, result_set: ResultSet) -> DataFrame:
    """Cast a result set's string columns to their declared types and record validation errors per row.

    Unparseable cells become null. The added ``faults`` column is null for a valid row, and otherwise
    lists its invalid cells as ``(field, code, raw_value)``. Other columns pass through.

    Nearly all rows contain only plainly formatted numbers. A single regex over the row detects this
    fast path, which casts directly; only the remaining rows are validated cell by cell.
    """

    def build_cast_expr(column: str, sql_type: str) -> str:
        # Parse IDs independently of the fast-path check, so ID filters run before other columns are evaluated.
        if sql_type in ("int", "double"):
            return f"IF(_plain, {cast_plain_number(column, sql_type)}, {parse_cell(column, sql_type)})"
        return parse_cell(column, sql_type)

    typed = compute_once(df, f"{_is_fast_path_row(result_set)} AS _plain").selectExpr(
        f"* EXCEPT (_plain, {', '.join(result_set.cells)})",
        *(
            f"{build_cast_expr(column, sql_type)} AS {column}"
            for column, sql_type in result_set.cells.items()
        ),
        f"IF(_plain, NULL, {_faults(result_set)}) AS _faults",
    )
    return compute_once(
        typed, "IF(array_size(_faults) > 0, _faults, NULL) AS faults"
    ).drop("_faults")


def valid_rows(typed: DataFrame) -> DataFrame:
    """Filter the output of ``cast_and_validate`` to rows with no validation errors."""
    return typed.filter("faults IS NULL").drop("faults")


def get_valid_roster_rows(roster_rows: DataFrame) -> DataFrame:
    """Cast a roster extract and return its valid rows."""
    return valid_rows(cast_and_validate(roster_rows, ROSTER_SET))


def get_valid_career_rows(career_rows: DataFrame) -> DataFrame:
    """Cast a career extract and return its valid rows."""
    return valid_rows(cast_and_validate(career_rows, CAREER_SET))


def extract_keys(df: DataFrame, result_set: ResultSet) -> DataFrame:
    """Return the source position and key of every raw row, valid or not. Unparseable key values become null."""
    key_exprs = [
        f"{parse_cell(column, result_set.cells[column])} AS {column}"
        for column in result_set.key
    ]
    return df.selectExpr(*SOURCE_ORDER, *key_exprs)


def explode_cell_errors(typed: DataFrame) -> DataFrame:
    """Return one row per invalid cell from ``cast_and_validate``, deduplicating redelivered rows."""
    return typed.selectExpr(*SOURCE_ORDER, "inline(faults)").distinct()


def as_players(
    roster: DataFrame, season: str = "season", keep: Sequence[str] = ()
) -> DataFrame:
    """Map typed roster rows to the players table schema, preceded by the columns in ``keep``.

    ``season`` is a SQL expression for the season in which the players were listed.
    """
    return roster.selectExpr(
        *keep,
        "person_id AS player_id",
        f"{display_name('display_first_last', 'display_last_comma_first', 'person_id')} AS display_first_last",
        "display_last_comma_first",
        "rosterstatus AS roster_status",
        "from_year",
        "to_year",
        "team_id AS current_team_id",
        "games_played_flag",
        f"{season} AS source_season",
    )


def first_team_attribute(attribute: str) -> str:
    """Build an aggregate expression for a team attribute's first non-null value in source order, with its position."""
    return f"min({struct_of([*SOURCE_ORDER, f'{attribute} AS text'])}) FILTER (WHERE {attribute} IS NOT NULL)"


def team_dimension(
    roster: DataFrame, careers: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Build the team dimension from typed roster and career rows, with one row per team ID and ``per`` group.

    Each attribute independently takes its first non-null value in source order. Teams found only in career
    rows have null attributes.
    """
    keys = [*per, "team_id"]
    team_rows = union_by_name(
        [
            roster.selectExpr(*keys, *SOURCE_ORDER, *TEAM_ATTRIBUTES),
            careers.selectExpr(*keys).distinct(),
        ]
    )
    attributes = [
        f"({first_team_attribute(attribute)}).text AS {attribute}"
        for attribute in TEAM_ATTRIBUTES
    ]
    return aggregate(team_rows.filter("team_id IS NOT NULL"), keys, *attributes)


def find_key_mismatches(careers: DataFrame) -> DataFrame:
    """Return typed career rows whose player ID differs from the requested one, each with a ``warning``."""
    warning = F.expr(f"format_string('{MISMATCH_WARNING}', request_key, player_id)")
    return careers.filter("player_id <> request_key").withColumn("warning", warning)


def _numeric_columns_by_type(result_set: ResultSet) -> dict[str, list[str]]:
    columns_by_type: dict[str, list[str]] = {}
    for column, sql_type in result_set.cells.items():
        if sql_type in NUMERIC_TYPES:
            columns_by_type.setdefault(sql_type, []).append(column)
    return columns_by_type


def _is_fast_path_row(result_set: ResultSet) -> str:
    """Build a predicate for rows with a complete key whose numeric cells are all null or plainly formatted."""
    numeric_columns = {
        column: sql_type
        for column, sql_type in result_set.cells.items()
        if sql_type in NUMERIC_TYPES
    }
    pattern = ",".join(
        PLAIN_NUMBER_PATTERNS[sql_type] for sql_type in numeric_columns.values()
    )
    key_conditions = [
        f"NOT {is_empty_cell(column, result_set.cells[column])}"
        for column in result_set.key
    ]
    concat_args = (
        ", ".join(f"coalesce({column}, '0')" for column in numeric_columns) or "''"
    )
    return " AND ".join(
        [rf"concat_ws(',', {concat_args}) RLIKE r'\A{pattern}\z'", *key_conditions]
    )


def _faults(result_set: ResultSet) -> str:
    def build_error_struct(field: str, code: str, raw_value: str) -> str:
        return (
            f"named_struct('field', {field}, 'code', {code}, 'raw_value', {raw_value})"
        )

    key_checks = [
        build_error_struct(
            f"'{column.upper()}'",
            f"IF({is_empty_cell(column, result_set.cells[column])}, 'required', NULL)",
            column,
        )
        for column in result_set.key
    ]
    numeric_checks = [
        f"""zip_with({text_array(column.upper() for column in columns)}, array({", ".join(columns)}),
                     (field, cell) -> {build_error_struct("field", numeric_error_code("cell", sql_type), "cell")})"""
        for sql_type, columns in _numeric_columns_by_type(result_set).items()
    ]
    all_checks = ", ".join(
        [f"CAST(array({', '.join(key_checks)}) AS {CELL_ERRORS_TYPE})", *numeric_checks]
    )
    return f"filter(concat({all_checks}), verdict -> verdict.code IS NOT NULL)"
