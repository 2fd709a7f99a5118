"""Key, referential integrity and reconciliation checks for any set of declared tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from hoopmart.errors import DataQualityError
from hoopmart.functions.scalars import any_null, text_literal
from hoopmart.model import Table
from hoopmart.operators.frames import aggregate
from hoopmart.operators.tallies import KeyComparison, Keys, compare_keys

# Maps each key check to its pass condition, detail format string and format arguments.
_KEY_CHECKS = {
    "row_count": (
        "other_rows = own_rows",
        "expected=%d, actual=%d",
        "other_rows, own_rows",
    ),
    "duplicate_keys": ("repeated_keys = 0", "duplicate_key_groups=%d", "repeated_keys"),
    "null_keys": ("null_key_rows = 0", "null_key_rows=%d", "null_key_rows"),
    "source_key_reconciliation": (
        "only_other_keys + only_own_keys = 0",
        "missing_in_db=%d, extra_in_db=%d",
        "only_other_keys, only_own_keys",
    ),
}
_CHECKS_WITHOUT_SOURCE = ("duplicate_keys", "null_keys")


def quality_checks(
    tables: Sequence[Table],
    stored: Mapping[str, DataFrame],
    sources: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return the standard check results as rows of ``check_no``, ``name``, ``passed`` and ``detail``.

    Keyed tables are checked for duplicate and null keys. If ``sources`` is given, their row counts and key
    sets are also reconciled against it. One check per foreign key follows, where nulls count as orphans unless
    the key is nullable. ``stored`` and ``sources`` are keyed by table name; ``stored`` must include parent tables.
    """
    check_types = tuple(_KEY_CHECKS) if sources else _CHECKS_WITHOUT_SOURCE
    keyed_tables = [table for table in tables if table.key]
    comparisons = []
    for table_no, table in enumerate(keyed_tables, start=1):
        checks = [
            _build_check_expr(
                type_index * len(keyed_tables) + table_no,
                f"{table.name}.{check_type}",
                *_KEY_CHECKS[check_type],
            )
            for type_index, check_type in enumerate(check_types)
        ]
        source = Keys(sources[table.name], table.key) if sources else None
        comparisons.append(
            KeyComparison(Keys(stored[table.name], table.key), source, checks)
        )

    check_no = len(check_types) * len(keyed_tables)
    for table in tables:
        for foreign_key in table.foreign_keys:
            check_no += 1
            orphan_count_expr = (
                "unmatched_rows"
                if foreign_key.nullable
                else "unmatched_rows + null_key_rows"
            )
            name = f"{table.name}.{foreign_key.column}_relationship"
            check = _build_check_expr(
                check_no,
                name,
                f"{orphan_count_expr} = 0",
                "missing_parent_rows=%d",
                orphan_count_expr,
            )
            child = Keys(stored[table.name], [foreign_key.column])
            parent = Keys(stored[foreign_key.parent], [foreign_key.parent_column])
            comparisons.append(KeyComparison(child, parent, [check]))
    return compare_keys(comparisons)


def run_column_checks(table: Table, df: DataFrame) -> DataFrame:
    """Check that incoming rows have no nulls in required columns and can be cast to the table's column types."""
    input_types = dict(df.dtypes)
    cast_failure_conditions = [
        f"(`{name}` IS NOT NULL AND try_cast(`{name}` AS {sql_type}) IS NULL)"
        for name, sql_type in table.columns.items()
        if input_types[name] != sql_type
    ]
    missing_required = any_null(table.required) if table.required else "false"
    cast_failed = " OR ".join(cast_failure_conditions) or "false"
    counts = aggregate(
        df.filter(f"{missing_required} OR {cast_failed}"),
        [],
        f"count_if({missing_required}) AS unfilled",
        f"count_if({cast_failed}) AS misfits",
    )
    checks = [
        _build_check_expr(
            1,
            f"{table.name}.required_columns",
            "unfilled = 0",
            "unfilled_rows=%d",
            "unfilled",
        ),
        _build_check_expr(
            2, f"{table.name}.column_types", "misfits = 0", "misfit_rows=%d", "misfits"
        ),
    ]
    return counts.selectExpr(f"inline(array({', '.join(checks)}))")


def require_columns(table: Table, df: DataFrame) -> None:
    """Raise ``DataQualityError`` if ``df`` is missing any column the table declares."""
    present = set(df.columns)
    missing = [name for name in table.columns if name not in present]
    if missing:
        raise DataQualityError(f"{table.name} lacks the columns {', '.join(missing)}")


def format_failed_checks(checks: DataFrame) -> str | None:
    """Format failed checks as ``name: detail`` joined by ``; ``, or return None if all passed."""
    failed = sorted(checks.filter("NOT passed").collect())
    return "; ".join(f"{name}: {detail}" for _, name, _, detail in failed) or None


def enforce_quality_gate(checks: DataFrame) -> None:
    """Raise ``DataQualityError`` listing all failed checks, if there are any."""
    if failure_message := format_failed_checks(checks):
        raise DataQualityError(f"quality checks failed: {failure_message}")


def _build_check_expr(
    check_no: int, name: str, pass_condition: str, detail_format: str, detail_args: str
) -> str:
    detail_expr = f"format_string('{detail_format}', {detail_args})"
    return f"struct({check_no} AS check_no, {text_literal(name)} AS name, {pass_condition} AS passed, {detail_expr} AS detail)"
