"""Write-audit-publish for the star schema: replace all three tables atomically, only if every check passes."""

from hoopmart.model import STAR, StarSchema, Table
from hoopmart.operators.checks import (
    run_column_checks,
    quality_checks,
    enforce_quality_gate,
    require_columns,
)
from hoopmart.operators.frames import union_by_name
from hoopmart.sources.store import Store
from hoopmart.sources.tables import TableFolder

QUALITY_CHECKS = Table(
    "quality_checks",
    {"check_no": "int", "name": "string", "passed": "boolean", "detail": "string"},
)


def audit_star(
    folder: TableFolder, source: StarSchema, written: StarSchema | None = None
) -> None:
    """Validate the written tables against the source, save the results, and raise if any check fails."""
    results_df = quality_checks(
        STAR, (written or folder.read_star()).by_table_name(), source.by_table_name()
    )
    folder.write(QUALITY_CHECKS, results_df)
    enforce_quality_gate(folder.read(QUALITY_CHECKS))


def refresh(store: Store, star: StarSchema) -> TableFolder:
    """Publish ``star`` as the store's next version, or raise ``DataQualityError`` and leave the store unchanged."""
    table_df_pairs = list(zip(STAR, star, strict=True))
    for table, df in table_df_pairs:
        require_columns(table, df)
    enforce_quality_gate(
        union_by_name(run_column_checks(table, df) for table, df in table_df_pairs)
    )
    with store.draft() as folder:
        folder.write_star(star)
        audit_star(folder, star)
    return folder
