"""Schema drift detection for API responses. These operators consume the output of the ``payloads`` operators."""

from pyspark.sql import DataFrame

from hoopmart.model import ResultSet
from hoopmart.operators.frames import aggregate
from hoopmart.operators.payloads import ROWS_AS_TEXT


def with_endpoint(payloads: DataFrame, result_set: ResultSet) -> DataFrame:
    """Tag payloads with their endpoint and select the columns common to both endpoints, ready for parsing."""
    return payloads.selectExpr(
        f"'{result_set.endpoint}' AS endpoint", "payload_seq", "fetched_at", "payload"
    )


def summarize_search_outcomes(search_results: DataFrame) -> DataFrame:
    """Return the target result set's position in each payload, or the available set names if it was not found."""
    return search_results.selectExpr(
        "endpoint",
        "payload_seq",
        "outcome",
        "set_no",
        "IF(outcome = 'not_found', array_compact(set_names), NULL) AS available",
    )


def find_schema_issues(inspected: DataFrame) -> DataFrame:
    """Return one row per issue in the target result set's headers or row list. An error short-circuits later checks."""

    def build_issues_expr(code: str, headers: str = "array(string(NULL))") -> str:
        return f"transform({headers}, header -> named_struct('code', '{code}', 'header', header))"

    issues_expr = f"""CASE WHEN outcome <> 'found' THEN NULL
                      WHEN headers IS NULL THEN {build_issues_expr("bad_headers")}
                      WHEN array_size(missing) > 0 THEN {build_issues_expr("missing_header", "missing")}
                      WHEN lengths IS NULL THEN concat({build_issues_expr("unknown_header", "unknown")}, {build_issues_expr("bad_rowset")})
                      ELSE {build_issues_expr("unknown_header", "unknown")} END"""
    return inspected.selectExpr(
        "endpoint", "payload_seq", f"inline({issues_expr})"
    ).selectExpr("*", "IF(code = 'unknown_header', 'warning', 'error') AS severity")


def detect_header_drift(inspected: DataFrame) -> DataFrame:
    """Return one row per payload and header that is ``missing`` from the payload or ``unknown`` to the schema."""
    drift_arrays = ", ".join(
        f"transform({kind}, header -> named_struct('kind', '{kind}', 'header', header))"
        for kind in ("missing", "unknown")
    )
    return inspected.selectExpr(
        "endpoint", "payload_seq", "fetched_at", f"inline(concat({drift_arrays}))"
    )


def malformed_rows(inspected: DataFrame) -> DataFrame:
    """Return entries of otherwise valid row lists that are not arrays or do not match the header count."""
    entries = inspected.selectExpr(
        "endpoint",
        "payload_seq",
        "array_size(headers) AS header_count",
        "posexplode(IF(shape_fault = 'malformed_row', lengths, NULL)) AS (index, cell_count)",
    )
    return entries.filter("NOT cell_count <=> header_count").selectExpr(
        "endpoint",
        "payload_seq",
        "index + 1 AS row_no",
        "IF(cell_count IS NULL, 'not_a_list', 'wrong_length') AS code",
        "cell_count",
        "header_count",
    )


def summarize_header_layouts(inspected: DataFrame) -> DataFrame:
    """Return each distinct header list, when it was first and last seen, and how it differs from the schema."""
    layouts = aggregate(
        inspected.filter("headers IS NOT NULL"),
        ["endpoint", "headers", "missing", "unknown"],
        "count(*) AS payloads",
        "min(fetched_at) AS first_seen",
        "max(fetched_at) AS last_seen",
    )
    return layouts.selectExpr(
        "* EXCEPT (missing, unknown)",
        "sort_array(missing) AS missing",
        "sort_array(unknown) AS unknown",
    )


def build_result_set_catalog(parsed: DataFrame) -> DataFrame:
    """Return set and row counts for every result set name in the payloads, including non-target sets."""
    row_count_expr = (
        "coalesce(array_size(try_variant_get(entry, '$.rowSet', 'array<variant>')), 0)"
    )
    set_sizes_expr = f"zip_with(set_names, sets, (name, entry) -> named_struct('set_name', lower(name), 'size', bigint({row_count_expr})))"
    result_sets = parsed.selectExpr(
        "endpoint", "payload_seq", f"inline({set_sizes_expr})"
    ).filter("set_name IS NOT NULL")
    return aggregate(
        result_sets,
        ["endpoint", "set_name"],
        "count(*) AS set_count",
        "count(DISTINCT payload_seq) AS payloads",
        "sum(size) AS row_count",
        "max(size) AS max_rows",
    )


def unknown_cells(inspected: DataFrame) -> DataFrame:
    """Return the cells under headers not declared in the schema, for well-formed payloads only."""
    rows = inspected.selectExpr(
        "endpoint",
        "payload_seq",
        "headers",
        "unknown",
        f"posexplode(IF(shape_fault IS NULL AND array_size(unknown) > 0, {ROWS_AS_TEXT}, NULL)) AS (index, cells)",
    )
    cells = rows.selectExpr("*", "explode_outer(unknown) AS header")
    last_matching_cell_expr = (
        "element_at(cells, -int(array_position(reverse(headers), header))) AS cell_text"
    )
    return cells.selectExpr(
        "endpoint",
        "payload_seq",
        "index + 1 AS row_no",
        "header",
        last_matching_cell_expr,
    )
