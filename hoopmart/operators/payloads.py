"""Parse JSON API responses into rows.

A response contains named result sets, each with a list of headers and a list of positional rows. Any part
may be malformed, so responses are parsed as variants and no step here raises on bad input. A response
is *well-formed* if its target result set has all required headers and every row has one cell per header.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hoopmart.functions.scalars import text_array
from hoopmart.model import ResultSet
from hoopmart.operators.conform import cast_and_validate, valid_rows
from hoopmart.operators.frames import compute_once

# Variants distinguish JSON null from a missing key, so a JSON null resultSets does not fall back to resultSet.
_RESULT_SETS_SQL = "coalesce(try_variant_get(document, '$.resultSets'), try_variant_get(document, '$.resultSet'))"
_SET_NAME_SQL = (
    "coalesce(try_variant_get(entry, '$.name'), try_variant_get(entry, '$.Name'))"
)

# The target result set's rows. Casting cells is the most expensive step, so it is deferred until they are needed.
ROWS_AS_TEXT = "try_variant_get(wanted, '$.rowSet', 'array<array<string>>')"

# Map JSON booleans to 1 and 0, but not the strings "true" and "false". Only a variant can distinguish them.
_WITH_NUMERIC_BOOLEANS = """
    IF(arrays_overlap(flatten(_texts), array('true', 'false')),
       transform(try_variant_get(wanted, '$.rowSet', 'array<array<variant>>'),
                 cells -> transform(cells, cell -> decode(to_json(cell), 'true', '1', 'false', '0', string(cell)))),
       _texts)"""


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Replace the ``payload`` JSON string with its parsed result sets.

    ``sets`` is the array of result sets, or null if the payload has neither a list nor a single set. ``set_names``
    holds their names, with null where an entry is not an object or its name is not a string. ``is_object`` and
    ``is_empty`` flag whether the payload is a JSON object and an empty JSON object, respectively.
    """
    parsed = compute_once(
        payloads.selectExpr("*", "try_parse_json(payload) AS document"),
        r"document IS NOT NULL AND payload RLIKE r'\A\s*+\{' AS is_object",
        r"document IS NOT NULL AND payload RLIKE r'\A\s*+\{\s*+\}' AS is_empty",
        f"""coalesce(try_variant_get(document, '$.resultSets', 'array<variant>'),
                     try_cast({_RESULT_SETS_SQL} AS ARRAY<VARIANT>),
                     IF(try_cast({_RESULT_SETS_SQL} AS MAP<STRING, VARIANT>) IS NULL, NULL, array({_RESULT_SETS_SQL}))) AS sets""",
    )
    return parsed.selectExpr(
        "* EXCEPT (payload, document)",
        f"""transform(transform(sets, entry -> {_SET_NAME_SQL}),
                      name -> IF(schema_of_variant(name) = 'STRING', string(name), NULL)) AS set_names""",
    )


def find_result_set(parsed: DataFrame, result_set: ResultSet) -> DataFrame:
    """Add ``set_no``, the 1-based index of the first result set with a matching name, and the lookup ``outcome``."""
    name_matches = rf"name RLIKE r'(?i)\A\Q{result_set.name}\E\z'"
    with_position = compute_once(
        parsed,
        f"array_position(transform(set_names, name -> {name_matches}), true) AS place",
    )
    return with_position.selectExpr(
        "* EXCEPT (place)",
        "IF(place > 0, int(place), NULL) AS set_no",
        f"""CASE WHEN NOT is_object THEN 'not_object'
                 WHEN is_empty AND {result_set.empty_object_is_sound} THEN 'empty'
                 WHEN place IS NULL THEN 'no_sets'
                 WHEN place > 0 THEN 'found'
                 ELSE 'not_found' END AS outcome""",
    )


def open_result_set(parsed: DataFrame, result_set: ResultSet) -> DataFrame:
    """Extract the target result set and validate its structure.

    ``wanted`` is the result set itself. ``headers`` is null unless it is a list of strings; ``missing`` and
    ``unknown`` compare it with the declared headers. ``lengths`` holds each row's length, with null where the
    row set or a row is not a list. ``shape_fault`` names the first structural error, and ``row_count`` is set
    only if there is none.
    """
    required_headers = text_array(result_set.required_headers)
    known_headers = text_array(result_set.known_headers)
    extracted = compute_once(
        find_result_set(parsed, result_set).selectExpr(
            "*", "get(sets, set_no - 1) AS wanted"
        ),
        "try_variant_get(wanted, '$.headers', 'array<string>') AS header_texts",
        # Casting a scalar cell to an array yields null, so this gets row lengths without converting any values.
        "transform(try_variant_get(wanted, '$.rowSet', 'array<array<array<int>>>'), row -> array_size(row)) AS lengths",
    )
    headers_are_strings = """schema_of_variant(try_variant_get(wanted, '$.headers')) IN ('ARRAY<STRING>', 'ARRAY<VOID>')
                     AND forall(header_texts, header -> header IS NOT NULL)"""
    return extracted.selectExpr(
        "* EXCEPT (header_texts)",
        f"header_texts = {required_headers} AS as_declared",
        f"IF(as_declared OR {headers_are_strings}, header_texts, NULL) AS headers",
        f"IF(as_declared, array(), array_except({required_headers}, headers)) AS missing",
        f"IF(as_declared, array(), array_except(headers, {known_headers})) AS unknown",
        """CASE WHEN outcome = 'empty' THEN NULL
                WHEN outcome <> 'found' THEN outcome
                WHEN headers IS NULL THEN 'bad_headers'
                WHEN array_size(missing) > 0 THEN 'missing_header'
                WHEN lengths IS NULL THEN 'bad_rowset'
                WHEN exists(lengths, length -> NOT length <=> array_size(headers)) THEN 'malformed_row'
           END AS shape_fault""",
        "IF(shape_fault IS NULL, coalesce(array_size(lengths), 0), NULL) AS row_count",
    )


def inspect_payloads(payloads: DataFrame, result_set: ResultSet) -> DataFrame:
    """Parse payloads and extract the target result set; see ``open_result_set`` for the added columns."""
    return open_result_set(parse_payloads(payloads), result_set)


def explode_rows(
    inspected: DataFrame,
    result_set: ResultSet,
    keep: Sequence[str],
    outer: bool = False,
) -> DataFrame:
    """Explode well-formed payloads into the ``keep`` columns, ``row_no`` and one string column per required header.

    Cells are mapped by header name; if a header is duplicated, its last occurrence is used. With ``outer``,
    a payload that yields no rows is retained as a single row with a null ``row_no``.
    """
    required_headers = result_set.required_headers
    negative_indices = ", ".join(
        f"-int(array_position(_reversed, '{header}'))" for header in required_headers
    )
    with_positions = inspected.selectExpr(
        *keep,
        f"IF(shape_fault IS NULL, {ROWS_AS_TEXT}, NULL) AS _texts",
        f"{_WITH_NUMERIC_BOOLEANS} AS _rows",
        "reverse(headers) AS _reversed",
        f"IF(headers = {text_array(required_headers)}, sequence(-{len(required_headers)}, -1), array({negative_indices})) AS _places",
    )
    exploded = with_positions.selectExpr(
        "*", "posexplode_outer(_rows) AS (_index, _cells)"
    )
    if not outer:
        exploded = exploded.filter("_index IS NOT NULL")
    return exploded.selectExpr(
        *keep,
        "_index + 1 AS row_no",
        *(
            f"element_at(_cells, _places[{index}]) AS {cell}"
            for index, cell in enumerate(result_set.cells)
        ),
    )


def extract_typed_rows(
    inspected: DataFrame, result_set: ResultSet, keep: Sequence[str]
) -> DataFrame:
    """Return the valid, typed rows of well-formed payloads, prefixed with the ``keep`` columns and ``row_no``."""
    return valid_rows(
        cast_and_validate(explode_rows(inspected, result_set, keep), result_set)
    )


def open_additional_result_set(
    inspected: DataFrame, result_set: ResultSet, keep: Sequence[str]
) -> DataFrame:
    """Extract another result set from the well-formed payloads without reparsing them."""
    well_formed = inspected.filter("shape_fault IS NULL").selectExpr(
        *keep, "is_object", "is_empty", "sets", "set_names"
    )
    return open_result_set(well_formed, result_set)
