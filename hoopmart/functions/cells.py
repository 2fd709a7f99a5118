"""Parse raw string cells into typed values.

Each function takes and returns a Spark SQL expression string, for use in ``selectExpr``, ``expr`` or a
lambda body. The expressions never raise, regardless of the cell value or whether ANSI mode is enabled.
"""

# All Unicode whitespace characters, plus the four ASCII separators.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)

_DECIMAL_FRAGMENT = "[+-]?+(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++)(?:[eE][+-]?+[0-9]++)?+"

# Formats that are guaranteed to parse and be in range for each numeric type, most common first.
PLAIN_NUMBER_PATTERNS = {
    "bigint": "[+-]?+[0-9]{1,18}+",
    "int": "(?:[0-9]{1,9}+|[+-][0-9]{1,9}+|[0-9]{1,9}+[.][0-9]*+|[0-9][.][0-9]*+[eE][0-8])",
    "double": _DECIMAL_FRAGMENT,
}
NUMERIC_TYPES = tuple(PLAIN_NUMBER_PATTERNS)

_ESCAPED_WHITESPACE = "".join(f"\\u{ord(character):04x}" for character in WHITESPACE)
_INTEGER_PATTERN = r"r'\A[+-]?+[0-9]++\z'"
_DECIMAL_PATTERN = rf"r'\A{_DECIMAL_FRAGMENT}\z'"
_NAN_PATTERN = r"r'(?i)\A[+-]?nan\z'"
_INFINITY_PATTERN = r"r'(?i)\A[+-]?inf(inity)?\z'"


def strip_whitespace(cell: str) -> str:
    """Trim leading and trailing whitespace."""
    return f"btrim({cell}, '{_ESCAPED_WHITESPACE}')"


def clean_text(cell: str) -> str:
    """Trim leading and trailing whitespace and convert empty strings to null."""
    return f"nullif({strip_whitespace(cell)}, '')"


def normalize_code(cell: str) -> str:
    """Normalize a league code: trim it, zero-pad a single digit and convert empty strings to null."""
    trimmed = strip_whitespace(cell)
    return f"""CASE WHEN length({trimmed}) > 1 THEN {trimmed}
                    WHEN {trimmed} RLIKE '[0-9]' THEN concat('0', {trimmed})
                    WHEN {trimmed} <> '' THEN {trimmed} END"""


def coerce_integer(cell: str, sql_type: str) -> str:
    """Parse a decimal and truncate it toward zero. Return null if it is invalid or overflows ``sql_type``.

    Integer strings are cast directly, so IDs above 2^53 keep their precision. Other formats are cast via
    double, with 2^63 explicitly excluded because the cast would clamp it to the maximum bigint.
    """
    trimmed = strip_whitespace(cell)
    return f"""CASE WHEN {trimmed} RLIKE {_INTEGER_PATTERN} THEN try_cast({trimmed} AS {sql_type})
                    WHEN {trimmed} RLIKE {_DECIMAL_PATTERN} AND try_cast({trimmed} AS DOUBLE) < {2**63}D
                    THEN try_cast(try_cast({trimmed} AS DOUBLE) AS {sql_type}) END"""


def coerce_double(cell: str) -> str:
    """Parse a decimal, NaN or infinity. Return null for anything else, such as ``12d`` or ``0x1p3``."""
    trimmed = strip_whitespace(cell)
    return f"""CASE WHEN {trimmed} RLIKE {_DECIMAL_PATTERN} OR {trimmed} RLIKE {_INFINITY_PATTERN} THEN try_cast({trimmed} AS DOUBLE)
                    WHEN {trimmed} RLIKE {_NAN_PATTERN} THEN double('NaN') END"""


def cast_plain_number(cell: str, cell_type: str) -> str:
    """Cast a numeric cell that is known to be null or to match its pattern in ``PLAIN_NUMBER_PATTERNS``."""
    return f"int(double({cell}))" if cell_type == "int" else f"{cell_type}({cell})"


def parse_cell(cell: str, cell_type: str) -> str:
    """Parse a cell as ``cell_type``. Return null if it is empty or invalid."""
    if cell_type not in NUMERIC_TYPES:
        return normalize_code(cell) if cell_type == "code" else clean_text(cell)
    fallback_expr = (
        coerce_double(cell)
        if cell_type == "double"
        else coerce_integer(cell, cell_type)
    )
    return rf"IF({cell} RLIKE r'\A{PLAIN_NUMBER_PATTERNS[cell_type]}\z', {cast_plain_number(cell, cell_type)}, {fallback_expr})"


def numeric_error_code(cell: str, cell_type: str) -> str:
    """Return ``out_of_range`` or ``not_a_number`` for an unparseable numeric cell, or null if it is valid or empty."""
    return f"""CASE WHEN {cell} <> '' AND {parse_cell(cell, cell_type)} IS NULL
                    THEN IF({strip_whitespace(cell)} RLIKE {_DECIMAL_PATTERN}, 'out_of_range', 'not_a_number') END"""


def is_empty_cell(cell: str, cell_type: str) -> str:
    """Check whether a cell is null or empty. A whitespace-only numeric cell counts as invalid, not empty."""
    return f"coalesce({cell if cell_type in NUMERIC_TYPES else strip_whitespace(cell)}, '') = ''"
