"""SQL helpers for literals, numbers and timestamps. Truncation uses UTC regardless of the session time zone."""

from collections.abc import Iterable

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def text_literal(text: str) -> str:
    """Quote a string as a SQL literal. The dollar sign is escaped because Spark would expand ``${name}``."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def text_array(texts: Iterable[str]) -> str:
    return f"array({', '.join(map(text_literal, texts))})"


def double_literal(number: float) -> str:
    return f"double('{float(number)!r}')"


def struct_of(columns: Iterable[str]) -> str:
    """Combine columns into a struct, which compares fields left to right with null-safe equality."""
    return f"struct({', '.join(columns)})"


def any_null(columns: Iterable[str]) -> str:
    return f"({' OR '.join(f'`{column}` IS NULL' for column in columns)})"


def explode_true_conditions(column: str, **conditions: str) -> str:
    """Explode to one row per true condition, with the condition's name in ``column``."""
    name_arrays = ", ".join(
        f"IF({condition}, array('{name}'), array())"
        for name, condition in conditions.items()
    )
    return f"explode(concat({name_arrays})) AS {column}"


def is_finite(number: str) -> str:
    """Check that a number is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return f"(abs({number}) < double('Infinity'))"


def time_bucket(timestamp: str, bucket_seconds: int) -> str:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the Unix epoch."""
    epoch_micros = f"unix_micros({timestamp})"
    bucket_micros = bucket_seconds * MICROS_PER_SECOND
    return f"(({epoch_micros} - pmod({epoch_micros}, {bucket_micros})) DIV {bucket_micros})"


def utc_day(timestamp: str) -> str:
    return f"date_from_unix_date(int({time_bucket(timestamp, SECONDS_PER_DAY)}))"


def utc_week(timestamp: str) -> str:
    """Truncate a timestamp to the Monday that starts its UTC week."""
    return f"trunc({utc_day(timestamp)}, 'week')"
