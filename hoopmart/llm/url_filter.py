"""URL filtering with allow and block rules on host and path, in pure Spark SQL.

Each URL is expanded into the host suffixes and path prefixes that a rule could match. These lookup keys
are equi-joined to the rules on the first four bytes of their SHA-256, so the cost does not grow with the
number of rules. Candidate matches are then verified against the full digest.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from hoopmart.functions.scalars import text_array, text_literal
from hoopmart.operators.frames import aggregate, lookup_join
from hoopmart.runtime import materialize_as_table

PREFIX_BYTES = 4

_HOST_AND_PATH_PATTERN = "'://([^/?#]*)([^?#]*)'"
# '#' cannot occur in a host or path, so it is an unambiguous delimiter for lookup keys.
_DIGEST_EXPR = "unhex(sha2(concat(suffix, '#', prefix), 256))"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small collection of ``(verdict, host, path)`` rules."""
    literal = (
        f"CAST(array({', '.join(map(text_array, rules))}) AS array<array<string>>)"
    )
    exploded_df = spark.sql(f"SELECT explode({literal})")
    return exploded_df.selectExpr(
        "col[0] AS verdict", "col[1] AS host", "col[2] AS path"
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Return one row per page: ``page_id``, the ``host`` and ``path`` of its ``url``, ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    The path runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has any number of rows of ``verdict`` (allow or block), ``host`` and ``path``. A rule matches
    its host and all subdomains if its path is a prefix of the URL's. A null path is treated as empty, and
    rules without a host or verdict are ignored. Precedence is by combined host and path length, then host
    length (longest first), then block over allow. If no rule matches, ``rule`` is null and the verdict is
    ``default``. Duplicate rows and rows with a null ``page_id`` are evaluated like any other.
    """
    parsed_df = pages.selectExpr(
        "page_id",
        f"""{_lower_ascii(f"regexp_extract(coalesce(url, ''), {_HOST_AND_PATH_PATTERN}, 1)")} AS host""",
        f"regexp_extract(coalesce(url, ''), {_HOST_AND_PATH_PATTERN}, 2) AS path",
    )
    rules = rules.filter("host != '' AND verdict IS NOT NULL").selectExpr(
        f"{_lower_ascii('host')} AS suffix", "coalesce(path, '') AS prefix", "verdict"
    )

    short_hash_expr = f"substr({_DIGEST_EXPR}, 1, {prefix_bytes}) AS short_hash"
    precedence = "length(suffix || prefix) AS size, length(suffix) AS host_size, verdict = 'block' AS blocks"
    rule_expr = f"struct({precedence}, suffix || prefix AS rule, verdict, {_DIGEST_EXPR} AS digest)"
    rules_by_hash = aggregate(
        rules, [short_hash_expr], f"collect_set({rule_expr}) AS rulings"
    )

    candidates = lookup_join(
        _expand_lookup_keys(parsed_df, rules).selectExpr("*", short_hash_expr),
        materialize_as_table(rules_by_hash),
        ["short_hash"],
        "inner",
    )
    verified_rule_expr = (
        f"array_max(filter(rulings, ruling -> ruling.digest = {_DIGEST_EXPR}))"
    )
    best_matches = aggregate(
        candidates, ["host", "path"], f"max({verified_rule_expr}) AS ruling"
    )
    return lookup_join(parsed_df, best_matches, ["host", "path"]).selectExpr(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        f"coalesce(ruling.verdict, {text_literal(default)}) AS verdict",
    )


def _expand_lookup_keys(parsed_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each ``host`` and ``path`` into every ``suffix`` and ``prefix`` whose size occurs in the rules."""
    # Safe to collect to the driver: the size of each set is bounded by the length of the longest rule.
    size_sets = rules.selectExpr(
        "collect_set(size(split(suffix, '[.]')))",
        "collect_set(length(prefix))",
        "collect_set(length(prefix)) FILTER (WHERE NOT endswith(prefix, '/'))",
    ).first()
    label_counts, prefix_lengths, mid_segment_lengths = (
        f"array({', '.join(map(str, sorted(sizes)))})" for sizes in size_sets
    )
    is_candidate = f"n <= length(path) AND (substr(path, n, 1) = '/' OR array_contains({mid_segment_lengths}, n))"
    suffixes = f"array_distinct(transform({label_counts}, n -> substring_index(host, '.', -n)))"
    prefixes = f"transform(filter(CAST({prefix_lengths} AS array<int>), n -> {is_candidate}), n -> left(path, n))"
    return parsed_df.selectExpr(
        "host",
        "path",
        f"explode({suffixes}) AS suffix",
        f"explode({prefixes}) AS prefix",
    )


def _lower_ascii(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"
