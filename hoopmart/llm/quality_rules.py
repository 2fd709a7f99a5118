"""Rule-based quality filtering in pure Spark SQL.

Texts are scanned once to build a ledger: a table of per-document metrics with one failure bit per rule.
Policies and ablations are bitwise operations on the ledger, so they never rescan the texts.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.scalars import text_array, text_literal
from hoopmart.llm.texts import WHITESPACE_CHARS, WORD_PATTERN
from hoopmart.operators.frames import aggregate, compute_once

REPEAT_WINDOW = 8

# A rule's position is its bit index in stored ledgers, so new rules must be appended at the end.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 20 * n_words",
    "duplicate_lines": "n_dup_lines >= 5 AND 100 * n_dup_lines > 50 * n_lines",
    "shouting": "100 * n_capital_words > 50 * n_words",
    "few_letters": "100 * n_letter_words < 60 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
    "too_many_words": "n_words > 100000",
    "stammering": "100 * n_doubled_words > 30 * n_words",
}


class QualityPolicy(NamedTuple):
    """The ``rules`` a document must pass to be kept. Bump ``version`` whenever the policy changes."""

    version: str
    rules: Sequence[str]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in set(self.rules))

    @property
    def rejects(self) -> str:
        """SQL predicate matching the ledger rows that this policy rejects."""
        return f"(failures & {self.mask}) != 0"


BASE_POLICY = QualityPolicy("1", ("too_few_words", "repeated_passages"))
CURRENT_POLICY = QualityPolicy(
    "2",
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "duplicate_lines",
        "shouting",
        "few_letters",
        "odd_word_length",
        "stammering",
    ),
)


def rule_ledger(documents_df: DataFrame) -> DataFrame:
    """Return one row per document with ``doc_id``, metrics over its full ``text``, and the ``failures`` bitmask.

    ``word_chars`` counts code points in words, and ``n_symbols`` counts the characters ``#*$%&|<>``.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by repeated 8-grams. ``n_letter_words`` counts words with a letter,
    ``n_capital_words`` those with two consecutive capitals, and ``n_doubled_words`` those equal to the
    previous word. Null text is treated as empty. Rows are evaluated independently, including duplicates
    and rows with a null ``doc_id``. Empty input produces an empty ledger.
    """
    texts_df = documents_df.selectExpr("doc_id", "coalesce(text, '') AS text")
    tokenized_df = compute_once(
        texts_df,
        f"regexp_extract_all(text, {WORD_PATTERN}, 0) AS words",
        rf"filter(split(text, '\n'), line -> line RLIKE {WORD_PATTERN}) AS lines",
    )
    starts_expr = f"IF(size(words) > {REPEAT_WINDOW}, sequence(1, size(words) - {REPEAT_WINDOW - 1}), array())"
    ngram_expr = f"slice(words, start, {REPEAT_WINDOW})"
    # Hashes cheaply rule out repeats in most texts. The rest sort the actual n-grams, so collisions are harmless.
    hashed_df = compute_once(
        tokenized_df,
        f"transform({starts_expr}, start -> xxhash64({ngram_expr})) AS hashes",
    )
    ngrams_expr = f"transform({starts_expr}, start -> struct(concat_ws(' ', {ngram_expr}) AS words, start AS start))"
    sorted_ngrams_df = compute_once(
        hashed_df,
        f"IF(size(array_distinct(hashes)) < size(hashes), sort_array({ngrams_expr}), array()) AS windows",
    )
    repeats_expr = "filter(windows, (each, n) -> each.words IN (get(windows, n - 1).words, get(windows, n + 1).words))"
    repeats_df = compute_once(
        sorted_ngrams_df, f"sort_array({repeats_expr}.start) AS repeats"
    )
    coverage_expr = f"transform(repeats, (start, n) -> least(get(repeats, n + 1) - start, {REPEAT_WINDOW}))"

    metrics = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"aggregate({coverage_expr}, 0, (total, count) -> total + count)",
        "n_lines": "size(lines)",
        "n_letter_words": rf"regexp_count(text, r'\p{{L}}[^{WHITESPACE_CHARS}]*')",
        "n_capital_words": rf"regexp_count(text, r'\p{{Lu}}\p{{Lu}}[^{WHITESPACE_CHARS}]*')",
        "n_doubled_words": "size(filter(words, (word, n) -> word = get(words, n - 1)))",
    }
    failures_expr = " | ".join(
        f"IF({condition}, {1 << bit}L, 0L)"
        for bit, condition in enumerate(RULES.values())
    )
    metrics_df = compute_once(
        repeats_df, *(f"bigint({expr}) AS {name}" for name, expr in metrics.items())
    )
    return metrics_df.selectExpr("doc_id", *metrics, f"{failures_expr} AS failures")


def apply_policy(
    ledger_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add ``kept`` and ``policy_version`` columns to the ledger, overwriting those from any earlier policy."""
    return ledger_df.withColumns(
        {"kept": ~F.expr(policy.rejects), "policy_version": F.lit(policy.version)}
    )


def ablate_rules(
    ledger_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return one row per ``rule`` with its ``in_policy`` flag, failed document count and marginal impact.

    ``documents_changed`` and ``words_changed`` count what removing the rule would restore, or adding it would drop.
    ``always_with`` lists the other rules that fail whenever it does. An empty ledger produces no rows.
    """
    rule_names_expr = text_array(RULES)
    mask_counts_df = aggregate(
        ledger_df, ["failures"], "count(*) AS documents", "sum(n_words) AS words"
    )
    by_rule_df = mask_counts_df.selectExpr(
        "*", f"posexplode({rule_names_expr}) AS (bit, rule)"
    ).selectExpr(
        "*",
        "getbit(failures, bit) = 1 AS fails",
        f"fails AND (failures & {policy.mask} & ~shiftleft(1L, bit)) = 0 AS decides",
    )
    totals_df = aggregate(
        by_rule_df,
        ["bit", "rule"],
        "sum(IF(fails, documents, 0)) AS documents_failed",
        "sum(IF(decides, documents, 0)) AS documents_changed",
        "sum(IF(decides, words, 0)) AS words_changed",
        "bit_and(failures) FILTER (WHERE fails) AS shared",
    )
    return totals_df.selectExpr(
        f"{text_literal(policy.version)} AS policy_version",
        "* EXCEPT (shared)",
        f"getbit({policy.mask}L, bit) = 1 AS in_policy",
        f"filter({rule_names_expr}, (other, n) -> n != bit AND getbit(shared, n) = 1) AS always_with",
    )
