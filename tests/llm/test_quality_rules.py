from collections import Counter
from random import Random

from hoopmart.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    QualityPolicy,
    ablate_rules,
    apply_policy,
    rule_ledger,
)
from hoopmart.llm.queries import read_table, rule_verdicts
from tests.comparing import collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, junk, prose, split_words

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def compute_expected_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


def test_metrics_match_reference_implementation(spark):
    rng = Random(0)
    texts = EDGE_CASE_TEXTS + [
        "a " * 8,
        "a " * 9,
        "a\n\n \n \na\na \na\r",
        prose(rng, 30_000) * 2,
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n", "#<b> "], [9, 9, 3, 1], k=size))
        for size in range(150)
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    metrics_df = rule_ledger(documents(spark, rows))
    assert Counter(collect_tuples(metrics_df.select(*BASE_COLUMNS))) == Counter(
        compute_expected_metrics(*row) for row in rows
    )


def test_base_policy_threshold_boundaries(spark):
    repeated_prefix = f"{numbered_words(0, 15)} between {numbered_words(0, 15)} "
    texts = [
        numbered_words(0, 19),
        numbered_words(0, 20),
        *(repeated_prefix + numbered_words(20, stop) for stop in (88, 89)),
    ]
    result_df = apply_policy(
        rule_ledger(documents(spark, enumerate(texts))), BASE_POLICY
    )
    assert [row.kept for row in sorted(result_df.collect())] == [
        False,
        True,
        False,
        True,
    ]


def test_each_rule_flags_only_its_own_violation(spark):
    clean_text = numbered_words(0, 40)
    text_by_rule = {
        "too_few_words": numbered_words(0, 5),
        "repeated_passages": f"{clean_text} {clean_text}",
        "many_symbols": clean_text.replace(" ", "# "),
        "duplicate_lines": clean_text + "\nyes\nno" * 4,
        "shouting": clean_text.replace("w", "ÉW"),
        "few_letters": clean_text.replace("w", "1"),
        "odd_word_length": clean_text.replace("w", "w" * 20),
        "too_many_words": numbered_words(0, 100_001),
        "stammering": " ".join(f"{word} {word}" for word in clean_text.split()),
    }
    metrics_df = rule_ledger(
        documents(
            spark, enumerate([*(text_by_rule[rule] for rule in RULES), clean_text])
        )
    )
    assert [row.failures for row in sorted(metrics_df.collect())] == [
        *(1 << bit for bit in range(len(RULES))),
        0,
    ]


def test_ablation_predicts_effect_of_toggling_each_rule(spark):
    rng = Random(1)
    texts = EDGE_CASE_TEXTS + [
        generate_text(rng, rng.randint(5, 80))
        for generate_text in (prose, junk)
        for _ in range(40)
    ]
    metrics_df = rule_ledger(documents(spark, enumerate(texts))).cache()
    baseline_count = apply_policy(metrics_df).filter("kept").count()
    ablations = {row.rule: row for row in ablate_rules(metrics_df).collect()}
    for rule in RULES:
        trial_policy = QualityPolicy("trial", list({rule} ^ set(CURRENT_POLICY.rules)))
        assert ablations[rule].documents_changed == abs(
            apply_policy(metrics_df, trial_policy).filter("kept").count()
            - baseline_count
        )
        assert (
            ablations[rule].documents_failed == metrics_df.filter(RULES[rule]).count()
        )
    assert (
        "many_symbols" in ablations["few_letters"].always_with
        and not ablations["too_many_words"].in_policy
    )


def test_handles_empty_input(spark):
    metrics_df = rule_ledger(documents(spark, []))
    assert apply_policy(metrics_df).count() == ablate_rules(metrics_df).count() == 0


def test_sample_corpus_filtering_matches_quality_labels(spark, delivered):
    result_df = rule_verdicts(spark, delivered)
    rows = collect_tuples(
        read_table(spark, delivered, "documents").select("doc_id", "text")
    )
    assert sorted(collect_tuples(result_df.select(*BASE_COLUMNS))) == sorted(
        compute_expected_metrics(*row) for row in rows
    )
    labelled_df = result_df.filter("NOT base_failed").join(
        read_table(spark, delivered, "labels"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.95
    assert result_df.filter("base_failed AND kept").isEmpty()
