from collections import Counter
from random import Random

import pytest

from hoopmart.equivalent_sql import equivalent_sql
from hoopmart.llm.queries import repeated_passages
from hoopmart.llm.substring_dedup import remove_duplicate_substrings
from hoopmart.llm.texts import WordSpans
from tests.comparing import assert_same_rows, run_sql, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words, split_words


def brute_force_dedup(rows: list[tuple], window: int) -> Counter:
    def get_ngrams(words: list[str]) -> list[tuple]:
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_doc_ids, results = {}, Counter()
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids |= dict.fromkeys(get_ngrams(split_words(text)), doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            start
            for start, ngram in enumerate(get_ngrams(words))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        results[
            doc_id,
            len(words),
            len(removed),
            *(word for i, word in enumerate(words) if i not in removed),
        ] += 1
    return results


def outcome(spark, rows: list[tuple], window: int) -> Counter:
    deduped_rows = remove_duplicate_substrings(documents(spark, rows), window).collect()
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, *split_words(row.text))
        for row in deduped_rows
    )


def test_matches_brute_force_on_spliced_and_edge_case_documents(spark):
    rng = Random(0)
    texts = [random_words(rng, 300) for _ in range(6)]
    for _ in range(150):
        words = []
        for source_words in rng.choices(texts, k=rng.randint(1, 3)):
            start = rng.randrange(len(source_words))
            words += source_words[start : start + rng.choice([49, 50, 51, 120, 400])]
            words += random_words(rng, rng.choice([0, 0, 1, 30]))
        texts.append(words)
    long_text = " ".join(random_words(rng, 30_000))
    all_texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        f"new {long_text}",
        *["\n".join(texts[0])] * 80,
    ]
    rows = list(
        zip(rng.sample(range(-500, 500), len(all_texts)), all_texts, strict=True)
    )
    rows += [
        rows[0],
        rows[10],
        (rows[1][0], rows[2][1]),
        (None, rows[3][1]),
        (None, None),
    ]
    assert outcome(spark, rows, 50) == brute_force_dedup(rows, 50)


@pytest.mark.parametrize("window", [1, 12])
def test_matches_brute_force_when_ngram_graph_has_branches_and_cycles(spark, window):
    rng = Random(window)
    rows = [
        (i // 2, " ".join(rng.choices("ab", k=rng.randrange(90)))) for i in range(80)
    ]
    assert outcome(spark, rows, window) == brute_force_dedup(rows, window)


def test_preserves_whitespace_and_other_columns(spark):
    docs_df = documents(
        spark, [(1, " a b c  a b c\n"), (2, "x\ny a\tb c z\n\nend a b c"), (3, None)]
    )
    deduped_df = remove_duplicate_substrings(docs_df, 3)
    assert sorted(
        collect_tuples(deduped_df.select("doc_id", "text", "n_removed", "spans"))
    ) == [
        (1, " a b c  a b c\n", 0, "extra"),
        (2, "x\ny z\n\nend", 6, "extra"),
        (3, None, 0, "extra"),
    ]
    assert sorted(deduped_df.columns) == sorted(docs_df.columns)


def test_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(
        WordSpans, "hashes", lambda spans: (spans.ends - spans.starts).astype("uint64")
    )
    deduped_df = remove_duplicate_substrings(
        documents(spark, [(1, "a bb ccc"), (2, "x yy zzz"), (3, "a bb ccc")]), 3
    )
    assert sorted(collect_tuples(deduped_df.select("doc_id", "n_removed"))) == [
        (1, 0),
        (2, 0),
        (3, 3),
    ]


def test_empty_input_returns_no_rows(spark):
    assert outcome(spark, [], 50) == Counter()


def test_job_matches_equivalent_sql(spark, delivered):
    assert_same_rows(
        repeated_passages(spark, delivered),
        run_sql(equivalent_sql(repeated_passages), delivered),
    )
