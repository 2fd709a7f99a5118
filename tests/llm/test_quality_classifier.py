from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from hoopmart.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    quality_score,
)
from hoopmart.llm.queries import quality_scores, read_table
from hoopmart.model import Table
from tests.comparing import collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, frame, junk, prose

LABELS = Table("labels", {"doc_id": "bigint", "quality": "int"})


def make_labelled_texts(seed: int, count: int) -> list[tuple[str, int]]:
    rng = Random(seed)
    labels = [int(rng.random() < 0.7) for _ in range(count)]
    return [
        ((prose if label else junk)(rng, rng.randint(30, 400)), label)
        for label in labels
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*make_labelled_texts(0, 400), strict=True)
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (1000, None),
        (1001, "no label"),
        (None, "no id"),
    ]
    edge_case_labels = [(0, labels[0]), (1000, 1), (1001, None), (None, 0), (2000, 1)]
    return fit_quality_model(
        documents(spark, rows),
        frame(spark, LABELS, [*enumerate(labels), *edge_case_labels]),
        300,
    )


def scores(spark, model, texts) -> list[float]:
    scored_df = documents(spark, enumerate(texts)).select(
        "doc_id", quality_score(spark, model)
    )
    return [score for _, score in sorted(collect_tuples(scored_df))]


def test_size_limited_model_classifies_unseen_texts(spark, model):
    texts, labels = zip(*make_labelled_texts(1, 200), strict=True)
    assert len(model.examples) in (299, 300)
    assert np.mean((np.array(scores(spark, model, texts)) >= 0.7) == labels) >= 0.99


def test_score_uses_full_text_and_is_independent_of_batch(spark, model):
    rng = Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 300) + "BUY!! NOW!! " * 20_000,
        prose(rng, 40_000),
    ]
    batch_scores = scores(spark, model, texts)
    assert batch_scores == [
        model.vote(pa.array([(text or "").encode()]), 15)[0] for text in texts
    ]
    assert (
        batch_scores[:3] == [0, 0, 0]
        and batch_scores[-2] < 0.3 < 0.7 < batch_scores[-1]
    )
    assert all(0 <= score <= 1 for score in batch_scores)


def test_filter_leaves_retained_rows_unchanged(spark, model):
    good_text = prose(Random(3), 200)
    bad_text = junk(Random(3), 200)
    docs_df = documents(
        spark,
        [
            (1, good_text),
            (1, good_text),
            (None, good_text, None),
            (2, bad_text),
            (3, None),
        ],
    )
    assert Counter(collect_tuples(drop_low_quality(docs_df, model))) == Counter(
        collect_tuples(docs_df.filter(docs_df.text == good_text))
    )
    assert drop_low_quality(documents(spark, []), model).count() == 0


def test_vote_includes_all_tied_neighbours(spark):
    docs_df = documents(
        spark, [(doc_id, "the very same words") for doc_id in range(40)]
    )
    tied_model = fit_quality_model(
        docs_df,
        frame(spark, LABELS, [(doc_id, int(doc_id < 10)) for doc_id in range(40)]),
    )
    assert scores(spark, tied_model, ["the very same words"]) == [0.25]


def test_untrained_model_rejects_only_empty_texts(spark):
    untrained_model = fit_quality_model(documents(spark, []), frame(spark, LABELS, []))
    assert scores(spark, untrained_model, [None, "word"]) == [0, 1]


def test_predicts_held_out_labels_without_leakage(spark, delivered, tmp_path):
    scored_df = quality_scores(spark, delivered)
    labels_df = read_table(spark, delivered, "labels")
    held_out_df = scored_df.filter("held_out").join(labels_df, "doc_id")
    assert held_out_df.selectExpr("avg(int(predicted = quality))").first()[0] > 0.9

    flipped_df = labels_df.selectExpr(
        "doc_id", "IF(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, delivered, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(collect_tuples(quality_scores(spark, str(tmp_path)))) == sorted(
        collect_tuples(scored_df)
    )
