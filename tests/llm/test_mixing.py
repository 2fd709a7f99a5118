import math
from collections import Counter, defaultdict
from random import Random

import pytest

from hoopmart.errors import ConvergenceError
from hoopmart.llm import mixing
from hoopmart.llm.mixing import MixConfig, count_copies, mix_documents
from hoopmart.llm.queries import DEFAULT_MIX_CONFIG, source_mix
from tests.comparing import collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, split_words


def corpus() -> list[tuple]:
    rng = Random(0)
    doc_counts = {
        "hot": 700,
        "B": 150,
        "a": 4,
        "é": 100,
        "\uffff": 60,
        "🙂": 30,
        "": 80,
        None: 90,
    }
    texts = [
        ("w " * int(rng.lognormvariate(4, 1)), source)
        for source, n in doc_counts.items()
        for _ in range(n)
    ]
    texts += [(text, "hot") for text in EDGE_CASE_TEXTS] + [(None, "silent")]
    rows = [(doc_id, *text) for doc_id, text in enumerate(texts)]
    return [*rows, rows[0], rows[0], (None, "no id", "B")]


def compute_redistributed_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if size_per_weight * weights[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: size_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def counted(spark) -> list:
    return count_copies(documents(spark, corpus()), DEFAULT_MIX_CONFIG).collect()


def test_source_totals_are_within_half_a_document_of_target(counted):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in corpus():
        sizes[source] += len(split_words(text))
    for row in counted:
        rows_by_source[row.source].append(row)

    assert len(counted) == len(corpus())
    for source, target in compute_redistributed_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            target, rel=1e-5
        )
        assert (
            abs(sum(row.copies * row.size for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in rows
        )


def test_sampling_rates_within_source_share_one_exponential_tilt(counted):
    tilts = [
        math.log(row.rate) / row.size
        for row in counted
        if row.source == "hot" and row.size
    ]
    assert tilts[0] < 0 and tilts == pytest.approx(tilts[:1] * len(tilts))


def test_mix_matches_copy_counts_regardless_of_order_and_partitioning(spark, counted):
    docs_df = documents(spark, corpus()[::-1]).repartition(7)
    mixed_df = mix_documents(docs_df, DEFAULT_MIX_CONFIG)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        row.doc_id for row in counted for _ in range(row.copies)
    )


def test_explicit_weights_without_length_bias_give_uniform_rates_per_source(spark):
    rows = [
        (doc_id, "w " * (1 + doc_id // 3 % 2), "abc"[doc_id % 3])
        for doc_id in range(60)
    ]
    weights_df = spark.createDataFrame(
        [("a", 3.0), ("b", 1.0), ("absent", 9.0)], "source string, weight double"
    )
    copies_df = count_copies(
        documents(spark, rows), MixConfig(weights_df, share=2 / 3, length_power=0)
    )
    rates_df = copies_df.selectExpr(
        "source", "round(target, 4)", "round(rate, 4)"
    ).distinct()
    assert sorted(collect_tuples(rates_df)) == [
        ("a", 45, 1.5),
        ("b", 15, 0.5),
        ("c", 0, 0),
    ]


def test_raises_when_rates_do_not_converge(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_NEWTON_STEPS", 1)
    with pytest.raises(ConvergenceError):
        count_copies(documents(spark, corpus()), DEFAULT_MIX_CONFIG)


@pytest.mark.parametrize(
    ("rows", "copies"), [([], []), ([(1, None)], [0]), ([(1, "a b"), (2, "c")], [1, 1])]
)
def test_handles_empty_and_single_source_corpora(spark, rows, copies):
    assert [
        row.copies
        for row in count_copies(documents(spark, rows), DEFAULT_MIX_CONFIG).collect()
    ] == copies


def test_small_sample_sources_are_within_one_percent_of_target(spark, delivered):
    totals = (
        source_mix(spark, delivered).groupBy("source", "target").sum("taken").collect()
    )
    assert all(
        sampled_size == pytest.approx(target, rel=0.01)
        for _, target, sampled_size in totals
    )
