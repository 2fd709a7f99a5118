import math
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import combinations_with_replacement
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from hoopmart.llm.packing import assemble_sequences, split_into_chunks, pack_chunks
from hoopmart.llm.packing_plan import (
    find_best_patterns,
    plan_sequences,
    solve_relaxation,
)
from hoopmart.llm.queries import PACKING_TOKENIZER, packed_pieces, read_table
from hoopmart.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose


def expected_pieces(rows: list[tuple], capacity: int) -> Counter:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    chunks = Counter()
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(token_ids), capacity):
            chunk = token_ids[start : start + capacity]
            chunks[doc_id, start // capacity, start, len(chunk), zlib.crc32(chunk)] += 1
    return chunks


def count_gapless_sequences(packed_chunks: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for chunk in sorted(packed_chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@pytest.mark.parametrize("seed", range(12))
def test_plan_allocates_exactly_one_slot_per_chunk(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.choice([1, 2, 7, 100]))
    histogram = np.bincount(
        rng.integers(1, capacity + 1, rng.choice([1, 5, 300])), minlength=capacity + 1
    )
    histogram *= 10 ** int(rng.choice([0, 1, 9]))
    slot_counts = np.zeros_like(histogram)
    for n_sequences, pattern in plan_sequences(histogram):
        assert 0 < sum(length * n_chunks for length, n_chunks in pattern) <= capacity
        for length, n_chunks in pattern:
            slot_counts[length] += n_sequences * n_chunks
    assert slot_counts.tolist() == histogram.tolist()


def test_linear_program_finds_optimum_that_greedy_packing_misses():
    # First-fit decreasing needs 1100 sequences: 600 of 51 + 27, 200 of 3 x 26 and 300 of 4 x 23.
    histogram = np.bincount(
        [51] * 600 + [27] * 600 + [26] * 600 + [23] * 1200, minlength=101
    )
    assert solve_relaxation(histogram)[1].sum() == pytest.approx(900, rel=1e-3)
    assert sum(batch.count for batch in plan_sequences(histogram)) == 900


@pytest.mark.parametrize(
    "draw",
    [
        pytest.param(lambda rng: rng.integers(1, 2049, 300), id="any length"),
        pytest.param(lambda rng: rng.integers(400, 900, 1000), id="no short piece"),
        pytest.param(
            lambda rng: np.r_[rng.integers(150, 700, 4000), [308] * 2000],
            id="one frequent length",
        ),
    ],
)
def test_plan_uses_no_more_sequences_than_best_fit_decreasing(draw):
    lengths = draw(np.random.default_rng(0))
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else 2048)
            - length,
        )
    assert sum(
        batch.count for batch in plan_sequences(np.bincount(lengths, minlength=2049))
    ) <= len(free_space)


def test_pricing_finds_highest_value_pattern_for_each_length():
    lengths = np.array([3, 4, 7, 9])
    prices = np.zeros(16)
    prices[lengths] = [0.21, 0.3, 0.55, 0.6]
    feasible = [
        pattern
        for size in range(1, 6)
        for pattern in combinations_with_replacement(lengths, size)
        if sum(pattern) <= 15
    ]
    expected = [
        max(prices[list(pattern)].sum() for pattern in feasible if length in pattern)
        for length in lengths
    ]
    assert find_best_patterns(lengths, np.ones(4, int), prices).totals(
        prices
    ) == pytest.approx(expected)


def test_packs_edge_case_and_duplicate_rows_without_token_loss(spark):
    rng = Random(0)
    rows = list(
        enumerate(
            EDGE_CASE_TEXTS
            + [prose(rng, rng.randrange(60)) for _ in range(150)]
            + ["a b"] * 400
        )
    )
    rows += [rows[20], rows[20], (20, "another text"), (None, "no id"), (None, None)]
    packed_df = pack_chunks(
        split_into_chunks(
            documents(spark, rows), resolve_tokenizer_path(PACKING_TOKENIZER), 64
        ),
        64,
    )
    chunks = packed_df.collect()

    actual = Counter((*chunk[:4], zlib.crc32(chunk.ids)) for chunk in chunks)
    assert actual == expected_pieces(rows, 64)
    assert (
        count_gapless_sequences(chunks, 64)
        <= math.ceil(sum(chunk.length for chunk in chunks) / 64) + 1
    )
    sequences = {
        row.sequence_id: row.ids
        for row in assemble_sequences(spark.createDataFrame(chunks)).collect()
    }
    assert all(
        sequences[chunk.sequence_id][4 * chunk.offset :].startswith(chunk.ids)
        for chunk in chunks
    )


def test_empty_input_produces_no_chunks(spark):
    assert (
        pack_chunks(
            split_into_chunks(
                documents(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER)
            )
        ).count()
        == 0
    )


def test_raises_when_chunk_exceeds_sequence_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces have no length between 1 and 8"):
        pack_chunks(spark.sql("SELECT 1L AS doc_id, 0 AS piece, 9L AS length"), 8)


def test_sample_corpus_packs_into_minimum_number_of_sequences(spark, delivered):
    chunks = packed_pieces(spark, delivered).collect()
    rows = read_table(spark, delivered, "documents").select("doc_id", "text").collect()
    assert Counter(chunk[:5] for chunk in chunks) == expected_pieces(rows, 2048)
    assert count_gapless_sequences(chunks, 2048) == math.ceil(
        sum(chunk.length for chunk in chunks) / 2048
    )
