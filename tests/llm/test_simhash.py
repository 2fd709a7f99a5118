import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from hoopmart.llm.queries import read_table, simhash_duplicates
from hoopmart.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    cluster_by_simhash,
)
from tests.comparing import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    connected_components,
    documents,
    prose,
    random_words,
    split_words,
)


def fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_columns = zip(*(f"{hash_value:064b}" for hash_value in hashes), strict=True)
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in bit_columns),
        2,
    )


def cluster_fingerprints(fingerprints: list[int], max_distance: int = 3) -> list[int]:
    pairs = combinations(range(len(fingerprints)), 2)
    return connected_components(
        len(fingerprints),
        (
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
        ),
    )


def test_near_duplicates_and_edge_cases_match_brute_force(spark):
    rng = Random(0)
    texts = [*EDGE_CASE_TEXTS, "two words", "a b c d", prose(rng, 40_000)]
    for cluster_size in (3, 20, 150):
        words = random_words(rng, 200)
        for _ in range(cluster_size):
            insert_index = rng.randrange(200)
            texts.append(
                " ".join(
                    words[:insert_index] + random_words(rng, 1) + words[insert_index:]
                )
            )
    fingerprints = list(map(fingerprint, texts))
    actual = sorted(cluster_by_simhash(documents(spark, enumerate(texts))).collect())
    assert [row.fingerprint % 2**64 for row in actual] == fingerprints
    assert [row.component_id for row in actual] == cluster_fingerprints(fingerprints)


@pytest.mark.parametrize(
    ("distance", "segments", "block_size"),
    [(3, 2, 512), (3, 2, 2), (3, 4, 5), (7, 3, 5)],
)
def test_index_connects_all_pairs_within_hamming_distance(
    spark, distance, segments, block_size
):
    rng, fingerprints = Random(1), {0, 2**63, 2**64 - 1}
    for _ in range(150):
        centre = rng.getrandbits(64)
        bit_flips = [
            rng.sample(range(64), distance + rng.randint(-2, 1))
            for _ in range(rng.choice([1, 1, 9]))
        ]
        fingerprints |= {
            centre,
            *(centre ^ sum(1 << bit for bit in bits) for bits in bit_flips),
        }
    index_by_node = {
        unsigned - (unsigned >> 63 << 64): i for i, unsigned in enumerate(fingerprints)
    }
    nodes_df = spark.createDataFrame([(node,) for node in index_by_node], "node long")
    edges = collect_tuples(
        build_fingerprint_edges(nodes_df, distance, segments, block_size)
    )
    assert connected_components(
        len(fingerprints), [(index_by_node[a], index_by_node[b]) for a, b in edges]
    ) == cluster_fingerprints(list(fingerprints), distance)


def test_deduplication_keeps_one_row_per_cluster(spark):
    text_a, text_b, text_c = (prose(Random(seed), 100) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (5, text_a + " "),
        (7, text_a),
        (None, text_a),
        (5, text_b),
        (None, text_c),
        (None, text_c),
    ]
    docs_df = documents(spark, [*rows, (8, None), (9, "")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(
        (row.doc_id, *split_words(row.text)) for row in deduplicated_df.collect()
    ) == Counter(
        [
            (5, *split_words(text_a)),
            (5, *split_words(text_b)),
            (None, *split_words(text_c)),
            (8,),
        ]
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark, delivered):
    doc_ids, texts = zip(
        *sorted(
            collect_tuples(
                read_table(spark, delivered, "documents").select("doc_id", "text")
            )
        ),
        strict=True,
    )
    fingerprints = list(map(fingerprint, texts))
    expected = [
        (doc_ids[i], f"{fingerprints[i]:016x}", doc_ids[root])
        for i, root in enumerate(cluster_fingerprints(fingerprints))
    ]
    assert sorted(collect_tuples(simhash_duplicates(spark, delivered))) == expected
