"""Near-duplicate detection using SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012)."""

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from hoopmart.llm.components import label_components, compute_spanning_edges
from hoopmart.llm.texts import (
    DOCUMENT_KEY_EXPRS,
    DOCUMENT_KEY,
    TEXT_AS_BYTES,
    split_batches,
)
from hoopmart.operators.frames import (
    aggregate,
    compute_once,
    top_n_per_group,
    lookup_join,
)
from hoopmart.runtime import materialize_as_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEGMENTS = 2
BLOCK_SIZE = 512
SEED = 42

_BUCKET_KEY = ("segment", "bits")


def cluster_by_simhash(
    documents_df: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``variant``, ``fingerprint``, ``component`` and ``component_id`` for each document.

    Fingerprints within Hamming distance ``max_distance`` are connected. The last two columns are the
    minimum fingerprint and minimum ``doc_id`` in the connected component. Null and empty texts have
    fingerprint 0 and are clustered normally. Duplicate rows each get a result. Rows with a null ``doc_id``
    are also clustered, and ``component_id`` is null only if no member has an id.
    """
    fingerprints_df = materialize_as_table(
        compute_fingerprints(documents_df, shingle_size)
    )
    nodes_df = materialize_as_table(
        aggregate(fingerprints_df, ["fingerprint AS node"], "min(doc_id) AS least_id")
    )
    components_df = label_components(
        nodes_df, build_fingerprint_edges(nodes_df, max_distance)
    )
    return lookup_join(
        fingerprints_df,
        components_df.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
    )


def drop_near_duplicates(
    documents_df: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per connected component: the one with the lowest ``doc_id``, nulls last."""
    candidates_df = cluster_by_simhash(documents_df, shingle_size, max_distance).filter(
        "doc_id <=> component_id"
    )
    canonical_df = aggregate(
        candidates_df, ["doc_id", "component"], "min(variant) AS variant"
    )
    # Plain non-null key columns let the window and the join share a single shuffle of the texts.
    keys = ["has_id", "id", "variant"]
    key_exprs = ("doc_id IS NOT NULL AS has_id", "coalesce(doc_id, 0) AS id", "variant")
    keyed_df = documents_df.selectExpr(
        *DOCUMENT_KEY_EXPRS, "struct(*) AS columns"
    ).selectExpr(*key_exprs, "columns")
    return (
        top_n_per_group(keyed_df, keys, keys, 1)
        .join(materialize_as_table(canonical_df.selectExpr(*key_exprs)), keys)
        .select("columns.*")
    )


def compute_fingerprints(
    documents_df: DataFrame, shingle_size: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the key and SimHash ``fingerprint`` of each document.

    ASCII letters are lowercased. Each shingle of ``shingle_size`` words (or all words, for shorter texts) is
    joined with spaces and hashed with XXH64. A fingerprint bit is set if it is set in more than half of the hashes.
    """

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            fingerprints = [
                _compute_simhash(text, shingle_size)
                for text in batch["text"].to_pylist()
            ]
            yield batch.select(DOCUMENT_KEY).append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    texts_df = documents_df.selectExpr(*DOCUMENT_KEY_EXPRS, TEXT_AS_BYTES)
    return texts_df.mapInArrow(
        fingerprint_batches, "doc_id long, variant int, fingerprint long"
    )


def build_fingerprint_edges(
    nodes_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    num_segments: int = SEGMENTS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return (``node``, ``other``) edges that connect all distinct fingerprints within ``max_distance`` bits.

    Any such pair differs by at most ``max_distance // num_segments`` bits in some segment, so fingerprints are
    indexed by each segment's bits. Each fingerprint probes the buckets in that Hamming ball, then verifies the
    full distance. Skewed buckets are salted into blocks, and probes are replicated to every block.
    """
    masks = (
        sum(1 << bit for bit in range(i, 64, num_segments)) for i in range(num_segments)
    )
    segments_expr = ", ".join(
        f"struct({i} AS segment, node & {_long_literal(mask)} AS bits)"
        for i, mask in enumerate(masks)
    )
    entries_df = nodes_df.selectExpr("node", f"inline(array({segments_expr}))")
    skewed_df = materialize_as_table(
        aggregate(
            entries_df, _BUCKET_KEY, f"ceil(count(*) / {block_size}) AS blocks"
        ).filter("blocks > 1")
    )
    salt_expr = "pmod(xxhash64(node), coalesce(blocks, 1)) AS block"
    index_df = aggregate(
        lookup_join(entries_df, skewed_df, _BUCKET_KEY),
        [*_BUCKET_KEY, salt_expr],
        "collect_list(node) AS members",
    )

    flips_expr = ", ".join(
        _hamming_ball_masks(range(i, 64, num_segments), max_distance // num_segments)
        for i in range(num_segments)
    )
    flips_df = entries_df.selectExpr(
        "*", f"explode(array({flips_expr})[segment]) AS flips"
    )
    # Distance is symmetric, so only the higher bucket of each pair needs to probe the lower one.
    probes_df = flips_df.filter("(bits ^ flips) <= bits").selectExpr(
        "node", "segment", "bits ^ flips AS bits"
    )
    salted_probes_df = lookup_join(probes_df, skewed_df, _BUCKET_KEY).selectExpr(
        "node", *_BUCKET_KEY, "explode(sequence(0L, coalesce(blocks, 1) - 1)) AS block"
    )
    matches_expr = f"filter(members, other -> bit_count(node ^ other) BETWEEN 1 AND {max_distance}) AS near"
    # Spark's size estimates ignore the rows added by ``explode``, so without the hint it may broadcast the probes.
    matches_df = compute_once(
        salted_probes_df.join(index_df.hint("merge"), [*_BUCKET_KEY, "block"]),
        matches_expr,
    ).filter("size(near) > 0")

    def prune_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = np.repeat(
                batch["node"].to_numpy(), batch["near"].value_lengths().to_numpy()
            )
            yield pa.record_batch(
                list(compute_spanning_edges(nodes, batch["near"].flatten().to_numpy())),
                ["node", "other"],
            )

    return matches_df.select("node", "near").mapInArrow(
        prune_edges, "node long, other long"
    )


def _compute_simhash(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_size, len(words)))),
            strict=False,
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def _hamming_ball_masks(bits: range, radius: int) -> str:
    masks = (
        sum(1 << bit for bit in subset)
        for distance in range(radius + 1)
        for subset in combinations(bits, distance)
    )
    return f"array({', '.join(map(_long_literal, masks))})"


def _long_literal(unsigned: int) -> str:
    return f"{unsigned - (unsigned >> 63 << 64)}L"
