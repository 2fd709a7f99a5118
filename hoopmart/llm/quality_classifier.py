"""Score text quality with a k-nearest-neighbours classifier in a latent semantic space.

Each word contributes to three hashed terms: the word itself, its shape, and the distance to its previous
occurrence. Term frequencies are scaled sublinearly and weighted by inverse document frequency, then reduced
to a few dimensions by a truncated SVD fitted on the labelled texts (Deerwester et al., 1990).
"""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.llm.texts import TEXT_AS_BYTES, Packed, WordSpans, mix64, split_batches
from hoopmart.operators.frames import aggregate, lookup_join
from hoopmart.operators.sampling import bounded_sample
from hoopmart.runtime import materialize_as_table

MAX_EXAMPLES = 8192
DIMENSIONS = 32
NEIGHBOURS = 15
QUALITY_THRESHOLD = 0.7
BLOCK_ROWS = 128

WORD_TERMS = 256
SHAPE_TERMS = 500
RECURRENCE_TERMS = 12
NUM_TERMS = WORD_TERMS + SHAPE_TERMS + RECURRENCE_TERMS

# For word shapes, map lowercase, uppercase, digit and non-ASCII bytes to one representative per class.
_CHAR_CLASS_BY_BYTE = np.frombuffer(
    bytes.maketrans(
        (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
        + bytes(range(0x80, 0x100)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"\x80" * 0x80,
    ),
    np.uint8,
)


class QualityModel(NamedTuple):
    """A projection from term weights to the latent space, with the labelled examples embedded as unit vectors."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def vote(self, texts: pa.Array, num_neighbours: int) -> np.ndarray:
        weights = _term_weights(texts)
        if not len(self.labels):
            return weights.any(axis=1).astype(np.float64)
        similarities = _l2_normalize(weights @ self.projection) @ self.examples.T
        # Reduce k for small training sets, otherwise rare types of text would always be outvoted.
        k = min(num_neighbours, max(round(len(self.labels) ** (1 / 3)), 1))
        kth_similarity = np.partition(similarities, -k, axis=1)[:, -k, None]
        text_idx, example_idx = np.nonzero(similarities >= kth_similarity - 1e-9)
        votes = np.maximum(similarities[text_idx, example_idx], 0) ** 4
        positive, total = (
            np.bincount(text_idx, w, len(texts))
            for w in (votes * self.labels[example_idx], votes)
        )
        return np.round(positive / np.maximum(total, 1e-300), 9)


def fit_quality_model(
    documents_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
) -> QualityModel:
    """Fit a model on the ``text`` of documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels_df``.

    At most ``max_examples`` documents are sampled by id hash, which bounds the model size, the broadcast
    size and the scoring cost per document. Other labels and texts without words are ignored. Multiple
    labels for an id are averaged, and multiple texts for an id are deduplicated to one.
    """
    mean_labels_df = aggregate(
        labels_df.filter("quality IN (0, 1)"), ["doc_id"], "avg(quality) AS label"
    )
    matched_labels_df = materialize_as_table(
        mean_labels_df.join(documents_df.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels_df = F.broadcast(
        bounded_sample(matched_labels_df, "doc_id", max_examples)
    )
    texts_df = lookup_join(
        documents_df.selectExpr("doc_id", TEXT_AS_BYTES),
        sampled_labels_df,
        ["doc_id"],
        "inner",
    )

    def vectorize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            weights = Packed(
                _term_weights(batch["text"]).ravel(),
                np.arange(batch.num_rows + 1) * NUM_TERMS,
            )
            yield batch.drop_columns("text").append_column(
                "weights", weights.to_binary("<f2")
            )

    deduped_df = aggregate(texts_df, ["doc_id", "label"], "max(text) AS text")
    sample = deduped_df.mapInArrow(
        vectorize_batches, deduped_df.drop("text").schema.add("weights", "binary")
    ).toArrow()
    sample = sample.sort_by("doc_id")
    weights = Packed.from_binary(
        sample["weights"].combine_chunks(), "<f2"
    ).values.reshape(-1, NUM_TERMS)
    has_words = weights.any(axis=1)
    weights = weights[has_words]

    idf = np.log((1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0))) + 1
    tfidf = _l2_normalize(weights * idf.astype(np.float32))
    _, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(np.float64))
    basis = eigenvectors[:, ::-1][:, : min(dimensions, len(weights))]
    examples = _l2_normalize((tfidf @ basis.astype(np.float32)).astype(np.float64))
    return QualityModel(
        idf[:, None] * basis, examples, sample["label"].to_numpy()[has_words]
    )


def quality_score(
    spark: SparkSession,
    model: QualityModel,
    text_col: str = "text",
    num_neighbours: int = NEIGHBOURS,
) -> Column:
    """Return a score column in [0, 1]: the weighted fraction of nearest neighbours with label 1.

    Each full text is compared with every example. Votes are weighted by a power of the cosine similarity, and
    ties with the k-th neighbour are included. The score depends only on the text. Null texts and texts without
    words score 0. If the model has no examples, all other texts score 1.
    """
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        local_model = QualityModel(*broadcast_model.value)
        batches = split_batches([pa.record_batch({"text": texts})], max_rows=BLOCK_ROWS)
        return pa.concat_arrays(
            [
                pa.array(local_model.vote(batch["text"], num_neighbours))
                for batch in batches
            ]
        )

    return score(F.coalesce(text_col, F.lit("")).cast("binary"))


def drop_low_quality(
    documents_df: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose ``text`` scores at least ``threshold``, unchanged. No shuffle is required."""
    return documents_df.filter(
        quality_score(documents_df.sparkSession, model) >= threshold
    )


def _term_weights(texts: pa.Array) -> np.ndarray:
    """Return the document-term matrix, where each entry is ``sqrt(term count / word count)``."""
    words = WordSpans(texts)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    shapes = np.minimum((lengths + 1) // 3, 5)
    for offsets in (words.starts, words.starts + (lengths > 1), words.ends - 1):
        shapes = shapes << 8 | _CHAR_CLASS_BY_BYTE[words.data[offsets]]

    term_ids = (
        (hashes % WORD_TERMS).astype(np.int64),
        (mix64(shapes.astype(np.uint64)) % SHAPE_TERMS).astype(np.int64) + WORD_TERMS,
        _recurrence_buckets(hashes, words.owners) + WORD_TERMS + SHAPE_TERMS,
    )
    counts = sum(
        np.bincount(words.owners * NUM_TERMS + ids, minlength=len(texts) * NUM_TERMS)
        for ids in term_ids
    )
    return np.sqrt(
        counts.reshape(-1, NUM_TERMS) / np.maximum(np.diff(words.bounds), 1)[:, None]
    )


def _recurrence_buckets(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Bucket each word by the bit length of the distance to its previous occurrence in the text, or 0 if none."""
    index_bits = len(hashes).bit_length()
    sorted_keys = np.sort(
        hashes << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    positions = (sorted_keys & ((1 << index_bits) - 1)).astype(np.int64)
    word_hashes = sorted_keys >> index_bits
    is_repeat = (word_hashes[1:] == word_hashes[:-1]) & (
        np.diff(text_indices[positions]) == 0
    )
    distances = np.zeros(len(hashes))
    distances[positions[1:]] = np.diff(positions) * is_repeat
    return np.minimum(np.frexp(distances)[1], RECURRENCE_TERMS - 1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)
