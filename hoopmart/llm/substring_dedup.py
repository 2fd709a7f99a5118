"""Exact substring deduplication across documents, using a compacted De Bruijn graph of the corpus.

Each window of k words is an edge from its first k - 1 words to its last k - 1, and a document is a walk.

1. Split walks into *stretches* (super-k-mers): runs of edges that share a minimizer, as in BCALM 2
   (Chikhi et al., 2016). Equal edges have equal minimizers, so one row per stretch, about a sixteenth
   of the edge count, is enough to find the walks that may overlap.
2. Mark a stretch as a duplicate if an earlier document contains all of it. Where different stretches
   share a minimizer, split the first occurrence of each into single edges and compare those, which makes
   the result exact. Each duplicate *arc* (stretch or edge) is keyed by its *source*, its first occurrence.
3. Merge adjacent arcs with a join wherever no walk enters or leaves between them. This yields the
   *unitigs*, the maximal non-branching duplicate paths.
4. Hash each unitig's words at its source position. A span is removed only if its SHA-256 matches.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.llm.texts import (
    DOCUMENT_KEY_EXPRS,
    DOCUMENT_KEY,
    GOLDEN_RATIO,
    TEXT_AS_BYTES,
    WordSpans,
    segment_positions,
    mix64,
    split_batches,
)
from hoopmart.operators.frames import aggregate, lookup_join, union_by_name
from hoopmart.runtime import materialize_as_table, staging

WINDOW_WORDS = 50
MINIMIZER_SHARE = 0.4

_ARC_SCHEMA = (
    "doc_id long, variant int, start int, edges int, minimizer long, content long"
)
_SOURCE_KEY = ("source.doc_id", "source.variant")
_WORD_AND_SPACE = re.compile(rb"\S+\s*")


def remove_duplicate_substrings(
    documents: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the words of every window that also occurs in a document with a smaller ``doc_id``.

    Windows are matched against the original input, and repeats within a single document are kept. Each
    word is removed with its trailing whitespace, and modified texts are trimmed; all other texts, including
    nulls, are unchanged. Adds or replaces the ``n_words`` and ``n_removed`` columns. Rows with the same
    ``doc_id`` do not affect each other. Rows with a null ``doc_id`` are kept but excluded from matching.
    """
    keyed_df = documents.drop("n_words", "n_removed").selectExpr(
        *DOCUMENT_KEY_EXPRS, "struct(*) AS columns"
    )
    with_spans_df = lookup_join(
        keyed_df, _find_duplicate_spans(documents, window), DOCUMENT_KEY
    )

    @F.arrow_udf("struct<n_words long, n_removed long, text binary>")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = (
            _remove_spans(text.as_py() or b"", doc_spans.as_py() or [])
            for text, doc_spans in zip(texts, spans, strict=True)
        )
        return pa.array(
            results,
            pa.struct(
                {"n_words": pa.int64(), "n_removed": pa.int64(), "text": pa.binary()}
            ),
        )

    # Mark the UDF nondeterministic, or Catalyst would evaluate it again for a filter on its result.
    result_col = remove_spans_udf.asNondeterministic()(
        F.col("columns.text").cast("binary"), "spans"
    )
    result_df = with_spans_df.select("columns", result_col.alias("result"))
    updated_struct = F.col("columns").withField(
        "text", F.expr("coalesce(string(result.text), columns.text)")
    )
    return result_df.withColumn("columns", updated_struct).select(
        "columns.*", "result.n_words", "result.n_removed"
    )


class _DocumentWalks:
    """The ordered De Bruijn graph edges of a batch of documents, grouped into stretches by minimizer."""

    def __init__(self, batch: pa.RecordBatch, window: int) -> None:
        self._keys = batch.select(DOCUMENT_KEY)
        words = WordSpans(batch["text"])
        hashes = words.hashes()
        window_end_docs = words.owners[window - 1 :]
        window_starts = np.flatnonzero(
            words.owners[: len(window_end_docs)] == window_end_docs
        )
        self._owners = words.owners[window_starts]
        self._starts = window_starts - words.bounds[self._owners]
        self._edges = _rolling_hashes(hashes, window)[window_starts]
        ngram_size = max(round(window * MINIMIZER_SHARE), 1)
        self._minimizers = _rolling_minima(
            _rolling_hashes(hashes, ngram_size), window - ngram_size + 1
        )[window_starts]

    def stretches(self) -> pa.RecordBatch:
        first_edges = np.flatnonzero(
            (self._starts == 0) | (self._minimizers != np.roll(self._minimizers, 1))
        )
        lengths = np.diff(first_edges, append=len(self._edges))
        weights = (2 * segment_positions(lengths) + 1).astype(np.uint64)
        return self._arcs(
            first_edges, lengths, np.add.reduceat(self._edges * weights, first_edges)
        )

    def single_edges(self, stretches: pa.ListArray) -> pa.RecordBatch:
        """Explode the given stretches of each document into one arc per edge."""
        starts, lengths = (
            stretches.flatten().field(name).to_numpy() for name in ("start", "edges")
        )
        first_edges = (
            np.searchsorted(self._owners, stretches.value_parent_indices().to_numpy())
            + starts
        )
        edge_indices = np.repeat(first_edges, lengths) + segment_positions(lengths)
        return self._arcs(
            edge_indices, np.ones_like(edge_indices), self._edges[edge_indices]
        )

    def _arcs(
        self, first_edges: np.ndarray, lengths: np.ndarray, content_hashes: np.ndarray
    ) -> pa.RecordBatch:
        keys = self._keys.take(self._owners[first_edges])
        return pa.record_batch(
            {name: keys[name] for name in DOCUMENT_KEY}
            | {
                "start": self._starts[first_edges].astype(np.int32),
                "edges": lengths.astype(np.int32),
                "minimizer": self._minimizers[first_edges].view(np.int64),
                "content": content_hashes.view(np.int64),
            }
        )


def _find_duplicate_spans(documents: DataFrame, window: int) -> DataFrame:
    """Return ``spans`` per document with duplicates: the ``start``, ``words`` and ``digest`` of each unitig."""

    def extract_stretches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _DocumentWalks(batch, window).stretches()
            for batch in split_batches(batches)
        )

    def extract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _DocumentWalks(batch, window).single_edges(batch["branching"])
            for batch in split_batches(batches)
        )

    texts = documents.selectExpr(*DOCUMENT_KEY_EXPRS, TEXT_AS_BYTES).filter(
        "doc_id IS NOT NULL"
    )
    with staging(documents.sparkSession) as stage:
        stretches = _find_shared_arcs(
            stage(texts.mapInArrow(extract_stretches, _ARC_SCHEMA)), "minimizer", stage
        )
        branching_expr = (
            "collect_set(IF(branches, struct(start, edges), NULL)) AS branching"
        )
        source_docs = aggregate(
            stretches.filter("doc_id = source.doc_id"), DOCUMENT_KEY, branching_expr
        )
        source_texts = stage(lookup_join(texts, source_docs, DOCUMENT_KEY, "inner"))
        edges = stage(
            source_texts.filter("size(branching) > 0").mapInArrow(
                extract_edges, _ARC_SCHEMA
            )
        )

        duplicates = union_by_name(
            [stretches, _find_shared_arcs(edges, "content", stage)]
        ).filter("doc_id > source.doc_id")
        unitigs = _with_source_digests(_build_unitigs(duplicates, window), source_texts)
        matches = lookup_join(duplicates, unitigs, ["source", "edges"], "inner")
        return materialize_as_table(
            aggregate(
                matches,
                DOCUMENT_KEY,
                "collect_set(struct(start, words, digest)) AS spans",
            )
        )


def _find_shared_arcs(
    arcs: DataFrame, join_key: str, stage: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the arcs whose join key occurs in another document, with their ``source`` and ``branches`` flag."""
    key_stats = aggregate(
        arcs,
        [join_key],
        "min(doc_id) < max(doc_id) AS is_shared",
        "min(content) < max(content) AS branches",
    )
    shared_arcs = stage(
        lookup_join(arcs, key_stats.filter("is_shared"), [join_key], "inner")
    )
    arc_key = ["minimizer", "content"]
    sources = aggregate(
        shared_arcs, arc_key, "min(struct(doc_id, variant, start)) AS source"
    )
    with_source_df = lookup_join(shared_arcs, sources, arc_key, "inner")
    return stage(
        with_source_df.select(*DOCUMENT_KEY, "start", "edges", "source", "branches")
    )


def _build_unitigs(duplicates: DataFrame, window: int) -> DataFrame:
    """Merge arcs into unitigs: the source document key, the first arc's ``start`` and ``edges``, and ``words``.

    An arc's colour is a hash of the set of walks through it. If a node has an incoming and an outgoing arc
    of the same colour, no walk starts, ends or branches there. Every other node is a unitig endpoint.
    """
    colour_expr = "sum(CAST(xxhash64(doc_id, variant, start - source.start) AS DECIMAL(20))) AS colour"
    arcs = aggregate(duplicates, ["source", "edges"], colour_expr)
    outgoing = arcs.selectExpr(*_SOURCE_KEY, "colour", "source.start AS node", "edges")
    incoming = arcs.selectExpr(
        *_SOURCE_KEY, "colour", "source.start + edges AS node", "true AS arrives"
    )
    endpoints = outgoing.join(
        incoming, [*DOCUMENT_KEY, "colour", "node"], "full"
    ).filter("edges IS NULL OR arrives IS NULL")
    next_endpoint_expr = (
        "lead(node) OVER (PARTITION BY doc_id, variant ORDER BY colour, node)"
    )
    word_count_expr = f"{next_endpoint_expr} - node + {window - 1} AS words"
    return endpoints.selectExpr(
        *DOCUMENT_KEY, "node AS start", "edges", word_count_expr
    ).filter("edges IS NOT NULL")


def _with_source_digests(unitigs: DataFrame, source_texts: DataFrame) -> DataFrame:
    """Return each unitig's ``source``, ``edges`` and ``words`` with the ``digest`` of its source span."""

    @F.arrow_udf("array<binary>")
    def hash_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = (
            (text.as_py().split(), doc_spans.as_py())
            for text, doc_spans in zip(texts, spans, strict=True)
        )
        return pa.array(
            (
                [_hash_span(words, span) for span in doc_spans]
                for words, doc_spans in pairs
            ),
            pa.list_(pa.binary()),
        )

    by_source = aggregate(
        unitigs, DOCUMENT_KEY, "collect_list(struct(start, edges, words)) AS unitig"
    )
    hashed_df = lookup_join(source_texts, by_source, DOCUMENT_KEY, "inner").withColumn(
        "digest", hash_spans_udf("text", "unitig")
    )
    return (
        hashed_df.selectExpr(*DOCUMENT_KEY, "inline_outer(arrays_zip(unitig, digest))")
        .selectExpr(
            "struct(doc_id, variant, unitig.start) AS source",
            "unitig.edges",
            "unitig.words",
            "digest",
        )
        .distinct()
    )


def _remove_spans(text: bytes, spans: list[dict]) -> tuple[int, int, bytes | None]:
    words = text.split()
    verified = [span for span in spans if _hash_span(words, span) == span["digest"]]
    if not verified:
        return len(words), 0, None
    keep_mask = np.ones(len(words), bool)
    for span in verified:
        keep_mask[span["start"] : span["start"] + span["words"]] = False
    remaining_text = b"".join(
        compress(_WORD_AND_SPACE.findall(text), keep_mask.tolist())
    )
    return len(words), len(words) - int(keep_mask.sum()), remaining_text.rstrip()


def _hash_span(words: list[bytes], span: dict) -> bytes:
    return sha256(
        b" ".join(words[span["start"] : span["start"] + span["words"]])
    ).digest()


def _rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash modulo 2 ** 64 of each window of ``width`` values, using prefix sums."""
    n_windows = max(len(hashes) - width + 1, 0)
    powers = np.cumprod(np.full(len(hashes), GOLDEN_RATIO))
    inverse_powers = np.cumprod(
        np.full(n_windows, pow(int(GOLDEN_RATIO), -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.pad(np.cumsum(hashes * powers), (1, 0))
    return mix64((prefix_sums[width:] - prefix_sums[:n_windows]) * inverse_powers)


def _rolling_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
