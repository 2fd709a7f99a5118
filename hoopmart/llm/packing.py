"""Pack documents into training sequences, splitting only those that exceed the sequence length."""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.llm.packing_plan import SequenceBatch, plan_sequences
from hoopmart.llm.texts import (
    TEXT_AS_BYTES,
    Packed,
    lengths_to_offsets,
    segment_positions,
)
from hoopmart.llm.tokens import EOS_TOKEN_ID, BroadcastTokenizer
from hoopmart.operators.frames import aggregate, compute_once
from hoopmart.operators.ordered import RangeSlicer, running_sum
from hoopmart.runtime import materialize_as_table

SEQUENCE_LENGTH = 2048

_RUN_FIELDS = ("first_rank", "first_sequence", "first_offset", "times")


def split_into_chunks(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each ``text``, append EOS and split into chunks of ``capacity`` tokens (the last may be shorter).

    Each chunk has ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document),
    ``length`` and ``ids``, packed as little-endian unsigned 32-bit integers. Null or empty text yields only
    the EOS token. Every row is a separate document, including duplicates and rows with a null ``doc_id``.
    """
    tokenizer = BroadcastTokenizer(documents.sparkSession, tokenizer_path, eos_token_id)

    def tokenize_and_chunk(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, token_ids in tokenizer.encode(batches):
            chunk_counts = -(-token_ids.lengths // capacity)
            row_idx = np.repeat(np.arange(batch.num_rows), chunk_counts)
            chunk_idx = segment_positions(chunk_counts)
            lengths = np.minimum(
                token_ids.lengths[row_idx] - chunk_idx * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * capacity,
                    "length": lengths,
                    "ids": Packed(
                        token_ids.values, lengths_to_offsets(lengths)
                    ).to_binary("<u4"),
                }
            )

    texts = documents.selectExpr("bigint(doc_id) AS doc_id", TEXT_AS_BYTES)
    return texts.mapInArrow(
        tokenize_and_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks that have ``doc_id``, ``piece`` and ``length``.

    Only the length histogram is collected to the driver. The packing plan has one slot per chunk, and the
    n-th chunk of a given length gets the n-th slot of that length. Chunks of equal length are ordered by
    hash to randomize the corpus; duplicate rows each get a slot. Ranking a frequent length is spread over
    multiple tasks. Sequence ids start at 0, and chunks are contiguous within a sequence. Existing
    assignments are overwritten and other columns are preserved. Empty input returns no rows.
    """
    chunks = materialize_as_table(chunks.drop("sequence_id", "offset"))
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length_expr = f"IF(length BETWEEN 1 AND {capacity}, length, NULL)"
    for length, count in aggregate(chunks, [valid_length_expr], "count(*)").collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length between 1 and {capacity}")
        histogram[length] = count
    slots = _build_slots_by_length(plan_sequences(histogram))

    keyed_df = chunks.selectExpr(
        "length", "xxhash64(doc_id, piece) AS lot", "struct(*) AS columns"
    )
    ranked_df = (
        RangeSlicer(keyed_df, ["length"], ["lot"])
        .scan(keyed_df, rank=running_sum("1L"))
        .fillna(0, "rank")
    )
    # Safe to broadcast: the plan's size is bounded by the capacity and the number of pricing passes.
    joined_df = ranked_df.join(
        F.broadcast(chunks.sparkSession.createDataFrame(slots)), "length"
    )
    max_runs = max(map(len, slots["runs"]), default=1)
    strides = ", ".join(str(1 << bit) for bit in reversed(range(max_runs.bit_length())))
    binary_search_step = (
        "(at, stride) -> IF(get(runs, at + stride).first_rank <= rank, at + stride, at)"
    )
    return compute_once(
        joined_df, f"runs[aggregate(array({strides}), 0, {binary_search_step})] AS run"
    ).selectExpr(
        "columns.*",
        "run.first_sequence + (rank - run.first_rank) DIV run.times AS sequence_id",
        "run.first_offset + (rank - run.first_rank) % run.times * length AS offset",
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and its chunks' ``doc_ids`` and ``lengths`` in order."""
    sorted_chunks_expr = (
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS parts"
    )
    return aggregate(packed_chunks, ["sequence_id"], sorted_chunks_expr).selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.length AS lengths",
    )


def _build_slots_by_length(batches: list[SequenceBatch]) -> pa.Table:
    """Build the slot runs for each length. A run has ``times`` adjacent slots in each sequence of a contiguous range."""
    runs = defaultdict(list)
    slot_counts = defaultdict(int)
    next_sequence_id = 0
    for count, contents in batches:
        offset = 0
        for length, repeats in contents:
            runs[length].append(
                (slot_counts[length], next_sequence_id, offset, repeats)
            )
            slot_counts[length] += count * repeats
            offset += length * repeats
        next_sequence_id += count
    runs_type = pa.list_(pa.struct(dict.fromkeys(_RUN_FIELDS, pa.int64())))
    return pa.table(
        {
            "length": pa.array(list(runs), pa.int64()),
            "runs": pa.array(list(runs.values()), runs_type),
        }
    )
