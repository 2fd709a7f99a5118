"""Word splitting and text utilities for Spark SQL and for Arrow batches on executors.

A word is a maximal run of characters other than space and U+0009 to U+000D, matching ``bytes.split``.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"r'[^{WHITESPACE_CHARS}]+'"
TEXT_AS_BYTES = "binary(coalesce(text, '')) AS text"

# Key for joining results back to documents. The variant distinguishes different texts with the same id.
DOCUMENT_KEY = ("doc_id", "variant")
DOCUMENT_KEY_EXPRS = ("bigint(doc_id) AS doc_id", "hash(text) AS variant")

BATCH_BYTES = 1 << 20
BATCH_ROWS = 2048

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Packed(NamedTuple):
    """A ragged array of flat values and offsets. Sequence n is ``values[bounds[n]:bounds[n + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_binary(cls, column: pa.Array, dtype: str = "u1") -> "Packed":
        """Return a zero-copy view of a binary column as ``dtype`` values. The column must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, column.offset * 8
        )
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self, dtype: str = "u1") -> pa.Array:
        values = np.ascontiguousarray(self.values, dtype)
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int64) * values.itemsize),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.bounds) - 1, buffers
        ).cast(pa.binary())

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)


class WordSpans:
    """Byte ranges of the words in a batch of texts. The words of text n start at index ``bounds[n]``."""

    def __init__(self, column: pa.Array) -> None:
        self.data, text_offsets = Packed.from_binary(column)
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, text_offsets)
        self.owners = np.repeat(np.arange(len(column)), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word. Words of up to 16 bytes are read as two 64-bit integers."""
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )
        lengths = self.ends - self.starts
        head = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        tail = uint64_view[np.maximum(self.ends - 8, 0)] * (lengths > 8)
        hashes = mix64(mix64(head + lengths.astype(np.uint64) * GOLDEN_RATIO) ^ tail)
        is_long = lengths > 16
        ranges = zip(
            self.starts[is_long].tolist(), self.ends[is_long].tolist(), strict=True
        )
        hashes[is_long] = np.fromiter(
            (xxh3_64_intdigest(self.data[start:end]) for start, end in ranges),
            np.uint64,
        )
        return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the end offset of the last sequence."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, e.g. ``[0, 1, 0, 1, 2]`` for lengths ``[2, 3]``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = BATCH_BYTES,
    max_rows: int = BATCH_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Split batches by size and row count to bound task memory. A value over ``max_bytes`` gets its own batch."""
    for batch in batches:
        offsets = Packed.from_binary(batch[column]).bounds
        start = 0
        while start < batch.num_rows:
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, side="right")
                - 1
                - start
            )
            n_rows = min(max(rows_within_limit, 1), max_rows)
            yield batch.slice(start, n_rows)
            start += n_rows
