"""Encode full texts as token ids using a Hugging Face ``tokenizers`` file."""

import os
import string
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from hoopmart.llm.texts import Packed, lengths_to_offsets, split_batches

EOS_TOKEN_ID = 0
REMEMBERED_BYTES = 16 << 20
TEXT_BYTES_PER_BATCH = 5 << 20
CHUNKS_PER_BATCH = 1000

# Leading bytes of UTF-8 characters that cannot be whitespace.
_NON_WHITESPACE_BYTES = bytes(
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
# A Unicode noncharacter, reserved for internal use.
_SEPARATOR = "\ufdd0"
_PROBE_TEXT = "It's in the  New York of 1999, e.g. here.\nSo,so... \n\nnaïve   and ΟΔΟΣ\n\n\nend.\t (a b) "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


class CachingEncoder:
    """Produces the same ids as the underlying tokenizer, several times faster, by caching them per word.

    Texts are split into chunks where subword tokenizers split anyway: before the space or newline that
    precedes a word, and between a letter and a comma or period. The ids of the first ``REMEMBERED_BYTES``
    of distinct chunks are cached, which soon covers the common words. If chunking changes how a probe
    text is pre-tokenized, the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, definition: str, end_id: int, dtype: str) -> None:
        self._definition, self._dtype = definition, dtype
        self._tokenizer = _load_tokenizer(definition)
        self._plain_tokenizer = None
        self._leads_word = _byte_mask(_NON_WHITESPACE_BYTES)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._leads_word[[token.encode()[0] for token in added_tokens]] = False
        self._may_cut = not set(" \n.,") & set(
            "".join(added_tokens)
        ) and self._splits_where_it_is_cut(_PROBE_TEXT)
        self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        # Splitting never yields an empty chunk, so use it as the cache key for the EOS token.
        self._chunks = pa.array([b""])
        self._ids = pa.array([np.array([end_id], dtype).tobytes()])

    def encode(self, texts: pa.Array) -> Packed:
        """Return the token ids of each text, with the EOS token appended."""
        data, text_offsets = Packed.from_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._may_cut:
            split_points = self._cuts(data)
            # Do not treat a text's trailing whitespace as the prefix of the next text's first word.
            is_boundary[split_points[~is_boundary[split_points + 1]]] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = Packed(data, boundaries).to_binary().dictionary_encode()

        ids = pa.concat_arrays([self._ids_of(chunks.dictionary), self._ids[:1]])
        first_chunks = np.searchsorted(boundaries, text_offsets)
        indices_with_eos = np.insert(
            chunks.indices.to_numpy(), first_chunks[1:], len(ids) - 1
        )
        values, chunk_offsets = Packed.from_binary(
            ids.take(indices_with_eos), self._dtype
        )
        return Packed(
            values, chunk_offsets[first_chunks + np.arange(len(first_chunks))]
        )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        punctuation = (
            np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
        )
        is_letter = _byte_mask(string.ascii_letters.encode())
        return np.concatenate(
            [
                spaces[self._leads_word[data[spaces + 1]]],
                punctuation[is_letter[data[punctuation - 1]]],
            ]
        )

    def _splits_where_it_is_cut(self, text: str) -> bool:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def pre_tokenize(parts: Iterable[str]) -> list[str]:
            parts = map(normalizer.normalize_str, parts) if normalizer else parts
            return [
                word
                for part in parts
                for word, _ in pre_tokenizer.pre_tokenize_str(part)
            ]

        data = np.frombuffer(text.encode(), np.uint8)
        chunks = [
            chunk.tobytes().decode()
            for chunk in np.split(data, np.sort(self._cuts(data)))
        ]
        return pre_tokenizer is not None and pre_tokenize(chunks) == pre_tokenize(
            [text]
        )

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.Array:
        # Looking up the cached chunks in the batch needs a much smaller hash table than the reverse.
        batch_indices = (
            pc.index_in(self._chunks, distinct_chunks).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = distinct_chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))

        batches = (
            misses.slice(start, CHUNKS_PER_BATCH).to_pylist()
            for start in range(0, len(misses), CHUNKS_PER_BATCH)
        )
        ids = pa.concat_arrays(
            [self._ids, *(self._ask(batch).to_binary(self._dtype) for batch in batches)]
        )
        if (
            self._chunks.total_values_length + misses.total_values_length
            <= REMEMBERED_BYTES
        ):
            self._chunks, self._ids = pa.concat_arrays([self._chunks, misses]), ids
        return ids.take(cache_indices)

    def _ask(self, chunks: list[bytes]) -> Packed:
        """Encode chunks in one call, relying on text between added tokens being tokenized independently."""
        joined = _SEPARATOR.encode().join([*chunks, b""]).decode(errors="replace")
        if joined.count(_SEPARATOR) > len(chunks):
            self._plain_tokenizer = self._plain_tokenizer or _load_tokenizer(
                self._definition
            )
            ids_per_chunk = [
                _ids(self._plain_tokenizer, chunk.decode(errors="replace"))
                for chunk in chunks
            ]
            return Packed(
                np.concatenate(ids_per_chunk),
                lengths_to_offsets([len(ids) for ids in ids_per_chunk]),
            )
        ids = _ids(self._tokenizer, joined)
        separators = np.flatnonzero(ids == self._tokenizer.token_to_id(_SEPARATOR))
        return Packed(
            np.delete(ids, separators),
            lengths_to_offsets(np.diff(separators, prepend=-1) - 1),
        )


class BroadcastTokenizer:
    """Broadcasts a tokenizer file so executors need no local copy. Each Python worker reuses one ``CachingEncoder``.

    ``dtype`` is the narrowest little-endian type that fits every token id.
    """

    def __init__(
        self, spark: SparkSession, path: str, end_id: int = EOS_TOKEN_ID
    ) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        self.id_count = (
            max(*_load_tokenizer(definition).get_vocab().values(), end_id) + 1
        )
        self.dtype = "<u2" if self.id_count <= 1 << 16 else "<u4"
        self._end_id = end_id
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, Packed]]:
        """Yield size-limited batches, each with the token ids of its binary ``text`` column. Runs on executors."""
        state = self._shared.value
        if "encoder" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = CachingEncoder(
                state["definition"], self._end_id, self.dtype
            )
        for batch in split_batches(
            batches, max_bytes=TEXT_BYTES_PER_BATCH, max_rows=TEXT_BYTES_PER_BATCH
        ):
            yield batch, state["encoder"].encode(batch["text"])
            pa.default_memory_pool().release_unused()


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32
    )


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))
