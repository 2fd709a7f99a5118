"""Token id block codec using static range asymmetric numeral systems (Duda, 2013) with interleaving (Giesen, 2014).

The n-th id of a block is assigned to lane ``n % lanes``. Each lane has a 64-bit state, and all lanes advance in
lockstep over one shared stream of 32-bit words. Decoding a block requires only the frequency table and can
start at any checkpoint. All numbers are little-endian:

    header       magic, CRC-32 of the table, number of ids, number of lanes, steps between checkpoints
    checkpoints  each: stream offset, CRC-32 of the 32-bit ids up to the next checkpoint, lane states
    stream       32-bit words
"""

import struct
import zlib

import numpy as np

MAGIC = b"rAN1"
MAX_LANES = 2048
STEPS_PER_CHECKPOINT = 256

_HEADER_FORMAT = "<4sIQII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_STATE_LOWER_BOUND = np.uint64(1 << 31)


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies that sum to a power of two. Every observed id gets a frequency of at least 1."""
    num_slots = 1 << min(len(counts).bit_length() + 4, 24)
    is_observed = counts > 0
    probabilities = counts / max(counts.sum(), 1)
    frequencies = is_observed + np.floor(
        probabilities * (num_slots - is_observed.sum())
    ).astype(np.int64)
    frequencies += np.floor(probabilities * (num_slots - frequencies.sum())).astype(
        np.int64
    )
    frequencies[counts.argmax()] += num_slots - frequencies.sum()
    return frequencies


class BlockCodec:
    """Encodes and decodes blocks using a single frequency table from ``scale_counts``."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self._frequencies = frequencies.astype(np.uint64)
        self._first_slots = np.cumsum(self._frequencies) - self._frequencies
        self._id_of_slot = np.repeat(
            np.arange(len(frequencies), dtype="<u4"), frequencies
        )
        self._bits = len(self._id_of_slot).bit_length() - 1
        self._table_checksum = zlib.crc32(frequencies.astype("<u4"))

    def encode(self, ids: np.ndarray) -> bytes:
        num_lanes = min(max(-(-len(ids) // STEPS_PER_CHECKPOINT), 1), MAX_LANES)
        span = num_lanes * STEPS_PER_CHECKPOINT
        checkpoints = np.zeros(-(-len(ids) // span), _checkpoint_dtype(num_lanes))
        states = np.full(num_lanes, _STATE_LOWER_BOUND)
        emitted = []
        num_words = 0

        # rANS decodes last-in, first-out, so encode the ids in reverse order.
        for start in reversed(range(0, len(ids), num_lanes)):
            symbols = ids[start : start + num_lanes].astype(np.intp)
            state = states[: len(symbols)]
            frequency = self._frequencies[symbols]
            if not frequency.all():
                raise ValueError("an id has no frequency in the table")
            renorm_lanes = np.flatnonzero(state >= frequency << (63 - self._bits))
            emitted.append(state[renorm_lanes].astype("<u4"))
            num_words += len(renorm_lanes)
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (quotient << self._bits) + remainder + self._first_slots[symbols]
            if start % span == 0:
                checkpoints[start // span] = (
                    num_words,
                    zlib.crc32(ids[start : start + span].astype("<u4")),
                    states,
                )

        checkpoints["place"] = num_words - checkpoints["place"]
        header = struct.pack(
            _HEADER_FORMAT,
            MAGIC,
            self._table_checksum,
            len(ids),
            num_lanes,
            STEPS_PER_CHECKPOINT,
        )
        return b"".join([header, checkpoints.tobytes(), *reversed(emitted)])

    def decode(
        self, block: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, starting from the preceding checkpoint and verifying checksums."""
        try:
            magic, table_checksum, num_ids, num_lanes, steps = struct.unpack_from(
                _HEADER_FORMAT, block
            )
            span = num_lanes * steps
            checkpoints = np.frombuffer(
                block, _checkpoint_dtype(num_lanes), -(-num_ids // span), _HEADER_BYTES
            )
            stream = np.frombuffer(
                block, "<u4", offset=_HEADER_BYTES + checkpoints.nbytes
            )
        except (struct.error, ArithmeticError, ValueError) as error:
            raise CorruptBlockError(
                "the block's header does not fit its size"
            ) from error
        if (magic, table_checksum) != (MAGIC, self._table_checksum):
            raise CorruptBlockError("the block was not coded with this frequency table")

        stop = num_ids if stop is None else stop
        first_checkpoint = start // span
        ids = np.empty(
            min(-(-stop // span) * span, num_ids) - first_checkpoint * span, "<u4"
        )
        for offset in range(0, len(ids), span):
            self._decode_from(
                checkpoints[first_checkpoint + offset // span],
                stream,
                ids[offset : offset + span],
            )
        return ids[start - first_checkpoint * span : stop - first_checkpoint * span]

    def _decode_from(
        self, checkpoint: np.void, stream: np.ndarray, ids: np.ndarray
    ) -> None:
        states = checkpoint["states"].copy()
        offset = int(checkpoint["place"])
        for start in range(0, len(ids), len(states)):
            state = states[: len(ids) - start]
            slots = state & ((1 << self._bits) - 1)
            symbols = self._id_of_slot[slots.view(np.intp)].astype(np.intp)
            ids[start : start + len(state)] = symbols
            state[:] = (
                self._frequencies[symbols] * (state >> self._bits)
                + slots
                - self._first_slots[symbols]
            )
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            words = stream[offset : offset + len(renorm_lanes)]
            offset = offset + len(renorm_lanes)
            if len(words) < len(renorm_lanes):
                raise CorruptBlockError("the block's stream ends too early")
            state[renorm_lanes] = (state[renorm_lanes] << 32) | words
        if zlib.crc32(ids) != checkpoint["checksum"]:
            raise CorruptBlockError("the decoded ids do not match their checksum")


def _checkpoint_dtype(num_lanes: int) -> np.dtype:
    return np.dtype(
        [("place", "<u4"), ("checksum", "<u4"), ("states", "<u8", (num_lanes,))]
    )
