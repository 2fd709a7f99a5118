"""Read and write a tokenized corpus as entropy-coded files, sorted by ascending ``doc_id``.

Each version of the output store contains three tables, published atomically:

    frequencies  the corpus-wide token frequency table, shared by all blocks
    blocks       one file per shard, in order; each row is an encoded block of whole documents (see ``rans``)
    shards       the starting token offset of each shard

Parquet is only a container for the blocks. It lets Spark split the files and skip blocks by ``doc_id`` range.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.llm.rans import MAX_LANES, STEPS_PER_CHECKPOINT, BlockCodec, scale_counts
from hoopmart.llm.texts import TEXT_AS_BYTES, Packed, lengths_to_offsets, split_batches
from hoopmart.llm.tokens import EOS_TOKEN_ID, BroadcastTokenizer
from hoopmart.model import Table
from hoopmart.operators.frames import aggregate
from hoopmart.runtime import staging
from hoopmart.sources.store import Store
from hoopmart.sources.tables import literal_table

BLOCK_TOKENS = 2 * MAX_LANES * STEPS_PER_CHECKPOINT

FREQUENCIES = Table("frequencies", {"frequencies": "array<int>"})
SHARDS = Table("shards", {"shard": "int", "start": "bigint"})
BLOCKS = Table(
    "blocks",
    {
        "shard": "int",
        "start_in_shard": "bigint",
        "n_tokens": "bigint",
        "first_doc_id": "bigint",
        "last_doc_id": "bigint",
        "doc_ids": "array<bigint>",
        "lengths": "array<bigint>",
        "code": "binary",
    },
)

# Encoded blocks do not compress further, and are large enough that a row group should hold only a few.
_BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


def write_token_files(
    documents: DataFrame,
    tokenizer_path: str,
    output_dir: str | None = None,
    end_id: int = EOS_TOKEN_ID,
    block_tokens: int = BLOCK_TOKENS,
) -> str:
    """Tokenize each ``text``, append the EOS token ``end_id``, publish the result and return the store's path.

    A null or empty text yields only the EOS token, and a document longer than ``block_tokens`` gets its own
    block. Every row is written: null ``doc_id`` values sort first, and ties are broken by a checksum of the
    token ids. Empty input produces a store with no blocks.
    """
    spark = documents.sparkSession
    store = Store(documents.sparkSession, output_dir)
    tokenizer = BroadcastTokenizer(spark, tokenizer_path, end_id)

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids in tokenizer.encode(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids.to_binary(tokenizer.dtype)}
            )

    with staging(spark) as stage, store.draft() as folder:
        texts = documents.selectExpr("bigint(doc_id) AS doc_id", TEXT_AS_BYTES)
        tokenized_df = stage(texts.mapInArrow(tokenize, "doc_id long, ids binary"))
        frequencies = scale_counts(
            _count_ids(tokenized_df, tokenizer.dtype, tokenizer.id_count)
        )
        folder.write(FREQUENCIES, literal_table(spark, FREQUENCIES, [(frequencies,)]))

        blocks = _encode_in_order(
            tokenized_df, tokenizer.dtype, frequencies, block_tokens
        )
        blocks.write.options(**_BLOCK_FILE_OPTIONS).parquet(folder.location(BLOCKS))
        # There is only one shard per task, so an unpartitioned window is fine for the running total.
        shard_sizes = aggregate(folder.read(BLOCKS), ["shard"], "sum(n_tokens) AS size")
        folder.write(
            SHARDS,
            shard_sizes.selectExpr(
                "shard", "sum(size) OVER (ORDER BY shard) - size AS start"
            ),
        )
    return store.root


def read_token_files(
    spark: SparkSession, path: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. Given an inclusive ``(min, max)`` as
    ``doc_id_range``, only the data between the checkpoints around that range is decoded. A corrupt block
    fails the job.
    """
    folder = Store(spark, path).current()
    broadcast_frequencies = spark.sparkContext.broadcast(
        np.array(folder.read(FREQUENCIES).first().frequencies)
    )
    blocks = folder.read(BLOCKS).join(F.broadcast(folder.read(SHARDS)), "shard")
    slice_start_expr = "0"
    slice_end_expr = "size(doc_ids)"
    if doc_id_range:
        min_doc_id, max_doc_id = doc_id_range
        blocks = blocks.filter(
            f"last_doc_id >= {min_doc_id} AND first_doc_id <= {max_doc_id}"
        )
        slice_start_expr = (
            f"size(filter(doc_ids, id -> id IS NULL OR id < {min_doc_id}))"
        )
        slice_end_expr = (
            f"size(filter(doc_ids, id -> id IS NULL OR id <= {max_doc_id}))"
        )

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BlockCodec(broadcast_frequencies.value)
        for batch in split_batches(batches, "code"):
            for block in batch.to_pylist():
                offsets = lengths_to_offsets(block["lengths"])[
                    block["skipped"] : block["reached"] + 1
                ]
                ids = Packed(
                    codec.decode(block["code"], offsets[0], offsets[-1]),
                    offsets - offsets[0],
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            block["doc_ids"][block["skipped"] : block["reached"]],
                            pa.int64(),
                        ),
                        "start": block["start"] + offsets[:-1],
                        "n_tokens": ids.lengths,
                        "ids": ids.to_binary("<u4"),
                    }
                )

    slice_exprs = f"{slice_start_expr} AS skipped", f"{slice_end_expr} AS reached"
    selected_blocks = blocks.selectExpr(
        "start + start_in_shard AS start", "doc_ids", "lengths", "code", *slice_exprs
    )
    return selected_blocks.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def _count_ids(tokenized_df: DataFrame, dtype: str, vocab_size: int) -> np.ndarray:
    def count_partition_ids(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in split_batches(batches, "ids"):
            counts += np.bincount(
                Packed.from_binary(batch["ids"], dtype).values, minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = tokenized_df.select("ids").mapInArrow(
        count_partition_ids, "id long, count long"
    )
    totals = aggregate(partial_counts, ["id"], "sum(count) AS count").toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _encode_in_order(
    tokenized_df: DataFrame, dtype: str, frequencies: np.ndarray, block_tokens: int
) -> DataFrame:
    broadcast_frequencies = tokenized_df.sparkSession.sparkContext.broadcast(
        frequencies
    )
    block_bytes = block_tokens * np.dtype(dtype).itemsize

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BlockCodec(broadcast_frequencies.value)
        rows = (
            row for batch in split_batches(batches, "ids") for row in batch.to_pylist()
        )
        for shard, shard_rows in groupby(rows, lambda row: row["shard"]):
            start = 0
            for block in _group_into_blocks(shard_rows, block_bytes):
                doc_ids = pa.array([row["doc_id"] for row in block], pa.int64())
                ids = Packed.from_binary(pa.array([row["ids"] for row in block]), dtype)
                columns = [
                    pa.array([shard], pa.int32()),
                    pa.array([start]),
                    pa.array([len(ids.values)]),
                    pa.array([pc.min(doc_ids)], pa.int64()),
                    doc_ids[-1:],
                    pa.ListArray.from_arrays([0, len(block)], doc_ids),
                    pa.array([ids.lengths]),
                    pa.array([codec.encode(ids.values)]),
                ]
                yield pa.record_batch(columns, names=column_names)
                start += len(ids.values)

    column_names = list(BLOCKS.columns)
    sorted_df = tokenized_df.orderBy("doc_id", F.crc32("ids")).selectExpr(
        "spark_partition_id() AS shard", "*"
    )
    return sorted_df.mapInArrow(encode, BLOCKS.schema)


def _group_into_blocks(rows: Iterable[dict], block_bytes: int) -> Iterator[list[dict]]:
    block, size = [], 0
    for row in rows:
        if block and size + len(row["ids"]) > block_bytes:
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row["ids"])
    if block:
        yield block
