import zlib
from pathlib import Path
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from hoopmart.llm.queries import ARCHIVE_TOKENIZER, read_table, token_file_contents
from hoopmart.llm.rans import (
    MAX_LANES,
    STEPS_PER_CHECKPOINT,
    BlockCodec,
    CorruptBlockError,
    scale_counts,
)
from hoopmart.llm.token_files import read_token_files, write_token_files
from hoopmart.llm.tokens import resolve_tokenizer_path
from tests.comparing import collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

TOKENS_PER_CHECKPOINT = MAX_LANES * STEPS_PER_CHECKPOINT


def make_skewed_ids(count: int) -> tuple[np.ndarray, BlockCodec]:
    ids = np.minimum(np.random.default_rng(count).zipf(1.3, count), 70_000)
    return ids, BlockCodec(scale_counts(np.bincount(ids, minlength=70_001)))


def expected_documents(rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(ARCHIVE_TOKENIZER))
    start = 0
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    return expected


@pytest.mark.parametrize(
    "count",
    [0, 1, 255, 256, 257, 5000, TOKENS_PER_CHECKPOINT, TOKENS_PER_CHECKPOINT + 1],
)
def test_block_codec_round_trip(count):
    ids, codec = make_skewed_ids(count)
    assert codec.decode(codec.encode(ids)).tolist() == ids.tolist()


def test_single_symbol_codec_round_trips_and_rejects_zero_frequency_ids():
    codec = BlockCodec(scale_counts(np.array([0, 9, 0])))
    assert codec.decode(codec.encode(np.ones(200, int))).tolist() == [1] * 200
    with pytest.raises(ValueError, match="no frequency"):
        codec.encode(np.array([2]))


def test_encoded_size_is_close_to_entropy():
    ids, codec = make_skewed_ids(2 * TOKENS_PER_CHECKPOINT)
    entropy_bytes = -np.log2(np.bincount(ids)[ids] / len(ids)).sum() / 8
    assert len(codec.encode(ids)) < 1.05 * entropy_bytes


def test_corruption_is_detected_and_does_not_affect_other_checkpoints():
    ids, codec = make_skewed_ids(2 * TOKENS_PER_CHECKPOINT)
    block = bytearray(codec.encode(ids))
    block[len(block) // 4] ^= 1
    assert (
        codec.decode(
            bytes(block), TOKENS_PER_CHECKPOINT + 5, TOKENS_PER_CHECKPOINT + 50
        ).tolist()
        == ids[TOKENS_PER_CHECKPOINT + 5 : TOKENS_PER_CHECKPOINT + 50].tolist()
    )
    for corrupt_block in (
        bytes(block),
        codec.encode(ids)[:-400],
        b"rAN1",
        make_skewed_ids(9)[1].encode(np.array([1])),
    ):
        with pytest.raises(CorruptBlockError):
            codec.decode(corrupt_block)


def test_writes_all_rows_sorted_by_doc_id(spark, output):
    rng = Random(0)
    texts = EDGE_CASE_TEXTS + [prose(rng, rng.randrange(200)) for _ in range(200)]
    rows = [
        (None, "no id"),
        (-(2**62), "twice"),
        (-(2**62), "twice"),
        *((3 * i, text) for i, text in enumerate(texts)),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    unsorted_df = documents(session, rng.sample(rows, len(rows)))
    write_token_files(
        unsorted_df,
        resolve_tokenizer_path(ARCHIVE_TOKENIZER),
        output,
        block_tokens=2000,
    )

    expected = expected_documents(rows)
    assert collect_tuples(read_token_files(spark, output).orderBy("start")) == expected
    assert (
        collect_tuples(read_token_files(spark, output, (100, 200)).orderBy("start"))
        == expected[37:70]
    )
    assert collect_tuples(read_token_files(spark, output, (100, 101))) == []
    files = sorted(Path(output).glob("*/blocks.parquet/part-*"))
    stored_ids = [
        doc_id
        for path in files
        for block in pq.read_table(path)["doc_ids"].to_pylist()
        for doc_id in block
    ]
    assert len(files) > 1 and stored_ids == [doc_id for doc_id, _ in rows]


def test_empty_input_round_trip(spark):
    path = write_token_files(
        documents(spark, []), resolve_tokenizer_path(ARCHIVE_TOKENIZER)
    )
    assert collect_tuples(read_token_files(spark, path)) == []


def test_sample_corpus_round_trip(spark, delivered):
    rows = collect_tuples(
        read_table(spark, delivered, "documents")
        .select("doc_id", "text")
        .orderBy("doc_id")
    )
    expected = [
        (*document[:3], zlib.crc32(document[3]))
        for document in expected_documents(rows)
    ]
    assert sorted(collect_tuples(token_file_contents(spark, delivered))) == expected
