import json
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hoopmart.llm import tokens
from hoopmart.llm.queries import ARCHIVE_TOKENIZER, PACKING_TOKENIZER
from hoopmart.llm.texts import WordSpans, split_batches
from hoopmart.llm.tokens import CachingEncoder, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, split_words

FRAGMENTS = [
    *"  \n\n\t\r.,'!<1aZéΣ  \u0301\x1c\x85\ufdd0漢",
    "'s",
    "the",
    "<|endoftext|>",
]


def make_edge_case_texts(seed: int) -> list[str]:
    rng = Random(seed)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(300)
    ]
    return (
        [text or "" for text in EDGE_CASE_TEXTS]
        + random_texts
        + [prose(rng, 300) for _ in range(20)]
    )


def assert_matches_reference_tokenizer(tokenizer_json: str) -> None:
    encoder = CachingEncoder(tokenizer_json, 0, "<u2")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for seed in range(4):
        texts = [
            text
            for text in make_edge_case_texts(seed)
            if seed % 2 or "\ufdd0" not in text
        ]
        ids = encoder.encode(pa.array(texts).cast(pa.binary()))
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids.values, ids.bounds[1:-1])
        ] == expected


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, ARCHIVE_TOKENIZER])
@pytest.mark.parametrize("memory", [0, tokens.REMEMBERED_BYTES])
def test_word_cache_does_not_change_token_ids(monkeypatch, name, memory):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", memory)
    assert_matches_reference_tokenizer(Path(resolve_tokenizer_path(name)).read_text())


def test_matches_reference_tokenizer_with_add_prefix_space():
    tokenizer_config = json.loads(
        Path(resolve_tokenizer_path(ARCHIVE_TOKENIZER)).read_text()
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    assert_matches_reference_tokenizer(json.dumps(tokenizer_config))


def test_word_hashes_match_only_for_equal_words():
    texts = make_edge_case_texts(0) + ["a" * 8 + "b" + "a" * 8, "a" * 17, "a\x00", "a"]
    spans = WordSpans(pa.array(["skipped", *texts]).cast(pa.binary())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert np.diff(spans.bounds).tolist() == [len(split_words(text)) for text in texts]
    pairs = set(zip(expected, spans.hashes().tolist(), strict=True))
    assert (
        len(pairs) == len(set(expected)) == len({word_hash for _, word_hash in pairs})
    )


def test_split_batches_applies_limits_without_dropping_rows():
    batch = pa.record_batch(
        {"text": [b"aaa", b"", b"bb", b"c" * 9, b"", b"", b"", b""]}
    )
    assert [
        chunk.num_rows for chunk in split_batches([batch], max_bytes=4, max_rows=3)
    ] == [2, 1, 1, 3, 1]
