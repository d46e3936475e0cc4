"""Byte-level BPE against the tiktoken library, on made-up texts."""

import hashlib
import random

import numpy as np
import pytest

from pagelens.llm.byte_pairs import PATTERN, byte_pair_coder, byte_pair_digests, decode_byte_pairs, encode_byte_pairs
from pagelens.llm.common import tokenizer_file

RANKS = tokenizer_file("byte_bpe_50k.tiktoken")


def texts():
    rng = random.Random(1)
    odd = ["", " ", "a", "it's 'll  12  \n\n x", "\x00\x01\r\n", "你好吗 ß", "<|endoftext|>", "▁", "a\xa0 b", "x\x1c y"]
    long = ["ab" * 2500, "a" * 1025, "é" * 700, " " * 3000 + "x", "你好吗" * 500]
    return odd + long + ["".join(rng.choices("abcdehtéß  ", k=rng.randint(1, 2500))) for _ in range(40)]


@pytest.fixture(scope="module")
def library():
    import tiktoken

    return tiktoken.Encoding("made", pat_str=PATTERN, mergeable_ranks=byte_pair_coder(RANKS).ranks, special_tokens={})


def test_ids_equal_the_library(library):
    coder = byte_pair_coder(RANKS)
    for text in texts():
        ids = library.encode_ordinary(text)
        assert coder.encode(text) == ids and coder.decode(ids).decode() == text


def test_rows_and_agenda_give_the_same_ids():
    coder, rng = byte_pair_coder(RANKS), random.Random(2)
    words = ["".join(rng.choices("etaoinhé", k=rng.randint(2, 40))).encode() for _ in range(300)]
    assert coder.merge_rows(words) == [coder.merge_long(w) for w in words]


def test_tables_go_there_and_back(spark, library):
    rows = [(i, t, 1, "x") for i, t in enumerate(texts())] + [(None, None, None, None), (3, "a", 1, "x"), (3, "a", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, d string").repartition(3)
    back = decode_byte_pairs(encode_byte_pairs(docs, RANKS), RANKS, text="back")
    assert back.where("coalesce(text, '') <> back").count() == 0 and back.count() == len(rows)
    got = sorted((r.doc_id is None, r.doc_id or 0, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in byte_pair_digests(docs, RANKS).collect())
    want = []
    for doc, text, *_ in rows:
        ids = np.array(library.encode_ordinary(text or ""), "<u4")
        want.append((doc is None, doc or 0, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert got == sorted(want)
    assert byte_pair_digests(docs.where("false"), RANKS).count() == 0
