"""Byte-level BPE against the tiktoken library, and the round trip back to the text."""

from __future__ import annotations

import random
from array import array

import pytest
import tiktoken

from shoplens.llm import bpe, byte_pairs


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(bpe.default_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_texts(spark, ranks, library):
    draw = random.Random(5)
    signs = ["abc", "日本語の文章", "aaaa", " \n\t　", "=-=", "čšéß", "1234", "🎉👍🏽", "it's we'll "]
    texts = ["".join(draw.choice(draw.choice(signs)) for _ in range(draw.choice([1, 5, 40, 900]))) for _ in range(300)]
    # Made up for the test: null, empty, special token, control characters, one very long word each.
    texts += [None, "", " ", "a<|endoftext|>b", "\x00\x1c\x85 x", "a" * 60_001, "長い" * 20_000, texts[0]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    encoded = docs.select("doc_id", byte_pairs.encoder(ranks)("text").alias("ids"))
    got = {r.doc_id: (r.ids, bytes(r.back)) for r in encoded.select("*", byte_pairs.decoder(ranks)("ids").alias("back")).collect()}
    assert got == {i: (library.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts)}
    assert encoded.where("doc_id < 0").count() == 0


def test_merge_order():
    """A merge may open a pair of lower rank than its own; it goes first."""
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 400, b"cd": 300, b"abcd": 301, b"aa": 500, b"bcd": 350}
    library = tiktoken.Encoding("test", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(1)
    for _ in range(500):
        word = "".join(draw.choice("abcd") for _ in range(draw.randint(1, 30)))
        assert byte_pairs.merge(word.encode(), ranks, 4) == library.encode_ordinary(word)


def test_forgetful_memory(ranks, library):
    words = byte_pairs.WordIds(ranks, limit=10)
    for word in ["unbelievable", "words", "words", "strange"]:
        assert array("i", words[word]).tolist() == library.encode_ordinary(word) and len(words) <= 2
