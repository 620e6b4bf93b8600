"""Byte-level BPE, held against an independent encoder of the same vocabulary."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import tiktoken.load

from tidecast.llm import byte_bpe, jobs
from tidecast.sources.tables import table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def vocab():
    return byte_bpe.Vocabulary(byte_bpe.read_ranks(PATH), byte_bpe.PATTERN)


@pytest.fixture(scope="module")
def other():
    ranks = tiktoken.load.load_tiktoken_bpe(PATH)
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_random_texts_match(vocab, other):
    dice = random.Random(11)
    sets = ["ab ", "aA' ts\n", "the of and ing er ", "\t \n\r\x0b\x0c\x1c\x1f\x85\xa0", "éüñßçŒ ", "日本語中文 ", "👍🏽‍🔥 x", "0123456789.,-", "<|endoftext|> "]
    texts = ["".join(dice.choice(dice.choice(sets) if dice.random() < 0.3 else sets[k % len(sets)]) for _ in range(dice.choice([0, 1, 7, 60, 400]))) for k in range(900)]
    texts += ["a" * 5000, " " * 3000, "", None]
    ids, decoded = byte_bpe.encode_batch(vocab, pa.array(texts))
    for text, own, back in zip(texts, ids.to_pylist(), decoded.to_pylist()):
        assert np.frombuffer(own, "<u4").tolist() == other.encode_ordinary(text or "")
        assert back == (text or "").encode()


def test_whole_documents_table(spark, sf001, other):
    texts = {r.doc_id: r.text for r in table(spark, sf001, "documents").collect()}
    got = jobs.document_tokens(spark, sf001).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = np.array(other.encode_ordinary(texts[r.doc_id]), "<u4")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string, ids int")
    assert docs.select("*", byte_bpe.encoded(spark, docs.text, PATH).alias("coded")).count() == 0
