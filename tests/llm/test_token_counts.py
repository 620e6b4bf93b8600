"""Token counts against the tokenizer itself, over small made-up texts."""

from __future__ import annotations

import os

import pytest

from tidecast.llm.token_counts import count_tokens

TEXTS = [
    None, "", " ", "\n\n ", "a", "It's the cat's. It's the cat's.", "ONE Two  three\t4,567 it'll", "ends in space  ", "ÀÉ é ﬁ İ Σας ΣΑΣ",
    "special <|endoftext|>strings<|startoftext|> <|endoftext| >", "中文字 テスト 🙂🙂 \x00 \x1c \x85x\xa0y", "x" * 5000, "long text " * 3000 + "!?!?" * 999,
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def definition(request) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def test_counts_equal_the_tokenizer(spark, definition):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(definition)
    rows = [*enumerate(TEXTS), (None, "no id"), (3, "an id again"), (4, "a")]
    docs = spark.createDataFrame([(i, t, 7, "x", 1) for i, t in rows], "doc_id long, text string, n_tokens int, id string, `keys` int").repartition(3)
    got = [tuple(r) for r in count_tokens(docs, definition).collect()]
    want = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_empty_table(spark, definition):
    found = count_tokens(spark.createDataFrame([], "doc_id string, text string"), definition)
    assert found.columns == ["id", "n_bytes", "n_tokens"]
    assert found.count() == 0


def test_many_blocks(spark, definition, monkeypatch):
    """A pre-token that every block holds is joined to each of them."""
    from tidecast.llm import key_sums

    monkeypatch.setattr(key_sums, "BLOCK_BYTES", 200)
    docs = spark.range(100).selectExpr("id as doc_id", "repeat('same words here ', cast(id as int)) as text")
    got = {r.id: r.n_tokens for r in count_tokens(docs, definition).collect()}
    assert got[0] == 0
    assert all(got[i + 1] - got[i] == got[2] - got[1] > 0 for i in range(1, 99))
