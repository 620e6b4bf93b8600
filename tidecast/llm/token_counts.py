"""Numbers of tokens without token ids.

Texts are cut into pre-tokens, the parts that a tokenizer encodes separately. How many tokens
a pre-token makes is found once for the whole corpus and joined to the documents' pre-token
frequencies; a document's count is the sum.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidecast.llm import key_sums
from tidecast.llm.frames import scan

#: White space and what follows it up to the next white space. (The separators 1C to 1F count
#: as white space in Python only.)
STRETCH = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")


class PreTokens:
    """The pre-tokens of a tokenizer definition, and the number of tokens in each."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        self.model, self.normalizer, self.cutter = tokenizer.model, tokenizer.normalizer, tokenizer.pre_tokenizer
        added = tokenizer.get_added_tokens_decoder().values()
        if any(t.normalized or t.lstrip or t.rstrip or t.single_word for t in added):
            raise ValueError("added tokens must stand for their exact text")
        self.added = {t.content for t in added}
        self.split = re.compile("|".join(re.escape(t) for t in sorted(self.added, key=len, reverse=True)) or r"(?!)")

    def of(self, stretch: str) -> list[str]:
        """The pre-tokens of a stretch of text; an added token is one of its own."""
        found, at = [], 0
        for match in self.split.finditer(stretch):
            found += [*self._plain(stretch[at : match.start()]), match.group()]
            at = match.end()
        return found + self._plain(stretch[at:])

    def _plain(self, text: str) -> list[str]:
        if text and self.normalizer:
            text = self.normalizer.normalize_str(text)
        return [part for part, _ in self.cutter.pre_tokenize_str(text)] if text else []

    def tokens(self, pre_token: str) -> int:
        return 1 if pre_token in self.added else len(self.model.tokenize(pre_token))


@lru_cache(maxsize=2)
def pre_tokens(definition: str) -> PreTokens:
    return PreTokens(definition)


def _frequencies(texts: pa.Array, definition: str) -> key_sums.Keyed:
    """The pre-tokens of a block of texts; each distinct stretch is cut once."""
    cutter = pre_tokens(definition)
    texts = texts.fill_null("")
    parts, code, owner = key_sums.stretches((t.as_py() for t in texts), STRETCH.findall)
    known: dict[str, int] = defaultdict(count().__next__)
    lists = [[known[p] for p in cutter.of(part)] for part in parts]
    members, sizes = np.fromiter(chain.from_iterable(lists), np.int64), np.fromiter(map(len, lists), np.int64)
    owner, code = key_sums.spread(members, sizes, owner, code)
    return key_sums.Keyed({"n_bytes": pa.compute.binary_length(texts).cast(pa.int64())}, pa.array(list(known), pa.string()), owner, code)


def count_tokens(docs: DataFrame, definition_path: str, id_column: str = "doc_id") -> DataFrame:
    """The number of tokens of every row's `text`: columns `id`, `n_bytes` (in UTF-8) and `n_tokens`.

    `definition_path` names a tokenizer's JSON file, read where this is called. Its pre-tokens
    must not reach across the beginning of white space, which holds for the usual byte-level and
    word-level BPE. Texts are counted whole, without tokens that a template would add; the
    strings of added tokens inside a text count as one token each, as the tokenizer does by default.

    A null text counts as empty and has 0 tokens. Ids may be null or repeated: each row of
    `docs` gives one row. Other columns are neither read nor returned, so their names can't clash.
    """
    with open(definition_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    blocks = key_sums.keyed_blocks(docs, id_column, lambda texts: _frequencies(texts, shared.value), "n_bytes: long", "string", "pre_tokens")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter, last, size = pre_tokens(shared.value), None, 0
        for batch in batches:
            sizes = []
            for key in batch.column("key").to_pylist():
                if key != last:
                    last, size = key, cutter.tokens(key)
                sizes.append(size)
            yield pa.record_batch({"block": batch.column("block"), "at": batch.column("at"), "n_tokens": pa.array(sizes, pa.int32())})

    # sorted, so that the rows of a pre-token follow each other and it is encoded once
    asked = key_sums.keys_of(blocks).select("key", "block", "at").repartition("key").sortWithinPartitions("key")
    return key_sums.summed(blocks, scan(asked, counted, "block long, at int, n_tokens int"), ["n_tokens"])
