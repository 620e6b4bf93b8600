"""Which tokens of two tokenizers cover the same text, and how the corpus links their ids.

The places where tokens of both end cut a text into groups. Two arrays lead from each byte to the
index of the token that ends there; where both have one, a group ends. Slicing both id lists there
gives the groups, and every pair of tokens inside a group is a link.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm import key_sums
from tidecast.llm.frames import scan

#: Bytes of text whose links are held at once, and stretches whose links a worker keeps for its next texts
BLOCK_BYTES = 4 << 20
KEPT = 300_000
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")
#: White space and other characters. (The separators 1C to 1F count as white space in Python only.)
_SPACE, _OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"


def common_cuts(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where tokens of two lists end together: for each such place, the numbers of tokens up to it. The arguments are the tokens' ends in bytes."""
    size = max(np.max(ends, initial=0) for ends in (a_ends, b_ends)) + 1
    index = np.zeros((2, size), np.int64)
    for row, ends in zip(index, (a_ends, b_ends)):
        row[ends] = np.arange(1, len(ends) + 1)
    return tuple(index[:, index.all(axis=0)])


class Groups(NamedTuple):
    """Token ids of both tokenizers, and the ends of the groups in either list."""

    a: np.ndarray
    b: np.ndarray
    a_cuts: np.ndarray
    b_cuts: np.ndarray

    def links(self) -> np.ndarray:
        """Every pair of tokens in a group, as the A id times 2**32 plus the B id."""
        left, right = (np.diff(cuts, prepend=0) for cuts in (self.a_cuts, self.b_cuts))
        # each A token meets all B tokens of its group
        many = np.repeat(right, left)
        first = np.repeat(self.b_cuts - right, left)
        places = np.repeat(first - (np.cumsum(many) - many), many) + np.arange(int(many.sum()))
        return np.repeat(self.a, many) << 32 | self.b[places]

    def notation(self, a_names: np.ndarray, b_names: np.ndarray) -> np.ndarray:
        """The tokens as `a1,` `a2|` `b1;` `a3|` `b2,` `b3;`: the names hold each id with a comma and with its closing sign."""
        told = np.empty(len(self.a) + len(self.b), object)
        for ids, cuts, names, others in ((self.a, self.a_cuts, a_names, self.b_cuts - np.diff(self.b_cuts, prepend=0)), (self.b, self.b_cuts, b_names, self.a_cuts)):
            last = np.zeros(len(ids), np.int64)
            last[cuts - 1] = 1
            told[np.arange(len(ids)) + np.repeat(others, np.diff(cuts, prepend=0))] = names[last, ids]
        return told


class Linked(NamedTuple):
    """What the statistics need of a stretch: its groups as text, the numbers of A and B tokens, groups and links, and the linked ids."""

    groups: str
    sizes: tuple[int, int, int, int]
    pairs: np.ndarray


class Aligner:
    """A byte-level BPE (a JSON definition) and a sentencepiece model, which puts a space before a text."""

    def __init__(self, definition: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for each core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        # the letters that stand for bytes, in the order of the bytes' own code points first
        own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        rest = [b for b in range(256) if b not in own]
        letters = {chr(b): b for b in own} | {chr(256 + n): b for n, b in enumerate(rest)}
        assert set(letters) == set(ByteLevel.alphabet())
        size = self.a.get_vocab_size()
        self.a_bytes = [bytes(letters[c] for c in self.a.id_to_token(i)) if set(self.a.id_to_token(i)) <= set(letters) else b"" for i in range(size)]
        self.b = SentencePieceProcessor(model_proto=model)
        self.b_bytes = []
        for i in range(self.b.get_piece_size()):
            piece, byte = self.b.id_to_piece(i), _BYTE.fullmatch(self.b.id_to_piece(i))
            self.b_bytes.append(bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode())
        self.a_sizes, self.b_sizes = (np.array([*map(len, tokens)]) for tokens in (self.a_bytes, self.b_bytes))
        self.a_names, self.b_names = (
            np.array([[f"{i}{sign}" for i in range(len(tokens))] for sign in (",", end)], object) for tokens, end in ((self.a_bytes, "|"), (self.b_bytes, ";"))
        )
        self.space = self.b.piece_to_id("▁")
        self.known: dict[str, Linked] = {}
        # Both start anew where white space begins, except before the few signs that B joins to what precedes them.
        joined = {c for piece in self.b_bytes if piece.strip(b" ") for c in piece.decode(errors="ignore")[1:] if c.isspace()}
        bound = "|".join(map(re.escape, sorted(joined))) or "(?!)"
        self.stretches = re.compile(rf"{_SPACE}*{_OTHER}+(?:(?:{bound}){_SPACE}*{_OTHER}*)*|\s+").findall

    def align(self, stretches: list[str]) -> tuple[Groups, np.ndarray]:
        """The groups of all stretches in a row, and the number of groups up to the end of each stretch.

        A stretch has no groups if one tokenizer's tokens don't make up its text.
        """
        a_lists = [e.ids for e in self.a.encode_batch_fast(stretches, add_special_tokens=False)]
        # the model adds a space, which takes the place of a leading one or is taken off again
        b_lists = self.b.encode([s[1:] if s[0] == " " else s for s in stretches], num_threads=1)
        b_lists = [[self.space] if s == " " else b[1:] if s[0] != " " and b[:1] == [self.space] else b for s, b in zip(stretches, b_lists)]
        if not self._make_up("".join(stretches), chain.from_iterable(a_lists), chain.from_iterable(b_lists)):
            for n, stretch in enumerate(stretches):
                if not self._make_up(stretch, a_lists[n], b_lists[n]):
                    a_lists[n], b_lists[n] = [], []
        a, b = (np.fromiter(chain.from_iterable(lists), np.int64) for lists in (a_lists, b_lists))
        groups = Groups(a, b, *common_cuts(np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])))
        return groups, np.searchsorted(groups.a_cuts, np.cumsum([*map(len, a_lists)]), "right")

    def _make_up(self, text: str, a: Iterable[int], b: Iterable[int]) -> bool:
        return b"".join(map(self.a_bytes.__getitem__, a)) == b"".join(map(self.b_bytes.__getitem__, b)) == text.encode()

    def links(self, stretches: list[str]) -> list[Linked]:
        """The links of each stretch; those of earlier calls are looked up."""
        new = [s for s in stretches if s not in self.known]
        for at in range(0, len(new), 4096):
            self.known.update(zip(new[at : at + 4096], self._links(*self.align(new[at : at + 4096]))))
        found = [self.known[s] for s in stretches]
        if len(self.known) > KEPT:
            self.known = dict(zip(stretches, found))
        return found

    def _links(self, groups: Groups, ends: np.ndarray) -> Iterator[Linked]:
        told, pairs = groups.notation(self.a_names, self.b_names), groups.links()
        a, b = (np.append(0, cuts) for cuts in (groups.a_cuts, groups.b_cuts))
        links = np.append(0, np.cumsum(np.diff(a) * np.diff(b)))
        places = np.array([a, b, np.arange(len(a)), links])[:, np.append(0, ends)]
        tokens = (places[0] + places[1]).tolist()
        for sizes, begin, end, first, last in zip(np.diff(places).T.tolist(), tokens, tokens[1:], places[3].tolist(), places[3, 1:].tolist()):
            yield Linked("".join(told[begin:end]), tuple(sizes), pairs[first:last])

    def stretches_of(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The distinct stretches of all texts, and the number and text of every stretch in a row.

        Both tokenizers encode the stretches of a text separately, so each distinct one is aligned once.
        """
        return key_sums.stretches((f" {t}" if t else "" for t in texts.to_pylist()), self.stretches)


@lru_cache(maxsize=1)
def aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def _in_whole_texts(bad: np.ndarray, code: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Without the stretches of texts that have a `bad` one."""
    kept = ~np.isin(owner, owner[bad[code]])
    return code[kept], owner[kept]


def _links(texts: pa.Array, tools: Aligner) -> key_sums.Keyed:
    parts, code, owner = tools.stretches_of(texts)
    links = tools.links(parts)
    sizes = np.array([part.sizes for part in links], np.int64).reshape(-1, 4)
    code, owner = _in_whole_texts(sizes[:, 2] == 0, code, owner)
    facts = {name: pa.array(key_sums.sums_by(owner, sizes[code, n], len(texts))) for n, name in enumerate(("n_a", "n_b", "n_groups", "n_links"))}
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1)).tolist()
    digests = [hashlib.sha256("".join([links[c].groups for c in code[a:b].tolist()])[:-1].encode()).hexdigest() if a < b else "" for a, b in zip(cuts, cuts[1:])]
    # numbered before the stretches are repeated, which leaves fewer pairs to sort
    keys, pairs = np.unique(np.concatenate([np.zeros(0, np.int64), *[part.pairs for part in links]]), return_inverse=True)
    owner, code = key_sums.spread(pairs, sizes[:, 3], owner, code)
    # a stretch of a text without tokens may leave a pair that no text links
    used = np.bincount(code, minlength=len(keys)) > 0
    keys, code = keys[used], (np.cumsum(used) - 1)[code]
    return key_sums.Keyed(facts | {"groups_sha256": pa.array(digests, pa.string())}, pa.array(keys, pa.int64()), owner, code)


def _shared_files(docs: DataFrame, definition_path: str, model_path: str):
    with open(definition_path, encoding="utf-8") as definition, open(model_path, "rb") as model:
        return docs.sparkSession.sparkContext.broadcast((definition.read(), model.read()))


def alignments(docs: DataFrame, definition_path: str, model_path: str, id_column: str = "doc_id") -> DataFrame:
    """The aligned tokens of every row's `text`: columns `id` and `groups`, an array of structs `a` and `b` of token ids.

    See `link_statistics` for the arguments and for texts without tokens, whose array is empty.
    """
    shared = _shared_files(docs, definition_path, model_path)
    id_type = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = aligner(*shared.value)
        for batch in batches:
            parts, code, owner = tools.stretches_of(batch.column("text"))
            groups, ends = tools.align(parts)
            begins = np.append(0, ends[:-1])
            code, owner = _in_whole_texts(begins == ends, code, owner)
            a, b = (np.split(ids, cuts) for ids, cuts in ((groups.a, groups.a_cuts), (groups.b, groups.b_cuts)))
            rows: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for text, part in zip(owner.tolist(), code.tolist()):
                rows[text] += [{"a": a[n], "b": b[n]} for n in range(begins[part], ends[part])]
            ids = pa.list_(pa.int32())
            yield pa.record_batch({"id": batch.column("id"), "groups": pa.array(rows, pa.list_(pa.struct({"a": ids, "b": ids})))})

    return scan(docs.select(F.col(id_column).alias("id"), "text"), run, f"id {id_type}, groups array<struct<a: array<int>, b: array<int>>>")


def link_statistics(docs: DataFrame, definition_path: str, model_path: str, id_column: str = "doc_id") -> DataFrame:
    """How every row's `text` links the token ids of two tokenizers, A and B, and how usual these links are.

    A is a byte-level BPE with a JSON definition, B a sentencepiece model; both files are read
    where this is called. They encode the text after one space, with strings of special tokens
    as plain text. Columns: `id`; `n_a` and `n_b`, the numbers of tokens; `n_groups`; `n_links`,
    the pairs of an A and a B token in one group; `groups_sha256`, a digest of the groups written
    like `a1,a2|b1;a3|b2,b3` with decimal ids; `count_sum`, the sum over the links of the number of documents
    that link the same two ids; and `n_best`, the links for which this number is the highest of
    their A id in the whole corpus.

    A text that is null or empty, or whose tokens don't make up its bytes (one of B's own space
    signs, for instance), has no tokens: zeros and an empty digest. Ids may be null or repeated:
    each row is a document and gives one row. Other columns are neither read nor returned.
    """
    shared = _shared_files(docs, definition_path, model_path)
    facts = "n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string"
    blocks = key_sums.keyed_blocks(docs, id_column, lambda texts: _links(texts, aligner(*shared.value)), facts, "long", "token_links", BLOCK_BYTES)
    links = key_sums.keys_of(blocks)
    counts = links.groupBy("key").agg(F.sum("docs").alias("count_sum"))
    a_id = F.shiftright("key", 32)
    # a row for each id of A's vocabulary at most
    best = F.broadcast(counts.groupBy(a_id.alias("a_id")).agg(F.max("count_sum").alias("most")))
    judged = counts.join(best, a_id == F.col("a_id")).select("key", "count_sum", (F.col("count_sum") == F.col("most")).cast("long").alias("n_best"))
    return key_sums.summed(blocks, links.select("key", "block", "at").join(judged, "key"), ["n_best", "count_sum"])
