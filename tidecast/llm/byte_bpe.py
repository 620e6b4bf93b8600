"""Byte-level BPE by replaying the merges over a whole batch of texts at once.

The distinct pieces of a batch form one small corpus. An inverted index leads from each
pair of neighbouring tokens to the places where it stands; the merges are applied in the
order of their ranks, each at all its places together, and only the neighbours of a
merged place are looked up anew.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections import defaultdict
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.frames import pieces
from tidecast.llm.wordhash import text_blocks
from tidecast.session import ship_package

#: Splits a text into pieces that are encoded separately; goes with the published 50k vocabulary.
#: Any other pattern must, like this one, start a new piece wherever white space begins.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space and what follows it up to the next white space. (The separators 1C to 1F count
#: as white space in Python only.)
_STRETCH = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
#: Bytes of text whose pieces form one corpus.
CORPUS_BYTES = 12 << 20
_NONE = np.int32(2**31 - 1)


def read_ranks(path: str) -> bytes:
    """The contents of a rank file: a line for each token, base64 and rank."""
    with open(path, "rb") as lines:
        return lines.read()


class Vocabulary:
    """Tokens by rank, and what each mergeable pair of tokens becomes."""

    def __init__(self, rank_file: bytes, pattern: str):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.pieces = regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.text = np.frombuffer(b"".join(tokens), np.uint8)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int32)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """What each pair becomes, which is also its rank; _NONE if it isn't merged."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.merged[at], _NONE)

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all pieces in a row, and the number of each piece's tokens."""
        lengths = np.array([len(p) for p in pieces], np.int64)
        token = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        size = len(token)
        # A place beyond the last one ends the chain; a piece's last place has no pair.
        token = np.append(token, np.int32(0))
        after, before = np.arange(1, size + 2), np.arange(-1, size)
        last = np.zeros(size + 1, bool)
        last[np.cumsum(lengths)[lengths > 0] - 1] = True
        rank = np.full(size + 1, _NONE, np.int32)
        inner = np.flatnonzero(~last[:size])
        rank[inner] = self.ranks_of(token[inner], token[inner + 1])
        alive = np.ones(size + 1, bool)

        order = np.argsort(rank[:size], kind="stable")
        ranked = rank[order]
        heads = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])) if size else np.zeros(0, np.int64)
        index: dict[int, list[np.ndarray]] = defaultdict(list)
        for r, a, b in zip(ranked[heads].tolist(), heads.tolist(), [*heads[1:].tolist(), size]):
            if r != _NONE:
                index[r].append(order[a:b])
        queue = sorted(index)
        while queue:
            now = heapq.heappop(queue)
            places = index.pop(now)
            places = places[0] if len(places) == 1 else np.unique(np.concatenate(places))
            places = places[alive[places] & (rank[places] == now)]
            if not len(places):
                continue
            right = after[places]
            if len(places) > 1 and (chained := right[:-1] == places[1:]).any():
                # Of overlapping pairs as in "aaa", every second one is merged, from the left.
                begin = np.maximum.accumulate(np.where(np.append(True, ~chained), np.arange(len(places)), 0))
                places = places[(np.arange(len(places)) - begin) % 2 == 0]
                right = after[places]
            token[places] = now
            alive[right] = False
            last[places] = last[right]
            after[places] = after[right]
            before[np.minimum(after[places], size)] = places
            left = before[places]
            left = left[left >= 0]
            touched = np.concatenate([left[~last[left]], places])
            new = np.where(last[touched], _NONE, self.ranks_of(token[touched], token[np.minimum(after[touched], size)]))
            rank[touched] = new
            open_ = new != _NONE
            touched, new = touched[open_], new[open_]
            if len(new):
                order = np.argsort(new, kind="stable")
                touched, new = touched[order], new[order]
                cuts = np.flatnonzero(new[1:] != new[:-1]) + 1
                for r, at in zip(new[np.append(0, cuts)].tolist(), np.split(touched, cuts)):
                    if r not in index:
                        heapq.heappush(queue, r)
                    index[r].append(at)
        kept = alive[:size]
        sums = np.append(0, np.cumsum(kept))
        ends = np.cumsum(lengths)
        return token[:size][kept], sums[ends] - sums[ends - lengths]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of the tokens in a row."""
        return self.text[_ragged(self.starts[ids], self.lengths[ids])]


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each stretch, one stretch after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(int(lengths.sum()))


@lru_cache(maxsize=2)
def vocabulary(rank_file: bytes, pattern: str) -> Vocabulary:
    return Vocabulary(rank_file, pattern)


def _binaries(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Cut a run of bytes at `ends` into binary values."""
    offsets = np.append(0, ends).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def encode_batch(vocab: Vocabulary, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Each text's tokens as little-endian 32-bit numbers, and the bytes they decode to."""
    known: dict[str, int] = defaultdict(count().__next__)
    codes, sizes = [], []
    for _, data, offsets in text_blocks(texts):
        raw = data.tobytes()
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            found = _STRETCH.findall(raw[a:b].decode("utf-8", "replace"))
            codes.append(np.fromiter(map(known.__getitem__, found), np.int32, len(found)))
            sizes.append(len(found))
    # Stretches consist of pieces, and different ones of the same pieces.
    distinct: dict[str, int] = defaultdict(count().__next__)
    parts = [[distinct[p] for p in vocab.pieces.findall(stretch)] for stretch in known]
    own = np.fromiter(chain.from_iterable(parts), np.int64)
    tokens, lengths = vocab.encode([p.encode() for p in distinct])
    tokens = tokens[_ragged((np.cumsum(lengths) - lengths)[own], lengths[own])]
    ends = np.append(0, np.cumsum(lengths[own]))[np.cumsum([len(p) for p in parts], dtype=np.int64)]
    lengths = np.diff(ends, prepend=0)
    starts = ends - lengths
    ids, decoded = [], []
    for at in range(0, len(codes), 256):
        own, many = np.concatenate(codes[at : at + 256]), np.array(sizes[at : at + 256])
        row_ids = tokens[_ragged(starts[own], lengths[own])]
        ends = np.append(0, np.cumsum(lengths[own]))[np.cumsum(many)]
        ids.append(_binaries(row_ids.astype("<u4").view(np.uint8), ends * 4))
        decoded.append(_binaries(vocab.decode(row_ids), np.append(0, np.cumsum(vocab.lengths[row_ids]))[ends]))
    return pa.concat_arrays(ids or [pa.array([], pa.binary())]), pa.concat_arrays(decoded or [pa.array([], pa.binary())])


def encoded(spark: SparkSession, text: Column, rank_path: str, pattern: str = PATTERN) -> Column:
    """A struct of a text's token ids (`ids`, packed as little-endian 32-bit numbers) and of the
    bytes that these ids decode to (`decoded`).

    A null text counts as empty. Strings of special tokens are ordinary text. The rank file is
    read where this is called and sent to the tasks, whose machines need no copy.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(read_ranks(rank_path))

    @F.arrow_udf("ids binary, decoded binary")
    def coded(texts: pa.Array) -> pa.Array:
        vocab = vocabulary(shared.value, pattern)
        parts = [encode_batch(vocab, part.column(0)) for part in pieces([pa.record_batch([texts], ["text"])], CORPUS_BYTES)]
        ids, decoded = (pa.concat_arrays([p[k] for p in parts] or [pa.array([], pa.binary())]) for k in (0, 1))
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return coded(text)
