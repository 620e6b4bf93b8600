"""Words of whole Arrow text columns as 64-bit hashes, without a Python string per word.

The functions work on a column's bytes at once. A word's hash is a polynomial of its
bytes modulo 2**64, taken from running sums, so its cost doesn't depend on the number
of words; equal words have equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes handled at once; a longer text is a block of its own.
BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True


def _byte_values(lower: bool) -> np.ndarray:
    """A random 64-bit value for each byte; with `lower`, A-Z have those of a-z."""
    values = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
    if lower:
        values[65:91] = values[97:123]
    return values


_VALUES = {lower: _byte_values(lower) for lower in (False, True)}


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers 0..length and their inverses modulo 2**64."""
    steps = np.full(length + 1, _BASE, np.uint64)
    steps[0] = 1
    back = np.full(length + 1, pow(_BASE, -1, 2**64), np.uint64)
    back[0] = 1
    return np.multiply.accumulate(steps), np.multiply.accumulate(back)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one map)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES, block_rows: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about `block_bytes` bytes and at most `block_rows` rows.

    Yields the first row's index, the rows' bytes, and the offsets of the rows' starts
    in them with the end as last one. A null is an empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = min(max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1), first + block_rows, len(texts))
        own = offsets[first : last + 1].astype(np.int64)
        yield first, data[own[0] : own[-1]], own - own[0]
        first = last


def words(data: np.ndarray, offsets: np.ndarray, lower: bool, breaks: np.ndarray = _SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of a block's words, and the index of each row's first word.

    Words are runs of bytes that aren't in `breaks`, by default space, tab, line feed,
    vertical tab, form feed and carriage return; a row's end also ends a word.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64)
    inside = ~breaks[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[0] = edge[-1] = True
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    keep = inside[cuts[:-1]]
    starts, ends = cuts[:-1][keep], cuts[1:][keep]
    return hash_spans(data, lower, (starts, ends))[0], starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, lower: bool, *spans: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """For each pair of starts and ends, the hashes of the bytes between them."""
    powers, back = _powers(max(BLOCK_BYTES, 1 << int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[lower][data] * powers[: len(data)], out=sums[1:])
    return [mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64)) for starts, ends in spans]


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of `size` neighbouring values, rows' borders ignored."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    # Doubling: a run's hash is made of the hashes of two overlapping shorter runs.
    runs, width = hashes, 1
    while width < size:
        step = min(width, size - width)
        runs = mix(runs[:-step] * np.uint64(0xD6E8FEB86659FD93) + runs[step:])
        width += step
    return runs[:n]
