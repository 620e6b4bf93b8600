"""Removal of word runs that documents repeat, found by recompression.

Recompression rewrites a text in rounds: a run of one symbol becomes a symbol, then
certain neighbouring pairs do. Names are hashes of what they stand for, and whether two
neighbours are joined depends on those two alone, so every task gives equal passages
the same symbols in their interior without asking others. A window of words is filed
under a high-level symbol that its own words fix. Two equal windows share that symbol;
Spark brings its occurrences together and the windows' own hashes settle the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm import frames
from tidecast.llm.wordhash import mix, text_blocks, windows, words

#: Bytes kept of a window's hash, beside the 8 of its symbol.
TAIL = 5
_RUN = np.uint64(0xA24BAED4963EE407)
_PAIR = np.uint64(0x9FB21C651E98DF25)


def high_symbols(names: np.ndarray, rows: np.ndarray, rounds: int = 2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name the words' runs and pairs for some rounds.

    names: the words' hashes, row after row; rows: the row of each word. Returns for
    each symbol of the last round a priority made of its length and name, and the range
    of words [low, high) that alone decides that this symbol stands there. Ranges that
    reach over a row's border count a word beyond it.
    """
    start = np.arange(len(names))
    end = start + 1
    low, high = start, end
    for _ in range(rounds):
        # Runs: equal neighbours become one symbol; the symbols beside it must differ.
        new = np.ones(len(names), bool)
        new[1:] = (names[1:] != names[:-1]) | (rows[1:] != rows[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(names)) - 1
        count = last - first + 1
        names = np.where(count > 1, mix(names[first] * _RUN + count.astype(np.uint64)), names[first])
        start, end, rows, low, high = _joined(first, last, start, end, rows, low, high, np.ones(len(first), bool), np.ones(len(first), bool))
        # Pairs: a symbol of the left half of the alphabet takes one of the right half that follows.
        left = (mix(names ^ _PAIR) & np.uint64(1)).astype(bool)
        pair = np.zeros(len(names), bool)
        pair[:-1] = left[:-1] & ~left[1:] & (rows[1:] == rows[:-1])
        first = np.flatnonzero(~np.append(False, pair[:-1]))
        paired = pair[first]
        last = first + paired
        alone = ~paired
        named = np.where(paired, mix(names[first] * _PAIR + names[last]), names[first])
        start, end, rows, low, high = _joined(first, last, start, end, rows, low, high, alone & ~left[first], alone & left[first])
        names = named
    size = np.minimum(end - start, 15).astype(np.uint64)
    return (size << np.uint64(60)) | (names >> np.uint64(4)), low, high


def _joined(first, last, start, end, rows, low, high, asks_left, asks_right):
    """Ranges of the symbols first..last, each with a neighbour's where the choice asks it."""
    row, n = rows[first], len(rows)
    before, after = np.maximum(first - 1, 0), np.minimum(last + 1, n - 1)
    has_left = (first > 0) & (rows[before] == row)
    has_right = (last < n - 1) & (rows[after] == row)
    new_low = np.where(asks_left, np.where(has_left, low[before], start[first] - 1), low[first])
    new_high = np.where(asks_right, np.where(has_right, high[after], end[last] + 1), high[last])
    return start[first], end[last], row, np.maximum.accumulate(new_low), np.minimum.accumulate(new_high[::-1])[::-1]


def window_symbols(names: np.ndarray, rows: np.ndarray, hashes: np.ndarray, size: int) -> np.ndarray:
    """The symbol under which each window is filed: of those fixed by its words, the longest."""
    priority, low, high = high_symbols(names, rows)
    n = len(hashes)
    at = np.arange(n)
    # Symbols whose range starts in the window or later, and those whose range ends in it.
    begin = np.cumsum(np.bincount(low + 1, minlength=n + 1))[:n]
    stop = np.cumsum(np.bincount(high, minlength=n + size + 1))[at + size]
    length = stop - begin
    table, width = [priority], 1
    while 2 * width <= min(size, len(priority)):
        table.append(np.maximum(table[-1], np.append(table[-1][width:], np.zeros(width, np.uint64))))
        width *= 2
    found = mix(hashes) >> np.uint64(4)  # where no symbol is fixed, the window itself
    for k, best in enumerate(table):
        own = np.flatnonzero((length >= 1 << k) & (length < 2 << k))
        found[own] = np.maximum(best[begin[own]], best[stop[own] - (1 << k)])
    return found


def _row_windows(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word, hash and symbol of each window that lies in one row."""
    out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
    for first_row, data, offsets in text_blocks(texts):
        names, _, _, first = words(data, offsets, lower=False)
        hashes = windows(names, size)
        if len(hashes):
            rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
            whole = np.flatnonzero(rows[: len(hashes)] == rows[size - 1 :])
            symbols = window_symbols(names, rows, hashes, size)
            out.append((rows[whole] + first_row, whole - first[rows[whole]], hashes[whole], symbols[whole]))
    return tuple(np.concatenate(c) for c in zip(*out))


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Starts of the runs in which every key stays the same."""
    if not len(keys[0]):
        return np.zeros(0, np.int64)
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new)


def _file_windows(size: int):
    """File the windows of each batch under their symbols.

    A window that an earlier one of the batch equals is settled here: of a passage that
    many documents share, each batch sends one copy. Such runs go out without tails.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            order = np.argsort(ids, kind="stable")
            ids = ids[order]
            docs, place, hashes, symbols = _row_windows(batch.column(1).take(pa.array(order)), size)
            symbols = symbols.view(np.int64)
            _, first, group = np.unique(hashes, return_index=True, return_inverse=True)
            first = first[group]
            sent = first == np.arange(len(first))
            again = ~sent & ((ids[docs] != ids[docs[first]]) | (place != place[first]))
            for keep, tails in ((sent, True), (again, False)):
                own = np.flatnonzero(keep)
                runs = _runs(docs[own], own - np.arange(len(own)), *([symbols[own]] if tails else []))
                lengths = np.diff(np.append(runs, len(own))).astype(np.int32)
                at = own[runs]
                if tails:
                    data = np.ascontiguousarray(hashes[own].view(np.uint8).reshape(-1, 8)[:, :TAIL])
                    offsets = (np.append(runs, len(own)) * TAIL).astype(np.int32)
                    column = pa.Array.from_buffers(pa.binary(), len(runs), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                    name = symbols[at]
                else:
                    column = pa.nulls(len(runs), pa.binary())
                    name = mix(ids[docs[at]].astype(np.uint64) + place[at].astype(np.uint64)).view(np.int64)
                yield pa.record_batch([pa.array(name), pa.array(ids[docs[at]]), pa.array(place[at].astype(np.int32)), pa.array(lengths), column], ["symbol", "doc_id", "start", "n", "tails"])

    return work


def _later_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by symbol, the windows that stand elsewhere before.

    Only the rows of one symbol are held over between batches; there is at most one for
    each window around it and scanned batch.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        symbols = batch.column(0).to_numpy()
        cut = int(np.searchsorted(symbols, symbols[-1]))
        if cut or held and held[-1].column(0)[-1].as_py() != symbols[0]:
            yield _later(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        held.append(batch.slice(cut))
    if held:
        yield _later(pa.Table.from_batches(held))


def _later(table: pa.Table) -> pa.RecordBatch:
    table = table.combine_chunks()
    symbols, docs, starts, counts = (table.column(k).to_numpy() for k in range(4))
    runs = _runs(symbols)
    group = np.repeat(np.arange(len(runs)), np.diff(np.append(runs, len(symbols))))
    known = table.column(4).is_null().to_numpy()
    open_ = np.flatnonzero((np.bincount(group)[group] > 1) & ~known) if len(group) else np.zeros(0, np.int64)
    out = [np.stack([docs[known], starts[known], counts[known]])]
    if len(open_):
        n = counts[open_]
        row = np.repeat(open_, n)
        place = starts[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        tails = np.zeros((len(row), 8), np.uint8)
        tails[:, :TAIL] = np.frombuffer(b"".join(table.column(4).take(pa.array(open_)).to_pylist()), np.uint8).reshape(-1, TAIL)
        tails = tails.view(np.uint64)[:, 0]
        order = np.lexsort((place, docs[row], tails, group[row]))
        row, place, tails = row[order], place[order], tails[order]
        heads = _runs(group[row], tails)
        first = np.repeat(heads, np.diff(np.append(heads, len(row))))
        later = (docs[row] != docs[row[first]]) | (place != place[first])
        row, place = docs[row[later]], place[later]
        order = np.lexsort((place, row))
        row, place = row[order], place[order]
        heads = _runs(row, place - np.arange(len(place)))
        out.append(np.stack([row[heads], place[heads], np.diff(np.append(heads, len(row)))]))
    docs, starts, counts = np.concatenate(out, axis=1)
    return pa.record_batch([pa.array(docs), pa.array(starts.astype(np.int32)), pa.array(counts.astype(np.int32))], ["doc_id", "start", "n"])


def repeated_runs(docs: DataFrame, size: int = 20) -> DataFrame:
    """Rows (doc_id, start, n): n neighbouring windows from word `start` on that stand earlier too.

    docs: an integer id and a text. Earlier is a smaller id, or a smaller start in the
    same document. Rows without an id or text have no windows. Rows that repeat an id
    should repeat its text; they then don't count as repeats of each other.
    """
    key, text = docs.columns
    rows = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(F.col(key).cast("long"), text)
    filed = frames.scan(rows, _file_windows(size), "symbol long, doc_id long, start int, n int, tails binary")
    return frames.scan(filed.repartition("symbol").sortWithinPartitions("symbol"), _later_windows, "doc_id long, start int, n int")


def _cut(size: int):
    """A function that takes covered words out of a text."""

    def cut(text: str | None, runs: list | None) -> dict:
        raw = (text or "").encode("utf-8", "surrogatepass")
        data = np.frombuffer(raw, np.uint8)
        _, starts, _, _ = words(data, np.array([0, len(data)]), lower=False)
        if not runs:
            return {"kept_text": text or "", "n_words": len(starts), "n_removed": 0}
        change = np.zeros(len(starts) + 1, np.int64)
        for run in runs:
            change[min(run["start"], len(starts))] += 1
            change[min(run["start"] + run["n"] + size - 1, len(starts))] -= 1
        kept = np.cumsum(change[:-1]) <= 0
        edges = np.flatnonzero(np.diff(np.concatenate([[False], kept, [False]])))
        after = np.append(starts, len(data))  # white space goes with the word before it
        parts = [raw[starts[a] : after[b]] for a, b in zip(edges[::2], edges[1::2])]
        return {"kept_text": b"".join(parts).decode("utf-8", "surrogatepass"), "n_words": len(starts), "n_removed": int((~kept).sum())}

    return cut


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 20) -> DataFrame:
    """Remove each word covered by a window of `size` words that also stands earlier.

    Windows are judged on the input (see `repeated_runs`). Adds to each row the struct
    `deduped`: kept_text (as it was where nothing is removed), n_words and n_removed. A null
    text counts as empty; a row without an id keeps its text. No row is dropped. A
    column that is already named `deduped` is replaced.
    """
    runs = repeated_runs(docs.select(key, text), size).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("_runs"))
    runs = frames.stage(runs, "repeated_runs")
    cut = _cut(size)

    @F.arrow_udf("kept_text string, n_words long, n_removed long")
    def deduped(texts: pa.Array, found: pa.Array) -> pa.Array:
        kind = pa.struct([("kept_text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])
        return pa.array((cut(t.as_py(), r.as_py()) for t, r in zip(texts, found)), kind)

    rows = docs.select(F.struct(*frames.others(docs, "deduped")).alias("row"), F.col(key).cast("long").alias("doc_id"))
    joined = frames.left_join_few(rows, "doc_id", runs)
    return joined.select("row.*", deduped(F.col("row")[text], "_runs").alias("deduped"))
