"""Sums per document over its keys, where a key's value takes the whole corpus to know.

A key may be a word or a pair of token ids. One row for each document and key would take up
several times the size of the texts, so documents travel in blocks of some megabytes. A block
lists its distinct keys once, and its documents refer to them by number. Only the lists are
shuffled by key, so that even a key of every document has just one row a block. The values
then go back to the blocks, where the sums are taken.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.frames import pieces, stage
from tidecast.session import ship_package

#: Bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 24 << 20


@dataclass
class Keyed:
    """What a block's texts hold: `facts`, columns with a value for each text; the distinct `keys` and
    `key_columns`, further columns beside them; and for each use of a key its text (`owner`) and number (`code`)."""

    facts: dict[str, pa.Array]
    keys: pa.Array
    owner: np.ndarray
    code: np.ndarray


def stretches(texts: Iterable[str], find: Callable[[str], list[str]]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Cut each text with `find`: the distinct parts, and the number and the text of every part in a row."""
    known: dict[str, int] = defaultdict(count().__next__)
    codes, sizes = [], []
    for text in texts:
        found = find(text)
        codes.append(np.fromiter(map(known.__getitem__, found), np.int64, len(found)))
        sizes.append(len(found))
    return list(known), np.concatenate([*codes, np.zeros(0, np.int64)]), np.repeat(np.arange(len(sizes)), sizes)


def spread(members: np.ndarray, sizes: np.ndarray, owner: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace every part by its members, of which part n has `sizes[n]`: their owners, and the members themselves."""
    starts, many = (np.cumsum(sizes) - sizes)[code], sizes[code]
    places = np.repeat(starts - (np.cumsum(many) - many), many) + np.arange(int(many.sum()))
    return np.repeat(owner, many), members[places]


def sums_by(owner: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """The sum of the values of each owner 0..size-1; owners are in ascending order."""
    ends = np.searchsorted(owner, np.arange(size + 1))
    return np.diff(np.append(0, np.cumsum(values))[ends])


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers, compressed with their low bytes first and their high ones, mostly zero, last."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, size).T).view("<u4").ravel()


def _blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """The rows of a partition in tables of about `most` bytes."""
    held, size = [], 0
    for piece in pieces(batches, most):
        if held and size + piece.nbytes > most:
            yield pa.Table.from_batches(held)
            held, size = [], 0
        held.append(piece)
        size += piece.nbytes
    if held:
        yield pa.Table.from_batches(held)


def keyed_blocks(docs: DataFrame, id_column: str, work: Callable[[pa.Array], Keyed], facts: str, key_type: str, name: str, most: int | None = None) -> DataFrame:
    """Blocks of documents, written once and read back: what `work` finds in their texts.

    A block has about `most` bytes of text. `facts` declares the columns of `Keyed.facts`. Columns of the result: `block`, `docs` (an
    array of a struct with `id` and the facts), `keys` (each with `key` and `docs`, the number
    of documents of the block that have it), and `uses`, which document has which key how often.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema[id_column].dataType.simpleString()
    schema = f"block long, docs array<struct<id: {id_type}, {facts}>>, keys array<struct<key: {key_type}, docs: int>>, uses struct<size: int, owner: binary, code: binary, times: binary>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, table in enumerate(_blocks(batches, most or BLOCK_BYTES)):
            found = work(table.column("text").combine_chunks())
            use, times = np.unique(found.owner << 32 | found.code, return_counts=True)
            owner, code = use >> 32, use & 0xFFFFFFFF
            ids = table.column("id").combine_chunks()
            doc_rows = pa.StructArray.from_arrays([ids, *found.facts.values()], ["id", *found.facts])
            key_rows = pa.StructArray.from_arrays([found.keys, pa.array(np.bincount(code, minlength=len(found.keys)), pa.int32())], ["key", "docs"])
            uses = {"size": len(use), "owner": _packed(np.diff(owner, prepend=0)), "code": _packed(np.diff(code, prepend=0)), "times": _packed(times)}
            yield pa.record_batch({
                "block": pa.array([first + number]),
                "docs": pa.ListArray.from_arrays([0, len(doc_rows)], doc_rows),
                "keys": pa.ListArray.from_arrays([0, len(key_rows)], key_rows),
                "uses": pa.array([uses], pa.struct({"size": pa.int32(), "owner": pa.binary(), "code": pa.binary(), "times": pa.binary()})),
            })

    return stage(docs.select(F.col(id_column).alias("id"), "text").mapInArrow(run, schema), name)


def keys_of(blocks: DataFrame) -> DataFrame:
    """One row for each block and key: `block`, the key's place `at`, `key` and its number of `docs` there."""
    return blocks.select("block", F.posexplode("keys").alias("at", "_key")).select("block", "at", "_key.*")


def summed(blocks: DataFrame, values: DataFrame, names: list[str]) -> DataFrame:
    """One row for each document: its `id`, its facts, and for each of `names` the sum of that value over its keys.

    `values` holds a row for each row of `keys_of`, with `block`, `at` and the named numbers.
    """
    lists = F.sort_array(F.collect_list(F.struct("at", *names)))
    answers = values.groupBy("block").agg(lists.alias("_answers")).select("block", *[F.col(f"_answers.{n}").alias(f"_{n}") for n in names])
    joined = blocks.select("block", "docs", "uses").join(answers, "block", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                docs, uses = batch.column("docs")[row].values, batch.column("uses")[row].as_py()
                owner, code = (np.cumsum(_unpacked(uses[k], uses["size"]).view("<i4"), dtype=np.int64) for k in ("owner", "code"))
                times = _unpacked(uses["times"], uses["size"]).astype(np.int64)
                sums = {}
                for name in names:
                    of_key = batch.column(f"_{name}")[row].values
                    of_key = np.zeros(0, np.int64) if of_key is None else of_key.to_numpy(zero_copy_only=False).astype(np.int64)
                    sums[name] = pa.array(sums_by(owner, times * of_key[code], len(docs)))
                columns = dict(zip([f.name for f in docs.type], docs.flatten())) | sums
                for part in pa.table(columns).to_batches(max_chunksize=1 << 16):
                    yield part

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in blocks.schema["docs"].dataType.elementType)
    return joined.mapInArrow(run, fields + "".join(f", {n} long" for n in names))
