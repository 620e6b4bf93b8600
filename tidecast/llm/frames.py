"""Helpers that several text operators share: staged tables, Arrow scans, id filters."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.session import scratch_dir, ship_package

#: Words of the id filter, 64 bits each: 2 MB whatever the number of ids.
FILTER_WORDS = 1 << 18
PIECE_BYTES = 8 << 20


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write `df` below the cluster's shared checkpoint folder and read it back.

    This cuts the lineage, so that an executor lost later costs only its own tasks.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pieces(batches: Iterator[pa.RecordBatch], most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into pieces of about `most` bytes, which bounds the memory of what follows."""
    for batch in batches:
        rows = max(1, batch.num_rows * most // max(1, batch.nbytes))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def scan(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Run `work` over the Arrow batches of each partition, a few megabytes at a time."""
    ship_package(df.sparkSession)
    return df.mapInArrow(lambda batches: work(pieces(batches)), schema)


def others(df: DataFrame, *names: str) -> list[Column]:
    """The columns of `df` but for those of the given names, in any case."""
    return [F.col(f"`{c}`") for c in df.columns if c.lower() not in {n.lower() for n in names}]


def free_name(df: DataFrame, name: str) -> str:
    """`name`, lengthened until no column of `df` has it."""
    while name.lower() in {c.lower() for c in df.columns}:
        name += "_"
    return name


def remainder(key: str, parts: int) -> Column:
    """The CRC-32 of the column's text modulo `parts`; -1 for a null."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts, F.lit(-1))


def _marked(df: DataFrame, key: str, few: DataFrame) -> DataFrame:
    """`df` with a column `_may`: false only where the key is surely not in `few`."""
    hashed = f"xxhash64(cast(`{key}` as long))"
    word = F.expr(f"pmod(shiftrightunsigned({hashed}, 6), {FILTER_WORDS})")
    bits = few.select(word.alias("_word"), F.expr(f"shiftleft(1L, cast({hashed} & 63 as int))").alias("_mask"))
    bits = F.broadcast(bits.groupBy("_word").agg(F.bit_or("_mask").alias("_mask")))
    may = F.expr(f"coalesce(shiftright(_mask, cast({hashed} & 63 as int)) & 1, 0) = 1")
    return df.withColumn("_word", word).join(bits, "_word", "left").withColumn("_may", may).drop("_word", "_mask")


def left_join_few(df: DataFrame, key: str, few: DataFrame) -> DataFrame:
    """`df` left-joined with `few` on the integer column `key`, which is unique in `few`.

    Meant for a `few` that holds a part of the keys: rows of `df` whose key is surely not
    in it aren't shuffled. A table of hashed bits, of a fixed size whatever the number of
    keys, is broadcast to tell; the exact join follows for the rows that it can't rule out.
    """
    marked = _marked(df, key, few)
    found = marked.where("_may").drop("_may").join(few, key, "left")
    added = [F.lit(None).cast(f.dataType).alias(f.name) for f in few.schema if f.name != key]
    return found.unionByName(marked.where("not _may").drop("_may").select("*", *added))


def join_few(df: DataFrame, key: str, few: DataFrame) -> DataFrame:
    """The inner join of `df` with `few`, by the means of `left_join_few`."""
    return _marked(df, key, few).where("_may").drop("_may").join(few, key)
