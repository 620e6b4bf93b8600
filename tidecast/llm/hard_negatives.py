"""Hard negatives: rows of another label that lie almost as close to an anchor as its positives.

Anchors are grouped into clusters of similar direction. No row has a larger inner product with
a member than |member| |row| cos(angle of the row to the centre, less the cluster's radius). For
each cluster, rows are sorted by this bound once. Every member then walks the same list and
stops as soon as the bound shows that no later row can matter to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.llm.frames import stage
from tidecast.session import ship_package

#: Anchors sent to the tasks at once, about, and rows that a task sorts at once; both bound memory.
CHUNK_ANCHORS = 1 << 14
BLOCK_ROWS = 1 << 16
#: Anchors in a cluster, about, and rows read at a time while walking
CLUSTER_ANCHORS = 32
STEP = 4096


def _matrix(lists: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows of whole numbers, floor(256 x); missing components are zero."""
    sizes = lists.value_lengths().to_numpy()
    full = np.zeros((len(sizes), int(max(sizes, default=0))))
    full[np.arange(full.shape[1]) < sizes[:, None]] = np.floor(256 * lists.flatten().to_numpy().astype(np.float64))
    if width is None or width == full.shape[1]:
        return full
    return np.pad(full, ((0, 0), (0, max(0, width - full.shape[1]))))[:, :width]


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.maximum(np.linalg.norm(vectors, axis=1), 1e-300)


def clusters(vectors: np.ndarray, size: int = CLUSTER_ANCHORS, rounds: int = 5) -> list[np.ndarray]:
    """Groups of vectors of similar direction, by k-means on the unit sphere."""
    units = vectors / _lengths(vectors)[:, None]
    centres = units[::size]
    for _ in range(rounds):
        own = np.argmax(units @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, units)
        centres = sums / _lengths(sums)[:, None]
    return [np.flatnonzero(own == n) for n in np.unique(own)]


def bounds(members: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """What a row's inner product with any of `members` doesn't exceed, for a member of length 1."""
    lengths, own = _lengths(rows), members / _lengths(members)[:, None]
    centre = own.sum(axis=0)
    centre /= max(np.linalg.norm(centre), 1e-300)
    radius = np.arccos(np.clip(own @ centre, -1.0, 1.0)).max()
    apart = np.arccos(np.clip(rows @ centre / lengths, -1.0, 1.0))
    # a hair more, for rounding
    return lengths * (np.cos(np.maximum(0.0, apart - radius)) + 1e-7)


class Anchors:
    """Anchors of one label each, with the windows of scores in which they look for rows."""

    def __init__(self, table: pa.Table):
        self.vec_id, self.label = (table.column(c).to_numpy() for c in ("vec_id", "label"))
        self.vectors = _matrix(table.column("embedding").combine_chunks())
        self.windows = table.column("windows").to_pylist()
        self.clusters = [(label, same[group]) for label in np.unique(self.label) for same in [np.flatnonzero(self.label == label)] for group in clusters(self.vectors[same])]


class Best:
    """The best rows of a window of scores found so far."""

    def __init__(self, high: float, low: float, most: int):
        self.high, self.low, self.most = high, low, most
        self.scores, self.ids = np.zeros(0), np.zeros(0, np.int64)

    @property
    def least(self) -> float:
        """The score that a further row must reach."""
        return max(self.low, self.scores[-1]) if len(self.scores) == self.most else self.low

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        found = (scores <= self.high) & (scores >= self.least)
        if found.any():
            scores, ids = np.append(self.scores, scores[found]), np.append(self.ids, ids[found])
            order = np.lexsort((ids, -scores))
            # of rows that share an id, the best one counts
            order = order[np.sort(np.unique(ids[order], return_index=True)[1])][: self.most]
            self.scores, self.ids = scores[order], ids[order]


def _search(anchors: Anchors, vec_id: np.ndarray, label: np.ndarray, vectors: np.ndarray, same: bool, percent: int, most: int) -> Iterator[tuple[int, float, Best]]:
    """The best rows of a block for every anchor and window."""
    for own, group in anchors.clusters:
        rows = np.flatnonzero((label == own) == same)
        members = anchors.vectors[group]
        lengths, bound = _lengths(members), bounds(members, vectors[rows])
        order = np.argsort(-bound)
        rows, bound = rows[order], bound[order]
        wanted = [[Best(high, high * percent / 100 if np.isfinite(high) else -np.inf, most) for high in anchors.windows[a]] for a in group]
        walking = np.flatnonzero([bool(w) for w in wanted])
        for at in range(0, len(rows), STEP):
            least = np.array([min(best.least for best in wanted[m]) for m in walking])
            walking = walking[lengths[walking] * bound[at] >= least]
            if not len(walking):
                break
            now = rows[at : at + STEP]
            for m, scores in zip(walking, members[walking] @ vectors[now].T):
                other = vec_id[now] != anchors.vec_id[group[m]]
                for best in wanted[m]:
                    best.add(scores[other], vec_id[now][other])
        yield from ((anchors.vec_id[a], best.high, best) for a, found in zip(group, wanted) for best in found)


def _best_rows(rows: DataFrame, anchors: DataFrame, same: bool, percent: int, most: int) -> DataFrame:
    """For every anchor and window the `most` best rows: `anchor_id`, `high`, `vec_id`, `score` and `rank`.

    The anchors go to the tasks in chunks of a bounded size, and each chunk meets the rows where they are read.
    """
    spark = rows.sparkSession

    def met(chunk: DataFrame) -> DataFrame:
        shared = spark.sparkContext.broadcast(Anchors(chunk.toArrow()))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in _blocks(batches):
                vectors = _matrix(table.column("embedding").combine_chunks(), shared.value.vectors.shape[1])
                found = _search(shared.value, table.column("vec_id").to_numpy(), table.column("label").to_numpy(), vectors, same, percent, most)
                for anchor, high, best in found:
                    if len(best.ids):
                        size = len(best.ids)
                        yield pa.record_batch({
                            "anchor_id": pa.array([anchor] * size, pa.int64()), "high": pa.array([high] * size, pa.float64()),
                            "vec_id": pa.array(best.ids), "score": pa.array(best.scores.astype(np.int64)),
                        })

        return rows.mapInArrow(run, "anchor_id long, high double, vec_id long, score long")

    chunks = -(-anchors.count() // CHUNK_ANCHORS) or 1
    number = F.pmod(F.xxhash64("vec_id"), F.lit(chunks))
    found = reduce(DataFrame.unionByName, [met(anchors.where(number == n)) for n in range(chunks)])
    found = found.groupBy("anchor_id", "high", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("anchor_id", "high").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= BLOCK_ROWS:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def mine(rows: DataFrame, is_anchor: Column, percent: int = 80, positives: int = 5, negatives: int = 5) -> DataFrame:
    """The hardest negatives for every anchor and positive.

    `rows` has `vec_id` (a whole number), `embedding` (an array of numbers) and `label` (a whole
    number); `is_anchor` tells the anchors. A score is the inner product of two vectors whose
    components x were replaced by floor(256 x). Higher scores come first, then smaller ids. An
    anchor's positives are its first `positives` other rows of the same label. Its negatives for
    one of them are the first `negatives` rows of other labels that score at most as much as the
    positive and at least `percent` per cent of it. Columns: `anchor_id`, `positive_id`, `rank`
    (from 1), `negative_id`, `positive_score`, `negative_score`.

    Rows without an id, label or vector, or with a component that is null, infinite or not a
    number, take no part. Shorter vectors count as filled up with zeros. Repeated rows count once;
    of different rows that share an id, the better one counts, and as an anchor the one with the
    smallest label and vector. Other columns are neither read nor returned. Scores are exact
    below 2**53.
    """
    ship_package(rows.sparkSession)
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~broken
    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding"]
    anchors = rows.where(is_anchor & usable).select(*columns).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    rows = rows.where(usable).select(*columns)

    any_score = F.array(F.lit(float("inf")))
    near = stage(_best_rows(rows, anchors.withColumn("windows", any_score), True, 0, positives), "positives")
    near = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    # below zero, no score lies between the positive's and a part of it
    windows = near.where("positive_score >= 0").groupBy("anchor_id").agg(F.collect_set(F.col("positive_score").cast("double")).alias("windows"))
    looking = anchors.join(windows.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    hard = _best_rows(rows, looking, False, percent, negatives).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
    found = near.join(hard.withColumn("positive_score", F.col("high").cast("long")), ["anchor_id", "positive_score"])
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
