"""Near-duplicate documents by the Jaccard similarity of their word shingles.

All shingles stand in one global order, rare ones first. Two sets as similar as asked
share a shingle among the first few of each in that order, which names the pairs to
test. The order is then cut into fragments: each fragment counts what a pair shares in
it, apart from the others, and the counts are summed per pair. Equal sets are one class
from the start and aren't compared with each other.

Each set is first compared with one leader, which leaves it as its difference from it. What
two sets of one leader share follows from their sizes, from what each shares with the leader,
and from what their differences have in common, so large groups of copies are settled by
their differences alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm import frames
from tidecast.llm.components import components
from tidecast.llm.wordhash import mix, text_blocks, windows, words

#: Shingles that get a place of their own at the end of the order, most frequent last.
FREQUENT = 1 << 16
#: Fragments are ranges of the order; the last half holds the frequent shingles.
FRAGMENTS = 8
_TOP = np.uint64(1 << 63)
_POSITIONS = np.uint64((1 << 16) - 1)
_CLASS = np.uint64(0x5851F42D4C957F2D)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each row's distinct shingles as sorted hashes; fewer words than `size` make one."""
    for _, data, offsets in text_blocks(texts):
        hashes, _, _, first = words(data, offsets, lower=True)
        grams = windows(hashes, size)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= size:
                own = np.sort(grams[a : b - size + 1])
                new = np.ones(len(own), bool)
                new[1:] = own[1:] != own[:-1]
                yield own[new]
            else:
                yield mix(windows(hashes[a:b], int(b - a)) + np.uint64(b - a)) if b > a else grams[:0]


def class_of(shingles: np.ndarray) -> int:
    """A 64-bit name of a set."""
    return int((mix(shingles ^ _CLASS).sum(dtype=np.uint64) + np.uint64(len(shingles))).astype(np.int64))


class Order:
    """The global order of shingles: a 64-bit place for each."""

    def __init__(self, frequent: np.ndarray):
        """frequent: hashes of the frequent shingles, the most frequent one last."""
        self.sorted = np.sort(frequent)
        self.rank = np.argsort(frequent).astype(np.uint64)

    def places(self, shingles: np.ndarray) -> np.ndarray:
        places = mix(shingles) >> np.uint64(1)
        if len(self.sorted):
            at = np.minimum(np.searchsorted(self.sorted, shingles), len(self.sorted) - 1)
            known = np.flatnonzero(self.sorted[at] == shingles)
            places[known] = _TOP | (self.rank[at[known]] << np.uint64(46))
        return np.sort(places)


def _classes(size: int):
    """Each document's class and number of shingles; also the shingles that many documents of a batch have."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, counts, all_sets, seen = [], [], [np.zeros(0, np.uint64)], set()
            for own in shingle_sets(batch.column(1), size):
                names.append(class_of(own))
                counts.append(len(own))
                if names[-1] not in seen:
                    seen.add(names[-1])
                    all_sets.append(own)
            yield pa.record_batch([batch.column(0), pa.array(names, pa.int64()), pa.array(counts, pa.int64()), pa.nulls(len(names), pa.int64())], ["doc_id", "class", "n", "shingle"])
            found, times = np.unique(np.concatenate(all_sets), return_counts=True)
            many = times >= max(5, len(seen) // 500)
            yield pa.record_batch([pa.nulls(int(many.sum()), pa.int64())] * 2 + [pa.array(times[many]), pa.array(found[many].view(np.int64))], ["doc_id", "class", "n", "shingle"])

    return work


def _extra(n: int) -> int:
    """How many shingles beyond one two similar sets must share among their first ones.

    Each adds a shingle to what is compared, and spares pairs that share a passage only.
    """
    return n // 20


def _prefixes(size: int, percent: int, order: Order):
    """The first shingles of each set, of which a similar one must have `_extra` and one more."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, out = set(), [[], [], []]
            for own in shingle_sets(batch.column(0), size):
                name, n = class_of(own), len(own)
                if not n or name in seen:
                    continue
                seen.add(name)
                first = order.places(own)[: n - -(-percent * n // 100) + 1 + _extra(n)]
                # 48 bits name a place; two that share a name cost a needless test only. The other 16
                # hold its position; one beyond them counts as the last, which spares fewer tests.
                at = np.minimum(np.arange(len(first), dtype=np.uint64), _POSITIONS)
                for column, value in zip(out, ((mix(first) & ~_POSITIONS | at).view(np.int64), np.full(len(first), name, np.int64), np.full(len(first), n, np.int32))):
                    column.append(value)
            if seen:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in out], ["place", "class", "n"])

    return work


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by (place, class), those of places that several classes share, each class once.

    Batches pass by one at a time; a place that very many sets share is never gathered, so
    `sharers` counts only the classes that a batch has there.
    """
    held, told = None, False  # the row before, and whether it went out
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            batch = pa.concat_batches([held, batch])
        place, name = batch.column(0).to_numpy() >> 16, batch.column(1).to_numpy()
        like, same = place[1:] == place[:-1], name[1:] == name[:-1]
        first = np.append(True, ~(like & same))  # of its class in its place
        other = np.append(False, like & ~same)  # a class that follows another one
        runs = np.flatnonzero(np.append(True, ~like))
        size = np.diff(np.append(runs, len(place)))
        many = np.repeat(np.logical_or.reduceat(other, runs), size)
        if told:
            many[: size[0]] = True
            first[0] = False
        sharers = np.repeat(np.add.reduceat(first, runs, dtype=np.int32), size)
        at = (batch.column(0).to_numpy() & int(_POSITIONS)).astype(np.int32)
        columns = [pa.array(place), *batch.columns[1:], pa.array(at), pa.array(sharers)]
        yield pa.record_batch(columns, ["place", "class", "n", "at", "sharers"]).filter(pa.array(many & first))
        last = len(place) - 1
        told = bool(many[last])
        held = batch.slice(last)


def _fragments(size: int, order: Order, whole: bool):
    """Cut the sets of documents into fragments, one row for each partner they are compared with.

    whole: whether empty fragments get a row too, as differences need them.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = (np.arange(1, FRAGMENTS, dtype=np.uint64) << np.uint64(61))
        for batch in batches:
            names, partners = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            out, held = [], 0
            for name, others, own in zip(names, partners, shingle_sets(batch.column(1), size)):
                if class_of(own) != name:  # another text under the same id
                    continue
                places = order.places(own)
                cuts = [0, *np.searchsorted(places, bounds).tolist(), len(places)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    if a == b and k and not whole:
                        continue
                    part = places[a:b].tobytes()
                    out += [(other, k, other != name, name, len(own), part) for other in others]
                    held += len(part) * len(others)
                if held > 1 << 24:
                    yield _as_batch(out)
                    out, held = [], 0
            if out:
                yield _as_batch(out)

    def _as_batch(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.bool_(), pa.int64(), pa.int32(), pa.binary()))], ["leader", "fragment", "other", "class", "n", "places"])

    return work


def _common(differences: bool):
    """Count what each set shares with its leader in a fragment; the leader's own row comes first.

    Rows of one set follow each other, and only the first counts: its text may stand in several rows.
    With `differences`, the shingles that only one of the two has are kept as well, unless they
    are more than a third of the set.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, own, last = None, np.zeros(0, np.uint64), None
        for batch in batches:
            out = []
            for leader, fragment, other, name, n, part in zip(*(c.to_pylist() for c in batch.columns)):
                if last == (leader, fragment, name):
                    continue
                last = leader, fragment, name
                places = np.frombuffer(part, np.uint64)
                if not other:
                    key, own = (leader, fragment), places
                elif key == (leader, fragment):
                    same = np.isin(places, own, assume_unique=True)
                    common, differs = int(same.sum()), None
                    if differences and len(own) + len(places) - 2 * common <= n // 3:
                        # The mark of an added shingle is negative, so that these, the rarer ones, come first.
                        added = places[~same] >> np.uint64(1) | _TOP
                        differs = np.append(added, np.setdiff1d(own, places, True) >> np.uint64(1)).view(np.int64)
                    if common or differences:
                        out.append((leader, name, common, differs))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())))], ["a", "b", "common", "differs"])

    return work


def _linked_by_differences(led: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """The links (a, b) between sets of one leader that no link joins yet.

    led: sets b with their leader a, both sizes, what they share, whether that links them, and
    the sorted marks of their differences. Two sets x and y of the leader a share
    |a and x| + |a and y| - |a| shingles and as many as their differences have in common.
    Where one of them isn't linked with the leader, a link takes at least one common mark,
    and mostly so many that the rare, added shingles of both must meet.
    """
    open_leaders = led.where("differs is not null and not linked").select("a").distinct()
    members = (
        led.where("differs is not null").join(open_leaders, "a", "left_semi").join(roots.toDF("b", "root"), "b", "left")
        .select(F.col("a").alias("leader"), F.col("b").alias("class"), F.col("n_a").alias("n_leader"), F.col("n_b").alias("n"), "common", "linked", F.coalesce("root", "b").alias("root"), "differs")
    )
    members = frames.stage(members, "members")
    marks = members.select("*", F.size("differs").alias("size"), F.posexplode("differs").alias("at", "mark")).drop("differs")
    one = marks.where("not linked").select("leader", "mark", *[F.col(c).alias(f"{c}_1") for c in ("class", "n", "common", "linked", "root", "size", "at")])
    needed = f"({percent} * (n + n_1) + {99 + percent}) div {100 + percent} - common - common_1 + n_leader"
    pairs = one.join(marks, ["leader", "mark"]).where(
        f"root <> root_1 and (linked or class < class_1) and 100 * least(n, n_1) >= {percent} * greatest(n, n_1) and least(size - at, size_1 - at_1) >= {needed}"
    ).select("class", "class_1").distinct()
    own = members.select("class", "n", "common", "n_leader", "differs")
    other = own.drop("n_leader").toDF("class_1", "n_1", "common_1", "differs_1")
    return pairs.join(own, "class").join(other, "class_1").where(f"size(array_intersect(differs, differs_1)) >= {needed}").select(F.col("class").alias("a"), F.col("class_1").alias("b"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id): groups of documents linked by similar texts.

    Two documents link when their sets of `size`-word shingles have a Jaccard similarity
    of `percent` or more. component_id is the smallest id that links can reach, a
    document's own where it has none. A text without words is linked with nothing. Rows
    need an id; those without one come back with null as component. Repeated rows count as
    one document and come back as often as they are given. Only the key and text are read.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    scanned = frames.stage(frames.scan(rows, _classes(size), "doc_id long, class long, n long, shingle long"), "classes")
    top = scanned.where("shingle is not null").groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(FREQUENT).toArrow()
    order = Order(top["shingle"].to_numpy()[::-1].view(np.uint64).copy())
    classes = scanned.where("shingle is null").drop("shingle")
    nodes = classes.where("n > 0 and doc_id is not null").groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"))

    prefixes = frames.scan(rows.where("doc_id is not null").select("text"), _prefixes(size, percent, order), "place long, class long, n int")
    named = F.shiftright("place", 16)
    by_place = prefixes.repartition(named).sortWithinPartitions(named, "class")
    shared = frames.stage(frames.scan(by_place, _shared, "place long, class long, n int, at int, sharers int"), "shared_shingles")

    def compared(pairs: DataFrame, differences: bool = False) -> DataFrame:
        """The pairs of classes (a, b) with their sizes, what they share, and whether that links them."""
        asked = pairs.select(F.col("b").alias("class"), F.col("a").alias("partner")).unionAll(pairs.select(F.col("a").alias("class"), F.col("a").alias("partner")))
        few = frames.stage(asked.groupBy("class").agg(F.collect_set("partner").alias("partners")).join(nodes, "class").select("doc_id", "class", "partners"), "compared")
        cut = frames.scan(frames.join_few(rows, "doc_id", few).select("class", "text", "partners"), _fragments(size, order, differences), "leader long, fragment int, other boolean, class long, n int, places binary")
        counted = frames.scan(cut.repartition("leader", "fragment").sortWithinPartitions("leader", "fragment", "other", "class"), _common(differences), "a long, b long, common long, differs array<long>")
        found = [F.sum("common").alias("common")]
        if differences:
            found.append(F.when(F.count("differs") == F.count("*"), F.array_sort(F.flatten(F.collect_list("differs")))).alias("differs"))
        sizes = nodes.select(F.col("class"), F.col("n"))
        return (
            counted.groupBy("a", "b").agg(*found).join(sizes.toDF("a", "n_a"), "a").join(sizes.toDF("b", "n_b"), "b")
            .withColumn("linked", F.expr(f"100 * common >= {percent} * (n_a + n_b - common)"))
        )

    def linked(pairs: DataFrame) -> DataFrame:
        """The similar ones of the pairs of classes (a, b)."""
        return compared(pairs).where("linked").select("a", "b")

    # First, each set is compared with one other. Among copies with edits, the text that they
    # were made from shares its shingles with the most others; it leads the places where it stands.
    close = shared.groupBy("class").agg((F.sum("sharers") / F.first("n")).alias("close"))
    leads = shared.join(close, "class").groupBy("place").agg(F.max_by(F.struct(F.col("class").alias("leader"), F.col("n").alias("n_leader")), F.struct("close", "class")).alias("lead")).select("place", "lead.*")
    led = shared.join(leads, "place").where(f"leader <> class and 100 * least(n, n_leader) >= {percent} * greatest(n, n_leader)")
    led = led.groupBy("class", "leader").agg(F.count("*").alias("times"), F.first("n").alias("n")).where("times > n div 40")
    tried = frames.stage(led.groupBy(F.col("class").alias("b")).agg(F.max_by("leader", F.struct("times", "leader")).alias("a")).select("a", "b"), "pairs")
    led = frames.stage(compared(tried, differences=True), "led")
    links = led.where("linked").select("a", "b")
    links = frames.stage(links.unionAll(_linked_by_differences(led, components(links), percent)), "links")
    roots = components(links)

    # What may still link lies in different components. Of each place, the largest component
    # is compared with the rest but not with itself.
    settled = led.where("differs is not null").select(F.col("b").alias("class"), F.col("a").alias("leader"))
    # A class without links is its own root. That is filled in late, so that no shuffle carries its name twice.
    known = shared.drop("sharers").join(roots.toDF("class", "root"), "class", "left").join(settled, "class", "left")
    root = F.coalesce("root", "class")
    most = known.groupBy("place").agg(F.mode(root).alias("most"), F.min(root).alias("low"), F.max(root).alias("high")).where("low <> high").select("place", "most")
    known = frames.stage(known.join(most, "place").withColumn("root", root), "open_shingles")
    one = known.where("root <> most").select("place", *[F.col(c).alias(f"{c}_1") for c in ("class", "n", "at", "root", "leader")])
    # The more two similar sets must have in common, the earlier in both stand the first ones of it.
    spare = f"1 + least(n, n_1) div 20 - ({percent} * (n + n_1) + {99 + percent}) div {100 + percent}"
    pairs = one.join(known, "place").where(
        f"root <> root_1 and coalesce(leader <> leader_1, true) and (root = most or class < class_1) and 100 * least(n, n_1) >= {percent} * greatest(n, n_1) and at < n + {spare} and at_1 < n_1 + {spare}"
    )
    pairs = pairs.groupBy(F.least("class", "class_1").alias("a"), F.greatest("class", "class_1").alias("b")).agg(F.count("*").alias("times"), F.first(F.least("n", "n_1")).alias("n")).where("times > n div 20")
    done = tried.unionAll(tried.select(F.col("b").alias("a"), F.col("a").alias("b")))
    left = frames.stage(pairs.join(done, ["a", "b"], "left_anti").select("a", "b", "times"), "pairs")

    # Each set's most promising pair first: a link to one member of a group spares the tests with the others.
    either = left.select(F.explode(F.array("a", "b")).alias("class"), "a", "b", "times")
    best = frames.stage(either.groupBy("class").agg(F.max_by(F.struct("a", "b"), F.struct("times", "a", "b")).alias("pair")).select("pair.*").distinct(), "pairs")
    links = frames.stage(links.unionAll(linked(best)), "links")
    roots = frames.stage(components(links).toDF("class", "root"), "roots")
    apart = left.join(best, ["a", "b"], "left_anti")
    for side in ("a", "b"):
        apart = apart.join(roots.toDF(side, f"root_{side}"), side, "left")
    apart = apart.where("coalesce(root_a, a) <> coalesce(root_b, b)").select("a", "b")
    roots = components(links.unionAll(linked(frames.stage(apart, "pairs"))))

    placed = frames.stage(classes.join(roots.toDF("class", "root"), "class", "left").withColumn("root", F.coalesce("root", "class")), "placed")
    smallest = placed.where("n > 0").groupBy("root").agg(F.min("doc_id").alias("least_id"))
    return placed.join(smallest, "root", "left").select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.coalesce("least_id", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))
