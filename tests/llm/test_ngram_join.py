"""Near-duplicate groups, held against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from tidecast.llm import jobs, ngram_join
from tidecast.sources.tables import table


def by_all_pairs(rows, size, percent):
    """{doc_id: (number of shingles, smallest reachable id)} by the definition."""
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(sets, key=lambda d: len(sets[d]))
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if 100 * len(sets[a]) < percent * len(sets[b]):
                break
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: (len(sets[d]), find(d)) for d in sets}


def test_edited_copies_match_all_pairs(spark):
    """Copies with more and more edits, on the border of the similarity, and sets of equal size."""
    dice = random.Random(3)
    rows = []
    for _ in range(12):
        base = [f"w{dice.randrange(300)}" for _ in range(dice.choice([3, 12, 40, 150]))]
        for _ in range(12):
            base = list(base)
            for _ in range(dice.randrange(3)):
                base[dice.randrange(len(base))] = f"W{dice.randrange(300)}"
            rows.append((len(rows) * 7 % 1000, " ".join(base[: dice.choice([len(base), len(base) - 1])])))
    for size, percent in ((3, 90), (5, 80), (1, 70)):
        got = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size=size, percent=percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == by_all_pairs(rows, size, percent)
        assert len(got) == len(rows)


def test_repeated_rows_add_no_links(spark):
    """Two texts that share 58 of 98 shingles aren't similar, however often their rows repeat."""
    same = [f"w{i}" for i in range(60)]
    rows = [(1, " ".join(same + [f"a{i}" for i in range(20)])), (2, " ".join(same + [f"b{i}" for i in range(20)])), (3, " ".join(same + ["a0"])), (3, "other words under the same id")]
    got = ngram_join.near_duplicates(spark.createDataFrame(rows * 2, "doc_id long, text string"), size=3, percent=80).collect()
    assert len(got) == 8 and {r.component_id for r in got if r.doc_id < 3} == {1, 2}


def test_odd_rows(spark):
    rows = [(5, None), (3, ""), (4, " \n"), (9, "one two"), (8, "One TWO"), (7, "one"), (6, "x " * 40000), (2, "x x x x"), (None, "one two"), (8, "One TWO")]
    got = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size=3, percent=90).collect()
    assert len(got) == len(rows)
    by = {r.doc_id: (r.n_shingles, r.component_id) for r in got}
    assert by[5] == (0, 5) and by[3] == (0, 3) and by[4] == (0, 4)
    assert by[9] == by[8] == (1, 8) and by[7] == (1, 7) and by[6] == by[2] == (1, 2)


def test_empty_table(spark):
    assert ngram_join.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_whole_documents_table(spark, sf001):
    docs = [(r.doc_id, r.text) for r in table(spark, sf001, "documents").collect()]
    got = jobs.near_duplicate_groups(spark, sf001).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == by_all_pairs(docs, 3, 90)


def test_large_group_at_the_border(spark):
    """Many copies of one text, each edited until it is just similar to it or just not."""
    dice = random.Random(11)
    base = [f"w{i}" for i in range(110)]
    rows = []
    for _ in range(150):
        copy = list(base)
        for _ in range(dice.choice([1, 2, 2, 3])):
            copy[dice.randrange(0, 110, 9)] = f"x{dice.randrange(3)}"
        if dice.random() < 0.3:
            del copy[dice.randrange(100) : dice.randrange(100, 110)]
        rows.append((len(rows), " ".join(copy)))
    for size, percent in ((3, 90), (5, 80)):
        got = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size=size, percent=percent).collect()
        want = by_all_pairs(rows, size, percent)
        assert len({c for _, c in want.values()}) > 1
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want


def test_open_shingles_hold_only_what_pairs_need(spark, monkeypatch):
    """Most of the disk space goes to the shingles of open groups, so a column that no pair needs is left behind."""
    columns, stage = {}, ngram_join.frames.stage
    monkeypatch.setattr(ngram_join.frames, "stage", lambda df, name: columns.setdefault(name, df.columns) and stage(df, name))
    ngram_join.near_duplicates(spark.createDataFrame([(1, "a b c d e f"), (2, "a b c x y z")], "doc_id long, text string"), size=3)
    assert sorted(columns["open_shingles"]) == ["at", "class", "leader", "most", "n", "place", "root"]
