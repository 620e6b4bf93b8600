"""Removal of repeated word runs, held against a dictionary of all windows."""

from __future__ import annotations

import hashlib
import random
import re

from tidecast.llm import jobs, substring_dedup
from tidecast.sources.tables import table


def by_dictionary(rows, size=20):
    """{doc_id: (words, removed, kept words)} by the definition."""
    seen, out = {}, {}
    for doc_id, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for i in range(len(words) - size + 1):
            window = tuple(words[i : i + size])
            if seen.setdefault(window, (doc_id, i)) != (doc_id, i):
                gone[i : i + size] = [True] * size
        out[doc_id] = (len(words), sum(gone), [w for w, g in zip(words, gone) if not g])
    return out


def run(spark, rows, size=20):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return [(r.doc_id, r.deduped.n_words, r.deduped.n_removed, r.deduped.kept_text) for r in substring_dedup.remove_repeats(docs, size=size).collect()]


def test_small_alphabets_match_the_definition(spark):
    """Few different words make runs, periods and repeats of every kind."""
    dice = random.Random(5)
    for letters, size in (("ab", 20), ("a", 20), ("abcdefgh", 6)):
        rows = [(i, dice.choice([" ", "\n"]).join(dice.choice(letters) for _ in range(dice.choice([0, 5, 19, 20, 21, 60, 200])))) for i in range(60)]
        rows += [(100 + i, rows[dice.randrange(60)][1] + " x " + rows[dice.randrange(60)][1]) for i in range(30)]
        want = by_dictionary(rows, size)
        got = run(spark, rows, size)
        assert len(got) == len(rows)
        for doc_id, n, removed, text in got:
            assert (n, removed, text.split()) == want[doc_id]


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(30000))
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, long), (5, "start " + long), (None, long), (7, "é " * 50), (9, "same " * 3), (9, "same " * 3)]
    got = run(spark, rows)
    assert len(got) == len(rows)
    by = {r[0]: r for r in got}
    assert by[1] == (1, 0, 0, "") and by[3] == (3, 0, 0, " \n\t")
    assert by[4][2] == 0 and by[5][2:] == (30000, "start ")
    assert by[None][2:] == (0, long)
    assert by[9][2] == 0 and by[7][2:] == (49, "é ")


def test_empty_table_and_other_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, kept_text string, n int, start int")
    done = substring_dedup.remove_repeats(docs)
    assert done.columns == [*docs.columns, "deduped"] and done.count() == 0


def test_whole_documents_table(spark, sf001):
    docs = [(r.doc_id, r.text) for r in table(spark, sf001, "documents").collect()]
    want = by_dictionary(docs)
    got = jobs.substring_dedup_digest(spark, sf001).collect()
    assert len(got) == len(docs)
    for r in got:
        n, removed, kept = want[r.doc_id]
        assert (r.n_words, r.n_removed, r.kept_sha256) == (n, removed, hashlib.sha256(" ".join(kept).encode()).hexdigest())
