"""Benchmark contamination, held against a scan for every window."""

from __future__ import annotations

import hashlib
import re

from tidecast.llm import decontamination, jobs
from tidecast.sources.tables import table


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_scan(docs, items, size=13):
    """{doc_id: (words, hit words, ids of items)} by the definition."""
    owners = {}
    for item_id, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - size + 1) if words else 0):
            owners.setdefault(tuple(words[i : i + size]), set()).add(item_id)
    out = {}
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for n in {len(w) for w in owners}:
            for i in range(len(words) - n + 1):
                if (own := owners.get(tuple(words[i : i + n]))) is not None:
                    hit |= set(range(i, i + n))
                    found |= own
        out[doc_id] = (len(words), len(hit), found)
    return out


def run(spark, docs, items):
    rows = spark.createDataFrame(docs, "doc_id long, text string, places int, phrase string")
    done = decontamination.mark_contaminated(rows, spark.createDataFrame(items, "item_id long, text string")).collect()
    return {r.doc_id: r.contamination for r in done}, len(done)


def test_built_documents(spark):
    """Made-up texts: exact, overlapping, repeated and broken passages, case and Greek letters."""
    passage = "Alpha beta, GAMMA delta; epsilon zeta eta theta iota kappa lambda mu nu xi omicron ΟΔΟΣ'Α pi rho"
    items = [(1, passage), (2, "one two"), (3, "the"), (4, None), (5, ""), (6, "ÉCOLE Kelvin K"), (7, passage)]
    texts = [passage, "x " * 30 + passage + " y " * 30, passage + " " + passage, passage.replace("delta", "other"), passage.upper(), "One, two! one three two", "the the cat", None, "", "école kelvin k", "ÉCOLE kelvin K", "word " * 20000 + passage, "delta " * 3, "delta", "delta x"]
    docs = [(i, t, 1, "p") for i, t in enumerate(texts)]
    got, n = run(spark, docs + [(None, passage, 1, "p")], items)
    assert n == len(docs) + 1
    for doc_id, want in by_scan([d[:2] for d in docs], items).items():
        c = got[doc_id]
        assert (c.n_words, c.n_hit, set(c.item_ids)) == want, texts[doc_id][:50]
        assert c.contaminated == (want[1] > 0 and 20 * want[1] >= want[0])
    assert got[3].n_near > 0 and got[None].n_hit == 0


def test_empty_tables(spark):
    assert run(spark, [], [(1, "a b")]) == ({}, 0)
    got, _ = run(spark, [(1, "a b", 1, "")], [])
    assert got[1].n_hit == 0 and not got[1].contaminated


def test_whole_documents_table(spark, sf001):
    docs = [(r.doc_id, r.text) for r in table(spark, sf001, "documents").collect()]
    want = by_scan(docs, [(r.item_id, r.text) for r in table(spark, sf001, "benchmark").collect()])
    got = jobs.benchmark_contamination(spark, sf001).collect()
    assert len(got) == len(docs) and any(r.contaminated for r in got)
    for r in got:
        n, hit, found = want[r.doc_id]
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (n, hit, len(found), digest)
