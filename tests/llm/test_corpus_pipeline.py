"""The corpus pipeline's stages, each on rows made for it, with columns named like the operators' own."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from tidecast.sources.tables import table

CLASHING = ["measures", "verdict", "deduped", "contamination", "_id", "_runs", "doc", "row"]


def prose(seed, n=120):
    dice = random.Random(seed)
    return " ".join(f"w{dice.randrange(10**6)}" for _ in range(n))


def run(spark, folder, stage, rows):
    """{doc_id: texts} after a stage, whose other columns must come back as they were."""
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.withColumns({c: F.lit(f"my {c}") for c in CLASHING})
    done = stage(spark, docs, folder)
    assert done.columns == docs.columns and stage(spark, docs.where("false"), folder).count() == 0
    out = {}
    for r in done.collect():
        assert [r[c] for c in CLASHING] == [f"my {c}" for c in CLASHING]
        assert r.n_chars == len(r.text or "")
        out.setdefault(r.doc_id, []).append(r.text)
    return out


def test_quality_rules(spark, sf0001):
    rows = [(i, prose(i)) for i in range(40)] + [(50, "short"), (51, None), (52, ""), (53, "again and again " * 9000), (None, prose(99)), (1, prose(1))]
    got = run(spark, sf0001, pipeline.keep_good, rows)
    assert set(got) == {*range(40), None} and len(got[1]) == 2


def test_near_copies(spark, sf0001):
    rows = [(7, prose(1)), (3, prose(1) + " more"), (9, prose(2)), (9, prose(2)), (None, prose(1)), (4, None), (5, "")]
    got = run(spark, sf0001, pipeline.keep_one_of_near_copies, rows)
    assert got == {3: [prose(1) + " more"], 9: [prose(2)], None: [prose(1)], 4: [None], 5: [""]}


def test_repeated_passages(spark, sf0001):
    rows = [(1, f"{prose(1)} {prose(5, 60)}"), (2, f"{prose(5, 60)} {prose(2)}"), (3, None), (4, "")]
    got = run(spark, sf0001, pipeline.cut_repeats, rows)
    assert got[1] == [rows[0][1]] and got[2][0].split() == prose(2).split() and got[3][0] in (None, "") and got[4] == [""]


def test_contaminated_documents(spark, sf0001):
    item = max((r.text or "" for r in table(spark, sf0001, "benchmark").collect()), key=len)
    got = run(spark, sf0001, pipeline.drop_contaminated, [(1, item), (2, prose(2)), (3, None), (4, ""), (None, prose(4))])
    assert set(got) == {2, 3, 4, None}


@pytest.mark.parametrize("kept", [True, False])
def test_encode(spark, sf0001, kept):
    docs = table(spark, sf0001, "documents").where(F.lit(kept))
    got = pipeline.encode(spark, docs, sf0001).where("decoded_sha256 is not null and octet_length(ids) = 4 * n_tokens")
    texts = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("decoded_sha256"))
    assert got.join(texts, ["doc_id", "decoded_sha256"]).count() == docs.count()
