"""Toxicity scores: probabilities by the labels' own shares."""

from __future__ import annotations

import os

from tidecast.llm import jobs, toxicity
from tidecast.sources.tables import table


def test_sampling_leaves_the_share_of_toxic_texts(spark):
    # Made-up texts that tell nothing about their label: each one's chance is the share of ones.
    docs = spark.range(4000).selectExpr("id as doc_id", "'some plain words' as text")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 20 = 0 as int) as toxic")
    scores = [r.toxicity for r in toxicity.score(docs, labels, rows_per_label=100).collect()]
    assert len(scores) == 4000
    assert 0.03 < min(scores) <= max(scores) < 0.08


def test_held_out_documents(spark, sf001):
    sf01 = os.path.join(os.path.dirname(sf001), "sf0.1")  # the smaller tables have too few labels
    known = {r.doc_id: r.toxic for r in table(spark, sf01, "labels").collect()}
    got = jobs.document_toxicity(spark, sf01).collect()
    assert len(got) == table(spark, sf01, "documents").count()
    held = [(r.predicted, known[r.doc_id]) for r in got if r.held_out and known.get(r.doc_id) is not None]
    assert sum(a == b for a, b in held) > 0.97 * len(held)


def test_pairs_of_words_and_odd_rows(spark):
    # Made-up labels: only both words together count, so no sum of single weights can tell.
    texts = {"red stone": 1, "red water": 0, "blue stone": 0, "blue water": 1}
    rows = [(i, t) for i, t in enumerate(list(texts) * 100)]
    labels = spark.createDataFrame([(i, texts[t]) for i, t in rows] + [(None, 1), (3, None)], "doc_id long, toxic int")
    odd = [(1000, None), (1001, ""), (1002, "red stone " * 20000), (None, "red stone"), (1002, "red stone")]
    docs = spark.createDataFrame([(*r, "mine") for r in rows + odd], "doc_id long, text string, toxicity string")
    done = toxicity.score(docs, labels)
    assert done.columns == docs.columns
    got = done.collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r.toxicity <= 1 for r in got)
    assert all((r.toxicity > 0.5) == bool(texts[r.text]) for r in got if r.text in texts)
    assert len({r.toxicity for r in got if not r.text}) == 1
    assert toxicity.score(docs.where("false"), labels).count() == 0
