"""Language-model scores: counts by hand, probabilities that sum to one, and a gain over counts alone."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tidecast.llm import jobs, lm_scoring
from tidecast.sources.tables import table


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def test_classes_have_probabilities_that_sum_to_one():
    model = lm_scoring.first_model(np.full(lm_scoring.OWN + lm_scoring.SHARED, 1 / (lm_scoring.OWN + lm_scoring.SHARED)))
    near, far, norm = lm_scoring.log_tables([m * 20 for m in model])
    for a, b in ((0, 1), (5, 1064), (1064, 1064)):
        assert abs((10.0 ** (near[a] + far[b] + norm[a, b])).sum() - 1) < 1e-3


def test_leaves_of_a_class_have_probabilities_that_sum_to_one():
    dice, leaves = np.random.default_rng(1), np.arange(8)
    size = lm_scoring.SHARED * len(leaves)
    vectors, odds = dice.normal(size=(size, lm_scoring.SIZE)), dice.normal(size=size)
    hidden = np.repeat(dice.normal(size=(1, lm_scoring.SIZE)), len(leaves), axis=0)
    for kind in (0, 63):
        assert abs((10.0 ** lm_scoring.leaf_chances(vectors, odds, hidden, leaves + kind * len(leaves))).sum() - 1) < 1e-6


def test_context_tells_which_of_the_rarer_words_follows(spark):
    # Made-up words; the two last ones are equally frequent, end alike and are rarer than 1100 others.
    many = " ".join(f"w{i} w{i}" for i in range(1100))
    training = spark.createDataFrame([(f"{many} left moonaa right sunnaa left x right x left x right x",)] * 100, "text string").coalesce(1)
    docs = spark.createDataFrame([(t,) for t in ("left moonaa", "left sunnaa", "right moonaa", "right sunnaa")], "text string").withColumn("name", F.col("text"))
    got = {r.name: r.lm.score for r in lm_scoring.score(docs, training).collect()}
    assert got["left moonaa"] > got["left sunnaa"] + 0.01
    assert got["right sunnaa"] > got["right moonaa"] + 0.01


def test_odd_rows(spark):
    rows = [(1, None, 7), (2, "", 7), (None, "a A b", 7), (3, "new\n", 7), (3, "new\n", 7), (4, "a " * 50000, 7)]
    docs = spark.createDataFrame([(*r, "mine") for r in rows], "doc_id long, text string, number int, lm string")
    got = lm_scoring.score(docs, docs.where("doc_id is null").select("text")).collect()
    by = {r.doc_id: r for r in got}
    assert len(got) == len(rows) and by[1].number == 7
    assert (by[1].lm.n_tokens, by[1].lm.n_known, by[1].lm.train_tokens) == (1, 1, 4)
    assert abs(by[None].lm.base_score - math.log10(2.1 * 1.1 * 1.1 * 2.1 / 4.4**4)) < 1e-9
    assert by[3].lm.n_known == 1 and by[4].lm.n_tokens == 50001
    empty = docs.where("false")
    assert lm_scoring.score(empty, empty.select("text")).count() == 0
    assert lm_scoring.score(docs, empty.select("text")).count() == len(rows)


def test_whole_documents_table(spark, sf001):
    texts = {r.doc_id: r.text for r in table(spark, sf001, "documents").collect()}
    seen = Counter()
    for i, text in texts.items():
        if zlib.crc32(str(i).encode()) % 10:
            seen.update(words_of(text))
    total, distinct = sum(seen.values()), len(seen)
    got = jobs.document_likelihoods(spark, sf001).collect()
    assert len(got) == len(texts)
    for r in got:
        words = words_of(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(seen[w] > 0 for w in words), total)
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert abs(r.base_score - base) < 1e-6 * abs(base) + 1e-6
        assert r.score <= 0
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
