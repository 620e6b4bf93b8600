"""Quality measures, held against plain Python, and verdicts on built groups."""

from __future__ import annotations

import random
import re
from collections import Counter

from tidecast.llm import jobs, quality_rules
from tidecast.sources.tables import table


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    threes = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(threes)
    covered = {i + k for i, t in enumerate(threes) if times[t] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))


FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_measures_match_plain_python(spark):
    dice = random.Random(2)
    texts = [None, "", " \n\t", "a", "a b", "a a a a", "é👍 x\n\né👍 x\n", "x\r\nx\r\n", "a b c " * 9000]
    texts += ["".join(dice.choice(["ab", "c", "d#", " ", " ", "\n", "ü", " ", "<|>"]) for _ in range(dice.randrange(300))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in quality_rules.measure(docs).collect():
        assert tuple(r.measures[f] for f in FIELDS) == by_hand(texts[r.doc_id]), texts[r.doc_id]


def test_thresholds_follow_the_group(spark):
    """A share of symbols that is usual in one source is far out in another."""
    dice = random.Random(4)

    def text(symbols):
        return " ".join(f"w{dice.randrange(10**6)}" + "%" * symbols for _ in range(80))

    rows = [(i, text(0), "en", "prose", 1) for i in range(300)] + [(300 + i, text(3), "en", "tables", 1) for i in range(300)]
    rows += [(600, text(3), "en", "prose", 1), (601, "short", None, None, 1), (602, None, "en", None, 1), (603, text(0), None, "new", 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string, kept int")
    done = {r.doc_id: r for r in quality_rules.judge(quality_rules.measure(docs)).collect()}
    assert len(done) == len(rows)
    assert {i for i, r in done.items() if not r.verdict.kept} == {600, 601, 602}
    assert "symbol_share" in done[600].verdict.reasons and not done[600].verdict.base_failed and done[601].verdict.base_failed


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id int, text string, lang string, source string")
    assert quality_rules.judge(quality_rules.measure(docs)).count() == 0


def test_whole_documents_table(spark, sf001):
    texts = {r.doc_id: r.text for r in table(spark, sf001, "documents").collect()}
    got = jobs.document_quality(spark, sf001).collect()
    assert len(got) == len(texts)
    for r in got:
        want = by_hand(texts[r.doc_id])
        assert tuple(r[f] for f in FIELDS) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)
