"""Languages of texts that the fit hasn't seen, odd rows, and scores that mean what they say."""

from __future__ import annotations

from tidecast.llm import jobs, language_id
from tidecast.sources.tables import table


def test_held_out_documents(spark, sf001):
    known = {r.doc_id: r.lang for r in table(spark, sf001, "documents").select("doc_id", "lang").collect()}
    got = jobs.document_languages(spark, sf001).collect()
    assert len(got) == len(known)
    held = [r for r in got if r.held_out and known[r.doc_id] and r.lang_pred != "und"]
    right = sum(r.lang_pred == known[r.doc_id] for r in held) / len(held)
    assert right > 0.97
    assert abs(sum(r.score for r in held) / len(held) - right) < 0.05


def test_odd_rows(spark):
    # Made-up labelled texts.
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "en"), ("x", None)] * 20, "text string, lang string")
    rows = [(1, None), (2, ""), (3, "12 + 3"), (4, "the dog " * 20000), (5, "die Katze"), (5, "die Katze"), (None, "the cat")]
    docs = spark.createDataFrame([(*r, "mine") for r in rows], "doc_id long, text string, language string")
    done = language_id.identify(docs, labelled)
    assert done.columns == docs.columns
    got = [(r.doc_id, r.language.lang_pred) for r in done.collect()]
    assert sorted(got, key=str) == sorted([(1, "und"), (2, "und"), (3, "und"), (4, "en"), (5, "de"), (5, "de"), (None, "en")], key=str)
    assert {r.language.lang_pred for r in language_id.identify(docs, labelled.where("false")).collect()} == {"und"}
    assert language_id.identify(docs.where("false"), labelled).count() == 0
