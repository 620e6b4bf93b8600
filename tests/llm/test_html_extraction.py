"""Main texts of made-up pages with and without marks of their own, and of the pages table."""

from __future__ import annotations

import html
import random
import re

from pyspark.sql import functions as F

from tidecast.llm import html_extraction, jobs
from tidecast.sources.tables import table


def run(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, path string")
    done = html_extraction.extract(pages)
    assert done.columns == ["page_id", "url", "path", "main_text"]
    return {r.page_id: r.main_text for r in done.collect()}


def test_neighbours_delete_their_shared_lines(spark):
    """Pages whose markup says nothing: the site's lines go, the pages' own stay."""
    def page(body):
        return f"<div>Our site</div><div>Home | News</div><p>{body}</p><p>Second {body}</p><div>All rights reserved</div>"

    rows = [(i, f"http://a.example/news/{i}", page(f"text {i}"), "") for i in range(6)]
    rows += [(6, "http://a.example/news/5/#top", page("text 5"), ""), (7, "http://b.example/x", page("alone"), ""), (8, None, "<p>no url", ""), (None, "http://a.example/y", "<p>no id", ""), (9, "http://a.example/z", None, ""), (10, "http://a.example/zz", "", "")]
    got = run(spark, rows)
    for i in range(6):
        assert got[i] == f"text {i}\n\nSecond text {i}"
    assert got[6] == got[5] and got[7].startswith("Our site") and got[8] == "no url" and got[None] == "no id" and got[9] == got[10] == ""


def test_marks(spark):
    source = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li>Menu</ul></nav><div class="site ad"><div>Buy</div></div>
    <article><header><h1>Fish &amp; chips</h1></header><p>One  <b>two<br>three</b><p>Four&nbsp;5 &lt; 6<script>var t="</p>";</script><form>Name</form>
    <div id="comments"><p>First!</div></article><footer>&copy; me</footer>"""
    assert run(spark, [(1, "http://c.example/1", source, ""), (2, "http://c.example/2", source, "")]) == dict.fromkeys((1, 2), "Fish & chips\n\nOne two three\n\nFour 5 < 6")


def test_neighbours_are_compared_where_articles_are_marked(spark):
    """Shared lines around a marked article go, a page's own stay, and so does a sentence that articles share."""
    def page(n):
        return f"<div>Our site</div><div>Lead {n}</div><article><p>Text {n}<p>As we said before.</article><div>All rights reserved</div>"

    got = run(spark, [(n, f"http://f.example/{n}", page(n), "") for n in range(4)] + [(9, "http://g.example/alone", page(9), "")])
    assert got == {n: f"Lead {n}\n\nText {n}\n\nAs we said before." for n in range(4)} | {9: "Text 9\n\nAs we said before."}


def test_longest_common_lines():
    dice = random.Random(5)
    for _ in range(300):
        own, other = ([dice.choice("abcd") for _ in range(dice.randrange(12))] for _ in range(2))
        longest = [[0] * (len(other) + 1) for _ in range(len(own) + 1)]
        for i, x in enumerate(own):
            for j, y in enumerate(other):
                longest[i + 1][j + 1] = longest[i][j] + 1 if x == y else max(longest[i][j + 1], longest[i + 1][j])
        found = html_extraction.common_lines(own, other)
        rest = iter(other)
        assert len(found) == longest[-1][-1] and found == sorted(set(found)) and all(own[at] in rest for at in found)
    assert html_extraction.common_lines(list("abcde"), list("xacbe")) in ([0, 1, 4], [0, 2, 4])
    assert html_extraction.common_lines([], list("a")) == [] and html_extraction.common_lines(list("aab"), list("aaab")) == [0, 1, 2]


def test_copies_and_odd_columns(spark):
    """Copies side by side don't delete each other; rows of one id keep their own texts; a clashing column is replaced."""
    rows = [(1, "http://d.example/1", "<p>a<p>b", "x", 1), (1, "http://d.example/2", "<p>a<p>b", "y", 2), (1, "http://e.example/1", "<p>c", "z", 3), (1, "http://e.example/1", "<p>c", "z", 3)]
    done = html_extraction.extract(spark.createDataFrame(rows, "page_id int, url string, html string, main_text string, number int"))
    assert done.columns == ["page_id", "url", "number", "main_text"]
    assert sorted((r.number, r.main_text) for r in done.collect()) == [(1, "a\n\nb"), (2, "a\n\nb"), (3, "c"), (3, "c")]


def test_without_marks_neighbours_find_the_furniture(spark, sf001):
    """The pages table with every mark taken off and one site-wide menu and footer put around each page."""
    pages = table(spark, sf001, "pages")
    bare = F.regexp_replace(F.regexp_extract("html", r"(?s)<article>(.*)</article>", 1), r"(?s)<(script|form)\b.*?</\1>", "")
    framed = F.concat(F.lit("<div>Start</div><div>All topics</div>"), bare, F.lit("<div>Imprint and terms</div>"))
    got = html_extraction.extract(pages.select("page_id", F.concat(F.lit("http://one.example/"), "page_id").alias("url"), framed.alias("html"))).collect()
    assert len(got) == pages.count()
    assert not [r for r in got if {"Start", "All topics", "Imprint and terms"} & set(r.main_text.split("\n\n"))]


def test_empty_table(spark):
    assert run(spark, []) == {}


def test_whole_pages_table(spark, sf001):
    """Each page of the table marks its article; its headline and paragraphs are the text."""
    want = {}
    for r in table(spark, sf001, "pages").collect():
        article = re.search(r"<article>(.*)</article>", r.html, re.S)[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", " ", b)).split()) for b in re.split(r"</?(?:h1|p)>", article)]
        want[r.page_id] = "\n\n".join(b for b in blocks if b)
    got = {r.page_id: r.text for r in jobs.page_texts(spark, sf001).collect()}
    assert got == want
