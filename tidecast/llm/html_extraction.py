"""Main text of web pages, by comparing pages that are neighbours by URL.

Pages of a site share their furniture but not their articles. Within each host, pages are
lined up by URL path, each one is compared with its nearest neighbour line by line, and
lines that both have in the same order are deleted. The page's own marks then correct this:
what it marks as its article stays, since articles of one site share sentences too, and
what it marks as navigation, adverts and the like goes even where it differs from page to page.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructType

from tidecast.llm import frames

#: Elements that never hold an article's text.
FURNITURE = {"head", "nav", "footer", "aside", "form", "script", "style", "noscript", "template", "iframe", "svg", "canvas", "button", "select", "textarea", "dialog", "menu", "object"}
#: Elements whose text runs on in the line around them.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Words in a class, id or role that mark furniture.
_MARKED = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|sidebar|menu|nav\w*|breadcrumbs?|comments?|disqus|share|sharing|social|related|newsletter|subscribe|popup|modal|footer|masthead|complementary|contentinfo|search)(?:$|[\s_-])", re.I)


class _Lines(HTMLParser):
    """Collects a page's lines: text of a block, and whether it is furniture and in an article."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool, bool]] = []
        self.text: list[str] = []
        self.furniture: list = []  # name of the outermost such element and how deep its kind is nested
        self.article = 0

    def flush(self) -> None:
        if self.text:
            if line := " ".join("".join(self.text).split()):
                self.lines.append((line, bool(self.furniture), self.article > 0))
            self.text = []

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.flush()
        elif tag == "br":
            self.text.append(" ")
        if tag in EMPTY:
            return
        if self.furniture:
            self.furniture[1] += tag == self.furniture[0]
            return
        marks = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v) if attrs else ""
        hidden = attrs and any(k == "hidden" for k, _ in attrs)
        if tag in FURNITURE or (tag == "header" and not self.article) or hidden or (marks and tag not in ("body", "html", "main") and _MARKED.search(marks)):
            self.flush()
            self.furniture = [tag, 1]
        elif tag in ("article", "main"):
            self.article += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs) if tag in EMPTY else None

    def handle_endtag(self, tag):
        if tag not in INLINE or self.furniture and tag == self.furniture[0]:
            self.flush()
        if self.furniture:
            if tag == self.furniture[0]:
                self.furniture[1] -= 1
                if not self.furniture[1]:
                    self.furniture = []
        elif tag in ("article", "main"):
            self.article = max(0, self.article - 1)

    def handle_data(self, data):
        if not (self.furniture and self.furniture[0] in ("script", "style")):
            self.text.append(data)


def page_lines(html: str | None) -> list[tuple[str, bool, bool]]:
    """A page's lines in order, as (text, is furniture, is in an article)."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.lines


def common_lines(own: list, other: list) -> list[int]:
    """Places in `own` of a longest common subsequence of the two lists of lines."""
    where = defaultdict(list)
    for at, line in enumerate(other):
        where[line].append(at)
    places = {line: np.array(found) for line, found in where.items()}
    # ends[k]: the earliest place in `other` where k + 1 common lines can end; tails[k]: the step that found it.
    ends = np.full(min(len(own), len(other)) + 1, len(other))
    tails = np.full(len(ends), -1)
    steps: list[tuple[int, int]] = []  # place in `own`, step before
    for at, line in enumerate(own):
        if (there := places.get(line)) is None:
            continue
        k, first = np.unique(np.searchsorted(ends, there), return_index=True)
        sooner = there[first] < ends[k]
        k, there = k[sooner], there[first[sooner]]
        before = np.where(k > 0, tails[k - 1], -1).tolist()
        tails[k] = np.arange(len(steps), len(steps) + len(k))
        ends[k] = there
        steps += [(at, step) for step in before]
    out, length = [], int(np.searchsorted(ends, len(other)))
    step = tails[length - 1] if length else -1
    while step >= 0:
        at, step = steps[step]
        out.append(at)
    return out[::-1]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's lines without furniture, whether the page marks them as its article, and their hashes."""
    for batch in batches:
        lines, inside, hashes = [], [], []
        for html in batch.column("html"):
            found = [(line, marked) for line, furniture, marked in page_lines(html.as_py()) if not furniture]
            lines.append([line for line, _ in found])
            inside.append([marked for _, marked in found])
            hashes.append([int.from_bytes(blake2b(line.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True) for line, _ in found])
        yield pa.record_batch(
            [batch.column("row"), batch.column("host"), batch.column("path"), pa.array(lines, pa.list_(pa.string())), pa.array(inside, pa.list_(pa.bool_())), pa.array(hashes, pa.list_(pa.int64()))],
            ["row", "host", "path", "lines", "inside", "hashes"],
        )


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add `number`, counting the rows in the given order, without gathering them."""
    placed = frames.stage(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()), "sorted")
    sizes = sorted((r["part"], r["n"]) for r in placed.groupBy("part").agg(F.count("*").alias("n")).collect())  # one row for each partition
    before, total = [], 0
    for part, n in sizes:
        before.append((part, total - (part << 33)))
        total += n
    starts = rows.sparkSession.createDataFrame(before, "part int, shift long")
    return placed.join(F.broadcast(starts), "part").withColumn("number", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def own_lines(parsed: DataFrame) -> DataFrame:
    """Rows (number, own): for each line of a page, whether its nearest neighbour lacks it or the page marks it as its article.

    parsed: number, host, path, inside, hashes. Neighbours are on the same host and differ in the
    path; of the two on either side, the one with more of the path in common counts. A page
    all of whose lines the neighbour has is a copy of it, which tells nothing. Such a page has no
    row, nor has one whose marks alone say the same.
    """
    site = parsed.where("host is not null")
    first = _numbered(site.groupBy("host", "path").agg(F.min_by("hashes", "number").alias("hashes")), "host", "path")
    beside = [first.select((F.col("number") + step).alias("number"), F.struct("host", "path", "hashes").alias(name)) for name, step in (("before", 1), ("after", -1))]
    around = first.select("number", "host", "path").join(beside[0], "number", "left").join(beside[1], "number", "left").drop("number")

    @F.arrow_udf("array<boolean>")
    def lacking(host: pa.Array, path: pa.Array, inside: pa.Array, hashes: pa.Array, before: pa.Array, after: pa.Array) -> pa.Array:
        out = []
        for h, p, marked, own, *others in zip(*(c.to_pylist() for c in (host, path, inside, hashes, before, after))):
            near = [o for o in others if o and o["host"] == h]
            best = max(near, key=lambda o: next((k for k, (x, y) in enumerate(zip(o["path"], p)) if x != y), min(len(o["path"]), len(p))), default=None)
            shared = common_lines(own, best["hashes"]) if best else []
            lone = np.ones(len(own), bool)
            lone[shared] = False
            kept = (lone | np.array(marked, bool)).tolist()
            told = 0 < len(shared) < len(own) and kept != (marked if any(marked) else [True] * len(own))
            out.append(kept if told else None)
        return pa.array(out, pa.list_(pa.bool_()))

    compared = site.select("number", "host", "path", "inside", "hashes").join(around, ["host", "path"])
    return compared.select("number", lacking("host", "path", "inside", "hashes", "before", "after").alias("own")).where("own is not null")


def extract(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Replace the html of every page by `main_text`: its blocks of text, two line feeds between them.

    A null or empty page has an empty text. Pages without a URL, pages alone on their host and
    copies of their neighbour are cleaned by their own marks only. Repeated rows and ids are pages like others. A
    column that is already named `main_text` is replaced.
    """
    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in (html.lower(), "main_text")]
    address = F.lower(F.regexp_replace(F.col(f"`{url}`"), r"[?#].*$", ""))
    site = r"^(?:[a-z][a-z0-9+.-]*:)?//([^/]*)"
    rows = pages.select(
        F.struct(F.monotonically_increasing_id().alias("number"), F.struct(*kept).alias("page")).alias("row"), F.regexp_extract(address, site, 1).alias("host"),
        F.regexp_replace(F.regexp_replace(address, site, ""), r"(?:\.html?|/)+$", "").alias("path"), F.col(f"`{html}`").alias("html"),
    )
    schema = StructType([rows.schema["row"]]).add("host", "string").add("path", "string").add("lines", ArrayType(StringType())).add("inside", ArrayType(BooleanType())).add("hashes", ArrayType(LongType()))
    parsed = frames.stage(frames.scan(rows, _parse, schema), "parsed_pages").withColumn("number", F.col("row.number"))
    own = frames.stage(own_lines(parsed), "own_lines")
    joined = frames.left_join_few(parsed.select("number", "row", "lines", "inside"), "number", own)
    marks = F.when(F.exists("inside", lambda marked: marked), F.col("inside"))
    kept = F.coalesce("own", marks)
    left = F.when(kept.isNull(), F.col("lines")).otherwise(F.filter("lines", lambda _, at: F.get(kept, at)))
    return joined.select("row.page.*", F.array_join(left, "\n\n").alias("main_text"))
