"""Benchmark passages in training texts, found through a positional inverted index.

A benchmark item is cut into phrases. For each phrase the corpus tells which of its terms
are rarest, and only such terms get postings (document, position). Postings of a phrase's
two rarest terms, each moved back by the term's place in the phrase, meet where the phrase
may start; there the text itself is compared. Everything is a DataFrame expression.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidecast.llm import frames

_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Up to so many terms go to every task; more are joined by a shuffle.
FEW_TERMS = 50_000


def exact_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and other than ASCII characters, with A-Z lower-cased.

    The first and last may be empty strings, where the text has other characters there.
    """
    return F.split(F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase), _BREAKS)


def index_words(text: Column) -> Column:
    """The same words in the cheaper full lower case, in which equal words stay equal."""
    return F.split(F.replace(F.lower(F.coalesce(text, F.lit(""))), F.lit("ς"), F.lit("σ")), _BREAKS)


def count_words(words: Column) -> Column:
    """How many of the words aren't empty."""
    last = (F.size(words) > 1) & (F.element_at(words, -1) == "")
    return F.size(words).cast("long") - (F.get(words, F.lit(0)) == "").cast("long") - last.cast("long")


def _among(rows: DataFrame, terms: DataFrame) -> DataFrame:
    """Rows joined with a staged table of terms, which is broadcast if it is small."""
    return rows.join(F.broadcast(terms) if terms.count() <= FEW_TERMS else terms, "term")


def phrases_of(items: DataFrame, size: int) -> DataFrame:
    """Rows (item_id, phrase): all windows of `size` words, or the whole of a shorter item, as words joined by spaces."""
    words = items.toDF("item_id", "text").select("item_id", F.array_remove(exact_words(F.col("text")), "").alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return words.select("item_id", F.explode(F.transform(starts, lambda i: F.array_join(F.slice("words", i, size), " "))).alias("phrase")).distinct()


def term_lists(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Rows (doc_id, n_words, terms): the distinct terms of each document, as far as `terms` has them."""
    words = index_words(F.col("text"))
    # A longer list of terms isn't sent to the tasks; the joins that follow sort them out.
    known = [r[0] for r in terms.collect()] if terms.count() <= FEW_TERMS else None
    held = F.array_distinct(words if known is None else F.filter(words, lambda w: w.isin(known)))
    return docs.where("doc_id is not null").select("doc_id", count_words(words).alias("n_words"), held.alias("terms"))


def find_phrases(docs: DataFrame, lists: DataFrame, terms: DataFrame, slack: int = 2) -> DataFrame:
    """Rows (doc_id, text, places): where phrases may start, as structs (phrase, start).

    docs: doc_id, text; lists: their staged term lists; terms: (phrase, offset, term). A place
    is given where the two rarest terms of the phrase stand as far from each other as in
    the phrase, or up to `slack` words nearer or farther.
    """
    wanted = frames.stage(terms.select("term").distinct(), "terms")
    held = lists.select("doc_id", F.explode("terms").alias("term"))
    counts = _among(held, wanted).groupBy("term").agg(F.count("*").alias("n"))
    # A phrase with a term that no document has can't occur.
    ranked = terms.join(counts, "term", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    own = Window.partitionBy("phrase")
    ranked = ranked.withColumn("rank", F.row_number().over(own.orderBy("n", "offset"))).withColumn("least", F.min("n").over(own)).withColumn("length", F.count("*").over(own))
    rare = frames.stage(ranked.where("rank <= 2 and least > 0").select("phrase", "offset", "term", "rank", "length"), "rare_terms")
    rare_terms = frames.stage(rare.select("term").distinct(), "terms")
    # Only documents with both rare terms of a phrase are read again.
    having = _among(held, rare_terms).join(rare, "term").groupBy("doc_id", "phrase").agg(F.countDistinct("rank").alias("n"), F.first("length").alias("length"))
    holders = frames.stage(having.where("n = least(length, 2)").select("doc_id").distinct(), "holders")
    texts = frames.stage(frames.join_few(docs, "doc_id", holders).dropDuplicates(["doc_id"]), "holders")
    postings = frames.stage(_among(texts.select("doc_id", F.posexplode(index_words(F.col("text"))).alias("position", "term")), rare_terms), "postings")
    starts = postings.join(rare, "term").select("doc_id", "phrase", "rank", "length", (F.col("position") - F.col("offset")).alias("start")).where("start >= 0")
    first, second = starts.where("rank = 1"), starts.where("rank = 2")
    near = second.select("doc_id", "phrase", F.explode(F.sequence(F.col("start") - slack, F.col("start") + slack)).alias("start"))
    met = first.where("length > 1").join(near, ["doc_id", "phrase", "start"], "left_semi").unionByName(first.where("length = 1"))
    places = met.groupBy("doc_id").agg(F.collect_set(F.struct("phrase", "start")).alias("places"))
    return texts.join(places, "doc_id")


def _covered(matches: Column) -> Column:
    """How many words the matches, sorted by start, cover together."""
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))

    def add(have: Column, m: Column) -> Column:
        end = m["start"] + F.size(F.split(m["phrase"], " "))
        return F.struct((have["n"] + F.greatest(end - F.greatest(m["start"], have["reach"]), F.lit(0))).alias("n"), F.greatest(end, have["reach"]).alias("reach"))

    return F.aggregate(matches, zero, add, lambda have: have["n"])


def mark_contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", size: int = 13, one_in: int = 20) -> DataFrame:
    """Add the struct `contamination` (n_words, n_hit, item_ids, n_near, contaminated) to every row.

    items: an id and a text. n_hit counts the words inside exact occurrences of an item's
    windows of `size` words; a document is contaminated if they are at least one word
    `one_in`. n_near counts places where a window's rarest terms stand as in the window but
    other words differ. Rows without an id aren't searched; a null text has no words.
    Of rows with one id, one text counts for all. A column that is already named
    `contamination` is replaced.
    """
    phrases = frames.stage(phrases_of(items, size), "phrases")
    lowered = F.transform(F.split("phrase", " "), lambda w: F.replace(F.lower(w), F.lit("ς"), F.lit("σ")))
    terms = frames.stage(phrases.select("phrase").distinct().select("phrase", F.posexplode(lowered).alias("offset", "term")), "phrase_terms")
    texts = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    lists = frames.stage(term_lists(texts, terms.select("term").distinct()), "term_lists")

    def compare(words: Column) -> Column:
        same = F.filter("places", lambda p: F.array_join(F.slice(words, p["start"] + 1, F.size(F.split(p["phrase"], " "))), " ") == p["phrase"])
        return F.array_sort(F.transform(same, lambda p: F.struct(p["start"].alias("start"), p["phrase"].alias("phrase"))))

    compared = find_phrases(texts, lists, terms).select("doc_id", F.size("places").alias("n_places"), F.transform(F.array(exact_words(F.col("text"))), compare)[0].alias("matches"))
    compared = frames.stage(compared.select("doc_id", (F.col("n_places") - F.size("matches")).alias("n_near"), _covered(F.col("matches")).alias("n_hit"), F.array_distinct("matches.phrase").alias("phrases")), "matches")
    of_items = compared.select("doc_id", F.explode("phrases").alias("phrase")).join(phrases, "phrase").groupBy("doc_id").agg(F.collect_set("item_id").alias("item_ids"))
    hits = compared.drop("phrases").join(of_items, "doc_id", "left")

    id_, own, found = (frames.free_name(docs, name) for name in ("_id", "_own", "_found"))
    item_id = dict(phrases.dtypes)["item_id"]
    counted = lists.groupBy("doc_id").agg(F.first("n_words").alias("n_words")).join(hits, "doc_id", "left").select(F.col("doc_id").alias(id_), F.struct("n_words", "n_hit", "item_ids", "n_near").alias(found))
    rows = docs.withColumn(id_, F.col(key).cast("long")).withColumn(own, F.when(F.col(id_).isNull(), count_words(index_words(F.col(text)))))
    n_words, n_hit = F.coalesce(f"{found}.n_words", own), F.coalesce(f"{found}.n_hit", F.lit(0)).cast("long")
    contamination = F.struct(
        n_words.alias("n_words"), n_hit.alias("n_hit"), F.coalesce(f"{found}.item_ids", F.array().cast(f"array<{item_id}>")).alias("item_ids"),
        F.coalesce(f"{found}.n_near", F.lit(0)).cast("long").alias("n_near"), ((n_hit > 0) & (one_in * n_hit >= n_words)).alias("contaminated"),
    )
    return rows.join(counted, id_, "left").select(*frames.others(docs, "contamination"), contamination.alias("contamination"))
