"""Quality rules whose thresholds follow the data.

Each document is measured once. Mergeable quantile summaries of every measure, kept per
language and source, tell what is usual there, and a document far outside of it is
rejected. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm import frames

_SPACE = r"[\x20\x09-\x0D]+"
#: What is judged: an expression over the measures, and how far beyond the usual range a value
#: may always go. That margin matters only where nearly all documents of a group are alike.
RATIOS = {
    "word_length": ("word_chars / n_words", 2.0),
    "symbol_share": ("n_symbols / word_chars", 0.05),
    "repeated_lines": ("n_dup_lines / n_lines", 0.5),
    "repeated_words": ("n_repeat_words / n_words", 0.4),
}


def _bind(value: Column, use) -> Column:
    """`use(value)` with the value computed once, however often `use` names it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of three words that occur twice or more."""

    def of_windows(names: Column) -> Column:
        # A window's number replaces the low bits of its hash; sorted, equal windows stand together.
        bits = F.length(F.bin(F.size(names)))
        low = F.pow(F.lit(2), bits).cast("long") - 1
        keyed = F.sort_array(F.transform(names, lambda h, i: h.bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long"))))
        return _bind(F.struct(keyed.alias("keys"), low.alias("low"), names.alias("names")), twins)

    def twins(s: Column) -> Column:
        def name(i: Column) -> Column:
            return F.get(s["names"], F.get(s["keys"], i).bitwiseAND(s["low"]).cast("int"))

        again = F.filter(s["keys"], lambda k, i: F.coalesce(name(i) == name(i + 1), F.lit(False)) | F.coalesce((i > 0) & (name(i) == name(i - 1)), F.lit(False)))
        places = F.sort_array(F.transform(again, lambda k: k.bitwiseAND(s["low"])))
        # Each window adds its three words but for those that the next one covers too.
        return _bind(places, lambda p: F.aggregate(F.transform(p, lambda at, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(p, i + 1) - at, F.lit(3).cast("long")))), F.lit(0).cast("long"), lambda a, b: a + b))

    three = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    # Few texts repeat a window at all; only those are looked at closely.
    none = F.lit(0).cast("long")
    return _bind(three, lambda names: F.when(F.size(F.array_distinct(names)) < F.size(names), of_windows(names)).otherwise(none))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the struct `measures` to every row: n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words.

    Words are runs of other characters than ASCII white space; lines count if they hold a
    word, and a duplicate equals an earlier line. A null text has none of anything. A column
    that is already named `measures` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))

    def count(words: Column) -> Column:
        lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            _bind(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("twice"))).alias("lines"),
            _repeated_words(words).alias("n_repeat_words"),
        )

    found = _bind(F.array_remove(F.split(body, _SPACE), ""), count)
    rows = docs.withColumn("measures", found)
    m = F.col("measures")
    return rows.withColumn("measures", F.struct(m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"), m["n_symbols"].alias("n_symbols"), m["lines"]["n"].alias("n_lines"), m["lines"]["twice"].alias("n_dup_lines"), m["n_repeat_words"].alias("n_repeat_words")))


def judge(measured: DataFrame, lang: str = "lang", source: str = "source", least: int = 200, reach: float = 4.0, accuracy: int = 1000) -> DataFrame:
    """Add the struct `verdict` (base_failed, kept, reasons) to measured rows.

    A row fails the base rules with under 50 words or with more than half of its words in
    repeated windows. Of the others, one is rejected if a ratio lies more than `reach`
    times the distance between the quartiles beyond them, and a small margin. The quartiles
    are those of its language and source, of its language where these have under `least`
    rows, or else of all rows. Null languages and sources are groups like others.
    Repeated rows are judged alike. A column that is already named `verdict` is replaced.
    """
    n, twice = F.col("measures.n_words"), F.col("measures.n_repeat_words")
    base_failed = (n < 50) | (100 * twice > 50 * n)
    rows = measured.select(F.struct(*frames.others(measured, "verdict")).alias("row"), F.coalesce(F.col(lang), F.lit("\0")).alias("lang"), F.coalesce(F.col(source), F.lit("\0")).alias("source"), F.col("measures"), base_failed.alias("base_failed"))
    ratios = {name: F.expr("coalesce(try_divide({}, {}), 0D)".format(*(f"measures.{p}" for p in expression.split(" / ")))) for name, (expression, _) in RATIOS.items()}
    rows = rows.withColumns(ratios)
    summaries = [F.percentile_approx(name, [0.25, 0.5, 0.75], accuracy).alias(name) for name in RATIOS]
    good = rows.where(~F.col("base_failed"))
    usual = good.groupingSets([["lang", "source"], ["lang"], []], "lang", "source").agg(F.count("*").alias("n"), F.grouping_id().alias("level"), *summaries)
    usual = frames.stage(usual.where(f"level = 3 or n >= {least}"), "usual_ratios")
    narrow, wide, whole = (usual.where(F.col("level") == level).select(*keys, F.struct(*RATIOS).alias(name)) for level, keys, name in ((0, ["lang", "source"], "narrow"), (1, ["lang"], "wide"), (3, [], "whole")))
    first = whole.first()
    compared = rows.join(narrow, ["lang", "source"], "left").join(wide, ["lang"], "left")
    fallback = F.struct(*[F.array(*[F.lit(v) for v in (first["whole"][name] if first and first["whole"][name] else [0.0] * 3)]).alias(name) for name in RATIOS])
    compared = compared.withColumn("range", F.coalesce("narrow", "wide", fallback))
    far = []
    for name, (_, margin) in RATIOS.items():
        q = F.col(f"range.{name}")
        slack = reach * (q[2] - q[0]) + margin
        outside = F.col(name) > q[2] + slack
        if name == "word_length":
            outside = outside | (F.col(name) < q[0] - slack)
        far.append(F.when(outside, F.lit(name)))
    reasons = F.array_compact(F.array(F.when(F.col("base_failed"), F.lit("base")), *far))
    return compared.select("row.*", F.struct("base_failed", (F.size(reasons) == 0).alias("kept"), reasons.alias("reasons")).alias("verdict"))
