"""Whole jobs over the text tables of a folder: each applies one operator to every row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm import byte_bpe, decontamination, frames, html_extraction, language_id, lm_scoring, ngram_join, quality_rules, substring_dedup, token_alignment, token_counts, toxicity
from tidecast.sources.tables import table


def substring_dedup_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words repeated passages cost it, and a digest of the rest."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    done = substring_dedup.remove_repeats(docs).select("doc_id", "deduped.*")
    spaced = F.trim(F.regexp_replace("kept_text", r"[\x20\x09-\x0D]+", " "))
    return done.select("doc_id", "n_words", "n_removed", F.sha2(spaced, 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the group of near copies it belongs to, at a similarity of 0.9 of three-word shingles."""
    return ngram_join.near_duplicates(table(spark, folder, "documents"), size=3, percent=90)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of the labelled ones is held out of the fit."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = frames.remainder("doc_id", 4) == 2
    done = language_id.identify(docs.select("doc_id", "text"), docs.where(~held_out).select("text", "lang"))
    return done.select("doc_id", held_out.alias("held_out"), "language.*")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a quarter of the labelled ones is held out of the fit."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = frames.remainder("doc_id", 4) == 2
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    done = toxicity.score(docs, labels)
    return done.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, folder: str, rank_path: str | None = None) -> DataFrame:
    """Number and digest of every document's byte-level BPE tokens, and a digest of what they decode to."""
    rank_path = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = table(spark, folder, "documents")
    done = docs.select("doc_id", byte_bpe.encoded(spark, F.col("text"), rank_path).alias("coded"))
    return done.select(
        "doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"), F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules measure in every document, and whether they keep it."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    measured = frames.stage(quality_rules.measure(docs).drop("text"), "measures")
    done = quality_rules.judge(measured)
    return done.select("doc_id", *[f"measures.{m}" for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")], "verdict.base_failed", "verdict.kept", "verdict.reasons")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    done = decontamination.mark_contaminated(docs, table(spark, folder, "benchmark").select("item_id", "text"))
    ids = F.sort_array(F.transform("contamination.item_ids", lambda i: i.cast("string")))
    return done.select(
        "doc_id", "contamination.n_words", "contamination.n_hit", F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), "contamination.contaminated", "contamination.n_near",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    done = html_extraction.extract(table(spark, folder, "pages").select("page_id", "url", "html"))
    return done.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely a language model finds every document; a tenth of them is held out of training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = frames.remainder("doc_id", 10) == 0
    done = lm_scoring.score(docs, docs.where(~held_out).select("text"))
    return done.select("doc_id", held_out.alias("held_out"), "lm.*")


def document_token_links(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How two tokenizers' tokens of every document line up, and how usual these links are in all documents."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    files = [os.path.join(tokenizers, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return token_alignment.link_statistics(table(spark, folder, "documents"), *files).withColumnRenamed("id", "doc_id")


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None, limit: int = 2048) -> DataFrame:
    """How many tokens every document has, and whether these are more than `limit`."""
    definition = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    done = token_counts.count_tokens(table(spark, folder, "documents"), definition)
    return done.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
