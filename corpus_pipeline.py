"""From raw documents to training tokens: filter, deduplicate, decontaminate, encode.

Each stage takes the session, the documents that the one before it kept, and the folder of
tables; all but the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm import byte_bpe, decontamination, frames, ngram_join, quality_rules, substring_dedup
from tidecast.sources.tables import table


def _packed(docs: DataFrame) -> DataFrame:
    """The id and text, with all other columns in `doc`, where their names can't clash with an operator's."""
    return docs.select(F.struct("doc_id", *frames.others(docs, "doc_id", "text")).alias("doc"), "doc_id", "text")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    rows = docs.select(F.struct("*").alias("doc"), "text", "lang", "source")
    measured = frames.stage(quality_rules.measure(rows).drop("text"), "measured")
    return quality_rules.judge(measured).where("verdict.kept").select("doc.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id.

    Rows with one id are one document, of which one row stays. Rows without an id all stay.
    """
    groups = ngram_join.near_duplicates(docs.select("doc_id", "text"))
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.where("doc_id is not null").join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select(*docs.columns).unionByName(docs.where("doc_id is null"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that stand in an earlier document or earlier in the same one."""
    done = substring_dedup.remove_repeats(_packed(docs))
    cut = F.col("deduped.n_removed") > 0
    text = F.when(cut, F.col("deduped.kept_text")).otherwise(F.col("text"))
    n_chars = F.when(cut, F.length("deduped.kept_text").cast("long")).otherwise(F.col("doc.n_chars"))
    return done.select(*[{"text": text, "n_chars": n_chars}.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    items = table(spark, sf_dir, "benchmark").select("item_id", "text")
    marked = decontamination.mark_contaminated(_packed(docs), items)
    return marked.where("not contamination.contaminated").select("doc.*", "text").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its tokens, packed as little-endian 32-bit numbers."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = docs.select("doc_id", "lang", "source", byte_bpe.encoded(spark, F.col("text"), ranks).alias("coded"))
    return coded.select(
        "doc_id", "lang", "source", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"), F.col("coded.ids").alias("ids"),
        F.sha2("coded.ids", 256).alias("ids_sha256"), F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("substring dedup", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each one's result written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = frames.stage(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
