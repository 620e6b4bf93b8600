"""Language identification by sparse logistic regression on character n-grams.

Features are TF-IDF weights of hashed character n-grams. A multinomial model learns by
follow-the-regularised-leader with an elastic-net penalty, which leaves most weights at
zero, and a temperature fitted on rows kept out of the fit makes its scores honest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm import frames
from tidecast.llm.wordhash import text_blocks

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
#: Brings a text's weights, which sum to about one idf, into the range of a learning rate of 1.
SCALE = 30.0
_LOWER = np.array([ord(low) if len(low := chr(c).lower()) == 1 else c for c in range(1 << 16)], np.uint32)


def ngram_buckets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For blocks of rows: the first row, the buckets of all n-grams and each one's row in the block."""
    for first, data, offsets in text_blocks(texts, block_rows=255):
        points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        begins = np.zeros(len(data) + 1, np.int64)
        np.cumsum((data & 0xC0) != 0x80, out=begins[1:])
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(begins[offsets]))
        points = np.where(points < 1 << 16, _LOWER[np.minimum(points, (1 << 16) - 1)], points)
        buckets, owners, hashes = [], [], np.zeros(len(points), np.uint32)
        for n in range(1, max(ORDERS) + 1):
            size = max(0, len(points) - n + 1)
            hashes = (hashes[:size] + points[n - 1 :]) * np.uint32(0x9E3779B1) + np.uint32(n)
            if n in ORDERS:
                whole = rows[:size] == rows[n - 1 :]
                buckets.append(((hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(16))[whole])
                owners.append(rows[:size][whole])
        yield first, np.concatenate(buckets), np.concatenate(owners)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of the partition each bucket occurs; bucket -1 counts the texts."""
    total, texts = np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        texts += batch.num_rows
        for _, buckets, owners in ngram_buckets(batch.column(0)):
            seen = np.zeros((int(owners.max(initial=0)) + 1, BUCKETS), np.uint8)  # at most 255 rows
            seen[owners, buckets] = 1
            total += seen.sum(axis=0, dtype=np.uint8)
    found = np.flatnonzero(total)
    yield pa.record_batch([pa.array(np.append(found, -1)), pa.array(np.append(total[found], texts))], ["bucket", "n"])


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, rate: float = 1.0, l1: float = 0.05, l2: float = 0.01, epochs: int = 3) -> tuple[np.ndarray, float]:
    """Weights (buckets and a bias, classes) and the temperature, from (buckets, values, class) rows."""
    total, squares = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def weights(at: np.ndarray) -> np.ndarray:
        z = total[at]
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(squares[at])) / rate + l2)

    held = rows[::5] if len(rows) >= 50 else rows
    for _ in range(epochs):
        for at, value, label in (r for k, r in enumerate(rows) if k % 5 or len(rows) < 50):
            own = weights(at)
            slope = _softmax(value @ own)
            slope[label] -= 1
            slope = value[:, None] * slope
            grown = squares[at] + slope**2
            total[at] += slope - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * own
            squares[at] = grown
    learned = weights(np.arange(BUCKETS + 1))
    logits = np.array([value @ learned[at] for at, value, _ in held])
    labels = np.array([label for *_, label in held])

    def loss(temperature: float) -> float:
        return -np.log(np.maximum(_softmax(logits / temperature)[np.arange(len(labels)), labels], 1e-12)).mean()

    return learned, float(min(np.geomspace(0.1, 10, 41), key=loss))


def _train(languages: list[str], idf: np.ndarray):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            labels = [languages.index(x) for x in batch.column(1).to_pylist()]
            for first, buckets, owners in ngram_buckets(batch.column(0)):
                keys, times = np.unique(owners * BUCKETS + buckets, return_counts=True)
                owners = keys // BUCKETS
                for row in np.unique(owners):
                    a, b = np.searchsorted(owners, [row, row + 1])
                    at = keys[a:b] % BUCKETS
                    value = SCALE * times[a:b] / times[a:b].sum() * idf[at]
                    rows.append((np.append(at, BUCKETS), np.append(value, 1.0), labels[first + row]))
        if rows:
            weights, temperature = fit(rows, len(languages))
            yield pa.record_batch([pa.array([weights.astype(np.float32).tobytes()]), pa.array([temperature])], ["weights", "temperature"])

    return work


def identify(docs: DataFrame, labelled: DataFrame, text: str = "text", rows_per_language: int = 2000, languages: int = 200) -> DataFrame:
    """Add the struct `language` (lang_pred, score) to `docs`, learned from `labelled` (text, lang).

    The classifier is fitted on about `rows_per_language` whole texts of each of the most
    frequent `languages`; document frequencies cover all labelled rows. A null text or one
    without a letter is `und` with score 0, and so is every text if nothing is labelled.
    Repeated rows get the same answer. A column that is already named `language` is replaced.
    """
    labelled = labelled.toDF("text", "lang").where("text is not null and lang is not null")
    found = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages).collect()
    names = sorted(r["lang"] for r in found)
    result = "lang_pred string, score double"
    if not names:
        return docs.withColumn("language", F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score")))
    counted = frames.scan(labelled.select("text"), _document_counts, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = dict(zip(counted["bucket"].to_pylist(), counted["n"].to_pylist()))
    seen = np.array([counts.get(k, 0) for k in range(BUCKETS)])
    idf = np.log((1 + counts[-1]) / (1 + seen)) + 0.1
    share = F.create_map(*[F.lit(x) for r in found for x in (r["lang"], rows_per_language / r["count"])])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    sample = labelled.where(drawn < F.coalesce(share[F.col("lang")], F.lit(0.0))).repartition(1).sortWithinPartitions(F.xxhash64("text"))
    model = frames.scan(sample, _train(names, idf), "weights binary, temperature double").first()
    if model is None:
        return docs.withColumn("language", F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score")))
    weights = np.frombuffer(model["weights"], np.float32).reshape(BUCKETS + 1, len(names)).astype(np.float64) / model["temperature"]
    bias, table = weights[BUCKETS], (weights[:BUCKETS] * idf[:, None] * SCALE).astype(np.float32)

    @F.arrow_udf(result)
    def predict(texts: pa.Array) -> pa.Array:
        best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        for first, buckets, owners in ngram_buckets(texts):
            if not len(owners):
                continue
            heads = np.flatnonzero(np.append(True, owners[1:] != owners[:-1]))
            n = int(owners.max()) + 1
            logits, times = np.zeros((n, len(names))), np.zeros(n)
            np.add.at(logits, owners[heads], np.add.reduceat(table[buckets], heads))
            np.add.at(times, owners[heads], np.diff(np.append(heads, len(owners))))
            shares = _softmax(logits / np.maximum(times, 1)[:, None] + bias)
            best[first : first + n], score[first : first + n] = shares.argmax(axis=1), shares.max(axis=1)
        return pa.StructArray.from_arrays([pa.array(names).take(pa.array(best)), pa.array(score)], ["lang_pred", "score"])

    known = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    guess = docs.withColumn("language", predict(F.col(text)))
    return guess.withColumn("language", F.when(known, F.col("language")).otherwise(F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))))
