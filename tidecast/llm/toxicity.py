"""Toxicity scores by a factorization machine over hashed terms.

Beside a weight for each term, every term has a vector whose products with others score
pairs: an insult beside a mention of a group can count for more than both alone. Terms
are words and beginnings of words, so that inflected forms of an insult share one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm import frames
from tidecast.llm.wordhash import hash_spans, text_blocks, words

BITS = 22
TERMS = 1024
FACTORS = 8
PREFIXES = (4, 5, 6)
#: All ASCII bytes but letters end a word.
_BREAKS = np.array([c < 128 and not chr(c).isalpha() for c in range(256)])


def terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For blocks of rows: the first row, the hashed terms and each one's row in the block."""
    for first, data, offsets in text_blocks(texts):
        _, starts, ends, heads = words(data, offsets, True, _BREAKS)
        if not len(starts):
            continue
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(heads))
        spans, owners = [(starts, ends)], [rows]
        for n in PREFIXES:
            long = ends - starts > n
            spans.append((starts[long], starts[long] + n))
            owners.append(rows[long])
        # A whole word and an equal beginning of a longer one are the same term.
        yield first, np.concatenate(hash_spans(data, True, *spans)) >> np.uint64(64 - BITS), np.concatenate(owners)


def choose(pairs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The terms that tell most about the label; pairs: (row << BITS | term), each once."""
    found, label = pairs & ((1 << BITS) - 1), labels[pairs >> BITS]
    yes = np.bincount(found[label == 1], minlength=1 << BITS).astype(np.float64)
    no = np.bincount(found[label == 0], minlength=1 << BITS).astype(np.float64)
    all_yes, all_no = max(1, int((labels == 1).sum())), max(1, int((labels == 0).sum()))
    # A term of a few texts may be theirs by chance.
    able = np.flatnonzero(yes + no >= max(3, len(labels) // 1000))
    p, q = (yes[able] + 0.5) / (all_yes + 1), (no[able] + 0.5) / (all_no + 1)
    told = np.abs(np.log(p / q)) * np.sqrt(yes[able] + no[able])
    return np.sort(able[np.argsort(-told, kind="stable")[:TERMS]])


def fit(matrix: np.ndarray, labels: np.ndarray, epochs: int = 80, rate: float = 0.2, penalty: float = 1e-5, seed: int = 7) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, weights and factors of a machine for 0/1 rows, by AdaGrad on the logistic loss."""
    dice = np.random.default_rng(seed)
    weights, factors = np.zeros(matrix.shape[1]), dice.normal(0, 0.05, (matrix.shape[1], FACTORS))
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = float(np.log(share / (1 - share)))
    sums = [1e-8, np.full(len(weights), 1e-8), np.full(factors.shape, 1e-8)]
    for _ in range(epochs):
        order = dice.permutation(len(labels))
        for at in range(0, len(order), 256):
            x, y = matrix[order[at : at + 256]].astype(np.float64), labels[order[at : at + 256]]
            inner = x @ factors
            score = bias + x @ weights + 0.5 * (inner**2 - x @ factors**2).sum(axis=1)
            slope = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - y) / len(y)
            grads = [slope.sum(), x.T @ slope + penalty * weights, x.T @ (slope[:, None] * inner) - (x.T @ slope)[:, None] * factors + penalty * factors]
            for k, g in enumerate(grads):
                sums[k] = sums[k] + g**2
            bias -= rate * grads[0] / np.sqrt(sums[0])
            weights -= rate * grads[1] / np.sqrt(sums[1])
            factors -= rate * grads[2] / np.sqrt(sums[2])
    return float(bias), weights, factors


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs, labels, seen, offset = [np.zeros(0, np.int64)], [], set(), 0
    for batch in batches:
        labels.append(batch.column(1).to_numpy(zero_copy_only=False))
        for first, found, owners in terms(batch.column(0)):
            pairs.append(np.unique((owners + first + offset) << BITS | found.astype(np.int64)))
        offset += batch.num_rows
    if not labels:
        return
    pairs, labels = np.concatenate(pairs), np.concatenate(labels)
    chosen = choose(pairs, labels)
    place = np.full(1 << BITS, -1, np.int32)
    place[chosen] = np.arange(len(chosen))
    matrix = np.zeros((len(labels), len(chosen)), np.uint8)
    column = place[pairs & ((1 << BITS) - 1)]
    matrix[(pairs >> BITS)[column >= 0], column[column >= 0]] = 1
    bias, weights, factors = fit(matrix, labels)
    yield pa.record_batch([pa.array([bias]), pa.array([chosen.astype(np.int64).tobytes()]), pa.array([weights.tobytes()]), pa.array([factors.tobytes()])], ["bias", "terms", "weights", "factors"])


def score(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", rows_per_label: int = 8000) -> DataFrame:
    """Add `toxicity`, from 0 to 1, to every row of `docs`; learned from `labels` (id, 0 or 1).

    The machine is fitted on about `rows_per_label` whole texts of each label. Null labels
    are left out; of several labels for one id the highest counts. A null text is scored
    as an empty one. Without labels of both kinds, every score is the share of ones.
    Repeated rows get the same score. A column that is already named `toxicity` is replaced.
    """
    labels = labels.toDF("doc_id", "label").where("label in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("label").cast("long").alias("label"))
    counts = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    if len(counts) < 2:
        return docs.withColumn("toxicity", F.lit(1.0 if 1 in counts else 0.0))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    shares = {k: min(1.0, rows_per_label / n) for k, n in counts.items()}
    picked = labels.where(drawn < F.when(F.col("label") == 1, shares[1]).otherwise(shares[0]))
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sample = frames.join_few(rows, "doc_id", frames.stage(picked, "labels")).select("text", "label", "doc_id").repartition(1).sortWithinPartitions("doc_id").select("text", "label")
    model = frames.scan(sample, _train, "bias double, terms binary, weights binary, factors binary").first()
    if model is None:
        return docs.withColumn("toxicity", F.lit(counts[1] / (counts[0] + counts[1])))
    chosen, weights = np.frombuffer(model["terms"], np.int64), np.frombuffer(model["weights"])
    factors = np.frombuffer(model["factors"]).reshape(-1, FACTORS)
    bias = model["bias"] + float(np.log(shares[0] / shares[1]))  # back to the labels' own shares

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        place = np.full(1 << BITS, -1, np.int16)
        place[chosen] = np.arange(len(chosen))
        logit = np.full(len(texts), bias)
        for first, found, owners in terms(texts):
            column = place[found]
            pairs = np.unique((owners[column >= 0] + first) * TERMS + column[column >= 0])
            if len(pairs):
                rows, column = pairs // TERMS, pairs % TERMS
                heads = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
                inner = np.add.reduceat(factors[column], heads) ** 2 - np.add.reduceat(factors[column] ** 2, heads)
                logit[rows[heads]] += np.add.reduceat(weights[column], heads) + 0.5 * inner.sum(axis=1)
        return pa.array(1 / (1 + np.exp(-np.clip(logit, -50, 50))))

    return docs.withColumn("toxicity", toxicity(F.col(text)))
