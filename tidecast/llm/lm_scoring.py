"""Text scores by a log-bilinear language model.

The two tokens before a token predict its class: a frequent word is its own class, others
share classes by their endings. Noise-contrastive estimation trains the model on all
training text, in every partition at once; each partition sends the vectors that it has
changed, and the changes are averaged.
Because the model is bilinear, one matrix product gives the normaliser of every context,
so scores are exact log-probabilities. A shared class is a tree of two-way branches over
the words' hashes, each of which the context decides too. The more words a corpus repeats,
the deeper the trees; words with the same leaf are told apart by their counts in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from tidecast.llm import frames
from tidecast.llm.wordhash import hash_spans, text_blocks, words
from tidecast.session import ship_package

#: Words with a class of their own, classes that the others share, and the length of vectors.
OWN, SHARED, SIZE = 1000, 64, 16
#: Words whose counts every task knows; the others' counts are joined.
KNOWN = 1 << 16
#: Stands for the end of a text among the words' hashes.
END = np.int64(-1)
_START = OWN + SHARED  # a context only
_BATCH, _NOISE = 4096, 64
_PIECE = 1 << 12  # vectors of a model whose changes are sent as one row
#: A word seen so often can be learned. The trees have about a leaf for each such word, up to
#: 2**DEEPEST leaves a class, which keeps the branches' vectors at 64 MB.
OFTEN, DEEPEST = 16, 14


def tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of rows: the first row, tokens (END after each text), their shared classes and rows."""
    for first, data, offsets in text_blocks(texts):
        hashes, starts, ends, heads = words(data, offsets, lower=True)
        n = len(offsets) - 1
        rows = np.repeat(np.arange(n), np.diff(heads))
        endings = hash_spans(data, True, (np.maximum(starts, ends - 2), ends))[0] % np.uint64(SHARED) if len(data) else hashes
        place = np.arange(len(hashes)) + rows
        out = np.full(len(hashes) + n, END, np.int64)
        kind = np.zeros(len(out), np.int64)
        out[place], kind[place] = hashes.view(np.int64), endings.astype(np.int64)
        owner = np.full(len(out), -1, np.int64)
        owner[place] = rows
        owner[heads[1:] + np.arange(n)] = np.arange(n)
        yield first, out, kind, owner


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch's distinct tokens with their counts."""
    for batch in batches:
        blocks = [(t, k) for _, t, k, _ in tokens(batch.column(0))]
        if blocks:
            found, first, times = np.unique(np.concatenate([t for t, _ in blocks]), return_index=True, return_counts=True)
            yield pa.record_batch([pa.array(found), pa.array(np.concatenate([k for _, k in blocks])[first].astype(np.int32)), pa.array(times)], ["word", "kind", "n"])


class Corpus:
    """Counts of the frequent tokens and of the shared classes' leaves, from which classes follow."""

    def __init__(self, known: np.ndarray, times: np.ndarray, kinds: np.ndarray, leaf_tokens: np.ndarray, leaf_words: np.ndarray):
        """known: the frequent tokens, most frequent first. The leaf arrays count tokens and words by leaf."""
        self.depth = (len(leaf_tokens) // SHARED).bit_length() - 1
        order = np.argsort(known)
        self.known, self.times = known[order], times[order]
        self.own = np.where(order < OWN, order, -1)
        for k, n in zip(self.leaves(known[:OWN], kinds[:OWN]), times[:OWN]):
            leaf_tokens[k] -= n
            leaf_words[k] -= 1
        mass = leaf_tokens + 0.1 * (leaf_words + 1)
        self.share = np.log10(mass)
        #: The log odds of each branch's second side by counts alone; branch i leads to 2i and 2i + 1.
        self.odds = np.zeros(len(mass), np.float32)
        while len(mass) > SHARED:
            first, second = mass[::2], mass[1::2]
            self.odds[len(first) : len(mass)] = np.log(second / first)
            mass = first + second
        weights = np.zeros(OWN + SHARED)
        weights[: min(OWN, len(times))] = times[:OWN]
        weights[OWN:] = leaf_tokens.reshape(SHARED, -1).sum(axis=1)
        self.unigram = (weights + 1) / (weights + 1).sum()

    def leaves(self, found: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        """The tokens' leaves: a shared class and the first bits of the hash."""
        bits = found.astype(np.int64).view(np.uint64) >> np.uint64(1) >> np.uint64(63 - self.depth)
        return kinds.astype(np.int64) << self.depth | bits.astype(np.int64)

    def find(self, found: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Classes of tokens, and their counts; -1 where these aren't known here."""
        if not len(self.known):
            return OWN + kinds, np.full(len(found), -1)
        at = np.minimum(np.searchsorted(self.known, found), len(self.known) - 1)
        hit = self.known[at] == found
        own = np.where(hit, self.own[at], -1)
        return np.where(own >= 0, own, OWN + kinds), np.where(hit, self.times[at], -1)


def contexts(classes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes of the token before each one and of the one before that."""
    before = np.full((2, len(classes)), _START)
    for k in (1, 2):
        same = rows[k:] == rows[:-k]
        before[k - 1, k:][same] = classes[:-k][same]
    return before[0], before[1]


def first_model(unigram: np.ndarray, seed: int = 3) -> list[np.ndarray]:
    """Vectors of the nearer and the farther context, of the classes, and the classes' biases."""
    dice = np.random.default_rng(seed)
    return [dice.normal(0, 0.1, (_START + 1, SIZE)), dice.normal(0, 0.1, (_START + 1, SIZE)), dice.normal(0, 0.1, (_START, SIZE)), np.log(unigram)]


def branches(vectors: np.ndarray, odds: np.ndarray, hidden: np.ndarray, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """On the ways to leaves, a row for each level: branches, their vectors, the sides taken and the second sides' log odds.

    For ascending leaves, the branches ascend over all levels.
    """
    steps = np.arange((len(odds) // SHARED).bit_length() - 1, 0, -1)[:, None]
    at, side = len(odds) + leaves >> steps, len(odds) + leaves >> steps - 1 & 1
    taken = vectors.take(at, axis=0)
    return at, taken, side, odds[at] + np.einsum("kij,ij->ki", taken, hidden)


def leaf_chances(vectors: np.ndarray, odds: np.ndarray, hidden: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    """The log10 probabilities of leaves within their classes."""
    out, order = np.zeros(len(leaves)), np.argsort(leaves)
    for at in range(0, len(order), _BATCH):
        part = order[at : at + _BATCH]
        _, _, side, second = branches(vectors, odds, hidden[part], leaves[part])
        out[part] = -np.log10(1 + np.exp(np.clip(np.where(side, -second, second), -40, 40)).astype(np.float64)).sum(axis=0)
    return out


class Trainer:
    """AdaGrad, a batch of tokens at a time: noise-contrastive for classes, by likelihood for branches."""

    def __init__(self, model: list[np.ndarray], corpus: Corpus, rate: float = 0.1):
        self.model = [m.astype(np.float32) for m in model]
        self.sums = [np.full(m.shape, 1e-2, np.float32) for m in model]
        self.noise = np.log(_NOISE * corpus.unigram).astype(np.float32)
        self.unigram, self.odds, self.rate, self.dice = corpus.unigram, corpus.odds, rate, np.random.default_rng(5)

    def _branch(self, hidden: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Train the branches to ascending leaves; returns the slopes for the contexts."""
        vectors, sums = self.model[4], self.sums[4]
        at, taken, side, second = branches(vectors, self.odds, hidden, leaves)
        miss = np.exp(np.negative(second, out=second), out=second)
        miss += 1
        np.reciprocal(miss, out=miss)
        miss -= side
        slope, at = np.einsum("ki,kij->ij", miss, taken), at.ravel()
        heads = np.flatnonzero(np.append(True, at[1:] != at[:-1])) if len(at) else at
        if len(heads):
            g = np.add.reduceat((miss[:, :, None] * hidden).reshape(-1, SIZE), heads)
            sums[at[heads]] += g**2
            vectors[at[heads]] -= self.rate * g / np.sqrt(sums[at[heads]])
        return slope

    def step(self, near: np.ndarray, far: np.ndarray, classes: np.ndarray, leaves: np.ndarray) -> None:
        a, b, c, bias = self.model[:4]
        hidden, own = a.take(near, axis=0), c.take(classes, axis=0)
        hidden += b.take(far, axis=0)
        drawn = self.dice.choice(len(bias), _NOISE, p=self.unigram)
        true = 1 / (1 + np.exp(-np.einsum("ij,ij->i", hidden, own) - bias[classes] + self.noise[classes])) - 1
        # In place, since new arrays of this size cost more than what is done with them.
        false = hidden @ -c[drawn].T
        false += self.noise[drawn] - bias[drawn]
        np.exp(false, out=false)
        false += 1
        np.reciprocal(false, out=false)
        own *= true[:, None]
        slope = false @ c[drawn]
        slope += own
        shared = np.flatnonzero(classes >= OWN)
        shared = shared[np.argsort(leaves[shared])]
        slope[shared] += self._branch(hidden.take(shared, axis=0), leaves[shared])
        grads = [_scattered(near, slope, len(a)), _scattered(far, slope, len(b)), _scattered(classes, true[:, None] * hidden, len(c)), np.bincount(classes, true, len(bias))]
        np.add.at(grads[2], drawn, false.T @ hidden)
        np.add.at(grads[3], drawn, false.sum(axis=0))
        for m, s, g in zip(self.model, self.sums, grads):
            g = g.astype(np.float32)
            s += g**2
            m -= self.rate * g / np.sqrt(s)


def _scattered(at: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sums of the rows that go to the same place."""
    at = at.astype(np.int16)  # such short numbers are sorted by counting
    order = np.argsort(at, kind="stable")
    at = at[order]
    heads = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    out = np.zeros((size, rows.shape[1]), rows.dtype)
    out[at[heads]] = np.add.reduceat(rows.take(order, axis=0), heads)
    return out


def as_vectors(model: list[np.ndarray]) -> np.ndarray:
    """All numbers of a model as rows of `SIZE`, the last one filled up with zeros."""
    flat = np.concatenate([m.ravel() for m in model])
    return np.append(flat, np.zeros(-len(flat) % SIZE, flat.dtype)).reshape(-1, SIZE)


def _train(shared):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, model = shared.value
        trainer, seen = Trainer(model, corpus), 0
        for batch in batches:
            for _, found, kinds, rows in tokens(batch.column(0)):
                classes, _ = corpus.find(found, kinds)
                near, far = contexts(classes, rows)
                leaves = corpus.leaves(found, kinds)
                for at in range(0, len(classes), _BATCH):
                    part = slice(at, at + _BATCH)
                    trainer.step(near[part], far[part], classes[part], leaves[part])
                seen += len(classes)
        if seen:
            change = as_vectors(trainer.model) - as_vectors(model)
            for k, at in enumerate(range(0, len(change), _PIECE)):
                part = change[at : at + _PIECE]
                if len(moved := np.flatnonzero(part.any(axis=1))):
                    # Half precision errs by a two-thousandth of a change.
                    yield _piece(k, seen, moved.astype(np.uint16), part[moved].astype(np.float16))

    return work


def _piece(k: int, seen: int, moved: np.ndarray, change: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array([k]), pa.array([seen]), pa.array([moved.tobytes()]), pa.array([change.tobytes()])], ["piece", "n", "moved", "change"])


def _sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by piece, the sum of each piece's changes, weighted by what each task has seen."""
    piece, total = None, np.zeros((_PIECE, SIZE))
    for batch in batches:
        for k, n, moved, change in zip(*(c.to_pylist() for c in batch.columns)):
            if k != piece:
                if piece is not None:
                    yield pa.record_batch([pa.array([piece]), pa.array([total.tobytes()])], ["piece", "total"])
                piece, total = k, np.zeros((_PIECE, SIZE))
            total[np.frombuffer(moved, np.uint16)] += n * np.frombuffer(change, np.float16).reshape(-1, SIZE).astype(np.float64)
    if piece is not None:
        yield pa.record_batch([pa.array([piece]), pa.array([total.tobytes()])], ["piece", "total"])


def log_tables(model: list[np.ndarray]) -> list[np.ndarray]:
    """Tables whose entries add up to a class's log10 probability: by the nearer and the farther context, and by both."""
    a, b, c, bias = model
    near, far = a @ c.T, b @ c.T + bias
    high = near.max(axis=1, keepdims=True), far.max(axis=1, keepdims=True)
    norm = np.log(np.exp(near - high[0]) @ np.exp(far - high[1]).T) + high[0] + high[1].T
    return [(x / np.log(10)).astype(np.float32) for x in (near, far, -norm)]


def _score(shared):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, model = shared.value
        near_table, far_table, norm = log_tables(model[:4])
        for batch in batches:
            parts, rare, sizes = [], [np.zeros(0, np.int64)], []
            for _, found, kinds, rows in tokens(batch.column("text")):
                classes, times = corpus.find(found, kinds)
                near, far = contexts(classes, rows)
                chance = (near_table[near, classes] + far_table[far, classes] + norm[near, far]).astype(np.float64)
                here, known = np.log10(np.maximum(times, 0) + 0.1), times >= 0
                shared_ = classes >= OWN
                leaves = corpus.leaves(found[shared_], kinds[shared_])
                hidden = model[0][near[shared_]] + model[1][far[shared_]]
                chance[shared_] += leaf_chances(model[4], corpus.odds, hidden, leaves) - corpus.share[leaves]
                chance[shared_ & known] += here[shared_ & known]
                n = int(rows[-1]) + 1
                parts.append(np.stack([np.bincount(rows, w, n) for w in (None, known, here * known, chance)]))
                rare.append(found[~known])
                sizes.append(np.bincount(rows[~known], minlength=n))
            n, known, base, chance = np.concatenate(parts, axis=1) if parts else np.zeros((4, 0))
            offsets = np.append(0, np.cumsum(np.concatenate(sizes))) if sizes else np.zeros(1)
            yield pa.record_batch(
                [batch.column("row"), pa.array(n.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(base), pa.array(chance), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(np.concatenate(rare)))],
                ["row", "n_tokens", "n_known", "base", "chance", "rare"],
            )

    return work


def score(docs: DataFrame, training: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text of every row of `docs` by the struct `lm` (n_tokens, n_known, train_tokens, base_score, score).

    training: one column of texts. Tokens are words, A-Z lower-cased, and an end. score is
    the model's log10 probability of the text; base_score that of its tokens by their
    smoothed counts alone. n_known counts tokens seen in training. A null text is an end only.
    Repeated rows are scored like others. A column that is already named `lm` is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    training = training.toDF("text")
    counts = frames.stage(frames.scan(training, _counts, "word long, kind int, n long").groupBy("word").agg(F.sum("n").alias("n"), F.first("kind").alias("kind")), "token_counts")
    top = counts.orderBy(F.desc("n"), "word").limit(KNOWN).toArrow()
    depth = min(DEEPEST, int(np.log2(max(1, counts.where(F.col("n") >= OFTEN).count() / SHARED))))
    leaf = F.expr(f"shiftleft(cast(kind as long), {depth}) | shiftrightunsigned(shiftrightunsigned(word, 1), {63 - depth})")
    by_leaf = counts.groupBy(leaf.alias("leaf")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow()
    all_tokens, all_words = np.zeros((2, SHARED << depth))
    for counted, column in ((all_tokens, "n"), (all_words, "words")):
        counted[by_leaf["leaf"].to_numpy()] = by_leaf[column].to_numpy()
    train_tokens, distinct = int(all_tokens.sum()), int(all_words.sum())
    corpus = Corpus(*(top[c].to_numpy() for c in ("word", "n", "kind")), all_tokens, all_words)
    model = [m.astype(np.float32) for m in (*first_model(corpus.unigram), np.zeros((len(corpus.odds), SIZE)))]
    changes = frames.scan(training, _train(spark.sparkContext.broadcast((corpus, model))), "piece long, n long, moved binary, change binary")
    sums = frames.scan(changes.repartition("piece").sortWithinPartitions("piece"), _sum, "piece long, total binary").toArrow()
    flat = as_vectors(model)
    for k, total in zip(sums["piece"].to_pylist(), sums["total"].to_pylist()):
        part = flat[k * _PIECE : (k + 1) * _PIECE]
        part += (np.frombuffer(total).reshape(-1, SIZE)[: len(part)] / train_tokens).astype(np.float32)
    cuts = np.cumsum([m.size for m in model])
    model = [part.reshape(m.shape) for part, m in zip(np.split(flat.ravel(), cuts), model)]

    # The rows get a number before they are written, so that it stays theirs.
    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in (text.lower(), "lm")]
    rows = docs.select(F.struct(F.monotonically_increasing_id().alias("number"), F.struct(*others).alias("doc")).alias("row"), F.col(f"`{text}`").alias("text"))
    schema = StructType([rows.schema["row"]]).add("n_tokens", "long").add("n_known", "long").add("base", "double").add("chance", "double").add("rare", ArrayType(LongType()))
    scored = frames.stage(frames.scan(rows, _score(spark.sparkContext.broadcast((corpus, model))), schema), "scored")
    rare = scored.select(F.col("row.number").alias("number"), F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
    rare = rare.groupBy("number").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("chance_rare"), F.count("n").alias("known_rare"))
    whole = float(np.log10(train_tokens + 0.1 * (distinct + 1)))
    more = F.coalesce("chance_rare", F.lit(0.0))
    lm = F.struct(
        "n_tokens", (F.col("n_known") + F.coalesce("known_rare", F.lit(0))).alias("n_known"), F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * whole).alias("base_score"), (F.col("chance") + more).alias("score"),
    )
    return scored.drop("rare").withColumn("number", F.col("row.number")).join(rare, "number", "left").select("row.doc.*", lm.alias("lm"))
