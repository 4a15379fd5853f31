"""Toxicity scores from confirmed toxic examples and unlabelled text.

A linear classifier is trained with the non-negative positive-unlabelled risk: the loss of unlabelled
text as negatives, less the share of it that the class prior says is positive, never let below zero.
Features are whole words and word beginnings; those that say most about the toxic examples are kept.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from mixgrid.llm.batches import small_batches

SPACE = 1 << 18
MARKS = ".,;:!?|\"'()[]{}<>*#$%&/\\-_=+~`^@…«»„“”‘’"


class WordFeatures(dict):
    """Hashed features of a lower-cased word, remembered for words seen lately."""

    def __init__(self, kept: dict[int, int] | None = None):
        super().__init__()
        self.kept = kept

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > 200_000:
            self.clear()
        core = word.strip(MARKS)
        names = {core[:n] for n in range(3, 7) if len(core) > n} | {core + "$"} if core else set()
        ids = {zlib.crc32(n.encode()) % SPACE for n in names}
        if self.kept is not None:
            ids = {self.kept[i] for i in ids if i in self.kept}
        self[word] = found = tuple(ids)
        return found

    def of(self, text: str | None) -> list[int]:
        """Distinct features of a whole text."""
        return sorted(set().union(*map(self.__getitem__, set((text or "").lower().split()))))


def train_nnpu(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 200, rate: float = 0.1,
               decay: float = 1e-4) -> np.ndarray:
    """Weights (the last is the bias) of a logistic classifier minimising the non-negative PU risk with Adam."""
    ones = lambda x: np.hstack([x, np.ones((len(x), 1), np.float32)]).astype(np.float32)
    p, u = ones(positive), ones(unlabelled)
    w = np.zeros(p.shape[1], np.float32)
    w[-1] = np.log(prior / (1 - prior))
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        gp, gu = p @ w, u @ w
        sp, su = 1 / (1 + np.exp(-gp)), 1 / (1 + np.exp(-gu))
        negative = np.logaddexp(0, gu).mean() - prior * np.logaddexp(0, gp).mean()
        down = u.T @ su / len(u) - prior * (p.T @ sp) / len(p)  # gradient of the corrected negative risk
        # A negative risk below zero is overfitting: step back up on that part alone.
        grad = prior * (p.T @ (sp - 1)) / len(p) + down if negative >= 0 else -down
        grad[:-1] += decay * w[:-1]
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad * grad
        w = w - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return w


def _feature_counts(rows: DataFrame) -> DataFrame:
    """``(feature, positive, total)``: documents holding each feature, among the toxic ones and among the rest."""

    def run(batches):
        words, counts = WordFeatures(), np.zeros((2, SPACE), np.int64)
        for batch in small_batches(batches):
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[int(toxic), words.of(text)] += 1
        held = np.flatnonzero(counts.sum(axis=0))
        yield pa.RecordBatch.from_pydict({"feature": pa.array(held, pa.int32()), "positive": pa.array(counts[1, held]),
                                          "other": pa.array(counts[0, held])})

    found = rows.select("toxic", "text").mapInArrow(run, "feature int, positive long, other long")
    return found.groupBy("feature").agg(F.sum("positive").alias("positive"), F.sum("other").alias("other"))


def fit(docs: DataFrame, labels: DataFrame, learn=None, positives: int = 4000, unlabelled: int = 12000,
        features: int = 512, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic"):
    """``(kept, weights)`` of a classifier for :func:`score`.

    It is fitted on at most ``positives`` documents labelled toxic and ``unlabelled`` documents whose labels aren't
    looked at, each chosen by the smallest hashes of their ids among those for which ``learn`` (a
    condition on the id column, for instance a training fold) holds. The class prior is the toxic share of the labelled
    rows there. Without any toxic example the model gives every text the same low score.
    """
    learn = F.lit(True) if learn is None else learn
    marked = (labels.where(F.col(doc_id).isNotNull() & F.col(toxic).isNotNull()).where(learn)
              .groupBy(F.col(doc_id).alias("_id")).agg(F.max(toxic).alias("toxic")))
    known, bad = marked.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    prior = min(max(bad / known if known else 0.0, 1e-3), 0.5)
    order = F.xxhash64("_id"), F.col("_id")
    plain = docs.where(F.col(doc_id).isNotNull()).where(learn).select(F.col(doc_id).alias("_id"))
    chosen = (marked.where("toxic = 1").select("_id").orderBy(*order).limit(positives).withColumn("toxic", F.lit(True))
              .unionByName(plain.orderBy(*order).limit(unlabelled).distinct().withColumn("toxic", F.lit(False))))
    # At most positives + unlabelled ids, so the side that is sent to all tasks has a fixed bound.
    rows = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text")).join(F.broadcast(chosen), "_id")
    counts = {bool(r[0]): r[1] for r in rows.groupBy("toxic").agg(F.count(F.lit(1))).collect()}
    if not counts.get(True) or not counts.get(False):
        return {}, np.array([np.log(prior / (1 - prior))], np.float32)
    # Share of toxic examples with the feature, times how much likelier it is there than anywhere.
    share = F.col("positive") / counts[True]
    usual = (F.col("other") + 1) / (counts[False] + 1)
    gain = share * F.log(share / usual)
    # Chance alone rarely lifts a count by four standard deviations, so small samples keep few features.
    surprise = (F.col("positive") - usual * counts[True]) / F.sqrt(usual * counts[True] + 1)
    top = (_feature_counts(rows).withColumn("gain", gain).where(surprise >= 4)
           .orderBy(F.desc("gain"), "feature").limit(features).collect())
    kept = {r["feature"]: i for i, r in enumerate(top)}

    def encode(batches):
        words = WordFeatures(kept)
        for batch in small_batches(batches):
            found = [words.of(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_pydict({"toxic": batch.column(0), "found": pa.array(found, pa.list_(pa.int32()))})

    matrix = {True: [], False: []}
    for r in rows.select("toxic", "text").mapInArrow(encode, "toxic boolean, found array<int>").toLocalIterator():
        row = np.zeros(len(kept), np.uint8)
        row[r["found"]] = 1
        matrix[r["toxic"]].append(row)
    return kept, train_nnpu(np.array(matrix[True]), np.array(matrix[False]), prior)


def score(docs: DataFrame, model, text: str = "text", result: str = "score") -> DataFrame:
    """``docs`` with the probability, from 0 to 1, that each whole text is toxic; a null text counts as empty.
    An existing column called ``result`` is replaced."""
    kept, weights = model

    @arrow_udf("double")
    def rate(texts: pa.Array) -> pa.Array:
        words = _words_for(kept)
        sums = np.array([weights[w].sum() for w in map(words.of, texts.to_pylist())], np.float64) + weights[-1]
        return pa.array(1 / (1 + np.exp(-np.clip(sums, -50, 50))))

    return docs.withColumn(result, rate(F.col(text)))


_CACHES: dict[int, WordFeatures] = {}


def _words_for(kept: dict[int, int]) -> WordFeatures:
    """One word cache per model and Python worker, not one per batch."""
    key = hash(frozenset(kept.items()))
    if key not in _CACHES:
        _CACHES.clear()
        _CACHES[key] = WordFeatures(kept)
    return _CACHES[key]
