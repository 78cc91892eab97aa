"""Toxicity scores by a factorization machine over hashed terms."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.folds import even_sample, in_fold
from tillwise.llm.words import LETTERS_AND_DIGITS, coded_words, cut_lineage, text_blocks, text_udf

BUCKETS = 1 << 22
#: Besides whole words, their beginnings of so many UTF-8 bytes are terms: inflected insults count.
STEMS = (5, 6, 7, 8)


def terms_of(words: np.ndarray) -> np.ndarray:
    """Hash buckets of each word (row): the word, then its beginnings; -1 where it is shorter."""
    whole = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % BUCKETS
    head = words.astype("S8").view("<u8") if len(words) else np.zeros(0, np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    columns = [whole]
    for n in STEMS:
        start = head & np.uint64((1 << 8 * n) - 1)
        columns.append(np.where(lengths >= n, (start * np.uint64(0x9E3779B97F4A7C15 + 2 * n) >> np.uint64(40)).astype(np.int64) % BUCKETS, -1))
    return np.stack(columns, axis=1)


class Machine(NamedTuple):
    """Weights of the chosen terms: score = bias + sum of weights + sum over pairs of factor products."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, present: np.ndarray) -> np.ndarray:
        """Probabilities for rows of 0/1 term indicators."""
        return 1 / (1 + np.exp(-self.logits(present)))

    def logits(self, x: np.ndarray) -> np.ndarray:
        return self.bias + x @ self.weights + 0.5 * ((x @ self.factors) ** 2 - x @ self.factors**2).sum(axis=1)


def train_machine(terms: np.ndarray, rows: list[np.ndarray], toxic: np.ndarray, weight: np.ndarray, factors: int = 4,
                  epochs: int = 40, batch: int = 256, decay: float = 2e-3) -> Machine:
    """Fit by Adam on the weighted logistic loss; ``rows`` holds the positions of each document's terms in ``terms``."""
    weight = weight / weight.mean()
    rng = np.random.default_rng(7)
    m = len(terms)
    params = [np.zeros(1), np.zeros(m), rng.normal(0, 0.05, (m, factors))]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // batch)):
            x = np.zeros((len(part), m), np.float32)
            for i, r in enumerate(part):
                x[i, rows[r]] = 1
            machine = Machine(terms, params[0][0], params[1], params[2])
            error = weight[part] * (machine.score(x) - toxic[part]) / len(part)
            gradients = [
                np.array([error.sum()]), x.T @ error + decay * params[1],
                x.T @ (error[:, None] * (x @ params[2])) - (x.T @ error)[:, None] * params[2] + decay * params[2]]
            step += 1
            for p, g, (a, b) in zip(params, gradients, moments):
                a += 0.1 * (g - a)
                b += 0.001 * (g * g - b)
                p -= 0.02 * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
    return Machine(terms, float(params[0][0]), params[1], params[2])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000, terms: int = 1500) -> Machine:
    """Learn from at most about ``sample_rows`` documents of either label.

    The ``terms`` terms whose presence depends most on the label (by chi-square
    over the sample) take part. Without labels of both kinds no term does.
    Each document weighs as many as it stands for, so scores follow the share
    of toxic documents among all labelled ones, however many are sampled.
    """
    known = (labels.where("toxic is not null and doc_id is not null")
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    sample = F.broadcast(even_sample(known, "toxic", sample_rows))  # bounded by sample_rows

    def terms_in(texts: pd.Series) -> pd.Series:
        split = [np.array([*set((t or "").encode().translate(LETTERS_AND_DIGITS).split())], object) for t in texts]
        return pd.Series([np.setdiff1d(terms_of(words), [-1]) for words in split])

    found = cut_lineage(docs.select("doc_id", "text").join(sample, "doc_id").select("toxic", "weight", text_udf(terms_in, "array<int>")("text").alias("terms")))
    totals = {r["toxic"]: r["count"] for r in found.groupBy("toxic").count().collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    if not bad or not good:
        return Machine(np.zeros(0, np.int64), -9.0 if not bad else 9.0, np.zeros(0), np.zeros((0, 1)))
    per_term = found.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(
        F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    a, b = F.col("a"), F.col("b")
    chi = (a * (good - b) - b * (bad - a)) ** 2 * (bad + good) / ((a + b) * (bad + good - a - b + 1) * float(bad) * float(good))
    chosen = np.array(sorted(r["term"] for r in per_term.where(a + b >= 3).withColumn("chi", chi)
                             .where("chi > 12").orderBy(F.desc("chi"), "term").limit(terms).collect()), np.int64)
    kept = F.array_intersect("terms", F.array(*[F.lit(int(t)) for t in chosen]).cast("array<int>"))
    rows = found.select("toxic", "weight", kept.alias("terms")).toPandas()
    return train_machine(chosen, [np.searchsorted(chosen, t) for t in rows["terms"]], rows["toxic"].to_numpy(float), rows["weight"].to_numpy())


def toxicity_column(text: Column | str, machine: Machine) -> Column:
    """Probability that a text is toxic, over all of its words."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        place = np.full(BUCKETS + 1, -1, np.int16)  # the last stands for no term
        place[machine.terms] = np.arange(len(machine.terms))
        for texts in batches:
            scores = []
            for block in text_blocks(texts):
                codes, words, lengths = coded_words(t.encode().translate(LETTERS_AND_DIGITS).split() for t in block)
                doc, found = np.repeat(np.arange(len(block)), lengths), [np.zeros(0, np.int64)]
                for column in place[terms_of(words)].T:
                    term = column.astype(np.int64)[codes]
                    found.append((doc * BUCKETS + term)[term >= 0])
                doc_of, term = np.divmod(np.unique(np.concatenate(found)), BUCKETS)
                total = machine.bias + np.bincount(doc_of, machine.weights[term], len(block))
                for v in machine.factors.T:
                    total += 0.5 * (np.bincount(doc_of, v[term], len(block)) ** 2 - np.bincount(doc_of, v[term] ** 2, len(block)))
                scores.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
            yield pd.Series(np.concatenate(scores) if scores else np.zeros(0))

    return text_udf(score, "double")(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, folds: int = 3, fold: int = 1) -> DataFrame:
    """Score every document: doc_id, held_out, score (0 to 1) and predicted (1 from ``threshold`` on).

    Labels of the held-out fold are not learned from. Null and empty texts get
    the score of a text without any telling term; labels that are null are
    ignored, and of repeated ones the highest counts.
    """
    machine = fit_toxicity(docs, labels.where(~in_fold("doc_id", folds, fold)))
    return docs.select("doc_id", in_fold("doc_id", folds, fold).alias("held_out"), toxicity_column("text", machine).alias("score")) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents whose toxicity score is below ``threshold``; learns from all labels."""
    machine = fit_toxicity(docs, labels)
    return docs.where(toxicity_column("text", machine) < threshold)
