"""Log-probabilities of whole texts under a log-bilinear neural language model."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.folds import in_fold
from tillwise.llm.words import coded_words, cut_lineage, text_blocks, text_udf

SCORED = "row long, tokens long, known long, counts double, model double, words array<binary>, times array<int>"


def split_words(block: list[str]) -> Iterator[list[bytes]]:
    """The words of each text, with A-Z in lower case."""
    return (text.encode().lower().split() for text in block)


class Classes(NamedTuple):
    """Every token has a class: the end token 0, each of the most frequent words its own, other words one by their ending."""

    frequent: dict[bytes, int]  # own classes, from 1 on
    endings: int

    @property
    def total(self) -> int:
        return 1 + len(self.frequent) + self.endings

    def ending(self, word: bytes) -> int:
        return 1 + len(self.frequent) + zlib.crc32(word[-3:]) % self.endings

    def of(self, words: np.ndarray) -> np.ndarray:
        own = self.frequent.get
        return np.fromiter((own(w) or self.ending(w) for w in words), np.int64, len(words))

    def sequences(self, codes: np.ndarray, words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Classes of all tokens of many texts, those of the tokens before them, and the text of each.

        Every text ends with an end token, which also stands before its first word.
        """
        ends = np.cumsum(lengths + 1) - 1
        tokens = np.zeros(int((lengths + 1).sum()), np.int64)
        is_word = np.ones(len(tokens), bool)
        is_word[ends] = False
        tokens[is_word] = self.of(words)[codes]
        before = np.concatenate(([0], tokens[:-1])) if len(tokens) else tokens
        return tokens, before, np.repeat(np.arange(len(lengths)), lengths + 1)


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in all texts: word, n."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in text_blocks(batch["text"], 8_000_000):
                codes, words, _ = coded_words(split_words(block))
                yield pd.DataFrame({"word": words, "n": np.bincount(codes, minlength=len(words))})

    return docs.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_successions(docs: DataFrame, classes: Classes) -> np.ndarray:
    """How often each class follows each other one, over all texts: a matrix (before, token)."""
    size = classes.total

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = np.zeros(size * size, np.int64)
        for batch in batches:
            for block in text_blocks(batch["text"], 8_000_000):
                tokens, before, _ = classes.sequences(*coded_words(split_words(block)))
                pairs += np.bincount(before * size + tokens, minlength=size * size)
        seen = np.flatnonzero(pairs)
        yield pd.DataFrame({"pair": seen, "n": pairs[seen]})

    found = docs.select("text").mapInPandas(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    matrix = np.zeros(size * size)
    matrix[found["pair"].to_numpy(np.int64)] = found["n"]
    return matrix.reshape(size, size)


def train_log_bilinear(successions: np.ndarray, width: int = 24, noise: float = 10.0, steps: int = 250) -> np.ndarray:
    """Normalised log10-probabilities (before, token) of a log-bilinear model fitted by noise-contrastive estimation.

    The score of a token is the product of its vector with the transformed
    vector of the token before, plus its bias. Training tells observed tokens
    from ``noise`` times as many drawn by frequency. All observations are
    counted by pair, so each step takes the exact expectation over the data and
    the noise, as products of matrices.
    """
    size, rng = len(successions), np.random.default_rng(5)
    total = max(successions.sum(), 1)
    data = (successions / total).astype(np.float32)
    often = data.sum(axis=1, keepdims=True)
    drawn = (successions.sum(axis=0) + 1) / (total + size)
    offset = np.log(noise * drawn).astype(np.float32)
    false = noise * often * drawn.astype(np.float32)
    params = [rng.normal(0, 0.1, (size, width)), np.eye(width), rng.normal(0, 0.1, (size, width)), np.log(drawn)]
    params = [p.astype(np.float32) for p in params]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    for step in range(1, steps + 1):
        before, turn, after, bias = params
        context = before @ turn
        true = 1 / (1 + np.exp(offset - bias - context @ after.T))
        error = data - (data + false) * true  # gradient of the log-likelihood by score
        back = error @ after
        gradients = [back @ turn.T, before.T @ back, error.T @ context, error.sum(axis=0)]
        for p, g, (a, b) in zip(params, gradients, moments):
            a += 0.1 * (g - a)
            b += 0.01 * (g * g - b)
            p += 0.03 * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-9)
    before, turn, after, bias = params
    scores = (before @ turn @ after.T + bias).astype(np.float64)
    top = scores.max(axis=1, keepdims=True)
    return (scores - top - np.log(np.exp(scores - top).sum(axis=1, keepdims=True))) / np.log(10)


def score_texts(docs: DataFrame, folds: int = 7, fold: int = 2, own_classes: int = 895, endings: int = 128,
                known_words: int = 200_000) -> DataFrame:
    """Score all whole texts of ``docs`` (doc_id, text) with what the texts outside the held-out fold teach.

    One row per document: doc_id, held_out, n_tokens (words and one end),
    n_known (tokens that training has seen), train_tokens, base_score (log10
    probability with one count added to every word's) and score (log10
    probability by the neural model: the token's class after the class of the
    token before, times the word's share of its class).

    Words are counted over all training texts. The counts of the
    ``known_words`` most frequent words go to every task; the others are joined.
    Null and empty texts consist of the end token. If nothing is left to learn
    from, all tokens are unknown. Rows that repeat or lack a doc_id are scored
    each on their own.
    """
    held_out = in_fold("doc_id", folds, fold)
    train = docs.where(~held_out)
    counts = cut_lineage(count_words(train))
    texts = train.count()
    n, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n, kinds = n + texts, kinds + (texts > 0)
    most = counts.orderBy(F.desc("n"), "word").limit(known_words).toArrow()
    top = list(zip(most["word"].to_pylist(), most["n"].to_pylist()))
    known, classes = dict(top), Classes({w: i for i, (w, _) in enumerate(top[:own_classes], 1)}, endings)
    least = top[-1] if len(top) == known_words else None
    table = train_log_bilinear(count_successions(train, classes))

    first_ending = 1 + len(classes.frequent)
    ending = first_ending + F.crc32(F.expr("substring(word, greatest(length(word) - 2, 1), 3)")) % endings
    own = F.col("word").isin([]) if not classes.frequent else (F.col("n") > top[:own_classes][-1][1]) | (
        (F.col("n") == top[:own_classes][-1][1]) & (F.col("word") <= F.lit(top[:own_classes][-1][0])))
    mass = np.ones(classes.total)  # of each ending: one for words never seen, and each word's count and one
    for r in counts.where(~own).groupBy(ending.alias("c")).agg(F.sum(F.col("n") + 1).alias("m")).collect():
        mass[r["c"]] += r["m"]
    share = np.log10(mass)
    share[:first_ending] = 0

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        row = TaskContext.get().partitionId() << 40
        for texts in batches:
            parts = []
            for block in text_blocks(texts, 8_000_000):
                codes, words, lengths = coded_words(split_words(block))
                tokens, before, doc = classes.sequences(codes, words, lengths)
                model = np.bincount(doc, table[before, tokens] - share[tokens], len(block))
                found = np.fromiter((known.get(w, 0) for w in words), np.int64, len(words))
                own_class = np.fromiter(map(classes.frequent.__contains__, words), bool, len(words))
                of_word = np.repeat(np.arange(len(block)), lengths)
                log = np.log10(found + 1)
                model += np.bincount(of_word, np.where(own_class, 0, log)[codes], len(block))
                rare = found[codes] == 0
                pairs, times = np.unique(of_word[rare] * max(len(words), 1) + codes[rare], return_counts=True)
                rare_doc, rare_word = np.divmod(pairs, max(len(words), 1))
                cuts = np.searchsorted(rare_doc, np.arange(len(block) + 1))
                parts.append(pd.DataFrame({
                    "row": np.arange(row, row + len(block)), "tokens": lengths + 1,
                    "known": lengths + int(n > 0) - np.bincount(of_word[rare], minlength=len(block)),
                    "counts": np.bincount(of_word, log[codes], len(block)), "model": model,
                    "words": [words[rare_word[a:b]] for a, b in zip(cuts, cuts[1:])],
                    "times": [times[a:b] for a, b in zip(cuts, cuts[1:])]}))
                row += len(block)
            yield pd.concat(parts) if parts else pd.DataFrame(columns=["row", "tokens", "known", "counts", "model", "words", "times"])

    scored = cut_lineage(docs.select("doc_id", held_out.alias("held_out"), text_udf(score, SCORED).asNondeterministic()("text").alias("s"))
                         .select("doc_id", "held_out", "s.*"))
    others = counts if least is None else counts.where(F.col("n") <= least[1])
    rest = (scored.select("row", F.inline(F.arrays_zip("words", "times"))).withColumnRenamed("words", "word")
            .join(others, "word").groupBy("row")
            .agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("logs")))
    more, logs = F.coalesce("more", F.lit(0)), F.coalesce("logs", F.lit(0.0))
    base = F.col("counts") + logs + float(np.log10(texts + 1)) - F.col("tokens") * float(np.log10(n + kinds + 1))
    return scored.drop("words", "times").join(rest, "row", "left").select(
        "doc_id", "held_out", F.col("tokens").alias("n_tokens"), (F.col("known") + more).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"), base.alias("base_score"), (F.col("model") + logs).alias("score"))
