"""Language of texts by scripts, letter sequences and Viterbi over words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.folds import even_sample, in_fold
from tillwise.llm.words import coded_words, text_blocks, text_udf

#: First code points of ranges and the script that they begin.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Indic"), (0x0E00, "Thai"), (0x0E80, "other"), (0x10A0, "Georgian"),
    (0x1100, "Hangul"), (0x1200, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"),
    (0x3040, "Kana"), (0x3100, "Han"), (0xAC00, "Hangul"), (0xD7B0, "other"), (0xF900, "Han"), (0xFB00, "other"),
    (0x20000, "Han"),
]
STARTS = np.array([start for start, _ in SCRIPTS])
NAMES = sorted({name for _, name in SCRIPTS})
SCRIPT_OF_RANGE = np.array([NAMES.index(name) for _, name in SCRIPTS])
BUCKETS = 1 << 17


@lru_cache(maxsize=1)
def is_letter() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def letters_in(words: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every letter in ``words``, in lower case: its word's number, its script, and its hashed three-letter sequence.

    The sequence is the letter between its neighbours, where a word's end
    counts as one; other characters are skipped.
    """
    line = np.frombuffer(b"\n".join([*words, b""]).decode().lower().encode("utf-32-le"), "<u4").astype(np.int64)
    line = line[is_letter()[line] | (line == 10)]
    letter = line != 10
    around = np.concatenate(([10], line, [10]))
    grams = (around[:-2] * 1_000_003 + around[1:-1] * 7_919 + around[2:] * 104_729) % BUCKETS
    return (np.cumsum(~letter)[letter], SCRIPT_OF_RANGE[np.searchsorted(STARTS, line[letter], "right") - 1], grams[letter])


class LanguageModel(NamedTuple):
    languages: list[str]
    grams: np.ndarray    # log-probability of each hashed sequence (row) in each language (column)
    scripts: np.ndarray  # per script and language: 0, or a penalty that rules the language out

    def score(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability of every word in every language, and whether the word has letters."""
        word, script, grams = letters_in(words)
        lettered = np.bincount(word, minlength=len(words)) > 0
        scores = np.stack([np.bincount(word, column[grams], len(words)) for column in self.grams.T], axis=1)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        scores[word[first]] += self.scripts[script[first]]
        return scores.astype(np.float32), lettered


def fit_languages(labelled: DataFrame, sample_rows: int = 1000) -> LanguageModel | None:
    """Learn from about ``sample_rows`` whole texts of each language of ``labelled`` (doc_id, text, lang).

    Returns None if no text has a language.
    """
    known = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, group in batch.groupby("lang"):
                for block in text_blocks(group["text"]):
                    codes, words, _ = coded_words(t.encode().split() for t in block)
                    word, script, grams = letters_in(words)
                    often = np.bincount(codes, minlength=len(words))[word]
                    n = np.concatenate((np.bincount(grams, often, BUCKETS), np.bincount(script, often, len(NAMES))))
                    seen = np.flatnonzero(n)
                    yield pd.DataFrame({"lang": lang, "item": seen, "n": n[seen].astype(np.int64)})

    found = (even_sample(known, "lang", sample_rows).select("lang", "text").mapInPandas(count, "lang string, item int, n long")
             .groupBy("lang", "item").agg(F.sum("n").alias("n")).toPandas())
    if found.empty:
        return None
    languages = sorted(found["lang"].unique())
    counts = np.zeros((BUCKETS + len(NAMES), len(languages)))
    counts[found["item"], found["lang"].map(languages.index)] = found["n"]
    grams, scripts = counts[:BUCKETS], counts[BUCKETS:]
    kinds = (grams.sum(axis=1) > 0).sum()
    written = scripts >= 0.01 * scripts.sum(axis=0)
    return LanguageModel(
        languages, np.log((grams + 0.5) / (grams.sum(axis=0) + 0.5 * kinds)).astype(np.float32),
        np.where(written | ~written.any(axis=1, keepdims=True), 0, -1000).astype(np.float32))


def label_words(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word, where every change of language costs ``penalty``.

    ``scores`` has the words of all texts in a row. Viterbi runs over all texts
    at once, one word of each per step; texts that have ended drop out.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
    best = np.zeros((len(lengths), scores.shape[1]), np.float32)
    own = np.arange(scores.shape[1], dtype=np.int16)
    back = np.zeros(scores.shape, np.int16)
    for t, n in enumerate(active):
        rows, now = starts[:n] + t, best[:n]
        top = now.argmax(axis=1)
        switch = now[np.arange(n), top][:, None] - np.float32(penalty)
        back[rows] = np.where(now >= switch, own, top[:, None])
        np.maximum(now, switch, out=now)
        now += scores[rows]
    state, labels = best.argmax(axis=1), np.zeros(len(scores), np.int16)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        rows = starts[:n] + t
        labels[rows] = state[:n]
        state[:n] = back[rows, state[:n]]
    return labels


def language_column(text: Column | str, model: LanguageModel, penalty: float = 12.0) -> Column:
    """Per text: lang, score, and the spans of words in one language (span_langs, span_words).

    Only words with letters count; ``score`` is the share of them in ``lang``,
    which most words have. Without letters, lang is ``und`` and score zero.
    """
    names = np.array([*model.languages, "und"], object)

    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for block in text_blocks(texts, 8_000_000):
                codes, words, lengths = coded_words(t.encode().split() for t in block)
                table, lettered = model.score(words)
                lettered = lettered[codes]
                doc = np.repeat(np.arange(len(block)), lengths)[lettered]
                lengths = np.bincount(doc, minlength=len(block))
                labels = label_words(table[codes[lettered]], lengths, penalty)
                counts = np.bincount(doc * len(model.languages) + labels, minlength=len(block) * len(model.languages)).reshape(len(block), -1)
                winner = np.where(lengths > 0, counts.argmax(axis=1), len(model.languages))
                share = counts.max(axis=1) / np.maximum(lengths, 1)
                edges = np.flatnonzero(np.concatenate(([True], (np.diff(labels) != 0) | (np.diff(doc) != 0)))) if len(labels) else np.zeros(0, int)
                span_langs, span_words = names[labels[edges]], np.diff(np.append(edges, len(labels))).astype(np.int16)
                cuts = np.searchsorted(doc[edges], np.arange(len(block) + 1))
                rows.append(pd.DataFrame({
                    "lang": names[winner], "score": share,
                    "span_langs": [span_langs[a:b] for a, b in zip(cuts, cuts[1:])],
                    "span_words": [span_words[a:b] for a, b in zip(cuts, cuts[1:])]}))
            yield pd.concat(rows) if rows else pd.DataFrame({"lang": [], "score": [], "span_langs": [], "span_words": []})

    return text_udf(identify, "lang string, score double, span_langs array<string>, span_words array<int>")(text)


def identify_languages(docs: DataFrame, folds: int = 3, fold: int = 1) -> DataFrame:
    """Predict the language of every document: doc_id, held_out, lang_pred, score, span_langs, span_words.

    Learns from the texts and languages outside the held-out fold. A null text,
    or one without letters, is ``und`` with score zero. If nothing can be
    learned, every text is. A text in a script that no learned language uses
    gets any of them.
    """
    held_out = in_fold("doc_id", folds, fold)
    model = fit_languages(docs.where(~held_out))
    if model is None:
        return docs.select("doc_id", held_out.alias("held_out"), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.array().cast("array<string>").alias("span_langs"), F.array().cast("array<int>").alias("span_words"))
    return docs.select("doc_id", held_out.alias("held_out"), language_column("text", model).alias("l")).select(
        "doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score", "l.span_langs", "l.span_words")
