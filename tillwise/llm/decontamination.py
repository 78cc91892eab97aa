"""Removal of benchmark passages from training documents."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.words import LETTERS_AND_DIGITS, cut_lineage, text_udf

HITS = "n_words long, n_hit long, starts array<long>, ends array<long>, items array<string>, clean string"


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode().translate(LETTERS_AND_DIGITS).split()


class Windows:
    """The windows of benchmark items: exact word sequences with the items that hold them."""

    def __init__(self, items: list[tuple[str, str | None]], size: int):
        self.size = size
        self.full: dict[bytes, set[str]] = defaultdict(set)
        self.short: dict[bytes, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            words = words_of(text)
            if 0 < len(words) < size:
                self.short[words[0]][tuple(words)].add(item)
            for i in range(len(words) - size + 1):
                self.full[b" ".join(words[i:i + size])].add(item)
        self.full, self.short = dict(self.full), {k: dict(v) for k, v in self.short.items()}

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie inside an occurrence of a window, and the items whose windows occur."""
        edge, items = np.zeros(len(words) + 1, np.int64), set()
        if len(words) >= self.size and self.full:
            line = b" ".join(words)
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
            starts = [0, *(ends[:-1] + 1).tolist()]
            full = self.full
            for i, window in enumerate([line[a:b] for a, b in zip(starts, ends[self.size - 1:].tolist())]):
                if window in full:
                    items |= full[window]
                    edge[i] += 1
                    edge[i + self.size] -= 1
        if self.short:
            for i in [i for i, word in enumerate(words) if word in self.short]:
                for window, holders in self.short[words[i]].items():
                    if tuple(words[i:i + len(window)]) == window:
                        items |= holders
                        edge[i] += 1
                        edge[i + len(window)] -= 1
        return np.cumsum(edge[:-1]) > 0, items


def runs_of(flags: np.ndarray) -> np.ndarray:
    """First index and index behind the last of every run of true flags."""
    return np.flatnonzero(np.diff(np.concatenate(([False], flags, [False])).astype(np.int8))).reshape(-1, 2)


def without(text: str, runs: np.ndarray) -> str:
    """The text without the stretch from the first to the last word of each run of words."""
    raw = text.encode()
    inside = np.frombuffer(raw.translate(LETTERS_AND_DIGITS), np.uint8)
    words = runs_of((inside != 32))
    kept, at = [], 0
    for first, behind in runs:
        kept.append(raw[at:words[first, 0]])
        at = words[behind - 1, 1]
    return b"".join([*kept, raw[at:]]).decode()


def scan_column(items: list[tuple[str, str | None]], size: int, *found: Column | str) -> Column:
    """Hits of the items' windows in a text, added to those ``found`` before.

    ``found`` are the text and the runs of hit words (starts, ends) and items so far.
    """
    windows = Windows(items, size)

    def scan(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, starts, ends, before in zip(*batch):
                words = words_of(text)
                hit, new = windows.find(words)
                for start, end in zip(starts, ends):
                    hit[start:end] = True
                runs = runs_of(hit)
                clean = without(text, runs) if len(runs) else None
                rows.append((len(words), int(hit.sum()), runs[:, 0], runs[:, 1], sorted(new.union(before)), clean))
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "starts", "ends", "items", "clean"])

    return text_udf(scan, HITS).asNondeterministic()(*found)  # else a filter on the hits scans a second time


def benchmark_blocks(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[str, str | None]]]:
    """The items (item_id as text, text) in blocks of about ``limit`` characters; one block at least."""
    blocks = -(-(benchmark.agg(F.sum(F.length("text"))).first()[0] or 0) // limit) or 1
    items = benchmark.where("text is not null").select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text")
    for i in range(blocks):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == i).collect()]


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10, limit: int = 50_000_000) -> DataFrame:
    """``docs`` with a column ``benchmark_hits``: n_words, n_hit, starts, ends, items and clean.

    A window is ``size`` consecutive words of an item, or all words of a shorter
    item. Each document word inside any occurrence of a window counts as hit;
    ``starts`` and ``ends`` bound the runs of hit words, ``items`` holds the ids of items with occurring windows, and ``clean`` the
    text without the hit stretches (null if there are none).

    The windows are broadcast. A benchmark of more than ``limit`` characters is
    taken in blocks of that size, one scan each, so that no task holds more.
    A null text has no words; a null item_id counts as an empty id. Without
    benchmark items nothing is hit. A column named benchmark_hits is replaced.
    """
    nothing = [F.array().cast("array<long>"), F.array().cast("array<long>"), F.array().cast("array<string>")]
    for turn, items in enumerate(benchmark_blocks(benchmark, limit)):
        docs = cut_lineage(docs) if turn else docs
        before = [F.col(f"benchmark_hits.{c}") for c in ("starts", "ends", "items")] if turn else nothing
        docs = docs.withColumn("benchmark_hits", scan_column(items, size, "text", *before))
    return docs


def remove_contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10, drop_share: float = 0.5) -> DataFrame:
    """Cut benchmark passages out of ``docs``; all columns stay, ``n_chars`` follows the text.

    A document of which ``drop_share`` or more of the words are hit goes as a
    whole. Documents without a hit stay as they are, null texts included.
    """
    hits = F.col("benchmark_hits")
    found = find_contamination(docs, benchmark, size).where(
        (hits["n_hit"] == 0) | (hits["n_hit"] < drop_share * hits["n_words"]))
    clean = found.withColumn("text", F.coalesce(hits["clean"], "text"))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(hits["n_hit"] > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return clean.select(docs.columns)


def contamination_report(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, items_sha256 and contaminated.

    ``items_sha256`` digests the ids of the items found, sorted as text and
    joined by commas.
    """
    hits = F.col("benchmark_hits")
    return find_contamination(docs.select("doc_id", "text"), benchmark, size).select(
        "doc_id", hits["n_words"].alias("n_words"), hits["n_hit"].alias("n_hit"),
        F.size(hits["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"),
        (hits["n_hit"] > 0).alias("contaminated"))
