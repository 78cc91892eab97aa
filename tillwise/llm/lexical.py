"""Ranked lexical search: the best documents for each item of a set, by weighted and saturated term counts.

Documents are indexed once for the terms that the items use. Each item's
documents are then grouped by which of its terms they hold, one bit a term.
A group's score is at most the sum of its terms' best contributions, so groups
are scored in descending order of that bound until none can reach the result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.words import LETTERS_AND_DIGITS, cut_lineage, text_udf


def term_counts(text: str | None) -> Counter:
    return Counter((text or "").encode().translate(LETTERS_AND_DIGITS).split())


def index_documents(docs: DataFrame, codes: dict[bytes, int]) -> DataFrame:
    """doc_id, n (terms with repeats) and the ``terms`` in ``codes`` that the text holds, ascending, with their ``counts``."""
    def index(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                words = (text or "").encode().translate(LETTERS_AND_DIGITS).split()
                known = Counter(map(codes.get, words))
                known.pop(None, None)
                terms = sorted(known)
                rows.append((len(words), terms, [known[t] for t in terms]))
            yield pd.DataFrame(rows, columns=["n", "terms", "counts"])

    found = text_udf(index, "n long, terms array<int>, counts array<int>")("text")
    return cut_lineage(docs.select("doc_id", found.alias("found")).select("doc_id", "found.*"))


class DocumentBlock:
    """Term counts of some documents, ready to be searched for many items."""

    def __init__(self, rows: pd.DataFrame, mean_length: tuple[int, int]):
        held = rows["terms"].map(len).to_numpy()
        self.ids, doc = rows["doc_id"].to_numpy(), np.repeat(np.arange(len(rows)), held)
        self.terms, code = np.unique(np.concatenate(rows["terms"].to_list()), return_inverse=True)
        tf = np.concatenate(rows["counts"].to_list()).astype(np.int64)
        total, documents = mean_length
        m = 75 + 25 * rows["n"].to_numpy() * documents // total
        self.impact = 1_000_000_000 * tf // (1000 * tf + 12 * m[doc])
        self.key = doc * len(self.terms) + code  # ascending, as terms are within a document
        by_term = np.argsort(code, kind="stable")
        self.holders, self.first = doc[by_term], np.searchsorted(code[by_term], np.arange(len(self.terms) + 1))
        self.peak = np.maximum.reduceat(self.impact[by_term], self.first[:-1])

    def search(self, terms: np.ndarray, gains: np.ndarray, k: int, best: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """``best`` (negative score, doc_id), at most ``k``, after the documents of this block.

        ``terms`` ascend; ``gains`` are their weights times their count in the item.
        """
        code = np.searchsorted(self.terms, terms)
        here = (code < len(self.terms)) & (self.terms[np.minimum(code, len(self.terms) - 1)] == terms)
        code, gains = code[here], gains[here]
        present = np.zeros((len(code), len(self.ids)), bool)
        for row, c in zip(present, code):
            row[self.holders[self.first[c]:self.first[c + 1]]] = True
        docs = np.flatnonzero(present.any(axis=0))
        masks = np.ascontiguousarray(np.packbits(present[:, docs], axis=0).T)
        _, sample, group = np.unique(masks.view(f"V{masks.shape[1]}").ravel() if len(docs) else [], return_index=True, return_inverse=True)
        bounds = (gains * self.peak[code]) @ present[:, docs[sample]]
        order = np.argsort(-bounds, kind="stable")
        docs, ends = docs[np.argsort(np.argsort(order)[group], kind="stable")], np.cumsum(np.bincount(group, minlength=len(order))[order])
        at, done = 0, 0
        while at < len(order) and not (len(best) == k and bounds[order[at]] < -best[-1][0]):
            upto = np.searchsorted(ends, done + k)  # masks that hold the next k documents
            at = min(len(order), upto + 1)
            some, done = docs[done:ends[at - 1]], ends[at - 1]
            wanted = some[:, None] * len(self.terms) + code
            place = np.minimum(np.searchsorted(self.key, wanted), len(self.key) - 1)
            scores = np.where(self.key[place] == wanted, self.impact[place], 0) @ gains
            best = sorted(best + [(-s, i) for s, i in zip(scores.tolist(), self.ids[some].tolist()) if s > 0])[:k]
        return best


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, block_bytes: int = 8_000_000) -> DataFrame:
    """The ``k`` documents with the highest score for each item: item_id, rank (from 1), doc_id, score.

    ``docs`` has doc_id and text, ``items`` item_id and text. Equal scores go
    to the smaller doc_id; documents with score 0 are left out, and items
    without any term that a document holds give no rows. Null texts have no
    terms. Repeated items count once; different texts under one item_id are
    ranked each for itself. Rows of ``docs`` without doc_id count in the
    statistics but cannot be named in a result; repeated ones are documents of
    their own.

    Items go to the executors in blocks of about ``block_bytes`` of text.
    """
    items = cut_lineage(items.select("item_id", "text").where("text is not null").distinct())
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // block_bytes))
    parts = [rank_block(docs, [(r["item_id"], term_counts(r["text"])) for r in rows], items, k)
             for b in range(blocks)
             for rows in [items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()]]
    result = parts[0]
    for part in parts[1:]:
        result = result.union(part)
    return result


def rank_block(docs: DataFrame, asked: list[tuple[object, Counter]], items: DataFrame, k: int) -> DataFrame:
    codes = {term: i for i, term in enumerate(sorted({t for _, terms in asked for t in terms}))}
    index = index_documents(docs, codes)
    documents, length = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = index.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = np.zeros(len(codes), np.int64)
    for term, df in held:
        weights[term] = floor(1000 * log((2 * documents + 2) / (2 * df + 1)))
    queries = []
    for _, terms in asked:
        own = np.array(sorted(codes[t] for t in terms), np.int64)
        times = {codes[t]: n for t, n in terms.items()}
        queries.append((own, weights[own] * np.array([times[c] for c in own.tolist()], np.int64)))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [[] for _ in queries]
        for batch in batches:
            if len(batch):
                block = DocumentBlock(batch, (length, documents))
                best = [block.search(*query, k, found) for query, found in zip(queries, best)]
        yield pd.DataFrame([(item, doc_id, -score) for item, found in enumerate(best) for score, doc_id in found], columns=["item", "doc_id", "score"])

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    found = index.where("doc_id is not null and size(terms) > 0").mapInPandas(search, f"item int, doc_id {doc_type}, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(asked)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
