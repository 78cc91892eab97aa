"""Packing of tokenised documents into training sequences of a fixed length.

Documents are tokenised once, where they lie; only the lengths of their pieces
move. The histogram of lengths, at most one row per length, decides on packing
patterns (which lengths share a sequence, and how often), and every piece finds
its place in a pattern by its rank among the pieces of its length.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillwise.llm.words import cut_lineage, text_udf

PUNCTUATION = b"""!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"""


class WordIds(dict):
    """Token ids of lower-case words, as little-endian 32-bit values.

    The tokenizer drops white space and never merges across it, so the ids of
    a text are those of its words in a row. Each word is encoded once per
    worker; beyond ``limit`` words the memory is emptied and fills anew.
    """

    def __init__(self, spec: str, limit: int = 400_000):
        super().__init__()
        self.tokenizer, self.limit = Tokenizer.from_str(spec), limit

    def __missing__(self, word: bytes) -> bytes:
        core = word.rstrip(PUNCTUATION)
        if core != word and core[-1:].isalpha() and b"'" not in core:
            return self[core] + self[word[len(core):]]
        if word.isalpha():
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(word.decode())], "<u4").tobytes()
        else:
            ids = self.whole(word.decode())
        if len(self) >= self.limit:
            self.clear()
        self[word] = ids
        return ids

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def text(self, text: str) -> bytes:
        raw = text.encode()
        if b"<|" in raw:  # may spell a special token, which is sensitive to case
            return self.whole(text)
        return b"".join(map(self.__getitem__, raw.lower().split()))


@lru_cache(maxsize=1)
def word_ids(spec: str) -> WordIds:
    return WordIds(spec)


def packing_patterns(histogram: dict[int, int], size: int) -> pd.DataFrame:
    """Shortest-pack-first over a histogram of lengths.

    Lengths are placed longest first, each into the pattern with the most room
    left, as often as it fits; what fits nowhere opens new sequences. One row
    per run of places: pieces of ``length`` whose rank is in ``[rank, rank +
    sequences * times)`` go to the sequences from ``first`` on, ``times`` of
    them behind each other from ``offset``. Every step uses up a length or a
    pattern, so the table grows with ``size`` and not with the corpus.
    """
    runs, room, opened = [], [], 0  # room: heap of (-free tokens, first sequence, sequences)
    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            if room and -room[0][0] >= length:
                free, first, sequences = heapq.heappop(room)
                free = -free
            else:
                free, first, sequences = size, opened, -(-left // (size // length))
                opened += sequences
            times = free // length
            full = min(sequences, left // times)
            rest = left - full * times if full < sequences else 0
            for count, each in ((full, times), (1 if rest else 0, rest)):
                if count:
                    runs.append((length, rank, first, count, each, size - free))
                    heapq.heappush(room, (each * length - free, first, count))
                    rank, left = rank + count * each, left - count * each
                    first, sequences = first + count, sequences - count
            if sequences:
                heapq.heappush(room, (-free, first, sequences))
    return pd.DataFrame(runs, columns=["length", "rank", "first", "sequences", "times", "offset"], dtype="int64")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, size: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences of ``size`` tokens.

    A document is its token ids and then ``end_id``; one longer than ``size``
    is cut into full pieces and a rest. One row per piece: doc_id, start,
    length, ids_crc32 (of its little-endian 32-bit ids), doc_tokens,
    sequence_id and offset.

    A null or empty text has only the end id. Rows that repeat a doc_id, or
    have none, are documents of their own. An empty table gives no rows, and
    other columns are ignored. ``tokenizer_file`` is ``word_bpe_49k.json`` in
    the folder TOKENIZER_DIR unless given; it must drop white space.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        spec = file.read()
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        ids_of, seen = word_ids(spec), [0] * (size + 1)
        for texts in batches:
            rows = []
            for text in texts:
                ids = ids_of.text(text or "") + end
                pieces = [ids[i:i + 4 * size] for i in range(0, len(ids), 4 * size)]
                lengths, ranks = [len(p) // 4 for p in pieces], []
                for length in lengths:
                    ranks.append(seen[length])
                    seen[length] += 1
                rows.append((len(ids) // 4, lengths, [zlib.crc32(p) for p in pieces], ranks))
            yield pd.DataFrame(rows, columns=["tokens", "lengths", "crcs", "ranks"])

    schema = "tokens long, lengths array<int>, crcs array<long>, ranks array<long>"
    cut = text_udf(cut, schema).asNondeterministic()  # ranks count the pieces of a length within the task
    pieces = cut_lineage(
        docs.select("doc_id", F.spark_partition_id().alias("part"), cut("text").alias("cut"))
        .select("doc_id", "part", "cut.tokens", F.posexplode(F.arrays_zip("cut.lengths", "cut.crcs", "cut.ranks")))
        .select("doc_id", "part", (F.col("pos") * F.lit(size).cast("long")).alias("start"),
                F.col("col.lengths").alias("length"), F.col("col.crcs").alias("ids_crc32"),
                F.col("tokens").alias("doc_tokens"), F.col("col.ranks").alias("rank")))

    per_task = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = packing_patterns(histogram, size).sort_values(["length", "rank"])
    span = 1 + max(histogram.values(), default=0)

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        keys = (runs["length"] * span + runs["rank"]).to_numpy()
        run = runs.iloc[np.searchsorted(keys, (lengths.astype("int64") * span + ranks).to_numpy(), "right") - 1]
        nth = ranks.to_numpy() - run["rank"].to_numpy()
        sequences = run["sequences"].to_numpy()
        return pd.DataFrame({
            "sequence_id": run["first"].to_numpy() + nth % sequences,
            "offset": run["offset"].to_numpy() + nth // sequences * lengths.to_numpy(),
        })

    return (
        pieces.join(offsets, ["length", "part"])
        .select("doc_id", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens",
                place("length", F.col("rank") + F.col("earlier")).alias("at"))
        .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "at.sequence_id", "at.offset")
    )
