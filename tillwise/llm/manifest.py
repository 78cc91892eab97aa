"""Merkle manifest of a dataset: digest trees whose parents keep the hash states of SHA-256 before each child.

A parent's digest covers the digests of up to three children, 64 hexadecimal
digits each. Those fill exactly one block of SHA-256, so the state before each
child is eight integers that can be stored. To find the root after one leaf
changed, each parent on its way resumes the state before that child, takes the
new digest and its right siblings, and never reads the left ones.

Trees are built bottom up in blocks of bounded size, at any number of leaves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.words import cut_lineage

FANOUT = 3
PRIMES = np.array([n for n in range(2, 312) if all(n % d for d in range(2, int(n**0.5) + 1))], float)
#: Round constants and first state of SHA-256: the fractions of the cube and square roots of the first primes.
ROUNDS = (np.cbrt(PRIMES) % 1 * 2**32).astype(np.uint32)
FIRST_STATE = (np.sqrt(PRIMES[:8]) % 1 * 2**32).astype(np.uint32)


def compress(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """SHA-256 states (n, 8) after one more block (n, 64 bytes) each."""
    turn = lambda x, n: x >> np.uint32(n) | x << np.uint32(32 - n)
    words = list(np.ascontiguousarray(blocks).view(">u4").astype(np.uint32).T)
    for i in range(16, 64):
        early, late = words[i - 15], words[i - 2]
        words.append(words[i - 16] + (turn(early, 7) ^ turn(early, 18) ^ early >> np.uint32(3))
                     + words[i - 7] + (turn(late, 17) ^ turn(late, 19) ^ late >> np.uint32(10)))
    a, b, c, d, e, f, g, h = states.T
    for k, word in zip(ROUNDS, words):
        mixed = h + (turn(e, 6) ^ turn(e, 11) ^ turn(e, 25)) + (e & f ^ ~e & g) + k + word
        a, b, c, d, e, f, g, h = (mixed + (turn(a, 2) ^ turn(a, 13) ^ turn(a, 22)) + (a & b ^ a & c ^ b & c), a, b, c, d + mixed, e, f, g)
    return states + np.stack((a, b, c, d, e, f, g, h), axis=1)


def closing_blocks(children: np.ndarray) -> np.ndarray:
    """The padding block that ends the message of a parent with so many ``children``."""
    blocks = np.zeros((len(children), 64), np.uint8)
    blocks[:, 0] = 128
    blocks[:, 56:] = (np.asarray(children) * 512).astype(">u8").view(np.uint8).reshape(-1, 8)
    return blocks


def hex_digits(states: np.ndarray) -> np.ndarray:
    """Finished states as lowercase hexadecimal digits (n, 64 bytes)."""
    digits = np.frombuffer(states.astype(">u4").tobytes().hex().encode(), np.uint8)
    return digits.reshape(-1, 64)


def grow(digests: np.ndarray, levels: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Digests of each level from the leaves (n, 64) up, and per level of parents the states before each child slot."""
    tree, kept = [digests], []
    for _ in range(levels):
        below = tree[-1]
        parents = -(-len(below) // FANOUT)
        children = np.minimum(FANOUT, len(below) - FANOUT * np.arange(parents))
        states = np.zeros((parents, FANOUT + 1, 8), np.uint32)
        states[:, 0] = FIRST_STATE
        for slot in range(FANOUT):
            has = np.flatnonzero(children > slot)
            states[has, slot + 1] = compress(states[has, slot], below[has * FANOUT + slot])
        last = states[np.arange(parents), children]
        tree.append(hex_digits(compress(last, closing_blocks(children))))
        kept.append(states[:, :FANOUT])
    return tree, kept


def fold(new: np.ndarray, place: np.ndarray, tree: list[np.ndarray], kept: list[np.ndarray]) -> np.ndarray:
    """Top digests (n, 64) that follow if each of the ``new`` digests alone stood at its ``place`` among the leaves."""
    for below, states in zip(tree, kept):
        parent, slot = np.divmod(place, FANOUT)
        children = np.minimum(FANOUT, len(below) - FANOUT * parent)
        state = compress(states[parent, slot], new)
        for right in range(1, FANOUT):
            has = np.flatnonzero(slot + right < children)
            state[has] = compress(state[has], below[place[has] + right])
        new, place = hex_digits(compress(state, closing_blocks(children))), parent
    return new


def siblings(tree: list[np.ndarray], above: bytes) -> list[bytes]:
    """For each leaf the digests of its siblings, level by level and left to right, then those ``above`` this tree."""
    paths = [above]
    for level in reversed(tree[:-1]):
        digits = [d.tobytes() for d in level]
        runs = [digits[i:i + FANOUT] for i in range(0, len(digits), FANOUT)]
        paths = [b"".join(run[:i] + run[i + 1:]) + path for run, path in zip(runs, paths) for i in range(len(run))]
    return paths


def fold_above(new: np.ndarray, steps: list[bytes]) -> np.ndarray:
    """``fold`` for digests that share their way: each step is a state and the blocks that follow the new digest."""
    for step in steps:
        repeat = lambda part, kind: np.tile(np.frombuffer(part, kind), (len(new), 1))
        state = compress(repeat(step[:32], np.uint32), new)
        for i in range(32, len(step), 64):
            state = compress(state, repeat(step[i:i + 64], np.uint8))
        new = hex_digits(state)
    return new


def as_digits(digests: pd.Series) -> np.ndarray:
    return np.frombuffer("".join(digests).encode(), np.uint8).reshape(-1, 64)


def unpack(block: pd.Series) -> tuple[list[np.ndarray], list[np.ndarray]]:
    return ([np.frombuffer(level, np.uint8).reshape(-1, 64) for level in block["digests"]],
            [np.frombuffer(level, np.uint32).reshape(-1, FANOUT, 8) for level in block["states"]])


def build_blocks(nodes: DataFrame, height: int) -> DataFrame:
    """Trees over up to 3**height consecutive ``nodes`` (tree, at, digest): tree, block, top, digests and states by level."""
    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        levels = height
        if key[1] == 0:  # a tree's only block ends where a single node is left
            levels = next(n for n in range(height + 1) if FANOUT**n >= len(rows))
        tree, kept = grow(as_digits(rows.sort_values("at")["digest"]), levels)
        return pd.DataFrame([(*key, tree[-1].tobytes().decode(), [x.tobytes() for x in tree], [x.tobytes() for x in kept])])

    block = F.floor(F.col("at") / FANOUT**height).alias("block")
    return nodes.groupBy("tree", block).applyInPandas(build, "tree long, block long, top string, digests array<binary>, states array<binary>")


def ways_down(blocks: DataFrame, height: int, over_sources: bool) -> DataFrame:
    """The way from every child of ``blocks`` to the root: siblings' digests, and steps for ``fold_above``."""
    def descend(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        block = rows.iloc[0]
        tree, kept = unpack(block)
        out = []
        for at, path in enumerate(siblings(tree, block["above"])):
            steps, place = [], at
            for below, states in zip(tree, kept):
                parent, slot = divmod(place, FANOUT)
                run = below[FANOUT * parent:FANOUT * (parent + 1)]
                steps.append(states[parent, slot].tobytes() + run[slot + 1:].tobytes() + closing_blocks([len(run)]).tobytes())
                place = parent
            subroot = tree[0][at].tobytes().decode() if over_sources else block["subroot"]
            out.append((key[0], key[1] * FANOUT**height + at, path, steps + list(block["steps"]), subroot))
        return pd.DataFrame(out)

    return blocks.groupBy("tree", "block").applyInPandas(descend, "tree long, at long, above binary, steps array<binary>, subroot string")


def record_digest(columns: dict[str, Column]) -> Column:
    """SHA-256 of all values in order: ``-`` for null, else the number of UTF-8 bytes, a colon and the value."""
    texts = [c.cast("string") for c in columns.values()]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def number_leaves(rows: DataFrame) -> DataFrame:
    """Add ``tree`` (number of the source, null first, then bytewise) and ``at`` (place within it, by doc_id).

    Rows are range-partitioned and sorted; each partition is numbered on from
    what the ones before it hold, of which the driver sees one row each.
    """
    order = ["source", "doc_id", "leaf", "row"]
    ranged = cut_lineage(rows.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order))
    ranged = ranged.withColumn("part", F.spark_partition_id())
    counts = ranged.groupBy("part", "source").agg(F.count("*").alias("n")).withColumn("run", F.struct("source", "n"))
    parts = counts.groupBy("part").agg(F.min("run").alias("first"), F.max("run").alias("last"), F.count("*").alias("sources")).orderBy("part").collect()
    begin, trees, last, held = {}, 0, None, 0
    for p in parts:
        goes_on = trees > 0 and p["first"]["source"] == last
        begin[p["part"]] = (trees - goes_on, held * goes_on)
        held = p["last"]["n"] + (held if goes_on and p["sources"] == 1 else 0)
        trees, last = trees - goes_on + p["sources"], p["last"]["source"]

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree, at, source = None, 0, None
        for batch in batches:
            if not len(batch):
                continue
            codes, sources = pd.factorize(batch["source"], use_na_sentinel=False)
            same = lambda a, b: a == b or (pd.isna(a) and pd.isna(b))
            if tree is None:
                tree, at = begin[batch["part"].iat[0]]
            elif not same(source, sources[0]):
                tree, at = tree + 1, 0
            places = batch.groupby(codes).cumcount().to_numpy() + np.where(codes == 0, at, 0)
            yield batch.drop(columns=["part", "row"]).assign(tree=tree + codes, at=places)
            tree, at, source = tree + codes[-1], places[-1] + 1, sources[-1]

    kept = [f for f in ranged.schema.fields if f.name not in ("part", "row")]
    return ranged.mapInPandas(number, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept) + ", tree long, at long")


def verify_documents(docs: DataFrame, current: dict[str, Column], height: int = 8) -> DataFrame:
    """Check every document as it is now against the manifest of the dataset as recorded.

    ``docs`` holds the recorded rows (doc_id, source, lang, n_chars, text);
    ``current`` gives the present value of columns that may have changed since.
    One row per document comes back: doc_id, leaf, subroot (of its source),
    root, proof (the digests of all siblings on its way to the root),
    folded_root (what the root would be with the present document alone
    changed) and verified, whether that is the recorded root.

    Nulls count as values of their own. Repeated rows are leaves of their own
    side by side; rows without doc_id come first in their source, and rows
    without source form the first tree. An empty table gives no rows. Blocks
    hold 3**height leaves.
    """
    recorded = {c: F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")}
    rows = cut_lineage(docs.select("doc_id", "source", record_digest(recorded).alias("leaf"), record_digest(recorded | current).alias("now")))
    leaves = cut_lineage(number_leaves(rows).withColumn("block", F.floor(F.col("at") / FANOUT**height)))
    result = "doc_id {}, leaf string, subroot string, root string, proof string, folded_root string, verified boolean".format(
        docs.schema["doc_id"].dataType.simpleString())
    if leaves.isEmpty():
        return docs.sparkSession.createDataFrame([], result)
    floors, nodes, over_sources = [], leaves.select("tree", "at", F.col("leaf").alias("digest")), False
    while True:
        floors.append((cut_lineage(build_blocks(nodes, height)), over_sources))
        blocks = floors[-1][0]
        if blocks.where("block > 0").isEmpty():
            if over_sources:
                break
            over_sources = True
            nodes = blocks.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), F.col("top").alias("digest"))
        else:
            nodes = blocks.select("tree", F.col("block").alias("at"), F.col("top").alias("digest"))
    root = blocks.first()["top"]
    ways = blocks.select("tree", "block", F.lit(b"").alias("above"), F.array().cast("array<binary>").alias("steps"), F.lit("").alias("subroot"))
    for (upper, of_sources), (_, below_of_sources) in zip(floors[:0:-1], floors[-2::-1]):
        ways = ways_down(upper.join(ways, ["tree", "block"]), height, of_sources)
        to_tree = of_sources and not below_of_sources
        ways = cut_lineage(ways.select(F.col("at" if to_tree else "tree").alias("tree"), (F.lit(0).cast("long") if to_tree else F.col("at")).alias("block"),
                                       "above", "steps", "subroot"))

    def check(rows: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        rows, block = rows.sort_values("at"), blocks.iloc[0]
        tree, kept = unpack(block)
        folded = fold_above(fold(as_digits(rows["now"]), np.arange(len(rows)), tree, kept), block["steps"])
        folded = [x.tobytes().decode() for x in folded]
        return pd.DataFrame({"doc_id": rows["doc_id"], "leaf": rows["leaf"], "subroot": block["subroot"], "root": root,
                             "proof": [p.decode() for p in siblings(tree, block["above"])], "folded_root": folded,
                             "verified": [f == root for f in folded]})

    known = floors[0][0].join(ways, ["tree", "block"]).withColumnsRenamed({"tree": "of_tree", "block": "of_block"})
    return leaves.groupBy("tree", "block").cogroup(known.groupBy("of_tree", "of_block")).applyInPandas(check, result)
