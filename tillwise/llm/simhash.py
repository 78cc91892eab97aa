"""Near-duplicate groups by SimHash fingerprints and covering bit masks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.words import cut_lineage, text_udf

BITS = 64


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles (XXH64, seed 42), as a signed 64-bit value."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[shingle - 1:].tolist() or [len(line)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, ends)], "<u8")
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column | str, shingle: int = 3) -> Column:
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return text_udf(compute, "long")(text)


def covering_masks(distance: int) -> list[int]:
    """Bit masks such that two fingerprints within ``distance`` agree under at least one.

    Bit i carries a non-zero vector of ``distance + 1`` bits; mask v keeps the
    bits whose vector has odd parity with v. Up to ``distance`` differing bits
    leave a non-zero v that is even with all of them, and that mask hides them.
    """
    kinds = 2 ** (distance + 1) - 1
    return [sum(1 << i for i in range(BITS) if (v & (1 + i % kinds)).bit_count() % 2) for v in range(1, kinds + 1)]


def signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def near_links(nodes: DataFrame, distance: int) -> DataFrame:
    """Links (node, hub) that join exactly the fingerprints within ``distance`` bits.

    ``nodes`` has one row per fingerprint: node, fp. A fingerprint that shares
    a masked value with another is compared with it through the values
    ``distance / 2`` bits away, changing only bits that the mask hides: two
    fingerprints are near if and only if they have such a value in common.
    Each value links its fingerprints to the smallest, so no bucket, however
    large, is turned into pairs. ``distance`` must be 0 or 2.
    """
    if distance not in (0, 2):
        raise ValueError("distance must be 0 or 2")
    masks = covering_masks(distance)
    tables = nodes.select("node", "fp", F.explode(F.array(*[
        F.struct(F.lit(i).alias("table"), F.col("fp").bitwiseAND(F.lit(signed(m))).alias("kept"),
                 F.lit(signed(~m & (1 << BITS) - 1)).alias("hidden"))
        for i, m in enumerate(masks)])).alias("t")).select("node", "fp", "t.*")
    shared = tables.groupBy("table", "kept").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    found = tables.join(shared, ["table", "kept"]).groupBy("node", "fp").agg(F.bit_or("hidden").alias("hidden"))
    bits = F.array(*[F.lit(signed(1 << i)) for i in range(BITS)])
    changes = F.filter(bits, lambda b: b.bitwiseAND(F.col("hidden")) != 0)
    values = cut_lineage(found.select("node", F.explode(F.concat(F.array(F.lit(0).cast("long")), changes)).alias("change"), "fp")
                         .select("node", F.col("fp").bitwiseXOR(F.col("change")).alias("value")))
    hubs = values.groupBy("value").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    return values.join(hubs, "value").where("node != hub").select("node", "hub").distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """Connected components: (node, component) for every node of ``links`` (node, hub).

    Every round maps each node to the least node of its neighbourhood and
    contracts the links to those, until none is left; odd rounds order nodes by
    a hash, so that long chains shrink by a constant share as well. The
    component is its smallest node.
    """
    both = cut_lineage(links.select(F.col("node").alias("a"), F.col("hub").alias("b"))
                       .union(links.select(F.col("hub"), F.col("node"))).distinct())
    groups, turn = both.select(F.col("a").alias("node")).distinct().withColumn("component", F.col("node")), 0
    while not both.isEmpty():
        order = (lambda c: F.xxhash64(c, F.lit(turn))) if turn % 2 else (lambda c: F.col(c))
        ranked = lambda c: F.struct(order(c).alias("order"), F.col(c).alias("node"))
        step = cut_lineage(both.groupBy("a").agg(F.min(ranked("b")).alias("least"))
                           .select("a", F.least(ranked("a"), "least")["node"].alias("to")))
        groups = cut_lineage(groups.join(step, groups["component"] == step["a"], "left")
                             .select("node", F.coalesce("to", "component").alias("component")))
        ends = step.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        both = cut_lineage(both.join(step, "a").join(ends, "b").where("to != to_b")
                           .select(F.col("to").alias("a"), F.col("to_b").alias("b")).distinct())
        turn += 1
    smallest = groups.groupBy("component").agg(F.min("node").alias("smallest"))
    return groups.join(smallest, "component").select("node", F.col("smallest").alias("component"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by ``distance`` or fewer differing bits.

    ``docs`` has doc_id and text; one row per document comes back: doc_id,
    fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id
    that can be reached over links, its own included.

    Null and empty texts have fingerprint zero and are linked like any other.
    Rows that repeat a doc_id each keep their own row. A row without doc_id
    gets the component of its fingerprint, which is null if no row with that
    fingerprint has an id. An empty table gives no rows.
    """
    prints = cut_lineage(docs.select("doc_id", fingerprint_column("text", shingle).alias("fp")))
    nodes = prints.groupBy("fp").agg(F.min("doc_id").alias("node"))
    groups = linked_groups(near_links(nodes.where("node is not null"), distance))
    found = (nodes.join(groups, "node", "left")
             .select("fp", F.coalesce("component", "node").alias("component_id")))
    return prints.join(found, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest doc_id.

    All columns of ``docs`` stay as they are. Rows without doc_id cannot be
    told apart and stay; rows that repeat a doc_id are one document and stay or
    go together.
    """
    dropped = (near_duplicate_groups(docs, shingle, distance).where("doc_id != component_id")
               .select(F.col("doc_id").alias("dropped_id")).distinct())
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")
