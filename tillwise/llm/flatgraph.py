"""Near-duplicate vectors found by range search on a flat, robust-pruned graph.

Vectors are dealt to overlapping cluster shards. Each shard builds a graph
whose nodes keep a few diverse neighbours; the adjacency lists of all shards
are united to one flat graph. Every vector then searches each of its shards
from the medoids, and keeps expanding while it finds vectors within range.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.simhash import linked_groups
from tillwise.llm.words import cut_lineage

#: Scores that one batch of searches holds at a time.
BATCH_CELLS = 1 << 20


def range_search(graph: np.ndarray, x: np.ndarray, queries: np.ndarray, starts: np.ndarray, width: int, within: float) -> tuple[np.ndarray, np.ndarray]:
    """Nodes that a greedy search reaches for each query, and their inner products with it (-inf in empty places).

    Each round expands all nodes that are among the ``width`` best so far or
    score at least ``within``, until none is left: so the search widens as
    long as nodes in range turn up.
    """
    seen, last = np.zeros(len(queries) * len(x), bool), np.empty(len(queries) * len(x), np.int64)
    nodes, scores = np.zeros((len(queries), 0), np.int64), np.zeros((len(queries), 0), np.float32)
    done, filled = np.zeros(scores.shape, bool), np.zeros(len(queries), np.int64)
    cells = (np.arange(len(queries))[:, None] * len(x) + starts).ravel()
    while len(cells):
        seen[cells] = True
        rows, new = np.divmod(cells, len(x))
        place = filled[rows] + np.arange(len(rows)) - np.searchsorted(rows, rows)
        filled += np.bincount(rows, minlength=len(queries))
        if filled.max() > nodes.shape[1]:
            more = ((0, 0), (0, filled.max() + 64 * width - nodes.shape[1]))
            nodes, done = np.pad(nodes, more), np.pad(done, more)
            scores = np.pad(scores, more, constant_values=-np.inf)
        nodes[rows, place], scores[rows, place] = new, np.einsum("ij,ij->i", queries[rows], x[new])
        used = scores[:, :filled.max()]
        limit = np.partition(used, -width, axis=1)[:, -width] if width < used.shape[1] else np.full(len(queries), -np.inf)
        rows, place = np.nonzero((used >= np.minimum(limit, within)[:, None]) & ~done[:, :used.shape[1]] & (used > -np.inf))
        done[rows, place] = True
        cells = (rows[:, None] * len(x) + graph[nodes[rows, place]]).ravel()
        cells = cells[~seen[cells]]
        number = np.arange(len(cells))
        last[cells] = number
        cells = cells[last[cells] == number]  # each new node once
    return nodes[:, :filled.max()], scores[:, :filled.max()]


def robust_prune(x: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """Up to ``degree`` neighbours for each node, taken nearest first.

    A candidate is passed over once a chosen neighbour is ``alpha`` times
    nearer to it than the node is. ``candidates`` has one row per node; the
    node itself fills empty places, in the result too.
    """
    near = lambda a, b: np.maximum(2 - 2 * np.matmul(a, b.transpose(0, 2, 1)), 0)
    own = near(x[nodes][:, None], x[candidates])[:, 0]
    own[candidates == nodes[:, None]] = np.inf
    order = np.argsort(own, axis=1, kind="stable")
    candidates, own = np.take_along_axis(candidates, order, 1), np.take_along_axis(own, order, 1)
    between = near(x[candidates], x[candidates]) * alpha**2
    open_, chosen = own < np.inf, np.zeros(own.shape, bool)
    for i in range(own.shape[1]):
        chosen[:, i] = open_[:, i] & (chosen.sum(axis=1) < degree)
        open_ &= ~(chosen[:, i, None] & (between[:, i] <= own))
    kept = np.argsort(~chosen, axis=1, kind="stable")[:, :degree]
    return np.where(np.take_along_axis(chosen, kept, 1), np.take_along_axis(candidates, kept, 1), nodes[:, None])


def ways_back(nearest: np.ndarray) -> np.ndarray:
    """Three more neighbours for each node, so that every node can be reached from its nearest neighbour.

    Among many near copies most nodes are in no other's list. All nodes with
    the same nearest neighbour form a binary heap: that neighbour leads to the
    first one, and each leads to two more.
    """
    links = np.repeat(np.arange(len(nearest))[:, None], 3, axis=1)
    order = np.argsort(nearest, kind="stable")
    order = order[nearest[order] != order]
    place = np.arange(len(order)) - np.searchsorted(nearest[order], nearest[order]) + 1
    top = place == 1
    links[nearest[order[top]], 0] = order[top]
    rest = np.flatnonzero(~top)
    links[order[rest - place[rest] + place[rest] // 2], 1 + place[rest] % 2] = order[rest]
    return links


def build_graph(x: np.ndarray, degree: int = 20, width: int = 24, alpha: float = 1.2) -> np.ndarray:
    """Neighbours of every row of ``x`` (unit vectors), a row's own number filling empty places.

    Rows enter in growing batches. Each searches the graph of the rows before
    it, links to a pruned choice of what it met, and is linked back. A second
    turn over all rows lets those of one batch find each other.
    """
    graph = np.repeat(np.arange(len(x))[:, None], degree, axis=1)
    starts, order = medoids(x), np.random.default_rng(len(x)).permutation(len(x))
    order = np.concatenate((starts, order[~np.isin(order, starts)]))
    size = max(1, BATCH_CELLS // len(x))
    turns, at = [starts], len(starts)
    while at < len(x):
        turns.append(order[at:at + min(at, size)])
        at += len(turns[-1])
    turns += [order[i:i + size] for i in range(0, len(x), size)]
    met = 2 * width
    for batch in turns:
        found, scores = range_search(graph, x, x[batch], starts, width, np.inf)
        best = np.argsort(-scores, axis=1)[:, :met]
        found = np.where(np.take_along_axis(scores, best, 1) > -np.inf, np.take_along_axis(found, best, 1), batch[:, None])
        graph[batch] = robust_prune(x, batch, np.hstack((found, graph[batch])), degree, alpha)
        near, own = graph[batch].ravel(), np.repeat(batch, degree)
        back = pd.DataFrame({"node": near, "new": own, "score": np.einsum("ij,ij->i", x[near], x[own])})[near != own]
        back = back.sort_values(["node", "score"], ascending=[True, False])
        back["place"] = back.groupby("node").cumcount()
        back = back[back["place"] < met]
        nodes, row = np.unique(back["node"], return_inverse=True)
        new = np.repeat(nodes[:, None], back["place"].max() + 1 if len(back) else 1, axis=1)
        new[row, back["place"]] = back["new"]
        for i in range(0, len(nodes), size):
            part = nodes[i:i + size]
            graph[part] = robust_prune(x, part, np.hstack((graph[part], new[i:i + size])), degree, alpha)
    return np.hstack((graph, ways_back(graph[:, 0])))


def cluster_centres(sample: np.ndarray, clusters: int, turns: int = 6) -> np.ndarray:
    """Unit centres of ``sample`` (unit vectors) by spherical k-means, from its first rows on."""
    centres = sample[:clusters].copy()
    for _ in range(turns):
        sums = np.zeros_like(centres)
        for part in np.array_split(sample, -(-len(sample) * clusters // BATCH_CELLS)):
            np.add.at(sums, (part @ centres.T).argmax(axis=1), part)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-30), centres)
    return centres


def medoids(x: np.ndarray) -> np.ndarray:
    """The rows nearest to the centres of as many clusters as the square root of their number: where searches start."""
    mixed = x[np.random.default_rng(len(x)).permutation(len(x))]
    return np.unique((x @ cluster_centres(mixed, int(np.ceil(len(x)**0.5)), turns=3).T).argmax(axis=0))


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` (least member of each number's group) after the groups of all pairs ``a``, ``b`` were united."""
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root != root[root]).any():
            root = root[root]
    return root


def unit_vector(v: np.ndarray | None) -> np.ndarray | None:
    """``v`` at length 1 in doubles; None for null, zero and empty vectors and those with null or non-finite components."""
    v = np.asarray([] if v is None else v, float)
    largest = np.abs(v).max(initial=0)
    return v / largest / np.linalg.norm(v / largest) if 0 < largest < np.inf else None


def near_duplicate_vectors(vectors: DataFrame, within: float = 0.95, overlap: int = 3, shard_rows: int = 2048, width: int = 24,
                           recall: float = 0.99, max_shards: int = 16_384, sample_rows: int = 131_072) -> DataFrame:
    """Group vectors that are linked by a cosine of at least ``within``.

    ``vectors`` has vec_id and embedding; one row per row of it comes back:
    vec_id, n_links (how many other rows are linked to it directly),
    component_id (the smallest vec_id that links lead to, its own included)
    and kept, which marks that one.

    Null and zero vectors and those with null or non-finite components are
    linked with nothing. Repeated rows are linked like other copies. Of two
    vectors of different length the shorter one counts as filled up with
    zeros. Rows without vec_id are linked, but name no component unless it has
    no other rows.

    Equal vectors are one node. Nodes are dealt to their ``overlap`` nearest
    clusters, whose centres come from at most ``sample_rows`` nodes. A shard
    of over ``shard_rows`` nodes is searched in parts: each part has a graph of
    its own, and all nodes of the shard search all its parts. Links are
    verified in double precision. The links of a bounded sample of nodes are
    then counted by comparing it with all nodes; while less than ``recall`` of
    those was found, overlap and ``width`` of the search are doubled.
    """
    units = F.pandas_udf(lambda column: column.map(unit_vector), "array<double>")
    rows = cut_lineage(vectors.select("vec_id", units("embedding").alias("unit")))
    nodes = cut_lineage(rows.where("unit is not null").groupBy("unit").agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"))
                        .withColumn("node", F.monotonically_increasing_id()))
    total, dims = nodes.agg(F.count("*"), F.coalesce(F.max(F.size("unit")), F.lit(0))).first()
    nodes = nodes.withColumn("x", F.concat("unit", F.array_repeat(F.lit(0.0), F.lit(dims) - F.size("unit"))))
    sampled = lambda n: np.array([r["x"] for r in nodes.orderBy(F.xxhash64("unit"), "node").select("x").limit(n).collect()], np.float32)
    while total:
        shards = min(max_shards, -(-total * overlap // shard_rows))
        overlap = min(overlap, shards)
        centres = cluster_centres(sampled(min(sample_rows, 64 * shards)), shards)
        found = cut_lineage(search_shards(nodes, centres, overlap, shard_rows, width, within))
        counts = found.where("links is not null").groupBy("node").agg(F.sum("links").alias("links"))
        if audit_recall(nodes.join(counts, "node"), within) >= recall:
            break
        if width > shard_rows:
            raise RuntimeError("the graphs miss more links than allowed, however wide the search")
        overlap, width = 2 * overlap, 2 * width
    if not total:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    groups = nodes.join(linked_groups(found.where("hub != node").select("node", "hub")), "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    known = groups.join(least, "component").join(counts, "node").select("unit", "links", "component_id")
    return (rows.join(known, "unit", "left").withColumn("component_id", F.when(F.col("links").isNull(), F.col("vec_id")).otherwise(F.col("component_id")))
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), "component_id",
                    F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")))


def search_shards(nodes: DataFrame, centres: np.ndarray, overlap: int, shard_rows: int, width: int, within: float) -> DataFrame:
    """Links of all nodes: (node, null, links) counts them, (node, hub, null) joins each linked node to one of its group.

    A pair that meets in several shards counts in the one with the smallest number.
    """
    def deal(batches):
        for batch in batches:
            near = np.stack(batch["x"]).astype(np.float32) @ centres.T
            batch["shards"] = list(np.sort(np.argpartition(-near, overlap - 1, axis=1)[:, :overlap], axis=1).astype(np.int32))
            yield batch

    dealt = nodes.select("node", "copies", "x").mapInPandas(deal, "node long, copies long, x array<double>, shards array<int>")
    members = cut_lineage(dealt.withColumn("shard", F.explode("shards")))
    sizes = members.groupBy("shard").agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("parts"))
    members = members.join(F.broadcast(sizes), "shard").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        ids = shard["node"].to_numpy()
        graph = build_graph(np.stack(shard["x"]).astype(np.float32), width=width)
        return pd.DataFrame({"node": ids, "near": list(ids[graph])})

    lists = members.groupBy("shard", "part").applyInPandas(link, "node long, near array<long>")
    graph = cut_lineage(lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")))

    def search(base: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(base) or not len(asked):
            return pd.DataFrame(columns=["node", "hub", "links"])
        ids, copies, exact, shard = base["node"].to_numpy(), base["copies"].to_numpy(), np.stack(base["x"]), base["shard"].iat[0]
        x, wanted, own = exact.astype(np.float32), np.stack(asked["wanted"]), asked["asked"].to_numpy()
        place = pd.Index(ids)
        near = np.repeat(np.arange(len(ids))[:, None], base["near"].map(len).max(), axis=1)
        for i, found in enumerate(map(place.get_indexer, base["near"])):
            found = found[found >= 0]
            near[i, :len(found)] = found
        homes, homes_asked = np.stack(base["shards"]), np.stack(asked["homes"])
        both = np.unique(np.concatenate((ids, own)))
        to_base, to_asked, root = np.searchsorted(both, ids), np.searchsorted(both, own), np.arange(len(both))
        links, starts, size = np.zeros(len(own), np.int64), medoids(x), max(1, BATCH_CELLS // len(x))
        for i in range(0, len(own), size):
            nodes, scores = range_search(near, x, wanted[i:i + size].astype(np.float32), starts, width, within - 1e-5)
            row, at = np.nonzero(scores >= within - 1e-5)
            node, row = nodes[row, at], row + i
            true = (ids[node] != own[row]) & (np.einsum("ij,ij->i", wanted[row], exact[node]) >= within)
            node, row = node[true], row[true]
            shared = (homes_asked[row][:, :, None] == homes[node][:, None]).any(axis=2)
            first = np.where(shared, homes_asked[row], np.iinfo(np.int32).max).min(axis=1) == shard
            links += np.bincount(row[first], copies[node[first]], len(own)).astype(np.int64)
            root = join_roots(root, to_asked[row], to_base[node])
        joined = np.flatnonzero(root != np.arange(len(both)))
        counted, hubs = pd.DataFrame({"node": own, "links": links}), pd.DataFrame({"node": both[joined], "hub": both[root[joined]]})
        return pd.concat((counted, hubs))[["node", "hub", "links"]]

    base = members.join(graph, "node").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    asked = members.select(F.col("shard").alias("to_shard"), F.col("part").alias("to_block"),
                           F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("to_part"),
                           F.col("node").alias("asked"), F.col("x").alias("wanted"), F.col("shards").alias("homes"))
    found = (base.groupBy("shard", "part", "block").cogroup(asked.groupBy("to_shard", "to_part", "to_block"))
             .applyInPandas(search, "node long, hub long, links long"))
    # copies of a node are linked with each other
    return found.union(nodes.select("node", F.lit(None).cast("long"), F.col("copies") - 1))


def audit_recall(nodes: DataFrame, within: float, sample: int = 512) -> float:
    """Share of the links of ``sample`` nodes (node, x, copies, links) that were found, by comparing them with all nodes."""
    probes = nodes.orderBy(F.xxhash64("node", F.lit(7))).select("node", "x", "copies", "links").limit(sample).toPandas()
    x = np.stack(probes["x"])

    def count(batches):
        total = np.zeros(len(x), np.int64)
        for batch in batches:
            total += ((np.stack(batch["x"]) @ x.T >= within) * batch["copies"].to_numpy()[:, None]).sum(axis=0)
        yield pd.DataFrame({"probe": np.arange(len(x)), "links": total})

    true = nodes.select("x", "copies").mapInPandas(count, "probe int, links long").groupBy("probe").agg(F.sum("links").alias("links")).toPandas()
    true = true.set_index("probe")["links"].reindex(range(len(x))).to_numpy() - 1
    return np.minimum(true, probes["links"]).sum() / true.sum() if true.sum() else 1.0
