"""Dataset manifest against plain hashing of whole trees; all texts are made up for the tests."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwise.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string"


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


def climb(nodes, at):
    """Top digest of a tree, and the siblings on the way up from ``at``."""
    path = []
    while len(nodes) > 1:
        run = nodes[at // 3 * 3:at // 3 * 3 + 3]
        path += run[:at % 3] + run[at % 3 + 1:]
        nodes, at = [digest(nodes[i:i + 3]) for i in range(0, len(nodes), 3)], at // 3
    return nodes[0], path


@pytest.mark.parametrize("height", [1, 2, 8])
def test_proofs_equal_plain_hashing(spark, height):
    sizes = {None: 2, "a": 1, "é": 28, "b": 10, "c": 9}
    rows = [(100 * k + i, source, "en", i, f"line {i}\nnext" if i % 3 else "one line") for k, (source, n) in enumerate(sizes.items()) for i in range(n)]
    rows[4] = (rows[4][0], "é", None, None, None)
    docs = spark.createDataFrame([(*r, "clashing column") for r in rows], SCHEMA).repartition(5)
    changed = {"text": F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))}
    found = {r["doc_id"]: r for r in manifest.verify_documents(docs, changed, height).collect()}
    trees = {s: [r for r in sorted(rows) if r[1] == s] for s in sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))}
    subroots = [climb([leaf(r) for r in tree], 0)[0] for tree in trees.values()]
    root = climb(subroots, 0)[0]
    assert len(found) == len(rows)
    for place, tree in enumerate(trees.values()):
        for at, row in enumerate(tree):
            got = found[row[0]]
            leaves = [leaf(r) for r in tree]
            proof = climb(leaves, at)[1] + climb(subroots, place)[1]
            assert (got.leaf, got.subroot, got.root, got.proof) == (leaves[at], subroots[place], root, "".join(proof))
            if row[0] % 2 == 0 and row[4]:
                leaves[at] = leaf((*row[:4], row[4].replace("\n", "")))
            now = climb([*subroots[:place], climb(leaves, at)[0], *subroots[place + 1:]], 0)[0]
            assert got.folded_root == now and got.verified == (now == root)


def test_repeated_rows_single_rows_and_empty_tables(spark):
    row = (None, None, None, None, None, "x")
    alone = manifest.verify_documents(spark.createDataFrame([row], SCHEMA), {}).first()
    assert alone.leaf == alone.root == alone.subroot == alone.folded_root == digest("-----") and alone.proof == "" and alone.verified
    twice = manifest.verify_documents(spark.createDataFrame([row] * 2, SCHEMA), {}).collect()
    assert [r.root for r in twice] == [digest(digest("-----") * 2)] * 2 and all(r.verified for r in twice)
    assert manifest.verify_documents(spark.createDataFrame([], SCHEMA), {}).count() == 0


def test_states_are_those_of_sha256():
    words = [bytes(np.random.default_rng(i).integers(0, 256, 64, np.uint8)) for i in range(3)]
    states = np.tile(manifest.FIRST_STATE, (1, 1))
    for word in words:
        states = manifest.compress(states, np.frombuffer(word, np.uint8).reshape(1, 64))
    done = manifest.compress(states, manifest.closing_blocks([3]))
    assert manifest.hex_digits(done).tobytes().decode() == sha256(b"".join(words)).hexdigest()
