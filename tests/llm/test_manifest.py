import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from spendflow.llm import manifest
from tests.llm.rows import SCHEMA


def hashed(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    """All levels of the tree, built plainly."""
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([hashed(*found[-1][i:i + 8]) for i in range(0, len(found[-1]), 8)])
    return found


@pytest.mark.parametrize("n", [1, 2, 7, 8, 9, 63, 64, 65, 129, 511, 512])
def test_every_node_is_where_its_position_says(n):
    leaves = [hashed(str(i)) for i in range(n)]
    tree = levels(leaves)
    assert len(tree) - 1 == manifest.height(n)
    log = manifest.append_log(leaves, manifest.height(n))
    assert len(log) == sum(map(len, tree)) and log[-1] == tree[-1][0]
    for level, nodes in enumerate(tree):
        assert [log[manifest.position(level, i, n, len(tree) - 1)] for i in range(len(nodes))] == nodes


def proven(spark, rows):
    leaves = spark.createDataFrame(rows, SCHEMA).select(
        "doc_id", "lang", manifest.leaf("doc_id", "source", "lang", "n_chars", "text").alias("leaf"))
    found = manifest.proofs(leaves, "lang", "doc_id", "leaf")
    return found.withColumn("proof", manifest.proof_text("path")).withColumn("folded", manifest.folded("leaf", "path"))


def test_proofs_lead_from_every_leaf_to_the_root(spark):
    rng = random.Random(4)
    # Languages with one row, with a few and with more than one builder takes; texts, ids and sources can be NULL.
    rows = [(i, rng.choice([None, "", "é", f"text {i}"]), rng.choice(["en"] * 30 + ["de", None]), None, i % 3 or None)
            for i in rng.sample(range(10_000), 1500)] + [(5, "one", "fr", "s", 1), (None, "x", "en", None, 1)]
    trees = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        trees[r[2]].append(hashed(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in
                                    (r[0], r[3], r[2], r[4], r[1])]))
    trees = {lang: levels(trees[lang]) for lang in sorted(trees, key=lambda x: x or "")}
    top = levels([t[-1][0] for t in trees.values()])
    want = set()
    for k, tree in enumerate(trees.values()):
        for i, leaf in enumerate(tree[0]):
            proof = ""
            for nodes, at in ((tree, i), (top, k)):
                for run in nodes[:-1]:
                    first = at // 8 * 8
                    proof += "".join(run[first:at] + run[at + 1:first + 8])
                    at //= 8
            want.add((leaf, tree[-1][0], top[-1][0], proof, top[-1][0]))
    assert len(trees["en"][0]) > manifest.SPAN
    got = proven(spark, rows).select("leaf", "subroot", "root", "proof", "folded").collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == want


def test_small_and_odd_tables(spark):
    assert proven(spark, []).count() == 0
    (only,) = proven(spark, [(1, None, None, None, None)]).collect()
    assert only.leaf == only.subroot == only.root == only.folded and only.proof == ""
    repeated = proven(spark, [(1, "a", "en", None, 1)] * 3 + [(1, "b", "en", None, 1)]).collect()
    assert len(repeated) == 4 and {r.folded for r in repeated} == {repeated[0].root}


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    rows = proven(spark, [(i, f"text {i}", "en", None, i) for i in range(20)])
    forged = rows.withColumn("forged", manifest.folded(F.sha2("leaf", 256), "path"))
    assert forged.where("forged = root").isEmpty() and forged.where("folded != root").isEmpty()
