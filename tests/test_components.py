import random

from spendflow.operators.components import connected_components
from spendflow.plans.entities import connected_labels


def union_find(pairs):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in list(parent)}


def test_equals_union_find(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    pairs += [(1000 + i, 1001 + i) for i in range(40)] + [(2000, 2000 + i) for i in range(1, 50)]
    links = spark.createDataFrame(pairs + [(None, 7), (5, None)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == union_find([p for p in pairs if p[0] != p[1]])
    assert connected_components(links.limit(0)).count() == 0


def test_a_chain_of_300_cards_is_one_entity(spark):
    rows = [(f"{i:04}", k) for i in range(300) for k in (i, i + 1)] + [("9999", None)]
    edges = spark.createDataFrame(rows, "card string, key int")
    labels = {r.card: r.label for r in connected_labels(edges).collect()}
    assert len(labels) == 301 and labels.pop("9999") == "9999" and set(labels.values()) == {"0000"}
