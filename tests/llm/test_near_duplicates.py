import random
import re

import pytest
from pyspark.sql import functions as F

from spendflow.llm import near_duplicates as near
from tests.llm.rows import documents, prose
from tests.test_components import union_find


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    sets = [shingles(t) for t in texts]
    pairs = [(i, j) for i in range(len(sets)) for j in range(i, len(sets))
             if i == j or sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    groups = union_find(pairs)
    return {i: (len(s), groups[i]) for i, s in enumerate(sets)}


def edited(text, rng, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("part_sets", [2000, 20])
def test_equals_brute_force(spark, monkeypatch, part_sets):
    monkeypatch.setattr(near, "PART_SETS", part_sets)
    rng = random.Random(5)
    base = [f"w{rng.randrange(10**6)} " * 1 + " ".join(f"v{rng.randrange(10**5)}" for _ in range(90))
            for _ in range(6)]
    # Edits around the limit: 3 of 91 words change about a quarter of the shingles' union.
    texts = [edited(b, rng, rng.randrange(0, 7)) for b in base for _ in range(25)]
    texts += [None, "", " \n", "one", "One", "one two three", "one  two\tthree", "ONE two three",
              prose(1, 4), prose(1, 5), prose(1, 6), "É a b c d e", "é a b c d e", prose(3, 20_000)] * 2
    docs = documents(spark, texts).withColumn("id", F.lit("clash")).withColumn("band", F.lit(0))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near.near_duplicates(docs).collect()}
    assert got == brute_force(texts)
    if part_sets == 20:
        kept = near.drop_near_duplicates(documents(spark, texts))
        assert sorted(r.doc_id for r in kept.collect()) == sorted({g for _, g in got.values()})


def test_empty_table(spark):
    assert near.near_duplicates(documents(spark, [])).count() == 0
    assert near.drop_near_duplicates(documents(spark, [None, None])).count() == 2


def test_documents_without_an_id_are_kept(spark):
    docs = documents(spark, [prose(i, 80) for i in range(4)]).selectExpr(
        "nullif(doc_id, 3) as doc_id", "text", "lang", "source", "n_chars")
    assert near.drop_near_duplicates(docs).where("doc_id is null").count() == 1
