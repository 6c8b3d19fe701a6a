import random

from pyspark.sql import functions as F

from spendflow.llm import periodic_runs as periodic
from tests.llm.rows import documents, prose


def by_definition(words):
    """All (start, length, period) found by trying every period at every start."""
    found = {}
    n = len(words)
    for period in range(1, n // 3 + 1):
        start = 0
        while start + period < n:
            stop = start + period
            while stop < n and words[stop] == words[stop - period]:
                stop += 1
            if stop - start >= max(24, 3 * period) and (start, stop) not in found:
                found[start, stop] = period  # smaller periods come first
            # The next stretch with this period starts after the words that broke this one.
            start = stop - period + 1
    return sorted((start, stop - start, period) for (start, stop), period in found.items())


def looping(rng):
    words = []
    for _ in range(rng.randrange(1, 5)):
        words += [rng.choice("abcde") for _ in range(rng.randrange(12))]
        unit = [rng.choice("ab" if rng.random() < 0.5 else "abcdefgh") for _ in range(rng.randrange(1, 40))]
        words += (unit * rng.randrange(1, 30))[:rng.randrange(1, 200)]
    return words


def test_runs_equal_their_definition():
    rng = random.Random(3)
    texts = [[w.encode() for w in looping(rng)] for _ in range(400)]
    texts += [[], [b"a"] * 23, [b"a"] * 24, [b"a", b"b"] * 12, [b"a"] * 1000, [b"a"] * 40 + [b"b"] + [b"a"] * 40]
    got = periodic.runs_of(texts)
    assert got == [by_definition(t) for t in texts]
    assert sum(map(len, got)) > 400 and any(len(r) > 2 for r in got)


def test_collapsed_keeps_one_period():
    words = [b"x", *[b"a", b"b", b"c"] * 9, b"y"]
    assert periodic.collapsed(words, periodic.runs_of([words])[0]) == b"x a b c y"


def test_documents(spark):
    loop = " ".join(["tick tock\xa0boom"] * 20)  # the no-break space is part of a word
    texts = [prose(1, 500), None, "", " \t\n", loop, f"lead\x0b{loop}\n\nend", "same " * 100_000, loop]
    docs = documents(spark, texts).withColumn("runs", F.lit("clash"))
    rows = {r.doc_id: r for r in periodic.periodic_runs(docs.union(docs.where("doc_id = 4"))).collect()}
    runs = {i: [tuple(x) for x in r.runs] for i, r in rows.items()}
    assert runs == {0: [], 1: [], 2: [], 3: [], 4: [(0, 40, 2)], 5: [(1, 40, 2)], 6: [(0, 100_000, 1)], 7: [(0, 40, 2)]}
    assert rows[0].collapsed == " ".join(texts[0].split()) and rows[6].collapsed == "same"
    assert rows[1].collapsed == rows[2].collapsed == rows[3].collapsed == ""
    assert rows[5].collapsed == "lead tick tock\xa0boom end"
    assert periodic.periodic_runs(documents(spark, [])).count() == 0
