import random

import numpy as np
from pyspark.sql import functions as F

from spendflow.llm import repeated_passages as repeats
from tests.llm.rows import documents


def words(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def runs(here, there, size=repeats.SEED_WORDS):
    return repeats.equal_runs(*np.broadcast_arrays(0, here, there, size))[:, 1:].tolist()


def test_touching_matches_merge_and_chains_follow_runs_in_parallel():
    assert sorted(runs([0, 8, 14, 2, 30], [50, 58, 64, 52, 80], [8, 8, 8, 3, 9])) == [[0, 22, 50, 72], [30, 39, 80, 89]]
    found = repeats.chained(runs([0, 10, 20, 30, 200, 210], [100, 110, 121, 131, 5, 15]))
    assert [(len(c), c[0][0], c[-1][1], c[0][2], c[-1][3]) for c in found] == [(4, 0, 38, 100, 139), (2, 200, 218, 5, 23)]
    assert repeats.chained([]) == []
    assert len(repeats.chained(runs([3, 3], [9, 1]))) == 2


def test_the_first_chain_is_the_best_of_all():
    rng = np.random.default_rng(3)
    for _ in range(300):
        n = rng.integers(1, 25)
        found = runs(rng.integers(0, 150, n), rng.integers(0, 150, n), rng.integers(8, 20, n))
        best = {}
        for run in sorted(map(tuple, found)):
            before = [best[b] + repeats.link_gain(b, run) for b in best
                      if b[1] - run[0] < repeats.SEED_WORDS and b[3] - run[2] < repeats.SEED_WORDS]
            best[run] = max([run[1] - run[0], *before])
        chains = repeats.chained(found)
        assert sorted(r for c in chains for r in c) == sorted(map(tuple, found))
        score = chains[0][0][1] - chains[0][0][0] + sum(map(repeats.link_gain, chains[0], chains[0][1:]))
        # Overlapping words are not part of what the tree compares, so a chain can miss that much.
        assert max(best.values()) - repeats.SEED_WORDS < score <= max(best.values()) + 1e-9


def test_extension_allows_edits_but_stops_at_a_break():
    a = list(range(20))
    assert repeats.extension(a, a) == 20
    assert repeats.extension(a, a[:5] + [99] + a[6:]) == 20  # replaced
    assert repeats.extension(a, a[:5] + a[6:]) == 20  # left out
    assert repeats.extension(a, a[:5] + [91, 92, 93, 94]) == 5


def test_finds_exact_and_fuzzy_passages_and_nothing_else(spark):
    passage, rng = words(1, 80), random.Random(2)
    texts = []
    for i in range(60):
        own = words(100 + i, 120 + i)
        if i % 3 == 0:
            part = list(passage)
            if i % 2:
                for _ in range(3):
                    part[rng.randrange(80)] = "edit"
            own[i:i] = part
        elif i % 3 == 1:
            own[5:5] = words(3, 30)  # shared by many, but too short
        texts.append("\n".join([" ".join(own[:40]), "\t".join(own[40:])]))
    texts += [None, "", "w " * 5, " ".join(words(9, 30_000)), " ".join(words(9, 30_000)).upper(), "same " * 300]
    docs = documents(spark, texts).withColumn("seed", F.lit("clash")).withColumn("start", F.lit(0))
    rows = repeats.repeated_passages(docs).collect()
    assert {r.doc_id for r in rows} | {r.other_id for r in rows} == {*range(0, 60, 3), 63, 64}
    for r in rows:
        length = 30_000 if r.doc_id == 64 else 80
        # Edits close to an end may cut the passage there.
        assert abs(r.stop - r.start - length) <= 12 and abs(r.other_stop - r.other_start - length) <= 12
        if r.doc_id < 60:
            assert abs(r.start - r.doc_id) <= 12


def test_passages_whose_parts_stand_in_different_earlier_documents(spark):
    texts = []
    for n in range(8):
        passage = words(50 + n, 50 + 5 * n)
        half = len(passage) // 2
        parts = [passage[:half], passage[half:], passage[3:-4] if n % 2 else [], passage, passage]
        texts += [" ".join(words(1000 + 10 * n + i, 60) + part + words(2000 + 10 * n + i, 60))
                  for i, part in enumerate(parts)]
    rows = repeats.repeated_passages(documents(spark, texts)).collect()
    whole = {(r.doc_id, r.other_id) for r in rows if r.start <= 60 and r.stop >= 110}
    assert whole == {(5 * n + 4, 5 * n + 3) for n in range(8)}


def test_common_lines_far_apart_are_no_passage(spark):
    head, foot = words(1, 20), words(2, 20)
    texts = [" ".join(head + words(10 + i, 40) + foot + words(20 + i, 30)) for i in range(3)]
    assert repeats.repeated_passages(documents(spark, texts)).count() == 0


def test_a_place_that_many_runs_end_at_is_cut_once(spark):
    ends = spark.createDataFrame([(i, 0, 0, 5, 1, 7, 9) for i in range(1, 40)],
                                 "doc_id long, other_id long, chain int, run int, side int, at int, there int")
    cuts = repeats._cuts(documents(spark, [" ".join(words(i, 20)) for i in range(40)]), ends)
    assert cuts.where("doc_id = 0").count() == 1 and cuts.count() == 40


def test_empty_table(spark):
    assert repeats.repeated_passages(documents(spark, [])).count() == 0
