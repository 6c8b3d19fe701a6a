import random

from pyspark.sql import functions as F

from spendflow.llm import toxicity
from tests.llm.rows import documents, prose


def test_passages_are_maximal_and_ordered():
    assert [(s, e, round(x, 6)) for s, e, x in toxicity.passages(
        [4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5])] == [(0, 1, 4), (2, 3, 3), (4, 11, 7)]
    assert toxicity.passages([]) == [] and toxicity.passages([-1, 0]) == []


def best_first(scores, start=0):
    """The definition: take the best run (shortest, leftmost), then search on either side."""
    runs = [(sum(scores[i:j]), i - j, -i) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
    best, length, at = max(runs, default=(0, 0, 0))
    if best <= 0:
        return []
    i, j = -at, -at - length
    return (best_first(scores[:i], start) + [(start + i, start + j, best)]
            + best_first(scores[j:], start + j))


def test_passages_equal_their_definition():
    rng = random.Random(2)
    for _ in range(300):
        scores = [rng.randint(-9, 9) + rng.random() for _ in range(rng.randrange(14))]
        assert [p[:2] for p in toxicity.passages(scores)] == [p[:2] for p in best_first(scores)]


def test_held_out_accuracy(spark):
    # "grolt" and "snarf" stand for made-up insults; some forms occur only in held-out texts.
    rng = random.Random(1)
    texts, labels = [], []
    for i in range(900):
        toxic = i % 5 == 0
        words = prose(i, rng.randrange(20, 200)).split()
        if toxic:
            at = rng.randrange(len(words))
            words[at:at + 3] = [rng.choice(["grolted", "snarfle", f"snarfle{chr(97 + i % 26)}"]) for _ in range(3)]
        texts.append(" ".join(words))
        labels.append((i, int(toxic) if i % 7 else None))
    texts += [None, "", "...", "snarfle " * 5000]
    docs = documents(spark, texts).withColumn("score", F.lit("clash"))
    model = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    got = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    right = sum((got[i] >= toxicity.REJECT_AT) == (i % 5 == 0) for i in range(900))
    assert len(got) == len(texts) and right >= 890
    assert got[900] == got[901] == got[902] < 0.3 < got[903]
    kept = toxicity.drop_toxic(docs, model)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {i for i, s in got.items() if s < toxicity.REJECT_AT}


def test_labels_of_one_kind_reject_nothing(spark):
    docs = documents(spark, ["a b", None, "", "the old boat " * 50])
    for kind in ([], [0] * 4, [1] * 4):
        labels = spark.createDataFrame(list(enumerate(kind)), "doc_id long, toxic int")
        assert toxicity.drop_toxic(docs, toxicity.fit(docs, labels)).count() == 4


def test_no_labels_and_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit(documents(spark, ["a b"]), none)
    assert toxicity.score(documents(spark, ["a b", None]), model).count() == 2
    assert toxicity.score(documents(spark, []), model).count() == 0
