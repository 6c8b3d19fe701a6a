import numpy as np
from pyspark.sql import functions as F

from spendflow.llm import quality
from tests.llm.rows import documents, prose


def test_scores_are_log_density_differences():
    rng = np.random.default_rng(4)
    rows = np.vstack([rng.normal(0, 1, (200, 3)), rng.normal(1, 3, (100, 3))])
    labels = np.repeat([0, 1], [200, 100])
    model = quality.fit_classes(rows, labels)
    got = model.probability(rows[:5])
    spreads = [np.linalg.inv(f.T @ f) for f in model.factors]
    density = [np.log(n) - 0.5 * np.linalg.slogdet(s)[1]
               - 0.5 * np.einsum("ij,jk,ik->i", rows[:5] - m, np.linalg.inv(s), rows[:5] - m)
               for n, s, m in zip((200, 100), spreads, model.means)]
    assert np.allclose(got, 1 / (1 + np.exp(density[0] - density[1])))


def test_held_out_accuracy(spark):
    bad = lambda i: [prose(i, 40).upper() + "!!", " | ".join(prose(i, 30).split()), "spam spam " * (9 + i % 20)]
    texts = [bad(i)[i % 3] if i % 4 == 0 else ". ".join(prose(i + k, 12) for k in range(2 + i % 9))
             for i in range(600)] + [None, "", "x" * 200_000]
    docs = documents(spark, texts).withColumn("label", F.lit("clash"))
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(600)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in quality.score(docs, quality.fit(docs, labels)).collect()}
    assert sum((got[i] >= quality.GOOD_AT) == (i % 4 > 0) for i in range(600)) >= 588
    assert got[600] == got[601] and all(0 <= s <= 1 for s in got.values())


def test_no_labels_and_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.fit(documents(spark, ["a"]), none)
    assert quality.score(documents(spark, ["a", None]), model).count() == 2
    assert quality.score(documents(spark, []), model).count() == 0
