import random

from pyspark.sql import functions as F

from spendflow.llm import language
from tests.llm.rows import SCHEMA

# Syllables of two made-up languages that share most letters.
SOUNDS = {"north": ["ska", "tor", "ven", "hal", "dir", "gru"], "south": ["ola", "rio", "ves", "tan", "ami", "lui"]}


def text(rng, lang, n):
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randrange(1, 4))).capitalize() for _ in range(n))


def test_held_out_texts(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        lang = "north" if i % 3 else "south"
        rows.append((i, text(rng, lang, rng.randrange(20, 300)) + "\nAll rights reserved here.", lang, None, None))
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("clash"))
    model = language.fit(docs.where(~language.held_out(F.col("doc_id"))))
    assert list(model) == ["north", "south"] and max(map(len, model.values())) <= language.DICTIONARY_BYTES
    assert not any(b" all rights reserved here" in sample for sample in model.values())
    got = language.predict(docs, model).collect()
    assert len(got) == 600 and all(r.lang_pred == rows[r.doc_id][2] and r.accepted for r in got)

    odd = [None, "", "12 34 --", "zzz", text(rng, "south", 50_000), "+".join(text(rng, "north", 60).split())]
    odd = spark.createDataFrame([(i, t, "x", None, None) for i, t in enumerate(odd)], SCHEMA)
    found = {r.doc_id: r for r in language.predict(odd, model).collect()}
    assert [found[i].lang_pred for i in (0, 1, 2, 4, 5)] == ["und"] * 3 + ["south", "north"]
    assert [found[i].accepted for i in range(6)] == [False] * 4 + [True] * 2 and 0.5 <= found[3].score < 0.85


def test_nothing_learned_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "some text", None, None, None)], SCHEMA)
    model = language.fit(docs)
    assert model == {} and [tuple(r) for r in language.predict(docs, model).collect()] == [(1, "und", 0.0, False)]
    assert language.predict(docs.where("false"), model).count() == 0


def test_a_text_repeated_many_times_counts_once(spark):
    rng = random.Random(6)
    rows = [(i, "copied copied copied", "north", None, None) for i in range(300)]
    rows += [(i, text(rng, "north", 60), "north", None, None) for i in range(300, 340)]
    (sample,) = language.fit(spark.createDataFrame(rows, SCHEMA)).values()
    assert sample.count(b"copied") == 3 and len(sample) > 5_000
