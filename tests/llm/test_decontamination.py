import re

import pytest
from pyspark.sql import functions as F

from spendflow.llm import decontamination
from tests.llm.rows import documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(texts, items, window=10):
    result = {}
    for i, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for item_id, item in items:
            v = words(item)
            n = min(window, len(v))
            cuts = {tuple(v[k:k + n]) for k in range(len(v) - n + 1)} if n else set()
            for s in range(len(w) - n + 1) if n else ():
                if tuple(w[s:s + n]) in cuts:
                    hit.update(range(s, s + n))
                    found.add(str(item_id))
        result[i] = (len(w), len(hit), sorted(found))
    return result


@pytest.mark.parametrize("broadcast_rows", [10_000, 0])
def test_equals_brute_force(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", broadcast_rows)
    items = [(i, prose(100 + i, n)) for i, n in enumerate([25, 10, 9, 4, 3, 2, 30, 0])]
    items += [(20, items[0][1].upper()), (21, None), (22, "..."), (3, "the the the the the the"),
              (23, " ".join(["tide"] * 14))]
    texts = [prose(i, 5 + i) for i in range(40)] + [None, "", "?!", "tide"]
    texts += [prose(i, 30) + " - " + re.sub(" ", ",\n", items[i % 7][1]) + " " + prose(-i, 8)
              for i in range(30)]
    texts += [items[0][1][3:-4], " ".join(["tide"] * 40), "the " * 25, items[6][1] * 3]
    docs = documents(spark, texts).withColumn("pos", F.lit(1)).withColumn("items", F.lit("clash"))
    table = spark.createDataFrame(items, "item_id long, text string").withColumn("w", F.lit(0))
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"])
           for r in decontamination.overlaps(docs, table).collect()}
    assert got == brute_force(texts, items)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in decontamination.overlaps(documents(spark, ["a b"]), none).collect()] == [
        (0, 2, 0, [])]
    some = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert decontamination.overlaps(documents(spark, []), some).count() == 0


def test_repeated_and_missing_ids(spark):
    item = prose(1, 12)
    rows = [(None, f"x {item}"), (None, "clean"), (3, item), (3, item), (3, "clean too"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_hit", F.lit("clash"))
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = decontamination.overlaps(docs, items).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in got) == sorted(
        (i or 0, len(words(t)), brute_force([t], [(1, item)])[0][1]) for i, t in rows)
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.schema == docs.schema
    assert sorted(r.text or "" for r in kept.collect()) == ["", "clean", "clean too"]
