import pytest
from pyspark.sql import functions as F

from spendflow.llm.mixing import fit_lengths, mix, mixed_documents, share_budget
from tests.llm.rows import documents, prose


def test_budget_is_shared_by_weight_up_to_the_cap():
    # Source 0 stops at 3 x 10; its excess goes to the others 2 : 1.
    assert share_budget([10, 500, 490], [5, 2, 1], 1000) == pytest.approx([30, 970 * 2 / 3, 970 / 3])
    assert share_budget([10, 20], [5, 2], 1e9) == [30, 60]
    assert share_budget([0, 7], [5, 2], 7) == [0, 7]
    assert share_budget([], [], 0) == []


@pytest.mark.parametrize("lengths, counts, budget, best", [
    ([3, 5], [4, 4], 11, 11), ([4, 6], [3, 3], 13, 12), ([7], [10], 30, 28), ([5], [2], 4, 0),
    ([0, 2], [9, 1], 2, 2),
    (list(range(1, 900)), [70] * 899, 9_876_543, 9_876_543), ([30_000, 8], [50, 9_000], 777_777, 777_776)])
def test_lengths_come_as_near_to_the_budget_as_they_can(lengths, counts, budget, best):
    taken = fit_lengths(lengths, counts, budget)
    assert all(0 <= t <= c for t, c in zip(taken, counts))
    assert sum(n * t for n, t in zip(lengths, taken)) == best


def test_mix_meets_targets_and_agrees_between_runs(spark):
    texts = [prose(i, 3 + i % 40) for i in range(400)] + [None, "", " \n\t ", "one"] + ["same words"] * 90
    docs = documents(spark, texts).withColumn("size", F.lit("clash")).withColumn("taken", F.lit(1))
    rows = mix(docs).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: r["size"] for r in rows} == {
        i: len((t or "").split()) for i, t in enumerate(texts)}
    assert all(r.taken == r.copies * r["size"] and r.copies <= 3 for r in rows)
    for source in {r.source for r in rows}:
        part = [r for r in rows if r.source == source]
        assert sum(r["size"] for r in part) == part[0].source_size
        assert abs(sum(r.taken for r in part) - part[0].target) <= 2
    assert sorted(map(str, mix(docs.repartition(5)).collect())) == sorted(map(str, rows))


def test_mixed_documents_keep_their_columns_and_repeated_rows(spark):
    docs = documents(spark, [prose(i, 9) for i in range(30)])
    taken = mixed_documents(docs.union(docs.limit(3)))
    assert taken.columns == [*docs.columns, "copies"]
    assert 0 < taken.count() and taken.where("copies < 1 or copies > 3").isEmpty()


def test_empty_table(spark):
    assert mix(documents(spark, [])).count() == 0
    assert mixed_documents(documents(spark, [None, ""])).count() == 0


def test_documents_without_an_id_are_kept(spark):
    docs = documents(spark, [prose(i, 80) for i in range(4)]).selectExpr(
        "nullif(doc_id, 3) as doc_id", "text", "lang", "'one' as source", "n_chars")
    assert mixed_documents(docs).where("doc_id is null").count() == 1
