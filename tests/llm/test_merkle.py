import random

from pyspark.sql import functions as F

from spendflow.llm import merkle
from tests.llm.rows import documents, prose

TEXT = "\n".join(prose(i, 30) for i in range(4)) + "\n\n" + "\n".join(prose(i, 25) for i in range(4, 8))


def test_roots_tell_whether_texts_are_equal():
    texts = [TEXT, TEXT + " ", TEXT.replace("\n\n", "\n"), "", " ", "\n", "\n\n", "a", "a b", "a  b", "b a",
             "x" * 100_000, prose(1, 20_000)]
    roots = {merkle.fingerprint(t).partition(":")[0] for t in texts}
    assert len(roots) == len(texts)
    assert merkle.fingerprint(None) == merkle.fingerprint("")
    assert "".join(merkle.RUN.findall(prose(2, 99))) == prose(2, 99)


def test_an_edit_is_located_and_leaves_the_rest_alike():
    lines = TEXT.split("\n")
    edited = merkle.fingerprint("\n".join(lines[:6] + [lines[6] + " keel over"] + lines[7:]))
    whole = merkle.fingerprint(TEXT)
    # Line 6 of 9, one of them blank: the second paragraph of the second section.
    assert [p for _, p in merkle.edited_paragraphs(whole, edited)] == [1]
    assert merkle.edited_paragraphs(whole, whole) == []
    assert 0.9 < merkle.likeness(whole, edited) < 1 == merkle.likeness(whole, whole)
    assert merkle.likeness(whole, merkle.fingerprint("nothing in common here")) == 0


def test_fingerprint_columns(spark):
    docs = documents(spark, [TEXT, None, "", "a"]).withColumn("root", F.lit("clash"))
    rows = merkle.fingerprints(docs, {"text": "fingerprint"}).withColumn(
        "same", merkle.likeness_of("fingerprint", "fingerprint"))
    assert {r.doc_id: r.fingerprint for r in rows.collect()} == {
        i: merkle.fingerprint(t) for i, t in enumerate([TEXT, None, "", "a"])}
    assert rows.where("same < 1").isEmpty()
    assert merkle.fingerprints(documents(spark, []), {"text": "fingerprint"}).count() == 0


def test_text_without_spaces_is_compared_in_pieces():
    rng = random.Random(7)
    for letters in ("0123456789abcdefghijklmnopqrstuvwxyz", "日本語文章解析単位区切境界検出", "x"):
        text = "".join(rng.choices(letters, k=4000))
        edited = text[:3000] + "".join(rng.choices("QRSTUV", k=1000))
        assert 0.6 < merkle.likeness(merkle.fingerprint(text), merkle.fingerprint(edited)) < 0.9
        assert "".join(merkle._pieces(text)) == text


def test_versions_are_compared_in_one_pass(spark):
    def versions(batches):
        for batch in batches:
            yield batch[["doc_id", "text"]].assign(cut=[(t or "")[:len(t or "") // 2] for t in batch["text"]])

    got = merkle.compared(documents(spark, [TEXT, None, ""]), versions, ["cut"], "doc_id long").collect()
    whole, half = merkle.fingerprint(TEXT), merkle.fingerprint(TEXT[:len(TEXT) // 2])
    assert {r.doc_id: tuple(r)[1:] for r in got} == {
        0: (whole, half, merkle.likeness(whole, half)), 1: (merkle.fingerprint(""),) * 2 + (1.0,),
        2: (merkle.fingerprint(""),) * 2 + (1.0,)}
