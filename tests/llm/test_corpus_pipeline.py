"""All texts here, insults and credentials included, are made up for the tests."""

import corpus_pipeline
from tests.llm.rows import SCHEMA, prose

SECRET = "0123456789abcdef0123456789abcdef"


def test_rows_with_missing_and_repeated_ids_pass_every_stage(spark, tmp_path, monkeypatch):
    item = prose(7, 12)
    texts = {i: prose(i, 60 + i % 40) + (" you snarfle grolt snarfle" if i % 5 == 0 else "") for i in range(200)}
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in texts.items()]
    odd = [(None, prose(901, 80) + f" secret={SECRET}"), (None, prose(902, 80) + " " + item), (None, prose(903, 80)),
           (300, prose(904, 80) + f" password={SECRET[::-1]}"), (300, prose(905, 80)), (301, prose(905, 80))]
    rows += [(i, t, None, None, len(t)) for i, t in odd]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 5 == 0) for i in range(200)], "doc_id long, toxic boolean").selectExpr(
        "doc_id", "cast(toxic as int) as toxic").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    *filters, (_, mix) = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", filters)
    kept = corpus_pipeline.run(spark, str(tmp_path))
    left = [r.text for r in kept.collect()]
    assert not any(w in t for t in left for w in (SECRET, SECRET[::-1], item, "snarfle"))
    assert sum("=[secret]" in t or "[secret]" in t for t in left) == 2
    assert prose(903, 80) in left and left.count(prose(905, 80)) >= 1
    # Clean documents are kept and unchanged; a classifier that saw 150 labels may err on one.
    assert len({t for i, t in texts.items() if i % 5} - set(left)) <= 1
    assert {r.text for r in mix(spark, kept, str(tmp_path)).collect()} <= set(left)
