"""Estimates within their stated error, entities against union-find, fraud quality."""

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from spendflow.plans import entities, estimates, fraud, segments
from spendflow.plans.layers import clean_landing
from spendflow.plans.runs import landing_lines
from tests.oracle import duckdb_rows


@pytest.fixture(scope="module")
def mid(data_root):
    return str(data_root / "sf0.01")


def test_distinct_cards_within_five_percent(spark, mid):
    got = {r.anomes: r.approx_cards
           for r in estimates.run_approx_distinct_cards_per_month(spark, mid).collect()}
    _, exact = duckdb_rows(estimates.EXACT_DISTINCT_CARDS_SQL, mid)
    assert len(got) == len(exact)
    for month, cards in exact:
        assert abs(got[month] - cards) <= 0.05 * cards


def test_percentiles_within_rank_error(spark, mid):
    got = {r.category: r for r in
           estimates.run_approx_amount_percentiles_by_category(spark, mid).collect()}
    _, rows = duckdb_rows(estimates.EXACT_CATEGORY_AMOUNTS_SQL, mid)
    by_cat = {}
    for cat, amt in rows:
        by_cat.setdefault(cat, []).append(amt)
    assert set(got) == set(by_cat)
    for cat, values in by_cat.items():
        values.sort()
        n = len(values)
        assert got[cat].n == n
        for q, v in ((0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_heavy_merchants_listed_exactly(spark, mid):
    got = {(r.anomes, r.merchant): r.approx_rows
           for r in estimates.run_approx_heavy_merchants(spark, mid).collect()}
    _, rows = duckdb_rows(estimates.EXACT_MERCHANT_SHARES_SQL, mid)
    for month, merchant, n, total in rows:
        if n > 0.012 * total:
            assert abs(got[(month, merchant)] - n) <= 0.001 * total
        if n < 0.008 * total:
            assert (month, merchant) not in got


def _union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for card, key in edges:
        find(("c", card))
        if key is not None:
            a, b = find(("c", card)), find(("k", key))
            if a != b:
                parent[a] = b
    groups = {}
    for node in list(parent):
        if node[0] == "c":
            groups.setdefault(find(node), []).append(node[1])
    return {c: (min(g), len(g)) for g in groups.values() for c in g}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_entities_match_union_find(spark, request, which):
    lines = landing_lines(spark, request.getfixturevalue(which))
    edges = [(r.card, None if r.key is None else tuple(r.key))
             for r in entities.holder_edges(lines).collect()]
    want = _union_find(edges)
    got = {r.cc_num: (r.entity, r.cards_in_entity)
           for r in entities.cardholder_entities(lines).collect()}
    assert got == want


def test_entities_chain_transitively(spark):
    # Made-up cards: 1-2 share a holder, 2-3 share another, 4 has no birth date.
    rows = [("9", "A", "X", "1990-01-01"), ("8", "a", "x", "1990-01-01"),
            ("8", "B", "Y", "1980-05-05"), ("7", "b", "y", "1980-05-05"),
            ("6", "C", "Z", None)]
    edges = spark.createDataFrame(
        [(c, None if d is None else (f.lower(), la.lower(), d)) for c, f, la, d in rows],
        "card string, key struct<f:string,l:string,d:string>")
    got = {r.card: r.label for r in entities.connected_labels(edges).collect()}
    assert got == {"9": "7", "8": "7", "7": "7", "6": "6"}


def test_fraud_scores_rank_fraud_first(spark, mid, tmp_path):
    lines = landing_lines(spark, mid)
    files = spark.read.parquet(f"{mid}/landing_files.parquet")
    scores = fraud.fraud_classifier(lines, files, str(tmp_path / "model"))
    labels = clean_landing(lines).select("landing_file", "line_no", "is_fraud")
    scored = scores.join(labels, ["landing_file", "line_no"])
    assert scored.where((F.col("fraud_score") < 0) | (F.col("fraud_score") > 1)).isEmpty()
    labelled = scored.where(F.col("is_fraud").isin(0, 1)).withColumn(
        "label", F.col("is_fraud").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="fraud_score",
                                        labelCol="label").evaluate(labelled)
    assert auc >= 0.80
    later = files.where(F.col("arrived_at") >= F.lit(fraud.TRAIN_BEFORE)).select("landing_file")
    assert scores.count() == lines.join(later, "landing_file").count()


def test_segments_cover_every_card_once(spark, small):
    got = segments.run_cardholder_segments(spark, small)
    cards = clean_landing(landing_lines(spark, small)).where(
        (F.col("amt") > 0) | F.col("cc_num").isNotNull()).where(F.col("cc_num").isNotNull()) \
        .select("cc_num").distinct()
    assert got.count() == cards.count() == got.select("cc_num").distinct().count()
    assert got.where(F.col("segment").isNull()).isEmpty()
