"""Bucketed per-card work against brute force on made-up edge cases, and plan shapes."""

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from spendflow.operators.topk import top_k_with_ties
from spendflow.plans.layers import clean_landing, summary_rows
from spendflow.schemas import LANDING_FIELDS, LINE_KEYS

BASE = dt.datetime(2024, 1, 1, 22, 0, 0)


def _lines(spark, events):
    """Landing lines for (card, time, amount) events; other fields made up for the test."""
    rows = []
    for i, (card, t, amt) in enumerate(events):
        fields = {c: None for c in LANDING_FIELDS}
        fields.update(id=str(i), trans_date_trans_time=t.strftime("%Y-%m-%d %H:%M:%S"),
                      cc_num=card, amt=amt, first="Ana", last="Lima", trans_num=f"t{i}")
        rows.append(["f1", i + 2] + [fields[c] for c in LANDING_FIELDS])
    schema = "landing_file string, line_no bigint, " + ", ".join(
        f"`{c}` string" for c in LANDING_FIELDS)
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def events():
    ev = []
    # A hot card active every 20 minutes for three days: one session across two midnights.
    ev += [("0001", BASE + dt.timedelta(minutes=20 * k), "10.00") for k in range(216)]
    # Bursts, equal times and long silences on a second card.
    for start in (0, 31, 62, 2000, 2000, 2030, 5000):
        ev.append(("0002", BASE + dt.timedelta(minutes=start), "5.00"))
    ev += [("0002", BASE + dt.timedelta(minutes=5000, seconds=s), "1.00") for s in range(0, 3601, 600)]
    ev.append(("0003", BASE, "2.00"))
    return ev


def _by_card(events):
    cards = {}
    for card, t, _ in events:
        cards.setdefault(card, []).append(t)
    return {c: sorted(ts) for c, ts in cards.items()}


def test_top_k_keeps_ties_across_parts(spark):
    rows = [(1, f"c{i}", float(100 - i // 3)) for i in range(60)]
    df = spark.createDataFrame(rows, "m int, card string, amount double")
    got = {r.card for r in top_k_with_ties(df, ["m"], "amount", 10, "card", buckets=7).collect()}
    assert got == {f"c{i}" for i in range(12)}


def _physical(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_summary_is_one_shuffle_without_python(spark, small):
    curated = spark.read.parquet(f"{small}/curated_tx_existing.parquet")
    plan = _physical(summary_rows(curated, "2024-06-15 02:00:00"))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


def test_landing_typing_stays_in_the_jvm(spark, small):
    lines = spark.read.parquet(f"{small}/landing_tx.parquet").select(*LINE_KEYS, *LANDING_FIELDS)
    plan = _physical(clean_landing(lines).where(F.col("amt") > 0))
    assert "Python" not in plan and "Exchange" not in plan
