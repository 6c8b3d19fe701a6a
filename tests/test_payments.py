"""Refunds, recurring payments, purchase points and holder histories.  Rows built here are made up for the tests."""

import datetime as dt
import random
from decimal import Decimal
from fractions import Fraction
from math import comb

import pytest

from spendflow.plans import holder_history, payments, purchase_points
from tests.oracle import assert_same_rows

CASES = {
    "recurring": (payments.run_recurring_payments, payments.RECURRING_PAYMENTS_SQL),
    "history": (holder_history.run_cardholder_history, holder_history.CARDHOLDER_HISTORY_SQL),
    "points": (lambda *a: purchase_points.run_common_purchase_points(*a).drop("p_value"),
               purchase_points.PURCHASE_POINT_COUNTS_SQL),
}


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    query, sql = CASES[name]
    assert_same_rows(query(spark, tables_dir), sql, tables_dir)


TRANSACTIONS = "trans_num string, cc_num string, merchant string, trans_date_trans_time timestamp, amt decimal(18,2)"


def matched_plainly(rows):
    """Refund to purchase, trying every purchase for every refund in order."""
    taken, found = set(), {}
    for number, card, shop, time, amount in sorted((r for r in rows if r[4] and r[4] < 0),
                                                   key=lambda r: (r[3] or dt.datetime.min, r[0])):
        free = [p for p in rows if p[4] and p[4] > 0 and p[0] not in taken and card and shop and time and p[3]
                and p[1:3] == (card, shop) and p[3] < time and p[4] >= -amount]
        best = max(free, key=lambda p: (-p[4], p[3], p[0]), default=None)
        found[number] = best and best[0]
        taken.add(found[number])
    return found


def test_refunds_take_the_purchase_that_a_plain_search_finds(spark):
    rng = random.Random(8)
    start = dt.datetime(2024, 1, 1)
    rows = [(f"{i:05}", rng.choice(["1", "2", "", None]), rng.choice(["shop", "Shop", None]),
             rng.choice([None, *[start + dt.timedelta(hours=rng.randrange(60))] * 9]),
             rng.choice([None, 0, *range(-9, 20)])) for i in rng.sample(range(100_000), 1500)]
    rows = [(*r[:4], None if r[4] is None else Decimal(r[4])) for r in rows]
    got = payments.refund_matches(spark.createDataFrame(rows, TRANSACTIONS)).collect()
    want = matched_plainly(rows)
    assert {r.trans_num: r.purchase_trans_num for r in got} == want and len(got) == len(want)
    by_number = {r[0]: r for r in rows}
    for r in got:
        if r.purchase_trans_num:
            bought = by_number[r.purchase_trans_num]
            assert (r.purchased_at, r.purchase_amount) == (bought[3], bought[4])
    assert sum(v is not None for v in want.values()) > 100
    assert payments.refund_matches(spark.createDataFrame([], TRANSACTIONS)).count() == 0


def test_planted_subscriptions_are_found(spark):
    start = dt.datetime(2023, 12, 20, 8)

    def paid(shop, days, amount=5):
        return [(f"{shop}{d}", "1", shop, start + dt.timedelta(days=d), amount) for d in days]

    rows = (paid("gym", [0, 7, 13, 21, 50, 80, 111]) + paid("twice", [0, 7]) + paid("random", [0, 3, 12, 20, 44])
            + paid("paper", [0, 30, 31, 61]))
    got = payments.recurring_payments(spark.createDataFrame(rows, TRANSACTIONS.replace("decimal(18,2)", "int"))
                                      .withColumn("amt", payments.F.col("amt").cast("decimal(18,2)"))).collect()
    assert sorted((r.merchant, r.frequency, (r.first_date - start.date()).days, (r.last_date - start.date()).days,
                   r.payments, int(r.amount)) for r in got) == [("gym", "monthly", 21, 111, 4, 20),
                                                                ("gym", "weekly", 0, 21, 4, 20)]


def test_chances_equal_exact_fractions():
    rng = random.Random(1)
    for _ in range(300):
        population = rng.randrange(1, 400)
        victims, drawn = rng.randrange(population + 1), rng.randrange(1, population + 1)
        found = rng.randrange(min(victims, drawn) + 1)
        exact = Fraction(sum(comb(victims, k) * comb(population - victims, drawn - k)
                             for k in range(found, min(victims, drawn) + 1)), comb(population, drawn))
        assert purchase_points.chance_of_as_many(found, drawn, victims, population) == pytest.approx(
            float(exact), rel=1e-9, abs=1e-14)


def test_a_shop_where_cards_were_copied_comes_first(spark):
    rng = random.Random(2)
    rows = []
    for card in range(400):
        shops = rng.sample(range(30), 4)
        copied = 7 in shops and rng.random() < 0.8 or rng.random() < 0.02
        rows += [(str(card), f"shop {s}", dt.datetime(2024, 1, 1 + i), 5, 0) for i, s in enumerate(shops)]
        if copied:
            rows.append((str(card), "far away", dt.datetime(2024, 2, 1), 900, 1))
    found = purchase_points.common_purchase_points(spark.createDataFrame(
        rows, "cc_num string, merchant string, trans_date_trans_time timestamp, amt int, is_fraud int"))
    assert found.orderBy("p_value").first().merchant == "shop 7"
    assert found.where("merchant = 'far away'").isEmpty()
