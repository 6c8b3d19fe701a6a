"""Merchant spellings and shifts in spending.  Rows built here are made up for the tests."""

import datetime as dt
import random
import re
from itertools import combinations

import numpy as np

from spendflow.plans import merchant_names, spend_levels
from tests.test_components import union_find


def spelled_alike(one, other):
    """Whether two plain names are equal after at most one letter less in each."""
    def forms(name):
        return {name} | {name[:i] + name[i + 1:] for i, c in enumerate(name) if c not in "0123456789"}

    return one == other or min(len(one), len(other)) >= merchant_names.LEAST_LETTERS and bool(forms(one) & forms(other))


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    names = ["Kirlin and Sons", "Çelik Bäckerei", "Store 12", "Store 13", "Abe", "Abc", "!?", "!!", "x" * 500]
    for name in [*names] * 12:
        letters = list(name)
        at = rng.randrange(len(letters))
        letters[at:at + 1] = rng.choice([[], [letters[at], "q"], ["z"], [letters[at].upper()], [letters[at], "-"]])
        names.append("".join(letters))
    rows = [(n, i % 7) for i, n in enumerate(names + names[:40])] + [(None, 1), ("", 1), ("Abe", None)]
    got = merchant_names.merchant_name_variants(spark.createDataFrame(rows, "merchant string, amt int")).collect()
    spellings = sorted({n for n, _ in rows if n})
    assert sorted(r.merchant for r in got) == spellings
    plain = {n: re.sub(r"[\W_]+", "", n.lower()) or n for n in spellings}
    root = union_find([(n, n) for n in spellings]
                      + [p for p in combinations(spellings, 2) if spelled_alike(plain[p[0]], plain[p[1]])])
    used = {n: sum(m == n for m, _ in rows) for n in spellings}
    for r in got:
        group = [n for n in spellings if root[n] == root[r.merchant]]
        assert (r.standard_name, r.spellings) == (min(group, key=lambda n: (-used[n], n)), len(group)), r
        assert r.transactions == used[r.merchant]
    assert merchant_names.merchant_name_variants(spark.createDataFrame([], "merchant string, amt int")).count() == 0


def test_levels_equal_an_exhaustive_search():
    rng = np.random.default_rng(4)
    for _ in range(150):
        n, least, penalty = rng.integers(1, 11), int(rng.integers(1, 4)), rng.random() * 3
        values = rng.normal(size=n) + np.repeat(rng.normal(size=2) * 3, [n // 2, n - n // 2])

        def cost(starts):
            return sum(((p - p.mean()) ** 2).sum() + penalty for p in np.split(values, starts[1:]))

        choices = [(0, *c) for k in range(n) for c in combinations(range(1, n), k)
                   if not c or min(np.diff([0, *c, n])) >= least]
        found = spend_levels.levels(values, least, penalty)
        assert tuple(found) in choices and abs(cost(found) - min(map(cost, choices))) < 1e-9


def test_planted_shifts_are_found_and_steady_cards_have_none(spark):
    rng, start = random.Random(6), dt.datetime(2024, 1, 1, 9)
    rows = []
    for card in range(40):
        for week in range(40):
            usual = 400 if card % 2 and week >= 10 + card // 2 else 50
            rows += [(str(card), start + dt.timedelta(weeks=week, days=d), usual * rng.uniform(0.7, 1.4)) for d in (0, 3)]
    rows += [("one", start, 5.0), (None, start, 5.0), ("none", None, 5.0), ("back", start, -5.0)]
    schema = "cc_num string, trans_date_trans_time timestamp, amt double"
    got = spend_levels.spend_change_points(spark.createDataFrame(rows, schema)).collect()
    planted = {(str(c), start.date() + dt.timedelta(weeks=10 + c // 2)) for c in range(1, 40, 2)}
    assert planted <= {(r.cc_num, r.changed_on) for r in got} and len(got) <= len(planted) + 2
    assert all(r.weekly_after > 4 * r.weekly_before for r in got if (r.cc_num, r.changed_on) in planted)
    assert spend_levels.spend_change_points(spark.createDataFrame([], schema)).count() == 0


def test_reads_the_odd_tables(spark, odd):
    names = merchant_names.run_merchant_name_variants(spark, odd)
    assert names.where("standard_name is null or spellings < 1").isEmpty() and names.count() > 0
    assert spend_levels.run_spend_change_points(spark, odd).where("weeks_before < 4 or weeks_after < 4").isEmpty()
