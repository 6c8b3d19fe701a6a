"""All personal data here is made up for the tests."""

import pytest

from spendflow.llm import pseudonyms
from tests.llm.rows import documents

VALUES = {
    "card": ["4845168114407329", "4111 1111 1111 1111", "5500-0000-0000-0004"],
    "account": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "phone": ["+1 (017) 555-7713", "(212) 555-0100", "+44 20 7946 0958"], "social": ["123-45-6789"],
    "address": ["97.51.17.173", "0.0.0.1"], "mail": ["jo.DOE+7@mail3.example.com"],
    "date": ["1984-06-20", "31.12.1999", "12/31/1999", "01/02/2003"],
}
INVALID = ["4845168114407328", "0000000000000000", "DE88370400440532013000", "999.1.1.1", "000-12-3456",
           "2023-02-30", "31/31/2000", "1.2.3.4.5", "12345"]


@pytest.mark.parametrize("kind, value", [(k, v) for k, vs in VALUES.items() for v in vs])
def test_pseudonyms_keep_the_format_and_can_be_reversed(kind, value):
    key = b"k" * 16
    seen = []
    out, found = pseudonyms.rewrite(f"x {value}, y", lambda k, v: seen.append(k) or pseudonyms.pseudonym(k, v, key))
    assert (found, seen) == (1, [kind])
    new = out[2:-3]
    shape = lambda t: ["9" if c.isdigit() else "a" if c.islower() else "A" if c.isupper() else c for c in t]
    assert new != value and pseudonyms.valid(kind, new)
    assert kind == "address" or shape(new) == shape(value)
    assert pseudonyms.pseudonym(kind, new, key, back=True) == value
    assert pseudonyms.pseudonym(kind, value, b"other") != new


@pytest.mark.parametrize("before, after", [("", " 12/25"), ("", " 1/2027"), ("", " 12/25/2027"), ("", " 12 25 123"),
                                           ("", "/123"), ("2 ", ""), *(("", f" {n}") for n in range(100, 140))])
def test_card_numbers_beside_short_numbers(before, after):
    key = b"k" * 16
    for card in ("4111 1111 1111 1111", "4845168114407329"):
        text = f"x {before}{card}{after}, y"
        out, found = pseudonyms.rewrite(text, lambda k, v: pseudonyms.pseudonym(k, v, key))
        assert found >= 1 and card not in out
        assert pseudonyms.rewrite(out, lambda k, v: pseudonyms.pseudonym(k, v, key, back=True)) == (text, found)


@pytest.mark.parametrize("before, after", [("1234 ", ""), ("acct 12345 ", ""), ("card_", ""), ("", "_x"), ("", " 5"),
                                           *(("", f" {n}") for n in range(100, 1000, 9))])
def test_a_card_has_one_pseudonym_whatever_stands_beside_it(before, after):
    replace = lambda k, v: pseudonyms.pseudonym(k, v, b"k" * 16)
    for card in ("4111 1111 1111 1111", "4111111111111111", "3782 822463 10005"):
        alone, _ = pseudonyms.rewrite(card, replace)
        assert pseudonyms.rewrite(f"{before}{card}{after}", replace) == (f"{before}{alone}{after}", 1)


def test_a_day_has_one_pseudonym_in_every_format():
    replace = lambda k, v: pseudonyms.pseudonym(k, v, b"k" * 16)
    iso, dotted = (pseudonyms.rewrite(t, replace)[0] for t in ("1999-12-31", "31.12.1999"))
    assert iso.split("-") == dotted.split(".")[::-1]


def test_the_network_is_a_permutation():
    for left, right in ((7, 11), (1, 10), (26, 3)):
        images = [pseudonyms.permute(i, left, right, b"k", "t") for i in range(left * right)]
        assert sorted(images) == list(range(left * right))
        assert [pseudonyms.permute(i, left, right, b"k", "t", back=True) for i in images] == list(range(left * right))


def test_tables_round_trip(spark):
    values = [v for vs in VALUES.values() for v in vs]
    texts = [" and ".join(values), *(f"é {v}!" for v in values), *INVALID, None, "", "7" * 100_000]
    docs = documents(spark, texts)
    hidden = pseudonyms.pseudonymize(docs, "secret", count="found")
    rows = {r.doc_id: r for r in hidden.collect()}
    assert hidden.columns == [*docs.columns, "found"] and rows[0].found == len(values)
    assert not any(v in rows[0].text for v in values)
    # Equal values stay linked across documents.
    assert rows[0].text == " and ".join(rows[i + 1].text[2:-1] for i in range(len(values)))
    assert all(rows[len(values) + 1 + i].text == t for i, t in enumerate([*INVALID, None, "", "7" * 100_000]))
    shown = pseudonyms.pseudonymize(hidden.drop("found"), "secret", back=True)
    assert {r.doc_id: r.text for r in shown.collect()} == dict(enumerate(texts))
    assert pseudonyms.pseudonymize(documents(spark, []), "secret").count() == 0
