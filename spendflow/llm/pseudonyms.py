"""Replace personal data by pseudonyms of the same format.

Card numbers, bank accounts, phone and social security numbers, network and
mail addresses and dates are found by form and validated.  A keyed Feistel
network permutes the values of each format: a card number becomes another valid
card number, a date another date.  Equal values get equal pseudonyms in every
document and run, different ones stay different, and the key reverses them.
Only where another group of four digits stands beside a card number can the way
back mistake which groups are the card.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 10
KINDS = {
    "mail": r"[A-Za-z0-9._%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![\w-])",
    "date": r"(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})(?![\d/-]|\.\d)",
    "address": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "social": r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)"
             r"|(?<![\w(])\(\d{3}\) ?\d{3}-\d{4}(?!\d)",
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    # One or two digits before a slash begin a date, such as that of expiry.
    "card": r"(?<![A-Za-z0-9.-])\d(?:[ -]?\d){12,}(?![A-Za-z0-9-]|\.\d)(?:(?!/\d)|(?<![ -]\d)(?<![ -]\d\d))",
}
#: How card numbers are written, the most usual first: four groups of four digits, one run, or groups of 4, 6 and 4 or 5.
CARD_SHAPES = [re.compile(rf"(?<!\d)(?=({shape})(?!\d))") for shape in (
    r"\d{4}([ -])\d{4}\2\d{4}\2\d{4}", r"\d{13,19}", r"\d{4}([ -])\d{6}\2\d{4,5}")]
PATTERN = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in KINDS.items()))
#: No kind can occur without two digits, a digit and a dot, or an at sign.
HINT = re.compile(r"\d[\d.]|@")
FIRST_DAY, DAYS = dt.date(1900, 1, 1).toordinal(), 73_049  # to 2099-12-31
CLASSES = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def permute(value: int, left: int, right: int, key: bytes, label: str, back: bool = False) -> int:
    """A keyed permutation of 0 .. left*right-1: a Feistel network on two unequal halves."""
    a, b = divmod(value, right)
    for r in reversed(range(ROUNDS)) if back else range(ROUNDS):
        sign = -1 if back else 1
        seed = f"{label}:{r}:{b if r % 2 == 0 else a}".encode()
        mask = int.from_bytes(hashlib.blake2b(seed, key=key, digest_size=32).digest())
        if r % 2 == 0:
            a = (a + sign * mask) % left
        else:
            b = (b + sign * mask) % right
    return a * right + b


def _characters(text: str, key: bytes, label: str, back: bool) -> str:
    """Permute the digits and letters of ``text``, each within its class; others stay."""
    classes = [next((c for c in CLASSES if x in c), None) for x in text]
    places = [i for i, c in enumerate(classes) if c]
    half = len(places) // 2
    sizes = [1, 1]
    value = 0
    for n, i in enumerate(places):
        value = value * len(classes[i]) + classes[i].index(text[i])
        sizes[n >= half] *= len(classes[i])
    value = permute(value, *sizes, key, f"{label}:{sizes}", back)
    out = list(text)
    for i in reversed(places):
        value, rest = divmod(value, len(classes[i]))
        out[i] = classes[i][rest]
    return "".join(out)


def _until(valid: Callable[[str], bool], step: Callable[[str], str], text: str) -> str:
    """Walk the permutation's cycle to the next valid value, which keeps it a permutation."""
    text = step(text)
    while not valid(text):
        text = step(text)
    return text


def _luhn(digits: str) -> int:
    doubled = [int(d) * 2 - 9 * (d > "4") if i % 2 == 0 else int(d) for i, d in enumerate(digits[::-1])]
    return -sum(doubled) % 10


def _account_rest(bank: str, country: str) -> int:
    return int("".join(str(int(c, 36)) for c in bank + country + "00")) % 97


def _refill(shape: str, characters: str) -> str:
    """Put ``characters`` in the places of the letters and digits of ``shape``."""
    rest = iter(characters)
    return "".join(next(rest) if c.isalnum() else c for c in shape)


def _date_parts(text: str) -> tuple[str, int, int, int] | None:
    """Reading of a date, day first where that is possible, or nothing."""
    if text[4] == "-":
        orders = (("ymd", text[:4], text[5:7], text[8:]),)
    else:
        orders = (("dmy", text[6:], text[3:5], text[:2]), ("mdy", text[6:], text[:2], text[3:5]))
    for order, *parts in orders:
        try:
            day = dt.date(*map(int, parts))
        except ValueError:
            continue
        if 1900 <= day.year < 2100:
            return order, day.year, day.month, day.day
    return None


def _date(text: str, key: bytes, back: bool) -> str:
    order = _date_parts(text)[0]

    def step(t: str) -> str:
        found = _date_parts(t) if order != "mdy" else ("mdy", int(t[6:]), int(t[:2]), int(t[3:5]))
        at = dt.date(*found[1:]).toordinal() - FIRST_DAY
        while True:  # 271 x 271 is the next larger domain
            at = permute(at, 271, 271, key, "date", back)  # the same day in any format
            if at < DAYS:
                break
        day = dt.date.fromordinal(FIRST_DAY + at)
        return {"ymd": f"{day:%Y-%m-%d}", "dmy": f"{day:%d}{text[2]}{day:%m}{text[5]}{day:%Y}",
                "mdy": f"{day:%m}{text[2]}{day:%d}{text[5]}{day:%Y}"}[order]

    return _until(lambda t: _date_parts(t)[0] == order, step, text)


def valid(kind: str, text: str) -> bool:
    """Whether a value of this form is real: check digits, ranges and calendar."""
    plain = "".join(c for c in text if c.isalnum())
    if kind == "card":
        return len(set(plain)) > 1 and _luhn(plain[:-1]) == int(plain[-1])
    if kind == "account":
        return 15 <= len(plain) <= 34 and 98 - _account_rest(plain[4:], plain[:2]) == int(plain[2:4])
    if kind == "address":
        return all(int(p) < 256 and (p == "0" or p[0] != "0") for p in text.split("."))
    if kind == "social":
        return text[:3] not in ("000", "666") and text[0] != "9" and text[4:6] != "00" and text[7:] != "0000"
    if kind == "date":
        return _date_parts(text) is not None
    return kind != "phone" or 7 <= len(plain) <= 15


def pseudonym(kind: str, text: str, key: bytes, back: bool = False) -> str:
    """The pseudonym of a valid value, or with ``back`` the value of a pseudonym."""
    plain = "".join(c for c in text if c.isalnum())
    if kind == "card":
        body = _until(lambda b: len(set(b + str(_luhn(b)))) > 1,
                      lambda b: _characters(b, key, kind, back), plain[:-1])
        return _refill(text, body + str(_luhn(body)))
    if kind == "account":
        bank = _characters(plain[4:], key, kind + plain[:2], back)
        return _refill(text, f"{plain[:2]}{98 - _account_rest(bank, plain[:2]):02}{bank}")
    if kind == "address":
        number = int.from_bytes(map(int, text.split(".")))
        return ".".join(map(str, permute(number, 2**16, 2**16, key, kind, back).to_bytes(4)))
    if kind == "social":
        return _until(lambda t: valid(kind, t), lambda t: _characters(t, key, kind, back), text)
    if kind == "date":
        return _date(text, key, back)
    if kind == "phone":  # the country code stays
        code = re.match(r"\+\d{1,3}(?=[ .(-])|", text)[0]
        return code + _characters(text[len(code):], key, kind, back)
    name, dot, top = text.rpartition(".")  # a mail address keeps its last label
    return _characters(name, key, kind, back) + dot + top


def card_place(text: str) -> tuple[int, int] | None:
    """Where a valid card number in a row of digits starts and ends.

    The first one of a usual shape, else the longest that ends at separators, so
    that short numbers beside it make no difference.
    """
    for shape in CARD_SHAPES:
        for match in shape.finditer(text):
            if valid("card", match[1]):
                return match.span(1)
    if len(text) > 40:  # more than one number of another shape
        return None
    cuts = [i for i, c in enumerate(text) if not c.isdigit()]
    places = [(a, b) for a in [0, *(i + 1 for i in cuts)] for b in [*cuts, len(text)] if b - a >= 13]
    for a, b in sorted(places, key=lambda p: (p[0] - p[1], p[0])):
        if 13 <= sum(c.isdigit() for c in text[a:b]) <= 19 and valid("card", text[a:b]):
            return a, b
    return None


def rewrite(text: str | None, replace: Callable[[str, str], str]) -> tuple[str | None, int]:
    """``text`` with every valid value replaced, and their number."""
    if not text or not HINT.search(text):
        return text, 0
    found = 0

    def one(match: re.Match) -> str:
        nonlocal found
        if match.lastgroup == "card":
            digits, done = match[0], ""
            while place := card_place(digits):  # several cards can stand in a row
                found += 1
                done += digits[:place[0]] + replace("card", digits[slice(*place)])
                digits = digits[place[1]:]
            return done + digits
        if not valid(match.lastgroup, match[0]):
            return match[0]
        found += 1
        return replace(match.lastgroup, match[0])

    return PATTERN.sub(one, text), found


def pseudonymize(documents: DataFrame, key: str, back: bool = False, count: str | None = None) -> DataFrame:
    """``documents`` with the personal data in ``text`` replaced; with ``back``, restored.

    Columns and rows stay as they are; NULL and empty texts too.  ``count``
    names a column to add with the number of values replaced.
    """
    secret = hashlib.blake2b(key.encode()).digest()

    def change(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        replace = lru_cache(100_000)(lambda kind, value: pseudonym(kind, value, secret, back))
        for batch in batches:
            found = [rewrite(t, replace) for t in batch["text"]]
            changed = batch.assign(text=pd.Series([t for t, _ in found], dtype=object, index=batch.index))
            yield changed.assign(**{count: [n for _, n in found]}) if count else changed

    rows = documents.drop(count) if count else documents
    counted = rows.withColumn(count, F.lit(0).cast("long")) if count else rows
    return rows.mapInPandas(change, counted.schema)


def run_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced under a fixed demonstration key."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return pseudonymize(documents, key="demonstration", count="n_replaced")
