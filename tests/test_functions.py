"""Column functions: typing rules, stamps, ages, validity rules and their errors."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from spendflow.functions.parsing import is_bad, parse_field
from spendflow.functions.stamps import age, as_utc_clock, load_stamp, month_key, months_between_keys
from spendflow.functions.validity import is_valid
from spendflow.schemas import COORD, MONEY
from spendflow.sources.landing import type_landing


def _one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first().v


@pytest.mark.parametrize("text,want", [
    ("12", 12), ("+5", 5), ("-3", -3), ("3.0", None), ("12a4", None), (" 7", None),
    ("9999999999", None), ("", None), (None, None)])
def test_integer_text(spark, text, want):
    assert _one(spark, parse_field(F.lit(text).cast("string"), IntegerType())) == want


@pytest.mark.parametrize("text,want", [
    ("5.255", Decimal("5.26")), ("-1.005", Decimal("-1.01")), ("12,50", Decimal("1250.00")),
    ("1,234.50", Decimal("1234.50")), (" 7.00", None), ("abc", None),
    ("12345678901234567.00", None), ("0.00", Decimal("0.00")), ("", None)])
def test_money_text(spark, text, want):
    assert _one(spark, parse_field(F.lit(text), MONEY)) == want


def test_coordinate_rounds_to_three_places(spark):
    assert _one(spark, parse_field(F.lit("-23.5505"), COORD)) == Decimal("-23.551")


def test_bad_flags_present_untypable_text_only(spark):
    assert _one(spark, is_bad(F.lit("abc"), MONEY)) is True
    assert _one(spark, is_bad(F.lit(""), MONEY)) is False
    assert _one(spark, is_bad(F.lit("5.255"), MONEY)) is False


def test_stamp_and_month(spark):
    assert _one(spark, load_stamp("2024-06-15 02:00:00")) == dt.datetime(2024, 6, 14, 23, 0)
    assert _one(spark, load_stamp(dt.datetime(2019, 1, 15, 12, 0))) == dt.datetime(2019, 1, 15, 10)
    ts = F.lit("2020-01-31 23:59:59").cast("timestamp")
    assert _one(spark, month_key(ts)) == 202001
    assert _one(spark, months_between_keys(F.lit(202402), F.lit(202311))) == 3
    assert as_utc_clock("2024-06-15 02:00:00.750").microsecond == 0


def test_age_rules(spark):
    dob, as_of = F.lit(dt.date(1984, 6, 20)), F.lit(dt.date(2024, 6, 15))
    assert _one(spark, age("days_365", dob, as_of)) == 40
    assert _one(spark, age("calendar_year", dob, as_of)) == 40
    assert _one(spark, age("days_365", F.lit(dt.date(2000, 12, 31)), as_of)) == 23
    assert _one(spark, age("calendar_year", F.lit(dt.date(2000, 12, 31)), as_of)) == 24
    with pytest.raises(ValueError):
        age("months", dob, as_of)


def test_validity_rules(spark):
    rows = spark.createDataFrame([(Decimal("1.00"), None), (Decimal("0.00"), ""), (None, None)],
                                 "amt decimal(18,2), cc_num string")
    assert rows.where(is_valid("any")).count() == 2
    assert rows.where(is_valid("all")).count() == 0
    with pytest.raises(ValueError):
        is_valid("some")


def test_landing_needs_all_fields(spark):
    with pytest.raises(ValueError):
        type_landing(spark.createDataFrame([("a",)], "id string"))
