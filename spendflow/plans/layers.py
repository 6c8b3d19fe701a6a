"""The three layer transforms: raw, curated and monthly summary rows.

These are pure DataFrame functions with the run clock as a parameter; the
writes that store their output live in :mod:`spendflow.plans.pipeline`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendflow.functions.measures import count_present, count_rows, sum_money, sum_wide
from spendflow.functions.stamps import age, load_stamp, run_date
from spendflow.functions.validity import is_valid
from spendflow.operators.transforms import trim_strings, with_month
from spendflow.schemas import (
    CURATED_COLUMNS,
    LANDING_FIELDS,
    LINE_KEYS,
    MONEY,
    RAW_COLUMNS,
    SUMMARY_COLUMNS,
    SUMMARY_KEY_NAMES,
)
from spendflow.sources.landing import type_landing

Clock = dt.datetime | str | None


def clean_landing(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Landing lines typed by position and with text trimmed, plus ``anomes``.

    Columns named by ``keep`` are carried along as they are; by default the line
    keys, when ``lines`` has them.
    """
    return with_month(trim_strings(type_landing(lines, keep), only=LANDING_FIELDS))


def raw_rows(lines: DataFrame, now: Clock = None, keep_line_keys: bool = False) -> DataFrame:
    """Raw-layer rows of a landing batch: typed, trimmed, stamped, month keyed.

    Every line is kept, repeats included.
    """
    rows = clean_landing(lines).withColumn("dt_carga", load_stamp(now))
    keys = [c for c in LINE_KEYS if keep_line_keys and c in rows.columns]
    return rows.select(*keys, *RAW_COLUMNS)


def kept_rows(lines: DataFrame, mode: str = "any") -> DataFrame:
    """Cleaned landing rows that pass the validity rule, repeats included."""
    return clean_landing(lines).where(is_valid(mode))


def curated_rows(raw: DataFrame, mode: str = "any", now: Clock = None) -> DataFrame:
    """Curated rows: filter by validity, keep nine fields, rename, restamp.

    ``first`` and ``last`` become ``first_name`` and ``last_name``; the other
    raw columns, ``is_fraud`` among them, are dropped.
    """
    return raw.where(is_valid(mode)).select(
        "id",
        "trans_date_trans_time",
        "cc_num",
        "category",
        "amt",
        F.col("first").alias("first_name"),
        F.col("last").alias("last_name"),
        "gender",
        "dob",
        load_stamp(now).alias("dt_carga"),
        F.col("anomes").cast("int").alias("anomes"),
    ).select(*CURATED_COLUMNS)


def _keyed(curated: DataFrame, age_rule: str, now: Clock) -> DataFrame:
    return curated.withColumn("age", age(age_rule, F.col("dob"), run_date(now)))


def _renamed_keys() -> list:
    return [F.col(k).alias(v) for k, v in SUMMARY_KEY_NAMES.items()]


def summary_rows(curated: DataFrame, now: Clock = None, age_rule: str = "days_365") -> DataFrame:
    """Monthly spend and transaction count per cardholder, age and month.

    NULL keys form groups of their own.  The sum is exact and narrowed to
    decimal(18,2) (NULL when every amount is NULL or it overflows); the count
    counts rows, repeats and NULL amounts included.  The aggregate is a partial
    (map-side) and a final hash aggregate around one shuffle, so a card that
    holds a large share of all rows is collapsed before it is shuffled.
    """
    return (
        _keyed(curated, age_rule, now)
        .groupBy(*_renamed_keys())
        .agg(sum_money("amt").alias("soma_valor_transacoes"),
             count_rows().alias("qtd_transacoes"))
        .withColumn("dt_carga", load_stamp(now))
        .select(*SUMMARY_COLUMNS)
    )


def summary_rows_by_load(curated: DataFrame, now: Clock = None,
                         age_rule: str = "calendar_year") -> DataFrame:
    """The variant summary: groups also split by the input's load stamp.

    Age follows ``age_rule`` (calendar year by default); the count counts rows
    with a card, so a NULL-card group gives 0; the sum is left at its widened
    precision until it is stored.  Every output row then carries the new
    stamp, so rows with equal keys can appear more than once.
    """
    return (
        _keyed(curated, age_rule, now)
        .groupBy(*_renamed_keys(), F.col("dt_carga").alias("input_stamp"))
        .agg(sum_wide("amt").alias("soma_valor_transacoes"),
             count_present("cc_num").try_cast("int").alias("qtd_transacoes"))
        .withColumn("dt_carga", load_stamp(now))
        .select(*SUMMARY_COLUMNS)
    )


def stored_summary(rows: DataFrame) -> DataFrame:
    """Summary rows with the stored column types (the variant's wide sum narrowed, NULL beyond its range)."""
    return rows.withColumn("soma_valor_transacoes", F.col("soma_valor_transacoes").try_cast(MONEY))


SUMMARY_VARIANTS = {"days_365": summary_rows, "calendar_year": summary_rows_by_load}


def summary_for_rule(curated: DataFrame, age_rule: str, now: Clock = None) -> DataFrame:
    """The summary an owner's age rule selects: the standard one or the variant."""
    try:
        build = SUMMARY_VARIANTS[age_rule]
    except KeyError:
        raise ValueError(f"unknown age rule {age_rule!r}") from None
    return stored_summary(build(curated, now, age_rule))

