"""Load stamp, month key and cardholder ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wall-clock zone the load stamp is shown in.
STAMP_ZONE = "America/Sao_Paulo"


def as_utc_clock(now: dt.datetime | str | None = None) -> dt.datetime:
    """The run clock as an aware UTC datetime truncated to whole seconds.

    A naive datetime or a ``yyyy-MM-dd HH:mm:ss`` string is read as UTC; no
    value means the current time.
    """
    if now is None:
        now = dt.datetime.now(dt.timezone.utc)
    elif isinstance(now, str):
        now = dt.datetime.fromisoformat(now)
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    return now.astimezone(dt.timezone.utc).replace(microsecond=0)


def load_stamp(now: dt.datetime | str | None = None, zone: str = STAMP_ZONE) -> Column:
    """``dt_carga``: the run clock read as UTC and shown as wall time in ``zone``.

    One value per run, folded to a literal by the optimizer.  Jobs run with
    the session zone set to UTC (see :func:`spendflow.session.use_utc`), so the
    stamp reads as the São Paulo wall time of the run.
    """
    clock = as_utc_clock(now).strftime("%Y-%m-%d %H:%M:%S")
    return F.from_utc_timestamp(F.lit(clock).cast("timestamp"), zone)


def month_key(ts: Column) -> Column:
    """``yyyyMM`` of a timestamp in the session zone as an int; NULL stays NULL."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def months_between_keys(later: Column, earlier: Column) -> Column:
    """Whole calendar months from one ``yyyyMM`` key to another."""
    return ((F.floor(later / 100) - F.floor(earlier / 100)) * 12
            + (later % 100) - (earlier % 100)).cast("int")


def run_date(now: dt.datetime | str | None = None) -> Column:
    """The UTC date of the run clock, as a date literal."""
    return F.lit(as_utc_clock(now).date())


def age_days365(dob: Column, as_of: Column) -> Column:
    """Whole days from birth to ``as_of`` over 365, truncated toward zero."""
    return (F.datediff(as_of, dob) / F.lit(365)).cast("int")


def age_calendar(dob: Column, as_of: Column) -> Column:
    """Year of ``as_of`` minus birth year; ticks over on 1 January."""
    return (F.year(as_of) - F.year(dob)).cast("int")


AGE_RULES = {"days_365": age_days365, "calendar_year": age_calendar}


def age(rule: str, dob: Column, as_of: Column) -> Column:
    try:
        return AGE_RULES[rule](dob, as_of)
    except KeyError:
        raise ValueError(f"unknown age rule {rule!r}; expected one of {sorted(AGE_RULES)}") from None


def load_stamp_of(clock: Column, zone: str = STAMP_ZONE) -> Column:
    """``load_stamp`` for a clock held in a column (one per row, e.g. per owner)."""
    return F.from_utc_timestamp(F.date_trunc("second", clock), zone)
