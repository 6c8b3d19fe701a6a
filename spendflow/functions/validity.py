"""Validity rules of the curated layer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def positive_amount(amt: Column | str = "amt") -> Column:
    """``amt > 0``: zero and refunds are false, NULL is NULL."""
    return F.col(amt) > 0 if isinstance(amt, str) else amt > 0


def card_present(cc_num: Column | str = "cc_num") -> Column:
    """The card is not NULL; an empty card counts as present."""
    c = F.col(cc_num) if isinstance(cc_num, str) else cc_num
    return c.isNotNull()


FILTER_MODES = ("any", "all")


def is_valid(mode: str, amt: Column | str = "amt", cc_num: Column | str = "cc_num") -> Column:
    """``any``: positive amount OR card present; ``all``: both.

    Used as a filter, a NULL outcome drops the row like false does.
    """
    if mode == "any":
        return positive_amount(amt) | card_present(cc_num)
    if mode == "all":
        return positive_amount(amt) & card_present(cc_num)
    raise ValueError(f"unknown filter mode {mode!r}; expected one of {FILTER_MODES}")


def kept_any() -> Column:
    """The lenient rule as a plain boolean (NULL counts as not kept)."""
    return F.coalesce(is_valid("any"), F.lit(False))
