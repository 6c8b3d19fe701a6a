"""Row-level transforms: trimming, validity filtering, month keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from spendflow.functions.stamps import month_key
from spendflow.functions.validity import is_valid


def trim_strings(df: DataFrame, only: list[str] | None = None) -> DataFrame:
    """Strip outer spaces from every string column (or those in ``only``); tabs stay.

    Other columns, the column names and their order are unchanged.  Trimming
    twice changes nothing.
    """
    def trimmed(f) -> bool:
        return isinstance(f.dataType, StringType) and (only is None or f.name in only)

    return df.select(*[F.trim(F.col(f.name)).alias(f.name) if trimmed(f) else F.col(f.name)
                       for f in df.schema.fields])


def keep_valid(df: DataFrame, mode: str) -> DataFrame:
    """Rows that pass the validity rule ``mode`` (``any`` or ``all``)."""
    return df.where(is_valid(mode))


def with_month(df: DataFrame, ts: str = "trans_date_trans_time", name: str = "anomes") -> DataFrame:
    """Append the ``yyyyMM`` month key of ``ts``."""
    return df.withColumn(name, month_key(F.col(ts)))
