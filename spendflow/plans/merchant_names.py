"""Spellings of one merchant: names that differ in punctuation, capitals or one letter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.operators.components import connected_components
from spendflow.plans.payments import latest_transactions
from spendflow.session import stored

#: Shortest name, in letters and digits, of which one letter may differ.
LEAST_LETTERS = 6


def _shortened(name: Column) -> Column:
    """Hashes of a name and of what is left of it without any one character that isn't a digit."""
    def without(at: Column) -> Column:
        kept = F.concat(name.substr(F.lit(1), at - 1), name.substr(at + 1, F.length(name)))
        return F.when(~name.substr(at, F.lit(1)).rlike("[0-9]"), kept)

    texts = F.array_append(F.transform(F.sequence(F.lit(1), F.length(name)), without), name)
    return F.transform(F.array_distinct(F.array_compact(texts)),
                       lambda t: F.struct(F.xxhash64(t).alias("h"), F.xxhash64(F.lit(1), t).alias("g")))


def merchant_name_variants(transactions: DataFrame) -> DataFrame:
    """Every spelling of ``merchant`` with the most used spelling of its group.

    Spellings are compared by their letters and digits in lower case.  Two are
    linked if these are equal, or if they become so when one letter is left out
    of either or both: a letter is missing, replaced or swapped with its
    neighbour.  Digits must agree, as they number branches, and names of fewer
    than ``LEAST_LETTERS`` must be equal.  Groups are all that links connect.
    Ties for the most used spelling go to the first in order; NULL and empty
    names are left out, and names without letters or digits stand alone.

    Rows are first added up per spelling.  Names with a shortened form in common
    are linked to the least of them, so links grow with the names, not with
    their pairs.
    """
    plain = F.regexp_replace(F.lower("merchant"), r"[^\p{L}\p{N}]+", "")
    spellings = stored(
        transactions.where("merchant <> ''").groupBy("merchant").agg(
            F.count(F.lit(1)).alias("transactions"), F.sum("amt").cast("decimal(28,2)").alias("amount"))
        .withColumn("name", F.when(plain == "", F.col("merchant")).otherwise(plain)), "spellings")
    names = spellings.select("name").distinct().where(F.length("name") >= LEAST_LETTERS)
    forms = stored(names.select("name", F.explode(_shortened(F.col("name"))).alias("form")), "shortened-names")
    least = forms.groupBy("form").agg(F.min("name").alias("least"), F.max("name").alias("last")).where("least < last")
    groups = connected_components(forms.join(least, "form").select(F.col("name").alias("a"), F.col("least").alias("b")))
    grouped = stored(spellings.join(groups, F.col("name") == F.col("node"), "left")
                     .select("merchant", "transactions", "amount", F.coalesce("component", "name").alias("group")),
                     "grouped-spellings")
    used = grouped.groupBy("group").agg(
        F.min(F.struct(-F.col("transactions"), "merchant")).alias("most"), F.count(F.lit(1)).alias("spellings"))
    return grouped.join(used, "group").select(
        "merchant", F.col("most.merchant").alias("standard_name"), "spellings", "transactions", "amount")


def run_merchant_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchant spellings of the landing feed; copies and resends count once."""
    return merchant_name_variants(latest_transactions(spark, tables_dir))
