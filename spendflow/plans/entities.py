"""Cardholder entities: cards linked through a shared holder name and birth date.

Connected components over the cards, each linked to the smallest card with the
same holder key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.operators.components import connected_components
from spendflow.plans.layers import clean_landing
from spendflow.plans.runs import landing_lines
from spendflow.session import stored, use_utc


def holder_edges(lines: DataFrame) -> DataFrame:
    """Distinct (card, holder key) pairs; the key is lower-cased first, last and dob."""
    rows = clean_landing(lines).where(F.col("cc_num").isNotNull() & (F.col("cc_num") != ""))
    key = F.when(F.col("first").isNotNull() & F.col("last").isNotNull() & F.col("dob").isNotNull(),
                 F.struct(F.lower("first").alias("f"), F.lower("last").alias("l"),
                          F.col("dob").alias("d")))
    return rows.select(F.col("cc_num").alias("card"), key.alias("key")).distinct()


def connected_labels(edges: DataFrame) -> DataFrame:
    """Label every card of ``edges`` (``card``, ``key``) with the smallest card of its component.

    Cards of one key are linked through the smallest of them.  Rows with a NULL
    key are cards without links.  Returns (card, label).
    """
    edges = stored(edges, "holder-edges")
    hubs = edges.where(F.col("key").isNotNull()).groupBy("key").agg(F.min("card").alias("b"))
    found = connected_components(edges.join(hubs, "key").select(F.col("card").alias("a"), "b"))
    return (edges.select("card").distinct().join(found, F.col("card") == F.col("node"), "left")
            .select("card", F.coalesce("component", "card").alias("label")))


def cardholder_entities(lines: DataFrame) -> DataFrame:
    """One row per card: its entity (smallest linked card) and the entity's size."""
    labels = connected_labels(holder_edges(lines))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cards_in_entity"))
    return labels.join(sizes, "label").select(
        F.col("card").alias("cc_num"), F.col("label").alias("entity"), "cards_in_entity")


def run_cardholder_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return cardholder_entities(landing_lines(spark, tables_dir))
