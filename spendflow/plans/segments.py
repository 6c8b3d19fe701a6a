"""Cardholder segments: k-means over spend amount, frequency and category mix."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.plans.layers import kept_rows
from spendflow.plans.reports import CATEGORIES
from spendflow.plans.runs import landing_lines
from spendflow.session import use_utc


def card_features(lines: DataFrame) -> DataFrame:
    """Per card: rows, spend, average ticket, active months and spend share per category."""
    rows = kept_rows(lines).where(F.col("cc_num").isNotNull())
    amt = F.coalesce(F.col("amt").cast("double"), F.lit(0.0))
    spend = F.greatest(amt, F.lit(0.0))
    cat = F.lower(F.col("category"))
    shares = [F.sum(F.when(cat == c, spend).otherwise(0.0)).alias(f"s_{c}") for c in CATEGORIES]
    per = rows.groupBy("cc_num").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(amt).alias("amount"),
        F.countDistinct("anomes").alias("months_active"), F.sum(spend).alias("_spend"),
        *shares)
    total = F.when(F.col("_spend") > 0, F.col("_spend")).otherwise(F.lit(1.0))
    return per.select(
        "cc_num", "rows", "amount", "months_active",
        F.when(F.col("_spend") > 0, F.array_max(F.array(*[
            F.struct(F.col(f"s_{c}").alias("spend"), F.lit(c).alias("name")) for c in CATEGORIES]))["name"])
        .alias("top_category"),
        (F.col("amount") / F.col("rows")).alias("avg_amount"),
        *[(F.col(f"s_{c}") / total).alias(f"share_{c}") for c in CATEGORIES])


def cardholder_segments(lines: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Assign each card a spending segment (0 .. k-1) by k-means on scaled features.

    Amount, frequency and ticket enter on a log scale so a single corporate
    card does not become its own axis; category shares are fractions of the
    card's positive spend.
    """
    feats = card_features(lines).withColumns({
        "l_rows": F.log1p("rows"), "l_amount": F.log1p(F.greatest("amount", F.lit(0.0))),
        "l_avg": F.log1p(F.greatest("avg_amount", F.lit(0.0))),
        "l_months": F.log1p("months_active")})
    inputs = ["l_rows", "l_amount", "l_avg", "l_months", *[f"share_{c}" for c in CATEGORIES]]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ]).fit(feats)
    return model.transform(feats).select(
        "cc_num", F.col("segment").cast("int").alias("segment"), "rows", "amount",
        "avg_amount", "months_active", "top_category")


def run_cardholder_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return cardholder_segments(landing_lines(spark, tables_dir))
