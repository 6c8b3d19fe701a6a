"""Fraud scoring: learn from labelled earlier files, score later ones.

The model uses only what is known when the card is used: the amount, time
of day and week, the holder's age, the city's population and the distance
from the holder's address to the merchant.  Never the label of
a scored line, its transaction number or its id.  The fitted pipeline is
saved and scoring always loads the saved copy, so batch and streaming
scoring use the same model.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.functions.stamps import age_days365
from spendflow.plans.layers import clean_landing
from spendflow.plans.runs import SNAPSHOT_CLOCK, landing_files, landing_lines
from spendflow.session import scratch_path, use_utc

# Files that arrived before this instant (UTC) train the model; later ones are scored.
TRAIN_BEFORE = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)

NUMERIC = ["f_amt", "f_log_amt", "f_hour", "f_weekday", "f_age", "f_log_pop", "f_distance",
           "f_refund"]


def purchase_features(typed: DataFrame) -> DataFrame:
    """Model inputs from cleaned landing rows; missing numbers become -1."""
    amt = F.col("amt").cast("double")
    ts = F.col("trans_date_trans_time")
    dlat = F.col("lat").cast("double") - F.col("merch_lat").cast("double")
    dlon = F.col("long").cast("double") - F.col("merch_long").cast("double")
    as_of = F.lit(dt.date.fromisoformat(SNAPSHOT_CLOCK[:10]))
    return typed.withColumns({
        "f_amt": F.coalesce(amt, F.lit(-1.0)),
        "f_log_amt": F.coalesce(F.log1p(F.abs(amt)), F.lit(-1.0)),
        "f_hour": F.coalesce(F.hour(ts).cast("double"), F.lit(-1.0)),
        "f_weekday": F.coalesce(F.weekday(ts).cast("double"), F.lit(-1.0)),
        "f_age": F.coalesce(age_days365(F.col("dob"), as_of).cast("double"), F.lit(-1.0)),
        "f_log_pop": F.coalesce(F.log1p(F.col("city_pop").cast("double")), F.lit(-1.0)),
        "f_distance": F.coalesce(F.sqrt(dlat * dlat + dlon * dlon), F.lit(-1.0)),
        "f_refund": F.coalesce((amt < 0).cast("double"), F.lit(-1.0)),
    })


def _with_arrival(lines: DataFrame, files: DataFrame) -> DataFrame:
    typed = clean_landing(lines)
    return typed.join(files.select("landing_file", "arrived_at"), "landing_file", "left")


def training_rows(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Labelled lines (is_fraud 0 or 1) of files that arrived before the cut."""
    rows = _with_arrival(lines, files)
    return purchase_features(rows.where((F.col("arrived_at") < F.lit(TRAIN_BEFORE))
                                        & F.col("is_fraud").isin(0, 1)))


def scoring_rows(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every line of the files that arrived at or after the cut."""
    rows = _with_arrival(lines, files)
    return purchase_features(rows.where(F.col("arrived_at") >= F.lit(TRAIN_BEFORE)))


def train(rows: DataFrame, path: str) -> str:
    """Fit the fraud pipeline on labelled rows and save it at ``path``.

    A regularized logistic regression on standardized features: fraud is
    rare, and with few positive examples a small linear model generalizes
    better to later files than a deep ensemble does.
    """
    stages = [
        VectorAssembler(inputCols=NUMERIC, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
        LogisticRegression(labelCol="label", featuresCol="features", maxIter=100,
                           regParam=0.01),
    ]
    labelled = rows.withColumn("label", F.col("is_fraud").cast("double"))
    model = Pipeline(stages=stages).fit(labelled)
    model.write().overwrite().save(path)
    return path


def score(rows: DataFrame, path: str) -> DataFrame:
    """Score rows with the saved model: landing_file, line_no, fraud_score in [0, 1]."""
    model = PipelineModel.load(path)
    return model.transform(rows).select(
        "landing_file", "line_no",
        vector_to_array("probability")[1].cast("double").alias("fraud_score"))


def fraud_classifier(lines: DataFrame, files: DataFrame, model_path: str) -> DataFrame:
    """Train on earlier files, save the model, score later files with the saved copy."""
    train(training_rows(lines, files), model_path)
    return score(scoring_rows(lines, files), model_path)


def run_fraud_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return fraud_classifier(landing_lines(spark, tables_dir), landing_files(spark, tables_dir),
                            scratch_path(spark, "fraud-model"))
