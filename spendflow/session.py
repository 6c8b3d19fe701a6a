"""Session settings the jobs rely on, and where they keep their working tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Run the session in UTC: landing times and month keys are UTC instants."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none (a local test session), a fresh folder is made
    and registered, so ``DataFrame.checkpoint`` and the working tables have a
    home.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="spendflow-checkpoints-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path below the checkpoint folder for one run's files."""
    return f"{checkpoint_root(spark)}/spendflow/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below the checkpoint folder and read it from there.

    What follows neither recomputes it nor depends on the executors that made
    it, and Spark knows its size when it chooses joins.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_database(spark: SparkSession, prefix: str) -> str:
    """Create a fresh catalog database stored below the checkpoint folder.

    Each run gets its own database, so runs with the same table names never
    see each other's tables.
    """
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    location = scratch_path(spark, f"warehouse/{name}")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name
