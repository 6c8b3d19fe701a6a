"""Turn raw documents into a training mixture: one filter or rewrite after the other.

``STAGES`` lists (name, function) in order.  Each function takes the session,
the documents left so far and the folder of tables (``labels``, ``benchmark``),
and returns what the next stage reads.  All but the last keep the columns of
``documents``; the last adds how often each document is to be read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendflow.llm import decontamination, mixing, near_duplicates, secrets, toxicity
from spendflow.session import stored


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that score as toxic, learning from the labelled ones."""
    model = toxicity.fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return toxicity.drop_toxic(docs, model)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def with_masked_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask credentials that look live; widely copied examples stay."""
    return secrets.mask_live(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents to the target share of each source."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("secrets", with_masked_secrets),
    ("mixing", mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing what each leaves."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
