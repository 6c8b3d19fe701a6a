"""Labelled documents to learn from, and those held out to measure on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendflow.session import stored

#: Labelled documents that a model is fitted on, at most.
MAX_LABELLED = 20_000


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring: a quarter of all ids, by checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str,
                    limit: int = MAX_LABELLED) -> DataFrame:
    """(text, label, fold) of up to ``limit`` labelled documents that are not held out.

    The sample is the same in every run.  ``fold`` is 0 to 3, for fitting in
    steps that must not see the same rows.  NULL labels are left out.
    """
    chosen = (labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
              .select("doc_id", F.col(label).cast("int").alias("label"),
                      F.xxhash64(F.lit("sample"), "doc_id").alias("_order"))
              .orderBy("_order", "label").limit(limit))
    # The broadcast side has at most ``limit`` rows of three numbers, so no text is shuffled.
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("text", "label", F.pmod("_order", F.lit(4)).cast("int").alias("fold")))
    return stored(rows, "labelled")
