"""Score documents for quality with a regularised quadratic discriminant.

A text is described by a few statistics of its characters, words and lines,
transformed to be roughly normal.  Each class has a mean and a covariance,
shrunk towards the common one and towards its diagonal.  The score compares the
two classes' log-densities (Mahalanobis distances through cached Cholesky
factors).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.llm.labelled import MAX_LABELLED, held_out, labelled_sample

GOOD_AT = 0.7
#: Share of the common covariance, and of the diagonal, in each class covariance.
TOWARDS_COMMON, TOWARDS_DIAGONAL = 0.1, 0.05


def _bytes(characters: str) -> np.ndarray:
    return np.frombuffer(characters.encode(), np.uint8)


CAPITALS, LETTERS = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes("abcdefghijklmnopqrstuvwxyz")
DIGITS, STOPS, SPACES = _bytes("0123456789"), _bytes(".,;:?'\"-()"), _bytes(" \t\r\n")


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of a text; NULL counts as empty.

    Log length, and the shares of capitals, digits, sentence marks, other symbols,
    repeated words in a row, the commonest word, repeated lines and distinct words,
    with the mean word length.
    """
    text = text or ""
    raw = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    words, lines = text.split(), [x for x in text.split("\n") if x]
    n, ascii_count = max(1, int(raw.sum())), int(raw[:128].sum())
    capitals, letters, digits, stops, spaces = (
        int(raw[c].sum()) for c in (CAPITALS, LETTERS, DIGITS, STOPS, SPACES))
    other = ascii_count - capitals - letters - digits - stops - spaces
    counts = Counter(words)
    m = max(1, len(words))
    in_a_row = sum(map(str.__eq__, words, words[1:]))
    share = lambda part, whole, least=0.5: math.log((part + least) / (whole + 2 * least))
    return [
        math.log1p(n), share(capitals, capitals + letters), share(digits, n), share(stops, m),
        share(other, m), share(in_a_row, m), share(counts.most_common(1)[0][1] if words else 0, m),
        share(len(lines) - len(set(lines)), len(lines)),
        math.log((len(counts) + 1) / (m ** 0.8 + 1)), math.log1p(n / m),
    ]


@dataclass(frozen=True)
class Model:
    """Per class (0, 1): mean, inverse Cholesky factor and constant of the log-density."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Chance of class 1 for each row of statistics."""
        density = [c - 0.5 * (((rows - m) @ f.T) ** 2).sum(axis=1)
                   for m, f, c in zip(self.means, self.factors, self.constants)]
        return 1 / (1 + np.exp(-np.clip(density[1] - density[0], -30, 30)))


def fit_classes(rows: np.ndarray, labels: np.ndarray) -> Model:
    """Class means and shrunk covariances; a class without rows looks like all rows."""
    parts = [rows[labels == k] if (labels == k).any() else rows for k in (0, 1)]
    means = np.stack([p.mean(axis=0) for p in parts])
    spreads = [(p - m).T @ (p - m) for p, m in zip(parts, means)]
    common = sum(spreads) / max(1, sum(map(len, parts)))
    factors, constants = [], []
    for part, spread in zip(parts, spreads):
        own = (1 - TOWARDS_COMMON) * spread / len(part) + TOWARDS_COMMON * common
        own = (1 - TOWARDS_DIAGONAL) * own + TOWARDS_DIAGONAL * np.diag(np.diag(own))
        lower = np.linalg.cholesky(own + 1e-4 * np.eye(len(own)))
        factors.append(np.linalg.inv(lower))
        constants.append(math.log(len(part)) - np.log(np.diag(lower)).sum())
    return Model(means, np.stack(factors), np.array(constants))


def fit(documents: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> Model:
    """Learn from up to ``limit`` labelled documents (``labels``: doc_id, quality)."""
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "x": [statistics(t) for t in batch["text"]]})

    rows = (labelled_sample(documents, labels, "quality", limit)
            .mapInPandas(describe, "label int, x array<double>").toPandas())  # bounded by the sample
    if rows.empty:
        return fit_classes(np.array([statistics("")]), np.array([1]))
    return fit_classes(np.stack(rows["x"].to_list()), (rows["label"] > 0).to_numpy(dtype=int))


def score(documents: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score): chance that a document is of good quality.

    Only ``doc_id`` and ``text`` are read.  NULL texts score as empty ones.
    Repeated rows are scored each.
    """
    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rows = np.array([statistics(t) for t in batch["text"]])
                yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.probability(rows)})

    rows = documents.select("doc_id", "text")
    return rows.mapInPandas(
        rate, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out from learning."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD_AT).cast("int").alias("predicted"))
