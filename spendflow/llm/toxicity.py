"""Score documents for toxicity by their highest-scoring passages.

Every word gets the log-odds of standing in a toxic document.  Its counts are
smoothed by a Dirichlet prior taken from its stem, the stem's by that of a
shorter stem, so rare and unseen forms of a toxic word still count.  A linear
scan finds all maximal-scoring passages of a text.  Extreme-value statistics
say how high a passage of a clean text of that length scores by chance; what
the passages have beyond that adds up to the document's evidence.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.llm.labelled import MAX_LABELLED, held_out, labelled_sample

WORD = re.compile(r"[^\W\d_]+")
STEMS = (3, 5, 7)
#: Weight of the prior, in documents.
PRIOR = 3.0
#: Taken off every word's log-odds, so that passages of ordinary words score below zero.
DRIFT = 1.2
REJECT_AT = 0.3
#: Log-odds of every document if the labels do not tell clean and toxic ones apart: far below ``REJECT_AT``.
UNINFORMED = -3.0
#: Word scores that a task remembers at a time.
REMEMBERED = 200_000
#: Exponents tried for the extreme-value scale.
SCALES = np.linspace(0.05, 3, 60)


@dataclass(frozen=True)
class Model:
    """Word and stem scores, the extreme-value scale and offset, and the logistic curve."""

    scores: dict[str, float]
    scale: float = 1.0
    offset: float = 0.0
    slope: float = 1.0
    intercept: float = 0.0


def units(word: str) -> list[str]:
    """The word's stems from short to long, then the word itself, marked by a final ``$``."""
    return [word[:n] for n in STEMS if len(word) > n] + [word + "$"]


def word_scores(counts: dict[str, tuple[int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Log-odds of every word and stem against the base rate, less the drift.

    ``counts`` has the toxic and clean documents that hold each.  What scores
    like its stem is left out, as lookups fall back to the stem.
    """
    base = (toxic + 0.5) / (toxic + clean + 1)
    rate: dict[str, float] = {}
    kept = {"": -DRIFT}
    logit = lambda p: math.log(p / (1 - p))
    for unit in sorted(counts, key=lambda u: (u.endswith("$"), len(u))):
        parent = next((unit[:n] for n in reversed(STEMS)
                       if len(unit.rstrip("$")) > n and unit[:n] in rate), "")
        a, b = counts[unit]
        rate[unit] = (a + PRIOR * rate.get(parent, base)) / (a + b + PRIOR)
        score = logit(rate[unit]) - logit(base) - DRIFT
        if abs(score - logit(rate.get(parent, base)) + logit(base) + DRIFT) > 0.05:
            kept[unit] = score
    return kept


def passages(scores: Sequence[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs as (start, end, score), end exclusive, in linear time.

    Ruzzo and Tompa's scan: a run joins the nearest earlier one that began
    lower, if that does not lose score.  Links skip runs that cannot be it.
    """
    values = np.asarray(scores, dtype=float)
    sums = np.cumsum(values)
    runs: list[tuple[int, int, float, float, int]] = []
    for k in np.flatnonzero(values > 0).tolist():
        start, low, high = k, float(sums[k] - values[k]), float(sums[k])
        while True:
            j = len(runs) - 1
            while j >= 0 and runs[j][2] >= low:
                j = runs[j][4]
            if j < 0 or runs[j][3] >= high:
                runs.append((start, k + 1, low, high, j))
                break
            start, low = runs[j][0], runs[j][2]
            del runs[j:]
    return [(start, end, high - low) for start, end, low, high, _ in runs]


class Scorer:
    """Scores words, remembering a bounded number of them."""

    def __init__(self, model: Model):
        self.model, self.seen = model, {}

    def words(self, text: str | None) -> list[float]:
        seen, found = self.seen, []
        for word in WORD.findall((text or "").lower()):
            score = seen.get(word)
            if score is None:
                if len(seen) >= REMEMBERED:
                    seen.clear()
                known = self.model.scores
                score = seen[word] = next(known[u] for u in [*units(word)[::-1], ""] if u in known)
            found.append(score)
        return found

    def evidence(self, text: str | None) -> tuple[float, int]:
        """What significant passages score beyond chance, and how many there are."""
        scores = self.words(text)
        if not scores:
            return 0.0, 0
        chance = self.model.offset + math.log(len(scores))
        beyond = [self.model.scale * s - chance for _, _, s in passages(scores)]
        strong = [x for x in beyond if x > 0]
        return (sum(strong) if strong else max(beyond, default=-chance)), len(strong)

    def probability(self, evidence: float) -> float:
        x = self.model.intercept + self.model.slope * math.copysign(math.log1p(abs(evidence)), evidence)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly regularised logistic curve, by Newton's method."""
    a, w = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        gradient = a.T @ (p - y) + 0.1 * w
        w = w - np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 0.1 * np.eye(2), gradient)
    return float(w[0]), float(w[1])


def fit(documents: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> Model:
    """Learn from up to ``limit`` labelled documents (``labels``: doc_id, toxic).

    Three quarters give the word scores, the rest the statistics of clean texts
    and the curve; all of them do if few labels leave a kind out of the rest.
    Without labels of both kinds every document scores the same and none is rejected.
    """
    sample = labelled_sample(documents, labels, "toxic", limit)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, label in zip(batch["text"], batch["label"]):
                found = {u for w in set(WORD.findall((text or "").lower())) for u in units(w)}
                counts[int(label > 0)].update([*found, ""])
            every = counts[0] | counts[1]
            yield pd.DataFrame({"unit": list(every), "toxic": [counts[1][u] for u in every],
                                "clean": [counts[0][u] for u in every]})

    rows = (sample.where("fold > 0").mapInPandas(count, "unit string, toxic long, clean long")
            .groupBy("unit").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .where("toxic + clean >= 3 or unit = ''").toPandas())  # bounded by the sample
    counts = dict(zip(rows["unit"], zip(rows["toxic"].tolist(), rows["clean"].tolist())))
    toxic, clean = counts.pop("", (0, 0))
    model = Model(word_scores(counts, toxic, clean))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(model)
        for batch in batches:
            scores = [np.array(scorer.words(t)) for t in batch["text"]]
            yield pd.DataFrame({
                "label": batch["label"], "n": [len(s) for s in scores],
                "best": [max((p[2] for p in passages(s)), default=0.0) for s in scores],
                "growth": [np.exp(np.outer(SCALES, s)).sum(axis=1) for s in scores]})

    for rest in (sample.where("fold = 0"), sample):
        seen = rest.mapInPandas(measure, "label int, n long, best double, growth array<double>").toPandas()
        ordinary = seen[(seen["label"] <= 0) & (seen["n"] > 0)]
        if not ordinary.empty and (seen["label"] > 0).any():
            break
    else:
        return Model(model.scores, slope=0.0, intercept=UNINFORMED)
    # The scale at which clean words' mean exponential score is 1 (Karlin and Altschul).
    growth = np.stack(ordinary["growth"].to_list()).sum(axis=0) / ordinary["n"].sum()
    scale = float(SCALES[growth <= 1][-1]) if (growth <= 1).any() else float(SCALES[0])
    offset = float((scale * ordinary["best"] - np.log(ordinary["n"])).mean() - np.euler_gamma)
    model = Model(model.scores, scale, offset)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(model)
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"],
                                "evidence": [scorer.evidence(t)[0] for t in batch["text"]]})

    pairs = rest.mapInPandas(weigh, "label int, evidence double").toPandas()
    x = np.sign(pairs["evidence"]) * np.log1p(pairs["evidence"].abs())
    slope, intercept = fit_curve(x.to_numpy(), (pairs["label"] > 0).to_numpy(dtype=float))
    return Model(model.scores, scale, offset, slope, intercept)


def score(documents: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score, passages): probability of being toxic, and significant passages.

    Only ``doc_id`` and ``text`` are read.  NULL and empty texts have no
    evidence and get the same low score.  Repeated rows are scored each.
    """
    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(model)
        for batch in batches:
            found = [scorer.evidence(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "score": [scorer.probability(e) for e, _ in found],
                                "passages": [n for _, n in found]})

    rows = documents.select("doc_id", "text")
    return rows.mapInPandas(rate, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                  "score double, passages long")


def drop_toxic(documents: DataFrame, model: Model, reject_at: float = REJECT_AT) -> DataFrame:
    """The documents that score below ``reject_at``, columns unchanged, in one pass."""
    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(model)
        for batch in batches:
            yield batch[[scorer.probability(scorer.evidence(t)[0]) < reject_at for t in batch["text"]]]

    return documents.mapInPandas(keep, documents.schema)


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out from learning."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= REJECT_AT).cast("int").alias("predicted"), "passages")
