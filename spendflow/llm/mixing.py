"""Mix documents from several sources to target shares of a word budget.

Every source gets a target number of words.  Its documents are all taken the
same whole number of times, and the rest of the target is filled with a subset
of documents: they are counted by exact length, a bounded-knapsack search picks
how many of each length fit, and a seeded order picks which ones.

Only (id, source, size) travel between tasks.  The knapsack sees one row per
distinct length of a source, never the documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendflow.llm.text import tokens
from spendflow.session import stored

SOURCE_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: Budget left to the exact search, in words; larger budgets are first brought below it.
SEARCH_BUDGET = 20_000
#: Parts that the documents of one source and length are split into for ranking.
RANK_PARTS = 1024


def share_budget(sizes: Sequence[int], weights: Sequence[float], budget: float,
                 max_repeats: int = MAX_REPEATS) -> list[float]:
    """Split ``budget`` by weight, no source above ``max_repeats`` times its size.

    What a capped source cannot take is shared among the others by weight.  A
    budget beyond all caps leaves every source at its cap.
    """
    targets = [0.0] * len(sizes)
    left, open_sources = float(budget), [i for i, size in enumerate(sizes) if size > 0]
    while open_sources:
        total = sum(weights[i] for i in open_sources)
        shares = {i: left * weights[i] / total for i in open_sources}
        capped = [i for i in open_sources if shares[i] > max_repeats * sizes[i]]
        if not capped:
            for i, share in shares.items():
                targets[i] = share
            break
        for i in capped:
            targets[i] = float(max_repeats * sizes[i])
            left -= targets[i]
        open_sources = [i for i in open_sources if i not in set(capped)]
    return targets


def fit_lengths(lengths: Sequence[int], counts: Sequence[int], budget: int) -> list[int]:
    """How many documents of each length to take so that their words come nearest below ``budget``.

    A bounded-knapsack search (reachable sums as bits of one integer) fills the
    last ``SEARCH_BUDGET`` words.  What lies above takes the same share of every
    length, rounded down, then the longest documents that fit.
    """
    total = sum(n * c for n, c in zip(lengths, counts))
    if budget <= 0 or total <= 0:
        return [0] * len(lengths)
    if budget >= total:
        return list(counts)
    taken = [c * max(0, budget - SEARCH_BUDGET) // total for c in counts]
    left = budget - sum(n * t for n, t in zip(lengths, taken))
    order = sorted((i for i, n in enumerate(lengths) if n > 0), key=lambda i: -lengths[i])
    for i in order:
        if left <= SEARCH_BUDGET:
            break
        more = min(counts[i] - taken[i], (left - SEARCH_BUDGET // 2) // lengths[i])
        taken[i] += more
        left -= more * lengths[i]
    reachable, steps, within = 1, [], (1 << (left + 1)) - 1
    for i in order:
        spare, bundle = min(counts[i] - taken[i], left // lengths[i]), 1
        while spare > 0 and not reachable >> left & 1:
            bundle = min(bundle, spare)
            steps.append((i, bundle, reachable))
            reachable = (reachable | reachable << bundle * lengths[i]) & within
            spare -= bundle
            bundle *= 2
    at = reachable.bit_length() - 1
    for i, bundle, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += bundle
            at -= bundle * lengths[i]
    return taken


def mix(documents: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, share: float = 1.0,
        max_repeats: int = MAX_REPEATS, seed: int = 17) -> DataFrame:
    """One row per document: how often the mix takes it.

    ``documents`` needs ``doc_id``, ``source`` and ``text``; other columns are
    ignored.  Sources in code point order, NULL last, get ``weights`` in turn.
    The budget is ``share`` times all words.  Returns doc_id, source, size,
    source_size, target, copies and taken (``copies`` x ``size``).  Empty
    documents have size 0 and take nothing; an empty table gives no rows.
    Ties in the seeded order go to the smaller id, and repeated rows count as
    documents of their own.
    """
    sized = documents.select("doc_id", "source", F.size(tokens(F.col("text"))).cast("long").alias("size"))
    order = F.xxhash64(F.lit(seed), "doc_id")
    sized = stored(sized.withColumns({
        "_order": order, "_part": F.pmod(F.shiftright(order, 32), F.lit(RANK_PARTS)).cast("int"),
    }), "sizes")
    parts = sized.groupBy("source", "size", "_part").agg(F.count(F.lit(1)).alias("n"))

    # One row per source: the mix's configuration, not data of the documents.
    sources = sorted(parts.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("s"))
                     .collect(), key=lambda r: (r.source is None, r.source or ""))
    sizes = [r.s for r in sources]
    targets = share_budget(sizes, [weights[i % len(weights)] for i in range(len(sizes))],
                           share * sum(sizes), max_repeats)
    plan = documents.sparkSession.createDataFrame(
        [(r.source, r.s, t, int(round(t)) // r.s if r.s else 0,
          int(round(t)) % r.s if r.s else 0) for r, t in zip(sources, targets)],
        "source string, source_size long, target double, repeats long, rest long")

    def pick(histogram: pd.DataFrame) -> pd.DataFrame:
        histogram["picked"] = fit_lengths(histogram["size"].tolist(), histogram["n"].tolist(),
                                          int(histogram["rest"].iloc[0]))
        return histogram[["source", "size", "picked"]]

    lengths = parts.groupBy("source", "size").agg(F.sum("n").alias("n"))
    picked = (_with_source(lengths, plan).select("source", "size", "n", "rest").groupBy("source")
              .applyInPandas(pick, "source string, size long, picked long"))

    # Which documents: a part is taken whole, not at all, or up to a rank.
    before = F.sum("n").over(Window.partitionBy("source", "size").orderBy("_part")) - F.col("n")
    p = picked.select(F.col("source").alias("_s"), F.col("size").alias("_n"), "picked")
    quota = (parts.withColumn("before", before)
             .join(p, F.col("source").eqNullSafe(F.col("_s")) & (F.col("size") == F.col("_n")))
             .select("_s", "_n", F.col("_part").alias("_p"),
                     (F.col("picked") - F.col("before")).alias("_quota")))
    rank = F.row_number().over(
        Window.partitionBy("source", "size", "_part").orderBy("_order", "doc_id"))
    ranked = sized.withColumn("_rank", rank).join(
        quota, F.col("source").eqNullSafe(F.col("_s")) & (F.col("size") == F.col("_n"))
        & (F.col("_part") == F.col("_p")))
    copies = F.col("repeats") + (F.col("_rank") <= F.col("_quota")).cast("long")
    return (_with_source(ranked.drop("_s", "_n", "_p"), plan)
            .select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                    (copies * F.col("size")).alias("taken")))


def _with_source(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan's columns of each row's source, NULL being a source."""
    by_source = F.broadcast(plan.withColumnRenamed("source", "_source"))  # one row per source
    return df.join(by_source, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents that the mix takes, with ``copies``: how often each one is to be read.

    Keeps the columns of ``documents``; one named ``copies`` is replaced.  Rows
    that repeat a doc_id are all taken as often as the most taken of them, and
    so are those without one.
    """
    copies = (mix(documents, **options).where(F.col("copies") > 0)
              .groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("copies")))
    rows = documents.drop("copies")
    joined = rows.join(copies, rows["doc_id"].eqNullSafe(copies["_id"])).drop("_id")
    return joined.select("doc_id", *[c for c in rows.columns if c != "doc_id"], "copies")


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents by source weights 5, 2, 1 in turn to the size of the whole corpus."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return mix(documents).select("doc_id", "size", "source_size", "target", "taken", "copies")
