"""Find passages that repeat across documents, edits included, by chaining shared seeds.

Seeds are runs of words whose hash is the least of its neighbourhood, so a
shared passage shares its seeds.  All places of a seed are linked to the first
one only, which keeps the links of a seed that many documents share linear in
their number.  As the parts of a passage can have their first places in
different documents, stretches of ``LEAST_WORDS`` words are linked to their own
first place too.  Links of two documents that run in parallel form chains; a
Fenwick tree finds the best ones under a cost for gaps.  Finally the words
around every run of equal words in a chain are aligned, to find where passages
start and stop and whether they go on from one run to the next.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.session import stored

#: Every run of ``SEED_WORDS + SPREAD - 1`` words holds a seed.
SEED_WORDS, SPREAD = 8, 12
#: Cost of a word that two linked runs have between them, and of one by which the distances differ.
GAP, SHIFT = 0.05, 0.5
#: Shortest passage that is reported, in words of the document.
LEAST_WORDS = 50
#: Every run of ``LEAST_WORDS`` words holds a window of so many that starts with a seed.
WINDOW_WORDS = LEAST_WORDS - SPREAD + 1
#: Words on either side of a run of equal words that are aligned, and mismatches in a row that end a passage.
REACH, MISMATCHES = 40, 3
#: Least words between the ends of a passage's seeds: they miss at most so much of it on either side.
LEAST_SPAN = LEAST_WORDS - 2 * (SPREAD + SEED_WORDS)
#: Documents whose places are handed on at once.
PART = 500
FACTORS = np.random.default_rng(9).integers(0, 2**63, SEED_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Starts of seeds that together cover a window.
COVER = [*range(0, WINDOW_WORDS - SEED_WORDS, SEED_WORDS), WINDOW_WORDS - SEED_WORDS]


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the words between white space, A-Z lower-cased."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False) if words else np.empty(0, np.uint64)


def _folded(hashes: np.ndarray) -> np.ndarray:
    return hashes ^ (hashes >> np.uint64(32))


def _mixed(parts: list[np.ndarray]) -> np.ndarray:
    """One hash of several folded ones."""
    rolled = np.zeros(len(parts[0]), np.uint64)
    for part, factor in zip(parts, FACTORS):
        rolled += part * factor
    return (rolled ^ (rolled >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)


def _over_windows(pick: np.ufunc, values: np.ndarray) -> np.ndarray:
    """The least or greatest value of every run of ``SPREAD`` values, from runs that double in length."""
    size = 1
    while size < SPREAD:
        step = min(size, SPREAD - size)
        values, size = pick(values[:-step], values[step:]), size + step
    return values


def _least(hashes: np.ndarray) -> np.ndarray:
    """Positions of the hashes that are the least of ``SPREAD`` neighbours."""
    if len(hashes) <= SPREAD:
        return np.array([hashes.argmin()])
    # A hash is the least of a window if it equals the greatest of the least ones of all windows that hold it.
    least = _over_windows(np.minimum, hashes)
    edge = np.zeros(SPREAD - 1, hashes.dtype)
    at = np.flatnonzero(_over_windows(np.maximum, np.concatenate([edge, least, edge])) == hashes)
    if not ((np.diff(at) < SPREAD) & (np.diff(hashes[at]) == 0)).any():
        return at
    # Of equal hashes in a window only the first counts.
    windows = np.lib.stride_tricks.sliding_window_view(hashes, SPREAD)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and positions of a text's seeds, and hashes of the windows that start there (0: the text ends earlier)."""
    n = len(words) - SEED_WORDS + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, int), np.empty(0, np.uint64)
    folded = _folded(words)  # once, not for each of the seeds that hold a word
    rolled = _mixed([folded[k:k + n] for k in range(SEED_WORDS)])
    at = _least(rolled)
    windows = np.zeros(len(at), np.uint64)
    whole = at[at <= len(words) - WINDOW_WORDS]
    windows[:len(whole)] = _mixed([_folded(rolled[whole + k]) for k in COVER]) | np.uint64(1)
    return rolled[at], at, windows


def equal_runs(pair: np.ndarray, here: np.ndarray, there: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Rows (pair, start, stop, other start, other stop): matches of ``size`` words that touch and run in parallel, merged."""
    shift = there - here
    order = np.lexsort((here, shift, pair))
    pair, here, shift, stop = pair[order], here[order], shift[order], (here + size)[order]
    line = np.r_[0, np.cumsum((np.diff(pair) != 0) | (np.diff(shift) != 0))]
    # A match can lie within one before it, so the furthest stop so far on its line counts.
    base = line * (stop.max() + 1)
    furthest = np.maximum.accumulate(stop + base) - base
    first = np.flatnonzero(np.r_[True, (np.diff(line) != 0) | (here[1:] > furthest[:-1])])
    start, stop = here[first], furthest[np.r_[first[1:], len(here)] - 1]
    return np.column_stack([pair[first], start, stop, start + shift[first], stop + shift[first]])


def chained(runs: Sequence[Sequence[int]]) -> list[list[tuple[int, ...]]]:
    """Chains of the runs (start, stop, other start, other stop) of two documents, each in order.

    A chain's score is the words its runs cover less the gap costs.  Runs are
    taken in order of their start; a Fenwick tree over the other document's
    places holds, for every prefix, the best chain to continue.  Neighbours may
    overlap by less than a seed.  Strong chains are read off first.
    """
    runs, lap = sorted(map(tuple, runs)), SEED_WORDS - 1
    places = sorted({r[3] - lap for r in runs})
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (len(places) + 1)
    score, before = [0.0] * len(runs), [-1] * len(runs)
    by_stop, ended = sorted(range(len(runs)), key=lambda i: runs[i][1]), 0
    for i, (start, stop, other_start, _) in enumerate(runs):
        while runs[by_stop[ended]][1] - lap <= start:
            m = by_stop[ended]
            # The linear part of the gap cost, so that prefixes compare at any later run.
            entry, k = (score[m] + GAP * (runs[m][1] + runs[m][3]), m), bisect_right(places, runs[m][3] - lap)
            while k < len(tree):
                tree[k] = max(tree[k], entry)
                k += k & -k
            ended += 1
        best, k = (float("-inf"), -1), bisect_right(places, other_start)
        while k > 0:
            best = max(best, tree[k])
            k -= k & -k
        score[i] = stop - start
        if best[1] >= 0 and (gain := score[best[1]] + link_gain(runs[best[1]], runs[i])) > score[i]:
            score[i], before[i] = gain, best[1]
    used, found = [False] * len(runs), []
    for end in sorted(range(len(runs)), key=lambda m: -score[m]):
        chain = []
        while end >= 0 and not used[end]:
            used[end] = True
            chain.append(runs[end])
            end = before[end]
        if chain:
            found.append(chain[::-1])
    return found


def link_gain(one: Sequence[int], after: Sequence[int]) -> float:
    """What a chain that ends with the run ``one`` gains by ``after``."""
    step, jump = after[0] - one[1], after[2] - one[3]
    return after[1] - after[0] + min(0, step, jump) - GAP * (step + jump) - SHIFT * min(abs(step - jump), SEED_WORDS)


def runs_between(pair: np.ndarray, here: np.ndarray, there: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Rows (pair, chain, start, stop, other start, other stop) of all chains long enough to be in a passage."""
    runs = equal_runs(pair, here, there, size)
    found, chain = [], 0
    for part in np.split(runs, np.flatnonzero(np.diff(runs[:, 0])) + 1):
        for runs_in_chain in chained(part[:, 1:].tolist()):
            if runs_in_chain[-1][1] - runs_in_chain[0][0] >= LEAST_SPAN:
                found += [(part[0, 0], chain, *run) for run in runs_in_chain]
                chain += 1
    return np.array(found, dtype=np.int64).reshape(-1, 6)


def joined(runs: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Aligned runs of a chain, joined where fewer than ``MISMATCHES`` words part them in both documents."""
    passages: list[tuple[int, int, int, int]] = []
    for run in sorted(runs):
        last = passages[-1] if passages else None
        if last and run[0] - last[1] < MISMATCHES and run[2] - last[3] < MISMATCHES:
            passages[-1] = (last[0], max(last[1], run[1]), min(last[2], run[2]), max(last[3], run[3]))
        else:
            passages.append(run)
    return passages


def extension(one: Sequence[int], other: Sequence[int]) -> int:
    """Words of ``one`` by which a passage goes on: up to the last that matches before a break.

    A word may be replaced, left out or put in; ``MISMATCHES`` such edits in a
    row end the passage.
    """
    i = j = last = edits = 0
    while i < len(one) and j < len(other) and edits < MISMATCHES:
        if one[i] == other[j]:
            i, j, edits = i + 1, j + 1, 0
            last = i
            continue
        edits += 1
        if i + 1 < len(one) and one[i + 1] == other[j]:
            i += 1
        elif j + 1 < len(other) and one[i] == other[j + 1]:
            j += 1
        else:
            i, j = i + 1, j + 1
    return last


def _seed_table(documents: DataFrame) -> DataFrame:
    """(seed, doc_id, at, window): places of seeds, with the hash of the window that starts there."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [seeds(word_hashes(t)) for t in batch["text"]]
            if found:
                hashes, at, windows = map(np.concatenate, zip(*found))
                yield pd.DataFrame({"seed": hashes.view(np.int64), "at": at, "window": windows.view(np.int64),
                                    "doc_id": np.repeat(batch["doc_id"].to_numpy(), [len(f[1]) for f in found])})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(find, f"seed long, doc_id {kind}, at int, window long")


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return (batch.iloc[i:i + PART] for batch in batches for i in range(0, len(batch), PART))


def _surroundings(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """``windows`` (seed, doc_id, at) with the words ``around`` each.

    These are the words that a run of ``LEAST_WORDS`` words with the window in it
    can have besides, two bytes of each word's hash.
    """
    more = SPREAD - 1
    beside = np.r_[:more, more + WINDOW_WORDS:2 * more + WINDOW_WORDS]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _parts(batches):
            found = []
            for text, hashes, at in zip(part["text"], part["seeds"], part["places"]):
                words = word_hashes(text)
                inside = at + WINDOW_WORDS <= len(words)  # always, unless another text has the same id
                short = np.pad((words >> np.uint64(48)).astype(np.uint16), more)
                found.append((hashes[inside], at[inside], short[at[inside][:, None] + beside]))
            hashes, at, around = map(np.concatenate, zip(*found))
            yield pd.DataFrame({"seed": hashes, "at": at, "around": [row.tobytes() for row in around],
                                "doc_id": np.repeat(part["doc_id"].to_numpy(), [len(f[1]) for f in found])})

    wanted = (windows.groupBy("doc_id").agg(F.collect_list(F.struct("seed", "at")).alias("w"))
              .select("doc_id", F.col("w.seed").alias("seeds"), F.col("w.at").alias("places")))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return (documents.select("doc_id", "text").hint("merge").join(wanted, "doc_id")
            .mapInPandas(read, f"seed long, doc_id {kind}, at int, around binary"))


def _long_stretches(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """(seed, doc_id, at) of shared windows, once for each run of ``LEAST_WORDS`` words that holds the window.

    Where all places of a window have the same words around it, one row does.
    """
    shared = stored(windows.groupBy("seed").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                    .where("last > first").select("seed"), "shared-windows")
    windows = stored(_surroundings(documents, windows.join(shared, "seed")), "windows")
    beside = F.xxhash64("around")
    differ = stored(windows.groupBy("seed").agg((F.min(beside) != F.max(beside)).alias("differ")), "window-kinds")
    more = SPREAD - 1
    runs = F.array(*[F.xxhash64("seed", F.lit(k), F.substring("around", 2 * k + 1, 2 * more))
                     for k in range(SPREAD)])
    return windows.join(differ, "seed").select(
        F.explode(F.when(F.col("differ"), runs).otherwise(F.array("seed"))).alias("seed"), "doc_id", "at")


def _shared(places: DataFrame, name: str) -> DataFrame:
    """``places`` of seeds that several documents have, with the first place of each as ``other_id`` and ``there``."""
    # Stored, so that Spark can split a seed that very many documents share when it joins.
    first = stored(places.groupBy("seed").agg(F.min(F.struct("doc_id", "at")).alias("first"),
                                              F.max("doc_id").alias("last"))
                   .where("last > first.doc_id")
                   .select("seed", F.col("first.doc_id").alias("other_id"), F.col("first.at").alias("there")), name)
    return places.join(first, "seed").drop("seed")


def _runs(links: DataFrame) -> DataFrame:
    """The runs of equal words of all chains long enough to be in a passage."""
    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _parts(batches):
            here, there, wide = (np.concatenate(part[c].to_numpy()) for c in ("here", "there", "wide"))
            runs = runs_between(np.repeat(np.arange(len(part)), part["here"].str.len()), here.astype(np.int64),
                                there.astype(np.int64), np.where(wide, WINDOW_WORDS, SEED_WORDS))
            yield pd.DataFrame(runs[:, 1:], columns=["chain", "start", "stop", "other_start", "other_stop"]).assign(
                **{c: part[c].to_numpy()[runs[:, 0]] for c in ("doc_id", "other_id")})

    kind = links.schema["doc_id"].dataType.simpleString()
    # One seed alone is too short for a passage.
    long = F.array_max("here") - F.array_min("here") + SEED_WORDS >= LEAST_SPAN
    return links.where(long | F.array_contains("wide", True)).mapInPandas(
        chain, f"doc_id {kind}, other_id {kind}, chain int, start int, stop int, other_start int, other_stop int")


def _cuts(documents: DataFrame, ends: DataFrame) -> DataFrame:
    """(doc_id, at, side, words): the words before (side -1) or after (1) each place, nearest first.

    A place that many runs end at is cut once, so a document has no more of them than words.
    """
    places = ends.select(F.explode(F.array(
        F.struct("doc_id", "at", "side"),
        F.struct(F.col("other_id").alias("doc_id"), F.col("there").alias("at"), "side"))).alias("p")).select("p.*")
    wanted = places.distinct().groupBy("doc_id").agg(F.collect_list(F.struct("at", "side")).alias("w"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _parts(batches):
            rows = []
            for doc, text, places, sides in zip(part["doc_id"], part["text"], part["places"], part["sides"]):
                words = (word_hashes(text) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                rows += [(doc, at, side, words[at:at + REACH] if side > 0 else words[max(0, at - REACH):at][::-1])
                         for at, side in zip(places.tolist(), sides.tolist())]
            yield pd.DataFrame(rows, columns=["doc_id", "at", "side", "words"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (documents.select("doc_id", "text").hint("merge").join(wanted, "doc_id")
            .select("doc_id", "text", F.col("w.at").alias("places"), F.col("w.side").alias("sides"))
            .mapInPandas(cut, f"doc_id {kind}, at int, side int, words array<int>"))


def repeated_passages(documents: DataFrame) -> DataFrame:
    """(doc_id, start, stop, other_id, other_start, other_stop): repeats of at least ``LEAST_WORDS`` words.

    Each row says that words start .. stop of a document repeat a passage of an
    earlier one (by id), edits included.  Every document that holds a passage
    repeated word for word is in some row, the earliest as ``other_id``.  An
    edited passage is found if enough of its seeds have their first places in
    one document.  NULL, empty and short texts have no rows.  Only ``doc_id``
    and ``text`` are read; rows that repeat a doc_id count as one document.
    """
    # A window can only be shared where the seed that starts it is.
    places = stored(_shared(stored(_seed_table(documents), "seeds"), "first-places"), "shared-seeds")
    stretches = stored(_long_stretches(documents, places.where("window <> 0").select(
        F.col("window").alias("seed"), "doc_id", "at")), "stretches")
    links = (places.drop("window").withColumn("wide", F.lit(False))
             .unionByName(_shared(stretches, "first-stretches").withColumn("wide", F.lit(True)))
             .where("doc_id > other_id")
             .groupBy("doc_id", "other_id").agg(F.collect_list("at").alias("here"), F.collect_list("there")
                                                .alias("there"), F.collect_list("wide").alias("wide")))
    found = stored(_runs(links), "runs")
    ends = found.select("doc_id", "other_id", "chain", F.col("start").alias("run"), F.explode(F.array(
        F.struct(F.lit(-1).alias("side"), F.col("start").alias("at"), F.col("other_start").alias("there")),
        F.struct(F.lit(1).alias("side"), F.col("stop").alias("at"), F.col("other_stop").alias("there")))).alias("e")
        ).select("doc_id", "other_id", "chain", "run", "e.*")
    columns = ends.columns
    cuts = stored(_cuts(documents, ends), "passage-ends")

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [(a.tolist(), b.tolist()) for a, b in zip(batch["words"], batch["other_words"])]
            batch["at"] += batch["side"] * np.array([extension(a, b) for a, b in pairs], dtype=int)
            batch["there"] += batch["side"] * np.array([extension(b, a) for a, b in pairs], dtype=int)
            yield batch[columns]

    others = cuts.select(F.col("doc_id").alias("other_id"), F.col("at").alias("there"), "side",
                         F.col("words").alias("other_words"))
    aligned = (ends.join(cuts, ["doc_id", "at", "side"]).join(others, ["other_id", "there", "side"])
               .select(*columns, "words", "other_words").mapInPandas(align, ends.schema))

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, other, *ends in zip(*(batch[c] for c in ("doc_id", "other_id", "run", "side", "at", "there"))):
                runs: dict[int, list[int]] = {}
                for start, side, at, there in zip(*(values.tolist() for values in ends)):
                    run = runs.setdefault(start, [0] * 4)
                    run[side > 0], run[2 + (side > 0)] = at, there
                rows += [(doc, start, stop, other, *there) for start, stop, *there in joined(map(tuple, runs.values()))
                         if stop - start >= LEAST_WORDS]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "stop", "other_id", "other_start", "other_stop"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (aligned.groupBy("doc_id", "other_id", "chain")
            .agg(F.collect_list(F.struct("run", "side", "at", "there")).alias("e"))
            .select("doc_id", "other_id", "e.run", "e.side", "e.at", "e.there")
            .mapInPandas(finish, f"doc_id {kind}, start int, stop int, other_id {kind}, other_start int, other_stop int")
            .distinct())


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All passages of 50 or more words that documents share with an earlier one."""
    return repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
