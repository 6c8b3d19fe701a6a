"""Find stretches of text that repeat with a period, such as looping or spun output.

One pass over the words of a text keeps the lags at which the latest words
repeat earlier ones, each with the number of words matched so far.  Every word's
earlier occurrences lengthen the lags they continue; a lag that a word does not
continue ends, and is reported if it matched for long enough.

Only earlier occurrences that can belong to a run are followed: those that share
the words before them as well.  In a run of period q, the last k words (q <= k)
stand next exactly q words earlier, so the nearest occurrence is enough, and the
work grows with the text even if it consists of one word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendflow.llm.batches import parts

#: A run has at least so many words, and at least so many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Words that an earlier occurrence must share for lags up to this; doubled for longer lags.  With 16, every
#: run holds ``lag`` + 16 words or more.
CONTEXT = 16


def _context(lag: int) -> int:
    """Words shared by the occurrences that are followed at ``lag``: 16, 32, 64, ..., and no fewer than the lag."""
    return max(CONTEXT, 1 << (lag - 1).bit_length())


def _joined(ending: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Hashes of word groups made of two halves."""
    mixed = (ending ^ (before * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def occurrences(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``words`` and the lags to their nearest earlier occurrence in the same text.

    ``words`` holds the word numbers of texts one after the other, ``lengths``
    how many each text has.  Places are in order.
    """
    text = np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths)
    within = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    groups = _joined(words.astype(np.uint64) + np.uint64(1), text + np.uint64(1))
    size = 1
    while size < CONTEXT:
        # The first places of a text have too few words before them; they are left out below.
        groups = _joined(groups, np.concatenate([groups[:size], groups[:-size]])[:len(groups)])
        size *= 2
    places = np.flatnonzero(within >= size - 1)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    while len(places):
        order = places[np.argsort(groups[places], kind="stable")]
        same = groups[order[1:]] == groups[order[:-1]]
        lags = (order[1:] - order[:-1])[same]
        fits = (lags <= size) & ((lags > size // 2) | (size == CONTEXT))
        found.append((order[1:][same][fits], lags[fits]))
        # A longer group can only repeat where its last words do.
        repeated = np.sort(order[np.append(same, False) | np.insert(same, 0, False)])
        places = repeated[within[repeated] >= 2 * size - 1]
        longer = np.zeros_like(groups)
        longer[places] = _joined(groups[places], groups[places - size])
        groups, size = longer, 2 * size
    if not found:
        return np.empty(0, int), np.empty(0, int)
    at, lag = (np.concatenate(side) for side in zip(*found))
    order = np.lexsort((lag, at))
    return at[order], lag[order]


def find_runs(at: list[int], lags: list[int]) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by the last word, from each word's earlier occurrences.

    ``active`` maps the lags that the latest word continued to the words matched so far.
    """
    runs: list[tuple[int, int, int]] = []
    active: dict[int, int] = {}
    last = -1

    def end(ended: dict[int, int]) -> None:
        for lag, matched in ended.items():
            if matched + lag >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                runs.append((last + 1 - matched - lag, matched + lag, lag))

    for place, here in groupby(zip(at, lags), key=lambda pair: pair[0]):
        if place != last + 1:
            end(active)
            active = {}
        continued = {lag: active.pop(lag, _context(lag) - 1) + 1 for _, lag in here}
        end(active)
        active, last = continued, place
    end(active)
    return runs


def runs_of(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as its words, by start, then period."""
    number: dict[bytes, int] = {}
    lengths = np.array([len(t) for t in texts], dtype=int)
    words = np.fromiter((number.setdefault(w, len(number)) for t in texts for w in t), np.int64, lengths.sum())
    at, lags = occurrences(words, lengths)
    borders = np.concatenate([[0], np.cumsum(lengths)])
    cuts = np.searchsorted(at, borders)
    found = []
    for first, start, stop in zip(borders, cuts, cuts[1:]):
        # Most texts have no repeated group at all.
        found.append(sorted(find_runs((at[start:stop] - first).tolist(), lags[start:stop].tolist()),
                            key=lambda run: (run[0], run[2])) if stop > start else [])
    return found


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The text with one period of each run: words that a run holds after its first period are left out."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words)


def periodic_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) for every document.

    Words stand between white space (ASCII) and are compared as they are.  A
    run is a stretch of at least ``LEAST_WORDS`` words and ``LEAST_PERIODS``
    periods that its neighbours do not continue; ``period`` is its smallest.
    Runs may overlap.  NULL, empty and short texts have no runs; ``collapsed``
    joins the kept words by one space and is never NULL.  Only ``doc_id`` and
    ``text`` are read, and every row has its own result, repeated ids included.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts(batches):
            texts = [(t or "").encode("utf-8", "surrogatepass").split() for t in part["text"]]
            found = runs_of(texts)
            yield pd.DataFrame({
                "doc_id": part["doc_id"],
                "runs": [[{"start": s, "length": n, "period": p} for s, n, p in runs] for runs in found],
                "collapsed": [collapsed(t, runs).decode("utf-8", "surrogatepass") for t, runs in zip(texts, found)]})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(
        find, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def described(found: DataFrame) -> DataFrame:
    """One row per document of ``periodic_runs``: its strongest run, and checksums of all runs and of the kept words.

    The strongest run has the most periods; ties go to the first, then to the
    smaller period.  ``exponent_milli`` is its number of periods in thousandths.
    """
    def weaker(a: Column, b: Column) -> Column:
        # Compared as whole numbers: lengths over periods, without rounding.
        return (a["length"] * b["period"] < b["length"] * a["period"]) | (
            (a["length"] * b["period"] == b["length"] * a["period"])
            & (F.struct(a["start"], a["period"]) > F.struct(b["start"], b["period"])))

    best = F.aggregate(F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))), F.get("runs", 0),
                       lambda top, run: F.when(weaker(top, run), run).otherwise(top))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
