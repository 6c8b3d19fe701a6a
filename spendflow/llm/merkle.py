"""Fingerprint documents as Merkle trees over sections, paragraphs and short word runs.

A fingerprint is ``root:body``.  The root is the hash of the hashes of the sections
(separated by blank lines), theirs of their paragraphs' (lines), theirs of
their runs'.  Equal roots mean equal texts.  The body lists the runs' short
hashes, paragraphs ended by ``,`` and sections by ``;``, so equal branches are
equal strings and a comparison only descends where two texts differ.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from spendflow.llm.batches import parts

#: A run ends at a word with one of these last characters, or after 8 words.  As the text
#: itself sets the borders, they are found again after an edit.
RUN = re.compile(r"\s*+\S++\s++(?:\S*+(?<=[^\sensrt.,])\s++){0,6}\S++\s*+|.+", re.DOTALL)
SECTION = re.compile(r"(?<=\n)(?=\n)|(?<=\n\n)(?=[^\n])")
RUN_HASH = 6
#: Runs longer than this, of text without spaces, are cut after characters whose code is a multiple of 16, else
#: after so many characters.
LONG_RUN, PIECE = 200, 64


def _hash(data: bytes) -> bytes:
    return hashlib.blake2b(data, digest_size=16).digest()


def _pieces(run: str) -> list[str]:
    if len(run) <= LONG_RUN:
        return [run]
    pieces, start = [], 0
    for stop, character in enumerate(run, 1):
        if ord(character) % 16 == 0 or stop - start == PIECE:
            pieces.append(run[start:stop])
            start = stop
    return pieces + [run[start:]] if start < len(run) else pieces


@lru_cache(maxsize=4)  # the next row's text may have been a version of this one
def fingerprint(text: str | None) -> str:
    """Fingerprint of a whole text; NULL counts as empty."""
    sections, body = [], []
    for section in SECTION.split(text or ""):
        paragraphs = []
        for paragraph in section.splitlines(keepends=True):
            runs = [_hash(piece.encode("utf-8", "surrogatepass")) for run in RUN.findall(paragraph)
                    for piece in _pieces(run)]
            paragraphs.append(_hash(b"".join(runs)))
            body.append("".join([r.hex()[:RUN_HASH] for r in runs]) + ",")
        sections.append(_hash(b"".join(paragraphs)))
        body.append(";")
    return _hash(b"".join(sections)).hex() + ":" + "".join(body)


def _runs(branch: str) -> Counter:
    return Counter(p[i:i + RUN_HASH] for p in re.split("[,;]", branch) for i in range(0, len(p), RUN_HASH))


def likeness(one: str, other: str) -> float:
    """Share of word runs that two fingerprints have in common, 0 to 1; 1 for equal texts only."""
    if one == other:
        return 1.0
    a, b = _runs(one.partition(":")[2]), _runs(other.partition(":")[2])
    total = a.total() + b.total()
    return min(2 * (a & b).total() / total, 0.999999) if total else 0.0


def edited_paragraphs(one: str, other: str) -> list[tuple[int, int]]:
    """(section, paragraph) of ``one``, counted from 0, that ``other`` does not have."""
    if one == other:
        return []
    theirs = other.partition(":")[2].split(";")
    known_sections, known = set(theirs), {p for s in theirs for p in s.split(",")}
    return [(i, j) for i, section in enumerate(one.partition(":")[2].split(";"))
            if section not in known_sections
            for j, paragraph in enumerate(section.split(",")) if paragraph not in known]


def fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints: ``columns`` maps text to fingerprint names."""
    kept = [c for c in df.columns if c not in columns]

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in parts(batches, next(iter(columns))):
            found = batch[kept].copy()
            for text, name in columns.items():
                found[name] = [fingerprint(t) for t in batch[text]]
            yield found

    schema = df.select(*kept, *[F.lit("").alias(name) for name in columns.values()]).schema
    return df.select(*kept, *columns).mapInPandas(describe, schema)


def compared(rows: DataFrame, versions: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
             names: list[str], kept: str) -> DataFrame:
    """Fingerprint texts and their versions, and tell how alike they are, in one pass over ``rows``.

    ``versions`` turns a partition's batches into frames with ``text``, a column
    for each of ``names`` and the columns of ``kept`` (as DDL); it should yield
    small ones.  The result has the kept columns, ``fingerprint`` and, for each
    name, ``<name>_fingerprint`` and ``near_<name>``.
    """
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in versions(batches):
            found = []
            for text, *others in zip(batch["text"], *[batch[name] for name in names]):
                own = fingerprint(text)
                theirs = [fingerprint(other) for other in others]
                found.append((own, *[v for t in theirs for v in (t, likeness(own, t))]))
            columns = ["fingerprint", *[c for name in names for c in (f"{name}_fingerprint", f"near_{name}")]]
            yield pd.concat([batch.drop(columns=["text", *names]).reset_index(drop=True),
                             pd.DataFrame(found, columns=columns)], axis=1)

    added = "".join(f", {name}_fingerprint string, near_{name} double" for name in names)
    return rows.mapInPandas(describe, f"{kept}, fingerprint string{added}")


@F.pandas_udf(DoubleType())
def likeness_of(one: pd.Series, other: pd.Series) -> pd.Series:
    """``likeness`` for fingerprint columns."""
    return pd.Series([likeness(a, b) for a, b in zip(one, other)], dtype=float)
