"""Group near-duplicate documents with MinHash bands and odd sketches.

Documents are compared as sets of word shingles.  Equal sets are joined first.
Each remaining set gets MinHash samples: some form bands, so similar sets share
a band, and all are folded into a parity bitmap (an odd sketch), whose XOR with
another's estimates their similarity.  The sketches find clusters of probable
near-duplicates among the sets that share a band.  Only the texts in a cluster
are then brought together and compared in full, so every link is exact.

No step lists the pairs of a group: each emits a spanning forest of its links.
Groups beyond a fixed size are split into parts that are linked on their own,
each with the group's first member in it.  What that connects needs no further
comparison, so only the members that stay apart from the first one are then
compared with every part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.operators.components import connected_components
from spendflow.session import stored

SHINGLE_WORDS = 5
#: Least similarity of linked documents, as a share of 100.
SIMILAR = 75
#: Sets of this similarity share one of 32 bands of 4 samples with probability 0.999995.
SAMPLES, BANDS, BAND_SAMPLES, SKETCH_BITS = 256, 32, 4, 1024
#: Estimated similarity from which sets are compared in full: 4 standard errors below the limit.
PROBABLE = 0.6
#: Most sets and characters of a part of a group.
PART_SETS, PART_CHARACTERS = 2000, 8_000_000

_random = np.random.default_rng(20)
MASKS = _random.integers(1, 2**32, SAMPLES, dtype=np.uint32)[:, None]
FACTORS = (_random.integers(0, 2**31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
ROLLING = _random.integers(0, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Differing bits of two sketches whose samples agree to the share ``PROBABLE``.
MOST_DIFFERING = SKETCH_BITS / 2 * (1 - np.exp(-4 * SAMPLES * (1 - PROBABLE) / SKETCH_BITS))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; a shorter text is one shingle as a whole."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z change
    if not words:
        return np.empty(0, np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    rolled = np.full(n, min(len(words), SHINGLE_WORDS), np.uint64)
    for k, factor in enumerate(ROLLING[:len(words)]):
        rolled += _mix(hashes[k:k + n] * factor)
    return np.unique(_mix(rolled))


def samples(shingles: np.ndarray) -> np.ndarray:
    """The least value of every sampling function over a set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 2**32 - 1, np.uint32)
    for k in range(0, len(short), 4096):
        np.minimum(least, ((short[k:k + 4096] ^ MASKS) * FACTORS).min(axis=1), out=least)
    return least


def odd_sketch(sample: np.ndarray) -> bytes:
    """Parity bitmap of the samples: each flips the bit it hashes to."""
    place = _mix((np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)) + sample) % np.uint64(SKETCH_BITS)
    return np.packbits(np.bincount(place.astype(int), minlength=SKETCH_BITS) & 1).tobytes()


def _bands(sample: np.ndarray) -> np.ndarray:
    rows = sample[:BANDS * BAND_SAMPLES].reshape(BANDS, BAND_SAMPLES).astype(np.uint64)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in rows.T:
        key = _mix(key * np.uint64(0xD6E8FEB86659FD93) + column)
    return key.view(np.int64)


def sketches(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_key, bands, sketch); the last three are NULL without words."""
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingle_set(text)
                if len(found):
                    sample = samples(found)
                    rows.append((len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(),
                                 _bands(sample), odd_sketch(sample)))
                else:
                    rows.append((0, None, None, None))
            frame = pd.DataFrame(rows, columns=["n_shingles", "set_key", "bands", "sketch"])
            frame.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield frame

    rows = documents.select("doc_id", "text")
    return rows.mapInPandas(describe, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                            "n_shingles long, set_key binary, bands array<long>, sketch binary")


def forest(n: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect whatever ``alike`` connects among 0 .. n-1.

    ``alike(i, rest)`` says which of ``rest`` link with i.  Members already
    reached are not compared again, so a cohesive group takes few comparisons.
    """
    links, left = [], np.arange(n)
    while len(left):
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            i = queue.pop()
            hit = alike(i, left)
            links += [(i, int(j)) for j in left[hit]]
            queue += left[hit].tolist()
            left = left[~hit]
    return links


def links_in_groups(members: DataFrame, groups: DataFrame, group: str,
                    link: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(a, b): links that connect the alike members of every group, large groups in parts.

    ``members`` has ``id`` and the ``group`` column; ``groups`` has, per group,
    ``hub`` (the id of one member) and ``parts`` (how many the group is split into).
    ``link`` gets members with ``_one`` and ``_two`` and links those that agree on
    them and on the group; it also fetches what it compares.
    """
    groups = stored(groups, "groups")
    own = F.pmod(F.xxhash64(F.lit("part"), "id"), F.col("parts")).cast("int")
    numbers = lambda n: F.sequence(F.lit(0), n - 1)
    alone = members.join(groups, group).withColumn("_two", F.explode(
        F.when(F.col("id") == F.col("hub"), numbers(F.col("parts"))).otherwise(F.array(own))))
    links = stored(link(alone.withColumn("_one", F.lit(-1)).drop("hub", "parts")), "links-in-parts")
    large = groups.where("parts > 1")
    if large.isEmpty():
        return links

    reached = connected_components(links)
    of = lambda name: reached.select(F.col("node").alias(name), F.col("component").alias(f"_{name}"))
    with_hub = (F.col("id") == F.col("hub")) | F.coalesce(F.col("_id") == F.col("_hub"), F.lit(False))
    marked = stored(members.join(large, group).join(of("id"), "id", "left").join(of("hub"), "hub", "left")
                    .select("id", group, "parts", (~with_hub).alias("apart")), "members-apart")
    rest = (marked.groupBy(group).agg(F.count_if("apart").alias("n"), F.count(F.lit(1)).alias("of"))
            .where("n > 0").select(group, F.expr("n / of").alias("share")))
    # A member that is apart goes to all parts, and every part to all portions of such members.
    portions = F.ceil(F.col("share") * F.col("parts")).cast("int")
    portion = F.pmod(F.xxhash64(F.lit("portion"), "id"), F.col("portions")).cast("int")
    pair = lambda one, two: F.struct(one.alias("_one"), two.alias("_two"))
    meet = F.array_union(
        F.transform(numbers(F.col("portions")), lambda k: pair(k, own)),
        F.when(F.col("apart"), F.transform(numbers(F.col("parts")), lambda k: pair(portion, k)))
        .otherwise(F.array().cast("array<struct<_one:int,_two:int>>")))
    dealt = (marked.join(rest, group).withColumn("portions", portions)
             .select("id", group, F.explode(meet).alias("_m")).select("id", group, "_m.*"))
    return links.unionByName(link(dealt)).distinct()


def probable_links(sets: DataFrame) -> DataFrame:
    """(a, b): links that connect the sets (``id``, ``bands``, ``sketch``) whose sketches are close."""
    bands = sets.select("id", F.explode("bands").alias("band"))
    shared = (bands.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("hub")).where("n > 1")
              .select("band", "hub", F.ceil(F.col("n") / PART_SETS).cast("int").alias("parts")))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:  # rows of a group follow each other
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            keys = rest[["band", "_one", "_two"]].to_numpy()
            starts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            if len(starts):
                yield pairs(rest.iloc[:starts[-1]], np.concatenate([[0], starts]))
                rest = rest.iloc[starts[-1]:].reset_index(drop=True)
        if rest is not None and len(rest):
            keys = rest[["band", "_one", "_two"]].to_numpy()
            starts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            yield pairs(rest, np.concatenate([[0], starts, [len(rest)]]))

    def pairs(rows: pd.DataFrame, bounds: np.ndarray) -> pd.DataFrame:
        ids = rows["id"].to_numpy()
        bits = np.frombuffer(b"".join(rows["sketch"]), np.uint64).reshape(len(rows), -1)
        close = lambda i, j: np.bitwise_count(bits[i] ^ bits[j]).sum(axis=-1) <= MOST_DIFFERING
        two = bounds[:-1][np.diff(bounds) == 2]
        two = two[close(two, two + 1)]
        found = [(ids[two], ids[two + 1])]
        for start, stop in zip(bounds[:-1], bounds[1:]):
            if stop - start > 2:
                links = forest(stop - start, lambda i, rest: close(start + i, start + rest))
                if links:
                    a, b = np.array(links).T
                    found.append((ids[start + a], ids[start + b]))
        return pd.DataFrame({"a": np.concatenate([f[0] for f in found]),
                             "b": np.concatenate([f[1] for f in found])}).drop_duplicates()

    kind = sets.schema["id"].dataType.simpleString()
    return links_in_groups(bands, shared, "band", lambda dealt: (
        dealt.join(sets.select("id", "sketch"), "id").repartition("band", "_one", "_two")
        .sortWithinPartitions("band", "_one", "_two").mapInPandas(link, f"a {kind}, b {kind}").distinct()))


def exact_links(documents: DataFrame, members: DataFrame) -> DataFrame:
    """(a, b): links that connect the texts of a cluster (``members``: id, cluster) similar enough in full."""
    texts = documents.select(F.col("doc_id").alias("id"), "text")
    size = (texts.select("id", F.length("text").alias("c")).join(members, "id").groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("c").alias("c"), F.min("id").alias("hub")))
    parts = F.ceil(F.greatest(F.col("n") / PART_SETS, F.col("c") / PART_CHARACTERS, F.lit(1.0))).cast("int")

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        ids, sets = rows["id"].to_numpy(), [set(shingle_set(t).tolist()) for t in rows["text"]]
        sizes = np.array([len(s) for s in sets])

        def alike(i: int, rest: np.ndarray) -> np.ndarray:
            hit = (100 * np.minimum(sizes[i], sizes[rest]) >= SIMILAR * np.maximum(sizes[i], sizes[rest]))
            for k in np.flatnonzero(hit):
                both = len(sets[i] & sets[rest[k]])
                hit[k] = 100 * both >= SIMILAR * (sizes[i] + sizes[rest[k]] - both)
            return hit

        links = np.array(forest(len(ids), alike), dtype=int).reshape(-1, 2)
        return pd.DataFrame({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    kind = texts.schema["id"].dataType.simpleString()
    groups = size.select("cluster", "hub", parts.alias("parts"))
    return links_in_groups(members, groups, "cluster", lambda dealt: (
        texts.hint("merge").join(dealt, "id").groupBy("cluster", "_one", "_two")
        .applyInPandas(link, f"a {kind}, b {kind}")))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id): the group of every document, named by its smallest id.

    Documents are linked if their shingle sets have at least ``SIMILAR`` percent
    of their union in common; groups are what links reach.  NULL, empty and blank
    texts link with nothing.  Only ``doc_id`` and ``text`` are read.  Ids name
    documents: rows that repeat one are in one group.
    """
    sketched = stored(sketches(documents), "sketches")
    same = (sketched.where(F.col("set_key").isNotNull()).groupBy("set_key")
            .agg(F.min("doc_id").alias("first")))
    firsts = stored(sketched.select("doc_id", "n_shingles", "set_key").join(same, "set_key", "left")
                    .select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")), "sets")
    distinct = firsts.where("doc_id = first and n_shingles > 0").select("doc_id").distinct()
    sets = sketched.join(distinct, "doc_id", "left_semi").withColumnRenamed("doc_id", "id")
    clusters = connected_components(probable_links(sets))
    members = clusters.select(F.col("node").alias("id"), F.col("component").alias("cluster"))
    groups = connected_components(exact_links(documents, members))
    return (firsts.join(groups, F.col("first") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The document with the smallest id of every group; columns are kept, repeated ids stay together.

    Documents without an id are all kept.
    """
    rejected = (near_duplicates(documents.where("doc_id is not null")).groupBy("doc_id")
                .agg(F.max(F.col("doc_id") == F.col("component_id")).alias("kept")).where("not kept").select("doc_id"))
    return documents.join(rejected, "doc_id", "left_anti")


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and which one to keep."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
