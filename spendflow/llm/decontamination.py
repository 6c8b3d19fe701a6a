"""Find benchmark passages in documents by a prefix-filtered join, in built-in Spark only.

Every benchmark item is cut into windows of consecutive words.  A document that
contains a window contains each of its shingles (short word runs), so one
necessary shingle per window suffices to find it: the one that is rarest in the
corpus.  Candidates that fit inside the document are then compared word by word.

One pass over the documents finds the shingles that any item has and counts
them.  Only documents with candidates are read again, to compare words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.llm.text import words
from spendflow.session import stored

WINDOW_WORDS = 10
SHINGLE_WORDS = 4
#: The benchmark's shingles are broadcast up to this number of rows (16 bytes each).
BROADCAST_ROWS = 500_000


def _shingles(column: str, length: int) -> Column:
    """Hash of the ``length`` words from each position on, as an array."""
    hashed = [f"element_at({column}, i + {k + 1})" for k in range(length)]
    return F.expr(f"transform(sequence(0, size({column}) - {length}), "
                  f"i -> xxhash64({length}, {', '.join(hashed)}))")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Distinct item texts with their shingles: (item_ids, item, at, length, shingle).

    Items without words are left out; items shorter than a shingle have one
    shingle of their whole length.
    """
    items = (benchmark.select(F.col("item_id").cast("string").alias("id"),
                              words(F.col("text")).alias("item"))
             .where(F.size("item") > 0).groupBy("item").agg(F.collect_set("id").alias("item_ids")))
    cut = F.when(F.size("item") >= SHINGLE_WORDS, _shingles("item", SHINGLE_WORDS))
    for length in range(1, SHINGLE_WORDS):
        cut = cut.when(F.size("item") == length, _shingles("item", length))
    return (items.withColumn("length", F.least(F.size("item"), F.lit(SHINGLE_WORDS)))
            .select("*", F.posexplode(cut).alias("at", "shingle")))


def _anchors(shingles: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """The rarest shingle of each window: (shingle, at, first, part, item_ids).

    ``part`` holds the item's words that the windows sharing this anchor cover,
    ``first`` the position of its first word in the item, ``width`` the words of a window.
    """
    width = F.least(F.size("item"), F.lit(window))
    seen = shingles.join(counts, "shingle", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    # The item's window from w on holds the shingles at w .. w + width - length.
    spread = seen.select("*", width.alias("width"), F.explode(F.sequence(
        F.greatest(F.lit(0), F.col("at") + F.col("length") - width),
        F.least(F.col("at"), F.size("item") - width))).alias("w"))
    rarest = (spread.groupBy("item", "w").agg(
        F.min(F.struct("n", "shingle", "at")).alias("a"), F.first("item_ids").alias("item_ids"),
        F.first("width").alias("width")).where(F.col("a.n") > 0))
    return (rarest.groupBy("item", "a", "item_ids", "width")
            .agg(F.min("w").alias("first"), F.max("w").alias("last"))
            .select("a.shingle", "a.at", "first", "width", "item_ids", F.expr(
                "slice(item, first + 1, last - first + width)").alias("part")))


def with_overlaps(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` with n_words, n_hit and items; see ``overlaps``."""
    shingles = stored(benchmark_windows(benchmark, window), "benchmark")
    lengths = [r.length for r in shingles.select("length").distinct().collect()]  # 1 .. 4
    known = shingles.select("shingle").distinct()
    if shingles.count() <= BROADCAST_ROWS:
        known = F.broadcast(known)
    split = documents.select("doc_id", words(F.col("text")).alias("w"))
    # No filter on the words' number: it would split every text a second time.
    found = [split.select("doc_id", F.posexplode(F.when(F.size("w") >= n, _shingles("w", n))).alias("pos", "shingle"))
             .join(known, "shingle") for n in lengths or [1]]
    found = stored(reduce(DataFrame.unionByName, found), "shingles")
    counts = found.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    candidates = (found.join(_anchors(shingles, counts, window), "shingle")
                  .select("doc_id", (F.col("pos") - F.col("at") + F.col("first")).alias("start"),
                          "width", "part", "item_ids")
                  .groupBy(F.col("doc_id").alias("_id")).agg(
                      F.collect_set(F.struct("start", "width", "part", "item_ids")).alias("_candidates")))
    # Rows that share an id share candidates, but each is compared with its own words.
    compared = F.expr("""transform(_candidates, c -> struct(c.item_ids as item_ids, c.width as width,
        filter(transform(sequence(0, size(c.part) - c.width), k -> c.start + k),
               s -> s >= 0 and s + c.width <= size(_w)
                    and slice(_w, s + 1, c.width) = slice(c.part, s - c.start + 1, c.width)) as starts))""")
    positions = F.expr("""size(array_distinct(flatten(transform(_hits, h ->
        flatten(transform(h.starts, s -> sequence(s, s + h.width - 1)))))))""")
    kept = [c for c in documents.columns if c not in ("n_words", "n_hit", "items")]
    return (documents.hint("merge").join(candidates, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
            .select(*kept, "_candidates", words(F.col("text")).alias("_w"))
            .select(*kept, F.size("_w").cast("long").alias("n_words"), F.when(
                F.col("_candidates").isNotNull(), F.filter(compared, lambda h: F.size(h["starts"]) > 0)).alias("_hits"))
            .select(*kept, "n_words", F.when(F.col("_hits").isNull(), 0).otherwise(positions).cast("long").alias("n_hit"),
                    F.coalesce(F.expr("array_sort(array_distinct(flatten(_hits.item_ids)))"),
                               F.array().cast("array<string>")).alias("items")))


def overlaps(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: how many of its words lie in benchmark passages, and whose.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored.  Returns doc_id, n_words, n_hit and
    items (sorted item ids as text).  NULL and empty texts have no words and
    match nothing.  Every row has a result of its own, also if its id is NULL or
    repeated.
    """
    return with_overlaps(documents.select("doc_id", "text"), benchmark, window).select(
        "doc_id", "n_words", "n_hit", "items")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, columns unchanged; each row is judged by its own text."""
    columns = [F.col(c).alias(f"_{i}") for i, c in enumerate(documents.columns) if c not in ("doc_id", "text")]
    rows = with_overlaps(documents.select("doc_id", "text", *columns), benchmark)
    # A filter would be moved to where texts are compared, and split a text again for every comparison.
    kept = rows.select("*", F.explode(F.when(F.col("n_hit") == 0, F.array(F.lit(True)))).alias("_clean"))
    return kept.select(*[c if c in ("doc_id", "text") else F.col(f"_{i}").alias(c)
                         for i, c in enumerate(documents.columns)])


def run_benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark overlap of every document, with a digest of the items found."""
    found = overlaps(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                     spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
