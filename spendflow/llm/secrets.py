"""Find credentials in documents and tell live-looking ones from copied examples.

Three patterns find credentials by their form.  A fourth finds long mixed
letter-digit values that stand alone.  Every value is hashed, and the corpus
tells how many distinct owners and repositories hold it: a value that many
owners share is a documentation example, one that stays with few owners looks
live.  Everything is built-in Spark; texts are scanned once and never shuffled,
only the spans found in them are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.session import stored

#: Kind, pattern, the group that holds the value (0: the whole match) and its least length.
#: Order matters: spans that start together are listed in this order.
PATTERNS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"([A-Za-z0-9+/_.=-]+)", 1, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: Bare values: 20 or more characters with a digit, an upper and a lower case letter.
BARE = ("value", r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[a-z0-9+/_=-]*+[A-Z])"
                 r"(?=[A-Z0-9+/_=-]*+[a-z])[A-Za-z0-9+/_=-]{20,}+", 0, 20)
#: Cheap tests of whether a text can hold a kind at all.
HINTS = {"assign": r"[:=]", "access": "AKIA", "hex": "[0-9a-f]{16}",
         "value": "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20}"}
#: A value held by more distinct owners than this is an example.
LIVE_OWNERS = 2

SPAN = "struct<start:int,kind_no:int,kind:string,stop:int,value:string>"


def _spans(text: Column, kind_no: int, kind: str, pattern: str, group: int, least: int) -> Column:
    r"""Spans of one pattern's matches, leftmost first and not overlapping.

    ``\G`` ties every search to the end of the last match, so the text between
    matches is captured too and its length gives the positions (code points).
    """
    tied = F.lit(rf"\G((?s:.*?))({pattern})")
    matches = F.arrays_zip(*[F.regexp_extract_all(text, tied, F.lit(g)).alias(name)
                             for name, g in (("gap", 1), ("hit", 2), ("value", 2 + group))])
    none = F.array().cast(f"array<{SPAN}>")

    def step(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["gap"])
        stop = start + F.length(match["hit"])
        span = F.struct(start.alias("start"), F.lit(kind_no).alias("kind_no"),
                        F.lit(kind).alias("kind"), stop.alias("stop"), match["value"].alias("value"))
        return F.struct(stop.alias("at"), F.array_append(state["spans"], span.cast(SPAN)).alias("spans"))

    spans = F.aggregate(matches, F.struct(F.lit(0).alias("at"), none.alias("spans")), step,
                        lambda state: state["spans"])
    long_enough = F.filter(spans, lambda span: F.length(span["value"]) >= least)
    return F.when(text.rlike(HINTS[kind]), long_enough).otherwise(none)


def find_spans(documents: DataFrame) -> DataFrame:
    """(id, spans): pattern spans by start, then kind; a bare value only where none of them is."""
    base = F.array_sort(F.concat(*[_spans(F.col("text"), i, *p) for i, p in enumerate(PATTERNS)]))
    bare = _spans(F.col("text"), len(PATTERNS), *BARE)
    return (documents.select(*documents.columns, base.alias("_base"), bare.alias("_bare"))
            .withColumn("spans", F.expr("""array_sort(concat(_base, filter(_bare,
                v -> not exists(_base, b -> b.start < v.stop and v.start < b.stop))))"""))
            .drop("_base", "_bare", "text"))


def scan(documents: DataFrame, owner: str = "source", repository: str = "doc_id",
         live_owners: int = LIVE_OWNERS) -> DataFrame:
    """One row per document: its credentials, each judged by how far its value is spread.

    ``documents`` needs ``doc_id``, ``text`` and the ``owner`` and ``repository``
    columns; others are ignored.  Returns doc_id and ``spans``, an array of
    (start, kind, stop, live, owners, repositories) by start; positions are code points, the
    end exclusive.  A NULL owner counts as one owner.  NULL and empty texts have
    no spans.  Bare values are kept only if they look live.  Rows that repeat a
    doc_id share one row with the spans of all of them.
    """
    found = stored(find_spans(documents.select(
        "doc_id", "text", F.col(owner).cast("string").alias("_owner"),
        F.col(repository).cast("string").alias("_repository"))), "secrets")
    spans = (found.where(F.size("spans") > 0)
             .select("doc_id", "_owner", "_repository", F.explode("spans").alias("s"))
             .select("doc_id", "_owner", "_repository", "s.start", "s.kind_no", "s.kind", "s.stop",
                     F.xxhash64("s.value").alias("hash")))
    # Partial sums collapse a value that a large share of all documents holds before each shuffle.
    spread = (spans.groupBy("hash", "_owner", "_repository").agg(F.lit(1).alias("one"))
              .groupBy("hash", "_owner").agg(F.count(F.lit(1)).alias("repositories"))
              .groupBy("hash").agg(F.count(F.lit(1)).alias("owners"),
                                   F.sum("repositories").alias("repositories")))
    live = F.col("owners") <= live_owners
    judged = (spans.join(spread, "hash").where(live | (F.col("kind_no") < len(PATTERNS)))
              .groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct(
                  "start", "kind_no", "kind", "stop", live.alias("live"), "owners", "repositories")))
                  .alias("spans")))
    ids = found.select(F.col("doc_id").alias("_id")).distinct()
    return (ids.join(judged, F.col("_id").eqNullSafe(F.col("doc_id")), "left")
            .select(F.col("_id").alias("doc_id"), "spans").withColumn("spans", F.coalesce("spans", F.expr("filter(array(named_struct('start', 0, "
                "'kind_no', 0, 'kind', '', 'stop', 0, 'live', false, 'owners', 0L, "
                "'repositories', 0L)), x -> false)"))))


def mask_live(documents: DataFrame, mask: str = "[secret]", owner: str = "source", repository: str = "doc_id",
              live_owners: int = LIVE_OWNERS) -> DataFrame:
    """``documents`` with every live-looking credential replaced by ``mask``.

    Examples that many owners share stay as they are.  Columns and their order
    are kept; ``n_chars``, where there is one, follows the new text.  Every row is
    masked by what its own text holds, whether its ``doc_id`` is NULL or repeated.
    """
    # Equal texts have equal spans, so a text's checksum leads to them.
    texts = documents.select(F.md5("text").alias("doc_id"), "text", F.col(owner).alias("_by"),
                             F.col(repository).alias("_in"))
    live = (scan(texts, "_by", "_in", live_owners)
            .select(F.col("doc_id").alias("_text"), F.expr("filter(spans, s -> s.live)").alias("_live"))
            .where(F.size("_live") > 0))
    cut = F.expr(f"""aggregate(_live, struct('' as done, 0 as at),
        (a, s) -> if(s.stop <= a.at, a, struct(
            concat(a.done, substring(text, a.at + 1, greatest(s.start - a.at, 0)),
                   if(s.start >= a.at, '{mask}', '')) as done, s.stop as at)),
        a -> concat(a.done, substring(text, a.at + 1)))""")
    masked = documents.withColumn("_text", F.md5("text")).join(live, "_text", "left").withColumn(
        "text", F.when(F.col("_live").isNull(), F.col("text")).otherwise(cut))
    if "n_chars" in documents.columns:
        masked = masked.withColumn("n_chars", F.when(F.col("_live").isNull(), F.col("n_chars"))
                                   .otherwise(F.length("text")).cast(documents.schema["n_chars"].dataType))
    return masked.select(*documents.columns)


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credential spans of every document, with counts per kind and of live-looking ones."""
    found = scan(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.stop)), ',')"
    base = f"filter(spans, s -> s.kind_no < {len(PATTERNS)})"
    count = "cast(size(filter(spans, s -> {})) as long)"
    return found.select(
        "doc_id", *[F.expr(count.format(f"s.kind = '{k}'")).alias(f"n_{k}") for k, *_ in PATTERNS],
        F.sha2(F.expr(listed.format(base)), 256).alias("base_sha256"),
        F.expr(listed.format("spans")).alias("spans"), F.expr(count.format("s.live")).alias("n_live"))
