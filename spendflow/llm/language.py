"""Tell the language of texts by how well samples of each language help to compress them.

Each language has a dictionary of raw text for zstandard.  A text is compressed
with every dictionary, and the one that leaves the fewest bytes names its
language.  Where another comes close, the text is not accepted as any language.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.llm.batches import parts
from spendflow.session import stored

#: Texts that a language's dictionary is made from, characters taken from each, and bytes of a dictionary.
SAMPLE_TEXTS, SAMPLE_CHARS, DICTIONARY_BYTES = 256, 1_000, 1 << 15
#: Languages that are learned, the most frequent first; they and the sample sizes bound the model.
MOST_LANGUAGES = 256
#: Bytes that are compressed at a time, so that the dictionary counts in long texts too.
PIECE, LEVEL = 4096, 6
#: Least score of an accepted language: the next one needs about three bytes more.
ACCEPT_AT = 0.85
UNKNOWN = "und"
#: ASCII characters other than letters say nothing of the language.
_LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring: a third of all ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _plain(text: str) -> bytes:
    return f" {text.lower()} ".encode("utf-8", "surrogatepass").translate(_LETTERS)


def fit(documents: DataFrame) -> dict[str, bytes]:
    """A dictionary for each language in ``lang``, from a bounded sample of ``text``.

    The sample is the same in every run: a language's texts are dealt to
    ``SAMPLE_TEXTS`` groups by checksum and the least one of each group is
    taken, so that a text counts once however often it is repeated.  Rows
    without a language or text are not used.
    """
    order = F.xxhash64("text")
    known = documents.where("lang is not null and length(text) > 0").select("lang", "text", order.alias("order"))
    chosen = stored(known.groupBy("lang", F.pmod("order", F.lit(SAMPLE_TEXTS)).alias("group")).agg(
        F.min("order").alias("order"), F.count(F.lit(1)).alias("texts")), "language-sample")
    languages = [r.lang for r in chosen.groupBy("lang").agg(F.sum("texts").alias("texts"))
                 .orderBy(F.desc("texts"), "lang").limit(MOST_LANGUAGES).collect()]
    # At most MOST_LANGUAGES x SAMPLE_TEXTS rows of two short values.
    chosen = chosen.where(F.col("lang").isin(languages)).select("lang", "order")
    middle = F.greatest(F.lit(1), F.floor((F.length("text") - SAMPLE_CHARS) / 2)).cast("int")
    rows = (known.join(F.broadcast(chosen), ["lang", "order"])
            .groupBy("lang", "order").agg(F.min(F.substring(F.col("text"), middle, F.lit(SAMPLE_CHARS))).alias("text"))
            .orderBy("lang", "order").collect())
    lines: dict[str, dict[bytes, None]] = {lang: {} for lang in languages}  # frequent ones first, as they win ties
    seen: dict[bytes, str] = {}
    shared = set()
    for row in rows:
        for line in map(_plain, row.text.split("\n")):
            lines[row.lang][line] = None
            if seen.setdefault(line, row.lang) != row.lang:
                shared.add(line)  # such as licence lines
    return {lang: b"".join(line for line in own if line not in shared)[:DICTIONARY_BYTES] for lang, own in lines.items()}


def _compressors(model: dict[str, bytes]) -> dict[str, zstandard.ZstdCompressor]:
    made = {}
    for lang, sample in model.items():
        options = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, source_size=PIECE, dict_size=len(sample), write_content_size=False, write_checksum=False,
            write_dict_id=False)
        # A dictionary may not be shorter than eight bytes.
        dictionary = zstandard.ZstdCompressionDict(sample.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=options)
        made[lang] = zstandard.ZstdCompressor(dict_data=dictionary, compression_params=options)
    return made


def best(sizes: dict[str, int]) -> tuple[str, float]:
    """The language with the fewest bytes (ties: the more frequent) and its share if each byte less doubles a language's weight."""
    lang = min(sizes, key=sizes.get)
    return lang, 1 / sum(2.0 ** max(sizes[lang] - size, -60) for size in sizes.values())


def predict(documents: DataFrame, model: dict[str, bytes]) -> DataFrame:
    """(doc_id, lang_pred, score, accepted) for every document, from its whole text.

    ``score`` is 1 / number of languages if all fit alike and near 1 if one fits
    much better; from ``ACCEPT_AT`` on the prediction is ``accepted``.  Texts
    that are NULL or have no letter, and all texts if no language was learned,
    are ``und`` with score 0.  Only ``doc_id`` and ``text`` are read.
    """
    def tell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressors = _compressors(model)
        for part in parts(batches):
            found = []
            for text in part["text"]:
                if not compressors or not text or not any(map(str.isalpha, text)):
                    found.append((UNKNOWN, 0.0))
                    continue
                plain = _plain(text)
                pieces = [plain[i:i + PIECE] for i in range(0, len(plain), PIECE)]
                found.append(best({lang: sum([len(c.compress(p)) for p in pieces]) for lang, c in compressors.items()}))
            yield pd.DataFrame({"doc_id": part["doc_id"], "lang_pred": [f[0] for f in found],
                                "score": [f[1] for f in found], "accepted": [f[1] >= ACCEPT_AT for f in found]})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(
        tell, f"doc_id {kind}, lang_pred string, score double, accepted boolean")


def run_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit(documents.where(~held_out(F.col("doc_id"))))
    return predict(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")
