"""The landing feed: CSV files, or a table of their field texts.

Both forms give the same typed rows: :func:`read_landing_csv` reads the fields as
text, and :func:`type_landing` types the texts of either form by the same rules.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from spendflow.functions.parsing import is_bad, parse_field, present
from spendflow.schemas import LANDING_FIELDS, LANDING_SCHEMA, LINE_KEYS


def read_landing_csv(spark: SparkSession, path: str | list[str], **options: str) -> DataFrame:
    """Read landing CSV files against the fixed 23-field schema.

    Fields bind by position; the header line is skipped, not matched.  A field
    that does not parse becomes NULL and the row is kept.  ``landing_file`` is the file each row came from.
    """
    texts = StructType([StructField(name, StringType()) for name in LANDING_FIELDS])
    df = spark.read.options(header="true", **options).schema(texts).csv(path)
    return type_landing(df.select(F.col("_metadata.file_path").alias("landing_file"), *LANDING_FIELDS))


def feed_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Path of every CSV file below ``folder`` by its name there; no contents are read."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    root = urlparse(folder).path.rstrip("/") + "/"
    return {r.path.split(root, 1)[1]: r.path for r in listed.select("path").collect()}  # one row per file


def read_feed_file(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The lines of one landing CSV file: ``landing_file``, ``line_no`` and the 23 fields as text.

    Quotes inside quoted fields are doubled, backslashes are plain text and a field
    may hold line breaks, so one task reads a file from start to end.  The
    header is line 1.  Empty fields are NULL.
    """
    texts = StructType([StructField(f, StringType()) for f in LANDING_FIELDS])
    rows = spark.read.options(header="true", multiLine="true", escape='"').schema(texts).csv(path)
    return rows.select(F.lit(name).alias("landing_file"), (F.monotonically_increasing_id() + 2).alias("line_no"),
                       *[present(F.col(f)).alias(f) for f in LANDING_FIELDS])


def type_landing(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Type landing field texts by position, with the CSV reader's rules.

    ``lines`` holds the 23 fields as text, in file order, possibly after other
    columns; ``keep`` names columns to carry in front (the line keys by
    default, when present).  No cleaning: text keeps its padding and case.
    Fields that are already typed (rows read by :func:`read_landing_csv`)
    are kept as they are.
    """
    if keep is None:
        keep = [c for c in LINE_KEYS if c in lines.columns]
    texts = [c for c in lines.columns if c not in keep]
    if len(texts) != len(LANDING_FIELDS):
        raise ValueError(
            f"landing lines need {len(LANDING_FIELDS)} fields after {keep}, got {len(texts)}"
        )
    typed = [_typed(lines, t, f.dataType).alias(f.name) for t, f in zip(texts, LANDING_SCHEMA.fields)]
    return lines.select(*keep, *typed)


def _typed(lines: DataFrame, name: str, target) -> F.Column:
    """Type a text column by the landing rules; a column already typed passes through."""
    source = lines.schema[name].dataType
    if isinstance(source, StringType):
        return parse_field(F.col(name), target)
    if source == target:
        return F.col(name)
    return F.col(name).cast(target)


def bad_fields(lines: DataFrame) -> DataFrame:
    """One row per line and field whose text is present but does not type.

    The result has the line keys, ``field`` and ``raw_value``: a quarantine of
    input that a load turns into NULL.  Lines are exploded only into their
    failing fields, so the output stays proportional to the bad values.
    """
    failing = F.filter(
        F.array(
            *[
                F.when(is_bad(F.col(f.name), f.dataType),
                       F.struct(F.lit(f.name).alias("field"), F.col(f.name).alias("raw_value")))
                for f in LANDING_SCHEMA.fields
                if f.dataType.simpleString() != "string"
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return (
        lines.select(*LINE_KEYS, F.explode(failing).alias("bad"))
        .select(*LINE_KEYS, "bad.field", "bad.raw_value")
    )
