"""Month-partitioned Parquet tables in the session catalog.

A load replaces whole months: the months present in the new rows are
rewritten and every other month is left as it is (dynamic partition
overwrite).  Tables are created with that overwrite mode stored as a table
option, so a write never depends on, or changes, the session's setting and
concurrent writers to different tables cannot disturb each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_MODE_KEY = "spark.sql.sources.partitionOverwriteMode"


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    partition_by: str,
    location: str | None = None,
) -> None:
    """Create a partitioned Snappy Parquet table if it does not exist.

    Managed when ``location`` is None, else stored at ``location``.  The
    partition column is the schema's last column, as stored layouts require.
    """
    if schema.fields[-1].name != partition_by:
        raise ValueError(f"partition column {partition_by!r} must be the last column")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet "
        f"OPTIONS ('partitionOverwriteMode' 'dynamic', 'compression' 'snappy') "
        f"PARTITIONED BY (`{partition_by}`){where}"
    )


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Put ``df``'s columns in the table's order and types, matching by name.

    Inserts bind by position, so a frame whose columns are shuffled would be
    written into the wrong columns; binding by name first prevents that.  A
    missing or an extra column is an error.
    """
    have = {c.lower(): c for c in df.columns}
    want = [f.name.lower() for f in schema.fields]
    missing = [n for n in want if n not in have]
    extra = [c for lc, c in have.items() if lc not in want]
    if missing or extra:
        raise ValueError(f"columns do not match the table: missing {missing}, extra {extra}")
    return df.select(*[F.col(have[f.name.lower()]).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def _stored_mode(spark: SparkSession, name: str) -> str | None:
    """The overwrite mode stored as a table option, if any (``dynamic`` or ``static``)."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(
        F.col("col_name") == "Storage Properties"
    ).collect()
    props = rows[0]["data_type"].lower() if rows else ""
    for mode in ("dynamic", "static"):
        if f"partitionoverwritemode={mode}" in props:
            return mode
    return None


def replace_months(df: DataFrame, name: str, balance_by: str | None = None) -> None:
    """Write ``df`` into table ``name``, replacing only the months it contains.

    A month (NULL included) with new rows is rewritten whole; months without
    new rows keep their rows; an empty frame changes nothing.  A table that
    stores the static overwrite mode is refused, since that option would
    override the session and wipe every other month.  ``balance_by``
    (the partition column) adds a rebalancing shuffle before the write, so
    each month is written as a few files of the advisory size instead of one
    small file per task and month; adaptive execution splits a month that is
    too large for one task.  Worth it for small outputs such as the summary;
    map-side writes avoid a full shuffle of the large layers.
    """
    spark = df.sparkSession
    rows = conform(df, spark.table(name).schema)
    if balance_by is not None:
        rows = rows.hint("rebalance", balance_by)
    stored = _stored_mode(spark, name)
    if stored == "static":
        raise ValueError(f"table {name} stores partitionOverwriteMode=static: an overwrite "
                         "would replace every month, not only the new rows' months")
    if stored == "dynamic":
        rows.write.insertInto(name, overwrite=True)
        return
    before = spark.conf.get(_MODE_KEY)
    spark.conf.set(_MODE_KEY, "dynamic")
    try:
        rows.write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(_MODE_KEY, before)


def append_rows(df: DataFrame, name: str) -> None:
    """Append ``df`` to table ``name`` (columns matched by name)."""
    conform(df, df.sparkSession.table(name).schema).write.insertInto(name, overwrite=False)


def replace_table(df: DataFrame, name: str) -> None:
    """Replace table ``name`` completely with ``df``, whatever the overwrite mode.

    The new rows are checkpointed first, so they no longer depend on the
    table's files.  Their months are overwritten, then the other months dropped,
    so a stop in between never leaves the table empty and a rerun completes it.
    Later month-level loads into the table still replace only their months.
    """
    spark = df.sparkSession
    rows = conform(df, spark.table(name).schema).checkpoint(eager=True)
    if _stored_mode(spark, name) == "static":  # such a table is replaced whole by one overwrite
        rows.write.insertInto(name, overwrite=True)
        return
    replace_months(rows, name)
    month = rows.columns[-1]
    kept = {r[0] for r in rows.select(month).distinct().collect()}
    drop_months(spark, name, {r[0] for r in spark.table(name).select(month).distinct().collect()} - kept)


def drop_months(spark: SparkSession, name: str, months: Iterable[int | str | None]) -> None:
    """Drop whole months (or other partitions) of a table; None is the NULL month."""
    month = spark.table(name).columns[-1]
    parts = ", ".join(_partition(month, value) for value in dict.fromkeys(months))
    if parts:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {parts}")


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition(column: str, value: int | str | None) -> str:
    return f"PARTITION ({column} = {'null' if value is None else _text(value) if isinstance(value, str) else value})"


def managed_folder(spark: SparkSession, name: str) -> str | None:
    """Where a table that owns its files keeps them; None if the files are not its own."""
    detail = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    return detail["Location"] if detail.get("Type") == "MANAGED" else None


def adopt_months(spark: SparkSession, name: str, folders: dict[int | None, str]) -> None:
    """Replace whole months of a table by the Parquet files in ``folders`` (folder by month), moving no rows.

    The folders lie below the table's own (see :func:`managed_folder`) and belong
    to it from then on.  A stop in between can leave months out until the call is repeated.
    """
    if not folders:
        return
    drop_months(spark, name, folders)
    month = spark.table(name).columns[-1]
    parts = " ".join(f"{_partition(month, value)} LOCATION {_text(folder)}" for value, folder in folders.items())
    spark.sql(f"ALTER TABLE {name} ADD {parts}")


def in_months(column: str, months: Sequence[int | None]) -> Column:
    """Whether a month is one of ``months``, NULL being a month; prunes partitions."""
    month = F.col(column)
    known = F.coalesce(month.isin([m for m in months if m is not None]), F.lit(False))
    return known | month.isNull() if None in months else month.isNotNull() & known


def noting_months(rows: DataFrame) -> tuple[DataFrame, Callable[[], set[int | None]]]:
    """``rows``, and what gives the months they hold, noted while they are written, so that they are read once.

    The month is the last column; None is the NULL month.
    """
    written, month = Observation(), F.col(rows.columns[-1])
    noted = rows.observe(written, F.collect_set(month).alias("months"), F.bool_or(month.isNull()).alias("unknown"))
    return noted, lambda: {*written.get["months"], *([None] if written.get["unknown"] else [])}


def set_months(rows: DataFrame, name: str, months: Sequence[int | None]) -> None:
    """Leave exactly ``rows`` in ``months`` of a table: a month without rows is dropped, others stay.

    ``rows`` must hold no other month.  They are computed once and written aside
    before the months are replaced, so they may come from the table itself.
    """
    noted, filled = noting_months(rows)
    replace_months(noted, name)
    drop_months(rows.sparkSession, name, [m for m in months if m not in filled()])


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """All rows of a table, partition column included."""
    return spark.table(name)


def read_month(spark: SparkSession, name: str, partition_by: str, month: int) -> DataFrame:
    """One month of a table; the filter on the partition column prunes the scan."""
    return spark.table(name).where(F.col(partition_by) == F.lit(month))


def load_table(spark: SparkSession, name: str, rows: DataFrame, partition_by: str,
               location: str | None = None) -> None:
    """Create table ``name`` shaped like ``rows`` and fill it with them."""
    create_table(spark, name, rows.schema, partition_by, location)
    append_rows(rows, name)
