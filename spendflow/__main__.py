"""Command line: run the three-layer load for one set of tables.

    python -m spendflow --landing 's3a://landing/card_tx/*.csv' \\
        --raw sor.card_tx --curated sot.card_tx --summary spec.card_summary \\
        --mode any --age-rule days_365 [--clock '2024-06-15 02:00:00']

(or ``spark-submit spendflow/__main__.py ...`` with the package on the path).

    python -m spendflow --landing s3a://landing/card_tx --raw sor.card_tx \\
        --manifest s3a://landing/manifest.parquet

With ``--manifest`` (landing_file, arrived_at) the listed CSV files are loaded into
the raw table one by one, in arrival order; the same command resumes after a stop.

The tables are created when missing.  Without ``--clock`` the run uses the
current time, as a scheduled load does.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from spendflow.functions.stamps import AGE_RULES
from spendflow.functions.validity import FILTER_MODES
from spendflow.plans import pipeline
from spendflow.plans.csv_feed import FeedTables, load_feed
from spendflow.session import use_utc
from spendflow.sources.landing import read_landing_csv


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="spendflow", description=__doc__.splitlines()[0])
    parser.add_argument("--landing", required=True, help="landing CSV path or glob")
    parser.add_argument("--raw", required=True)
    parser.add_argument("--curated")
    parser.add_argument("--summary")
    parser.add_argument("--mode", choices=FILTER_MODES, default="any")
    parser.add_argument("--age-rule", choices=sorted(AGE_RULES), default="days_365")
    parser.add_argument("--clock", default=None, help="run clock, UTC 'yyyy-MM-dd HH:mm:ss'")
    parser.add_argument("--manifest", help="Parquet list of files; loads only the raw table, file by file")
    args = parser.parse_args(argv)
    if not args.manifest and not (args.curated and args.summary):
        parser.error("--curated and --summary are required without --manifest")

    spark = SparkSession.builder.appName("spendflow-load").getOrCreate()
    use_utc(spark)
    if args.manifest:
        load_feed(spark, args.landing, spark.read.parquet(args.manifest), FeedTables(args.raw), args.clock).show(
            1000, truncate=False)
        return
    tables = pipeline.LayerTables(args.raw, args.curated, args.summary)
    pipeline.create_layer_tables(spark, tables)
    lines = read_landing_csv(spark, args.landing).drop("landing_file")
    pipeline.run_pipeline(lines, tables, args.mode, args.age_rule, args.clock)


if __name__ == "__main__":
    main()
