"""Properties: text typing equals the CSV reader on random text; layer invariants hold."""

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendflow.operators.transforms import trim_strings
from spendflow.plans.layers import curated_rows, raw_rows, summary_rows
from spendflow.plans.runs import landing_lines
from spendflow.schemas import LANDING_FIELDS, LANDING_SCHEMA
from spendflow.sources.landing import read_landing_csv, type_landing

CLOCK = "2024-06-15 02:00:00"
PIECES = ["0", "1", "9", "12", "-", "+", ".", ",", " ", "e", "E", "3", "2024", "-01", "-1",
          "-31", " 10:00:00", "T23:30:00", "-03:00", "/", "a", "\t", "99999999999"]
field = st.lists(st.sampled_from(PIECES), max_size=6).map("".join)
line = st.lists(field, min_size=len(LANDING_FIELDS), max_size=len(LANDING_FIELDS))


def _csv_field(v: str) -> str:
    # Quote every field so padding, commas and tabs reach the reader as text.
    return '"' + v.replace("\\", "\\\\").replace('"', '\\"') + '"' if v else ""


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, min_size=1, max_size=80))
def test_text_typing_equals_csv_reader(spark, tmp_path_factory, rows):
    path = tmp_path_factory.mktemp("csv") / "lines.csv"
    path.write_text("\n".join([",".join(LANDING_FIELDS)]
                              + [",".join(_csv_field(v) for v in r) for r in rows]) + "\n")
    from_csv = read_landing_csv(spark, str(path)).drop("landing_file")
    texts = spark.createDataFrame([[v or None for v in r] for r in rows],
                                  ", ".join(f"`{c}` string" for c in LANDING_FIELDS))
    typed = type_landing(texts, keep=[])
    # Compared in Spark: some parsed values (years past 9999) have no Python datetime.
    assert from_csv.exceptAll(typed).isEmpty() and typed.exceptAll(from_csv).isEmpty()


def test_layer_invariants(spark, odd):
    lines = landing_lines(spark, odd)
    raw = raw_rows(lines, CLOCK).cache()
    assert raw.count() == lines.count()
    strict = curated_rows(raw, "all", CLOCK)
    lenient = curated_rows(raw, "any", CLOCK)
    assert strict.exceptAll(lenient).isEmpty()
    totals = lenient.agg(F.count("*").alias("n"), F.sum("amt").alias("s")).first()
    summary = summary_rows(lenient, CLOCK).agg(F.sum("qtd_transacoes").alias("n"),
                                               F.sum("soma_valor_transacoes").alias("s")).first()
    assert (summary.n, summary.s) == (totals.n, totals.s)
    once = trim_strings(raw)
    assert once.exceptAll(trim_strings(once)).isEmpty()
    assert [f.name for f in raw.schema.fields][:23] == [f.name for f in LANDING_SCHEMA.fields]


def test_pieces_cover_printable_edges():
    assert set("".join(PIECES)) <= set(string.printable)
