"""DuckDB statements of what the queries return, used to test them.

Each constant restates one query in plain SQL over the snapshot tables,
registered as views under their table names.  They share the typing of the
landing lines, restated here as a common table expression.
"""

from __future__ import annotations

from spendflow.schemas import LANDING_SCHEMA

_INT = "CASE WHEN regexp_full_match(nullif({c}, ''), '[+-]?[0-9]+') THEN TRY_CAST({c} AS {t}) END"
_DEC = ("CASE WHEN regexp_full_match(replace(nullif({c}, ''), ',', ''), "
        "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        "THEN TRY_CAST(replace({c}, ',', '') AS {t}) END")
_TS = ("CASE WHEN regexp_matches(nullif({c}, ''), '[+-][0-9]{{2}}:[0-9]{{2}}$') "
       "THEN timezone('UTC', TRY_CAST({c} AS TIMESTAMPTZ)) "
       "ELSE TRY_CAST(nullif({c}, '') AS TIMESTAMP) END")
_DATE = "TRY_CAST(nullif({c}, '') AS DATE)"
_TEXT = "nullif({c}, '')"


def _typed(c: str, t: str, trim: bool) -> str:
    q = f'"{c}"'
    if t == "string":
        expr = _TEXT.format(c=q)
        return f"trim({expr}, ' ')" if trim else expr
    if t in ("int", "bigint"):
        return _INT.format(c=q, t="INTEGER" if t == "int" else "BIGINT")
    if t.startswith("decimal"):
        return _DEC.format(c=q, t=t.upper())
    if t == "timestamp":
        return _TS.format(c=q)
    if t == "date":
        return _DATE.format(c=q)
    raise ValueError(t)


def _typed_select(trim: bool) -> str:
    cols = ",\n  ".join(f'{_typed(f.name, f.dataType.simpleString(), trim)} AS "{f.name}"'
                        for f in LANDING_SCHEMA.fields)
    return f"SELECT landing_file, line_no,\n  {cols}\nFROM landing_tx"


# Landing lines typed by position, no cleaning.
LANDING_SCAN_SQL = _typed_select(trim=False)

# Landing lines typed, trimmed and month keyed: the rows every load and report starts from.
CLEAN_LANDING_SQL = (
    "SELECT *, CAST(year(trans_date_trans_time) * 100 + month(trans_date_trans_time) AS INTEGER)"
    f" AS anomes FROM ({_typed_select(trim=True)})"
)

# Cleaned rows kept by the lenient validity rule.
KEPT_ROWS_SQL = f"SELECT * FROM ({CLEAN_LANDING_SQL}) WHERE amt > 0 OR cc_num IS NOT NULL"

RAW_COLS = ", ".join(f'"{f.name}"' for f in LANDING_SCHEMA.fields)
STAMP = "TIMESTAMP '2024-06-14 23:00:00'"
AS_OF = "DATE '2024-06-15'"


def stored(table: str, columns: list[str], timestamps: tuple[str, ...]) -> str:
    """A stored snapshot with its instants as plain UTC timestamps."""
    cols = ", ".join(f'CAST("{c}" AS TIMESTAMP) AS "{c}"' if c in timestamps else f'"{c}"'
                     for c in columns)
    return f"SELECT {cols} FROM {table}"
