"""Helpers to compare a Spark result with reference SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import DataFrame

CLINIC_TABLES = (
    "dentist_extracts", "patient_extracts", "visit_extracts", "detail_extracts", "patient_changes", "visit_feed",
)


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each delivered table registered as a view under its name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in CLINIC_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir.rstrip('/')}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalised(rows, names=None, order=None) -> list[tuple]:
    out = []
    for r in rows:
        vals = [r[names.index(c)] for c in order] if order else list(r)
        out.append(tuple(_norm(v) for v in vals))
    return sorted(out, key=_key)


def compare_with_sql(df: DataFrame, source_dir: str, sql: str) -> tuple[bool, str]:
    """True when the DataFrame and the SQL give the same bag of rows (floats to 6 places)."""
    names, expected = duckdb_rows(source_dir, sql)
    cols = df.columns
    missing = [c for c in cols if c not in names]
    if missing:
        return False, f"reference SQL lacks columns {missing}"
    got = normalised([tuple(r) for r in df.collect()])
    exp = normalised(expected, names, cols)
    if got == exp:
        return True, f"{len(got)} rows match"
    gs, es = set(got), set(exp)
    return False, (
        f"{len(got)} rows vs {len(exp)} expected; only in result: {sorted(gs - es, key=_key)[:3]}; "
        f"only in reference: {sorted(es - gs, key=_key)[:3]}"
    )
