"""Result comparison for tests: Spark rows against DuckDB rows as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

REL_TOL = 1e-7
ABS_TOL = 1e-9


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every ``<name>.parquet`` of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, str):
        # Undecodable bytes: Spark inserts U+FFFD where DuckDB inserts "?".
        return v.replace("�", "?")
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (bool, int)):
        return float(v)
    return v


def _sort_key(v):
    """Orders any normalised value; floats rounded so near-equal values sort alike."""
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (3, float(f"{v:.5g}"))
    if isinstance(v, int):
        return (3, float(v))
    if isinstance(v, tuple):
        return (4, tuple(_sort_key(x) for x in v))
    return (5, str(v))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if not isinstance(a, (int, float)) or not isinstance(b, (int, float)):
            return False
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, duck_rows, columns=None, show: int = 3):
    """Spark rows equal DuckDB rows as multisets, floats within a relative tolerance.

    Rows are sorted on their exact (non-float) values first and on rounded
    floats after, then compared pairwise.
    """
    cols = columns or spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.select(*cols).collect()]
    want = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"

    def key(r):
        exact = tuple(_sort_key(v) for v in r if not isinstance(v, (float, tuple)))
        rest = tuple(_sort_key(v) for v in r if isinstance(v, (float, tuple)))
        return exact + rest

    got.sort(key=key)
    want.sort(key=key)
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(a, b) for a, b in zip(g, w))]
    assert not bad, f"{len(bad)} of {len(got)} rows differ, e.g.\n" + "\n".join(
        f"got  {g}\nwant {w}" for g, w in bad[:show])
