"""Helpers to compare a Spark result with a DuckDB result over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from erfwise.sources.tables import INPUT_TABLES, table_path


def duckdb_rows(folder: str, sql: str, tables=INPUT_TABLES):
    """Run ``sql`` with DuckDB, each raw table of ``folder`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(value, digits: int = 9):
    """A comparable form of a value from either engine."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.{digits}g}") + 0.0
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.{digits}g}") + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if hasattr(value, "item"):
        return normalize(value.item(), digits)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(x, y, rel_tol: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel_tol, abs_tol=rel_tol)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel_tol) for a, b in zip(x, y))
    return x == y


def compare_rows(spark_rows, duck_rows, ordered: bool = False, rel_tol: float = 1e-9):
    """Differences between two row lists, as a short list of messages (empty when equal).

    Floats agree within ``rel_tol`` (sums of doubles depend on their order);
    unordered results are sorted on values rounded to 6 significant digits first.
    """
    a = [tuple(normalize(v, 15) for v in r) for r in spark_rows]
    b = [tuple(normalize(v, 15) for v in r) for r in duck_rows]
    if not ordered:
        coarse = lambda r: _key(tuple(normalize(v, 6) for v in r))
        a, b = sorted(a, key=coarse), sorted(b, key=coarse)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs duckdb {len(b)}")
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_close(p, q, rel_tol) for p, q in zip(x, y)):
            problems.append(f"row {i}: spark {x} vs duckdb {y}")
            if len(problems) > 5:
                break
    return problems
