"""Compare a Spark result with DuckDB SQL over the same stored tables."""

import datetime as dt
import math
import os

import duckdb

TABLES = ("listed", "statements", "quote_fetches", "holidays", "screen_history", "api_responses")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def canonical(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    return a == b


def compare(spark_rows, duck_rows):
    """Return None when equal as multisets, else a short description of the difference."""
    s, d = canonical(spark_rows), canonical(duck_rows)
    if len(s) != len(d):
        ss, dd = set(s), set(d)
        return f"row count {len(s)} != {len(d)}; only spark: {list(ss - dd)[:3]}; only sql: {list(dd - ss)[:3]}"
    for x, y in zip(s, d):
        if len(x) != len(y) or not all(close(a, b) for a, b in zip(x, y)):
            return f"first difference: spark {x} vs sql {y}"
    return None


def sql_rows(data_dir: str, sql: str):
    con = duck(data_dir)
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()
