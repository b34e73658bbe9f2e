"""The as-of screen replay against a brute-force replay, and incremental-load reruns."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from kabusieve.operators import screens as sc
from kabusieve.operators import series as se
from kabusieve.operators.quotes import build_quote_store
from kabusieve.plans.fundamentals import screen_as_of
from kabusieve.plans.market import incremental_load
from kabusieve.sinks.tables import append_load
from tests.builders import fetch, fetches, holidays, quarterly, statements


def _brute(st, first, last):
    out, day = set(), first
    while day <= last:
        for r in sc.growth_screen(se.MetricSeries(st.where(F.col("disclosed_date") <= F.lit(day)))).collect():
            out.add((day, r["code"], r["tier"]))
        day += dt.timedelta(days=1)
    return out


def test_replay_matches_every_day_screen(spark):
    eps = [1, 2, 3, 5, 10, 20, 40, 80, 160]
    rows = []
    for code, start in (("A", dt.date(2020, 1, 1)), ("B", dt.date(2020, 1, 3))):
        for i, r in enumerate(quarterly(code, eps, start_year=2018)):
            disclosed = start + dt.timedelta(days=i - 6)
            rows.append(r[:1] + (disclosed,) + r[2:])
    # A correction of B's newest period disclosed inside the range, with lower EPS.
    last = rows[-1]
    rows.append((last[0] + 1, dt.date(2020, 1, 5)) + last[2:13] + ("1",) + last[14:])
    st = statements(spark, rows)
    first, end = dt.date(2019, 12, 30), dt.date(2020, 1, 6)
    got = {tuple(r) for r in screen_as_of(st, first, end).collect()}
    assert got == _brute(st, first, end)
    assert got


def test_incremental_load_rerun_appends_nothing_twice(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="kabusieve-test-"), "quotes")
    stored = [fetch(1, "2025-11-01T00:00:00", "A", d) for d in ["2025-10-30", "2025-10-31"]]
    incoming = [fetch(2, "2025-12-02T00:00:00", "A", d) for d in ["2025-10-31", "2025-11-04", "2025-11-05"]]
    append_load(build_quote_store(fetches(spark, stored)), path, "initial")
    run = dt.date(2025, 12, 30)
    hol = holidays(spark, [])
    first = incremental_load(spark, path, fetches(spark, incoming), hol, run).collect()
    again = incremental_load(spark, path, fetches(spark, incoming), hol, run).collect()
    assert sorted(r["trade_date"].isoformat() for r in first) == ["2025-11-04", "2025-11-05"]
    assert sorted(first) == sorted(again)
    store = spark.read.parquet(path)
    assert store.count() == 4 == store.select("code", "trade_date").distinct().count()
