"""Valuation, reactions to results, the screen's returns, consecutive runs and the stream of changes."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from kabusieve.operators import performance as pf
from kabusieve.operators import quotes as qt
from kabusieve.operators import screens as sc
from kabusieve.operators import series as se
from kabusieve.plans.streams import screen_change_stream
from kabusieve.schemas import LISTED
from tests.builders import fetch, fetches, filing, quarterly, statements

AT = "2025-07-01T00:00:00"


def day(text):
    return dt.date.fromisoformat(text)


def test_valuation_uses_reports_from_the_day_after_disclosure_and_follows_splits(spark):
    bars = [fetch(1, AT, "A", "2025-05-01", close=100.0), fetch(1, AT, "A", "2025-05-02", close=100.0),
            fetch(1, AT, "A", "2025-05-07", close=60.0, adjustment_factor=0.5), fetch(1, AT, "A", "2025-05-08", close=66.0)]
    reports = [filing("A", "2024-12-31", eps="10", disclosed_date=day("2025-05-01")),
               # A late correction of the year before doesn't replace the newer year.
               filing("A", "2023-12-31", eps="99", disclosed_date=day("2025-05-07"), disclosure_no=10 ** 15)]
    got = pf.valuation_history(qt.build_quote_store(fetches(spark, bars)), statements(spark, reports)).orderBy("trade_date").collect()
    assert [(r.eps, r.per) for r in got] == [(None, None), (10.0, 10.0), (5.0, 12.0), (5.0, pytest.approx(13.2))]


def test_reactions_leave_out_the_disclosure_day(spark):
    bars = [fetch(1, AT, code, f"2025-05-0{d}", close=price) for code, prices in
            (("A", [100.0, 500.0, 120.0]), (pf.BENCHMARK, [10.0, 50.0, 11.0])) for d, price in zip((6, 7, 8), prices)]
    reports = [filing("A", "2025-03-31", disclosed_date=day("2025-05-07")),
               filing("A", "2024-12-31", disclosed_date=day("2025-05-08"))]
    got = pf.earnings_reactions(qt.build_quote_store(fetches(spark, bars)), statements(spark, reports + reports)).collect()
    assert [(r.date_before, r.date_after) for r in got] == [(day("2025-05-06"), day("2025-05-08"))]
    assert (got[0].price_change, got[0].benchmark_change, got[0].excess) == pytest.approx((0.2, 0.1, 0.1))


def test_repaired_bars_share_one_basis(spark):
    bars = fetches(spark, [fetch(1, AT, "A", "2025-05-01", close=100.0, volume=10.0),
                           fetch(2, "2025-07-02T00:00:00", "A", "2025-05-02", close=50.0, volume=20.0, adjustment_factor=0.5)])
    once = qt.repair_splits(qt.first_stored_bars(bars))
    assert [(r.adj_close, r.adj_volume) for r in once.orderBy("trade_date").collect()] == [(50.0, 20.0), (50.0, 20.0)]
    assert sorted(qt.repair_splits(once).collect()) == sorted(once.collect())


def growing(codes):
    """Filings of companies that enter the screen and leave it with a correction."""
    rows = []
    for n, code in enumerate(codes):
        for i, r in enumerate(quarterly(code, [1, 2, 3, 5, 10, 20, 40, 80, 160], start_year=2018)):
            rows.append(r[:1] + (dt.date(2020, 1, 5) + dt.timedelta(days=25 * (i - 6) + n),) + r[2:])
        last = rows[-1]
        rows.append((last[0] + 1, dt.date(2020, 3, 20)) + last[2:13] + ("1",) + last[14:])
    return rows


def screen_on(filings, when):
    known = filings.where(F.col("disclosed_date") <= F.lit(when))
    return {r.code: r.tier for r in sc.growth_screen(se.MetricSeries(known)).collect()}


def test_backtest_buys_what_the_screen_selected_at_each_month_end(spark):
    filings = statements(spark, growing(["A", "B"]))
    prices = {"A": [100.0, 110.0, 121.0, 121.0], "B": [50.0, 50.0, 60.0, 0.0], pf.BENCHMARK: [10.0, 11.0, 11.0, 22.0]}
    bars = [fetch(1, AT, code, dt.date(2020, m, 15), close=p) for code, row in prices.items() for m, p in enumerate(row, 1)]
    got = pf.screen_backtest(qt.build_quote_store(fetches(spark, bars)), filings, day("2020-01-01"), day("2020-03-01")).collect()
    assert len(got) == 6
    values = dict.fromkeys(("all", "eps_only"), 1.0)
    for r in sorted(got, key=lambda r: (r.tier, r.hold_start)):
        chosen = [c for c, tier in screen_on(filings, r.hold_start).items() if tier == r.tier]
        m = r.hold_start.month
        changes = [prices[c][m] / prices[c][m - 1] - 1 for c in chosen]
        assert (r.selected, r.held) == (len(chosen), len(chosen)) and r.hold_end.month == m + 1
        mean = sum(changes) / len(changes) if changes else None
        assert r.portfolio_return == (mean if mean is None else pytest.approx(mean))
        values[r.tier] *= 1 + (mean or 0)
        assert r.portfolio_value == pytest.approx(values[r.tier])
        assert r.benchmark_return == pytest.approx(prices[pf.BENCHMARK][m] / prices[pf.BENCHMARK][m - 1] - 1)
    assert sum(r.selected for r in got) > 0


def test_change_stream_matches_screening_every_disclosure_day(spark):
    filings = statements(spark, growing(["A", "B"]))
    want = set()
    for code in ("A", "B"):
        before = None
        days = sorted({r.disclosed_date for r in filings.where(F.col("code") == code).collect()})
        for d in days:
            now = screen_on(filings, d).get(code)
            if now != before:
                want.add((code, d, before, now))
            before = now
    folder = tempfile.mkdtemp(prefix="kabusieve-test-")
    landing = os.path.join(folder, "landing")
    # Days are cut across files, and the second file holds the older half.
    for part in (F.col("disclosure_no") % 2 == 0, F.col("disclosure_no") % 2 == 1):
        filings.where(part).coalesce(1).write.mode("append").parquet(landing)
    got = screen_change_stream(spark, landing, folder=f"{folder}/job")
    assert {tuple(r) for r in got.collect()} == want and want
    assert {tuple(r) for r in screen_change_stream(spark, landing, folder=f"{folder}/job").collect()} == want


def test_listed_companies_without_records_are_gaps(spark):
    from kabusieve.schemas import API_RESPONSES
    from kabusieve.sources.responses import collection_gaps
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    filed, quoted = "/fins/statements", "/prices/daily_quotes"
    bodies = [(filed, "code=A", 200, '{"statements": [{"LocalCode": "A"}]}'), (filed, "code=A", 500, None),
              (quoted, "code=A&from=x", 200, '{"daily_quotes": []}'), (quoted, "code=A", None, None),
              (filed, "code=B", 200, '{"statements": ['), (quoted, "code=B2", 200, '{"daily_quotes": [{"Code": "B2"}]}')]
    responses = spark.createDataFrame([(n, e, q, at, s, b) for n, (e, q, s, b) in enumerate(bodies)], API_RESPONSES)
    listed = spark.createDataFrame([(c,) for c in "ABB"], "code string")
    got = {(r.code, r.endpoint, r.reason, r.attempts) for r in collection_gaps(responses, listed).collect()}
    assert got == {("A", quoted, "empty", 2), ("B", filed, "failed", 1), ("B", quoted, "not_requested", 0)}
