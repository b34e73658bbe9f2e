"""Indicators from a stream, causes of screen changes, price outliers and expected results."""

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from kabusieve.operators import announcements, causes, outliers
from kabusieve.operators import indicators as ind
from kabusieve.operators import screens as sc
from kabusieve.operators import series as se
from kabusieve.plans.streams import indicators_stream
from kabusieve.schemas import LISTED
from kabusieve.streaming.indicators import OUTPUT
from tests.builders import fetch, fetches, filing, quarterly, statements

START = dt.date(2024, 1, 1)
SPLITS = {40: 0.5, 41: 0.2, 90: 3.0}


def made_up_bars():
    """(day number, close, factor) of a company with splits, a day without trade and flat prices."""
    moves = np.random.default_rng(3).normal(0, 2, 120)
    closes = [float(round(200 + x, 1)) for x in np.cumsum(moves)]
    closes[100:118] = [150.0] * 18
    return [(i, float("nan") if i == 60 else c, SPLITS.get(i, 1.0)) for i, c in enumerate(closes)]


def fetch_rows(bars, code, ends):
    """One fetch per end, each with the whole history up to it; later fetches revise older closes."""
    return [fetch(n, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n), code,
                  START + dt.timedelta(days=i), volume=1.0, turnover_value=1.0, adjustment_factor=f,
                  close=c if n == 1 or i >= ends[n - 2] else c + 7, adj_close=0.0)
            for n, end in enumerate(ends, 1) for i, c, f in bars[:end]]


def streamed(spark, rows_per_file, files_per_batch=1, stops=()):
    folder = tempfile.mkdtemp(prefix="kabusieve-test-")
    got = None
    for i, rows in enumerate(rows_per_file):
        fetches(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        if i in stops or i == len(rows_per_file) - 1:
            got = indicators_stream(spark, f"{folder}/landing", files_per_batch, folder=f"{folder}/job")
    return sorted(tuple(r) for r in got.collect())


def test_streamed_indicators_equal_those_of_the_whole_history_on_each_days_basis(spark):
    bars = made_up_bars()
    rows = fetch_rows(bars, "A", [30, 95, 95, 120])
    other = [fetch(1, "2024-01-02T00:00:00", "B", "2024-01-01", close=5.0)]
    by_fetch = [[r for r in rows if r[0] == n] for n in (1, 2, 3, 4)]
    got = streamed(spark, [by_fetch[0] * 2 + other, *by_fetch[1:]], stops=(0, 1))
    # The same fetches in one batch give the same rows to the last bit.
    assert got == streamed(spark, [rows + other])
    assert [r[0] for r in got].count("B") == 1 and len(got) == len(bars) + 1

    # Every day's history by itself, adjusted for the splits known by then.
    histories = []
    for t, _, _ in bars:
        factor = 1.0
        for i, c, f in reversed(bars[:t + 1]):
            histories.append((f"{t:03}", START + dt.timedelta(days=i), c * factor))
            factor *= f
    want = (ind.technical_indicators(spark.createDataFrame(histories, "code string, trade_date date, adj_close double"))
            .where(F.date_diff("trade_date", F.lit(START)) == F.col("code").cast("int"))
            .withColumnRenamed("adj_close", "close").select(*OUTPUT).orderBy("code").collect())
    for row, expected in zip(got, want):
        assert [v is None for v in row[2:]] == [v is None for v in expected[2:]], (row, expected)
        assert [v for v in row[2:] if v is not None] == pytest.approx([v for v in expected[2:] if v is not None], abs=1e-7)
    assert got[117][OUTPUT.index("rsi14")] is None, "flat prices have no strength"


def test_causes_name_the_rule_and_the_filing_that_decided_it(spark):
    good = quarterly("A", [dict(eps=e, net_sales=s, profit=30, equity=100) for e, s in
                           zip([1, 2, 4, 8, 16, 32, 64, 128, 256, 512, 1024, 2048, 4096, 8192, 16384, 32768],
                               [10, 30, 70, 150] * 4)])
    late = dt.date(2023, 3, 1)
    bad = dict(eps="-1", net_sales="10", profit="30", equity="100", disclosed_date=late)
    newest = dict(doc_type=good[-1][4], disclosure_no=good[-1][0])
    # One day brings a wrong correction, its correction, and one more wrong one.
    fixes = [filing("A", "2022-12-31", **{**newest, **bad, "disclosure_no": newest["disclosure_no"] + n, "eps": eps})
             for n, eps in ((1, "-1"), (2, "32768"), (3, "-5"))]
    filings = statements(spark, good + fixes + fixes[:1])

    def rules(known):
        found = sc.screen_flags(se.MetricSeries(known), filings.select("code")).first()
        return tuple(found[r] for r in causes.RULES)

    def tier(r):
        return None if not (r[0] and r[1]) else "all" if r[2] and r[3] else "eps_only"

    want, before = set(), (False,) * 4
    order = sorted({(r[1], r[0]) for r in good + fixes})
    for day in sorted({d for d, _ in order}):
        steps = [before] + [rules(filings.where((F.col("disclosed_date") < F.lit(day)) | (
            (F.col("disclosed_date") == F.lit(day)) & (F.col("disclosure_no") <= n)))) for d, n in order if d == day]
        numbers = [n for d, n in order if d == day]
        for i, rule in enumerate(causes.RULES):
            if tier(steps[-1]) != tier(before) and steps[-1][i] != before[i]:
                decided = max(k for k in range(1, len(steps)) if steps[k][i] != steps[k - 1][i])
                want.add(("A", day, tier(before), tier(steps[-1]), rule, steps[-1][i], numbers[decided - 1]))
        before = steps[-1]
    got = {tuple(r) for r in causes.screen_change_causes(filings).collect()}
    assert got == want
    assert ("A", late, "all", None, "eps_annual", False, newest["disclosure_no"] + 3) in got


def test_outliers_are_single_wrong_prices_not_new_levels(spark):
    prices = [100.0 + i % 3 for i in range(40)] + [50.0 + i % 2 for i in range(40)]
    prices[20], prices[60], prices[30] = 1010.0, None, 0.0
    rows = [(code, START + dt.timedelta(days=i), None if p is None else p * scale)
            for code, scale in (("A", 1.0), ("B", 1024.0)) for i, p in enumerate(prices)]
    rows.append(("C", START, 5.0))
    got = outliers.price_outliers(spark.createDataFrame(rows, "code string, trade_date date, adj_close double")).collect()
    assert sorted((r.code, r.trade_date) for r in got) == [(c, START + dt.timedelta(days=20)) for c in "AB"]
    assert got[0].score == got[1].score == pytest.approx(0.6745 * (1010 - 101) / 1.01)


def test_outliers_need_no_window_of_rows_for_each_price(spark):
    rows = [("A", START + dt.timedelta(days=i), 900.0 if i == 3 else 100.0) for i in range(9)]
    got = outliers.price_outliers(spark.createDataFrame(rows, "code string, trade_date date, adj_close double"))
    assert [(r.trade_date, r.median_price, r.spread) for r in got.collect()] == [(rows[3][1], 100.0, 1.0)]
    assert "Window" not in got._jdf.queryExecution().executedPlan().toString()


def test_expected_results_follow_the_companys_own_delays(spark):
    def report(code, end, kind, delay, **more):
        return filing(code, end, period_type=kind, doc_type=f"{kind}FinancialStatements_Consolidated_JP",
                      disclosed_date=dt.date.fromisoformat(end) + dt.timedelta(days=delay), **more)

    rows = [report("A", "2023-06-30", "1Q", 30), report("A", "2024-06-30", "1Q", 40), report("A", "2025-03-31", "FY", 45),
            # A correction doesn't count, nor does a company that isn't listed.
            report("A", "2024-06-30", "1Q", 300, disclosure_no=10 ** 15),
            report("B", "2024-11-30", "1Q", 20), report("C", "2025-08-31", "1Q", 9)]
    listed = spark.createDataFrame([(c, *[None] * 7) for c in ("A", "B", "D")], LISTED)
    got = {r[0]: tuple(r)[1:] for r in announcements.earnings_calendar(statements(spark, rows), listed).collect()}
    day = dt.date.fromisoformat
    assert got == {"A": (day("2025-03-31"), "1Q", day("2025-06-30"), 30, day("2025-07-30"), True),
                   "B": (day("2024-11-30"), "2Q", day("2025-02-28"), 20, day("2025-03-20"), True)}
