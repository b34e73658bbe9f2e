"""Quote store maintenance, calendar and indicator cases."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from kabusieve.functions import calendar as cal
from kabusieve.operators import indicators as ind
from kabusieve.operators import quotes as qt
from tests.builders import fetch, fetches, holidays


def test_latest_fetch_wins_then_larger_fetch_id(spark):
    rows = [fetch(1, "2025-01-01T00:00:00", "A", "2024-12-30", close=10.0),
            fetch(2, "2025-01-02T00:00:00", "A", "2024-12-30", close=11.0),
            fetch(3, "2025-01-02T00:00:00", "A", "2024-12-30", close=12.0),
            fetch(3, "2025-01-02T00:00:00", "A", "2024-12-30", close=12.0)]
    got = qt.build_quote_store(fetches(spark, rows)).collect()
    assert [(r["code"], r["close"]) for r in got] == [("A", 12.0)]


def test_stored_bars_take_precedence(spark):
    rows = [fetch(1, "2025-11-01T00:00:00", "A", "2025-10-30", close=10.0),
            fetch(2, "2025-12-02T00:00:00", "A", "2025-10-30", close=11.0),
            fetch(2, "2025-12-02T00:00:00", "A", "2025-12-01", close=12.0)]
    stored, incoming = qt.split_fetches(fetches(spark, rows))
    got = {r["trade_date"].isoformat(): (r["close"], r["source"]) for r in qt.dedupe_quotes(stored, incoming).collect()}
    assert got == {"2025-10-30": (10.0, "stored"), "2025-12-01": (12.0, "incoming")}


def test_rows_after_last_date_per_code(spark):
    # Stored: A to day 2.  Incoming: A days 2-3, B day 3.  Only A day 3 is new.
    rows = [fetch(1, "2025-11-01T00:00:00", "A", "2025-10-01"),
            fetch(1, "2025-11-01T00:00:00", "A", "2025-10-02"),
            fetch(2, "2025-12-02T00:00:00", "A", "2025-10-02"),
            fetch(2, "2025-12-02T00:00:00", "A", "2025-10-03"),
            fetch(3, "2025-12-02T00:00:00", "B", "2025-10-03")]
    stored, incoming = qt.split_fetches(fetches(spark, rows))
    got = [(r["code"], r["trade_date"].isoformat()) for r in qt.rows_after_last_date(stored, incoming).collect()]
    assert got == [("A", "2025-10-03")]


def test_latest_business_day_skips_holidays(spark):
    hol = holidays(spark, ["2025-05-03", "2025-05-04", "2025-05-05", "2025-05-06"])
    got = cal.latest_business_days(spark, hol, "2025-05-06", "2025-05-06").collect()[0]
    assert got["latest"] == dt.date(2025, 5, 2)


def test_latest_business_day_without_any_falls_back_to_day(spark):
    days = [(dt.date(2025, 1, 1) + dt.timedelta(days=i)).isoformat() for i in range(40)]
    got = cal.latest_business_days(spark, holidays(spark, days), "2025-01-31", "2025-01-31").collect()[0]
    assert got["latest"] == dt.date(2025, 1, 31)


def test_weekend_holidays_are_not_business_days(spark):
    got = {r["calendar_date"].isoformat(): r["business"] for r in
           cal.business_calendar(spark, holidays(spark, ["2025-01-04", "2025-01-06"]),
                                 "2025-01-03", "2025-01-07").collect()}
    assert got == {"2025-01-03": True, "2025-01-04": False, "2025-01-05": False,
                   "2025-01-06": False, "2025-01-07": True}


def _series(spark, prices, code="A"):
    start = dt.date(2024, 1, 1)
    rows = [fetch(1, "2025-01-01T00:00:00", code, start + dt.timedelta(days=i), close=float(p))
            for i, p in enumerate(prices)]
    return qt.build_quote_store(fetches(spark, rows))


def test_moving_average_warm_up(spark):
    got = ind.moving_averages(_series(spark, [1, 2, 3, 4, 5, 6]), windows=(5,)).orderBy("trade_date").collect()
    assert [r["ma5"] for r in got] == [None, None, None, None, 3.0, 4.0]


def test_rsi_rising_and_flat(spark):
    rising = ind.rsi(_series(spark, range(1, 16))).orderBy("trade_date").collect()
    assert [r["rsi14"] for r in rising] == [None] * 14 + [100.0]
    flat = ind.rsi(_series(spark, [5] * 15)).collect()
    assert all(r["rsi14"] is None for r in flat)


def test_indicators_do_not_cross_codes(spark):
    a = _series(spark, range(1, 30), "A")
    b = _series(spark, range(100, 130), "B")
    both = ind.technical_indicators(a.unionByName(b)).where("code = 'B'").orderBy("trade_date").collect()
    alone = ind.technical_indicators(b.repartition(3)).orderBy("trade_date").collect()
    assert [tuple(r) for r in both] == [tuple(r) for r in alone]
    assert both[4]["ma5"] == pytest.approx(102.0)


def test_rsi_stays_in_range(spark):
    prices = [100 + 10 * math.sin(i / 3.0) for i in range(60)]
    vals = [r["rsi14"] for r in ind.rsi(_series(spark, prices)).collect() if r["rsi14"] is not None]
    assert vals and all(0.0 <= v <= 100.0 for v in vals)


def test_price_change_zero_base_is_null(spark):
    got = ind.price_changes(_series(spark, [0, 5, 10])).orderBy("trade_date").collect()
    assert [r["chg1"] for r in got] == [None, None, 1.0]


def test_validate_quotes_first_rule(spark):
    rows = [fetch(1, "2025-01-01T00:00:00", "A", "2024-12-30", close=10.0, open=None),
            fetch(1, "2025-01-01T00:00:00", "A", "2024-12-31", close=10.0, low=11.0),
            fetch(1, "2025-01-01T00:00:00", "A", "2025-01-02", close=10.0, adj_volume=-1.0),
            fetch(1, "2025-01-01T00:00:00", "A", "2025-01-04", close=10.0),
            fetch(1, "2025-01-01T00:00:00", "A", "2025-01-06", close=10.0)]
    got = {r["trade_date"].isoformat(): r["rule"] for r in qt.validate_quotes(fetches(spark, rows)).collect()}
    assert got == {"2024-12-30": "missing_price", "2024-12-31": "range", "2025-01-02": "negative",
                   "2025-01-04": "weekend"}


def test_missing_trading_days_inside_span_only(spark):
    rows = [fetch(1, "2025-01-10T00:00:00", "A", d) for d in ["2025-01-06", "2025-01-08", "2025-01-13"]]
    biz = cal.business_calendar(spark, holidays(spark, ["2025-01-09"]), "2025-01-01", "2025-01-31") \
        .where("business").select("calendar_date")
    got = sorted(r["missing_date"].isoformat() for r in qt.missing_trading_days(fetches(spark, rows), biz).collect())
    assert got == ["2025-01-07", "2025-01-10"]


def test_quote_order_positions_are_dense(spark):
    rows = [fetch(1, "2025-01-10T00:00:00", c, d) for c in ["B", "A", "C"]
            for d in ["2025-01-06", "2025-01-07"]]
    got = qt.quote_order(qt.build_quote_store(fetches(spark, rows)).repartition(4)).orderBy("pos").collect()
    assert [r["pos"] for r in got] == list(range(1, 7))
    assert [(r["trade_date"].day, r["code"]) for r in got] == [(6, "A"), (6, "B"), (6, "C"), (7, "A"), (7, "B"), (7, "C")]


def test_incremental_rows_empty_when_fresh(spark):
    rows = [fetch(1, "2025-11-01T00:00:00", "A", "2025-12-30"),
            fetch(2, "2025-12-02T00:00:00", "A", "2025-12-31")]
    stored, incoming = qt.split_fetches(fetches(spark, rows))
    lbd = cal.latest_business_day(spark, holidays(spark, []), "2025-12-30")
    assert qt.incremental_rows(qt.build_quote_store(stored), incoming, lbd).count() == 0
    stale = F.lit(dt.date(2026, 1, 5))
    assert qt.incremental_rows(qt.build_quote_store(stored), incoming, stale).count() == 1


def test_bars_that_miss_a_later_split(spark):
    from kabusieve.operators.quotes import first_stored_bars, split_mismatches
    old = [fetch(1, "2025-01-07T00:00:00", "A", "2025-01-06", close=100.0), fetch(1, "2025-01-07T00:00:00", "B", "2025-01-06")]
    new = [fetch(2, "2025-01-09T00:00:00", "A", "2025-01-06", close=100.0, adj_close=50.0),
           fetch(2, "2025-01-09T00:00:00", "A", "2025-01-07", close=90.0, adj_close=45.0),
           fetch(2, "2025-01-09T00:00:00", "A", "2025-01-08", close=45.0, adjustment_factor=0.5)]
    rows = split_mismatches(first_stored_bars(fetches(spark, old + new + old))).collect()
    assert [(r.code, r.trade_date.day, r.fetch_id, r.cumulative_factor, r.expected_adj_close) for r in rows] == [
        ("A", 6, 1, 0.5, 50.0)]


def test_volatility_and_bands_of_alternating_prices(spark):
    bars = _series(spark, [1, 3] * 12 + [2])
    # 20 prices, each 1 away from their mean of 2; then 24 such prices and one at the mean.
    vol = ind.volatility(bars).orderBy("trade_date").collect()
    assert [r["vol20"] for r in vol[:19]] == [None] * 19 and vol[19]["vol20"] == pytest.approx(math.sqrt(20 / 19))
    bands = ind.bollinger_bands(bars).orderBy("trade_date").collect()
    assert bands[23]["middle"] is None
    assert (bands[24]["lower"], bands[24]["middle"], bands[24]["upper"]) == pytest.approx((0.0, 2.0, 4.0))


def test_missing_prices_do_not_spoil_later_averages(spark):
    prices = [1.0, float("nan"), 1.0, 2.0, 3.0, 4.0, 5.0]
    got = ind.moving_averages(_series(spark, prices), windows=(5,)).orderBy("trade_date").collect()
    assert [r["ma5"] for r in got] == [None] * 6 + [3.0]


def test_refetched_bars_that_differ(spark):
    rows = [fetch(1, "2025-01-07T00:00:00", "A", "2025-01-06"), fetch(2, "2025-01-08T00:00:00", "A", "2025-01-06", adj_close=50.0),
            fetch(1, "2025-01-07T00:00:00", "B", "2025-01-06"), fetch(2, "2025-01-08T00:00:00", "B", "2025-01-06")]
    got = [tuple(r) for r in qt.refetch_differences(fetches(spark, rows)).collect()]
    assert got == [("A", dt.date(2025, 1, 6), 2, False, True)]


def test_freshness_per_code_and_for_the_whole_table(spark):
    last = spark.createDataFrame([("A", dt.date(2025, 1, 6)), ("B", dt.date(2025, 1, 7))], "code string, last_date date")
    got = {r["code"]: r["fresh"] for r in qt.freshness(last, F.lit(dt.date(2025, 1, 7))).collect()}
    assert got == {"A": False, "B": True, None: True}
