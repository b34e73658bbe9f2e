"""Rolling price indicators over the daily quote store.

Windows count stored rows (trading days), never cross codes and are ordered
by trade date, so a code's result does not depend on other codes or on the
input's row order.  A value needs its whole window: fewer rows, or a missing
price inside the window, gives null.  All frames share one partitioning and
ordering, so Spark computes them in a single sorted pass per code.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def by_day():
    """Each code's bars in trading-day order."""
    return Window.partitionBy("code").orderBy("trade_date")


def _frame(n: int):
    return by_day().rowsBetween(-(n - 1), Window.currentRow)


def _running():
    return by_day().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def trailing_sum(c: str, n: int) -> Column:
    """Sum of the non-null values of ``c`` over the row and the n-1 before it.

    A running total minus its value n rows back: one ordered pass per code
    instead of re-aggregating every frame.  Adding 0.0 never changes a
    running total, so windows of zeros sum to exactly 0.
    """
    total = F.sum(F.coalesce(F.col(c), F.lit(0.0))).over(_running())
    return total - F.coalesce(F.lag(total, n).over(by_day()), F.lit(0.0))


def trailing_count(c: str, n: int) -> Column:
    """Number of non-null values of ``c`` over the row and the n-1 before it."""
    total = F.count(F.col(c)).over(_running())
    return total - F.coalesce(F.lag(total, n).over(by_day()), F.lit(0))


def rolling_mean(c: str, n: int) -> Column:
    return F.when(trailing_count(c, n) == n, trailing_sum(c, n) / F.lit(float(n)))


def rolling_std(c: str, n: int) -> Column:
    """Sample standard deviation over a full window (Spark's stable central-moment aggregate)."""
    f = _frame(n)
    return F.when(trailing_count(c, n) == n, F.stddev_samp(c).over(f))


def pct_change(c: str, n: int) -> Column:
    before = F.lag(c, n).over(by_day())
    return F.when(before != 0, F.try_divide(F.col(c), before) - F.lit(1.0))


def _price(quotes: DataFrame, price: str) -> DataFrame:
    """Prices by code and day; those that aren't finite count as missing, or running totals would never recover."""
    finite = F.abs(F.col(price)) < float("inf")
    return quotes.select("code", "trade_date", F.when(finite, F.col(price)).alias("adj_close"))


def moving_averages(quotes: DataFrame, windows=(5, 25, 75), price: str = "adj_close") -> DataFrame:
    p = _price(quotes, price)
    return p.select("code", "trade_date", "adj_close",
                    *[rolling_mean("adj_close", n).alias(f"ma{n}") for n in windows])


def price_changes(quotes: DataFrame, periods=(1, 5, 25), price: str = "adj_close") -> DataFrame:
    p = _price(quotes, price)
    return p.select("code", "trade_date", *[pct_change("adj_close", n).alias(f"chg{n}") for n in periods])


def volatility(quotes: DataFrame, window: int = 20, price: str = "adj_close") -> DataFrame:
    """Sample standard deviation of the price itself (not of returns)."""
    p = _price(quotes, price)
    return p.select("code", "trade_date", rolling_std("adj_close", window).alias(f"vol{window}"))


def _with_moves(p: DataFrame) -> DataFrame:
    d = F.col("adj_close") - F.lag("adj_close").over(by_day())
    return (p.withColumn("_d", d)
            .withColumn("_gain", F.when(F.col("_d") > 0, F.col("_d")).when(F.col("_d").isNotNull(), F.lit(0.0)))
            .withColumn("_loss", F.when(F.col("_d") < 0, -F.col("_d")).when(F.col("_d").isNotNull(), F.lit(0.0))))


def rsi_column(window: int = 14) -> Column:
    """100 * G / (G + L) with simple means of gains and losses; null when flat."""
    g, l = trailing_sum("_gain", window), trailing_sum("_loss", window)
    full = trailing_count("_d", window) == window
    return F.when(full & ((g + l) != 0), F.lit(100.0) * g / (g + l))


def rsi(quotes: DataFrame, window: int = 14, price: str = "adj_close") -> DataFrame:
    p = _with_moves(_price(quotes, price))
    return p.select("code", "trade_date", rsi_column(window).alias(f"rsi{window}"))


def bollinger_bands(quotes: DataFrame, window: int = 25, num_std: float = 2.0,
                    price: str = "adj_close") -> DataFrame:
    p = _price(quotes, price)
    mid, sd = rolling_mean("adj_close", window), rolling_std("adj_close", window)
    return p.select("code", "trade_date", mid.alias("middle"),
                    (mid + F.lit(num_std) * sd).alias("upper"),
                    (mid - F.lit(num_std) * sd).alias("lower"))


def technical_indicators(quotes: DataFrame, price: str = "adj_close") -> DataFrame:
    """All indicators per code and trading day in one pass."""
    p = _with_moves(_price(quotes, price))
    mid, sd = rolling_mean("adj_close", 25), rolling_std("adj_close", 25)
    return p.select(
        "code", "trade_date", "adj_close",
        rolling_mean("adj_close", 5).alias("ma5"),
        rolling_mean("adj_close", 25).alias("ma25"),
        rolling_mean("adj_close", 75).alias("ma75"),
        pct_change("adj_close", 1).alias("chg1"),
        pct_change("adj_close", 5).alias("chg5"),
        pct_change("adj_close", 25).alias("chg25"),
        rolling_std("adj_close", 20).alias("vol20"),
        rsi_column(14).alias("rsi14"),
        (mid + F.lit(2.0) * sd).alias("bb_upper"),
        (mid - F.lit(2.0) * sd).alias("bb_lower"),
    )


def sector_momentum(indicators: DataFrame, listed: DataFrame, column: str = "chg25") -> DataFrame:
    """sector, trade_date, companies, mean_change: mean price change of a sector's listed companies.

    ``indicators`` holds code, trade_date and ``column``; codes missing from
    the company table drop out, null changes are ignored.  The company table
    has one row per listed company, so adaptive execution broadcasts it when
    its measured size allows.
    """
    sectors = listed.select("code", F.col("sector17_name").alias("sector"))
    joined = indicators.select("code", "trade_date", F.col(column).alias("_chg")).join(sectors, "code")
    return (joined.where(F.col("_chg").isNotNull()).groupBy("sector", "trade_date")
            .agg(F.count(F.lit(1)).alias("companies"), F.avg("_chg").alias("mean_change")))
