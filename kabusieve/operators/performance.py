"""Share prices beside filings: valuation, reactions to results, and returns of a selection.

Filings and bars of a company are laid out on one time line, so each finds its
neighbours of the other kind in one window per company instead of a join over
date ranges.  The line holds at most one bar per trading day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kabusieve.functions.numeric import growth, number_or_zero
from kabusieve.operators.filings import filter_annual, filter_quarterly
from kabusieve.operators.screens import TIER_ALL, TIER_EPS_ONLY, screen_at

#: Code under which the quote tables hold the market index.
BENCHMARK = "9990000"


def valuation_history(quotes: DataFrame, statements: DataFrame) -> DataFrame:
    """Price-earnings ratio per bar with a close, from the annual report that was public before that day.

    Among several reports the latest period counts, then the newest disclosure.
    Earnings per share follow the splits since the disclosure, as the close does.
    Without a report ``period_end``, ``eps`` and ``per`` are null; without
    positive earnings ``per`` is.
    """
    report = F.struct("period_end", "disclosure_no", number_or_zero("eps").alias("eps"))
    reports = filter_annual(statements).select("code", F.col("disclosed_date").alias("trade_date"), report.alias("_new"))
    bars = quotes.select("code", "trade_date", "close", "adjustment_factor", F.lit(True).alias("_bar"))
    # On a shared day the bar comes first: a report counts from the next day on.
    so_far = Window.partitionBy("code").orderBy("trade_date", F.col("_new").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    line = bars.unionByName(reports, allowMissingColumns=True).withColumn("_report", F.max("_new").over(so_far))
    # A report that was replaced never returns, so its bars are those since its disclosure.
    in_force = Window.partitionBy("code", "_report.disclosure_no").orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    splits = F.coalesce(F.product("adjustment_factor").over(in_force), F.lit(1.0))
    valued = line.where("_bar").withColumn("eps", F.col("_report.eps") * splits).where(F.col("close").isNotNull())
    return valued.select("code", "trade_date", "close", "_report.period_end", "eps",
                         F.when(F.col("eps") > 0, F.col("close") / F.col("eps")).alias("per"))


def _priced(quotes: DataFrame) -> DataFrame:
    return quotes.where(F.col("adj_close").isNotNull()).select("code", "trade_date", "adj_close")


def earnings_reactions(quotes: DataFrame, statements: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Price change from the last priced day before each disclosure to the first one after it.

    The disclosure day itself doesn't count, as results may come before or after
    the close.  ``excess`` is the change beyond the benchmark's on the same days.
    """
    copied = ["disclosure_no", "disclosed_date", "period_type", "period_end"]
    filings = filter_quarterly(statements).select("code", *copied).dropDuplicates(["disclosure_no"])
    prices = _priced(quotes)
    line = prices.select("code", F.unix_date("trade_date").alias("_day"), F.struct("trade_date", "adj_close").alias("_bar")).unionByName(
        filings.select("code", F.unix_date("disclosed_date").alias("_day"), F.struct(*copied).alias("_filing")),
        allowMissingColumns=True)
    by_code = Window.partitionBy("code")
    days_before = by_code.orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    # Counted backwards, so that the frame grows with the rows instead of being read anew for each.
    days_after = by_code.orderBy(F.desc("_day")).rangeBetween(Window.unboundedPreceding, -1)
    moved = line.withColumns({"_before": F.max("_bar").over(days_before), "_after": F.min("_bar").over(days_after)}).where(
        F.col("_filing").isNotNull() & F.col("_before").isNotNull() & F.col("_after").isNotNull()).select(
        "code", "_filing.*", F.col("_before.trade_date").alias("date_before"), F.col("_after.trade_date").alias("date_after"),
        growth(F.col("_after.adj_close"), F.col("_before.adj_close")).alias("price_change"))
    index = prices.where(F.col("code") == benchmark)
    for side in ("before", "after"):
        moved = moved.join(index.select(F.col("trade_date").alias(f"date_{side}"), F.col("adj_close").alias(f"_index_{side}")),
                           f"date_{side}", "left")
    return moved.withColumn("benchmark_change", growth("_index_after", "_index_before")).select(
        "disclosure_no", "code", "disclosed_date", "period_type", "period_end", "date_before", "date_after", "price_change",
        "benchmark_change", (F.col("price_change") - F.col("benchmark_change")).alias("excess"))


def monthly_changes(quotes: DataFrame) -> DataFrame:
    """code, month (its first day), change: from the last price before the month to the last one in it."""
    last = _priced(quotes).groupBy("code", F.trunc("trade_date", "month").alias("month")).agg(
        F.max(F.struct("trade_date", "adj_close")).alias("_bar"))
    price = F.col("_bar.adj_close")
    change = growth(price, F.lag(price).over(Window.partitionBy("code").orderBy("month")))
    return last.select("code", "month", change.alias("change")).where(F.col("change").isNotNull())


def month_end_screens(statements: DataFrame, first: Column, last: Column) -> DataFrame:
    """code, month, tier: the growth screen at the end of each month from ``first`` to ``last``.

    Both are first days of months.  A company is screened once per month in
    which it disclosed something; the result holds until the next such month.
    """
    filed = F.greatest(F.trunc("disclosed_date", "month"), first)
    known = statements.where(F.col("disclosed_date") <= F.last_day(last))
    months = known.select("code", filed.alias("month")).distinct().withColumn("as_of", F.last_day("month"))
    following = F.lead("month").over(Window.partitionBy("code").orderBy("month"))
    months = months.withColumn("_until", F.coalesce(F.add_months(following, -1), last))
    return screen_at(known, months.select("code", "as_of")).join(months, ["code", "as_of"]).select(
        "code", F.explode(F.sequence("month", "_until", F.expr("INTERVAL 1 MONTH"))).alias("month"), "tier")


def screen_backtest(quotes: DataFrame, statements: DataFrame, first, last, benchmark: str = BENCHMARK) -> DataFrame:
    """Value of buying the growth screen's selection at each month end and holding it for a month.

    One row per month end from that of ``first`` to that of ``last`` (first days
    of months) and tier, also when nothing was selected.  Companies without a
    price before and during the holding month, or with one of 0, aren't held.
    """
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")
    changes = monthly_changes(quotes).withColumn("month", F.add_months("month", -1))
    results = month_end_screens(statements, first, last).join(changes, ["code", "month"], "left").groupBy("month", "tier").agg(
        F.count(F.lit(1)).alias("selected"), F.count("change").alias("held"), F.avg("change").alias("portfolio_return"))
    index = changes.where(F.col("code") == benchmark).select("month", F.col("change").alias("benchmark_return"))
    calendar = statements.sparkSession.range(1).select(
        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month")).withColumn(
        "tier", F.explode(F.array(F.lit(TIER_ALL), F.lit(TIER_EPS_ONLY))))
    rows = calendar.join(results, ["month", "tier"], "left").join(index, "month", "left")
    so_far = Window.partitionBy("tier").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def value(change: str) -> Column:
        return F.product(1 + F.coalesce(change, F.lit(0.0))).over(so_far)
    return rows.select(
        F.last_day("month").alias("hold_start"), F.last_day(F.add_months("month", 1)).alias("hold_end"), "tier",
        F.coalesce("selected", F.lit(0)).cast("long").alias("selected"), F.coalesce("held", F.lit(0)).cast("long").alias("held"),
        "portfolio_return", "benchmark_return", value("portfolio_return").alias("portfolio_value"),
        value("benchmark_return").alias("benchmark_value"))
