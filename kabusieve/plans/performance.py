"""Jobs over quotes and filings together: valuation, reactions to results and the screen's returns."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kabusieve.operators import performance as pf
from kabusieve.operators.quotes import build_quote_store
from kabusieve.tables import read_table

# Months at whose ends the backtest buys.
FIRST_MONTH = dt.date(2023, 1, 1)
LAST_MONTH = dt.date(2025, 5, 1)


def _sides(spark, data_dir, columns):
    """The quote store with only ``columns``, and the filings."""
    return build_quote_store(read_table(spark, data_dir, "quote_fetches"), columns), read_table(spark, data_dir, "statements")


def valuation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price-earnings ratio of every company on every trading day, from what was public by then."""
    return pf.valuation_history(*_sides(spark, data_dir, ["close", "adjustment_factor"]))


def earnings_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each company's share price moved around every results disclosure, beside the market."""
    return pf.earnings_reactions(*_sides(spark, data_dir, ["adj_close"]))


def screen_backtest(spark: SparkSession, data_dir: str, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH) -> DataFrame:
    """Monthly returns of the growth screen's selections, using only filings known at the time."""
    return pf.screen_backtest(*_sides(spark, data_dir, ["adj_close"]), first, last)
