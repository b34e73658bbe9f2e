"""Declared schemas of the stored tables.

Codes are always text: a security code such as ``0130`` must never be read as
a number.  Numeric fields of filings are stored as text exactly as the
market-data service returned them and are converted on use.
"""

from pyspark.sql import types as T

STATEMENT_NUMERIC_COLUMNS = [
    "net_sales", "operating_profit", "profit", "eps", "total_assets", "equity",
]

STATEMENTS = T.StructType([
    T.StructField("disclosure_no", T.LongType()),
    T.StructField("disclosed_date", T.DateType()),
    T.StructField("disclosed_time", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("doc_type", T.StringType()),
    T.StructField("period_type", T.StringType()),
    T.StructField("period_start", T.DateType()),
    T.StructField("period_end", T.DateType()),
    T.StructField("fiscal_year_start", T.DateType()),
    T.StructField("fiscal_year_end", T.DateType()),
] + [T.StructField(c, T.StringType()) for c in STATEMENT_NUMERIC_COLUMNS])

LISTED = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("company_name_en", T.StringType()),
    T.StructField("sector17_code", T.StringType()),
    T.StructField("sector17_name", T.StringType()),
    T.StructField("market_code", T.StringType()),
    T.StructField("market_name", T.StringType()),
    T.StructField("info_date", T.DateType()),
])

# The twelve values of one daily bar, in stored order.
BAR_COLUMNS = [
    "open", "high", "low", "close", "volume", "turnover_value",
    "adjustment_factor", "adj_open", "adj_high", "adj_low", "adj_close",
    "adj_volume",
]

# The ten price and volume columns of a quote text file.
PRICE_VOLUME_COLUMNS = [
    "open", "high", "low", "close", "volume",
    "adj_open", "adj_high", "adj_low", "adj_close", "adj_volume",
]

QUOTE_FETCHES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("code", T.StringType()),
    T.StructField("trade_date", T.DateType()),
] + [T.StructField(c, T.DoubleType()) for c in BAR_COLUMNS])

QUOTES = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("trade_date", T.DateType()),
] + [T.StructField(c, T.DoubleType()) for c in BAR_COLUMNS])

QUOTE_TEXT = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("trade_date", T.StringType()),
] + [T.StructField(c, T.DoubleType()) for c in PRICE_VOLUME_COLUMNS])

HOLIDAYS = T.StructType([
    T.StructField("holiday_date", T.DateType()),
    T.StructField("name", T.StringType()),
])

SCREEN_HISTORY = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("code", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("tier", T.StringType()),
])

API_RESPONSES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


def all_text(schema: T.StructType) -> T.StructType:
    """The same column names with every field read as text."""
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
