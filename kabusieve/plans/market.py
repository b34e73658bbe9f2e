"""Jobs over landed quote fetches: the quote store, its maintenance and indicators."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kabusieve.functions import calendar as cal
from kabusieve.operators import drawdowns as falls
from kabusieve.operators import indicators as ind
from kabusieve.operators import outliers
from kabusieve.operators import quotes as qt
from kabusieve.schemas import BAR_COLUMNS
from kabusieve.sinks import tables
from kabusieve.sinks.versions import QuoteVersions
from kabusieve.sources.responses import fetched_bars
from kabusieve.tables import read_table
from kabusieve.workspace import run_folder

# Run date of the freshness check and incremental load jobs.
RUN_DATE = dt.date(2025, 12, 30)
# Calendar range reported by the business-day jobs.
CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)


def _fetches(spark, data_dir):
    return read_table(spark, data_dir, "quote_fetches")


def _store(spark, data_dir, columns=BAR_COLUMNS):
    return qt.build_quote_store(_fetches(spark, data_dir), columns)


def build_quote_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quote store (month folders, ordered by trade_date then code) and return it."""
    path = f"{run_folder(spark, 'quote_store')}/quotes"
    tables.write_quote_store(_store(spark, data_dir), path)
    return tables.read_quote_store(spark, path)


def dedupe_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    stored, incoming = qt.split_fetches(_fetches(spark, data_dir))
    return qt.dedupe_quotes(stored, incoming)


def last_date_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return qt.last_date_per_code(_fetches(spark, data_dir))


def rows_after_last_date(spark: SparkSession, data_dir: str) -> DataFrame:
    stored, incoming = qt.split_fetches(_fetches(spark, data_dir))
    return qt.rows_after_last_date(stored, incoming)


def freshness_check(spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    holidays = read_table(spark, data_dir, "holidays")
    last = _fetches(spark, data_dir).groupBy("code").agg(F.max("trade_date").alias("last_date"))
    return qt.freshness(last, cal.latest_business_day(spark, holidays, run_date))


def incremental_load(spark: SparkSession, store_path: str, incoming: DataFrame, holidays: DataFrame,
                     run_date: dt.date) -> DataFrame:
    """Append to the store at ``store_path`` the incoming bars after each code's last day.

    Nothing is appended when the store already reaches the latest business
    day of ``run_date``.  The load is written as its own partition named by
    the run date, so a rerun or a restart replaces it instead of appending
    twice; bars the store already holds are excluded by the per-code cut.
    """
    store = spark.read.parquet(store_path)
    load_id = run_date.isoformat()
    earlier = store.where(F.col("load") != load_id) if "load" in store.columns else store
    earlier = earlier.drop("month", "load")
    new = qt.incremental_rows(earlier, incoming,
                              cal.latest_business_day(spark, holidays, run_date))
    tables.append_load(new, store_path, load_id)
    return (spark.read.parquet(store_path).where(F.col("load") == load_id)
            .select("code", "trade_date", *BAR_COLUMNS))


def incremental_quote_load(spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Stored side: fetches before the cut-off instant; incoming: the rest."""
    stored, incoming = qt.split_fetches(_fetches(spark, data_dir))
    path = f"{run_folder(spark, 'incremental_quotes')}/quotes"
    tables.append_load(qt.build_quote_store(stored), path, "initial")
    return incremental_load(spark, path, incoming, read_table(spark, data_dir, "holidays"), run_date)


def validate_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return qt.validate_quotes(_fetches(spark, data_dir))


def refetch_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    return qt.refetch_differences(_fetches(spark, data_dir))


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    fetches = _fetches(spark, data_dir)
    holidays = read_table(spark, data_dir, "holidays")
    # The business calendar spans the stored trading days (a bounded list of dates).
    span = fetches.agg(F.min("trade_date").alias("a"), F.max("trade_date").alias("b"))
    days = span.select(F.explode(F.sequence("a", "b")).alias("calendar_date"))
    business = cal.mark_business_days(days, holidays).where("business").select("calendar_date")
    return qt.missing_trading_days(fetches, business)


def distinct_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return qt.distinct_codes(read_table(spark, data_dir, "statements"), _fetches(spark, data_dir))


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["code", "trade_date", "close", "volume"]
    fetched = _fetches(spark, data_dir).select(F.lit("fetches").alias("source"), *cols)
    landed = fetched_bars(read_table(spark, data_dir, "api_responses")).select(
        F.lit("responses").alias("source"), *cols)
    return qt.union_bars([fetched, landed])


def ordered_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quote store (trade_date, code order) and the metric series (code,
    period_end order); return the store's row positions."""
    from kabusieve.operators.series import SERIES_COLUMNS, MetricSeries
    from kabusieve.sinks.snapshots import write_series
    folder = run_folder(spark, "ordered_output")
    store = _store(spark, data_dir)
    tables.write_quote_store(store, f"{folder}/quotes")
    metrics = MetricSeries(read_table(spark, data_dir, "statements")).kept(
        lambda df: tables.stage(spark, df, f"{folder}/growth"))
    write_series({name: metrics.get(name) for name in SERIES_COLUMNS}, f"{folder}/series")
    return qt.quote_order(tables.read_quote_store(spark, f"{folder}/quotes"))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.moving_averages(_store(spark, data_dir, ["adj_close"]))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.price_changes(_store(spark, data_dir, ["adj_close"]))


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.volatility(_store(spark, data_dir, ["adj_close"]))


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.rsi(_store(spark, data_dir, ["adj_close"]))


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.bollinger_bands(_store(spark, data_dir, ["adj_close"]))


def technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.technical_indicators(_store(spark, data_dir, ["adj_close"]))


def is_business_day(spark: SparkSession, data_dir: str) -> DataFrame:
    holidays = read_table(spark, data_dir, "holidays")
    return cal.business_calendar(spark, holidays, CALENDAR_START, CALENDAR_END)


def latest_business_day(spark: SparkSession, data_dir: str) -> DataFrame:
    holidays = read_table(spark, data_dir, "holidays")
    return cal.latest_business_days(spark, holidays, CALENDAR_START, CALENDAR_END)


def sector_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 25-day price change per sector and trading day over listed companies."""
    return ind.sector_momentum(ind.price_changes(_store(spark, data_dir, ["adj_close"])), read_table(spark, data_dir, "listed"))


def split_adjustment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars stored from their first fetch whose adjusted close misses later splits."""
    bars = qt.first_stored_bars(_fetches(spark, data_dir), ["close", "adj_close", "adjustment_factor"])
    return qt.split_mismatches(bars)


def repair_split_history(spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Build a store that never revises its bars, then bring its adjusted columns onto one basis.

    The repaired bars become a new version of the store, so a repair that breaks off leaves
    the store as it was.
    """
    store = QuoteVersions(spark, f"{run_folder(spark, 'split_repair')}/quotes")
    store.replace(qt.first_stored_bars(_fetches(spark, data_dir)).drop("fetch_id"), run_date)
    store.replace(qt.repair_splits(store.read()), run_date)
    return store.read()


def quote_store_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fetches day by day into a store with versions, and list what each load changed."""
    store = QuoteVersions(spark, f"{run_folder(spark, 'quote_versions')}/quotes")
    store.load(_fetches(spark, data_dir))
    return store.versions().select("version", "load_date", "bars", "added", "revised", "last_trade_date")


def drawdown_recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Falls of share prices by 20% or more from their high, and when they were made good."""
    return falls.drawdown_recoveries(_store(spark, data_dir, ["adj_close"]))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored prices to review before indicators use them, such as those with wrong digits."""
    return outliers.price_outliers(_store(spark, data_dir, ["adj_close"]))
