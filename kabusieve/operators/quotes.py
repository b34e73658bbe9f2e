"""Daily quote store maintenance and quote-quality checks.

The market-data service returns a code's whole history on every fetch, and
the benchmark code is refetched on every run, so one code can hold a large
share of all fetched rows.  Every reduction here is keyed by
``(code, trade_date)`` (which spreads a hot code over its trading days) and
is written as a ``max(struct(...))`` aggregate that Spark combines map-side
before the shuffle.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kabusieve.functions.calendar import is_weekday
from kabusieve.functions.numeric import ratio
from kabusieve.schemas import BAR_COLUMNS

# Fetches before this instant form the stored side of a split, the rest are incoming.
DEFAULT_CUTOFF = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)

# Codes that share this many first letters are ranked together.
BLOCK_LETTERS = 4


def _latest_by(df: DataFrame, keys: list, order: list, payload: list) -> DataFrame:
    best = df.groupBy(*keys).agg(
        F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(c) for c in payload])).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in payload])


def build_quote_store(fetches: DataFrame, columns=BAR_COLUMNS) -> DataFrame:
    """One bar per (code, trade_date): the latest fetch wins, then the larger fetch_id.

    Only ``columns`` of the bars are read and shuffled.
    """
    ordered = fetches.select("code", "trade_date", F.col("fetched_at").alias("_at"),
                             F.col("fetch_id").alias("_id"), *columns)
    return _latest_by(ordered, ["code", "trade_date"], ["_at", "_id"], list(columns))


def first_stored_bars(fetches: DataFrame, columns=BAR_COLUMNS) -> DataFrame:
    """The bar of each code and day as a store that never revises keeps it.

    It comes from the earliest fetch, then the smallest fetch_id, which is kept.
    """
    fields = ["fetch_id", *columns]
    first = fetches.groupBy("code", "trade_date").agg(F.min(F.struct("fetched_at", *fields)).alias("_r"))
    return first.select("code", "trade_date", *[F.col(f"_r.{c}") for c in fields])


def later_splits() -> Column:
    """Product of the adjustment factors of the code's later bars, 1 for the last one."""
    later = Window.partitionBy("code").orderBy(F.desc("trade_date")).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.product("adjustment_factor").over(later), F.lit(1.0))


def repair_splits(bars: DataFrame) -> DataFrame:
    """Bars with their adjusted columns computed anew from the raw ones and the splits that followed.

    Everything is derived from raw columns, so repairing again changes nothing.
    """
    factored = bars.withColumn("_factor", later_splits())
    prices = {f"adj_{c}": F.col(c) * F.col("_factor") for c in ("open", "high", "low", "close")}
    return factored.withColumns({**prices, "adj_volume": ratio("volume", "_factor")}).select(
        "code", "trade_date", *BAR_COLUMNS)


def split_mismatches(bars: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Bars whose ``adj_close`` isn't the close times the adjustment factors of the code's later days.

    Bars without a close or adjusted close are not judged.
    """
    checked = bars.withColumn("cumulative_factor", later_splits()).withColumn(
        "expected_adj_close", F.col("close") * F.col("cumulative_factor"))
    return checked.where(F.abs(F.col("adj_close") - F.col("expected_adj_close")) > tolerance).drop("adjustment_factor")


def split_fetches(fetches: DataFrame, cutoff=DEFAULT_CUTOFF):
    """(stored, incoming): fetches before ``cutoff`` and at or after it."""
    at = F.lit(cutoff)
    return fetches.where(F.col("fetched_at") < at), fetches.where(F.col("fetched_at") >= at)


def dedupe_quotes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two sides into one bar per code and day; stored bars take precedence.

    Within a side the latest fetch wins, then the larger fetch_id.  A single
    aggregate over the union ranks the sides first, so the merge is one shuffle.
    """
    def side(df, rank, name):
        return df.select("code", "trade_date", F.lit(rank).alias("_side"),
                         F.col("fetched_at").alias("_at"), F.col("fetch_id").alias("_id"),
                         *BAR_COLUMNS, F.lit(name).alias("source"))
    both = side(stored, 1, "stored").unionByName(side(incoming, 0, "incoming"))
    return _latest_by(both, ["code", "trade_date"], ["_side", "_at", "_id"], BAR_COLUMNS + ["source"])


def last_date_per_code(quotes: DataFrame) -> DataFrame:
    """code, last_date, bars: latest trading day and number of distinct trading days."""
    days = quotes.select("code", "trade_date").distinct()
    return days.groupBy("code").agg(F.max("trade_date").alias("last_date"),
                                    F.count("trade_date").alias("bars"))


def rows_after_last_date(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming rows dated strictly after their code's last stored trading day.

    The last-day table has one row per stored code; adaptive execution
    broadcasts it when its measured size is small and otherwise falls back to
    a sort-merge join with skew splitting of hot codes.
    """
    last = stored.groupBy("code").agg(F.max("trade_date").alias("_last"))
    joined = incoming.join(last, (incoming["code"] == last["code"])
                           & (incoming["trade_date"] > last["_last"]), "left_semi")
    return joined.select(*incoming.columns)


def freshness(last_dates: DataFrame, latest_business: Column) -> DataFrame:
    """Per code and for the whole table: does the last date reach the latest business day?

    ``last_dates`` holds code, last_date.  The whole-table row has a null code.
    """
    overall = last_dates.agg(F.max("last_date").alias("last_date")).select(
        F.lit(None).cast("string").alias("code"), "last_date")
    rows = last_dates.select("code", "last_date").unionByName(overall)
    return rows.select("code", "last_date", latest_business.alias("latest_business_day"),
                       (F.col("last_date") >= latest_business).alias("fresh"))


def incremental_rows(stored_store: DataFrame, incoming: DataFrame,
                     latest_business: Column) -> DataFrame:
    """Bars to append: incoming bars after each stored code's last day, none if fresh.

    ``incoming`` are fetched bars; only those dated late enough are reduced to
    one per day.  Codes that are only incoming are ignored; old bars are never
    revised.
    """
    stored_max = stored_store.select(F.max("trade_date")).scalar()
    new = build_quote_store(rows_after_last_date(stored_store, incoming))
    return new.where(F.coalesce(stored_max < latest_business, F.lit(True)))


# Checks applied to landed bars, in priority order: the first broken rule is reported.
def _rule() -> Column:
    o, h, l, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))
    missing = (o.isNull() | h.isNull() | l.isNull() | c.isNull()) & (v > 0)
    out_of_range = (l > h) | (o < l) | (o > h) | (c < l) | (c > h)
    negative = F.lit(False)
    for x in ("open", "high", "low", "close", "volume", "adj_open", "adj_high",
              "adj_low", "adj_close", "adj_volume"):
        negative = negative | F.coalesce(F.col(x) < 0, F.lit(False))
    return (F.when(F.coalesce(missing, F.lit(False)), "missing_price")
            .when(F.coalesce(out_of_range, F.lit(False)), "range")
            .when(negative, "negative")
            .when(~is_weekday(F.col("trade_date")), "weekend"))


def validate_quotes(fetches: DataFrame) -> DataFrame:
    """fetch_id, code, trade_date, rule for each distinct landed bar breaking a rule."""
    flagged = fetches.select("fetch_id", "code", "trade_date", _rule().alias("rule"))
    return flagged.where(F.col("rule").isNotNull()).dropDuplicates(["fetch_id", "trade_date"])


def refetch_differences(fetches: DataFrame) -> DataFrame:
    """(code, trade_date) pairs seen with more than one distinct bar across fetches.

    Distinct bar versions are found by grouping on the bar values, which
    Spark pre-aggregates map-side; a second aggregate counts them per day.
    """
    versions = (fetches.select("code", "trade_date", *BAR_COLUMNS).distinct()
                .groupBy("code", "trade_date").agg(
                    F.count(F.lit(1)).alias("versions"),
                    (F.min("volume") != F.max("volume")).alias("volume_changed"),
                    (F.min("adj_close") != F.max("adj_close")).alias("adjusted_changed")))
    return versions.where(F.col("versions") > 1).select(
        "code", "trade_date", "versions",
        F.coalesce("volume_changed", F.lit(False)).alias("volume_changed"),
        F.coalesce("adjusted_changed", F.lit(False)).alias("adjusted_changed"))


def missing_trading_days(quotes: DataFrame, business_days: DataFrame) -> DataFrame:
    """code, missing_date: business days without a bar strictly inside each code's span.

    Works on the gaps between consecutive stored days, so the generated
    candidates grow with the gaps, not with codes times calendar length.
    ``business_days`` holds one column ``calendar_date`` of business days.
    """
    days = quotes.select("code", "trade_date").distinct()
    w = Window.partitionBy("code").orderBy("trade_date")
    gaps = (days.withColumn("_prev", F.lag("trade_date").over(w))
            .where(F.datediff("trade_date", "_prev") > 1))
    candidates = gaps.select(
        "code", F.explode(F.sequence(F.date_add("_prev", 1), F.date_sub("trade_date", 1))).alias("missing_date"))
    business = business_days.select(F.col("calendar_date").alias("missing_date"))
    return candidates.join(business, "missing_date", "left_semi").select("code", "missing_date")


def distinct_codes(statements: DataFrame, quotes: DataFrame) -> DataFrame:
    """code, in_statements, in_quotes over the union of both code sets."""
    s = statements.select("code").distinct().select("code", F.lit(1).alias("_s"), F.lit(0).alias("_q"))
    q = quotes.select("code").distinct().select("code", F.lit(0).alias("_s"), F.lit(1).alias("_q"))
    return (s.unionByName(q).where(F.col("code").isNotNull()).groupBy("code")
            .agg((F.max("_s") == 1).alias("in_statements"), (F.max("_q") == 1).alias("in_quotes")))


def quote_order(quotes: DataFrame) -> DataFrame:
    """pos, code, trade_date in the store's row order: trade_date, then code.

    The position is the number of bars before the bar's block plus its rank in
    the block, where a block holds one day's codes with the same beginning.
    Both parts come from the data, so positions do not depend on partitioning
    or task retries, and more companies make more blocks instead of larger
    ones.  Running totals are taken over days, and over the blocks of each day.
    """
    before = (Window.unboundedPreceding, -1)
    bars = quotes.select("code", "trade_date", F.coalesce(F.left("code", F.lit(BLOCK_LETTERS)), F.lit("")).alias("_block"))
    blocks = bars.groupBy("trade_date", "_block").agg(F.count(F.lit(1)).alias("_n"))
    in_day = F.sum("_n").over(Window.partitionBy("trade_date").orderBy("_block").rowsBetween(*before))
    days = blocks.groupBy("trade_date").agg(F.sum("_n").alias("_day")).select("trade_date", F.sum("_day").over(
        Window.orderBy("trade_date").rowsBetween(*before)).alias("_earlier"))
    offsets = blocks.select("trade_date", "_block", in_day.alias("_in_day")).join(days, "trade_date").select(
        "trade_date", "_block", (F.coalesce("_in_day", F.lit(0)) + F.coalesce("_earlier", F.lit(0))).alias("_offset"))
    rank = F.row_number().over(Window.partitionBy("trade_date", "_block").orderBy("code"))
    return (bars.withColumn("_rank", rank).join(offsets, ["trade_date", "_block"])
            .select((F.col("_offset") + F.col("_rank")).cast("long").alias("pos"), "code", "trade_date"))


def union_bars(parts: list) -> DataFrame:
    """Append bar tables by column name, keeping every row."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
