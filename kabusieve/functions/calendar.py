"""Exchange calendar: business days and the latest business day.

A business day is Monday to Friday and not an exchange closure; the closure
list is an input table, so the calendar covers whatever years it lists.  The
holiday table has at most one row per calendar day, so restricted to a date
range it is bounded by the number of days in that range; Spark's adaptive
execution broadcasts it when its measured size allows.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# How far back the latest-business-day search looks: the day and 29 before it.
LOOKBACK_DAYS = 30


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def calendar_days(spark: SparkSession, start, end, name: str = "calendar_date") -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive, spread over tasks."""
    first, last = _as_date(start), _as_date(end)
    n = (last - first).days + 1
    return spark.range(0, max(n, 0)).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias(name)
    )


def is_weekday(c: Column) -> Column:
    # dayofweek: 1 = Sunday ... 7 = Saturday
    return ~F.dayofweek(c).isin(1, 7)


def mark_business_days(days: DataFrame, holidays: DataFrame, date_col: str = "calendar_date") -> DataFrame:
    """Add ``business``: weekday and not a holiday (weekends never count)."""
    closures = (holidays.select(F.col("holiday_date").alias("_closed"))
                .where(F.col("_closed").isNotNull()).distinct())
    joined = days.join(closures, days[date_col] == closures["_closed"], "left")
    return joined.select(
        *[days[c] for c in days.columns],
        (is_weekday(days[date_col]) & closures["_closed"].isNull()).alias("business"),
    )


def business_calendar(spark: SparkSession, holidays: DataFrame, start, end) -> DataFrame:
    """calendar_date, business for every day of the range."""
    first, last = _as_date(start), _as_date(end)
    bounded = holidays.where(F.col("holiday_date").between(F.lit(first), F.lit(last)))
    return mark_business_days(calendar_days(spark, first, last), bounded)


def latest_business_days(spark: SparkSession, holidays: DataFrame, start, end,
                         lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """calendar_date, latest: the latest business day among the day and the
    ``lookback - 1`` days before it, else the day itself.

    Each day fans out to its look-back window and meets the business days in
    an equi-join, so the work is partitioned by day, not run in one task.
    """
    first, last = _as_date(start), _as_date(end)
    span_start = first - dt.timedelta(days=lookback - 1)
    business = (business_calendar(spark, holidays, span_start, last)
                .where("business").select(F.col("calendar_date").alias("candidate")))
    days = calendar_days(spark, first, last)
    window = days.select(
        "calendar_date",
        F.explode(F.sequence(F.date_sub("calendar_date", lookback - 1), F.col("calendar_date"))).alias("candidate"),
    )
    best = (window.join(business, "candidate")
            .groupBy("calendar_date").agg(F.max("candidate").alias("latest")))
    return (days.join(best, "calendar_date", "left")
            .select("calendar_date", F.coalesce("latest", "calendar_date").alias("latest")))


def latest_business_day(spark: SparkSession, holidays: DataFrame, run_date,
                        lookback: int = LOOKBACK_DAYS) -> Column:
    """The latest business day of one run date as a scalar-subquery column."""
    day = _as_date(run_date)
    return latest_business_days(spark, holidays, day, day, lookback).select("latest").scalar()
