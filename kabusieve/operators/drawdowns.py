"""Falls of a share price from its high, and their recovery."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A fall counts from this share of the peak's price downward.
FALLEN_TO = 0.8


def drawdown_recoveries(store: DataFrame, fallen_to: float = FALLEN_TO) -> DataFrame:
    """One row per peak of a code's adjusted close after which the price fell to ``fallen_to`` of it or lower.

    A fall starts at the last day of a price at least as high as all before it, and ends
    with the next such price.  All days up to it share a running count of highs, so the fall's
    low and its recovery come from one aggregate per count; missing prices and those of 0 or
    less are skipped.
    """
    by_day = Window.partitionBy("code").orderBy("trade_date")
    prices = store.where("adj_close > 0").select("code", "trade_date", F.col("adj_close").alias("price"))
    earlier = F.max("price").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    highs = prices.withColumn("high", earlier.isNull() | (F.col("price") >= earlier)).withColumn(
        "fall", F.count_if("high").over(by_day))
    falls = highs.groupBy("code", "fall").agg(
        F.min(F.when(F.col("high"), F.struct("trade_date", "price"))).alias("peak"),
        F.min(F.when(~F.col("high"), F.struct("price", "trade_date"))).alias("low"))
    recovered = F.lead("peak.trade_date").over(Window.partitionBy("code").orderBy("fall"))
    return falls.withColumn("recovered_date", recovered).where(F.col("low.price") <= fallen_to * F.col("peak.price")).select(
        "code", F.col("peak.trade_date").alias("peak_date"), F.col("peak.price").alias("peak_price"),
        F.col("low.trade_date").alias("low_date"), F.col("low.price").alias("low_price"), "recovered_date",
        (F.col("low.price") / F.col("peak.price") - 1).alias("fall"))
