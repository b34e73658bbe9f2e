"""Append-only quote store maintained from landed fetches read as a stream.

Each arriving bar is stored only if its code has no stored bar on or after
its trade date, so corrections never revise stored rows.  The per-code
threshold (last stored day) is kept across micro-batches in a small
thresholds table, one row per code and batch, instead of rescanning the
store.  Within a batch, fetches of a code are ordered by fetch time (then
fetch id) and each fetch only adds days after everything earlier fetches
covered.

Every batch writes its bars and thresholds into partitions named by the
batch id with overwrite, and reads only thresholds of earlier batches, so a
batch replayed after a failure or restart rewrites exactly the same rows.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kabusieve.schemas import BAR_COLUMNS, QUOTE_FETCHES
from kabusieve.streaming.landing import read_landed


def _folder(store: str, part: str) -> str:
    return f"{store.rstrip('/')}/{part}"


def stored_thresholds(spark: SparkSession, store: str, before_batch: int) -> DataFrame:
    """code, last_day over batches earlier than ``before_batch``."""
    path = _folder(store, "thresholds")
    try:
        t = spark.read.schema("code string, last_day date, batch_id long").parquet(path)
    except AnalysisException:
        # No batch has stored anything yet.
        return spark.createDataFrame([], "code string, last_day date")
    return (t.where(F.col("batch_id") < before_batch)
            .groupBy("code").agg(F.max("last_day").alias("last_day")))


def new_bars(batch: DataFrame, thresholds: DataFrame, columns=BAR_COLUMNS) -> DataFrame:
    """Bars of a batch that extend their code past all earlier stored or fetched days."""
    per_fetch = batch.groupBy("code", "fetch_id", "fetched_at").agg(F.max("trade_date").alias("_fetch_last"))
    earlier = Window.partitionBy("code").orderBy("fetched_at", "fetch_id").rowsBetween(
        Window.unboundedPreceding, -1)
    covered = per_fetch.withColumn("_covered", F.max("_fetch_last").over(earlier))
    rows = (batch.join(covered.select("code", "fetch_id", "_covered"), ["code", "fetch_id"])
            .join(thresholds, "code", "left"))
    limit = F.greatest(F.col("_covered"), F.col("last_day"))
    kept = rows.where(limit.isNull() | (F.col("trade_date") > limit))
    return kept.select("code", "trade_date", *columns).dropDuplicates(["code", "trade_date"])


def append_batch(batch: DataFrame, batch_id: int, store: str) -> None:
    spark = batch.sparkSession
    bars = new_bars(batch, stored_thresholds(spark, store, batch_id))
    target = _folder(store, f"bars/batch_id={batch_id}")
    bars.write.mode("overwrite").parquet(target)
    written = spark.read.parquet(target)
    (written.groupBy("code").agg(F.max("trade_date").alias("last_day"))
     .write.mode("overwrite").parquet(_folder(store, f"thresholds/batch_id={batch_id}")))


def start_quote_append(spark: SparkSession, landing: str, store: str, checkpoint: str,
                       files_per_batch: int | None = None) -> StreamingQuery:
    """Process every landed fetch file not yet seen, then stop (``availableNow``)."""
    stream = read_landed(spark, QUOTE_FETCHES, landing, files_per_batch)
    return (stream.writeStream
            .foreachBatch(lambda df, batch_id: append_batch(df, batch_id, store))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The quote store: code, trade_date and the bar columns."""
    schema = QUOTE_FETCHES.fields[2:]
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
    return (spark.read.schema(f"{cols}, batch_id long").parquet(_folder(store, "bars"))
            .select("code", "trade_date", *BAR_COLUMNS))
