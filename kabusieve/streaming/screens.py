"""Companies that enter, leave or change tier in the growth screen, from a stream of filings.

Every micro-batch adds its filings to a table and screens the companies in it
on each of their disclosure days from the earliest new one on.  Those states
are written as a partition named by the batch id, and the newest batch counts
for each company and day.  So a replayed batch leaves the same rows, a day whose
filings arrive in two batches is judged as a whole, and late filings count.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kabusieve.operators.filings import filter_quarterly
from kabusieve.operators.screens import restrict_to, screen_at
from kabusieve.schemas import STATEMENTS
from kabusieve.streaming.landing import read_landed

STATES = "code string, disclosed_date date, tier string, batch_id long"


def add_filings(batch: DataFrame, batch_id: int, store: str) -> None:
    """Store a batch's filings and the states of its companies from its days on."""
    spark, filings = batch.sparkSession, f"{store}/filings"
    batch.write.mode("overwrite").parquet(f"{filings}/batch_id={batch_id}")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STATEMENTS)
    # Filings that the screen doesn't read change no state, so their days need no screen.
    stored = filter_quarterly(spark.read.schema(f"{columns}, batch_id long").parquet(filings)).where(
        F.col("batch_id") <= batch_id)
    since = stored.where(F.col("batch_id") == batch_id).groupBy("code").agg(F.min("disclosed_date").alias("_since"))
    known = restrict_to(stored, since)
    days = known.join(since, "code").where(F.col("disclosed_date") >= F.col("_since")).select(
        "code", F.col("disclosed_date").alias("as_of")).distinct()
    states = days.join(screen_at(known.drop("batch_id"), days), ["code", "as_of"], "left")
    states.select("code", F.col("as_of").alias("disclosed_date"), "tier").write.mode("overwrite").parquet(
        f"{store}/states/batch_id={batch_id}")


def start_screen_changes(spark: SparkSession, landing: str, store: str, checkpoint: str,
                         files_per_batch: int | None = None) -> StreamingQuery:
    """Process every landed file of filings not yet seen, then stop (``availableNow``)."""
    stream = read_landed(spark, STATEMENTS, landing, files_per_batch)
    return (stream.writeStream.foreachBatch(lambda df, batch_id: add_filings(df, batch_id, store))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_changes(spark: SparkSession, store: str) -> DataFrame:
    """code, disclosed_date, previous_tier, tier for each day on which a company's state changed."""
    states = spark.read.schema(STATES).parquet(f"{store}/states").groupBy("code", "disclosed_date").agg(
        F.max_by("tier", "batch_id").alias("tier"))
    before = F.lag("tier").over(Window.partitionBy("code").orderBy("disclosed_date"))
    return states.withColumn("previous_tier", before).where(~F.col("tier").eqNullSafe(F.col("previous_tier"))).select(
        "code", "disclosed_date", "previous_tier", "tier")
