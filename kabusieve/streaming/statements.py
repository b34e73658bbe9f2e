"""Latest revision of each consolidated period report, kept from a stream of filings.

Each micro-batch is reduced to its newest filing per (code, period_end), and
those are stored unless an earlier batch stored a newer one, so arrival order
does not matter: a late older revision never replaces a newer one.  The table
itself is the only state: a batch reads its keys and disclosure numbers, and
nothing stays in memory between batches.

Every batch writes its filings as a partition named by the batch id with
overwrite, and compares them with earlier batches only, so a batch replayed
after a failure or restart rewrites exactly the same rows.  The table's current
view takes, per key, the newest filing of all batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kabusieve.operators.filings import PERIOD_DOC_MARKER
from kabusieve.schemas import STATEMENTS
from kabusieve.streaming.landing import read_landed

COLUMNS = [f.name for f in STATEMENTS]


def latest_revisions(filings: DataFrame) -> DataFrame:
    """The newest consolidated domestic filing per code and period end."""
    rest = [c for c in COLUMNS if c != "disclosure_no"]
    counted = filings.where(F.col("doc_type").contains(PERIOD_DOC_MARKER)
                            & F.col("disclosure_no").isNotNull())
    best = counted.groupBy("code", "period_end").agg(
        F.max(F.struct("disclosure_no", *[F.col(c).alias(c) for c in rest])).alias("_r"))
    return best.select(*[F.col(f"_r.{c}").alias(c) for c in COLUMNS])


def _stored(spark: SparkSession, table: str) -> DataFrame:
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STATEMENTS)
    return spark.read.schema(f"{cols}, batch_id long").parquet(table)


def _upsert(batch: DataFrame, batch_id: int, table: str) -> None:
    newest = latest_revisions(batch)
    if batch_id > 0:
        stored = _stored(batch.sparkSession, table).where(F.col("batch_id") < batch_id).select(
            F.col("code").alias("_code"), F.col("period_end").alias("_end"), F.col("disclosure_no").alias("_no"))
        newest = newest.join(stored, F.col("code").eqNullSafe(F.col("_code")) & F.col("period_end").eqNullSafe(F.col("_end"))
                             & (F.col("_no") > F.col("disclosure_no")), "left_anti")
    newest.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={batch_id}")


def start_latest_revisions(spark: SparkSession, landing: str, table: str, checkpoint: str,
                           files_per_batch: int | None = None) -> StreamingQuery:
    stream = read_landed(spark, STATEMENTS, landing, files_per_batch)
    return (stream.writeStream
            .foreachBatch(lambda df, batch_id: _upsert(df, batch_id, table))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """Current view: the newest filing stored per (code, period_end)."""
    return latest_revisions(_stored(spark, table))
