"""Parquet tables written by jobs: staged outputs and the quote store layout."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by=None, sort_within=None, mode: str = "overwrite") -> None:
    writer_df = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = writer_df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)


def stage(spark: SparkSession, df: DataFrame, path: str, **kw) -> DataFrame:
    """Write ``df`` and return the written table (cuts the lineage for later steps)."""
    write_table(df, path, **kw)
    return spark.read.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was written at ``path``."""
    try:
        spark.read.schema("any string").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def with_month(quotes: DataFrame) -> DataFrame:
    return quotes.withColumn("month", F.date_format("trade_date", "yyyy-MM"))


def write_quote_store(quotes: DataFrame, path: str) -> None:
    """Quote store layout: one folder per trade month, rows ordered by trade_date then code.

    A range shuffle on (trade_date, code) makes every written file hold one
    contiguous, ordered slice, so a reader that lists files in order reads
    the store in its row order.  The sort starts with the folder's column, as
    the writer would otherwise sort by it alone.
    """
    ordered = with_month(quotes).repartitionByRange("trade_date", "code")
    write_table(ordered, path, partition_by="month", sort_within=["month", "trade_date", "code"])


def read_quote_store(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """The quote store; a date range also prunes whole month folders."""
    store = spark.read.parquet(path)
    if start is not None:
        store = store.where((F.col("month") >= F.lit(str(start)[:7])) & (F.col("trade_date") >= F.lit(start)))
    if end is not None:
        store = store.where((F.col("month") <= F.lit(str(end)[:7])) & (F.col("trade_date") <= F.lit(end)))
    return store.drop("month")


def append_load(quotes: DataFrame, path: str, load_id: str) -> None:
    """Append one load's bars as its own partition; rerunning the load replaces all of it.

    The store keeps one row per code and day because a load only carries
    bars dated after each code's last stored day.
    """
    write_quote_store(quotes, f"{path.rstrip('/')}/load={load_id}")
