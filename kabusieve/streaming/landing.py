"""Folders of landed files as streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_landed(spark: SparkSession, schema: StructType, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The Parquet files of ``landing`` as a stream.

    A micro-batch takes all files that have arrived since the last one, so that their number doesn't
    matter: what a batch costs besides its rows, such as bringing stored state forward, is paid once per
    arrival.  ``files_per_batch`` cuts a backlog into smaller batches.
    """
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(landing)
