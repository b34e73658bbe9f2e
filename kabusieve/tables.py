"""Loading the stored tables from a folder of Parquet files."""

from pyspark.sql import DataFrame, SparkSession

TABLES = ("listed", "statements", "quote_fetches", "holidays", "screen_history", "api_responses")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))
