"""Streaming jobs over folders of landed files."""

from pyspark.sql import DataFrame, SparkSession

from kabusieve.streaming import indicators as si
from kabusieve.streaming import quotes as qs
from kabusieve.streaming import screens as sg
from kabusieve.streaming import statements as ss
from kabusieve.workspace import run_folder


def quote_stream_append(spark: SparkSession, landing: str, files_per_batch: int | None = None,
                        folder: str = None) -> DataFrame:
    """Run the append-only quote store over every landed fetch file; return the store."""
    folder = folder or run_folder(spark, "quote_stream")
    q = qs.start_quote_append(spark, landing, f"{folder}/store", f"{folder}/checkpoint", files_per_batch)
    q.awaitTermination()
    return qs.read_store(spark, f"{folder}/store")


def statements_stream_latest(spark: SparkSession, landing: str, files_per_batch: int | None = None,
                             folder: str = None) -> DataFrame:
    """Run the latest-revision upsert over every landed filing file; return the current view."""
    folder = folder or run_folder(spark, "statements_stream")
    q = ss.start_latest_revisions(spark, landing, f"{folder}/latest", f"{folder}/checkpoint", files_per_batch)
    q.awaitTermination()
    return ss.read_latest(spark, f"{folder}/latest")


def screen_change_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None,
                         folder: str = None) -> DataFrame:
    """Follow the growth screen over every landed filing file; return the companies' changes."""
    folder = folder or run_folder(spark, "screen_changes")
    q = sg.start_screen_changes(spark, landing, f"{folder}/store", f"{folder}/checkpoint", files_per_batch)
    q.awaitTermination()
    return sg.read_changes(spark, f"{folder}/store")


def indicators_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None,
                      folder: str = None) -> DataFrame:
    """Keep all price indicators current over every landed fetch file; return the bars with them."""
    folder = folder or run_folder(spark, "indicators_stream")
    q = si.start_indicators(spark, landing, f"{folder}/store", f"{folder}/checkpoint", files_per_batch)
    q.awaitTermination()
    return si.read_indicators(spark, f"{folder}/store")
