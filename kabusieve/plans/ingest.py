"""Jobs over landed service responses.

Each job writes what it ingests under a fresh run folder and returns the
written table: rejected responses go to a rejects table so a failed fetch
never silently drops a company.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kabusieve.sinks.tables import stage, with_month
from kabusieve.sources import responses as rs
from kabusieve.tables import read_table
from kabusieve.workspace import run_folder


def _responses(spark, data_dir):
    return read_table(spark, data_dir, "api_responses")


def _rejects(spark, responses, root, endpoint=None):
    bad = rs.quarantine_bad_responses(responses)
    if endpoint:
        bad = bad.where(F.col("endpoint") == endpoint)
    return stage(spark, bad, f"{root}/rejects")


def collect_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company dimension, replaced only when the newest listing holds companies."""
    root = run_folder(spark, "collect_listed")
    responses = _responses(spark, data_dir)
    _rejects(spark, responses, root, rs.LISTED_ENDPOINT)
    dimension = rs.collect_listed(responses, read_table(spark, data_dir, "listed"))
    return stage(spark, dimension, f"{root}/listed")


def collect_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "collect_statements")
    responses = _responses(spark, data_dir)
    _rejects(spark, responses, root, rs.STATEMENTS_ENDPOINT)
    filings = rs.collect_statements(responses, read_table(spark, data_dir, "listed"))
    return stage(spark, filings, f"{root}/statements")


def collect_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "collect_quotes")
    responses = _responses(spark, data_dir)
    _rejects(spark, responses, root, rs.QUOTES_ENDPOINT)
    bars = rs.collect_quotes(responses, read_table(spark, data_dir, "listed"))
    return stage(spark, with_month(bars), f"{root}/quotes", partition_by="month").drop("month")


def quarantine_bad_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rejects(spark, _responses(spark, data_dir), run_folder(spark, "quarantine"))


def refresh_statements_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed filings into the statements table by disclosure number.

    Plain Parquet has no MERGE and a job cannot overwrite the table it reads,
    so the merged table is written as a new version of the store.
    """
    merged = rs.refresh_statements(read_table(spark, data_dir, "statements"), _responses(spark, data_dir))
    return stage(spark, merged, f"{run_folder(spark, 'statements_store')}/statements")


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed companies whose filings or quotes have to be requested again."""
    return rs.collection_gaps(_responses(spark, data_dir), read_table(spark, data_dir, "listed"))
