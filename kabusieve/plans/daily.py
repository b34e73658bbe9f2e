"""The scheduled daily run.

1. Rebuild the company dimension from landed listing responses (kept when
   the newest listing holds no company) and quarantine unusable responses.
2. Merge landed filings into the statements table by disclosure number.
3. Build the quote store from landed fetches, on the first run only, and append
   the bars of landed quote responses that extend each stored code, unless the
   store is fresh.
4. Run the growth screen on the refreshed tables and store the dated
   snapshot, report and series.
5. Compare the snapshot with the previous calendar day's and write the
   change digest to the outbox.

Every step writes its table under the run's folder and the next step reads
it back, so a lost executor only repeats the current step.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kabusieve.operators import quotes as qt
from kabusieve.operators import snapshots as sn
from kabusieve.plans.exports import store_screen_snapshot
from kabusieve.plans.fundamentals import screen_as_of
from kabusieve.plans.market import incremental_load
from kabusieve.schemas import BAR_COLUMNS
from kabusieve.sinks import snapshots as snap
from kabusieve.sinks.tables import append_load, stage, table_exists
from kabusieve.sources import responses as rs
from kabusieve.tables import read_table
from kabusieve.workspace import run_folder

# Days of the replayed daily runs.
FIRST_RUN = dt.date(2025, 5, 1)
LAST_RUN = dt.date(2025, 6, 10)


def run_daily(spark: SparkSession, data_dir: str, root: str, run_date: dt.date) -> DataFrame:
    """Run every step for ``run_date`` under ``root``; return that day's changes."""
    responses = read_table(spark, data_dir, "api_responses")
    listed = stage(spark, rs.collect_listed(responses, read_table(spark, data_dir, "listed")),
                    f"{root}/listed")
    stage(spark, rs.quarantine_bad_responses(responses), f"{root}/rejects")
    statements = stage(spark, rs.refresh_statements(read_table(spark, data_dir, "statements"), responses),
                        f"{root}/statements")

    path = f"{root}/quotes"
    if not table_exists(spark, path):
        append_load(qt.build_quote_store(read_table(spark, data_dir, "quote_fetches")), path, "initial")
    landed = rs.fetched_bars(responses, F.col("requested_at").alias("fetched_at"), F.col("request_id").alias("fetch_id"))
    incremental_load(spark, path, landed.join(listed.select("code"), "code", "left_semi"),
                     read_table(spark, data_dir, "holidays"), run_date)

    snap.seed_snapshots(read_table(spark, data_dir, "screen_history"), root)
    store_screen_snapshot(spark, statements, listed, root, run_date)
    window = F.col("run_date").between(F.lit(run_date - dt.timedelta(days=1)), F.lit(run_date))
    history = snap.read_snapshots(spark, root).where(window)
    runs = snap.read_runs(spark, root).where(window)
    changes = sn.snapshot_diff(history, runs)
    changes = stage(spark, changes, f"{root}/changes/run_date={run_date.isoformat()}")
    changes = changes.withColumn("run_date", F.lit(run_date))
    snap.write_day_outbox(sn.change_digest(changes), root, run_date)
    return changes.select("run_date", "previous_date", "change", "code", "company_name", "sector", "tier")


def _utc_day(instant: str):
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def append_fetched_days(spark: SparkSession, fetches: DataFrame, path: str, first: dt.date, last: dt.date) -> None:
    """Add the bars fetched on each UTC day from ``first`` to ``last`` to the store, one load per day.

    A bar that the store holds from an earlier day stays as it is; among a day's
    fetches the latest counts.  Loads of the same days are replaced.
    """
    newest_first = [(-F.unix_micros("fetched_at")).alias("_at"), (-F.col("fetch_id")).alias("_id")]
    new = fetches.withColumn("load", _utc_day("fetched_at")).where(F.col("load").between(F.lit(first), F.lit(last))).groupBy(
        "code", "trade_date").agg(F.min(F.struct("load", *newest_first, *BAR_COLUMNS)).alias("_r")).select(
        "code", "trade_date", *[F.col(f"_r.{c}") for c in BAR_COLUMNS], F.col("_r.load").alias("load"))
    if table_exists(spark, path):
        earlier = spark.read.schema("code string, trade_date date, load date").parquet(path).where(F.col("load") < F.lit(first))
        new = new.join(earlier.select("code", "trade_date"), ["code", "trade_date"], "left_anti")
    (new.repartition("load", "trade_date").sortWithinPartitions("load", "trade_date", "code").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("load").parquet(path))


def run_days(spark: SparkSession, statements: DataFrame, listed: DataFrame, fetches: DataFrame, root: str,
             first: dt.date, last: dt.date) -> DataFrame:
    """Do the runs of every calendar day from ``first`` to ``last`` on the store at ``root``; return their changes.

    Each day's report holds the listed companies that the growth screen selects
    from the filings known then.  All days are screened and stored in one job,
    as most days change nothing; a day without a selection is recorded too.
    The first day is compared with the report stored for the day before, if
    there is one.  Running days again leaves the same store.
    """
    company = listed.select("code", "company_name", F.col("sector17_name").alias("sector"))
    screened = stage(spark, screen_as_of(statements, first, last).join(company, "code"),
                     f"{run_folder(spark, 'run_days')}/reports")
    snap.write_days(snap.snapshot_rows(screened, F.col("run_date")), root, first, last)
    append_fetched_days(spark, fetches, f"{root}/quotes", first, last)
    compared = F.col("run_date").between(F.lit(first - dt.timedelta(days=1)), F.lit(last))
    changes = sn.snapshot_diff(snap.read_snapshots(spark, root).where(compared), snap.read_runs(spark, root).where(compared))
    return changes.select("run_date", "change", "code", "company_name", "sector", "tier")


def consecutive_daily_runs(spark: SparkSession, data_dir: str, first: dt.date = FIRST_RUN, last: dt.date = LAST_RUN) -> DataFrame:
    """Companies that entered or left the stored report from day to day, starting with an empty store."""
    tables = [read_table(spark, data_dir, name) for name in ("statements", "listed", "quote_fetches")]
    return run_days(spark, *tables, run_folder(spark, "consecutive_runs"), first, last)


def daily_batch(spark: SparkSession, data_dir: str, run_date: dt.date = None) -> DataFrame:
    """The daily run; the run date defaults to the day of the newest landed response."""
    if run_date is None:
        newest = read_table(spark, data_dir, "api_responses").agg(
            F.max(F.to_date("requested_at")).alias("d")).first()["d"]
        run_date = newest or dt.date.today()
    return run_daily(spark, data_dir, run_folder(spark, "daily_batch"), run_date)
