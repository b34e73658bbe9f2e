"""Jobs that write files: CSV and Shift_JIS exports, dated snapshots, compact types."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kabusieve.operators import report as rp
from kabusieve.operators import screens as sc
from kabusieve.operators import series as se
from kabusieve.operators.types import narrow_integers as narrow
from kabusieve.plans.fundamentals import screen_once
from kabusieve.sinks import files, snapshots
from kabusieve.tables import read_table
from kabusieve.workspace import run_folder

# Declared types of the annual EPS series as written to text.
EPS_ANNUAL_SCHEMA = T.StructType([
    T.StructField("disclosed_date", T.DateType()),
    T.StructField("code", T.StringType()),
    T.StructField("period_start", T.DateType()),
    T.StructField("period_end", T.DateType()),
    T.StructField("fiscal_year_start", T.DateType()),
    T.StructField("eps", T.DoubleType()),
    T.StructField("eps_prev", T.DoubleType()),
    T.StructField("eps_growth", T.DoubleType()),
    T.StructField("eps_diff", T.DoubleType()),
])

SNAPSHOT_RUN_DATE = dt.date(2025, 12, 30)


def csv_round_trip(spark: SparkSession, df: DataFrame, folder: str, schema: T.StructType) -> DataFrame:
    """Write ``df`` as headered UTF-8 CSV (replacing the folder) and read it back typed."""
    files.write_csv(df, folder)
    return files.read_csv(spark, folder, schema)


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    series = se.MetricSeries(read_table(spark, data_dir, "statements")).eps_annual
    return csv_round_trip(spark, series, f"{run_folder(spark, 'sink_csv')}/eps_annual", EPS_ANNUAL_SCHEMA)


def export_selected_series(statements: DataFrame, listed: DataFrame, folder: str) -> DataFrame:
    """Write the growth screen's report and five series as CSV; return the annual EPS series.

    When nothing passes the screen every file still carries its header.
    """
    spark = statements.sparkSession
    screened, series = screen_once(spark, statements, run_folder(spark, "selected_series"))
    for name, df in series.items():
        files.write_csv(df, f"{folder}/{name}")
    files.write_csv(rp.report_of(screened, listed), f"{folder}/report")
    return files.read_csv(spark, f"{folder}/eps_annual", EPS_ANNUAL_SCHEMA)


def shift_jis_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write report, series and company list as Shift_JIS; return the report read back."""
    statements = read_table(spark, data_dir, "statements")
    listed = read_table(spark, data_dir, "listed")
    folder = run_folder(spark, "shift_jis_export")
    screened, series = screen_once(spark, statements, f"{folder}/screen")
    files.write_shift_jis(spark, rp.report_order(rp.report_of(screened, listed)), f"{folder}/report")
    for name, df in series.items():
        files.write_shift_jis(spark, df, f"{folder}/{name}")
    files.write_shift_jis(spark, sc.restrict_to(listed, screened), f"{folder}/companies")
    back = files.read_shift_jis_to_parquet(spark, f"{folder}/report", rp.REPORT_COLUMNS,
                                           f"{folder}/report_read_back")
    return back.select("code", "company_name", "sector", "tier")


def store_screen_snapshot(spark: SparkSession, statements: DataFrame, listed: DataFrame,
                          root: str, run_date: dt.date) -> DataFrame:
    """Screen, then store the dated snapshot, report and series; return the stored snapshot."""
    screened, series = screen_once(spark, statements, run_folder(spark, "daily_screen"))
    report = rp.report_of(screened, listed)
    snapshots.write_snapshot(snapshots.snapshot_rows(report, run_date), root, run_date)
    snapshots.write_run_outputs(root, run_date, report, series)
    return snapshots.read_snapshots(spark, root).where(F.col("run_date") == F.lit(run_date))


def write_screen_snapshot(spark: SparkSession, data_dir: str,
                          run_date: dt.date = SNAPSHOT_RUN_DATE) -> DataFrame:
    return store_screen_snapshot(spark, read_table(spark, data_dir, "statements"),
                                 read_table(spark, data_dir, "listed"),
                                 run_folder(spark, "screen_snapshots"), run_date)


def narrow_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings with integer fields (disclosure number, fiscal year and month, amounts) narrowed."""
    st = read_table(spark, data_dir, "statements")
    ints = st.select(
        "disclosure_no", "code",
        F.year("fiscal_year_end").cast("long").alias("fiscal_year"),
        F.month("period_end").cast("long").alias("period_month"),
        F.col("net_sales").try_cast("long").alias("net_sales"),
        F.col("profit").try_cast("long").alias("profit"),
    )
    return narrow(ints)


# Report columns of the company table: (source column, report name).
COMPANY_REPORT_COLUMNS = [
    ("code", "code"), ("company_name", "company_name"), ("company_name_en", "company_name_en"),
    ("sector17_name", "sector"), ("sector33_name", "sector33"), ("market_code", "market_code"),
    ("market_name", "market"), ("scale_category", "scale"),
]

# Report columns of the annual EPS series.
EPS_REPORT_COLUMNS = [
    ("code", "code"), ("eps", "eps"), ("eps_growth", "eps_growth"), ("period_end", "date"),
    ("forecast_eps", "forecast"),
]


def project_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company attributes plus the latest annual EPS, projected with the report's names.

    Columns a source lacks (e.g. a 33-sector name or a forecast) are skipped.
    """
    listed = read_table(spark, data_dir, "listed")
    metrics = se.MetricSeries(read_table(spark, data_dir, "statements"))
    latest = sc.last_n_periods(metrics.eps_annual, 1)
    company = rp.project_available(listed, COMPANY_REPORT_COLUMNS)
    eps = rp.project_available(latest, EPS_REPORT_COLUMNS, prefix="eps_annual_")
    return company.join(eps, "code", "left")
