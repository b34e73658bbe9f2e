"""Jobs over financial statements: filings, growth series, screens, reports."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kabusieve.operators import announcements, causes
from kabusieve.operators import filings as fl
from kabusieve.operators import report as rp
from kabusieve.operators import screens as sc
from kabusieve.operators import series as se
from kabusieve.operators.quotes import union_bars
from kabusieve.operators.snapshots import latest_report_codes
from kabusieve.schemas import STATEMENT_NUMERIC_COLUMNS
from kabusieve.sinks import snapshots
from kabusieve.sinks.tables import stage
from kabusieve.tables import read_table
from kabusieve.workspace import run_folder


def _statements(spark, data_dir):
    return read_table(spark, data_dir, "statements")


def _metrics(spark, data_dir, *values, dates=()) -> se.MetricSeries:
    """Series that read only the named ``values`` (all by default) and ``dates`` of the filings."""
    return se.MetricSeries(_statements(spark, data_dir), columns=(*dates, *(values or se.FILING_VALUES)))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.coerce_numeric(_statements(spark, data_dir))


def filter_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.filter_annual(_statements(spark, data_dir)).select(*fl.SELECTED_COLUMNS)


def filter_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.filter_quarterly(_statements(spark, data_dir)).select(*fl.SELECTED_COLUMNS)


def latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.ResolvedFilings(_statements(spark, data_dir).select(
        "disclosed_date", *se.FILING_KEYS, *STATEMENT_NUMERIC_COLUMNS)).tagged()


def filings_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days on which each filing was the newest known one of its period, for looking up any past state."""
    return fl.known_spans(_statements(spark, data_dir)).select(
        "report_set", "disclosure_no", "code", "period_type", "period_end", "valid_from", "valid_to", *STATEMENT_NUMERIC_COLUMNS)


def financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.financial_ratios(_statements(spark, data_dir))


def latest_financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = fl.latest_annual(fl.ResolvedFilings(_statements(spark, data_dir).select(
        *se.FILING_KEYS, *STATEMENT_NUMERIC_COLUMNS)))
    listed = read_table(spark, data_dir, "listed").select("code", "sector17_name")
    return (fl.with_ratios(latest).join(listed, "code")
            .select("code", "sector17_name", "period_end", *fl.RATIO_COLUMNS))


def eps_growth_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metrics(spark, data_dir, "eps", dates=se.FILING_DATES).eps_annual


def eps_growth_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metrics(spark, data_dir, "eps", dates=se.FILING_DATES).eps_quarter


def sales_growth_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metrics(spark, data_dir, "net_sales", dates=se.FILING_DATES).sales_annual


def decumulate_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    return se.decumulate_ytd(_metrics(spark, data_dir, "net_sales", dates=se.FILING_DATES).resolved.quarterly)


def sales_growth_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metrics(spark, data_dir, "net_sales", dates=se.FILING_DATES).sales_quarter


def roe(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metrics(spark, data_dir, "profit", "equity", dates=se.FILING_DATES).roe


def last_n_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _metrics(spark, data_dir)
    parts = [sc.kept_periods(m, name) for name in sc.TRAILING_SERIES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def all_periods_above(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.all_periods_above(sc.kept_periods(_metrics(spark, data_dir, "eps"), "eps_annual"), "growth", 0.25)


def screen_eps_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.screen_eps_annual(_metrics(spark, data_dir, "eps"))


def growth_accelerating(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.growth_accelerating(_metrics(spark, data_dir, "eps"))


def screen_eps_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.screen_eps_quarterly(_metrics(spark, data_dir, "eps"))


def screen_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.screen_sales(_metrics(spark, data_dir, "net_sales"))


def screen_roe(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.screen_roe(_metrics(spark, data_dir, "profit", "equity"))


def screen_once(spark: SparkSession, statements: DataFrame, folder: str) -> tuple[DataFrame, dict]:
    """The selected companies with their statistics, and their five metric series.

    The filings are resolved once; the screen and the series read the growth
    frames and the selection written under ``folder``.
    """
    metrics = se.MetricSeries(statements).kept(lambda df: stage(spark, df, f"{folder}/growth"))
    screened = stage(spark, sc.screened(metrics), f"{folder}/screened")
    return screened, sc.selected_series(metrics, screened)


def growth_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """The selected companies; their five metric series are written under a run folder."""
    folder = run_folder(spark, "growth_screen")
    screened, series = screen_once(spark, _statements(spark, data_dir), folder)
    snapshots.write_series(series, f"{folder}/series")
    return screened.select("code", "tier")


def growth_screen_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """All periods of the five metric series of the companies that the growth screen selects."""
    metrics = _metrics(spark, data_dir)
    previous = {"eps_annual": "eps_prev", "eps_quarter": "eps_prev", "sales_annual": "sales_prev",
                "sales_quarter": "sales_prev", "roe": None}
    parts = []
    for name, before in previous.items():
        value, growth, difference = (F.col(c) if c else F.lit(None) for c in se.SERIES_COLUMNS[name])
        shown = {"value": value, "previous": F.col(before) if before else F.lit(None), "growth": growth,
                 "difference": difference}
        parts.append(metrics.get(name).select(F.lit(name).alias("series"), "code", "period_end",
                                              *[c.cast("double").alias(n) for n, c in shown.items()]))
    return union_bars(parts).join(sc.growth_screen(metrics), "code").select(
        "series", "code", "tier", "period_end", "value", "previous", "growth", "difference")


def screen_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _statements(spark, data_dir)
    return sc.screen_flags(se.MetricSeries(st), st)


def tier_label(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _statements(spark, data_dir)
    return sc.tier_label(sc.growth_screen(se.MetricSeries(st)), st)


def trailing_growth_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.trailing_growth_stats(_metrics(spark, data_dir))


def latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.latest_metrics(_metrics(spark, data_dir))


def _report(spark, data_dir) -> DataFrame:
    return rp.screen_report(_metrics(spark, data_dir), read_table(spark, data_dir, "listed"))


def consolidated_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report; it is also written in report order under a run folder when it has rows."""
    folder = run_folder(spark, "consolidated_report")
    report = stage(spark, _report(spark, data_dir), f"{folder}/selected")
    snapshots.write_report(report, f"{folder}/report")
    return report


def screen_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.screen_by_sector(_report(spark, data_dir))


def watchlist_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest metrics of the newest report's codes; their five full histories are written too."""
    folder = run_folder(spark, "watchlist")
    watch = latest_report_codes(read_table(spark, data_dir, "screen_history"))
    metrics = se.MetricSeries(sc.restrict_to(_statements(spark, data_dir), watch)).kept(
        lambda df: stage(spark, df, f"{folder}/growth"))
    snapshots.write_series({name: metrics.get(name) for name in se.SERIES_COLUMNS}, f"{folder}/series")
    return rp.watchlist_metrics(metrics, watch, read_table(spark, data_dir, "listed"))


def listed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.listed_metrics(_metrics(spark, data_dir), read_table(spark, data_dir, "listed"))


def top_n_targets(spark: SparkSession, data_dir: str, top_n: int = 50) -> DataFrame:
    return rp.top_n_targets(sc.growth_screen(_metrics(spark, data_dir)), read_table(spark, data_dir, "listed"), top_n)


def semi_join_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    codes = latest_report_codes(read_table(spark, data_dir, "screen_history"))
    return (_statements(spark, data_dir).join(codes, "code", "left_semi")
            .select("disclosure_no", "disclosed_date", "code", "doc_type", "period_end", "eps"))


def new_versus_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    from kabusieve.operators.snapshots import new_versus_stored as compare
    return compare(sc.growth_screen(_metrics(spark, data_dir)), read_table(spark, data_dir, "screen_history"))


# The 2025 results season replayed by ``screen_as_of_dates``.
SEASON_START = dt.date(2025, 4, 15)
SEASON_END = dt.date(2025, 6, 10)


def screen_as_of(statements: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """run_date, code, tier: the growth screen as it would have run on each day from first to last.

    A company's result can only change on a day it discloses a filing, so
    each company is screened once per such day in the range (and once for
    the first day), using its filings disclosed by then; the result then
    holds until the company's next disclosure day.  The day is carried in the
    company key through the whole screen, so all replays run as one job
    whose size grows with filings times disclosure days, not with days.
    """
    day0, day1 = F.lit(first), F.lit(last)
    dated = statements.where(F.col("disclosed_date").isNotNull() & (F.col("disclosed_date") <= day1))
    starts = (dated.where(F.col("disclosed_date") > day0)
              .select("code", F.col("disclosed_date").alias("as_of"))
              .unionByName(dated.select("code", day0.alias("as_of")))
              .distinct())
    spans = starts.withColumn(
        "until", F.coalesce(F.date_sub(F.lead("as_of").over(Window.partitionBy("code").orderBy("as_of")), 1), day1))
    return (sc.screen_at(dated, spans.select("code", "as_of")).join(spans, ["code", "as_of"])
            .select(F.explode(F.sequence("as_of", "until")).alias("run_date"), "code", "tier"))


def screen_as_of_dates(spark: SparkSession, data_dir: str,
                       start: dt.date = SEASON_START, end: dt.date = SEASON_END) -> DataFrame:
    return screen_as_of(_statements(spark, data_dir), start, end)


def screen_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules and filings behind each company's entries, exits and tier changes in the growth screen."""
    return causes.screen_change_causes(_statements(spark, data_dir))


def earnings_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected day of each listed company's next results, and whether they are late."""
    return announcements.earnings_calendar(_statements(spark, data_dir), read_table(spark, data_dir, "listed"))
