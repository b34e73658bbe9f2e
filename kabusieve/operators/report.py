"""Company reports: latest metrics, trailing growth statistics and the
consolidated screen report.

Everything is read from the two per-company tables of
:mod:`kabusieve.operators.screens` (one row per code and report set): wide
reports select their columns directly, and the long tables (one row per
series and code) unpivot them with one ``explode``, instead of a chain of
per-series aggregates and joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kabusieve.operators import screens as sc
from kabusieve.operators.screens import TIER_EPS_ONLY, TRAILING_SERIES
from kabusieve.operators.series import MetricSeries

# Series of the latest-metrics table, in report order.
LATEST_SERIES = ["eps_annual", "eps_quarter", "sales_annual", "sales_quarter", "roe"]

# Series -> (per-company table, value column, growth column or None, period column)
_LATEST_SOURCES = {
    "eps_annual": ("annual", "eps_annual", "eps_annual_growth", "eps_annual_date"),
    "eps_quarter": ("quarter", "eps_quarter", "eps_quarter_growth", "eps_quarter_date"),
    "sales_annual": ("annual", "sales_annual", "sales_annual_growth", "sales_annual_date"),
    "sales_quarter": ("quarter", "sales_quarter", "sales_quarter_growth", "sales_quarter_date"),
    "roe": ("annual", "roe", None, "roe_date"),
}


def _unpivot(stats: DataFrame, entries: list) -> DataFrame:
    """One row per (series, code) from per-company columns; ``entries`` are
    (series, presence column, {output: column or None})."""
    structs = []
    for name, present, cols in entries:
        fields = [F.lit(name).alias("series"), F.col(present).isNotNull().alias("_present")]
        fields += [(F.col(c) if c else F.lit(None).cast("double")).alias(out) for out, c in cols.items()]
        structs.append(F.struct(*fields))
    out_cols = list(entries[0][2])
    return (stats.select("code", F.explode(F.array(*structs)).alias("_s"))
            .where(F.col("_s._present"))
            .select(F.col("_s.series").alias("series"), "code", *[F.col(f"_s.{c}").alias(c) for c in out_cols]))


def latest_metrics(metrics: MetricSeries) -> DataFrame:
    """series, code, value, growth, period_end: each code's latest row of each series."""
    entries = []
    for name in LATEST_SERIES:
        _, value, growth, period = _LATEST_SOURCES[name]
        entries.append((name, period, {"value": value, "growth": growth, "period_end": period}))
    return _unpivot(sc.company_stats(metrics), entries)


def trailing_growth_stats(metrics: MetricSeries) -> DataFrame:
    """series, code, growth_min, growth_mean, growth_max over the latest kept periods."""
    entries = [(name, _LATEST_SOURCES[name][3],
                {f"growth_{k}": f"{name}_growth_{k}" for k in ("min", "mean", "max")})
               for name in TRAILING_SERIES]
    return _unpivot(sc.company_stats(metrics), entries)


REPORT_COLUMNS = [
    "code", "company_name", "sector", "market_code", "tier",
    "eps_annual", "eps_annual_growth", "eps_annual_date",
    "eps_annual_growth_min", "eps_annual_growth_mean", "eps_annual_growth_max",
    "eps_quarter", "eps_quarter_growth", "eps_quarter_date",
    "eps_quarter_growth_min", "eps_quarter_growth_mean", "eps_quarter_growth_max",
    "sales_annual", "sales_annual_growth", "sales_annual_date",
    "sales_quarter", "sales_quarter_growth", "sales_quarter_date",
    "sales_quarter_growth_min", "sales_quarter_growth_mean", "sales_quarter_growth_max",
    "roe", "roe_date",
]

WATCHLIST_COLUMNS = [
    "code", "company_name", "sector", "market_code",
    "eps_annual", "eps_annual_growth", "eps_annual_date",
    "eps_quarter", "eps_quarter_growth", "eps_quarter_date",
    "sales_annual", "sales_annual_growth", "sales_quarter", "sales_quarter_growth", "roe",
]


def _company(listed: DataFrame) -> DataFrame:
    return listed.select("code", "company_name", F.col("sector17_name").alias("sector"), "market_code")


def consolidated_report(metrics: MetricSeries, screen: DataFrame, listed: DataFrame) -> DataFrame:
    """The 28-column report of every selected company that is listed.

    ``screen`` holds code and tier; the metric columns come from the
    per-company statistics, one row per code.
    """
    stats = sc.company_stats(metrics, how="inner").drop("tier")
    selected = screen.select("code", "tier").join(_company(listed), "code")
    return selected.join(stats, "code", "left").select(*REPORT_COLUMNS)


def report_of(screened: DataFrame, listed: DataFrame) -> DataFrame:
    """The report of the listed companies among ``screened`` ones, which carry their statistics."""
    return screened.join(_company(listed), "code").select(*REPORT_COLUMNS)


def screen_report(metrics: MetricSeries, listed: DataFrame) -> DataFrame:
    """The growth screen's report in one pass: statistics, screen flags and company join."""
    return report_of(sc.screened(metrics), listed)


def report_order(report: DataFrame) -> DataFrame:
    """The report's row order: eps_only rows first, then by code."""
    return report.orderBy(F.when(F.col("tier") == TIER_EPS_ONLY, 0).otherwise(1), "code")


def watchlist_metrics(metrics: MetricSeries, codes: DataFrame, listed: DataFrame) -> DataFrame:
    """15 latest-metric columns for the listed codes of a watch list."""
    company = _company(listed).join(codes.select("code"), "code", "left_semi")
    return company.join(sc.company_stats(metrics), "code", "left").select(*WATCHLIST_COLUMNS)


def listed_metrics(metrics: MetricSeries, listed: DataFrame) -> DataFrame:
    """Every listed company with the latest value of each series (null when absent)."""
    return (listed.select("code", "company_name", "sector17_name", "market_code")
            .join(sc.company_stats(metrics), "code", "left")
            .select("code", "company_name", "sector17_name", "market_code", *LATEST_SERIES))


def top_n_targets(screen: DataFrame, listed: DataFrame, top_n: int = 50, tier: str = "all") -> DataFrame:
    """The first ``top_n`` codes of a tier in code order, with all listed columns.

    The limit is the feature here: a run summary shows a fixed number of names.
    """
    first = screen.where(F.col("tier") == tier).select("code").orderBy("code").limit(top_n)
    return listed.join(first, "code", "left_semi").select(*listed.columns)


def screen_by_sector(report: DataFrame) -> DataFrame:
    """sector, tier, companies: selected companies per sector and tier."""
    return report.groupBy("sector", "tier").agg(F.count_distinct("code").alias("companies"))


def project_available(df: DataFrame, mapping: list, prefix: str = "") -> DataFrame:
    """Select and rename columns in the given order, skipping those ``df`` lacks.

    ``mapping`` holds (source column, output name) pairs; ``prefix`` is added to
    every output name except ``code``.
    """
    present = set(df.columns)
    cols = []
    for source, target in mapping:
        if source in present:
            name = target if target == "code" or not prefix else f"{prefix}{target}"
            cols.append(F.col(source).alias(name))
    return df.select(*cols)
