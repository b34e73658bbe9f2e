"""Growth series per company over resolved filings.

Growth compares each period with the previous *row* of the same company,
ignoring gaps and fiscal-year boundaries.  Year-to-date net sales are turned
into single-quarter values before quarterly sales growth; quarterly EPS is
compared as reported (year to date).  All windows are partitioned by code,
the partitioning the resolved filings already have.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kabusieve.functions.numeric import growth, number_or_zero, ratio
from kabusieve.operators.filings import ResolvedFilings

def by_period():
    """Each company's rows in period order."""
    return Window.partitionBy("code").orderBy("period_end")


def _with_growth(df: DataFrame, value: str, prefix: str, compat: bool = False) -> DataFrame:
    prev = F.lag(value).over(by_period())
    return (df.withColumn(f"{prefix}_prev", prev)
            .withColumn(f"{prefix}_growth", growth(F.col(value), F.col(f"{prefix}_prev"), compat))
            .withColumn(f"{prefix}_diff", F.col(value) - F.col(f"{prefix}_prev")))


def annual_base(annual: DataFrame, compat: bool = False) -> DataFrame:
    """Annual filings with EPS growth, sales growth and ROE, from one windowed pass."""
    def num(c):
        return number_or_zero(c, compat)
    df = annual.select("disclosed_date", "code", "period_start", "period_end", "fiscal_year_start",
                       num("eps").alias("eps"), num("net_sales").alias("sales"),
                       num("profit").alias("profit"), num("equity").alias("equity"))
    df = _with_growth(_with_growth(df, "eps", "eps", compat), "sales", "sales", compat)
    return df.withColumn("roe", ratio(F.col("profit"), F.col("equity"), compat))


def quarter_base(quarterly: DataFrame, compat: bool = False) -> DataFrame:
    """Period filings with reported EPS growth and single-quarter sales growth.

    Net sales are year to date: a 1Q value is its own quarter, any other is
    the difference from the code's previous row (null when there is none).
    """
    df = quarterly.select("disclosed_date", "code", "period_type", "period_start", "period_end",
                          "fiscal_year_start", number_or_zero("eps", compat).alias("eps"),
                          number_or_zero("net_sales", compat).alias("ytd"))
    df = df.withColumn("quarter_sales", F.when(F.col("period_type") == "1Q", F.col("ytd"))
                       .otherwise(F.col("ytd") - F.lag("ytd").over(by_period())))
    return _with_growth(_with_growth(df, "eps", "eps", compat), "quarter_sales", "sales", compat)


def eps_growth_annual(annual: DataFrame) -> DataFrame:
    return annual_base(annual).select("disclosed_date", "code", "period_start", "period_end",
                                      "fiscal_year_start", "eps", "eps_prev", "eps_growth", "eps_diff")


def eps_growth_quarterly(quarterly: DataFrame) -> DataFrame:
    return quarter_base(quarterly).select("disclosed_date", "code", "period_type", "period_start", "period_end",
                                          "fiscal_year_start", "eps", "eps_prev", "eps_growth", "eps_diff")


def sales_growth_annual(annual: DataFrame) -> DataFrame:
    return annual_base(annual).select("disclosed_date", "code", "period_start", "period_end",
                                      "fiscal_year_start", "sales", "sales_prev", "sales_growth", "sales_diff")


def decumulate_ytd(quarterly: DataFrame) -> DataFrame:
    """Year-to-date net sales to single quarters: 1Q as is, else the difference."""
    return quarter_base(quarterly).select("code", "period_type", "period_end", "ytd", "quarter_sales")


def sales_growth_quarterly(quarterly: DataFrame) -> DataFrame:
    return quarter_base(quarterly).select("disclosed_date", "code", "period_type", "period_start", "period_end",
                                          "fiscal_year_start", "ytd", "quarter_sales", "sales_prev",
                                          "sales_growth", "sales_diff")


def roe(annual: DataFrame) -> DataFrame:
    """Return on equity as a fraction; null when equity is zero."""
    return annual_base(annual).select("disclosed_date", "code", "period_start", "period_end",
                                      "profit", "equity", "roe")


# Series name -> (value column, growth column, diff column)
SERIES_COLUMNS = {
    "eps_annual": ("eps", "eps_growth", "eps_diff"),
    "eps_quarter": ("eps", "eps_growth", "eps_diff"),
    "sales_annual": ("sales", "sales_growth", "sales_diff"),
    "sales_quarter": ("quarter_sales", "sales_growth", "sales_diff"),
    "roe": ("roe", None, None),
}

# Columns of filings that series are made of: those that choose filings, the dates shown, and the values.
FILING_KEYS = ("disclosure_no", "code", "doc_type", "period_type", "period_end")
FILING_DATES = ("disclosed_date", "period_start", "fiscal_year_start")
FILING_VALUES = ("eps", "net_sales", "profit", "equity")


class MetricSeries:
    """The five metric series of one statements table.

    They are projections of two windowed frames, one per report set, which
    share a single hash partitioning of the filings by code.  ``compat=True``
    reproduces the legacy numeric cleanup and unguarded division (see
    :func:`kabusieve.functions.numeric.number_or_zero` and ``ratio``).

    Only ``columns`` are read beside the keys.  The others count as missing, so
    series that need them must not be used.
    """

    def __init__(self, statements: DataFrame, compat: bool = False, columns=(*FILING_DATES, *FILING_VALUES)):
        self.compat = compat
        resolved = ResolvedFilings(statements.select(*FILING_KEYS, *columns))
        absent = {c: F.lit(None).cast(statements.schema[c].dataType)
                  for c in (*FILING_DATES, *FILING_VALUES) if c not in columns}
        resolved.annual, resolved.quarterly = (df.withColumns(absent) if absent else df
                                               for df in (resolved.annual, resolved.quarterly))
        self.resolved = resolved
        self._project(annual_base(self.resolved.annual, compat), quarter_base(self.resolved.quarterly, compat))

    def kept(self, store) -> "MetricSeries":
        """These series, computed once for all later readers; returns itself.

        ``store`` writes a frame and returns the written table.  Both report sets are
        written by one job, so the filings are resolved and the windows run only once.
        """
        both = store(self.annual.withColumn("is_annual", F.lit(True)).unionByName(
            self.quarter.withColumn("is_annual", F.lit(False)), allowMissingColumns=True))
        self._project(both.where("is_annual").select(*self.annual.columns),
                      both.where("not is_annual").select(*self.quarter.columns))
        return self

    def _project(self, annual: DataFrame, quarter: DataFrame) -> None:
        self.annual, self.quarter = annual, quarter
        self.eps_annual = self.annual.select("disclosed_date", "code", "period_start", "period_end",
                                             "fiscal_year_start", "eps", "eps_prev", "eps_growth", "eps_diff")
        self.eps_quarter = self.quarter.select("disclosed_date", "code", "period_type", "period_start",
                                               "period_end", "fiscal_year_start", "eps", "eps_prev",
                                               "eps_growth", "eps_diff")
        self.sales_annual = self.annual.select("disclosed_date", "code", "period_start", "period_end",
                                               "fiscal_year_start", "sales", "sales_prev", "sales_growth",
                                               "sales_diff")
        self.sales_quarter = self.quarter.select("disclosed_date", "code", "period_type", "period_start",
                                                 "period_end", "fiscal_year_start", "ytd", "quarter_sales",
                                                 "sales_prev", "sales_growth", "sales_diff")
        self.roe = self.annual.select("disclosed_date", "code", "period_start", "period_end",
                                      "profit", "equity", "roe")

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def long(self, name: str) -> DataFrame:
        """series, code, period_end, value, growth, diff of one series."""
        value, grow, diff = SERIES_COLUMNS[name]
        df = self.get(name)
        return df.select(
            F.lit(name).alias("series"), "code", "period_end",
            F.col(value).alias("value"),
            (F.col(grow) if grow else F.lit(None).cast("double")).alias("growth"),
            (F.col(diff) if diff else F.lit(None).cast("double")).alias("diff"),
        )
