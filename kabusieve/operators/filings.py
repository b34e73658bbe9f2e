"""Filing selection and revision resolution.

Annual series use consolidated full-year reports under domestic standards;
quarterly series use consolidated domestic-standard reports of every period,
the full-year report acting as the fourth quarter.  A company may file a
correction for a period: the highest disclosure number is the newest.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kabusieve.functions.numeric import number_or_zero, ratio
from kabusieve.schemas import STATEMENT_NUMERIC_COLUMNS

# Document type of a consolidated full-year report under domestic standards.
ANNUAL_DOC_TYPE = "FYFinancialStatements_Consolidated_JP"
# Text shared by the consolidated domestic-standard reports of every period.
PERIOD_DOC_MARKER = "FinancialStatements_Consolidated_JP"

SELECTED_COLUMNS = ["disclosure_no", "code", "doc_type", "period_type", "period_end"]


def filter_annual(statements: DataFrame) -> DataFrame:
    """Rows whose doc_type is exactly the consolidated domestic full-year type."""
    return statements.where(F.col("doc_type") == ANNUAL_DOC_TYPE)


def filter_quarterly(statements: DataFrame) -> DataFrame:
    """Rows whose doc_type contains the consolidated domestic marker (1Q-3Q and FY)."""
    return statements.where(F.col("doc_type").contains(PERIOD_DOC_MARKER))


def _filed(filings: DataFrame) -> DataFrame:
    return filings.where(F.col("disclosure_no").isNotNull() & F.col("code").isNotNull()
                         & F.col("period_end").isNotNull())


def _newest(cols: list, when=None):
    """max(struct(disclosure_no, ...)): the newest filing of a group, optionally among ``when`` rows."""
    rest = [c for c in cols if c not in ("disclosure_no", "code", "period_end")]
    row = F.struct("disclosure_no", *[F.col(c).alias(c) for c in rest])
    return F.max(row if when is None else F.when(when, row))


def _unpack(df: DataFrame, struct_col: str, cols: list) -> DataFrame:
    return df.select(*[F.col(c) if c in ("code", "period_end") else F.col(f"{struct_col}.{c}").alias(c)
                       for c in cols])


def newest_per_period(filings: DataFrame) -> DataFrame:
    """One row per (code, period_end): the highest disclosure_no.

    Rows sharing a disclosure number are copies, so exact repeats collapse.
    Key columns come from the grouping keys, which keeps the aggregate's
    hash partitioning visible to later operators.
    """
    cols = filings.columns
    best = _filed(filings).groupBy("code", "period_end").agg(_newest(cols).alias("_r"))
    return _unpack(best, "_r", cols)


class ResolvedFilings:
    """The annual and quarterly latest-revision sets of one statements table.

    One aggregate per (code, period_end) picks both the newest period filing
    and the newest full-year filing.  It combines map-side before its
    shuffle, so repeated and superseded filings never travel, and a company
    with many filings is spread over its periods.  Both sets read that one
    shuffle; each set's resolved rows (at most one per company and period)
    are then hash-partitioned by code for the windows, and every later
    per-company aggregate reuses that partitioning.
    """

    def __init__(self, statements: DataFrame):
        cols = statements.columns
        periods = _filed(filter_quarterly(statements))
        both = (periods.groupBy("code", "period_end").agg(
            _newest(cols).alias("_q"),
            _newest(cols, F.col("doc_type") == ANNUAL_DOC_TYPE).alias("_a")))
        # Both sets read both structs, so column pruning leaves one identical
        # aggregate in each branch and Spark shares its shuffle instead of
        # running two.  The conditions hold by construction: every group has a
        # newest filing, and full-year filings are a subset of period filings,
        # so the newest full-year disclosure is never newer than ``_q``'s (and
        # the comparison drops groups without a full-year filing).
        self.quarterly = _unpack(both.where(F.col("_q").isNotNull() | F.col("_a").isNotNull()), "_q", cols)
        self.annual = _unpack(both.where(F.col("_a.disclosure_no") <= F.col("_q.disclosure_no")), "_a", cols)

    def tagged(self) -> DataFrame:
        cols = ["disclosure_no", "disclosed_date", "code", "period_type", "period_end",
                *STATEMENT_NUMERIC_COLUMNS]
        return (self.annual.select(F.lit("annual").alias("report_set"), *cols)
                .unionByName(self.quarterly.select(F.lit("quarterly").alias("report_set"), *cols)))


def known_spans(statements: DataFrame) -> DataFrame:
    """Filings of both report sets with the days on which each was the newest known one of its period.

    ``valid_from`` is a filing's disclosure day, ``valid_to`` the day on which a filing with
    a higher number replaced it, or null.  Filings replaced by the end of their own day have no row.
    """
    filed = _filed(filter_quarterly(statements)).dropDuplicates(["disclosure_no"])
    sets = F.when(F.col("doc_type") == ANNUAL_DOC_TYPE, F.array(F.lit("annual"), F.lit("quarterly"))).otherwise(
        F.array(F.lit("quarterly")))
    newer = Window.partitionBy("report_set", "code", "period_end").orderBy(F.desc("disclosure_no")).rowsBetween(
        Window.unboundedPreceding, -1)
    return filed.withColumn("report_set", F.explode(sets)).withColumns({
        "valid_from": F.col("disclosed_date"), "valid_to": F.min("disclosed_date").over(newer)}).where(
        "valid_from is not null and (valid_to is null or valid_to > valid_from)")


def known_on(spans: DataFrame, day) -> DataFrame:
    """The filings of ``known_spans`` that were the newest known ones at the end of ``day``: one range filter."""
    day = F.lit(day)
    return spans.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))


def coerce_numeric(statements: DataFrame) -> DataFrame:
    """disclosure_no, code and the six numeric fields as doubles (unreadable -> 0.0)."""
    return statements.select(
        "disclosure_no", "code",
        *[number_or_zero(c).alias(c) for c in STATEMENT_NUMERIC_COLUMNS],
    )


def financial_ratios(statements: DataFrame) -> DataFrame:
    """Percentage ratios per filing; each null when its divisor is zero.

    ROE, ROA, operating margin, net margin and equity ratio are percentages;
    asset turnover is unscaled.
    """
    rows = statements.where(F.col("disclosure_no").isNotNull()).dropDuplicates(["disclosure_no"])
    return with_ratios(rows).select(
        "disclosure_no", "code", "period_end", *RATIO_COLUMNS)


RATIO_COLUMNS = ["roe_pct", "roa_pct", "operating_margin_pct", "net_margin_pct",
                 "equity_ratio_pct", "asset_turnover"]


def with_ratios(filings: DataFrame) -> DataFrame:
    n = {c: number_or_zero(c) for c in STATEMENT_NUMERIC_COLUMNS}
    return filings.withColumns({
        "roe_pct": ratio(n["profit"], n["equity"]) * 100.0,
        "roa_pct": ratio(n["profit"], n["total_assets"]) * 100.0,
        "operating_margin_pct": ratio(n["operating_profit"], n["net_sales"]) * 100.0,
        "net_margin_pct": ratio(n["profit"], n["net_sales"]) * 100.0,
        "equity_ratio_pct": ratio(n["equity"], n["total_assets"]) * 100.0,
        "asset_turnover": ratio(n["net_sales"], n["total_assets"]),
    })


def latest_annual(resolved: ResolvedFilings) -> DataFrame:
    """Each company's newest resolved annual report (latest period_end)."""
    cols = resolved.annual.columns
    rest = [c for c in cols if c not in ("period_end",)]
    best = resolved.annual.groupBy("code").agg(
        F.max(F.struct("period_end", *[F.col(c).alias(c) for c in rest if c != "code"])).alias("_r"))
    return best.select("code", *[F.col(f"_r.{c}").alias(c) for c in cols if c != "code"])
