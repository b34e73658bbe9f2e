"""Growth and return screens.

Growth is computed over each company's full history first; only then are the
latest ``n`` periods kept (trimming first would lose the oldest growth).
Each report set (annual, quarterly) is summarised by one aggregation per
company over its windowed series; every screen, the report and the latest
metrics are read from those two per-company tables.  All of it runs on the
filings' single hash partitioning by code.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kabusieve.operators.series import MetricSeries

# Tier labels of the daily screen.
TIER_ALL = "all"
TIER_EPS_ONLY = "eps_only"
TIER_OTHER = "other"

TRAILING_SERIES = ["eps_annual", "eps_quarter", "sales_quarter"]


@dataclass(frozen=True)
class ScreenRules:
    """Thresholds of the growth screen (all comparisons are strict)."""
    periods: int = 3
    eps_growth_min: float = 0.25
    sales_latest_growth_min: float = 0.25
    roe_min: float = 0.15


DEFAULT_RULES = ScreenRules()


def with_recency(series: DataFrame) -> DataFrame:
    """Add ``recency``: 1 for a code's latest distinct period end, 2 for the one before, ..."""
    w = Window.partitionBy("code").orderBy(F.col("period_end").desc())
    return series.withColumn("recency", F.dense_rank().over(w))


def last_n_periods(series: DataFrame, n: int = 3) -> DataFrame:
    """Rows in each code's ``n`` latest distinct period ends (``dense_rank() <= n``)."""
    return with_recency(series).where(F.col("recency") <= n)


def kept_periods(metrics: MetricSeries, name: str, n: int = 3) -> DataFrame:
    """series, code, period_end, value, growth, diff, recency for one series."""
    return last_n_periods(metrics.long(name), n).select(
        "series", "code", "period_end", "value", "growth", "diff",
        F.col("recency").cast("int").alias("recency"))


def all_periods_above(kept: DataFrame, column: str = "growth", threshold: float = 0.25) -> DataFrame:
    """Codes whose minimum non-null ``column`` over kept rows is strictly above ``threshold``."""
    return (kept.groupBy("code").agg(F.min(column).alias("min_growth"))
            .where(F.col("min_growth") > threshold))


def _strictly_increasing(values: Column) -> Column:
    """True when an array sorted oldest-first strictly increases (true for 0 or 1 element)."""
    return F.when(F.size(values) < 2, F.lit(True)).otherwise(
        F.forall(F.sequence(F.lit(2), F.size(values)),
                 lambda i: F.element_at(values, i) > F.element_at(values, i - 1)))


def _skip_nan_max(c: Column, compat: bool) -> Column:
    """max; in compat mode NaN values are skipped rather than winning the comparison."""
    return F.max(F.when(~F.isnan(c), c)) if compat else F.max(c)


def annual_stats(metrics: MetricSeries, rules: ScreenRules = DEFAULT_RULES) -> DataFrame:
    """One row per code of the annual set: kept-period statistics and latest values."""
    base = with_recency(metrics.annual)
    compat = getattr(metrics, "compat", False)
    kept = F.col("recency") <= rules.periods

    def k(c):
        return F.when(kept, F.col(c))

    def latest(c):
        return F.max(F.when(F.col("recency") == 1, F.col(c)))

    return base.groupBy("code").agg(
        F.min(k("eps")).alias("eps_annual_min_eps"),
        F.min(k("eps_growth")).alias("eps_annual_growth_min"),
        F.avg(k("eps_growth")).alias("eps_annual_growth_mean"),
        _skip_nan_max(k("eps_growth"), compat).alias("eps_annual_growth_max"),
        latest("eps").alias("eps_annual"), latest("eps_growth").alias("eps_annual_growth"),
        F.max("period_end").alias("eps_annual_date"),
        latest("sales").alias("sales_annual"), latest("sales_growth").alias("sales_annual_growth"),
        F.max("period_end").alias("sales_annual_date"),
        latest("roe").alias("roe"), F.max("period_end").alias("roe_date"))


def quarter_stats(metrics: MetricSeries, rules: ScreenRules = DEFAULT_RULES) -> DataFrame:
    """One row per code of the quarterly set: kept-period statistics and latest values.

    ``eps_quarter_accelerating``: every kept EPS difference is non-null and
    they strictly increase from the oldest kept period to the newest.  At most
    ``periods`` differences per code are collected, so the array is bounded.
    """
    base = with_recency(metrics.quarter)
    compat = getattr(metrics, "compat", False)
    kept = F.col("recency") <= rules.periods

    def k(c):
        return F.when(kept, F.col(c))

    def latest(c):
        return F.max(F.when(F.col("recency") == 1, F.col(c)))

    ordered = F.array_sort(F.collect_list(F.when(kept, F.struct(F.col("period_end"), F.col("eps_diff").alias("d")))))
    diffs = F.transform(ordered, lambda s: s["d"])
    all_present = F.count(k("eps_diff")) == F.count(F.when(kept, F.lit(1)))
    return base.groupBy("code").agg(
        F.min(k("eps")).alias("eps_quarter_min_eps"),
        F.min(k("eps_growth")).alias("eps_quarter_growth_min"),
        F.avg(k("eps_growth")).alias("eps_quarter_growth_mean"),
        _skip_nan_max(k("eps_growth"), compat).alias("eps_quarter_growth_max"),
        (all_present & F.coalesce(_strictly_increasing(diffs), F.lit(False))).alias("eps_quarter_accelerating"),
        latest("eps").alias("eps_quarter"), latest("eps_growth").alias("eps_quarter_growth"),
        F.max("period_end").alias("eps_quarter_date"),
        F.min(k("sales_growth")).alias("sales_quarter_growth_min"),
        F.avg(k("sales_growth")).alias("sales_quarter_growth_mean"),
        _skip_nan_max(k("sales_growth"), compat).alias("sales_quarter_growth_max"),
        latest("quarter_sales").alias("sales_quarter"), latest("sales_growth").alias("sales_quarter_growth"),
        F.max("period_end").alias("sales_quarter_date"))


def eps_annual_pass(rules: ScreenRules = DEFAULT_RULES) -> Column:
    return F.coalesce((F.col("eps_annual_min_eps") > 0)
                      & (F.col("eps_annual_growth_min") > rules.eps_growth_min), F.lit(False))


def eps_quarter_pass(rules: ScreenRules = DEFAULT_RULES) -> Column:
    return F.coalesce((F.col("eps_quarter_min_eps") > 0)
                      & (F.col("eps_quarter_growth_min") > rules.eps_growth_min)
                      & F.col("eps_quarter_accelerating"), F.lit(False))


def sales_pass(rules: ScreenRules = DEFAULT_RULES) -> Column:
    return (F.coalesce(F.col("sales_quarter_growth_min") > 0, F.lit(False))
            | F.coalesce(F.col("sales_quarter_growth") > rules.sales_latest_growth_min, F.lit(False)))


def roe_pass(rules: ScreenRules = DEFAULT_RULES) -> Column:
    return F.coalesce(F.col("roe") > rules.roe_min, F.lit(False))


def screen_eps_annual(metrics: MetricSeries, rules: ScreenRules = DEFAULT_RULES) -> DataFrame:
    """Annual EPS positive and growing more than 25% in each of the last three years."""
    return annual_stats(metrics, rules).where(eps_annual_pass(rules)).select(
        "code", F.col("eps_annual_min_eps").alias("min_eps"), F.col("eps_annual_growth_min").alias("min_growth"),
        F.col("eps_annual_date").alias("latest_period_end"))


def growth_accelerating(metrics: MetricSeries, rules: ScreenRules = DEFAULT_RULES) -> DataFrame:
    """code, accelerating: quarterly EPS increases strictly grow over the kept periods."""
    return quarter_stats(metrics, rules).select("code", F.col("eps_quarter_accelerating").alias("accelerating"))


def screen_eps_quarterly(metrics: MetricSeries, rules: ScreenRules = DEFAULT_RULES) -> DataFrame:
    """Quarterly EPS positive, growing over 25% each period, with growing increments."""
    return quarter_stats(metrics, rules).where(eps_quarter_pass(rules)).select(
        "code", F.col("eps_quarter_min_eps").alias("min_eps"), F.col("eps_quarter_growth_min").alias("min_growth"),
        F.col("eps_quarter_date").alias("latest_period_end"))


def screen_sales(metrics: MetricSeries, rules: ScreenRules = DEFAULT_RULES) -> DataFrame:
    """Single-quarter sales grew every kept quarter, or grew over 25% in the latest."""
    return quarter_stats(metrics, rules).where(sales_pass(rules)).select(
        "code", F.col("sales_quarter_growth_min").alias("min_growth"),
        F.col("sales_quarter_growth").alias("latest_growth"))


def screen_roe(metrics: MetricSeries, rules: ScreenRules = DEFAULT_RULES) -> DataFrame:
    """Latest annual ROE strictly above 15%."""
    return annual_stats(metrics, rules).where(roe_pass(rules)).select(
        "code", "roe", F.col("roe_date").alias("period_end"))


def company_stats(metrics: MetricSeries, rules: ScreenRules = DEFAULT_RULES, how: str = "full_outer") -> DataFrame:
    """Annual and quarterly per-company statistics side by side, with the four screen flags."""
    both = annual_stats(metrics, rules).join(quarter_stats(metrics, rules), "code", how)
    return both.withColumns({
        "pass_eps_annual": eps_annual_pass(rules), "pass_eps_quarter": eps_quarter_pass(rules),
        "pass_sales": sales_pass(rules), "pass_roe": roe_pass(rules)})


def tier_column() -> Column:
    return F.when(F.col("pass_sales") & F.col("pass_roe"), F.lit(TIER_ALL)).otherwise(F.lit(TIER_EPS_ONLY))


def screened(metrics: MetricSeries, rules: ScreenRules = DEFAULT_RULES) -> DataFrame:
    """Per-company statistics of the codes passing both EPS screens, with their tier."""
    stats = company_stats(metrics, rules, how="inner")
    return stats.where(F.col("pass_eps_annual") & F.col("pass_eps_quarter")).withColumn("tier", tier_column())


def growth_screen(metrics: MetricSeries, rules: ScreenRules = DEFAULT_RULES) -> DataFrame:
    """code, tier for codes passing both EPS screens; 'all' when sales and ROE pass too."""
    return screened(metrics, rules).select("code", "tier")


def screen_at(filings: DataFrame, days: DataFrame) -> DataFrame:
    """code, as_of, tier: the growth screen of each company on its own days, from filings disclosed by then.

    ``days`` holds code and as_of.  The screen only groups, partitions and joins
    by ``code``, so a struct of (as_of, code) keys every replay separately
    through the same plan.
    """
    known = filings.join(days, "code").where(F.col("disclosed_date") <= F.col("as_of"))
    keyed = known.withColumn("code", F.struct("as_of", "code")).drop("as_of")
    return growth_screen(MetricSeries(keyed)).select("code.code", "code.as_of", "tier")


def screen_flags(metrics: MetricSeries, universe: DataFrame,
                 rules: ScreenRules = DEFAULT_RULES) -> DataFrame:
    """Per code of ``universe``: which of the four screens it passes, and all four."""
    flags = company_stats(metrics, rules).select(
        "code", F.col("pass_eps_annual").alias("eps_annual"), F.col("pass_eps_quarter").alias("eps_quarter"),
        F.col("pass_sales").alias("sales"), F.col("pass_roe").alias("roe"))
    names = ["eps_annual", "eps_quarter", "sales", "roe"]
    out = universe.select("code").distinct().join(flags, "code", "left")
    out = out.select("code", *[F.coalesce(F.col(n), F.lit(False)).alias(n) for n in names])
    return out.withColumn("all_four", F.col("eps_annual") & F.col("eps_quarter") & F.col("sales") & F.col("roe"))


def tier_label(screen: DataFrame, universe: DataFrame) -> DataFrame:
    """Every code of ``universe`` with its screen tier, or 'other'."""
    return (universe.select("code").distinct().join(screen, "code", "left")
            .select("code", F.coalesce("tier", F.lit(TIER_OTHER)).alias("tier")))


def restrict_to(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows of ``df`` whose code is in ``codes`` (a left-semi join; duplicates in codes are harmless)."""
    return df.join(codes.select("code"), "code", "left_semi").select(*df.columns)


def selected_series(metrics: MetricSeries, screen: DataFrame) -> dict:
    """The five metric series restricted to the codes the screen selected."""
    return {name: restrict_to(metrics.get(name), screen)
            for name in ("eps_annual", "eps_quarter", "sales_annual", "sales_quarter", "roe")}
