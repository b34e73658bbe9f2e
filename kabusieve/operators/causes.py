"""Why companies enter, leave or change tier in the growth screen."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kabusieve.operators import screens as sc
from kabusieve.operators.filings import filter_quarterly
from kabusieve.operators.series import FILING_VALUES, MetricSeries

RULES = ["eps_annual", "eps_quarter", "sales", "roe"]


def rules_after_filings(statements: DataFrame) -> DataFrame:
    """code, disclosed_date, disclosure_no and whether each rule passes once that filing is known.

    Filings become known by day, and within a day by number.  Only period reports can
    change a rule, so other documents have no row; repeated filings count once.
    """
    reports = filter_quarterly(statements).where("disclosed_date is not null and period_end is not null").dropDuplicates(
        ["disclosure_no"])
    place = F.struct("disclosed_date", "disclosure_no")
    known = reports.join(reports.select("code", place.alias("newest")), "code").where(place <= F.col("newest"))
    # The screens only group, partition and join by code, so each state of a company is keyed as one of its own.
    keyed = known.withColumn("code", F.struct("code", "newest")).drop("newest")
    return sc.company_stats(MetricSeries(keyed, columns=FILING_VALUES)).select(
        "code.code", "code.newest.*", *[f"pass_{r}" for r in RULES])


def screen_change_causes(statements: DataFrame) -> DataFrame:
    """For each change of a company's tier, the rules that flipped that day and the filing that flipped each.

    A rule may flip several times within a day: the last flip decides.
    """
    by_filing = Window.partitionBy("code").orderBy("disclosed_date", "disclosure_no")
    by_day = Window.partitionBy("code").orderBy("disclosed_date")

    def before(column, window):
        return F.coalesce(F.lag(column).over(window), F.lit(False))

    flips = rules_after_filings(statements).withColumns({
        f"by_{r}": F.when(F.col(f"pass_{r}") != before(f"pass_{r}", by_filing), F.col("disclosure_no")) for r in RULES})
    days = flips.groupBy("code", "disclosed_date").agg(
        *[F.max_by(f"pass_{r}", "disclosure_no").alias(f"pass_{r}") for r in RULES],
        *[F.max(f"by_{r}").alias(f"by_{r}") for r in RULES])
    tiers = days.withColumn("tier", F.when(F.col("pass_eps_annual") & F.col("pass_eps_quarter"), sc.tier_column()))
    changes = tiers.withColumns({"previous_tier": F.lag("tier").over(by_day),
                                 **{f"before_{r}": before(f"pass_{r}", by_day) for r in RULES}}).where(
        ~F.col("tier").eqNullSafe(F.col("previous_tier")))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(f"pass_{r}").alias("passes"),
                               F.col(f"before_{r}").alias("before"), F.col(f"by_{r}").alias("disclosure_no")) for r in RULES])
    return changes.select("code", "disclosed_date", "previous_tier", "tier", F.inline(rules)).where(
        "passes != before").drop("before")
