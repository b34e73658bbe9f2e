"""When companies will publish their next results, judged by their own past."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kabusieve.operators.filings import filter_quarterly

# Each period type and the one that follows it.
NEXT_TYPE = {"1Q": "2Q", "2Q": "3Q", "3Q": "FY", "FY": "1Q"}


def earnings_calendar(statements: DataFrame, listed: DataFrame) -> DataFrame:
    """Per listed company with a report: the next period, the expected day of its results, and whether they are late.

    A company's usual delay is the median of its reports of the expected type, or of all
    its reports if it has none.  Corrections don't count.  One aggregate per period and one per
    company give all of it; results are late as of the newest disclosure of any company.
    """
    reports = filter_quarterly(statements).where(F.col("period_type").isin(*NEXT_TYPE) & F.col("period_end").isNotNull())
    first = reports.groupBy("code", "period_end").agg(
        F.min(F.struct("disclosure_no", "disclosed_date", "period_type")).alias("r")).select(
        "code", "period_end", "r.period_type", F.date_diff("r.disclosed_date", "period_end").alias("delay"))

    def median(when="true"):
        return F.expr(f"percentile_disc(0.5) within group (order by case when {when} then delay end)").cast("int")

    companies = first.groupBy("code").agg(
        F.max(F.struct("period_end", "period_type")).alias("last"), median().alias("any_type"),
        *[median(f"period_type = '{t}'").alias(t) for t in NEXT_TYPE])
    after = F.create_map(*[F.lit(t) for pair in NEXT_TYPE.items() for t in pair])
    delays = F.create_map(*[c for t in NEXT_TYPE for c in (F.lit(t), F.col(t))])
    newest = statements.select(F.max("disclosed_date")).scalar()
    return (companies.join(listed.select("code"), "code", "left_semi")
            .withColumn("next_period_type", after[F.col("last.period_type")])
            .withColumn("next_period_end", F.last_day(F.add_months("last.period_end", 3)))
            .withColumn("usual_delay", F.coalesce(delays[F.col("next_period_type")], "any_type"))
            .withColumn("expected_date", F.date_add("next_period_end", F.col("usual_delay")))
            .select("code", F.col("last.period_end").alias("last_period_end"), "next_period_type", "next_period_end",
                    "usual_delay", "expected_date", (F.col("expected_date") < newest).alias("overdue")))
