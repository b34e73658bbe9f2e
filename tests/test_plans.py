"""Physical plan checks: one shuffle of the filings, no Python in hot paths, pushed filters."""

import re

from kabusieve.operators import report, screens, series
from kabusieve.plans import fundamentals as f
from kabusieve.plans import market as m
from kabusieve.tables import read_table


def _plan(df) -> str:
    """The executed plan; after execution, only adaptive execution's final plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def test_growth_screen_combines_filings_in_one_shuffle(spark, sf001):
    """One combining shuffle per (code, period end) feeds both report sets; then resolved rows move by code."""
    df = screens.growth_screen(series.MetricSeries(read_table(spark, sf001, "statements")))
    df.collect()
    plan = _plan(df)
    assert len(re.findall(r"\+- Exchange hashpartitioning\(code#\d+, period_end", plan)) == 1, plan
    assert len(re.findall(r"\+- Exchange hashpartitioning\(code#\d+, \d+\)", plan)) <= 2, plan
    assert "ReusedExchange" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_consolidated_report_scans_filings_once(spark, sf001):
    """The plan whose result the job writes and returns."""
    df = report.screen_report(series.MetricSeries(read_table(spark, sf001, "statements")), read_table(spark, sf001, "listed"))
    df.collect()
    plan = _plan(df)
    assert len(re.findall(r"\+- Exchange hashpartitioning\(code#\d+, period_end", plan)) == 1, plan
    assert "Python" not in plan


def test_quote_store_pushes_no_python_and_prunes(spark, sf001):
    df = m.technical_indicators(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def _columns_read(df):
    """Names of the columns that each file scan of the plan really reads."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    return [set(leaves.apply(n).requiredSchema().fieldNames()) for n in range(leaves.size())]


def test_scans_read_only_what_is_needed(spark, sf001):
    keys = {"code", "trade_date", "fetched_at", "fetch_id"}
    assert _columns_read(m.technical_indicators(spark, sf001)) == [keys | {"adj_close"}]
    filing_keys = {"disclosure_no", "code", "doc_type", "period_end"}
    assert all(read <= filing_keys | {"eps", "period_type"} for read in _columns_read(f.screen_eps_annual(spark, sf001)))


def test_windows_are_partitioned(spark, sf001):
    for df in (m.technical_indicators(spark, sf001), f.eps_growth_quarterly(spark, sf001),
               m.missing_trading_days(spark, sf001)):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        for spec in re.findall(r"windowspecdefinition\(([^,]*),", plan):
            assert "code" in spec, plan


def test_series_of_one_job_resolve_filings_once(spark, sf001):
    """Only the first write aggregates revisions; what follows reads the written frames."""
    from kabusieve.operators import series as se
    from kabusieve.plans.fundamentals import screen_once
    from kabusieve.workspace import run_folder
    written = []
    plain = se.MetricSeries.kept

    def watched(self, store):
        return plain(self, lambda df: written.append(_plan(df)) or store(df))

    se.MetricSeries.kept = watched
    try:
        screened, series = screen_once(spark, read_table(spark, sf001, "statements"), run_folder(spark, "plans"))
    finally:
        se.MetricSeries.kept = plain
    assert len(written) == 1
    for df in (screened, *series.values()):
        assert "statements.parquet" not in _plan(df) and "Window" not in _plan(df)
