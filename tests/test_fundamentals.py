"""Hand-computed cases for conversion, revisions, growth and the screens."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from kabusieve.functions.numeric import number_or_zero
from kabusieve.operators import report as rp
from kabusieve.operators import screens as sc
from kabusieve.operators import series as se
from kabusieve.operators.filings import ResolvedFilings, financial_ratios
from tests.builders import FY, annual_eps, filing, quarterly, statements


def codes(df):
    return sorted(r["code"] for r in df.select("code").collect())


def test_numeric_text_conversion(spark):
    df = spark.createDataFrame([("123.45",), ("-12.5",), ("",), ("nan",), (None,), ("NaN",), (" 7 ",),
                                ("1e3",), ("12abc",), ("+.5",), ("inf",)], "t string")
    got = [r[0] for r in df.select(number_or_zero("t")).collect()]
    assert got == [123.45, -12.5, 0.0, 0.0, 0.0, 0.0, 7.0, 1000.0, 0.0, 0.5, 0.0]


def test_latest_revision_keeps_highest_disclosure_and_drops_null(spark):
    rows = [filing("A", "2020-12-31", eps="1", disclosure_no=1),
            filing("A", "2020-12-31", eps="2", disclosure_no=2),
            filing("A", "2020-12-31", eps="2", disclosure_no=2),
            filing("A", "2020-12-31", eps="9", disclosure_no=None)]
    rows[3] = (None,) + rows[3][1:]
    r = ResolvedFilings(statements(spark, rows))
    got = r.annual.collect()
    assert [(x["disclosure_no"], x["eps"]) for x in got] == [(2, "2")]


def test_decumulate_ytd(spark):
    rows = quarterly("A", [100, 250, 450, 700, 120], field="net_sales")
    d = se.decumulate_ytd(ResolvedFilings(statements(spark, rows)).quarterly).orderBy("period_end")
    assert [r["quarter_sales"] for r in d.collect()] == [100, 150, 200, 250, 120]
    late = quarterly("B", [250, 450], field="net_sales", start_quarter=1)
    d = se.decumulate_ytd(ResolvedFilings(statements(spark, late)).quarterly).orderBy("period_end")
    assert [r["quarter_sales"] for r in d.collect()] == [None, 200]


@pytest.mark.parametrize("values,passes", [
    ([100, 130, 170, 230], True),
    ([64, 80, 120, 180], False),      # one growth is exactly 0.25
    ([100, 200], True),               # two rows are enough
    ([100], False),                   # one row has no growth
    ([-10, 10, 20, 40], False),       # growth from a negative base is -2
])
def test_screen_eps_annual(spark, values, passes):
    m = se.MetricSeries(statements(spark, annual_eps("A", values)))
    assert codes(sc.screen_eps_annual(m)) == (["A"] if passes else [])


@pytest.mark.parametrize("values,passes", [
    ([10, 20, 40, 80], True),
    ([20, 40, 80], False),            # the oldest kept difference is null
    ([10, 20, 30, 40], False),        # equal differences
])
def test_screen_eps_quarterly(spark, values, passes):
    m = se.MetricSeries(statements(spark, quarterly("A", values)))
    assert codes(sc.screen_eps_quarterly(m)) == (["A"] if passes else [])


def _single_quarters_to_ytd(values):
    ytd, out = 0, []
    for i, v in enumerate(values):
        ytd = v if i % 4 == 0 else ytd + v
        out.append(ytd)
    return out


@pytest.mark.parametrize("single,passes", [
    ([100, 110, 115, 116], True),     # always growing, though slowing
    ([100, 90, 80, 120], True),       # latest growth is 0.5
    ([100, 90, 100, 110], False),     # neither branch
])
def test_screen_sales(spark, single, passes):
    rows = quarterly("A", _single_quarters_to_ytd(single), field="net_sales")
    m = se.MetricSeries(statements(spark, rows))
    assert codes(sc.screen_sales(m)) == (["A"] if passes else [])


def test_screen_roe(spark):
    rows = [filing("A", "2020-12-31", profit="16", equity="100"),
            filing("B", "2020-12-31", profit="15", equity="100"),
            filing("C", "2020-12-31", profit="5", equity="0"),
            filing("D", "2020-12-31", profit="5", equity="")]
    m = se.MetricSeries(statements(spark, rows))
    assert codes(sc.screen_roe(m)) == ["A"]
    roes = {r["code"]: r["roe"] for r in m.roe.collect()}
    assert roes["C"] is None and roes["D"] is None and math.isclose(roes["A"], 0.16)


def _screen_rows():
    """A passes every screen; B passes the EPS screens only (ROE 10%); C fails EPS."""
    eps = [1, 2, 3, 5, 10, 20, 40, 80]
    sales = [50, 100, 150, 200, 100, 210, 330, 460]

    def company(code, profit, eps_values):
        vals = [{"eps": e, "net_sales": s} for e, s in zip(eps_values, sales)]
        rows = quarterly(code, vals, start_year=2018)
        fy = rows[-1]
        rows[-1] = fy[:12] + (str(profit),) + fy[13:15] + ("100",)
        return rows

    return company("A", 30, eps) + company("B", 10, eps) + company("C", 30, [1, 2, 3, 5, 10, 20, 30, 40])


def test_growth_screen_tiers(spark):
    st = statements(spark, _screen_rows())
    m = se.MetricSeries(st)
    screen = {r["code"]: r["tier"] for r in sc.growth_screen(m).collect()}
    assert screen == {"A": "all", "B": "eps_only"}
    flags = {r["code"]: r for r in sc.screen_flags(m, st).collect()}
    assert flags["A"]["all_four"] and not flags["B"]["all_four"] and not flags["C"]["eps_quarter"]
    labels = {r["code"]: r["tier"] for r in sc.tier_label(sc.growth_screen(m), st).collect()}
    assert labels == {"A": "all", "B": "eps_only", "C": "other"}


def test_financial_ratios_zero_divisor(spark):
    rows = [filing("A", "2020-12-31", profit="10", equity="0", total_assets="200", net_sales="100",
                   operating_profit="20"),
            filing("A", "2020-12-31", profit="10", equity="0", total_assets="200", net_sales="100",
                   operating_profit="20")]
    r = financial_ratios(statements(spark, rows)).collect()
    assert len(r) == 1
    r = r[0]
    assert r["roe_pct"] is None
    assert math.isclose(r["roa_pct"], 5.0) and math.isclose(r["operating_margin_pct"], 20.0)
    assert math.isclose(r["net_margin_pct"], 10.0) and r["equity_ratio_pct"] == 0.0
    assert math.isclose(r["asset_turnover"], 0.5)


def test_last_n_periods_keeps_growth_of_full_history(spark):
    m = se.MetricSeries(statements(spark, annual_eps("A", [100, 200, 300, 400])))
    kept = sc.kept_periods(m, "eps_annual").orderBy("period_end").collect()
    assert [r["recency"] for r in kept] == [3, 2, 1]
    assert kept[0]["growth"] == pytest.approx(1.0)


def _listed(spark, **names):
    return spark.createDataFrame(
        [(code, name, None, "1", "Tech", "0111", "Prime", None) for code, name in names.items()],
        "code string, company_name string, company_name_en string, sector17_code string, "
        "sector17_name string, market_code string, market_name string, info_date date")


def test_consolidated_report_values_and_order(spark):
    m = se.MetricSeries(statements(spark, _screen_rows()))
    report = rp.consolidated_report(m, sc.growth_screen(m), _listed(spark, A="Alpha", B="Beta", C="Gamma"))
    assert report.columns == rp.REPORT_COLUMNS
    rows = rp.report_order(report).collect()
    assert [(r["code"], r["tier"]) for r in rows] == [("B", "eps_only"), ("A", "all")]
    end = dt.date(2019, 12, 31)
    # Quarterly sales are 100, 110, 120 and 130 in the last year.
    assert list(rows[0]) == [
        "B", "Beta", "Tech", "0111", "eps_only",
        80.0, 15.0, end, 15.0, 15.0, 15.0,
        80.0, 1.0, end, 1.0, 1.0, 1.0,
        460.0, pytest.approx(1.3), end,
        130.0, pytest.approx(1 / 12), end, pytest.approx(1 / 12), pytest.approx((1 / 10 + 1 / 11 + 1 / 12) / 3), pytest.approx(1 / 10),
        pytest.approx(0.1), end]


def test_watchlist_and_listed_metrics(spark):
    m = se.MetricSeries(statements(spark, _screen_rows()))
    listed = _listed(spark, A="Alpha", B="Beta", N="New")
    watch = spark.createDataFrame([("A",), ("N",), ("N",), ("gone",)], "code string")
    end = dt.date(2019, 12, 31)
    rows = sorted(map(list, rp.watchlist_metrics(m, watch, listed).collect()))
    assert rows == [["A", "Alpha", "Tech", "0111", 80.0, 15.0, end, 80.0, 1.0, end, 460.0, pytest.approx(1.3),
                     130.0, pytest.approx(1 / 12), pytest.approx(0.3)],
                    ["N", "New", "Tech", "0111"] + [None] * 11]
    rows = sorted(map(list, rp.listed_metrics(m, listed).collect()))
    assert rows == [["A", "Alpha", "Tech", "0111", 80.0, 80.0, 460.0, 130.0, pytest.approx(0.3)],
                    ["B", "Beta", "Tech", "0111", 80.0, 80.0, 460.0, 130.0, pytest.approx(0.1)],
                    ["N", "New", "Tech", "0111"] + [None] * 5]


def test_top_targets_are_the_first_codes_of_their_tier(spark):
    screen = spark.createDataFrame([("D", "all"), ("B", "all"), ("A", "eps_only"), ("C", "all")], "code string, tier string")
    listed = _listed(spark, A="a", B="b", D="d")
    # C takes a place although it is no longer listed.
    assert codes(rp.top_n_targets(screen, listed, 2)) == ["B"]
    assert codes(rp.top_n_targets(screen, listed, 3)) == ["B", "D"]
    assert codes(rp.top_n_targets(screen, listed, 3, "eps_only")) == ["A"]


def test_project_available_skips_missing_columns(spark):
    table = spark.createDataFrame([("A", 1, 2)], "code string, x int, y int")
    mapping = [("y", "second"), ("absent", "third"), ("code", "code"), ("x", "first")]
    got = rp.project_available(table, mapping, "m_")
    assert got.columns == ["m_second", "code", "m_first"] and list(got.first()) == [2, "A", 1]


def test_doc_type_filters_are_exact(spark):
    rows = [filing("A", "2020-12-31", eps="1", doc_type=FY),
            filing("A", "2021-12-31", eps="1", doc_type="FYFinancialStatements_Consolidated_IFRS"),
            filing("A", "2022-12-31", eps="1", doc_type="fyfinancialstatements_consolidated_jp")]
    r = ResolvedFilings(statements(spark, rows))
    assert r.annual.count() == 1 and r.quarterly.count() == 1
    assert r.annual.where(F.col("doc_type") != FY).count() == 0


def test_compat_numeric_cleanup(spark):
    df = spark.createDataFrame([("123.45",), ("-12.5",), ("",), ("nan",), (None,)], "t string")
    got = [r[0] for r in df.select(number_or_zero("t", compat=True)).collect()]
    assert got[0] == pytest.approx(102030.0405) and got[1:] == [0.0, 0.0, 0.0, 0.0]


def test_compat_roe_zero_equity_passes(spark):
    rows = [filing("A", "2020-12-31", profit="16", equity="100"),
            filing("B", "2020-12-31", profit="15", equity="100"),
            filing("C", "2020-12-31", profit="5", equity="0")]
    m = se.MetricSeries(statements(spark, rows), compat=True)
    # The legacy cleanup reads "16" as 1060 and "100" as 100000, so only the
    # zero-equity filing (an infinite ROE) passes.
    assert codes(sc.screen_roe(m)) == ["C"]


def test_latest_metrics_and_trailing_growth(spark):
    m = se.MetricSeries(statements(spark, [r for r in _screen_rows() if r[3] == "A"]))
    latest = {r["series"]: (r["value"], r["growth"]) for r in rp.latest_metrics(m).collect()}
    assert latest["eps_annual"] == (80.0, 15.0) and latest["eps_quarter"] == (80.0, 1.0)
    assert latest["sales_annual"] == pytest.approx((460.0, 1.3))
    assert latest["sales_quarter"] == pytest.approx((130.0, 130 / 120 - 1))
    assert latest["roe"] == (0.3, None)
    trailing = {r["series"]: (r["growth_min"], r["growth_mean"], r["growth_max"]) for r in rp.trailing_growth_stats(m).collect()}
    assert trailing["eps_annual"] == (15.0, 15.0, 15.0) and trailing["eps_quarter"] == (1.0, 1.0, 1.0)
    assert trailing["sales_quarter"] == pytest.approx((1 / 12, (1 / 10 + 1 / 11 + 1 / 12) / 3, 1 / 10))
