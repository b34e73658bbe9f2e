"""Properties: de-cumulation sums back, results ignore row order and partitioning."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kabusieve.operators import screens as sc
from kabusieve.operators import series as se
from kabusieve.operators.filings import ResolvedFilings
from kabusieve.tables import read_table
from tests.builders import quarterly, statements


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10_000), min_size=4, max_size=12))
def test_single_quarters_sum_back_to_year_to_date(spark, singles):
    ytd, acc = [], 0
    for i, v in enumerate(singles):
        acc = v if i % 4 == 0 else acc + v
        ytd.append(acc)
    rows = quarterly("A", ytd, field="net_sales", start_year=2015)
    out = se.decumulate_ytd(ResolvedFilings(statements(spark, rows)).quarterly).orderBy("period_end").collect()
    assert [r["quarter_sales"] for r in out] == [float(v) for v in singles]


def test_screen_ignores_row_order_and_partitioning(spark, sf001):
    st_ = read_table(spark, sf001, "statements")
    base = sorted(tuple(r) for r in sc.growth_screen(se.MetricSeries(st_)).collect())
    shuffled = st_.withColumn("_k", F.rand(7)).orderBy("_k").drop("_k").repartition(5)
    again = sorted(tuple(r) for r in sc.growth_screen(se.MetricSeries(shuffled)).collect())
    assert base == again and base
