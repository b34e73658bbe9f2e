"""The quote store's versions, filings as they were known, and falls of share prices."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from kabusieve.operators import filings
from kabusieve.operators.drawdowns import drawdown_recoveries
from kabusieve.operators.quotes import build_quote_store, repair_splits
from kabusieve.sinks.versions import QuoteVersions
from kabusieve.tables import read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def fetches(spark, odd):
    """The fetches of four days."""
    table = read_table(spark, odd, "quote_fetches")
    days = [r[0] for r in table.select(F.to_date("fetched_at")).distinct().orderBy(F.to_date("fetched_at")).collect()]
    return table.where(F.to_date("fetched_at").isin(days[-4:])), days[-4:]


def test_each_version_is_the_store_of_its_day(spark, fetches):
    table, days = fetches
    day = F.to_date("fetched_at")
    store = QuoteVersions(spark, tempfile.mkdtemp(prefix="kabusieve-test-"))
    assert store.read().count() == 0 and store.current() is None
    store.load(table.where(day <= F.lit(days[1])))
    store.load(table)
    store.load(table)
    assert [r.load_date for r in store.versions().orderBy("version").collect()] == days
    for version, last in enumerate(days, 1):
        assert rows(store.read(version)) == rows(build_quote_store(table.where(day <= F.lit(last))))
    store.compact()
    assert store.current() == 4 and rows(store.read()) == rows(build_quote_store(table)) and rows(store.read(3)) != []
    store.restore(2)
    assert rows(store.read()) == rows(build_quote_store(table.where(day <= F.lit(days[1]))))
    assert store.versions().count() == 4
    with pytest.raises(ValueError):
        store.read(9)


@pytest.mark.parametrize("step", ["_write", "_publish"])
def test_a_repair_that_breaks_off_leaves_the_store_complete(spark, fetches, monkeypatch, step):
    store = QuoteVersions(spark, tempfile.mkdtemp(prefix="kabusieve-test-"))
    store.load(fetches[0])
    before = rows(store.read())
    plain = getattr(store, step)

    def broken(given):
        if step == "_write":
            plain(given)
        raise RuntimeError("stopped")

    monkeypatch.setattr(store, step, broken)
    with pytest.raises(RuntimeError):
        store.replace(repair_splits(store.read()), dt.date(2025, 12, 30))
    monkeypatch.undo()
    assert store.current() == 4 and rows(store.read()) == before
    store.replace(repair_splits(store.read()), dt.date(2025, 12, 30))
    assert store.current() == 5 and rows(store.read()) == rows(repair_splits(store.read(4)))


def test_any_past_state_of_the_filings(spark, odd):
    statements = read_table(spark, odd, "statements")
    spans = filings.known_spans(statements)
    columns = ["report_set", "disclosure_no", "code", "period_end", "eps"]
    for day in (dt.date(2019, 5, 14), dt.date(2023, 8, 10), dt.date(2030, 1, 1)):
        known = filings.ResolvedFilings(statements.where(F.col("disclosed_date") <= F.lit(day))).tagged()
        assert rows(filings.known_on(spans, day).select(*columns)) == rows(known.select(*columns))


def test_falls_and_recoveries(spark):
    prices = {"A": [100, 80, 90, 100, 100, 70, 60, 60, 99], "B": [50, 41, 50, 30, None, 0, 55, 56], "C": [3, 2, 1]}
    day = lambda n: dt.date(2025, 1, 1) + dt.timedelta(n)
    table = spark.createDataFrame([(c, day(n), None if p is None else float(p)) for c, x in prices.items() for n, p in enumerate(x)],
                                  "code string, trade_date date, adj_close double")
    found = [tuple(r)[:6] for r in drawdown_recoveries(table).orderBy("code", "peak_date").collect()]
    assert found == [("A", day(0), 100, day(1), 80, day(3)), ("A", day(4), 100, day(6), 60, None),
                     ("B", day(2), 50, day(3), 30, day(6)), ("C", day(0), 3, day(2), 1, None)]
