"""Small hand-built tables for unit tests."""

import datetime as dt

from kabusieve.schemas import HOLIDAYS, QUOTE_FETCHES, SCREEN_HISTORY, STATEMENTS

FY = "FYFinancialStatements_Consolidated_JP"


def quarter_doc(period_type: str) -> str:
    return f"{period_type}FinancialStatements_Consolidated_JP"


def filing(code, period_end, eps="", net_sales="", profit="", equity="", doc_type=FY,
           period_type="FY", disclosure_no=None, operating_profit="", total_assets="",
           disclosed_date=None):
    pe = dt.date.fromisoformat(period_end) if isinstance(period_end, str) else period_end
    code_part = sum(ord(ch) for ch in code) % 1000
    dno = disclosure_no if disclosure_no is not None else int(pe.strftime("%Y%m%d")) * 1000 + code_part
    return (dno, disclosed_date or pe + dt.timedelta(days=40), "15:00:00", code, doc_type, period_type,
            dt.date(pe.year, 1, 1), pe, dt.date(pe.year, 1, 1), dt.date(pe.year, 12, 31),
            net_sales, operating_profit, profit, eps, total_assets, equity)


def statements(spark, rows):
    return spark.createDataFrame(rows, STATEMENTS)


def annual_eps(code, values, start_year=2018):
    return [filing(code, f"{start_year + i}-12-31", eps=str(v)) for i, v in enumerate(values)]


QUARTER_ENDS = ["03-31", "06-30", "09-30", "12-31"]
QUARTER_TYPES = ["1Q", "2Q", "3Q", "FY"]


def quarterly(code, values, field="eps", start_year=2019, start_quarter=0, **fixed):
    """Consecutive quarterly filings; FY rows carry the full-year document type.

    ``values`` may hold numbers (for ``field``) or dicts of field -> value.
    """
    rows = []
    for i, v in enumerate(values):
        k = start_quarter + i
        year, q = start_year + k // 4, k % 4
        kw = {f: str(x) for f, x in v.items()} if isinstance(v, dict) else {field: str(v)}
        kw.update(fixed)
        rows.append(filing(code, f"{year}-{QUARTER_ENDS[q]}", doc_type=quarter_doc(QUARTER_TYPES[q]),
                           period_type=QUARTER_TYPES[q], **kw))
    return rows


def fetch(fetch_id, fetched_at, code, day, close=100.0, volume=1000.0, adj_close=None, **kw):
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    at = fetched_at if isinstance(fetched_at, dt.datetime) else dt.datetime.fromisoformat(fetched_at).replace(
        tzinfo=dt.timezone.utc)
    bar = dict(open=close, high=close, low=close, close=close, volume=volume, turnover_value=close * volume,
               adjustment_factor=1.0, adj_open=close, adj_high=close, adj_low=close,
               adj_close=close if adj_close is None else adj_close, adj_volume=volume)
    bar.update(kw)
    return (fetch_id, at, code, d, *[bar[c] for c in ("open", "high", "low", "close", "volume", "turnover_value",
                                                       "adjustment_factor", "adj_open", "adj_high", "adj_low",
                                                       "adj_close", "adj_volume")])


def fetches(spark, rows):
    return spark.createDataFrame(rows, QUOTE_FETCHES)


def history(spark, rows):
    return spark.createDataFrame(
        [(dt.date.fromisoformat(d), c, n, s, t) for d, c, n, s, t in rows], SCREEN_HISTORY)


def holidays(spark, days):
    return spark.createDataFrame([(dt.date.fromisoformat(d), "closure") for d in days], HOLIDAYS)
