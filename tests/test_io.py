"""Round trips for readers, writers, snapshots, landed responses and streams."""

import datetime as dt
import gzip
import json
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from kabusieve.operators.types import narrow_integers
from kabusieve.plans import streams
from kabusieve.schemas import API_RESPONSES, LISTED, QUOTE_FETCHES, STATEMENTS
from kabusieve.sinks import files
from kabusieve.sources import delimited, encodings, responses
from kabusieve.streaming import quotes as qs
from kabusieve.streaming import statements as ss
from tests.builders import fetch, fetches, filing, quarter_doc


def scratch():
    return tempfile.mkdtemp(prefix="kabusieve-test-")


def test_csv_round_trip_keeps_blanks_and_header(spark):
    folder = os.path.join(scratch(), "out")
    df = spark.createDataFrame([("0130", " 全角　名 ", 1.5, dt.date(2025, 1, 2)), ("0002", None, None, None)],
                               "code string, name string, v double, d date")
    files.write_csv(df, folder)
    files.write_csv(df, folder)
    back = files.read_csv(spark, folder, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    empty = os.path.join(scratch(), "empty")
    files.write_csv(df.limit(0), empty)
    texts = [open(os.path.join(empty, f), encoding="utf-8").read() for f in os.listdir(empty) if f.endswith(".csv")]
    assert "code,name,v,d\n" in texts


def test_tolerant_scan_null_spellings_and_missing_file(spark):
    folder = scratch()
    path = os.path.join(folder, "q.csv")
    header = "code,trade_date,open,high,low,close,volume,adj_open,adj_high,adj_low,adj_close,adj_volume\n"
    lines = ["0130,2025-01-0%d,%s,1,1,1,1,1,1,1,1,1\n" % (i + 1, tok)
             for i, tok in enumerate(["", "NULL", "null", "N/A", "n/a", "NaN"])]
    with open(path, "w") as f:
        f.write(header + "".join(lines) + "0130,2025-01-09,2.5,1,1,1,1,1,1,1,1,1\n")
    got = delimited.scan_tolerant(spark, path).orderBy("trade_date").collect()
    assert [r["open"] for r in got] == [None] * 6 + [2.5]
    assert got[0]["code"] == "0130" and got[0]["trade_date"] == "2025-01-01"
    missing = delimited.scan_tolerant(spark, os.path.join(folder, "absent.csv"))
    assert missing.count() == 0 and missing.columns[:2] == ["code", "trade_date"]


def test_grouped_numbers_and_gzip(spark):
    folder = scratch()
    header = "code,trade_date,open,high,low,close,volume,adj_open,adj_high,adj_low,adj_close,adj_volume\n"
    row = '0130,2025-01-06,"1,234,567","12,345.5",1,1,1,1,1,1,1,1\n'
    with open(os.path.join(folder, "g.csv"), "w") as f:
        f.write(header + row)
    got = delimited.scan_grouped_numbers(spark, os.path.join(folder, "g.csv")).collect()[0]
    assert got["open"] == 1234567.0 and got["high"] == 12345.5
    with gzip.open(os.path.join(folder, "z.csv.gz"), "wt") as f:
        f.write(header + "0130,2025-01-06,5,1,1,1,1,1,1,1,1,1\n")
    assert delimited.scan_gzip(spark, folder).collect()[0]["open"] == 5.0


def test_mixed_encodings(spark):
    root = scratch()
    # Made-up report rows, one file per encoding.
    text = "code,company_name,sector,tier\n0130,日本ｶﾅ　商事 ,IT,全条件\n0131,,,\n"
    for day, data in [("2025-10-01", text.encode("shift_jis")),
                      ("2025-11-01", b"\xef\xbb\xbf" + text.encode("utf-8")),
                      ("2025-12-01", text.encode("utf-8")),
                      ("2025-12-02", "code,company_name,sector,tier\n0132,Café,x,y\n".encode("latin-1"))]:
        os.makedirs(os.path.join(root, day))
        with open(os.path.join(root, day, "report.csv"), "wb") as f:
            f.write(data)
    got = encodings.scan_any_encoding(spark, root).collect()
    rows = sorted((r["run_date"].isoformat(), r["code"], r["company_name"], r["sector"], r["tier"]) for r in got)
    expected = []
    for day in ["2025-10-01", "2025-11-01", "2025-12-01"]:
        expected += [(day, "0130", "日本ｶﾅ　商事 ", "IT", "全条件"), (day, "0131", None, None, None)]
    expected.append(("2025-12-02", "0132", "Café", "x", "y"))
    assert rows == sorted(expected)


def test_shift_jis_export_replaces_unmappable(spark):
    folder = os.path.join(scratch(), "sj")
    df = spark.createDataFrame([("0130", "日本😀", "ｶﾅ　全角")], "code string, company_name string, sector string")
    files.write_shift_jis(spark, df, folder)
    raw = b"".join(open(os.path.join(folder, f), "rb").read() for f in sorted(os.listdir(folder)) if f.endswith(".csv"))
    assert raw.startswith(b"code,") and b"\r\n" in raw
    back = files.read_shift_jis_to_parquet(spark, folder, df.columns, folder + "_back").collect()[0]
    assert back["company_name"] == "日本?" and back["sector"] == "ｶﾅ　全角"
    assert spark.conf.get("spark.sql.legacy.javaCharsets", None) in (None, "false")


def test_narrow_integers(spark):
    df = spark.createDataFrame([(1, 300, 70000, None, 2 ** 40), (-5, -300, 1, None, 1)],
                               "a long, b long, c long, d long, e long")
    types = {f.name: f.dataType.simpleString() for f in narrow_integers(df).schema}
    assert types == {"a": "tinyint", "b": "smallint", "c": "int", "d": "bigint", "e": "bigint"}


def _response(rid, endpoint, query, status, body):
    return (rid, endpoint, query, dt.datetime(2025, 12, 30, tzinfo=dt.timezone.utc), status, body)


def test_landed_responses(spark):
    st = {"DisclosedDate": "2025-05-10", "DisclosedTime": "", "LocalCode": "01300",
          "DisclosureNumber": "20250510000001", "TypeOfDocument": quarter_doc("FY"), "TypeOfCurrentPeriod": "FY",
          "CurrentPeriodStartDate": "2024-04-01", "CurrentPeriodEndDate": "2025-03-31",
          "CurrentFiscalYearStartDate": "2024-04-01", "CurrentFiscalYearEndDate": "2025-03-31",
          "NetSales": "100", "OperatingProfit": "", "Profit": "5", "EarningsPerShare": "1.5",
          "TotalAssets": "", "Equity": "50"}
    info = {"Date": "2025-12-30", "Code": "01300", "CompanyName": " 商事", "CompanyNameEnglish": None,
            "Sector17Code": "1", "Sector17CodeName": "Food", "MarketCode": "0111", "MarketCodeName": "Prime"}
    rows = [
        _response(1, "/fins/statements", "code=01300", 200, json.dumps({"statements": [st, st]})),
        _response(2, "/fins/statements", "code=01301", 500, json.dumps({"message": "error"})),
        _response(3, "/fins/statements", "code=01302", None, None),
        _response(4, "/prices/daily_quotes", "code=01300", 200, '{"daily_quotes": [{"Date": "2025-'),
        _response(5, "/prices/daily_quotes", "code=01300", 200, json.dumps({"daily_quotes": []})),
        _response(6, "/listed/info", "date=2025-12-30", 200, json.dumps({"info": [info]})),
        _response(7, "/listed/info", "date=2025-12-31", 200, json.dumps({"info": []})),
        _response(8, "/listed/info", "date=2025-12-29", 200, json.dumps({"message": "x"})),
    ]
    resp = spark.createDataFrame(rows, API_RESPONSES)
    bad = {r["request_id"]: r["reason"] for r in responses.quarantine_bad_responses(resp).collect()}
    assert bad == {2: "http_error", 3: "no_response", 4: "malformed", 8: "malformed"}
    listed = responses.collect_listed(resp, spark.createDataFrame([], delimited.LISTED)).collect()
    assert [(r["code"], r["company_name"], r["info_date"]) for r in listed] == [("01300", " 商事", dt.date(2025, 12, 30))]
    filings = responses.collect_statements(resp, spark.createDataFrame([("01300",)], "code string")).collect()
    assert len(filings) == 1
    f = filings[0]
    assert f["disclosure_no"] == 20250510000001 and f["disclosed_time"] is None
    assert f["operating_profit"] == "" and f["period_end"] == dt.date(2025, 3, 31)
    stored = spark.createDataFrame([filing("01300", "2025-03-31", eps="9", disclosure_no=20250510000001),
                                    filing("01300", "2024-03-31", eps="3", disclosure_no=20240510000001)], STATEMENTS)
    merged = {r["disclosure_no"]: r["eps"] for r in responses.refresh_statements(stored, resp).collect()}
    assert merged == {20250510000001: "1.5", 20240510000001: "3"}


def test_listed_kept_when_no_listing_has_records(spark):
    resp = spark.createDataFrame([_response(1, "/listed/info", "date=2025-12-30", 200, '{"info": []}')], API_RESPONSES)
    current = spark.createDataFrame([("01300", "x", None, "1", "s", "0111", "Prime", dt.date(2025, 1, 1))],
                                    delimited.LISTED)
    assert responses.collect_listed(resp, current).collect() == current.collect()


def test_quote_stream_appends_and_restarts(spark):
    folder = scratch()
    landing, store, ckpt = (os.path.join(folder, p) for p in ("landing", "store", "ckpt"))
    first = [fetch(1, "2025-01-05T00:00:00", "A", d, close=10.0) for d in ["2025-01-02", "2025-01-03"]]
    second = ([fetch(2, "2025-01-07T00:00:00", "A", d, close=11.0, volume=5.0)
               for d in ["2025-01-02", "2025-01-03", "2025-01-06"]]
              + [fetch(3, "2025-01-07T00:00:00", "B", "2025-01-06", close=20.0)])
    fetches(spark, first).coalesce(1).write.mode("append").parquet(landing)
    qs.start_quote_append(spark, landing, store, ckpt).awaitTermination()
    fetches(spark, second).coalesce(1).write.mode("append").parquet(landing)
    qs.start_quote_append(spark, landing, store, ckpt).awaitTermination()
    qs.start_quote_append(spark, landing, store, ckpt).awaitTermination()
    got = sorted((r["code"], r["trade_date"].isoformat(), r["close"]) for r in qs.read_store(spark, store).collect())
    assert got == [("A", "2025-01-02", 10.0), ("A", "2025-01-03", 10.0), ("A", "2025-01-06", 11.0),
                   ("B", "2025-01-06", 20.0)]


def test_statement_stream_keeps_newest_revision(spark):
    folder = scratch()
    landing, table, ckpt = (os.path.join(folder, p) for p in ("landing", "latest", "ckpt"))
    newer = filing("A", "2025-03-31", eps="2", disclosure_no=2, doc_type=quarter_doc("1Q"), period_type="1Q")
    older = filing("A", "2025-03-31", eps="1", disclosure_no=1, doc_type=quarter_doc("1Q"), period_type="1Q")
    spark.createDataFrame([newer], STATEMENTS).coalesce(1).write.mode("append").parquet(landing)
    ss.start_latest_revisions(spark, landing, table, ckpt).awaitTermination()
    spark.createDataFrame([older, older], STATEMENTS).coalesce(1).write.mode("append").parquet(landing)
    ss.start_latest_revisions(spark, landing, table, ckpt).awaitTermination()
    got = ss.read_latest(spark, table).collect()
    assert [(r["disclosure_no"], r["eps"]) for r in got] == [(2, "2")]
    assert got[0]["doc_type"] == quarter_doc("1Q")


def test_quote_store_layout_and_pruning(spark):
    from kabusieve.operators.quotes import build_quote_store
    from kabusieve.sinks import tables
    path = os.path.join(scratch(), "store")
    rows = [fetch(1, "2025-03-01T00:00:00", c, d) for c in ("B", "A") for d in ("2025-01-30", "2025-02-03")]
    tables.write_quote_store(build_quote_store(fetches(spark, rows)), path)
    assert sorted(os.listdir(path))[:2] == ["_SUCCESS", "month=2025-01"] or "month=2025-01" in os.listdir(path)
    feb = tables.read_quote_store(spark, path, start=dt.date(2025, 2, 1))
    plan = feb._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan
    assert sorted((r["code"], r["trade_date"].isoformat()) for r in feb.collect()) == [
        ("A", "2025-02-03"), ("B", "2025-02-03")]


def test_stored_quotes_are_in_order_in_every_file(spark):
    from kabusieve.operators.quotes import build_quote_store, quote_order
    from kabusieve.sinks import tables
    days = [dt.date(2025, 1, 28) + dt.timedelta(n) for n in range(8)]
    codes = [f"{n * 7919 % 100000:05d}" for n in range(40)]
    store = build_quote_store(fetches(spark, [fetch(1, "2025-03-01T00:00:00", c, str(d)) for c in codes for d in days]))
    path = os.path.join(scratch(), "store")
    tables.write_quote_store(store, path)
    files = [os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")]
    for file in files:
        rows = [(r.trade_date, r.code) for r in spark.read.parquet(file).collect()]
        assert rows == sorted(rows)
    placed = quote_order(store).orderBy("pos").collect()
    assert [(r.trade_date, r.code) for r in placed] == sorted((d, c) for c in codes for d in days)
    assert [r.pos for r in placed] == list(range(1, 321))


def test_text_columns_are_found_by_name(spark):
    folder = scratch()
    names = [f.name for f in LISTED]
    with open(os.path.join(folder, "listed.csv"), "w", encoding="utf-8") as f:
        # A made-up company with its columns in reverse order.
        f.write(",".join(["extra", *names[::-1]]) + "\nx," + ",".join(
            "2025-01-06" if n == "info_date" else f"<{n}>" for n in names[::-1]) + "\n")
    row = delimited.scan_listed(spark, os.path.join(folder, "listed.csv")).first()
    assert row.code == "<code>" and row.company_name == "<company_name>" and row.info_date == dt.date(2025, 1, 6)
    with open(os.path.join(folder, "short.csv"), "w", encoding="utf-8") as f:
        f.write("code\n0130\n")
    with pytest.raises(ValueError):
        delimited.scan_listed(spark, os.path.join(folder, "short.csv"))
    with pytest.raises(AnalysisException):
        delimited.scan_statements(spark, os.path.join(folder, "absent.csv"))


def test_wide_reports_with_line_breaks(spark):
    root = scratch()
    os.makedirs(os.path.join(root, "2025-12-01"))
    extra = [f"x{n}" for n in range(100)]
    with open(os.path.join(root, "2025-12-01", "report.csv"), "wb") as f:
        # A made-up report whose wanted columns come last.
        f.write((",".join([*extra, "code", "company_name", "sector", "tier"]) + "\r\n"
                 + ",".join(["1"] * 100 + ["0130", '"Alpha\nHoldings"', "", "all"]) + "\r\n\r\n").encode("utf-8-sig"))
    got = encodings.scan_any_encoding(spark, root).collect()
    assert [tuple(r) for r in got] == [(dt.date(2025, 12, 1), "0130", "Alpha\nHoldings", None, "all")]


def test_landed_responses_are_judged_by_record(spark):
    # Made-up bodies: a number sent as text, text after the object, a second object, a cut-off body, no array.
    bodies = ['{"daily_quotes": [{"Code": "1", "Date": "2025-01-06", "Open": "12.5", "Close": "n/a"}, {"Code": "2", "Open": 3}]}',
              '{"daily_quotes": []} trailing', '{"daily_quotes": []}}', '{"daily_quotes": []},{"daily_quotes": []}',
              '{"daily_quotes": [{"Code": "1"}', '{"daily_quotes": 5}']
    rows = [(n, responses.QUOTES_ENDPOINT, "code=1", 200, body) for n, body in enumerate(bodies)]
    landed = spark.createDataFrame(rows, "request_id long, endpoint string, query string, status int, body string")
    assert sorted(r.request_id for r in responses.quarantine_bad_responses(landed).collect()) == [1, 2, 3, 4, 5]
    bars = responses.fetched_bars(landed).orderBy("code").collect()
    assert [(r.code, r.open, r.close) for r in bars] == [("1", 12.5, None), ("2", 3.0, None)]


def test_report_columns_found_by_header(spark):
    root = scratch()
    os.makedirs(os.path.join(root, "2025-12-01"))
    # Made-up report with extra columns in another order.
    text = "tier,eps_annual,code,sector,company_name\n全条件,1.5,0130,IT,\"Alpha, Inc.\"\n"
    with open(os.path.join(root, "2025-12-01", "report.csv"), "wb") as f:
        f.write(text.encode("shift_jis"))
    got = encodings.scan_any_encoding(spark, root).collect()
    assert [tuple(r) for r in got] == [(dt.date(2025, 12, 1), "0130", "Alpha, Inc.", "IT", "全条件")]


def land_apart(spark, rows, schema, landing):
    """One file for each row."""
    for row in rows:
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(landing)


def batches(spark, store):
    return {r[0] for r in spark.read.parquet(store).select("batch_id").distinct().collect()}


def test_a_batch_of_indicators_takes_all_files_that_have_landed(spark):
    folder = scratch()
    rows = [fetch(n, f"2025-01-0{n + 1}T00:00:00", "A", f"2025-01-0{n}") for n in (1, 2, 3)]
    land_apart(spark, rows, QUOTE_FETCHES, f"{folder}/landing")
    got = streams.indicators_stream(spark, f"{folder}/landing", folder=f"{folder}/job")
    assert got.count() == 3
    assert batches(spark, f"{folder}/job/store") == {0}


def test_only_filings_that_the_screen_reads_are_screened(spark):
    folder = scratch()
    rows = [filing("A", "2024-12-31"), filing("A", "2025-03-31", doc_type="EarnForecastRevision"), filing("B", "2024-12-31", doc_type="Other")]
    land_apart(spark, rows, STATEMENTS, f"{folder}/landing")
    assert streams.screen_change_stream(spark, f"{folder}/landing", folder=f"{folder}/job").collect() == []
    states = spark.read.parquet(f"{folder}/job/store/states").collect()
    assert [(r.code, r.disclosed_date, r.tier, r.batch_id) for r in states] == [("A", rows[0][1], None, 0)]


def test_a_batch_of_revisions_takes_all_files_that_have_landed(spark):
    folder = scratch()
    rows = [filing("A", "2025-03-31", eps=str(n), disclosure_no=n, doc_type=quarter_doc("1Q")) for n in (2, 3, 1)]
    land_apart(spark, rows, STATEMENTS, f"{folder}/landing")
    got = streams.statements_stream_latest(spark, f"{folder}/landing", folder=f"{folder}/job").collect()
    assert [r.eps for r in got] == ["3"]
    assert batches(spark, f"{folder}/job/latest") == {0}


def test_a_batch_stores_only_revisions_newer_than_the_stored_ones(spark):
    folder = scratch()
    for n in (2, 1, 3):
        row = filing("A", "2025-03-31", eps=str(n), disclosure_no=n, doc_type=quarter_doc("1Q"))
        land_apart(spark, [row], STATEMENTS, f"{folder}/landing")
        got = streams.statements_stream_latest(spark, f"{folder}/landing", folder=f"{folder}/job").collect()
        assert [r.eps for r in got] == [str(max(n, 2))]
    assert batches(spark, f"{folder}/job/latest") == {0, 2}
    assert not os.path.exists(f"{folder}/job/checkpoint/state")
