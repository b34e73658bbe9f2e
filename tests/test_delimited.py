"""CSV files exchanged with a standard reader and writer."""

import csv
import glob
import os
import tempfile

import pytest

from kabusieve.schemas import LISTED, STATEMENTS
from kabusieve.sinks import files
from kabusieve.sources import delimited, encodings

#: Names that are made up for the test, with all characters that matter to the format.
NAMES = ['A "B", C', '"quoted"', "A\\B Holdings", "ends in \\", "two\nlines", "comma, comma", '""', '\\"', " blanks ", "'single'",
         "carriage\r\nreturn", '"\n",', "x" * 200_000, "　全角", "plain"]


def scratch():
    return tempfile.mkdtemp(prefix="kabusieve-test-")


def written_by_csv(path, header, rows, encoding="utf-8"):
    with open(path, "w", encoding=encoding, newline="") as file:
        csv.writer(file).writerows([header, *rows])


def read_by_csv(folder, encoding="utf-8"):
    csv.field_size_limit(1 << 20)
    rows = []
    for path in glob.glob(os.path.join(folder, "*.csv")):
        with open(path, encoding=encoding, newline="") as file:
            rows += list(csv.reader(file))[1:]
    return rows


def test_company_list_of_a_standard_writer(spark):
    path = os.path.join(scratch(), "listed.csv")
    written_by_csv(path, LISTED.fieldNames(), [
        [f"{n:07}", name, "", "01", "Food", "0111", "Prime", "2025-01-06"] for n, name in enumerate(NAMES)])
    rows = delimited.scan_listed(spark, path).orderBy("code").collect()
    assert [r.company_name for r in rows] == [n.replace("\r\n", "\n") for n in NAMES]  # the file's own line end is read as \n
    assert {(r.company_name_en, r.sector17_code, r.market_name, str(r.info_date)) for r in rows} == {(None, "01", "Prime", "2025-01-06")}


def test_statements_of_a_standard_writer(spark):
    path = os.path.join(scratch(), "statements.csv")
    places = {name: n for n, name in enumerate(STATEMENTS.fieldNames())}
    rows = []
    for n, name in enumerate(NAMES):
        row = [""] * len(places)
        row[places["disclosure_no"]], row[places["doc_type"]], row[places["equity"]] = n, name, "1,000"
        rows.append(row)
    written_by_csv(path, list(places), rows)
    found = delimited.scan_statements(spark, path).orderBy("disclosure_no").collect()
    assert [(r.doc_type, r.equity, r.eps) for r in found] == [(name, "1,000", None) for name in (n.replace("\r\n", "\n") for n in NAMES)]


def test_a_standard_reader_reads_written_tables(spark):
    folder = os.path.join(scratch(), "out")
    table = spark.createDataFrame([(f"{n:02}", name) for n, name in enumerate([*NAMES, None])], "code string, name string")
    files.write_csv(table, folder)
    assert sorted(read_by_csv(folder)) == [[f"{n:02}", name] for n, name in enumerate([*NAMES, ""])]
    assert sorted(files.read_csv(spark, folder, table.schema).collect()) == sorted(table.collect())


def test_a_standard_reader_reads_shift_jis(spark):
    folder = os.path.join(scratch(), "out")
    names = [n for n in NAMES if "\n" not in n]
    table = spark.createDataFrame([(f"{n:02}", name) for n, name in enumerate(names)], "code string, name string")
    files.write_shift_jis(spark, table, folder)
    # The code page writes a backslash as the yen sign's byte, which reads back as a backslash.
    assert sorted(read_by_csv(folder, "cp932")) == [[f"{n:02}", name] for n, name in enumerate(names)]
    back = files.read_shift_jis_to_parquet(spark, folder, table.columns, folder + "_back")
    assert sorted(tuple(r) for r in back.collect()) == [(f"{n:02}", name) for n, name in enumerate(names)]


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig", "shift_jis"])
def test_reports_of_a_standard_writer_in_any_encoding(spark, encoding):
    root = scratch()
    names = [n for n in NAMES if encoding != "shift_jis" or "\\" not in n]
    os.makedirs(os.path.join(root, "2025-10-01"))
    written_by_csv(os.path.join(root, "2025-10-01", "report.csv"), encodings.REPORT_FIELDS,
                   [[f"{n:07}", name, "", "all"] for n, name in enumerate(names)], encoding)
    found = encodings.scan_any_encoding(spark, root).orderBy("code").collect()
    assert [(r.company_name, r.sector) for r in found] == [(name, None) for name in names]
