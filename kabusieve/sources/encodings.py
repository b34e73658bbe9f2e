"""Daily report files written in different text encodings.

Older tools wrote reports as Shift_JIS, some as UTF-8 with a byte-order
mark.  Each file is decoded with the first encoding that reads it without
error, in the order UTF-8, UTF-8 with BOM, Shift_JIS, CP932, Latin-1 (which
always succeeds); a leading byte-order mark is dropped.  The report date comes
from the file's folder name.
"""

import csv
import io
import itertools

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Encodings tried for a report file, in order.
ENCODINGS = ["utf-8", "utf-8-sig", "shift_jis", "cp932", "latin-1"]

REPORT_FIELDS = ["code", "company_name", "sector", "tier"]
ROWS_AT_ONCE = 10_000


def _decode(blob: bytes) -> str:
    if blob is None:
        return None
    for enc in ENCODINGS:
        try:
            return blob.decode(enc).lstrip("\ufeff")
        except UnicodeDecodeError:
            continue
    return blob.decode("latin-1")


def _rows(text: str, columns: list):
    """Values of ``columns`` in each line of a report, found by its header; absent and empty ones are None."""
    csv.field_size_limit(max(csv.field_size_limit(), len(text)))
    lines = csv.reader(io.StringIO(text, newline=""))
    header = next(lines, [])
    places = [header.index(c) if c in header else None for c in columns]
    for line in lines:
        if line:
            yield [line[p] or None if p is not None and p < len(line) else None for p in places]


def scan_any_encoding(spark: SparkSession, root: str, file_glob: str = "*.csv",
                      columns=REPORT_FIELDS) -> DataFrame:
    """run_date plus ``columns`` of every report file under ``root``.

    Files sit in one folder per report date:
    ``<root>/<YYYY-MM-DD or run_date=YYYY-MM-DD>/<file>``.  Columns are found
    by the names in each file's header, so files may order them differently
    or carry any number of others; a column a file lacks reads as null.  Quoted
    values may hold line breaks.  A file is one task's work, and its rows leave
    in batches.
    """
    columns = list(columns)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", file_glob)
             .option("recursiveFileLookup", "true").load(root))
    folder = F.regexp_extract("path", r"/(?:run_date=)?([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$", 1)

    def parse(batches):
        kinds = pa.schema([("run_date", pa.date32())] + [(c, pa.string()) for c in columns])
        for batch in batches:
            for run_date, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = _rows(_decode(content.as_py()) or "", columns)
                while part := list(itertools.islice(rows, ROWS_AT_ONCE)):
                    values = [[run_date] * len(part), *zip(*part)]
                    yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, kinds)], schema=kinds)

    return files.select(F.try_to_date(folder).alias("run_date"), "content").mapInArrow(
        parse, ", ".join(["run_date date", *(f"`{c}` string" for c in columns)]))
