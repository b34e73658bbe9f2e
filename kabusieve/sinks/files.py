"""Delimited text sinks.

CSV output keeps leading and trailing blanks (Spark trims them on write by
default), writes a header even for an empty table, and replaces what was at
the path.  Shift_JIS output is for legacy desktop tools: lines end in CRLF,
no byte-order mark is written, and characters the code page lacks become
``?``.  Spark accepts Shift_JIS only with ``spark.sql.legacy.javaCharsets``
and checks it when the job runs, so Shift_JIS files are written and read
back eagerly inside :func:`legacy_charsets`, and what is read back is stored
as Parquet before the setting is restored.
"""

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kabusieve.sources.delimited import TEXT_OPTIONS, convert

#: Rows of a written file at most, as a file is read by one task.
ROWS_PER_FILE = 1_000_000
CSV_OPTIONS = {**TEXT_OPTIONS, "maxRecordsPerFile": str(ROWS_PER_FILE)}

LEGACY_CHARSETS = "spark.sql.legacy.javaCharsets"
SHIFT_JIS = "Shift_JIS"
CRLF = "\r\n"


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as headered UTF-8 CSV."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headered CSV written by :func:`write_csv` back with declared types."""
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    raw = spark.read.options(**CSV_OPTIONS).schema(text).csv(path)
    return convert(raw, schema)


@contextmanager
def legacy_charsets(spark: SparkSession):
    """Allow non-Unicode charsets for the duration of the block, then restore."""
    before = spark.conf.get(LEGACY_CHARSETS, None)
    spark.conf.set(LEGACY_CHARSETS, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(LEGACY_CHARSETS)
        else:
            spark.conf.set(LEGACY_CHARSETS, before)


def _text_columns(df: DataFrame) -> DataFrame:
    return df.select(*[df[c].cast("string").alias(c) for c in df.columns])


def write_shift_jis(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as headered Shift_JIS CSV with CRLF line ends."""
    with legacy_charsets(spark):
        (_text_columns(df).write.mode("overwrite").options(**{**CSV_OPTIONS, "encoding": SHIFT_JIS})
         .option("lineSep", CRLF).csv(path))


def read_shift_jis_to_parquet(spark: SparkSession, path: str, columns: list, parquet_path: str) -> DataFrame:
    """Read Shift_JIS CSV as text columns, store it as Parquet and return that table."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    with legacy_charsets(spark):
        (spark.read.options(**{**CSV_OPTIONS, "encoding": SHIFT_JIS}).schema(schema).csv(path)
         .write.mode("overwrite").parquet(parquet_path))
    return spark.read.parquet(parquet_path)
