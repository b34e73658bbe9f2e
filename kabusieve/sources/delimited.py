"""Delimited text readers with declared schemas.

Cells are read as text by header name and converted with ``try_cast`` or
``try_to_date``, so unreadable cells become null instead of failing the
job; codes stay text and keep their leading zeros.  Leading and trailing
blanks are kept exactly.

Files follow the common CSV rules: a value with commas, quotes or line breaks stands
in quotes, a quote inside it is doubled, and a backslash is a plain character.
In a file whose lines end in CRLF, a CRLF inside a value is read as LF.
As values may hold line breaks, a file is read by one task; writers split large
tables into many files.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kabusieve.functions.numeric import NULL_TOKENS, null_tokens_to_null, without_commas
from kabusieve.schemas import LISTED, PRICE_VOLUME_COLUMNS, QUOTE_TEXT, STATEMENTS, all_text

#: How text files are read and written.
TEXT_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "encoding": "UTF-8",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_text_table(spark: SparkSession, path: str, schema: T.StructType, missing_ok: bool = False,
                    **options) -> DataFrame:
    """The columns of ``schema`` as text, found by their names in the header.

    Files may have further columns and another order, which is the same in all
    files of a folder.  A column that the header lacks is an error.  So is a
    missing path, unless ``missing_ok``: then there are no rows.
    """
    try:
        table = spark.read.options(**{**TEXT_OPTIONS, "enforceSchema": "false", **options}).csv(path)
    except AnalysisException as error:
        if missing_ok and error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], all_text(schema))
        raise
    absent = [c for c in schema.fieldNames() if c not in table.columns]
    if absent:
        raise ValueError(f"{path} has no column {', '.join(absent)}")
    return table.select(*schema.fieldNames())


def convert(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast text columns to the declared types; bad cells become null."""
    cols = []
    for f in schema:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            cols.append(c.alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.try_to_date(c).alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def scan_statements(spark: SparkSession, path: str) -> DataFrame:
    """Statements text file with the stored types; numeric fields stay text."""
    return convert(read_text_table(spark, path, STATEMENTS), STATEMENTS)


def scan_listed(spark: SparkSession, path: str) -> DataFrame:
    """Company list text file with the stored types."""
    return convert(read_text_table(spark, path, LISTED), LISTED)


def _quote_text(df: DataFrame, clean, tokens=NULL_TOKENS) -> DataFrame:
    return df.select(
        null_tokens_to_null("code", tokens).alias("code"),
        null_tokens_to_null("trade_date", tokens).alias("trade_date"),
        *[clean(null_tokens_to_null(c, tokens)).try_cast("double").alias(c) for c in PRICE_VOLUME_COLUMNS])


def scan_tolerant(spark: SparkSession, path: str, tokens=NULL_TOKENS) -> DataFrame:
    """Quote text file whose missing values are spelled in several ways.

    code and trade_date stay text; the ten price and volume columns are
    doubles.  A missing file gives zero rows with these columns.
    """
    raw = read_text_table(spark, path, QUOTE_TEXT, missing_ok=True)
    return _quote_text(raw, lambda c: c, tokens)


def scan_grouped_numbers(spark: SparkSession, path: str) -> DataFrame:
    """Quote text file whose numbers carry thousands separators (every comma is dropped)."""
    raw = read_text_table(spark, path, QUOTE_TEXT)
    return _quote_text(raw, without_commas)


def scan_gzip(spark: SparkSession, folder: str) -> DataFrame:
    """Gzip-compressed quote text files named ``*.csv.gz`` in ``folder``.

    Spark picks the codec from the file suffix, so files must end in ``.gz``.
    """
    return scan_tolerant(spark, f"{folder.rstrip('/')}/*.csv.gz")
