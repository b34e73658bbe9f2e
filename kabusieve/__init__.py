"""kabusieve: equity fundamentals and market-data analytics on Apache Spark.

The package is a set of ``DataFrame -> DataFrame`` operators (usable with
``df.transform``) plus job functions that read a folder of Parquet tables.

Layout:

* ``functions``  - column expressions: numeric text, safe ratios, calendars.
* ``operators``  - filings, growth series, screens, reports, quotes,
  price indicators and screen-history comparisons.
* ``sources``    - readers for delimited text files and landed service
  responses (JSON bodies).
* ``sinks``      - CSV, Shift_JIS and dated snapshot writers.
* ``streaming``  - Structured Streaming maintenance of the quote store and
  of the latest statement revisions.
* ``plans``      - end-to-end jobs ``(spark, data_dir) -> DataFrame``.
"""

__version__ = "0.1.0"
