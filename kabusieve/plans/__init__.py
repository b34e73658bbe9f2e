"""End-to-end jobs.

Each job takes a ``SparkSession`` and the folder holding the stored tables
(one Parquet file per table: ``<data_dir>/<table>.parquet``) and returns a
lazy DataFrame; nothing is collected.
"""
