"""Session settings the jobs are designed for.

* Adaptive execution re-plans at stage boundaries: it coalesces small shuffle
  partitions, broadcasts a join side only when its measured size is under
  ``spark.sql.autoBroadcastJoinThreshold`` (otherwise a sort-merge join runs),
  and splits skewed partitions of sort-merge joins.
* Shuffle partitions are merged up to the advisory size; set
  ``spark.sql.shuffle.partitions`` to a small multiple of the cluster's cores.
* Timestamps are UTC: fetch instants are compared with UTC cut-offs.
"""

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the defaults to a session that runs already."""
    for key, value in DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def builder(app_name: str = "kabusieve") -> SparkSession.Builder:
    b = SparkSession.builder.appName(app_name)
    for key, value in DEFAULTS.items():
        b = b.config(key, value)
    return b
