"""Where jobs keep the files they write.

Jobs that write stores, snapshots, outboxes or streaming checkpoints place
them under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
never on a machine-local temporary folder.  Only a session that runs on a single
machine gets one if none is set.  Each run takes a fresh subfolder.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getConf().get(CHECKPOINT_DIR, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="kabusieve-")
        spark.conf.set(CHECKPOINT_DIR, root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/kabusieve/{job}/{uuid.uuid4().hex}"
