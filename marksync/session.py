"""Where jobs keep intermediate and output tables.

Jobs that write (new ledger versions, outboxes, stream checkpoints) put them under the shared
folder the cluster names in ``spark.checkpoint.dir``. On a cluster that setting is required.
A ``local[...]`` session runs on one machine, where a local folder is the shared folder; if
the setting is unset there, a fresh folder is made once and recorded on the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        sc_dir = spark.sparkContext.getCheckpointDir()
        root = sc_dir.rsplit("/", 1)[0] if sc_dir else None
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="marksync-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a shared folder (HDFS, S3, ...) "
            "where jobs may write ledger versions, outboxes and stream checkpoints"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/marksync/{job}/{uuid.uuid4().hex}"
