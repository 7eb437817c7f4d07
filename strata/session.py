"""Session settings and the shared work folder.

Jobs that materialize intermediate tables (a new table version, a streaming
checkpoint, a status table) write them under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage every executor can
reach. The setting is read from the session; only when it is unset, as in a
local test, is a private folder created and set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# shuffles at run time (broadcasts a side whose measured size is small, splits
# skewed partitions, coalesces tiny ones), and time zones never shift
# wall-clock trip times.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.enableVectorizedReader": "true",
}


def build_session(master: str = "local[*]", app_name: str = "strata",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` and any extra settings."""
    b = SparkSession.builder.master(master).appName(app_name)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    if shuffle_partitions is not None:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a private folder
    only when the session has none."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    own = tempfile.mkdtemp(prefix="strata-checkpoints-")
    spark.sparkContext.setCheckpointDir(own)
    return own


def workspace(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run.

    Nothing is created until a job writes there.
    """
    return f"{checkpoint_root(spark)}/strata/{label}-{uuid.uuid4().hex[:12]}"
