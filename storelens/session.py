"""Spark session defaults and the shared working folder.

The library never assumes a local disk: anything it materialises (identity
rounds, stored tables written by jobs, streaming checkpoints) goes below the
folder named by ``spark.checkpoint.dir``. Only on a ``local`` master, where
the setting is often missing, does it fall back to a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "storelens") -> SparkSession:
    """Create (or reuse) a session with the settings the operators are tuned for."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for materialised state.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When it
    is unset on a local master, a fresh temporary folder is made and registered;
    on a cluster an unset value is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_value = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if conf_value:
        sc.setCheckpointDir(conf_value)
        return sc.getCheckpointDir() or conf_value
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="storelens-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique sub-folder of the shared folder for one run of one job."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{label}-{uuid.uuid4().hex[:12]}")
