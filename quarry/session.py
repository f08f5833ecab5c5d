"""Session construction and shared working folders.

Jobs that cut lineage or write intermediate tables use the folder named by
``spark.checkpoint.dir``; on a cluster that setting points at shared storage.
Only when it is unset (local runs, tests) is a private folder created.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "quarry",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings every job here assumes (UTC, AQE, Arrow)."""
    b = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_session_settings(spark: SparkSession) -> None:
    """Pin the time zone jobs depend on (dates of UTC instants)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


_PRIVATE_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, which ``checkpoint()`` then also uses.

    When ``spark.checkpoint.dir`` is unset, a local session gets a private folder.
    On a cluster that folder would be invisible to the other machines, so there
    the missing setting is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = _PRIVATE_ROOTS.setdefault(sc.applicationId, "") or tempfile.mkdtemp(prefix="quarry-ckpt-")
        _PRIVATE_ROOTS[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """``df`` written once as Parquet under the checkpoint root and read back.

    This cuts the lineage like a checkpoint, survives lost executors, and gives
    later joins the table's true size.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
