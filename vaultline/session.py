"""Session settings and shared scratch locations.

The jobs need UTC as the session zone (change times arrive as UTC epochs) and
adaptive execution on (skewed keys, coalesced shuffle partitions).  Tables that
jobs write for themselves live under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

#: Folders of the tables that ``materialize`` wrote in this process.
_WRITTEN: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str = "local[*]", app: str = "vaultline", shuffle_partitions: int = 8,
                  driver_memory: str = "8g") -> SparkSession:
    """A local session with the settings the jobs expect (for tests and small runs)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Change times are UTC epochs; zoned values must render in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # A repeated name in a change record is valid JSON; the last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names; in local mode a private one when none is set."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local[") and sc.master != "local":
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            root = tempfile.mkdtemp(prefix="vaultline-ckpt-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for a job's own tables."""
    return f"{checkpoint_root(spark)}/vaultline/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage", partition_by: str | None = None) -> DataFrame:
    """Cut lineage: write ``df`` as a table in the shared checkpoint folder and read it back.

    Used where a result feeds several branches (for example a rollup ranked twice),
    so each branch reads stored rows instead of recomputing the whole plan, and a lost
    executor does not force recomputation from the source.  A written table is used
    rather than ``Dataset.checkpoint``: the stored rows are exactly those one job wrote.
    ``partition_by`` names a column of few values, not NULL, by which the branches filter, so that each reads its own files.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.partitionBy(*([partition_by] if partition_by else [])).parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    _WRITTEN[stored] = path
    return stored


def discard(stored: DataFrame) -> None:
    """Remove the table behind a DataFrame that ``materialize`` returned, once nothing reads it any more."""
    spark = stored.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_WRITTEN.pop(stored))
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists in whatever file system its path names."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)
