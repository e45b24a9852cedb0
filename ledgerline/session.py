"""Session defaults and the shared folder for tables the jobs write.

On a cluster the session is created by the platform; ``configure`` only sets
what the jobs rely on (adaptive execution, UTC).  Jobs that write tables or
cut lineage use the shared folder named by ``spark.checkpoint.dir`` and never
a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Splits are sized on file bytes, but the jobs read a few dozen of the fact's
    # ~400 columns: larger splits keep each scan task busy for a useful while.
    "spark.sql.files.maxPartitionBytes": "512m",
    # Shuffle partitions after adaptive coalescing.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the running context first, then from ``spark.checkpoint.dir``.
    When neither names one, a folder under ``spark.sql.warehouse.dir`` (the
    configured home of managed tables, shared storage on a cluster) becomes the
    checkpoint folder.  Never a machine-local temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir")
        if not root:
            warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
            if not warehouse:
                raise RuntimeError("neither spark.checkpoint.dir nor spark.sql.warehouse.dir is set")
            root = f"{warehouse.rstrip('/')}/_checkpoints"
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared folder for one run's output."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh shared folder and read back: short lineage and a known size."""
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
