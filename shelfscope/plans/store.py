"""Where the report's stored tables live.

All stored tables sit under one root folder on shared storage: by default a
``shelfscope`` folder inside the cluster's checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach and which survives
the loss of any one of them. A local session without that setting (a laptop
or a test) gets a fresh scratch folder; a cluster session without it is an
error, since a machine-local folder would be lost with its machine.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; stored tables need a shared folder")
        root = tempfile.mkdtemp(prefix="shelfscope-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root.rstrip("/")


def source_slug(location: str) -> str:
    """A folder name for the tables derived from one source location: its last part and a short hash."""
    clean = location.rstrip("/")
    tail = "".join(ch if ch.isalnum() else "_" for ch in clean.rsplit("/", 1)[-1])[:40]
    return f"{tail}-{hashlib.sha1(clean.encode()).hexdigest()[:10]}"


def run_id() -> str:
    """A sortable id for one run: UTC time then a random suffix."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


class TableStore:
    """Stored tables of the report under one root folder.

    Partitioned tables are rebalanced by their partition columns before they
    are written: small partitions get one file, large ones several, whatever
    the number of tasks that computed the rows.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{checkpoint_root(spark)}/shelfscope").rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        return p.getFileSystem(conf).exists(p)

    def read(self, name: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def read_or_empty(self, name: str, schema: str) -> DataFrame:
        """The stored table, or no rows if nothing was stored yet."""
        return self.read(name, schema) if self.exists(name) else self.spark.createDataFrame([], schema)

    def latest_version(self, name: str) -> str | None:
        """The folder of the newest completely written version of ``name``, or None."""
        if not self.exists(name):
            return None
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
        versions = sorted((f.getPath().getName() for f in found), reverse=True)
        return next((f"{name}/{v}" for v in versions if self.exists(f"{name}/{v}/_SUCCESS")), None)

    def write_version(self, df: DataFrame, name: str, rid: str, partition: str | None = None) -> str:
        """Write ``df`` to the new folder ``<name>/version=<rid>`` and return that folder's name."""
        folder = f"{name}/version={rid}"
        self.append(df, folder, partition)
        return folder

    def overwrite_partitions(self, df: DataFrame, name: str, partition: str | list[str]) -> None:
        """Replace the partitions present in ``df`` and leave the others (dynamic partition overwrite)."""
        cols = [partition] if isinstance(partition, str) else list(partition)
        (
            df.hint("rebalance", *cols).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*cols)
            .parquet(self.path(name))
        )

    def append(self, df: DataFrame, name: str, partition: str | None = None) -> None:
        if partition:
            df.hint("rebalance", partition).write.mode("append").partitionBy(partition).parquet(self.path(name))
        else:
            df.write.mode("append").parquet(self.path(name))


def null_safe_match(left: DataFrame, right: DataFrame, columns: list[str]):
    return [left[c].eqNullSafe(right[c]) for c in columns]


def new_rows(batch: DataFrame, stored: DataFrame, columns: list[str], partition: str) -> DataFrame:
    """Rows of ``batch`` not yet stored, comparing all ``columns`` with NULL-safe equality.

    Only stored partitions that the batch touches are compared, so a rerun of
    a recent batch reads recent partitions, not the whole history.
    """
    days = batch.select(F.col(partition).alias("_part")).distinct()
    recent = stored.join(days, stored[partition].eqNullSafe(days["_part"]), "left_semi").select(*columns)
    cond = null_safe_match(batch, recent, columns)
    return batch.join(recent, cond, "left_anti")
