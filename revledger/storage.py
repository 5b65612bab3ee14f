"""Where jobs store their tables.

Stored tables and streaming checkpoints live under the shared folder the
cluster names in ``spark.checkpoint.dir``. Only a local-mode session without
that setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and the session runs in local mode, a new private
    folder is made and set as the checkpoint directory; on a cluster an
    unset value is an error, since executors cannot share a local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="revledger-")
        spark.sparkContext.setCheckpointDir(_LOCAL_ROOTS[app] + "/rdd")
    return _LOCAL_ROOTS[app]


def dataset_root(spark: SparkSession, data_dir: str) -> str:
    """A folder for the tables derived from one input folder, stable across
    runs so that reruns replace their own outputs."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/revledger/{tag}"


def new_run(path: str) -> str:
    """A folder for a new version of the table at ``path``."""
    return f"{path}/run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_run(spark: SparkSession, path: str) -> str:
    """The folder of the newest complete version of the table at ``path``."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/run-*/_SUCCESS")
    system = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [status.getPath().getParent().toString() for status in system.globStatus(pattern) or []]
    if not found:
        raise FileNotFoundError(f"no complete table at {path}")
    return max(found, key=lambda run: run.rpartition("/")[2])


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as the new version of the Parquet table at ``path`` and return
    it read back, which also cuts the lineage for later steps.

    Every version has a folder of its own and counts once it is complete, so a
    failed write leaves the last good one in place. Old versions are kept for
    the owner of the folder to clear."""
    run = new_run(path)
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(run)
    return df.sparkSession.read.schema(df.schema).parquet(run).select(*df.columns)


def replace_tables(parts: dict[str, DataFrame], path: str) -> dict[str, DataFrame]:
    """Store several results of one computation with a single write, so the
    scans and shuffles they share run once.

    Each result becomes the partition ``part=<name>`` of a new version of the
    Parquet dataset at ``path`` (columns it lacks are NULL there). Returns every
    result read back with its own columns; an empty result reads back empty.
    """
    union = None
    for name, df in parts.items():
        tagged = df.withColumn("part", F.lit(name))
        union = tagged if union is None else union.unionByName(tagged, allowMissingColumns=True)
    if union is None:
        raise ValueError("replace_tables needs at least one result")
    stored = replace_table(union, path, ["part"])
    return {name: stored.filter(F.col("part") == name).select(*df.columns) for name, df in parts.items()}
