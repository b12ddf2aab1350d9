"""Shared working locations.

Intermediate tables and job outputs without an explicit destination go below
the session's checkpoint directory (``spark.checkpoint.dir``), which on a
cluster must name a folder every executor can reach (HDFS, S3, GCS, ...).
Only a local-mode session without one gets a fresh local folder, because
there the driver and the executors share one file system.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_work_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a new local folder only in local mode."""
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Spark Connect) session has no SparkContext; only its settings are visible.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by all executors")
        return configured.rstrip("/")
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors "
            "(for example an HDFS or object-store path) before running this job"
        )
    local = tempfile.mkdtemp(prefix="shoplens-work-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused location below the shared working directory."""
    return f"{shared_work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def hadoop_files(spark: SparkSession, location: str):
    """The file system of ``location`` and the constructor of its paths."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path
    return path(location).getFileSystem(sc._jsc.hadoopConfiguration()), path


class StepTables:
    """Tables that one iterative computation writes and reads again.

    They lie below the shared working directory, so a lost executor costs a part
    of one step. Storing a new table under a name removes the one it replaces.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._root = fresh_location(spark, name)
        self._paths: dict[str, str] = {}

    def store(self, name: str, df: DataFrame, partition: str | None = None) -> DataFrame:
        """Write ``df`` under ``name``, with a folder for each value of ``partition`` if given, and return the stored table."""
        path = f"{self._root}/{name}-{uuid.uuid4().hex}"
        if partition is None:
            df.write.parquet(path)
        else:
            df.hint("rebalance", partition).write.partitionBy(partition).parquet(path)
        self.remove(name)
        self._paths[name] = path
        return self._spark.read.schema(df.schema).parquet(path)

    def remove(self, name: str) -> None:
        """Remove the table stored under ``name``, if there is one."""
        if name in self._paths:
            sc = self._spark.sparkContext
            path = sc._jvm.org.apache.hadoop.fs.Path(self._paths.pop(name))
            path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
