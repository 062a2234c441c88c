"""Where jobs write: a shared folder, fresh output locations and versioned tables.

Written outputs go below the folder the cluster names in ``spark.checkpoint.dir``, which on a
cluster is shared storage every executor can reach.  Each run takes a new sub-folder, so a job
never overwrites a path that its own plan reads.  Versioned tables keep one sub-folder per
version (``v=<n>``).  A version counts once its write has left the ``_SUCCESS`` marker, so the
newest one is found by listing names, without opening any data file.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    It comes from ``spark.checkpoint.dir`` (or an earlier ``setCheckpointDir``).  Only a
    session running in local mode without one gets a private folder, since there every task
    runs on this machine; a cluster session without one is an error.
    """
    if used := spark.sparkContext.getCheckpointDir():
        return used.rstrip("/")
    if configured := spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="feeledger-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused output folder for one run of ``job``."""
    return f"{shared_dir(spark)}/feeledger/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so later steps never recompute it."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder and read back, so that the plans that use it know how small it is."""
    df.write.parquet(folder := fresh_dir(df.sparkSession, job))
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/v={version}"


def write_version(df: DataFrame, table_dir: str, version: int) -> str:
    """Write one version of a versioned table, once.

    For steps that may be replayed, such as a micro-batch: a version that was completed before
    is kept, and only the partial output of a failed attempt at it is replaced.
    """
    path = version_path(table_dir, version)
    if not completed(df.sparkSession, path):
        df.write.mode("overwrite").parquet(path)
    return path


def write_next_version(df: DataFrame, table_dir: str) -> int:
    """Write ``df`` as a version after every other one, finished or not; returns its number."""
    taken = [_number(p) for p in _matching(df.sparkSession, f"{table_dir.rstrip('/')}/v=*")]
    version = max(taken, default=-1) + 1
    df.write.parquet(version_path(table_dir, version))
    return version


def read_version(spark: SparkSession, table_dir: str, version: int, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(version_path(table_dir, version))


def read_latest(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """The newest completed version of a versioned table, or an empty frame when there is none."""
    version = latest_version(spark, table_dir)
    return spark.createDataFrame([], schema) if version is None else read_version(spark, table_dir, version, schema)


def exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def completed(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` finished: its job left the ``_SUCCESS`` marker."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def completed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Numbers of the completed versions of a versioned table, in ascending order."""
    markers = _matching(spark, f"{table_dir.rstrip('/')}/v=*/_SUCCESS")
    return sorted(_number(m.rpartition("/")[0]) for m in markers)


def latest_version(spark: SparkSession, table_dir: str) -> int | None:
    """Number of the newest completed version of a versioned table, or None when there is none."""
    return max(completed_versions(spark, table_dir), default=None)


def _matching(spark: SparkSession, pattern: str) -> list[str]:
    glob = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = glob.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(glob)
    return [status.getPath().toString() for status in found or []]


def _number(version_folder: str) -> int:
    return int(version_folder.rpartition("=")[2])


__all__ = [
    "cut_lineage",
    "completed",
    "completed_versions",
    "exists",
    "latest_version",
    "fresh_dir",
    "read_latest",
    "read_version",
    "shared_dir",
    "stored",
    "version_path",
    "write_next_version",
    "write_version",
]
