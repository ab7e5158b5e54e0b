"""Where written tables live: the cluster's shared checkpoint folder.

Jobs persist intermediate tables under ``spark.checkpoint.dir`` so that lineage can be cut and
results survive the loss of executors. Every stored stage gets a folder of its own, so two jobs
never overwrite each other's files and a result holds only the rows of the run that made it.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a fresh local one only for a local session that names none."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pvsweep-"))
    return sc.getCheckpointDir().rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A location that no other call returns, for a table written once."""
    return f"{shared_dir(spark)}/pvsweep/run-{uuid.uuid4().hex}/{name}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new location and return the stored table.

    Later steps read only the columns they need, and a lost executor reads the stored files
    again instead of recomputing what led to them.
    """
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """Lasting location of table ``name`` for the fleet read from ``data_dir``: the same in every run."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/pvsweep/{digest}/{name}"


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files and folders directly in ``path``; none if it does not exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    return [name for name in names if not name.startswith(("_", "."))]
