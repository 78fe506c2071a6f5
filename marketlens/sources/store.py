"""Where this library writes tables, and the small helpers that write them.

Tables and checkpoints go under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
folder of its own, since local mode has no other machines to share with.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session (and makes it the
    context's checkpoint directory). A local session without the setting gets
    a new temporary folder; any other session without it is an error, because
    a machine-local folder is not visible to the executors of a cluster.
    """
    sc = spark.sparkContext
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(conf)
        return conf.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if sc.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="marketlens-")
        sc.setCheckpointDir(base)
        return base
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def table_location(spark: SparkSession, name: str, area: str = "tables") -> str:
    """Location of a named table this library writes."""
    return f"{shared_dir(spark)}/marketlens/{area}/{name}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the stored table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def new_run_location(spark: SparkSession, name: str, area: str = "tables") -> str:
    """A fresh folder for one write of table ``name``.

    Every write gets its own folder, so a DataFrame returned by an earlier run
    keeps reading its own files while a later run writes.
    """
    return f"{table_location(spark, name, area)}/run-{uuid.uuid4().hex}"


def save_named(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new run of the library table ``name`` and return the stored table."""
    return write_table(df, new_run_location(df.sparkSession, name))


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a table in the shared folder and cut its lineage.

    Used before iterative or repeated use, so that a lost executor re-reads
    the stored rows instead of recomputing the whole upstream plan. Writing a
    table computes ``df`` once, where an eager ``checkpoint()`` runs it once to
    count and again to save.
    """
    path = f"{shared_dir(df.sparkSession)}/marketlens/checkpoints/{uuid.uuid4().hex}"
    return write_table(df, path)
