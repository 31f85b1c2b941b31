"""Where jobs put intermediate and exported files.

Jobs that must cut lineage, keep streaming progress or export files use
the shared folder that the session names in ``spark.checkpoint.dir``
(every executor can read it). Only when that is unset do they fall back
to the session's warehouse folder, which is also shared by definition.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return str(root).rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared root, e.g. ``shared_path(spark, "exports", "items")``."""
    return "/".join([shared_root(spark), "stagewise", *[p.strip("/") for p in parts]])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below the shared root for one run."""
    return shared_path(spark, *parts, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably and return a frame with a short lineage.

    Uses ``checkpoint()`` when the context has a checkpoint folder, so a lost
    executor never forces recomputation of a long iterative plan; otherwise
    writes Parquet below the shared root and reads it back.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = fresh_path(spark, "lineage")
    df.write.parquet(path)
    return spark.read.parquet(path)


def local_path(path: str) -> str:
    """A ``file:`` URI or plain path as a path for Python file I/O on executors.

    Other schemes (``hdfs:``, ``s3a:``, ...) are rejected: code running in
    Python tasks can only write to a file system mounted on every executor.
    """
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        raise ValueError(f"{path} is not on a mounted file system; workbooks need a shared mount")
    return path
