"""Session-level helpers: the shared checkpoint folder and fresh output paths.

Iterative jobs cut their lineage with ``DataFrame.checkpoint()``, which writes
to the folder named by ``spark.checkpoint.dir``. On a cluster that folder must
be shared storage every executor can reach, so it is read from the session;
only a local-mode session, which runs on one machine, gets a folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, enabling it from the conf if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not configured and sc.master.startswith("local"):
        # A local-mode session runs on one machine, so a local folder is shared storage.
        configured = tempfile.mkdtemp(prefix="basketmine-checkpoint-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder on shared storage "
            "that every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder path under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex}"


#: The folder of each table that this process wrote with :func:`written` and still holds.
_FOLDERS: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def written(df: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """Write ``df`` once to shared storage (a new folder at ``path`` if given) and return it as read back.

    Later steps then start from files every executor can read, so a lost
    executor costs at most the step that was running.
    """
    path = path or fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that :func:`written` returned, once nothing reads it any more."""
    sc = table.sparkSession.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
    path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
