"""Session settings every job relies on, and where jobs put the files they write.

All times are UTC. Minute keys, partition dates and hours, and offset-less
time text are derived from epoch time, so they are UTC in any session; the
session zone still decides how an instant is rendered as text (the wire form)
and where calendar days start, so :func:`configure` pins it to UTC on whatever
session the caller passes in.

Jobs that write a table and read it back (archives, ingest, publishing) take an
explicit output path. When a caller does not give one, :func:`scratch_path`
places a fresh folder under the shared checkpoint directory the cluster names
in ``spark.checkpoint.dir``; only a local-mode session without that setting
gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UTC = "UTC"

# Largest row count a small side may have to be broadcast explicitly.
BROADCAST_ROW_LIMIT = 200_000


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings the log jobs depend on and return the same session.

    * ``spark.sql.session.timeZone=UTC``: instants render as UTC text.
    * ``spark.sql.json.enablePartialResults=true``: one bad field in a JSON
      message (say, ``"latency": "67"``) nulls that field only, not the row.
    * Adaptive execution on, so shuffle partitions coalesce, and skewed joins
      and rebalanced writes split at run time.
    * Files of several hours open at once in a task that writes a partitioned
      table. Otherwise Spark sorts the task's rows by hour first, and a busy
      hour takes much memory.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)
    spark.conf.set("spark.sql.json.enablePartialResults", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled", "true")
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "24")
    return spark


def broadcast_if_small(side: DataFrame, rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``side`` marked for broadcast when its known row count is within ``limit``.

    Beyond the limit it is returned unmarked, so the join falls back to a
    shuffle join (or whatever the optimizer picks from its size estimate).
    """
    return F.broadcast(side) if rows <= limit else side


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, also used for ``DataFrame.checkpoint``.

    A setting made after the session started is registered with the context
    so that checkpoints land there too. A local-mode session without the
    setting gets a new private folder. A cluster session without it is an
    error: a machine-local folder is not visible to other executors.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not context.getCheckpointDir():
            context.setCheckpointDir(root)
        return root.rstrip("/")
    root = context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = context.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write intermediate "
            "tables need a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="hitlog-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/hitlog/{label}-{uuid.uuid4().hex[:12]}"
