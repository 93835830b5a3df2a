"""Session and shared-folder helpers.

Jobs that write output (stored tables, exported text, streaming sinks and
checkpoints) write below the shared folder the cluster names in
``spark.checkpoint.dir``.  Every call takes a fresh sub-folder, so a job never
touches output it did not create in the same run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "tally", **conf: str) -> SparkSession:
    """A session with the settings these jobs are tuned for.

    Adaptive execution re-plans joins and aggregations at run time, coalesces
    small shuffle partitions and splits skewed ones.  Extra ``conf`` pairs
    are applied as given (use ``spark__sql__x="y"`` for ``spark.sql.x``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    for key, value in defaults.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must point at storage every executor can reach
    (HDFS, S3, a shared mount) and is never replaced by a machine-local
    folder.  Only a local-mode session without the setting (and without a
    checkpoint folder set on its context) gets a fresh folder of its own,
    since there the driver's disk is the only disk.  The same folder serves
    ``DataFrame.checkpoint``.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_DIR_CONF} is not set; point it at a folder shared by the cluster")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tally-checkpoints-"))
        root = context.getCheckpointDir()
    elif context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared root for one run of a job."""
    return f"{shared_root(spark)}/tally/{name}-{uuid.uuid4().hex}"
