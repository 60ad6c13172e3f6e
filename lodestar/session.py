"""Session settings and the shared work folder.

Jobs that write intermediate tables, sinks or streaming checkpoints put them under
the folder the cluster names in ``spark.checkpoint.dir``. On a cluster that folder
lives on a shared file system, so every executor and a restarted driver see it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import SparkSession

# Settings every job here relies on: UTC wall clock for timestamps and
# adaptive execution for partition coalescing and skewed joins.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "lodestar", conf: dict | None = None) -> SparkSession:
    """Create or fetch a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from the SparkContext (set by ``spark.checkpoint.dir`` or
    ``setCheckpointDir``). In local mode, where every executor shares the one
    machine's disk, a fresh local folder is used when none is set. On a cluster
    a missing setting raises: a machine-local default would not survive the loss
    of an executor or the driver.
    """
    sc = _context(spark)
    if sc is None:
        # Spark Connect: the server owns the context; read the shared folder from the conf.
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if not directory:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder on the Spark Connect server")
        return directory.rstrip("/")
    directory = sc.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if not directory and sc.master.startswith("local"):
            directory = tempfile.mkdtemp(prefix="lodestar-checkpoints-")
        if directory:
            sc.setCheckpointDir(directory)
            directory = sc.getCheckpointDir()
    if not directory:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder: jobs keep their sinks, "
            "checkpoints and intermediate tables there"
        )
    return directory.rstrip("/")


def _context(spark: SparkSession):
    """The session's SparkContext, or None on Spark Connect."""
    try:
        return spark.sparkContext
    except PySparkNotImplementedError:
        return None


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/lodestar-{purpose}-{uuid.uuid4().hex}"
