"""Session helpers: sensible defaults and a shared scratch folder.

The scratch folder is where lineage is cut (``DataFrame.checkpoint``) and where
jobs that must write intermediate tables put them. On a cluster it has to be a
shared file system, so it is taken from ``spark.checkpoint.dir``; only a local
session may fall back to a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Scratch folders made so far in a block of reclaimed_scratch().
_reclaimed: ContextVar[list[str] | None] = ContextVar("reclaimed", default=None)

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Lookups of up to this size are sent to every executor, which spares the
    # facts they are joined to a shuffle.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Remove checkpoint files once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "ledgerlake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution and skew-join handling on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses the session's ``spark.checkpoint.dir``. When it is unset, a local
    session gets a private temporary folder; a cluster session raises, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        # setCheckpointDir adds a random child folder; its parent is ours.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) so checkpoints survive executor loss")
    # A core setting cannot change in a running session; the checkpoint folder
    # of the context records the choice instead (see the branch above).
    folder = tempfile.mkdtemp(prefix="ledgerlake-")
    sc.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the scratch root for one run."""
    path = f"{scratch_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    made = _reclaimed.get()
    if made is not None:
        made.append(path)
    return path


@contextmanager
def reclaimed_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders that the block makes once it is done.

    For jobs that store their results before they end; nothing they return may still
    read from the scratch folder.
    """
    made: list[str] = []
    token = _reclaimed.set(made)
    try:
        yield
    finally:
        _reclaimed.reset(token)
        for name in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
