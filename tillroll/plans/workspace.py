"""Where jobs put the data they write for themselves.

Jobs that publish results or keep state write under the shared folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach. Each
run takes a new, uniquely named subfolder; nothing is ever removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error if the session names none."""
    folder = spark.conf.get(CHECKPOINT_DIR_CONF, None) or _context_checkpoint_dir(spark)
    if not folder:
        raise RuntimeError(f"{CHECKPOINT_DIR_CONF} is not set: name a folder every executor can reach")
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared folder."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    """The folder set with ``SparkContext.setCheckpointDir``, where a context exists
    (a Spark Connect session has none)."""
    try:
        return spark.sparkContext.getCheckpointDir()
    except (AttributeError, NotImplementedError):
        return None

