"""Where jobs keep the tables, models and checkpoints they write.

Everything a job writes goes below the session's ``spark.checkpoint.dir``,
which on a cluster names shared storage that every executor and a restarted
driver can reach. Each run takes a fresh sub-folder, so concurrent or
repeated runs never overwrite each other's output.
"""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (the SQL conf or the SparkContext's
    checkpoint folder). When neither is set, as in a single-machine session,
    a folder is created and registered once, with a warning. On a cluster the
    setting must name shared storage, and a job without it fails.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not found:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        found = tempfile.mkdtemp(prefix="loomkit-")
        log.warning("%s is unset; using the local folder %s", CHECKPOINT_CONF, found)
        spark.conf.set(CHECKPOINT_CONF, found)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(found)
    return found.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` below the shared folder."""
    path = os.path.join(shared_dir(spark), job, uuid.uuid4().hex)
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def sibling_session(spark: SparkSession) -> SparkSession:
    """Another session of the same application with the same SQL settings.

    A session that has observed a write can't be sent to tasks any more. Fitted
    classifiers carry their session along, so they would fail in it from then on.
    Observing in a sibling keeps the caller's session usable.
    """
    sibling = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            sibling.conf.set(key, value)
    return sibling
