"""The shared folder where jobs keep their outputs, checkpoints and stream state.

On a cluster that folder is the one the cluster names in
``spark.checkpoint.dir``: every executor can reach it and it outlives any
one of them. Only a local session with no checkpoint folder configured gets
a fresh temporary folder, since there the driver's disk is the only disk.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, also registered as the RDD checkpoint folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="mailpulse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


# Version of the layout of job outputs, stream checkpoints and stores under the
# shared folder; a change that older state cannot be resumed from bumps it.
LAYOUT_VERSION = 3


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for ``job`` run over ``source``, so reruns replace or resume earlier work."""
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(shared_folder(spark), "mailpulse-jobs", f"v{LAYOUT_VERSION}", tag, job)
