"""Where jobs keep their outputs and checkpoints.

Output and checkpoint folders must live on storage every executor can reach.
The cluster names that place in ``spark.checkpoint.dir``; jobs create their
own run folders beneath it and never touch anything else there.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session, set to a fresh local folder
    only when the session runs in local mode and names none."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="ledgerlight-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder path for one run of `job`, under the shared root."""
    return f"{shared_root(spark)}/ledgerlight/{job}/{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` computed once and kept under the shared root, for results that several later steps
    read. Its files outlive lost executors; Spark removes them with the DataFrame if
    spark.cleaner.referenceTracking.cleanCheckpoints is on."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()


_SHIPPED_CONF = "spark.ledgerlight.pyfile"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session.

    Steps that run Python inside tasks (model calls, the learned-tier solver)
    need it there. On a cluster, install the package on the executors or pass
    it with --py-files. In local mode the package is zipped once per session
    and added with addPyFile, the same way --py-files would add it."""
    if spark.conf.get(_SHIPPED_CONF, None):
        return
    if not spark.sparkContext.master.startswith("local"):
        spark.conf.set(_SHIPPED_CONF, "executors")
        return
    import os
    import zipfile

    import ledgerlight
    pkg_dir = os.path.dirname(os.path.abspath(ledgerlight.__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="ledgerlight-py-"), "ledgerlight.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(out)
    spark.conf.set(_SHIPPED_CONF, out)
