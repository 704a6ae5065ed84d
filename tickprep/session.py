"""Where jobs put the files they write, and how they stamp them.

Written tables go under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor sees them and they survive the
loss of any one machine.  Only when that setting is absent in a local run
(a test, a laptop) does this module pick a folder of its own; on a cluster
a missing setting is an error rather than a silent machine-local folder.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
import weakref

from pyspark.sql import SparkSession

_fallback_root: str | None = None
# Checkpoints made by ``checkpointed`` while they are in use, so ``written``
# can tell that a table needs no second copy.
_written: weakref.WeakSet = weakref.WeakSet()


def shared_root(spark: SparkSession) -> str:
    """The shared scratch folder: ``spark.checkpoint.dir``, or a local one when unset."""
    global _fallback_root
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is not None:
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    if _fallback_root is None:
        _fallback_root = tempfile.mkdtemp(prefix="tickprep-")
    spark.sparkContext.setCheckpointDir(_fallback_root)
    return _fallback_root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/tickprep/{name}-{uuid.uuid4().hex[:12]}"


def stamp(moment: _dt.datetime | None = None) -> str:
    """A ``YYYYmmdd-HHMM`` stamp that names one snapshot."""
    return (moment or _dt.datetime.now()).strftime("%Y%m%d-%H%M")


def checkpointed(df):
    """Cut the lineage of ``df`` by writing it to the reliable checkpoint folder.

    A reliable checkpoint runs one job to compute the rows and a second to
    write them; holding the rows for the length of the call lets the write
    read them back instead of computing them again.
    """
    from pyspark import StorageLevel

    shared_root(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        out = held.checkpoint(eager=True)
    finally:
        held.unpersist()
    _written.add(out)
    return out


def written(df):
    """``df`` itself when it is a checkpoint made by ``checkpointed``, else a new checkpoint of it."""
    return df if df in _written else checkpointed(df)
