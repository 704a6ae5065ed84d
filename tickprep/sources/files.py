"""Files and folders on any Hadoop file system, and putting finished ones in place in one step."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

DONE = "_SUCCESS"
# When each table that this process published was finished, by path: these are its own to remove.
_made: dict[str, int] = {}


def _on_its_system(spark: SparkSession, path: str):
    """The Hadoop path and the file system it lies on (local, HDFS, object store)."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything exists at ``path``."""
    fs, hpath = _on_its_system(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    fs, hpath = _on_its_system(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a file, or a folder whose writer finished (it holds ``_SUCCESS``)."""
    return path_exists(spark, path) and (not is_folder(spark, path) or path_exists(spark, f"{path.rstrip('/')}/{DONE}"))


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Sorted names in ``folder``; none when it is absent."""
    fs, hpath = _on_its_system(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)) if fs.exists(hpath) else []


def move(spark: SparkSession, source: str, target: str) -> bool:
    """Rename ``source`` unless something exists at ``target``; returns whether it was renamed.

    The check and the rename are one step of the file system where it offers
    that, as HDFS does, so of two writers only one gets the name.
    """
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    fs, source_path = _on_its_system(spark, source)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_overwrite = gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    target_path = jvm.org.apache.hadoop.fs.Path(target)
    try:
        context.rename(fs.makeQualified(source_path), fs.makeQualified(target_path), no_overwrite)
    except Exception:
        if path_exists(spark, target):
            return False
        raise
    return True


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, hpath = _on_its_system(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """A new small file; an error if one exists."""
    fs, hpath = _on_its_system(spark, path)
    stream = fs.create(hpath, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def _beside(path: str, purpose: str) -> str:
    """A new name beside ``path`` that Spark's readers skip."""
    folder, _, name = path.rstrip("/").rpartition("/")
    return f"{folder}/.{name}.{purpose}-{uuid.uuid4().hex[:12]}" if folder else f".{name}.{purpose}-{uuid.uuid4().hex[:12]}"


def _drop_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that this process has made."""
    fs, hpath = _on_its_system(spark, path)
    fs.delete(hpath, True)


def _changed(spark: SparkSession, path: str) -> int:
    """When a file or folder was last modified, in milliseconds; 0 when it is absent."""
    fs, hpath = _on_its_system(spark, path)
    return fs.getFileStatus(hpath).getModificationTime() if fs.exists(hpath) else 0


def finish_swap(spark: SparkSession, path: str) -> None:
    """Put a finished copy in place at ``path`` if a writer was stopped after moving the old one away."""
    folder, _, name = path.rstrip("/").rpartition("/")
    if not folder or path_exists(spark, path):
        return
    staged = [f"{folder}/{n}" for n in names_in(spark, folder) if n.startswith(f".{name}.staged-")]
    replaced = [n for n in names_in(spark, folder) if n.startswith(f".{name}.replaced-")]
    ready = [p for p in staged if is_complete(spark, p)]
    if ready and replaced:
        move(spark, max(ready, key=lambda p: _changed(spark, p)), path)


def publish(spark: SparkSession, path: str, write: Callable[[str], None], replace: bool = True) -> bool:
    """Let ``write`` fill a new folder, and give it the name ``path`` when it is complete; returns whether it got the name.

    A writer that stops half way leaves ``path`` as it was.  With ``replace``
    the old folder is moved aside to a hidden name (``.<name>.replaced-...``).
    It is removed then if this process made it, and else kept for whoever looks
    after the disk.  Without ``replace`` a complete table stays and nothing is
    written.  A folder without ``_SUCCESS`` is what a
    stopped writer left: it counts as absent and is moved aside too.
    """
    if not replace and is_complete(spark, path):
        return False
    staged = _beside(path, "staged")
    try:
        write(staged)
    except BaseException:
        _drop_own(spark, staged)
        raise
    old, own = None, False
    if path_exists(spark, path):
        if not replace and is_complete(spark, path):
            _drop_own(spark, staged)
            return False
        own = _made.get(path) == _changed(spark, f"{path.rstrip('/')}/{DONE}")
        old = _beside(path, "replaced")
        move(spark, path, old)
    if move(spark, staged, path):
        _made[path] = _changed(spark, f"{path.rstrip('/')}/{DONE}")
        if own:
            _drop_own(spark, old)
        return True
    _drop_own(spark, staged)  # another writer was faster
    if replace:
        raise RuntimeError(f"{path} was written by someone else at the same time")
    return False
