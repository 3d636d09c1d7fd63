"""Small file-system helpers over Hadoop's FileSystem API.

They go through the JVM so the same code works on local disk, HDFS and object
stores.  Only metadata (listings, markers, manifests) moves through here; data is
always read and written by Spark jobs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Written into every folder this library creates, with the run that made it: only
# folders of the same run are ever deleted.
OWNER_MARKER = "_sensorstate_owned"
RUN = uuid.uuid4().hex


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs_path(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def dirs_with_file(spark: SparkSession, path: str, prefix: str, marker: str) -> list[str]:
    """Names of ``prefix*`` sub-folders of ``path`` that hold ``marker``, in one listing call."""
    jvm = _jvm(spark)
    fs, _ = _fs_path(spark, path)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path}/{prefix}*/{marker}"))
    if found is None:
        return []
    return [s.getPath().getParent().getName() for s in found]


def mkdirs(spark: SparkSession, path: str, owned: bool = True) -> None:
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)
    if owned:
        write_text(spark, f"{path}/{OWNER_MARKER}", RUN)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically: write a sibling, then rename over."""
    jvm = _jvm(spark)
    fs, p = _fs_path(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p):
        fs.delete(p, False)
    if not fs.rename(tmp, p):
        raise OSError(f"could not write {path}")


def read_text(spark: SparkSession, path: str) -> str:
    jvm = _jvm(spark)
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def made_here(spark: SparkSession, path: str) -> bool:
    """Whether this run created the folder."""
    marker = f"{path}/{OWNER_MARKER}"
    return exists(spark, marker) and read_text(spark, marker) == RUN


def delete_owned(spark: SparkSession, path: str, owner: str | None = None) -> bool:
    """Delete a folder that this run created.

    The folder, or the enclosing ``owner`` folder, must hold this run's owner marker.
    Returns False when the folder is already gone; raises for any other folder,
    which is never deleted.
    """
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return False
    if not made_here(spark, owner or path):
        raise PermissionError(f"refusing to delete {path}: not created by this run")
    return bool(fs.delete(p, True))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Give a folder another name, in one step; the new name must be free."""
    fs, p = _fs_path(spark, source)
    if exists(spark, target) or not fs.rename(p, _jvm(spark).org.apache.hadoop.fs.Path(target)):
        raise OSError(f"could not rename {source} to {target}")


def delete_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.delete(p, False)) if fs.exists(p) else False
