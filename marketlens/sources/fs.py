"""Filesystem helpers through Hadoop's FileSystem API, so every path scheme Spark reads
(local, HDFS, object stores) works the same way, plus the shared working folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def data_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(name, bytes) of the data files directly in a folder (hidden and marker files skipped)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            out.append((name, int(status.getLen())))
    return out


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a commit marker or pointer), replacing one in a single step: readers
    see the old text or the new one, and a crash leaves one of them."""
    fs, p = _fs(spark, path)
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    new = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}")
    out = fs.create(new, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    how = gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(new, p, how)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the streaming file source accepts: folders as they are, a single file as a
    glob matching exactly that file (the source lists folders, not files)."""
    if is_file(spark, path) and path:
        return path[:-1] + "[" + path[-1] + "]"
    return path


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide working folder: the session's checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). When neither
    is set, a local session gets a new local folder, registered as its checkpoint folder;
    on a cluster, whose machines would not share it, that is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    local = tempfile.mkdtemp(prefix="marketlens-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared working folder."""
    return os.path.join(shared_dir(spark), "marketlens", job, uuid.uuid4().hex)


def temporary_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder as from :func:`run_dir` that is deleted when the session ends."""
    path = run_dir(spark, job)
    fs, p = _fs(spark, path)
    fs.deleteOnExit(p)
    return path
