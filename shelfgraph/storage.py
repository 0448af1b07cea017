"""Where jobs write, and how they tell a complete table from a partial one.

Jobs write their tables under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a cluster).  Only a local
session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from contextvars import ContextVar

from pyspark.sql import SparkSession

#: Folders named by :func:`run_dir` in this process.
_RUN_DIRS: set[str] = set()
#: Those of them that hold steps towards a table that is still being made (see ``llm.staging.settled``).
STEPS: ContextVar[list[str]] = ContextVar("steps")


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate and output tables of this session."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="shelfgraph-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder for one job's outputs, keyed by the job, its inputs and the application."""
    key = "|".join((spark.sparkContext.applicationId, *inputs))
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:12]
    return f"{work_root(spark)}/shelfgraph/{job}-{digest}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job (never reused)."""
    path = f"{work_root(spark)}/shelfgraph/{job}-run-{uuid.uuid4().hex[:12]}"
    _RUN_DIRS.add(path)
    return path


def delete_run_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`run_dir` named in this process; any other path is an error."""
    _RUN_DIRS.remove(path)
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """A table counts as present only when its writer committed it (``_SUCCESS``)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the plain files in ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    names = (s.getPath().getName() for s in fs.listStatus(hpath) if s.isFile())
    return sorted(n for n in names if not n.startswith((".", "_")))


#: Ends the name of a commit marker whose part takes the place of all parts before it.
WHOLE = ".whole"


def current_markers(spark: SparkSession, path: str) -> list[str]:
    """Names of the commit markers in ``path``, in order, from the last one that ends in ``WHOLE`` on."""
    markers = list_files(spark, path)
    whole = [i for i, m in enumerate(markers) if m.endswith(WHOLE)]
    return markers[whole[-1]:] if whole else markers


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file (overwriting), through the cluster file system."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
