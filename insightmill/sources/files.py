"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can read.

These functions never overwrite a file and only delete paths created by this process.
"""

import re
import tempfile
import uuid
from collections.abc import Iterable
from functools import cache

from pyspark.sql import SparkSession

_owned_paths: set[str] = set()
_scratch_roots: dict[str, str] = {}


@cache
def _get_jvm_member(jvm, name: str, method: str | None = None):
    return getattr(getattr(jvm, name), method) if method else getattr(jvm, name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_member(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme and without a trailing slash."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch all paths as a single string to avoid several JVM round trips per path.
    paths = _get_jvm_member(spark._jvm, "org.apache.hadoop.fs.FileUtil", "stat2Paths")(
        fs.listStatus(hadoop_path)
    )
    joined_paths = _get_jvm_member(spark._jvm, "scala.Predef", "genericWrapArray")(
        paths
    ).mkString("\0/")
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0/") if path)


def build_glob(folder: str, paths: Iterable[str]) -> str:
    """Build a glob that matches exactly these paths, which must be relative to `folder` and need no escaping."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder) + "/{" + ",".join(paths) + "}"


def size_of(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_new(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating its parent directories. Fails if the file exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    _owned_paths.add(path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a fully written file or directory to its final path. Fails if the target exists."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot rename {source} to {target}")
    if source in _owned_paths:
        _owned_paths.remove(source)
        _owned_paths.add(target)


def allocate_path(parent: str, prefix: str) -> str:
    """Return a unique path under `parent` that this process may later `discard`."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    _owned_paths.add(path)
    return path


def discard(spark: SparkSession, path: str) -> bool:
    """Delete a file or directory if this process created it or its parent. Return whether it was deleted."""
    parent, _, name = path.rpartition("/")
    if path not in _owned_paths and (parent not in _owned_paths or name == ".."):
        return False
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
    _owned_paths.discard(path)
    return True


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate data that every executor can reach: `spark.checkpoint.dir`.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = _remove_at_exit(
            spark, "file:" + tempfile.mkdtemp(prefix="insightmill-")
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's subdirectory of the shared directory, which is deleted on exit."""
    shared_dir = shared_folder(spark)
    if shared_dir not in _scratch_roots:
        root = allocate_path(qualified(spark, shared_dir), "insightmill")
        make_folder(spark, root)
        _scratch_roots[shared_dir] = _remove_at_exit(spark, root)
    return allocate_path(_scratch_roots[shared_dir], prefix)


def _remove_at_exit(spark: SparkSession, new_folder: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, new_folder)
    fs.deleteOnExit(hadoop_path)
    return new_folder
