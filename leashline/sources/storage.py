"""File system helpers for any storage Spark can write to: HDFS, an object store or local disk."""

import os
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise `FileExistsError` if `path` contains anything other than complete or partial Spark output."""
    if exists(spark, f"{path}/_SUCCESS"):
        return
    for name in list_names(spark, path):
        if not name.startswith(("part-", "_", ".")):
            raise FileExistsError(
                f"will not replace {path}: {name} is not part of an earlier output"
            )


def require_no_source_overlap(
    spark: SparkSession, path: str, *sources: DataFrame
) -> None:
    """Raise `FileExistsError` if the output directory contains an input file of any of `sources`."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    output_uri = _canonicalize_uri(fs.makeQualified(hadoop_path).toUri().toString())
    for file in (file for df in sources for file in df.inputFiles()):
        if _canonicalize_uri(file).startswith(output_uri):
            raise FileExistsError(
                f"will not write to {path}: it holds the input {file}"
            )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, such as a marker."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a marker file, or an empty string if it does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = resolve_path(spark, source)
    _, target_path = resolve_path(spark, target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def _canonicalize_uri(uri: str) -> str:
    """Normalize a URI for comparison, resolving local symlinks and adding a trailing slash."""
    scheme, host, path, *_ = urlsplit(uri)
    path = os.path.realpath(unquote(path)) if scheme == "file" else unquote(path)
    return f"{scheme}://{host}{path.rstrip('/')}/"
