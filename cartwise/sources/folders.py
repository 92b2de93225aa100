"""File utilities for any Hadoop-compatible file system (HDFS, object stores, local)."""

import re
from collections.abc import Collection

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
# Output of a complete or partial Spark write: data files, partition directories and staging files.
_SPARK_OUTPUT_PATTERN = re.compile(r"\.?part-|\w+=|\.?_|\.spark-staging-")


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def require_no_overlap(spark: SparkSession, output: str, *inputs: str) -> None:
    """Raise if the output would overwrite an input, or be read as part of one by the next run."""

    def qualify_path(path: str) -> str:
        fs, hadoop_path = resolve(spark, path)
        return f"{fs.makeQualified(hadoop_path).toString().rstrip('/')}/"

    for path in inputs:
        outer, inner = sorted([qualify_path(output), qualify_path(path)])
        if inner.startswith(outer):
            raise ValueError(f"the output {output} overlaps the input {path}")


def is_finished(spark: SparkSession, directory: str) -> bool:
    """Check whether ``directory`` has the success marker of a committed Spark write."""
    return exists(spark, f"{directory}/{SUCCESS_MARKER}")


def require_replaceable(
    spark: SparkSession, output: str, own_names: Collection[str] = ()
) -> None:
    """Raise if ``output`` has top-level entries other than ``own_names`` and earlier Spark output.

    A committed write may also have partition directories with purely numeric names.
    """
    fs, hadoop_path = resolve(spark, output)
    if not fs.exists(hadoop_path):
        return
    is_committed = is_finished(spark, output)
    listing = fs.listStatusIterator(hadoop_path)
    while listing.hasNext():
        name = listing.next().getPath().getName()
        if not (
            _SPARK_OUTPUT_PATTERN.match(name)
            or name in own_names
            or is_committed
            and name.isdecimal()
        ):
            raise FileExistsError(
                f"{output} holds {name}, which is no part of an earlier output"
            )


def finished_numbers(spark: SparkSession, directory: str, name: str) -> list[int]:
    """Return each n, ascending, for which ``<directory>/<name>=<n>`` is a committed write."""
    fs, pattern = resolve(spark, f"{directory}/{name}=*/{SUCCESS_MARKER}")
    markers = fs.globStatus(pattern) or []
    return sorted(
        int(marker.getPath().getParent().getName().split("=")[1]) for marker in markers
    )


def list_names(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List the names in ``directory`` that match a glob pattern."""
    fs, hadoop_path = resolve(spark, f"{directory}/{pattern}")
    return [entry.getPath().getName() for entry in fs.globStatus(hadoop_path) or []]


def list_data_files(spark: SparkSession, directory: str, limit: int) -> list[str]:
    """List data files under ``directory`` recursively, stopping once ``limit`` are found."""
    fs, hadoop_path = resolve(spark, directory)
    root = fs.makeQualified(hadoop_path).toString()
    listing = fs.listFiles(hadoop_path, True)
    data_files = []
    while len(data_files) < limit and listing.hasNext():
        path = listing.next().getPath().toString()
        if not re.search("/[_.]", path.removeprefix(root)):
            data_files.append(path)
    return data_files


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = resolve(spark, source)
    if not fs.rename(hadoop_path, resolve(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Call this before committing the table that marks it as complete."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
