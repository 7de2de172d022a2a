"""File-system checks on shared storage (any Hadoop file system Spark can reach)."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """The file system of ``path`` and its path object."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a dataset whose Spark write job committed
    (it has the ``_SUCCESS`` marker)."""
    return path_exists(spark, os.path.join(path, "_SUCCESS"))


def committed_children(spark: SparkSession, path: str) -> list[str]:
    """Sub-folders of ``path`` that hold a committed dataset."""
    if not path_exists(spark, path):
        return []
    fs, hpath = hadoop_path(spark, path)
    out = []
    for status in fs.listStatus(hpath):
        child = status.getPath().toString()
        if status.isDirectory() and is_committed(spark, child):
            out.append(child)
    return sorted(out)


# A dataset that jobs replace and append to is a folder of parts, numbered in the order in
# which their writes began: ``00003-whole`` starts the dataset anew, ``00004-more`` adds to
# it. A part counts once its write has committed, so a killed write changes nothing, needs
# no repair, and nothing is deleted.

def new_part(spark: SparkSession, path: str, whole: bool) -> str:
    """The path for the next part of the dataset at ``path``."""
    names = []
    if path_exists(spark, path):
        fs, hpath = hadoop_path(spark, path)
        names = [s.getPath().getName() for s in fs.listStatus(hpath)]
    numbers = [n.partition("-") for n in names]
    if not all(a.isdigit() and c in ("whole", "more") for a, _, c in numbers):
        raise FileExistsError(f"{path} exists and is not a dataset written by this library")
    last = max((int(a) for a, _, _ in numbers), default=0)
    return os.path.join(path, f"{last + 1:05d}-{'whole' if whole else 'more'}")


def dataset_parts(spark: SparkSession, path: str) -> list[str]:
    """The committed parts of the dataset at ``path``, from its latest start on."""
    parts = [p for p in committed_children(spark, path) if p.endswith(("-whole", "-more"))]
    starts = [i for i, p in enumerate(parts) if p.endswith("-whole")]
    return parts[starts[-1]:] if starts else []
