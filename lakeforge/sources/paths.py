"""Path listing through Hadoop's FileSystem API, so any URI Spark can read works.

Only metadata (names, kinds) reaches the driver; file contents are always read
by executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


CALLS_AT_ONCE = 32


def for_all(task: Callable, items: Iterable) -> list:
    """Results of ``task`` for all ``items`` in order, many at once: such calls mostly wait for the store."""
    with ThreadPoolExecutor(CALLS_AT_ONCE) as pool:
        return list(pool.map(task, items))


def decoded(path: Column) -> Column:
    """A path or file name from ``_metadata`` as it is spelled in the store.

    Spark gives these percent-encoded; a plus sign stands for itself in them.
    """
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


@dataclass(frozen=True)
class Entry:
    name: str
    path: str
    is_dir: bool


@lru_cache(1)
def _path_class(jvm):
    """Hadoop's Path, looked up once: every part of its name is a call to the JVM."""
    return jvm.org.apache.hadoop.fs.Path


def _fs(spark: SparkSession, path: str):
    p = _path_class(spark.sparkContext._jvm)(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_dir(spark: SparkSession, path: str) -> list[Entry]:
    """Entries directly under ``path`` (none if it does not exist), sorted by name."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    found = [(s.getPath().toString(), s.isDirectory()) for s in fs.listStatus(p)]
    return sorted((Entry(at.rsplit("/", 1)[1], at, is_dir) for at, is_dir in found), key=lambda e: e.name)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def has_files(spark: SparkSession, path: str, suffix: str) -> bool:
    """True when a file ending in ``suffix`` lies anywhere below ``path``."""
    fs, p = _fs(spark, path)
    it = fs.listFiles(p, True)
    while it.hasNext():
        if it.next().getPath().getName().endswith(suffix):
            return True
    return False


def write_small_text(spark: SparkSession, path: str, data: bytes) -> None:
    """Create a small file (a header line, a marker) with the given bytes."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def remove_empty_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that holds nothing; Hadoop refuses any other."""
    fs, p = _fs(spark, path)
    fs.delete(p, False)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _fs(spark, src)
    q = _path_class(spark.sparkContext._jvm)(dst)
    fs.mkdirs(q.getParent())
    return bool(fs.rename(p, q))
