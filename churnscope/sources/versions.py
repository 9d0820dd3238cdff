"""Stored results: each has one current version, and earlier ones stay readable.

A run writes to a folder of its own. Only when it is complete does the result's
pointer, a small file, switch to that folder in one step. So readers that ask
for the current version always see a whole one, a failed run changes nothing,
and tables handed out before keep their files. Nothing is deleted here;
``superseded_folders`` lists what may go once nobody reads it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from churnscope.session import fresh_work_dir, shared_work_dir


def _path(spark: SparkSession, *parts: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join(parts))


def _pointer(spark: SparkSession, name: str) -> str:
    return shared_work_dir(spark, "current", name)


def make_current(spark: SparkSession, name: str, folder: str) -> None:
    """Let ``folder`` be the current version of the result ``name`` from now on."""
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target, draft = _path(spark, _pointer(spark, name)), _path(spark, fresh_work_dir(spark, f"pointer-{name}"))
    out = draft.getFileSystem(conf).create(draft, False)
    out.write(bytearray(folder.encode()))
    out.close()
    target.getFileSystem(conf).mkdirs(target.getParent())
    rename = getattr(fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = fs.FileContext.getFileContext(target.toUri(), conf)
    context.rename(context.makeQualified(draft), context.makeQualified(target), options)


def current_folder(spark: SparkSession, name: str) -> str | None:
    """Where the current version of a result is, or None before its first complete run."""
    pointer = _path(spark, _pointer(spark, name))
    if not pointer.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(pointer):
        return None
    return spark.read.text(_pointer(spark, name), wholetext=True).first()[0]


def current_table(spark: SparkSession, name: str, table: str | None = None) -> DataFrame:
    """A stored result as its latest complete run left it; ``table`` names one of several."""
    folder = current_folder(spark, name)
    if folder is None:
        raise FileNotFoundError(f"{name} has no complete run yet")
    return spark.read.parquet(f"{folder}/{table or name}")


def superseded_folders(spark: SparkSession, name: str) -> list[str]:
    """All folders of earlier, failed or running runs of a result."""
    pattern = _path(spark, shared_work_dir(spark, f"{name}-*"))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    current = (current_folder(spark, name) or "").rsplit("/", 1)[-1]
    # Another result's name can begin with this one's.
    names = [status.getPath().getName() for status in found]
    return sorted(shared_work_dir(spark, n) for n in names if n != current and n.rsplit("-", 1)[0] == name)


@contextmanager
def new_version(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder to write to, which becomes current if no error occurs."""
    folder = fresh_work_dir(spark, name)
    yield folder
    make_current(spark, name, folder)
