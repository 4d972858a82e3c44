"""Intermediate results kept as Parquet in the folder that the whole cluster shares."""

from __future__ import annotations

import contextlib
import uuid
import weakref
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from shelftrack.session import checkpoint_root


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: The folder of each stored result that is still in use.
_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


@contextlib.contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries made and run inside leave no shuffle files on the disks of the cluster."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once and read back.

    Later steps start from the files, so a lost executor costs no earlier work, and
    Spark knows their size when it picks joins.
    """
    path = f"{checkpoint_root(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    with short_lived_shuffles(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    result = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[result] = path
    return result


def discard(*results: DataFrame) -> None:
    """Delete the files of ``results`` of :func:`stored` that no later step reads."""
    for result in results:
        path = result.sparkSession._jvm.org.apache.hadoop.fs.Path(_folders.pop(result))
        path.getFileSystem(result.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
