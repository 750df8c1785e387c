"""Materialize intermediate tables in the cluster's shared storage.

A materialized table truncates the lineage and survives executor loss. Unlike a checkpoint, it is
compressed, is computed only once and supports column pruning.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from fleetmart.session import new_scratch_path

Stage = Callable[[DataFrame], DataFrame]

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new ``folder`` (in shared storage by default) and read it back.

    Shuffle file cleanup is enabled for the write, since the upstream shuffles are not needed again.
    """
    spark = df.sparkSession
    folder = folder or new_scratch_path(spark, "corpus")
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(folder, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits.

    The tables are written to a dedicated directory created here, and nothing else is deleted.
    """
    folder = new_scratch_path(spark, "scratch")
    table_ids = count()
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    try:
        yield lambda df: materialize(df, f"{folder}/{next(table_ids)}")
    finally:
        fs.delete(path, True)
