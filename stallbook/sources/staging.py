"""Materialize intermediate results as Parquet staging tables in the shared directory.

Like a checkpoint, a staging table survives executor loss. It is also compressed, supports column pruning,
and gives the optimizer size statistics.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stallbook.session import new_scratch_path
from stallbook.sources.files import HadoopFileSystem

Stage = Callable[[DataFrame], DataFrame]

# Shuffle files are not reused once a table is written, but Spark would retain them until garbage collection.
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame) -> DataFrame:
    """Materialize `df` to a new staging table and return a DataFrame that reads from it."""
    return _materialize_to_parquet(df, new_scratch_path(df.sparkSession, "staged"))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like `staged` whose tables are deleted when the context exits."""
    temp_dir = new_scratch_path(spark, "temporary")
    try:
        yield lambda df: _materialize_to_parquet(df, f"{temp_dir}/{uuid.uuid4().hex}")
    finally:
        HadoopFileSystem(spark).remove_tree(temp_dir)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete each write's shuffle files as soon as the write completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with freeing_shuffles(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
