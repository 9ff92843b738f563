"""Parquet datasets bucketed by key to avoid a shuffle when joining on that key.

Spark only supports bucketing through its catalog. Each directory is registered as an external table just
long enough to write it or plan a read, so no persistent metastore is required.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_buckets(df: DataFrame, folder: str, key: Sequence[str], buckets: int) -> None:
    """Write `df` to a new directory with one file per bucket, each sorted by the key."""
    with _temp_table_name(df.sparkSession) as table_name:
        writer = (
            df.repartition(buckets, *key).write.bucketBy(buckets, *key).sortBy(*key)
        )
        writer.saveAsTable(table_name, format="parquet", path=folder)


def write_buckets_in_parts(
    spark: SparkSession,
    part_dfs: Iterable[DataFrame],
    folder: str,
    schema: StructType,
    key: Sequence[str],
    buckets: int,
    **options,
) -> None:
    """Write DataFrames sequentially to a new directory for `read_buckets`, without an extra shuffle."""
    with _temp_table_name(spark) as table_name:
        writer = (
            spark.createDataFrame([], schema).limit(0).write.bucketBy(buckets, *key)
        )
        writer.saveAsTable(table_name, format="parquet", path=folder, **options)
        for df in part_dfs:
            df.write.insertInto(table_name)


def read_buckets(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    key: Sequence[str],
    buckets: int,
) -> DataFrame:
    """Read the output of `write_buckets`. The key and bucket count must match those used to write it."""
    with _temp_table_name(spark) as table_name:
        table_ddl = f"({schema.toDDL()}) USING parquet CLUSTERED BY ({', '.join(key)}) INTO {buckets} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table_name} {table_ddl} LOCATION {{folder}}", folder=folder
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"stallbook_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        # The table is external, so dropping it does not delete its files.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
