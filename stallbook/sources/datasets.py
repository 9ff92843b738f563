"""Load tables from a data directory with one `<table>.parquet` file or directory per table.

The directory may also be a store. Its committed tables then take precedence over Parquet paths of the same
name, so any report can query the live tables and any job can be dry-run against them without modifying them.
"""

from pyspark.sql import DataFrame, SparkSession

from stallbook.schemas import Table
from stallbook.session import new_scratch_path
from stallbook.sources.files import HadoopFileSystem
from stallbook.sources.store import Store


def load(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema. Raises FileNotFoundError if the table does not exist."""
    snapshot = Store(spark, data_dir).snapshot()
    if snapshot.has(table):
        return snapshot.read(table)
    HadoopFileSystem(spark).require(_path(data_dir, table))
    return spark.read.schema(table.schema).parquet(_path(data_dir, table))


def stored_columns(spark: SparkSession, data_dir: str, table: Table) -> list[str]:
    """Return the columns physically present in a table's files. `load` fills missing columns with nulls."""
    snapshot = Store(spark, data_dir).snapshot()
    if snapshot.has(table):
        return snapshot.stored_columns(table)
    return spark.read.parquet(_path(data_dir, table)).columns


def create_scratch_store(spark: SparkSession, data_dir: str, *tables: Table) -> Store:
    """Create a store in the shared directory, seeded with these tables, so jobs do not modify the source data."""
    store = Store(spark, new_scratch_path(spark, "store"))
    with store.transaction() as transaction:
        transaction.attach_all(Store(spark, data_dir).snapshot())
        for table in tables:
            if not transaction.has(table):
                transaction.attach(table, _path(data_dir, table))
    return store


def _path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"
