"""Helpers for building optimizer-friendly constant DataFrames and escaping column names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType


def create_single_row_df(
    spark: SparkSession, schema: StructType, **values
) -> DataFrame:
    """Create a single-row DataFrame. Unspecified columns are null."""
    columns = [
        lit(values.get(field.name)).cast(field.dataType).alias(field.name)
        for field in schema
    ]
    return spark.range(1, numPartitions=1).select(columns)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .filter(lit(False))
    )


def column_named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
