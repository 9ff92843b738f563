"""Helpers for reading corpus tables and for identifying, filtering and sampling documents."""

import string
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    struct,
    translate,
    unhex,
    xxhash64,
)

from stallbook.operators.keyed import broadcast_if_small
from stallbook.sources.frames import column_named


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark` or `pages`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return coalesce(col(col_name).cast("string"), lit(""))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id` as a bigint, `text` with nulls replaced by empty strings, and any `extra_cols`."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def row_struct(docs: DataFrame) -> Column:
    """Pack all columns into a `row` struct to avoid column name collisions."""
    return struct(*map(column_named, docs.columns)).alias("row")


def text_digest() -> Column:
    """Return the text's SHA-256 as `digest`. It replaces the text in shuffles and distinguishes rows sharing an id."""
    return unhex(sha2(text_or_empty(), 256)).alias("digest")


def identity(digest: Column) -> Column:
    """Build the `identity` join key between documents and results. Using a struct makes the join null-safe."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"), digest.alias("digest")
    ).alias("identity")


def filter_by_results(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Return full rows of `docs` with ("left_semi") or without ("left_anti") a result matching on id and digest."""
    result_keys = broadcast_if_small(results.select(identity(col("digest"))).distinct())
    return (
        docs.select(row_struct(docs), identity(text_digest()))
        .join(result_keys, "identity", how)
        .select("row.*")
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def get_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the `doc_id`s with at least one positive quality label and no negative ones."""
    return (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("worst"))
        .filter(col("worst") == 1)
        .select("doc_id")
    )


def with_trust(df: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Add a boolean `trusted` column indicating whether the row's `doc_id` is in `trusted_ids`."""
    flags = (
        trusted_ids.select(col("doc_id").cast("bigint"))
        .dropna()
        .distinct()
        .withColumn("trusted", lit(True))
    )
    return df.join(broadcast_if_small(flags), "doc_id", "left").fillna(
        {"trusted": False}
    )


def bounded_sample(docs: DataFrame, max_documents: int, max_bytes: int) -> DataFrame:
    """Sample up to `max_documents` rows with distinct texts, totalling at most `max_bytes` of text.

    Texts are sampled by hash, so the result is independent of row order and partitioning.
    """
    text_hash = xxhash64("text")
    size = octet_length("text")
    docs = docs.filter(size <= max_bytes)
    sample = (
        docs.select(text_hash.alias("draw"), size.alias("size"))
        .distinct()
        .orderBy("draw")
        .take(max_documents)
    )
    hashes = [
        row.draw
        for row, total in zip(sample, accumulate(row.size for row in sample))
        if total <= max_bytes
    ]
    return docs.filter(
        text_hash <= hashes[-1] if hashes else lit(False)
    ).dropDuplicates(["text"])
