"""Listing search and display formatting."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    desc,
    lit,
    lower,
    regexp_extract,
)

from stallbook.functions.money import net_profit
from stallbook.functions.status import has_status

_IGNORE_CASE = "(?iU)"


@dataclass(frozen=True)
class ListingFilter:
    """Filter on exact statuses and on category and SKU patterns. Empty criteria are ignored.

    Patterns are case-insensitive regular expressions, or case-insensitive substrings if `literal` is set.
    """

    statuses: Sequence[str] = ()
    category: str = ""
    sku: str = ""
    literal: bool = False

    def condition(self, spark: SparkSession) -> Column:
        """Build the filter predicate. An invalid pattern raises ValueError here instead of failing mid-job."""
        predicate = has_status(*self.statuses) if self.statuses else lit(True)
        for col_name, pattern in (("category", self.category), ("sku", self.sku)):
            text = coalesce(col_name, lit(""))
            if pattern and self.literal:
                predicate &= lower(text).contains(lower(lit(pattern)))
            elif pattern:
                _validate_pattern(spark, col_name, pattern)
                predicate &= text.rlike(_IGNORE_CASE + pattern)
        return predicate


def _validate_pattern(spark: SparkSession, col_name: str, pattern: str) -> None:
    try:
        spark.sql(
            "SELECT text RLIKE ? FROM VALUES ('') AS sample(text)",
            [_IGNORE_CASE + pattern],
        ).first()
    except PySparkException as error:
        raise ValueError(f"Invalid {col_name} pattern: {pattern!r}") from error


def with_net_profit(listings: DataFrame) -> DataFrame:
    """Add a `net_profit` column for every listing, regardless of status."""
    return listings.withColumn("net_profit", net_profit())


def search(listings: DataFrame, listing_filter: ListingFilter) -> DataFrame:
    """Return listings matching the filter, newest first, with their net profit."""
    return with_net_profit(
        listings.filter(listing_filter.condition(listings.sparkSession)).orderBy(
            desc("id")
        )
    )


def format_for_display(df: DataFrame) -> DataFrame:
    """Cast every column to string, replacing nulls with empty strings."""
    return df.select(
        [coalesce(df[name].cast("string"), lit("")).alias(name) for name in df.columns]
    )


def label() -> Column:
    """Build a listing's pick-list label, e.g. `[7] A1-22 - Brass lamp`."""
    return concat_ws(
        "", lit("["), col("id").cast("string"), lit("] "), "sku", lit(" - "), "title"
    )


def label_id(label_col: Column | str) -> Column:
    """Extract the listing id from a label, returning null if the label is malformed."""
    return regexp_extract(label_col, r"\A\[([^\]]*)\]", 1).try_cast("bigint")
