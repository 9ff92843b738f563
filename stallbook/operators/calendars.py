"""Gap filling for daily time series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    when,
)


def fill_missing_days(
    daily: DataFrame, key: str, date_col: str, until: Column | None = None
) -> DataFrame:
    """Add a zero-filled row for each missing day per key, from the key's first day to its last or to `until`.

    `daily` must have one row per key and day, and its other columns must be numeric. Since it is already
    aggregated, a key has at most one row per calendar day, so windows over the result are safe under any skew.
    """
    next_day = lead(date_col).over(Window.partitionBy(key).orderBy(date_col))
    gap_end = coalesce(date_sub(next_day, 1), col(date_col) if until is None else until)
    exploded = daily.withColumn("_gap", datediff(gap_end, date_col)).withColumn(
        "_step", explode(sequence(lit(0), "_gap"))
    )
    measures = [name for name in daily.columns if name not in (key, date_col)]
    return exploded.select(
        key,
        date_add(date_col, col("_step")).alias(date_col),
        *[
            when(col("_step") == 0, col(name)).otherwise(0).alias(name)
            for name in measures
        ],
    )
