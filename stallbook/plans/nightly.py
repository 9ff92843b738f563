"""The nightly refresh: import new uploads, repair statuses, remove duplicates and report."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from stallbook.functions.money import cents_to_dollars, money_sum, net_profit_cents
from stallbook.imports.job import ImportOptions, import_uploads
from stallbook.listings.maintenance import flagged, remove_duplicates, repair_statuses
from stallbook.schemas import LISTINGS
from stallbook.sources.store import Store


def refresh(
    store: Store, uploads: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Run the import, repair and deduplication stages, and return the final table's metrics by status.

    Each stage commits independently and is idempotent, so an interrupted job can simply be rerun.
    `imported` and `repaired` count only changes made by this run.
    """
    previous_max_id = store.snapshot().highest_id(LISTINGS)
    import_uploads(store, uploads, ImportOptions(run_time=run_time))
    repaired = repair_statuses(store, run_time)
    remove_duplicates(store)
    return (
        flagged(store.read(LISTINGS), repaired.rows, "repaired")
        .groupBy("status")
        .agg(
            count("*").alias("listings"),
            count_if(col("id") > previous_max_id).alias("imported"),
            count_if("repaired").alias("repaired"),
            money_sum("sold_price").alias("sold_price_total"),
            cents_to_dollars(F.sum(net_profit_cents())).alias("net_profit"),
        )
    )
