"""Pre-sync audits: size estimates, field-level diffs, and duplicate or mismatched keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnull,
    least,
    lit,
    max_by,
    regexp_replace,
    spark_partition_id,
    when,
)

from stallbook.functions.conditions import any_of, not_null
from stallbook.functions.text import is_blank
from stallbook.operators.skew import may_be_hot
from stallbook.session import checkpointed
from stallbook.sync.items import COMPARED_FIELDS, item_key, listing_items
from stallbook.sync.reconcile import (
    compared_values,
    field_diff_flags,
    join_listings_to_reports,
)
from stallbook.sync.remote import report_items

# 2**16 registers give a standard error of 0.4% and use at most 64 KB.
_SKETCH_BITS = 16
# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
_SKETCH_GROUPS = 256


def field_changes(listings: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the changed fields and the local and remote values for each item that a sync would update."""
    pairs = join_listings_to_reports(listings, reports).filter(
        not_null("local", "remote")
    )
    values_by_side = {
        side: compared_values(pairs, side) for side in ("local", "remote")
    }
    values = [
        values_by_side[side][name].alias(f"{side}_{name}")
        for name in COMPARED_FIELDS
        for side in values_by_side
    ]
    diff_flags = field_diff_flags(pairs)
    changed_fields = array_compact(
        array(*[when(condition, name) for name, condition in diff_flags.items()])
    )
    return (
        pairs.filter(any_of(diff_flags.values()))
        .select(
            "item_key",
            col("local.id").alias("listing_id"),
            changed_fields.alias("changed"),
            *values,
        )
        .replace("", None)
    )


def _key_items_by_side(listings: DataFrame, reports: DataFrame) -> list[DataFrame]:
    items_by_side = {"local": listing_items(listings), "remote": report_items(reports)}
    return [
        items.select(
            lit(side).alias("side"), item_key(items).alias("item_key"), "sku", "ordinal"
        )
        for side, items in items_by_side.items()
    ]


def key_collisions(listings: DataFrame, reports: DataFrame) -> DataFrame:
    """Find duplicate keys within each side. `kept_sku` is the SKU of the row that a sync would keep.

    Listings are shuffled once, except for hot keys. All remote keys are treated as hot, because detecting skew
    would require parsing the reports twice.
    """
    local, remote = (
        items.filter(not_null("item_key"))
        for items in _key_items_by_side(listings, reports)
    )
    is_hot_key = may_be_hot(local, ["item_key"])
    counts_by_side = {
        "local": _count_keys_single_stage(local.filter(~is_hot_key)).union(
            _count_keys_two_stage(local.filter(is_hot_key))
        ),
        "remote": _count_keys_two_stage(remote),
    }
    local, remote = (
        counts.select(lit(side).alias("side"), "*")
        for side, counts in counts_by_side.items()
    )
    return local.union(remote).filter(col("row_count") > 1)


def _count_keys_single_stage(items: DataFrame) -> DataFrame:
    """Compute `row_count`, `distinct_skus` and `kept_sku` per duplicate key. Each key is shuffled to one task."""
    # The distinct count reuses the window's partitioning and SKU sort order. On its own it would shuffle twice.
    frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    key_window = Window.partitionBy("item_key").orderBy("sku").rowsBetween(*frame)
    duplicates = items.withColumn("is_shared", count("*").over(key_window) > 1).filter(
        "is_shared"
    )
    has_empty_sku = bool_or(col("sku").eqNullSafe(""))
    return duplicates.groupBy("item_key").agg(
        count("*").alias("row_count"),
        (count_distinct("sku") - has_empty_sku.cast("int")).alias("distinct_skus"),
        max_by("sku", "ordinal").alias("kept_sku"),
    )


def _count_keys_two_stage(items: DataFrame) -> DataFrame:
    """Compute the same aggregates for every key in two shuffles, grouping first by key and SKU to mitigate skew."""
    return (
        items.groupBy("item_key", "sku")
        .agg(count("*").alias("rows"), F.max("ordinal").alias("ordinal"))
        .groupBy("item_key")
        .agg(
            F.sum("rows").alias("row_count"),
            count_if(~is_blank("sku")).alias("distinct_skus"),
            max_by("sku", "ordinal").alias("kept_sku"),
        )
    )


def rematch(listings: DataFrame, reports: DataFrame) -> DataFrame:
    """Find pairs of local-only and remote-only keys that refer to the same item.

    Keys match if the local item ID differs only by a trailing `.0` added by a spreadsheet or, failing that, if they
    share a SKU that no other unmatched key has.
    """
    return rematch_unmatched_items(
        checkpointed(
            get_unmatched_items(
                join_listings_to_reports(listings, reports, ["sku"])
            ).drop("remote")
        )
    )


def get_unmatched_items(pairs: DataFrame) -> DataFrame:
    """Return items present on only one side, with `item_key`, `sku`, and either `listing_id` or the `remote` item."""
    unmatched = pairs.filter(isnull("local") | isnull("remote"))
    sku = coalesce("local.sku", "remote.sku")
    return unmatched.select(
        "item_key", col("local.id").alias("listing_id"), sku.alias("sku"), "remote"
    )


def rematch_unmatched_items(unmatched: DataFrame) -> DataFrame:
    """Apply the `rematch` rules to the output of `get_unmatched_items`, which should be cheap to rescan."""
    unmatched = unmatched.select("item_key", "listing_id", "sku")
    local_only = unmatched.filter(col("listing_id").isNotNull()).toDF(
        "local_key", "listing_id", "local_sku"
    )
    remote_only = (
        unmatched.filter(col("listing_id").isNull())
        .drop("listing_id")
        .toDF("remote_key", "remote_sku")
    )

    # Local-only keys have no exact remote match, so those without the suffix can skip the join.
    has_suffix = col("local_key").endswith(".0")
    normalized_key = regexp_replace("local_key", r"\.0\z", "")
    joined_by_id = local_only.filter(has_suffix).join(
        remote_only, normalized_key == col("remote_key"), "full"
    )
    candidates = joined_by_id.unionByName(
        local_only.filter(~has_suffix), allowMissingColumns=True
    )

    # Each ID match forms its own group, so the join runs only once for both ID and SKU matches.
    is_id_match = not_null("local_key", "remote_key")
    group_key = when(is_id_match, col("local_key")).otherwise(
        coalesce("local_sku", "remote_sku")
    )
    columns = ("local_key", "remote_key", "listing_id")
    is_one_to_one = (count("local_key") == 1) & (count("remote_key") == 1)
    return (
        candidates.filter(~is_blank(group_key))
        .groupBy(group_key.alias("group"), is_id_match.alias("by_number"))
        .agg(
            is_one_to_one.alias("one_each"),
            *[F.max(name).alias(name) for name in columns],
        )
        .filter("one_each")
        .select(
            *columns,
            when(col("by_number"), "decimal_suffix")
            .otherwise("sku")
            .alias("matched_by"),
        )
    )


def estimate_size(listings: DataFrame, reports: DataFrame) -> DataFrame:
    """Return one row estimating how many keys a sync would match, add and delete, without shuffling the keys.

    Builds a HyperLogLog sketch of each side's keys and derives the overlap from their union by inclusion-exclusion.
    """

    def build_sketch(side: str) -> Column:
        return hll_sketch_agg(
            when(col("side") == side, col("item_key")), _SKETCH_BITS
        ).alias(side)

    local_keys, remote_keys = (
        items.select("side", "item_key")
        for items in _key_items_by_side(listings, reports)
    )
    sketches = (
        local_keys.union(remote_keys)
        .withColumn("group", spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("group")
        .agg(build_sketch("local"), build_sketch("remote"))
        .agg(
            hll_union_agg("local").alias("local"),
            hll_union_agg("remote").alias("remote"),
        )
    )
    local_count = hll_sketch_estimate("local")
    remote_count = hll_sketch_estimate("remote")
    overlap = (
        local_count + remote_count - hll_sketch_estimate(hll_union("local", "remote"))
    )
    matched_count = greatest(least(overlap, local_count, remote_count), lit(0))
    return sketches.select(
        local_count.alias("local_keys"),
        remote_count.alias("remote_keys"),
        matched_count.alias("matched"),
        (local_count - matched_count).alias("to_add"),
        (remote_count - matched_count).alias("to_delete"),
    )
