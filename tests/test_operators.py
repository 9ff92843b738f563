"""Tests for the generic operators against reference implementations, and for partition balance under key skew."""

import statistics
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lag,
    lead,
    lit,
    pmod,
    spark_partition_id,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from stallbook.operators import components, ordering, similarity
from stallbook.operators.components import with_components
from stallbook.operators.keyed import prune_to_batch_keys
from stallbook.operators.medians import histogram_median, build_ranked_histogram
from stallbook.operators.skew import find_hot_keys, salted_join
from stallbook.schemas import LONG, TEXT, Table, record
from tests.by_hand import find_connected_components
from tests.support import to_multiset, make_df, explain_plan, values


@pytest.fixture
def skewed(spark):
    """Return 1,200 rows, half with key 0 and a quarter with a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 4 == 1, col("id") % 599)
    value = when(col("id") % 7 > 0, col("id") * 37 % 11)
    return spark.range(1200).select(
        "id", key.cast("bigint").alias("key"), value.alias("value")
    )


def largest_partition_fraction(df) -> float:
    sizes = [
        row["count"]
        for row in df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    lookup = spark.range(200).select(
        (col("id") % 150).alias("key"), col("id").alias("found")
    )
    assert to_multiset(salted_join(skewed, lookup, ["key"], how)) == to_multiset(
        skewed.join(lookup, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(skewed, as_if_large):
    totals = skewed.groupBy("key").agg(F.sum("value").alias("total"))
    assert largest_partition_fraction(skewed.join(totals, "key")) > 0.6
    assert largest_partition_fraction(salted_join(skewed, totals, ["key"])) < 0.4


def test_salted_join_spreads_duplicate_rows_across_partitions(spark, as_if_large):
    duplicates = spark.range(1200, numPartitions=24).select(
        pmod("id", lit(1)).alias("key")
    )
    assert (
        largest_partition_fraction(
            salted_join(duplicates, spark.range(5).toDF("key"), ["key"], "left_semi")
        )
        < 0.5
    )


def test_find_hot_keys_respects_min_rows(skewed):
    assert (
        len(find_hot_keys(skewed, ["key"])),
        len(find_hot_keys(skewed, ["key"], min_rows=100)),
    ) == (0, 2)


def test_pruning_broadcasts_only_small_batches(spark, skewed, request):
    batch = spark.range(10, 40, 10)
    assert values(prune_to_batch_keys(skewed, batch, ["id"]), "id") == [10, 20, 30]
    assert prune_to_batch_keys(skewed, spark.range(0), ["id"]).isEmpty()
    request.getfixturevalue("as_if_large")
    range_pruned = prune_to_batch_keys(skewed, batch, ["id"])
    assert "Join" not in explain_plan(range_pruned) and values(
        range_pruned, "id"
    ) == list(range(10, 31))
    string_ids = skewed.select(col("id").cast("string"))
    assert (
        prune_to_batch_keys(string_ids, batch.select(col("id").cast("string")), ["id"])
        is string_ids
    )


def test_row_numbers_are_contiguous_across_partitions(skewed, as_if_large):
    numbered = ordering.number_rows(skewed, ["key", "id"], "number", after=2**40)
    assert values(numbered, "key", "id", "number") == [
        (*row, row_number)
        for row_number, row in enumerate(values(skewed, "key", "id"), 2**40 + 1)
    ]
    assert largest_partition_fraction(numbered) < 0.4


def test_window_columns_match_native_windows_when_hot_keys_are_split(
    skewed, as_if_large
):
    value = col("value")
    window = Window.partitionBy("key").orderBy("id")
    native_columns = {
        "previous": lag(value).over(window),
        "following": lead(value).over(window),
        "sum_before": zeroifnull(F.sum(value).over(window)) - zeroifnull(value),
        "sum_overall": F.sum(value).over(Window.partitionBy("key")),
    }
    actual = ordering.with_window_columns(
        skewed,
        ["key"],
        ["id"],
        {name: getattr(ordering, name)(value) for name in native_columns},
    )
    assert to_multiset(actual) == to_multiset(skewed.withColumns(native_columns))
    assert largest_partition_fraction(actual.filter(col("sum_before") >= 0)) < 0.5


def test_histogram_median_is_exact(skewed, as_if_large):
    groups = {}
    for key, value in values(skewed, "key", "value"):
        groups.setdefault(key, []).extend([] if value is None else [value])
    medians = (
        build_ranked_histogram(skewed, ["key"], col("value"))
        .groupBy("key")
        .agg(histogram_median())
    )
    assert dict(values(medians)) == {
        key: statistics.median(group) if group else None
        for key, group in groups.items()
    }


def test_connected_components_of_chain_star_and_random_graphs(spark, as_if_large):
    rng = Random(7)
    chain = list(pairwise(range(-100, 200)))
    star = [(200, leaf) for leaf in range(201, 400)]
    edges = chain + star + [tuple(rng.sample(range(400, 700), 2)) for _ in range(170)]
    table = Table("edges", record(a=LONG, b=LONG))
    nodes = spark.range(-100, 700).withColumn("node", col("id"))
    labelled = with_components(
        nodes, make_df(spark, table, [{"a": a, "b": b} for a, b in edges])
    )
    actual = labelled.groupBy("component").agg(collect_set("id").alias("members"))
    assert set(map(frozenset, values(actual, "members"))) == find_connected_components(
        range(-100, 700), edges
    )


def test_no_partition_holds_entire_graph(spark, monkeypatch):
    max_partition_sizes = []
    contract = components._lowest_visible

    def measure_and_contract(edges):
        max_partition_sizes.append(
            max(values(edges.groupBy(spark_partition_id()).count(), "count"))
        )
        return contract(edges)

    monkeypatch.setattr(components, "_lowest_visible", measure_and_contract)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    stars = spark.range(2000).selectExpr("id AS node", "id % 10 AS hub")
    assert len(set(values(with_components(stars, stars), "component"))) == 10
    assert max(max_partition_sizes) < 1000


@pytest.mark.parametrize(
    "threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(9, 10)], ids=str
)
def test_find_similar_sets_matches_brute_force(
    spark, as_if_large, monkeypatch, threshold
):
    monkeypatch.setattr(similarity, "HOT_MEETING_ROWS", 3)
    rng, token_sets = Random(11), set()
    vocabulary = [f"w{n}" for n in range(70)]
    for size in [*range(1, 20), 28, 31, 45]:
        base_tokens = rng.sample(vocabulary, size + 6)
        for _ in range(16):
            sampled_tokens = rng.sample(
                base_tokens[:size], max(1, size - rng.randint(0, 1 + size // 6))
            )
            token_sets.add(
                frozenset(
                    sampled_tokens + rng.sample(base_tokens[size:], rng.randint(0, 2))
                )
            )
    sets_by_id = dict(enumerate(sorted(token_sets, key=sorted)))
    expected = [
        (a, b, len(sets_by_id[a] & sets_by_id[b]) / len(sets_by_id[a] | sets_by_id[b]))
        for a, b in combinations(sets_by_id, 2)
        if len(sets_by_id[a] & sets_by_id[b])
        >= threshold * len(sets_by_id[a] | sets_by_id[b])
    ]
    table = Table("sets", record(id=LONG, members=ArrayType(TEXT)))
    df = make_df(
        spark,
        table,
        [
            {"id": set_id, "members": list(members)}
            for set_id, members in sets_by_id.items()
        ],
    )
    assert len(expected) > 50
    assert values(similarity.find_similar_sets(df, threshold)) == expected


def test_templated_titles_generate_few_candidate_pairs(spark):
    members = "transform(sequence(1, 16), slot -> concat(slot, '-', pmod(xxhash64(id, slot), 5))) AS members"
    candidates = similarity._find_part_candidates(
        spark.range(16_000).selectExpr("id", members), Fraction(4, 5), 15
    )
    assert candidates.filter("id != other").count() < 1_600


def test_large_batch_with_few_distinct_keys_prunes_table(spark):
    batch = spark.range(4_000_000).select((col("id") % 2 * 999).alias("id"))
    assert values(prune_to_batch_keys(spark.range(1_000), batch, ["id"]), "id") == [
        0,
        999,
    ]


def test_only_skewed_keys_are_salted_among_many_large_keys(spark, as_if_large):
    df = spark.range(30_000).selectExpr("id", "if(id % 2 = 0, -1, id % 3001) AS key")
    assert len(find_hot_keys(df, ["key"])) == 1
    assert (
        largest_partition_fraction(
            salted_join(df, df.groupBy("key").count(), ["key"]).drop("count")
        )
        < 0.35
    )
