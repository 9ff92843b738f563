"""Detect likely duplicate listings by shared identifiers or title similarity."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, size, sort_array

from stallbook.functions.conditions import not_null
from stallbook.functions.status import has_status
from stallbook.functions.text import is_blank, words
from stallbook.operators.components import with_components
from stallbook.operators.similarity import find_similar_sets
from stallbook.operators.skew import lookup_join, salted_join
from stallbook.schemas import BUSINESS_KEY
from stallbook.session import checkpointed

TITLE_SIMILARITY = Fraction(4, 5)


def find_identity_groups(listings: DataFrame) -> DataFrame:
    """Group listings into connected components linked by shared item IDs or SKUs.

    Each shared identifier is represented by its lowest listing id, so even a SKU on a third of all listings is a
    single node. Only listings whose identifiers are both shared create an edge.
    """
    members = listings.select("id", *BUSINESS_KEY)
    for name in BUSINESS_KEY:
        members = checkpointed(
            lookup_join(
                members, _find_shared_identifiers(listings, name), [name], "left"
            ).drop(name)
        )
    endpoint_columns = [f"first_by_{name}" for name in BUSINESS_KEY]
    nodes = members.select("id", coalesce(*endpoint_columns).alias("node"))
    edges = members.select(endpoint_columns).filter(not_null(*endpoint_columns))

    components = checkpointed(
        with_components(nodes.filter(not_null("node")), edges).select("id", "component")
    )
    groups = components.groupBy("component").agg(
        F.min("id").alias("group_id"), count("*").alias("group_size")
    )
    linked_listings = salted_join(components, groups, ["component"]).select(
        "id", "group_id", "group_size"
    )
    return linked_listings.union(
        nodes.filter(isnull("node")).select("id", "id", lit(1))
    )


def _find_shared_identifiers(listings: DataFrame, key_column: str) -> DataFrame:
    """Return the values of `key_column` shared by multiple listings, each with its lowest listing id."""
    grouped = listings.filter(~is_blank(key_column)).groupBy(key_column)
    key_counts = grouped.agg(
        F.min("id").alias(f"first_by_{key_column}"), count("*").alias("holders")
    )
    return checkpointed(key_counts.filter(col("holders") > 1).drop("holders"))


def find_near_duplicates(
    listings: DataFrame, threshold: Fraction = TITLE_SIMILARITY
) -> DataFrame:
    """Find pairs of active listings whose titles share at least `threshold` of their words, with no false negatives.

    Listings with identical word sets are paired only with the lowest id among them. Only those representatives
    are compared with each other, so exact duplicates produce one row each instead of one per pair.
    """
    active = listings.filter(has_status("listed"))
    titles = checkpointed(
        active.select("id", sort_array(words("title")).alias("members"))
    )
    titles = titles.filter(size("members") > 0)
    representatives = checkpointed(
        titles.groupBy("members").agg(
            F.min("id").alias("id"), count("*").alias("copies")
        )
    )
    duplicate_titles = representatives.filter(col("copies") > 1).select(
        "members", col("id").alias("id_a")
    )
    exact_matches = (
        lookup_join(titles, duplicate_titles, ["members"])
        .filter(col("id") != col("id_a"))
        .select("id_a", col("id").alias("id_b"), lit(1.0).alias("similarity"))
    )
    return exact_matches.unionByName(
        find_similar_sets(representatives.select("id", "members"), threshold)
    )
