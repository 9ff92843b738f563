"""URL filtering with allow and block rules, propagated to unlisted hosts through the link graph.

A host is a seed if the rules allow, or block, more than half of its pages; hosts without pages use their root path.
The graph has edges for links between hosts, and from each domain to its subdomains, as it is responsible for them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
)

from stallbook.llm.corpus import lower_ascii, text_or_empty
from stallbook.llm.link_graph import DAMPING, TOLERANCE, propagate_trust
from stallbook.operators.skew import lookup_join
from stallbook.sources.staging import staged

ALLOW, BLOCK = "allow", "block"
MIN_DISTRUST = 0.1

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'<>\s]+)"""
)
# Matches DNS names; anything else, such as an IP address, has no parent domains.
_DOMAIN_NAME = r"\A[^:@]{1,253}(?<![0-9.])\z"


def build_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str]]
) -> DataFrame:
    """Convert rules such as `("block", "example.com/ads/")` to rows of `verdict`, `host` and `path`."""
    parts = [(verdict, *rule.partition("/")) for verdict, rule in rules]
    rows = [
        struct(lit(verdict), lit(host), lit(slash + path))
        for verdict, host, slash, path in parts
    ]
    rule_array = array(*rows).cast(
        "array<struct<verdict string, host string, path string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(rule_array))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    min_distrust: float = MIN_DISTRUST,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return each row's `page_id`, `host`, `path`, matching `rule`, `verdict`, and host `trust` and `distrust`.

    A rule (`verdict`, `host`, `path`) matches its host and all subdomains by path prefix. The longest match wins, with
    ties going to the longer host, then to block rules. If no rule matches, a page is blocked when its host's distrust
    is at least `min_distrust` and exceeds its trust, or when its exposure is at least `min_distrust` and exceeds both
    its trust and its backing (see `link_graph`). Exposure is independent of how many other hosts link to a blocked
    host. Any number of rules is supported; rules containing a null are ignored.

    URLs that are null or lack `://` get an empty host and path, are excluded from the graph and are allowed. Null
    `html` has no links. Duplicate rows are preserved in the output and do not add edge weight.
    """
    url = text_or_empty("url")
    host = lower_ascii(regexp_extract(url, _URL_PATTERN, 1))
    path = regexp_extract(url, _URL_PATTERN, 2)
    links = array_distinct(regexp_extract_all(text_or_empty("html"), lit(_LINKED_HOST)))
    pages = staged(
        pages.select(
            "page_id", host.alias("host"), path.alias("path"), links.alias("links")
        )
    )
    pages_with_host = pages.filter("host != ''")

    link_edges = pages_with_host.select(
        col("host").alias("source"), explode("links").alias("target")
    )
    link_edges = link_edges.withColumn("target", lower_ascii(col("target")))
    seen_hosts = (
        pages_with_host.select("host").union(link_edges.select("target")).distinct()
    )
    edges = staged(
        link_edges.union(_build_subdomain_edges(seen_hosts))
        .filter("source != target")
        .distinct()
    )
    hosts = (
        pages_with_host.select("host")
        .union(edges.select(explode(array("source", "target"))))
        .distinct()
    )
    hosts = staged(_with_rules(hosts, rules.dropna(subset=["verdict", "host", "path"])))

    scores = propagate_trust(
        edges, _select_seed_hosts(pages_with_host, hosts), damping, tolerance
    )
    scored = lookup_join(
        pages.drop("links"),
        staged(hosts.join(scores, "host", "left")),
        ["host"],
        "left",
    )
    scored = scored.fillna(
        0.0, ["trust", "distrust", "backing", "exposure"]
    ).withColumn("best", _best_rule(col("path")))
    is_distrusted = (col("distrust") >= min_distrust) & (col("distrust") > col("trust"))
    is_exposed = (col("exposure") >= min_distrust) & (
        col("exposure") > greatest("trust", "backing")
    )
    verdict = coalesce(
        "best.verdict", when(is_distrusted | is_exposed, BLOCK).otherwise(ALLOW)
    )
    return scored.select(
        "page_id",
        "host",
        "path",
        "best.rule",
        verdict.alias("verdict"),
        "trust",
        "distrust",
    )


def _build_subdomain_edges(hosts: DataFrame) -> DataFrame:
    """Build parent-to-child edges along each host's domain hierarchy, starting at its two-label domain."""
    subdomains = hosts.filter(
        col("host").rlike(_DOMAIN_NAME) & (_count_labels(col("host")) > 2)
    )
    levels = subdomains.withColumn(
        "labels", explode(sequence(lit(2), _count_labels(col("host")) - 1))
    )
    return levels.selectExpr(
        "substring_index(host, '.', -labels)", "substring_index(host, '.', -labels - 1)"
    )


def _with_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the `rules` for each host and its parent domains, highest precedence first."""
    domain = lower_ascii(col("host"))
    rule_name = concat(domain, "path")
    precedence = (
        length(rule_name).alias("size"),
        length(domain).alias("depth"),
        "verdict",
    )
    rule = struct(*precedence, rule_name.alias("rule"), "path")
    max_rule_depth = rules.agg(F.max(_count_labels(domain))).first()[0] or 1
    depth = least(_count_labels(col("host")), lit(max_rule_depth))
    levels = hosts.withColumn("labels", explode(sequence(lit(1), depth)))
    domains = levels.selectExpr("host", "substring_index(host, '.', -labels) AS domain")
    host_rules = lookup_join(
        domains,
        rules.select(domain.alias("domain"), rule.alias("rule")),
        ["domain"],
        "left",
    )
    return host_rules.groupBy("host").agg(
        sort_array(collect_set("rule"), asc=False).alias("rules")
    )


def _select_seed_hosts(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    page_rules = lookup_join(pages.select("host", "path"), hosts, ["host"])
    # The root path has less weight than a page, so it only breaks ties or decides for hosts without pages.
    votes = page_rules.select(
        "host",
        _best_rule(col("path"))["verdict"].alias("verdict"),
        lit(2).alias("weight"),
    )
    votes = votes.union(hosts.select("host", _best_rule(lit("/"))["verdict"], lit(1)))

    def has_majority(verdict: str) -> Column:
        return 2 * F.sum(
            when(col("verdict") == verdict, col("weight")).otherwise(0)
        ) > F.sum("weight")

    host_verdicts = votes.groupBy("host").agg(
        has_majority(ALLOW).alias("trusted"), has_majority(BLOCK).alias("blocked")
    )
    return host_verdicts.filter("trusted OR blocked").select("host", "trusted")


def _best_rule(path: Column) -> Column:
    return get(F.filter("rules", lambda rule: path.startswith(rule["path"])), 0)


def _count_labels(host: Column) -> Column:
    return size(split(host, r"\."))
