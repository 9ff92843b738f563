"""Trust and distrust scores on the host graph, computed with personalised PageRank.

Trust propagates from trusted seeds along links (Gyöngyi et al., "Combating web spam with TrustRank", 2004). Distrust
propagates backwards from blocked seeds to the hosts that link to them (Krishnan and Raj, "Web spam detection with
anti-trust rank", 2006). All scores are updated in one join, and each iteration propagates only the previous deltas.

Both scores are divided among their recipients, so they are diluted as a link farm grows. Each therefore has a variant
that averages over a host's neighbours: the probability that a random surfer starting there hits that seed type first.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stallbook.operators.skew import find_hot_keys, salted_join
from stallbook.sources.staging import staged, temporary_tables

DAMPING = 0.85
TOLERANCE = 1e-3


def propagate_trust(
    edges: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute `trust`, `distrust` and their averaged variants `backing` and `exposure` for each reachable `host`.

    `edges` has distinct (`source`, `target`) pairs. `seeds` has a `host` and a `trusted` flag (false if blocked).
    Each seed starts at 1, so scores do not shrink as the graph grows. Each host distributes a `damping` fraction of
    its score evenly among its neighbours. Iteration stops when every delta is below `tolerance`.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "The walk only ends with a damping below 1 and a positive tolerance"
        )
    source_keys = ["trusted", "host"]
    state_keys = ["averaged", "trusted", "host"]
    with temporary_tables(edges.sparkSession) as stage:
        forward_edges = edges.select(
            lit(True).alias("trusted"),
            col("source").alias("host"),
            col("target").alias("next"),
        )
        transitions = forward_edges.union(edges.select(lit(False), "target", "source"))
        transitions = salted_join(
            transitions,
            transitions.groupBy(*source_keys).count(),
            source_keys,
            hot=find_hot_keys(transitions, source_keys),
        )
        pagerank_transitions = transitions.select(
            lit(False).alias("averaged"), *source_keys, "next", "count"
        )
        # A reversed edge's `count` is the degree of its destination, so dividing by it gives an average.
        transitions = stage(
            pagerank_transitions.union(
                transitions.select(lit(True), ~col("trusted"), "next", "host", "count")
            )
        )
        hot_keys = find_hot_keys(transitions, state_keys)
        deltas = [
            stage(
                seeds.selectExpr(
                    "explode(array(false, true)) AS averaged",
                    *source_keys,
                    "1D AS gain"
                )
            )
        ]
        absorbing_seeds = deltas[0].filter("averaged").select("averaged", "host")
        while not deltas[-1].filter(col("gain") >= tolerance).isEmpty():
            contributions = salted_join(
                transitions, deltas[-1], state_keys, hot=hot_keys
            ).groupBy(*state_keys[:2], col("next").alias("host"))
            delta = contributions.agg(
                F.sum(damping * col("gain") / col("count")).alias("gain")
            )
            deltas.append(
                stage(
                    delta.join(
                        absorbing_seeds, absorbing_seeds.columns, "left_anti"
                    ).select(*state_keys, "gain")
                )
            )
        trusted = col("trusted")
        averaged = col("averaged")
        score_conditions = {
            "trust": trusted & ~averaged,
            "distrust": ~trusted & ~averaged,
            "backing": trusted & averaged,
            "exposure": ~trusted & averaged,
        }
        score_aggs = [
            F.round(F.sum(col("gain") * condition.cast("int")), 9).alias(name)
            for name, condition in score_conditions.items()
        ]
        return staged(reduce(DataFrame.union, deltas).groupBy("host").agg(*score_aggs))
