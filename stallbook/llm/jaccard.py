"""Exact Jaccard similarity self-join on word shingles, and clustering of the matches into connected components.

Identical texts map to one node. Texts with too many unique shingles cannot match anything and are pruned early.
The rest index their segment subsets and one-deletion neighbourhoods (see `signatures`), and each probes the
cheapest posting lists. Candidate pairs are verified against their actual words.

A large cluster of near-duplicates has a quadratic number of edges, but few are needed to connect it. Each text is
therefore compared in three passes: with the best pivot of its posting lists, with their other pivots, and with all
their members. Each pass skips candidates that are already in the same component.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from stallbook.llm.arrays import make_structured_array
from stallbook.llm.corpus import (
    identity,
    select_id_and_text,
    filter_by_results,
    text_digest,
)
from stallbook.llm.lookups import KeyBloomFilter
from stallbook.llm.parcels import PACKET_SCHEMA, pack_records, unpack_records
from stallbook.llm.repeats import (
    SHARD_PACKET_SCHEMA,
    build_duplicate_key_comparison,
    emit_key_packets,
)
from stallbook.llm.signatures import (
    SIGNATURE_SCHEMA,
    SKETCH_WORDS,
    SimilarityConfig,
    allocate,
)
from stallbook.llm.words import CHUNK_BYTES, chunk_batches
from stallbook.operators.components import with_components
from stallbook.operators.keyed import broadcast_if_small
from stallbook.operators.skew import find_hot_keys, lookup_join, salted_join
from stallbook.session import checkpointed
from stallbook.sources.staging import Stage, staged, temporary_tables

_SIGNATURE_BATCH_SIZE = 100_000
_SHARED_COUNT_DTYPE = np.dtype([("owner", "i8"), ("shared", "u4")])
_SKETCH_COLUMNS = [f"sketch_{word}" for word in range(SKETCH_WORDS)]


def group_similar(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id`, `digest` and `leads` for each row.

    `component_id` is the minimum id in the connected component. `leads` marks that document as the representative,
    with ties broken by the lowest digest. Text is split on ASCII whitespace and A-Z is lowercased. A text shorter
    than the shingle size counts as one shingle.

    A null or wordless text has no shingles or matches and is its own representative. Duplicate rows get identical
    results. A row with a null id is clustered normally, but can be the representative only if every id in its
    component is null, in which case `component_id` is null too.
    """
    docs = select_id_and_text(docs)
    set_sizes = staged(_compute_set_sizes(docs, config))
    sort_key = struct(col("doc_id").isNull().alias("nameless"), "doc_id", "digest")
    texts = set_sizes.filter("size > 0").select("digest", sort_key.alias("leader"))
    with temporary_tables(docs.sparkSession) as stage:
        join = _Join.of(docs, set_sizes, config, stage)
        edges = join.verified(
            join.probes.groupBy("node").agg(F.min("pivot").alias("other"))
        )
        members = join.components(edges)
        for find_candidates in (join.pivots_between, join.candidates_between):
            if not (new_edges := join.verified(find_candidates(members))).isEmpty():
                edges = edges.union(new_edges)
                members = join.components(edges)
        leaders = members.groupBy("component").agg(F.min(sort_key).alias("leader"))
        leader_candidates = texts.union(
            salted_join(members, leaders, ["component"]).select("digest", "leader")
        )
        digest_leaders = leader_candidates.groupBy("digest").agg(
            F.min("leader").alias("leader"), count("*").alias("claims")
        )
        digest_leaders = staged(digest_leaders.filter("claims > 1").drop("claims"))
    leader = coalesce("leader", sort_key)
    return lookup_join(set_sizes, digest_leaders, ["digest"], "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        leader["doc_id"].alias("component_id"),
        "digest",
        (leader == sort_key).alias("leads"),
    )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all matching pairs of distinct texts: `doc_a` <= `doc_b` (each text's minimum id) and `similarity`.

    The output is quadratic in the size of a near-duplicate cluster. To find the clusters, use `group_similar`.
    """
    docs = select_id_and_text(docs)
    with temporary_tables(docs.sparkSession) as stage:
        join = _Join.of(docs, stage(_compute_set_sizes(docs, config)), config, stage)
        edges = join.verified(
            join.candidates_between(join.sets.withColumn("component", col("node")))
        )
        for node_col in ("node", "other"):
            edges = salted_join(
                edges,
                join.sets.select("node", "doc_id").toDF(node_col, f"{node_col}_id"),
                [node_col],
            )
        ids = sort_array(array("node_id", "other_id"))
        return staged(
            edges.select(ids[0].alias("doc_a"), ids[1].alias("doc_b"), "similarity")
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep each cluster's representative row with all its columns. If that row is duplicated, keep one copy."""
    clusters = group_similar(docs, config).filter("n_shingles > 0")
    duplicates = staged(
        clusters.groupBy("doc_id", "digest", "leads")
        .count()
        .filter("NOT leads OR count > 1")
    )
    unique_docs = filter_by_results(docs, duplicates, "left_anti")
    duplicated_leaders = duplicates.filter("leads")
    if duplicated_leaders.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_results(docs, duplicated_leaders, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


@dataclass(frozen=True)
class _Join:
    """Self-join state: candidate shingle `sets`, an inverted `index` of their signatures, and each set's `probes`."""

    similarity: SimilarityConfig
    stage: Stage
    sets: DataFrame
    index: DataFrame
    probes: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        set_sizes: DataFrame,
        config: SimilarityConfig,
        stage: Stage,
    ) -> "_Join":
        sets = stage(
            _with_texts(
                stage(_find_candidate_texts(docs, set_sizes, config)), docs, config
            )
        )
        signatures = stage(_build_signatures(sets, config))
        index = signatures.filter("home").select(
            _posting_list_id(col("deletion")), "node"
        )
        return cls(
            config,
            stage,
            sets,
            index,
            stage(
                _allocate_probes(
                    signatures, stage(_summarize_posting_lists(signatures))
                )
            ),
        )

    def components(self, edges: DataFrame) -> DataFrame:
        """Label each set with its connected `component` under `edges`, dropping the `text` column."""
        nodes = self.sets.drop("text").withColumn("id", col("node"))
        return checkpointed(
            with_components(nodes, edges.select("node", "other")).withColumnRenamed(
                "id", "node"
            )
        )

    def pivots_between(self, components: DataFrame) -> DataFrame:
        """Pair each probing `node` with the pivots (`other`) of its posting lists that are in another component."""
        labels = broadcast_if_small(components.select("node", "component"))
        pairs = self.probes.join(labels, "node").join(
            labels.toDF("pivot", "other_component"), "pivot"
        )
        return pairs.filter("component != other_component").selectExpr(
            "node", "pivot AS other"
        )

    def candidates_between(self, components: DataFrame) -> DataFrame:
        """Pair each probing `node` with every `other` in its posting lists that is no larger and in another component.

        Probes join to a list's components before their members, so pairs within a component are never generated. A
        whole component is pruned if set sizes, shared shingle counts or its common sketch bits rule out a match.
        Neither input of these joins is an aggregate, which lets adaptive query execution split a skewed list.
        """
        entries = self.index.withColumn("probes", lit(False)).union(
            self.probes.select("list", "node", lit(True))
        )
        labelled = entries.join(
            broadcast_if_small(components.select("node", "component")), "node"
        )
        is_mixed = F.max("probes") & (F.min("component") < F.max("component"))
        mixed_lists = checkpointed(
            labelled.groupBy("list")
            .agg(is_mixed.alias("mixed"))
            .filter("mixed")
            .select("list")
        )
        node_stats = broadcast_if_small(
            components.select("node", "component", "size", "shared", *_SKETCH_COLUMNS)
        )
        entries = self.stage(lookup_join(entries, mixed_lists, ["list"])).join(
            node_stats, "node"
        )

        members = entries.filter("NOT probes").drop("probes")
        members = members.select(
            "list", *[col(name).alias(f"other_{name}") for name in node_stats.columns]
        )
        bound_aggs = [
            F.min("other_size").alias("other_size"),
            F.max("other_shared").alias("other_shared"),
        ]
        bound_aggs += [
            bit_and(f"other_{word}").alias(f"all_{word}") for word in _SKETCH_COLUMNS
        ]
        bound_aggs += [
            bit_or(f"other_{word}").alias(f"any_{word}") for word in _SKETCH_COLUMNS
        ]
        component_bounds = checkpointed(
            members.groupBy("list", "other_component").agg(*bound_aggs)
        )

        candidates = (
            entries.filter("probes")
            .join(component_bounds, "list")
            .filter("component != other_component")
        )
        candidates = candidates.filter(
            self._may_link("{0} & ~any_{0} | ~{0} & all_{0}")
        ).select(*entries.columns, "other_component")
        pairs = candidates.join(members, ["list", "other_component"]).filter(
            self._may_link("{0} ^ other_{0}")
        )
        return pairs.filter("other_size < size OR other_node < node").selectExpr(
            "node", "other_node AS other"
        )

    def _may_link(self, bit_diff_template: str) -> Column:
        """Build a predicate for whether a set could match another of equal or smaller size.

        `bit_diff_template` is a SQL template for the bits of one sketch word that are guaranteed to differ.
        """
        min_distance = expr(
            " + ".join(
                f"bit_count({bit_diff_template.format(word)})"
                for word in _SKETCH_COLUMNS
            )
        )
        size = col("size")
        other_size = col("other_size")
        passes_overlap_bound = self.similarity.reached(
            least("shared", "other_shared"), size, other_size
        )
        # For a given Hamming distance, similarity is highest when the other set has the same size.
        return (
            (other_size <= size)
            & passes_overlap_bound
            & self.similarity.reached(size - min_distance / 2, size, size)
        )

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs (`node`, `other`) that meet the threshold, with their exact `similarity`."""
        config = self.similarity

        def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in chunk_batches(batches):
                overlap, size, other_size = config.exact_overlaps(
                    chunk["text"], chunk["other_text"]
                )
                jaccard = pa.array(overlap / (size + other_size - overlap))
                pairs = chunk.select(["node", "other"]).append_column(
                    "similarity", jaccard
                )
                yield pairs.filter(config.reached(overlap, size, other_size))

        endpoints = greatest("node", "other").alias("node"), least(
            "node", "other"
        ).alias("other")
        pairs = self.stage(
            candidates.filter("node != other").select(*endpoints).distinct()
        )
        hot_keys = find_hot_keys(
            pairs.select(explode(array("node", "other")).alias("node")), ["node"]
        )
        for node_col, text_col in ("other", "other_text"), ("node", "text"):
            pairs = salted_join(
                pairs,
                self.sets.select("node", "text").toDF(node_col, text_col),
                [node_col],
                hot=hot_keys,
            )
        return checkpointed(
            pairs.mapInArrow(
                verify_pairs, "node bigint, other bigint, similarity double"
            )
        )


def _compute_set_sizes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            _, doc_indices = config.hashed_sets(chunk["text"])
            yield chunk.drop_columns("text").append_column(
                "size", pa.array(np.bincount(doc_indices, minlength=len(chunk)))
            )

    hashed_docs = docs.select("doc_id", text_digest(), _text_hash(), "text")
    return hashed_docs.mapInArrow(
        count_shingles, "doc_id bigint, digest binary, owner bigint, size bigint"
    )


def _find_candidate_texts(
    docs: DataFrame, set_sizes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return texts with enough shared shingles to possibly match. `shared` is an upper bound on that count."""
    key_comparison = build_duplicate_key_comparison(
        docs.sparkSession, set_sizes.agg(zeroifnull(F.sum("size"))).first()[0]
    )

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, 3 * CHUNK_BYTES):
            hashes, doc_indices = config.hashed_sets(chunk["text"])
            yield from emit_key_packets(
                key_comparison, hashes, chunk["owner"].to_numpy()[doc_indices]
            )

    def count_shared(duplicates: np.ndarray) -> pa.RecordBatch:
        text_hashes, counts = np.unique(duplicates["owner"], return_counts=True)
        return pack_records(
            make_structured_array(
                _SHARED_COUNT_DTYPE, len(text_hashes), owner=text_hashes, shared=counts
            ),
            text_hashes % key_comparison.shards,
        )

    def merge_counts(packets: pa.Table) -> pa.Table:
        partial_counts = unpack_records(packets, _SHARED_COUNT_DTYPE)
        text_hashes, inverse = np.unique(partial_counts["owner"], return_inverse=True)
        return pa.table(
            {
                "owner": text_hashes,
                "shared": np.bincount(inverse, partial_counts["shared"]).astype(
                    np.int64
                ),
            }
        )

    shingle_packets = docs.select(_text_hash(), "text").mapInArrow(
        emit_shingles, SHARD_PACKET_SCHEMA
    )
    shared_counts = (
        key_comparison.verdicts(shingle_packets, count_shared, PACKET_SCHEMA)
        .groupBy("target")
        .applyInArrow(merge_counts, "owner bigint, shared bigint")
    )
    texts = (
        set_sizes.groupBy("owner", "digest", "size")
        .agg(F.min("doc_id").alias("doc_id"))
        .join(shared_counts, "owner")
    )
    texts = texts.withColumn("shared", least("shared", "size")).drop("owner")
    return texts.filter(config.reached(col("shared"), col("size"), col("shared")))


def _with_texts(
    candidates: DataFrame, docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Add the `text`, sketch columns and a unique `node` id to each candidate.

    The text with the highest fraction of shared shingles is central to its cluster. It gets the lowest node id,
    which makes it the pivot.
    """

    def add_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            yield pa.record_batch(
                [*chunk.columns, *config.sketches(chunk["text"])],
                chunk.column_names + _SKETCH_COLUMNS,
            )

    keyed_candidates = broadcast_if_small(
        candidates.select("*", identity(col("digest")))
    )
    texts = (
        docs.select(identity(text_digest()), "text")
        .join(keyed_candidates, "identity")
        .drop("identity")
    )
    texts = texts.mapInArrow(
        add_sketches,
        ", ".join(
            [texts.schema.toDDL(), *(f"{word} bigint" for word in _SKETCH_COLUMNS)]
        ),
    )
    uniqueness_bucket = ceil(500 * (1 - col("shared") / col("size")))
    node_id = shiftleft(uniqueness_bucket, 54) + monotonically_increasing_id()
    return texts.dropDuplicates(["digest"]).withColumn("node", node_id)


def _build_signatures(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Generate the subset and deletion signatures of each set.

    Deletions are only matched against full subsets, so a Bloom filter of subsets drops most before any shuffle.
    """

    def generate_signatures(subset_filter: KeyBloomFilter | None) -> DataFrame:
        def emit_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunk_batches(batches):
                for signatures in config.signatures(
                    chunk["node"].to_numpy(), chunk["text"]
                ):
                    if subset_filter:
                        yield signatures.take(
                            subset_filter.passing(
                                signatures["key"].to_numpy().view(np.uint64)
                            )
                        )
                    else:
                        yield signatures.filter(
                            ~signatures["deletion"].to_numpy(zero_copy_only=False)
                        )

        return sets.select("node", "text").mapInArrow(emit_signatures, SIGNATURE_SCHEMA)

    return generate_signatures(KeyBloomFilter(generate_signatures(None)))


def _allocate_probes(signatures: DataFrame, list_stats: DataFrame) -> DataFrame:
    """Select the posting lists each `node` must probe, with their `pivot`. A list's cost is its length.

    The first step in a segment matches the subset with subsets. The second matches it with deletions, and its
    deletions with subsets.
    """
    subset_probe = struct(
        _posting_list_id(lit(False)), expr("if(deletion, 2, 1) AS step"), "subsets.*"
    )
    deletion_probe = when(
        ~col("deletion"),
        struct(_posting_list_id(lit(True)), lit(2).alias("step"), "deletions.*"),
    )
    probes = inline(array(subset_probe, deletion_probe))
    candidates = signatures.join(list_stats, "key").select(
        "node", "band", "spare", "segment", probes
    )
    num_batches = max(
        signatures.count() // _SIGNATURE_BATCH_SIZE,
        signatures.sparkSession.sparkContext.defaultParallelism,
    )
    candidates = candidates.filter("cost > 1 OR pivot != node").withColumn(
        "batch", pmod(xxhash64("node"), num_batches)
    )
    return candidates.groupBy("batch").applyInArrow(
        allocate, "list bigint, node bigint, pivot bigint"
    )


def _summarize_posting_lists(signatures: DataFrame) -> DataFrame:
    """Compute the `cost` and `pivot` of the `subsets` and `deletions` posting lists for each `key`."""

    def summarize(is_member: Column) -> Column:
        return struct(
            count_if(is_member).alias("cost"),
            F.min(when(is_member, col("node"))).alias("pivot"),
        )

    aggs = summarize(~col("deletion")).alias("subsets"), summarize(
        col("deletion")
    ).alias("deletions")
    return signatures.filter("home").groupBy("key").agg(*aggs)


def _posting_list_id(is_deletion: Column) -> Column:
    """Derive the posting list id, so that subsets and deletions with the same `key` are indexed separately."""
    return col("key").bitwiseXOR(is_deletion.cast("bigint")).alias("list")


def _text_hash() -> Column:
    return xxhash64("text").alias("owner")
