"""Train a maximum-entropy language model on a corpus and score documents with it.

The vocabulary and weights grow with the corpus, so they are sharded and joined. Only the class tree is broadcast.

Class weights are sharded by row. In each epoch, every task runs gradient descent on its own documents, keeping the rows
for one block of text in memory at a time. The shards aggregate the updates, weighting each by how often the task saw
the feature (McDonald et al., "Distributed training strategies for the structured perceptron", 2010). As a result,
evidence for rare features accumulates, while estimates for frequent features are averaged.

Leaf weights (those below the shared slots) are sharded by slot, and tokens are shuffled there with their feature
hashes. Frequent words have dedicated slots, which avoids hot shards. Leaf shards use negative target IDs.

The weight rows a block uses are many times larger than its text, so training and scoring process blocks in waves and
delete each wave's messages after aggregating them. All waves in an epoch start from the same weights, and each task
carries its in-memory rows over to its successor, so splitting into waves affects only rounding.

Scoring needs the full model on disk but little other storage: the blocks of one document split, plus either that
split's tokens being shuffled to the leaf shards or the weight rows for one wave.
"""

import math
from collections.abc import Callable, Generator, Iterator
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from stallbook.llm.arrays import lengths_to_run_ids, run_start_mask, stable_order
from stallbook.llm.corpus import select_id_and_text, text_or_empty
from stallbook.llm.lookups import WeightSums, finish_sums
from stallbook.llm.maxent import (
    BRANCHES,
    FEATURES,
    MIN_SLOTS,
    BlockWeights,
    Choices,
    HuffmanClassTree,
    LeafSubtrees,
    dequantize_weights,
    posterior_precision,
    put_rows,
    compute_table_size,
    quantize_weights,
    hash_tokens_and_contexts,
)
from stallbook.llm.memory import release_freed_memory, small_batches
from stallbook.llm.messages import (
    MESSAGE_SCHEMA,
    SELF_SOURCE,
    TargetMessages,
    MessagesByTarget,
    delivered,
    delta_decode,
    map_messages_by_target,
    map_requests,
    encode_message,
    downcast_unsigned,
    part,
    delta_encode,
)
from stallbook.llm.waves import MessageTable, Wave, write_bucketed_messages, in_waves
from stallbook.llm.words import Words, chunk_batches
from stallbook.sources.staging import staged, temporary_tables

HASH_BITS = 17
BLOCK_BYTES = 2 << 20
ROWS_PER_SHARD = 1 << 18
TOKENS_PER_SHARD = 1 << 20
# More waves use less disk, but each wave rereads all class weights (or all blocks, for leaf training).
TRAINING_WAVES = 16
LEAF_WAVES = 6
SCORING_WAVES = 64

_CHUNKS_PER_COUNT = 32
_SHARDS_PER_BUCKET = 16
# Aggregated updates are rewritten one shard range at a time to avoid storing two full copies on disk. Large models use
# more ranges, each with a few shards per core.
_SUM_PARTS = 4
_SUMS_PER_CORE = 3
# Approximate number of waves per scoring split. Each split scans all documents and all leaf weights.
_WAVES_PER_SPLIT = 4
# Source ID for the rows a task carries over to its successor in the next wave.
_CARRYOVER_SOURCE = SELF_SOURCE + 1

Batches = Iterator[pa.RecordBatch]
# Row indices, weight deltas and per-row observation counts.
Update = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ModelLayout:
    """Sharding layout: the broadcast class tree, class weight row count, leaf shard count and minimum table size."""

    classes: Broadcast
    rows: int
    rows_per_shard: int
    leaf_shards: int
    hash_bits: int

    @property
    def row_shards(self) -> int:
        """The number of class weight shards."""
        return self.rows // self.rows_per_shard

    def choices(self, block: pa.RecordBatch) -> Choices:
        """Return the class tree paths for all tokens in a block."""
        return self.classes.value.choices(
            *hash_tokens_and_contexts(_words(block)), self.rows
        )

    def by_row(self, rows: np.ndarray) -> Iterator[tuple[int, slice, np.ndarray]]:
        """Group sorted rows by shard, yielding the shard, its slice of `rows` and its delta-encoded local indices."""
        for shard, run in _iter_runs(rows // self.rows_per_shard):
            yield shard, run, delta_encode(rows[run] - shard * self.rows_per_shard)

    def to_leaves(
        self,
        shard_range: range,
        source: int,
        tokens: np.ndarray,
        hashes: np.ndarray,
        **extra: np.ndarray,
    ) -> Batches:
        """Yield messages routing tokens to the leaf shards in a range. No shard's table needs over 32 hash bits."""
        slots = self.classes.value.slots(tokens)
        shards = np.where(
            slots >= len(self.classes.value.frequent), slots % self.leaf_shards, -1
        )
        indices = np.flatnonzero(
            (shards >= shard_range.start) & (shards < shard_range.stop)
        )
        indices = indices[stable_order(shards[indices])]
        for shard, run in _iter_runs(shards[indices]):
            fields = {
                name: array[indices[run]]
                for name, array in (extra | {"tokens": tokens}).items()
            }
            yield encode_message(
                ~shard,
                source,
                hashes=hashes[:, indices[run]].astype(np.uint32).reshape(-1),
                **fields,
            )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: its `vocabulary` (`key`, `frequency`), total and distinct token counts, and weights."""

    vocabulary: DataFrame
    tokens: int
    distinct: int
    layout: ModelLayout
    shards: DataFrame


def train_language_model(
    docs: DataFrame, epochs: int = 1, hash_bits: int = HASH_BITS
) -> LanguageModel:
    """Train on all tokens in `docs`: words split on ASCII whitespace with A-Z lowercased, plus an end token per text.

    Each weight table has at least `2 ** hash_bits` rows and grows with the token counts. Duplicate input rows are not
    removed, so every occurrence counts.
    """
    spark = docs.sparkSession
    texts = docs.select(text_or_empty().alias("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "key bigint, frequency bigint")
    with small_batches(spark):
        vocabulary = staged(
            partial_counts.groupBy("key").agg(F.sum("frequency").alias("frequency"))
        )
    num_tokens, vocab_size = vocabulary.agg(
        zeroifnull(F.sum("frequency")), F.count("*")
    ).first()
    num_leaf_shards = num_tokens // TOKENS_PER_SHARD + 1
    classes = _build_classes(
        vocabulary, max(MIN_SLOTS, math.isqrt(vocab_size), 2 * num_leaf_shards)
    )
    num_rows = compute_table_size(
        np.exp(classes.log_masses) @ classes.depths, hash_bits
    )
    broadcast_classes = spark.sparkContext.broadcast(classes)
    layout = ModelLayout(
        broadcast_classes,
        num_rows,
        min(num_rows, ROWS_PER_SHARD),
        num_leaf_shards,
        hash_bits,
    )
    num_shards = layout.row_shards + num_leaf_shards
    num_buckets = max(
        min(num_shards, 2 * spark.sparkContext.defaultParallelism),
        num_shards // _SHARDS_PER_BUCKET,
    )
    shards = spark.createDataFrame([], MESSAGE_SCHEMA).limit(0)
    with _stage_blocks(texts) as blocks:
        waves = in_waves(blocks, TRAINING_WAVES, split_partitions=False)
        for epoch in range(epochs):
            shard_dfs = chain(
                _train_class_weights(blocks, waves, layout, shards, informed=epoch > 0),
                _train_leaf_weights(
                    blocks, min(len(waves), LEAF_WAVES), layout, shards
                ),
            )
            shards = write_bucketed_messages(spark, shard_dfs, num_buckets)
    return LanguageModel(vocabulary, num_tokens, vocab_size, layout, shards)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training) and two log10 probabilities for each row.

    `score` comes from the model and `base_score` from a unigram baseline with add-one smoothing. A null or empty text
    has only the end token. Duplicate rows and rows with a null ID are scored normally. A model trained on an empty
    corpus treats every token as unknown and gives all slots equal probability.

    As in training, `docs` is read more than once. Write it to a table first if it is expensive or nondeterministic.
    """
    weights = {"known": lit(1.0), "log_counts": log10(col("frequency") + 1)}
    vocabulary = model.vocabulary.withColumns(weights)
    sums = WeightSums(vocabulary, list(weights))
    layout = model.layout

    def score_blocks(inboxes: MessagesByTarget) -> Batches:
        for _, inbox in inboxes:
            block = _read_block(inbox)
            words = _words(block)
            counts = words.counts + 1
            gains = _compute_text_gains(layout, block, counts, inbox)
            release_freed_memory()
            columns = {
                "doc_id": block["doc_id"].values,
                "n_tokens": counts,
                "gain": gains / math.log(10),
            }
            yield pa.record_batch(
                columns
                | sums.begin(
                    words.padded(0, 1)[0], lengths_to_run_ids(counts), len(counts)
                )
            )

    schema = f"doc_id bigint, n_tokens bigint, gain double, {sums.schema}"
    scored_dfs = []
    with temporary_tables(docs.sparkSession) as stage:
        for split_df in _split_documents(select_id_and_text(docs)):
            with _stage_blocks(split_df) as blocks, closing(
                MessageTable(docs.sparkSession)
            ) as leaf_gains:
                waves = in_waves(blocks, _WAVES_PER_SPLIT, split_partitions=True)
                leaf_gains.replace(
                    _compute_leaf_gains(blocks, waves, layout, model.shards)
                )
                for wave in waves:
                    wave_df, gains = (
                        df.filter(col("target").isin(wave.targets))
                        for df in (blocks, leaf_gains.rows)
                    )
                    messages = wave.spread(
                        _with_weights(wave_df, wave, layout, model.shards).union(gains)
                    )
                    scored_dfs.append(
                        stage(map_messages_by_target(messages, score_blocks, schema))
                    )
        totals_df = finish_sums(sums, reduce(DataFrame.union, scored_dfs), vocabulary)
    log_mass = math.log10(np.exp(layout.classes.value.log_masses).sum())
    return totals_df.select(
        "doc_id",
        "n_tokens",
        col("known").cast("bigint").alias("n_known"),
        (
            col("log_counts")
            - col("n_tokens") * math.log10(model.tokens + model.distinct + 1)
        ).alias("base_score"),
        (col("log_counts") - col("n_tokens") * log_mass + col("gain")).alias("score"),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokens = (
        Words.of(chunk["text"]).padded(0, 1)[0].view(np.int64)
        for chunk in chunk_batches(batches)
    )
    while chunks := list(islice(tokens, _CHUNKS_PER_COUNT)):
        keys = np.concatenate(chunks)
        chunks.clear()
        keys.sort()
        run_starts = np.flatnonzero(run_start_mask(keys))
        yield pa.record_batch(
            {
                "key": keys[run_starts],
                "frequency": np.diff(run_starts, append=len(keys)),
            }
        )
        del keys
        release_freed_memory()


def _build_classes(vocabulary: DataFrame, num_slots: int) -> HuffmanClassTree:
    """Build the class tree from add-one counts, giving each shared slot an extra count for unknown words."""
    # Round up so that every internal node has a full set of children.
    num_slots += (1 - num_slots) % (BRANCHES - 1)
    mass_df = vocabulary.select("key", (col("frequency") + 1).alias("mass"))
    top_words = mass_df.orderBy(desc("mass"), "key").take(num_slots // 2)
    shared_masses = np.ones(num_slots - len(top_words))
    for slot, mass in (
        mass_df.groupBy(pmod("key", len(shared_masses))).sum("mass").collect()
    ):
        shared_masses[slot] += mass
    for key, mass in top_words:
        shared_masses[key % len(shared_masses)] -= mass
    keys, masses = np.array(top_words, np.int64).reshape(-1, 2).T
    return HuffmanClassTree(keys, np.concatenate([masses, shared_masses]))


def _split_documents(docs: DataFrame) -> list[DataFrame]:
    """Hash-partition the documents into disjoint splits of similar size. A small input produces a single split."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    (num_bytes,) = docs.agg(zeroifnull(F.sum(octet_length("text")))).first()
    count = min(
        num_bytes // (_WAVES_PER_SPLIT * cores * BLOCK_BYTES) + 1,
        math.ceil(SCORING_WAVES / _WAVES_PER_SPLIT),
    )
    split_id = pmod(xxhash64("doc_id", "text"), count)
    # Coalesce because a filtered partition may be much smaller than one block.
    return [docs.filter(split_id == i).coalesce(cores) for i in range(count)]


@contextmanager
def _stage_blocks(docs: DataFrame) -> Iterator[DataFrame]:
    """Stage the documents as blocks in a temporary table, each a message with a unique target.

    Small batches are enabled only after the write, because a block cannot span input batches.
    """
    block_bytes = BLOCK_BYTES

    def encode_blocks(batches: Batches) -> Batches:
        release_freed_memory()
        for chunk in chunk_batches(batches, block_bytes):
            yield encode_message(
                0, SELF_SOURCE, **dict(zip(chunk.column_names, chunk.columns))
            )

    with closing(MessageTable(docs.sparkSession)) as blocks:
        blocks.replace(
            docs.mapInArrow(encode_blocks, MESSAGE_SCHEMA).withColumn(
                "target", monotonically_increasing_id()
            )
        )
        with small_batches(docs.sparkSession):
            yield blocks.rows


def _train_class_weights(
    blocks: DataFrame,
    waves: list[Wave],
    layout: ModelLayout,
    shards: DataFrame,
    informed: bool,
) -> Iterator[DataFrame]:
    """Train class weights for one epoch, yielding shards by range. Requesting a result invalidates the previous one."""
    ranges = _plan_aggregation_ranges(
        layout.row_shards,
        len(waves),
        blocks.sparkSession.sparkContext.defaultParallelism,
    )
    is_carryover = col("source") == _CARRYOVER_SOURCE
    with ExitStack() as stack:
        outbox, *sum_tables = (
            stack.enter_context(closing(MessageTable(blocks.sparkSession)))
            for _ in range(len(ranges) + 1)
        )
        for wave in waves:
            wave_df, upcoming_df = (
                blocks.filter(col("target").isin(ids))
                for ids in (wave.targets, wave.upcoming)
            )
            if informed:
                wave_df = _with_weights(wave_df, wave, layout, shards)
            inboxes = wave.delivered(
                wave_df.union(upcoming_df).union(outbox.rows.filter(is_carryover))
            )
            outbox.replace(
                map_messages_by_target(
                    inboxes, partial(_compute_updates, layout, set(wave.upcoming))
                )
            )
            for shard_range, sum_table in zip(ranges, sum_tables):
                in_range = col("target").between(shard_range[0], shard_range[-1])
                updates = sum_table.rows.union(
                    outbox.rows.filter(in_range & ~is_carryover)
                )
                if wave is waves[-1]:
                    yield _reduce_by_shard(
                        shards.filter(in_range).union(updates),
                        shard_range,
                        partial(_apply_updates, layout),
                    )
                    sum_table.close()
                else:
                    sum_table.replace(
                        _reduce_by_shard(
                            updates,
                            shard_range,
                            partial(_sum_updates, layout),
                            source=0,
                        )
                    )


def _train_leaf_weights(
    blocks: DataFrame, waves: int, layout: ModelLayout, shards: DataFrame
) -> Iterator[DataFrame]:
    """Train leaf weights for one epoch, yielding shards by range. Each shard receives all its tokens in one wave."""

    def route_tokens(shard_range: range, inboxes: MessagesByTarget) -> Batches:
        for block_id, inbox in inboxes:
            yield from layout.to_leaves(
                shard_range,
                block_id,
                *hash_tokens_and_contexts(_words(_read_block(inbox))),
            )

    cores = blocks.sparkSession.sparkContext.defaultParallelism
    for shard_range in _split_range(
        layout.leaf_shards, min(waves, math.ceil(layout.leaf_shards / cores))
    ):
        previous_shards = shards.filter(
            col("target").between(~shard_range[-1], ~shard_range[0])
        )
        token_messages = map_messages_by_target(
            blocks, partial(route_tokens, shard_range)
        )
        yield _reduce_by_shard(
            previous_shards.union(token_messages),
            shard_range,
            partial(_train_leaf_shard, layout),
        )


def _compute_leaf_gains(
    blocks: DataFrame, waves: list[Wave], layout: ModelLayout, shards: DataFrame
) -> DataFrame:
    """Return messages to the blocks in `waves` with each text's gain from the subtrees below the shared slots."""

    def build_requests(inboxes: MessagesByTarget) -> Batches:
        for block_id, inbox in inboxes:
            words = _words(_read_block(inbox))
            text_ids = downcast_unsigned(lengths_to_run_ids(words.counts + 1))
            yield from layout.to_leaves(
                range(layout.leaf_shards),
                block_id,
                *hash_tokens_and_contexts(words),
                owners=text_ids,
            )

    def handle_requests(inboxes: MessagesByTarget) -> Batches:
        for shard, inbox in inboxes:
            tree = None
            for source, content in inbox:
                if source == SELF_SOURCE:
                    quantized = part(content, "weights").reshape(-1, BRANCHES)
                    tree = LeafSubtrees(
                        layout.classes.value,
                        part(content, "words"),
                        part(content, "counts"),
                    )
                elif tree:
                    tokens = part(content, "tokens")
                    text_ids = part(content, "owners")
                    gains = tree.choices(
                        tokens, _read_feature_hashes(content), len(quantized)
                    ).log_gains(quantized, len(tokens))
                    starts = np.flatnonzero(run_start_mask(text_ids))
                    yield encode_message(
                        source,
                        shard,
                        owners=text_ids[starts],
                        gains=np.add.reduceat(gains, starts),
                    )

    num_bundles = _count_request_bundles(
        sum(len(wave.targets) for wave in waves), layout.leaf_shards
    )
    return map_requests(
        shards.filter(col("target") < 0),
        map_messages_by_target(blocks, build_requests),
        num_bundles,
        handle_requests,
    )


def _with_weights(
    blocks: DataFrame, wave: Wave, layout: ModelLayout, shards: DataFrame
) -> DataFrame:
    """Union a wave's blocks with messages containing the class weights each block uses."""

    def build_requests(inboxes: MessagesByTarget) -> Batches:
        for block_id, inbox in inboxes:
            used_rows = layout.choices(_read_block(inbox)).used_rows()
            yield from (
                encode_message(shard, block_id, gaps=gaps)
                for shard, _, gaps in layout.by_row(used_rows)
            )

    def handle_requests(inboxes: MessagesByTarget) -> Batches:
        for shard, inbox in inboxes:
            quantized = np.zeros((layout.rows_per_shard, BRANCHES), np.int16)
            for source, content in inbox:
                if source == SELF_SOURCE:
                    quantized = part(content, "weights").reshape(-1, BRANCHES)
                else:
                    indices = delta_decode(part(content, "gaps"))
                    yield encode_message(
                        source,
                        shard,
                        weights=quantized.take(indices, axis=0).reshape(-1),
                    )

    requests = map_messages_by_target(wave.delivered(blocks), build_requests)
    num_bundles = _count_request_bundles(len(wave.targets), layout.row_shards)
    return blocks.union(
        map_requests(
            shards.filter(col("target") >= 0), requests, num_bundles, handle_requests
        )
    )


def _count_request_bundles(blocks: int, shards: int) -> int:
    """Return the number of bundles per shard so that each requests about one block's data, even for small models."""
    return blocks // shards + 1


def _read_block(inbox: TargetMessages) -> pa.RecordBatch:
    """Read the block from the first message in an inbox."""
    return next(inbox)[1]


def _words(block: pa.RecordBatch) -> Words:
    return Words.of(block["text"].values)


def _read_block_messages(
    block: pa.RecordBatch, inbox: TargetMessages
) -> tuple[np.ndarray | None, np.ndarray, list[Update]]:
    """Read a block's remaining messages and return weight rows (if any), per-text leaf gains and carryover updates."""
    # Extend the weight buffer in place. Concatenating at the end would keep two copies in memory.
    weights = bytearray()
    gains = np.zeros(len(block["text"].values))
    carryover = []
    for source, content in inbox:
        if source == _CARRYOVER_SOURCE:
            carryover.append(_decode_update(content))
        elif source < 0:
            gains[part(content, "owners")] += part(content, "gains")
        else:
            weights += part(content, "weights").data
    return (
        np.frombuffer(weights, np.int16).reshape(-1, BRANCHES) if weights else None,
        gains,
        carryover,
    )


def _compute_text_gains(
    layout: ModelLayout,
    block: pa.RecordBatch,
    counts: np.ndarray,
    inbox: TargetMessages,
) -> np.ndarray:
    """Return each text's gain, given per-text token `counts`. Weights are loaded only after the rows are sorted."""
    choices = layout.choices(block).compacted()[1]
    release_freed_memory()
    quantized, leaf_gains, _ = _read_block_messages(block, inbox)
    return leaf_gains + np.bincount(
        lengths_to_run_ids(counts), choices.log_gains(quantized, counts.sum())
    )


def _compute_updates(
    layout: ModelLayout, upcoming: set[int], inboxes: MessagesByTarget
) -> Batches:
    """Train on consecutive blocks, retaining each weight row while the next block also uses it, even across waves."""
    blocks = chain(
        ((target, _read_block(inbox), inbox) for target, inbox in inboxes),
        [(None, None, None)],
    )
    (target, block, inbox), retained = next(blocks), []
    while block is not None:
        quantized, _, carryover = _read_block_messages(block, inbox)
        next_target, next_block, inbox = next(blocks)
        retained = retained or carryover
        if target in upcoming:
            yield _build_carryover_message(target, retained)
        else:
            retained = yield from _emit_evicted_rows(
                layout,
                target,
                *_train_block(layout, block, next_block, quantized, retained),
            )
        target, block, quantized = next_target, next_block, None
        release_freed_memory()


def _train_block(
    layout: ModelLayout,
    block: pa.RecordBatch,
    next_block: pa.RecordBatch | None,
    quantized: np.ndarray | None,
    retained: list[Update],
) -> tuple[np.ndarray, np.ndarray, BlockWeights]:
    """Train on a block and return its row indices, a mask of those the next block reuses, and the updated weights.

    Empties `retained`, the list of updates kept from the previous block.
    """
    next_rows = (
        np.empty(0, np.int32)
        if next_block is None
        else layout.choices(next_block).used_rows()
    )
    used_rows, choices = layout.choices(block).compacted()
    retain_mask = _isin_sorted(used_rows, next_rows)
    del next_rows
    cache_mask = (
        choices.met_again()
        | retain_mask
        | _isin_sorted(used_rows, *(rows for rows, _, _ in retained))
    )
    release_freed_memory()
    weights = BlockWeights(cache_mask, quantized)
    del cache_mask
    while retained:
        rows, deltas, counts = retained.pop()
        weights.resume(
            np.searchsorted(used_rows, rows.astype(used_rows.dtype)), deltas, counts
        )
        del rows, deltas, counts
    release_freed_memory()
    weights.learn(choices)
    return used_rows, retain_mask, weights


def _emit_evicted_rows(
    layout: ModelLayout,
    source: int,
    used_rows: np.ndarray,
    retain_mask: np.ndarray,
    weights: BlockWeights,
) -> Generator[pa.RecordBatch, None, list[Update]]:
    """Yield update messages for evicted rows, and return the retained rows as one update per shard."""
    retained = []
    for shard, run in _iter_runs(used_rows // layout.rows_per_shard):
        retained_idx, evicted_idx = (
            run.start + np.flatnonzero(mask)
            for mask in (retain_mask[run], ~retain_mask[run])
        )
        deltas, counts = weights.learnt(retained_idx)
        retained.append((used_rows[retained_idx], deltas, downcast_unsigned(counts)))
        if len(evicted_idx):
            gaps = delta_encode(used_rows[evicted_idx] % layout.rows_per_shard)
            yield encode_message(
                shard, source, **_encode_update(gaps, *weights.learnt(evicted_idx))
            )
    return retained


def _build_carryover_message(target: int, retained: list[Update]) -> pa.RecordBatch:
    """Encode the `retained` updates as one message and clear the list. Deltas are quantized before concatenation."""
    indices, deltas, counts = zip(
        *((rows, quantize_weights(delta), count) for rows, delta, count in retained)
    )
    retained.clear()
    release_freed_memory()
    indices, deltas, counts = map(np.concatenate, (indices, deltas, counts))
    return encode_message(
        target,
        _CARRYOVER_SOURCE,
        gaps=delta_encode(indices),
        changes=deltas,
        seen=counts,
    )


def _encode_update(
    gaps: np.ndarray, changes: np.ndarray, seen: np.ndarray
) -> dict[str, np.ndarray]:
    return {
        "gaps": gaps,
        "changes": quantize_weights(changes),
        "seen": downcast_unsigned(seen),
    }


def _decode_update(content: pa.RecordBatch) -> Update:
    gaps, deltas, counts = (part(content, name) for name in ("gaps", "changes", "seen"))
    return delta_decode(gaps), dequantize_weights(deltas), counts.astype(np.int64)


def _reduce_by_shard(
    messages: DataFrame,
    shard_range: range,
    reducer: Callable[[TargetMessages], dict[str, np.ndarray]],
    source: int = SELF_SOURCE,
) -> DataFrame:
    """Reduce the messages for each shard in `shard_range` to a single message, using one task per shard."""

    def reduce_partition(inboxes: MessagesByTarget) -> Batches:
        return (
            encode_message(shard, source, **reducer(inbox)) for shard, inbox in inboxes
        )

    return map_messages_by_target(
        delivered(messages, len(shard_range), pmod("target", len(shard_range))),
        reduce_partition,
    )


def _merge_updates(
    layout: ModelLayout, inbox: TargetMessages
) -> tuple[np.ndarray | int, np.ndarray, np.ndarray]:
    """Return a shard's weights, the precision-weighted merge of its updates, and per-row observation counts."""
    merged_deltas = np.zeros((layout.rows_per_shard, BRANCHES), np.float32)
    weights = 0
    total_counts = np.zeros(len(merged_deltas), np.int64)
    for source, content in inbox:
        if source == SELF_SOURCE:
            weights = dequantize_weights(part(content, "weights"))
        else:
            indices, deltas, counts = _decode_update(content)
            deltas *= posterior_precision(counts)[:, None]
            deltas += merged_deltas.take(indices, axis=0)
            put_rows(merged_deltas, indices, deltas)
            total_counts[indices] += counts
    merged_deltas /= posterior_precision(total_counts)[:, None]
    return weights, merged_deltas, total_counts


def _sum_updates(layout: ModelLayout, inbox: TargetMessages) -> dict[str, np.ndarray]:
    _, deltas, counts = _merge_updates(layout, inbox)
    indices = np.flatnonzero(counts)
    return _encode_update(
        delta_encode(indices), deltas.take(indices, axis=0), counts[indices]
    )


def _apply_updates(layout: ModelLayout, inbox: TargetMessages) -> dict[str, np.ndarray]:
    weights, deltas, _ = _merge_updates(layout, inbox)
    return {"weights": quantize_weights(weights + deltas)}


def _train_leaf_shard(
    layout: ModelLayout, inbox: TargetMessages
) -> dict[str, np.ndarray]:
    messages = dict(inbox)
    previous = messages.pop(SELF_SOURCE, None)
    words, counts = np.unique(
        np.concatenate([part(msg, "tokens") for msg in messages.values()]),
        return_counts=True,
    )
    tree = LeafSubtrees(layout.classes.value, words, counts)
    row_counts = np.zeros(
        compute_table_size(counts.sum() * len(tree.levels), layout.hash_bits), np.int64
    )
    weights = (
        np.zeros((len(row_counts), BRANCHES), np.float32)
        if previous is None
        else dequantize_weights(part(previous, "weights"))
    )
    for content in messages.values():
        tree.choices(
            part(content, "tokens"), _read_feature_hashes(content), len(row_counts)
        ).learn(weights, row_counts)
    return {"words": words, "counts": counts, "weights": quantize_weights(weights)}


def _read_feature_hashes(content: pa.RecordBatch) -> np.ndarray:
    return part(content, "hashes").reshape(len(FEATURES), -1)


def _plan_aggregation_ranges(shards: int, waves: int, cores: int) -> list[range]:
    return _split_range(
        shards,
        min(waves, max(_SUM_PARTS, math.ceil(shards / (_SUMS_PER_CORE * cores)))),
    )


def _split_range(count: int, max_parts: int) -> list[range]:
    """Split `range(count)` into at most `max_parts` non-empty ranges of near-equal size."""
    num_parts = min(count, max_parts)
    return [
        range(*bounds)
        for bounds in pairwise(count * i // num_parts for i in range(num_parts + 1))
    ]


def _isin_sorted(rows: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Return a mask of the `rows` found in any of `others`. Uses a merge, so all arrays must be sorted and unique."""
    merged = np.concatenate([rows, *others], dtype=rows.dtype)
    found = np.zeros(len(rows), bool)
    merged.sort(kind="stable")
    found[np.searchsorted(rows, merged[~run_start_mask(merged)])] = True
    return found


def _iter_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    starts = np.flatnonzero(run_start_mask(values))
    return zip(values[starts], map(slice, starts, [*starts[1:], len(values)]))
