"""Tests for the maximum-entropy model: exact counts, normalized probabilities and improved held-out likelihood."""

import math
import os
import random
import tracemalloc
from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from dataclasses import replace
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from stallbook.llm import lookups, maxent, scoring
from stallbook.llm.maxent import (
    BRANCHES,
    MIN_SLOTS,
    Choices,
    LeafSubtrees,
    posterior_precision,
    hash_tokens_and_contexts,
)
from stallbook.llm.messages import MESSAGE_SCHEMA, SELF_SOURCE, encode_message, part
from stallbook.llm.scoring import score_documents, train_language_model
from stallbook.llm.waves import Wave, in_waves
from stallbook.llm.words import Words
from stallbook.session import get_shared_dir
from tests.llm.corpora import documents, edge_case_rows, split_words


def generate_markov_text(rng: random.Random, lag: int) -> str:
    """Generate text in which each word is usually determined by the word `lag` positions earlier."""
    words = [rng.randrange(60) for _ in range(lag)]
    while len(words) < 300:
        words.append(
            (7 * words[-lag] + 1) % 60 if rng.random() < 0.7 else rng.randrange(60)
        )
    return " ".join(f"w{lag}x{word}" for word in words)


def read_shard_batches(shards) -> list[pa.RecordBatch]:
    return [
        pa.ipc.open_stream(row.payload).read_next_batch()
        for row in sorted(shards.collect())
    ]


def generate_skewed_vocabulary_rows(
    num_docs: int, words_per_doc: int
) -> list[tuple[int, str]]:
    """Generate (doc_id, text) rows of synthetic words with Zipf-like frequencies."""
    ranks = np.random.default_rng(5).zipf(1.1, (num_docs, words_per_doc)) % 50_000
    return [
        (doc_id, " ".join(f"w{rank}" for rank in doc_ranks))
        for doc_id, doc_ranks in enumerate(ranks)
    ]


def scratch_file_sizes(spark) -> dict[str, int]:
    """Return the size in bytes of each shuffle file and each file in the shared directory, keyed by path."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    sizes = {}
    for root in [urlparse(get_shared_dir(spark)).path, *local_dirs]:
        for path in (
            os.path.join(dirpath, name)
            for dirpath, _, names in os.walk(root)
            for name in names
        ):
            with suppress(FileNotFoundError):
                sizes[path] = os.path.getsize(path)
    return sizes


@pytest.fixture
def two_cores(spark, monkeypatch):
    """Pin defaultParallelism to 2 so wave planning does not depend on the host's core count."""
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)


@pytest.fixture(scope="module")
def training_rows():
    rng = random.Random(6)
    return [
        (doc_id, generate_markov_text(rng, 1 + doc_id % 3)) for doc_id in range(900)
    ] + edge_case_rows()


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return train_language_model(documents(spark, training_rows), epochs=2)


def test_base_score_matches_exact_unigram_counts(
    spark, monkeypatch, scalable_plans, training_rows, model
):
    monkeypatch.setattr(lookups, "MAX_FREQUENT_KEYS", 300)
    counts = Counter(
        token for _, text in training_rows for token in [*split_words(text), None]
    )
    assert (model.tokens, model.distinct) == (counts.total(), len(counts))
    rows = [*edge_case_rows(), (1, "never seen W1X3")]
    expected = Counter()
    for doc_id, text in rows:
        token_counts = np.array([counts[token] for token in [*split_words(text), None]])
        base_score = np.log10(
            (token_counts + 1) / (model.tokens + model.distinct + 1)
        ).sum()
        expected[
            doc_id,
            len(token_counts),
            np.count_nonzero(token_counts),
            round(base_score, 4),
        ] += 1
    scored = score_documents(documents(spark, rows), model).collect()
    assert Counter((*row[:3], round(row.base_score, 4)) for row in scored) == expected
    assert all(-math.inf < row.score < 0 for row in scored)


def test_ngram_and_skip_gram_features_predict_held_out_text(spark, model):
    rng = random.Random(7)
    texts = [generate_markov_text(rng, lag) for lag in (1, 2, 3)]
    texts += [" ".join(rng.sample(text.split(), 300)) for text in texts]
    scored = sorted(
        score_documents(documents(spark, list(enumerate(texts))), model).collect()
    )
    for ordered, shuffled in zip(scored[:3], scored[3:]):
        assert ordered.base_score == pytest.approx(shuffled.base_score)
        assert (
            ordered.score
            > max(ordered.base_score, shuffled.score) + 0.2 * ordered.n_tokens
        )


def test_next_slot_probabilities_sum_to_one(training_rows, model):
    candidates = {
        word.decode() for _, text in training_rows for word in split_words(text)
    } | set(map(str, range(60_000)))
    words = Words.of(pa.array([f"w1x3 w1x22 {word}" for word in ["", *candidates]]))
    candidate_positions = words.offsets[:-1] + np.arange(len(words.counts)) + 2
    classes = model.layout.classes.value
    slots, first_indices = np.unique(
        classes.slots(words.padded(0, 1)[0][candidate_positions]), return_index=True
    )
    assert len(slots) == MIN_SLOTS
    weights = np.concatenate(
        [
            part(shard, "weights")
            for shard in read_shard_batches(model.shards.filter("target >= 0"))
        ]
    )
    tokens, hashes = hash_tokens_and_contexts(words)
    log_gains = classes.choices(tokens, hashes, model.layout.rows).log_gains(
        weights.reshape(-1, BRANCHES), len(tokens)
    )
    log_prob_per_mass = log_gains[
        candidate_positions[first_indices]
    ] - np.logaddexp.reduce(classes.log_masses)
    assert np.exp(log_prob_per_mass + classes.log_masses).sum() == pytest.approx(
        1, 1e-4
    )


def test_word_probabilities_within_slot_sum_to_one(model):
    classes = model.layout.classes.value
    rng = np.random.default_rng(3)
    tokens = np.arange(301, dtype=np.uint64) * np.uint64(
        MIN_SLOTS - len(classes.frequent)
    )
    counts = np.append(rng.integers(1, 50, 300), 0)
    weights = rng.integers(-999, 999, (64, BRANCHES), np.int16)
    choices = LeafSubtrees(classes, tokens[:-1], counts[:-1]).choices(
        tokens, np.ones((4, 301), np.uint32), 64
    )
    log_gains = choices.log_gains(weights, 301)
    assert len(set(log_gains)) > 290 and np.average(
        np.exp(log_gains), weights=counts + 1
    ) == pytest.approx(1, 1e-4)


def test_context_distinguishes_rare_words_in_same_slot(
    spark, monkeypatch, scalable_plans
):
    for name, value in {
        "BLOCK_BYTES": 1 << 17,
        "ROWS_PER_SHARD": 1 << 14,
        "TOKENS_PER_SHARD": 1 << 16,
    }.items():
        monkeypatch.setattr(scoring, name, value)
    text = " ".join(f"a{i} x b{i} x x x" for i in range(3000))
    trained = train_language_model(
        documents(spark, list(enumerate([text] * 40))), hash_bits=10
    )
    assert trained.layout.rows > 1 << 15 and trained.layout.leaf_shards > 1
    slots = trained.layout.classes.value.slots(Words.of(pa.array([text])).hashes[2::6])
    pairs = [
        np.flatnonzero(slots == slot)[:2]
        for slot, count in Counter(slots).items()
        if count > 1
    ]
    # Both texts contain the same words and map to the same sequence of slots.
    correct = " ".join(f"a{i} x b{i} x x x a{j} x b{j} x x x" for i, j in pairs)
    swapped = " ".join(f"a{i} x b{j} x x x a{j} x b{i} x x x" for i, j in pairs)
    scored = sorted(
        score_documents(
            documents(spark, [(1, correct), (2, swapped)]), trained
        ).collect()
    )
    assert len(pairs) > 100 and scored[0].score > scored[1].score + 0.2 * len(pairs)


def test_peak_disk_usage_of_block_weights_is_bounded(spark, monkeypatch, two_cores):
    monkeypatch.setattr(scoring, "BLOCK_BYTES", 1 << 18)
    rows = generate_skewed_vocabulary_rows(1500, 1000)
    existing_files = scratch_file_sizes(spark)
    disk_usage = []
    docs = documents(spark, rows)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            lambda: score_documents(docs, train_language_model(docs)).count()
        )
        while wait([future], 0.1).not_done:
            disk_usage.append(
                sum(
                    size
                    for path, size in scratch_file_sizes(spark).items()
                    if path not in existing_files
                )
            )
    assert future.result() == len(rows)
    bytes_per_word = max(disk_usage) / (1500 * 1000)
    assert bytes_per_word < 80


def test_multi_wave_scores_match_single_wave_within_tolerance(
    spark, monkeypatch, scalable_plans, two_cores
):
    for name, value in {
        "BLOCK_BYTES": 1 << 15,
        "ROWS_PER_SHARD": 1 << 14,
        "TOKENS_PER_SHARD": 1 << 14,
    }.items():
        monkeypatch.setattr(scoring, name, value)
    docs = documents(spark, generate_skewed_vocabulary_rows(90, 400), partitions=2)
    single_wave = sorted(
        score_documents(
            docs, train_language_model(docs, epochs=2, hash_bits=15)
        ).collect()
    )
    monkeypatch.setattr("stallbook.llm.waves.WAVE_BYTES_PER_CORE", 1)
    multi_wave = sorted(
        score_documents(
            docs, train_language_model(docs, epochs=2, hash_bits=15)
        ).collect()
    )
    assert len(single_wave) == 90 and [row[:4] for row in multi_wave] == [
        row[:4] for row in single_wave
    ]
    assert [row.score for row in multi_wave] == pytest.approx(
        [row.score for row in single_wave], rel=1e-4
    )
    assert not [path for path in scratch_file_sizes(spark) if "/messages-" in path]


def test_scoring_stages_only_part_of_the_corpus_on_disk(
    spark, monkeypatch, scalable_plans, model, two_cores
):
    skewed_rows = generate_skewed_vocabulary_rows(200, 400)
    rows = [
        *skewed_rows,
        *skewed_rows[:3],
        (None, skewed_rows[0][1]),
        (None, None),
        (None, None),
        (7, ""),
        (8, "w1x3 w1x22"),
    ]
    docs = documents(spark, rows)
    existing_files = scratch_file_sizes(spark)
    disk_usage = []

    def spy_in_waves(blocks, *args, **kwargs):
        files = scratch_file_sizes(spark)
        disk_usage.append(
            sum(
                size
                for path, size in files.items()
                if "/messages-" in path and path not in existing_files
            )
        )
        return in_waves(blocks, *args, **kwargs)

    monkeypatch.setattr(scoring, "in_waves", spy_in_waves)
    expected = Counter(score_documents(docs, model).collect())
    monkeypatch.setattr(scoring, "BLOCK_BYTES", 1 << 14)
    assert (
        expected.total() == len(rows)
        and Counter(score_documents(docs, model).collect()) == expected
    )
    full_size, *batch_sizes = disk_usage
    assert 0 < max(batch_sizes) < full_size / 2


def test_training_task_peak_memory_is_bounded_by_block_size(model):
    layout = replace(model.layout, rows=1 << 25, rows_per_shard=1 << 18)
    texts = [text for _, text in generate_skewed_vocabulary_rows(300, 1000)]
    used_rows = layout.classes.value.choices(
        *hash_tokens_and_contexts(Words.of(pa.array(texts[::3]))), layout.rows
    ).used_rows()
    inboxes = [
        (block, iter([(SELF_SOURCE, pa.record_batch({"text": [texts[block::3]]}))]))
        for block in range(3)
    ]
    tracemalloc.start()
    try:
        num_messages = sum(
            map(len, scoring._compute_updates(layout, set(), iter(inboxes)))
        )
        bytes_per_row = tracemalloc.get_traced_memory()[1] / len(used_rows)
    finally:
        tracemalloc.stop()
    assert num_messages == 3 * layout.row_shards and bytes_per_row < 115


def test_training_task_does_not_store_single_use_rows_at_full_precision(model):
    layout = replace(model.layout, rows=1 << 25, rows_per_shard=1 << 18)
    texts = [text for _, text in generate_skewed_vocabulary_rows(900, 1000)]
    used_rows = layout.classes.value.choices(
        *hash_tokens_and_contexts(Words.of(pa.array(texts[::3]))), layout.rows
    ).used_rows()
    inboxes = [
        (block, iter([(SELF_SOURCE, pa.record_batch({"text": [texts[block::3]]}))]))
        for block in range(3)
    ]
    tracemalloc.start()
    try:
        num_messages = sum(
            map(len, scoring._compute_updates(layout, {2}, iter(inboxes)))
        )
        bytes_per_row = tracemalloc.get_traced_memory()[1] / len(used_rows)
    finally:
        tracemalloc.stop()
    assert num_messages == 2 * layout.row_shards + 1 and bytes_per_row < 72


@pytest.mark.parametrize("informed", [False, True])
@pytest.mark.parametrize("bits", [4, 17, 40])
def test_block_weight_updates_match_full_table_updates(bits, informed):
    rng = np.random.default_rng(9)
    num_examples = 20_000
    branches = rng.integers(BRANCHES, size=num_examples)
    hashes = rng.integers(1 << 63, size=(4, num_examples))
    priors = np.log(rng.dirichlet([0.3] * BRANCHES, 1)).astype(np.float32)
    used_rows, choices = Choices.of(
        priors, np.arange(num_examples), branches, hashes, 1 << bits
    ).compacted()
    quantized = rng.integers(
        -999, 999, (len(used_rows), BRANCHES), np.int16
    ) * np.int16(informed)
    rows = np.arange(len(used_rows))
    initial = maxent.dequantize_weights(quantized)
    previous_deltas = rng.normal(size=initial[::7].shape).astype(np.float32)
    weights = initial.copy()
    update_counts = np.where(rows % 7, 0, 5)
    weights[::7] += previous_deltas
    block = maxent.BlockWeights(
        choices.met_again() | (update_counts > 0), quantized if informed else None
    )
    block.resume(rows[::7], previous_deltas, update_counts[::7])
    block.learn(choices)
    choices.learn(weights, update_counts)
    deltas, block_counts = block.learnt(rows)
    assert np.array_equal(
        maxent.quantize_weights(deltas), maxent.quantize_weights(weights - initial)
    ) and np.array_equal(block_counts, update_counts)
    assert np.array_equal(deltas[::7], (weights - initial)[::7])


def test_model_shards_are_read_in_bounded_arrow_batches(spark, monkeypatch, two_cores):
    docs = documents(spark, generate_skewed_vocabulary_rows(200, 1000))
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_limit = spark.conf.get(conf_key)
    map_in_arrow = type(docs).mapInArrow
    oversized_batches = spark.sparkContext.accumulator(0)
    large_batches = spark.sparkContext.accumulator(0)

    def track_batch_size(batch):
        if "payload" in batch.schema.names:
            oversized_batches.add(batch.slice(0, len(batch) - 1).nbytes > 2 << 20)
            large_batches.add(batch.nbytes > 1 << 19)
        return batch

    def spy_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(track_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(docs), "mapInArrow", spy_map_in_arrow)
    assert (
        score_documents(docs, train_language_model(docs, hash_bits=22)).count() == 200
    )
    assert (
        large_batches.value > 0
        and oversized_batches.value == 0
        and spark.conf.get(conf_key) == original_limit
    )


def test_large_model_is_aggregated_in_small_shard_ranges():
    shard_ranges = scoring._plan_aggregation_ranges(shards=256, waves=16, cores=6)
    assert [shard for shard_range in shard_ranges for shard in shard_range] == list(
        range(256)
    )
    assert all(6 <= len(shard_range) <= 256 / 10 for shard_range in shard_ranges)


def test_partition_is_not_split_across_lanes(spark, monkeypatch, two_cores):
    monkeypatch.setattr("stallbook.llm.waves.WAVE_BYTES_PER_CORE", 1)
    blocks = spark.createDataFrame(
        [(target, 0, b"text") for target in (0, 10, 11, 12, 13, 14)], MESSAGE_SCHEMA
    )
    expected = [Wave([[0], [10]], [11]), Wave([[11, 12]], [13]), Wave([[13, 14]], [])]
    assert in_waves(blocks, 3, split_partitions=False) == expected


def test_message_round_trips_all_int16_values():
    values = np.arange(-(1 << 15), 1 << 15).astype(np.int16)
    batch = pa.ipc.open_stream(
        encode_message(0, 0, weights=values)["payload"][0].as_py()
    ).read_next_batch()
    assert part(batch, "weights").dtype == np.int16 and np.array_equal(
        part(batch, "weights"), values
    )


@pytest.mark.parametrize("length", range(6))
def test_message_round_trips_int16_arrays_of_any_length(length):
    values = np.array([-385, 640, 200, -200, 32767], np.int16)[:length]
    batch = pa.ipc.open_stream(
        encode_message(0, 0, weights=values)["payload"][0].as_py()
    ).read_next_batch()
    assert np.array_equal(part(batch, "weights"), values)


@pytest.mark.parametrize("bits", [4, 31, 32])
def test_compacts_row_indices_for_any_table_size(bits):
    hashes = np.random.default_rng(4).integers(1 << 64, size=(4, 50), dtype=np.uint64)
    tokens = np.arange(100) % 50
    choices = Choices.of(
        np.zeros((1, BRANCHES), np.float32),
        tokens,
        np.zeros_like(tokens),
        hashes,
        1 << bits,
    )
    expected = (hashes[:, tokens] % (1 << bits)).astype(np.int64)
    used_rows, compacted = choices.compacted()
    assert np.array_equal(used_rows, np.unique(expected)) and np.array_equal(
        used_rows[compacted.rows], expected
    )


def test_every_example_in_batch_contributes_to_update():
    branches = np.array([1] * 30 + [2] * 10)
    priors = np.zeros((1, BRANCHES), np.float32)
    hashes = np.arange(4, dtype=np.uint64)[:, None]
    weights = np.zeros((4, BRANCHES), np.float32)
    update_counts = np.zeros(4, np.int64)
    Choices.of(priors, np.zeros_like(branches), branches, hashes, 4).learn(
        weights, update_counts
    )
    assert update_counts.tolist() == [40] * 4
    assert all(1 > row[1] > row[2] > 0 > row[0] for row in weights)


@pytest.mark.parametrize("size", [4, 256, 1 << 16])
def test_gradients_accumulate_for_unique_and_repeated_rows(size):
    rng = np.random.default_rng(8)
    branches = rng.integers(BRANCHES, size=50)
    hashes = rng.integers(1 << 64, size=(4, 50), dtype=np.uint64)
    choices = Choices.of(
        np.zeros((1, BRANCHES), np.float32), np.arange(50), branches, hashes, size
    )
    weights = rng.normal(size=(size, BRANCHES)).astype(np.float32)
    exp_logits = np.exp(weights[choices.rows].sum(axis=0))
    counts = np.bincount(choices.rows.reshape(-1), minlength=size)
    gradients = (
        exp_logits / exp_logits.sum(axis=1, keepdims=True) - np.eye(BRANCHES)[branches]
    )
    expected = weights.astype(float)
    np.subtract.at(
        expected,
        choices.rows,
        gradients / posterior_precision(4 * counts - 3)[choices.rows, None],
    )
    choices.learn(weights, np.zeros(size, np.int64))
    assert np.allclose(weights, expected, atol=1e-5)


def test_empty_input(spark):
    untrained = train_language_model(documents(spark, []))
    assert score_documents(documents(spark, []), untrained).collect() == []
    (row,) = score_documents(documents(spark, [(1, "one word")]), untrained).collect()
    assert tuple(row) == (1, 3, 0, 0, pytest.approx(-3 * math.log10(MIN_SLOTS)))
