"""Queries that run each operator on its full input table with production parameters and return a per-row report."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from stallbook.llm import personal_data, secrets
from stallbook.llm.corpus import read_table, get_trusted_ids
from stallbook.llm.decontamination import find_contamination
from stallbook.llm.jaccard import group_similar
from stallbook.llm.packing import pack_pieces
from stallbook.llm.perplexity import classify_by_perplexity
from stallbook.llm.quality import classify_by_quality
from stallbook.llm.scoring import score_documents, train_language_model
from stallbook.llm.spans import build_span_report
from stallbook.llm.substrings import remove_duplicate_substrings
from stallbook.llm.tokens import tokenize_into_pieces
from stallbook.llm.urls import ALLOW, BLOCK, classify_urls, build_rule_table

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
TOKENIZER_FILE = "byte_bpe_50k.json"

URL_RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier documents, with a SHA-256 hash of the remaining text."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for known secret patterns and random-looking tokens."""
    return build_span_report(
        secrets.find_secrets(read_table(spark, data_dir, "documents")),
        list(secrets.PATTERNS),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shingle count and the minimum id in its cluster of exact and near duplicates."""
    return group_similar(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log probability under a language model trained on the corpus.

    One seventh of the ids are held out from training. Rows with a null id are never held out.
    """
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = train_language_model(docs.filter(~is_held_out))
    train_tokens = lit(model.tokens).cast("bigint").alias("train_tokens")
    scores_df = score_documents(docs, model).withColumn("held_out", is_held_out)
    return scores_df.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document piece's token id checksum and its position in the packed training sequences."""
    return packing_report(read_table(spark, data_dir, "documents"))


def packing_report(
    docs: DataFrame, with_ids: bool = False, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the `packed_sequences` report for `docs`, optionally including token ids.

    `tokenizer_dir` defaults to `$TOKENIZER_DIR`.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces_df = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    metadata_cols = ["doc_id", "piece", "start", "length", "ids_crc32"]
    token_id_cols = ["ids"] * with_ids
    packed_df = pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).select(
            *metadata_cols, *token_id_cols
        ),
        SEQUENCE_TOKENS,
    )
    return packed_df.select(*metadata_cols, "sequence_id", "offset", *token_id_cols)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's matching URL rule and its allow/block decision, falling back to the link graph."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )


def perplexity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's perplexity under a model trained on trusted documents, and whether it passes the filter."""
    trusted_ids = get_trusted_ids(read_table(spark, data_dir, "labels"))
    return classify_by_perplexity(read_table(spark, data_dir, "documents"), trusted_ids)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, its similarity to trusted documents, and whether it passes the filter."""
    return classify_by_quality(
        read_table(spark, data_dir, "documents"),
        get_trusted_ids(read_table(spark, data_dir, "labels")),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, with a count and hash of the matched items."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for PII: email and IP addresses, card and phone numbers, and spans from a tagger trained on them."""
    docs = read_table(spark, data_dir, "documents")
    pii_df = personal_data.find_personal_data(docs, personal_data.train_tagger(docs))
    return build_span_report(pii_df, personal_data.PATTERN_KINDS)
