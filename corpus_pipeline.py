"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the previous stage's full output. Results are checkpointed to
Parquet, so losing an executor recomputes at most part of one stage. `sf_dir` contains the `documents`, `labels` and
`benchmark` tables. See each operator's docstring for how it handles null text, duplicate rows and extra columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from stallbook.llm.corpus import read_table, get_trusted_ids
from stallbook.llm.decontamination import drop_contaminated
from stallbook.llm.jaccard import drop_near_duplicates
from stallbook.llm.quality import filter_by_quality
from stallbook.llm.queries import packing_report
from stallbook.llm.secrets import mask_secrets
from stallbook.sources.staging import staged


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty), repetitive, or dissimilar to those labelled good."""
    return filter_by_quality(docs, get_trusted_ids(read_table(spark, sf_dir, "labels")))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per group. Documents with no words are always kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage. All other rows are kept, including null text and duplicates."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def scrub_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets without dropping rows, and recompute `n_chars` from the masked text (null for null text)."""
    return mask_secrets(docs).withColumn("n_chars", length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row, with token ids and position. Null or empty text yields only EOS."""
    return packing_report(docs, with_ids=True)


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", scrub_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
