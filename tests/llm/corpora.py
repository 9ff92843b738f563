"""Small synthetic corpora for tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, when

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = "row digest identity key node size count score kept spans trusted offset length block component a.b".split()

_SYLLABLES = "ta re mo si lu ken dor pa vi né ßu ol".split()


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences of synthetic words, with shorter words occurring more often."""
    parts, is_sentence_start = [], True
    for _ in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 2, 3])))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(parts).rstrip()


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply up to `num_edits` random word substitutions, deletions or insertions to the text."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"new{rng.randrange(1000)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def edge_case_rows() -> Rows:
    """Return rows covering nulls, empty and very long texts, duplicate rows and IDs, and unusual characters."""
    rng = random.Random(0)
    duplicate_text = generate_prose(rng, 80)
    shared_text = generate_prose(rng, 70)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\v\f"),
        (9004, "word"),
        (9005, "WORD"),
        (9006, duplicate_text),
        (9006, duplicate_text),
        (9007, duplicate_text),
        (9007, generate_prose(rng, 60)),
        (None, shared_text),
        (None, shared_text),
        (9008, shared_text),
        (None, generate_prose(rng, 55)),
        (None, None),
        (
            -(2**63),
            "İstanbul ÉCOLE\u00a0naïve\u2003日本語 😀 a\x00b \x85 K \x1f end  \n\n  "
            * 9,
        ),
        (2**63 - 1, "x" * 120_000),
        (9009, "again and " * 20_000),
        (9010, generate_prose(rng, 30_000)),
    ]


def documents(spark, rows: Rows, partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from the rows, including the `CONFLICTING_COLUMN_NAMES` columns."""
    doc_ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    docs = spark.createDataFrame(
        pa.table({"doc_id": doc_ids, "text": texts})
    ).repartition(partitions, "doc_id")
    metadata_columns = {
        "lang": when(col("doc_id") != 9004, "en"),
        "source": lit(None).cast("string"),
    }
    conflicting_columns = [lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return docs.withColumns(
        metadata_columns | {"n_chars": length("text").cast("bigint")}
    ).select("*", *conflicting_columns)


def ids(spark, values) -> DataFrame:
    return spark.createDataFrame(
        pa.table({"doc_id": pa.array(list(values), pa.int64())})
    )


def split_words(text: str | None) -> list[bytes]:
    """Split the text on ASCII whitespace, lowercasing ASCII letters only."""
    return (text or "").encode().lower().split()
