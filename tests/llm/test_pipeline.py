"""Per-stage and end-to-end tests for the corpus pipeline."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import documents, edge_case_rows, generate_prose
from tests.llm.test_packing import tokenizer_file
from tests.support import values

QUESTION = "Which of these twelve words would a model have seen before today?"


@pytest.fixture
def corpus(tmp_path):
    labels = {"doc_id": [*range(150), None], "quality": [1] * 150 + [None]}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_drops_expected_documents_and_output_decodes(
    spark, corpus, monkeypatch
):
    rng = random.Random(23)
    clean_rows = [(doc_id, generate_prose(rng, 500)) for doc_id in range(200)]
    # The junk document and the credential are synthetic.
    dirty_texts = {
        300: "!! ".join(generate_prose(rng, 200).upper().split()),
        301: clean_rows[0][1],
        302: f"{clean_rows[1][1]} and a few words more",
        303: f"{generate_prose(rng, 200)} {QUESTION.lower()}",
        304: f"{generate_prose(rng, 200)} password=not-a-real-one",
    }
    docs = documents(spark, [*clean_rows, *dirty_texts.items(), *edge_case_rows()])
    docs.write.parquet(f"{corpus}/documents.parquet")
    stage_input_ids = []

    def spy_on_stage(stage):
        def run(session, df, data_dir):
            assert df.dtypes == docs.dtypes
            stage_input_ids.append(
                [
                    doc_id
                    for doc_id in values(df, "doc_id")
                    if doc_id is None or doc_id >= 300
                ]
            )
            return stage(session, df, data_dir)

        return run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    pieces = (
        corpus_pipeline.run(spark, corpus)
        .filter("doc_id BETWEEN 0 AND 999")
        .orderBy("doc_id", "piece")
        .collect()
    )
    assert stage_input_ids[1] == [
        None,
        None,
        None,
        301,
        302,
        303,
        304,
        9006,
        9006,
        9007,
        9007,
        9008,
        9010,
    ]
    assert stage_input_ids[2] == [None, 303, 304, 9006, 9007, 9008, 9010]
    assert (
        stage_input_ids[3] == stage_input_ids[4] == [None, 304, 9006, 9007, 9008, 9010]
    )

    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokens_by_doc = {}
    for piece in pieces:
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    masked = dirty_texts[304].replace("password=not-a-real-one", "[SECRET]")
    assert {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == dict(clean_rows) | {304: masked}


def test_empty_corpus_produces_no_pieces(spark, corpus):
    documents(spark, []).write.parquet(f"{corpus}/documents.parquet")
    assert corpus_pipeline.run(spark, corpus).collect() == []
