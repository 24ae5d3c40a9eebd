"""Test each stage of the corpus pipeline on synthetic documents with known outcomes."""

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from grantloom.llm.queries import production_tokenizer
from tests.comparing import to_records, rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    make_documents_df,
    make_edge_case_documents,
    make_random_text,
    write_documents,
)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    valid_docs = [
        {
            "doc_id": n,
            "source": f"site-{n % 3}",
            "text": f"Follow us\n{make_random_text(10 + n, 80)}",
        }
        for n in range(60)
    ]
    spam_and_duplicates = [
        {"doc_id": 100, "source": "site-0", "text": "buy now " * 40},
        {
            "doc_id": 101,
            "source": "site-1",
            "text": make_random_text(10, 80).replace(" ", "  "),
        },
        {
            "doc_id": 102,
            "source": "site-2",
            "text": f"{make_random_text(11, 80)} indeed",
        },
    ]
    stage_inputs = []

    def capture_input(stage):
        def run(session, docs_df, directory):
            assert docs_df.columns == DOCUMENT_SCHEMA.names
            stage_inputs.append(to_records(docs_df))
            return stage(session, docs_df, directory)

        return run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded = to_records(
        corpus_pipeline.run(
            spark,
            write_documents(
                tmp_path, valid_docs + spam_and_duplicates + make_edge_case_documents()
            ),
        )
    )
    raw, filtered, exact_deduped, near_deduped, mixed = (
        Counter(doc["doc_id"] for doc in docs) for docs in stage_inputs
    )
    assert (raw - filtered).keys() == {100, 9000, 9001, 9002, 9003, 9004, 9005, 9007}
    assert all(
        "Follow us" not in doc["text"] and doc["n_chars"] == len(doc["text"])
        for doc in stage_inputs[1]
    )
    assert filtered - exact_deduped == {
        0: 1,
        9100: 1,
    } and exact_deduped - near_deduped == {102: 1}
    assert mixed.keys() <= near_deduped.keys() and mixed.total() > near_deduped.total()
    decoded = production_tokenizer().decode_batch(
        pa.array([row["ids"] for row in encoded])
    )
    assert sorted(decoded) == sorted(doc["text"] for doc in stage_inputs[-1])


def test_tokenization_stage_round_trips_every_text(spark):
    encoded_df = corpus_pipeline.encode_texts(
        spark, make_documents_df(spark, make_edge_case_documents(), clashing=True), ""
    )
    assert rows(encoded_df, "lossless") == [(True,)] * len(make_edge_case_documents())


@pytest.mark.parametrize(
    "docs",
    [[], [{"doc_id": 1, "text": "too short"}, {"doc_id": 2}]],
    ids=["empty", "rejected"],
)
def test_empty_or_fully_filtered_input_returns_no_rows(spark, tmp_path, docs):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, docs)).isEmpty()


def test_columns_with_conflicting_names_pass_through_all_stages(spark, tmp_path):
    make_documents_df(spark, make_edge_case_documents(), clashing=True).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert set(
        rows(corpus_pipeline.run(spark, str(tmp_path)), *CONFLICTING_COLUMN_NAMES)
    ) == {("theirs",) * len(CONFLICTING_COLUMN_NAMES)}
