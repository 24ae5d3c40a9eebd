"""Test streaming exact deduplication against a SQL reference, across restarts and with hash collisions."""

import os
import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from grantloom.llm import exact_dedup, queries
from grantloom.llm.sql import load_sql
from tests.comparing import assert_same, rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    make_edge_case_documents,
    read_parquet_rows,
    words,
    write_documents,
)


def run_exact_duplicates_sql(docs: list[dict]):
    db = duckdb.connect()
    db.from_arrow(pa.Table.from_pylist(docs, DOCUMENT_SCHEMA)).create_view("documents")
    return db.sql(load_sql("exact_duplicates")).to_arrow_table()


def test_supplied_and_edge_case_documents_match_sql(spark, supplied_dir, tmp_path):
    docs = read_parquet_rows(supplied_dir, "documents") + make_edge_case_documents()
    assert_same(
        queries.exact_duplicates(spark, write_documents(tmp_path / "a b", docs)),
        run_exact_duplicates_sql(docs),
    )


def test_state_survives_restart_and_hash_collisions_do_not_merge_groups(
    spark, tmp_path, monkeypatch
):
    def run_stream():
        def first_char_digest(text):
            return F.left(text, F.lit(1)).cast("binary")

        job = exact_dedup.build_dedup_stream(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), digest=first_char_digest
        )
        return job.catch_up()

    monkeypatch.setattr(exact_dedup, "_BITMAPS_AT_ONCE", 1)
    initial_docs = [
        {"doc_id": 5 + n, "text": text}
        for n, text in enumerate(["ab", "a b", "ac", "z"])
    ]
    late_docs = [
        {"doc_id": n, "text": text}
        for n, text in enumerate(["a  b", "a c", "ad", "z", "ac"])
    ]
    write_documents(tmp_path / "in", initial_docs, "2.parquet")
    assert rows(run_stream(), "doc_id", "keep_id") == [(5, 6), (6, 6), (7, 7), (8, 8)]
    write_documents(tmp_path / "in", late_docs, "1.parquet")
    os.utime(tmp_path / "in/1.parquet", (1, 1))
    run_stream()
    result_df = run_stream()
    assert_same(
        result_df.select("doc_id", "keep_id", "group_size", "kept"),
        run_exact_duplicates_sql(initial_docs + late_docs).drop("text_sha256"),
    )
    assert set(rows(result_df, "first_id")) == {(5,), (8,)}
    assert list((tmp_path / "out/_checkpoint/state").rglob("*.changelog"))

    write_documents(tmp_path / "in", [], "2.parquet")
    write_documents(tmp_path / "in", late_docs, "3.parquet")
    with pytest.raises(StreamingQueryException, match="is gone"):
        run_stream()


def test_cross_batch_duplicates_match_python_reference_with_bounded_rereads(
    spark, tmp_path, monkeypatch
):
    def get_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    def instrumented_fetch(*args):
        bytes_before = get_bytes_read()
        texts = original_fetch(*args)
        bytes_per_fetch.append(get_bytes_read() - bytes_before)
        return texts

    original_fetch, bytes_per_fetch, rng, docs = (
        exact_dedup._fetch,
        [],
        random.Random(0),
        [],
    )
    monkeypatch.setattr(exact_dedup, "_fetch", instrumented_fetch)
    (tmp_path / "in").mkdir()
    for batch_id in range(5):
        duplicates = [f" {doc['text']}" for doc in rng.sample(docs, min(len(docs), 12))]
        texts = [*(rng.randbytes(2500).hex() for _ in range(1000)), *duplicates]
        batch = [
            {"doc_id": len(docs) + offset, "text": text}
            for offset, text in enumerate(texts)
        ]
        pq.write_table(
            pa.Table.from_pylist(batch),
            tmp_path / "in" / f"{batch_id}.parquet",
            row_group_size=10,
        )
        os.utime(tmp_path / "in" / f"{batch_id}.parquet", (batch_id + 1, batch_id + 1))
        docs += batch
    result_df = exact_dedup.build_dedup_stream(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), files_per_batch=1
    ).catch_up()

    groups = {}
    for doc in sorted(docs, key=lambda doc: -len(doc["text"])):
        groups.setdefault("".join(words(doc["text"])), []).append(doc["doc_id"])
    expected = sorted(
        (doc_id, ids[0], len(ids)) for ids in groups.values() for doc_id in ids
    )
    assert rows(result_df, "doc_id", "keep_id", "group_size") == expected
    assert len(bytes_per_fetch) == 4 and max(bytes_per_fetch) < os.path.getsize(
        tmp_path / "in" / "0.parquet"
    )


def test_drop_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = make_documents_df(spark, make_edge_case_documents(), clashing=True)
    deduped_df = exact_dedup.drop_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df, "doc_id") == [
        (None,),
        *((n,) for n in range(9002, 9008)),
        (9100,),
        (9100,),
    ]


def test_drop_duplicates_handles_empty_input(spark):
    assert exact_dedup.drop_duplicates(make_documents_df(spark, [])).isEmpty()
