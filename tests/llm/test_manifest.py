"""Test Merkle manifests against a pure-Python reference. The tampered texts are synthetic."""

import pytest
from pyspark.sql import functions as F

from grantloom.llm import queries
from grantloom.llm.manifest import (
    Manifest,
    TreeShape,
    verify_delivery,
    compute_root_from_proof,
    leaf_digest,
)
from tests.comparing import assert_same, rows
from tests.llm import merkle
from tests.llm.corpus import make_documents_df, make_edge_case_documents


def make_docs_by_source(*sizes: int) -> list[dict]:
    sources = [
        None,
        "",
        "Z",
        "a",
        "é",
        "￿",
        "😀",
        *(f"s{n}" for n in range(len(sizes))),
    ]
    indexed_entries = enumerate(
        (source, n) for source, size in zip(sources, sizes) for n in range(size)
    )
    return [
        {"doc_id": k * 7919 % 10_007 - 50, "text": f"Text {n}", "source": source}
        for k, (source, n) in indexed_entries
    ]


def make_manifest_entries(spark, docs: list[dict]):
    columns = map(F.col, ("doc_id", "source", "lang", "n_chars", "text"))
    return make_documents_df(spark, docs, clashing=True).withColumn(
        "leaf", leaf_digest(*columns)
    )


def test_digests_match_reference_for_boundary_source_sizes_edge_cases_and_tampered_rows(
    spark,
):
    docs = (
        make_docs_by_source(1, 2, 16, 17, 255, 256, 257, 4097, *[1] * 12)
        + make_edge_case_documents()
    )
    docs.append({"doc_id": 2**62 + 1, "text": "Large id", "n_chars": 8})
    tampered_text = F.when(F.col("text").endswith("7"), F.lower("text")).otherwise(
        F.col("text")
    )
    docs_df = (
        make_documents_df(spark, docs, clashing=True)
        .repartition(3)
        .withColumn("shown", tampered_text)
    )
    expected = merkle.expected_manifest_digests(
        [
            (
                row | {"presented": row["text"].lower()}
                if (row["text"] or "").endswith("7")
                else row
            )
            for row in docs
        ]
    )
    assert 0 < sum(row["verified"] for row in expected) < len(docs)
    assert_same(queries.manifest_digests(docs_df, "shown"), expected)


@pytest.mark.parametrize("shape", [TreeShape(3, 1), TreeShape(3, 2)])
def test_stored_proofs_reconstruct_root_regardless_of_superblock_size(spark, shape):
    docs = make_docs_by_source(28, 9, 10, 1, 3, 2, 1, 1, 1, 4)
    manifest = Manifest(make_manifest_entries(spark, docs), shape)
    expected = merkle.expected_manifest_digests(docs, shape.fan_out)
    proofs_df = manifest.proofs().withColumn(
        "checked", compute_root_from_proof(F.col("leaf"), F.col("proof"))
    )
    assert manifest.root == expected[0]["root"]
    actual = rows(proofs_df, "doc_id", "subroot", "checked", "folded_root")
    assert actual == rows(expected, "doc_id", "subroot", "root", "root")
    assert set(rows(manifest.subroots(), "subroot")) == set(rows(expected, "subroot"))


def test_verifies_delivery_against_stored_proofs_and_root(spark, tmp_path):
    docs = [
        {"doc_id": n, "text": f"Text {n}", "source": "ab"[n % 2]} for n in range(40)
    ] + [{"text": None}] * 2
    manifest = Manifest(make_manifest_entries(spark, docs))
    manifest.proofs().write.parquet(str(tmp_path / "proofs"))
    proofs_df = spark.read.parquet(str(tmp_path / "proofs"))

    def find_discrepancies(
        delivered_docs: list[dict], stored_proofs_df=proofs_df, root=manifest.root
    ) -> list[tuple]:
        status_df = verify_delivery(
            make_manifest_entries(spark, delivered_docs), stored_proofs_df, root
        )
        return rows(
            status_df.filter("status != 'intact'"),
            "doc_id",
            "status",
            "proven",
            "delivered",
        )

    tampered_doc = docs[0] | {"text": "Altered"}
    assert find_discrepancies(docs) == []
    assert find_discrepancies([tampered_doc, *docs[2:-1], docs[5]]) == [
        (None, "missing", 2, 1),
        (0, "missing", 1, 0),
        (0, "surplus", 0, 1),
        (1, "missing", 1, 0),
        (5, "surplus", 1, 2),
    ]
    forged_proofs_df = proofs_df.replace(
        *(
            make_manifest_entries(spark, [row]).first().leaf
            for row in (docs[0], tampered_doc)
        ),
        "leaf",
    )
    assert find_discrepancies([tampered_doc, *docs[1:]], forged_proofs_df) == [
        (0, "surplus", 0, 1)
    ]
    assert find_discrepancies([], root=None) == [] and len(find_discrepancies([])) == 41


def test_single_leaf_is_root_and_empty_manifest_has_no_root(spark):
    single_leaf_manifest = Manifest(
        make_manifest_entries(spark, make_docs_by_source(1))
    )
    assert rows(single_leaf_manifest.proofs(), "leaf", "proof", "verified") == [
        (single_leaf_manifest.root, [], True)
    ]
    empty_manifest = Manifest(make_manifest_entries(spark, []))
    assert empty_manifest.root is None and empty_manifest.proofs().isEmpty()
