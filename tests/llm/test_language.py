"""Test language identification against a reference out-of-place distance implementation and on held-out rows."""

import zlib
from collections import Counter

import pytest

from grantloom.llm import queries
from grantloom.llm.language import LanguageProfiles
from tests.comparing import assert_same, to_records, rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    read_parquet_rows,
    write_documents,
)


def build_ngram_profile(texts: list[str | None], profile_size: int) -> list[str]:
    normalized_text = "".join(
        char if char.isalpha() else " "
        for char in " ".join(filter(None, texts)).lower()
    )
    padded_words = [f"_{word}_" for word in normalized_text.split()]
    counts = Counter(
        word[start : start + n]
        for word in padded_words
        for n in (1, 2, 3)
        for start in range(len(word) - n + 1)
    )
    return sorted(
        counts.keys() - {"_"}, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )[:profile_size]


def expected_language_prediction(
    doc: dict, profiles: dict[str, list[str]], profile_size: int, doc_profile_size: int
) -> dict:
    doc_profile = build_ngram_profile([doc["text"]], doc_profile_size)
    (best_distance, language), (second_distance, _), *_ = sorted(
        (
            sum(
                (
                    abs(lang_profile.index(ngram) - rank)
                    if ngram in lang_profile
                    else profile_size
                )
                for rank, ngram in enumerate(doc_profile)
            ),
            lang,
        )
        for lang, lang_profile in profiles.items()
    )
    return {
        "doc_id": doc["doc_id"],
        "lang_pred": language if doc_profile else "und",
        "score": (second_distance - best_distance) / max(second_distance, 1),
    }


def test_predictions_match_python_reference(spark, supplied_dir):
    docs = (
        read_parquet_rows(supplied_dir, "documents")[:60] + make_edge_case_documents()
    )
    languages = {doc["lang"] for doc in docs} - {None}
    profiles = {
        lang: build_ngram_profile(
            [doc["text"] for doc in docs if doc["lang"] == lang], 200
        )
        for lang in languages
    }
    docs_df = make_documents_df(spark, docs, clashing=True).withColumnRenamed(
        "source", "score"
    )
    predictions_df = (
        LanguageProfiles.learn(docs_df, 200)
        .identify(docs_df, document_size=80)
        .select("doc_id", "lang_pred", "score")
    )
    assert_same(
        predictions_df,
        [expected_language_prediction(doc, profiles, 200, 80) for doc in docs],
    )


@pytest.mark.parametrize(
    "known, expected", [([], "und"), ([{"text": "ab", "lang": "xx"}], "xx")]
)
def test_handles_zero_or_one_training_language(spark, known, expected):
    profiles = LanguageProfiles.learn(make_documents_df(spark, known))
    docs_df = make_documents_df(spark, [{"text": "zzz"}])
    assert rows(profiles.identify(docs_df), "lang_pred", "score") == [(expected, 0)]
    assert profiles.identify(docs_df.limit(0)).isEmpty()


def test_held_out_accuracy(spark, supplied_dir):
    true_labels = {
        doc["doc_id"]: doc["lang"]
        for doc in read_parquet_rows(supplied_dir, "documents")
    }
    held_out = [
        row
        for row in to_records(queries.languages(spark, supplied_dir))
        if row["held_out"]
    ]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert sum(
        row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out
    ) > 0.98 * len(held_out)


def test_held_out_labels_do_not_leak_into_predictions(spark, supplied_dir, tmp_path):
    docs = read_parquet_rows(supplied_dir, "documents")
    relabelled = [
        (
            doc | {"lang": "xx"}
            if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2
            else doc
        )
        for doc in docs
    ]
    assert_same(
        queries.languages(spark, write_documents(tmp_path, relabelled)),
        queries.languages(spark, supplied_dir),
    )
