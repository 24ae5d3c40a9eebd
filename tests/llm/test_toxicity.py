"""Tests for the recurrent network's gradients and the toxicity model's held-out accuracy. Toxic terms are synthetic."""

import math
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from grantloom.llm import queries, recurrent, toxicity
from grantloom.llm.toxicity import ToxicityModel, TrainingConfig
from tests.comparing import to_records, rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    make_random_text,
    read_parquet_rows,
    write_documents,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        f"{make_random_text(n, n % 70)} {'zorgwurst' * (n % 4 == 0)} {make_random_text(-n, 9)}"
        for n in range(400)
    ]
    docs = [{"doc_id": n, "text": text} for n, text in enumerate(texts)]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (4, 0),
        (777, 1),
        (9000, 0),
        (9100, 0),
    ]
    return make_documents_df(
        spark, docs + make_edge_case_documents(), clashing=True
    ), spark.createDataFrame(labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(examples):
    return ToxicityModel.fit(*examples, TrainingConfig(steps=60))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=values.shape)
        for name, values in recurrent.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    logit_grads = rng.normal(size=4)
    logits, backward = recurrent.forward(weights, inputs)
    weight_grads, input_grads = backward(logit_grads)
    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-6
            delta = (recurrent.forward(weights, inputs)[0] - logits) @ logit_grads
            values[index] -= 1e-6
            assert gradient[index] == pytest.approx(delta / 1e-6, abs=1e-4)


def reference_logit(weights: recurrent.Weights, embeddings: list[np.ndarray]) -> float:
    """Compute the logit for a single window, processing one token and one direction at a time."""

    def compute_hidden_states(
        direction: int, inputs: list[np.ndarray]
    ) -> list[np.ndarray]:
        states = [np.zeros(weights["recurrent"].shape[-1])]
        for embedding in inputs:
            input_proj = np.split(
                weights["input"][direction] @ embedding
                + weights["gate_bias"][direction, :, 0],
                3,
            )
            hidden_proj = np.split(weights["recurrent"][direction] @ states[-1], 3)
            reset, update = (
                1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (1, 2)
            )
            states.append(
                (1 - update) * states[-1]
                + update * np.tanh(input_proj[0] + reset * hidden_proj[0])
            )
        return states[1:]

    outputs = [
        np.concatenate(pair)
        for pair in zip(
            compute_hidden_states(0, embeddings),
            compute_hidden_states(1, embeddings[::-1])[::-1],
        )
    ]
    attention = [math.exp(weights["attention"] @ output) for output in outputs]
    return (
        weights["output"] @ np.average(outputs, axis=0, weights=attention)
        + weights["output_bias"][0]
    )


def test_scores_match_sliding_window_reference(model):
    texts = [
        make_random_text(1, 5),
        make_random_text(2, 32),
        make_random_text(3, 33),
        f"{make_random_text(4, 80)}, Zorgwurst! {make_random_text(5, 7)}",
    ]
    expected = []
    for words in (re.findall(r"\w+", text.lower()) for text in texts):
        starts = [
            start
            for start in range(0, len(words), 24)
            if not start or start + 8 < len(words)
        ]
        windows = (
            pa.array([*words, *[""] * 32][start : start + 32]) for start in starts
        )
        logits = [
            reference_logit(
                model.weights, toxicity._WordHashes(window).embed(model.embeddings)
            )
            for window in windows
        ]
        expected.append(1 / (1 + math.exp(-max(logits))))
    assert model.score_batch(pa.array(texts)) == pytest.approx(expected, rel=1e-4)


def test_detects_toxic_word_at_any_position_and_with_unseen_spelling(model):
    clean_words = make_random_text(999, 3000).split()
    texts = [
        " ".join([*clean_words[:position], "ZORGWURST!", *clean_words[position:]])
        for position in (0, 23, 24, 31, 32, 1500, 3000)
    ]
    scores = model.score_batch(
        pa.array([" ".join(clean_words), *texts, "you zorgwursts"])
    )
    assert scores[0] < 0.5 <= scores[1:-1].min() and scores[-1] > scores[0]


def test_scores_edge_case_rows_and_empty_input(spark, model):
    docs_df = make_documents_df(
        spark, make_edge_case_documents(), clashing=True
    ).withColumnRenamed("lang", "score")
    scores = rows(model.score(docs_df), "doc_id", "score")
    assert len(scores) == len(make_edge_case_documents()) and all(
        0 <= score < 0.5 for _, score in scores
    )
    assert {(9000, 0), (9001, 0), (9002, 0)} <= set(scores)
    assert model.score(docs_df.limit(0)).isEmpty()


@pytest.mark.parametrize("condition", ["false", "toxic = 0"])
def test_flags_nothing_without_toxic_training_examples(examples, condition):
    model = ToxicityModel.fit(examples[0], examples[1].filter(condition))
    assert model.score_batch(pa.array(["zorgwurst"]))[0] < 0.5


def test_training_sample_respects_per_label_and_byte_limits(examples):
    assert sorted(
        toxicity._sample_training_texts(*examples, TrainingConfig(max_per_label=3))[
            "toxic"
        ].to_pylist()
    ) == [0, 0, 0, 1, 1, 1]
    texts = toxicity._sample_training_texts(*examples, TrainingConfig(max_bytes=5000))[
        "text"
    ].to_pylist()
    assert 0 < len("".join(texts).encode()) <= 5000


def is_held_out(row: dict) -> bool:
    return zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0


@pytest.mark.parametrize("scale, least_f1", [("sf0.01", 0.7), ("sf0.1", 0.85)])
def test_held_out_f1_exceeds_threshold(spark, supplied_dir, scale, least_f1):
    folder = str(Path(supplied_dir).with_name(scale))
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_parquet_rows(folder, "labels")
    }
    scored = to_records(queries.toxicity_scores(spark, folder))
    assert all(row["held_out"] == is_held_out(row) for row in scored)
    outcomes = [
        (true_labels.get(row["doc_id"]), row["predicted"])
        for row in scored
        if row["held_out"]
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(pair) for pair in ((1, 1), (1, 0), (0, 1))
    )
    assert (
        2 * true_positives / (2 * true_positives + false_negatives + false_positives)
        > least_f1
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    docs = [
        {"doc_id": n, "text": f"{make_random_text(n, 9)} {'zorgwurst' * (n % 4 == 0)}"}
        for n in range(60)
    ]
    folder = write_documents(tmp_path, docs)
    scores = []
    for flipped in (False, True):
        labels = [
            row
            | {"toxic": int((row["doc_id"] % 4 == 0) != (flipped and is_held_out(row)))}
            for row in docs
        ]
        pq.write_table(
            pa.Table.from_pylist(labels).drop_columns("text"),
            tmp_path / "labels.parquet",
        )
        scores.append(rows(queries.toxicity_scores(spark, folder)))
    assert scores[0] == scores[1]
