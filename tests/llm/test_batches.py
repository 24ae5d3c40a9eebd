"""Test the helpers that run on executors."""

import subprocess
import sys

import pyarrow as pa
from pyspark import cloudpickle

from grantloom.llm import batches
from grantloom.llm.language import LanguageProfiles
from grantloom.llm.toxicity import ToxicityModel


def test_split_batches_preserves_rows_and_splits_at_byte_threshold(monkeypatch):
    monkeypatch.setattr(batches, "PIECE_BYTES", 4)
    texts = ["ab", None, "cde", "f" * 20, "", "g"]
    inputs = [
        pa.record_batch({"text": pa.array(values, pa.string())})
        for values in ([], texts)
    ]
    assert [
        batch["text"].to_pylist() for batch in batches.split_batches(inputs, "text")
    ] == [texts[:3], texts[3:4], texts[4:]]


def test_string_hashes_depend_on_every_byte_and_ignore_adjacent_values():
    strings = [
        "",
        "\0",
        "a" * 8,
        "a" * 8 + "\0",
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
        "c" * 999,
        "c" * 998 + "d",
    ]
    hashes = batches.hash_strings(pa.array(strings)).tolist()
    assert len(set(hashes)) == len(strings)
    assert (
        batches.hash_strings(pa.array(["x", *reversed(strings)])[1:]).tolist()
        == hashes[::-1]
    )


def test_models_unpickle_without_grantloom_installed():
    code = "import pickle, sys; sys.modules['grantloom'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", code],
        input=cloudpickle.dumps([ToxicityModel, LanguageProfiles]),
        check=True,
    )
