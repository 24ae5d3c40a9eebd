"""Byte-level BPE encoding and decoding of whole texts with a compiled automaton. No step needs a shuffle."""

import json
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from grantloom.llm.automaton import TokenAutomaton
from grantloom.llm.batches import map_column, counts_to_offsets, concat_ranges, to_utf8
from grantloom.llm.splitting import ByteLevelPreTokenizer


class ByteLevelTokenizer:
    """A BPE tokenizer compiled from a Hugging Face `tokenizers` JSON config. Output matches that library."""

    def __init__(self, config: dict):
        _check_supported(config)
        vocabulary = config["model"]["vocab"]
        byte_decoder = _build_byte_decoder()
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        labels = {token_id: text.encode() for text, token_id in self._special.items()}
        for token, token_id in vocabulary.items():
            if token_id not in labels:
                labels[token_id] = bytes(map(byte_decoder.get, token))
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self.automaton = TokenAutomaton(
            [labels.get(token_id, b"") for token_id in range(max(labels) + 1)],
            [vocabulary[char] for char in byte_decoder],
            [
                (vocabulary[left], vocabulary[right], vocabulary[left + right])
                for left, right in merge_pairs
            ],
        )
        self._splitter = ByteLevelPreTokenizer(self._special)

    @classmethod
    def from_file(cls, path: str | Path) -> "ByteLevelTokenizer":
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode(self, df: DataFrame, column: str = "text") -> DataFrame:
        """Replace a text column with its token `ids`.

        Null and empty texts yield an empty array, long texts are never truncated, and special tokens map to
        their ids. Rows are encoded independently, and an existing `ids` column is overwritten.
        """
        return map_column(
            df, column, "ids array<int>", lambda texts: [self.encode_batch(texts)]
        )

    def decode(self, df: DataFrame, column: str = "ids") -> DataFrame:
        """Replace a token id column with `text`. Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        return map_column(
            df, column, "text string", lambda ids: [self.decode_batch(ids)]
        )

    def round_trip(self, df: DataFrame, column: str = "text") -> DataFrame:
        """Replace a text column with its token `ids` and their `decoded` text in a single pass."""

        def encode_and_decode(texts: pa.Array) -> list:
            ids = self.encode_batch(texts)
            return [ids, self.decode_batch(ids)]

        return map_column(
            df, column, "ids array<int>, decoded string", encode_and_decode
        )

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of texts, running the automaton only once per distinct word."""
        words, word_offsets = self._splitter.split(texts)
        words = words.dictionary_encode()
        tokens, offsets = self.automaton.encode(*to_utf8(words.dictionary))
        starts, counts = offsets[:-1], np.diff(offsets)
        for text, token_id in self._special.items():
            if (word_index := pc.index(words.dictionary, text).as_py()) >= 0:
                tokens[starts[word_index]], counts[word_index] = token_id, 1
        word_indices = words.indices.to_numpy()
        ids = tokens.astype(np.int32)[
            concat_ranges(starts[word_indices], counts[word_indices])
        ]
        return pa.ListArray.from_arrays(
            counts_to_offsets(counts[word_indices])[word_offsets], ids
        )

    def decode_batch(self, ids: pa.ListArray) -> list[str]:
        tokens = ids.flatten().fill_null(-1).to_numpy()
        in_vocabulary = (tokens >= 0) & (tokens < self.automaton.start_state)
        offsets = counts_to_offsets(in_vocabulary)[
            counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        data, offsets = self.automaton.decode(tokens[in_vocabulary], offsets)
        return [
            str(data[start:end], "utf-8", "replace")
            for start, end in pairwise(offsets.tolist())
        ]


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible bytes represent themselves; the rest use U+0100 onwards."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte): byte
        for byte in range(256)
    }


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("Only plain byte-level BPE vocabularies are supported")
