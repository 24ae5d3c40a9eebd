"""Test the tokenization automaton against a reference BPE implementation and the `tokenizers` library."""

import os
import random
import sys
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from grantloom.llm import queries
from grantloom.llm.automaton import TokenAutomaton
from grantloom.llm.batches import to_utf8
from grantloom.llm.bpe import ByteLevelTokenizer
from grantloom.llm.splitting import ByteLevelPreTokenizer
from tests.comparing import assert_same, rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    read_parquet_rows,
    write_documents,
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )


def apply_bpe_merges(word: bytes, merges: list[tuple]) -> list[int]:
    tokens = list(word)
    for left, right, merged_id in merges:
        index = 0
        while index < len(tokens):
            if tokens[index : index + 2] == [left, right]:
                tokens[index : index + 2] = [merged_id]
            index += 1
    return tokens


@pytest.mark.parametrize("walking_alone", [0, 16, 10_000])
@pytest.mark.parametrize("seed", range(12))
def test_automaton_matches_reference_bpe_for_random_merges(
    seed, walking_alone, monkeypatch
):
    monkeypatch.setattr("grantloom.llm.automaton._FEW_WORDS", walking_alone)
    rng = random.Random(seed)
    vocab = [b"\0", b"\1"]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(
            range(len(vocab)), [1 / len(subword) for subword in vocab], k=2
        )
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    automaton = TokenAutomaton(vocab, [0, 1], merges)
    words = [
        bytes(word)
        for length in range(1, 10)
        for word in product((0, 1), repeat=length)
    ]
    tokens, offsets = automaton.encode(*to_utf8(pa.array(words)))
    assert [ids.tolist() for ids in np.split(tokens, offsets[1:-1])] == [
        apply_bpe_merges(word, merges) for word in words
    ]
    reachable = [
        token
        for token, subword in enumerate(vocab)
        if apply_bpe_merges(subword, merges) == [token]
    ]
    for pair in product(reachable, repeat=2):
        assert automaton.has_arc(*np.array(pair)) == (
            apply_bpe_merges(vocab[pair[0]] + vocab[pair[1]], merges) == list(pair)
        )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.text()
            | st.sampled_from(
                [
                    "<|endoftext|>",
                    "<|endoftext",
                    " ",
                    "\n",
                    "'s",
                    "'LL",
                    "\x1c",
                    "\x85",
                    "aaaa",
                    "19",
                ]
            )
        ).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_matches_library_and_round_trips(library, texts):
    tokenizer = queries.production_tokenizer()
    ids = tokenizer.encode_batch(pa.array(texts))
    assert ids.to_pylist() == [library.encode(text).ids for text in texts]
    assert tokenizer.decode_batch(ids) == texts


def test_encoding_matches_library_for_mixed_long_and_short_words(library):
    long_word = "".join(random.Random(3).choices("etaoinshré", k=100_000))
    texts = [
        long_word,
        "a" * 50_001,
        " ".join(long_word[n : n + 7] for n in range(200)),
    ]
    ids = queries.production_tokenizer().encode_batch(pa.array(texts))
    assert ids.to_pylist() == [library.encode(text).ids for text in texts]


def test_word_boundaries_match_library_across_unicode_blocks(library):
    code_points = [
        cp
        for cp in range(0, sys.maxunicode, 13)
        if cp < 0xD800 or 0xE000 <= cp < 0x34000
    ]
    text = "".join(f"{chr(cp)}'s" for cp in code_points)
    assert queries.production_tokenizer().encode_batch(
        pa.array([text])
    ).to_pylist() == [library.encode(text).ids]


def test_pre_tokenization_matches_library_regardless_of_adjacent_texts(library):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product(" \n'sleré1!", repeat=length)
    ]
    random.Random(2).shuffle(texts)
    words, offsets = ByteLevelPreTokenizer([]).split(pa.array(texts))
    words = words.to_pylist()
    for text, (start, end) in zip(texts, pairwise(offsets), strict=True):
        assert words[start:end] == [
            text[slice(*span)]
            for _, span in library.pre_tokenizer.pre_tokenize_str(text)
        ]


def test_decoding_matches_library_for_arbitrary_ids(spark, library):
    rng = random.Random(1)
    sequences = [
        [],
        [50256, 60000],
        *(rng.choices(range(300), k=9) for _ in range(200)),
    ]
    ids_df = spark.createDataFrame(
        [*enumerate(sequences), (-1, None)], "number int, ids array<int>"
    )
    expected = [
        (-1, ""),
        *enumerate(library.decode_batch(sequences, skip_special_tokens=False)),
    ]
    assert rows(queries.production_tokenizer().decode(ids_df)) == expected


def test_token_digests(spark, library, supplied_dir, tmp_path):
    docs = read_parquet_rows(supplied_dir, "documents") + make_edge_case_documents()
    expected = []
    for doc in docs:
        ids = library.encode(doc["text"] or "", add_special_tokens=False).ids
        expected.append(
            {
                "doc_id": doc["doc_id"],
                "n_tokens": len(ids),
                "ids_sha256": sha256(",".join(map(str, ids)).encode()).hexdigest(),
                "decoded_sha256": sha256(
                    library.decode(ids, skip_special_tokens=False).encode()
                ).hexdigest(),
            }
        )
    assert_same(queries.token_digests(spark, write_documents(tmp_path, docs)), expected)


def test_encode_handles_empty_input_and_column_name_conflicts(spark):
    docs_df = make_documents_df(
        spark, [{"text": "Hello"}], clashing=True
    ).withColumnRenamed("lang", "ids")
    assert rows(queries.production_tokenizer().encode(docs_df), "ids", "a.b") == [
        ([15496], "theirs")
    ]
    assert queries.production_tokenizer().encode(docs_df.limit(0)).isEmpty()


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelTokenizer.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
