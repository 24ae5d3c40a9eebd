"""Tokenize texts into blocks of ASCII-lowercased words, with an end token appended to each text.

The end token also serves as the context of a text's first word. Every token is therefore the context of exactly one
other token, and a word's count equals the number of customers in its restaurant.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.llm import batches
from grantloom.llm.pitman_yor.exchange import (
    Bundles,
    packed_array_fields,
    make_bundle,
    distinct,
    flatten_column,
)

_BLOCK_BYTES = 12 << 20
_END_TOKEN = ""


def map_blocks(
    docs: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` to each token block, where `key` holds the distinct word hashes and `tokens` indexes into it."""

    def process_partition(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches.split_batches(input_batches, "text"):
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= _BLOCK_BYTES:
                yield from func(_build_block(pa.concat_batches(buffer))).to_batches()
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from func(_build_block(pa.concat_batches(buffer))).to_batches()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        process_partition, schema
    )


def build_token_blocks(docs: DataFrame) -> DataFrame:
    """Return one row per block, including its `size` in tokens and the `doc_id` and `length` of each of its texts."""
    schema = f"size long, {packed_array_fields('int32', 'tokens')}, {packed_array_fields('int64', 'key', 'length')}, doc_id array<long>"
    return map_blocks(docs, lambda block: block, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )


def word_keys(words: pa.Array | list[str]) -> np.ndarray:
    return batches.hash_strings(pa.array(words)).view(np.int64)


def pair_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Compute bigram keys. Subtracting `pair_keys(contexts, 0)` from the result recovers the word keys."""
    return batches.splitmix64(contexts.view(np.uint64)).view(np.int64) + words


def block_pair_keys(block: Bundles) -> np.ndarray:
    """Return the key of the bigram that each token forms with the preceding token."""
    words = flatten_column(block, "key")
    tokens = flatten_column(block, "tokens")
    return pair_keys(words, 0)[np.roll(tokens, 1)] + words[tokens]


def _build_block(docs: pa.RecordBatch) -> pa.Table:
    words, offsets = batches.split_words(pc.ascii_lower(docs["text"]))
    encoded = pa.concat_arrays(
        [pa.array([_END_TOKEN], words.type), words]
    ).dictionary_encode()
    unique_keys, inverse = distinct(word_keys(encoded.dictionary))
    tokens = inverse.astype(np.int32)[
        np.insert(encoded.indices.to_numpy()[1:], offsets[1:], 0)
    ]
    block = make_bundle(
        size=len(tokens), tokens=tokens, key=unique_keys, length=np.diff(offsets) + 1
    )
    return block.append_column(
        "doc_id", pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"])
    )
