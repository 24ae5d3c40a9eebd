"""Bloom filters that drop rows in the scan, before a shuffle, for key sets that may be too large to broadcast.

A key sets a few bits of one 64-bit word, so a lookup costs a single array access in generated code. The
words reach the tasks as a scalar subquery and never pass through Python.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantloom.operators.relational import join_skewed
from grantloom.scratch import materialise

# Caps a filter at 16 MiB. Past eight million keys the false positive rate grows, but there are no false negatives.
MAX_WORDS = 1 << 21

# These settings give a false positive rate of about 0.5 %.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 5


class BloomFilter:
    """Bloom filter over `columns` of `keys`, including null. `keys` is read twice, so it should be materialised.

    Spark copies the filter's plan into every scan that it is applied to. If there are many, pass a `materialise_fn`
    that writes a table and returns it, so that only a one-row scan is copied. If keys repeat, pass `expected_keys`,
    the number of distinct keys over all columns: the filter is then smaller, and `keys` is read once.
    """

    def __init__(
        self,
        keys: DataFrame,
        columns: Sequence[str],
        materialise_fn: Callable[[DataFrame], DataFrame] | None = None,
        expected_keys: int | None = None,
    ):
        expected_keys = (
            keys.count() * len(columns) if expected_keys is None else expected_keys
        )
        self._size = min(expected_keys // _KEYS_PER_WORD + 1, MAX_WORDS)
        self._types = {column: keys.schema[column].dataType for column in columns}
        zero_words = (
            keys.sparkSession.range(self._size, numPartitions=1)
            .select("id", F.lit(0))
            .toDF("word", "bits")
        )
        key_masks = keys.select(
            F.inline(F.array(*(F.struct(*self._marks(column)) for column in columns)))
        )
        words = (
            key_masks.union(zero_words)
            .groupBy("word")
            .agg(F.bit_or("bits").alias("bits"))
        )
        word_array = words.agg(
            F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias(
                "words"
            )
        )
        self._words = (
            materialise_fn(word_array) if materialise_fn else word_array
        ).scalar()

    def may_contain(self, column: str) -> Column:
        """Return a predicate that is true for every value added under this `column` name, and for false positives."""
        word_index, mask = self._marks(column)
        return F.bitwise_not(F.get(self._words, word_index)).bitwiseAND(mask) == 0

    def narrow(self, df: DataFrame, column: str) -> DataFrame:
        """Filter to the rows that match a key, plus a few false positives."""
        return df.filter(self.may_contain(column))

    def _marks(self, column: str) -> tuple[Column, Column]:
        digest = F.xxhash64(F.lit(column), F.col(column).try_cast(self._types[column]))
        bit_offsets = (
            F.shiftrightunsigned(digest, 6 * n).bitwiseAND(63).cast("int")
            for n in range(_BITS_PER_KEY)
        )
        bit_masks = (
            F.call_function("shiftleft", F.lit(1).cast("long"), offset)
            for offset in bit_offsets
        )
        mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bit_masks)
        return (F.shiftrightunsigned(digest, 32) % self._size).cast("int").alias(
            "word"
        ), mask.alias("bits")


def bloom_semi_join(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Run an exact semi-join, pre-filtering `df` so that few unmatched rows are shuffled. Null keys never match."""
    distinct_keys = materialise(keys.select(column).dropna().distinct())
    return join_skewed(
        BloomFilter(distinct_keys, [column]).narrow(df, column),
        distinct_keys,
        column,
        "left_semi",
    )
