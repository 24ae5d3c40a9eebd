"""Column expressions for document text. Words are delimited by ASCII whitespace; null is treated as empty text."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split text into words. Replacing and splitting on spaces is several times as fast as matching `WORD_PATTERN`."""
    normalised = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")),
        WHITE_SPACE[1:],
        null_to_empty(text),
    )
    return F.array_remove(F.split(normalised, " "), "")


def word_count(text: Column | str) -> Column:
    return F.size(words(text)).cast("long")


def remove_characters(text: Column | str, characters: str) -> Column:
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), characters, null_to_empty(text)
    )


def remove_white_space(text: Column | str) -> Column:
    return remove_characters(text, WHITE_SPACE)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` uses it inside a higher-order function."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def row_key(*content_cols: Column | str) -> Column:
    """Build a key for joining results back to documents, even when `doc_id` is null or not unique.

    Rows share a key only if both id and content match, so duplicate texts do not create a hot key.
    """
    not_null_flags = [F.isnotnull(column) for column in content_cols]
    # Cast to the exact type the key has in a materialised table, so that a join can reuse a shuffle on it.
    return F.struct("doc_id", F.xxhash64(*content_cols, *not_null_flags)).cast(
        "struct<doc_id: bigint, content: bigint>"
    )


def deterministic_uniform(*seeds: Column | str) -> Column:
    """Return a uniform value in (0, 1) that depends only on the seeds, so it is stable across reruns and retries."""
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / 2.0**52
