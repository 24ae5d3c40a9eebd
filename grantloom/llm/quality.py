"""Quality filters for repetition within a document and boilerplate lines shared across a host's documents.

Uses only built-in Spark functions. The text is scanned once, and only line hashes are shuffled.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantloom.llm.text import (
    WORD_PATTERN,
    evaluate_once,
    null_to_empty,
    row_key,
    remove_characters,
    words,
)
from grantloom.llm.verdicts import split_by_bloom_filter
from grantloom.operators.relational import join_skewed
from grantloom.scratch import materialise

_SYMBOLS = "#*$%&|<>"
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document quality filters.

    A document needs at least `min_words` words, with at most `max_repeat_percent` of them in repeated n-grams of
    `window` words. A line is boilerplate if it appears in more than `max_line_documents` and more than
    `max_line_share` of its host's documents. A document also fails if removing boilerplate leaves fewer than
    `min_words` words, or less than `min_remaining_percent` of its words.
    """

    min_words: int = 10
    window: int = 5
    max_repeat_percent: int = 20
    max_line_documents: int = 5
    max_line_share: float = 0.005
    min_remaining_percent: int = 30


def assess_quality(
    docs_df: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """One row for each row of `docs`, with its measures, its `removed_lines` (numbered from 0) and its verdict.

    `base_failed` marks short or repetitive texts, and `kept` those that are neither that nor depleted. Lines
    are compared without regard to case, digits and spacing. Documents with the same text count once, so
    copies do not turn their own content into boilerplate. A null text is empty and fails; a null host is a
    host of its own; repeated rows and rows without an id are judged like any other. Long texts are measured
    whole, further columns are ignored, and an empty table gives no rows.
    """
    metrics_df = materialise(_compute_metrics(docs_df, rules.window, host_col))
    lines_df = metrics_df.select("row_key", "host", F.inline("lines"))
    removed_df = (
        join_skewed(
            lines_df,
            _find_boilerplate_lines(metrics_df, lines_df, rules),
            "line",
            "left_semi",
        )
        .groupBy("row_key")
        .agg(
            F.sort_array(F.collect_set(F.struct("number", "n_words"))).alias("removed")
        )
        .select(
            "row_key",
            F.col("removed.number").alias("numbers"),
            _array_sum(F.col("removed.n_words")).alias("lost"),
        )
    )
    n_words = F.col("n_words")
    n_removed = F.coalesce("lost", F.lit(0))
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    too_few_remaining = (n_words - n_removed < rules.min_words) | (
        100 * (n_words - n_removed) < rules.min_remaining_percent * n_words
    )
    return join_skewed(metrics_df, removed_df, "row_key", "left").select(
        "row_key.doc_id",
        *_METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~too_few_remaining).alias("kept"),
        n_removed.alias("n_removed_words"),
        F.coalesce("numbers", F.array().cast("array<int>")).alias("removed_lines"),
        "row_key",
    )


def clean_documents(
    docs_df: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with boilerplate lines removed and all columns preserved."""
    quality_df = assess_quality(docs_df, rules, host_col)
    changed_df = quality_df.filter("NOT kept OR n_removed_words > 0")
    edits_df = materialise(
        changed_df.select("row_key", "kept", "removed_lines").distinct()
    )
    candidates_df, unchanged_df = split_by_bloom_filter(
        docs_df, row_key(host_col, "text"), edits_df
    )
    text = F.col("doc.text")
    removed_lines = F.col("removed_lines")
    cleaned_text = F.when(removed_lines.isNull(), text).otherwise(
        evaluate_once(
            F.split(text, "\n"), lambda lines: _drop_lines(lines, removed_lines)
        )
    )
    return (
        join_skewed(candidates_df, edits_df.hint("merge"), "row_key", "left")
        .filter("kept IS NOT FALSE")
        .select(F.col("doc").withField("text", cleaned_text).alias("doc"))
        .union(unchanged_df)
        .select("doc.*")
    )


def _compute_metrics(docs_df: DataFrame, window_size: int, host_col: str) -> DataFrame:
    text = null_to_empty("text")
    lines = F.col("lines")
    line_words = F.col("line_words")
    lines_with_words = F.filter(lines, lambda line: line.rlike(WORD_PATTERN))
    metrics = (
        F.size("words"),
        F.length(F.array_join("words", "")),
        F.octet_length(text) - F.octet_length(remove_characters(text, _SYMBOLS)),
        evaluate_once(
            lines_with_words, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        evaluate_once(
            F.transform("words", lambda word: F.xxhash64(word)),
            lambda hashes: _count_repeated_words(hashes, window_size),
        ),
    )
    return (
        docs_df.select(
            row_key(host_col, "text").alias("row_key"),
            F.xxhash64(host_col).alias("host"),
            text.alias("text"),
        )
        .withColumn("lines", F.split(text, "\n"))
        .withColumn("line_words", F.transform(lines, words))
        .withColumn("words", F.flatten(line_words))
        .select(
            "row_key",
            "host",
            *(
                metric.cast("long").alias(name)
                for name, metric in zip(_METRIC_COLUMNS, metrics)
            ),
            F.filter(
                F.transform(line_words, _line_stats), lambda line: line["n_words"] > 0
            ).alias("lines"),
        )
    )


def _line_stats(line_words: Column, number: Column) -> Column:
    normalised = F.regexp_replace(F.lower(F.array_join(line_words, " ")), "[0-9]+", "0")
    line_hash = F.xxhash64("host", normalised)
    return F.struct(
        line_hash.alias("line"),
        number.alias("number"),
        F.size(line_words).alias("n_words"),
    )


def _count_repeated_words(hashes: Column, window_size: int) -> Column:
    """Count the words covered by n-grams that occur more than once, given the text's word hashes."""

    def hash_ngram(start: Column) -> Column:
        shifted = (
            F.shiftleft(F.get(hashes, start + offset), offset)
            for offset in range(1, window_size)
        )
        return reduce(
            lambda acc, word_hash: acc.bitwiseXOR(word_hash),
            shifted,
            F.get(hashes, start),
        )

    def count_covered_words(ngrams: Column) -> Column:
        spans = F.transform(
            _duplicate_positions(ngrams),
            lambda start: F.array(*(start + offset for offset in range(window_size))),
        )
        all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        return F.when(all_distinct, 0).otherwise(
            F.size(F.array_distinct(F.flatten(spans)))
        )

    ngrams = F.transform(F.sequence(F.lit(0), F.size(hashes) - window_size), hash_ngram)
    return F.when(
        F.size(hashes) > window_size, evaluate_once(ngrams, count_covered_words)
    ).otherwise(0)


def _duplicate_positions(hashes: Column) -> Column:
    """Return the indices of the hashes that occur more than once.

    Primitives sort much faster than structs, so each hash's index is packed into its low bits before sorting.
    Adjacent entries are then compared by their full hashes.
    """

    def find_positions(index_mask: Column) -> Column:
        def unpack_index(entry: Column) -> Column:
            return entry.bitwiseAND(index_mask).cast("int")

        def filter_duplicates(sorted_entries: Column) -> Column:
            full_hashes = F.transform(
                sorted_entries, lambda entry: F.get(hashes, unpack_index(entry))
            )
            return evaluate_once(
                full_hashes,
                lambda values: F.filter(
                    sorted_entries, lambda _, rank: _equals_neighbour(values, rank)
                ),
            )

        packed = F.transform(
            hashes,
            lambda value, index: value.bitwiseAND(F.bitwise_not(index_mask)).bitwiseOR(
                index
            ),
        )
        return F.transform(
            evaluate_once(F.sort_array(packed), filter_duplicates), unpack_index
        )

    return evaluate_once(
        F.pow(F.lit(2), F.length(F.bin(F.size(hashes)))).cast("long") - 1,
        find_positions,
    )


def _equals_neighbour(values: Column, index: Column) -> Column:
    value = F.get(values, index)
    return (value == F.get(values, index - 1)) | (value == F.get(values, index + 1))


def _find_boilerplate_lines(
    metrics_df: DataFrame, lines_df: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return the line hashes above both thresholds. The distinct count spreads frequent lines over all tasks, avoiding skew."""
    doc_count = F.count_distinct("row_key.content")
    host_counts_df = metrics_df.groupBy("host").agg(doc_count.alias("host_documents"))
    line_counts_df = lines_df.groupBy("host", "line").agg(doc_count.alias("documents"))
    return (
        join_skewed(
            line_counts_df.filter(F.col("documents") > rules.max_line_documents),
            host_counts_df,
            "host",
        )
        .filter(F.col("documents") > rules.max_line_share * F.col("host_documents"))
        .select("line")
    )


def _drop_lines(lines: Column, indices: Column) -> Column:
    remaining = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), indices)
    return F.concat_ws("\n", F.transform(remaining, lambda index: lines[index]))


def _array_sum(counts: Column) -> Column:
    return F.aggregate(
        counts, F.lit(0).cast("long"), lambda total, count: total + count
    )
