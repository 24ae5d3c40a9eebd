"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile ranks the most frequent character n-grams of length one to three, including word boundaries. Each
document is assigned the language whose profile has the smallest out-of-place distance to its own.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.llm.batches import (
    map_column,
    counts_to_offsets,
    split_batches,
    concat_ranges,
)
from grantloom.operators.relational import top_per_key

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

_CODE_POINT_BITS = sys.maxunicode.bit_length()
_WORD_BOUNDARY = ord("_")


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language `ranks` of the sorted n-grams in `grams`, with -1 for n-grams missing from a profile."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    @classmethod
    def learn(cls, docs: DataFrame, size: int = 1000) -> "LanguageProfiles":
        """Build a profile of the `size` most frequent n-grams in `text` for each non-null `lang`.

        Ties are broken by shorter n-gram, then by code point. Raises ValueError for more than `MAX_LANGUAGES` labels.
        """
        counts = (
            docs.select("lang", "text")
            .filter("lang IS NOT NULL")
            .mapInArrow(
                _count_ngrams_by_language,
                "lang string, gram bigint, occurrences bigint",
            )
            .groupBy("lang", "gram")
            .agg(F.sum("occurrences").alias("occurrences"))
        )
        ranked = top_per_key(counts, ["lang"], [F.desc("occurrences"), "gram"], size)
        entries = ranked.orderBy("place").limit(MAX_LANGUAGES * size + 1).toArrow()
        languages = sorted(entries["lang"].unique().to_pylist())
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
        ngrams, ngram_indices = np.unique(
            entries["gram"].to_numpy(), return_inverse=True
        )
        ranks = np.full((len(languages), len(ngrams) + 1), -1, np.int32)
        language_indices = pc.index_in(
            entries["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        ranks[language_indices, ngram_indices] = entries["place"].to_numpy() - 1
        return cls(languages, ngrams, ranks, size)

    def identify(
        self, df: DataFrame, column: str = "text", document_size: int = 300
    ) -> DataFrame:
        """Replace a text column with `lang_pred` and `score`, based on each text's top `document_size` n-grams.

        The score is the relative margin between the best and second-best distances. A score of 0 is a tie, which is
        broken by language name. Null texts and texts without letters get `und` with score 0, as do all texts if
        there are no profiles. Long texts are not truncated, and each row is classified independently.
        """
        return map_column(
            df,
            column,
            "lang_pred string, score double",
            lambda texts: self._identify(texts, document_size),
        )

    def _identify(self, texts: pa.Array, document_size: int) -> list:
        if not self.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        ngrams, offsets = _grams(texts)
        profiles = [
            _top_ngrams(ngrams[start:end], document_size)
            for start, end in pairwise(offsets.tolist())
        ]
        lengths = np.array([len(profile) for profile in profiles])
        doc_ngrams = np.concatenate(profiles)
        doc_indices = np.repeat(np.arange(len(texts)), lengths)
        doc_ranks = concat_ranges(np.zeros_like(lengths), lengths)
        ngram_indices = (
            pc.index_in(doc_ngrams, pa.array(self.grams))
            .fill_null(len(self.grams))
            .to_numpy()
        )
        penalty = max(self.size, document_size)
        distances = np.array(
            [
                np.bincount(
                    doc_indices,
                    np.where(ranks < 0, penalty, np.abs(ranks - doc_ranks)),
                    len(texts),
                )
                for ranks in (row[ngram_indices] for row in self.ranks)
            ]
        )
        best, second_best = np.sort(np.vstack([distances, penalty * lengths]), axis=0)[
            :2
        ]
        predictions = np.where(
            lengths > 0,
            np.array(self.languages, object)[distances.argmin(axis=0)],
            UNDETERMINED,
        )
        return [predictions, (second_best - best) / np.maximum(second_best, 1)]


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the integer-packed 1-, 2- and 3-grams starting at each character (0 if none), and the text offsets."""
    padded = [f" {text.lower()} " for text in texts.fill_null("").to_pylist()]
    code_points = np.frombuffer(("".join(padded) + "  ").encode("utf-32-le"), np.int32)
    symbols = np.bincount(code_points)
    for code_point in np.flatnonzero(symbols).tolist():
        symbols[code_point] = (
            code_point if chr(code_point).isalpha() else _WORD_BOUNDARY
        )
    symbols = symbols[code_points]
    is_letter = symbols != _WORD_BOUNDARY
    bigrams = symbols[:-2] << _CODE_POINT_BITS | symbols[1:-1]
    ngrams = np.empty((len(bigrams), 3), np.int64)
    ngrams[:, 0] = symbols[:-2] * is_letter[:-2]
    ngrams[:, 1] = bigrams * (is_letter[:-2] | is_letter[1:-1])
    ngrams[:, 2] = (bigrams << _CODE_POINT_BITS | symbols[2:]) * is_letter[1:-1]
    return ngrams, counts_to_offsets([len(text) for text in padded])


def _count_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and their counts, dropping the first value, which is always the 0 from padding."""
    distinct, counts = np.unique(ngrams, return_counts=True)
    return distinct[1:], counts[1:]


def _top_ngrams(ngrams: np.ndarray, size: int) -> np.ndarray:
    distinct, counts = _count_ngrams(ngrams)
    return distinct[np.argsort(-counts, kind="stable")[:size]]


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        for language in batch["lang"].unique():
            ngrams, counts = _count_ngrams(
                _grams(batch["text"].filter(pc.equal(batch["lang"], language)))[0]
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(ngrams)),
                    "gram": ngrams,
                    "occurrences": counts,
                }
            )
