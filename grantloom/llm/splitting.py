"""Pre-tokenization: split texts into the words that a byte-level vocabulary encodes independently.

A word is a run of letters, numbers, symbols or whitespace, an English contraction, or a special token. Word
boundaries depend only on neighbouring characters, so they are computed for a whole batch with vectorised operations.
"""

import sys
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from grantloom.llm.batches import from_utf8, counts_to_offsets

# Suffixes (after the apostrophe) of the contractions that byte-level vocabularies split off.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SYMBOL, _LETTER, _NUMBER, _BLANK = range(4)
# Keeps lookahead past the last character in bounds.
_PADDING = "\0" * 3


class ByteLevelPreTokenizer:
    """Split text like the byte-level pre-tokenizer of the `tokenizers` library, keeping `special_tokens` intact."""

    def __init__(self, special_tokens: Collection[str]):
        self._special = set(special_tokens)
        self._classes = _build_character_classes()
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special_marks = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words of all texts and each text's offsets into them. A null text has no words."""
        segments_by_text = [
            self._special_marks.split(text) for text in texts.fill_null("").to_pylist()
        ]
        segments = [
            segment for text_segments in segments_by_text for segment in text_segments
        ]
        joined = "".join([*segments, _PADDING])
        boundaries = counts_to_offsets([len(segment) for segment in segments])
        is_start = self._word_starts(_to_code_points(joined), boundaries)
        for segment, offset in zip(segments, boundaries.tolist()):
            if segment in self._special:
                is_start[offset + 1 : offset + len(segment)] = False
        starts = np.flatnonzero(is_start[: boundaries[-1] + 1])
        data = np.frombuffer(joined.encode(), np.uint8)
        char_byte_offsets = np.flatnonzero((data & 0xC0) != 0x80)
        text_boundaries = boundaries[
            counts_to_offsets(
                [len(text_segments) for text_segments in segments_by_text]
            )
        ]
        return from_utf8(data, char_byte_offsets[starts]), np.searchsorted(
            starts, text_boundaries
        )

    def _word_starts(
        self, code_points: np.ndarray, boundaries: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the characters that start a word. Words never cross the segment `boundaries`."""
        is_boundary = np.zeros(len(code_points), bool)
        is_boundary[boundaries] = True
        classes = self._classes[code_points]
        is_start = is_boundary | np.append(True, classes[1:] != classes[:-1])

        # Split off the last whitespace character before a word, and attach it to the word if it is a plain space.
        is_last_whitespace = (
            (classes[:-1] == _BLANK) & (classes[1:] != _BLANK) & ~is_boundary[1:]
        )
        is_start[:-1] |= is_last_whitespace
        is_start[1:] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for i, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + i] == ord(letter))
                    & ~is_boundary[matches + i]
                ]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        return is_start


def _build_character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Letters too new for Arrow's Unicode tables are classed as symbols, as in `tokenizers`.
    """
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    classes = np.full(sys.maxunicode + 1, _SYMBOL, np.uint8)
    for char_class, pattern in ((_LETTER, r"\p{L}"), (_NUMBER, r"\p{N}")):
        matches = pa.array(regex.findall(pattern, characters))
        classes[
            _to_code_points(
                "".join(matches.filter(pc.utf8_is_printable(matches)).to_pylist())
            )
        ] = char_class
    classes[_to_code_points("".join(regex.findall(r"\s", characters)))] = _BLANK
    return classes


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)
