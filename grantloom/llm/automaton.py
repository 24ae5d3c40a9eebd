"""A deterministic finite automaton (DFA) that accepts exactly the token sequences byte-pair encoding produces.

The initial DFA accepts any sequence of single bytes, and each merge is then applied as a gadget (Berglund,
Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). Every word has exactly one accepting
path whose arc labels spell it. Encoding searches the transition table for that path and needs no merge lookups.
"""

from array import array
from bisect import bisect_right
from collections.abc import Sequence

import numpy as np

from grantloom.llm.batches import counts_to_offsets, concat_ranges

Merge = tuple[int, int, int]

# Threshold for switching to the scalar loop: one vectorised step costs about this many scalar steps.
_FEW_WORDS = 16


class TokenAutomaton:
    """A BPE tokenization DFA, built from each token id's bytes and the (left, right, merged) merges in rank order.

    Each arc leads to the state identified by its token. The transition table is dense, so only missing arcs are
    stored, as ranges over a token ordering in which each gadget removes a single contiguous range.
    """

    def __init__(
        self,
        labels: Sequence[bytes],
        byte_tokens: Sequence[int],
        merges: Sequence[Merge],
    ):
        self.start_state = len(labels)
        self._lengths = np.array([len(label) for label in labels])
        self._label_starts = counts_to_offsets(self._lengths)[:-1]
        self._label_bytes = np.frombuffer(b"".join(labels), np.uint8)

        ordinals, removed_ranges = _number_tokens(len(labels), byte_tokens, merges)
        gaps = _apply_gadgets(byte_tokens, merges, ordinals, removed_ranges)
        self._numbers = np.array(ordinals)
        self._gap_starts, self._gap_ends = _compute_missing_ranges(
            gaps, removed_ranges, self.start_state
        )
        self._labels = _LabelTrie({labels[token]: token for token in gaps}, len(labels))

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        cells = (states * self.start_state + self._numbers[tokens]).astype(
            self._gap_starts.dtype
        )
        return (
            self._gap_ends[np.searchsorted(self._gap_starts, cells, "right") - 1]
            <= cells
        )

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the non-empty words in `data`, delimited by `offsets`, and return the tokens and their offsets.

        The search is vectorised across words. It tries the longest label first, then shorter ones, and
        backtracks at dead ends. Only one path reaches each byte, so the cost is linear in word length. The last
        few words are finished in a scalar loop.
        """
        longest = self._labels.longest_matches(data, offsets)
        shorter = self._labels.shorter
        path = np.full(len(data) + 1, -1)
        starts, ends = offsets[:-1], offsets[1:]
        positions, tokens = starts.copy(), longest[starts]
        while len(positions) > _FEW_WORDS:
            dead_ends = np.flatnonzero(tokens < 0)
            if len(dead_ends):
                prev_tokens = path[positions[dead_ends]]
                path[positions[dead_ends]] = -1
                positions[dead_ends] -= self._lengths[prev_tokens]
                tokens[dead_ends] = shorter[prev_tokens]
                continue
            can_advance = self.has_arc(
                np.where(positions == starts, self.start_state, path[positions]), tokens
            )
            positions += self._lengths[tokens] * can_advance
            path[positions[can_advance]] = tokens[can_advance]
            tokens = np.where(can_advance, longest[positions], shorter[tokens])
            active = positions < ends
            if not active.all():
                starts = starts[active]
                ends = ends[active]
                positions = positions[active]
                tokens = tokens[active]
        for search_state in zip(
            starts.tolist(), ends.tolist(), positions.tolist(), tokens.tolist()
        ):
            self._walk_on(*search_state, memoryview(longest), memoryview(path))
        on_path = path >= 0
        return path[on_path], np.cumsum(on_path)[offsets]

    def decode(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode the sequences in `tokens`, delimited by `offsets`, and return the bytes and their offsets."""
        lengths = self._lengths[tokens]
        return (
            self._label_bytes[concat_ranges(self._label_starts[tokens], lengths)],
            counts_to_offsets(lengths)[offsets],
        )

    def _walk_on(
        self,
        start: int,
        end: int,
        position: int,
        token: int,
        longest: memoryview,
        path: memoryview,
    ) -> None:
        """Finish encoding a single word, resuming at `position` with `token` as the next candidate."""
        lengths, shorter, ordinals = map(
            memoryview, (self._lengths, self._labels.shorter, self._numbers)
        )
        gap_starts = memoryview(self._gap_starts)
        gap_ends = memoryview(self._gap_ends)
        while position < end:
            if token < 0:
                prev_token, path[position] = path[position], -1
                position = position - lengths[prev_token]
                token = shorter[prev_token]
                continue
            cell = (
                self.start_state if position == start else path[position]
            ) * self.start_state + ordinals[token]
            if gap_ends[bisect_right(gap_starts, cell) - 1] <= cell:
                position += lengths[token]
                path[position], token = token, longest[position]
            else:
                token = shorter[token]


def _number_tokens(
    count: int, byte_tokens: Sequence[int], merges: Sequence[Merge]
) -> tuple[list[int], list[tuple]]:
    """Assign token ordinals in pre-order, where a merged token is a child of its left token, latest merge first.

    Also return the range each merge removes: its right token and that token's descendants from this merge onwards.
    """
    subtree_sizes = [1] * count
    child_offsets = []
    widths = []
    for left, right, merged in reversed(merges):
        child_offsets.append(subtree_sizes[left])
        subtree_sizes[left] += subtree_sizes[merged]
        widths.append(subtree_sizes[right])
    ordinals = [0] * count
    for token, ordinal in zip(
        byte_tokens,
        counts_to_offsets([subtree_sizes[token] for token in byte_tokens]).tolist(),
    ):
        ordinals[token] = ordinal
    for (left, _, merged), offset in zip(merges, reversed(child_offsets)):
        ordinals[merged] = ordinals[left] + offset
    return ordinals, [
        (ordinals[right], ordinals[right] + width)
        for (_, right, _), width in zip(merges, reversed(widths))
    ]


def _apply_gadgets(
    byte_tokens: Sequence[int],
    merges: Sequence[Merge],
    ordinals: list[int],
    removed_ranges: list[tuple],
) -> dict[int, array]:
    """Map each reachable state to the ranks of the merges whose arc ranges are removed from it.

    A gadget adds a `merged` arc parallel to every `left`, `right` path, leading to a copy of the path's end
    state. It then removes the `right` arc from the state after `left`, along with all arcs that later merges
    would have derived from it.
    """
    gaps = {token: array("i") for token in byte_tokens}
    defined_tokens = set(byte_tokens)
    for rank, (left, right, merged) in enumerate(merges):
        if (
            left not in defined_tokens
            or right not in defined_tokens
            or merged in defined_tokens
        ):
            raise ValueError(
                f"Merge {rank} uses a token before it is made, or makes one a second time"
            )
        defined_tokens.add(merged)
        if left in gaps and right in gaps:
            ordinal = ordinals[right]
            if not any(
                removed_ranges[prev_rank][0] <= ordinal < removed_ranges[prev_rank][1]
                for prev_rank in gaps[left]
            ):
                gaps[merged] = gaps[right][:]
                gaps[left].append(rank)
    return gaps


def _compute_missing_ranges(
    gaps: dict[int, array], removed_ranges: list[tuple], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted starts and ends of the missing ranges in the flattened, row-major transition table.

    Adjacent or overlapping ranges are merged. Rows are processed one at a time because a global sort would need
    several times as much memory.
    """
    typecode = "I" if (width + 1) * width < 2**32 else "q"
    starts = array(typecode, [0])
    ends = array(typecode, [0])
    for state in sorted(gaps):
        row_offset = state * width
        for low, high in sorted(map(removed_ranges.__getitem__, gaps[state])):
            if row_offset + low > ends[-1]:
                starts.append(row_offset + low)
                ends.append(row_offset + high)
            elif row_offset + high > ends[-1]:
                ends[-1] = row_offset + high
    return np.frombuffer(starts, typecode), np.frombuffer(ends, typecode)


class _LabelTrie:
    """A trie for prefix matching of arc labels. `shorter` maps each token to its longest proper prefix token, or -1."""

    def __init__(self, tokens: dict[bytes, int], count: int):
        prefixes = sorted(
            {label[:length] for label in tokens for length in range(len(label) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._parents = np.array([-1, *(nodes[prefix[:-1]] for prefix in prefixes[1:])])
        self._best = np.full(len(prefixes), -1)
        self.shorter = np.full(count, -1)
        for node, prefix in enumerate(prefixes[1:], 1):
            self._best[node] = self._best[self._parents[node]]
            if prefix in tokens:
                self.shorter[tokens[prefix]], self._best[node] = (
                    self._best[node],
                    tokens[prefix],
                )

        # Each node's row stores only the range from its lowest to its highest child byte.
        parents = self._parents[1:]
        last_bytes = np.array([prefix[-1] for prefix in prefixes[1:]])
        min_bytes = np.full(len(prefixes), 255)
        max_bytes = np.zeros(len(prefixes), int)
        np.minimum.at(min_bytes, parents, last_bytes)
        np.maximum.at(max_bytes, parents, last_bytes)
        row_offsets = counts_to_offsets(np.maximum(max_bytes - min_bytes + 1, 0)) + 256
        self._rows = row_offsets[:-1] - min_bytes
        self._children = np.zeros(row_offsets[-1] + 256, np.int32)
        self._children[self._rows[parents] + last_bytes] = np.arange(1, len(prefixes))

    def longest_matches(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest token starting at each byte position that does not cross a word boundary."""
        longest = np.full(len(data) + 1, -1)
        starts = np.arange(len(data))
        ends = np.repeat(offsets[1:], np.diff(offsets))
        nodes, depth = np.zeros(len(data), int), 0
        while len(starts):
            children = self._children[self._rows[nodes] + data[starts + depth]]
            found = self._parents[children] == nodes
            longest[starts] = self._best[np.where(found, children, nodes)]
            depth += 1
            active = np.flatnonzero(found & (starts + depth < ends))
            starts = starts[active]
            ends = ends[active]
            nodes = children[active]
        return longest
