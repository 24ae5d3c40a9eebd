"""Page wrappers as union-free regular expressions, generalised by pairwise alignment.

Each page starts as an expression that matches only itself. Two expressions are aligned from left to right. A text
mismatch becomes a slot. When one continues with an element that the other has already passed, the span back to that
element becomes a repeated group, whatever its length. Anything missing from one side becomes optional. The result
is itself an expression, so tasks can align subsets of the pages independently and then merge their partial results.
"""

import json
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

from grantloom.llm.extraction.markup import DEFAULT_TAG, TEXT, Element

# A text is part of the template if it fills this fraction of its position's occurrences, and at least MIN_SUPPORT.
_FIXED_SHARE = 0.9
MIN_SUPPORT = 3
# A text rarer than this in an unbiased sample of pages is unlikely to reach _FIXED_SHARE, so its count is pruned.
_PRUNE_THRESHOLD = 0.25


@dataclass(eq=False)
class Term:
    """A single member or a repeated group of optional members, keyed by kind. `seen` counts parents with the term."""

    members: dict[str, "Pattern"]
    seen: int = 1
    repeated: bool = False

    def covers(self, other: "Term") -> bool:
        return (
            self.repeated >= other.repeated
            and self.members.keys() >= other.members.keys()
        )


@dataclass(eq=False)
class Pattern:
    """An element and the expression for its content, or a text slot, with statistics from the aligned pages.

    `count` is the number of occurrences and `size` their total number of non-link characters. `contents` counts the
    node's own signatures, and `anchors` counts the signatures of children that were unique among their siblings.
    """

    label: str
    kind: str
    count: int
    size: int
    contents: dict[int, int]
    anchors: dict[int, int]
    terms: list[Term]

    def __post_init__(self):
        self._places = self._labels = None

    @classmethod
    def of(cls, element: Element) -> "Pattern":
        """Build the pattern for one page. Adjacent siblings with the same non-default label become a repetition."""
        stack = []
        for node in reversed(list(element.walk())):
            terms, signature_counts = [], {}
            for child_node in node.children:
                child, signature_counts[child_node.signature] = (
                    stack.pop(),
                    signature_counts.get(child_node.signature, 0) + 1,
                )
                if (
                    terms
                    and child.label != DEFAULT_TAG
                    and child.kind in terms[-1].members
                ):
                    terms[-1].members[child.kind].absorb(child)
                    terms[-1].repeated = True
                else:
                    terms.append(Term({child.kind: child}))
            anchors = {
                signature: 1
                for signature, count in signature_counts.items()
                if count == 1
            }
            stack.append(
                cls(
                    node.label,
                    node.kind,
                    1,
                    node.size,
                    {node.signature: 1},
                    anchors,
                    terms,
                )
            )
        return stack.pop()

    @classmethod
    def loads(cls, serialised: str) -> "Pattern":
        stack = []
        for *fields, contents, anchors, term_specs in reversed(json.loads(serialised)):
            groups = [
                ([stack.pop() for _ in range(num_members)], flags)
                for num_members, *flags in term_specs
            ]
            terms = [
                Term({member.kind: member for member in members}, *flags)
                for members, flags in groups
            ]
            stack.append(cls(*fields, dict(contents), dict(anchors), terms))
        return stack.pop()

    def dumps(self) -> str:
        """Serialise to a flat JSON list in document order, since patterns may exceed JSON parsers' nesting limits."""

        def to_row(node: Pattern) -> list:
            term_specs = [
                (len(term.members), term.seen, term.repeated) for term in node.terms
            ]
            signature_counts = list(node.contents.items()), list(node.anchors.items())
            return [
                node.label,
                node.kind,
                node.count,
                node.size,
                *signature_counts,
                term_specs,
            ]

        return json.dumps(list(map(to_row, self.walk())), separators=(",", ":"))

    @property
    def children(self) -> list["Pattern"]:
        return [member for term in self.terms for member in term.members.values()]

    def walk(self) -> Iterator["Pattern"]:
        stack = [self]
        while stack:
            yield (pattern := stack.pop())
            stack += reversed(pattern.children)

    def always_is(self, signature: int) -> bool:
        return self._is_rule(self.contents.get(signature, 0))

    def always_has(self, signature: int) -> bool:
        """Return whether this child recurs consistently, even among others of its kind (a notice after paragraphs)."""
        return self._is_rule(self.anchors.get(signature, 0))

    def absorb(self, other: "Pattern") -> None:
        """Generalise this pattern in place to also match what `other` matches. `other` must not be used afterwards."""
        self._labels, stack = None, [(self, other)]
        while stack:
            target, source = stack.pop()
            target.count += source.count
            target.size += source.size
            for target_counts, source_counts in (target.contents, source.contents), (
                target.anchors,
                source.anchors,
            ):
                for signature, count in source_counts.items():
                    target_counts[signature] = target_counts.get(signature, 0) + count
            if source.terms:
                stack += target._generalise(source.terms)

    def forget_passing_texts(self) -> None:
        """Prune infrequent signatures so that the pattern does not grow with the number of pages aligned."""
        for node in self.walk():
            node.contents, node.anchors = (
                {
                    signature: count
                    for signature, count in counts.items()
                    if count >= _PRUNE_THRESHOLD * node.count
                }
                for counts in (node.contents, node.anchors)
            )

    def match(self, page: Element) -> Iterator[tuple[Element, "Pattern"]]:
        """Yield each node of a page with its pattern, in document order. Unmatched nodes get a pattern of their own.

        Class names and ids unknown to this pattern are first removed from `page`, as they played no part in inference.
        """
        self._labels = self._labels or {pattern.label for pattern in self.walk()}
        page.drop_names({element.label for element in page.walk()} - self._labels)
        stack = [(page, self)]
        while stack:
            node, pattern = stack.pop()
            yield node, pattern
            for child, hit in (
                zip(node.children[::-1], pattern._align(node.children)[::-1])
                if node.children
                else ()
            ):
                stack.append((child, hit[1] if hit else Pattern.of(child)))

    def __str__(self) -> str:
        if self.label == TEXT:
            return "#fixed" if self.count in self.contents.values() else "#slot"
        parts = []
        for term in self.terms:
            body = "".join(
                f"({member})?" if len(term.members) > 1 else str(member)
                for member in term.members.values()
            )
            quantifier = ("", "?", "+", "*")[
                (term.seen < self.count) + 2 * term.repeated
            ]
            parts.append(f"({body}){quantifier}" if quantifier else body)
        return f"<{self.label}>{''.join(parts)}</>"

    def _is_rule(self, count: int) -> bool:
        return count >= MIN_SUPPORT and count >= _FIXED_SHARE * self.count

    def _align(
        self, nodes: Sequence["Pattern | Element"]
    ) -> list[tuple[int, "Pattern"] | None]:
        """Return the matching term position and member for each node, or None, in near-linear time at any width.

        A node advances to the nearest term of its kind, unless that would skip the last term that can match the next
        node. Otherwise it falls back to an earlier term, which implies a repetition.
        """
        if len(nodes) == len(self.terms):
            direct_matches = [
                term.members.get(node.kind) for term, node in zip(self.terms, nodes)
            ]
            if None not in direct_matches:
                return list(enumerate(direct_matches))
        if self._places is None:
            self._places = _build_index(
                (kind, pos)
                for pos, term in enumerate(self.terms)
                for kind in term.members
            )
        candidates = [self._places.get(node.kind) for node in nodes]
        lookahead_limits = iter(
            [*(positions[-1] for positions in candidates if positions), -1][1:]
        )
        alignment, cursor, unmatched_divs = [], -1, None
        for node, positions in zip(nodes, candidates):
            if positions:
                next_idx = bisect_right(positions, cursor)
                lookahead_limit = next(lookahead_limits)
                pos = prev_pos = positions[next_idx - 1] if next_idx else None
                if next_idx < len(positions) and not (
                    prev_pos == cursor and self.terms[cursor].repeated
                ):
                    next_pos = positions[next_idx]
                    if next_pos == cursor + 1 or not (
                        prev_pos == cursor or cursor < lookahead_limit < next_pos
                    ):
                        pos = next_pos
                hit = None if pos is None else (pos, self.terms[pos].members[node.kind])
            elif node.label == DEFAULT_TAG:
                unmatched_divs = (
                    self._unclaimed_divisions(nodes)
                    if unmatched_divs is None
                    else unmatched_divs
                )
                hit = _find_closest_container(unmatched_divs, node, cursor)
            else:
                hit = None
            cursor = hit[0] if hit else cursor
            alignment.append(hit)
        return alignment

    def _unclaimed_divisions(
        self, nodes: Sequence["Pattern | Element"]
    ) -> dict[str, list]:
        """Index the anonymous divs whose kind matches none of the nodes, keyed by the labels of their children."""
        node_kinds = {node.kind for node in nodes}
        return _build_index(
            (child.label, (pos, member))
            for pos, term in enumerate(self.terms)
            for kind, member in term.members.items()
            if member.label == DEFAULT_TAG and kind not in node_kinds
            for child in member.children
        )

    def _generalise(self, other_terms: list[Term]) -> list[tuple["Pattern", "Pattern"]]:
        """Generalise the terms to also match `other_terms`, and return the (target, source) member pairs to merge."""
        if len(other_terms) == len(self.terms) and all(
            map(Term.covers, self.terms, other_terms)
        ):
            pairs = []
            for target, term in zip(self.terms, other_terms):
                target.seen += term.seen
                pairs += [
                    (target.members[kind], member)
                    for kind, member in term.members.items()
                ]
            return pairs

        source_terms, members = zip(
            *(
                (term, member)
                for term in other_terms
                for member in term.members.values()
            )
        )
        inserted, cursor, target_terms, pairs, seen_counts = (
            defaultdict(list),
            -1,
            [],
            [],
            {},
        )
        for source, member, hit in zip(source_terms, members, self._align(members)):
            if hit:
                cursor, term = hit[0], self.terms[hit[0]]
                pairs.append((hit[1], member))
            else:
                inserted[cursor].append(term := Term({member.kind: member}, seen=0))
            target_terms.append(term)
            seen_counts[term] = max(seen_counts.get(term, 0), source.seen)
        for term, count in seen_counts.items():
            term.seen += count

        terms = inserted[-1] + [
            term
            for pos, old in enumerate(self.terms)
            for term in (old, *inserted.get(pos, ()))
        ]
        path = list(
            map({term: pos for pos, term in enumerate(terms)}.get, target_terms)
        )
        repeats = [
            (curr_pos, prev_pos, True)
            for prev_pos, curr_pos in pairwise(path)
            if curr_pos <= prev_pos
        ]
        spans = _build_index(
            (source, pos) for source, pos in zip(source_terms, path) if source.repeated
        )
        repeats += [(min(span), max(span), True) for span in spans.values()]
        gaps = [
            (a + 1, b - 1, False)
            for a, b in pairwise(sorted({-1, *path, len(terms)}))
            if b - a > 1
        ]
        (self.terms, canonical), self._places = (
            _collapse_repetitions(terms, _find_repetitions(terms, repeats + gaps)),
            None,
        )
        return [
            *((canonical.get(target, target), member) for target, member in pairs),
            *((canonical[dup], dup) for dup in canonical),
        ]


def _build_index(entries: Iterator[tuple]) -> dict[object, list]:
    index = {}
    for key, value in entries:
        index.setdefault(key, []).append(value)
    return index


def _find_closest_container(
    divs_by_label: dict[str, list], node: Pattern | Element, cursor: int
) -> tuple[int, Pattern] | None:
    """Find the next div after `cursor` for each of the node's child labels, and return the one found most often."""
    label_overlap = Counter()
    for label in dict.fromkeys(child.label for child in node.children):
        candidates = divs_by_label.get(label, [])
        next_idx = bisect_right(candidates, cursor, key=lambda entry: entry[0])
        label_overlap.update(candidates[next_idx : next_idx + 1])
    return max(
        label_overlap, key=lambda entry: (label_overlap[entry], -entry[0]), default=None
    )


def _find_repetitions(
    terms: list[Term], mismatches: list[tuple[int, int, bool]]
) -> list[tuple[int, int]]:
    """Return the inclusive bounds of the repeated spans, given mismatches that are definite or possible repetitions.

    Each mismatch expands over adjacent terms that share a member kind with it. A gap that does not is merely optional.
    """
    spans = [(-1, -1)]
    for first, last, is_definite in sorted(mismatches):
        prev_end = spans[-1][1]
        if last <= prev_end:
            continue
        low, high = max(first, prev_end), last
        kinds = {kind for term in terms[low : high + 1] for kind in term.members}
        while low > max(prev_end, 0) and not kinds.isdisjoint(terms[low - 1].members):
            low -= 1
        while high + 1 < len(terms) and not kinds.isdisjoint(terms[high + 1].members):
            high += 1
        if is_definite or (low, high) != (max(first, prev_end), last):
            spans.append((spans.pop()[0] if low == prev_end else low, high))
    return spans[1:]


def _collapse_repetitions(
    terms: list[Term], spans: list[tuple[int, int]]
) -> tuple[list[Term], dict[Pattern, Pattern]]:
    """Collapse each span into a repeated group. Return the new terms and a map from duplicate to canonical members."""
    collapsed, canonical, cursor = [], {}, 0
    for first, last in spans:
        group = Term(
            {}, max(term.seen for term in terms[first : last + 1]), repeated=True
        )
        for kind, member in (
            entry for term in terms[first : last + 1] for entry in term.members.items()
        ):
            if group.members.setdefault(kind, member) is not member:
                canonical[member] = group.members[kind]
        collapsed += [*terms[cursor:first], group]
        cursor = last + 1
    return collapsed + terms[cursor:], canonical
