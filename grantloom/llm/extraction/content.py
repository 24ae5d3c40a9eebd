"""Extract a page's article using its host's wrapper.

The wrapper identifies template text, which is identical at the same position across pages, and the container that
usually holds the most non-template text. Boilerplate hints in the markup also apply, except on that container's
ancestors and on sections with the same structure as the article's other sections.
"""

from collections import Counter
from collections.abc import Iterable, Reversible
from dataclasses import dataclass

from grantloom.llm.extraction.markup import (
    HEADING_TAGS,
    DEFAULT_TAG,
    PARAGRAPH_TAGS,
    TEXT,
    Element,
    BoilerplateHint,
)
from grantloom.llm.extraction.wrappers import MIN_SUPPORT, Pattern

# Block tags that structure prose, as opposed to layout containers.
_PROSE_TAGS = PARAGRAPH_TAGS | {
    TEXT,
    *"blockquote caption dd dl dt figcaption figure li ol ul".split(),
}
_PROSE_TAGS |= {*"table tbody td tfoot th thead tr".split()}
# Tags that locate the article, in priority order.
_SECTION_TAGS = ("article", "main", "body")
# A list is treated as a menu if its fraction of non-link text is below this threshold.
_MENU_TEXT_SHARE = 0.2
# An element is minor relative to another below this text ratio. Also the score multiplier per boilerplate hint.
_MINOR_SHARE = 0.25


@dataclass(eq=False)
class _Block:
    """A text node in `parent`, kept or dropped with its `unit`: the paragraph, list or table in its `container`.

    `parts` maps each enclosing tag in `_SECTION_TAGS` to its element, or to None if several are nested.
    """

    text: str
    parent: Element
    unit: Element
    container: Element
    parts: dict[str, Element | None]
    is_fixed: bool

    @property
    def is_heading(self) -> bool:
        return self.parent.tag in HEADING_TAGS

    @property
    def is_template(self) -> bool:
        is_menu = (
            self.unit.tag not in PARAGRAPH_TAGS
            and self.unit.size < _MENU_TEXT_SHARE * self.unit.chars
        )
        return self.is_fixed or is_menu


def extract_main_text(page: Element, wrapper: Pattern) -> str:
    """Return the article's blocks from the headline on, joined by blank lines. Ties go to the first container."""
    return "\n\n".join(block.text for block in _MatchedPage(page, wrapper).article())


class _MatchedPage:
    """A page that has been matched with a wrapper."""

    def __init__(self, page: Element, wrapper: Pattern):
        self._wrapper = wrapper
        self._patterns = dict(wrapper.match(page))
        self._parents = {
            child: element for element in self._patterns for child in element.children
        }
        self._units = _units(self._patterns)
        self._blocks = self._read_blocks(page)

    def article(self) -> list[_Block]:
        hint_counts = self._visible(self._vouched_for())
        blocks = [block for block in self._blocks if block.parent in hint_counts]
        tags = {element.tag for element in hint_counts}
        for section_tag in _SECTION_TAGS:
            candidates = [block for block in blocks if block.parts.get(section_tag)]
            if section_tag in tags and not self._are_teasers(
                candidates, blocks, hint_counts
            ):
                break
        if not candidates:
            return []
        _preserve_duplicated_article(candidates)
        body_block = self._heaviest(candidates, hint_counts)
        sections = (
            [body_block.parts[section_tag]]
            if section_tag == "article"
            else self._like_siblings(body_block.container)
        )
        section_elements = {
            element for section in sections for element in section.walk()
        }

        exempt = self._ancestors([body_block.container]) | self._further_sections(
            section_elements
        )
        visible = self._visible(exempt)
        blocks = [block for block in self._blocks if block.parent in visible]
        body_indices = [
            i
            for i, block in enumerate(blocks)
            if block.parent in section_elements and block.parts.get(section_tag)
        ]
        headline_indices = _find_headline(blocks, body_indices)
        indices = (
            {*headline_indices, *body_indices}
            if section_tag == "article"
            else range(min([*headline_indices, body_indices[0]]), body_indices[-1] + 1)
        )
        selected = {blocks[i] for i in indices}
        if not blocks[min(indices)].is_heading:
            selected.update(self._headlines_in_headers(body_block))
        return self._without_template(selected)

    def _read_blocks(self, page: Element) -> list[_Block]:
        blocks = []
        stack = [
            (child, None, page, {"body": page}, False)
            for child in reversed(page.children)
        ]
        while stack:
            element, unit, container, sections, is_fixed = stack.pop()
            parent = self._parents[element]
            signature = element.signature
            if not unit:
                is_fixed |= self._patterns[element].always_is(
                    signature
                ) or self._patterns[parent].always_has(signature)
                unit, container = (
                    (element, container) if element in self._units else (None, element)
                )
            if element.tag == TEXT:
                blocks.append(
                    _Block(element.text, parent, unit, container, sections, is_fixed)
                )
            elif element.tag in _SECTION_TAGS:
                sections = sections | {
                    element.tag: None if element.tag in sections else element
                }
            stack += [
                (child, unit, container, sections, is_fixed)
                for child in reversed(element.children)
            ]
        return blocks

    def _visible(self, exempt: set[Element]) -> dict[Element, int]:
        """Map each element outside non-`exempt` boilerplate to the number of hints on it and its ancestors."""
        hint_counts = {}
        for element in self._patterns:
            parent = self._parents.get(element)
            if (not parent or parent in hint_counts) and (
                not element.mark or element in exempt
            ):
                hint_counts[element] = hint_counts.get(parent, 0) + bool(element.mark)
        return hint_counts

    def _ancestors(self, elements: Iterable[Element]) -> set[Element]:
        ancestors = set()
        for element in elements:
            while element and element not in ancestors:
                ancestors.add(element)
                element = self._parents.get(element)
        return ancestors

    def _vouched_for(self) -> set[Element]:
        """Return hinted elements that may still be content, as they hold the headline or else most of the host's text."""
        ambiguous = {
            element
            for element in self._patterns
            if BoilerplateHint.NONE < element.mark < BoilerplateHint.CERTAIN
        }
        reachable = self._visible(ambiguous)
        blocks = [block for block in self._blocks if block.parent in reachable]
        content_blocks = [block for block in blocks if not block.is_template] or blocks
        top_heading_tag = min(
            (block.parent.tag for block in content_blocks if block.is_heading),
            default=None,
        )
        if top_heading_tag != "h1":
            ambiguous = {
                element
                for element in ambiguous
                if element.mark == BoilerplateHint.VAGUE
            }
        exempt = ambiguous & self._ancestors(
            block.parent
            for block in content_blocks
            if block.parent.tag == top_heading_tag
        )
        visible = self._visible(exempt)
        if top_heading_tag and any(
            block.parent in visible and not block.is_heading for block in content_blocks
        ):
            return exempt
        has_min_support = self._wrapper.count >= MIN_SUPPORT
        text_heavy = (
            element
            for element in ambiguous
            if 2 * self._patterns[element].size > self._wrapper.size
        )
        return exempt | {
            element
            for element in text_heavy
            if has_min_support or element.tag == "form"
        }

    def _heaviest(
        self, blocks: list[_Block], hint_counts: dict[Element, int]
    ) -> _Block:
        """Return a block from the container that directly holds the most non-template prose, averaged across pages.

        Averaging ranks a short article above a long comment thread. Ties are broken by this page's text size.
        """
        avg_sizes = Counter()
        page_sizes = Counter()
        seen = set()
        for unit, block in {block.unit: block for block in blocks}.items():
            container = block.container
            pattern = self._patterns[unit]
            page_sizes[container] += unit.size * (not block.is_template)
            if not block.is_heading:
                avg_sizes[container] += (
                    pattern.size
                    / self._patterns[container].count
                    * ((container, pattern) not in seen)
                )
                avg_sizes[container] -= unit.size * block.is_fixed
                seen.add((container, pattern))
        best = max(
            page_sizes,
            key=lambda element: (
                page_sizes[element] > 0,
                avg_sizes[element] * _MINOR_SHARE ** hint_counts[element],
                page_sizes[element],
            ),
        )
        return next(block for block in blocks if block.container is best)

    def _are_teasers(
        self,
        candidates: list[_Block],
        blocks: list[_Block],
        hint_counts: dict[Element, int],
    ) -> bool:
        """Return whether both the headline and the top-scoring text lie outside the candidate article blocks."""
        headlines = {
            block for block in blocks if block.parent.tag == "h1" and not block.is_fixed
        }
        return (
            bool(headlines)
            and headlines.isdisjoint(candidates)
            and self._heaviest(blocks, hint_counts) not in candidates
        )

    def _like_siblings(self, container: Element) -> list[Element]:
        """Return the container and the siblings that continue its content.

        A div without a class or id qualifies if it matches the same wrapper pattern, or if it is of the same kind
        and either shares the container's heading or is not known to hold little text.
        """
        siblings = (
            self._parents[container].children
            if container in self._parents
            else [container]
        )
        main_pattern = self._patterns[container]
        structure = self._build(container)
        has_shared_heading = siblings[0].tag in HEADING_TAGS

        def is_continuation(sibling: Element) -> bool:
            if sibling.name != container.name or sibling.name != DEFAULT_TAG:
                return sibling.name == container.name or (
                    structure is not None and self._build(sibling) == structure
                )
            pattern = self._patterns[sibling]
            is_minor = (
                pattern.count >= MIN_SUPPORT
                and pattern.size / pattern.count
                < _MINOR_SHARE * main_pattern.size / main_pattern.count
            )
            return pattern is main_pattern or (
                sibling.kind == container.kind and (has_shared_heading or not is_minor)
            )

        return list(filter(is_continuation, siblings))

    def _build(self, element: Element) -> tuple[str, str] | None:
        """Return a structural key, ignoring the element's id, for prose that starts with a heading; otherwise None."""
        if (
            element.children
            and element.children[0].tag in HEADING_TAGS
            and self._units.issuperset(element.children)
        ):
            return (
                "section"
                if element.tag == "section"
                else element.name.partition("#")[0]
            ), element.children[0].name
        return None

    def _further_sections(self, elements: set[Element]) -> set[Element]:
        """Return weakly hinted prose that is structured like an unhinted sibling, or is a section with a title as id."""
        structures = {
            element: (self._parents.get(element), structure)
            for element in elements
            if (structure := self._build(element))
        }
        unhinted_structures = {
            structure for element, structure in structures.items() if not element.mark
        }

        def is_section(element: Element) -> bool:
            is_titled_prose = element.name.startswith(
                "section#"
            ) and self._units.issuperset(element.children)
            return is_titled_prose or structures.get(element) in unhinted_structures

        return {
            element
            for element in elements
            if element.mark == BoilerplateHint.VAGUE and is_section(element)
        }

    def _headlines_in_headers(self, body_block: _Block) -> list[_Block]:
        """Return headlines in a header inside or beside the body's container, if they vary across the host's pages."""
        header_parents = {
            body_block.container,
            self._parents.get(body_block.container),
        } & self._parents.keys()
        return [
            block
            for block in self._blocks[: self._blocks.index(body_block)]
            if block.parent.tag in ("h1", "h2")
            and self._parents.get(block.container) in header_parents
            if "header" in block.container.name and not block.is_fixed
            if self._patterns[block.parent].count >= MIN_SUPPORT
        ]

    def _without_template(self, selected: set[_Block]) -> list[_Block]:
        """Drop template blocks. A template heading is kept if the next block is kept, unless it is the site name."""
        retained, next_block = [], None
        for block in reversed(self._blocks):
            introduces_content = (
                block.is_heading
                and next_block is not None
                and next_block.parent.tag != "h1"
            )
            is_site_name = block.parent.tag == "h1" and block.parts.keys() == {"body"}
            if block in selected and (
                (introduces_content and not is_site_name) or not block.is_template
            ):
                retained.append(next_block := block)
            else:
                next_block = None
        return retained[::-1]


def _find_headline(blocks: list[_Block], body_indices: list[int]) -> list[int]:
    """Return the index of the last non-template h1 up to the article's end, or of such a heading just before its text."""
    heading_indices = [
        i
        for i, block in enumerate(blocks[: body_indices[-1] + 1])
        if block.is_heading and not block.is_fixed
    ]
    adjacent_indices = [
        i
        for i in heading_indices
        if i + 1 == body_indices[0] and not blocks[body_indices[0]].is_heading
    ]
    return [i for i in heading_indices if blocks[i].parent.tag == "h1"][
        -1:
    ] or adjacent_indices


def _units(ordered_elements: Reversible[Element]) -> set[Element]:
    """Return the prose elements, given page order. A list or table with headlines or nested containers is layout."""
    flat_elements = set()
    for element in reversed(ordered_elements):
        child_blocks = (child for child in element.children if child.tag != TEXT)
        if all(
            element.tag in _PROSE_TAGS
            and child in flat_elements
            and child.tag not in ("h1", "h2")
            for child in child_blocks
        ):
            flat_elements.add(element)
    return {element for element in flat_elements if element.tag in _PROSE_TAGS}


def _preserve_duplicated_article(blocks: list[_Block]) -> None:
    """Clear `is_fixed` if the host's pages duplicate one article: all text, or the headline and most text, is template."""
    content_chars = sum(len(block.text) for block in blocks if not block.is_template)
    headline_fixed_flags = {
        block.is_fixed
        for block in blocks
        if block.parent.tag == "h1" and block.parts.get("article")
    }
    if not content_chars or (
        headline_fixed_flags == {True}
        and content_chars < sum(len(block.text) for block in blocks if block.is_fixed)
    ):
        for block in blocks:
            block.is_fixed = False
