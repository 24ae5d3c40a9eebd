"""Parse HTML, including malformed markup, into a well-nested tree of block elements and text nodes."""

import json
import re
from collections import Counter
from collections.abc import Iterator
from enum import IntEnum
from html import unescape
from zlib import crc32

TEXT = "#text"
DEFAULT_TAG = "div"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | {"p", "pre"}

# Block-level tags. All others, including unknown tags, are treated as inline.
_BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form head header hgroup legend li main menu nav ol search section summary table tbody td tfoot th thead tr "
    "ul".split()
)
# Tags that have no content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps each tag with an optional end tag to the open elements that its start tag implicitly closes.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, and words in class names, ids and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer head header menu nav select".split()
)
_STRONG_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts comment comments hidden sponsored".split()
)
_WEAK_BOILERPLATE_WORDS = frozenset(
    "advertising banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies discussion footer form "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo recommended related "
    "replies reply responses share sharing sidebar signup social sponsor subscribe toolbar widget".split()
)
# Class names such as "has-sidebar" or "tag-social" describe the content rather than name a part of the page.
_DESCRIPTIVE_PREFIXES = (
    "has-",
    "with-",
    "no-",
    "tag-",
    "category-",
    "article-header",
    "entry-header",
    "post-header",
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN_RE = re.compile(
    rf"""(?P<text>(?:[^<]++|<(?![a-z/!?]))++)
    | <(?P<opaque>script|style|title|textarea|noscript|template|iframe|svg)(?=[\s/>]){_ATTRIBUTES_PATTERN}
        (?:(?<=/)>|.*?(?:</(?P=opaque)\s*>|\Z))
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?
    | <!--.*?(?:-->|\Z)
    | <[^>]*+>?""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HINT_ATTRIBUTE_RE = re.compile(r"\b(?:class|id|role|hidden|style)\b", re.IGNORECASE)
_SEPARATOR_RE = re.compile("[-_.#]")


class BoilerplateHint(IntEnum):
    """How strongly the markup indicates boilerplate. A weak (`VAGUE`) hint may also match a section or the whole page."""

    NONE = 0
    VAGUE = 1
    PLAIN = 2
    CERTAIN = 3


class Element:
    """A block element or a text node.

    `name` combines the tag, classes and id, with page-specific digits removed, and `label` is the part of it used for
    alignment. `chars` is the text length, `size` is the length outside links, and `signature` is a hash of the text.
    """

    __slots__ = (
        "tag",
        "name",
        "label",
        "mark",
        "children",
        "text",
        "chars",
        "size",
        "signature",
    )

    def __init__(
        self, tag: str, name: str, hint: BoilerplateHint = BoilerplateHint.NONE
    ):
        self.tag = tag
        self.name = name
        self.label = name
        self.mark = hint
        self.text = ""
        self.chars = 0
        self.size = 0
        self.signature = 0
        self.children: list[Element] = []

    @classmethod
    def from_outline(cls, outline: str) -> "Element":
        stack = []
        for tag, name, num_children, size, signature in reversed(json.loads(outline)):
            element = cls(tag, name)
            element.size, element.signature = size, signature
            element.children = [stack.pop() for _ in range(num_children)]
            stack.append(element)
        return stack.pop()

    def outline(self) -> str:
        """Serialise the subtree to JSON with only the fields needed for alignment, omitting the text."""
        nodes = [
            (node.tag, node.name, len(node.children), node.size, node.signature)
            for node in self.walk()
        ]
        return json.dumps(nodes, separators=(",", ":"))

    @property
    def kind(self) -> str:
        """The key that elements must share to align directly. For a bare div or td, it includes the first child's label."""
        is_anonymous = self.children and self.label in (DEFAULT_TAG, "td")
        return f"{self.label}>{self.children[0].label}" if is_anonymous else self.label

    def drop_names(self, labels: set[str]) -> None:
        """Reset the given labels throughout the subtree, so that those elements are aligned by tag only."""
        for node in self.walk() if labels else ():
            if node.label in labels:
                node.label = node.tag

    def walk(self) -> Iterator["Element"]:
        stack = [self]
        while stack:
            yield (element := stack.pop())
            stack += reversed(element.children)


def parse(html: str) -> Element:
    """Parse a page into a tree of block elements, flattening inline markup into text.

    Scripts, styles and comments are dropped, as is the content of semantic boilerplate tags, except for headers,
    which may contain a headline. The tree can be arbitrarily deep, for example after thousands of unclosed tags, so
    callers must not traverse it recursively.
    """
    builder = _TreeBuilder()
    for text, _, closing, tag, attributes in map(
        re.Match.groups, _TOKEN_RE.finditer(html)
    ):
        if text:
            builder.add_text(text)
        elif closing:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    return builder.finish()


class _TreeBuilder:
    def __init__(self):
        self._open = [Element("body", "body")]
        self._open_tags = Counter()
        self._open_furniture = []
        self._parts = []
        self._link_chars = 0
        self._in_link = False
        # Tag and nesting depth of the inline boilerplate being skipped, such as an advert within a sentence.
        self._muting_tag, self._muted = None, 0

    def finish(self) -> Element:
        self._end_text()
        while len(self._open) > 1:
            self._close_innermost()
        return self._close_innermost()

    def add_text(self, text: str) -> None:
        if self._muted or (not self._parts and text.isspace()):
            return
        if "&" in text:
            # Numeric character references this long are invalid, and can exceed Python's integer parsing limit.
            text = unescape(re.sub(r"&#[0-9]{99,};?", "�", text))
        self._parts.append(text)
        self._link_chars += len(text) * self._in_link

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._open_block(Element(tag, *_describe(tag, attributes)))
        elif tag == "br":
            self.add_text(" ")
        elif tag == "hr":
            self._end_text()
        elif tag == "body":
            self.close("head")
        elif self._muted:
            self._muted += tag == self._muting_tag
        elif tag not in _VOID_TAGS and tag != "html":
            self._open_inline(tag, attributes)

    def close(self, tag: str) -> None:
        self._in_link &= tag != "a" and tag not in _BLOCK_TAGS
        if self._muted and tag == self._muting_tag:
            self._muted -= 1
        elif self._open_tags[tag]:
            self._end_text()
            while self._close_innermost().tag != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._end_text()

    def _end_text(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            node = Element(TEXT, TEXT)
            node.text, node.chars, node.size = (
                text,
                len(text),
                max(len(text) - self._link_chars, 0),
            )
            node.signature = crc32(text.encode())
            self._open[-1].children.append(node)
        self._parts, self._link_chars, self._muted = [], 0, 0

    def _open_inline(self, tag: str, attributes: str) -> None:
        """Skip inline boilerplate without splitting the text. In <pre>, classes like "comment" are syntax highlighting."""
        name, hint = (
            (tag, BoilerplateHint.NONE)
            if self._open_tags["pre"]
            else _describe(tag, attributes)
        )
        is_inline = self._parts or self._open[-1].tag in PARAGRAPH_TAGS
        if tag == "a" and hint < BoilerplateHint.PLAIN:
            self._in_link = "href" in attributes.lower()
        elif hint and is_inline:
            self._muting_tag, self._muted = tag, int(not attributes.endswith("/"))
        elif hint:
            self._open_block(Element(tag, name, hint))

    def _open_block(self, element: Element) -> None:
        self._end_text()
        tags_to_close = _IMPLICITLY_CLOSED_TAGS.get(element.tag, ("head",))
        while (
            self._open[-1].tag in PARAGRAPH_TAGS or self._open[-1].tag in tags_to_close
        ):
            self._close_innermost()
        if self._open_furniture:
            self._clear_false_marks(element.tag)
        self._open[-1].children.append(element)
        self._open.append(element)
        self._open_tags[element.tag] += 1
        if element.mark:
            self._open_furniture.append(element)

    def _close_innermost(self) -> Element:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.mark:
            self._open_furniture.pop()
            if element.mark == BoilerplateHint.CERTAIN and element.tag != "header":
                element.children = []
        for child in element.children:
            element.chars += child.chars
            element.size += child.size
            element.signature = (
                element.signature * 1_000_003 + child.signature
            ) & 0xFFFFFFFF
        return element

    def _clear_false_marks(self, tag: str) -> None:
        """Clear hints on ancestors of <main> or an article's h1, and on a heading's <header> within the content."""
        in_article = self._open_tags["article"] and not self._open_tags["aside"]
        if tag == "main" or (tag == "h1" and in_article):
            while self._open_furniture:
                self._open_furniture.pop().mark = BoilerplateHint.NONE
        elif tag in HEADING_TAGS and self._open_furniture[-1].tag == "header":
            if in_article or self._open_tags["main"] or self._open_tags["section"]:
                self._open_furniture.pop().mark = BoilerplateHint.NONE


def _describe(tag: str, attributes: str) -> tuple[str, BoilerplateHint]:
    """Return an element's normalised name and its boilerplate hint."""
    classes, id_suffix = [], ""
    for key, value in (
        _ATTRIBUTE_RE.findall(attributes.lower())
        if _HINT_ATTRIBUTE_RE.search(attributes)
        else ()
    ):
        # Ignore paragraph and heading ids: they are anchors generated from the text and do not describe the layout.
        if key in ("class", "role") or (key == "id" and tag not in PARAGRAPH_TAGS):
            words = [
                word
                for word in re.sub(r"""["'0-9]""", "", value).split()
                if not word.startswith(_DESCRIPTIVE_PREFIXES)
            ]
            if key == "id":
                id_suffix = "".join(f"#{word}" for word in words)
            else:
                classes += words
        elif key == "hidden" or (
            key == "style" and "display:none" in value.replace(" ", "")
        ):
            classes.append("hidden")
    name = ".".join([tag, *sorted(classes)]) + id_suffix
    if tag in _BOILERPLATE_TAGS:
        return name, BoilerplateHint.CERTAIN
    words = _SEPARATOR_RE.split(name)
    if not _STRONG_BOILERPLATE_WORDS.isdisjoint(words):
        return name, BoilerplateHint.PLAIN
    return name, (
        BoilerplateHint.NONE
        if _WEAK_BOILERPLATE_WORDS.isdisjoint(words)
        else BoilerplateHint.VAGUE
    )
