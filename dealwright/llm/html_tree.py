"""A lenient HTML parser. Builds a tree of container and text nodes, stored as a flat list to support any depth."""

import html
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from itertools import accumulate

import xxhash

from dealwright.llm.tree_matching import Shape

TEXT_NODE = "#text"
HEADLINE = "h1"

# Suspected boilerplate is a page wrapper if it holds at least _WRAPPER_SHARE of the page's prose and at least
# _WRAPPER_EXCESS times the prose outside boilerplate.
_WRAPPER_SHARE = 0.8
_WRAPPER_EXCESS = 20

# HTML tags grouped by how the parser handles them. All other tags are treated as inline.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_INLINE_BOILERPLATE_TAGS = frozenset(
    "button noscript object select svg template".split()
)
_CONTAINER_TAGS = _BOILERPLATE_TAGS | {
    "article",
    "div",
    HEADLINE,
    "main",
    "ol",
    "section",
    "table",
    "ul",
}
_PARAGRAPH_TAGS = frozenset(
    "address blockquote body br caption center dd details dl dt fieldset figcaption figure h2 h3 h4 h5 h6 hgroup hr "
    "legend li p pre summary td th tr".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _PARAGRAPH_TAGS
_PHRASING_TAGS = frozenset(
    "a abbr b cite em font i ins label mark small span strong sub sup time u".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.I)
    for tag in ("iframe", "script", "style", "textarea", "title")
}

# Keywords in class, id and role names. Strong keywords indicate boilerplate alongside any other token. The rest do so
# only if the name has no unrelated token (as "market-share" does). Qualifiers describe only position or type.
_STRONG_BOILERPLATE_KEYWORDS = frozenset(
    "advert adverts breadcrumb breadcrumbs footer masthead nav navbar pagination sidebar".split()
)
_BOILERPLATE_KEYWORDS = _STRONG_BOILERPLATE_KEYWORDS | frozenset(
    "ad ads advertisement advertising banner comment comments complementary consent contentinfo cookie cookies menu "
    "modal navigation newsletter notice popup promo related replies share sharing social sponsor sponsored subscribe "
    "widget".split()
)
_QUALIFIERS = frozenset(
    "area article articles bar block body bottom box button buttons container content form global header icons inline "
    "inner item items js left link links list main mobile page panel post posts primary reader right secondary section "
    "side signup site slot stories sub text thread top unit user wrap wrapper".split()
)
_STATE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_TAG_PATTERN = (
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
)
_COMMENT_PATTERN = r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*>?"
_MARKUP_PATTERN = re.compile(f"{_TAG_PATTERN}|{_COMMENT_PATTERN}", re.S)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HINT_ATTRIBUTE_PATTERN = re.compile(r"(?:class|id|role|style)\s*=|hidden", re.I)

# Truncates decimal character references. Eight digits already exceed the Unicode range, and Python raises an error
# when converting thousands of digits to an int.
_DECIMAL_REFERENCE_PATTERN = re.compile("(?<=&#)0*([0-9]{1,8})[0-9]*")


class BoilerplateStatus(IntEnum):
    """Whether an element is boilerplate, such as a menu or advert. A ``SEEMS`` element may be a page wrapper."""

    NO = 0
    SEEMS = 1
    YES = 2


@dataclass(slots=True, eq=False)
class Node:
    """A container, or a text node holding consecutive paragraphs. ``size`` counts the node and its descendants."""

    tag: str
    label: str
    furniture: BoilerplateStatus = BoilerplateStatus.NO
    size: int = 1
    blocks: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0

    @property
    def prose_chars(self) -> int:
        """The number of non-link characters in a text node."""
        return max(0, self.chars - self.link_chars)


def parse(markup: str) -> list[Node]:
    """Parse any string into nodes in document order.

    Unclosed elements end with their parent, and unmatched end tags are ignored.
    """
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP_PATTERN.search(markup, position):
        if match.start() > position:
            builder.text(markup[position : match.start()])
        position = match.end()
        closing, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            builder.end(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            position = _RAW_TEXT_END_PATTERNS[tag].search(markup, position).end()
        else:
            builder.start(tag, attributes)
    builder.text(markup[position:])
    return builder.finish()


def get_tree_shape(nodes: list[Node]) -> Shape:
    """Return the tree structure as ``(label, size)`` pairs, without the text."""
    return tuple((node.label, node.size) for node in nodes)


def paths(shape: Shape) -> list[int]:
    """Return a hash of each node's label path from the root."""
    hashes, ancestors = [], [(len(shape), 0)]
    for index, (label, size) in enumerate(shape):
        while ancestors[-1][0] <= index:
            ancestors.pop()
        hashes.append(xxhash.xxh3_64_intdigest(label.encode(), ancestors[-1][1]))
        ancestors.append((index + size, hashes[-1]))
    return hashes


def subtree_sums(nodes: list[Node], metric: Callable[[Node], int]) -> list[int]:
    """Sum ``metric`` over each node and its descendants."""
    prefix_sums = list(accumulate(map(metric, nodes), initial=0))
    return [
        prefix_sums[index + node.size] - prefix_sums[index]
        for index, node in enumerate(nodes)
    ]


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, BoilerplateStatus]:
    """Return an element's label, with page-specific digits stripped, and the boilerplate status its markup implies."""
    values = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = " ".join(
        values.get(attribute, "") for attribute in ("class", "id", "role")
    ).split()
    label = f"{tag}.{re.sub('[0-9]', '', names[0])}" if names else tag
    if tag == "body":
        return label, BoilerplateStatus.NO
    if (
        "hidden" in values
        or "display:none" in values.get("style", "").replace(" ", "")
        or tag in _BOILERPLATE_TAGS - {"form"}
    ):
        return label, BoilerplateStatus.YES
    token_sets = [
        set(re.findall("[a-z]+", name))
        for name in names
        if not name.startswith(_STATE_PREFIXES)
    ]
    if any(
        tokens & _STRONG_BOILERPLATE_KEYWORDS
        or set() < tokens - _QUALIFIERS <= _BOILERPLATE_KEYWORDS
        for tokens in token_sets
    ):
        return label, (
            BoilerplateStatus.YES
            if all(tokens <= _BOILERPLATE_KEYWORDS for tokens in token_sets)
            else BoilerplateStatus.SEEMS
        )
    return label, BoilerplateStatus.SEEMS if tag == "form" else BoilerplateStatus.NO


class _TreeBuilder:
    def __init__(self) -> None:
        self._nodes = [Node("html", "html")]
        self._open, self._open_tags = [0], Counter()
        self._slot: Node | None = None
        self._pending: list[str] = []
        self._link_chars = 0
        self._in_link = self._in_code = self._in_paragraph = False
        # Inline boilerplate is skipped without ending the enclosing block. Track its tag and the tags open inside it.
        self._muted_by, self._muted_tags = "", Counter()

    def text(self, raw: str) -> None:
        if not self._muted_by:
            self._pending.append(
                html.unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"\1", raw))
                if "&" in raw
                else raw
            )
            if self._in_link:
                self._link_chars += len(self._pending[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        # A new block implicitly closes the current paragraph and any unclosed spans inside it.
        ends_paragraph = self._in_paragraph and tag in _BLOCK_TAGS and tag != "br"
        if self._muted_by in _INLINE_BOILERPLATE_TAGS or (
            self._muted_by and not ends_paragraph
        ):
            self._muted_tags[tag] += not attributes.endswith("/")
        elif tag in _BLOCK_TAGS:
            self._start_block(tag, attributes)
        elif (
            tag not in _VOID_TAGS
            and self._is_inline_furniture(tag, attributes)
            and not attributes.endswith("/")
        ):
            self._muted_by, self._muted_tags = tag, Counter([tag])
        else:
            self._in_link |= tag == "a"
            self._in_code |= tag == "code"

    def end(self, tag: str) -> None:
        if self._muted_by and self._muted_tags[tag]:
            self._muted_tags[tag] -= 1
            self._muted_by = self._muted_by if self._muted_tags[self._muted_by] else ""
            return
        self._in_link &= tag != "a"
        self._in_code &= tag not in ("code", "pre")
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._in_paragraph = False
            if self._open_tags[tag]:
                self._in_link = self._in_code = False
                while self._close() != tag:
                    pass

    def finish(self) -> list[Node]:
        self._end_block()
        while self._open:
            self._close()
        _propagate_boilerplate(self._nodes)
        return self._nodes

    def _is_inline_furniture(self, tag: str, attributes: str) -> bool:
        """Check whether an inline element is boilerplate.

        Attributes are ignored inside code, where syntax highlighter classes such as "comment" mark real content.
        """
        if tag in _INLINE_BOILERPLATE_TAGS:
            return True
        has_hint = (
            tag in _PHRASING_TAGS
            and not self._in_code
            and _HINT_ATTRIBUTE_PATTERN.search(attributes)
        )
        return bool(has_hint and _classify_element(tag, attributes)[1])

    def _start_block(self, tag: str, attributes: str) -> None:
        self._end_block()
        if tag in _VOID_TAGS:
            return
        self._in_paragraph, self._in_code = tag == "p", self._in_code or tag == "pre"
        innermost_tag = self._nodes[self._open[-1]].tag
        if innermost_tag in ("p", HEADLINE) or (
            tag in _PARAGRAPH_TAGS and innermost_tag == tag
        ):
            self._close()
        label, boilerplate_status = _classify_element(tag, attributes)
        if tag in _CONTAINER_TAGS or tag == "td" or boilerplate_status:
            self._open.append(len(self._nodes))
            self._open_tags[tag] += 1
            self._nodes.append(Node(tag, label, boilerplate_status))
            self._slot = None

    def _close(self) -> str:
        index = self._open.pop()
        node = self._nodes[index]
        node.size, self._slot = len(self._nodes) - index, None
        self._open_tags[node.tag] -= 1
        return node.tag

    def _end_block(self) -> None:
        if self._pending and (block := " ".join("".join(self._pending).split())):
            if not self._slot:
                self._slot = Node(TEXT_NODE, TEXT_NODE)
                self._nodes.append(self._slot)
            self._slot.blocks.append(block)
            self._slot.chars += len(block)
            self._slot.link_chars += self._link_chars
        self._pending.clear()
        self._link_chars, self._muted_by = 0, ""


def _propagate_boilerplate(nodes: list[Node]) -> None:
    """Propagate boilerplate status to descendants, except from article headers and page wrappers."""
    main_counts, article_counts, headline_counts = (
        subtree_sums(nodes, lambda node: node.tag == tag)
        for tag in ("main", "article", HEADLINE)
    )

    def has_main_content(index: int) -> bool:
        tag = nodes[index].tag
        if tag == "header":
            return index < article_end and headline_counts[index]
        if main_counts[index] or (
            headline_counts[index] and (tag == "form" or article_counts[index])
        ):
            return True
        has_content_elsewhere = (
            main_counts[0] or article_counts[0] > article_counts[index]
        )
        return (
            nodes[index].furniture is BoilerplateStatus.SEEMS
            and not has_content_elsewhere
            and index in wrappers
        )

    wrappers = (
        _find_page_wrappers(nodes)
        if any(node.furniture is BoilerplateStatus.SEEMS for node in nodes)
        else ()
    )
    boilerplate_end = article_end = 0
    for index, node in enumerate(nodes):
        if index >= boilerplate_end and node.furniture and not has_main_content(index):
            boilerplate_end = index + node.size
        node.furniture = (
            BoilerplateStatus.YES if index < boilerplate_end else BoilerplateStatus.NO
        )
        if node.tag in ("article", "main"):
            article_end = max(article_end, index + node.size)


def _find_page_wrappers(nodes: list[Node]) -> set[int]:
    non_boilerplate_chars = boilerplate_end = 0
    for index, node in enumerate(nodes):
        boilerplate_end = max(
            boilerplate_end, index + node.size if node.furniture else 0
        )
        non_boilerplate_chars += node.prose_chars if index >= boilerplate_end else 0
    subtree_prose_chars = subtree_sums(nodes, lambda node: node.prose_chars)
    min_chars = max(
        _WRAPPER_SHARE * subtree_prose_chars[0], _WRAPPER_EXCESS * non_boilerplate_chars
    )
    return {
        index for index, chars in enumerate(subtree_prose_chars) if chars >= min_chars
    }
