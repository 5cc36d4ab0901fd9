"""Parse an HTML page into containers and their text blocks, removing boilerplate."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import xxhash

# Matches comments, raw text elements, tags and declarations, any of which may be truncated.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>script|style|title|textarea|iframe)(?=[\s/>])(?:[^>]*/>|.*?(?:</(?P=raw)\s*>|\Z))
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
      (?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_SELF_CLOSING_PATTERN = re.compile(r"""(?:^|[\s"'])/$""")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")

# HTML elements grouped by their role in extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset("html head body".split())
_CONTAINER_TAGS = frozenset("article center div main section table td".split())
_CONTENT_TAGS = frozenset("article main".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_IGNORED_TAGS = frozenset(
    "audio button canvas noscript object select svg template video".split()
)
_PARAGRAPH_TAGS = frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure hr li ol p pre summary"
    " th tr ul".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _HEADING_TAGS | _BOILERPLATE_TAGS | _PARAGRAPH_TAGS

# Elements that are implicitly closed by the next start tag of the same name.
_OPTIONAL_END_TAGS = frozenset("dd dt li p td th tr".split())

# Keywords in class, id and role attributes that indicate boilerplate or content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies footer header masthead menu modal"
    " nav navbar navigation newsletter notice pagination popup promo related replies share sidebar"
    " social sponsor sponsored subscribe toolbar widget".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())

# Classes with these prefixes describe a state or a topic, as in "has-sidebar" or "tag-social".
_MODIFIER_CLASS_PREFIXES = ("category-", "has-", "is-", "no-", "tag-", "with-")

# Fraction of a container's score propagated to its parent, and the multiplier for marked content.
_SCORE_PROPAGATION_FACTOR = 0.7
_CONTENT_BONUS = 1.5


@dataclass(slots=True)
class Container:
    """A candidate main-content element, spanning the page's text blocks ``first:stop``."""

    step: str
    path_hash: int
    parent: Container | None
    is_content: bool
    first: int
    stop: int | None = None
    weight: float = 0.0
    prose: int = 0

    def score(self) -> float:
        """Score by non-link character count, decayed by depth unless marked as content."""
        return _CONTENT_BONUS * self.prose if self.is_content else self.weight

    def path(self) -> str:
        """Tags and classes from the body down, such as ``body > div.page > article.post-#``."""
        segments, container = [], self
        while container:
            segments.append(container.step)
            container = container.parent
        return " > ".join(reversed(segments))


@dataclass(slots=True)
class _Element:
    """An open element. Article headings may still be extracted from a ``hidden`` element."""

    tag: str
    container: Container
    block_tag: str = ""
    hidden: bool = False
    shows_headings: bool = False
    in_content: bool = False


class Outline:
    """A parsed page: text ``blocks`` in document order, and ``containers`` outermost first."""

    def __init__(self, html: str) -> None:
        self.blocks: list[str] = []
        self.containers = [Container("body", 0, None, False, 0)]
        self._open = [_Element("", self.containers[0])]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        position = 0
        for markup in _MARKUP_PATTERN.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            if markup["closing"]:
                self._close(markup["tag"].lower())
            elif markup["tag"]:
                self._begin(markup["tag"].lower(), markup["attributes"])
        self._add_text(html[position:])
        self._end_block()
        for container in reversed(self.containers[1:]):
            container.parent.weight += _SCORE_PROPAGATION_FACTOR * container.weight
            container.parent.prose += container.prose

    def blocks_of(self, container: Container) -> list[str]:
        """Return the text blocks inside a container."""
        return self.blocks[container.first : container.stop]

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].hidden:
            self._pieces.append(unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", text)))
            self._linked += len(text) if self._open_tags["a"] else 0

    def _end_block(self) -> None:
        if self._pieces and (block := " ".join("".join(self._pieces).split())):
            self.blocks.append(block)
            container = self._open[-1].container
            non_link_chars = max(0, len(block) - self._linked)
            container.weight += non_link_chars
            container.prose += non_link_chars
        self._pieces, self._linked = [], 0

    def _begin(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            enclosing_tag = self._open[-1].block_tag
            if enclosing_tag in _OPTIONAL_END_TAGS and enclosing_tag in (tag, "p"):
                self._close(enclosing_tag)
            self._end_block()
        elif tag == "br":
            self._add_text(" ")
        if (
            tag in _VOID_TAGS
            or tag in _IMPLIED_TAGS
            or (tag not in _BLOCK_TAGS and _SELF_CLOSING_PATTERN.search(attributes))
        ):
            return
        parent = self._open[-1]
        classes, keywords, invisible = _parse_attributes(attributes)
        boilerplate_markers = (keywords & _BOILERPLATE_WORDS) | (
            {tag} & _BOILERPLATE_TAGS
        )
        is_content = tag in _CONTENT_TAGS or not keywords.isdisjoint(_CONTENT_WORDS)
        overrides_boilerplate = tag == "main" or (
            tag in _HEADING_TAGS and parent.shows_headings and not boilerplate_markers
        )
        hidden = (
            invisible
            or tag in _IGNORED_TAGS
            or (
                not overrides_boilerplate and bool(parent.hidden or boilerplate_markers)
            )
        )
        is_article_header = (
            boilerplate_markers == {"header"}
            and parent.in_content
            and not parent.hidden
        )
        container = parent.container
        if tag in _CONTAINER_TAGS and not hidden:
            segment = ".".join([tag, *classes])
            path_hash = (
                xxhash.xxh64_intdigest(segment.encode(), container.path_hash) >> 1
            )
            container = Container(
                segment, path_hash, container, is_content, len(self.blocks)
            )
            self.containers.append(container)
        self._open_tags[tag] += 1
        self._open.append(
            _Element(
                tag,
                container,
                tag if tag in _BLOCK_TAGS else parent.block_tag,
                hidden,
                not invisible
                and (
                    is_article_header
                    or (parent.shows_headings and not boilerplate_markers)
                ),
                parent.in_content or is_content,
            )
        )

    def _close(self, tag: str) -> None:
        """Close the innermost element with this tag, along with any unclosed descendants."""
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._open_tags[tag]:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.container is not self._open[-1].container:
                element.container.stop = len(self.blocks)
            if element.tag == tag:
                break


def _parse_attributes(attributes: str) -> tuple[list[str], set[str], bool]:
    """Return an element's digit-masked classes, class/id/role keywords and invisibility flag."""
    if not attributes:
        return [], set(), False
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    classes, ids_and_roles = (
        [name for name in text.split() if not name.startswith(_MODIFIER_CLASS_PREFIXES)]
        for text in (
            values.get("class", ""),
            f"{values.get('id', '')} {values.get('role', '')}",
        )
    )
    invisible = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    keywords = set(re.findall("[a-z]+", " ".join(classes + ids_and_roles)))
    return sorted({re.sub(r"\d+", "#", name) for name in classes}), keywords, invisible
