"""Lenient HTML parser that extracts a page's text blocks and their enclosing containers."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import xxhash

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
          (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# References with thousands of digits exceed Python's integer string conversion limit.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# HTML tags, grouped by their role in text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark "
    "nobr q ruby s samp select small span strike strong sub sup svg time tt u var wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article center div main section td".split())
_DOCUMENT_TAGS = frozenset("html head body".split())
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, ARIA roles, and class or id keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template "
    "video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs "
    "comment comments consent cookie cookies copyright disqus foot footer gdpr header login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
_ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
# A class such as "has-sidebar" or "tag-cookies" describes the page, not the element.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``path`` is the hash of its normalised tag-and-class path from the root."""

    tag: str = ""
    step: str = ""
    parent: "Element | None" = None
    container: "Element | None" = None
    path: int = 0
    clutter: int = 0
    in_link: bool = False
    in_article_header: bool = False
    suggests_article: bool = False
    first_block: int = 0
    end_block: int = 0

    def readable_path(self) -> str:
        """Return the path from the root as a string, such as ``div.page > article.post-#``."""
        steps, element = [], self
        while element.parent:
            steps.append(element.step)
            element = element.parent
        return " > ".join(reversed(steps))


@dataclass(frozen=True, slots=True)
class Block:
    """Text between two block-level tags. ``clutter`` counts its enclosing boilerplate elements."""

    text: str
    link_chars: int
    clutter: int
    is_heading: bool
    container: Element


@dataclass
class Outline:
    """A page's blocks and containers in document order. The first container is the page root."""

    blocks: list[Block] = field(default_factory=list)
    containers: list[Element] = field(default_factory=list)


def parse_outline(html: str | None) -> Outline:
    """Parse a page, tolerating unclosed, unmatched and truncated tags and any nesting depth."""
    html = (html or "").removeprefix("\ufeff")
    parser, position = _OutlineParser(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "html").lower()
        if tag in _DOCUMENT_TAGS:
            continue
        if markup["end"]:
            parser.close(tag)
        else:
            parser.open(tag, markup["attributes"])
    parser.add_text(html[position:])
    parser.close("")
    return parser.outline


class _OutlineParser:
    """Tracks the stack of open elements and the current text block during parsing."""

    def __init__(self) -> None:
        root = Element()
        self.outline = Outline(containers=[root])
        self._open = [root]
        self._open_containers = [root]
        self._open_tags = Counter([root.tag])
        self._pieces: list[str] = []
        self._link_chars = 0
        self._block = root

    def add_text(self, text: str) -> None:
        current = self._open[-1]
        if current.clutter <= self._block.clutter:
            self._pieces.append(unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", text)))
            self._link_chars += len(self._pieces[-1].strip()) if current.in_link else 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._pieces.append(" ")
        elif tag not in _INLINE_TAGS:
            self._end_block()
            while self._block.tag == "p" or self._block.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.close(self._block.tag)
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag != "a"):
            return
        element = self._describe(tag, attributes)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag not in _INLINE_TAGS:
            self._block = element
        if tag in _CONTAINER_TAGS:
            self._open_containers.append(element)
            self.outline.containers.append(element)

    def close(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self._end_block()
        while self._open_tags[tag]:
            if tag in _INLINE_TAGS and self._open[-1] is self._block:
                return
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            element.end_block = len(self.outline.blocks)
            if element is self._block:
                self._block = element.parent
            if element is self._open_containers[-1]:
                self._open_containers.pop()
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            is_heading = self._block.tag in _HEADING_TAGS
            # A heading inside the article's own header is content, not boilerplate.
            boilerplate_depth = self._block.clutter - (
                is_heading and self._block.in_article_header
            )
            link_chars = min(self._link_chars, len(text))
            container = self._open_containers[-1]
            self.outline.blocks.append(
                Block(text, link_chars, boilerplate_depth, is_heading, container)
            )
        self._pieces, self._link_chars = [], 0

    def _describe(self, tag: str, attribute_text: str) -> Element:
        enclosing = self._open[-1]
        attribute_matches = _ATTRIBUTE.findall(attribute_text)
        attributes = {
            name.lower(): "".join(value) for name, *value in attribute_matches
        }
        classes = attributes.get("class", "").split()
        words = _tokenize_names([*classes, attributes.get("id", "")])
        is_article = tag in ("article", "main") or attributes.get("role") in (
            "article",
            "main",
        )
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or not words.isdisjoint(_BOILERPLATE_WORDS)
            or attributes.get("role") in _BOILERPLATE_ROLES
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        )
        in_article = (
            self._open_tags["article"] > 0 or self._open_containers[-1].suggests_article
        )
        is_article_header = in_article and (tag == "header" or "header" in words)
        step = ".".join(
            [tag, *sorted({re.sub(r"\d+", "#", name.lower()) for name in classes})]
        )
        if not classes and attributes.get("id"):
            step += "@" + re.sub(r"\d+", "#", attributes["id"].lower())
        return Element(
            tag,
            step,
            parent=self._block,
            container=self._open_containers[-1],
            path=xxhash.xxh64_intdigest(step.encode(errors="replace"), self._block.path)
            >> 1,
            clutter=enclosing.clutter + is_boilerplate,
            in_link=enclosing.in_link or (tag == "a" and "href" in attributes),
            in_article_header=enclosing.in_article_header or is_article_header,
            suggests_article=is_article or not words.isdisjoint(_ARTICLE_WORDS),
            first_block=len(self.outline.blocks),
        )


def _tokenize_names(names: list[str]) -> set[str]:
    """Split class names and ids into lowercase words, skipping names that contain a modifier."""
    tokenized_names = (
        [part.lower() for part in _NAME_PARTS.findall(name)] for name in names
    )
    return {
        word
        for words in tokenized_names
        if _MODIFIER_WORDS.isdisjoint(words)
        for word in words
    }
