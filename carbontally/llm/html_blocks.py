"""Parse an HTML page into visible text blocks and assign them to regions based on the markup."""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# Region kinds. LAYOUT is usually boilerplate but can also wrap the main content; ASIDE almost never wraps it.
PAGE, MAIN, ARTICLE, LAYOUT, ASIDE = range(5)
_HIDDEN_REGION = -1

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr"
    " ul".split()
)
_SIBLING_CLOSED_TAGS = set("dd dt li td th".split())
_HIDDEN_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_TAG_KINDS = dict.fromkeys(
    "aside dialog footer menu nav".split(), ASIDE
) | dict.fromkeys(["form", "header"], LAYOUT)
_SEMANTIC_TAGS = {*_TAG_KINDS, *HEADING_TAGS, "article", "main"}
_ASIDE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
# Class and id tokens that sites use to mark boilerplate.
_ASIDE_NAMES = set(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments consent cookie cookies modal"
    " newsletter notice pagination popup promo related replies sponsor sponsored subscribe".split()
)
_LAYOUT_NAMES = set(
    "banner footer header masthead menu nav navbar navigation share sharing sidebar social widget".split()
)
# Tokens indicating that a class or id describes page state, as in "has-sidebar" and "comments-open".
_QUALIFIERS = set(
    "category closed disabled enabled free has no open tag with without".split()
)
# Fast path: most tags match these patterns and can bypass the base class's general parser.
_SIMPLE_START_TAG_PATTERN = re.compile(r'<([a-z][a-z0-9]*)((?: [a-z-]+="[^"<>&]*")*)>')
_SIMPLE_ATTRIBUTE_PATTERN = re.compile(r' ([a-z-]+)="([^"]*)"')
_SIMPLE_END_TAG_PATTERN = re.compile(r"</([a-z][a-z0-9]*)>")
# Elements whose content is treated as raw text rather than markup.
_RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript plaintext script style textarea title xmp".split()
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    markup: str
    """The containing element's tag and classes, joined by dots."""
    text: str
    region: int
    is_links: bool


class Region(NamedTuple):
    markup: str
    kind: int
    parent: int


class Page(NamedTuple):
    """A parsed page. Region 0 is the whole page, and every other region is listed after its parent."""

    blocks: list[Block]
    regions: list[Region]


@lru_cache(maxsize=4096)
def _region_kind_from_names(names: str) -> int | None:
    tokenized_names = [
        re.findall("[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", "-", name).lower())
        for name in names.split()
    ]
    boundary_tokens = {
        token
        for tokens in tokenized_names
        if tokens and _QUALIFIERS.isdisjoint(tokens)
        for token in (tokens[0], tokens[-1])
    }
    return (
        ASIDE
        if boundary_tokens & _ASIDE_NAMES
        else LAYOUT if boundary_tokens & _LAYOUT_NAMES else None
    )


def _get_region_kinds(tag: str, attributes: dict[str, str | None]) -> list[int]:
    """Return the kinds of the regions that an element opens, outermost first."""
    role = attributes.get("role")
    if tag == "main" or role == "main":
        return [MAIN]
    # Ignore heading ids, which are generated from the heading text, and body classes, which describe the page layout.
    names = "" if tag in ("html", "body") else attributes.get("class") or ""
    if tag in ("div", "section", "ul", "ol", "p", "span", "table", "td"):
        names += " " + (attributes.get("id") or "")
    name_kind = _region_kind_from_names(names)
    boilerplate_kind = (
        ASIDE
        if role in _ASIDE_ROLES or name_kind == ASIDE
        else _TAG_KINDS.get(tag, None if tag in HEADING_TAGS else name_kind)
    )
    is_article = (
        tag == "article"
        or role == "article"
        or attributes.get("itemprop") == "articleBody"
    )
    return [boilerplate_kind] * (boilerplate_kind is not None) + [ARTICLE] * is_article


class _Element(NamedTuple):
    tag: str
    markup: str
    region: int
    heading_region: int
    """The region for nested headings. A post header, unlike the page header, assigns them to its enclosing region."""


class _BlockParser(HTMLParser):
    """A lenient parser that, like browsers, tolerates unclosed paragraphs, items and inline tags, and stray end tags."""

    def __init__(self):
        super().__init__()
        self.page = Page([], [Region("", PAGE, 0)])
        self._open = [_Element("", "", 0, 0)]
        self._depths: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_chars = 0
        self._markup, self._region = "", 0

    def _close(self, tag: str) -> None:
        while self._depths[tag]:
            closed_tag = self._open.pop().tag
            self._depths[closed_tag] -= 1
            if closed_tag == tag:
                return

    def end_block(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            self.page.blocks.append(
                Block(
                    self._markup, text, self._region, self._link_chars > 0.8 * len(text)
                )
            )
        self._texts, self._link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._close("p")
            if tag in _SIBLING_CLOSED_TAGS and self._open[-1].tag == tag:
                self._close(tag)
        if tag == "br" and self._texts:
            self._texts.append(" ")
        if tag not in _VOID_TAGS:
            self._open.append(self._element(tag, dict(attrs), self._open[-1]))
            self._depths[tag] += 1

    def _element(
        self, tag: str, attributes: dict[str, str | None], parent: _Element
    ) -> _Element:
        is_hidden = attributes and (
            "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        if parent.region == _HIDDEN_REGION or tag in _HIDDEN_TAGS or is_hidden:
            return _Element(tag, "", _HIDDEN_REGION, _HIDDEN_REGION)
        if not attributes and tag not in _SEMANTIC_TAGS:
            return _Element(
                tag,
                tag if tag in _BLOCK_TAGS else parent.markup,
                parent.region,
                parent.heading_region,
            )
        markup = ".".join([tag, *(attributes.get("class") or "").split()])
        region = parent.heading_region if tag in HEADING_TAGS else parent.region
        kinds = _get_region_kinds(tag, attributes)
        for kind in kinds:
            self.page.regions.append(Region(markup, kind, region))
            region = len(self.page.regions) - 1
        is_inner_header = (
            kinds == [LAYOUT]
            and "header" in markup.lower()
            and parent.tag not in ("", "html", "body")
        )
        heading_region = (
            parent.heading_region if is_inner_header or not kinds else region
        )
        return _Element(
            tag, markup if tag in _BLOCK_TAGS else parent.markup, region, heading_region
        )

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        _, markup, region, _ = self._open[-1]
        if region == _HIDDEN_REGION or not (self._texts or data.strip()):
            return
        if self._texts and region != self._region:
            # If a block spans two regions, such as a sentence with an inline advert, keep only the outer text.
            if region > self._region or not data.strip():
                return
            self._texts, self._link_chars = [], 0
        self._markup, self._region = markup, region
        self._texts.append(data)
        if self._depths["a"]:
            self._link_chars += len(data.strip())

    def parse_starttag(self, i: int) -> int:
        match = _SIMPLE_START_TAG_PATTERN.match(self.rawdata, i)
        if not match or match[1] in _RAW_TEXT_TAGS:
            return super().parse_starttag(i)
        self.handle_starttag(
            match[1], _SIMPLE_ATTRIBUTE_PATTERN.findall(match[2]) if match[2] else []
        )
        return match.end()

    def parse_endtag(self, i: int) -> int:
        match = _SIMPLE_END_TAG_PATTERN.match(self.rawdata, i)
        if not match or self.cdata_elem:
            return super().parse_endtag(i)
        self.handle_endtag(match[1])
        return match.end()

    def updatepos(self, i: int, j: int) -> int:
        """Skip line number tracking, which is unused here and takes about 10% of the parse time."""
        return j

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(i, report)


def parse_page(html: str) -> Page:
    """Parse HTML into text blocks and regions, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    # Truncate numeric character references, as Python refuses to parse integers with thousands of digits.
    parser.feed(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", html) if "&#" in html else html)
    parser.close()
    parser.end_block()
    return parser.page
