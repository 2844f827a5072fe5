"""Extract text blocks from an HTML page, skipping anything its markup identifies as non-content."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

# Inline elements. Every other element starts and ends a block.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s "
    "samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose end tag may be omitted before the next element of the same type.
_OPTIONAL_END_TAGS = frozenset("p li dt dd tr td th option".split())
# Embedded content and form controls: their text is dropped without ending the enclosing block.
_EMBEDDED_TAGS = frozenset(
    "audio button canvas input object select svg template video".split()
)

# Tags, ARIA roles and class/id keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo recommended related replies reply share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
# A class or id containing one of these describes the content or layout, e.g. "has-sidebar" or "tag-social".
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

_TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    rf"|<(script|style|title|textarea|noscript|noembed|noframes|iframe)(?=[\s/>]){_TAG_BODY_PATTERN}"
    r"(?:(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))"
    rf"|<(/?)([a-z][^\s/>]*+)({_TAG_BODY_PATTERN})>?"
    r"|<[!?/][^>]*+>?",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

UNMARKED, MAIN, ARTICLE = range(3)


class TextBlock(NamedTuple):
    """A block of text, its enclosing tag, and whether it is inside an element marked as an article."""

    text: str
    tag: str
    is_marked: bool


class _Element(NamedTuple):
    """An open element and the state it inherits from its ancestors."""

    tag: str
    holder: str = "body"
    part: int = UNMARKED
    is_dropped: bool = False
    is_named_furniture: bool = False
    in_header: bool = False
    in_link: bool = False

    def child(self, tag: str, raw_attrs: str) -> _Element:
        attrs = (
            {
                name.lower(): value.strip("\"'")
                for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
            }
            if raw_attrs
            else {}
        )
        role = attrs.get("role", "").lower()
        name_words = _extract_name_words(tag, attrs)
        is_article = "article" in (tag, role) or attrs.get("itemprop") == "articleBody"
        is_main = "main" in (tag, role)
        is_header = tag == "header" or "header" in name_words
        is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
        is_dropped = (
            tag in _BOILERPLATE_TAGS
            or tag in _EMBEDDED_TAGS
            or role in _BOILERPLATE_ROLES
            or is_hidden
            or ("style" in attrs and bool(_HIDDEN_STYLE_PATTERN.search(attrs["style"])))
        )
        return _Element(
            tag,
            self.holder if tag in _INLINE_TAGS else tag,
            max(self.part, ARTICLE if is_article else MAIN if is_main else UNMARKED),
            self.is_dropped or is_dropped,
            # A main element overrides a boilerplate class or id on its ancestors.
            not is_main
            and (
                self.is_named_furniture or not name_words.isdisjoint(_BOILERPLATE_WORDS)
            ),
            is_header or (self.in_header and not (is_main or is_article)),
            self.in_link or (tag == "a" and "href" in attrs),
        )

    @property
    def shows_text(self) -> bool:
        """Whether to keep this element's text. In headers, only headings within an article or main region are kept."""
        is_headline = self.part != UNMARKED and self.holder in _HEADING_TAGS
        return not (self.is_dropped or self.is_named_furniture) and (
            is_headline or not self.in_header
        )


def _extract_name_words(tag: str, attrs: dict[str, str]) -> set[str]:
    if not attrs or tag in ("html", "body"):
        return set()
    names = f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
    word_sets = (
        {word.lower() for word in _NAME_WORD_PATTERN.findall(name)} for name in names
    )
    return {
        word
        for words in word_sets
        if words.isdisjoint(_MODIFIER_WORDS)
        for word in words
    }


class _BlockParser:
    """Track open elements and collect text blocks, tolerating missing and unmatched end tags."""

    def __init__(self) -> None:
        self.found: list[tuple[str, _Element, bool]] = []
        self._open = [_Element("")]
        self._open_tags = Counter()
        self._runs: list[tuple[str, _Element]] = []

    def text(self, raw_text: str) -> None:
        if raw_text and self._open[-1].shows_text:
            self._runs.append((html.unescape(raw_text), self._open[-1]))

    def tag(self, tag: str, raw_attrs: str, closes: bool) -> None:
        if tag == "br":
            self.text(" ")
        elif (
            tag not in _INLINE_TAGS
            and tag not in _EMBEDDED_TAGS
            and not self._open[-1].is_dropped
        ):
            self.end_block()
        if closes or (tag in _OPTIONAL_END_TAGS and self._open[-1].holder == tag):
            self._close(tag)
        elif (
            tag not in _INLINE_TAGS
            and tag not in _EMBEDDED_TAGS
            and self._open[-1].holder == "p"
        ):
            self._close("p")
        if (
            not closes
            and tag not in _VOID_TAGS
            and not raw_attrs.endswith((" /", '"/', "'/"))
            and raw_attrs != "/"
        ):
            self._open.append(
                self._open[-1].child(
                    tag, "" if self._open[-1].is_dropped else raw_attrs
                )
            )
            self._open_tags[tag] += 1

    def end_block(self) -> None:
        if self._runs and (
            text := " ".join("".join(run for run, _ in self._runs).split())
        ):
            link_chars = sum(
                len(run.strip()) for run, element in self._runs if element.in_link
            )
            self.found.append((text, self._runs[0][1], 2 * link_chars > len(text)))
        self._runs = []

    def _close(self, tag: str) -> None:
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break


def extract_content_blocks(page_html: str) -> list[TextBlock]:
    """Return candidate main-text blocks in document order, with entities decoded and whitespace collapsed.

    Scripts, styles, hidden elements and boilerplate identified by markup are excluded. If the page marks an article
    or, failing that, a main region, only that region is used. Outside articles, blocks that are mostly link text are
    dropped as navigation.
    """
    parser, position = _BlockParser(), 0
    for match in _MARKUP_PATTERN.finditer(page_html):
        parser.text(page_html[position : match.start()])
        position = match.end()
        if match[3]:
            parser.tag(match[3].lower(), match[4], closes=bool(match[2]))
    parser.text(page_html[position:])
    parser.end_block()
    region = max((element.part for _, element, _ in parser.found), default=UNMARKED)
    return [
        TextBlock(text, element.holder, region == ARTICLE)
        for text, element, is_link_dense in parser.found
        if element.part == region and (region == ARTICLE or not is_link_dense)
    ]
