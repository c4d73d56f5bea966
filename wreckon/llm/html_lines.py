"""Event-based HTML parsing that extracts the visible text lines of a page."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

from wreckon.arrays import register_pickle_by_value
from wreckon.llm.tasks import pieces

# HTML tags grouped by their role in the page layout.
SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
HEADING_TAGS = SUBHEADING_TAGS | {"h1"}
TEXT_TAGS = HEADING_TAGS | frozenset("p li dt dd pre blockquote figcaption".split())
REGION_TAGS = frozenset("body main article div td center".split())
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
BLOCK_TAGS = TEXT_TAGS | REGION_TAGS | BOILERPLATE_TAGS
BLOCK_TAGS |= frozenset(
    "html section ul ol dl table caption tr th figure fieldset details summary address hr br".split()
)
IGNORED_TAGS = frozenset(
    "title script style noscript template iframe object svg canvas select textarea button".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("li dt dd td th tr a".split())

# Words in a class, id or role that indicate adverts, user comments and other boilerplate around an article.
# Each English list is followed by German, French and Spanish words.
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising promo sponsored".split()
)
ADVERT_WORDS |= frozenset("werbung publicite publicidad".split())
COMMENT_WORDS = frozenset("comment comments replies reply".split())
COMMENT_WORDS |= frozenset(
    "kommentar kommentare commentaire commentaires comentario comentarios".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | COMMENT_WORDS
BOILERPLATE_WORDS |= frozenset(
    """alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies dialog footer header
    masthead menu modal nav navbar navigation newsletter notice pagination popup related search share sharing
    sidebar social sponsor subscribe toolbar widget""".split()
)
BOILERPLATE_WORDS |= frozenset(
    "fusszeile kopfzeile seitenleiste entete partager cabecera compartir".split()
)
# Words that mark a class as a layout modifier rather than boilerplate, as in "has-sidebar".
LAYOUT_WORDS = frozenset("has no with without".split())

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_COMMENT_HEADING_PATTERN = re.compile(
    rf"(\d+ |readers?['’]? |user |leave a )?(?:{'|'.join(sorted(COMMENT_WORDS))})( ?\(\d+\))?:?",
    re.IGNORECASE,
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element, whose descendants are numbered from ``number + 1`` through ``last``.

    ``furniture`` is its boilerplate type, if any. ``doubtful`` is set if it may be a content wrapper instead.
    """

    tag: str
    parent: Element | None
    number: int
    last: int = 0
    style: str = ""
    furniture: str = ""
    doubtful: bool = False
    hidden: bool = False
    block: Element | None = None


@dataclass(slots=True)
class Line:
    """The text of one block, its link text length, and the number of tags since the previous line."""

    text: str
    link_length: int
    tags: int
    element: Element


def _tokenize_attributes(
    tag: str, attributes: dict[str, str | None]
) -> Iterator[set[str]]:
    """Yield the words of each class, role and id, skipping anchors and layout modifiers.

    Heading ids and longer section ids are treated as anchors generated from the heading text.
    """
    for key in ("class", "role", "id"):
        for name in (attributes.get(key) or "").split():
            words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
            is_anchor = key == "id" and (
                tag in HEADING_TAGS
                or tag == "section"
                and len(words - BOILERPLATE_WORDS) > 1
            )
            if not is_anchor and not words & LAYOUT_WORDS:
                yield words


def _classify_boilerplate(
    tag: str, attributes: dict[str, str | None]
) -> tuple[str, bool]:
    """Return the boilerplate type, if any, and whether it is ambiguous (a form or a partial name match)."""
    if tag in BOILERPLATE_TAGS:
        return tag, tag == "form"
    if tag in BLOCK_TAGS and tag not in ("html", "body", "main"):
        if matches := [
            words
            for words in _tokenize_attributes(tag, attributes)
            if words & BOILERPLATE_WORDS
        ]:
            is_certain = any(
                words <= BOILERPLATE_WORDS or words & COMMENT_WORDS for words in matches
            )
            return min(matches[0] & BOILERPLATE_WORDS), not is_certain
    return "", False


def _is_hidden(tag: str, attributes: dict[str, str | None]) -> bool:
    """Return whether an element has an ignored tag, is hidden, or is an inline advert."""
    if (
        tag in IGNORED_TAGS
        or "hidden" in attributes
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    ):
        return True
    return tag not in BLOCK_TAGS and any(
        words and words <= ADVERT_WORDS
        for words in _tokenize_attributes(tag, attributes)
    )


class _LineParser(HTMLParser):
    """Splits text into lines at block tags. Missing end tags are inferred, and unmatched ones are ignored."""

    def __init__(self):
        super().__init__()
        self.current = Element("body", None, 0)
        self.current.block = self.current
        self.elements, self.lines = [self.current], []
        self.open_tags = Counter()
        self.parts, self.link_length, self.tags = [], 0, 0

    def _mark_comments(self, heading: Element, text: str):
        """Mark an element that starts with a heading like "12 comments" as a comment section.

        Inside an article the keyword alone is not enough, since it may be one of the author's own headings.
        """
        match = _COMMENT_HEADING_PATTERN.fullmatch(text)
        section = heading.parent
        if match and (any(match.groups()) or not self.open_tags["article"]):
            is_first = not self.lines or self.lines[-1].element.number < section.number
            if is_first and section.tag in ("div", "section") and not section.furniture:
                section.furniture, section.doubtful = "comments", True

    def _end_line(self):
        if self.parts and (text := " ".join("".join(self.parts).split())):
            if self.current.block.tag in SUBHEADING_TAGS:
                self._mark_comments(self.current.block, text)
            self.lines.append(
                Line(
                    text,
                    min(self.link_length, len(text)),
                    self.tags,
                    self.current.block,
                )
            )
            self.tags = 0
        self.parts, self.link_length = [], 0

    def _close_one(self) -> str:
        closed, self.current = self.current, self.current.parent
        closed.last = len(self.elements) - 1
        self.open_tags[closed.tag] -= 1
        return closed.tag

    def _close_through(self, tag: str):
        while self._close_one() != tag:
            pass

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS and not self.current.hidden:
            self._end_line()
        self.tags += not self.current.hidden
        if tag in VOID_TAGS:
            return
        if (
            tag in BLOCK_TAGS
            and self.current.block.tag == "p"
            and self.current.hidden == self.current.block.hidden
        ):
            self._close_through("p")
        if tag in IMPLICITLY_CLOSED_TAGS and tag in (
            self.current.tag,
            self.current.block.tag,
        ):
            self._close_through(tag)
        parent, attributes = self.current, dict(attrs)
        self.current = element = Element(
            tag, parent, len(self.elements), style=attributes.get("class") or ""
        )
        element.furniture, element.doubtful = _classify_boilerplate(tag, attributes)
        element.hidden = parent.hidden or _is_hidden(tag, attributes)
        element.block = element if tag in BLOCK_TAGS else parent.block
        self.elements.append(element)
        self.open_tags[tag] += 1

    def handle_endtag(self, tag):
        self.tags += not self.current.hidden
        if tag in BLOCK_TAGS or tag in IGNORED_TAGS:
            if self.open_tags[tag]:
                if not self.current.hidden:
                    self._end_line()
                self._close_through(tag)
        elif self.open_tags[tag]:
            # An inline end tag does not close a block that was opened inside it.
            while self.current is not self.current.block and self._close_one() != tag:
                pass

    def handle_data(self, data):
        if not self.current.hidden:
            self.parts.append(data)
            self.link_length += len(data.strip()) if self.open_tags["a"] else 0

    def parse_marked_section(self, i, report=1):
        """Skip ``<![...>`` as browsers do; the base class raises an error on unknown keywords."""
        return self.parse_bogus_comment(i)

    def close(self):
        super().close()
        self._end_line()
        while self.current:
            self._close_one()


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's visible lines and its elements in document order, with parents before children."""
    parser = _LineParser()
    for chunk in pieces(html):
        parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", chunk))
    parser.close()
    return parser.lines, parser.elements


register_pickle_by_value(__name__)
