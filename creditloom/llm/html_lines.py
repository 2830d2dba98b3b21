"""Strip HTML markup from a page, producing one line per text block.

Source line breaks are ignored, since many pages have none. Instead, each layout container emits blank
lines where it opens and closes. Link-heavy lines also become blank lines, as do elements marked up as
boilerplate, such as menus or comment sections. Inside a marked article, or between two paragraphs of the
same container, these leave no gap because they are typically images or adverts.

Some sites wrap the whole page in a form, or in a container named after its sidebar. If that hides the only
headline and most of the page's text, the page is parsed again with those wrappers treated as plain containers.
"""

import re
from collections import Counter
from collections.abc import Container
from html import unescape
from typing import NamedTuple

# Weight multipliers for text marked as main or article content, and the number of blank lines around such elements.
_MAIN_WEIGHT = 4
_ARTICLE_WEIGHT = 16
_MARKED_MARGIN = 5
# Maximum fraction of a line or paragraph that may be link text.
_MAX_LINK_DENSITY = 0.5
_MAX_PARAGRAPH_LINK_DENSITY = 0.8
# Maximum lines between two paragraphs of a container that count as an insert (e.g. a caption) and leave no gap.
_MAX_INSERT_LINES = 1
# Minimum paragraphs, characters and fraction of the page's text that a wrapper must contain, besides a headline.
_WRAPPER_PARAGRAPHS = 2
_WRAPPER_CHARACTERS = 200
_WRAPPER_SHARE = 0.5

# HTML tags grouped by role.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset("article body center div html main section".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """address blockquote caption dd details dl dt figcaption figure hgroup hr li ol p pre summary
    table td th tr ul""".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav".split()
)
_WIDGET_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _TEXT_BLOCK_TAGS | _BOILERPLATE_TAGS
# Open elements that each start tag implicitly closes, since their end tags may be omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}, "a": {"a"}}

# Words in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus footer gdpr login
    masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo recommended
    related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
# Words in class names that describe an element's state or topic, as in "has-sidebar" or "comments-open".
_QUALIFIERS = frozenset(
    "category closed enabled free has layout no open tag with without".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | (?P<end>/)?(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Line(NamedTuple):
    """A text block or a blank line. ``weight`` is its non-link character count multiplied by its emphasis."""

    text: str = ""
    weight: int = 0
    is_headline: bool = False


class _TextCounts(NamedTuple):
    """Running totals of the content parsed so far, including hidden content."""

    elements: int = 0
    headlines: int = 0
    paragraphs: int = 0
    characters: int = 0


class _Element(NamedTuple):
    name: str = ""
    first_line: int = 0
    box: object = None
    hidden: bool = False
    in_link: bool = False
    emphasis: int = 1
    before: _TextCounts = _TextCounts()


def strip_markup(html: str) -> list[Line]:
    """Return the page's lines in order, with character references decoded and whitespace collapsed."""
    parser = _PageParser()
    lines = parser.read(html)
    if not any(line.is_headline for line in lines) and (
        wrapper_indices := parser.hidden_wrappers()
    ):
        return _PageParser(wrapper_indices).read(html)
    return lines


class _PageParser:
    """HTML parser that tracks completed lines, the gap before each, the current line and the open element stack."""

    def __init__(self, wrapper_indices: Container[int] = ()) -> None:
        self._wrappers = wrapper_indices
        self._elements = self._headlines = self._paragraphs = self._characters = 0
        self._hidden_stories: dict[int, int] = {}
        self._lines: list[Line] = []
        self._gaps: Counter[int] = Counter()
        self._last_line_in: dict[object, int] = {}
        self._last_boxed = range(0)
        self._stack = [_Element()]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked = 0
        self._after_break = False

    def read(self, html: str) -> list[Line]:
        position = 0
        for match in _MARKUP_PATTERN.finditer(html):
            self.add_text(html[position : match.start()])
            position = match.end()
            if match["end"]:
                self.close(match["name"].lower())
            elif match["name"]:
                self.open(match["name"].lower(), match["attributes"])
        self.add_text(html[position:])
        return self.finish()

    def hidden_wrappers(self) -> set[int]:
        """Return the indices of hidden elements that contain the page's main content."""
        min_chars = max(_WRAPPER_CHARACTERS, _WRAPPER_SHARE * self._characters)
        return {
            index
            for index, char_count in self._hidden_stories.items()
            if char_count >= min_chars
        }

    def add_text(self, raw_text: str) -> None:
        element = self._stack[-1]
        self._characters += len(raw_text.strip())
        if raw_text and not element.hidden:
            # Truncate numeric entities: eight digits already exceed any code point, and int() rejects very long input.
            text = unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", raw_text))
            self._parts.append(text)
            self._after_break = self._after_break and text.isspace()
            if element.in_link:
                self._linked += len(" ".join(text.split()))

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag == "br":
            self._break()
        elif tag in _BLOCK_TAGS:
            self.close("p")
        while self._stack[-1].name in _IMPLIED_END_TAGS.get(tag, ()):
            self.close(self._stack[-1].name)
        if tag not in _VOID_TAGS and not (
            tag == "svg" and raw_attributes.endswith("/")
        ):
            counts_before = _TextCounts(
                self._elements, self._headlines, self._paragraphs, self._characters
            )
            is_wrapper = self._elements in self._wrappers
            self._stack.append(
                _create_child_element(
                    self._stack[-1],
                    tag,
                    raw_attributes,
                    len(self._lines),
                    counts_before,
                    is_wrapper,
                )
            )
            self._open[tag] += 1
            self._elements += 1
            self._headlines += tag == "h1"
            self._paragraphs += tag == "p"

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        target_depth = self._open[tag] - 1
        while self._open[tag] > target_depth >= 0:
            element = self._stack.pop()
            self._open[element.name] -= 1
            self._leave_gaps(element)
            if element.hidden and self._holds_story(element):
                self._hidden_stories[element.before.elements] = (
                    self._characters - element.before.characters
                )

    def finish(self) -> list[Line]:
        self._end_line()
        while len(self._stack) > 1:
            self.close(self._stack[-1].name)
        return [
            line
            for index, text_line in enumerate(self._lines)
            for line in [*[Line()] * self._gaps[index], text_line]
        ]

    def _holds_story(self, element: _Element) -> bool:
        return (
            (element.name in _CONTAINER_TAGS or element.name == "form")
            and self._headlines > element.before.headlines
            and self._paragraphs >= element.before.paragraphs + _WRAPPER_PARAGRAPHS
        )

    def _leave_gaps(self, element: _Element) -> None:
        parent, end = self._stack[-1], len(self._lines)
        if parent.hidden or parent.emphasis == _ARTICLE_WEIGHT:
            return
        if element.hidden:
            self._gaps[end] += element.name in _BLOCK_TAGS
        elif element.name in _CONTAINER_TAGS and (
            line_range := range(element.first_line, end)
        ):
            # Containers with several blocks get a wider margin; those that only wrap another container get none.
            margin = (
                0
                if line_range == self._last_boxed
                else 1 + (len(line_range) > 1 and element.name != "section")
            )
            for boundary in (line_range.start, line_range.stop):
                self._gaps[boundary] += (
                    _MARKED_MARGIN if element.emphasis > parent.emphasis else margin
                )
            self._last_boxed = line_range

    def _bridge_insert(self) -> None:
        container = self._stack[-1].box
        line_index = len(self._lines)
        gap_indices = range(
            self._last_line_in.get(container, line_index) + 1, line_index + 1
        )
        if container is not None and len(gap_indices) <= _MAX_INSERT_LINES + 1:
            for gap_index in gap_indices:
                self._gaps[gap_index] = 0
        self._last_line_in[container] = line_index

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            emphasis = self._stack[-1].emphasis
            if self._linked <= len(text) * (
                _MAX_PARAGRAPH_LINK_DENSITY if self._open["p"] else _MAX_LINK_DENSITY
            ):
                self._bridge_insert()
                self._lines.append(
                    Line(
                        text,
                        (len(text) - self._linked) * emphasis,
                        self._open["h1"] > 0,
                    )
                )
            elif emphasis < _ARTICLE_WEIGHT:
                self._gaps[len(self._lines)] += 1
        self._parts, self._linked, self._after_break = [], 0, False

    def _break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two consecutive ones as the end of the block."""
        if self._after_break:
            self._end_line()
        elif not self._stack[-1].hidden:
            self._parts.append(" ")
            self._after_break = True


def _create_child_element(
    parent: _Element,
    tag: str,
    raw_attributes: str,
    first_line: int,
    counts_before: _TextCounts,
    is_wrapper: bool,
) -> _Element:
    attributes = {
        key.lower(): "".join(values)
        for key, *values in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
    in_article = parent.emphasis == _ARTICLE_WEIGHT
    is_main = tag == "main" or attributes.get("role") == "main"
    is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
    emphasis = max(
        parent.emphasis, is_main * _MAIN_WEIGHT, is_article * _ARTICLE_WEIGHT
    )
    hidden = not is_main and (
        parent.hidden or not is_wrapper and _is_boilerplate(tag, attributes, in_article)
    )
    is_link = (
        tag == "a"
        and "href" in attributes
        and not (in_article and parent.name in _HEADING_TAGS)
    )
    container = (
        object() if tag in ("article", "div", "main", "section", "td") else parent.box
    )
    return _Element(
        tag,
        first_line,
        container,
        hidden,
        parent.in_link or is_link,
        emphasis,
        counts_before,
    )


def _is_boilerplate(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    if (
        tag in _WIDGET_TAGS
        or tag in _BOILERPLATE_TAGS
        and not (tag == "header" and in_article)
    ):
        return True
    if not attributes or tag in ("html", "body"):
        return False
    hidden_by_style = _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    if (
        hidden_by_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    ):
        return True
    # Ignore heading ids: they are often generated from the heading text and do not indicate the element's role.
    labels = " ".join(
        attributes.get(key, "")
        for key in ("class", "role", *(() if tag in _HEADING_TAGS else ("id",)))
    )
    for label in labels.split():
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(label)]
        has_boilerplate_word = (
            not _BOILERPLATE_WORDS.isdisjoint(words)
            or "header" in words
            and not in_article
        )
        if has_boilerplate_word and _QUALIFIERS.isdisjoint(words):
            return True
    return False
