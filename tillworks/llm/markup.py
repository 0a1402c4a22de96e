"""Extract text from HTML, one line per block element, tolerating malformed markup."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

from xxhash import xxh32_intdigest

# Elements that never have content.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements that do not start a new line.
INLINE_TAGS = set(
    """a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark
    nobr q s samp select small span strike strong sub sup svg time tt u var wbr""".split()
)

# Elements that typically contain article text.
PROSE_TAGS = set("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())

# Elements that are implicitly closed by the next start tag of the same name.
OPTIONAL_END_TAGS = set("dd dt li option td th tr".split())

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg template".split()
)
BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sidebar social
    sponsor sponsored subscribe topbar widget""".split()
)

# Names like "has-sidebar" describe the page layout, not the element itself.
LAYOUT_PREFIXES = ("has-", "no-", "with-")

# Boilerplate markers that also appear on whole-page wrappers, as in "content-sidebar-wrap".
WRAPPER_MARKERS = frozenset({"form", "sidebar"})

# Tags and roles that identify the main content. More specific ones have a higher priority.
MAIN_CONTENT_PRIORITY = {"main": 1, "article": 2}

_TOKEN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | (?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Python rejects integer strings with thousands of digits. No valid code point is that long.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class TextLine(NamedTuple):
    """The text of a block. `place` hashes its DOM path: the enclosing blocks' tags and classes."""

    text: str
    place: int
    in_article: bool
    is_plain_prose: bool


class _Element(NamedTuple):
    tag: str
    block: str = ""
    place: int = 0
    declaration: int = 0
    is_furniture: bool = False
    is_plain_prose: bool = False
    is_link: bool = False
    first_line: int = 0


def read_lines(html: str) -> list[TextLine]:
    """Return candidate main-content lines, with entities decoded and whitespace collapsed.

    Drops content based on the markup alone: scripts, styles, hidden elements, elements marked as
    boilerplate, link-only lines, and anything outside an explicitly marked article. If there is no
    such article, the parent of the page's only `<h1>` is used, provided it holds most of the text.
    A form or sidebar containing the only article with a headline is a wrapper, not boilerplate.
    """
    reader = _parse_html(html)
    lines = reader.finish()
    if reader.hid_its_only_article():
        return [
            line
            for line in _parse_html(html, WRAPPER_MARKERS).finish()
            if line.in_article
        ] or lines
    return lines


def _parse_html(html: str, wrapper_markers: frozenset[str] = frozenset()) -> "_Reader":
    reader, position = _Reader(wrapper_markers), 0
    for token in _TOKEN.finditer(html):
        if token.start() > position:
            reader.add_text(html[position : token.start()])
        position = token.end()
        _, closing_slash, tag, attributes = token.groups()
        if tag and closing_slash:
            reader.close(tag.lower())
        elif tag:
            reader.open(tag.lower(), attributes)
    reader.add_text(html[position:])
    return reader


class _Reader:
    def __init__(self, wrapper_markers: frozenset[str]) -> None:
        self._wrapper_marks = wrapper_markers
        self._hid_headline = False
        self._stack = [_Element("")]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._has_link = self._has_unlinked_word = self._follows_break = False
        self._declaration = 0
        self._lines: list[tuple[str, _Element]] = []
        self._headline_boxes: list[_Element] = []
        self._box_end: int | None = None

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if element.is_furniture:
            return
        if "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        self._parts.append(text)
        self._follows_break &= text.isspace()
        self._has_link |= element.is_link
        if not (self._has_unlinked_word or element.is_link):
            self._has_unlinked_word = any(map(str.isalnum, text))

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br" and not self._follows_break:
            # A single <br> becomes a space; a second consecutive one ends the line.
            self._parts.append(" ")
            self._follows_break = True
            return
        if tag not in INLINE_TAGS:
            self._end_line()
            block = self._stack[-1].block
            if tag not in VOID_TAGS and (
                block == "p" or block == tag and tag in OPTIONAL_END_TAGS
            ):
                self.close(block)
        if (
            tag not in VOID_TAGS
            and not attributes.endswith((" /", '"/', "'/"))
            and attributes != "/"
        ):
            element = self._child(tag, attributes)
            if not element.is_furniture:
                self._declaration = max(self._declaration, element.declaration)
                if tag == "h1":
                    self._headline_boxes.append(self._stack[-1])
            elif (
                tag == "h1" and element.declaration == MAIN_CONTENT_PRIORITY["article"]
            ):
                self._hid_headline = True
            self._stack.append(element)
            self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        if not self._n_open[tag]:
            return
        if tag not in INLINE_TAGS:
            self._end_line()
        # A misnested inline end tag does not close block elements opened inside it.
        while tag not in INLINE_TAGS or self._stack[-1].tag in INLINE_TAGS:
            closed = self._stack.pop()
            self._n_open[closed.tag] -= 1
            if self._headline_boxes and closed is self._headline_boxes[0]:
                self._box_end = len(self._lines)
            if closed.tag == tag:
                return

    def finish(self) -> list[TextLine]:
        self._end_line()
        return [
            TextLine(
                text, element.place, element.declaration > 0, element.is_plain_prose
            )
            for text, element in self._main_lines()
        ]

    def hid_its_only_article(self) -> bool:
        """Return whether an article's headline was dropped as boilerplate, leaving no main content."""
        has_main_content = any(element.declaration for _, element in self._lines)
        return self._hid_headline and not (has_main_content or self._headline_boxes)

    def _main_lines(self) -> list[tuple[str, _Element]]:
        if self._declaration or len(self._headline_boxes) != 1:
            return [
                line for line in self._lines if line[1].declaration == self._declaration
            ]
        section = self._lines[self._headline_boxes[0].first_line : self._box_end]
        section_len, total_len = [
            sum(len(text) for text, _ in lines) for lines in (section, self._lines)
        ]
        # Other sections of the article have the same DOM paths as the headline's section.
        path_hashes = {element.place for _, element in section}
        is_article = len(section) > 1 and 2 * section_len > total_len
        return [
            line
            for line in self._lines
            if line[1].place in path_hashes or not is_article
        ]

    def _child(self, tag: str, attributes: str) -> _Element:
        parent = self._stack[-1]
        classes, markers, priority = _classify_element(tag, attributes)
        if parent.declaration == MAIN_CONTENT_PRIORITY["article"]:
            # Inside an article, a header holds the headline and nested articles are comments.
            markers = {"comment"} if tag == "article" else markers - {"header"}
        else:
            markers -= self._wrapper_marks
        is_inline = tag in INLINE_TAGS
        path_segment = f"{tag}.{classes}".encode()
        return _Element(
            tag,
            parent.block if is_inline else tag,
            parent.place if is_inline else xxh32_intdigest(path_segment, parent.place),
            max(parent.declaration, priority),
            bool(markers) or parent.is_furniture and tag != "main",
            parent.is_plain_prose if is_inline else tag in PROSE_TAGS and not classes,
            parent.is_link and is_inline or tag == "a",
            len(self._lines),
        )

    def _end_line(self) -> None:
        if self._parts:
            element = self._stack[-1]
            text = " ".join("".join(self._parts).split())
            allow_link_only = element.block in PROSE_TAGS and (
                element.declaration or element.block != "li"
            )
            if text and (
                self._has_unlinked_word or allow_link_only or not self._has_link
            ):
                self._lines.append((text, element))
            self._parts = []
            self._has_link = self._has_unlinked_word = self._follows_break = False


def _classify_element(tag: str, attributes: str) -> tuple[str, set[str], int]:
    """Return an element's classes, boilerplate markers and main-content priority."""
    markers = BOILERPLATE_TAGS & {tag}
    priority = MAIN_CONTENT_PRIORITY.get(tag, 0)
    if not attributes or tag in ("html", "body"):
        return "", markers, priority
    values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    if "hidden" in values or _HIDING_STYLE.search(values.get("style", "")):
        markers.add("hidden")
    for name in " ".join(
        values.get(attr, "") for attr in ("class", "id", "role")
    ).split():
        if priority:
            markers |= BOILERPLATE_KEYWORDS & {name}
        elif not name.startswith(LAYOUT_PREFIXES):
            markers |= BOILERPLATE_KEYWORDS.intersection(re.split("[^a-z]+", name))
    return (
        values.get("class", ""),
        markers,
        max(priority, MAIN_CONTENT_PRIORITY.get(values.get("role"), 0)),
    )
