"""Tokenize arbitrary HTML into a balanced stream of block tags and text blocks.

Inline tags, scripts, styles and comments are stripped, and omitted optional end tags are
inserted.
"""

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

from playtally.llm.html_names import HEADINGS, HIDDEN, hints, label_of

# Elements that contain text blocks, that only terminate a block, and that have no readable text.
_BLOCK_TAGS = HEADINGS | set(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table td th tr ul""".split()
)
_BREAK_TAGS = {"body", "br", "head", "hr", "html"}
_SKIPPED_TAGS_PATTERN = "title|textarea|noscript|template|iframe|svg|button|select|object|video|audio|canvas"

# Inline elements that have no end tag.
_VOID_TAGS = {
    "area",
    "base",
    "col",
    "embed",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}

# Page layout elements. Elsewhere, the names of inline elements are treated as styling only.
_LAYOUT_TAGS = {"article", "center", "div", "main", "section"}

# Start tag -> (tags it implicitly closes, ancestors that limit the scope). Paragraphs and headings
# are handled separately.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

_MARKUP_RE = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style)(?![\w-]).*?(?:</\1\s*>|\Z)
      | ({_SKIPPED_TAGS_PATTERN})(?![\w-])(?:(?!<\2[\s>/]).)*?</\2\s*>
      | (/?[a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
      | [!?/][^>]*>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_HINT_ATTRIBUTE_RE = re.compile(
    r"\b(?:class|id|role|style|hidden|aria-label|data-ad)\b", re.IGNORECASE
)

# Truncate long numeric character references: eight digits already exceed the Unicode range, and
# Python rejects integer strings with thousands of digits.
_LONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """The text between two block tags, with the number of characters inside links."""

    position: int
    text: str
    link_chars: int


END = None

# A label opens an element, and ``END`` closes the innermost open one.
Token = str | Block | None


@dataclass(slots=True)
class _InlineTextBuffer:
    """Buffer for text since the last block tag, excluding suppressed (``muted``) inline elements."""

    texts: list[str] = field(default_factory=list)
    muted: list[str] = field(default_factory=list)
    in_link: bool = False
    link_chars: int = 0

    def add_text(self, text: str) -> None:
        if self.muted or (not self.texts and text.isspace()):
            return
        if "&" in text:
            text = html.unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", text))
        self.texts.append(text)
        self.link_chars += len(text.strip()) if self.in_link else 0

    def add_tag(self, tag: str, attributes: str, in_layout: bool) -> None:
        """Track links, and suppress hidden elements and standalone boilerplate such as ads."""
        name = tag.lstrip("/")
        if name == "a":
            self.in_link = tag == "a" and "href" in attributes.lower()
        if self.muted:
            if tag == self.muted[0]:
                self.muted.append(tag)
            elif name == self.muted[0]:
                self.muted.pop()
        elif (
            tag == name
            and tag not in _VOID_TAGS
            and _HINT_ATTRIBUTE_RE.search(attributes)
        ):
            label = label_of(tag, attributes)
            is_standalone = in_layout and not self.texts
            if HIDDEN in label.split() or (is_standalone and hints(label).surrounds):
                self.muted += [] if attributes.endswith("/") else [tag]

    def finish(self, position: int) -> Iterator[Block]:
        self.muted.clear()
        if self.texts:
            if text := " ".join("".join(self.texts).split()):
                yield Block(position, text, min(self.link_chars, len(text)))
            self.texts, self.link_chars = [], 0


class _OpenElements:
    """Stack of open block elements, outermost first, with constant-time lookup by tag."""

    def __init__(self):
        self.tags: list[str] = []
        self._depths = defaultdict(list)

    def open(self, tag: str) -> None:
        self._depths[tag].append(len(self.tags))
        self.tags.append(tag)

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=-1
        )

    def close_before(self, tag: str) -> int:
        """Close the elements terminated by this start or end tag and return their count."""
        depth = -1
        if tag[0] == "/":
            depth = self._innermost(HEADINGS if tag[1:] in HEADINGS else [tag[1:]])
        else:
            if tag in _IMPLIED_END_TAGS:
                close_depth, scope_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
                depth = close_depth if close_depth > scope_depth else -1
            if (
                depth < 0
                and self.tags
                and (self.tags[-1] == "p" or self.tags[-1] in HEADINGS)
            ):
                depth = len(self.tags) - 1
        count = len(self.tags) - depth if depth >= 0 else 0
        for _ in range(count):
            self._depths[self.tags.pop()].pop()
        return count


def tokens(page: str) -> Iterator[Token]:
    """Yield the page's tokens, decoding character references and collapsing whitespace in text."""
    parts = _MARKUP_RE.split(page)
    open_elements = _OpenElements()
    text_buffer = _InlineTextBuffer()
    segments = zip(parts[::5], [*parts[3::5], "/html"], [*parts[4::5], ""])
    for position, (text, tag, attributes) in enumerate(segments):
        if text:
            text_buffer.add_text(text)
        if not tag:
            continue
        tag = tag.lower()
        name = tag.lstrip("/")
        if not (
            name in _BLOCK_TAGS
            or name in _BREAK_TAGS
            or ("-" in name and hints(name).surrounds)
        ):
            text_buffer.add_tag(
                tag,
                attributes,
                not open_elements.tags or open_elements.tags[-1] in _LAYOUT_TAGS,
            )
            continue
        yield from text_buffer.finish(position)
        if name in _BREAK_TAGS:
            continue
        for _ in range(open_elements.close_before(tag)):
            text_buffer.in_link = False
            yield END
        if tag == name:
            open_elements.open(name)
            yield label_of(name, attributes) if attributes else name
    yield from [END] * len(open_elements.tags)
