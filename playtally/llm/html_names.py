"""Derive article and boilerplate hints from HTML element names.

An element's label consists of its tag, its names and its ``#``-prefixed ID, without serial numbers.
"""

import re
from functools import lru_cache
from typing import NamedTuple

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
HIDDEN = "hidden"

# Tags, and words in class names, IDs and roles, that indicate boilerplate in or around an article.
_NON_CONTENT_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_NON_CONTENT_WORDS = set(
    """ad ads adsbygoogle adsense advert advertisement advertising alertdialog banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright
    disclaimer disqus gdpr login masthead modal nav navbar navigation newsletter notice pager
    pagination popup promo recommended related replies sidebar signup sponsor sponsored subscribe
    toolbar topbar widget""".split()
)

# Adds ambiguous boilerplate words that are equally common in article section and topic names.
_BOILERPLATE_WORDS = _NON_CONTENT_WORDS | set(
    "alert foot footer header menu reply respond search share sharing side social".split()
)

# Words that describe an element's position, shape or owner but not its purpose.
_GENERIC_WORDS = set(
    """area article articles bar block bottom box button buttons col column container content entry
    global inline inner item items js left link links list main module outer page panel post posts
    primary reader right row secondary section site slot stories top unit user wp wrap
    wrapper""".split()
)

# Tags that do not indicate their content. Other tags require the whole name to match.
_GENERIC_TAGS = {"center", "div", "ol", "p", "ul"}

# Names with these prefixes describe a state or topic, not the element's purpose.
_QUALIFIER_RE = re.compile("(has|with|no|is|tag|category)-")

_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_ALPHANUMERIC_RE = re.compile("[A-Za-z0-9]+")
_NUMBERED_NAME_RE = re.compile(r"([A-Za-z]*)(\d*|\d+x\d+)")
_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class ElementHints(NamedTuple):
    """An element's tag, with flags for boilerplate (``surrounds``) and article markup (``marked``).

    ``sure`` means the label is unambiguous: the element is boilerplate even in the middle of an
    article.
    """

    tag: str
    surrounds: bool
    sure: bool
    marked: bool


def _extract_stable_words(token: str, in_id: bool) -> list[str]:
    """Return the words in an alphanumeric token that are stable across pages.

    Short numbers in class names, as in ``col-8``, are part of the template. A generated name such
    as ``c4ad1f`` is treated as one opaque word, and is dropped from IDs, where it may vary.
    """
    if not (match := _NUMBERED_NAME_RE.fullmatch(token)):
        return [] if in_id else [token.lower()]
    letters, number = match.groups()
    words = [word.lower() for word in _WORD_RE.findall(letters)]
    if number and in_id:
        return [word for word in words if word in _BOILERPLATE_WORDS]
    return [*words, number] if 0 < len(number) <= 2 else words


def _normalize_name(name: str, in_id: bool = False) -> str:
    return "-".join(
        word
        for token in _ALPHANUMERIC_RE.findall(name)
        for word in _extract_stable_words(token, in_id)
    )


@lru_cache(maxsize=4096)
def label_of(tag: str, attributes: str) -> str:
    """Build the normalized label for a start tag."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_RE.findall(attributes)
    }
    names = " ".join(
        attrs.get(key, "") for key in ("class", "role", "itemprop")
    ).split()
    # Use only single-word ARIA labels; a longer one may be a headline containing arbitrary words.
    if len(aria_words := attrs.get("aria-label", "").split()) == 1:
        names += aria_words
    if any(key == "data-ad" or key.startswith("data-ad-") for key in attrs):
        names.append("ad")
    if HIDDEN in attrs or _HIDDEN_STYLE_RE.search(attrs.get("style", "")):
        names.append(HIDDEN)
    label = " ".join([tag, *sorted({*map(_normalize_name, names)} - {""})])
    # Ignore heading IDs, which reflect the heading text rather than the template.
    element_id = (
        "" if tag in HEADINGS else _normalize_name(attrs.get("id", ""), in_id=True)
    )
    return f"{label} #{element_id}" if element_id else label


@lru_cache(maxsize=4096)
def hints(label: str) -> ElementHints:
    """Parse a label into hints. A custom element tag such as ``site-footer`` counts as a name."""
    tag, *names = label.replace(" #", " ").split()
    if "-" in tag:
        names.append(tag)
    is_unambiguous = tag in _NON_CONTENT_TAGS or HIDDEN in names
    is_boilerplate = is_unambiguous or tag == "header"
    stop_words = _GENERIC_WORDS | {"header"} if tag in HEADINGS else _GENERIC_WORDS
    for name in names:
        words = [
            word
            for word in name.split("-")
            if word not in stop_words and not word.isdigit()
        ]
        word_matches = [word in _BOILERPLATE_WORDS for word in words]
        is_eligible = all(word_matches) or tag in _GENERIC_TAGS or "-" in tag
        if any(word_matches) and is_eligible and not _QUALIFIER_RE.match(name):
            is_boilerplate = True
            is_unambiguous = is_unambiguous or words[-1] in _NON_CONTENT_WORDS
    return ElementHints(
        tag, is_boilerplate, is_unambiguous, tag == "article" or "article" in names
    )
