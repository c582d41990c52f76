"""Select the text slots of a wrapper that contain the article.

A wrapper aggregates statistics across all pages of a site: which slots are constant, which are
mostly links, and where the variable prose is. Element names in the template help locate the article.
Inside the article, a name overrides the statistics only if it is unambiguous, such as an ad's name.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain
from math import inf

from playtally.llm.html_names import HEADINGS, hints
from playtally.llm.html_tokens import Block
from playtally.llm.wrappers import GROUP, SLOT, Pattern, align

# Text counts as template text if it is identical on this fraction of a site's distinct pages. The
# minimum page count guards against chance matches, such as a table cell containing "yes".
TEMPLATE_SHARE, _HANDFUL = 0.4, 4

_PARAGRAPH_TAGS = {SLOT, GROUP, "p", "pre", "blockquote", "ul", "ol", "dl", *HEADINGS}
_TITLE_TAGS = {"caption", "dt", "th", *HEADINGS}
_ARTICLE_HINT_BOOST = 3

# Body text shorter than this fraction of the prose that follows it is treated as a summary.
_SUMMARY_SHARE = 0.25

# Upper bound on the average length of a comment byline (author name or date).
_SIGNATURE_CHARS = 32

# Comment section headings in English, German, French and Spanish.
_COMMENT_HEADING_RE = re.compile(
    r"""(\d+ \s)? (reader \s)? (comments? | kommentare? | commentaires? | comentarios?)
        (\s? \(\d+\))? :?
      | \d+ \s (replies | responses)
      | leave \s a \s (comment | reply)""",
    re.IGNORECASE | re.VERBOSE,
)


@dataclass(slots=True, eq=False)
class _Part:
    """A page node (``own``) paired with its matching wrapper node (``known``).

    ``prose`` is the average amount of variable text per page, excluding links and boilerplate.
    A slot is ``fixed`` if it contains template text.
    """

    own: Pattern
    known: Pattern
    tag: str
    surrounds: bool
    sure: bool
    marked: bool
    parent: "_Part | None" = None
    children: list["_Part"] = field(default_factory=list)
    prose: float = 0.0
    fixed: bool = False

    def within(
        self, surroundings: bool = False, but: "_Part | None" = None
    ) -> Iterator["_Part"]:
        """Yield this node and its descendants in document order.

        Skips the subtree at ``but``, and boilerplate descendants unless ``surroundings`` is true.
        """
        stack = [self]
        while stack:
            if (part := stack.pop()) is not but:
                yield part
                stack += (
                    p
                    for p in reversed(part.children)
                    if surroundings or not p.surrounds
                )

    def start(self, after: float = -1) -> float:
        """Return the subtree's first block position greater than ``after``, or infinity if none."""
        positions = (
            block.position for part in self.within() for block in part.own.blocks
        )
        return min(
            (position for position in positions if position > after), default=inf
        )


def _is_link_heavy(slot: Pattern) -> bool:
    return slot.link_chars > 0.8 * slot.chars


def _is_short(slot: Pattern) -> bool:
    return slot.chars < _SIGNATURE_CHARS * slot.occurrences


def _match_wrapper(wrapper: Pattern, page: Pattern) -> _Part:
    """Align a page with its wrapper. Unmatched nodes fall back to their own statistics."""
    parts = [_Part(page, wrapper, *hints(page.label))]
    for part in parts:
        for wrapper_node, page_node in (
            align(part.known, part.own) if part.own.children else ()
        ):
            if page_node:
                part.children.append(
                    _Part(
                        page_node,
                        wrapper_node or page_node,
                        *hints(page_node.label),
                        parent=part,
                    )
                )
        parts += part.children

    min_template_pages = max(TEMPLATE_SHARE * len(wrapper.witnesses), _HANDFUL)
    for part in reversed(parts[1:]):
        if part.tag == SLOT:
            wrapper_node = part.known
            same_text_pages = len(part.known.witnesses)
            # Downweight constant text by the number of distinct pages that contain it.
            part.prose = (
                (wrapper_node.chars - wrapper_node.link_chars)
                / wrapper_node.pages
                / max(same_text_pages, 1) ** 3
            )
            part.fixed = same_text_pages >= min_template_pages
        part.parent.prose += 0 if part.surrounds else part.prose
    return parts[0]


def _get_variable_blocks(part: _Part) -> list[Block]:
    slots = (slot for slot in part.children if not slot.fixed)
    return [block for slot in slots for block in slot.own.blocks]


def _find_headline(parts: Iterable[_Part], tag: str = "h1") -> Block | None:
    """Return the first ``tag`` heading, ignoring template text such as the site name."""
    return min(
        chain(*(_get_variable_blocks(part) for part in parts if part.tag == tag)),
        default=None,
    )


def _encloses_article(part: _Part, page: _Part) -> bool:
    """Return whether an element labeled as boilerplate actually contains the article.

    This can happen with a form, or with a layout container named after its sidebar.
    """
    tags = {node.tag for node in part.within()}
    has_more_prose = part.prose > page.prose
    if "main" in tags and has_more_prose:
        return True
    if part.tag not in ("article", "div", "form") or "p" not in tags:
        return False
    if "h1" in tags:
        return has_more_prose or bool(
            _find_headline(part.within()) and tags & {"article", "main"}
        )
    has_sidebar = any(child.surrounds for child in part.children)
    page_headline = _find_headline(page.within()) or _find_headline(page.within(), "h2")
    return bool(
        has_more_prose
        and has_sidebar
        and not page_headline
        and _find_headline(part.within(), "h2")
    )


def _score_prose(part: _Part) -> float:
    """Score prose per occurrence, using all prose in a marked article and only paragraphs otherwise."""
    if part.marked:
        # A site with few pages may only have duplicates of one article, so count constant text in full.
        non_link_chars = sum(
            node.own.chars - node.own.link_chars for node in part.within()
        )
        prose = _ARTICLE_HINT_BOOST * max(part.prose, non_link_chars, 1)
    elif part.tag in _PARAGRAPH_TAGS:
        return 0.0
    else:
        prose = sum(
            child.prose
            for child in part.children
            if child.tag in _PARAGRAPH_TAGS
            or (
                child.known.repeated
                and all(node.tag == SLOT for node in child.children)
            )
        )
    return prose * part.known.pages / part.known.occurrences


def _find_candidates(page: _Part) -> list[_Part]:
    """Return candidate article nodes, restricted by explicit main or article markup if present."""
    roots = [page]
    for root in roots:
        boilerplate = (
            child
            for part in root.within()
            for child in part.children
            if child.surrounds
        )
        roots += [part for part in boilerplate if _encloses_article(part, page)]
    parts = [part for root in roots for part in root.within()]
    parts = [
        node for part in parts if part.tag == "main" for node in part.within()
    ] or parts
    marked_articles = (part for part in parts if part.marked)
    return [
        part
        for part in marked_articles
        if any(p.tag == "h1" for p in part.within(True))
    ] or parts


def _count_variable_chars(known: Pattern) -> int:
    """Count a wrapper subtree's variable characters across pages, excluding links and boilerplate."""
    variable_nodes = (
        node for node in known.walk(surroundings=False) if node.checksum is None
    )
    return sum(node.chars - node.link_chars for node in variable_nodes)


def _score_body_text(known: Pattern) -> float:
    """Return the average prose of a once-per-page element whose paragraph count varies, else 0."""
    paragraphs = [
        child for child in known.children if hints(child.label).tag in _PARAGRAPH_TAGS
    ]
    count_varies = any(
        child.most * child.pages != child.occurrences for child in paragraphs
    )
    return (
        sum(map(_count_variable_chars, paragraphs)) / known.pages
        if count_varies and known.most == 1
        else 0
    )


def _select_best_candidate(page: _Part) -> _Part:
    """Return the node with the most prose, unless other body text starts sooner after the headline.

    Comments, teasers and sidebars can be longer than the article, but do not appear between it and
    its headline.
    """
    ranked = sorted(_find_candidates(page), key=_score_prose, reverse=True)
    if len(ranked) == 1 or not (
        headline := _find_headline(page.within(surroundings=True))
    ):
        return ranked[0]
    min_score = _SUMMARY_SHARE * _score_prose(ranked[0])
    others = (part for part in ranked[1:] if part.tag not in _PARAGRAPH_TAGS)
    candidates = [
        ranked[0],
        *(part for part in others if _score_body_text(part.known) > min_score),
    ]
    return min(candidates, key=lambda part: part.start(after=headline.position))


def _find_article_containers(page: _Part) -> list[_Part]:
    """Return the best candidate, expanded to its enclosing article or its sibling sections."""
    best = ancestor = _select_best_candidate(page)
    while ancestor and not ancestor.marked:
        ancestor = ancestor.parent
    if ancestor or not best.parent:
        return [ancestor or best]
    if best.tag == "section" or best.parent.tag in _PARAGRAPH_TAGS:
        best = best.parent
        while best.tag in _PARAGRAPH_TAGS:
            best = best.parent
        return [best]
    return [part for part in best.parent.children if part.own.key == best.own.key]


def _is_headline_candidate(part: _Part, container: _Part) -> bool:
    """Return whether a node is an h1, or an h2 that is a container sibling or in the article header."""
    if part.tag != "h2":
        return part.tag == "h1"
    in_header = "header" in part.parent.own.label
    return part.parent is container.parent or (
        in_header and part.parent.parent in (container, container.parent)
    )


def _extract_lead_blocks(container: _Part, body_start: int) -> list[Block]:
    """Return the nearest non-template headline before the body, plus the paragraphs in between."""
    scope, searched = container, None
    while scope:
        # A header may contain the article headline, unless it is the page-level header.
        for part in reversed(
            list(scope.within(scope.parent is not None, but=searched))
        ):
            headline = (
                _get_variable_blocks(part)
                if _is_headline_candidate(part, container)
                else []
            )
            if headline and (lead_range := range(headline[0].position, body_start)):
                paragraphs = (
                    _get_variable_blocks(node)
                    for node in scope.within()
                    if node.tag == "p"
                )
                lead = (
                    block
                    for block in chain(*paragraphs)
                    if block.position in lead_range
                )
                return [headline[0], *lead]
        scope, searched = scope.parent, scope
    return []


def _is_comment(part: _Part) -> bool:
    """Return whether a node looks like a comment: a nested article or a repeated div with a byline.

    Unlike article sections, each such div has exactly one byline and no heading.
    """
    if part.tag != "div" or not part.known.repeated:
        return part.tag == "article"
    slots = [slot for slot in part.within() if slot.tag == SLOT]
    short_slots = [slot for slot in slots if _is_short(slot.known)]
    has_byline = any(
        slot.parent.tag in ("address", "div", "p")
        and slot.known.occurrences == part.known.occurrences
        for slot in short_slots
    )
    has_title = any(slot.parent.tag in _TITLE_TAGS for slot in slots)
    return has_byline and not has_title and len(short_slots) < len(slots)


def _build_content_filter(slots: list[_Part]) -> Callable[[_Part], bool]:
    """Build a predicate that accepts article content and rejects link lists and template text.

    If no body text varies, the pages are duplicates and template text cannot be identified.
    """
    has_variable_text = any(
        slot.known.checksum is None and slot.parent.tag not in _TITLE_TAGS
        for slot in slots
    )

    def is_content(slot: _Part) -> bool:
        is_menu = slot.parent.tag != "p" and _is_link_heavy(slot.known)
        return slot.parent.tag == "h1" or not (
            is_menu or (has_variable_text and slot.fixed)
        )

    return is_content


def _slots(roots: Iterable[_Part], titles: bool = True) -> list[_Part]:
    slots = (part for root in roots for part in root.within() if part.tag == SLOT)
    return [slot for slot in slots if titles or slot.parent.tag not in _TITLE_TAGS]


def _last_position(slots: Iterable[_Part]) -> int:
    return max((max(slot.own.blocks).position for slot in slots), default=-1)


def _find_trailing_comments(
    containers: list[_Part], body_slots: list[_Part]
) -> set[_Part]:
    """Return the slots of comment-like nodes after the rest of the body, provided it has prose."""
    parts = (
        part
        for container in containers
        for part in container.within()
        if part is not container
    )
    candidates = list(filter(_is_comment, parts))
    remaining_slots = set(body_slots).difference(_slots(candidates))
    if not candidates or all(_is_short(slot.known) for slot in remaining_slots):
        return set()
    body_end = _last_position(remaining_slots)
    return set(_slots(part for part in candidates if part.start() > body_end))


def _restore_ambiguous_parts(
    containers: list[_Part], is_content: Callable[[_Part], bool], body_end: float
) -> None:
    """Clear the boilerplate flag on article nodes excluded only because of an ambiguous name.

    A node is restored if it lies between the article start and ``body_end``, and contains article
    content or only titles. At the article boundaries, the name-based classification is kept.
    """
    parts = [
        part for container in containers for part in container.within(surroundings=True)
    ]
    if ambiguous_parts := [part for part in parts if part.surrounds and not part.sure]:
        headline = _find_headline(parts)
        article_start = min(
            containers[0].start(), headline.position if headline else inf
        )
        for part in reversed(ambiguous_parts):
            body_slots = _slots([part], titles=False)
            if article_start < part.start() < body_end and (
                not body_slots or any(map(is_content, body_slots))
            ):
                part.surrounds = False


def _select_content_slots(containers: list[_Part]) -> list[_Part]:
    """Return the containers' slots, excluding link lists, template text and comments.

    Headings that are links or template text are kept if article content follows them.
    """
    is_content = _build_content_filter(slots := _slots(containers))
    body_slots = [
        slot
        for slot in slots
        if slot.parent.tag not in _TITLE_TAGS and is_content(slot)
    ]
    comments = _find_trailing_comments(containers, body_slots)
    body_end = _last_position(slot for slot in body_slots if slot not in comments)
    _restore_ambiguous_parts(containers, is_content, body_end if body_slots else inf)
    return [
        slot
        for slot in _slots(containers)
        if slot not in comments
        if is_content(slot)
        or (slot.parent.tag in _TITLE_TAGS and slot.own.blocks[0].position < body_end)
    ]


def _find_comments_by_heading(
    slots: list[_Part], last_position: int
) -> Iterator[Block]:
    """Yield each comment heading (e.g. "3 comments") that follows prose, and the rest of its parent.

    An article can have its own section named "Comments". To avoid false positives, the heading must
    include a count, recur across the site or be at ``last_position``, and must not be followed by a
    non-comment heading of equal or higher rank.
    """
    heading_slots = (slot for slot in slots if slot.parent.tag in HEADINGS)
    slot_by_heading = {
        block: slot for slot in heading_slots for block in slot.own.blocks
    }
    prose_slots = (
        slot
        for slot in slots
        if slot.parent.tag not in _TITLE_TAGS and not _is_short(slot.known)
    )
    prose_start = min(
        (slot.own.blocks[0].position for slot in prose_slots), default=inf
    )
    comment_starts, min_level = {}, inf
    for block in sorted(slot_by_heading, reverse=True):
        heading = slot_by_heading[block].parent
        wrapper_node = slot_by_heading[block].known
        level = int(heading.tag[1])
        is_recurring = wrapper_node.checksum is not None and wrapper_node.pages > 1
        if block.position < prose_start or not _COMMENT_HEADING_RE.fullmatch(
            block.text
        ):
            min_level = min(min_level, level)
        elif level < min_level and (
            is_recurring
            or block.position == last_position
            or re.search(r"\d", block.text)
        ):
            comment_starts[heading.parent] = block.position
    for element, start in comment_starts.items():
        blocks = (block for part in element.within() for block in part.own.blocks)
        yield from (block for block in blocks if block.position >= start)


def extract_article_text(wrapper: Pattern, page: Pattern) -> str:
    """Return the page's article text in document order, one block per line."""
    containers = _find_article_containers(_match_wrapper(wrapper, page))
    content_slots = _select_content_slots(containers)
    if not (blocks := {block for slot in content_slots for block in slot.own.blocks}):
        return ""
    if not any(slot.parent.tag == "h1" for slot in content_slots):
        blocks.update(_extract_lead_blocks(containers[0], min(blocks).position))
    blocks.difference_update(
        _find_comments_by_heading(content_slots, max(blocks).position)
    )
    return "\n".join(block.text for block in sorted(blocks))
