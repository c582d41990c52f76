"""Wrapper induction: infer union-free regular expressions that describe a site's pages.

The tokens of a single page form an initial wrapper, which is generalised by aligning it with other
pages: mismatched texts become a text slot, a node present on only one side becomes optional, and
consecutive repeats become a repeated group (Crescenzi, Mecca and Merialdo, "RoadRunner", VLDB
2001). Two wrappers align the same way, so wrappers built from separate sets of pages can be merged.
"""

import json
import zlib
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from operator import attrgetter

from playtally.llm.html_names import hints
from playtally.llm.html_tokens import END, Block, Token

SLOT, GROUP, PAGE = "#text", "#group", "#page"

# Cap on distinct pages tracked. Text shared by this many pages is unlikely to match by chance.
_WITNESS_LIMIT = 100

# Without a class or an ID, these tags are uninformative, so they are keyed by their children.
_GENERIC_LABELS = {"div", "table", "tr", "td", GROUP}


@dataclass(slots=True, eq=False)
class Pattern:
    """A wrapper node (element, group of elements or text slot) with its accumulated statistics.

    Patterns with the same structural role share a ``key``. ``checksum`` is the checksum of a slot's
    texts as long as they are identical on every page, and None once they differ. Until then,
    ``witnesses`` holds the fingerprints of the distinct pages with those texts; on the root, it
    covers all of the wrapper's distinct pages. ``most`` is the maximum number of occurrences on one
    page. Only single-page patterns retain their ``blocks``.
    """

    label: str
    key: str
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    occurrences: int = 1
    most: int = 1
    chars: int = 0
    link_chars: int = 0
    checksum: int | None = None
    witnesses: frozenset[int] = frozenset()
    children: list["Pattern"] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)

    @property
    def kind(self) -> str:
        """The label without its ID if other names remain, as some sites generate IDs per page."""
        label_without_id = self.label.partition(" #")[0]
        return label_without_id if " " in label_without_id else self.label

    def walk(self, surroundings: bool = True) -> Iterator["Pattern"]:
        """Traverse in pre-order. Skip subtrees labelled as boilerplate unless ``surroundings``."""
        stack = [self]
        while stack:
            pattern = stack.pop()
            if surroundings or not hints(pattern.label).surrounds:
                yield pattern
                stack += reversed(pattern.children)

    def size(self) -> int:
        """Return the number of nodes in this subtree, including its root."""
        return sum(1 for _ in self.walk())

    def __str__(self) -> str:
        rendered = []
        for pattern in reversed(list(self.walk())):
            inner = "".join(rendered.pop() for _ in pattern.children)
            if pattern.label == SLOT:
                inner = "#TEXT" if pattern.checksum is None else "#FIXED"
            elif pattern.label not in (GROUP, PAGE):
                inner = f"<{pattern.label}>{inner}</>"
            quantifier = ["", "?", "+", "*"][pattern.optional + 2 * pattern.repeated]
            rendered.append(f"({inner}){quantifier}" if quantifier else inner)
        return rendered.pop()


_get_serializable_fields = attrgetter(
    *Pattern.__slots__[: Pattern.__slots__.index("witnesses")]
)


def dumps(wrapper: Pattern) -> str:
    """Serialize a wrapper to flat JSON, excluding all page text."""
    witness_set_ids = {}
    rows = [
        [
            *_get_serializable_fields(node),
            witness_set_ids.setdefault(node.witnesses, len(witness_set_ids)),
            len(node.children),
        ]
        for node in wrapper.walk()
    ]
    return json.dumps([rows, list(map(sorted, witness_set_ids))], separators=(",", ":"))


def loads(text: str) -> Pattern:
    """Deserialize a wrapper from the JSON produced by ``dumps``."""
    rows, witness_lists = json.loads(text)
    stack = []
    witness_sets = list(map(frozenset, witness_lists))
    for *values, witness_set_id, num_children in reversed(rows):
        children = [stack.pop() for _ in range(num_children)]
        stack.append(Pattern(*values, witness_sets[witness_set_id], children))
    return stack.pop()


def _make_element(label: str, children: list[Pattern]) -> Pattern:
    key = label
    if label in _GENERIC_LABELS:
        key += f"/{zlib.crc32(' '.join(child.key for child in children).encode())}"
    return Pattern(label, key, children=children)


def _lcs_indices(left: list[str], right: list[str]) -> Iterator[tuple[int, int]]:
    """Yield the index pairs of a longest common subsequence in order, then the two input lengths.

    Each row of the DP table is one integer, with a zero bit where the subsequence grows (Hyyrö,
    "Bit-parallel LCS-length computation revisited", 2004).
    """
    match_masks = defaultdict(int)
    for bit_idx, symbol in enumerate(reversed(left)):
        match_masks[symbol] |= 1 << bit_idx
    rows = [(1 << len(left)) - 1]
    for symbol in reversed(right):
        matched = rows[-1] & match_masks[symbol]
        rows.append((rows[-1] + matched | rows[-1] - matched) & rows[0])
    left_idx = right_idx = 0
    while left_idx < len(left) and right_idx < len(right):
        if left[left_idx] == right[right_idx]:
            yield left_idx, right_idx
            left_idx, right_idx = left_idx + 1, right_idx + 1
        elif rows[len(right) - right_idx] >> len(left) - 1 - left_idx & 1:
            left_idx += 1
        else:
            right_idx += 1
    yield len(left), len(right)


def _align_by_keys(
    left: list[Pattern], right: list[Pattern], by: tuple[str, ...]
) -> Iterator[tuple]:
    if not by or not left or not right:
        yield from ((pattern, None) for pattern in left)
        yield from ((None, pattern) for pattern in right)
        return
    left_start, right_start = 0, 0
    key_lists = (
        [getattr(pattern, by[0]) for pattern in side] for side in (left, right)
    )
    for left_idx, right_idx in _lcs_indices(*key_lists):
        yield from _align_by_keys(
            left[left_start:left_idx], right[right_start:right_idx], by[1:]
        )
        if left_idx < len(left):
            yield left[left_idx], right[right_idx]
        left_start = left_idx + 1
        right_start = right_idx + 1


def _group_matching_runs(
    patterns: list[Pattern], templates: list[Pattern]
) -> list[Pattern]:
    """Group each run of patterns that matches one repetition of a group in ``templates``."""
    for template in templates:
        if template.label == GROUP and template.children:
            keys = [child.key for child in template.children]
            result = []
            for pattern in patterns:
                result.append(pattern)
                run = result[-len(keys) :] if pattern.key == keys[-1] else []
                if [node.key for node in run] == keys:
                    pages = max(node.pages for node in run)
                    result[-len(keys) :] = [
                        Pattern(GROUP, template.key, pages=pages, children=run)
                    ]
            patterns = result
    return patterns


def align(
    left: Pattern, right: Pattern
) -> Iterable[tuple[Pattern | None, Pattern | None]]:
    """Pair both patterns' children in order by key, label or kind, using None where unmatched."""
    if [child.key for child in left.children] == [
        child.key for child in right.children
    ]:
        return zip(left.children, right.children)
    sides = _group_matching_runs(left.children, right.children), _group_matching_runs(
        right.children, left.children
    )
    return _align_by_keys(*sides, by=("key", "label", "kind"))


def _merge_evidence(target: Pattern, source: Pattern, same_page: bool) -> None:
    target.optional |= source.optional
    target.repeated |= source.repeated
    target.pages += 0 if same_page else source.pages
    target.occurrences += source.occurrences
    target.most = target.occurrences if same_page else max(target.most, source.most)
    if target.label == SLOT:
        target.chars += source.chars
        target.link_chars += source.link_chars
        if same_page:
            target.blocks += source.blocks
        if target.checksum != source.checksum:
            target.checksum = target.checksum + source.checksum if same_page else None
            target.witnesses = frozenset()
    if 0 < len(target.witnesses) < _WITNESS_LIMIT:
        target.witnesses = _union_witnesses(target.witnesses, source.witnesses)


@lru_cache(maxsize=256)
def _union_witnesses(
    witnesses: frozenset[int], others: frozenset[int]
) -> frozenset[int]:
    """Return the capped union of two witness sets, cached so a template's slots share one set."""
    return frozenset(sorted(witnesses | others)[:_WITNESS_LIMIT])


def generalise(wrapper: Pattern, other: Pattern, same_page: bool = False) -> None:
    """Merge ``other`` into ``wrapper`` in place. Nodes from ``other`` are reused, not copied."""
    stack = [(wrapper, other)]
    while stack:
        target, source = stack.pop()
        _merge_evidence(target, source, same_page)
        if target.label != SLOT:
            pairs = list(align(target, source))
            target.children = [left or right for left, right in pairs]
            for left, right in pairs:
                if left and right:
                    stack.append((left, right))
                else:
                    (left or right).optional = True


def prune_rare_nodes(wrapper: Pattern, max_nodes: int) -> None:
    """Prune the wrapper to at most ``max_nodes`` nodes, keeping those found on the most pages.

    A node missing from the wrapper is classified from its own page alone. For a rare node, this
    loses little information.
    """
    nodes_by_frequency = sorted(wrapper.walk(), key=lambda pattern: -pattern.pages)
    retained_nodes = set(nodes_by_frequency[:max_nodes])
    for pattern in retained_nodes:
        pattern.children = [
            child for child in pattern.children if child in retained_nodes
        ]


def _append_or_merge(siblings: list[Pattern], pattern: Pattern) -> None:
    """Append ``pattern`` to ``siblings``, or merge it into the last sibling if their keys match."""
    if siblings and siblings[-1].key == pattern.key:
        siblings[-1].repeated = True
        generalise(siblings[-1], pattern, same_page=True)
    else:
        siblings.append(pattern)


def shortest_periods(keys: Sequence[Hashable]) -> list[int]:
    """Return the period of the shortest tandem repeat starting at each index, or 0 if none.

    Uses prefix doubling to assign IDs to runs of 1, 2, 4, ... keys. A period between two such sizes
    appears as two pairs of equal IDs, one at the start of the repeat unit and one at its end.
    """
    periods, run_ids, size = [0] * len(keys), keys, 1
    while len(set(run_ids)) < len(run_ids):
        last_seen = {}
        next_occurrence = [0] * len(run_ids)
        for idx in reversed(range(len(run_ids))):
            next_idx = next_occurrence[idx] = last_seen.get(run_ids[idx], len(keys))
            last_seen[run_ids[idx]] = idx
            while not periods[idx] and next_idx - idx < min(
                2 * size, len(keys) - next_idx + 1
            ):
                if (
                    next_idx - idx >= size
                    and run_ids[next_idx - size] == run_ids[2 * next_idx - idx - size]
                ):
                    periods[idx] = next_idx - idx
                next_idx = next_occurrence[next_idx]
        pair_ids = {}
        run_ids = [
            pair_ids.setdefault(pair, len(pair_ids))
            for pair in zip(run_ids, run_ids[size:])
        ]
        size *= 2
    return periods


def _collapse_repeated_groups(siblings: list[Pattern]) -> list[Pattern]:
    """Collapse runs such as a b a b into the repeated group (a b)+, for groups of any length."""
    keys = [pattern.key for pattern in siblings]
    if len(set(keys)) > len(keys) - 2:
        return siblings
    periods = shortest_periods(keys)
    collapsed = []
    idx = 0
    while idx < len(keys):
        if unit := keys[idx : idx + periods[idx]]:
            while keys[idx : idx + len(unit)] == unit:
                _append_or_merge(
                    collapsed, _make_element(GROUP, siblings[idx : idx + len(unit)])
                )
                idx += len(unit)
        else:
            collapsed.append(siblings[idx])
            idx += 1
    return collapsed


def _assign_page_fingerprint(page: Pattern) -> None:
    """Compute the page's fingerprint and store it in ``witnesses`` on the page and its slots.

    Duplicate pages are identified by their headings and text; they may differ in links and in
    elements labelled as boilerplate.
    """
    nodes = list(page.walk())
    heading_slots = (
        slot
        for node in nodes
        if node.label[:2] in ("h1", "h2")
        for slot in node.children
    )
    text_slots = (
        node for node in page.walk(surroundings=False) if node.chars > node.link_chars
    )
    page.witnesses = frozenset(
        [sum(node.checksum or 0 for node in [*heading_slots, *text_slots] or nodes)]
    )
    for node in nodes:
        if node.label == SLOT:
            node.witnesses = page.witnesses


def build_page_pattern(tokens: Iterable[Token]) -> Pattern:
    """Build the wrapper for a single page, storing the page's text blocks in its slots."""
    label_stack, children_stack = [], [[]]
    for token in tokens:
        if token is END:
            element = _make_element(
                label_stack.pop(), _collapse_repeated_groups(children_stack.pop())
            )
            _append_or_merge(children_stack[-1], element)
        elif isinstance(token, Block):
            slot = Pattern(
                SLOT, SLOT, chars=len(token.text), link_chars=token.link_chars
            )
            slot.checksum, slot.blocks = zlib.crc32(token.text.encode()), [token]
            _append_or_merge(children_stack[-1], slot)
        else:
            label_stack.append(token)
            children_stack.append([])
    _assign_page_fingerprint(
        page := _make_element(PAGE, _collapse_repeated_groups(children_stack[0]))
    )
    return page
