"""Brute-force reference implementations of the corpus operators."""

import math
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction

Docs = list[tuple[int, str | None]]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def windows(items: list, size: int) -> list[tuple]:
    return [tuple(items[i : i + size]) for i in range(len(items) - size + 1)]


def distance(left: list, right: list, anywhere: bool = False) -> int:
    """Return the edit distance from ``left`` to ``right``, or its closest slice if ``anywhere``."""
    row = [0] * (len(right) + 1) if anywhere else list(range(len(right) + 1))
    for left_item in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_item != right_item),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def unrepeated_words(docs: Docs, size: int) -> list[list[str]]:
    """Return each document's words that are not covered by a duplicate n-gram."""
    tokenized_docs = [words(text) for _, text in docs]
    ngram_counts = Counter(
        ngram for tokens in tokenized_docs for ngram in windows(tokens, size)
    )
    deduped_docs = []
    for tokens in tokenized_docs:
        covered = [False] * len(tokens)
        for i, ngram in enumerate(windows(tokens, size)):
            if ngram_counts[ngram] > 1:
                covered[i : i + size] = [True] * size
        deduped_docs.append(
            [word for word, is_covered in zip(tokens, covered) if not is_covered]
        )
    return deduped_docs


def repeated_lines(docs: Docs, max_edits: int, min_words: int) -> dict[int, list[int]]:
    """Map each document ID to the indices of lines that are near-duplicates of any earlier line."""

    def is_near_duplicate(*pair: list[str]) -> bool:
        if max(map(len, pair)) < min_words:
            pair = [" ".join(line) for line in pair]
            max_distance = max_edits * all(len(line.encode()) >= 16 for line in pair)
        else:
            max_distance = max_edits * all(len(line) >= min_words for line in pair)
        return (
            abs(len(pair[0]) - len(pair[1])) <= max_distance
            and distance(*pair) <= max_distance
        )

    seen_lines, duplicates = [], {}
    for doc_id, text in sorted(docs):
        duplicates[doc_id] = []
        for line_no, line in enumerate(map(words, (text or "").split("\n"))):
            if line and any(is_near_duplicate(line, other) for other in seen_lines):
                duplicates[doc_id].append(line_no)
            seen_lines.append(line)
    return duplicates


def shingles(text: str | None) -> set[tuple]:
    tokens = words(lowered(text))
    return set(windows(tokens, min(5, len(tokens)))) if tokens else set()


def connected_components(
    docs: Docs, threshold: str
) -> list[tuple[int, int, int, bool]]:
    """Cluster documents by the Jaccard similarity of their shingles.

    Return (ID, shingle count, minimum ID in the component, whether it is that minimum) per document.
    """
    shingle_sets = {doc_id: shingles(text) for doc_id, text in docs}
    postings, components = defaultdict(list), {}
    for doc_id, doc_shingles in shingle_sets.items():
        component = {doc_id}
        for other_id, overlap in Counter(
            other_id for shingle in doc_shingles for other_id in postings[shingle]
        ).items():
            if Fraction(
                overlap, len(doc_shingles) + len(shingle_sets[other_id]) - overlap
            ) >= Fraction(threshold):
                component |= components[other_id]
        components |= dict.fromkeys(component, component)
        for shingle in doc_shingles:
            postings[shingle].append(doc_id)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(component), doc_id == min(component))
        for doc_id, component in components.items()
    ]


def count_greedy_pieces(word: bytes, vocab: set[bytes]) -> int:
    """Count greedy longest-match tokens in the space-prefixed word; return 0 if tokenizing fails."""
    remaining, count = b" " + word, 0
    while remaining:
        match_len = next(
            (
                n
                for n in range(min(len(remaining), 200), 0, -1)
                if remaining[:n] in vocab
            ),
            0,
        )
        if not match_len:
            return 0
        remaining, count = remaining[match_len:], count + 1
    return count


def count_phrases(text: bytes, sample: bytes) -> int:
    """Count phrases in a greedy parse of ``text`` into substrings of ``sample`` or unknown bytes."""
    start = count = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        start, count = end, count + 1
    return count


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """Find the spans of the three fixed secret patterns by scanning character by character."""
    upper = string.ascii_uppercase
    digits = string.digits
    lower_text = lowered(text)

    def consume(pos: int, allowed: str, max_chars: float = math.inf) -> int:
        start = pos
        while pos < len(text) and text[pos] in allowed and pos - start < max_chars:
            pos += 1
        return pos

    def match_assignment(pos: int) -> tuple[int, bool] | None:
        for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            operator_pos = consume(consume(pos + len(name), "\"'", 1), " ")
            value_start = consume(consume(operator_pos + 1, " "), "\"'", 1)
            end = consume(value_start, f"{string.ascii_letters}{digits}+/_.=-")
            if (
                lower_text.startswith(name, pos)
                and consume(operator_pos, ":=", 1) > operator_pos
                and end > value_start
            ):
                return end, end - value_start >= 12
        return None

    def match_access_key(pos: int) -> tuple[int, bool] | None:
        end = consume(pos, upper + digits)
        return (end, end - pos >= 18) if text.startswith("AKIA", pos) else None

    def match_hex(pos: int) -> tuple[int, bool] | None:
        end = consume(pos, f"{digits}abcdef")
        return (end, end - pos >= 16) if end > pos else None

    spans = []
    for kind, matcher in {
        "assign": match_assignment,
        "access": match_access_key,
        "hex": match_hex,
    }.items():
        pos = 0
        while pos < len(text):
            end, is_long_enough = matcher(pos) or (pos + 1, False)
            spans += [(kind, pos, end)] * is_long_enough
            pos = end
    return sorted(spans, key=lambda span: span[1])


def markov_log2_probability(
    token: str, samples: list[str], alphabet_size: int
) -> float:
    """Return the token's log2 probability, interpolating character models of order 0, 1 and 2."""
    trigrams = [trigram for sample in samples for trigram in windows(f"  {sample}", 3)]
    log_prob = 0.0
    for target in windows(f"  {token}", 3):
        prob = 1 / alphabet_size
        for start in (2, 1, 0):
            next_chars = [
                trigram[2]
                for trigram in trigrams
                if trigram[start:2] == target[start:2]
            ]
            num_distinct = len(set(next_chars)) or 1
            estimate = (next_chars.count(target[2]) + num_distinct * prob) / (
                len(next_chars) + num_distinct
            )
            prob = 0.8 * estimate + 0.2 * prob
        log_prob += math.log2(prob)
    return log_prob


def bm25_top_documents(
    docs: Docs, items: Docs, top_k: int, k1: int = 12, b: int = 25
) -> list[tuple]:
    """Return (item ID, rank, document ID, integer BM25 score) for each item's top documents."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall("[0-9a-z\x80-\U0010ffff]+", lowered(text))

    corpus = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if tokenize(text)
    ]
    total_terms = sum(tf.total() for _, tf in corpus)
    doc_freq = Counter(t for _, tf in corpus for t in tf)

    def score_document(tf: Counter, query_terms: list[str]) -> int:
        length_norm = 100 - b + b * tf.total() * len(corpus) // total_terms
        return sum(
            math.floor(
                1000 * math.log((2 * len(corpus) + 2) / (2 * doc_freq[term] + 1))
            )
            * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
            for term in query_terms
            if term in tf
        )

    rows = []
    for item_id, text in set(items):
        hits = [
            (doc_id, score)
            for doc_id, tf in corpus
            if (score := score_document(tf, tokenize(text)))
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        rows += [(item_id, rank, *hit) for rank, hit in enumerate(hits[:top_k], 1)]
    return rows


def trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return each prefix trie node's columns, followed by the IDs of conversations ending there."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    leaf_counts, saved_chars = Counter(), Counter()
    for prefix, conv_ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not child_counts[prefix]
            saved_chars[prefix[:depth]] += (
                (len(conv_ids) - 1) * len(prefix[-1][1]) if prefix else 0
            )
    return [
        (
            conv_ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(conv_ids),
            child_counts[prefix],
            leaf_counts[prefix],
            saved_chars[prefix],
            [
                conv_id
                for conv_id in conv_ids
                if len(conversations[conv_id]) == len(prefix)
            ],
        )
        for prefix, conv_ids in ids_by_prefix.items()
    ]
