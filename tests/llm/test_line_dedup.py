"""Tests for line deduplication against a brute-force comparison with all earlier lines."""

from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from playtally.llm.edits import substring_edit_distance, edit_distance
from playtally.llm.line_dedup import dedup_lines, deletion_variants, drop_repeated_lines
from playtally.llm.words import Words
from tests.llm import brute_force
from tests.llm.samples import (
    LONG_TEXT,
    documents,
    apply_random_edits,
    prose,
    with_clashing_columns,
)
from tests.support import assert_rows_equal

LINES = st.lists(st.sampled_from("abc"), max_size=7)


@given(LINES, LINES)
def test_edit_distances_match_brute_force(left, right):
    assert edit_distance(left, right) == brute_force.distance(left, right)
    assert substring_edit_distance(left, right) == brute_force.distance(
        left, right, anywhere=True
    )


@given(LINES, LINES, st.integers(0, 3))
def test_lines_share_deletion_variant_iff_within_max_edits(left, right, max_edits):
    def get_variant_keys(line):
        words = Words([b"other words", " ".join(line).encode()])
        return {
            key
            for line_ids, keys in deletion_variants(words, max_edits)
            for key in keys[line_ids == 1]
        }

    assert bool(get_variant_keys(left) & get_variant_keys(right)) == (
        brute_force.distance(left, right) <= max_edits
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_keeps_first_occurrence_of_each_line(spark, max_edits):
    rng = Random(2)
    base_lines = [
        prose(rng, length, 9) for length in (4, 5, 6, 8, 10, 15, 16, 17, 20, 32)
    ]

    def make_line():
        return " ".join(
            apply_random_edits(rng, rng.choice(base_lines), rng.randrange(4))
        )

    def make_short_line():
        characters = list(
            rng.choice(["今天的天气很好", "https://example.com/a", "see page twelve."])
        )
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(characters))
            characters[pos : pos + rng.randrange(2)] = rng.choice(["", "天", "e", " "])
        return "".join(characters)

    ids = rng.sample(range(-50, 50), 60)
    rows = [
        (
            doc_id,
            "\n".join(factory() for factory in [make_line] * 5 + [make_short_line] * 2),
        )
        for doc_id in ids
    ]
    result_df = dedup_lines(documents(spark, rows), max_edits=max_edits)
    expected = brute_force.repeated_lines(rows, max_edits, min_words=5)
    assert dict(result_df.select("doc_id", "removed_lines").collect()) == expected


def test_short_lines_use_character_edit_distance(spark):
    rows = [
        "今天的天气比昨天好多了\nChapter 1",
        "今天的天气比前天好多了\nChapter 2\n明天的天气比后天好多了",
    ]
    result_df = dedup_lines(documents(spark, rows)).select("doc_id", "removed_lines")
    assert_rows_equal(result_df, [(0, []), (1, [0])])


EDGE_CASE_ROWS = [
    (None, "shared\nmine"),
    *[(1, "shared\n\n\nyes no\n shared\r\nyes so")] * 2,
    (2, None),
    (3, ""),
    (4, "\nshared\n"),
    (5, LONG_TEXT),
    (6, LONG_TEXT.replace("w60000", "changed") + "\nShared"),
]


def test_handles_edge_case_rows(spark):
    assert_rows_equal(
        dedup_lines(with_clashing_columns(documents(spark, EDGE_CASE_ROWS))),
        [
            (None, 1, [0], "mine"),
            *[(1, 1, [4], "shared\n\n\nyes no\nyes so")] * 2,
            (2, 0, [], None),
            (3, 0, [], ""),
            (4, 1, [1], "\n"),
            (5, 0, [], LONG_TEXT),
            (6, 1, [0], "Shared"),
        ],
    )


def test_drops_only_documents_emptied_by_deduplication(spark):
    deduped_df = drop_repeated_lines(documents(spark, EDGE_CASE_ROWS[:-2]))
    assert_rows_equal(deduped_df.select("doc_id"), [(None,), (1,), (1,), (2,), (3,)])
