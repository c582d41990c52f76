"""Tests for repeated span removal against a brute-force count of every window."""

from random import Random

import pytest

from playtally.llm.substring_dedup import remove_repeated_spans
from tests.llm import brute_force
from tests.llm.samples import (
    LONG_TEXT,
    documents,
    apply_random_edits,
    prose,
    with_clashing_columns,
)
from tests.support import assert_rows_equal


def assert_matches_brute_force(spark, texts, window, **options):
    actual = remove_repeated_spans(documents(spark, texts), window=window, **options)
    expected_words = brute_force.unrepeated_words(list(enumerate(texts)), window)
    rows = sorted(actual.collect())
    assert [brute_force.words(row.text) for row in rows] == expected_words
    assert [row.n_words - row.n_removed for row in rows] == [
        len(words) for words in expected_words
    ]
    assert 0 < sum(row.n_removed for row in rows) < sum(row.n_words for row in rows)


@pytest.mark.parametrize("group_size", [2, 1024])
def test_handles_shared_passages_near_duplicates_and_branches(spark, group_size):
    rng = Random(1)
    passage = prose(rng, 60)
    long_doc = prose(rng, 1500)
    texts = [apply_random_edits(rng, long_doc, num_edits) for num_edits in (0, 5, 40)]
    for _ in range(120):
        start = rng.randrange(30)
        shared_span = passage[start : start + rng.choice([20, 34, 35, 36, 60])]
        texts.append([*prose(rng, 30, 2), *shared_span, *prose(rng, 30, 2)])
    texts += [["again"] * 36, ["once"] * 35, ["a", "b", "c"] * 13, ["x", "y", "z"] * 12]
    assert_matches_brute_force(
        spark, [" ".join(text) for text in texts], 35, group_size=group_size
    )


@pytest.mark.parametrize(("window", "kmer"), [(12, 1), (12, 5), (12, 12)])
def test_handles_highly_branched_graph(spark, window, kmer):
    rng = Random(kmer)
    texts = [" ".join(prose(rng, rng.randrange(90), 2)) for _ in range(30)]
    assert_matches_brute_force(spark, texts, window, kmer=kmer, group_size=20)


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "a b c d"),
        (1, " one\ttwo\na\nb   c three\n\nfour "),
        *[(2, "twice the same")] * 2,
        (2, "but not this"),
        (3, None),
        (4, " "),
        (5, LONG_TEXT),
        (6, f"{LONG_TEXT}\xa0tail end"),
    ]
    actual = remove_repeated_spans(
        with_clashing_columns(documents(spark, rows)), window=3, kmer=2
    )
    assert_rows_equal(
        actual,
        [
            (None, 4, 3, [(0, 3)], "d"),
            (1, 7, 3, [(2, 5)], "one\ttwo three\n\nfour"),
            *[(2, 3, 3, [(0, 3)], "")] * 2,
            (2, 3, 0, [], "but not this"),
            (3, 0, 0, [], ""),
            (4, 0, 0, [], ""),
            (5, 120_000, 119_999, [(0, 119_999)], "w119999"),
            (6, 120_001, 119_999, [(0, 119_999)], "w119999\xa0tail end"),
        ],
    )
