"""Tests for benchmark decontamination, checked against brute-force edit distances."""

from random import Random

import pytest

from playtally.llm.decontamination import drop_contaminated, find_benchmark_items
from playtally.llm.leak_search import MatchConfig, PassageIndex
from playtally.llm.queries import read_table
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

# Synthetic benchmark question.
QUESTION = "Wie groß ist die Straße, wenn sieben Häuser an ihr stehen?"


def make_benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def matches(items, texts, **settings):
    index = PassageIndex(
        [" ".join(item).encode() for item in items], MatchConfig(**settings)
    )
    matches_by_text = [[] for _ in texts]
    for text_idx, item_idx, edits in index.matches(
        Words([" ".join(text).encode() for text in texts])
    ):
        matches_by_text[text_idx].append((item_idx, edits))
    return matches_by_text


def make_contaminated_words(rng, item, num_edits):
    prefix, suffix = (prose(rng, rng.choice([0, 3, 25])) for _ in range(2))
    return [*prefix, *apply_random_edits(rng, item, num_edits), *suffix]


@pytest.mark.parametrize("length", [8, 14, 27, 60, 150])
def test_recall_at_max_edit_distance(length):
    rng = Random(length)
    items = [prose(rng, length) for _ in range(400)]
    matches_by_text = matches(
        items,
        [
            make_contaminated_words(rng, item, MatchConfig().max_edits(length))
            for item in items
        ],
    )
    assert sum(bool(text_matches) for text_matches in matches_by_text) >= 0.98 * len(
        items
    )


@pytest.fixture(scope="module")
def haystack():
    """Return benchmark items, texts, and each text's brute-force matches within the edit limit."""
    rng = Random(8)
    items = [prose(rng, length, 12) for length in (8, 9, 14, 14, 20, 33, 70)]
    texts = [
        make_contaminated_words(rng, item, edits)
        for item in items
        for edits in (0, 1, 2, 4, 7)
    ]
    texts += [prose(rng, 200, 12), items[2] + items[3], items[5][:16], items[5][16:]]
    items += [items[6][10 : 10 + length] for length in (1, 2, 3, 5, 7)]
    expected = [
        [
            (item_idx, edits)
            for item_idx, item in enumerate(items)
            if (edits := brute_force.distance(item, text, anywhere=True))
            <= 0.15 * len(item)
            if len(item) >= 8 or not edits
        ]
        for text in texts
    ]
    return items, texts, expected


@pytest.mark.parametrize("skip_hopeless", [True, False])
def test_matches_and_distances_equal_brute_force(haystack, skip_hopeless):
    items, texts, expected = haystack
    assert matches(items, texts, recall=0.9999, skip_hopeless=skip_hopeless) == expected


def test_join_strategy_matches_brute_force(spark, haystack):
    items, texts, expected = haystack
    benchmark_df = make_benchmark(spark, list(enumerate(map(" ".join, items))))
    config = MatchConfig(recall=0.9999, broadcast_bytes=0)
    result_df = find_benchmark_items(
        documents(spark, map(" ".join, texts)), benchmark_df, matching=config
    )
    rows = sorted(result_df.collect())
    assert [
        [(match.item_id, match.edits) for match in row.matches] for row in rows
    ] == expected


def test_join_strategy_matches_broadcast_without_copying_corpus(spark, medium_dir):
    docs_df = read_table(spark, medium_dir)
    benchmark_df = read_table(spark, medium_dir, "benchmark")
    joined_df = find_benchmark_items(
        docs_df, benchmark_df, matching=MatchConfig(broadcast_bytes=100)
    )
    assert_rows_equal(joined_df, find_benchmark_items(docs_df, benchmark_df))
    intermediate_files = set(joined_df.inputFiles()) - set(docs_df.inputFiles())
    assert spark.read.parquet(*intermediate_files).columns == [
        "row_id",
        "row_hash",
        "matches",
    ]


@pytest.mark.parametrize("broadcast_bytes", [60, 10**6])
def test_handles_edge_case_documents_and_items(spark, broadcast_bytes):
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, QUESTION.lower()),
        (3, None),
        (4, ""),
        (5, "w1 w2"),
    ]
    items += [(None, "今天的天气比昨天好多了")]
    rows = [
        (None, f"so: «{QUESTION.upper()}»!!"),
        *[(1, QUESTION.replace("sieben ", ""))] * 2,
        (2, None),
        (3, ""),
        (4, f"{LONG_TEXT} 我说今天的天气比昨天好多了。"),
        (5, QUESTION[:40]),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    config = MatchConfig(broadcast_bytes=broadcast_bytes)
    assert_rows_equal(
        find_benchmark_items(docs_df, make_benchmark(spark, items), matching=config),
        [
            (None, True, [(1, False, 0, False), (2, False, 0, False)]),
            *[(1, True, [(1, False, 1, False), (2, False, 1, False)])] * 2,
            *((doc_id, False, []) for doc_id in (2, 3, 5)),
            (4, True, [(None, False, 0, False), (5, False, 0, True)]),
        ],
    )


def test_single_long_line_of_item_is_partial_match(spark):
    item = f"Lies die Aufgabe genau.\n{QUESTION}"
    docs_df = documents(spark, [item, QUESTION, "Lies die Aufgabe genau."])
    assert_rows_equal(
        find_benchmark_items(docs_df, make_benchmark(spark, [(1, item)])),
        [
            (0, True, [(1, False, 0, False)]),
            (1, True, [(1, True, 0, False)]),
            (2, False, []),
        ],
    )


def test_short_items_require_exact_match_and_weak_matches_are_not_contamination(spark):
    benchmark_df = make_benchmark(spark, [(1, "Who wrote the Blue Book?"), (2, "book")])
    docs_df = documents(
        spark, ["Tell me who wrote the blue book.", "Who wrote the red book?"]
    )
    assert_rows_equal(
        find_benchmark_items(docs_df, benchmark_df).select(
            "doc_id", "contaminated", "matches.weak"
        ),
        [(0, True, [False, True]), (1, False, [True])],
    )


@pytest.mark.parametrize("items", [[], [(1, "?!")]])
def test_empty_benchmark_drops_no_documents(spark, items):
    docs_df = documents(spark, [QUESTION, None])
    config = MatchConfig(broadcast_bytes=0)
    assert_rows_equal(
        drop_contaminated(docs_df, make_benchmark(spark, items), matching=config),
        docs_df,
    )
