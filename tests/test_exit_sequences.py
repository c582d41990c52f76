"""Tests for mined patterns and support counts against brute-force subsequence enumeration."""

from collections import Counter
from itertools import combinations, pairwise
from math import sqrt
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playtally.models.exits import exit_sequences, exit_signals
from playtally.models.sequence_mining import (
    PatternTrie,
    SortedSequences,
    mine_frequent_patterns,
)
from playtally.operators.devices import flatten_events
from playtally.operators.window import ExportWindow
from tests.builders import day, event, frame
from tests.support import assert_rows_equal, temporary_setting

STEPS_SCHEMA = "sequence int, ts long, item string"
WINDOW = ExportWindow(day(0), day(9))


def brute_force_supports(steps):
    supports = Counter()
    for sequence_id in {sequence for sequence, _, _ in steps}:
        ordered = sorted(
            {
                (ts, item)
                for sequence, ts, item in steps
                if sequence == sequence_id and item
            }
        )
        subseqs = (
            subseq
            for size in range(1, len(ordered) + 1)
            for subseq in combinations(ordered, size)
        )
        increasing = (
            subseq
            for subseq in subseqs
            if all(a[0] < b[0] for a, b in pairwise(subseq))
        )
        supports.update({tuple(item for _, item in subseq) for subseq in increasing})
    return supports


def generate_random_steps(seed, num_sequences):
    rng = Random(seed)
    return [
        (sequence, rng.randrange(-4, 8), rng.choice([*"aaabbA😀", None]))
        for sequence in range(num_sequences)
        for _ in range(rng.randrange(13))
    ]


@pytest.mark.parametrize(
    ("batch_rows", "patterns_at_once"), [("10000", 200_000), ("3", 9000)]
)
def test_support_counts_match_brute_force(spark, batch_rows, patterns_at_once):
    steps = generate_random_steps(1, 60)
    background_steps = generate_random_steps(2, 40)
    supports = brute_force_supports(steps)
    background_supports = brute_force_supports(background_steps)
    expected = [
        (list(p), count, background_supports[p])
        for p, count in supports.items()
        if count >= 3
    ]
    assert max(len(pattern) for pattern, _, _ in expected) >= 5
    with temporary_setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows
    ):
        steps_df, background_df = (
            spark.createDataFrame(rows, STEPS_SCHEMA)
            for rows in (steps * 2, background_steps)
        )
        assert_rows_equal(
            mine_frequent_patterns(steps_df, 3, background_df, patterns_at_once),
            expected,
        )


@given(*[st.lists(st.integers(0, 2), max_size=6)] * 3)
def test_joined_segment_masks_equal_mask_of_concatenation(earlier, later, pattern):
    subpatterns = sorted({tuple(pattern[a:b]) for a in range(7) for b in range(7)})
    trie = PatternTrie(subpatterns)

    def contains_subsequence(segment, subpattern):
        remaining = iter(segment)
        return all(code in remaining for code in subpattern)

    def build_mask(segment):
        mask = np.zeros(trie.size, bool)
        mask[trie.wanted] = [
            contains_subsequence(segment, subpattern) for subpattern in subpatterns
        ]
        return mask

    assert (
        trie.joined(build_mask(earlier), build_mask(later))
        == build_mask(earlier + later)
    ).all()


def test_long_sequence_is_split_across_partitions(spark):
    item_expr = "CASE id WHEN 7 THEN 'first' WHEN 20000 THEN 'mid' WHEN 39990 THEN 'last' ELSE 'x' END"
    steps_df = spark.range(40_000).selectExpr(
        "'flood' AS sequence", "id AS ts", f"{item_expr} AS item"
    )
    sequences = SortedSequences(steps_df, ["first", "mid", "last", "x"])
    partition_sizes = sequences.moments.groupBy(F.spark_partition_id()).count()
    assert partition_sizes.agg(F.max("count")).first()[0] < 10_000
    patterns = [(0, 1, 2), (0, 2, 1), (3,) * 7 + (0, 3, 2), (3,) * 8 + (0,), (1, 1)]
    assert_rows_equal(sequences.supports(patterns), [(0, 1), (2, 1)])


def test_only_last_session_of_inactive_device_is_an_exit(spark):
    def build_session(user, day_offset, *names):
        return [
            event(name, user, day_offset, 700 * n)
            for n, name in enumerate(("session_start", *names))
        ]

    rows = [
        *build_session("a", 0, "level_win"),
        *build_session(
            "a", 1, "level_lose", "screen_view", "ad_impression", "level_lose"
        ),
        *build_session(
            "b", 0, "level_lose", "ad_impression", "level_win", "level_lose"
        ),
        event("level_lose", "empty", 0),
        *build_session("empty", 1),
        *build_session("tied", 0),
        *[event("level_lose", "tied", 0)] * 2,
        *build_session("active", 9, "level_lose", "level_lose"),
    ]
    actual = exit_sequences(
        flatten_events(frame(spark, rows), WINDOW), min_share=0.5, min_exits=1
    )
    assert_rows_equal(
        actual,
        [(["level_lose"], 3, 4, 0.75, 1.125), (["level_lose"] * 2, 2, 3, 0.5, 1.0)],
    )


def collect_signals_by_pattern(spark, counts, total_exits, total_sessions):
    rows = [
        (
            list(pattern),
            exits,
            n,
            exits / total_exits,
            exits / total_exits / (n / total_sessions),
        )
        for pattern, (exits, n) in counts.items()
    ]
    schema = "pattern array<string>, exits long, sessions long, exit_share double, lift double"
    signals = exit_signals(spark.createDataFrame(rows, schema)).collect()
    return {"".join(row.pattern): row for row in signals}


def test_pattern_is_compared_with_strongest_subpattern(spark):
    counts = {"a": (60, 100), "b": (20, 200), "ab": (20, 40), "aa": (60, 100)}
    signals = collect_signals_by_pattern(spark, counts, 100, 1000)
    z_score_a = 50 / sqrt(9 * 900 / 999)
    z_score_ab = -4 / sqrt(9.6 * 60 / 99)
    assert signals["a"][3:] == pytest.approx((0.6, 0.1, z_score_a, True, False))
    assert signals["b"][3:] == pytest.approx((0.1, 0.1, 0.0, False, False))
    assert signals["ab"][3:] == pytest.approx((0.5, 0.6, z_score_ab, False, True))
    assert signals["aa"][3:] == pytest.approx((0.6, 0.6, 0.0, False, True))


def test_only_injected_pattern_and_its_subpatterns_are_signals(spark):
    rng = Random(3)
    sequences = ["".join(rng.choices("abcde", k=5)) for _ in range(6000)]
    exits, sessions = Counter(), Counter()
    for items in sequences:
        patterns = {
            "".join(subseq) for size in range(6) for subseq in combinations(items, size)
        }
        sessions.update(patterns)
        exits.update(
            patterns if rng.random() < (0.7 if "ab" in patterns else 0.1) else ()
        )
    counts = {
        pattern: (n, sessions[pattern]) for pattern, n in exits.items() if n >= 20
    }
    totals = counts.pop("")
    signals = collect_signals_by_pattern(spark, counts, *totals)
    assert signals.keys() == counts.keys()
    assert sum(row.exit_rate > 0.5 for row in signals.values()) > 50
    assert {pattern for pattern, row in signals.items() if row.signal} == {
        "a",
        "b",
        "ab",
    }
