"""Tests for HyperMinHash estimates and near-duplicate groups against exact pairwise results."""

from random import Random
from unittest.mock import patch

import numpy as np
import pytest

from playtally.llm import hyperminhash, near_dedup
from playtally.llm.arrays import random_uint64
from playtally.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.samples import (
    LONG_TEXT,
    documents,
    apply_random_edits,
    prose,
    with_clashing_columns,
)
from tests.support import assert_rows_equal


def sketch_pairs(num_pairs, size, overlap):
    """Sketch random pairs of overlapping sets and return the registers and sizes of each side."""
    hashes = random_uint64(size, num_pairs, 2 * size - overlap)
    sizes = np.full(num_pairs, size)
    sides = (np.sort(side).ravel() for side in (hashes[:, :size], hashes[:, -size:]))
    return [
        part
        for side in sides
        for part in (hyperminhash.build_sketches(side, sizes), sizes)
    ]


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    min_hash = 7 << 56 | 0b0001_1010101010_111 << 39
    (registers,) = hyperminhash.build_sketches(
        np.array([min_hash, min_hash + 2**55], np.uint64), [2]
    )
    assert (
        registers[7] == (3 + 1) << 10 | 0b1010101010
        and np.count_nonzero(registers) == 1
    )


@pytest.mark.parametrize(
    ("size", "common"), [(9, 8), (111, 102), (3000, 2000), (3000, 0)]
)
def test_corrected_estimates_are_unbiased(size, common):
    estimates, _ = hyperminhash.estimate_jaccard(*sketch_pairs(1500, size, common))
    std_error = estimates.std() / np.sqrt(len(estimates))
    assert estimates.mean() == pytest.approx(
        common / (2 * size - common), abs=4 * std_error + 1e-4
    )


@pytest.mark.parametrize("size", [37, 370])
def test_pairs_at_threshold_share_lsh_band(size):
    left, _, right, _ = sketch_pairs(3000, size, size * 34 // 37)
    width = hyperminhash.band_width(0.85, 1e-6)
    band_matches = hyperminhash.band_keys(left, width) == hyperminhash.band_keys(
        right, width
    )
    assert band_matches.any(axis=1).all()
    assert band_matches.mean() == pytest.approx(0.85**width, rel=0.05)


@pytest.mark.parametrize(("threshold", "block_size"), [("0.85", 3), ("0.8", 256)])
def test_groups_match_brute_force(spark, threshold, block_size):
    rng = Random(3)
    base_words = prose(rng, 150)
    texts = [prose(rng, 120)]
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    for num_edits in [1, 2, 3, 4] * 25:
        texts.append(apply_random_edits(rng, base_words, num_edits))
        texts.append(apply_random_edits(rng, texts[-1], rng.randrange(4)))
    edge_case = prose(rng, 24)
    texts += [
        edge_case,
        edge_case[:21],
        edge_case[4:],
        edge_case[:4],
        edge_case[:4],
        edge_case[:3],
        edge_case[:5],
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))
    similarity = SimilarityConfig(float(threshold), block_size=block_size)
    groups_df = near_duplicate_groups(documents(spark, rows), similarity=similarity)
    assert_rows_equal(groups_df, brute_force.connected_components(rows, threshold))


def make_templated_texts(count):
    """Generate texts with 170 shared and 30 random words, plus a near-duplicate of every tenth."""
    rng = Random(9)
    template, suffixes = prose(rng, 170), [prose(rng, 30, 10**6) for _ in range(count)]
    suffixes += [[*words[:-1], "changed"] for words in suffixes[::10]]
    return [" ".join(template + words) for words in suffixes]


def test_groups_match_brute_force_for_templated_texts_of_varying_length(spark):
    texts = make_templated_texts(150)
    texts += [
        text.rsplit(" ", 10 + n % 9)[0] + f" end{n}"
        for n, text in enumerate(texts[:40])
    ]
    similarity = SimilarityConfig(0.85, block_size=16)
    groups_df = near_duplicate_groups(documents(spark, texts), similarity=similarity)
    assert_rows_equal(
        groups_df, brute_force.connected_components(list(enumerate(texts)), "0.85")
    )


def test_shared_template_does_not_cause_quadratic_comparisons(spark):
    texts = make_templated_texts(4000)
    row_counts = []
    original_links = near_dedup._links

    def links_spy(tiles_df, *args):
        row_counts.append(tiles_df.count())
        return original_links(tiles_df, *args)

    with patch.object(near_dedup, "_links", links_spy):
        assert (
            near_duplicate_groups(documents(spark, texts)).filter("kept").count()
            == 4000
        )
    pivot_pass_count, remaining_count = row_counts
    assert pivot_pass_count < 20 * len(texts) and remaining_count < len(texts)


EDGE_CASE_ROWS = [
    (None, "two words"),
    *[(1, "Two\n WORDS")] * 2,
    (1, "same ID"),
    (None, "no ID"),
    (2**63 - 1, "greatest ID"),
    (2, None),
    (3, ""),
    (4, ""),
    (5, LONG_TEXT),
    (6, f"{LONG_TEXT} more"),
]


def test_handles_edge_case_rows(spark):
    assert_rows_equal(
        near_duplicate_groups(with_clashing_columns(documents(spark, EDGE_CASE_ROWS))),
        [
            (None, 1, 1, False),
            *[(1, 1, 1, True)] * 3,
            (None, 1, None, True),
            (2**63 - 1, 1, 2**63 - 1, True),
            *((doc_id, 0, doc_id, True) for doc_id in (2, 3, 4)),
            (5, 119_996, 5, True),
            (6, 119_997, 5, False),
        ],
    )


def test_keeps_exactly_one_row_per_group(spark):
    assert_rows_equal(
        drop_near_duplicates(documents(spark, EDGE_CASE_ROWS)), EDGE_CASE_ROWS[2:-1]
    )
