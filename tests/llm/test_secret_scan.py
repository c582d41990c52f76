"""Tests for secret detection patterns and for the Markov models on held-out tokens.

All credentials in this module are fake.
"""

import string
from random import Random

import pytest

from playtally.llm.secret_model import (
    ALPHABET,
    fit_randomness_model,
    generate_labelled_tokens,
)
from playtally.llm.secret_scan import SecretScanner, find_secrets
from tests.llm import brute_force
from tests.llm.samples import LONG_TEXT, documents, with_clashing_columns
from tests.support import assert_rows_equal

PROSE = "the players who leave early seldom come back although rewards might bring some of them"
UNSEEN = "invoice customer shipping balance maximum retry horizontal picker quick zone".split()
HEX = "0123456789abcdef"


@pytest.fixture(scope="module")
def scanner(spark):
    docs = with_clashing_columns(documents(spark, [PROSE, PROSE, None, "", "123"]))
    return SecretScanner(fit_randomness_model(generate_labelled_tokens(docs)))


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ('😀 API_KEY\' : "correct.horse"', [("assign", 2, 27)]),
        ("password=elevenchars token\t=correct.horse ſecret=correct.horse", []),
        ("token=secret = correct.horse", []),
        (f"passwd={HEX}", [("assign", 0, 23), ("hex", 7, 23)]),
        (f"{HEX[1:]} AKIAEXAMPLEEXAMPL", []),
        ("AKIA" + "7" * 16, [("access", 0, 20), ("hex", 4, 20)]),
    ],
)
def test_patterns(scanner, text, spans):
    assert scanner.scan(text) == spans


def test_pattern_spans_match_brute_force(spark, scanner):
    rng = Random(13)
    fragments = [
        "Token",
        "api_key",
        "PASSWD",
        "secret=",
        "AKIA",
        "7QX4Z92B",
        "0f3c9a17",
    ]
    fragments += "==:  '\"é😀."
    texts = ["".join(rng.choices(fragments, k=300)) for _ in range(200)]
    expected = list(map(brute_force.secret_spans, texts))
    assert {kind for spans in expected for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }
    actual = sorted(find_secrets(documents(spark, texts), scanner).collect())
    assert [
        [span for span in row.spans if span.kind != "random"] for row in actual
    ] == expected


def test_scores_match_reference_log_likelihood_ratio(spark):
    rng = Random(14)
    keys = ["".join(rng.choices(ALPHABET[1:], k=20)) for _ in range(30)]
    rows = [
        *((word, False) for word in PROSE.split()),
        *((key, True) for key in keys[:25]),
    ]
    model = fit_randomness_model(
        spark.createDataFrame(rows, "token string, is_random boolean")
    )
    for token in (*UNSEEN, *keys[20:]):
        training_sets = keys[:25], PROSE.split()
        log_probs = [
            brute_force.markov_log2_probability(token, samples, len(ALPHABET))
            for samples in training_sets
        ]
        assert model.score(token) == pytest.approx(
            log_probs[0] - log_probs[1], abs=1e-3
        )


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + "234567",
        string.ascii_lowercase + string.digits,
        HEX.upper(),
    ],
)
def test_detects_random_strings_without_a_pattern(scanner, alphabet):
    rng = Random(9)
    keys = ["".join(rng.choices(alphabet, k=rng.randint(24, 60))) for _ in range(500)]
    assert (
        sum(("random", 4, 4 + len(key)) in scanner.scan(f"see {key}.") for key in keys)
        >= 485
    )


def test_identifiers_with_unseen_words_are_rarely_flagged(scanner):
    rng = Random(10)
    styles = ["".join, "_".join, lambda words: "_".join(words).upper()]
    styles += [
        lambda words: "".join(map(str.title, words)),
        lambda words: "/".join(words) + "/v2",
    ]
    identifiers = [style(rng.sample(UNSEEN, 4)) for style in styles * 200]
    assert sum(bool(scanner.scan(identifier)) for identifier in identifiers) <= 10


@pytest.mark.parametrize("separator", "/_-")
def test_detects_key_embedded_in_long_path_or_identifier(scanner, separator):
    rng = Random(11)
    alphabet = string.ascii_lowercase + string.digits
    keys = ["".join(rng.choices(alphabet, k=24)) for _ in range(300)]
    detected_keys = list(filter(scanner.scan, keys))
    assert len(detected_keys) >= 291
    for key in detected_keys:
        prefix, suffix = (separator.join(rng.sample(UNSEEN, count)) for count in (8, 4))
        spans = scanner.scan(separator.join([prefix, key, suffix]))
        assert any(
            start <= len(prefix) + 1 <= end - len(key) for _, start, end in spans
        )


def test_ignores_dates_and_serial_numbers_in_paths(scanner):
    path = "/".join(UNSEEN)
    assert (
        scanner.scan(f"{path}/2026/07/14/8839201745/{path}/2026-07-14T09-30-00Z/{path}")
        == []
    )


def test_model_scores_reflect_training_labels(spark):
    rows = [
        ("abab", True),
        ("aabb", False),
        (None, True),
        ("abab", None),
        ("é", True),
    ] * 20
    samples = spark.createDataFrame(rows, "token string, is_random boolean")
    model = fit_randomness_model(samples)
    assert model.score("abab") > 0 > model.score("aabb")
    assert fit_randomness_model(samples.limit(0)).score("abab") == 0


def test_handles_edge_case_rows(spark, scanner):
    rows = [
        (None, HEX),
        *[(1, PROSE)] * 2,
        (2, None),
        (3, ""),
        (4, f"{LONG_TEXT} {HEX}"),
    ]
    end = len(rows[-1][1])
    assert_rows_equal(
        find_secrets(with_clashing_columns(documents(spark, rows)), scanner),
        [
            (None, [("hex", 0, 16)]),
            *((doc_id, []) for doc_id in (1, 1, 2, 3)),
            (4, [("hex", end - 16, end)]),
        ],
    )
