"""Tests for exact deduplication, including hash collisions and data skew."""

import pytest

from playtally.llm.exact_dedup import exact_duplicate_groups
from tests.llm.samples import LONG_TEXT, documents, with_clashing_columns
from tests.support import assert_rows_equal, temporary_setting


def test_ignores_only_ascii_case_differences(spark):
    docs_df = documents(
        spark, ["Été a", "Été A", "été a", "Été  a", LONG_TEXT, LONG_TEXT.upper()]
    )
    assert_rows_equal(
        exact_duplicate_groups(docs_df).select("doc_id", "keep_id", "group_size"),
        [(0, 1, 2), (1, 1, 2), (2, 2, 1), (3, 3, 1), (4, 5, 2), (5, 5, 2)],
    )


@pytest.mark.parametrize("salts", [1, 3, 1024])
def test_groups_by_text_when_all_digests_collide(spark, salts):
    texts = ["hot" if i % 3 == 0 else f"text {i % 50}" for i in range(600)]
    groups_df = exact_duplicate_groups(
        documents(spark, texts), salts=salts, digest=lambda _: b"same"
    )
    keep_ids = {text: i for i, text in enumerate(texts)}
    expected = [
        (i, keep_ids[text], texts.count(text), i == keep_ids[text])
        for i, text in enumerate(texts)
    ]
    assert_rows_equal(groups_df.drop("digest"), expected)


def test_handles_nulls_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (1, None),
        (-2, ""),
        (None, "a"),
        (3, "a"),
        (3, "a"),
        (None, "alone"),
        (3, "other"),
    ]
    assert_rows_equal(
        exact_duplicate_groups(with_clashing_columns(documents(spark, rows))).drop(
            "digest"
        ),
        [
            (1, 1, 2, True),
            (-2, 1, 2, False),
            (None, 3, 3, False),
            *[(3, 3, 3, True)] * 2,
            (None, None, 1, True),
            (3, 3, 1, True),
        ],
    )


def test_scans_texts_once(spark):
    with temporary_setting(spark, "spark.sql.adaptive.enabled", "false"):
        plan = (
            exact_duplicate_groups(documents(spark, ["a"]))
            ._jdf.queryExecution()
            .executedPlan()
        )
    assert plan.toString().count("MapInArrow") == 1
