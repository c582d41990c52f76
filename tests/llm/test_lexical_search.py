"""Tests for automaton term counts and BM25 ranking against brute-force references."""

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm.lexical_search import Bm25, TermAutomaton, search
from playtally.session import create_isolated_session
from tests.llm import brute_force
from tests.llm.samples import LONG_TEXT, documents, prose, with_clashing_columns
from tests.support import assert_rows_equal


def make_items(spark, rows):
    return documents(spark, rows).toDF("item_id", "text")


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("aAbéÉ_ \0", max_size=25), max_size=5))
def test_only_whole_terms_are_counted(texts):
    terms = ["a", "ab", "b", "aba", "é", "aa"]
    automaton = TermAutomaton([(1, " ".join(terms).encode())])
    counts = automaton.count(pa.array(texts, pa.binary()))
    lowercased = map(brute_force.lowered, texts)
    words_by_doc = [
        text.replace("_", " ").replace("\0", " ").split() for text in lowercased
    ]
    assert counts.lengths.tolist() == [len(words) for words in words_by_doc]
    assert list(zip(counts.text, counts.term, counts.tf)) == [
        (doc_index, term_index, words.count(term))
        for doc_index, words in enumerate(words_by_doc)
        for term_index, term in enumerate(terms)
        if term in words
    ]


def test_ranking_matches_hand_computed_scores(spark):
    # Documents with 2, 1 and 3 terms have length normalisation factors of 100, 87 and 112.
    docs_df = documents(spark, ["Red, red!", "blue", "red-blue green", "...", None])
    red_idf, green_idf = 470, 980
    assert_rows_equal(
        search(docs_df, make_items(spark, ["RED red", "green purple", "purple"])),
        [
            (0, 1, 0, 2 * red_idf * (2 * 10**9 // 3200)),
            (0, 2, 2, 2 * red_idf * (10**9 // 2344)),
            (1, 1, 2, green_idf * (10**9 // 2344)),
        ],
    )


@pytest.mark.parametrize(
    ("top", "bm25", "block_bytes"),
    [(20, Bm25(), 1 << 20), (3, Bm25(20, 100), 250), (1, Bm25(0, 0), 1 << 20)],
    ids=["usual", "several blocks", "only presence"],
)
def test_rankings_match_brute_force_with_duplicate_documents(
    spark, top, bm25, block_bytes
):
    rng = Random(top)
    texts = [" ".join(prose(rng, rng.randrange(40), 60)) for _ in range(600)]
    docs = [(i * 7919 % 600, texts[i if i % 3 else 0]) for i in range(600)]
    items = list(
        enumerate([texts[0], *(" ".join(prose(rng, 5, 70)) for _ in range(20))])
    )
    session = create_isolated_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}
    )
    options = {"top": top, "bm25": bm25, "block_bytes": block_bytes}
    assert_rows_equal(
        search(documents(session, docs), make_items(session, items), **options),
        brute_force.bm25_top_documents(
            docs, items, top, bm25.k1_tenths, bm25.b_percent
        ),
    )


def test_handles_edge_case_rows(spark):
    docs = [(None, "tie"), (2**63 - 1, "tie"), *[(1, "tie")] * 2, (2, None), (3, "")]
    docs += [(4, LONG_TEXT)]
    docs += [(5, "Éa\xa0b 夏"), (6, "éa b")]
    items = [*[(1, "tie")] * 2, (1, "w119999"), (None, "ÉA\xa0B"), (2, None), (3, "?")]
    items += [(4, LONG_TEXT)]
    input_dfs = (documents(spark, docs), make_items(spark, items))
    result_df = search(*map(with_clashing_columns, input_dfs))
    assert_rows_equal(result_df, brute_force.bm25_top_documents(docs, items, 20))
    lowest_ranked = result_df.filter("rank > 2").sort("rank").collect()
    assert [row.doc_id for row in lowest_ranked] == [2**63 - 1, None]


@pytest.mark.parametrize(
    ("docs", "items"), [([], ["a"]), (["a"], []), ([None], ["a"]), (["a"], [""])]
)
def test_empty_input_returns_no_rows_with_expected_schema(spark, docs, items):
    result_df = search(documents(spark, docs), make_items(spark, items))
    columns = "item_id:bigint,rank:int,doc_id:bigint,score:bigint"
    assert result_df.schema.simpleString() == f"struct<{columns}>"
    assert result_df.collect() == []
