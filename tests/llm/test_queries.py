"""Tests for the corpus queries and pipeline on sample, edge-case and empty tables."""

import hashlib
import html
import re
from random import Random

import duckdb
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from playtally.llm import queries, sql
from playtally.llm.__main__ import main
from playtally.llm.byte_level import get_tokenizer_path
from playtally.scratch import stored
from tests.llm.samples import (
    LONG_TEXT,
    documents,
    apply_random_edits,
    prose,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, assert_rows_equal

ITEM = "which of these nine made up words comes last"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def write_corpus_folder(spark, path, rows, benchmark_items=()):
    docs = documents(spark, rows).withColumns(
        {
            "lang": F.expr("if(doc_id <= 1, NULL, 'xx')"),
            "n_chars": F.length("text").cast("long"),
        }
    )
    docs.write.parquet(f"{path}/documents.parquet")
    pages = docs.selectExpr("doc_id AS page_id", "lang AS url", "text AS html")
    pages.write.parquet(f"{path}/pages.parquet")
    turns = docs.selectExpr("doc_id AS conv_id", "0L AS turn", "lang AS role", "text")
    turns.write.parquet(f"{path}/conversations.parquet")
    documents(spark, benchmark_items).toDF("item_id", "text").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, sql.EXACT_DUPLICATES),
        (queries.repeated_spans, sql.REPEATED_SPANS),
        (queries.near_duplicates, sql.NEAR_DUPLICATES),
        (queries.closest_documents, sql.CLOSEST_DOCUMENTS),
        (queries.conversation_prefixes, sql.CONVERSATION_PREFIXES),
    ],
    ids=["exact", "spans", "near", "search", "prefixes"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, statement):
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "conversations"):
        connection.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
    assert_matches_sql(query(spark, medium_dir), connection, statement)


def test_token_digests(spark, small_dir):
    reference_tokenizer = Tokenizer.from_file(
        str(get_tokenizer_path(queries.TOKENIZER))
    )
    expected = []
    for doc in queries.read_table(spark, small_dir).collect():
        ids = reference_tokenizer.encode(doc.text, add_special_tokens=False).ids
        expected.append(
            (doc.doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(doc.text))
        )
    assert_rows_equal(queries.bpe_round_trip(spark, small_dir), expected)


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    predictions = queries.predicted_languages(spark, medium_dir).filter("held_out")
    labelled_predictions = predictions.join(
        queries.read_table(spark, medium_dir), "doc_id"
    )
    count, accuracy = labelled_predictions.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert count > 150 and accuracy > 0.98


def test_pipeline_keeps_only_known_languages(spark, medium_dir):
    unknown_language_rows = [
        (
            -1,
            "Huomenna lähdemme järvelle kalastamaan, jos sää pysyy kauniina koko päivän.",
        ),
        (
            -2,
            "Domani andiamo tutti al lago a pescare, se il tempo rimane bello tutto il giorno.",
        ),
    ]
    known_docs = queries.read_table(spark, medium_dir)
    docs = known_docs.unionByName(
        documents(spark, unknown_language_rows), allowMissingColumns=True
    )
    filtered_docs = corpus_pipeline.keep_known_languages(spark, docs, medium_dir)
    assert_rows_equal(
        filtered_docs.select("doc_id"),
        known_docs.filter(F.col("text").rlike(r"\p{L}")).select("doc_id"),
    )


def test_main_texts_extracts_article_element(spark, medium_dir):
    expected = []
    for page in queries.read_table(spark, medium_dir, "pages").collect():
        parts = re.split(
            "<.*?>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows_equal(queries.main_texts(spark, medium_dir), expected)


def test_secret_spans_are_sorted_by_start_offset(spark, tmp_path):
    # Fake credentials, for testing only.
    rows = ["q7Zk2Xv9Lw4Rb8Nc1Jy6Hd3T token=0123456789abcdef", None]
    pattern_spans = "assign:25:47,hex:31:47"
    assert_rows_equal(
        queries.secrets(spark, write_corpus_folder(spark, tmp_path, rows)),
        [
            (0, 1, 0, 1, sha256(pattern_spans), f"random:0:24,{pattern_spans}", 1),
            (1, 0, 0, 0, sha256(""), "", 0),
        ],
    )


def test_cli_writes_query_result(spark, small_dir, tmp_path):
    main(["benchmark_leaks", small_dir, str(tmp_path / "out")])
    assert (
        not spark.read.parquet(str(tmp_path / "out")).filter("contaminated").isEmpty()
    )


@pytest.fixture(scope="module")
def no_documents(spark, tmp_path_factory):
    return write_corpus_folder(spark, tmp_path_factory.mktemp("corpus"), [])


@pytest.mark.parametrize("query", [*queries.QUERIES, corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, no_documents, query):
    assert query(spark, no_documents).collect() == []


def test_each_pipeline_stage_drops_expected_documents(spark, tmp_path):
    rng = Random(12)
    base_words = prose(rng, 200)
    unique_text = " ".join(prose(rng, 30))
    rows = [
        *[(1, " ".join(base_words))] * 2,
        (2, None),
        (3, "12 + 30"),
        (4, " ".join(base_words)),
        (5, f"{' '.join(base_words)}\n{unique_text}"),
        (6, " ".join(apply_random_edits(rng, base_words, 3))),
        (7, f"So, {ITEM.upper()}?"),
        (None, LONG_TEXT),
    ]
    data_dir = write_corpus_folder(spark, tmp_path, rows, [ITEM])
    docs = input_docs = with_clashing_columns(queries.read_table(spark, data_dir))
    expected_ids_by_stage = [(1, 1, 4, 5, 6, 7), (1, 1, 5, 6, 7), (1, 5, 7), (1, 5)]
    for (_, stage), ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        docs = stored(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes
        valid_docs = docs.filter(
            "n_chars = length(text) AND doc = 'doc' AND first = 'first'"
        )
        assert_rows_equal(
            valid_docs.select("doc_id"), [(doc_id,) for doc_id in (*ids, None)]
        )

    expected = [rows[0], (5, unique_text), rows[-1]]
    assert_rows_equal(
        corpus_pipeline.encode(spark, docs, data_dir).select("doc_id", "decoded"),
        expected,
    )
    assert_rows_equal(
        corpus_pipeline.run(spark, data_dir).select("doc_id", "decoded"), expected
    )
