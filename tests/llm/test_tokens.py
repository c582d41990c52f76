"""Tests for BPE against the tokenizers library, and WordPiece counts against greedy matching."""

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import WordPiece

from playtally.errors import PlaytallyError
from playtally.llm.bpe import BytePairCodec, BytePairTokenizer, encode_and_decode
from playtally.llm.byte_level import ByteVocabulary, get_tokenizer_path
from playtally.llm.queries import TOKENIZER
from playtally.llm.token_counts import WordPieceAutomaton, count_tokens
from tests.llm import brute_force
from tests.llm.samples import LONG_TEXT, documents, with_clashing_columns
from tests.support import assert_rows_equal

PIECES = [
    *"' 's 't 're 'll 'S s l e the 1 23 ! é 夏 😀 <|endoftext|> <|".split(),
    *" \n\t\xa0\x1c\0",
]
TEXTS = st.text() | st.lists(st.sampled_from(PIECES)).map("".join)
WORD_PIECES = st.sets(st.from_regex("(##)?[ab]{1,4}", fullmatch=True), min_size=4)
EDGE_CASE_ROWS = [
    (None, "no ID"),
    *[(1, "twice")] * 2,
    (2, None),
    (3, ""),
    (4, LONG_TEXT),
]


@pytest.fixture(scope="module")
def vocabulary():
    return ByteVocabulary.from_file(get_tokenizer_path(TOKENIZER))


@pytest.fixture(scope="module")
def codec(vocabulary):
    return BytePairCodec(vocabulary)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(get_tokenizer_path(TOKENIZER)))


def assert_round_trip(codec, library, texts):
    ids = codec.encode(pa.array([text.encode() for text in texts], pa.binary()))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode(ids) == texts


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXTS, max_size=4))
def test_encode_matches_library_for_arbitrary_text(codec, library, texts):
    assert_round_trip(codec, library, texts)


def test_encode_matches_library_for_long_words_and_recent_unicode(codec, library):
    rng = Random(4)
    texts = [
        "".join(rng.choices("aeinrst", k=length)) for length in (63, 64, 65, 50_000)
    ]
    texts += ["a" * 1001, "=" * 333, " " * 200, "夏" * 100]
    texts += [f"a{chr(code_point)}'s" for code_point in range(0x10000, 0x40000, 97)]
    assert_round_trip(codec, library, texts)


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)))
def test_decode_matches_library_for_arbitrary_ids(codec, library, ids):
    expected = library.decode(ids, skip_special_tokens=False)
    assert codec.decode(pa.array([ids], pa.list_(pa.int32()))) == [expected]


def test_encode_and_decode_handles_edge_case_rows(spark, library):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    encoded = [
        (doc_id, library.encode(text or "").ids, text or "")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        encode_and_decode(docs, get_tokenizer_path(TOKENIZER)),
        [(doc_id, len(ids), ids, text) for doc_id, ids, text in encoded],
    )


def test_decode_skips_null_and_unknown_ids(spark):
    df = spark.createDataFrame([(None,), ([64, None, -1, 65],)], "ids array<int>")
    tokenizer = BytePairTokenizer(spark, get_tokenizer_path(TOKENIZER))
    assert_rows_equal(df.select(tokenizer.decode(F.col("ids"))), [(None,), ("ab",)])


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(PlaytallyError, match="not a plain byte-level"):
        ByteVocabulary.from_file(get_tokenizer_path("word_bpe_49k.json"))


@settings(max_examples=500)
@given(WORD_PIECES, st.text("ab", min_size=1))
def test_word_piece_counts_match_library(pieces, word):
    ids = {piece: token_id for token_id, piece in enumerate(["[UNK]", *pieces])}
    tokens = WordPiece(
        ids, unk_token="[UNK]", max_input_chars_per_word=10**6
    ).tokenize(word)
    expected = 0 if tokens[0].value == "[UNK]" else len(tokens)
    assert WordPieceAutomaton.from_word_pieces(pieces).count(word.encode()) == expected


def test_count_tokens_handles_edge_case_rows(spark, vocabulary):
    rows = [*EDGE_CASE_ROWS, (5, "unbelievably\tlong" + "é" * 3000)]
    automaton = WordPieceAutomaton(vocabulary.tokens)
    pieces = set(vocabulary.tokens)
    expected = [
        (
            doc_id,
            len(words),
            sum(brute_force.count_greedy_pieces(word, pieces) for word in words),
            0,
        )
        for doc_id, words in (
            (doc_id, (text or "").encode().split()) for doc_id, text in rows
        )
    ]
    assert_rows_equal(
        count_tokens(with_clashing_columns(documents(spark, rows)), automaton), expected
    )


def test_unknown_word_counts_as_one_token(spark):
    automaton = WordPieceAutomaton.from_word_pieces(["play", "##ing", "##er", "##s"])
    counts = count_tokens(documents(spark, ["players playful ing"]), automaton)
    assert_rows_equal(counts, [(0, 3, 5, 2)])
