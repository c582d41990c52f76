"""Tests for BPE merge replay against tiktoken, using real and synthetic merge ranks."""

import base64
import hashlib
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.errors import PlaytallyError
from playtally.llm import queries
from playtally.llm.byte_level import get_tokenizer_path
from playtally.llm.merge_replay import (
    decode_to_bytes,
    encode_corpus,
    encode_words,
    make_splitter,
)
from playtally.llm.rank_file import RankedVocabulary, read_rank_file
from playtally.session import create_isolated_session
from tests.llm.samples import LONG_TEXT, documents, prose, with_clashing_columns
from tests.support import assert_rows_equal

# Pre-tokenization regex for the rank files.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BYTES = [bytes([byte]) for byte in range(256)]
PIECES = [
    *"' 's 't 're 'll 'S s l e the 1 23 ! é 夏 😀 <|endoftext|>".split(),
    *" \n\t\xa0\x1c\0",
]
TEXTS = st.text() | st.lists(st.sampled_from(PIECES)).map("".join)


def make_encoding(ranks, pattern=PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    lines = get_tokenizer_path(queries.MULTILINGUAL_RANKS).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def library(ranks):
    return make_encoding(ranks)


@pytest.fixture(scope="module")
def vocabulary():
    return read_rank_file(get_tokenizer_path(queries.MULTILINGUAL_RANKS))


def assert_matches_tiktoken(vocabulary, encoding, texts):
    words, offsets = make_splitter()(texts)
    tokens = encode_words(words, vocabulary)
    actual = [
        tokens[start:end].flatten().to_pylist()
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [encoding.encode_ordinary(text) for text in texts]
    decoded = vocabulary.decode(pa.array(actual, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [text.encode() for text in texts]


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, max_size=4))
def test_encoding_matches_tiktoken_for_arbitrary_text(vocabulary, library, texts):
    assert_matches_tiktoken(vocabulary, library, texts)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.text("ab", min_size=2, max_size=5), unique=True, min_size=3, max_size=25
    ),
    st.lists(st.text("ab", max_size=30), min_size=3, max_size=8),
)
def test_supports_ranks_out_of_training_order(tokens, texts):
    ranks = {
        token: rank
        for rank, token in enumerate([*map(str.encode, tokens), *BYTES][::-1])
    }
    assert_matches_tiktoken(
        RankedVocabulary(ranks), make_encoding(ranks), [*texts, *tokens]
    )


def test_encodes_long_words_repeated_characters_and_unicode_scripts(
    vocabulary, library
):
    rng = Random(4)
    texts = ["".join(rng.choices("aeinrst", k=length)) for length in (64, 20_000)]
    texts += [
        unit * count
        for unit in ("a", "=", " ", "夏", "ha", "\n")
        for count in (2, 3, 1001)
    ]
    code_points = [*range(0x80, 0xD800, 7), *range(0xE000, 0x40000, 31)]
    assert_matches_tiktoken(
        vocabulary,
        library,
        [*texts, *(f"a{chr(code_point)}'s" for code_point in code_points)],
    )


def test_every_token_encodes_to_its_rank(vocabulary, ranks):
    tokens = encode_words(pa.array(ranks, pa.large_binary()), vocabulary)
    assert tokens.to_pylist() == [[rank] for rank in ranks.values()]


def expected_rows(encoding, rows):
    encoded = [
        (doc_id, encoding.encode_ordinary(text or ""), text or "")
        for doc_id, text in rows
    ]
    return [(doc_id, len(ids), ids, text.encode()) for doc_id, ids, text in encoded]


def test_handles_edge_case_rows(spark, vocabulary, library):
    rows = [(None, "no ID"), *[(1, "twice")] * 2, (2, None), (3, ""), (4, LONG_TEXT)]
    docs_df = with_clashing_columns(documents(spark, rows))
    assert_rows_equal(
        encode_corpus(docs_df, vocabulary, round_trip=True),
        expected_rows(library, rows),
    )
    invalid_utf8_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF') AS text")
    assert_rows_equal(
        encode_corpus(invalid_utf8_df, vocabulary),
        [expected_rows(library, [(1, "a�")])[0][:3]],
    )


@pytest.mark.parametrize("memory_bytes", [1, 50_000, 1 << 30])
def test_encoding_is_independent_of_memory_budget(
    spark, vocabulary, library, memory_bytes
):
    rng = Random(5)
    rows = [(doc_id, " ".join(prose(rng, doc_id % 40, 300))) for doc_id in range(200)]
    session = create_isolated_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )
    docs_df = documents(session, rows)
    result_df = encode_corpus(
        docs_df, vocabulary, round_trip=True, memory_bytes=memory_bytes
    )
    assert_rows_equal(result_df, expected_rows(library, rows))


def test_supports_custom_split_pattern(spark, vocabulary, ranks):
    pattern = r"\p{N}{1,2}|(\p{L})+|\s+|."
    rows = [(0, "In 20261 it's 夏!"), (1, None)]
    result_df = encode_corpus(
        documents(spark, rows), vocabulary, pattern=pattern, round_trip=True
    )
    assert_rows_equal(result_df, expected_rows(make_encoding(ranks, pattern), rows))


def test_decoding_preserves_partial_utf8_and_returns_null_for_unknown_ids(
    spark, vocabulary, ranks
):
    id_lists = [None, [], [ranks[b"a"], ranks[b"\xe5"]], [64, None], [-1], [len(ranks)]]
    ids_df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    decoded_df = ids_df.select(decode_to_bytes(spark, vocabulary, "ids"))
    assert_rows_equal(
        decoded_df, [(None,), (b"",), (b"a\xe5",), (None,), (None,), (None,)]
    )


def test_rejects_invalid_rank_file_and_incomplete_vocabulary():
    with pytest.raises(PlaytallyError, match="not a rank file"):
        read_rank_file(get_tokenizer_path(queries.TOKENIZER))
    with pytest.raises(PlaytallyError, match="every byte"):
        RankedVocabulary({b"a": 0})


def test_token_digests_match_tiktoken(spark, medium_dir, library):
    rows = queries.read_table(spark, medium_dir).select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            count,
            *(hashlib.sha256(data).hexdigest() for data in (ids_csv, decoded)),
        )
        for doc_id, count, ids, decoded in expected_rows(library, rows)
        for ids_csv in [",".join(map(str, ids)).encode()]
    ]
    assert_rows_equal(queries.merge_replay_round_trip(spark, medium_dir), expected)
