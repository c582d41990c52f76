"""Queries that run each operator with production settings, given a session and a data directory.

The directory contains the ``documents``, ``pages``, ``benchmark`` and ``conversations`` Parquet
tables. Where an operator returns full texts or lists, its query returns their SHA-256 digests, so
runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm import (
    bpe,
    decontamination,
    exact_dedup,
    html_extraction,
    language_id,
    lexical_search,
    line_dedup,
    merge_replay,
    near_dedup,
    secret_scan,
    substring_dedup,
    token_counts,
)
from playtally.llm.byte_level import get_tokenizer_path
from playtally.llm.prefix_trie import build_prefix_trie
from playtally.llm.rank_file import read_rank_file
from playtally.llm.secret_model import fit_randomness_model, generate_labelled_tokens

TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID to retain and the size of each document's exact-duplicate group."""
    groups_df = exact_dedup.exact_duplicate_groups(read_table(spark, data_dir))
    return groups_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 35-word spans from each document and hash the remaining text."""
    cleaned_df = substring_dedup.remove_repeated_spans(
        read_table(spark, data_dir), window=35
    )
    normalized_text = F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_words", "n_removed", digest)


def _select_token_digests(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """BPE-encode each document and hash its token IDs and decoded text."""
    docs_df = read_table(spark, data_dir)
    return _select_token_digests(
        bpe.encode_and_decode(docs_df, get_tokenizer_path(TOKENIZER))
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that differ from an earlier line by at most one word."""
    return line_dedup.dedup_lines(read_table(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter is held out of training to measure accuracy."""
    docs_df = read_table(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = language_id.fit_language_model(docs_df.filter(~is_held_out))
    predictions_df = language_id.identify_languages(docs_df, model)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a similarity threshold of 0.85."""
    similarity = near_dedup.SimilarityConfig(threshold=0.85)
    return near_dedup.near_duplicate_groups(
        read_table(spark, data_dir), similarity=similarity
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document, with their edit distances."""
    docs_df = read_table(spark, data_dir)
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return decontamination.find_benchmark_items(docs_df, benchmark_df)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans and the match count for each fixed pattern."""
    docs_df = read_table(spark, data_dir)
    scanner = secret_scan.SecretScanner(
        fit_randomness_model(generate_labelled_tokens(docs_df))
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    def serialize_spans(spans: Column | str) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    return secret_scan.find_secrets(docs_df, scanner).select(
        "doc_id",
        *map(count_spans, secret_scan.PATTERNS),
        F.sha2(serialize_spans(filter_spans(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans("spans").alias("spans"),
        count_spans(secret_scan.RANDOM),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts_df = html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words and greedy WordPiece tokens using the tokenizer's vocabulary."""
    automaton = token_counts.WordPieceAutomaton.from_byte_level_file(
        get_tokenizer_path(TOKENIZER)
    )
    return token_counts.count_tokens(read_table(spark, data_dir), automaton)


def closest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    docs_df = read_table(spark, data_dir)
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return lexical_search.search(docs_df, benchmark_df, top=20)


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix with the tokens saved by prefix caching."""
    return build_prefix_trie(
        read_table(spark, data_dir, "conversations")
    ).with_ending_digests()


def merge_replay_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with the multilingual vocabulary and hash its token IDs and decoded bytes."""
    docs_df = read_table(spark, data_dir)
    vocab = read_rank_file(get_tokenizer_path(MULTILINGUAL_RANKS))
    return _select_token_digests(
        merge_replay.encode_corpus(docs_df, vocab, round_trip=True)
    )


QUERIES = (
    exact_duplicates,
    repeated_spans,
    bpe_round_trip,
    repeated_lines,
    predicted_languages,
    near_duplicates,
    benchmark_leaks,
    secrets,
    main_texts,
    word_piece_counts,
    closest_documents,
    conversation_prefixes,
    merge_replay_round_trip,
)
