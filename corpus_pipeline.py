"""Preprocessing pipeline that converts raw documents into training tokens.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages but
the last preserve their input columns, including extra ones, and empty input yields empty output.
See the operators' docstrings for how nulls, ties and duplicates are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm import bpe, decontamination, language_id, line_dedup, near_dedup
from playtally.llm.byte_level import get_tokenizer_path
from playtally.llm.queries import TOKENIZER, read_table
from playtally.scratch import stored, work_tables
from playtally.session import bind_to_session, get_or_create_session, with_small_batches


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``.

    Unlabeled documents can still be kept. Language identification uses the full text, not just a
    prefix.
    """
    docs = with_small_batches(docs)
    return language_id.drop_unidentified(docs, language_id.fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each line's first occurrence, drop documents left with no lines, and update ``n_chars``.

    Null and empty texts are preserved. Lines are compared in full, regardless of length.
    """
    deduped_df = line_dedup.drop_repeated_lines(with_small_batches(docs))
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicate documents and duplicate rows, keeping one lowest-ID row per cluster.

    Null and empty texts never count as near-duplicates. Texts are compared without truncation.
    """
    return near_dedup.drop_near_duplicates(with_small_batches(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``.

    Null and empty texts never match. Texts are searched without truncation.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(with_small_batches(docs), benchmark)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return untruncated token IDs and decoded text per document, treating null text as empty."""
    return bpe.encode_and_decode(
        with_small_batches(docs), get_tokenizer_path(TOKENIZER)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the documents, staging intermediate results as Parquet in shared storage."""
    *filter_stages, (_, last_filter), (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir)
    with work_tables(spark) as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        docs = stored(last_filter(spark, docs, sf_dir))
    return bind_to_session(final_stage(spark, docs, sf_dir), spark)


def main() -> None:
    """Run the pipeline from the command line, and write the tokens as Parquet."""
    parser = argparse.ArgumentParser(
        description="From raw documents to training tokens."
    )
    parser.add_argument("data_dir", help="the folder with documents and benchmark")
    parser.add_argument("output", help="a new folder for the tokens")
    args = parser.parse_args()
    run(get_or_create_session("corpus pipeline"), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
