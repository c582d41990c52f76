"""Character-level Markov models that distinguish random strings from ordinary identifiers.

Both are trigram models that back off to shorter contexts where counts are sparse (Witten and Bell,
1991). A token's score is the log-likelihood ratio in bits.
"""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters used in keys and identifiers. The space is start-of-token padding.
ALPHABET = " " + string.ascii_letters + string.digits + "+/_-"
TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"

# Common words in source code identifiers, which a prose corpus may lack.
_PROGRAM_WORDS = """
    abstract access account action adapter add address api application array async auth backup base
    batch block body buffer build button byte cache call change check child class client close code
    column command component config connection content context control copy count create current
    data date debug default delete device directory display document download element email enable
    engine entry error event example exception export factory field file filter find first format
    frame function get global group handler header helper host http identifier image import index
    info input instance interface internal item java job json key label last layout length level
    library license limit line link list load local lock log main manager map max message method
    min mode model module name network next node null number object offset open option order output
    package page parent parse password path policy project property provider public query queue
    read record remove request resource response result return route schema search security server
    service session set size socket source start state status storage stream string system table
    task test text thread time token type update user util value version view window work write
""".split()

# Samples repeat words, so the lower-order model keeps at least this weight regardless of counts.
_MIN_BACKOFF_WEIGHT = 0.2

_CHAR_CODE_TABLE = bytes.maketrans(ALPHABET.encode(), bytes(range(len(ALPHABET))))


def _encode_chars(text: str) -> np.ndarray:
    return np.frombuffer(text.encode().translate(_CHAR_CODE_TABLE), np.uint8)


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Compute smoothed log2 P(c | a, b) from the counts of trigrams (a, b, c)."""
    probabilities = np.full(len(ALPHABET), 1 / len(ALPHABET))
    for ngram_counts in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        n_distinct = np.maximum(
            np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
        )
        estimate = (ngram_counts + n_distinct * probabilities) / (
            ngram_counts.sum(axis=-1, keepdims=True) + n_distinct
        )
        probabilities = (
            1 - _MIN_BACKOFF_WEIGHT
        ) * estimate + _MIN_BACKOFF_WEIGHT * probabilities
    return np.log2(probabilities)


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios in bits (random vs. ordinary) for the last character of each trigram."""

    evidence: np.ndarray

    def score(self, token: str) -> float:
        """Return the log-likelihood ratio of a ``TOKEN_CHARACTER`` string; above 0 suggests random."""
        codes = _encode_chars(f"  {token}")
        return float(self.evidence[codes[:-2], codes[1:-1], codes[2:]].sum())


def fit_randomness_model(samples_df: DataFrame) -> RandomnessModel:
    """Train both models on all of ``samples_df``, which has ``token`` and ``is_random`` columns.

    Only trigram counts are collected to the driver, and their size is bounded by the alphabet. Rows
    with nulls or characters outside the alphabet are ignored. With no samples, every score is 0.
    """
    trigrams = F.expr(
        "transform(sequence(1, length(token) - 2), i -> substring(token, i, 3))"
    )
    trigram_table = (
        samples_df.filter(
            F.isnotnull("is_random") & F.col("token").rlike(rf"\A{TOKEN_CHARACTER}+\z")
        )
        .select("is_random", F.concat(F.lit("  "), "token").alias("token"))
        .select(F.col("is_random").cast("int"), F.explode(trigrams).alias("triple"))
        .groupBy("is_random", "triple")
        .count()
        .toArrow()
    )
    counts = np.zeros((2, *[len(ALPHABET)] * 3))
    codes = _encode_chars("".join(trigram_table["triple"].to_pylist())).reshape(-1, 3).T
    counts[(trigram_table["is_random"].to_numpy(), *codes)] = trigram_table[
        "count"
    ].to_numpy()
    ordinary_log_probs, random_log_probs = map(_log_probabilities, counts)
    return RandomnessModel((random_log_probs - ordinary_log_probs).astype(np.float32))


def _generate_identifiers(words: Column, seed: Column) -> list[Column]:
    """Join ``words`` into identifiers using common naming conventions."""
    lowercase = F.transform(words, F.lower)
    capitalized = F.transform(words, F.initcap)
    numeric_suffix = F.pmod(F.xxhash64(seed), F.lit(2100)).cast("string")
    return [
        F.array_join(lowercase, ""),
        F.array_join(capitalized, ""),
        F.concat(F.array_join(lowercase, "_"), F.lit("_"), numeric_suffix),
        F.array_join(lowercase, "-"),
        F.array_join(words, "/"),
        F.upper(F.array_join(words, "_")),
        F.upper(F.array_join(words, "")),
    ]


def _generate_random_strings(seed: Column) -> list[Column]:
    """Return a hash of ``seed`` in the encodings commonly used for secret keys."""
    hex_digest = F.sha2(seed, 256)
    base64 = F.base64(F.unhex(hex_digest))
    alphanumeric = F.regexp_replace(base64, "[^A-Za-z0-9]", "")
    variants = [
        hex_digest,
        F.upper(hex_digest),
        base64,
        F.translate(base64, "+/", "-_"),
    ]
    variants += [
        F.upper(alphanumeric),
        F.lower(alphanumeric),
        F.regexp_replace(alphanumeric, "[0-9]", ""),
    ]
    return [F.substring(variant, 1, 24) for variant in variants]


def generate_labelled_tokens(
    docs_df: DataFrame,
    text_col: str = "text",
    sample_docs: int = 1000,
    draws_per_doc: int = 6,
) -> DataFrame:
    """Generate synthetic samples for ``fit_randomness_model`` when no labelled keys are available.

    Ordinary tokens join words drawn from at most ``sample_docs`` documents, ``draws_per_doc`` times
    each, and from a list of programming words. Random tokens are an equal number of hashes.
    """
    sample_fraction = 2 * sample_docs / max(docs_df.count(), 1)
    sample_hash = F.pmod(F.xxhash64(text_col), F.lit(2**40))
    doc_words_df = (
        docs_df.filter(sample_hash < sample_fraction * 2**40)
        .select(
            sample_hash.alias("draw"),
            F.regexp_extract_all(text_col, F.lit("[A-Za-z]{2,32}"), 0).alias("words"),
        )
        .filter(F.size("words") > 0)
        .dropDuplicates(["draw"])
        .orderBy("draw")
        .limit(sample_docs)
    )
    program_words = F.split(F.lit(" ".join(_PROGRAM_WORDS)), " ")
    program_words_df = docs_df.sparkSession.range(sample_docs // 2).select(
        "id", program_words
    )
    seed = F.concat_ws(":", "draw", "nth")
    sampled_words = F.array(
        *(
            F.get("words", F.pmod(F.hash(seed, F.lit(i)), F.size("words")))
            for i in range(3)
        )
    )
    sampled_df = (
        doc_words_df.union(program_words_df)
        .withColumn("nth", F.explode(F.sequence(F.lit(1), F.lit(draws_per_doc))))
        .select(seed.alias("seed"), sampled_words.alias("words"))
    )
    tokens_by_label = {
        False: _generate_identifiers(F.col("words"), F.col("seed")),
        True: _generate_random_strings(F.col("seed")),
    }
    samples = [
        F.struct(token.alias("token"), F.lit(is_random).alias("is_random"))
        for is_random, tokens in tokens_by_label.items()
        for token in tokens
    ]
    return sampled_df.select(F.inline(F.array(*samples)))
