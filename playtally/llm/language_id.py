"""Language identification by Ziv-Merhav cross-parsing.

The suffix automaton of a language's labelled sample accepts exactly its substrings. A text is split
greedily into the longest phrases that the automaton accepts. Encoding a phrase as a pointer into
the sample takes about log2(sample length) bits, so the phrase count times that cost estimates the
text's cross-entropy (Ziv and Merhav, "A measure of relative entropy between individual sequences",
1993). The language that needs the fewest bits is predicted.

Some language always ranks first, so the score also measures goodness of fit. The text's bits per
byte are compared with two baselines from the training sample: the rate of held-out text in the
language, and the rate of the same text reversed, which has the same letters but none of the words.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtally.llm.arrays import counts_to_offsets
from playtally.llm.corpus import ROW_KEY_COLS, row_key, to_utf8, join_to_docs
from playtally.llm.words import normalize_text
from playtally.llm.workers import Columns, make_arrow_udf, broadcast, map_batches
from playtally.scratch import stored, work_tables
from playtally.session import get_fixed_partition_count

UNDETERMINED = "und"

# Texts are split into fixed-size pieces for vectorized parsing. Each piece's initial state comes
# from a warm-up over the end of the previous piece.
PIECE_BYTES, _RUN_UP_BYTES = 512, 64

# Lower bound on the ratio of a language's foreign bit rate to its own bit rate.
_MIN_CONTRAST = 1.5

_PARSER_SCHEMA = "lang string, table binary, bits_per_phrase double, own_rate double, foreign_rate double"
_CANDIDATE_SCHEMA = (
    "bits double, lang_pred string, fit double, rivals double, has_letter boolean"
)

# Sentinel bytes that never occur in valid UTF-8.
_PADDING, _NO_EDGE = b"\xfe", 0xFF

_DEAD_STATE = 0
_DIGITS_TO_SPACES = bytes.maketrans(b"0123456789", b" " * 10)


def normalize_letters(text: bytes) -> bytes:
    """Normalize text for parsing: treat digits as spaces and surround words with single spaces."""
    return b" ".join(
        [b"", *normalize_text(text).translate(_DIGITS_TO_SPACES).split(), b""]
    )


def _build_suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Return the transitions of each automaton state, root first (Blumer et al., 1985)."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for byte in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    return transitions


def _pack_transitions(transitions: list[dict[int, int]]) -> np.ndarray:
    """Pack transitions into one interleaved table: ``table[state + byte] == target << 8 | byte``.

    States are renumbered to distinct offsets, with the root at 1, so the low byte shows whether a
    slot belongs to the state that reads it.
    """
    offsets = []
    offset = _DEAD_STATE
    occupied_mask = 0
    for outgoing in transitions:
        required_mask = sum(1 << byte for byte in outgoing)
        offset = offset + 1
        occupied_mask = occupied_mask >> 1
        while occupied_mask & required_mask:
            offset = offset + 1
            occupied_mask = occupied_mask >> 1
        occupied_mask |= required_mask
        offsets.append(offset)
    table = np.full(offset + 256, _NO_EDGE, np.uint32)
    for state, outgoing in zip(offsets, transitions):
        for byte, target in outgoing.items():
            table[state + byte] = offsets[target] << 8 | byte
    return table


class PaddedTextBatch:
    """UTF-8 texts as a byte matrix with one piece per column. Every text ends in padding."""

    def __init__(self, texts: Sequence[bytes]):
        self.lengths = np.array([len(text) for text in texts])
        self.padding = PIECE_BYTES - self.lengths % PIECE_BYTES
        self.firsts = counts_to_offsets(self.lengths + self.padding)[:-1] // PIECE_BYTES
        padded = b"".join(
            text + _PADDING * count for text, count in zip(texts, self.padding)
        )
        self.columns = np.frombuffer(padded, np.uint8).reshape(-1, PIECE_BYTES).T.copy()


@dataclass(frozen=True)
class CrossParser:
    """Parses texts against the packed suffix automaton of one sample."""

    table: np.ndarray
    bits_per_phrase: float

    @classmethod
    def from_sample(cls, sample: bytes) -> "CrossParser":
        """Build the automaton, which takes about 20 bytes per byte of ``sample``."""
        return cls(
            _pack_transitions(_build_suffix_automaton(sample)),
            float(np.log2(len(sample) + 256)),
        )

    def _parse_pieces(
        self, columns: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the number of phrases starting in each matrix column, and its final state."""
        root_entries = self.table[1:257].astype(np.intp)
        restart_states = np.where(
            root_entries & 0xFF == np.arange(256), root_entries >> 8, _DEAD_STATE
        )
        phrase_counts = np.zeros(columns.shape[1], np.int32)
        for row in columns:
            codes = row.astype(np.intp)
            entries = self.table.take(states + codes)
            is_mismatch = entries.astype(np.uint8) != row
            phrase_counts += is_mismatch
            states = np.where(is_mismatch, restart_states.take(codes), entries >> 8)
        return phrase_counts, states

    def _parse_piece(self, piece: bytes, state: int) -> tuple[int, int]:
        table, phrase_count = memoryview(self.table), 0
        for byte in piece:
            if (entry := table[state + byte]) & 0xFF != byte:
                entry = table[1 + byte]
                phrase_count = phrase_count + 1
            state = entry >> 8 if entry & 0xFF == byte else _DEAD_STATE
        return phrase_count, state

    def count_phrases(self, batch: PaddedTextBatch) -> np.ndarray:
        """Count the longest-match phrases in each text. An unknown byte counts as one phrase.

        Parses of the same bytes from different states converge quickly, so a short warm-up nearly
        always predicts the previous piece's final state. Mispredicted pieces are parsed again.
        """
        warmup = np.roll(batch.columns[-_RUN_UP_BYTES:], 1, axis=1)
        _, start_states = self._parse_pieces(
            warmup, np.full(warmup.shape[1], _DEAD_STATE)
        )
        phrase_counts, end_states = self._parse_pieces(batch.columns, start_states)
        for i in np.flatnonzero(start_states != np.roll(end_states, 1)):
            while i < len(start_states) and start_states[i] != (
                state := int(end_states[i - 1])
            ):
                piece, start_states[i] = batch.columns[:, i].tobytes(), state
                phrase_counts[i], end_states[i] = self._parse_piece(piece, state)
                i += 1
        return np.add.reduceat(phrase_counts, batch.firsts) - batch.padding

    def bits(self, batch: PaddedTextBatch) -> np.ndarray:
        """Return the cost in bits of encoding each text as pointers into the sample."""
        return self.count_phrases(batch) * self.bits_per_phrase


@dataclass(frozen=True)
class Language:
    """A language's parser and its baseline bits per byte for in-language and foreign text."""

    parser: CrossParser
    own_rate: float
    foreign_rate: float

    @classmethod
    def from_sample(cls, sample: bytes) -> "Language":
        """Train on the full sample; estimate rates by parsing its second half against its first."""
        train = sample[: len(sample) // 2]
        holdout = sample[len(sample) // 2 :]
        reversed_holdout = holdout.decode(errors="ignore")[::-1].encode()
        own_bits, foreign_bits = CrossParser.from_sample(train).bits(
            PaddedTextBatch([holdout, reversed_holdout])
        )
        rates = (
            float(bits / len(holdout))
            for bits in (own_bits, max(foreign_bits, _MIN_CONTRAST * own_bits))
        )
        return cls(CrossParser.from_sample(sample), *rates)

    def fit(self, bits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return goodness of fit: 1 at ``own_rate``, falling smoothly to 0 at ``foreign_rate``.

        The last phrase is excluded because the end of the text truncates it.
        """
        excess_rate = (bits - self.parser.bits_per_phrase) / lengths - self.own_rate
        return (
            1 - np.clip(excess_rate / (self.foreign_rate - self.own_rate), 0, 1) ** 2
        ) ** 2


def find_best_languages(
    languages: Mapping[str, Language], texts: Sequence[bytes]
) -> list[tuple]:
    """Return the language with the lowest bit cost for each text, breaking ties alphabetically.

    Each tuple holds the bit cost, the language, its goodness of fit, the summed odds of all
    languages relative to it, and whether the text contains a letter.
    """
    letter_flags = [
        any(map(str.isalpha, text.decode(errors="replace"))) for text in texts
    ]
    if not languages or not texts:
        return [
            (0.0, UNDETERMINED, 0.0, 1.0, has_letter) for has_letter in letter_flags
        ]
    names = sorted(languages)
    batch = PaddedTextBatch([normalize_letters(text) for text in texts])
    bits = np.array([languages[name].parser.bits(batch) for name in names])
    fit_scores = [
        languages[name].fit(lang_bits, batch.lengths)
        for name, lang_bits in zip(names, bits)
    ]
    total_odds = np.exp2(bits.min(axis=0) - bits).sum(axis=0)
    return [
        (
            (
                bits[best_idx, i],
                names[best_idx],
                fit_scores[best_idx][i],
                total_odds[i],
                True,
            )
            if letter_flags[i]
            else (0.0, UNDETERMINED, 0.0, 1.0, False)
        )
        for i, best_idx in enumerate(bits.argmin(axis=0).tolist())
    ]


@dataclass(frozen=True)
class LanguageModel:
    """A materialized table with one row per language, and the sorted language ``names``.

    A language takes about 3 MB. At most ``group_size`` are broadcast at once, and each additional
    group requires another scan of the texts. Grouping does not affect the results.
    """

    table: DataFrame
    names: Sequence[str]
    group_size: int = 64

    def groups(self) -> Iterator[dict[str, Language]]:
        """Collect the languages one group at a time. Yields at least one group, even if empty."""
        for start in range(0, max(len(self.names), 1), self.group_size):
            group_df = self.table.filter(
                F.col("lang").isin(self.names[start : start + self.group_size])
            )
            yield {
                name: Language(
                    CrossParser(np.frombuffer(table, np.uint32), bits), *rates
                )
                for name, table, bits, *rates in group_df.collect()
            }


def _best_candidate_column(
    spark: SparkSession, group_bc: Broadcast, text_col: str
) -> Column:
    def predict_batch(texts: pa.Array) -> list[tuple]:
        return find_best_languages(group_bc.value, texts.to_pylist())

    return make_arrow_udf(spark, predict_batch, _CANDIDATE_SCHEMA)(
        to_utf8(text_col)
    ).alias("best")


def _predict_languages(
    docs: DataFrame, model: LanguageModel, id_col: str, text_col: str
) -> DataFrame:
    """Return each input row as a ``doc`` struct, with its best candidate's fields and ``score``."""
    spark = docs.sparkSession
    if len(model.names) <= model.group_size:
        best_candidate = _best_candidate_column(
            spark, spark.sparkContext.broadcast(next(model.groups())), text_col
        )
        predictions_df = docs.select(F.struct("*").alias("doc"), best_candidate)
        return predictions_df.selectExpr(
            "doc", "best.*", "best.fit / best.rivals AS score"
        )

    with work_tables(spark) as store:
        group_dfs = []
        for group in model.groups():
            with broadcast(spark, group) as group_bc:
                best_candidate = _best_candidate_column(spark, group_bc, text_col)
                group_dfs.append(
                    store(docs.select(*row_key(id_col, text_col), best_candidate))
                )
        ranking = F.sort_array(F.collect_set("best")).alias("ranking")
        candidates_df = stored(
            reduce(DataFrame.union, group_dfs).groupBy(*ROW_KEY_COLS).agg(ranking)
        )
    total_odds_sql = "aggregate(ranking, 0D, (odds, x) -> odds + x.rivals * pow(2, best.bits - x.bits))"
    predictions_df = join_to_docs(docs, candidates_df, id_col, text_col).withColumn(
        "best", F.get("ranking", 0)
    )
    return predictions_df.selectExpr(
        "doc", "best.*", f"best.fit / {total_odds_sql} AS score"
    )


def _fit_languages(batch: pa.RecordBatch, sample_docs: int) -> Iterator[Columns]:
    for name, sampled_rows in zip(
        batch["lang"].to_pylist(), batch["drawn"].to_pylist()
    ):
        excerpts = list(
            dict.fromkeys(normalize_letters(row["excerpt"]) for row in sampled_rows)
        )
        language = Language.from_sample(b"\n".join(excerpts[:sample_docs]))
        yield {
            "lang": [name],
            "table": [language.parser.table.tobytes()],
            "bits_per_phrase": [language.parser.bits_per_phrase],
            "own_rate": [language.own_rate],
            "foreign_rate": [language.foreign_rate],
        }


def fit_language_model(
    labelled_docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_docs: int = 256,
    excerpt_chars: int = 512,
) -> LanguageModel:
    """Train each language on the middle ``excerpt_chars`` of at most ``sample_docs`` documents.

    Documents are sampled by hash, so the model does not depend on partitioning. Excerpts are
    deduplicated, and rows with a null language or no letters are ignored. There is no limit on the
    number of labels.
    """
    text = F.col(text_col)
    excerpt_start = (
        F.greatest((F.length(text) - excerpt_chars) / 2, F.lit(0)).cast("int") + 1
    )
    valid_df = labelled_docs.filter(
        F.isnotnull(lang_col) & text.rlike(r"\p{L}")
    ).select(
        F.col(lang_col).cast("string").alias("lang"),
        F.xxhash64(id_col, text_col).alias("draw"),
        to_utf8(F.substring(text, excerpt_start, excerpt_chars)).alias("excerpt"),
    )
    # Oversample to allow for duplicates. The hash filter keeps all other rows out of the shuffle.
    oversample_size = 3 * sample_docs
    samples_df = (
        valid_df.join(stored(valid_df.groupBy("lang").count()), "lang")
        .filter(F.pmod("draw", "count") < oversample_size)
        .distinct()
        .repartition(get_fixed_partition_count(labelled_docs.sparkSession), "lang")
        .withColumn(
            "nth", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("nth") <= oversample_size)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("nth", "excerpt"))).alias("drawn"))
    )
    model_df = stored(
        map_batches(
            samples_df, partial(_fit_languages, sample_docs=sample_docs), _PARSER_SCHEMA
        )
    )
    return LanguageModel(
        model_df, sorted(row.lang for row in model_df.select("lang").collect())
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the ID, ``lang_pred`` and a ``score`` from 0 to 1 for each input row.

    The score is the language's probability among the trained languages, times its goodness of fit.
    A text in a language or script not seen in training scores about 0. The text is the only
    feature, and it is never truncated. A text that is null or has no letters gets ``und`` and 0,
    as does every text if the model has no languages. Ties are broken alphabetically. Rows are
    scored independently, so IDs may be null or duplicated. Other columns are ignored, and empty
    input returns no rows.
    """
    predictions_df = _predict_languages(
        docs.select(id_col, text_col), model, id_col, text_col
    )
    return predictions_df.select(
        F.col("doc")[id_col].alias(id_col), "lang_pred", "score"
    )


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_score: float = 0.1,
    id_col: str = "doc_id",
) -> DataFrame:
    """Keep the rows of ``docs`` that contain a letter and score at least ``min_score``.

    The default threshold keeps texts that are too short to distinguish between a few languages. If
    the model has no languages, the threshold is ignored and only texts without letters are dropped.
    """
    meets_threshold = F.col("score") >= (min_score if model.names else 0)
    predictions_df = _predict_languages(docs, model, id_col, text_col)
    return predictions_df.filter(F.col("has_letter") & meets_threshold).select("doc.*")
