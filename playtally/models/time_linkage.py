"""Probabilistic one-to-one record linkage between two datasets that share only a timestamp.

Following Fellegi and Sunter ("A theory for record linkage", JASA 1969), a pair's weight is the
likelihood ratio of its time gap for a match versus a non-match, which depends on the hourly record
rate. Candidate pairs compete for records, so weights are converted to probabilities by belief
propagation (Williams and Lau, "Approximate evaluation of marginal association probabilities with
belief propagation", 2014). The model is initialised from the gaps of known matches, then fitted to
the unlabelled records with EM.

Records in the same second are indistinguishable, so they are counted per second, and time is split
into overlapping blocks. The work per block is therefore bounded by its duration, regardless of the
record count. ``left`` and ``right`` are DataFrames with a unique ``id`` and a nullable epoch
``second``.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.days import time_bucket
from playtally.functions.numbers import exact
from playtally.operators.shapes import union_by_name
from playtally.scratch import checkpointed
from playtally.session import get_fixed_partition_count
from playtally.shipping import ship_package

MAX_GAP_SECONDS = 600

_DAY, _BLOCK = 86_400, 3_600
_SCORE_BINS = 200
_MESSAGE_ROUNDS, _EM_ROUNDS = 50, 12

# Prior weight, in records, of the daily rate when estimating a block's record rate.
_PRIOR = 20

_GAP_MATCHES_SCHEMA = "gap long, matches double"


@dataclass(frozen=True)
class LinkModel:
    """Parameters of the linkage model.

    ``gaps`` is the probability of each time gap (left minus right, in seconds) from ``-reach`` to
    ``reach``. The shares are the fractions of each side's records that have a match within
    ``reach``. ``min_score`` is the minimum probability required to link a pair.
    """

    gaps: list[float]
    left_share: float = 0.5
    right_share: float = 0.5
    min_score: float = 0.0

    @property
    def reach(self) -> int:
        """The maximum gap between matching records, in seconds."""
        return len(self.gaps) // 2


class _CandidatePairs(NamedTuple):
    """Pairs of seconds in a block. Each represents ``count`` record pairs with one ``score``."""

    left: np.ndarray
    right: np.ndarray
    count: np.ndarray
    score: np.ndarray
    at_home: np.ndarray
    block: pa.StructScalar


def match_probabilities(
    left: np.ndarray,
    right: np.ndarray,
    weight: np.ndarray,
    n_left: np.ndarray,
    n_right: np.ndarray,
) -> np.ndarray:
    """Compute each edge's marginal match probability by belief propagation.

    A matching's probability is proportional to the product of its edge weights. An edge represents
    all pairs of the ``n_left`` identical records at its ``left`` endpoint and the ``n_right`` at
    its ``right`` endpoint. The result is exact where the pairs form no cycle.
    """
    right_msg = np.ones(len(weight))
    for _ in range(_MESSAGE_ROUNDS):
        weighted_msg = weight * right_msg
        left_msg = weight / (
            1 + np.bincount(left, n_right * weighted_msg)[left] - weighted_msg
        )
        prev_msg = right_msg
        right_msg = 1 / (1 + np.bincount(right, n_left * left_msg)[right] - left_msg)
        if np.abs(right_msg / prev_msg - 1).max(initial=0) < 1e-4:
            break
    return (
        weight * right_msg / (1 + np.bincount(left, n_right * weight * right_msg)[left])
    )


def _score_pairs(block: pa.StructScalar, odds: np.ndarray) -> _CandidatePairs:
    second, n_left, n_right = (
        np.array(block[name].values) for name in ("second", "lefts", "rights")
    )
    reach = len(odds) // 2
    left_idx = np.flatnonzero(n_left)
    right_idx = np.flatnonzero(n_right)
    start, end = second[right_idx].searchsorted(
        second[left_idx] + [[-reach], [reach + 1]]
    )
    left = np.repeat(left_idx, end - start)
    right = right_idx[
        np.arange(len(left)) + np.repeat(end - (end - start).cumsum(), end - start)
    ]
    rate = (n_right.sum() + _PRIOR) / (
        _BLOCK + 4 * reach + _PRIOR / block["rate"].as_py()
    )
    weight = odds[second[left] - second[right] + reach] / rate
    score = match_probabilities(left, right, weight, n_left[left], n_right[right])
    owned_by_block = second[left] // _BLOCK == block["block"].as_py()
    count = n_left[left] * 1.0 * n_right[right]
    return _CandidatePairs(
        second[left], second[right], count, score, owned_by_block, block
    )


def _select_links(pairs: _CandidatePairs) -> np.ndarray:
    """Greedily link pairs by descending score, skipping seconds with several records on a side."""
    unambiguous = np.flatnonzero(pairs.count == 1)
    pending = unambiguous[np.argsort(-pairs.score[unambiguous], kind="stable")]
    selected = unambiguous[:0]
    while len(pending):
        endpoints = pairs.left[pending], pairs.right[pending]
        best = np.intersect1d(
            *(np.unique(side, return_index=True)[1] for side in endpoints)
        )
        selected = np.append(selected, pending[best])
        pending = pending[
            ~np.logical_or(*(np.isin(side, side[best]) for side in endpoints))
        ]
    return selected[pairs.at_home[selected]]


def _expected_matches(pairs: _CandidatePairs) -> dict[str, np.ndarray]:
    gaps, gap_idx = np.unique(pairs.left - pairs.right, return_inverse=True)
    return {
        "gap": gaps,
        "matches": np.bincount(gap_idx, pairs.count * pairs.score * pairs.at_home),
    }


def _links(pairs: _CandidatePairs) -> dict[str, np.ndarray]:
    selected = _select_links(pairs)
    return {name: getattr(pairs, name)[selected] for name in ("left", "right", "score")}


def _label_probabilities(pairs: _CandidatePairs) -> dict[str, np.ndarray | pa.Array]:
    """Sum the match scores of right records per left second and label."""
    second, label, count = pairs.block["labels"].values.flatten()
    labels = label.dictionary_encode(null_encoding="encode")
    right_seconds, row = np.unique(second.to_numpy(), return_inverse=True)
    label_counts = np.zeros((len(right_seconds), len(labels.dictionary)))
    label_counts[row, labels.indices.to_numpy()] = count.to_numpy()

    score = pairs.score[pairs.at_home]
    right_idx = right_seconds.searchsorted(pairs.right[pairs.at_home])
    left_seconds, offsets = np.unique(pairs.left[pairs.at_home], return_index=True)
    probs = np.zeros((len(left_seconds), len(labels.dictionary)))
    for row_probs, (start, end) in zip(probs, pairwise([*offsets, len(score)])):
        row_probs[:] = score[start:end] @ label_counts[right_idx[start:end]]
    left_idx, label_idx = map(np.ascontiguousarray, np.nonzero(probs))
    names = labels.dictionary.take(label_idx)
    return {
        "second": left_seconds[left_idx],
        "label": names,
        "chance": probs[left_idx, label_idx],
    }


def _smooth_gap_distribution(matches: np.ndarray) -> list[float]:
    """Smooth match counts per gap into a distribution, uniform in bins that widen away from 0."""
    gap = np.arange(len(matches)) - len(matches) // 2 + 0.5
    _, bins = np.unique(
        np.sign(gap) * np.ceil(2 * np.log2(1 + abs(gap) / 8)), return_inverse=True
    )
    density = ((np.bincount(bins, matches) + 0.1) / np.bincount(bins))[bins]
    return (density / density.sum()).tolist()


def _summarize_blocks(
    blocks: DataFrame,
    model: LinkModel,
    summary_fn: Callable[[_CandidatePairs], dict],
    schema: str,
) -> DataFrame:
    ship_package(blocks.sparkSession)
    p_both_unmatched = (1 - model.left_share) * (1 - model.right_share)
    odds = np.array(model.gaps) * model.left_share / p_both_unmatched

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scored = (_score_pairs(block, odds) for block in batch.to_struct_array())
            yield from (
                pa.record_batch(summary_fn(pairs))
                for pairs in scored
                if len(pairs.left)
            )

    return blocks.mapInArrow(summarize_partition, schema)


class Timeline:
    """Per-second record counts for both sides, grouped into blocks for fitting and linking."""

    def __init__(self, left: DataFrame, right: DataFrame, reach: int = MAX_GAP_SECONDS):
        if not 0 < reach <= _BLOCK // 2:
            raise ValueError(f"reach must be from 1 to {_BLOCK // 2} seconds")
        self.reach = reach
        sides = {"left_id": left, "right_id": right}
        self._seconds = checkpointed(
            union_by_name(
                [
                    side.selectExpr("second", f"id AS {name}")
                    for name, side in sides.items()
                ]
            )
            .filter("second IS NOT NULL")
            .groupBy("second")
            .agg(
                F.expr("count(left_id) AS lefts"),
                F.expr("count(right_id) AS rights"),
                F.expr("min(left_id) AS left_id"),
                F.expr("min(right_id) AS right_id"),
            )
        )
        day_window = Window.partitionBy(time_bucket("second", _DAY))
        self._blocks = checkpointed(
            self._in_blocks(
                self._seconds.withColumn(
                    "rate", F.sum("rights").over(day_window) / _DAY
                )
            )
            .repartition(get_fixed_partition_count(left.sparkSession), "block")
            .groupBy("block")
            .agg(
                F.expr("max(rate) AS rate"),
                F.expr(
                    "sort_array(collect_list(struct(second, lefts, rights))) AS cells"
                ),
            )
            .select("block", "rate", "cells.second", "cells.lefts", "cells.rights")
            .filter("array_max(lefts) > 0 AND array_max(rights) > 0")
        )

    def _in_blocks(self, df: DataFrame) -> DataFrame:
        """Assign rows to blocks, padded by ``2 * reach`` to include competing candidates."""
        first, last = (
            time_bucket(f"second + {sign * 2 * self.reach}", _BLOCK) for sign in (-1, 1)
        )
        return df.withColumn("block", F.explode(F.sequence(first, last)))

    def fit(self, known_gaps: DataFrame) -> LinkModel:
        """Fit the model with EM, using the ``gap`` of each known match and the unlabelled records.

        ``min_score`` is set to the threshold that maximises the model's expected F1 score.
        """
        known = known_gaps.filter(F.abs("gap") <= self.reach).withColumn(
            "matches", F.lit(1)
        )
        known = self._matches_by_gap(known)
        n_left, n_right = (
            n or 0 for n in self._seconds.groupBy().sum("lefts", "rights").first()
        )
        model = LinkModel(_smooth_gap_distribution(known))
        for _ in range(_EM_ROUNDS):
            expected = _summarize_blocks(
                self._blocks, model, _expected_matches, _GAP_MATCHES_SCHEMA
            )
            expected, prev_model = self._matches_by_gap(expected), model
            shares = (
                float(expected.sum() + 1) / (count + 2) for count in (n_left, n_right)
            )
            model = LinkModel(
                _smooth_gap_distribution(known + expected),
                *(min(share, 0.999) for share in shares),
            )
            if abs(model.left_share - prev_model.left_share) < 0.005:
                break
        return replace(model, min_score=self._best_threshold(model, n_left))

    def _matches_by_gap(self, matches: DataFrame) -> np.ndarray:
        """Sum matches per gap, using decimals so that the model does not depend on task order."""
        totals = np.zeros(2 * self.reach + 1)
        for gap, total in matches.groupBy("gap").agg(F.sum(exact("matches"))).collect():
            totals[gap + self.reach] = total
        return totals

    def _best_threshold(self, model: LinkModel, n_left: int) -> float:
        """Return half the best expected F1: a link improves F1 iff its probability exceeds that."""
        score_bin = F.floor(F.col("score") * _SCORE_BINS)
        bins = (
            self.links(model)
            .groupBy(score_bin)
            .agg(F.count("*"), F.sum(exact("score")))
            .collect()
        )
        _, n_links, n_correct = (
            np.array(sorted(bins, reverse=True), float).reshape(-1, 3).cumsum(0).T
        )
        return float(np.max(n_correct / (n_links + n_left), initial=0))

    def _check_reach(self, model: LinkModel) -> None:
        if model.reach > self.reach:
            raise ValueError(
                f"The model needs a timeline with a reach of {model.reach} seconds"
            )

    def links(self, model: LinkModel) -> DataFrame:
        """Return the one-to-one links as ``left_id``, ``right_id`` and ``score``."""
        self._check_reach(model)
        # Deduplicate by right record, since adjacent blocks may have linked the same one.
        links = (
            _summarize_blocks(
                self._blocks, model, _links, "left long, right long, score double"
            )
            .filter(F.col("score") >= model.min_score)
            .groupBy("right")
            .agg(F.max(F.struct("score", "left")).alias("best"))
            .select("right", "best.*")
        )
        for side in ("left", "right"):
            links = links.join(
                self._seconds.selectExpr(f"second AS {side}", f"{side}_id"), side
            )
        return links.select("left_id", "right_id", "score")

    def label_chances(self, model: LinkModel, right: DataFrame) -> DataFrame:
        """Return the probability (``chance``) that a left record at ``second`` matches ``label``.

        ``right`` gives the ``second`` and string ``label`` of every right record. Unlike linking,
        this does not need to choose among records in the same second, so it works at any record
        density. One minus the sum of a second's probabilities is the probability of no match. Each
        block holds one value per second and label in memory.
        """
        self._check_reach(model)
        counts = right.groupBy("second", "label").count()
        labels = F.collect_list(F.struct("second", "label", "count")).alias("labels")
        blocks = self._blocks.join(
            self._in_blocks(counts).groupBy("block").agg(labels), "block"
        )
        blocks = blocks.repartition(
            get_fixed_partition_count(right.sparkSession), "block"
        )
        return _summarize_blocks(
            blocks,
            model,
            _label_probabilities,
            "second long, label string, chance double",
        )
