"""Probability of reaching a first purchase from each game event, using an absorbing Markov chain.

States are event names, and transition probabilities are the observed frequencies. The absorbing
states are a purchase and the exit that follows a device's last event.

The chain is solved exactly by state elimination. Each pass removes blocks of states with no
transitions between blocks, computes each block's exit probabilities, and redirects its incoming
transitions. The number of passes depends on the event names, not on path length.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.events import PURCHASE
from playtally.operators.sequences import event_transitions
from playtally.operators.shapes import sum_by_keys
from playtally.scratch import checkpointed

BLOCK_STATES = 500


def _select_states_to_eliminate(edges: DataFrame, num_blocks: int) -> DataFrame:
    """Select states and assign each a ``block`` so that no edge connects different blocks.

    On a conflict the lower-degree state is eliminated first, since that adds fewer new edges.
    """
    endpoints = edges.select(F.explode(F.array("source", "target")).alias("state"))
    states = (
        endpoints.where(F.col("state") != PURCHASE)
        .groupBy("state")
        .agg(F.floor(F.log2(F.count("*"))).alias("busy"))
        .withColumn("block", F.pmod(F.xxhash64("state"), F.lit(num_blocks)))
        .selectExpr("state", "block", "struct(busy, block) AS turn")
    )
    deferred_states = (
        edges.join(states.selectExpr("state AS source", "turn AS first"), "source")
        .join(states.selectExpr("state AS target", "turn AS second"), "target")
        .where("first.block != second.block")
        .selectExpr("if(first > second, source, target) AS state")
    )
    return states.join(deferred_states, "state", "left_anti").select("state", "block")


def _block_exit_probabilities(edges: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the probability that each selected ``source`` first exits its block to ``target``."""

    def compute_expected_visits(block_edges: pd.DataFrame) -> pd.DataFrame:
        """Invert I - Q without pivoting, so entries for unreachable states stay exactly 0."""
        codes, names = pd.factorize(pd.concat([block_edges.source, block_edges.target]))
        visits = np.zeros((len(names), len(names)))
        np.add.at(visits, tuple(codes.reshape(2, -1)), block_edges.share.to_numpy())
        for state in range(len(names)):
            visits += np.outer(visits[:, state], visits[state]) / (
                1 - visits[state, state]
            )
        visits += np.eye(len(names))
        rows, cols = np.nonzero(visits)
        entries = {
            "source": names[rows],
            "target": names[cols],
            "share": visits[rows, cols],
        }
        return pd.DataFrame(entries)

    targets = selected.selectExpr("state AS target")
    outgoing = edges.join(selected.withColumnRenamed("state", "source"), "source")
    self_loops = selected.selectExpr(
        "block", "state AS source", "state AS target", "0D AS share"
    )
    visits = (
        outgoing.join(targets, "target", "left_semi")
        .unionByName(self_loops)
        .groupBy("block")
        .applyInPandas(
            compute_expected_visits, "source string, target string, share double"
        )
    )
    return _sum_transitions(
        [_compose_transitions(visits, outgoing.join(targets, "target", "left_anti"))]
    )


def _compose_transitions(first: DataFrame, second: DataFrame) -> DataFrame:
    second_hop = second.selectExpr("source AS via", "target", "share AS onward")
    joined = first.withColumnRenamed("target", "via").join(second_hop, "via")
    return joined.selectExpr("source", "target", "share * onward AS share")


def _sum_transitions(dfs: list[DataFrame]) -> DataFrame:
    return sum_by_keys(dfs, ["source", "target"], ["share"])


def _solve_purchase_probabilities(
    edges: DataFrame, num_states: int, block_states: int
) -> DataFrame:
    """Return a direct edge to purchase, with its probability, for each state that can reach one."""
    exits_by_pass = []
    while num_states:
        edges = checkpointed(edges)
        selected = checkpointed(
            _select_states_to_eliminate(edges, -(-num_states // block_states))
        )
        exits_by_pass.append(checkpointed(_block_exit_probabilities(edges, selected)))
        remaining = edges.join(
            selected.selectExpr("state AS source"), "source", "left_anti"
        )
        unaffected = remaining.join(
            selected.selectExpr("state AS target"), "target", "left_anti"
        )
        edges = _sum_transitions(
            [unaffected, _compose_transitions(remaining, exits_by_pass[-1])]
        )
        num_states = edges.select("source").distinct().count()

    probabilities = edges.limit(0)
    for i, exits in enumerate(reversed(exits_by_pass)):
        solved = checkpointed(probabilities) if i else probabilities
        direct = exits.where(F.col("target") == PURCHASE)
        probabilities = _sum_transitions(
            [solved, direct, _compose_transitions(exits, solved)]
        )
    return probabilities


def purchase_path_probability(
    flat_events: DataFrame, block_states: int = BLOCK_STATES
) -> DataFrame:
    """Return the transition count (``moves``), ``exits`` and ``p_purchase`` for each game event.

    Each task solves about ``block_states`` states at once. This only affects performance.
    """
    transitions = checkpointed(event_transitions(flat_events, until=PURCHASE))
    outgoing = transitions.where("source IS NOT NULL")
    # Each visit has exactly one outgoing transition; those with no next event are exits.
    visits = transitions.where(F.col("target") != PURCHASE).selectExpr(
        "target AS event_name", "moves"
    )
    outgoing_counts = outgoing.selectExpr(
        "source AS event_name",
        "moves AS onward",
        "if(source = target, moves, 0) AS repeats",
    )
    totals = sum_by_keys(
        [visits, outgoing_counts], ["event_name"], ["moves", "onward", "repeats"]
    )
    states = checkpointed(
        totals.selectExpr(
            "event_name",
            "moves",
            "moves - onward AS exits",
            "moves - repeats AS leaving",
        )
    )
    # Drop self-loops, since they delay absorption without changing its probability.
    edges = (
        outgoing.where("source != target")
        .join(states.selectExpr("event_name AS source", "leaving"), "source")
        .selectExpr("source", "target", "moves / leaving AS share")
    )
    probabilities = _solve_purchase_probabilities(
        edges, states.count(), block_states
    ).selectExpr("source AS event_name", "least(share, 1D) AS p_purchase")
    result = states.drop("leaving").join(probabilities, "event_name", "left")
    return result.fillna(0.0, subset="p_purchase")
