"""Tests for the radix tree against a dict and the trie against brute force, on synthetic chats."""

import hashlib
from collections import defaultdict
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playtally.llm.prefix_trie import build_prefix_trie
from playtally.llm.radix_tree import Branch, Node4, Node16, Node48, Node256
from playtally.session import create_isolated_session
from tests.llm import brute_force
from tests.llm.samples import LONG_TEXT, with_clashing_columns
from tests.support import assert_rows_equal

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def flatten_tree(tree):
    return [
        tree,
        *(branch for child in tree.children() for branch in flatten_tree(child)),
    ]


@settings(max_examples=300)
@given(
    st.lists(
        st.binary(max_size=3) | st.text("\0a", max_size=9).map(str.encode), max_size=80
    )
)
def test_radix_tree_is_sorted_and_path_compressed(keys):
    tree, expected = Branch(), defaultdict(list)
    for i, key in enumerate(keys):
        tree.insert(key, i)
        expected[key].append(i)
    entries = [
        (branch.key[: branch.depth], branch.values) for branch in flatten_tree(tree)
    ]
    assert [entry for entry in entries if entry[1]] == sorted(expected.items())
    assert all(
        branch.values or len(branch.children()) > 1 for branch in flatten_tree(tree)[1:]
    )


def test_node_grows_from_node4_to_node256():
    tree = Branch()
    insertion_order = Random(1).sample(range(256), 256)
    layouts = []
    for count, byte in enumerate(insertion_order, 1):
        for suffix in (b"one", b"other"):
            tree.insert(bytes([byte]) + suffix, byte)
        layouts.append(type(tree.layout))
        assert [child.key[0] for child in tree.children()] == sorted(
            insertion_order[:count]
        )
    assert layouts == [Node4] * 4 + [Node16] * 12 + [Node48] * 32 + [Node256] * 208


def with_digests(nodes):
    payloads = (",".join(map(str, node[-1])).encode() for node in nodes)
    return [
        (*node[:-1], hashlib.sha256(payload).hexdigest())
        for node, payload in zip(nodes, payloads)
    ]


def make_trie(spark, conversations, run_size=10_000, **options):
    conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(run_size),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = create_isolated_session(spark, conf)
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    turns_df = session.createDataFrame(Random(0).sample(rows, len(rows)), TURNS_SCHEMA)
    conversations_df = session.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    return build_prefix_trie(turns_df, conversations=conversations_df, **options)


def test_trie_matches_hand_computed_example(spark):
    hello = ("user", "hello")
    yes = ("bot", "yes")
    no = ("bot", "no")
    trie = make_trie(
        spark, {7: [hello, yes], 3: [hello, no], 5: [hello, yes], 9: [hello], 8: []}
    )
    assert_rows_equal(
        trie.nodes,
        [
            (3, 0, None, 5, 1, 2, 18),
            (3, 1, 3, 4, 2, 2, 3 * 5 + 3),
            (3, 2, 3, 1, 0, 1, 0),
            (5, 2, 3, 2, 0, 1, 3),
        ],
    )
    endings_df = trie.endings.select("conv_id", "depth", F.explode("ends"))
    assert_rows_equal(
        endings_df, [(3, 0, 8), (3, 1, 9), (3, 2, 3), (5, 2, 5), (5, 2, 7)]
    )


@pytest.mark.parametrize("run_size", [1, 7, 10_000])
def test_trie_is_independent_of_arrow_batch_size(spark, run_size):
    rng = Random(run_size)
    turns = [("user", "a"), ("user", "bb"), ("bot", "a"), ("bot", "😀😀😀")]
    ids = rng.sample(range(-500, 5000), 600)
    conversations = {
        conv_id: rng.choices(turns, [8, 3, 1, 1], k=rng.randrange(7)) for conv_id in ids
    }
    result_df = make_trie(spark, conversations, run_size).with_ending_digests()
    assert_rows_equal(result_df, with_digests(brute_force.trie_nodes(conversations)))


def test_heavily_duplicated_conversation_is_distributed_across_tasks(spark):
    conversations = {
        conv_id: [("user", "hi"), ("bot", str(conv_id % 3 and conv_id))]
        for conv_id in range(3000)
    }
    trie = make_trie(spark, conversations)
    assert trie.endings.agg(F.max(F.size("ends"))).first()[0] < 600
    assert_rows_equal(
        trie.with_ending_digests(), with_digests(brute_force.trie_nodes(conversations))
    )


def test_long_conversations_do_not_hit_recursion_limit(spark):
    turns = [("user", str(i % 10)) for i in range(20_000)]
    nodes_df = make_trie(spark, {1: turns, 2: turns[:15_000]}, tokens=F.lit(2)).nodes
    assert nodes_df.count() == 20_001
    assert_rows_equal(nodes_df.filter("depth = 14999"), [(1, 14_999, 1, 2, 1, 1, 4)])


def test_handles_edge_case_rows(spark):
    rows = [
        (1, 5, None, "x"),
        (1, None, "ab", None),
        (2, -1, "ab", ""),
        (2, 0, "", "x"),
    ]
    rows += [(3, 0, "a", "b"), *[(4, 0, "u", LONG_TEXT)] * 2, (5, 9, "u", LONG_TEXT)]
    rows += [(6, 1, "u", "p"), (6, 1, "u", "q"), (7, 2, "u", "q"), (7, 2, "u", "p")]
    rows += [(None, 0, "u", "nobody's"), (2**63 - 1, 0, "z", "z")]
    conversations = {
        **dict.fromkeys([1, 2], [("ab", ""), ("", "x")]),
        **dict.fromkeys([6, 7], [("u", "p"), ("u", "q")]),
        3: [("a", "b")],
        4: [("u", LONG_TEXT)] * 2,
        5: [("u", LONG_TEXT)],
        2**63 - 1: [("z", "z")],
    }
    trie = build_prefix_trie(
        with_clashing_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
    )
    assert_rows_equal(
        trie.with_ending_digests(), with_digests(brute_force.trie_nodes(conversations))
    )


def test_empty_conversations_produce_only_root_node(spark):
    assert_rows_equal(
        make_trie(spark, {4: [], 2: []}, run_size=1).nodes, [(2, 0, None, 2, 0, 1, 0)]
    )
