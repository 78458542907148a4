"""Tests for the conversation prefix trie against a brute-force implementation. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random

import pytest

from tenurekit.llm.prefix_trie import build_trie
from tenurekit.llm.queries import shared_prefixes
from tenurekit.llm.ternary_tree import ROOT, TernaryTree
from tests.llm import corpus
from tests.llm.conversations import brute_force_trie, turns_table
from tests.support import collect_sorted


def trie_of(spark, conversations):
    rows = [
        (conv_id, position, *turn)
        for conv_id, turns in conversations.items()
        for position, turn in enumerate(turns)
    ]
    conversations_df = spark.createDataFrame(
        turns_table((conv_id,) for conv_id in conversations)
    )
    return shared_prefixes(spark.createDataFrame(turns_table(rows)), conversations_df)


def test_small_trie_matches_hand_computed_nodes(spark):
    system_turn = ("system", "be very brief")
    yes_turn = ("user", "yes please")
    no_turn = ("user", "no")
    nodes = collect_sorted(
        trie_of(
            spark,
            {
                10: [system_turn, yes_turn],
                9: [system_turn, yes_turn],
                4: [system_turn, no_turn],
                7: [system_turn],
                2: [],
            },
        )
    )
    digests = {
        conv_ids: hashlib.sha256(conv_ids.encode()).hexdigest()
        for conv_ids in ("2", "4", "7", "9,10")
    }
    assert nodes == [
        (2, 0, None, 5, 1, 2, 11, digests["2"]),
        (4, 1, 2, 4, 2, 2, 11, digests["7"]),
        (4, 2, 4, 1, 0, 1, 0, digests["4"]),
        (9, 2, 4, 2, 0, 1, 2, digests["9,10"]),
    ]


@pytest.mark.parametrize("shard_size", [1, 25, 200_000])
def test_trie_is_independent_of_shard_size(spark, monkeypatch, request, shard_size):
    if shard_size == 25:
        request.getfixturevalue("as_if_large")
    monkeypatch.setattr("tenurekit.llm.prefix_trie.SHARD_SIZE", shard_size)
    rng = random.Random(shard_size)
    turns = [("user", "a b"), ("assistant", "a b"), ("user", ""), ("user", "c d e")]
    conv_ids = rng.sample(range(-500, 5000), 450)
    conversations = {
        conv_id: rng.choices(turns, k=rng.randrange(7)) for conv_id in conv_ids[:300]
    }
    conversations |= dict.fromkeys(conv_ids[300:], turns[:2])
    assert collect_sorted(trie_of(spark, conversations)) == brute_force_trie(
        conversations
    )


def test_identical_conversations_are_split_across_bounded_shards(spark, monkeypatch):
    monkeypatch.setattr("tenurekit.llm.prefix_trie.SHARD_SIZE", 100)
    trie = build_trie(
        spark.createDataFrame(
            turns_table((conv_id, 0, "user", "hi") for conv_id in range(1000))
        )
    )
    member_rows = collect_sorted(trie.endings, "members")
    assert max(len(members) for (members,) in member_rows) == 50
    assert [conv_id for (members,) in member_rows for conv_id in members] == list(
        range(1000)
    )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = corpus.random_text(1, 30_000)
    rows = [
        (1, 5, "user", long_text),
        (1, None, None, None),
        (2, -1, "", ""),
        (2, 8, "user", long_text),
        (None, 0, "user", "x"),
    ]
    rows += [
        (3, 0, "a", "b"),
        (3, 0, "a", "b"),
        (4, 0, "ab", ""),
        (5, 0, "a:", "b"),
        (6, 0, "a", ":b"),
    ]
    rows += [
        (7, 0, "user", "one"),
        (7, 0, "user", "two"),
        (8, 3, "user", "two"),
        (8, 3, "user", "one"),
    ]
    expected = dict.fromkeys((1, 2), [("", ""), ("user", long_text)]) | dict.fromkeys(
        (7, 8), [("u", "one"), ("u", "two")]
    )
    expected |= {
        3: [("a", "b")] * 2,
        4: [("ab", "")],
        5: [("a:", "b")],
        6: [("a", ":b")],
    }
    turns_df = spark.createDataFrame(corpus.with_conflicting_columns(turns_table(rows)))
    assert collect_sorted(shared_prefixes(turns_df)) == brute_force_trie(expected)


def test_handles_empty_input_and_conversations_without_turns(spark):
    assert trie_of(spark, {}).collect() == []
    assert collect_sorted(trie_of(spark, {3: [], 1: []})) == brute_force_trie(
        {3: [], 1: []}
    )


def test_median_insertion_balances_tree_and_deep_paths_avoid_recursion():
    tree = TernaryTree()
    tree.insert_sorted([[turn] for turn in range(1023)])
    level, height = [tree.equal[ROOT]], 0
    while level:
        level, height = [
            children[node]
            for node in level
            for children in (tree.lower, tree.higher)
            if children[node]
        ], height + 1
    assert height == 10
    tree.insert([0] * 50_000)
    assert max(depth for _, _, depth in tree.walk()) == 50_000
