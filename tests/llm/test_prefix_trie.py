"""The prefix trie of conversations against a plain dictionary of all prefixes."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from thermoflow.llm import prefix_trie

TURNS = "conv_id long, turn int, role string, text string"


def plain_nodes(conversations):
    """Every node of {conv_id: [(role, text), ...]}, as rows."""
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, ids in members.items():
        own = (len(ids) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            saved[node[:depth]] += own
            leaves[node[:depth]] += children[node] == 0
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
    return Counter(
        (min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node], leaves[node], saved[node], hashlib.sha256(ends(node).encode()).hexdigest())
        for node, ids in members.items()
    )


def made_up_turns(seed):
    """Made-up chat turns with many shared beginnings, equal conversations and a few long ones."""
    rng = random.Random(seed)
    texts = ["hi", "", "how are you", "fine \t thanks", "é\n日本", "x " * 500]
    found = {}
    for conv_id in range(300):
        found[conv_id * 7] = [(rng.choice("ab"), rng.choice(texts[: 1 + depth % 6])) for depth in range(rng.choice([1, 2, 3, 3, 4, 60]))]
    hot = [("a", "hi"), ("b", "how are you")]
    return found | {conv_id: hot for conv_id in range(5001, 5150)} | {6000: hot + [("a", "fine")]}


@pytest.mark.parametrize("shard_turns", [1, 40, 200_000])
def test_nodes_equal_the_plain_trie_wherever_shards_are_cut(spark, shard_turns):
    conversations = made_up_turns(shard_turns)
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    coded = prefix_trie.encode_turns(spark.createDataFrame(rows, TURNS).repartition(5))
    assert Counter(map(tuple, prefix_trie.prefix_nodes(coded, shard_turns).collect())) == plain_nodes(conversations)


def test_turns_have_a_defined_order_and_odd_rows_a_result(spark):
    # Made-up turns: null numbers come first, nulls read as empty, repeated rows stay.
    rows = [(1, 2, "b", "two"), (1, None, "a", None), (1, 2, "b", "two"), (2, 1, None, ""), (2, 5, "b", "two"), (None, 1, "a", "lost"), (3, 1, "a b", "c"), (4, 1, "a", "b c")]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], TURNS + ", codes string")
    expected = {1: [("a", ""), ("b", "two"), ("b", "two")], 2: [("", ""), ("b", "two")], 3: [("a b", "c")], 4: [("a", "b c")]}
    assert Counter(map(tuple, prefix_trie.prefix_nodes(prefix_trie.encode_turns(turns)).collect())) == plain_nodes(expected)
    assert prefix_trie.prefix_nodes(prefix_trie.encode_turns(turns.limit(0))).count() == 0


def test_conversations_without_turns_are_members_of_the_root(spark):
    coded = spark.createDataFrame([(1, []), (2, []), (3, None)], "conv_id long, codes array<string>")
    (root,) = prefix_trie.prefix_nodes(coded).collect()
    assert tuple(root)[:7] == (1, 0, None, 3, 0, 1, 0) and root.ends_sha256 == hashlib.sha256(b"1,2,3").hexdigest()
