"""The conversation tree against one built by plain dictionaries. All chat turns are made up for the test."""

import hashlib
import random
import re
from collections import defaultdict

from tidemark.llm.conversation_trie import Tree, _from_the_median, conversation_trie


def by_dictionaries(conversations):
    """Rows of the tree from {conv_id: [(role, text), ...]}."""
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                below[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
        ends[tuple(turns)].append(conv_id)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[b] for b in below[node]) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[b] for b in below[node])
    return sorted(
        (min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), len(below[node]), leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
        for node, ids in members.items())


def collected(rows):
    assert rows.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return sorted(tuple(-1 if v is None else v for v in row) for row in rows.collect())


def test_tree_equals_one_of_dictionaries_for_any_number_of_ranges(spark):
    draw = random.Random(8)
    turns = [("user", "hello there"), ("user", ""), ("", "hello there"), ("assistant", "one two  three"), ("us", "erhello"), ("user", " x\n")]
    conversations = {draw.randrange(-50, 40_000): draw.choices(turns, k=draw.choice([0, 1, 2, 3, 5])) for _ in range(300)}
    conversations |= {50_000 + i: [turns[0], turns[3]] for i in range(6000)}
    conversations[7] = [turns[i % 6] for i in range(3000)]
    rows = [(c, i, role or None, text or None, "x") for c, whole in conversations.items() for i, (role, text) in enumerate(whole)]
    rows += [(c, None, None, None, "x") for c in conversations] + [(None, 1, "user", "nobody's", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string").repartition(5)
    expected = by_dictionaries(conversations)
    for shard_turns in (1_000_000, 1500, 100):
        assert collected(conversation_trie(table, shard_turns)) == expected


def test_repeated_and_tied_turns_null_turns_first(spark):
    rows = [(1, 2, "a", "c"), (1, None, "a", "b"), (1, 2, "a", "c"), (2, 1, "a", "b"), (2, 5, "a", "c"), (2, 5, "a", "c")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole = [("a", "b"), ("a", "c"), ("a", "c")]
    assert collected(conversation_trie(table)) == by_dictionaries({1: whole, 2: whole})
    assert conversation_trie(table.limit(0)).count() == 0


def test_sorted_turns_make_a_balanced_tree():
    tree, steps = Tree(), []
    for code in _from_the_median(1023):
        tree.step(0, code, grow=True)
    for code in range(1023):
        at, count = tree.below[0], 1
        while tree.code[at] != code:
            at, count = (tree.low if code < tree.code[at] else tree.high)[at], count + 1
        steps.append(count)
    assert max(steps) == 10
