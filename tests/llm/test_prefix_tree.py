"""Prefix trees of conversations against brute force.  All turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

from encore.llm.prefix_tree import prefix_tree, subtree_totals


def expected_nodes(conversations):
    """Nodes of ``{conv_id: [(role, text), ...]}``, from sets of whole beginnings."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    below = lambda node: [other for other in members if other[: len(node)] == node]
    return {
        (
            ids[0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(ids),
            len(children[node]),
            sum(not children[other] for other in below(node)),
            sum((len(members[other]) - 1) * len(other[-1][1]) for other in below(node) if other),
            hashlib.sha256(",".join(str(c) for c in ids if len(conversations[c]) == len(node)).encode()).hexdigest(),
        )
        for node, ids in members.items()
    }


def test_nodes(table):
    pick = random.Random(3)
    said = [("user", "hi"), ("assistant", "hello"), ("user", ""), ("", "ä 😀"), ("user", "hello")]
    conversations = {c: [pick.choice(said[: 2 + c % 4]) for _ in range(pick.randint(1, 9))] for c in range(-3, 80)}
    conversations |= {c: [said[0]] * 40 for c in (100, 101, 70_000)} | {102: [said[0]] * 23 + [said[1]]}
    rows = [(c, t if t else None, role or None, text or None, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    conversations |= {200: [], 201: []}
    ids = table([(200,), (201,), (5,), (None,)], "conv_id long")
    turns = table([*rows, (None, 1, "user", "nobody", "x")], "conv_id long, turn long, role string, text string, node string")
    found = [tuple(r) for r in prefix_tree(turns, ids).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected_nodes(conversations)


def test_equal_turn_numbers_and_empty_table(table):
    turns = table([(1, 0, "b", "x"), (1, 0, "a", "y"), (2, 5, "a", "y"), (2, 6, "b", "x"), (2, 6, "b", "x")], "conv_id long, turn long, role string, text string")
    found = {tuple(r) for r in prefix_tree(turns).collect()}
    assert found == expected_nodes({1: [("a", "y"), ("b", "x")], 2: [("a", "y"), ("b", "x"), ("b", "x")]})
    assert prefix_tree(turns.where("conv_id = 9")).collect() == []


def test_totals_of_any_forest(table):
    pick = random.Random(8)
    parent = {i: pick.choice([None, i - 1, i - 1, i - 1, pick.randrange(i)]) if i else None for i in range(150)}
    value = {i: pick.randint(-5, 50) for i in parent}
    total = dict(value)
    for i in sorted(parent, reverse=True):
        if parent[i] is not None:
            total[parent[i]] += total[i]
    nodes = table([(i, parent[i], value[i]) for i in parent], "id long, parent long, worth long")
    assert {r["id"]: r["worth"] for r in subtree_totals(nodes, ["worth"]).collect()} == total
