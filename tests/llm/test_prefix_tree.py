"""Prefix tree of made-up conversations against one built from all their openings."""

import hashlib
from collections import defaultdict

from emberline.llm import prefix_tree


def plain(conversations):
    """All nodes of ``{conversation: [(role, text), ...]}``."""
    members, below = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[n] for n in below[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[n] for n in below[node])
        if node:
            below[node[:-1]].append(node)
    rows = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(below[node]), leaves[node],
                  saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_nodes_match_all_openings(spark, monkeypatch):
    monkeypatch.setattr(prefix_tree, "STRETCH", 4)  # ids of one node are hashed in several stretches
    # Chat turns made up for this test: shared openings, copies, equal texts of different roles, and odd rows.
    hello, help_, bye = ("user", "héllo"), ("assistant", "how can I help?"), ("user", "bye")
    talks = {k: [hello, help_, bye] for k in range(0, 40, 3)}
    talks |= {1: [hello], 4: [hello, help_], 5: [hello, help_, ("assistant", "bye")], 7: [("", "")], 8: [bye] * 6,
              10: [("user", "a" * 50_000), help_], 11: [hello, hello], -2: [hello, help_, bye, hello]}
    rows = [(c, t, role or None, text or None, "x") for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rows = [(c, None if c == 5 and t == 0 else t, *rest) for c, t, *rest in rows] + [(None, 0, "user", "x", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string").repartition(5)
    gathered = prefix_tree.gather_turns(table)
    got = prefix_tree.prefix_tree(gathered).collect()
    assert len(got) == len(plain(talks)) and {tuple(r) for r in got} == plain(talks)
    turnless = gathered.unionByName(gathered.limit(1).selectExpr("99L as conv_id", "slice(turns, 1, 0) as turns"))
    assert {tuple(r) for r in prefix_tree.prefix_tree(turnless).collect()} == plain(talks | {99: []})


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_tree.prefix_tree(prefix_tree.gather_turns(none)).count() == 0
