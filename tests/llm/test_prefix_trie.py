"""The conversation trie against a plain one in memory. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest

from shiftlens.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(turns, ids=()):
    """node rows and, by (smallest member, depth), the conversations that end there."""
    held = {i: [] for i in ids}
    for conv, turn, role, text in turns:
        held.setdefault(conv, []).append(((turn is not None, turn or 0), role or "", text or ""))
    members, saved, leaves = defaultdict(list), Counter(), Counter()
    paths = {conv: [t[1:] for t in sorted(rows, key=lambda r: r[0])] for conv, rows in held.items()}
    for conv in sorted(paths):
        for depth in range(len(paths[conv]) + 1):
            members[tuple(paths[conv][:depth])].append(conv)
    children = Counter(path[:-1] for path in members if path)
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1]) if path else 0
            leaves[path[:depth]] += not children[path]
    nodes = {(m[0], len(p), members[p[:-1]][0] if p else None, len(m), children[p], leaves[p], saved[p]) for p, m in members.items()}
    return nodes, {(m[0], len(p)): [c for c in m if len(paths[c]) == len(p)] for p, m in members.items()}


def check(spark, turns, ids=()):
    frame = spark.createDataFrame(turns, TURNS).selectExpr("*", "'x' as part", "1 as position", "2 as depth")
    trie = prefix_trie.build_trie(frame, spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    nodes, ends = plain_trie([t for t in turns if t[0] is not None], ids)
    found = trie.nodes.join(prefix_trie.joined_digest(trie.ends, "node", "conv_id"), "node", "left").collect()
    assert len(found) == len(nodes)
    assert {tuple(r)[1:-1] for r in found} == nodes
    for r in found:
        joined = ",".join(map(str, ends[r.conv_id, r.depth]))
        assert r.sha256 == (hashlib.sha256(joined.encode()).hexdigest() if joined else None)


@pytest.mark.parametrize("band", [4, 32])
def test_deep_and_shallow_conversations(spark, monkeypatch, band):
    monkeypatch.setattr(prefix_trie, "BAND", band)
    turns = [(c, t, "user", f"{'same' * (t % 3)}{c % 4 if t > 5 else ''}{c if t > 11 else ''}") for c in range(12) for t in range(3 + 2 * c)]
    check(spark, turns, ids=[3, 50, 51])


def test_null_and_repeated_turns(spark):
    turns = [(1, None, None, "a"), (1, 0, "user", None), (2, None, "", "a"), (2, 0, "user", ""), (2, 1, "user", "b"), (2, 1, "user", "b"),
             (None, 0, "user", "a"), (3, 0, "us", "era"), (4, 0, "user", "a"), (-7, 5, "user", "\U0001f600é")]
    check(spark, turns)


def test_without_conversations(spark):
    check(spark, [])


def test_one_long_conversation_over_many_parts(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    turns = [(1, t, "user", "x" * (t % 5)) for t in range(150)] + [(2, t, "user", "x" * (t % 5)) for t in range(40)]
    frame = spark.createDataFrame(turns, TURNS)
    numbered = prefix_trie.number_turns(frame)
    assert numbered.select("part").distinct().count() > 4
    assert all(r.position == r.turn + 1 for r in numbered.collect())
    trie = prefix_trie.build_trie(frame)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert {tuple(r)[1:] for r in trie.nodes.collect()} == plain_trie(turns)[0]
