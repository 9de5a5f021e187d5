"""The prefix tree against a brute-force one. All conversations are made up."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

from panelstats.llm import conversation_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth int, node string"


def rebuilt(rows: list[tuple]) -> dict[int, tuple]:
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {conv: [t[2:] for t in sorted(found)] for conv, found in turns.items()}
    taken = {conv: zlib.crc32(str(conv).encode()) % 9 for conv in own}
    return {conv: tuple(own.get(conv - conv % 5, [])[: taken[conv]] + own[conv][taken[conv] :]) for conv in own}


def tree(sequences: dict[int, tuple]) -> set[tuple]:
    """Every node with its members, children, leaves and savings, by looking at all prefixes."""
    members, children, ends = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv, turns in sequences.items():
        ends[turns].append(conv)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        again = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = again + sum(saved[child] for child in children[node])
    return {
        (
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]), leaves[node],
            saved[node], hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        )
        for node, convs in members.items()
    }


def found_tree(spark, rows: list[tuple]) -> set[tuple]:
    numbered = conversation_tree.numbered_turns(spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA))
    found = conversation_tree.prefix_tree(*conversation_tree.rebuilt_turns(numbered)).collect()
    assert len(found) == len(set(found))
    return {tuple(row) for row in found}


def test_matches_brute_force(spark):
    rng = random.Random(11)
    texts = ["yes", "no", "", None, "é漢", "yes "]
    rows = [(conv, turn, rng.choice(["user", None]), rng.choice(texts)) for conv in range(60) for turn in range(rng.randint(1, 12))]
    # Odd rows: repeated turns, turns without a number, rows without a conversation.
    rows += rows[:7] + [(3, None, "user", "first"), (3, None, "user", "also first"), (None, 0, "user", "lost")]
    assert found_tree(spark, rows) == tree(rebuilt(rows))


def test_long_conversation_and_many_copies(spark, monkeypatch):
    """Pieces of long conversations and of long lists of copies give the same tree."""
    monkeypatch.setattr(conversation_tree, "PIECE", 4)
    rows = [(0, turn, "user", f"t{turn % 3}") for turn in range(50)]
    rows += [(conv, turn, "user", "same") for conv in range(5, 60) for turn in range(2)]
    assert found_tree(spark, rows) == tree(rebuilt(rows))


def test_no_conversations_no_nodes(spark):
    assert found_tree(spark, []) == set()
