from collections import defaultdict
from hashlib import sha256

import pytest

from revlens.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def by_hand(rows, silent=()):
    """All nodes, from every conversation's every beginning."""
    turns = defaultdict(list, {c: [] for c in silent})
    for conv, turn, role, text, _ in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(found)] for c, found in turns.items()}
    members = defaultdict(list)
    for conv, said in turns.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in convs if len(turns[c]) == len(node))))
        children = sum(len(n) == len(node) + 1 for n in below)
        above = min(members[node[:-1]]) if node else None
        out.append((min(convs), len(node), above, len(convs), children, len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("shard_turns", [500_000, 10])
def test_nodes_equal_those_found_by_hand(spark, tmp_path, shard_turns):
    # Chat turns made up for the test: a third of all conversations are equal, others branch off.
    rows = [(c, t, "user", f"turn {t} of all", "an extra column") for c in range(40) for t in range(3)]
    rows += [(c, t, "user", f"turn {t} of all" if t < c % 4 else f"{c} goes on", "") for c in range(100, 140) for t in range(5)]
    rows += [(200, None, None, None, ""), (200, None, "user", "", ""), (200, 1, "a", "b c", ""), (201, 1, "ab", " c", "")]
    rows += rows[:7]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), str(tmp_path), shard_turns=shard_turns)
    assert sorted(map(tuple, found.collect()), key=str) == by_hand(rows)


def test_conversations_without_turns_end_at_the_root(spark, tmp_path):
    rows = [(5, 0, "user", "hello there", "")]
    everyone = spark.createDataFrame([(5,), (7,), (7,), (3,), (None,)], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), str(tmp_path), everyone)
    assert sorted(map(tuple, found.collect()), key=str) == by_hand(rows, [7, 3])


def test_no_conversation_gives_no_node(spark, tmp_path):
    nobody = spark.createDataFrame([(None, 1, "user", "no one said this", "")], SCHEMA)
    assert prefix_trie(nobody, str(tmp_path)).count() == 0
