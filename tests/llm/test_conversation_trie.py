"""The conversation trie against one built turn by turn, on small made-up conversations."""

import hashlib
import random
import re

from cinetrail.llm import conversation_trie as ct


def brute_force(conversations):
    """Every distinct beginning with its figures, from a dict of turn lists by id."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ends = sorted(c for c in convs if len(conversations[c]) == len(path))
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        leaves = sum(not any(len(q) == len(p) + 1 and q[:-1] == p for q in below) for p in below)
        rows.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
                     sum(len(p) == len(path) + 1 for p in below), leaves, saved,
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up(rng, count):
    says = [("user", "hi there"), ("user", ""), ("assistant", "one two\tthree"), ("", "x"), ("system", "be  kind")]
    return {i: rng.choices(says, k=rng.randint(0, 5)) for i in range(count)}


def test_trie_equals_brute_force(spark):
    rng = random.Random(8)
    conversations = made_up(rng, 150)
    conversations |= {1000 + i: [("user", "same"), ("assistant", "long " * 9)] * 4 for i in range(700)}
    rows = [(c, None if at == 0 else at, role or None, text or None, 1, 2)
            for c, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    rows.append((None, 0, "user", "without a conversation", 1, 2))
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node int, depth int")
    members = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    got = ct.conversation_trie(turns.repartition(7), members).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(conversations)
    alone = {c: t for c, t in conversations.items() if t}
    assert sorted(map(tuple, ct.conversation_trie(turns).collect()), key=str) == brute_force(alone)
    assert ct.conversation_trie(turns.limit(0)).count() == 0


def test_repeated_rows_are_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a b")] * 2 + [(2, 0, "user", "a b")],
                                  "conv_id long, turn long, role string, text string")
    assert sorted(map(tuple, ct.conversation_trie(turns).collect()), key=str) == \
        brute_force({1: [("user", "a b")] * 2, 2: [("user", "a b")]})


def test_containers_burst_into_the_same_nodes(monkeypatch):
    rng = random.Random(9)
    paths = [b"".join(bytes([rng.randrange(3)]) * ct.TURN_BYTES for _ in range(rng.randrange(7))) for _ in range(400)]

    def nodes(limit):
        monkeypatch.setattr(ct, "CONTAINER", limit)
        trie = ct.BurstTrie()
        for conversation, path in enumerate(paths):
            trie.add(path, conversation)
        found = trie.nodes()
        return sorted(zip(found.node, found.depth, found.count, found.least, map(sorted, found.ends)))

    assert nodes(2) == nodes(30) == nodes(1000)
