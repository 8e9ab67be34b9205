"""The prefix tree against one built turn by turn. All chat turns are made up."""

import hashlib
import random
from collections import Counter, defaultdict

from halyard.llm.conversation_trie import conversation_trie, numbered_turns

SCHEMA = "conv_id long, position int, role string, text string, key string"


def by_hand(conversations):
    members = defaultdict(list)
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:depth])].append(conv)
    children = Counter(opening[:-1] for opening in members if opening)
    leaves, saved = Counter(), Counter()
    for opening, convs in members.items():
        for depth in range(len(opening) + 1):
            leaves[opening[:depth]] += children[opening] == 0
            saved[opening[:depth]] += (len(convs) - 1) * len(opening[-1][1].encode()) if opening else 0
    return sorted((m[0], len(o), members[o[:-1]][0] if o else -1, len(m), children[o], leaves[o], saved[o],
                   hashlib.sha256(",".join(str(c) for c in m if len(conversations[c]) == len(o)).encode()).hexdigest())
                  for o, m in members.items())


def result(df):
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


def test_matches_a_tree_built_by_hand(spark):
    rng = random.Random(2)
    words = ["hi", "hello é", "", "why?", "thanks"]
    conversations = {c: [(rng.choice(["user", "tool"]), rng.choice(words)) for _ in range(rng.choice([0, 1, 3, 5, 9]))]
                     for c in rng.sample(range(-9000, 90000), 150)}
    long = [("user", str(i % 7)) for i in range(400)]
    conversations |= {100_000 + i: long[:400 - i % 3] for i in range(9)}  # many copies of long ones
    rows = [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns, 1)]
    rows += [(c, 0, None, None, "x") for c in conversations]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA)
    for block in (1, 40, 1 << 18):
        assert result(conversation_trie(table, block)) == by_hand(conversations)


def test_odd_rows(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    table = spark.createDataFrame([(1, 1, None, None, "x"), (2, 1, "", "", "x"), (None, 1, "user", "lost", "x")], SCHEMA)
    assert [r[:2] + r[3:4] for r in result(conversation_trie(table))] == [(1, 0, 2), (1, 1, 2)]


def test_turn_numbers(spark):
    rows = [(1, 5, "user", "b"), (1, None, "user", "a"), (1, 5, None, None), (1, 5, "user", "b")]
    got = numbered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [(r.position, r.text) for r in got.orderBy("position").collect()] == [(1, "a"), (2, ""), (3, "b"), (4, "b")]
