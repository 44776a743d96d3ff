"""The trie of conversations against plain Python that writes out every rebuilt conversation."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from triplake.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def words(text: str) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text))


def brute_force(rows):
    own = {}
    # Turns of one number are equal in these rows, so that their order does not matter.
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        if conv is not None:
            own.setdefault(conv, []).append((role or "", text or ""))
    members = {}
    ends = {}
    for conv, turns in own.items():
        head = zlib.crc32(str(conv).encode()) % 4
        rebuilt = own.get(conv - conv % 20, [])[:head] + turns[head:]
        for depth in range(len(rebuilt) + 1):
            members.setdefault(tuple(rebuilt[:depth]), []).append(conv)
        ends.setdefault(tuple(rebuilt), []).append(conv)
    children, leaves, saved = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        if node:
            children.setdefault(node[:-1], []).append(node)
        leaves[node] = sum(leaves[n] for n in below) or 1
        saved[node] = sum(saved[n] for n in below) + ((len(members[node]) - 1) * words(node[-1][1]) if node else 0)
    for node, convs in members.items():
        ids = ",".join(map(str, sorted(ends.get(node, []))))
        parent = min(members[node[:-1]]) if node else None
        yield (min(convs), len(node), parent, len(convs), len(children.get(node, [])), leaves[node], saved[node], hashlib.sha256(ids.encode()).hexdigest())


def trie(df):
    conv = F.col("conv_id")
    return prefix_trie.trie(df, conv - conv % 20, F.crc32(conv.cast("string").cast("binary")) % 4)


def conversations(seed: int):
    """Made-up chats: many copies, common first turns, one very long conversation, nulls and repeated rows."""
    rng = random.Random(seed)
    says = ["hello", "hello ", "", None, "what is\tthis  thing", "é ü", "long " * 900, "x"]
    rows = []
    for conv in rng.sample(range(200), 90) + [100_000, 33_000]:
        for turn in range(rng.randint(1, 5)):
            rows.append((conv, turn if turn else rng.choice([None, 0]), rng.choice(["user", "assistant", None]), rng.choice(says[: 3 + turn])))
    rows += [(7, 10 + t, "user", str(t % 3)) for t in range(400)]
    return rows + [(None, 0, "user", "lost"), (12, 50, "user", "again"), (12, 50, "user", "again")]


@pytest.mark.parametrize("seed", [1, 2])
def test_trie_matches_rebuilt_conversations(spark, seed):
    rows = conversations(seed)
    got = [tuple(r) for r in trie(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()]
    key = lambda r: (r[0], r[1], r[7])
    assert sorted(got, key=key) == sorted(brute_force(rows), key=key)


def test_empty_and_single_conversations(spark):
    assert trie(spark.createDataFrame([], SCHEMA)).count() == 0
    # Conversation 21 takes its head from 20, which is absent, and has no turns left.
    rows = [(21, 0, "user", "a b")]
    assert sorted(tuple(r) for r in trie(spark.createDataFrame(rows, SCHEMA)).collect()) == sorted(brute_force(rows))


def test_fingerprints_are_a_group():
    rng = random.Random(3)
    some = lambda: tuple(v for _ in range(2) for v in (rng.randrange(1, prefix_trie.PRIME), rng.randrange(prefix_trie.PRIME)))
    for _ in range(50):
        a, b, c = some(), some(), some()
        assert prefix_trie.product(prefix_trie.product(a, b), c) == prefix_trie.product(a, prefix_trie.product(b, c))
        assert prefix_trie.product(a, prefix_trie.inverse(a)) == prefix_trie.IDENTITY


def test_different_turns_under_one_fingerprint_are_noticed(spark, monkeypatch):
    same = lambda role, text, seed: [F.lit(v).cast("long").alias(name) for v, name in zip((5, 6, 7, 8), prefix_trie.LANES)]
    monkeypatch.setattr(prefix_trie, "turn_maps", same)
    with pytest.raises(ValueError, match="fingerprint"):
        trie(spark.createDataFrame([(1, 0, "user", "a"), (2, 0, "user", "b"), (1, 1, "user", "a"), (2, 1, "user", "b"), (1, 2, "u", "a"), (2, 2, "u", "b"), (1, 3, "u", "a"), (2, 3, "u", "b")], SCHEMA))


def test_registered_trie_matches_the_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    got = [tuple(r) for r in prefix_trie.conversation_trie(spark, folder).collect()]
    key = lambda r: (r[0], r[1], r[7])
    assert sorted(got, key=key) == sorted(brute_force(rows), key=key)
