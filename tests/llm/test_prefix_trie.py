"""The trie of conversation prefixes against a dictionary of all prefixes."""

from __future__ import annotations

import heapq
import random
import re
from hashlib import sha256

import pytest

from strata.llm import prefix_trie as trie
from strata.llm.forward_queue import SpillingQueue
from tests.llm.test_texts import WORD

SCHEMA = "conv_id long, turn long, role string, text string, depth string, words int"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    out = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in below if n}
        saved = sum((len(members[n]) - 1) * len(re.findall(WORD, n[-1][1])) for n in below if n)
        ends = ",".join(str(i) for i in sorted(own) if len(conversations[i]) == len(node))
        out.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
                 sum(len(n) == len(node) + 1 for n in below), len([n for n in below if n not in parents]), saved,
                 sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("held", [trie.HELD, 4])
def test_trie_equals_all_prefixes(spark, held):
    """Made-up chats: few different turns, a third of them all alike, one long, some without turns."""
    random.seed(2)
    said = [("user", "hello there"), ("user", ""), ("user", "a b c\td"), ("assistant", "hello there"), ("", "x " * 50)]
    chats = {i: [said[0], said[3], said[1]] if i % 3 == 0 else random.choices(said, k=random.randrange(6)) for i in range(400)}
    chats[1000] = [said[0]] * 300
    rows = [(i, None if at == 0 else at, role or None, text or None, "x", 0)
            for i, turns in chats.items() for at, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "belongs to no chat", "x", 0))
    random.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    listed = spark.createDataFrame([(i,) for i in chats] + [(5,)], "conv_id long")
    found = [tuple(r) for r in trie.prefix_trie(turns, listed, held=held).collect()]
    assert set(found) == plain_trie(chats)
    assert len(found) == len(set(found))


def test_no_conversations(spark):
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_queue_spills_and_keeps_the_order(tmp_path):
    random.seed(6)
    queue, held = SpillingQueue(str(tmp_path / "runs"), 10), []
    for key in range(60):
        for _ in range(random.randrange(30)):
            message = (random.randrange(key, 62), random.random())
            queue.push(message)
            heapq.heappush(held, message)
        expected = []
        while held and held[0][0] <= key:
            expected.append(heapq.heappop(held))
        assert list(queue.pop_upto((key,))) == expected
    assert list(queue.pop_upto((99,))) == sorted(held)
    assert not list((tmp_path / "runs").iterdir())
