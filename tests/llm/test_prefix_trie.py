"""The prefix trie against a plain dictionary of prefixes."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from cumulus.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, a string, depth long"


def brute_force(rows, others=()):
    talks = defaultdict(list, {i: [] for i in others})
    for c, t, role, text, *_ in rows:
        if c is not None:
            talks[c].append((t is not None, t or 0, role or "", text or ""))
    talks = {c: tuple(x[2:] for x in sorted(said)) for c, said in talks.items()}
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for c, said in talks.items():
        ends[said].append(c)
        for d in range(len(said) + 1):
            members[said[:d]].append(c)
            if d:
                children[said[: d - 1]].add(said[:d])

    def below(node):
        return [node, *(x for child in children[node] for x in below(child))]

    out = set()
    for node, convs in members.items():
        tree = below(node)
        saved = sum((len(members[x]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", x[-1][1])) for x in tree if x)
        ids = ",".join(map(str, sorted(ends[node])))
        parent = min(members[node[:-1]]) if node else None
        leaves = sum(not children[x] for x in tree)
        out.add((min(convs), len(node), parent, len(convs), len(children[node]), leaves, saved, hashlib.sha256(ids.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("depth", [1, 2, 6, 13])
def test_nodes_match_brute_force(spark, depth):
    # Invented chats over few texts, so that prefixes are shared.
    rng = random.Random(depth)
    rows = [
        (c, t if t else None, rng.choice(["user", None]), rng.choice(["hi there", "", None, "a\tb\nc"]), "x", 7)
        for c in [*range(5000, 5040), -3]
        for t in range(rng.randint(1, depth))
    ]
    rows += [(c, t, "user", "the same", "x", 7) for c in range(9000, 9030) for t in range(min(depth, 5))] + [(None, 1, "user", "lost", "x", 7)]
    others = [1, 2, 5000]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), members=spark.createDataFrame([(i,) for i in others], "conv_id long"))
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows, others)


def test_no_conversation_has_no_node(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
