"""Near-duplicate groups against brute force; components against a small union-find."""

from __future__ import annotations

import random
import re

import pytest

from cumulus.llm.components import components
from cumulus.llm.near_duplicates import near_duplicates


def reached(ids, links) -> dict[int, int]:
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {i: root(i) for i in ids}


@pytest.mark.parametrize("seed", [1, 2])
def test_against_brute_force(spark, seed):
    """Made-up texts: bases with copies edited more and more, around the threshold, and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = [(800, None), (801, ""), (802, "One  two\nthree"), (803, "one two three"), (804, "one"), (805, "x " * 50), (806, "x " * 70)]
    number = 0
    for _ in range(5):
        base = rng.choices(vocabulary, k=rng.randint(90, 300))
        common = rng.choices(vocabulary, k=15)
        for _ in range(18):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            if rng.random() < 0.3:
                copy = rng.choices(vocabulary, k=12) + common + rng.choices(vocabulary, k=12)
            rows.append((number * 7 % 799, " ".join(copy)))
            number += 1
    rows.append(rows[12])
    sets = []
    for i, t in rows:
        w = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append((i, {tuple(w[s : s + 5]) for s in range(max(1, len(w) - 4))} if w else set()))
    links = [(i, j) for x, (i, a) in enumerate(sets) for j, b in sets[:x] if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    group = reached({i for i, _ in rows}, links)
    want = sorted((i, len(s), group[i]) for i, s in sets)
    frame = spark.createDataFrame([(i, t, "clash", 1, 2) for i, t in rows], "doc_id long, text string, prefix string, n int, id int")
    assert sorted(map(tuple, near_duplicates(frame).collect())) == want
    assert len(set(group.values())) < len(group) - 20


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rows_without_an_id(spark):
    """They are linked like all others, and keep their missing id."""
    same, other = " ".join(f"w{i}" for i in range(60)), " ".join(f"v{i}" for i in range(60))
    rows = [(None, same), (None, same + " more"), (7, same), (None, other), (None, None)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.id or 0, r.n_shingles) for r in got) == [(0, 0), (0, 56), (0, 56), (0, 57), (7, 56)]
    assert sorted(r.n_shingles for r in got if r.component_id == 7) == [56, 56, 57]


def test_one_common_text_with_many_edits(spark):
    """Made-up edits of one text, most too far apart to be linked with each other."""
    rng = random.Random(9)
    base = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(120):
        copy = list(base)
        for at in rng.sample(range(200), rng.randint(0, 9)):
            copy[at] = f"x{rng.randrange(40)}"
        rows.append((i, " ".join(copy[rng.randint(0, 12) :])))
    sets = [{tuple(w[s : s + 5]) for s in range(len(w) - 4)} for w in (t.split() for _, t in rows)]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= 80 * len(a | b)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.id: r.component_id for r in got.collect()} == reached(range(120), links)


def test_components_of_chains_and_stars(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(100, 160)] + [(200, i) for i in range(201, 230)] + [(rng.randint(300, 400), rng.randint(300, 400)) for _ in range(50)]
    want = reached({i for a, b in links if a != b for i in (a, b)}, links)
    got = components(spark.createDataFrame(links, "a long, b long"))
    assert dict(map(tuple, got.collect())) == want
