"""Repeated words and bytes against brute force on small texts; suffix order against sorting."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from cumulus.llm.repeated_bytes import remove_repeated_bytes
from cumulus.llm.repeated_words import remove_repeated_words
from cumulus.llm.suffixes import in_order

SCHEMA = "doc_id long, text string, bucket string, id int, payload int"


def corpus(seed: int) -> list[tuple[int, str | None]]:
    """Made-up texts that share passages of many lengths, with nulls, empty texts, repeated rows and long runs."""
    rng = random.Random(seed)
    words = ["a", "bé", "cc", "d\t", "e\n", "ff", "übel", "x"]
    passages = [" ".join(rng.choices(words, k=rng.randint(3, 40))) for _ in range(6)]
    rows: list[tuple[int, str | None]] = [(900, None), (901, ""), (902, " \n "), (903, "a " * 90), (904, "z" * 70)]
    for i in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(rng.choices(words, k=rng.randint(1, 12))) for _ in range(rng.randint(1, 6))]
        rows.append((i, " ".join(parts)))
    return [*rows, rows[10], rows[20], (950, rows[10][1])]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "clash", 7, 8) for i, t in rows], SCHEMA)


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_words_against_brute_force(spark, seed):
    k, rows = 12, corpus(seed)
    split = [(i, re.findall(r"[^ \t-\r]+", t or "")) for i, t in rows]
    first: dict[tuple, int] = {}
    for i, w in split:
        for s in range(len(w) - k + 1):
            window = tuple(w[s : s + k])
            first[window] = min(i, first.get(window, i))
    want = []
    for i, w in split:
        gone = {j for s in range(len(w) - k + 1) if first[tuple(w[s : s + k])] < i for j in range(s, s + k)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        want.append((i, len(w), len(gone), kept, hashlib.sha256(kept.encode()).hexdigest()))
    got = remove_repeated_words(frame(spark, rows), window=k)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert any(x[2] for x in want)


@pytest.mark.parametrize("seed,k", [(1, 30), (2, 64), (3, 7)])
def test_repeated_bytes_against_brute_force(spark, seed, k):
    rows = corpus(seed)
    count: dict[bytes, int] = {}
    raw = [(i, (t or "").encode()) for i, t in rows]
    for _, t in raw:
        for s in range(len(t) - k + 1):
            count[t[s : s + k]] = count.get(t[s : s + k], 0) + 1
    want = []
    for i, t in raw:
        gone = [any(count.get(t[s : s + k], 0) > 1 for s in range(max(0, j - k + 1), min(j, len(t) - k) + 1)) for j in range(len(t))]
        kept = bytes(x for x, g in zip(t, gone, strict=True) if not g)
        runs = sum(g and not p for g, p in zip(gone, [False, *gone]))
        want.append((i, len(t), sum(gone), runs, kept, hashlib.sha256(kept).hexdigest()))
    got = remove_repeated_bytes(frame(spark, rows), length=k)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_empty_tables(spark):
    assert remove_repeated_words(frame(spark, [])).count() == 0
    assert remove_repeated_bytes(frame(spark, [])).count() == 0


def test_rows_without_an_id(spark):
    """They lose what ordinary documents hold too, and keep their missing id."""
    text = " ".join(f"w{i}" for i in range(30))
    rows = frame(spark, [(5, text), (None, text), (None, text + " more"), (None, None)])
    words = sorted((r.id or 0, r.n_words, r.n_removed) for r in remove_repeated_words(rows, window=12).collect())
    assert words == [(0, 0, 0), (0, 30, 30), (0, 31, 30), (5, 30, 0)]
    found = sorted((r.id or 0, r.n_bytes, r.n_removed) for r in remove_repeated_bytes(rows, length=30).collect())
    n = len(text)
    assert found == [(0, 0, 0), (0, n, n), (0, n + 5, n), (5, n, n)]


def test_suffix_order():
    rng = random.Random(5)
    for size in (0, 1, 300):
        strings = [bytes(rng.choices(b"ab\0", k=rng.randint(0, 30))) for _ in range(size)]
        assert [strings[i] for i in in_order(strings, depth=3)] == sorted(strings)
