"""Token links against a comparison of every token with every other."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np

from cumulus.llm.token_alignment import FIRST, PLAIN, SECOND, Tokens, align_tokens, bitmap, places_in

ODD = ["Hello world, hello!", "", None, "  two  spaces\n\nand\ttabs ", "naïve café 東京タワー 🙂🙂", "<|endoftext|> <s> </s>", "a▁b", "the the the the the", "the the the the the", "\x00\x01 x", "word " * 3000, "ß" * 500]


def brute_force(tokens, texts):
    found, counts = [], Counter()
    for t in texts:
        a, b = (ids[0] for ids in tokens.encode([t or ""]))
        spans = []
        for ids, table in ((a, tokens.bytes_a), (b, tokens.bytes_b)):
            ends = np.cumsum([len(table[i]) for i in ids]).tolist()
            spans.append(list(zip(ids, [0, *ends], ends)))
        links = [(x, y) for x, i, j in spans[0] for y, k, m in spans[1] if i < m and k < j] if len(a) < 5000 else []
        shared = sorted({s[2] for s in spans[0]} & {s[2] for s in spans[1]})
        groups = [[",".join(str(x) for x, _, e in s if lo < e <= hi) for s in spans] for lo, hi in zip([0, *shared], shared)]
        counts.update(links)
        found.append((a, b, links, ";".join("|".join(g) for g in groups)))
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    return [
        (len(a), len(b), groups.count("|"), len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for a, b, links, groups in found
    ]


def test_links_match_brute_force(spark):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (FIRST, SECOND)]
    texts = [t for t in ODD if t is None or len(t) < 5000] + ["word " * 200]
    rows = [(i, t, "x", 3) for i, t in enumerate(texts)] + [(None, "the end", "x", 3)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, a string, block int").repartition(3)
    got = {r.id: tuple(r)[1:] for r in align_tokens(frame, *(f"file://{p}" for p in paths)).collect()}
    expected = brute_force(Tokens(*(open(p, "rb").read() for p in paths)), [*texts, "the end"])
    assert got == {r[0]: e for r, e in zip(rows, expected)}
    assert got[1][0] == got[2][0] == got[6][0] == 0 and got[0][0] > 0
    assert align_tokens(frame.limit(0), *(f"file://{p}" for p in paths)).count() == 0


def test_both_libraries_merge_alike():
    tokens = Tokens(*(open(os.path.join(os.environ["TOKENIZER_DIR"], f), "rb").read() for f in (FIRST, SECOND)))
    rng = random.Random(1)
    letters = [chr(c) for c in [9, 10, 13, *range(32, 127), *range(0xA1, 0x250)]]
    texts = ["".join(letters), *("".join(rng.choices(letters + [" ", "\n", "e", "th", "'s"] * 60, k=rng.randint(1, 60))) for _ in range(20_000))]
    assert all(PLAIN.fullmatch(t) for t in texts)
    expected = [e.ids for e in tokens.first.encode_batch(texts, add_special_tokens=False)]
    assert [tokens.fast.encode_ordinary(t) for t in texts] == expected


def test_bitmaps_keep_every_place():
    for places in ([], [0], [3, 9], list(range(0, 1000, 2)), [999]):
        assert places_in(bitmap(np.array(places, np.int64), 1000)).tolist() == places
