"""Language models by held-out accuracy, pieces and archives as exact round trips, license wordings by their differences."""

from __future__ import annotations

import os
import random

import pytest

from cumulus.llm.language import identify_languages, learn_languages, sample_texts
from cumulus.llm.licenses import STATEMENTS, known_statements, scan_licenses
from cumulus.llm.sampled_pieces import MODEL, sample_pieces
from cumulus.llm.warc import read_archives, write_archives


@pytest.fixture(scope="module")
def model_path() -> str:
    return f"file://{os.environ['TOKENIZER_DIR']}/{MODEL}"


def invented(rng: random.Random, syllables: list[str], words: int) -> str:
    """A made-up language: words from its own syllables."""
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words))


def test_languages_on_held_out_texts(spark):
    rng = random.Random(1)
    spoken = {"aa": ["ka", "lo", "mi", "été"], "bb": ["ga", "lor", "mu", "st"], "cc": ["мир", "да", "ло"]}
    rows = [(i, invented(rng, spoken[lang], rng.randint(3, 60)), lang) for i in range(300) for lang in [rng.choice(list(spoken))]]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(frame.where("doc_id < 200").union(spark.createDataFrame([(1, None, "aa"), (2, "ka", None)], frame.schema)))
    odd = [(1000, None, "aa"), (1001, "", "aa"), (1002, "12 .. 3", "aa"), (1003, "漢字" * 40, "aa"), (1004, "ab", "aa")]
    got = {r.id: r for r in identify_languages(frame.where("doc_id >= 200").union(spark.createDataFrame(odd, frame.schema)), model).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in rows[200:]) >= 99
    assert sum(got[i].accepted for i, _, _ in rows[200:]) >= 99
    assert all((got[i].lang_pred, got[i].score, got[i].accepted) == ("und", 0, False) for i in (1000, 1001, 1002))
    assert not got[1003].accepted
    assert all(0 <= r.score <= 1 for r in got.values())


def test_wrong_labels_do_not_stop_rejection(spark):
    rng = random.Random(2)
    schema = "doc_id long, text string, lang string"
    spoken = {"aa": ["ka", "lo", "mi", "été"], "bb": ["ga", "lor", "mu", "st"]}
    rows = [(i, invented(rng, spoken[lang], 60), lang) for i in range(1000) for lang in [rng.choice(list(spoken))]]
    foreign = [invented(rng, ["".join(rng.choices("bcdefhnprtuvwxyz", k=2)) for _ in range(5)], 60) for _ in range(60)]
    wrong = [(1000 + i, t, "aa") for i, t in enumerate(foreign[:10])]  # made-up label errors, each in a language of its own
    model = learn_languages(spark.createDataFrame(rows[:800] + wrong, schema))
    others = [(2000 + i, t, None) for i, t in enumerate(foreign[10:])]
    got = {r.id: r.accepted for r in identify_languages(spark.createDataFrame(rows[800:] + others, schema), model).collect()}
    assert sum(got[i] for i, _, _ in rows[800:]) >= 198
    assert sum(got[i] for i, _, _ in others) <= 1


def test_languages_of_many_copies_and_long_texts(spark):
    rng = random.Random(3)
    spoken = {"aa": ["ka", "lo", "mi", "été"], "bb": ["ga", "lor", "mu", "st"], **{f"x{i}": [f"{a}{b}" for a in "bdgkpt" for b in "aeiou"[i : i + 1]] for i in range(5)}}
    texts = {lang: [("12 " * 2000 if lang == "bb" else "") + invented(rng, spoken[lang], 80) for _ in range(300 if lang == "aa" else 2)] for lang in spoken}
    rows = [(t, lang) for lang, own in texts.items() for t in own for _ in range(1 if lang == "aa" else 300)]
    frame = spark.createDataFrame(rows, "text string, lang string")
    names, sample = sample_texts(frame, rows=50)
    assert names == sorted(spoken)
    assert sorted((names[r.spoken], r.text) for r in sample.collect() if names[r.spoken] != "aa") == sorted((lang, t) for lang, own in texts.items() if lang != "aa" for t in own)
    assert sample.where(f"spoken = {names.index('aa')}").count() == 50
    new = [(i, invented(rng, spoken[lang], 80), lang) for i, lang in enumerate(spoken)]
    got = {r.id: r.lang_pred for r in identify_languages(spark.createDataFrame(new, "doc_id long, text string, lang string"), learn_languages(frame, rows=50)).collect()}
    assert got == {i: lang for i, _, lang in new}


def test_nothing_to_learn_from(spark):
    frame = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert [tuple(r)[:3] for r in identify_languages(frame, learn_languages(frame)).collect()] == [(1, "und", 0.0)]


def test_sampled_pieces_decode_and_repeat(spark, model_path):
    texts = [None, "", " ", "a", "▁", " ▁  x▁", "tab\tand\nline\r\n", "日本 🎉 \u0000", "the the the " * 50, "x" * 500, " " * 100, "Licensed under the terms"]
    frame = spark.createDataFrame([(i, t, "clash") for i, t in [*enumerate(texts), (8, texts[8]), (20, texts[8])]], "doc_id long, text string, pieces string")
    import sentencepiece

    sp = sentencepiece.SentencePieceProcessor(model_file=model_path.removeprefix("file://"))
    rows = sample_pieces(frame, model_path).collect()
    assert all(r.lossless for r in rows)
    again = sample_pieces(frame.repartition(5), model_path).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    by_id = {r.id: r.pieces for r in rows}
    assert by_id[0] is None and by_id[1] == []
    assert sp.decode(by_id[11]) == texts[11]
    assert by_id[8] != by_id[20] and sp.decode(by_id[8]) == sp.decode(by_id[20])
    assert len({str(by_id[8][i : i + 2]) for i in range(0, 60)}) > 3  # equal words are cut in several ways


def test_archives_round_trip(spark, tmp_path):
    same = "<p>é</p>" * 200
    pages = [(1, "http://a/ü?x y", "short"), (2, None, None), (3, "u", same), (9, "u", same), (5, "v", same), (6, "w", "short"), (7, "x", "\r\n\r\n" * 300), (7, "x", "\r\n\r\n" * 300)]
    frame = spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, digest int")
    manifest = write_archives(frame, str(tmp_path / "a"), file_bytes=300, shard_bytes=2000)
    rows = read_archives(manifest, str(tmp_path / "a")).collect()
    kinds = sorted((r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in rows)
    size = len(same.encode())
    assert kinds == [(1, "response", None, 5), (2, "response", None, 0), (3, "revisit", 9, size), (5, "revisit", 9, size), (6, "response", None, 5), (7, "response", None, 1200), (7, "response", None, 1200), (9, "response", None, size)]
    texts = {r.page_id: r.payload.decode() for r in rows if r.payload is not None}
    assert texts == {1: "short", 2: "", 6: "short", 7: "\r\n\r\n" * 300, 9: same}
    files = manifest.count()
    assert files > 2 and sum(r.records for r in manifest.collect()) == len(pages)
    other = write_archives(frame.repartition(3), str(tmp_path / "b"), file_bytes=300, shard_bytes=2000)
    assert sorted(map(tuple, manifest.collect())) == sorted(map(tuple, other.collect()))
    assert read_archives(write_archives(frame.limit(0), str(tmp_path / "c")), str(tmp_path / "c")).count() == 0


def test_archives_of_uneven_ids(spark, tmp_path):
    pages = [(i, "u", f"{i:0500d}") for i in [*range(100), 10**9, 10**15]]
    manifest = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path), shard_bytes=5000)
    records: dict[str, int] = {}
    for r in manifest.collect():
        shard = r.file.split("-")[1]
        records[shard] = records.get(shard, 0) + r.records
    assert sum(records.values()) == len(pages) and max(records.values()) <= 20
    assert sorted(r.page_id for r in read_archives(manifest, str(tmp_path)).collect()) == [i for i, _, _ in pages]


def test_archives_keep_pages_without_an_id(spark, tmp_path):
    same = "<p>x</p>" * 200
    pages = [(None, "u", same), (None, "v", None), (4, "w", same), (8, "w", same)]
    manifest = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path), shard_bytes=2000)
    found = sorted(((r.page_id or 0, r.url, r.record_type, r.refers_to) for r in read_archives(manifest, str(tmp_path)).collect()), key=str)
    assert found == [(0, "u", "response", None), (0, "v", "response", None), (4, "w", "revisit", 8), (8, "w", "response", None)]


def test_license_wordings(spark):
    rows = [(i, f"first\n{text}\nlast") for i, text in enumerate(STATEMENTS.values())]
    rows += [(50, None), (51, ""), (52, "a driving license is a card"), (53, "Note: Licensed under the apache license, version 2.1."), (50, None)]
    found = scan_licenses(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, line int")).collect()
    assert {(r.id, r.license, r.exact) for r in found if r.id < 50} == {(i, name, True) for i, name in enumerate(STATEMENTS)}
    assert [(r.license, r.missing, r.added, r.exact) for r in found if r.id >= 50] == [("Apache-2.0", ["2.0"], ["2.1"], False)]


def test_license_statements_over_lines_and_side_by_side(spark):
    wrapped = "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions\n# are met."
    beside = "word " * 3000 + "Released under the MIT License. All rights reserved. Licensed under the Apache License, Version 2.0. " + "word " * 3000
    docs = [(1, f"first\n{wrapped}\nlast"), (2, beside), (3, "Released under the Foo License.")]
    found = sorted(scan_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect(), key=lambda r: (r.id, r.start))
    assert [(r.id, r.line, r.license, r.exact) for r in found] == [(1, 1, "BSD-3-Clause", True), (2, 0, "MIT", True), (2, 0, "reserved", True), (2, 0, "Apache-2.0", True)]
    assert docs[0][1][found[0].start : found[0].end] == wrapped[2:-1]
    assert beside[found[1].start : found[1].end] == "Released under the MIT License"


def test_full_license_texts_and_notices(spark):
    isc = """Permission to use, copy, modify, and distribute this software for any
    purpose with or without fee is hereby granted, provided that the above
    copyright notice and this permission notice appear in all copies.

    THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
    WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
    MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
    ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
    WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
    ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
    OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
    known = [(name, text) for name, texts in known_statements().items() for text in texts]
    assert {"MIT", "ISC", "BSD-2-Clause", "GPL-3.0", "LGPL-2.1", "CC-BY-SA-4.0"} <= {name for name, _ in known}
    docs = [(i, f"Some words before.\n\n{text}\n\nSome words after.") for i, (_, text) in enumerate([*known, ("ISC", isc)])]
    found = scan_licenses(spark.createDataFrame(docs, "doc_id long, text string").repartition(8)).collect()
    assert sorted((r.id, r.license, r.exact) for r in found) == [*((i, name, True) for i, (name, _) in enumerate(known)), (len(known), "ISC", False)]
    (last,) = (r for r in found if r.id == len(known))
    assert (last.missing, last.added) == (["or"], [])
