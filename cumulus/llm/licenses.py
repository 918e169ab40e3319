"""License statements in documents, found by conditional compression.

Around each word that speaks of rights lies a block of words, wide enough for the
statement looked for, over as many lines as it takes.  Where a block agrees with a
known statement up to a few words, that passage is compressed with the statement as
a raw dictionary.  The statement it was copied from saves the most bytes, whatever
was changed in it, and the exact differences in words are told.
"""

from __future__ import annotations

import difflib
import functools
import math
import re
from collections.abc import Iterator, Mapping, Sequence
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.blocks import pieces
from cumulus.session import ship_package
from cumulus.sources.tables import read_table

#: Short statements, by license.
STATEMENTS = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "reserved": "All rights reserved.",
}

_GNU = """This program is free software; you can redistribute it and/or modify it under the terms of the {0} as published by
the Free Software Foundation; either version {1} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty
of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {0} for more details.
You should have received a copy of the {0} along with this program. If not, see <https://www.gnu.org/licenses/>."""
_GNU_LICENSES = {
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

#: Notices that stand in files and on pages in place of the license's text.
NOTICES = {
    "Apache-2.0": [
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and limitations under the License."""
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License."],
    "ISC": ["Licensed under the ISC License."],
    "MIT": ["Licensed under the MIT License."],
    "MPL-2.0": [
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""
    ],
    **{name: [_GNU.format(*of), "This work is licensed under the {}, version {}.".format(*of)] for name, of in _GNU_LICENSES.items()},
    **{
        f"CC-{short}-4.0": [f"This work is licensed under a Creative Commons {long} 4.0 International License.", f"Licensed under CC {short} 4.0."]
        for short, long in _CREATIVE_COMMONS.items()
    },
}

#: Words of which a passage that states rights has at least one.
SIGNS = r"(?i)licen[sc]|copyright|all rights|redistribut|warrant|public domain"

#: Words that name a license.  A passage that begins with other ones states another license, however alike the rest is.
NAMES = frozenset(
    "apache bsd isc mit mozilla gnu lesser affero creative 2-clause 3-clause".split()
    + [x.lower() for pair in _CREATIVE_COMMONS.items() for x in pair if x != "BY"]
)
HEAD = 40

CONFIRMED = 0.8

_WORD = re.compile(r"\w+(?:[.-]\w+)*")
_ONE = 1 << 32
_FOUND = pa.schema(
    [
        ("id", pa.int64()),
        ("line", pa.int32()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("license", pa.string()),
        ("saved", pa.float64()),
        ("missing", pa.list_(pa.string())),
        ("added", pa.list_(pa.string())),
        ("exact", pa.bool_()),
    ]
)


def known_statements() -> dict[str, list[str]]:
    """Full texts, notices and short statements of the common licenses."""
    known = {name: [text] for name, text in STATEMENTS.items()}
    for name, texts in NOTICES.items():
        known.setdefault(name, []).extend(t for t in texts if t not in known.get(name, []))
    for file in (resources.files("cumulus.llm") / "license_texts").iterdir():
        known.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text(encoding="utf-8"))
    return {name: known[name] for name in sorted(known)}


class Statement:
    """One wording of a license, with its words as numbers and the pairs of neighbouring words in it."""

    def __init__(self, license: str, text: str, numbers: dict[str, int]):
        self.license, self.text, self.words = license, text, _words(text)
        self.names = NAMES.intersection(self.words[:HEAD])
        self.ids = np.array([numbers.setdefault(w, len(numbers)) for w in self.words], np.int64)
        self.slack = len(self.words) - math.ceil(round(CONFIRMED * len(self.words), 6))
        self.pairs, self.often = np.unique(_pairs(self.ids), return_counts=True)
        self.least = len(self.words) - 1 - 2 * self.slack  # a changed word breaks two pairs at most

    @functools.cached_property
    def packer(self):
        return _packer(self.text)

    def named_in(self, said: list[str]) -> bool:
        """Whether a passage begins with this license's names; a long text may lack its title."""
        names = NAMES.intersection(said[:HEAD])
        return names == self.names or (names < self.names and len(self.words) > HEAD)

    def may_be_in(self, pairs: np.ndarray) -> bool:
        """Whether sorted pairs of words are enough for a passage with few differences."""
        have = np.searchsorted(pairs, self.pairs, "right") - np.searchsorted(pairs, self.pairs)
        return np.minimum(have, self.often).sum() >= self.least

    def places(self, said: np.ndarray) -> list[tuple[int, int, int]]:
        """Number of differing words, start and end of passages where few differ, by edit distance to every stretch of ``said``."""
        steps = np.arange(len(said) + 1) * _ONE
        row = np.arange(len(said) + 1)  # the differences so far, and in the low bits where the stretch starts
        for word in self.ids:
            new = row + _ONE
            new[1:] = np.minimum(new[1:], row[:-1] + (said != word) * _ONE)
            row = np.minimum.accumulate(new - steps) + steps
        apart = np.r_[len(self.ids) + 1, row >> 32, len(self.ids) + 1]
        ends = np.flatnonzero((apart[1:-1] <= self.slack) & (apart[1:-1] <= apart[:-2]) & (apart[1:-1] < apart[2:]))
        return [(int(row[e]) >> 32, int(row[e]) & (_ONE - 1), int(e)) for e in ends]


class Scanner:
    """Finds statements in texts."""

    def __init__(self, statements: Mapping[str, str | Sequence[str]]):
        self.numbers: dict[str, int] = {}
        wordings = [(name, text) for name, texts in statements.items() for text in ([texts] if isinstance(texts, str) else texts)]
        self.known = [Statement(name, text, self.numbers) for name, text in wordings]
        self.plain = _packer(None)
        self.saves = functools.lru_cache(maxsize=1000)(self._saves)
        self.differences = functools.lru_cache(maxsize=1000)(self._differences)

    def _saves(self, k: int, passage: str) -> tuple[int, float]:
        """Bytes that a statement saves when a passage is compressed, and their share."""
        raw = passage.encode("utf-8", "replace")
        alone = len(self.plain.compress(raw))
        saved = alone - len(self.known[k].packer.compress(raw))
        return saved, saved / alone

    def _differences(self, k: int, passage: str) -> tuple[list[str], list[str]]:
        """Words of the statement that the passage lacks, and words that it has instead or besides."""
        wanted, said = self.known[k].words, _words(passage)
        if wanted == said:
            return [], []
        edits = [x for x in difflib.SequenceMatcher(None, wanted, said, autojunk=False).get_opcodes() if x[0] != "equal"]
        return [w for _, a, z, _, _ in edits for w in wanted[a:z]], [w for _, _, _, a, z in edits for w in said[a:z]]

    def find(self, text: str) -> list[tuple]:
        """Start, end, license, share of bytes saved, missing and added words of every statement, in order."""
        spans = np.array([m.span() for m in _WORD.finditer(text)], np.int64).reshape(-1, 2)
        signs = np.unique(np.searchsorted(spans[:, 0], [m.start() for m in re.finditer(SIGNS, text)], "right") - 1)
        if not len(spans) or not len(signs):
            return []
        said = np.array([self.numbers.get(text[a:z].lower(), -1) for a, z in spans.tolist()], np.int64)
        pairs = _pairs(said)
        ordered = np.sort(pairs)
        claims = []
        for k, statement in enumerate(self.known):
            if not statement.may_be_in(ordered):
                continue
            reach = len(statement.ids) + statement.slack
            opens, closes = np.maximum(signs - reach, 0), np.minimum(signs + reach + 1, len(said))
            new = np.flatnonzero(np.r_[True, opens[1:] > closes[:-1]])
            for a, z in zip(opens[new].tolist(), closes[np.r_[new[1:], len(signs)] - 1].tolist(), strict=True):
                if statement.may_be_in(np.sort(pairs[a : z - 1])):
                    claims += [self._claim(text, spans, k, apart, a + s, a + e) for apart, s, e in statement.places(said[a:z])]
        taken = np.zeros(len(said), bool)
        found = []
        for _, apart, k, start, end in sorted(c for c in claims if c):
            free = np.flatnonzero(~taken[start:end])
            if not len(free):
                continue
            first, last = start + int(free[0]), start + int(free[-1]) + 1
            if taken[first:last].any() or ((first, last) != (start, end) and not self.known[k].places(said[first:last])):
                continue
            if self._claim(text, spans, k, apart, first, last):
                taken[first:last] = True
                a, z = int(spans[first, 0]), int(spans[last - 1, 1])
                found.append((a, z, self.known[k].license, self.saves(k, text[a:z])[1], *self.differences(k, text[a:z])))
        return sorted(found, key=lambda f: f[0])

    def _claim(self, text: str, spans: np.ndarray, k: int, apart: int, start: int, end: int) -> tuple[int, ...] | None:
        """A passage, to be sorted by the bytes saved and then by differences, if it names the license and the statement saves any."""
        if end <= start:
            return None
        passage = text[spans[start, 0] : spans[end - 1, 1]]
        saved, _ = self.saves(k, passage)
        return (-saved, apart, k, start, end) if saved > 0 and self.known[k].named_in(_words(passage)) else None


def _packer(text: str | None):
    import zstandard

    known = zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT) if text else None
    return zstandard.ZstdCompressor(level=19, dict_data=known, write_content_size=False)


def _words(text: str) -> list[str]:
    return [w.lower() for w in _WORD.findall(text)]


def _pairs(ids: np.ndarray) -> np.ndarray:
    """Each two neighbours as one number; negative where one is in no statement."""
    return np.where((ids[:-1] < 0) | (ids[1:] < 0), -1, ids[:-1] * _ONE + ids[1:])


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", statements: Mapping[str, str | Sequence[str]] | None = None) -> DataFrame:
    """Every passage of a document that states a known license, also over several lines or beside others.

    ``statements`` gives one or more wordings by license.  Returns id, line (where the
    passage starts, from 0), start and end (in characters, from 0), license, saved
    (share of its bytes that the statement saves), missing and added (words by which
    the wording differs) and exact (no difference).  Passages do not overlap: of
    several statements that fit, the one that saves most is told.  Null and empty
    texts state nothing; repeated rows are listed again.  Other columns are not read.
    """
    ship_package(docs.sparkSession)
    statements = statements or known_statements()
    slim = docs.where(F.col(text).rlike(SIGNS)).select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(statements)
        for batch in pieces(batches, "text"):
            found = []
            for i, said in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                line = at = 0
                for start, end, *hit in scanner.find(said):
                    line, at = line + said.count("\n", at, start), start
                    found.append((i, line, start, end, *hit, not hit[2] and not hit[3]))
            yield pa.RecordBatch.from_arrays([pa.array([f[c] for f in found], t.type) for c, t in enumerate(_FOUND)], schema=_FOUND)

    schema = "id long, line int, start long, end long, license string, saved double, missing array<string>, added array<string>, exact boolean"
    return slim.mapInArrow(run, schema)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license statements of all documents."""
    return scan_licenses(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
