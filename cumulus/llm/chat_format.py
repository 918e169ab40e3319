"""Training text and loss spans of conversations, read off any chat template as a black box.

A template is a function from a list of (role, text) turns to one string.  It is
rendered for one turn, two turns and so on.  When each output begins with the one
before, what was added is the new turn's span.  When it does not, the template
rewrites history, and spans taken from it would be wrong; such conversations are
marked and get none.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.session import ship_package

Template = Callable[[Sequence[tuple[str, str]]], str]

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: str) -> str:
    """The text without any control string: every ``<|`` gets a backslash, and one more where it has some."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def chat_template(turns: Sequence[tuple[str, str]]) -> str:
    """Each turn between start and end marks, the role on the first line, control strings in role and text escaped."""
    return "".join([f"{START}{escape(role)}\n{escape(text)}{END}\n" for role, text in turns])


def turn_spans(turns: Sequence[tuple[str, str]], template: Template) -> tuple[str, list[int] | None]:
    """The whole output and the end of each turn in it, or None where the template rewrites history.

    Every prefix of the turns is rendered, so time grows with the square of their number.
    """
    ends, before = [], template([])
    for k in range(1, len(turns) + 1):
        output = template(turns[:k])
        if not output.startswith(before):
            return template(turns), None
        ends.append(len(output))
        before = output
    return before, ends


def text_span(output: str, start: int, end: int, role: str, text: str, template: Template) -> tuple[int, int]:
    """Where a turn's text stands in its span: rendering the turn with other texts shows what stays before and after it."""
    whole, bare = output[start:end], template([(role, "")])
    head = 0
    other = template([(role, "\x00")])
    while head < len(bare) and bare[head] == other[head]:
        head += 1
    tail = len(bare) - head
    if not whole.startswith(bare[:head]) or not whole.endswith(bare[head:]):
        found = whole.find(text)
        return (start + found, start + found + len(text)) if found >= 0 else (start, end)
    return start + head, end - tail


def format_conversations(turns: DataFrame, template: Template = chat_template, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: formatted text, turn ends and the character spans to learn from.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by number, null
    first, then role and text, so repeated rows and ties have one order.  Null
    roles and texts are empty; a role is one line.  Returns conv_id, n_turns, formatted, turn_ends,
    loss_spans (start and end of each text of the role ``learn_from``) and
    rewrites_history; such conversations have no turn ends and no loss spans.
    """
    ship_package(turns.sparkSession)
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conv, rows in zip(batch.column("conv_id").to_pylist(), batch.column("turns").to_pylist(), strict=True):
                said = [(r["role"], r["text"]) for r in rows]
                output, ends = turn_spans(said, template)
                spans = []
                for (role, text), a, z in zip(said, [len(template([])), *(ends or [])], ends or []):
                    if role == learn_from:
                        first, last = text_span(output, a, z, role, text, template)
                        spans.append({"start": first, "end": last})
                out.append({"conv_id": conv, "n_turns": len(said), "formatted": output, "turn_ends": ends or [], "loss_spans": spans, "rewrites_history": ends is None})
            yield pa.RecordBatch.from_pylist(out, schema=_FORMATTED)

    return whole.mapInArrow(run, "conv_id long, n_turns long, formatted string, turn_ends array<long>, loss_spans array<struct<start:bigint,end:bigint>>, rewrites_history boolean")


_FORMATTED = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("formatted", pa.string()),
        ("turn_ends", pa.list_(pa.int64())),
        ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("rewrites_history", pa.bool_()),
    ]
)


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The turns of a text made by ``chat_template``."""
    turns = []
    for part in formatted.split(f"{END}\n")[:-1]:
        role, _, text = part.removeprefix(START).partition("\n")
        turns.append((unescape(role), unescape(text)))
    return turns


def format_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads turns and loss text back from the output, as digests."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                said = read_back(r["formatted"])
                loss = "".join(unescape(r["formatted"][s["start"] : s["end"]]) for s in r["loss_spans"])
                digest = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in said).encode()).hexdigest()
                out.append((r["conv_id"], len(said), digest, len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(r["formatted"])))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)] if out else [pa.array([], f.type) for f in _DIGESTS], schema=_DIGESTS)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return format_conversations(turns).mapInArrow(run, schema)


_DIGESTS = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
    ]
)
