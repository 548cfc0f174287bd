"""Chat records of many layouts as one kind of turns, and turns as marked text.

A record is a JSON object such as a list of messages, a prompt with its answer or
an instruction with its output.  The hash of a record's nested field paths is its
fingerprint, which selects one of the declared layouts; the layout says where
roles and texts lie.  Further fields do no harm.

Formatted text marks every turn as ``### role: text</turn>`` and a line end.  A
backslash before a backslash, a mark or a role's colon tells them from the real
ones, so any role and text can be read back.  Learned spans are code points of
the formatted text that hold what the model should learn: the assistant's texts.

A null role or text is empty.  A record that is null, no JSON object or of no
known layout has a null ``layout``, no turns and an empty text.  Records with
equal ids stay apart.  A conversation is one value, so it must fit one row.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kandela.llm.frames import map_columns

Turn = tuple[str, str]


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    Either the list ``turns`` has a ``role`` and a ``text`` field in each element, or
    ``parts`` names for each role the fields that make up its one text.  Missing and
    empty parts after the first of a role are skipped.  ``roles`` renames roles.
    """

    name: str
    turns: str = ""
    role: str = ""
    text: str = ""
    parts: tuple[tuple[str, tuple[str, ...]], ...] = ()
    optional: tuple[str, ...] = ()
    roles: dict[str, str] = field(default_factory=dict)

    def fits(self, paths: set[str]) -> bool:
        if self.turns:
            return f"{self.turns}[].{self.text}" in paths or f"{self.turns}[]" in paths
        return all(first in paths or role in self.optional for role, (first, *_) in self.parts)

    def read(self, record: dict) -> list[Turn]:
        if self.turns:
            found = [(message.get(self.role), message.get(self.text)) for message in record[self.turns]]
        else:
            found = [(role, "\n\n".join([_text(record.get(first)), *(_text(record[f]) for f in more if record.get(f))]))
                     for role, (first, *more) in self.parts if first in record or role not in self.optional]
        return [(self.roles.get(_text(role), _text(role)), _text(text)) for role, text in found]


_SHARED_ROLES = {"human": "user", "gpt": "assistant"}
LAYOUTS = (
    Layout("messages", turns="messages", role="role", text="content"),
    Layout("shared conversation", turns="conversations", role="from", text="value", roles=_SHARED_ROLES),
    Layout("instruction", parts=(("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))), optional=("system",)),
    Layout("prompt", parts=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("completion",))), optional=("system",)),
    Layout("question", parts=(("user", ("question",)), ("assistant", ("answer",)))),
)


def _text(value: object) -> str:
    """A field's value as text; lists of content parts are joined, other values stay JSON."""
    if value is None or isinstance(value, str):
        return value or ""
    if isinstance(value, list) and all(isinstance(part, dict) for part in value):
        return "".join(_text(part.get("text")) for part in value)
    return json.dumps(value, ensure_ascii=False)


def field_paths(value: object, path: str = "") -> Iterator[str]:
    """The paths of all nested fields; ``[]`` stands for every element, and ends the path of an empty list."""
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from field_paths(inner, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        for inner in value or [None]:
            yield from field_paths(inner, f"{path}[]")
    else:
        yield path


class LayoutReader:
    """Turns of records; the layout is looked up by fingerprint and matched only for a new one."""

    def __init__(self, layouts: Sequence[Layout]):
        self.layouts = layouts
        self.known: dict[str, Layout | None] = {}

    def read(self, text: str | None) -> tuple[str | None, str | None, list[Turn]]:
        """Fingerprint, name of the layout and turns."""
        try:
            record = json.loads(text or "null")
        except ValueError:
            record = None
        if not isinstance(record, dict):
            return None, None, []
        paths = sorted(set(field_paths(record)))
        mark = hashlib.blake2b("\n".join(paths).encode("utf-8", "surrogatepass"), digest_size=8).hexdigest()
        if mark not in self.known:
            self.known[mark] = next((layout for layout in self.layouts if layout.fits(set(paths))), None)
        layout = self.known[mark]
        return (mark, layout.name, layout.read(record)) if layout else (mark, None, [])


_CONTROL = re.compile(r"\\|###|</turn>")
_ROLE_CONTROL = re.compile(r"\\|###|</turn>|:")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_MARKED_TURN = re.compile(r"### ((?:[^\\:]|\\.)*+): ((?:[^\\<]++|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)


def mark_turns(turns: list[Turn], learned_role: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The formatted text and the learned spans in it."""
    pieces, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"### {_ROLE_CONTROL.sub(r'\\\g<0>', role)}: ", _CONTROL.sub(r"\\\g<0>", text)
        if role == learned_role:
            spans.append((at + len(head), at + len(head) + len(body)))
        pieces.append(f"{head}{body}</turn>\n")
        at += len(pieces[-1])
    return "".join(pieces), spans


def plain(text: str) -> str:
    """Formatted text without its escapes."""
    return _ESCAPED.sub(r"\1", text)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that :func:`mark_turns` wrote."""
    return [(plain(role), plain(text)) for role, text in _MARKED_TURN.findall(formatted)]


def turn_lists(turns: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns``, a list of ``role`` and ``text`` in the order of ``turn`` (null first).

    Turns of equal number are ordered by role and text.  Rows without an id make one conversation.
    """
    row = F.struct(F.col("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    return turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("rows")).select(
        "conv_id", F.transform("rows", lambda r: F.struct(r["role"].alias("role"), r["text"].alias("text"))).alias("turns"))


def as_record(**fields: Column) -> Column:
    """A JSON object of the given fields, nulls included."""
    return F.to_json(F.struct(*[column.alias(name) for name, column in fields.items()]), {"ignoreNullFields": "false"})


def message_record(turns: Column) -> Column:
    """A list of turns as a record of messages."""
    return as_record(messages=F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("content"))))


def format_chats(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """``conv_id`` and ``record`` as ``formatted`` text with its ``learned`` spans, ``layout`` and ``fingerprint``."""

    def write(batch: pa.RecordBatch) -> pa.RecordBatch:
        reader = LayoutReader(layouts)
        read = [reader.read(record) for record in batch.column(1).to_pylist()]
        marked = [mark_turns(turns) for _, _, turns in read]
        spans = pa.array([[{"begin": b, "end": e} for b, e in spans] for _, spans in marked], pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([mark for mark, _, _ in read], pa.string()), pa.array([name for _, name, _ in read], pa.string()),
             pa.array([text for text, _ in marked], pa.string()), spans], ["conv_id", "fingerprint", "layout", "formatted", "learned"])

    return map_columns(records.select(F.col("conv_id").cast("long"), F.col("record").cast("string")),
                       "conv_id long, fingerprint string, layout string, formatted string, learned array<struct<begin:long,end:long>>", write)


def read_chats(formatted: DataFrame) -> DataFrame:
    """Formatted texts read back: ``turns``, and ``learned_text``, all that the spans hold without escapes."""

    def read(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(1).to_pylist()
        turns = [[{"role": role, "text": text} for role, text in read_turns(formatted)] for formatted in texts]
        learned = ["".join(plain(text[s["begin"]:s["end"]]) for s in spans) for text, spans in zip(texts, batch.column(2).to_pylist())]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), pa.array(learned, pa.string()),
             pa.array([len(text) for text in texts], pa.int64())], ["conv_id", "turns", "learned_text", "formatted_chars"])

    return map_columns(formatted.select("conv_id", "formatted", "learned"),
                       "conv_id long, turns array<struct<role:string,text:string>>, learned_text string, formatted_chars long", read)


def chat_digests(records: DataFrame) -> DataFrame:
    """What the formatted text of each record holds when read back: turns, learned text and their digests."""
    back = read_chats(format_chats(records))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("learned_text").cast("long").alias("loss_chars"), F.sha2("learned_text", 256).alias("loss_sha256"), "formatted_chars")
