"""Chat records of any layout as one training format.

A record's layout is known by the hash of its nested field paths, which selects a
declarative mapping to turns (role, text).  Turns are written with marks around
them; whatever looks like a mark inside a text is escaped, so the turns can be
read back exactly, and the spans to train on are noted.
"""

from __future__ import annotations

import hashlib
import json
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


@dataclass(frozen=True)
class Mapping:
    """How one layout becomes turns: fixed (role, field) pairs, or the items of a list with a role and a text field."""

    turns: tuple[tuple[str, str], ...] = ()
    items: str = ""
    role: str = "role"
    text: str = "content"

    def paths(self) -> list[str]:
        return [f"{self.items}[].{self.role}", f"{self.items}[].{self.text}"] if self.items else [f for _, f in self.turns]


MAPPINGS = (
    Mapping((("user", "prompt"), ("assistant", "response"))),
    Mapping((("user", "prompt"), ("assistant", "completion"))),
    Mapping((("user", "question"), ("assistant", "answer"))),
    Mapping((("user", "instruction"), ("assistant", "output"))),
    Mapping((("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    Mapping((("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Mapping(items="messages"),
    Mapping(items="turns", text="text"),
    Mapping(items="conversations", role="from", text="value"),
)
#: Other names of the roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def field_paths(value: object, at: str = "") -> set[str]:
    """Paths of all leaves; the items of a list share theirs."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{at}.{k}" if at else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{at}[]") for v in value))
    return {at}


def fingerprint(paths: set[str] | list[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def canonical_turns(record: str | Column, mappings: tuple[Mapping, ...] = MAPPINGS) -> Column:
    """Turns (array of role and text) of JSON records; null for a layout without a mapping and for broken JSON.

    Fields that no mapping names, such as ids, don't count for the layout.  Null
    and missing texts and roles become empty ones, and halves of surrogate pairs,
    which no text can hold, U+FFFD.  A user's empty second field adds no turn.
    """
    known = {fingerprint(m.paths()): m for m in mappings}
    named = {path for m in mappings for path in m.paths()}

    def turns(text: str | None) -> list[dict[str, str]] | None:
        try:
            value = json.loads(text or "")
        except ValueError:
            return None
        mapping = known.get(fingerprint(field_paths(value) & named))
        if mapping is None:
            return None
        if mapping.items:
            if not all(isinstance(x, dict) for x in value[mapping.items]):
                return None
            found = [(x.get(mapping.role), x.get(mapping.text)) for x in value[mapping.items]]
        else:
            found = [(role, value[field]) for role, field in mapping.turns if value[field] or field != "input"]
        as_text = lambda x: _LONE_SURROGATE.sub("\ufffd", x) if isinstance(x, str) else "" if x is None else json.dumps(x)
        return [{"role": ROLES.get(as_text(r), as_text(r)), "text": as_text(t)} for r, t in found]

    @F.arrow_udf("array<struct<role: string, text: string>>")
    def convert(records: pa.Array) -> pa.Array:
        return pa.array([turns(x) for x in records.to_pylist()], _TURNS)

    return convert(record)


def escape(text: str) -> str:
    """Put a backslash into whatever could be read as a mark, one more if there are some already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def format_turns(turns: str | Column) -> Column:
    """struct<text, loss>: the formatted conversation, and the spans (start, length in characters) of assistant texts.

    Null turns stay null, unlike a conversation without turns, which is an empty text.
    """

    @F.arrow_udf("struct<text: string, loss: array<struct<start: long, length: long>>>")
    def write(conversations: pa.Array) -> pa.Array:
        out = []
        for conversation in conversations.to_pylist():
            if conversation is None:
                out.append(None)
                continue
            parts, loss, size = [], [], 0
            for turn in conversation:
                head, body = f"{START}{_escape_role(turn['role'])}\n", escape(turn["text"])
                if turn["role"] == "assistant":
                    loss.append({"start": size + len(head), "length": len(body)})
                parts += [head, body, f"{END}\n"]
                size += len(head) + len(body) + len(END) + 1
            out.append({"text": "".join(parts), "loss": loss})
        span = pa.struct([("start", pa.int64()), ("length", pa.int64())])
        return pa.array(out, pa.struct([("text", pa.string()), ("loss", pa.list_(span))]))

    return write(turns)


def read_turns(formatted: str | Column) -> Column:
    """The turns of formatted conversations, as they were before."""

    @F.arrow_udf("array<struct<role: string, text: string>>")
    def read(texts: pa.Array) -> pa.Array:
        return pa.array([[{"role": _unescape_role(r), "text": unescape(t)} for r, t in _TURN.findall(x or "")]
                         for x in texts.to_pylist()], _TURNS)

    return read(formatted)


def loss_text(formatted: str | Column, loss: str | Column) -> Column:
    """All text under the loss spans of formatted conversations, unescaped, without anything between."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(["".join(unescape(t[s["start"] : s["start"] + s["length"]]) for s in own or [])
                         for t, own in zip(texts.to_pylist(), spans.to_pylist(), strict=True)], pa.string())

    return cut(formatted, loss)


def conversation_records(rows: DataFrame) -> DataFrame:
    """(conv_id, record): JSON records of a table with one row per turn (conv_id, turn, role, text).

    Turns are put in order; turns that share a number are ordered by role and
    text, and repeated rows stay.  A conversation is one record, so it is gathered.
    """
    turns = F.transform(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))), lambda t: F.struct(t["role"], t["text"]))
    record = F.to_json(F.struct(F.col("turns")), {"ignoreNullFields": "false"})
    named = turns.cast("array<struct<role: string, text: string>>")
    return rows.groupBy("conv_id").agg(named.alias("turns")).select("conv_id", record.alias("record"))


def format_conversations(records: DataFrame) -> DataFrame:
    """``records`` with a JSON column ``record``, formatted: adds the columns formatted and loss, or replaces them.

    Both are null for a record whose layout has no mapping.
    """
    out = records.withColumn("__out", format_turns(canonical_turns("record")))
    return out.withColumns({"formatted": F.col("__out.text"), "loss": F.col("__out.loss")}).drop("__out")
