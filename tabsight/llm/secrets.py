"""Secrets in texts, found by reading assignments.

Source code and configuration files are read as pairs of a name and a literal.
Names stand for what was assigned to them, so a literal also counts for the names
it reaches later, through references, joined strings and placeholders.  A literal
is a secret if a name that it reaches sounds like one and it doesn't look like a
placeholder.  Three plain patterns are reported besides: values after a telling
word, access key ids, and long hexadecimal numbers.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tabsight.llm.hashing import text_blocks
from tabsight.llm.tables import bound_batches

#: Kinds of spans, in the order in which those with the same start are listed.
KINDS = ("assign", "access", "hex", "named")
#: Literals with a lower score aren't reported.
LEAST_SCORE = 0.5
#: A name and the space after it have at most so many characters.
NAME_CHARS = 256

_TELLING = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_TELLING_WORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

#: How much a word in a name tells that its value is secret, and words that tell of something else about a secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "pass": 0.8, "secret": 1.0, "secrets": 1.0,
    "token": 0.9, "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "authorization": 0.9, "auth": 0.7, "bearer": 0.9,
    "key": 0.6, "signature": 0.6, "salt": 0.6, "dsn": 0.6, "pin": 0.6,
}
HARMLESS = {"name", "id", "url", "uri", "path", "file", "field", "label", "type", "count", "length", "size", "limit", "max",
            "min", "expiry", "expires", "ttl", "public", "prefix", "policy", "hint", "prompt", "header", "class", "primary", "foreign"}
#: Words before "key" that make it a secret one.
KEY_KINDS = {"api", "access", "private", "secret", "encryption", "signing", "master", "auth", "account", "service"}

_OPERATOR = re.compile(r":=|=>|\+=|(?<![=!<>:])[=:](?![=:/])")
_NAME_BACKWARDS = re.compile(r"""[ \t]*+\]?["']?([\w$.-]*[A-Za-z_$])""")
_TYPE_BACKWARDS = re.compile(r"""[ \t]*+[\w.\[\]|]+[ \t]*:(?=[ \t]*["'\w])""")
_ELEMENT = re.compile(r"<([A-Za-z][\w.:-]*+)(?:\s[^<>]*+)?>([^<>\s]++)</")
_GAP = re.compile(r"(?:[ \t(]|\\\r?\n)*+")
_STRING = re.compile(r"""[A-Za-z]{0,2}(?:\"{3}(?P<t>(?:[^"\\]|\\.|"(?!""))*+)\"{3}|"(?P<d>(?:[^"\\\n]|\\.)*+)"|'(?P<s>(?:[^'\\\n]|\\.)*+)'|`(?P<b>[^`]*+)`)""", re.S)
_BARE = re.compile(r"""[^\s"'`,;(){}\[\]<>&#]++""")
_REFERENCE = re.compile(r"\$?\{?([A-Za-z_$][\w$.]*+)\}?")
_INSIDE = re.compile(r"\$?\{\{?[ ]*([A-Za-z_][\w.]*+)[ ]*\}?\}|\$([A-Za-z_]\w*+)|%\(([A-Za-z_]\w*+)\)s")
_JOIN = re.compile(r"""[ \t)]*+(?:\+|\|\||\?\?|\.\.?(?=[ \t]*["'])|or\b|(?:\\?\r?\n[ \t]*+)?(?=["']))""")
_ENDS = re.compile(r"[ \t]*+(?:$|[\r\n,;&})\]#])")
_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")
_PLACEHOLDER = re.compile(r"(?i)(.)\1*|.*(?:change.?me|example|placeholder|your[_ -]|redacted|dummy).*|<.*>|none|null|true|false|undefined", re.S)


class Literal(NamedTuple):
    """A literal's place in the text (end exclusive), its value, and whether it was quoted."""

    start: int
    end: int
    value: str
    quoted: bool


class Assignment(NamedTuple):
    """A name, the literals written in its value, and the places of the earlier assignments that the value refers to."""

    name: str
    literals: list[Literal]
    sources: list[int]


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    name: str | None
    score: float


def name_score(name: str) -> float:
    """How surely a value of this name is secret, from 0 to 1, by the words that the name is made of."""
    words = [w.lower() for w in _WORDS.findall(name)]
    best = max((SENSITIVE.get(w, 0.0) for w in words), default=0.0)
    if any(a in KEY_KINDS and b in ("key", "keys") for a, b in zip(words, words[1:], strict=False)):
        best = 1.0
    return best * (0.3 if HARMLESS.intersection(words) else 1.0)


def literal_score(value: str, quoted: bool = True) -> float:
    """How much a literal looks like a secret: 0 for placeholders, 1 from 16 bits of information on."""
    if _PLACEHOLDER.fullmatch(value):
        return 0.0
    n = len(value)
    bits = -sum(c * math.log2(c / n) for c in Counter(value).values())
    plain = value.isalpha() and (value.islower() or value.istitle()) or any(c.isspace() for c in value) and n < 20
    return min(bits / 16, 1.0) * (0.4 if plain and not quoted else 0.8 if plain else 1.0)


def _expression(text: str, at: int, latest: dict[str, int]) -> tuple[list[Literal], list[int]]:
    """The literals written in the value at ``at``, and the assignments that gave its names their values."""
    literals: list[Literal] = []
    sources: list[int] = []

    def refer(name: str) -> bool:
        place = latest.get(name.rsplit(".")[-1])
        if place is not None:
            sources.append(place)
        return place is not None

    while True:
        at = _GAP.match(text, at).end()
        if string := _STRING.match(text, at):
            part = string.lastgroup
            literals.append(Literal(*string.span(part), string[part], True))
            for inner in _INSIDE.finditer(string[part]):
                refer(inner[1] or inner[2] or inner[3])
            at = string.end()
        elif (name := _REFERENCE.match(text, at)) and (
                refer(name[1]) or _JOIN.match(text, name.end()) and not _ENDS.match(text, name.end())):
            at = name.end()
        else:
            bare = _BARE.match(text, at)
            if bare and _ENDS.match(text, bare.end()):
                literals.append(Literal(*bare.span(), bare[0], False))
            return literals, sources
        join = _JOIN.match(text, at)
        if not join:
            return literals, sources
        at = join.end()


def assignments(text: str) -> list[Assignment]:
    """All assignments of source code or configuration, in the order of the text; elements with a plain text come last."""
    found: list[Assignment] = []
    latest: dict[str, int] = {}
    for operator in _OPERATOR.finditer(text):
        before = text[max(operator.start() - NAME_CHARS, 0) : operator.start()][::-1]
        typed = _TYPE_BACKWARDS.match(before) if operator[0] == "=" else None
        name = _NAME_BACKWARDS.match(before, typed.end() if typed else 0)
        if not name:
            continue
        full = name[1][::-1]
        short = full.rsplit(".")[-1]
        literals, sources = _expression(text, operator.end(), latest)
        if operator[0] == "+=" and short in latest:
            sources.append(latest[short])
        if literals or sources:
            latest[short] = len(found)
            found.append(Assignment(full, literals, sources))
    for element in _ELEMENT.finditer(text):
        found.append(Assignment(element[1], [Literal(*element.span(2), element[2], True)], []))
    return found


def named_secrets(text: str) -> list[Secret]:
    """The literals that reach a telling name, each with the most telling one."""
    found = assignments(text)
    reached = [(name_score(a.name), a.name) for a in found]
    secret = []
    for k in range(len(found) - 1, -1, -1):  # what refers to an assignment comes after it
        sensitive, name = reached[k]
        for source in found[k].sources:
            reached[source] = max(reached[source], reached[k])
        for part in found[k].literals if sensitive >= LEAST_SCORE else ():
            score = sensitive * literal_score(part.value, part.quoted)
            if score >= LEAST_SCORE:
                secret.append(Secret("named", part.start, part.end, name, score))
    return secret


def secrets(text: str) -> list[Secret]:
    """All secrets of a text, by start and then kind; places count code points."""
    found = []
    lower = text.lower()
    if any(word in lower for word in _TELLING_WORDS):
        found += [Secret("assign", *m.span(), m[1], 1.0) for m in _TELLING.finditer(text) if len(m[2]) >= 6]
    found += [Secret("access", *m.span(), None, 1.0) for m in _ACCESS.finditer(text)]
    found += [Secret("hex", *m.span(), None, 1.0) for m in _HEX.finditer(text)]
    found += named_secrets(text)
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, secrets: kind, start, end, name, score) of every row of (doc_id, text).

    Whole texts are read.  A null or empty text has no secrets; repeated rows give
    repeated results.  Places count code points from 0, with the end exclusive.
    """
    bound_batches(docs.sparkSession)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("name", pa.string()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_blocks(batch.column("text")):
                found = [[s._asdict() for s in secrets((t or b"").decode("utf-8", "replace"))] for t in texts]
                ids = batch.column("doc_id")[part.start : part.stop]
                yield pa.RecordBatch.from_arrays([ids, pa.array(found, pa.list_(span))], names=["doc_id", "secrets"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.selectExpr("doc_id", "cast(text as binary) as text").mapInArrow(
        run, f"doc_id {kind}, secrets array<struct<kind string, start long, end long, name string, score double>>")
