"""Secrets in texts, source code and configuration.

Three fixed patterns give the base spans: assignments to well-known names,
access key ids and long hexadecimal runs.  On top of them, lines that hold an
assignment are lexed into names, literals and operators.  Each literal is paired
with the name it is assigned to, through constants where a name is assigned to
another name.  A literal counts as a secret when the sensitivity of its target's
name and its own randomness together score high enough.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import DataFrame

from tremora.llm.spans import Span, digest, joined, ordered
from tremora.llm.texts import map_texts

KINDS = ("assign", "access", "hex", "named")
# sensitivity of the name plus randomness of the value
LEAST_SCORE = 1.4

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
# a run that fails as a whole holds no shorter run that passes, so the least length is part of the pattern
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_LEXEME = re.compile(r"""
    (?P<text>"(?:[^"\\]|\\.)*+"|'(?:[^'\\]|\\.)*+')
  | (?P<word>[^\W\d][\w$]*+(?:[.-][\w$]++)*+)
  | (?P<assign>:=|=>|[:=](?![:=]))
  | (?P<value>[^\s"'`,;(){}\[\]<>|&:=]++)
  | (?P<other>[^\s\w])""", re.VERBOSE)
# an unquoted value may hold any sign but closing ones; an ampersand before a further assignment ends it
_LITERAL = re.compile(r"""(?:[^\s"'`,;(){}\[\]<>|&]|&(?![\w.-]+=))++""")
# what stands between the colon after a declared name and its value
_TYPE = re.compile(r"""\s*+(?:&\s*+(?:'\w++\s++)?)?[^\W\d][\w.$]*+(?:[\[<][\w\s.,|&?$\[\]<>]*+|\s*+[|&?*]\s*+[\w.$\[\]]*+)*+
                       (?:(?<=\s)=(?![=>])|\s++=(?![=>])|=(?=\s*+["']))""", re.VERBOSE)
_NAMED = re.compile(r"(?<![\w$.-])([^\W\d][\w$.-]*+)[:=](?!=*+\Z)")
_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# how strongly a part of a name tells that its value is secret
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "pass": 0.6, "secret": 1.0, "token": 0.8,
    "credential": 0.9, "credentials": 0.9, "apikey": 1.0, "auth": 0.6, "private": 0.5, "access": 0.4, "api": 0.4,
    "key": 0.4, "signature": 0.5, "salt": 0.5, "session": 0.4, "cookie": 0.4,
}


def base_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, leftmost and without overlap within each kind."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


def _literal_end(line: str, start: int, stop: int, target: str) -> int:
    """Where the unquoted value of ``target`` at ``start`` ends, or ``start`` if another assignment begins there.

    No closing sign stands before ``stop``.
    """
    if start == stop or line[stop - 1] in ":=" and line[stop:stop + 1] in ("'", '"'):
        return start
    if sensitivity(target):
        named = _NAMED.match(line, start, stop)
        end = start if named and sensitivity(named[1]) else stop
    else:
        end = next((m.start() for m in _NAMED.finditer(line, start, stop) if sensitivity(m[1])), stop)
    while end > start and line[end - 1] in ".:":
        end -= 1
    return end


def assignments(text: str) -> list[tuple[str, str, int, int]]:
    """Target name, value, start and end of each assignment, with constants put in for names.

    Strings yield what stands between their quotes.  A name assigned to another
    name yields the literal of that name's last assignment before it, at the
    place of the literal.  Values run to the end of their line at most, unquoted
    ones to white space or a closing sign.  Where a type stands between name and
    value, the value belongs to the name before the colon too.
    """
    found, constants, start = [], {}, 0
    for line in text.split("\n"):
        if "=" in line or ":" in line:
            target = operator = owner = None
            position = stop = equals = 0
            while lexeme := _LEXEME.search(line, position):
                kind, position = lexeme.lastgroup, lexeme.end()
                if operator is not None and kind not in ("text", "assign") and position > equals:
                    first = lexeme.start()
                    if first >= stop:
                        stop = literal.end() if (literal := _LITERAL.match(line, first)) else first
                    if (end := _literal_end(line, first, max(first, stop), operator)) > first:
                        kind, position = "value", end
                if kind == "assign":
                    if position == equals:
                        operator = target or owner
                    elif operator := target:
                        typed = _TYPE.match(line, position) if lexeme[0] == ":" else None
                        owner, equals = (target, typed.end()) if typed else (None, 0)
                elif kind == "other":
                    target = operator = None
                else:
                    quoted = kind == "text"
                    a, b = lexeme.start() + quoted, position - quoted
                    if operator is not None:
                        pair = (line[a:b], start + a, start + b)
                        pair = pair if quoted else constants.get(pair[0], pair)
                        name = owner if owner and position > equals else operator
                        # a type's name is no constant
                        constants[name] = pair
                        found += [(one, *pair) for one in {name, operator}]
                        owner = owner if position < equals else None
                    target, operator = line[a:b], None
        start += len(line) + 1
    return found


def sensitivity(name: str) -> float:
    """The weight of a name's telling parts, split at case changes and signs."""
    return min(1.2, sum(SENSITIVE.get(part.lower(), 0) for part in set(_PARTS.findall(name))))


def randomness(value: str) -> float:
    """0 for words, placeholders and short values, up to 1 for values that look generated."""
    if len(value) < 8 or not value.isascii() or " " in value or not any(map(str.isdigit, value)):
        return 0.0
    n = len(value)
    bits = -sum(c / n * math.log2(c / n) for c in Counter(value).values())
    return min(1.0, bits / 3.0)


def named_spans(text: str) -> list[Span]:
    """Literals whose target name and content together score at least ``LEAST_SCORE``."""
    found = []
    for name, value, start, end in assignments(text):
        weight = sensitivity(name)
        if weight and (random := randomness(value)) and weight + random >= LEAST_SCORE:
            found.append(("named", start, end))
    return found


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id``, counts of the base spans, their digest, and all ``spans`` of every whole text.

    Spans count code points, the end exclusive.  ``named`` spans come from
    assignments and may lie within base spans.  A null or empty text has none.
    Repeated rows each keep their row.  Other columns are not carried over.
    """
    def scan(text: str) -> tuple:
        base = ordered(base_spans(text), KINDS)
        counts = Counter(kind for kind, _, _ in base)
        return (*(counts[kind] for kind in KINDS[:3]), digest(base), joined(ordered(base + named_spans(text), KINDS)))

    return map_texts(documents, lambda: scan,
                     "n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
