"""Marked spans of texts: their order, their notation and their digest."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

# kind, start and end in code points, end exclusive
Span = tuple[str, int, int]


def ordered(spans: list[Span], kinds: Sequence[str]) -> list[Span]:
    """Distinct ``spans`` by start, then by the place of their kind in ``kinds``, then by end."""
    return sorted(set(spans), key=lambda span: (span[1], kinds.index(span[0]), span[2]))


def joined(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def digest(spans: list[Span]) -> str:
    """SHA-256 of the joined spans, in lower-case hexadecimal."""
    return hashlib.sha256(joined(spans).encode()).hexdigest()
