"""A plain-Python strict parser, written the way the stream job's Java code
reads a line, used as an independent check of the Spark expressions."""

from __future__ import annotations

import re

_NUMBER = re.compile(r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)")


def jtrim(s: str) -> str:
    start, end = 0, len(s)
    while start < end and ord(s[start]) <= 0x20:
        start += 1
    while end > start and ord(s[end - 1]) <= 0x20:
        end -= 1
    return s[start:end]


def java_split(s: str) -> list[str]:
    parts = s.split(",")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    if parts == [""] and s != "":
        return []
    return parts


def to_double(text: str) -> float | None:
    if not _NUMBER.fullmatch(text):
        return None
    body = text[:-1] if text[-1] in "dDfF" else text
    return float(body.replace("Infinity", "inf"))


def strict(line: str | None):
    """(status, reason, date, location, min, max, rain) for one line."""
    if line is None:
        return ("malformed", "null_value", None, None, None, None, None)
    data = java_split(jtrim(line))
    for i in (2, 3, 4):
        if len(data) <= i:
            return ("malformed", "too_few_fields", None, None, None, None, None)
        if jtrim(data[i]) == "NA":
            return ("missing", None, None, None, None, None, None)
    values = [to_double(jtrim(data[i])) for i in (2, 3, 4)]
    if any(v is None for v in values):
        return ("malformed", "bad_number", None, None, None, None, None)
    return ("ok", None, jtrim(data[0]), jtrim(data[1]), *values)


def decode(value) -> str | None:
    return None if value is None else bytes(value).decode("utf-8", errors="replace")
