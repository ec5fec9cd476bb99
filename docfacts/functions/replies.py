"""Strict reading of one language-model reply (a small per-row helper).

Spark's JSON readers accept trailing text and single quotes and rewrite
numbers, so replies are checked here, inside an Arrow-batched Pandas UDF:

* a reply with a triple-backtick fence keeps the text after the first fence
  up to the next one (or the end), without a leading ``json`` tag;
* the rest must be exactly one strict JSON value;
* an array is the value itself; an object must have a ``value`` member;
* values are returned as compact JSON text with strings, keys and numbers as
  written.
"""

from __future__ import annotations

import json
import re

from docfacts.functions.shipping import ship_by_value

ship_by_value(__name__)

FENCE = "```"
_TAG = re.compile(r"^json", re.IGNORECASE)
_COMPACT = re.compile(r'("(?:[^"\\]|\\.)*")|[ \t\n\r]+', re.DOTALL)


def _reject_constant(name: str):
    raise ValueError(f"not strict JSON: {name}")


def unfence(reply: str) -> tuple[str, bool]:
    """The reply text to parse and whether it was fenced."""
    s = reply.strip()
    if FENCE not in s:
        return s, False
    inner = s.split(FENCE, 2)[1]
    return _TAG.sub("", inner, count=1).strip(), True


def compact(text: str) -> str:
    """Valid JSON text without insignificant whitespace."""
    return _COMPACT.sub(lambda m: m.group(1) or "", text)


def _object_members(text: str, decoder: json.JSONDecoder) -> list[tuple[str, str, object]]:
    """(key, raw value text, value) of a compact top-level JSON object."""
    out = []
    i = 1
    if text[i] == "}":
        return out
    while True:
        key, i = json.decoder.scanstring(text, i + 1)
        value, end = decoder.raw_decode(text, i + 1)
        out.append((key, text[i + 1:end], value))
        if text[end] == "}":
            return out
        i = end + 1


def classify(raw: str | None, error: str | None) -> tuple[str, bool, str | None, str | None, str | None]:
    """(outcome, fenced, value_json, source_text, top) of one reply.

    outcome is ok, transport_error, invalid_json, invalid_reply or no_value;
    top is the JSON type at top level (array, object, scalar) when parsed.
    """
    if error is not None or raw is None:
        return "transport_error", False, None, None, None
    body, fenced = unfence(raw)
    decoder = json.JSONDecoder(parse_constant=_reject_constant)
    try:
        parsed = decoder.decode(body)
    except (ValueError, RecursionError):
        return "invalid_json", fenced, None, None, None
    text = compact(body)
    if isinstance(parsed, list):
        return "ok", fenced, text, None, "array"
    if not isinstance(parsed, dict):
        return "invalid_reply", fenced, None, None, "scalar"
    members = {k: (r, v) for k, r, v in _object_members(text, decoder)}
    if "value" not in members:
        return "no_value", fenced, None, None, "object"
    raw_value, value = members["value"]
    src = members.get("source_text", (None, None))[1]
    return ("ok", fenced, None if value is None else raw_value,
            src if isinstance(src, str) else None, "object")
