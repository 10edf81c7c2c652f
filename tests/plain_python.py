"""Pure-Python reference implementations of the JSON and text rules, used to verify the Spark jobs."""

from __future__ import annotations

import json
from datetime import datetime

import regex

STOP_WORDS = {"the", "is", "a", "and", "it", "was", "yang", "dan"}
MALFORMED = object()

_TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    float: "float",
    str: "string",
    list: "array",
    dict: "object",
}


def parse_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return MALFORMED


def json_type_name(value):
    return _TYPE_NAMES[type(value)]


def integer(value, bits):
    return (
        value
        if type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def string(value):
    return value if isinstance(value, str) else None


def meta(record, field):
    return (
        string(record["meta"].get(field))
        if isinstance(record.get("meta"), dict)
        else None
    )


def parse_timestamp(value):
    if not regex.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", string(value) or ""):
        return None
    try:
        return datetime.strptime(value, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


def tokens(text):
    return regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())


def derive_text_columns(record):
    """Return the raw text, the normalized text, and the normalized text without stop words."""
    text = string(record.get("text"))
    if text is None:
        return None, None, None
    words = tokens(text)
    return (
        text,
        " ".join(words),
        " ".join(word for word in words if word not in STOP_WORDS),
    )


def get_rejection_reason(raw_line):
    if not (raw_line or "").strip(" \t\r\n"):
        return "empty"
    value = parse_json(raw_line)
    if value is MALFORMED:
        return "malformed"
    if not isinstance(value, dict):
        return "not_object"
    if value.get("id") is None:
        return "missing_id"
    return "bad_id" if integer(value["id"], 64) is None else None


def parse_accepted_lines(lines):
    """Return the parsed record for each accepted line, keyed by line ID."""
    return {
        line["line_id"]: parse_json(line["raw"])
        for line in lines
        if not get_rejection_reason(line["raw"])
    }


def parse_file_records(content):
    """Return a file's records keyed by row label, or None if the file is rejected."""
    value = parse_json(content)
    if isinstance(value, list):
        return {
            str(n): record for n, record in enumerate(value) if isinstance(record, dict)
        }
    if not isinstance(value, dict) or not all(
        isinstance(v, dict) for v in value.values()
    ):
        return None
    records = {}
    for field, cells_by_label in value.items():
        for label, cell in cells_by_label.items():
            records.setdefault(label, {})[field] = cell
    return records


def rejected(lines):
    """Return each rejected line with its rejection reason."""
    return [
        (*line.values(), reason)
        for line in lines
        if (reason := get_rejection_reason(line["raw"]))
    ]


def latest_reviews(lines):
    """Return one cleaned row per review ID, taken from the accepted line with the highest line ID."""
    sorted_records = sorted(parse_accepted_lines(lines).items())
    latest_by_id = {
        record["id"]: (line_id, record) for line_id, record in sorted_records
    }
    return [
        (
            review_id,
            line_id,
            integer(record.get("rating"), 32),
            meta(record, "lang"),
            derive_text_columns(record)[-1],
        )
        for review_id, (line_id, record) in latest_by_id.items()
    ]
