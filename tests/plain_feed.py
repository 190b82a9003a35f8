"""A plain-Python reading of delivered lines, used to check the Spark jobs."""

from __future__ import annotations

import datetime as dt
import decimal
import re

from pricestar.schema import STAGING_COLUMNS

DATE_RE = re.compile(r"^\d{4}-\d{2}-\d{2}$")
TS_RE = re.compile(r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?$")
DEC_RE = re.compile(r"^[+-]?\d{1,13}(\.\d+)?$")


def split(line: str):
    """Fields by a character scan; None when quoting is malformed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            fields.append(("q", "".join(buf)))
            j += 1
            if j < n and line[j] != ",":
                return None
        else:
            j = i
            while j < n and line[j] != ",":
                if line[j] == '"':
                    return None
                j += 1
            fields.append(("u", line[i:j]))
        if j >= n:
            return fields
        i = j + 1


def value(f):
    kind, text = f
    if kind == "u" and text in ("", "NULL", "null"):
        return None
    return text


def check(kind, v):
    if kind == "boolean":
        return v.lower() in ("true", "false")
    if kind == "date":
        if not DATE_RE.match(v):
            return False
        try:
            dt.date.fromisoformat(v)
            return True
        except ValueError:
            return False
    if kind == "timestamp":
        m = TS_RE.match(v)
        if not m:
            return False
        try:
            dt.date.fromisoformat(m.group(1))
            return int(m.group(2)) < 24 and int(m.group(3)) < 60 and int(m.group(4)) < 60
        except ValueError:
            return False
    if kind == "decimal":
        if not DEC_RE.match(v):
            return False
        q = decimal.Decimal(v).quantize(decimal.Decimal("0.00001"), rounding=decimal.ROUND_HALF_UP)
        return abs(q) < decimal.Decimal("1e13")
    return True


def kind_of(dtype) -> str:
    name = type(dtype).__name__
    return {"BooleanType": "boolean", "DateType": "date", "TimestampNTZType": "timestamp",
            "DecimalType": "decimal"}.get(name, "string")


def verdict(line: str):
    """(reason, column_name) of a data line, or (None, None) when it is good."""
    fields = split(line)
    if fields is None or len(fields) != len(STAGING_COLUMNS):
        return "field_count", None
    for (name, dtype), f in zip(STAGING_COLUMNS, fields):
        v = value(f)
        k = kind_of(dtype)
        if v is not None and k != "string" and not check(k, v):
            return k, name
    return None, None


def convert(line: str):
    out = []
    for (name, dtype), f in zip(STAGING_COLUMNS, split(line)):
        v = value(f)
        k = kind_of(dtype)
        if v is None:
            out.append(None)
        elif k == "boolean":
            out.append(v.lower() == "true")
        elif k == "date":
            out.append(dt.date.fromisoformat(v))
        elif k == "timestamp":
            out.append(dt.datetime.fromisoformat(v.replace("T", " ")))
        elif k == "decimal":
            out.append(decimal.Decimal(v).quantize(decimal.Decimal("0.00001"), rounding=decimal.ROUND_HALF_UP))
        else:
            out.append(v)
    return tuple(out)


def summarize(lines):
    """lines: iterable of (file_name, landed_at, line_no, line). Returns (summary, loaded rows, bad lines)."""
    copies = {}
    bad = []
    for fn, la, no, text in lines:
        c = copies.setdefault((fn, la), {"data": 0, "bad": 0, "rows": []})
        if no <= 1:
            continue
        c["data"] += 1
        reason, col = verdict(text)
        if reason:
            c["bad"] += 1
            bad.append((fn, la, no, reason, col, text))
        else:
            c["rows"].append(convert(text))
    first = {}
    for fn, la in copies:
        first[fn] = min(first.get(fn, la), la)
    summary, loaded = [], []
    for (fn, la), c in copies.items():
        status = "rejected" if c["bad"] else ("duplicate" if la > first[fn] else "loaded")
        summary.append((fn, la, c["data"], c["bad"], status))
        if status == "loaded":
            loaded.extend(c["rows"])
    return summary, loaded, bad
