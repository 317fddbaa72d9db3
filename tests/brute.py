"""Plain-Python statements of the correction rules, used to check the Spark jobs."""

from __future__ import annotations

import json
import re

DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v)
    return v


def parse(payload: str):
    try:
        obj = json.loads(payload, parse_float=str, parse_int=str, parse_constant=str)
    except ValueError:
        return "invalid_type", {}
    if not isinstance(obj, dict):
        return "invalid_type", {}
    kind = obj.get("type")
    if not isinstance(kind, str) or kind not in ("risk", "temporal"):
        return "invalid_type", obj
    return kind, obj


def validate_risk(obj):
    name = _text(obj.get("drug_name"))
    score = _text(obj.get("custom_risk_score"))
    name = name.strip() if name is not None else None
    if not name or score is None:
        return ("rejected", "missing_field", None, None)
    s = score.strip()
    if not DECIMAL.fullmatch(s):
        return ("rejected", "not_numeric", None, None)
    return ("accepted", None, name, float(s))


def validate_temporal(obj):
    month = _text(obj.get("report_month"))
    total = _text(obj.get("total_reports"))
    severe = _text(obj.get("severe_reports"))
    month = month.strip() if month is not None else None
    if not month or total is None or severe is None:
        return ("rejected", "missing_field", None, None, None)
    t, s = total.strip(), severe.strip()
    ok = all(INTEGER.fullmatch(x) and -(2**63) <= int(x) < 2**63 for x in (t, s))
    if not ok:
        return ("rejected", "not_integer", None, None, None)
    return ("accepted", None, month, int(t), int(s))


def split_csv(text: str) -> list:
    """CSV fields of one line: quotes removed, doubled quotes undone, empty unquoted is None."""
    fields: list = []
    i, n = 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(text[j])
                j += 1
            k = text.find(",", j)
            fields.append("".join(buf) + (text[j:k] if k != -1 else text[j:]))
        else:
            k = text.find(",", i)
            v = text[i:k] if k != -1 else text[i:]
            fields.append(v if v != "" else None)
        if k == -1:
            return fields
        i = k + 1


def int_score(v):
    if v is None or not re.fullmatch(r"-?[0-9]+", v):
        return None
    x = int(v)
    return x if -(2**31) <= x < 2**31 else None


REPORT_COLUMNS = [
    "report_id", "report_date", "drug_name", "drug_class", "adverse_event", "severity", "outcome",
    "age_group", "country", "manufacturer", "source_type", "seriousness_score",
]


def ingest_lines(rows):
    """rows: (file_name, line_no, line). Returns (accepted, rejected) as in the feed ingest."""
    files: dict = {}
    for f, n, line in rows:
        files.setdefault(f, []).append((n, line))
    accepted, rejected = [], []
    for f, lines in files.items():
        lines.sort()
        header = None
        for n, line in lines:
            text = line[1:] if line.startswith("\ufeff") else line
            text = text[:-1] if text.endswith("\r") else text
            if n == 1 and sorted(text.split(",")) == sorted(REPORT_COLUMNS):
                header = text.split(",")
                continue
            if text == "":
                continue
            fields = split_csv(text)
            if len(fields) != 12:
                rejected.append((f, n, "field_count", line))
                continue
            values = dict(zip(header or REPORT_COLUMNS, fields))
            score = values["seriousness_score"]
            if score not in (None, "") and int_score(score) is None:
                rejected.append((f, n, "bad_score", line))
                continue
            accepted.append((f, n, *[values[c] for c in REPORT_COLUMNS[:-1]], int_score(score)))
    return accepted, rejected


def stream_source_rows(rows):
    """rows: (file_name, line_no, line). Rows the fixed-layout stream reader returns."""
    files: dict = {}
    for f, n, line in rows:
        files.setdefault(f, []).append((n, line))
    out = []
    for f, lines in files.items():
        if not f.endswith(".csv"):
            continue
        lines.sort()
        for n, line in lines[1:]:
            text = line[:-1] if line.endswith("\r") else line
            if text == "":
                continue
            fields = split_csv(text)
            fields = (fields + [None] * 12)[:12]
            out.append(tuple(fields[:11]) + (int_score(fields[11]),))
    return out


def csv_value(v) -> str:
    """One CSV field as the landing sink writes it."""
    if v is None:
        return ""
    s = str(v)
    if s == "" or any(ch in s for ch in ',"\n\r') or s != s.strip():
        return '"' + s.replace('"', '""') + '"'
    return s
