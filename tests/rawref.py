"""Plain-Python statement of the raw CSV line rules, used as a brute-force
check of the Spark parser on small inputs."""

from __future__ import annotations

import datetime as dt
import re

WHOLE = {"VendorID", "RatecodeID", "passenger_count", "PULocationID", "DOLocationID", "payment_type", "trip_type", "SR_Flag"}
TEXT = {"store_and_fwd_flag", "hvfhs_license_num", "dispatching_base_num", "Affiliated_base_number", "source_file"}
TS_RE = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
NUM_RE = re.compile(r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)$")
WHOLE_RE = re.compile(r"^[+-]?\d+(?:\.0*)?$")


def split(line: str):
    """Fields of a CSV line, or None when its quotes do not balance."""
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
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            if j == n:
                return fields
            if line[j] != ",":
                return None
            i = j + 1
        else:
            j = i
            while j < n and line[j] not in ',"':
                j += 1
            if j < n and line[j] == '"':
                return None
            fields.append(line[i:j])
            if j == n:
                return fields
            i = j + 1


def parse_ts(v: str):
    if not TS_RE.match(v):
        return None
    try:
        return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def is_ts_col(name: str) -> bool:
    return name.endswith("pickup_datetime") or name.endswith("dropoff_datetime")


def check(header: list[str], line: str):
    """Reason a data line fails, or None when it is accepted."""
    fields = split(line)
    if fields is None or len(fields) != len(header):
        return "field_count"
    for h, v in zip(header, fields):
        if is_ts_col(h) and v not in ("", "NA") and parse_ts(v) is None:
            return "timestamp"
    for h, v in zip(header, fields):
        if is_ts_col(h) or h in TEXT or v in ("", "NA"):
            continue
        if not (WHOLE_RE if h in WHOLE else NUM_RE).match(v):
            return "number"
    return None


def validate(rows):
    """rows: iterable of (source_file, line_number, line).  Yields
    (source_file, line_number, accepted, reason) for non-empty data lines."""
    files: dict[str, list] = {}
    for f, n, line in rows:
        files.setdefault(f, []).append((n, line))
    for f, lines in files.items():
        lines.sort()
        header = None
        for n, line in lines:
            if n == 1:
                header = split(line.removesuffix("\r")) or []
        for n, line in lines:
            if n == 1:
                continue
            text = line.removesuffix("\r")
            if text == "":
                continue
            reason = check(header or [], text)
            yield f, n, reason is None, reason
