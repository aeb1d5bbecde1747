"""A plain-Python, line-at-a-time decoder used as an independent oracle.

It follows the radio format rules directly (find the sentence, XOR the bytes,
split the fields, walk the fragments of each file in order) and shares no
code with the Spark implementation.
"""

from __future__ import annotations

import re
from collections import defaultdict

FOLDER_DATE = re.compile(r"(?=/(\d{4})/(\d{2})/(\d{2})/)")


def path_date(path):
    import datetime
    for m in FOLDER_DATE.finditer(path):
        try:
            return datetime.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
        except ValueError:
            continue
    return None


def validate(value):
    starts = [i for i in (value.find("!"), value.find("$")) if i >= 0]
    if not starts:
        return None, "no_start", None
    rest = value[min(starts):]
    star = rest.find("*")
    body = rest[1:star] if star >= 0 else rest[1:]
    if "!" in body or "$" in body:
        return None, "illegal_char", rest
    digits = rest[star + 1:star + 3] if star >= 0 else ""
    if star < 0 or not re.fullmatch(r"[0-9A-Fa-f]{2}", digits):
        return None, "no_checksum", rest
    x = 0
    for b in body.encode("utf-8"):
        x ^= b
    if x != int(digits, 16):
        return None, "bad_checksum", rest
    return rest[:star + 3], None, rest


def _uint(s):
    return s is not None and re.fullmatch(r"[0-9]+", s) is not None and int(s) < 2 ** 31


def _int(s):
    return s is not None and re.fullmatch(r"[+-]?[0-9]+", s) is not None and abs(int(s)) < 2 ** 31


def fragment(value, rest):
    tag = rest[3:6]
    if tag not in ("VDM", "VDO"):
        return None, "not_ais"
    pieces = re.split(r"[,*]", value)
    while pieces and pieces[-1] == "":
        pieces.pop()
    if len(pieces) != 8:
        return None, "field_count"
    total, part, pad = pieces[1], pieces[2], pieces[6]
    if not _uint(total) or not _uint(part):
        return None, "bad_number"
    if int(part) == int(total) and not _uint(pad):
        return None, "bad_number"
    seq = int(pieces[3]) if _int(pieces[3]) else 0
    return {"tag": tag, "total": int(total), "part": int(part), "seq_id": seq,
            "channel": pieces[4] or "A", "payload": pieces[5],
            "pad_bits": int(pad) if _int(pad) else None}, None


def assemble(frags):
    """frags: dicts with path, line_no, value, total, part, seq_id, ... -> messages."""
    out = []
    by_file = defaultdict(list)
    for f in frags:
        by_file[f["path"]].append(f)
    for path, items in by_file.items():
        items.sort(key=lambda f: (f["line_no"], f["part"], f["payload"], f["channel"],
                                  -1 if f["pad_bits"] is None else f["pad_bits"]))
        runs = {}

        def emit(parts, reason):
            last = parts[-1]
            out.append({"path": path, "line_no": parts[0]["line_no"], "n_parts": len(parts),
                        "payload": "".join(p["payload"] for p in parts),
                        "channel": last["channel"], "pad_bits": last["pad_bits"],
                        "reject_reason": reason, "lines": [p["value"] for p in parts],
                        "arrivals": [p.get("arrived_at") for p in parts]})

        for f in items:
            if f["total"] <= 1:
                emit([f], None)
                continue
            run = runs.get(f["seq_id"])
            if run and f["total"] == run[-1]["total"] and f["part"] == run[-1]["part"] + 1:
                run.append(f)
                if f["part"] == f["total"]:
                    emit(run, None)
                    del runs[f["seq_id"]]
                continue
            if run:
                emit(run, "incomplete")
                del runs[f["seq_id"]]
            if f["part"] == 1:
                runs[f["seq_id"]] = [f]
            else:
                emit([f], "incomplete")
        for run in runs.values():
            emit(run, "incomplete")
    return out


def sixbit_bits(payload):
    out = []
    for ch in payload:
        c = ord(ch)
        out.append(format(c - 48 if c < 96 else c - 56, "06b"))
    return "".join(out)


def header(msg):
    p = msg["payload"]
    if not p or not re.fullmatch(r"[0-W`-w]+", p):
        return None
    b = sixbit_bits(p).ljust(38, "0")
    pad = msg["pad_bits"]
    return {"msg_type": int(b[0:6], 2), "repeat": int(b[6:8], 2), "mmsi": int(b[8:38], 2),
            "bit_length": None if pad is None else 6 * len(p) - pad, "bits": sixbit_bits(p)}


def field(bits, offset, width, signed=False):
    v = int(bits[offset:offset + width], 2)
    if signed and v >= 1 << (width - 1):
        v -= 1 << width
    return v


def text(bits, offset, n):
    chars = []
    for k in range(n):
        v = field(bits, offset + 6 * k, 6)
        chars.append(chr(v + 64 if v < 32 else v))
    return "".join(chars).rstrip("@ ")


def decode_log(rows):
    """rows: dicts with path, line_no, value, arrived_at -> dict of decoded tables."""
    lines, frags = [], []
    for r in rows:
        sentence, reason, rest = validate(r["value"])
        rec = {**r, "line_date": path_date(r["path"]), "sentence": sentence, "reason": reason}
        if reason is None:
            frag, reason2 = fragment(r["value"], rest)
            rec["reason"] = reason2
            if frag:
                frags.append({**r, **frag})
        lines.append(rec)
    msgs = assemble(frags)
    positions, voyages = [], []
    for m in msgs:
        if m["reject_reason"]:
            continue
        h = header(m)
        m["header"] = h
        if h is None:
            continue
        bits = h["bits"]
        if h["bit_length"] == 168 and h["msg_type"] in (1, 2, 3):
            positions.append({"path": m["path"], "line_no": m["line_no"],
                              "date": path_date(m["path"]), "mmsi": h["mmsi"],
                              "nav_status": field(bits, 38, 4), "rot": field(bits, 42, 8),
                              "sog": field(bits, 50, 10), "lng": field(bits, 61, 28, True),
                              "lat": field(bits, 89, 27, True), "cog": field(bits, 116, 12),
                              "true_heading": field(bits, 128, 9),
                              "utc_sec": field(bits, 137, 6)})
        if h["bit_length"] == 424 and h["msg_type"] == 5:
            voyages.append({"path": m["path"], "line_no": m["line_no"],
                            "date": path_date(m["path"]), "mmsi": h["mmsi"],
                            "imo": field(bits, 40, 30), "callsign": text(bits, 70, 7),
                            "name": text(bits, 112, 20), "ship_type": field(bits, 232, 8),
                            "dest": text(bits, 302, 20), "draught": field(bits, 294, 8)})
    return {"lines": lines, "messages": msgs, "positions": positions, "voyages": voyages}
