"""A brute-force, Spark-free reading of landed feed files, used to check the
Spark feed pipeline row by row on small tables."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation


class Pairs(list):
    def get(self, key, default=None):
        out = default
        for k, v in self:
            if k == key:
                out = v
        return out


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def scan(file_name, landed_at, body):
    try:
        d = json.loads(body, object_pairs_hook=Pairs, parse_float=str, parse_int=str)
    except ValueError:
        return dict(status="corrupt", meta_time=None, members=None)
    if not isinstance(d, Pairs):
        return dict(status="no_meta", meta_time=None, members=None)
    meta = d.get("meta")
    t = meta.get("time") if isinstance(meta, Pairs) else None
    if t is None:
        return dict(status="no_meta", meta_time=None, members=None)
    data = d.get("data")
    if not isinstance(data, Pairs):
        return dict(status="no_data", meta_time=_text(t), members=None)
    return dict(status="ok", meta_time=_text(t), members=list(data))


def parse_time(t):
    if t is None or not re.fullmatch(r"\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}", t):
        return None
    try:
        return dt.datetime.strptime(t, "%d-%m-%Y %H:%M:%S")
    except ValueError:
        return None


def parse_price(p):
    if p is None or not re.fullmatch(r"-?\d+(\.\d+)?", p):
        return None
    try:
        v = Decimal(p).quantize(Decimal("0.00000001"), rounding="ROUND_HALF_UP")
    except InvalidOperation:
        return None
    if abs(v) >= Decimal(10) ** 12:
        return None
    return v


def stages(snapshots):
    """snapshots: iterable of (file_name, landed_at, body).  Returns dicts of
    scan rows, entries, sides, rejects and offered ticks."""
    out = dict(scan=[], entries=[], sides=[], rejects=[], offered=[])
    for fn, landed, body in snapshots:
        s = scan(fn, landed, body)
        n = len(s["members"]) if s["status"] == "ok" else None
        out["scan"].append((fn, landed, s["status"], s["meta_time"], n))
        if s["status"] != "ok":
            out["rejects"].append((fn, None, None, None, s["status"]))
            continue
        for pos, (key, m) in enumerate(s["members"]):
            if not isinstance(m, Pairs):
                continue
            code = m.get("code")
            if code is None:
                continue
            f = {k: _text(m.get(k)) for k in ("alis", "satis", "tarih")}
            code = _text(code)
            out["entries"].append((fn, pos, key, s["meta_time"], code, f["alis"], f["satis"], f["tarih"]))
            for typ, txt in (("buy", f["alis"]), ("sell", f["satis"])):
                out["sides"].append((fn, pos, code, typ, f["tarih"], txt))
            ts = parse_time(f["tarih"])
            if ts is None:
                out["rejects"].append((fn, pos, code, None, "bad_time"))
                continue
            for typ, txt in (("buy", f["alis"]), ("sell", f["satis"])):
                price = parse_price(txt)
                if txt is not None and price is None:
                    out["rejects"].append((fn, pos, code, typ, "bad_price"))
                else:
                    out["offered"].append((fn, pos, code, typ, ts, price))
    return out


def insert_ignore(ticks, offered):
    """ticks: list of (code, type, ts, price); offered in any order."""
    table = {(c, t, ts): p for c, t, ts, p in ticks}
    for fn, pos, code, typ, ts, price in sorted(offered, key=lambda r: (r[0], r[1])):
        table.setdefault((code, typ, ts), price)
    return table


def repair(table):
    t = dict(table)
    for typ in ("sell", "buy"):
        for (c, ty, ts) in list(t):
            if c == "USDIRRt" and ty == typ and ("USDIRR", typ, ts) in t:
                t[(c, ty, ts)] = t[("USDIRR", typ, ts)]
    for (c, ty, ts) in list(t):
        if ty == "buy" and (c, "sell", ts) in t:
            t[(c, ty, ts)] = t[(c, "sell", ts)]
    return t
