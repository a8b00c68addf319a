"""Sequential, Spark-free replays of the markup and banner request logs,
used to check the set-based Spark jobs."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation


def parse_value(text):
    if text is None:
        return None
    try:
        f = float(text.strip())
        d = Decimal(text.strip())
    except (ValueError, InvalidOperation):
        return None
    if not math.isfinite(f) or not d.is_finite():
        return None
    v = d.quantize(Decimal("0.00000001"), rounding=ROUND_HALF_UP)
    return v if abs(v) < Decimal(10) ** 12 else None


def validate(rows):
    """rows: (update_id, request_id, item_no, received_at, code, type, value)."""
    rows = sorted(set(rows), key=lambda r: r[0])
    own = {}
    for r in rows:
        uid, rid, _, _, code, typ, value = r
        if code is None:
            own[uid] = "missing_code"
        elif typ is None:
            own[uid] = "missing_type"
        elif parse_value(value) is None:
            own[uid] = "bad_value"
    bad = {r[1] for r in rows if r[0] in own}
    out = []
    for uid, rid, item, rec, code, typ, value in rows:
        b = rid in bad
        out.append((uid, rid, item, rec, code, typ, parse_value(value), not b,
                    (own.get(uid, "request_rejected") if b else None)))
    return out


def apply(excess, validated, as_of=None):
    table = {(c, t): v for c, t, v in excess}
    items = sorted((r for r in validated if r[7] and (as_of is None or r[3] <= as_of)),
                   key=lambda r: (r[3], r[1], r[2]))
    for r in items:
        table[(r[4], r[5])] = r[6]
    return [(c, t, v) for (c, t), v in table.items()]


def banners(requests):
    rows = []
    for rid, at, action, text in sorted(set(requests), key=lambda r: r[1]):
        if action == "update_promo_text" and text is not None:
            rows.append([text, at, True])
        elif action == "promo_toggle" and rows:
            on = any(r[2] is True for r in rows)
            for r in rows:
                r[2] = not on
    return [tuple(r) for r in rows]
