"""A one-request-at-a-time model of booking admission, for checking the Spark job."""

from __future__ import annotations

import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v)
    return str(v)


def _int(v):
    t = _text(v)
    if t is None:
        return None
    t = t.strip()
    return int(t) if re.fullmatch(r"[+-]?\d+", t) else None


def _clock(t):
    if t is None:
        return None
    m = re.fullmatch(r"\s*(\d{1,2}):(\d{2})\s*", t)
    return int(m.group(1)) * 60 + int(m.group(2)) if m else None


def _date(t):
    if t is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", t.strip()):
        return None
    try:
        return pd.Timestamp(t.strip()).date()
    except ValueError:
        return None


def serial_admission(path: str) -> dict[int, tuple]:
    """seq -> (accepted, reason, subtotal, discount, total) deciding requests in seq order."""
    rd = lambda n: pd.read_parquet(f"{path}/{n}.parquet")
    req = rd("api_requests").drop_duplicates("seq")
    req = req[(req.method == "POST") & (req.path.str.split("?").str[0] == "/api/bookings")].sort_values("seq")
    salons = rd("salons")
    approved = set(salons.loc[salons.status == "approved", "id"])
    services = rd("services")
    active = {(r.salon_id, r.id): r for r in services[services.is_active == True].itertuples()}
    staff = rd("staff")
    known = set(staff.id)
    first_active = staff[staff.is_active == True].groupby("salon_id").id.min().to_dict()
    leaves = set(zip(rd("staff_leaves").staff_id, rd("staff_leaves").leave_date))
    b = rd("bookings")
    b = b[(b.status != "cancelled") & b.staff_id.notna()]
    busy: dict = {}
    for r in b.itertuples():
        busy.setdefault((int(r.staff_id), r.booking_date), []).append((r.start_min, r.end_min))
    coupons = {c.code: c for c in rd("coupons").itertuples() if c.is_active == True}
    uses = {k: (0 if pd.isna(c.uses_count) else int(c.uses_count)) for k, c in coupons.items()}
    out = {}
    for r in req.itertuples():
        try:
            body = json.loads(r.body) if r.body is not None else {}
            if not isinstance(body, dict):
                body = {}
        except ValueError:
            body = {}
        salon = _int(body.get("salon_id"))
        date = _date(_text(body.get("booking_date")))
        st_text = _text(body.get("start_time"))
        start = _clock(st_text)
        raw = body.get("service_ids")
        if isinstance(raw, str):
            try:
                raw = json.loads(raw)
            except ValueError:
                raw = None
        ids = raw if isinstance(raw, list) else None
        given = _int(body.get("staff_id"))
        if salon is None or date is None or start is None or not st_text or not ids:
            out[r.seq] = (False, "missing_fields", None, None, None)
            continue
        if salon not in approved:
            out[r.seq] = (False, "salon_not_found", None, None, None)
            continue
        sids = {x for x in (_int(i) for i in ids) if x is not None}
        svc = [active[(salon, s)] for s in sids if (salon, s) in active]
        if not svc:
            out[r.seq] = (False, "no_services", None, None, None)
            continue
        subtotal = sum(Decimal(str(s.price)) for s in svc)
        end = start + sum(int(s.duration_min) for s in svc)
        staff_id = given if given is not None else first_active.get(salon)
        if staff_id is not None and (staff_id, date) in leaves:
            out[r.seq] = (False, "on_leave", None, None, None)
            continue
        if staff_id is not None and any(s < end and e > start for s, e in busy.get((staff_id, date), [])):
            out[r.seq] = (False, "overlap", None, None, None)
            continue
        code_text = _text(body.get("coupon_code"))
        discount = Decimal("0.00")
        code = None
        if code_text:
            code = code_text.upper()
            c = coupons.get(code)
            ok = c is not None
            if ok:
                cap = 0 if pd.isna(c.max_uses) else int(c.max_uses)
                ok = uses[code] < cap
            if ok and c.expires_at is not None and not pd.isna(c.expires_at):
                ok = not (c.expires_at < r.requested_at)
            if ok and c.min_booking_amount is not None and not pd.isna(c.min_booking_amount):
                ok = not (subtotal < Decimal(str(c.min_booking_amount)))
            if not ok:
                out[r.seq] = (False, "coupon", None, None, None)
                continue
            value = Decimal(str(c.discount_value)) if c.discount_value is not None else Decimal(0)
            raw_d = subtotal * value / 100 if c.discount_type == "percent" else (min(value, subtotal) if c.discount_type == "fixed" else Decimal(0))
            discount = raw_d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        if given is not None and given not in known:
            out[r.seq] = (False, "unknown_staff", None, None, None)
            continue
        if code is not None:
            uses[code] += 1
        if staff_id is not None:
            busy.setdefault((staff_id, date), []).append((start, end))
        out[r.seq] = (True, None, subtotal, discount, max(Decimal(0), subtotal - discount))
    return out
