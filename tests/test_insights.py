"""Price audit, booking funnel and rebooking offers against plain loops over the same tables."""

import json
import re
from bisect import bisect_right
from collections import defaultdict
from decimal import Decimal, InvalidOperation

import pandas as pd
import pytest
from chairside.plans import jobs
from conftest import sf_dir


def _rows(name):
    frame = pd.read_parquet(f"{sf_dir()}/{name}.parquet").astype(object)
    return frame.where(frame.notna(), None).to_dict("records")


def _object(text):
    try:
        found = json.loads(text)
    except (TypeError, ValueError):
        return {}
    return found if isinstance(found, dict) else {}


def _amount(value):
    try:
        return Decimal(str(value)).quantize(Decimal("0.01"))
    except InvalidOperation:
        return None


@pytest.fixture(scope="module")
def decided(spark):
    return {r.seq: r for r in jobs.admit_bookings(spark, sf_dir()).collect()}


def test_price_audit(spark):
    events = defaultdict(list)
    for a in sorted(_rows("audit_logs"), key=lambda a: a["id"]):
        if a["entity_type"] == "service" and a["created_at"] is not None and a["action"] in ("create", "update"):
            data = _object(a["metadata_json"])
            price = _amount(data.get("new_price" if a["action"] == "update" else "price"))
            if price is not None:
                events[a["entity_id"]].append((a["created_at"], a["id"], price, _amount(data.get("old_price"))))
    today = {s["id"]: s["price"] for s in _rows("services")}
    booked = {b["id"]: b["created_at"] for b in _rows("bookings") if b["created_at"] is not None}
    want = {}
    for line in _rows("booking_services"):
        if line["service_id"] not in today or line["booking_id"] not in booked:
            continue
        known = sorted(events[line["service_id"]])
        before = bisect_right([e[0] for e in known], booked[line["booking_id"]])
        older = [e[3] for e in known if e[3] is not None]
        expected = known[before - 1][2] if before else older[0] if older else today[line["service_id"]]
        charged = line["price_snapshot"]
        want[line["id"]] = (line["service_id"], charged, expected, None if charged is None or expected is None else charged != expected)
    got = {r.line_id: tuple(r)[1:] for r in jobs.price_audit(spark, sf_dir()).collect()}
    assert got == want
    assert {row[3] for row in got.values()} >= {True, False}


def test_booking_funnel(spark, decided):
    requests = {r["seq"]: r for r in _rows("api_requests")}
    sessions, last = {}, {}
    for r in sorted(requests.values(), key=lambda r: (r["requested_at"], r["seq"])):
        at, session = last.get(r["client"], (None, None))
        if at is None or r["requested_at"] - at > pd.Timedelta(minutes=30):
            session = r["seq"]
        last[r["client"]] = (r["requested_at"], session)
        sessions[r["seq"]] = session
    found = defaultdict(set)
    for seq, r in requests.items():
        call = f"{r['method']} {r['path'].partition('?')[0]}"
        if path := re.fullmatch(r"GET /api/salons/(\d+)(/slots)?", call):
            found[int(path[1]), "searched" if path[2] else "viewed"].add(sessions[seq])
        elif call == "POST /api/bookings":
            try:
                salon = int(json.loads(r["body"])["salon_id"])
            except (KeyError, TypeError, ValueError):
                continue
            found[salon, "requested"].add(sessions[seq])
            if decided[seq].accepted:
                found[salon, "booked"].add(sessions[seq])
    stages = ("viewed", "searched", "requested", "booked")
    want = {s["id"]: tuple(len(found[s["id"], stage]) for stage in stages) for s in _rows("salons")}
    got = {r.salon_id: tuple(r)[1:] for r in jobs.booking_funnel(spark, sf_dir()).collect()}
    assert got == want
    assert all(sum(row[i] for row in got.values()) for i in range(4))


def test_rebooking_offers(spark, decided):
    requests = {r["seq"]: r for r in _rows("api_requests")}
    hours = {(h["salon_id"], h["day_of_week"]): h for h in sorted(_rows("salon_hours"), key=lambda h: -h["id"])}
    team = defaultdict(list)
    for s in sorted(_rows("staff"), key=lambda s: s["id"]):
        if s["is_active"]:
            team[s["salon_id"]].append(s["id"])
    away = {(x["staff_id"], str(x["leave_date"])) for x in _rows("staff_leaves")}
    busy = defaultdict(list)
    for b in _rows("bookings"):
        if b["status"] != "cancelled":
            busy[b["staff_id"], str(b["booking_date"])].append((b["start_min"], b["end_min"]))

    def asked(seq):
        body = json.loads(requests[seq]["body"])
        hour, minute = map(int, body["start_time"].split(":")[:2])
        return int(body["salon_id"]), body["booking_date"], 60 * hour + minute

    for d in decided.values():
        if d.accepted:
            busy[d.staff_id, asked(d.seq)[1]].append((asked(d.seq)[2], d.end_min))
    want = {}
    for d in decided.values():
        if d.reason not in ("on_leave", "overlap"):
            continue
        salon, date, wanted = asked(d.seq)
        length, h = d.end_min - wanted, hours.get((salon, (pd.Timestamp(date).dayofweek + 1) % 7))
        options = []
        if h and not h["is_closed"] and h["open_min"] is not None and h["close_min"] is not None:
            for start in range(h["open_min"], h["close_min"] - length + 1, 30):
                for who in team[salon]:
                    if (who, date) not in away and all(e <= start or s >= start + length for s, e in busy[who, date]):
                        options.append((abs(start - wanted), start, who))
        want[d.seq] = min(options)[1:] if options else (None, None)
    got = {r.seq: tuple(r)[1:] for r in jobs.rebooking_offers(spark, sf_dir()).collect()}
    assert got == want
    assert any(offer[0] is not None for offer in got.values())
