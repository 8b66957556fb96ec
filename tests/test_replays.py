"""Jobs over the request log against plain loops that apply one request after another to tables in memory."""

import datetime as dt
import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from chairside.operators import maintenance as M
from chairside.plans import jobs
from conftest import sf_dir


def table(name):
    rows = pd.read_parquet(f"{sf_dir()}/{name}.parquet").astype(object)
    return rows.where(rows.notna(), None).to_dict("records")


@pytest.fixture(scope="module")
def log():
    found = {}
    for r in table("api_requests"):
        found.setdefault(r["seq"], r)
    return [found[seq] for seq in sorted(found)]


def asked(log, method, path):
    """Requests of one route in order: seq, row, path ids and body ({} if it isn't a JSON object)."""
    for r in log:
        ids = re.fullmatch(path, r["path"].split("?")[0])
        if r["method"] == method and ids:
            try:
                body = json.loads(r["body"])
            except (TypeError, ValueError):
                body = {}
            yield r["seq"], r, [int(i) for i in ids.groups()], body if isinstance(body, dict) else {}


def text(value):
    return value if value is None or isinstance(value, str) else json.dumps(value)


def number(value):
    try:
        found = None if value is None or isinstance(value, bool) else Decimal(str(value).strip())
        return found if found is not None and found.is_finite() else None
    except ArithmeticError:
        return None


def cents(value):
    return None if number(value) is None else number(value).quantize(Decimal("0.01"), ROUND_HALF_UP)


def day(value):
    try:
        return dt.date.fromisoformat(value) if re.fullmatch(r"\d{4}-\d\d-\d\d", value or "") else None
    except ValueError:
        return None


def minutes(value):
    found = re.fullmatch(r"(\d+):(\d+)", value or "")
    return int(found[1]) * 60 + int(found[2]) if found else None


def own_salons():
    own = {}
    for s in table("salons"):
        if s["owner_id"] is not None:
            own[s["owner_id"]] = min(s["id"], own.get(s["owner_id"], s["id"]))
    return own


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def same(df, want):
    want = sorted(want, key=repr)
    assert want and rows(df) == want


ROLES = lambda: {u["id"]: u["role"] for u in table("users")}


def test_registrations(spark, log):
    taken, want = {u["email"] for u in table("users")}, []
    for seq, _, _, b in asked(log, "POST", "/api/auth/register"):
        name, email = text(b.get("name")), text(b.get("email"))
        if name and email and email not in taken:
            taken.add(email)
            want.append((seq, name, email, "owner" if b.get("role") == "owner" else "customer"))
    same(jobs.register_users(spark, sf_dir()), want)


def test_new_salons(spark, log):
    roles, want = ROLES(), []
    for seq, r, _, b in asked(log, "POST", "/api/salons"):
        name = text(b.get("name"))
        if roles.get(r["actor_id"]) == "owner" and name:
            ms = int(r["requested_at"].timestamp() * 1000 // 1)
            slug = re.sub(r"[^a-z0-9-]", "", re.sub(r"\s+", "-", name.lower())) + f"-{ms}"
            want.append((seq, r["actor_id"], name, slug, text(b.get("city")), text(b.get("category")) or "Hair", "pending"))
    same(jobs.register_salons(spark, sf_dir()), want)


def test_new_services(spark, log):
    own, want = own_salons(), []
    for seq, r, _, b in asked(log, "POST", "/api/owner/services"):
        name, price, length = text(b.get("name")), cents(b.get("price")), number(b.get("duration_min"))
        if r["actor_id"] in own and name and price and length:
            want.append((seq, own[r["actor_id"]], name, text(b.get("category")) or "Hair", price, int(length), b.get("is_active") is not False))
    same(jobs.add_services(spark, sf_dir()), want)


def test_new_leaves(spark, log):
    own, staff, want, missing = own_salons(), {s["id"]: s["salon_id"] for s in table("staff")}, [], {}
    for seq, r, (who,), b in asked(log, "POST", r"/api/owner/staff/(\d+)/leaves"):
        if when := day(b.get("leave_date")):
            missing.setdefault((who, when), text(b.get("reason")))
            if who in staff and r["actor_id"] in own and staff[who] == own[r["actor_id"]]:
                want.append((seq, who, when, text(b.get("reason"))))
    same(jobs.add_leaves(spark, sf_dir()), want)
    stored = {(x["staff_id"], x["leave_date"]) for x in table("staff_leaves")}
    same(jobs.insert_missing(spark, sf_dir()), [(*k, v) for k, v in missing.items() if k not in stored])


def test_moderation_and_commission(spark, log):
    roles, known, status, rate = ROLES(), {s["id"] for s in table("salons")}, {}, {}
    for _, r, (salon,), b in asked(log, "PATCH", r"/api/admin/salons/(\d+)/status"):
        if roles.get(r["actor_id"]) == "admin" and salon in known and b.get("status") in ("approved", "rejected", "pending"):
            status[salon] = (b["status"], text(b.get("reason")) or None)
    same(jobs.moderate_salons(spark, sf_dir()), [(k, *v) for k, v in status.items()])
    for _, r, (salon,), b in asked(log, "PUT", r"/api/admin/salons/(\d+)/commission"):
        given = number(b.get("rate"))
        fits = 0 <= given <= 100 if given is not None else "rate" in b and b["rate"] is None
        if roles.get(r["actor_id"]) == "admin" and salon in known and fits:
            rate[salon] = cents(given)
    same(jobs.set_commission(spark, sf_dir()), list(rate.items()))


def test_status_changes_and_their_audit_trail(spark, log, tmp_path):
    roles, bookings, owner = ROLES(), {b["id"]: b for b in table("bookings")}, {s["id"]: s["owner_id"] for s in table("salons")}
    now, times, trail = {}, defaultdict(int), []
    for _, r, (i,), b in asked(log, "PATCH", r"/api/bookings/(\d+)/status"):
        who, booking = r["actor_id"], bookings.get(i)
        if booking is None or booking["salon_id"] not in owner or b.get("status") not in ("completed", "no_show", "cancelled", "confirmed"):
            continue
        allowed = {"admin": True, "customer": booking["customer_id"] == who, "owner": owner[booking["salon_id"]] == who}
        if allowed.get(roles.get(who)):
            trail.append((i, {"status_from": now.get(i, booking["status"]), "status_to": b["status"]}))
            now[i], times[i] = b["status"], times[i] + 1
    same(jobs.apply_status_changes(spark, sf_dir(), f"{tmp_path}/out"), [(i, bookings[i]["status"], s, times[i]) for i, s in now.items()])
    written = spark.read.parquet(f"{tmp_path}/out/audit_logs").orderBy("id").collect()
    assert [(r.entity_id, json.loads(r.metadata_json)) for r in written] == trail
    after = {r.id: r.status for r in spark.read.parquet(f"{tmp_path}/out/bookings").collect()}
    assert after == {i: now.get(i, b["status"]) for i, b in bookings.items()}


def test_opening_hours(spark, log):
    own = own_salons()
    hours = {(h["salon_id"], h["day_of_week"]): (h["open_min"], h["close_min"], h["is_closed"]) for h in table("salon_hours")}
    for _, r, _, b in asked(log, "PATCH", "/api/owner/salon/hours"):
        for h in b["hours"] if r["actor_id"] in own and isinstance(b.get("hours"), list) else []:
            weekday = number(h.get("day_of_week"))
            if weekday is not None and weekday in range(7):
                hours[own[r["actor_id"]], int(weekday)] = (minutes(h.get("open_time")), minutes(h.get("close_time")), h.get("is_closed") is True)
    same(jobs.upsert_hours(spark, sf_dir()), [(*k, *v) for k, v in hours.items()])


def test_deletes(spark, log):
    own, gone = own_salons(), set()
    for kind, name in (("service", "services"), ("staff", "staff")):
        salon = {x["id"]: x["salon_id"] for x in table(name)}
        for _, r, (i,), _ in asked(log, "DELETE", rf"/api/owner/{name}/(\d+)"):
            if i in salon and r["actor_id"] in own and salon[i] == own[r["actor_id"]]:
                gone.add((kind, i, False))
    same(jobs.soft_delete_rows(spark, sf_dir()), gone)
    owner, salon = {s["id"]: s["owner_id"] for s in table("salons")}, {s["id"]: s["salon_id"] for s in table("staff")}
    leaves = {x["id"]: x["staff_id"] for x in table("staff_leaves")}
    for _, r, (_, i), _ in asked(log, "DELETE", r"/api/owner/staff/(\d+)/leaves/(\d+)"):
        if i in leaves and r["actor_id"] is not None and owner.get(salon.get(leaves[i])) == r["actor_id"]:
            del leaves[i]
    assert {r.id for r in jobs.delete_leaves(spark, sf_dir()).collect()} == set(leaves)


def test_free_slots(spark, log):
    salons = {s["id"] for s in table("salons") if s["status"] == "approved"}
    hours = {(h["salon_id"], h["day_of_week"]): h for h in table("salon_hours")}
    length = {(s["salon_id"], s["id"]): s["duration_min"] for s in table("services")}
    staff, leaves, booked = defaultdict(list), {(x["staff_id"], x["leave_date"]) for x in table("staff_leaves")}, defaultdict(list)
    for s in table("staff"):
        if s["is_active"]:
            staff[s["salon_id"]].append(s["id"])
    for b in table("bookings"):
        if b["status"] != "cancelled":
            booked[b["staff_id"], b["booking_date"]].append((b["start_min"], b["end_min"]))
    baskets, grid, free = [], [], []
    for seq, r, (salon,), _ in asked(log, "GET", r"/api/salons/(\d+)/slots"):
        given = dict(p.split("=", 1) for p in r["path"].split("?")[1].split("&")) if "?" in r["path"] else {}
        ids = {int(i) for i in given.get("service_ids", "").split(",") if i.strip().isdigit()}
        need = sum(length.get((salon, i), 0) for i in ids) or 30
        baskets.append((seq, salon, need))
        date = day(given.get("date"))
        if salon not in salons or date is None:
            continue
        h = hours.get((salon, date.isoweekday() % 7))
        if h is None or h["is_closed"] or h["open_min"] is None or h["close_min"] is None:
            grid.append((seq, None, True))
            continue
        for start in range(h["open_min"], h["close_min"] - need + 1, 30):
            grid.append((seq, start, False))
            for who in staff[salon]:
                if given.get("staff_id") and str(who) != given["staff_id"]:
                    continue
                away = (who, date) in leaves
                busy = any(s < start + need and e > start for s, e in booked[who, date])
                free.append((seq, start, who, not away and not busy, "on_leave" if away else None))
    same(jobs.basket_duration(spark, sf_dir()), baskets)
    same(jobs.slot_grid(spark, sf_dir()), grid)
    same(jobs.slot_availability(spark, sf_dir()), free)
    first = defaultdict(list)
    for seq, start, who, is_free, _ in free:
        first[seq, start] += [who] if is_free else []
    same(jobs.slot_summary(spark, sf_dir()), [(*k, bool(v), min(v, default=None)) for k, v in first.items()])


def test_every_broken_rule_is_reported_once(spark):
    # made-up rows: each breaks the rules that `want` lists for it
    broken = {
        "users": ("id long, name string, email string, role string", [(1, "A", "a@x", "owner"), (2, None, "a@x", "boss"), (3, "C", None, None)]),
        "salons": ("id long, owner_id long, name string, slug string, status string", [(1, 1, "S", "s", "approved"), (2, 9, None, "s", "open"), (3, None, "T", None, None)]),
        "salon_hours": ("id long, salon_id long, day_of_week int", [(1, 1, 0), (2, 1, 0), (3, 9, 7), (4, 1, None), (5, 1, None)]),
        "services": ("id long, salon_id long, name string, price decimal(10,2), duration_min int", [(1, 1, "C", Decimal(1), 5), (2, 9, None, None, None)]),
        "staff": ("id long, salon_id long, name string", [(1, 1, "P"), (2, 9, None)]),
        "staff_leaves": ("id long, staff_id long, leave_date date", [(1, 1, dt.date(2024, 1, 1)), (2, 9, None)]),
        "bookings": ("id long, customer_id long, salon_id long, staff_id long, booking_date date, start_min int, end_min int, status string", [
            (1, 1, 1, 1, dt.date(2024, 1, 1), 1, 2, "pending"), (2, 9, 9, 9, None, None, None, None), (3, None, None, None, dt.date(2024, 1, 1), 1, 2, "late")]),
        "booking_services": ("id long, booking_id long, service_id long", [(1, 1, 1), (2, 9, 9)]),
        "reviews": ("id long, booking_id long, customer_id long, salon_id long, rating int", [(1, 1, 1, 1, 5), (2, 1, 9, 9, 6), (3, None, None, None, None), (4, None, 1, 1, 0)]),
        "coupons": ("id long, code string, discount_type string", [(1, "X", "fixed"), (2, "X", "free"), (3, None, None), (4, "x", "percent")]),
        "audit_logs": ("id long, actor_id long", [(1, 1), (2, 9), (3, None)]),
    }
    want = {
        "users": {(2, "not_null:name"), (2, "check:role"), (1, "unique:email"), (2, "unique:email"), (3, "not_null:email"), (3, "not_null:role")},
        "salons": {(2, "not_null:name"), (2, "check:status"), (2, "ref:owner_id"), (1, "unique:slug"), (2, "unique:slug"), (3, "not_null:slug"), (3, "not_null:status")},
        "salon_hours": {(1, "unique:salon_id+day_of_week"), (2, "unique:salon_id+day_of_week"), (3, "check:day_of_week"), (3, "ref:salon_id"), (4, "not_null:day_of_week"), (5, "not_null:day_of_week")},
        "services": {(2, "not_null:name"), (2, "not_null:price"), (2, "not_null:duration_min"), (2, "ref:salon_id")},
        "staff": {(2, "not_null:name"), (2, "ref:salon_id")},
        "staff_leaves": {(2, "not_null:leave_date"), (2, "ref:staff_id")},
        "bookings": {(2, f"not_null:{c}") for c in ("booking_date", "start_min", "end_min", "status")} | {(2, f"ref:{c}_id") for c in ("customer", "salon", "staff")} | {(3, "check:status")},
        "booking_services": {(2, "ref:booking_id"), (2, "ref:service_id")},
        "reviews": {(1, "unique:booking_id"), (2, "unique:booking_id"), (2, "ref:customer_id"), (2, "ref:salon_id"), (2, "check:rating"), (3, "not_null:rating"), (4, "check:rating")},
        "coupons": {(1, "unique:code"), (2, "unique:code"), (2, "check:discount_type"), (3, "not_null:code"), (3, "not_null:discount_type")},
        "audit_logs": {(2, "ref:actor_id")},
    }
    tables = {name: spark.createDataFrame(data, schema) for name, (schema, data) in broken.items()}
    tables["coupons"] = tables["coupons"].union(tables["coupons"].where("id = 3"))
    same(M.check_constraints(tables), [(name, rule, i) for name, found in want.items() for i, rule in found])


def test_recommendations(spark):
    known, status = defaultdict(set), {s["id"]: s["status"] for s in table("salons")}
    for b in table("bookings"):
        if b["status"] != "cancelled" and b["customer_id"] is not None and b["salon_id"] is not None:
            known[b["customer_id"]].add(b["salon_id"])
    shared = defaultdict(lambda: defaultdict(int))
    for salons in known.values():
        for a in salons:
            for b in salons - {a}:
                shared[a][b] += 1
    want = []
    for who, salons in known.items():
        score = defaultdict(int)
        for a in salons:
            for b, n in shared[a].items():
                if b not in salons and status.get(b) == "approved":
                    score[b] += n
        best = sorted(score.items(), key=lambda x: (-x[1], x[0]))[:10]
        want += [(who, rank, salon, n) for rank, (salon, n) in enumerate(best, 1)]
    same(jobs.salon_recommendations(spark, sf_dir()), want)


def test_retention(spark):
    visits = defaultdict(lambda: defaultdict(Decimal))
    for b in table("bookings"):
        if b["status"] == "completed" and b["booking_date"] <= dt.date(2024, 12, 31) and b["customer_id"] is not None and b["salon_id"] is not None:
            visits[b["salon_id"], b["customer_id"]][b["booking_date"].month] += b["total_price_snapshot"] or 0
    came = defaultdict(list)
    for (salon, _), months in visits.items():
        for month, spent in months.items():
            came[salon, min(months), month].append(spent)
    cohorts = {k[:2] for k in came}
    same(jobs.customer_retention(spark, sf_dir()), [
        (salon, dt.date(2024, first, 1), month - first, len(came[salon, first, month]), sum(came[salon, first, month], Decimal("0.00")))
        for salon, first in cohorts for month in range(first, 13)
    ])


def test_occupancy(spark):
    hours = {(h["salon_id"], h["day_of_week"]): h for h in table("salon_hours")}
    away, booked = {(x["staff_id"], x["leave_date"]) for x in table("staff_leaves")}, defaultdict(set)
    for b in table("bookings"):
        if b["status"] != "cancelled":
            booked[b["staff_id"], b["booking_date"]] |= set(range(b["start_min"], b["end_min"]))
    want = []
    for s in table("staff"):
        could, taken = defaultdict(int), defaultdict(int)
        for k in range(366):
            date = dt.date(2024, 1, 1) + dt.timedelta(k)
            h = hours.get((s["salon_id"], date.isoweekday() % 7))
            if h and not h["is_closed"] and None not in (h["open_min"], h["close_min"]) and (s["id"], date) not in away:
                open_for = range(h["open_min"], h["close_min"])
                could[date.month] += len(open_for)
                taken[date.month] += len(booked[s["id"], date] & set(open_for))
        want += [(s["id"], dt.date(2024, m, 1), could[m], taken[m], taken[m] / could[m] if could[m] else None) for m in range(1, 13)]
    same(jobs.staff_occupancy(spark, sf_dir()), want)
