"""Jobs that change tables, read back from what they wrote, and log searches against plain loops."""

import datetime as dt
import json
import math
import re
from urllib.parse import parse_qs

import pandas as pd
import pytest
from pyspark.sql import functions as F

from chairside.operators import availability
from chairside.plans import jobs
from chairside.sources.export import current_table, reload_tables
from conftest import sf_dir

APPENDS = {
    "admit_bookings": ["bookings", "booking_services"], "admit_reviews": ["reviews"], "register_users": ["users"],
    "register_salons": ["salons", "salon_hours"], "add_services": ["services", "audit_logs"], "add_staff": ["staff"],
    "add_leaves": ["staff_leaves"], "audit_events": ["audit_logs"],
}
REPLACES = {
    "patch_staff": ["staff"], "patch_services": ["services"], "moderate_salons": ["salons"], "set_commission": ["salons"],
    "patch_salons": ["salons"], "apply_status_changes": ["bookings"], "soft_delete_rows": ["services", "staff"],
}


def _table(name):
    return pd.read_parquet(f"{sf_dir()}/{name}.parquet")


def _requests(method, pattern):
    r = _table("api_requests").drop_duplicates("seq").sort_values("seq")
    return r[(r.method == method) & r.path.str.fullmatch(pattern)]


def _body(text):
    try:
        body = json.loads(text)
    except (TypeError, ValueError):
        return {}
    return body if isinstance(body, dict) else {}


@pytest.mark.parametrize("job", sorted(APPENDS))
def test_appended_rows_have_new_ids(spark, tables, tmp_path, job):
    result = getattr(jobs, job)(spark, sf_dir(), f"{tmp_path}/out")
    for name in APPENDS[job]:
        new = spark.read.parquet(f"{tmp_path}/out/{name}")
        assert new.columns == tables[name].columns
        ids = [r.id for r in new.select("id").collect()]
        assert None not in ids and len(ids) == len(set(ids))
        assert min(ids, default=math.inf) > tables[name].agg(F.max("id")).first()[0]
    first = spark.read.parquet(f"{tmp_path}/out/{APPENDS[job][0]}").count()
    assert first == (result.filter("accepted").count() if "accepted" in result.columns else result.count())


@pytest.mark.parametrize("job", sorted(REPLACES))
def test_next_tables_keep_every_row(spark, tables, tmp_path, job):
    getattr(jobs, job)(spark, sf_dir(), f"{tmp_path}/out")
    for name in REPLACES[job]:
        new = spark.read.parquet(f"{tmp_path}/out/{name}")
        assert new.columns == tables[name].columns
        assert sorted(r.id for r in new.select("id").collect()) == sorted(r.id for r in tables[name].select("id").collect())


def test_staff_updates_equal_a_replay(spark):
    staff = _table("staff").set_index("id")
    own = _table("salons").dropna(subset="owner_id").groupby("owner_id").id.min().to_dict()
    services = set(_table("services").id)
    skills = _table("staff_services").groupby("staff_id").service_id.agg(set).to_dict()
    want = {}
    for r in _requests("PUT", r"/api/owner/staff/\d+").itertuples():
        who = int(r.path.split("/")[-1])
        if who not in staff.index or own.get(r.actor_id) != staff.salon_id[who]:
            continue
        body = _body(r.body)
        name, active, has = want.get(who, (staff["name"][who], bool(staff.is_active[who]), skills.get(who, set())))
        name = name if body.get("name") is None else body["name"]
        active = bool(body["is_active"]) if "is_active" in body else active
        has = {int(x) for x in body["service_ids"] or []} & services if "service_ids" in body else has
        want[who] = (name, active, has)
    got = {r.staff_id: (r.name, r.is_active, set(r.skills)) for r in jobs.patch_staff(spark, sf_dir()).collect()}
    assert got and got == want


def _km(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_logged_searches_equal_a_loop(spark):
    salons = _table("salons").query("status == 'approved'").to_dict("records")
    rating = _table("reviews").groupby("salon_id").rating.mean().to_dict()
    want = {}
    for r in _requests("GET", r"/api/salons(\?.*)?").itertuples():
        q = {k: v[0] for k, v in parse_qs(r.path.partition("?")[2]).items()}
        text, category = q.get("search", "").lower(), q.get("category", "")
        located = "lat" in q and "lng" in q
        hits = []
        for s in salons:
            km = _km(float(q["lat"]), float(q["lng"]), float(s["lat"]), float(s["lng"])) if located else 0
            if located and km > float(q.get("radius_km", 50)):
                continue
            if category not in ("", "All", s["category"]) or not any(text in (s[c] or "").lower() for c in ("name", "city", "category")):
                continue
            first = {"rating": -rating.get(s["id"], 0), "nearest": round(km, 6)}.get(q.get("sort"), 0)
            hits.append((first, s["name"].encode(), s["id"]))
        want[r.seq] = [h[2] for h in sorted(hits)]
    got = {r.seq: r.salon_ids for r in jobs.salon_search_log(spark, sf_dir()).collect()}
    assert any(want.values()) and got == want


def test_slot_answers_agree_with_availability(spark):
    free = {}
    for r in jobs.slot_summary(spark, sf_dir("sf0.001")).filter("any_free").collect():
        free.setdefault(r.seq, []).append((r.start_min, r.first_free_staff))
    answers = jobs.slot_search_answers(spark, sf_dir("sf0.001")).collect()
    assert {r.seq: [tuple(x) for x in r.free] for r in answers if r.free} == {k: sorted(v) for k, v in free.items()}
    assert all(not r.free for r in answers if r.closed or r.closed is None)


def test_slot_answers_group_slots_without_moving_them_again(spark):
    schema = "seq long, start_min int, staff_id long, available boolean, reason string"
    slots = spark.createDataFrame([(1, 600, 8, True, None), (1, 600, 7, False, None), (1, 540, 9, True, None), (2, 600, 7, False, "on_leave")], schema)
    requests = spark.createDataFrame([(k, 5, dt.date(2024, 12, 20), None) for k in (1, 2, 3)], "seq long, salon_id long, date date, staff_id long")
    salons, grid = spark.createDataFrame([(5, "approved")], "id long, status string"), spark.createDataFrame([(3, True)], "seq long, closed boolean")
    answers = availability.slot_search_answers(requests, salons, grid, slots)
    got = {r.seq: (r.closed, [tuple(x) for x in r.free]) for r in answers.collect()}
    assert got == {1: (False, [(540, 9), (600, 8)]), 2: (False, []), 3: (True, [])}
    plan = answers._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert "REPARTITION_BY_COL" in plan and not re.search(r"hashpartitioning\(seq#\w+, start_min", plan)


def test_failed_reload_leaves_readers_on_the_old_set(spark, tmp_path):
    root = f"{tmp_path}/tables"
    reload_tables(spark, {"a": spark.range(3), "b": spark.range(4)}, root)
    broken = spark.range(5).select(F.raise_error(F.lit("made up for the test")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made up for the test"):
        reload_tables(spark, {"a": spark.range(9), "b": broken}, root)
    assert current_table(spark, root, "a").count() == 3
    reload_tables(spark, {"a": spark.range(9), "b": spark.range(2)}, root)
    assert (current_table(spark, root, "a").count(), current_table(spark, root, "b").count()) == (9, 2)
