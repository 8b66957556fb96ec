"""Plan and photo changes, skills and strict JSON, against plain replays and joins of the stored tables."""

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from chairside.functions.expressions import json_object
from chairside.operators import console as C
from chairside.operators import maintenance as M
from chairside.plans import jobs
from chairside.sources import requests as R
from chairside.sources.schemas import API_REQUESTS
from conftest import data_root, sf_dir

PLANS = "id long, name string, price decimal(10,2), max_staff int, max_services int, features_json array<string>, is_active boolean"
PHOTOS = "id long, salon_id long, url string, caption string, is_primary boolean, display_order int"


def _log(spark, method, requests):
    """Made-up requests (path, actor, body) in arrival order."""
    when = dt.datetime(2024, 12, 1)
    rows = [(k, when, "10.0.0.1", method, path, actor, body if isinstance(body, str) else json.dumps(body)) for k, (path, actor, body) in enumerate(requests, 1)]
    return R.request_log(spark.createDataFrame(rows, API_REQUESTS))


def test_a_plan_name_can_be_taken_once_it_is_free(spark):
    plans = spark.createDataFrame([(1, "basic", Decimal("5.00"), 1, 2, ["a", None], True), (2, "pro", None, None, -1, None, False)], PLANS)
    users = spark.createDataFrame([(7, "admin"), (8, "owner")], "id long, role string")
    log = _log(spark, "PUT", [
        ("/api/admin/plans/1", 7, {"name": "pro", "price": 9}),
        ("/api/admin/plans/2", 7, {"name": "Pro", "price": "12.345", "is_active": 1}),
        ("/api/admin/plans/1", 7, {"name": "pro", "features_json": [], "max_staff": None}),
        ("/api/admin/plans/2", 7, {"name": "pro", "max_staff": 99}),
        ("/api/admin/plans/2", 8, {"price": 1}),
        ("/api/admin/plans/3", 7, {"price": 1}),
        ("/api/admin/plans/2", 7, '{"price": 1'),
        ("/api/admin/plans/1", 7, {"is_active": None, "max_staff": "4"}),
    ])
    patches = C.plan_patches(log, plans, users)
    reasons = {r.seq: r.reason for r in patches.collect()}
    assert reasons == {1: "name_taken", 2: None, 3: None, 4: "name_taken", 5: "not_allowed", 6: "not_found", 7: "invalid_body", 8: None}
    got = {r.id: tuple(r)[1:] for r in C.next_plans(patches, plans).collect()}
    assert got == {1: ("pro", Decimal("5.00"), 4, 2, [], False), 2: ("Pro", Decimal("12.35"), None, -1, None, True)}


def _requests(folder, method):
    r = pd.read_parquet(f"{folder}/console_requests.parquet").drop_duplicates("seq").sort_values("seq")
    for row in r[r.method == method].itertuples():
        try:
            body = json.loads(row.body)
        except (TypeError, ValueError):
            continue
        if isinstance(body, dict):
            yield row.path, None if pd.isna(row.actor_id) else int(row.actor_id), body


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_plans_equal_a_replay(spark, folder):
    path = f"{data_root()}/{folder}"
    users = pd.read_parquet(f"{path}/users.parquet")
    admins = set(users[users.role == "admin"].id)
    plans = {r["id"]: r for r in spark.read.parquet(f"{path}/subscription_plans.parquet").rdd.map(lambda r: r.asDict()).collect()}
    for route, actor, body in _requests(path, "PUT"):
        plan = plans.get(int(route.split("/")[-1]))
        if actor not in admins or plan is None or any(p is not plan and p["name"] == body.get("name") for p in plans.values()):
            continue
        for c in ("name", "features_json"):
            plan[c] = plan[c] if body.get(c) is None else body[c]
        for c in ("max_staff", "max_services"):
            plan[c] = plan[c] if body.get(c) is None else int(body[c])
        if body.get("price") is not None:
            plan["price"] = Decimal(str(body["price"])).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if "is_active" in body:
            plan["is_active"] = bool(body["is_active"])
    got = {r.id: r.asDict() for r in jobs.patch_plans(spark, path).collect()}
    assert got == plans


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_photos_equal_a_replay(spark, folder):
    path = f"{data_root()}/{folder}"
    own = pd.read_parquet(f"{path}/salons.parquet").dropna(subset="owner_id").groupby("owner_id").id.min().to_dict()
    photos = {r["id"]: r for r in spark.read.parquet(f"{path}/salon_photos.parquet").rdd.map(lambda r: r.asDict()).collect()}
    next_id = max(photos) + 1
    for _, actor, body in _requests(path, "PATCH"):
        salon, action, given = own.get(actor), body.get("action"), body.get("photo_id")
        if salon is None or action not in ("add", "delete", "set_primary") or (action == "add" and not body.get("url")):
            continue
        photo = None if given is None else photos.get(int(given))
        mine = photo is not None and photo["salon_id"] == salon
        if action == "set_primary" or (action == "add" and body.get("is_primary")):
            for p in photos.values():
                p["is_primary"] = False if p["salon_id"] == salon else p["is_primary"]
        if action == "add":
            photos[next_id] = {"id": next_id, "salon_id": salon, "url": body["url"], "caption": body.get("caption"), "is_primary": bool(body.get("is_primary")), "display_order": 0}
            next_id += 1
        elif mine and action == "delete":
            del photos[int(given)]
        elif mine:
            photo["is_primary"] = True
    got = {r.id: r.asDict() for r in jobs.apply_photo_actions(spark, path).collect()}
    assert got == photos


def test_photos_named_before_they_exist(spark):
    photos = spark.createDataFrame([(1, 5, "a", None, True, 0), (2, 5, "b", None, None, None), (3, 6, "c", None, True, 0)], PHOTOS)
    salons = spark.createDataFrame([(5, 50), (6, 60)], "id long, owner_id long")
    path = "/api/owner/salon/photos"
    log = _log(spark, "PATCH", [
        (path, 50, {"action": "set_primary", "photo_id": 4}),
        (path, 50, {"action": "delete", "photo_id": 4}),
        (path, 50, {"action": "add", "url": "d"}),
        (path, 50, {"action": "delete", "photo_id": 3}),
        (path, 60, {"action": "add", "url": ""}),
        (path, 70, {"action": "delete", "photo_id": 1}),
        (path, 60, {"action": "drop", "photo_id": 3}),
    ])
    actions = C.photo_actions(log, salons)
    assert {r.seq: r.reason for r in actions.filter("reason is not null").collect()} == {5: "url_missing", 6: "no_salon", 7: "unknown_action"}
    assert {r.id: r.is_primary for r in C.apply_photo_actions(photos, actions).collect()} == {1: False, 2: False, 3: True, 4: False}


def test_rosters_and_profiles_show_stored_skills_and_photos(spark):
    skills = pd.read_parquet(f"{sf_dir()}/staff_services.parquet")
    known = set(pd.read_parquet(f"{sf_dir()}/services.parquet").id)
    want = skills[skills.service_id.isin(known)].groupby("staff_id").service_id.agg(sorted).to_dict()
    roster = jobs.staff_roster(spark, sf_dir()).collect()
    assert {r.staff_id: [s.id for s in r.services] for r in roster} == {r.staff_id: want.get(r.staff_id, []) for r in roster}
    photos = pd.read_parquet(f"{sf_dir()}/salon_photos.parquet").groupby("salon_id").id.agg(set).to_dict()
    for r in jobs.salon_profile(spark, sf_dir()).collect():
        assert {p.id for p in r.photos} == photos.get(r.salon_id, set())
        assert all([s.id for s in m.services] == want.get(m.staff_id, []) for m in r.staff)


def test_skill_lists_replace_stored_skills(spark):
    own = pd.read_parquet(f"{sf_dir()}/salons.parquet").dropna(subset="owner_id").groupby("owner_id").id.min().to_dict()
    salon_of = pd.read_parquet(f"{sf_dir()}/staff.parquet").set_index("id").salon_id.to_dict()
    known = set(pd.read_parquet(f"{sf_dir()}/services.parquet").id)
    skills = pd.read_parquet(f"{sf_dir()}/staff_services.parquet").groupby("staff_id").service_id.agg(set).to_dict()
    log = pd.read_parquet(f"{sf_dir()}/api_requests.parquet").drop_duplicates("seq").sort_values("seq")
    for r in log[(log.method == "PUT") & log.path.str.fullmatch(r"/api/owner/staff/\d+")].itertuples():
        staff = int(r.path.split("/")[-1])
        try:
            body = json.loads(r.body)
        except (TypeError, ValueError):
            continue
        if staff in salon_of and own.get(r.actor_id) == salon_of[staff] and "service_ids" in body:
            skills[staff] = {int(i) for i in body["service_ids"] or [] if str(i).isdigit()} & known
    got = sorted(map(tuple, jobs.replace_staff_services(spark, sf_dir()).collect()))
    assert got == sorted((staff, service) for staff, held in skills.items() for service in held)


def test_deleting_a_salon_takes_its_skills_and_photos(spark):
    one = lambda rows, schema: spark.createDataFrame(rows, schema)
    tables = {
        "salons": one([(1, None), (2, None)], "id long, owner_id long"),
        "services": one([(10, 1), (20, 2)], "id long, salon_id long"),
        "staff": one([(11, 1), (21, 2)], "id long, salon_id long"),
        "staff_services": one([(11, 10), (21, 20), (21, 10)], "staff_id long, service_id long"),
        "salon_photos": one([(5, 1), (6, 2), (7, None)], "id long, salon_id long"),
    }
    left, _ = M.cascade_delete(tables, "salons", spark.createDataFrame([(1,)], "id long"))
    assert {n: sorted(tuple(r) for r in left[n].select(*left[n].columns).collect()) for n in ("staff_services",)} == {"staff_services": [(21, 20)]}
    assert sorted(r.id for r in left["salon_photos"].collect()) == [6, 7]


@pytest.mark.parametrize("text, fields", [
    ('{"a": 1, "b": {"c": [1]}, "d": null}', {"a": "1", "b": '{"c":[1]}', "d": None}),
    (' {} \n', {}), ("{'a': 1}", None), ('{"a": 1} x', None), ('{"a": 1}, {"b": 2}', None), ('{"a": 1}{"b": 2}', None),
    ("[]", None), ("4", None), ("", None), ('{"a": 1', None), (None, None), ("null", None),
])
def test_only_a_lone_json_object_is_read(spark, text, fields):
    row = spark.createDataFrame([(text,)], "t string").select(json_object(F.col("t"))).first()[0]
    assert row == fields


def test_metadata_with_text_after_it_gives_no_entries(spark):
    from chairside.operators.reports import audit_metadata

    rows = [(1, '{"a": 1}', "create", None), (2, '{"a": 1} x', "create", "Ann"), (3, "{'a': 1}", "create", None)]
    got = audit_metadata(spark.createDataFrame(rows, "id long, metadata_json string, action string, actor_name string")).collect()
    assert {r.id: (r.key, r.value) for r in got} == {1: ("a", "1"), 2: (None, None), 3: (None, None)}
