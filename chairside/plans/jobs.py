"""Ready-to-run jobs: each takes a session and the folder holding the tables.

A job loads only the tables it needs (typed, with declared schemas), runs
one operator pipeline over the whole tables and returns the DataFrame.
Parameters take the reporting defaults (``as_of`` 2024-12-31, 30-day
windows, 10 per page); call the operators directly for other values.
Jobs that change tables write them as folders named after the tables into
``out``, by default a new folder beneath the session's checkpoint folder:
the whole next table where stored rows change, only the rows to append where
rows are added. ``rejects`` holds refused requests with the reason.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions.expressions import SALON_STATUSES, STATUS_CHANGE_TARGETS
from chairside.operators import analytics as A
from chairside.operators import availability as V
from chairside.operators import console as C
from chairside.operators import discovery as D
from chairside.operators import insights as N
from chairside.operators import intake as I
from chairside.operators import maintenance as M
from chairside.operators import reports as P
from chairside.session import checkpoint_dir
from chairside.sources import export as X
from chairside.sources import requests as R
from chairside.sources.files import saved
from chairside.sources.schemas import OPERATIONAL_TABLES
from chairside.sources.tables import Tables, scan_tables as _scan_report, table_path
from chairside.streaming import quota as Q

# A representative search used by the single-search jobs.
SEARCH_TEXT = "studio"
SEARCH_CATEGORY = "Hair"
SEARCH_POINT = (19.0760, 72.8777)


def _t(spark: SparkSession, path: str) -> Tables:
    return Tables(spark, path)


def _stored(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A table that isn't among the operational ones with a declared schema."""
    return spark.read.parquet(table_path(path, name))


def _log(t: Tables) -> DataFrame:
    return R.request_log(t.api_requests)


def scratch(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's output beneath the checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "jobs", f"{name}-{uuid.uuid4().hex[:12]}")


# --- analytics ---------------------------------------------------------------------------

def salon_commission(spark, path):
    t = _t(spark, path)
    return A.salon_commission(t.salons, t.bookings)


def commission_total(spark, path):
    t = _t(spark, path)
    return A.commission_total(t.salons, t.bookings)


def platform_totals(spark, path):
    t = _t(spark, path)
    return A.platform_totals(t.salons, t.bookings)


def daily_revenue(spark, path):
    return A.daily_revenue(_t(spark, path).bookings)


def daily_bookings(spark, path):
    return A.daily_bookings(_t(spark, path).bookings)


def dense_daily_series(spark, path):
    t = _t(spark, path)
    return A.dense_daily_series(t.salons, t.bookings)


def status_counts(spark, path):
    return A.status_counts(_t(spark, path).bookings)


def staff_utilization(spark, path):
    t = _t(spark, path)
    return A.staff_utilization(t.staff, t.bookings)


def owner_kpis(spark, path):
    t = _t(spark, path)
    return A.owner_kpis(t.salons, t.bookings, t.staff, t.reviews)


def owner_dashboard(spark, path):
    t = _t(spark, path)
    return A.owner_dashboard(t.salons, t.bookings, t.booking_services, t.staff, t.reviews)


def admin_dashboard(spark, path):
    t = _t(spark, path)
    return A.admin_dashboard(t.salons, t.bookings)


def status_share(spark, path):
    return A.status_share(_t(spark, path).bookings)


def relative_to_max(spark, path):
    t = _t(spark, path)
    return A.salon_revenue_share(t.salons, t.bookings)


def peak_day(spark, path):
    t = _t(spark, path)
    return A.peak_day(t.salons, t.bookings)


def top_services(spark, path):
    t = _t(spark, path)
    return A.top_services(t.bookings, t.booking_services)


def table_counts(spark, path):
    t = _t(spark, path)
    from chairside.sources.tables import table_counts as counts

    return counts({n: t[n] for n in OPERATIONAL_TABLES})


def scan_tables(spark, path):
    t = _t(spark, path)
    return _scan_report({n: t[n] for n in OPERATIONAL_TABLES})


# --- discovery ---------------------------------------------------------------------------

def salon_listing(spark, path):
    t = _t(spark, path)
    return D.ranked_listing(t.salons, t.users, t.reviews, t.services)


def salon_text_search(spark, path):
    return D.salon_text_search(_t(spark, path).salons, SEARCH_TEXT)


def salon_category_filter(spark, path):
    return D.salon_category_filter(_t(spark, path).salons, SEARCH_CATEGORY)


def salon_radius_filter(spark, path):
    return D.salon_radius_filter(_t(spark, path).salons, *SEARCH_POINT)


def salon_search(spark, path):
    t = _t(spark, path)
    return D.salon_search(t.salons, t.users, t.reviews, t.services, sort="rating")


def salons_near(spark, path):
    t = _t(spark, path)
    return D.salons_near(R.search_points(_log(t)), t.salons)


def salon_profile(spark, path):
    t = _t(spark, path)
    return D.salon_profile(t.salons, t.users, t.reviews, t.salon_hours, t.services, t.staff, t.staff_services, _stored(spark, path, "salon_photos"))


def owner_salon(spark, path):
    return D.owner_salon(_t(spark, path).salons)


def weekly_hours(spark, path):
    t = _t(spark, path)
    return D.weekly_hours(t.salons, t.salon_hours)


def rating_histogram(spark, path):
    t = _t(spark, path)
    return D.rating_histogram(t.salons, t.reviews, t.users)


def recent_reviews(spark, path):
    t = _t(spark, path)
    return D.recent_reviews(t.reviews, t.users)


def service_catalog(spark, path):
    return D.service_catalog(_t(spark, path).services)


def service_categories(spark, path):
    return D.service_categories(_t(spark, path).services)


def staff_roster(spark, path):
    t = _t(spark, path)
    return D.staff_roster(t.staff, t.services, t.staff_services)


def profile_preview(spark, path):
    t = _t(spark, path)
    return D.profile_preview(t.salons, t.services, _stored(spark, path, "salon_photos"))


def primary_photo(spark, path):
    return D.primary_photo(_stored(spark, path, "salon_photos").where("salon_id is not null"))


def plan_catalog(spark, path):
    return P.plan_catalog(_stored(spark, path, "subscription_plans"), _t(spark, path).salons)


# --- reports -----------------------------------------------------------------------------

def customer_bookings(spark, path):
    t = _t(spark, path)
    return P.customer_bookings(t.bookings, t.salons, t.staff, t.booking_services, t.reviews)


def owner_bookings(spark, path):
    t = _t(spark, path)
    return P.owner_bookings(t.bookings, t.users, t.staff, t.booking_services)


def booking_filter(spark, path):
    return P.booking_filter(_t(spark, path).bookings).select(F.col("id").alias("booking_id"))


def booking_tabs(spark, path):
    t = _t(spark, path)
    return P.booking_tabs(t.bookings, t.reviews)


def booking_detail(spark, path):
    t = _t(spark, path)
    return P.booking_detail(t.bookings, t.salons, t.staff, t.reviews, t.booking_services)


def booking_page(spark, path):
    return P.booking_page(_t(spark, path).bookings)


def upcoming_bookings(spark, path):
    return P.upcoming_bookings(_t(spark, path).bookings)


def week_calendar(spark, path):
    t = _t(spark, path)
    return P.week_calendar(t.salons, t.bookings)


def booking_report(spark, path):
    t = _t(spark, path)
    return P.booking_report(t.bookings, t.booking_services, t.staff)


def scope_rows(spark, path):
    t = _t(spark, path)
    return P.scope_rows(t.bookings, t.users, t.salons)


def audit_page(spark, path):
    return P.audit_page(_t(spark, path).audit_logs)


def audit_metadata(spark, path):
    return P.audit_metadata(_t(spark, path).audit_logs)


def user_directory(spark, path):
    return P.user_directory(_t(spark, path).users)


def staff_leave_list(spark, path):
    t = _t(spark, path)
    return P.staff_leave_list(t.staff_leaves, t.staff)


def admin_salon_overview(spark, path):
    t = _t(spark, path)
    return P.admin_salon_overview(t.salons, t.users, t.bookings, t.reviews)


def admin_shortlists(spark, path):
    t = _t(spark, path)
    return P.admin_shortlists(t.salons, t.bookings)


def json_export(spark, path):
    t = _t(spark, path)
    df = P.customer_bookings(t.bookings, t.salons, t.staff, t.booking_services, t.reviews)
    out = scratch(spark, "customer-bookings-json")
    X.json_export(df, out)
    return spark.read.schema(df.schema).json(out)


def _write(folder: str, **tables: DataFrame) -> None:
    for name, rows in tables.items():
        rows.write.mode("errorifexists").parquet(f"{folder}/{name}")


def _audit(t: Tables, write: str, changes: DataFrame) -> DataFrame:
    """Rows for the audit log about one kind of write."""
    return M.new_audit_rows(M.audit_rows(write, changes), t.users, t.audit_logs)


# --- availability and intake ----------------------------------------------------------------

def _slots(t):
    return R.slot_requests(_log(t))


def basket_duration(spark, path):
    t = _t(spark, path)
    return V.basket_duration(_slots(t), t.services)


def slot_grid(spark, path):
    t = _t(spark, path)
    return V.slot_grid(_slots(t), t.services, t.salons, t.salon_hours).select("seq", "start_min", "closed")


def slot_availability(spark, path):
    t = _t(spark, path)
    return V.slot_availability(_slots(t), t.services, t.salons, t.salon_hours, t.staff, t.staff_leaves, t.bookings)


def slot_summary(spark, path):
    return V.slot_summary(slot_availability(spark, path))


def slot_search_answers(spark, path):
    t = _t(spark, path)
    grid = V.slot_grid(_slots(t), t.services, t.salons, t.salon_hours)
    return V.slot_search_answers(_slots(t), t.salons, grid, slot_availability(spark, path))


def salon_search_log(spark, path):
    t = _t(spark, path)
    return D.salon_search_log(R.salon_searches(_log(t)), t.salons, t.reviews)


def _breq(t):
    return R.booking_requests(_log(t))


def basket_quote(spark, path):
    t = _t(spark, path)
    return I.basket_quote(_breq(t), t.salons, t.services)


def assign_staff(spark, path):
    t = _t(spark, path)
    return I.assign_staff(_breq(t), t.staff)


def leave_conflicts(spark, path):
    t = _t(spark, path)
    return I.leave_conflicts(_breq(t), t.staff, t.staff_leaves)


def booking_overlaps(spark, path):
    t = _t(spark, path)
    return I.booking_overlaps(_breq(t), t.salons, t.services, t.staff, t.bookings)


def _checked(t):
    b = _breq(t)
    return I.coupon_check(b, I.basket_quote(b, t.salons, t.services), t.coupons)


def coupon_check(spark, path):
    return _checked(_t(spark, path)).select("seq", "code", "reason")


def coupon_discount(spark, path):
    return I.coupon_discount(_checked(_t(spark, path)))


def coupon_redemption(spark, path, out=None):
    t = _t(spark, path)
    out = out or scratch(spark, "coupon-redemption")
    grants = saved(I.coupon_redemption(_checked(t)), f"{out}/grants")
    _write(out, coupons=I.coupon_uses(t.coupons, grants))
    return grants


def _decisions(t):
    return I.admit_bookings_full(_breq(t), t.salons, t.services, t.staff, t.staff_leaves, t.bookings, t.coupons)


def admit_bookings(spark, path, out=None):
    """Decide all booking requests; write the new bookings, their lines, the coupons and the rejects."""
    t = _t(spark, path)
    out = out or scratch(spark, "admit-bookings")
    decided = saved(_decisions(t), f"{out}/decisions")
    new = I.append_bookings(decided, t.bookings)
    lines = I.snapshot_lines(decided, t.services).join(new.select("seq", F.col("id").alias("booking_id")), "seq")
    _write(
        out, bookings=new.select(*t.bookings.columns), booking_services=M.new_rows(lines, t.booking_services, ("seq", "service_id")),
        coupons=I.admitted_coupon_uses(t.coupons, decided), rejects=I.booking_rejects(decided),
    )
    return decided.select(*I.DECISION_COLUMNS)


def snapshot_lines(spark, path):
    t = _t(spark, path)
    return I.snapshot_lines(_decisions(t), t.services)


def append_bookings(spark, path, out=None):
    t = _t(spark, path)
    out = out or scratch(spark, "append-bookings")
    new = saved(I.append_bookings(_decisions(t), t.bookings), f"{out}/inserted")
    _write(out, bookings=new.select(*t.bookings.columns))
    return new.select("id", "seq", "customer_id", "status", "payment_status", "payment_method", "total_price_snapshot", "discount_amount")


def price_audit(spark, path):
    t = _t(spark, path)
    return N.price_audit(t.booking_services, t.bookings, t.services, t.audit_logs)


def booking_funnel(spark, path):
    t = _t(spark, path)
    decided = saved(_decisions(t).select("seq", "accepted"), f"{scratch(spark, 'booking-funnel')}/decisions")
    return N.booking_funnel(t.api_requests, t.salons, decided)


def rebooking_offers(spark, path):
    t = _t(spark, path)
    decided = saved(_decisions(t), f"{scratch(spark, 'rebooking-offers')}/decisions")
    return N.rebooking_offers(decided, t.salon_hours, t.staff, t.staff_leaves, t.bookings)


def salon_recommendations(spark, path):
    t = _t(spark, path)
    return N.salon_recommendations(t.bookings, t.salons)


def customer_retention(spark, path):
    return N.customer_retention(_t(spark, path).bookings)


def staff_occupancy(spark, path):
    t = _t(spark, path)
    return N.staff_occupancy(t.staff, t.salon_hours, t.staff_leaves, t.bookings)


def admit_reviews(spark, path, out=None):
    t = _t(spark, path)
    out = out or scratch(spark, "admit-reviews")
    admitted = saved(M.admit_reviews(_log(t), t.bookings, t.reviews), f"{out}/decisions")
    _write(out, reviews=M.new_reviews(admitted, t.reviews), rejects=admitted.filter("not accepted").select("seq", "reason"))
    return admitted.select("seq", "booking_id", "accepted", "reason", "salon_id", "rating")


# --- maintenance ----------------------------------------------------------------------------

def ingest_api_requests(spark, path, out=None):
    t = _t(spark, path)
    out = out or scratch(spark, "requests")
    R.write_request_log(_log(t), f"{out}/requests", f"{out}/invalid_bodies")
    return R.ingest_api_requests(t.api_requests)


def apply_status_changes(spark, path, out=None):
    t = _t(spark, path)
    out = out or scratch(spark, "status-changes")
    changes = saved(M.valid_status_changes(_log(t), t.bookings, t.salons, t.users), f"{out}/changes")
    wanted = R.field("status").isin(*STATUS_CHANGE_TARGETS)
    _write(
        out, bookings=M.next_bookings_after_status(changes, t.bookings), audit_logs=_audit(t, "bookings", M.status_change_trail(changes)),
        rejects=M.rejects(_log(t), R.STATUS_CHANGE, changes, _reason(wanted, "invalid_status", "not_found")),
    )
    return M.apply_status_changes(changes)


def _reason(fine: Column, wrong: str, otherwise: str) -> Column:
    """Why a request was refused: ``wrong`` unless its body is fine, then ``otherwise``."""
    return F.when(F.coalesce(fine, F.lit(False)), F.lit(otherwise)).otherwise(F.lit(wrong))


def moderate_salons(spark, path, out=None):
    t = _t(spark, path)
    out = out or scratch(spark, "moderation")
    changes = saved(M.valid_moderation(_log(t), t.salons, t.users), f"{out}/changes")
    wanted = R.field("status").isin(*SALON_STATUSES)
    _write(
        out, salons=M.next_salons_after_moderation(changes, t.salons), audit_logs=_audit(t, "moderation", changes),
        rejects=M.rejects(_log(t), R.MODERATION, changes, _reason(wanted, "invalid_status", "not_allowed")),
    )
    return M.moderate_salons(changes)


def set_commission(spark, path, out=None):
    t = _t(spark, path)
    out = out or scratch(spark, "commission")
    changes = saved(M.valid_commission_changes(_log(t), t.salons, t.users), f"{out}/changes")
    _write(out, salons=M.next_salons_after_commission(changes, t.salons), audit_logs=_audit(t, "commission", changes))
    return M.set_commission(changes)


def upsert_hours(spark, path, out=None):
    t = _t(spark, path)
    out = out or scratch(spark, "hours")
    hours = M.upsert_hours(_log(t), t.salon_hours, t.salons)
    return saved(M.next_salon_hours(hours, t.salon_hours), f"{out}/salon_hours").drop("id")


def register_users(spark, path, out=None):
    t = _t(spark, path)
    out = out or scratch(spark, "new-users")
    accepted = saved(M.register_users(_log(t), t.users), f"{out}/accepted")
    _write(out, users=M.new_rows(accepted.withColumnRenamed("requested_at", "created_at"), t.users),
           rejects=M.register_user_rejects(_log(t), t.users))
    return accepted.select("seq", "name", "email", "role")


def register_salons(spark, path, out=None):
    t = _t(spark, path)
    out = out or scratch(spark, "new-salons")
    accepted = saved(M.register_salons(_log(t), t.users), f"{out}/accepted")
    _write(out, salons=M.new_salons(accepted, t.salons), salon_hours=M.new_salon_hours(accepted, t.salons, t.salon_hours),
           audit_logs=_audit(t, "new salons", accepted.withColumn("actor_id", F.col("owner_id"))))
    return accepted.select("seq", "owner_id", "name", "slug", "city", "category", "status")


def default_hours(spark, path, out=None):
    """Opening hours for every salon registered in the log."""
    t = _t(spark, path)
    accepted = M.register_salons(_log(t), t.users)
    _write(out or scratch(spark, "default-hours"), salon_hours=M.new_salon_hours(accepted, t.salons, t.salon_hours))
    return M.default_hours(accepted.select("seq"))


def add_services(spark, path, out=None):
    t = _t(spark, path)
    out = out or scratch(spark, "new-services")
    accepted = saved(M.add_services(_log(t), t.salons), f"{out}/accepted")
    _write(
        out, services=M.new_rows(accepted.withColumnRenamed("requested_at", "created_at"), t.services), audit_logs=_audit(t, "new services", accepted),
        rejects=M.rejects(_log(t), R.SERVICE_CREATE, accepted, _reason(M.complete_service(), "missing_fields", "no_salon")),
    )
    return accepted.select("seq", "salon_id", "name", "category", "price", "duration_min", "is_active")


def add_staff(spark, path, out=None):
    t = _t(spark, path)
    out = out or scratch(spark, "new-staff")
    accepted = saved(M.add_staff(_log(t), t.salons, t.services), f"{out}/accepted")
    rows = accepted.select("seq", "salon_id", "name", F.lit(True).alias("is_active"), F.col("requested_at").alias("created_at"))
    skills = M.new_ids(accepted, t.staff, "staff_id").select("staff_id", F.explode("skills").alias("service_id"))
    _write(out, staff=M.new_rows(rows, t.staff), staff_services=skills, audit_logs=_audit(t, "new staff", accepted))
    return accepted.select("seq", "salon_id", "name", "skills")


def add_leaves(spark, path, out=None):
    t = _t(spark, path)
    out = out or scratch(spark, "new-leaves")
    accepted = saved(M.add_leaves(_log(t), t.salons, t.staff), f"{out}/accepted")
    times = R.for_route(_log(t), R.LEAVE_CREATE).select("seq", F.col("requested_at").alias("created_at"))
    _write(out, staff_leaves=M.new_rows(accepted.join(times, "seq"), t.staff_leaves))
    return accepted


def patch_services(spark, path, out=None):
    t = _t(spark, path)
    out = out or scratch(spark, "services")
    changes = saved(M.valid_service_patches(_log(t), t.services, t.salons), f"{out}/changes")
    _write(
        out, services=M.next_services(changes, t.services), audit_logs=_audit(t, "services", M.service_price_trail(changes, t.services)),
        rejects=M.rejects(_log(t), R.SERVICE_UPDATE, changes, F.lit("not_found")),
    )
    return M.patch_services(changes, t.services)


def patch_salons(spark, path, out=None):
    t = _t(spark, path)
    out = out or scratch(spark, "salons")
    changes = saved(M.valid_salon_patches(_log(t), t.salons, t.users), f"{out}/changes")
    salons = saved(M.next_salons_after_patches(changes, t.salons), f"{out}/salons")
    _write(out, audit_logs=_audit(t, "salons", changes))
    return M.patch_salons(changes, salons)


def patch_staff(spark, path, out=None):
    """Apply owners' updates to staff members and their skills."""
    t = _t(spark, path)
    out = out or scratch(spark, "staff")
    patches = saved(M.valid_staff_patches(_log(t), t.staff, t.salons), f"{out}/patches")
    staff = saved(M.next_staff(patches, t.staff), f"{out}/staff")
    skills = saved(M.next_staff_skills(patches, t.staff_services, t.services), f"{out}/staff_services")
    _write(out, rejects=M.rejects(_log(t), R.STAFF_UPDATE, patches, F.lit("not_found")))
    return M.patch_staff(patches, staff, skills)


def soft_delete_rows(spark, path, out=None):
    t = _t(spark, path)
    out = out or scratch(spark, "soft-deletes")
    deleted = saved(M.soft_delete_rows(_log(t), t.services, t.staff, t.salons), f"{out}/deleted")
    _write(out, services=M.apply_soft_deletes(t.services, deleted, "service"), staff=M.apply_soft_deletes(t.staff, deleted, "staff"))
    return deleted


def delete_leaves(spark, path):
    t = _t(spark, path)
    return M.delete_leaves(_log(t), t.staff_leaves, t.staff, t.salons)


def replace_staff_services(spark, path, out=None):
    """The whole skill table once owners' lists have replaced their staff's skills."""
    t = _t(spark, path)
    patches = M.valid_staff_patches(_log(t), t.staff, t.salons)
    return saved(M.next_staff_skills(patches, t.staff_services, t.services), f"{out or scratch(spark, 'staff-skills')}/staff_services")


def _console_log(spark, path):
    return R.request_log(_stored(spark, path, "console_requests"))


def patch_plans(spark, path, out=None):
    """Apply admins' changes to the subscription plans; write the next plans and the refused requests."""
    out = out or scratch(spark, "plans")
    plans = _stored(spark, path, "subscription_plans")
    patches = saved(C.plan_patches(_console_log(spark, path), plans, _t(spark, path).users), f"{out}/requests")
    _write(out, rejects=patches.filter("reason is not null").select("seq", "reason"))
    return saved(C.next_plans(patches, plans), f"{out}/subscription_plans")


def apply_photo_actions(spark, path, out=None):
    """Apply owners' changes to their salon's photos; write the next photos and the refused requests."""
    out = out or scratch(spark, "photos")
    actions = saved(C.photo_actions(_console_log(spark, path), _t(spark, path).salons), f"{out}/requests")
    _write(out, rejects=actions.filter("reason is not null").select("seq", "reason"))
    return saved(C.apply_photo_actions(_stored(spark, path, "salon_photos"), actions), f"{out}/salon_photos")


def audit_events(spark, path, out=None):
    t = _t(spark, path)
    out = out or scratch(spark, "audit-events")
    events = saved(M.audit_events(_log(t), t.salons, t.services, t.bookings, t.users), f"{out}/events")
    _write(out, audit_logs=M.new_audit_rows(events, t.users, t.audit_logs))
    return events.drop("metadata_json")


def insert_missing(spark, path):
    t = _t(spark, path)
    return M.insert_missing(_log(t), t.staff_leaves)


def assign_all_services(spark, path):
    t = _t(spark, path)
    return M.assign_all_services(t.staff, t.services)


def backfill_booking_lines(spark, path):
    t = _t(spark, path)
    return M.backfill_booking_lines(t.bookings, t.booking_services, t.services)


def check_constraints(spark, path):
    t = _t(spark, path)
    names = ("users", "salons", "salon_hours", "services", "staff", "staff_leaves", "bookings", "booking_services", "reviews", "coupons", "audit_logs")
    return M.check_constraints({n: t[n] for n in names})


def cascade_delete(spark, path):
    """Delete every rejected salon under the declared rules; report what each table keeps."""
    t = _t(spark, path)
    names = ("users", "salons", "salon_hours", "services", "staff", "staff_leaves", "bookings", "booking_services", "reviews")
    tables = {n: t[n] for n in names} | {"staff_services": t.staff_services, "salon_photos": _stored(spark, path, "salon_photos")}
    keys = t.salons.filter(F.col("status") == "rejected").select("id")
    nxt, blockers = M.cascade_delete(tables, "salons", keys)
    from functools import reduce

    kept = reduce(DataFrame.unionByName, [
        nxt[n].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n in tables
    ])
    blocked = (blockers.groupBy(F.col("table_name")).agg(F.count(F.lit(1)).alias("blockers"))
               if blockers is not None else None)
    return kept.join(blocked, "table_name", "left").fillna(0, ["blockers"]) if blocked is not None else kept


def reload_tables(spark, path, out=None):
    """Write the next state of the maintained tables to new folders and switch readers to them."""
    t = _t(spark, path)
    log = _log(t)
    salons = M.next_salons_after_patches(M.valid_salon_patches(log, t.salons, t.users), t.salons)
    salons = M.next_salons_after_moderation(M.valid_moderation(log, t.salons, t.users), salons)
    salons = M.next_salons_after_commission(M.valid_commission_changes(log, t.salons, t.users), salons)
    services = M.last_active(log, t.services, t.salons, R.SERVICE_UPDATE, R.SERVICE_DELETE)
    staff = M.last_active(log, t.staff, t.salons, R.STAFF_UPDATE, R.STAFF_DELETE)
    nxt = {
        "bookings": M.next_bookings_after_status(M.valid_status_changes(log, t.bookings, t.salons, t.users), t.bookings),
        "salons": salons,
        "salon_hours": M.next_salon_hours(M.upsert_hours(log, t.salon_hours, t.salons), t.salon_hours),
        "services": M.with_last_active(M.next_services(M.valid_service_patches(log, t.services, t.salons), t.services), services),
        "staff": M.with_last_active(M.next_staff(M.valid_staff_patches(log, t.staff, t.salons), t.staff), staff),
        "staff_leaves": M.delete_leaves(log, t.staff_leaves, t.staff, t.salons),
    }
    return X.reload_tables(spark, nxt, out or scratch(spark, "tables"))


def request_quota(spark, path):
    return Q.request_quota(_t(spark, path).api_requests)
