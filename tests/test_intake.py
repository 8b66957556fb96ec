"""Booking admission: hand-built cases and the whole sf0.01 log against a serial model."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from chairside.operators import intake as I
from chairside.sources import requests as R
from chairside.sources.schemas import API_REQUESTS, BOOKINGS, COUPONS, SALONS, SERVICES, STAFF, STAFF_LEAVES
from conftest import sf_dir
from serial_model import serial_admission

DAY = dt.date(2024, 12, 20)
T0 = dt.datetime(2024, 12, 1, 9, 0, 0)


def _salon_tables(spark):
    salons = spark.createDataFrame(
        [(1, 10, "Test Salon", "test-salon", None, None, "Town", Decimal("0"), Decimal("0"), "Hair", None, None, None,
          "approved", Decimal("10.00"), "basic", None, T0)], SALONS)
    services = spark.createDataFrame(
        [(1, 1, "Cut", None, "Hair", Decimal("1000.00"), 60, True, T0),
         (2, 1, "Old", None, "Hair", Decimal("500.00"), 45, False, T0)], SERVICES)
    staff = spark.createDataFrame([(7, 1, "Sam", None, None, None, None, True, T0)], STAFF)
    leaves = spark.createDataFrame([], STAFF_LEAVES)
    bookings = spark.createDataFrame([], BOOKINGS)
    coupons = spark.createDataFrame(
        [(1, "ONCE", "percent", Decimal("100.00"), Decimal("0.00"), 1, 0, None, True),
         (2, "TEN", "percent", Decimal("10.00"), Decimal("0.00"), None, 0, None, True)], COUPONS)
    return salons, services, staff, leaves, bookings, coupons


def _log(spark, bodies):
    rows = [(i + 1, T0 + dt.timedelta(minutes=i), "10.0.0.1", "POST", "/api/bookings", 99, b) for i, b in enumerate(bodies)]
    return R.request_log(spark.createDataFrame(rows, API_REQUESTS))


def _body(start, coupon=None, ids="[1]"):
    c = f', "coupon_code": "{coupon}"' if coupon else ""
    return f'{{"salon_id": 1, "staff_id": 7, "booking_date": "{DAY}", "start_time": "{start}", "service_ids": {ids}{c}}}'


def _decide(spark, bodies):
    reqs = R.booking_requests(_log(spark, bodies))
    out = I.admit_bookings(reqs, *_salon_tables(spark), checkpoint=False)
    return {r.seq: r for r in out.collect()}


def test_chained_overlaps_accept_first_and_third(spark):
    got = _decide(spark, [_body("10:00"), _body("10:30"), _body("11:00")])
    assert [got[i].reason for i in (1, 2, 3)] == [None, "overlap", None]


def test_coupon_cap_only_spent_by_accepted_requests(spark):
    # Request 1 takes 10:00; request 2 clashes with it while holding the one-use code, so it spends nothing;
    # request 3 gets the code; request 4 finds it used up.
    got = _decide(spark, [_body("10:00"), _body("10:30", "once"), _body("12:00", "ONCE"), _body("14:00", "ONCE")])
    assert [got[i].reason for i in (1, 2, 3, 4)] == [None, "overlap", None, "coupon"]
    assert got[3].discount == Decimal("1000.00") and got[3].total == Decimal("0.00")


def test_null_cap_is_always_used_up_and_inactive_service_rejected(spark):
    got = _decide(spark, [_body("10:00", "TEN"), _body("12:00", ids="[2, 2]"), '{"salon_id": 1', _body("23:30")])
    assert got[1].reason == "coupon"
    assert got[2].reason == "no_services"
    assert got[3].reason == "missing_fields"
    assert got[4].accepted and got[4].end_min == 1470


def test_a_code_with_just_enough_uses_is_used_up_for_later_requests(spark):
    # the last request names an unknown staff member, but its code is found to be used up first
    got = _decide(spark, [_body("10:00", "ONCE"), _body("12:00"), _body("14:00", "ONCE").replace('"staff_id": 7', '"staff_id": 8')])
    assert [got[i].reason for i in (1, 2, 3)] == [None, None, "coupon"]


def test_requests_without_staff_never_clash(spark):
    salons, services, staff, *others = _salon_tables(spark)
    bodies = [_body("10:00", code).replace('"staff_id": 7, ', "") for code in (None, "ONCE", "ONCE")]
    out = I.admit_bookings(R.booking_requests(_log(spark, bodies)), salons, services, staff.limit(0), *others)
    assert [(r.reason, r.staff_id) for r in out.orderBy("seq").collect()] == [(None, None), (None, None), ("coupon", None)]


def test_whole_log_equals_serial_model(spark, tables):
    reqs = R.booking_requests(R.request_log(tables.api_requests))
    out = I.admit_bookings(reqs, tables.salons, tables.services, tables.staff, tables.staff_leaves, tables.bookings, tables.coupons)
    model = serial_admission(sf_dir("sf0.01"))
    rows = out.collect()
    assert len(rows) == len(model)
    for r in rows:
        assert (r.accepted, r.reason, r.subtotal, r.discount, r.total) == model[r.seq], r.seq


def test_accepted_bookings_never_overlap(spark, tables):
    reqs = R.booking_requests(R.request_log(tables.api_requests))
    full = I.admit_bookings_full(reqs, tables.salons, tables.services, tables.staff, tables.staff_leaves, tables.bookings, tables.coupons)
    acc = full.filter("accepted AND staff_id IS NOT NULL").select("seq", "staff_id", "booking_date", "start_min", "end_min")
    a, b = acc.alias("a"), acc.alias("b")
    clash = a.join(b, (F.col("a.staff_id") == F.col("b.staff_id")) & (F.col("a.booking_date") == F.col("b.booking_date"))
                   & (F.col("a.seq") < F.col("b.seq")) & (F.col("a.start_min") < F.col("b.end_min")) & (F.col("a.end_min") > F.col("b.start_min")))
    assert clash.count() == 0
