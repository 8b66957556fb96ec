"""The stream jobs, stopped and started again, with repeated and late rows, against the whole-table jobs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chairside.operators import intake as I
from chairside.sources import requests as R
from chairside.sources.schemas import API_REQUESTS
from chairside.sources.tables import Tables
from chairside.streaming import admission as A
from chairside.streaming import quota as Q
from chairside.streaming import quota_stream as S
from conftest import sf_dir

T0 = dt.datetime(2024, 12, 1)


@pytest.fixture
def log(spark):
    return spark.read.schema(API_REQUESTS).parquet(f"{sf_dir('sf0.001')}/api_requests.parquet")


def _in_parts(log, folder, run, parts=3):
    """Add the log in seq order, some rows twice, and run the stream after each part."""
    cuts = log.agg(F.percentile_approx("seq", [k / parts for k in range(1, parts)])).first()[0]
    for low, high in zip([-1, *cuts], [*cuts, 1 << 60]):
        log.filter((F.col("seq") > low - 40) & (F.col("seq") <= high)).coalesce(1).write.mode("append").parquet(folder)
        run()


def test_quota_stream_equals_the_batch_job(spark, log, tmp_path):
    _in_parts(log, f"{tmp_path}/log", lambda: S.run_quota_stream(spark, f"{tmp_path}/log", f"{tmp_path}/work", limit=8, auth_limit=1))
    got = sorted(map(tuple, S.quota_stream_output(spark, f"{tmp_path}/work").collect()), key=str)
    want = Q.request_quota(Q.kept_in_stream(log), limit=8, auth_limit=1)
    assert got == sorted(map(tuple, want.collect()), key=str)
    assert {g[3] for g in got} == {None, "global", "auth"}


def test_a_slow_hit_changes_later_decisions_and_a_too_late_one_none(spark, tmp_path):
    # made-up hits: (seq, minute); seq 3 comes behind seq 4 and is still counted, seq 6 is over an hour late
    for k, part in enumerate([[(1, 100), (2, 102), (4, 104)], [(3, 101), (5, 163)], [(6, 102), (7, 103), (5, 163)], [(8, 400)]]):
        rows = [(seq, T0 + dt.timedelta(minutes=m), "10.0.0.9", "GET", "/api/salons", None, None) for seq, m in part]
        spark.createDataFrame(rows, API_REQUESTS).coalesce(1).write.parquet(f"{tmp_path}/log/part={k}")
        S.run_quota_stream(spark, f"{tmp_path}/log/part=*", f"{tmp_path}/work", limit=2)
        got = {r.seq: r.limiter for r in S.quota_stream_output(spark, f"{tmp_path}/work").collect()}
        assert got == [
            {1: None, 2: None, 4: "global"},
            {1: None, 2: "global", 3: None, 4: "global", 5: None},
            {1: None, 2: "global", 3: None, 4: "global", 5: None, 7: "global"},
            {1: None, 2: "global", 3: None, 4: "global", 5: None, 7: "global", 8: None},
        ][k]


def test_admission_stream_equals_the_batch_job(spark, log, tmp_path):
    t = Tables(spark, sf_dir("sf0.001"))
    tables = {n: t[n] for n in ("salons", "services", "staff", "staff_leaves", "bookings", "coupons")}
    _in_parts(log, f"{tmp_path}/log", lambda: A.run_admission_stream(spark, f"{tmp_path}/log", tables, f"{tmp_path}/work"))
    want = I.admit_bookings(R.booking_requests(R.request_log(log)), *tables.values())
    assert sorted(A.admission_output(spark, f"{tmp_path}/work").collect()) == sorted(want.collect())


def test_admission_reads_a_micro_batch_once_and_decides_repeated_rows_once(spark, tmp_path):
    t = Tables(spark, sf_dir("sf0.001"))
    tables = {n: t[n] for n in ("salons", "services", "staff", "staff_leaves", "bookings", "coupons")}
    # made-up requests: some without a date or a body, and seq 2 and 3 again in the second batch
    body = '{"salon_id": 1, "booking_date": "2024-12-20", "start_time": "%s", "service_ids": [1]}'
    bodies = [body % "10:00", body % "10:00", '{"salon_id": 1}', None, body % "12:00", body % "12:00"]
    rows = [(seq, T0, "10.0.0.9", "POST", "/api/bookings", 1, b) for seq, b in enumerate(bodies, 1)]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for rows in batches:
            read.add(len(rows))
            yield rows

    for k, part in enumerate([rows[:3], rows[1:]]):
        batch = spark.createDataFrame(part, API_REQUESTS).mapInPandas(counted, API_REQUESTS)
        A.admission_batch(spark, batch, k, tables, str(tmp_path))
    assert read.value == 3 + 5
    want = I.admit_bookings(R.booking_requests(R.request_log(spark.createDataFrame(rows, API_REQUESTS))), *tables.values())
    assert sorted(A.admission_output(spark, str(tmp_path)).collect(), key=str) == sorted(want.collect(), key=str)
