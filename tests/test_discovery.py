"""Distance join against brute force, text search literalness, and hours edge cases."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from chairside.functions.expressions import haversine_km
from chairside.operators import discovery as D
from chairside.sources import requests as R
from chairside.sources.schemas import SALON_HOURS, SALONS
from oracle import exchanged, rows_of_spark

T0 = dt.datetime(2024, 1, 1)
POINTS = StructType([StructField("seq", LongType()), StructField("lat", DoubleType()), StructField("lng", DoubleType()),
                     StructField("radius_km", DoubleType())])


def salons_near_brute_force(points: DataFrame, salons: DataFrame) -> DataFrame:
    """The same answer by comparing every point with every salon."""
    s = salons.filter("status = 'approved'").select(F.col("id").alias("salon_id"), F.col("lat").cast("double").alias("s_lat"), F.col("lng").cast("double").alias("s_lng"))
    pairs = points.crossJoin(s).select(
        "seq", "salon_id", haversine_km(F.col("lat"), F.col("lng"), F.col("s_lat"), F.col("s_lng")).alias("distance_km"), "radius_km"
    ).filter(F.col("distance_km") <= F.col("radius_km"))
    w = Window.partitionBy("seq").orderBy(F.col("distance_km").asc(), F.col("salon_id").asc())
    return pairs.select("seq", "salon_id", "distance_km", F.row_number().over(w).alias("rank"))


def _salons(spark):
    rows = [
        (1, None, "Coastal 100% Cuts", "a", None, None, "Port", Decimal("10.5"), Decimal("20.25"), "Hair", None, None, None, "approved", None, None, None, T0),
        (2, None, "Hill Spa", "b", None, None, None, Decimal("41.3"), Decimal("-8.6"), None, None, None, None, "approved", None, None, None, T0),
        (3, None, "Null Island", "c", None, None, "X", Decimal("0"), Decimal("0"), "Nails", None, None, None, "approved", None, None, None, T0),
        (4, None, "Pending Place", "d", None, None, "Port", Decimal("10.8"), Decimal("20.4"), "Hair", None, None, None, "pending", None, None, None, T0),
        (5, None, "Dateline", "e", None, None, "Fiji", Decimal("-17.7"), Decimal("179.99"), "Spa", None, None, None, "approved", None, None, None, T0),
    ]
    return spark.createDataFrame(rows, SALONS)


def test_grid_join_equals_brute_force(spark):
    pts = spark.createDataFrame(
        [(1, 10.45, 20.2, 50.0), (2, 0.0, 0.0, 1.0), (3, -17.7, -179.99, 10.0), (4, 15.0, 35.0, 20000.0), (5, 90.0, 0.0, 0.5), (6, 10.5, 20.25, 0.0)],
        POINTS,
    )
    salons = _salons(spark)
    assert rows_of_spark(D.salons_near(pts, salons)) == rows_of_spark(salons_near_brute_force(pts, salons))


def test_pairs_of_points_and_salons_stay_in_their_task(spark, capsys):
    pts = spark.createDataFrame([(1, 10.45, 20.2, 50.0)], POINTS)
    assert not any("distance_km" in columns for columns in exchanged(D.salons_near(pts, _salons(spark)), capsys))


def test_many_equal_points_each_get_their_salons(spark):
    pts = spark.range(2500).selectExpr("id as seq", "10.45D as lat", "20.2D as lng", "if(id % 2 = 0, 50D, 20000D) as radius_km")
    salons = _salons(spark)
    assert rows_of_spark(D.salons_near(pts, salons)) == rows_of_spark(salons_near_brute_force(pts, salons))


def test_found_salons_stay_in_their_task(spark, capsys):
    path = "/api/salons?search=&category=&sort=nearest"
    searches = R.salon_searches(R.request_log(spark.createDataFrame(
        [(1, T0, "a", "GET", path, None, None), (2, T0, "a", "GET", f"{path}&lat=10.5&lng=20.2", None, None)],
        "seq long, requested_at timestamp, client string, method string, path string, actor_id long, body string",
    )))
    reviews = spark.createDataFrame([(1, 1, 5)], "id long, salon_id long, rating int")
    found = D.salon_search_log(searches, _salons(spark), reviews)
    assert {r.seq: r.salon_ids for r in found.collect()} == {1: [1, 5, 2, 3], 2: [1]}
    assert not any({"query", "salon_id"} <= columns or {"seq", "salon_id"} <= columns for columns in exchanged(found, capsys))


def test_text_search_is_literal_and_ignores_case(spark):
    s = _salons(spark)
    assert {r.salon_id for r in D.salon_text_search(s, "100%").collect()} == {1}
    assert {r.salon_id for r in D.salon_text_search(s, "PORT").collect()} == {1}
    assert {r.salon_id for r in D.salon_text_search(s, "").collect()} == {1, 2, 3, 5}


def test_missing_weekday_is_closed(spark):
    hours = spark.createDataFrame([(1, 1, 2, 540, 1200, None), (2, 1, 2, 600, 700, False)], SALON_HOURS)
    got = {(r.salon_id, r.day_of_week): r for r in D.weekly_hours(_salons(spark), hours, as_of=dt.date(2024, 12, 31)).collect()}
    assert got[(1, 2)].open_min == 540 and got[(1, 2)].is_closed is None and got[(1, 2)].open_today
    assert got[(1, 3)].is_closed and not got[(1, 3)].open_today
    assert len(got) == 35
