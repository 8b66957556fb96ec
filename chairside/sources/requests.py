"""The raw API request log as typed, deduplicated, classified rows.

Each request keeps its arrival ``seq``. A row delivered twice has the same
``seq`` and identical content, so one copy per ``seq`` is kept. The route is
the method plus the path with every all-digit segment replaced by ``{id}``;
the body is parsed once into a string map, so numbers written as text count
as numbers and an invalid body reads as an empty object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, MapType, StringType

from chairside.functions.expressions import (
    clock_to_minutes,
    json_id_list,
    json_long,
    json_object,
    query_param,
    strict_date,
)

# Routes of the API that carry data work, as produced by ``route``.
BOOKING_CREATE = "POST /api/bookings"
SLOT_SEARCH = "GET /api/salons/{id}/slots"
SALON_SEARCH = "GET /api/salons"
SALON_PROFILE = "GET /api/salons/{id}"
REVIEW_CREATE = "POST /api/bookings/{id}/review"
STATUS_CHANGE = "PATCH /api/bookings/{id}/status"
MODERATION = "PATCH /api/admin/salons/{id}/status"
COMMISSION_CHANGE = "PUT /api/admin/salons/{id}/commission"
HOURS_CHANGE = "PATCH /api/owner/salon/hours"
REGISTER = "POST /api/auth/register"
SALON_CREATE = "POST /api/salons"
SALON_PATCH = "PATCH /api/salons/{id}"
SERVICE_CREATE = "POST /api/owner/services"
SERVICE_UPDATE = "PUT /api/owner/services/{id}"
SERVICE_DELETE = "DELETE /api/owner/services/{id}"
STAFF_CREATE = "POST /api/owner/staff"
STAFF_UPDATE = "PUT /api/owner/staff/{id}"
STAFF_DELETE = "DELETE /api/owner/staff/{id}"
LEAVE_CREATE = "POST /api/owner/staff/{id}/leaves"
LEAVE_DELETE = "DELETE /api/owner/staff/{id}/leaves/{id}"
PHOTO_CHANGE = "PATCH /api/owner/salon/photos"
PLAN_UPDATE = "PUT /api/admin/plans/{id}"

_ID_SEGMENT = r"/([0-9]+)(?=/|$)"


def _bare_path(path: Column) -> Column:
    return F.split_part(path, F.lit("?"), F.lit(1))


def request_log(raw: DataFrame) -> DataFrame:
    """One row per distinct ``seq`` with route, path ids, body map and body validity.

    Repeated deliveries are equal in every column. Naming method and path among
    the keys changes no row, but lets filters on them reach the scan.
    """
    d = raw.dropDuplicates(["seq", "method", "path"])
    bare = _bare_path(F.col("path"))
    ids = F.transform(F.regexp_extract_all(bare, F.lit(_ID_SEGMENT), F.lit(1)), lambda x: x.try_cast(LongType()))
    parsed = json_object(F.col("body"))
    return d.select(
        "seq",
        "requested_at",
        "client",
        "method",
        "path",
        "actor_id",
        "body",
        F.concat(F.col("method"), F.lit(" "), F.regexp_replace(bare, _ID_SEGMENT, "/{id}")).alias("route"),
        ids.alias("path_ids"),
        F.try_element_at(ids, F.lit(1)).alias("target_id"),
        (parsed.isNotNull() | (F.col("body").isNull() & F.col("method").isin("GET", "DELETE"))).alias("body_valid"),
        F.coalesce(parsed, F.create_map().cast(MapType(StringType(), StringType()))).alias("fields"),
    )


def ingest_api_requests(raw: DataFrame) -> DataFrame:
    """Typed, deduplicated, classified requests: seq, time, client, actor, route, target id, body validity."""
    return request_log(raw).select(
        "seq", "requested_at", "client", "actor_id", "route", "target_id", "body_valid"
    )


def invalid_bodies(log: DataFrame) -> DataFrame:
    """Quarantine: requests whose body is not a JSON object, with the raw text."""
    return log.filter(~F.col("body_valid")).select("seq", "route", "body")


def write_request_log(log: DataFrame, path: str, quarantine_path: str) -> None:
    """Write typed requests partitioned by route (busy routes over several tasks), and the invalid bodies beside them."""
    (
        log.drop("fields", "path_ids")
        .hint("rebalance", "route")
        .write.mode("overwrite")
        .partitionBy("route")
        .parquet(path)
    )
    invalid_bodies(log).write.mode("overwrite").parquet(quarantine_path)


def for_route(log: DataFrame, route: str) -> DataFrame:
    method, path = route.split(" ", 1)
    return log.filter((F.col("method") == method) & F.col("path").startswith(path.split("{")[0]) & (F.col("route") == route))


def field(name: str) -> Column:
    """A body field as text (NULL when absent or JSON null)."""
    return F.try_element_at(F.col("fields"), F.lit(name))


def has_field(name: str) -> Column:
    return F.map_contains_key(F.col("fields"), F.lit(name))


def path_id(n: int) -> Column:
    """The n-th all-digit path segment (1-based)."""
    return F.try_element_at(F.col("path_ids"), F.lit(n))


def booking_requests(log: DataFrame) -> DataFrame:
    """POST /api/bookings bodies as typed columns; the signed-in user is the customer."""
    raw_ids = F.from_json(field("service_ids"), ArrayType(StringType()))
    return for_route(log, BOOKING_CREATE).select(
        "seq",
        "requested_at",
        "client",
        F.col("actor_id").alias("customer_id"),
        json_long(field("salon_id")).alias("salon_id"),
        json_long(field("staff_id")).alias("staff_id"),
        strict_date(F.trim(field("booking_date"))).alias("booking_date"),
        field("start_time").alias("start_time"),
        clock_to_minutes(field("start_time")).alias("start_min"),
        F.coalesce(F.array_size(raw_ids), F.lit(0)).alias("listed_services"),
        F.array_distinct(json_id_list(field("service_ids"))).alias("service_ids"),
        field("coupon_code").alias("coupon_code"),
        field("notes").alias("notes"),
        field("payment_method").alias("payment_method"),
    )


def slot_requests(log: DataFrame) -> DataFrame:
    """GET /api/salons/{id}/slots query strings: date, listed service ids, optional staff."""
    ids = F.split(query_param(F.col("path"), "service_ids"), ",")
    return for_route(log, SLOT_SEARCH).select(
        "seq",
        F.col("target_id").alias("salon_id"),
        strict_date(query_param(F.col("path"), "date")).alias("date"),
        F.array_distinct(F.array_compact(F.transform(ids, lambda x: F.trim(x).try_cast(LongType())))).alias("service_ids"),
        query_param(F.col("path"), "staff_id").try_cast(LongType()).alias("staff_id"),
    )


def salon_searches(log: DataFrame, default_radius_km: float = 50.0) -> DataFrame:
    """GET /api/salons requests with their decoded search, category, sort and location, and the whole query string."""
    def given(key):
        raw = query_param(F.col("path"), key)
        return F.coalesce(F.try_url_decode(raw), raw)

    return for_route(log, SALON_SEARCH).select(
        "seq", F.regexp_extract("path", r"\?(.*)", 1).alias("query"),
        *[given(key).alias(key) for key in ("search", "category", "sort")],
        *[given(key).try_cast("double").alias(key) for key in ("lat", "lng")],
        F.coalesce(given("radius_km").try_cast("double"), F.lit(default_radius_km)).alias("radius_km"),
    )


def search_points(log: DataFrame, default_radius_km: float = 50.0) -> DataFrame:
    """GET /api/salons requests that carry a numeric location, with their radius."""
    p = F.col("path")
    return (
        for_route(log, SALON_SEARCH)
        .select(
            "seq",
            query_param(p, "lat").try_cast("double").alias("lat"),
            query_param(p, "lng").try_cast("double").alias("lng"),
            F.coalesce(query_param(p, "radius_km").try_cast("double"), F.lit(default_radius_km)).alias("radius_km"),
        )
        .filter(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    )
