"""Declared schemas of the operational tables and the raw request log.

Money is decimal(10,2), percentages decimal(5,2), coordinates decimal(10,7);
times of day are integer minutes from midnight and may pass 1440; weekday 0
is Sunday; timestamps are UTC.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(10, 2)
RATE = DecimalType(5, 2)
COORD = DecimalType(10, 7)


def _schema(*cols: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


USERS = _schema(
    ("id", LongType()), ("name", StringType()), ("email", StringType()), ("role", StringType()),
    ("phone", StringType()), ("created_at", TimestampType()),
)

SALONS = _schema(
    ("id", LongType()), ("owner_id", LongType()), ("name", StringType()), ("slug", StringType()),
    ("description", StringType()), ("address", StringType()), ("city", StringType()),
    ("lat", COORD), ("lng", COORD), ("category", StringType()), ("phone", StringType()),
    ("email", StringType()), ("website", StringType()), ("status", StringType()),
    ("commission_rate", RATE), ("subscription_plan", StringType()),
    ("rejection_reason", StringType()), ("created_at", TimestampType()),
)

SALON_HOURS = _schema(
    ("id", LongType()), ("salon_id", LongType()), ("day_of_week", IntegerType()),
    ("open_min", IntegerType()), ("close_min", IntegerType()), ("is_closed", BooleanType()),
)

SERVICES = _schema(
    ("id", LongType()), ("salon_id", LongType()), ("name", StringType()), ("description", StringType()),
    ("category", StringType()), ("price", MONEY), ("duration_min", IntegerType()),
    ("is_active", BooleanType()), ("created_at", TimestampType()),
)

STAFF = _schema(
    ("id", LongType()), ("salon_id", LongType()), ("name", StringType()), ("phone", StringType()),
    ("email", StringType()), ("bio", StringType()), ("avatar_url", StringType()),
    ("is_active", BooleanType()), ("created_at", TimestampType()),
)

STAFF_LEAVES = _schema(
    ("id", LongType()), ("staff_id", LongType()), ("leave_date", DateType()),
    ("reason", StringType()), ("created_at", TimestampType()),
)

BOOKINGS = _schema(
    ("id", LongType()), ("customer_id", LongType()), ("salon_id", LongType()), ("staff_id", LongType()),
    ("booking_date", DateType()), ("start_min", IntegerType()), ("end_min", IntegerType()),
    ("status", StringType()), ("notes", StringType()), ("total_price_snapshot", MONEY),
    ("coupon_code", StringType()), ("discount_amount", MONEY), ("payment_status", StringType()),
    ("payment_ref", StringType()), ("payment_method", StringType()), ("created_at", TimestampType()),
)

BOOKING_SERVICES = _schema(
    ("id", LongType()), ("booking_id", LongType()), ("service_id", LongType()),
    ("service_name_snapshot", StringType()), ("price_snapshot", MONEY), ("duration_snapshot", IntegerType()),
)

REVIEWS = _schema(
    ("id", LongType()), ("booking_id", LongType()), ("customer_id", LongType()), ("salon_id", LongType()),
    ("rating", IntegerType()), ("comment", StringType()), ("created_at", TimestampType()),
)

COUPONS = _schema(
    ("id", LongType()), ("code", StringType()), ("discount_type", StringType()),
    ("discount_value", MONEY), ("min_booking_amount", MONEY), ("max_uses", IntegerType()),
    ("uses_count", IntegerType()), ("expires_at", TimestampType()), ("is_active", BooleanType()),
)

AUDIT_LOGS = _schema(
    ("id", LongType()), ("actor_id", LongType()), ("actor_name", StringType()), ("action", StringType()),
    ("entity_type", StringType()), ("entity_id", LongType()), ("metadata_json", StringType()),
    ("ip_address", StringType()), ("created_at", TimestampType()),
)

API_REQUESTS = _schema(
    ("seq", LongType()), ("requested_at", TimestampType()), ("client", StringType()),
    ("method", StringType()), ("path", StringType()), ("actor_id", LongType()), ("body", StringType()),
)

# Tables of the operational schema that the snapshots do not carry; jobs that
# need them take them as DataFrames built by the caller.
SALON_PHOTOS = _schema(
    ("id", LongType()), ("salon_id", LongType()), ("url", StringType()), ("caption", StringType()),
    ("is_primary", BooleanType()), ("display_order", IntegerType()),
)

STAFF_SERVICES = _schema(("staff_id", LongType()), ("service_id", LongType()))

SUBSCRIPTION_PLANS = _schema(
    ("id", LongType()), ("name", StringType()), ("price", MONEY), ("max_staff", IntegerType()),
    ("max_services", IntegerType()), ("features_json", ArrayType(StringType())), ("is_active", BooleanType()),
)

TABLE_SCHEMAS = {
    "users": USERS,
    "salons": SALONS,
    "salon_hours": SALON_HOURS,
    "services": SERVICES,
    "staff": STAFF,
    "staff_leaves": STAFF_LEAVES,
    "bookings": BOOKINGS,
    "booking_services": BOOKING_SERVICES,
    "reviews": REVIEWS,
    "coupons": COUPONS,
    "audit_logs": AUDIT_LOGS,
    "api_requests": API_REQUESTS,
    "salon_photos": SALON_PHOTOS,
    "staff_services": STAFF_SERVICES,
    "subscription_plans": SUBSCRIPTION_PLANS,
}

# The eleven operational tables that a snapshot load must deliver.
OPERATIONAL_TABLES = (
    "users", "salons", "salon_hours", "services", "staff", "staff_leaves",
    "bookings", "booking_services", "reviews", "coupons", "audit_logs",
)
