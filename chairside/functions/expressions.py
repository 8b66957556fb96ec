"""Column expressions shared by the operators. All run inside the JVM."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, LongType, MapType, StringType

EARTH_RADIUS_KM = 6371.0

# Booking statuses, and the three meanings of revenue the reports use.
BOOKING_STATUSES = ("pending", "confirmed", "completed", "no_show", "cancelled")
REALISED_STATUSES = ("completed", "confirmed")
SALON_STATUSES = ("pending", "approved", "rejected")
USER_ROLES = ("customer", "owner", "admin")
STATUS_CHANGE_TARGETS = ("completed", "no_show", "cancelled", "confirmed")

DEFAULT_AS_OF = dt.date(2024, 12, 31)


def non_cancelled(status: str = "status") -> Column:
    """Counts towards commission and utilisation: everything but cancelled."""
    return F.col(status) != F.lit("cancelled")


def realised(status: str = "status") -> Column:
    """Counts towards daily and monthly revenue: completed or confirmed."""
    return F.col(status).isin(*REALISED_STATUSES)


def as_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2 - lat1)
    dlng = F.radians(lng2 - lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    a = F.least(a, F.lit(1.0))
    return F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def clock_to_minutes(text: Column) -> Column:
    """'HH:MM' as minutes from midnight, without wrapping ('24:30' is 1470)."""
    m = F.regexp_extract(text, r"^\s*(\d{1,2}):(\d{2})\s*$", 0)
    h = F.regexp_extract(text, r"^\s*(\d{1,2}):(\d{2})\s*$", 1)
    mi = F.regexp_extract(text, r"^\s*(\d{1,2}):(\d{2})\s*$", 2)
    return F.when(m != "", h.cast("int") * 60 + mi.cast("int"))


def minutes_to_clock(minutes: Column) -> Column:
    """Minutes from midnight as 'HH:MM', hours not wrapped, two digits at least."""
    return F.format_string("%02d:%02d", F.floor(minutes / 60).cast("int"), F.pmod(minutes, F.lit(60)))


def weekday_sun0(date: Column) -> Column:
    """Weekday with Sunday = 0, Saturday = 6."""
    return F.dayofweek(date) - 1


def half_up_int_ratio(num: Column, den: Column, scale: int = 0) -> Column:
    """round(num / den, scale) half-up for non-negative integers, computed exactly.

    Returns a double with ``scale`` decimals; integer arithmetic avoids the
    binary floating-point drift that makes 4.35 round down.
    """
    factor = 10 ** scale
    num_l = num.cast("long")
    den_l = den.cast("long")
    q = F.floor((num_l * (2 * factor) + den_l) / (den_l * 2))
    return F.when(den_l > 0, q.cast("double") / F.lit(float(factor)))


def slugify(name: Column, requested_at: Column) -> Column:
    """Lower-case, white-space runs to '-', keep only a-z, 0-9 and '-', then '-' and epoch ms."""
    s = F.lower(name)
    s = F.regexp_replace(s, r"(?U)\s+", "-")
    s = F.regexp_replace(s, r"[^a-z0-9-]", "")
    return F.concat(s, F.lit("-"), F.unix_millis(requested_at).cast("string"))


JSON_OBJECT = MapType(StringType(), StringType())


def json_object(text: Column) -> Column:
    """Top-level fields of a JSON object as text; NULL when it is not one.

    Scalars become their text, nested values their JSON text, JSON null a
    SQL NULL. A repeated key gives its first value. Names and texts in single
    quotes aren't JSON, nor is an object with other text after it.
    """
    # the parser stops after a first value; as the only item of a list, that value must be all there is
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(JSON_OBJECT), {"allowSingleQuotes": "false"})
    alone = F.filter(F.array(listed), lambda items: F.size(items) == 1)
    return F.get(F.get(alone, F.lit(0)), F.lit(0))


def _try_cast(c: Column, dtype: str) -> Column:
    return c.try_cast(dtype)


def json_long(field: Column) -> Column:
    """A JSON field as bigint; numbers written as text count."""
    return _try_cast(F.trim(field), "bigint")


def json_int(field: Column) -> Column:
    return _try_cast(F.trim(field), "int")


def json_decimal(field: Column, precision: int = 10, scale: int = 2) -> Column:
    return _try_cast(F.trim(field), f"decimal({precision},{scale})")


def json_double(field: Column) -> Column:
    return _try_cast(F.trim(field), "double")


def json_id_list(field: Column) -> Column:
    """A JSON list of ids as array<bigint>, junk entries dropped; NULL when not a list."""
    raw = F.from_json(field, ArrayType(StringType()))
    return F.array_compact(F.transform(raw, lambda x: F.trim(x).try_cast(LongType())))


def json_truthy(field: Column) -> Column:
    """JavaScript truthiness of a JSON scalar given as text (NULL is false)."""
    t = F.lower(F.trim(field))
    num = t.try_cast("double")
    return (
        F.when(field.isNull(), False)
        .when(t == "true", True)
        .when(t == "false", False)
        .when(num.isNotNull(), num != 0)
        .otherwise(field != "")
    )


def non_empty(field: Column) -> Column:
    return field.isNotNull() & (field != "")


def strict_date(text: Column) -> Column:
    """A 'yyyy-MM-dd' text as a date; anything else (or an impossible date) is NULL."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text.try_cast("date"))


def query_param(path: Column, key: str) -> Column:
    """First value of ``key`` in the path's query string, '' when absent."""
    return F.regexp_extract(path, r"[?&]" + key + r"=([^&]*)", 1)


def money(c: Column) -> Column:
    return c.cast(DecimalType(10, 2))
