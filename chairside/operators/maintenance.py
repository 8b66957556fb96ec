"""Bulk table maintenance driven by the request log.

Each job takes the current tables and the parsed request log and returns
the accepted changes, the next state of the table, and the rejects. Plain
Parquet has no UPDATE or MERGE, so "next state" is a new DataFrame built
with anti-joins, unions and per-key latest values; ``reload_tables`` writes
it to a new location. When several requests change one key, ``seq`` decides:
per-column patches take, for each column separately, the value of the
highest-seq request that set it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from chairside.functions.expressions import (
    BOOKING_STATUSES,
    SALON_STATUSES,
    STATUS_CHANGE_TARGETS,
    USER_ROLES,
    clock_to_minutes,
    json_decimal,
    json_id_list,
    json_int,
    json_truthy,
    non_empty,
    slugify,
    strict_date,
)
from chairside.functions.ranking import seq_block, two_level_row_number
from chairside.operators.discovery import one_hours_row, owner_salon
from chairside.sources import requests as R
from chairside.sources.requests import field, for_route, has_field, path_id


def roles(users: DataFrame) -> DataFrame:
    return users.select(F.col("id").alias("actor_id"), F.col("role").alias("actor_role"))


def _owner_salon_of_actor(salons: DataFrame) -> DataFrame:
    return owner_salon(salons).select(F.col("owner_id").alias("actor_id"), F.col("salon_id").alias("actor_salon"))


def latest_value(value: Column, name: str) -> Column:
    """Value of the highest-seq row where ``value`` is not NULL (as an aggregate)."""
    return F.max(F.when(value.isNotNull(), F.struct(F.col("seq").alias("s"), value.alias("v")))).getField("v").alias(name)


def new_ids(rows: DataFrame, table: DataFrame, name: str = "id", order: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Ids after the table's largest id, in the given order (exact ranks, no single-task sort)."""
    top = table.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    ranked = two_level_row_number(rows, [], seq_block(F.col(order[0])), False, [F.col(c).asc() for c in order], "_n")
    return ranked.crossJoin(F.broadcast(top)).withColumn(name, (F.col("_top") + F.col("_n")).cast("long")).drop("_top", "_n")


def new_rows(rows: DataFrame, table: DataFrame, order: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Rows to append to ``table``: new ids, and NULL in the columns that ``rows`` lacks."""
    numbered = new_ids(rows, table, order=order)
    return numbered.select(*[
        (F.col(f.name) if f.name in numbered.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in table.schema
    ])


def rejects(log: DataFrame, route: str, valid: DataFrame, reason: Column) -> DataFrame:
    """Requests of a route that aren't among the valid ones, with the reason."""
    return for_route(log, route).join(valid.select("seq"), "seq", "left_anti").select("seq", reason.alias("reason"))


# --- accounts and salons -------------------------------------------------------------------


def register_users(log: DataFrame, users: DataFrame) -> DataFrame:
    """Sign-ups in seq order: name and email required, email unused so far (exact match)."""
    r = for_route(log, R.REGISTER).select(
        "seq", "requested_at", field("name").alias("name"), field("email").alias("email"), field("role").alias("_role")
    )
    valid = r.filter(non_empty(F.col("name")) & non_empty(F.col("email")))
    fresh = valid.join(users.select("email").distinct(), "email", "left_anti")
    first = fresh.groupBy("email").agg(F.min("seq").alias("seq"))
    return fresh.join(first, ["email", "seq"]).select(
        "seq", "name", "email",
        F.when(F.col("_role") == "owner", F.lit("owner")).otherwise(F.lit("customer")).alias("role"),
        "requested_at",
    )


def register_user_rejects(log: DataFrame, users: DataFrame) -> DataFrame:
    named = non_empty(field("name")) & non_empty(field("email"))
    return rejects(log, R.REGISTER, register_users(log, users), F.when(named, F.lit("email_taken")).otherwise(F.lit("missing_fields")))


def register_salons(log: DataFrame, users: DataFrame) -> DataFrame:
    """New pending salons from owners, with derived slug and defaults."""
    r = for_route(log, R.SALON_CREATE).join(roles(users), "actor_id", "left")
    ok = r.filter((F.col("actor_role") == "owner") & non_empty(field("name")))
    cat = field("category")
    return ok.select(
        "seq",
        F.col("actor_id").alias("owner_id"),
        field("name").alias("name"),
        slugify(field("name"), F.col("requested_at")).alias("slug"),
        field("city").alias("city"),
        F.when(non_empty(cat), cat).otherwise(F.lit("Hair")).alias("category"),
        F.lit("pending").alias("status"),
        F.coalesce(json_decimal(field("lat"), 10, 7), F.lit(0).cast("decimal(10,7)")).alias("lat"),
        F.coalesce(json_decimal(field("lng"), 10, 7), F.lit(0).cast("decimal(10,7)")).alias("lng"),
        field("address").alias("address"),
        field("phone").alias("phone"),
        field("description").alias("description"),
        "requested_at",
    )


def default_hours(salons: DataFrame) -> DataFrame:
    """Seven rows per row of ``salons``: Mon-Fri 09:00-20:00, Sat 10:00-19:00, Sun closed (stored as 10:00-17:00)."""
    d = salons.select("*", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("day_of_week"))
    sunday, saturday = F.col("day_of_week") == 0, F.col("day_of_week") == 6
    return d.select(
        "*",
        F.when(sunday | saturday, F.lit(600)).otherwise(F.lit(540)).alias("open_min"),
        F.when(sunday, F.lit(1020)).when(saturday, F.lit(1140)).otherwise(F.lit(1200)).alias("close_min"),
        sunday.alias("is_closed"),
    )


def new_salons(accepted: DataFrame, salons: DataFrame) -> DataFrame:
    """Rows to append to ``salons`` for accepted registrations."""
    return new_rows(accepted.withColumns({
        "commission_rate": F.lit(10), "subscription_plan": F.lit("basic"), "created_at": F.col("requested_at"),
    }), salons)


def new_salon_hours(accepted: DataFrame, salons: DataFrame, salon_hours: DataFrame) -> DataFrame:
    """Default hours to append for accepted registrations, under the ids that ``new_salons`` gives them."""
    return new_rows(default_hours(new_ids(accepted, salons, "salon_id")), salon_hours, ("salon_id", "day_of_week"))


def _owner_scoped(log: DataFrame, route: str, salons: DataFrame) -> DataFrame:
    """Requests of a route with the actor's own (lowest-id) salon, NULL when they own none."""
    return for_route(log, route).join(_owner_salon_of_actor(salons), "actor_id", "left")


def complete_service() -> Column:
    """Whether a request names a new service with a price and a duration other than zero."""
    return (
        non_empty(field("name")) & F.coalesce(json_decimal(field("price")) != 0, F.lit(False))
        & F.coalesce(json_int(field("duration_min")) != 0, F.lit(False))
    )


def add_services(log: DataFrame, salons: DataFrame) -> DataFrame:
    """New services in owners' salons: name, non-zero price and duration required; Hair and active by default."""
    r = _owner_scoped(log, R.SERVICE_CREATE, salons)
    ok = r.filter(F.col("actor_salon").isNotNull() & complete_service())
    cat = field("category")
    return ok.select(
        "seq", F.col("actor_salon").alias("salon_id"), field("name").alias("name"),
        F.when(non_empty(cat), cat).otherwise(F.lit("Hair")).alias("category"),
        json_decimal(field("price")).alias("price"), json_int(field("duration_min")).alias("duration_min"),
        (~F.coalesce(F.lower(F.trim(field("is_active"))) == "false", F.lit(False))).alias("is_active"),
        field("description").alias("description"), "requested_at", "actor_id",
    )


def add_staff(log: DataFrame, salons: DataFrame, services: DataFrame) -> DataFrame:
    """New staff in owners' salons with the listed skills that name existing services."""
    r = _owner_scoped(log, R.STAFF_CREATE, salons).filter(F.col("actor_salon").isNotNull() & non_empty(field("name")))
    base = r.select("seq", F.col("actor_salon").alias("salon_id"), field("name").alias("name"),
                    F.coalesce(json_id_list(field("service_ids")), F.array().cast("array<bigint>")).alias("_ids"),
                    "requested_at", "actor_id")
    known = services.select(F.col("id").alias("sid"))
    skills = (
        base.select("seq", F.explode("_ids").alias("sid"))
        .join(known, "sid", "left_semi")
        .groupBy("seq")
        .agg(F.sort_array(F.collect_set("sid")).alias("skills"))
    )
    return base.join(skills, "seq", "left").select(
        "seq", "salon_id", "name", F.coalesce("skills", F.array().cast("array<bigint>")).alias("skills"), "requested_at", "actor_id"
    )


def add_leaves(log: DataFrame, salons: DataFrame, staff: DataFrame) -> DataFrame:
    """Leave days requested by owners for their own salon's staff; repeats kept."""
    r = _owner_scoped(log, R.LEAVE_CREATE, salons)
    st = staff.select(F.col("id").alias("staff_id"), F.col("salon_id").alias("_staff_salon"))
    d = strict_date(F.trim(field("leave_date")))
    return (
        r.select("seq", "actor_salon", F.col("target_id").alias("staff_id"), d.alias("leave_date"), field("reason").alias("reason"))
        .join(st, "staff_id")
        .filter(F.col("leave_date").isNotNull() & (F.col("_staff_salon") == F.col("actor_salon")))
        .select("seq", "staff_id", "leave_date", "reason")
    )


def insert_missing(log: DataFrame, staff_leaves: DataFrame) -> DataFrame:
    """Leave keys (staff, date) asked for in the log but not stored; the first request gives the reason.

    Idempotent: appending the output and running again yields no rows.
    """
    r = for_route(log, R.LEAVE_CREATE).select(
        "seq", F.col("target_id").alias("staff_id"), strict_date(F.trim(field("leave_date"))).alias("leave_date"),
        field("reason").alias("reason"),
    ).filter(F.col("staff_id").isNotNull() & F.col("leave_date").isNotNull())
    missing = r.join(staff_leaves.select("staff_id", "leave_date"), ["staff_id", "leave_date"], "left_anti")
    return missing.groupBy("staff_id", "leave_date").agg(F.min_by("reason", "seq").alias("reason"))


# --- patches ----------------------------------------------------------------------------------

SERVICE_PATCH_COLUMNS = ("name", "description", "category", "price", "duration_min", "is_active")
SALON_PATCH_COLUMNS = ("name", "description", "address", "city", "lat", "lng", "category", "phone", "email", "website")


def _service_patch_values() -> dict[str, Column]:
    return {
        "name": field("name"),
        "description": field("description"),
        "category": field("category"),
        "price": json_decimal(field("price")),
        "duration_min": json_int(field("duration_min")),
        "is_active": F.when(has_field("is_active"), json_truthy(field("is_active"))),
    }


def valid_service_patches(log: DataFrame, services: DataFrame, salons: DataFrame) -> DataFrame:
    r = _owner_scoped(log, R.SERVICE_UPDATE, salons)
    svc = services.select(F.col("id").alias("target_id"), F.col("salon_id").alias("_svc_salon"))
    vals = _service_patch_values()
    return r.join(svc, "target_id").filter(F.col("_svc_salon") == F.col("actor_salon")).select(
        "seq", "requested_at", "actor_id", F.col("target_id").alias("service_id"), "fields",
        *[v.alias(f"new_{k}") for k, v in vals.items()],
    )


def patch_services(changes: DataFrame, services: DataFrame) -> DataFrame:
    """Final values of every service with a valid update; each column takes its latest non-NULL value."""
    latest = changes.groupBy("service_id").agg(*[latest_value(F.col(f"new_{c}"), f"set_{c}") for c in SERVICE_PATCH_COLUMNS])
    cur = services.select(F.col("id").alias("service_id"), *SERVICE_PATCH_COLUMNS)
    return latest.join(cur, "service_id").select(
        "service_id", *[F.coalesce(F.col(f"set_{c}"), F.col(c)).alias(c) for c in SERVICE_PATCH_COLUMNS]
    )


def next_services(changes: DataFrame, services: DataFrame) -> DataFrame:
    p = patch_services(changes, services)
    kept = services.join(p.select(F.col("service_id").alias("id")), "id", "left_anti")
    changed = p.withColumnRenamed("service_id", "id").join(services.select("id", "salon_id", "created_at"), "id")
    return kept.unionByName(changed.select(*services.columns))


def salon_patch_values() -> dict[str, Column]:
    return {
        **{c: field(c) for c in ("name", "description", "address", "city", "category", "phone", "email", "website")},
        "lat": json_decimal(field("lat"), 10, 7),
        "lng": json_decimal(field("lng"), 10, 7),
    }


def valid_salon_patches(log: DataFrame, salons: DataFrame, users: DataFrame) -> DataFrame:
    r = for_route(log, R.SALON_PATCH).join(roles(users), "actor_id", "left")
    s = salons.select(F.col("id").alias("target_id"), F.col("owner_id").alias("_owner"))
    vals = salon_patch_values()
    allowed = (F.col("actor_role") == "admin") | ((F.col("actor_role") == "owner") & (F.col("_owner") == F.col("actor_id")))
    return r.join(s, "target_id").filter(allowed).select(
        "seq", "requested_at", "actor_id", F.col("target_id").alias("salon_id"), "fields",
        *[v.alias(f"new_{k}") for k, v in vals.items()],
    )


def next_salons_after_patches(changes: DataFrame, salons: DataFrame) -> DataFrame:
    """The whole salons table with every valid patch applied column by column."""
    latest = changes.groupBy("salon_id").agg(*[latest_value(F.col(f"new_{c}"), f"set_{c}") for c in SALON_PATCH_COLUMNS])
    j = salons.join(latest, salons.id == latest.salon_id, "left")
    return j.select(*[F.coalesce(F.col(f"set_{c}"), salons[c]).alias(c) if c in SALON_PATCH_COLUMNS else salons[c] for c in salons.columns])


def patch_salons(changes: DataFrame, next_salons: DataFrame) -> DataFrame:
    """Salons with a valid patch, from the next table."""
    touched = changes.select(F.col("salon_id").alias("id")).distinct()
    return next_salons.join(touched, "id", "left_semi").select(F.col("id").alias("salon_id"), "name", "city", "phone", "category")


STAFF_PATCH_COLUMNS = ("name", "phone", "email", "bio", "avatar_url", "is_active")


def valid_staff_patches(log: DataFrame, staff: DataFrame, salons: DataFrame) -> DataFrame:
    """Owners' updates to their own salon's staff; ``skills`` is NULL when the request names no skill list."""
    st = staff.select(F.col("id").alias("target_id"), F.col("salon_id").alias("_staff_salon"))
    values = {c: field(c) for c in STAFF_PATCH_COLUMNS} | {"is_active": F.when(has_field("is_active"), json_truthy(field("is_active")))}
    listed = F.coalesce(json_id_list(field("service_ids")), F.array().cast("array<bigint>"))
    return _owner_scoped(log, R.STAFF_UPDATE, salons).join(st, "target_id").filter(F.col("_staff_salon") == F.col("actor_salon")).select(
        "seq", F.col("target_id").alias("staff_id"), *[v.alias(f"new_{c}") for c, v in values.items()],
        F.when(has_field("service_ids"), listed).alias("skills"),
    )


def next_staff(patches: DataFrame, staff: DataFrame) -> DataFrame:
    """The whole staff table; each column takes its latest non-NULL value."""
    latest = patches.groupBy(F.col("staff_id").alias("id")).agg(*[latest_value(F.col(f"new_{c}"), f"set_{c}") for c in STAFF_PATCH_COLUMNS])
    return staff.join(latest, "id", "left").select(*[
        F.coalesce(f"set_{c}", c).alias(c) if c in STAFF_PATCH_COLUMNS else F.col(c) for c in staff.columns
    ])


def next_staff_skills(patches: DataFrame, skills: DataFrame, services: DataFrame) -> DataFrame:
    """The whole skill table; the latest list given for a staff member replaces theirs, without unknown services."""
    latest = patches.filter(F.col("skills").isNotNull()).groupBy("staff_id").agg(F.max_by("skills", "seq").alias("skills"))
    listed = latest.select("staff_id", F.explode(F.array_distinct("skills")).alias("service_id"))
    known = listed.join(services.select(F.col("id").alias("service_id")), "service_id", "left_semi")
    return skills.join(latest, "staff_id", "left_anti").select("staff_id", "service_id").unionByName(known)


def patch_staff(patches: DataFrame, staff: DataFrame, skills: DataFrame) -> DataFrame:
    """Staff members with a valid update, from the next tables."""
    touched = patches.select("staff_id").distinct()
    held = skills.join(touched, "staff_id", "left_semi").groupBy("staff_id").agg(F.sort_array(F.collect_set("service_id")).alias("skills"))
    rows = staff.select(F.col("id").alias("staff_id"), *STAFF_PATCH_COLUMNS).join(touched, "staff_id", "left_semi")
    return rows.join(held, "staff_id", "left").withColumn("skills", F.coalesce("skills", F.array().cast("array<bigint>")))


# --- deletes ------------------------------------------------------------------------------------


def soft_delete_rows(log: DataFrame, services: DataFrame, staff: DataFrame, salons: DataFrame) -> DataFrame:
    """(entity, id) pairs marked inactive by owners' delete requests on their own salon's rows."""
    def scoped(route, table, entity):
        r = _owner_scoped(log, route, salons)
        t = table.select(F.col("id").alias("target_id"), F.col("salon_id").alias("_row_salon"))
        return r.join(t, "target_id").filter(F.col("_row_salon") == F.col("actor_salon")).select(
            F.lit(entity).alias("entity"), F.col("target_id").alias("id")
        )
    out = scoped(R.SERVICE_DELETE, services, "service").unionByName(scoped(R.STAFF_DELETE, staff, "staff"))
    return out.distinct().withColumn("is_active", F.lit(False))


def apply_soft_deletes(table: DataFrame, deleted: DataFrame, entity: str) -> DataFrame:
    """Next services or staff table: the deleted rows stay, inactive."""
    gone = deleted.filter(F.col("entity") == entity).select("id", F.lit(True).alias("_gone"))
    return table.join(gone, "id", "left").withColumn(
        "is_active", F.when(F.col("_gone"), F.lit(False)).otherwise(F.col("is_active"))
    ).select(*table.columns)


def last_active(log: DataFrame, table: DataFrame, salons: DataFrame, update_route: str, delete_route: str) -> DataFrame:
    """Whether the latest update or delete request leaves a row active, for rows that one of them touches."""
    updates = _owner_scoped(log, update_route, salons).filter(has_field("is_active"))
    r = updates.select("seq", "actor_salon", "target_id", json_truthy(field("is_active")).alias("_active")).unionByName(
        _owner_scoped(log, delete_route, salons).select("seq", "actor_salon", "target_id", F.lit(False).alias("_active"))
    )
    mine = table.select(F.col("id").alias("target_id"), F.col("salon_id").alias("actor_salon"))
    return r.join(mine, ["target_id", "actor_salon"]).groupBy(F.col("target_id").alias("id")).agg(F.max_by("_active", "seq").alias("_active"))


def with_last_active(table: DataFrame, last: DataFrame) -> DataFrame:
    return table.join(last, "id", "left").withColumn("is_active", F.coalesce("_active", "is_active")).select(*table.columns)


def delete_leaves(log: DataFrame, staff_leaves: DataFrame, staff: DataFrame, salons: DataFrame) -> DataFrame:
    """Next staff_leaves: rows removed when asked by an owner of the leave's staff member's salon."""
    r = for_route(log, R.LEAVE_DELETE).select("actor_id", path_id(2).alias("id"))
    owned = staff.select(F.col("id").alias("staff_id"), "salon_id").join(
        salons.select(F.col("id").alias("salon_id"), F.col("owner_id").alias("actor_id")), "salon_id"
    )
    removable = staff_leaves.select("id", "staff_id").join(owned, "staff_id").join(r, ["id", "actor_id"]).select("id").distinct()
    return staff_leaves.join(removable, "id", "left_anti")


# --- admin changes ---------------------------------------------------------------------------


def valid_moderation(log: DataFrame, salons: DataFrame, users: DataFrame) -> DataFrame:
    r = for_route(log, R.MODERATION).join(roles(users), "actor_id", "left")
    s = salons.select(F.col("id").alias("target_id"), F.col("name").alias("salon_name"))
    status = field("status")
    reason = field("reason")
    return r.join(s, "target_id").filter((F.col("actor_role") == "admin") & status.isin(*SALON_STATUSES)).select(
        "seq", "requested_at", "actor_id", "client", F.col("target_id").alias("salon_id"), "salon_name",
        status.alias("status"), F.when(non_empty(reason), reason).alias("rejection_reason"),
    )


def moderate_salons(changes: DataFrame) -> DataFrame:
    """Latest valid moderation decision per salon; the reason always overwrites (NULL when empty)."""
    return changes.groupBy("salon_id").agg(F.max_by(F.struct("status", "rejection_reason"), "seq").alias("d")).select(
        "salon_id", "d.status", "d.rejection_reason"
    )


def valid_commission_changes(log, salons, users) -> DataFrame:
    r = for_route(log, R.COMMISSION_CHANGE).join(roles(users), "actor_id", "left")
    s = salons.select(F.col("id").alias("target_id"))
    raw = field("rate")
    num = json_decimal(raw, 12, 4)
    ok_value = raw.isNull() | (num.isNotNull() & num.between(0, 100))
    return r.join(s, "target_id").filter((F.col("actor_role") == "admin") & has_field("rate") & ok_value).select(
        "seq", "requested_at", "actor_id", F.col("target_id").alias("salon_id"), num.cast("decimal(5,2)").alias("commission_rate")
    )


def set_commission(changes: DataFrame) -> DataFrame:
    """Latest valid commission rate per salon (0 to 100 inclusive, or NULL)."""
    return changes.groupBy("salon_id").agg(F.max_by("commission_rate", "seq").alias("commission_rate"))


def next_salons_after_moderation(changes: DataFrame, salons: DataFrame) -> DataFrame:
    m = moderate_salons(changes).select(F.col("salon_id").alias("id"), F.struct("status", "rejection_reason").alias("_m"))
    return salons.join(m, "id", "left").withColumns({
        c: F.when(F.col("_m").isNotNull(), F.col(f"_m.{c}")).otherwise(F.col(c)) for c in ("status", "rejection_reason")
    }).select(*salons.columns)


def next_salons_after_commission(changes: DataFrame, salons: DataFrame) -> DataFrame:
    c = set_commission(changes).select(F.col("salon_id").alias("id"), F.struct("commission_rate").alias("_c"))
    return salons.join(c, "id", "left").withColumn(
        "commission_rate", F.when(F.col("_c").isNotNull(), F.col("_c.commission_rate")).otherwise(F.col("commission_rate"))
    ).select(*salons.columns)


# --- hours ------------------------------------------------------------------------------------


def hours_writes(log: DataFrame, salons: DataFrame) -> DataFrame:
    """Every (salon, weekday) value written by owners' hours requests, with its seq and list position."""
    r = _owner_scoped(log, R.HOURS_CHANGE, salons)
    items = F.from_json(field("hours"), ArrayType(MapType(StringType(), StringType())))
    ok = r.filter(F.col("actor_salon").isNotNull() & items.isNotNull())
    e = ok.select("seq", F.col("actor_salon").alias("salon_id"), F.posexplode(items).alias("pos", "h"))
    day = json_int(F.col("h")["day_of_week"])
    return e.select(
        "seq", "pos", "salon_id", day.alias("day_of_week"),
        clock_to_minutes(F.col("h")["open_time"]).alias("open_min"),
        clock_to_minutes(F.col("h")["close_time"]).alias("close_min"),
        F.coalesce(F.lower(F.trim(F.col("h")["is_closed"])) == "true", F.lit(False)).alias("is_closed"),
    ).filter(F.col("day_of_week").between(0, 6))


def upsert_hours(log: DataFrame, salon_hours: DataFrame, salons: DataFrame) -> DataFrame:
    """Next salon_hours: the last write per (salon, weekday) wins, NULLs included; other rows stay."""
    w = hours_writes(log, salons)
    last = w.groupBy("salon_id", "day_of_week").agg(
        F.max_by(F.struct("open_min", "close_min", "is_closed"), F.struct("seq", "pos")).alias("v")
    ).select("salon_id", "day_of_week", "v.*")
    stored = one_hours_row(salon_hours).select("salon_id", "day_of_week", "open_min", "close_min", "is_closed")
    kept = stored.join(last.select("salon_id", "day_of_week"), ["salon_id", "day_of_week"], "left_anti")
    return kept.unionByName(last)


def next_salon_hours(hours: DataFrame, salon_hours: DataFrame) -> DataFrame:
    """The result of ``upsert_hours`` with ids: overwritten weekdays keep theirs, new ones get new ids."""
    keys = ["salon_id", "day_of_week"]
    known = one_hours_row(salon_hours).select(*keys, "id")
    old = hours.join(known, keys).select(*salon_hours.columns)
    return old.unionByName(new_rows(hours.join(known, keys, "left_anti"), salon_hours, tuple(keys)))


# --- bookings and reviews ---------------------------------------------------------------------


def valid_status_changes(log: DataFrame, bookings: DataFrame, salons: DataFrame, users: DataFrame) -> DataFrame:
    """Status changes that pass the target check, existence and role scoping."""
    r = for_route(log, R.STATUS_CHANGE).join(roles(users), "actor_id", "left")
    b = bookings.select(F.col("id").alias("target_id"), "customer_id", "salon_id", F.col("status").alias("stored_status"))
    s = salons.select(F.col("id").alias("salon_id"), F.col("owner_id").alias("_owner"))
    status = field("status")
    allowed = (
        (F.col("actor_role") == "admin")
        | ((F.col("actor_role") == "customer") & (F.col("customer_id") == F.col("actor_id")))
        | ((F.col("actor_role") == "owner") & (F.col("_owner") == F.col("actor_id")))
    )
    return (
        r.join(b, "target_id").join(s, "salon_id")
        .filter(status.isin(*STATUS_CHANGE_TARGETS) & allowed)
        .select("seq", "requested_at", "actor_id", F.col("target_id").alias("booking_id"), "stored_status", status.alias("status"))
    )


def status_change_trail(changes: DataFrame) -> DataFrame:
    """Each valid change with the status it moved from (the stored one or the previous change)."""
    prev = F.lag("status").over(Window.partitionBy("booking_id").orderBy("seq"))
    return changes.withColumn("status_from", F.coalesce(prev, F.col("stored_status"))).withColumnRenamed("status", "status_to")


def apply_status_changes(changes: DataFrame) -> DataFrame:
    """Per booking with valid changes: stored status, final status, number of valid changes."""
    return changes.groupBy("booking_id").agg(
        F.first("stored_status").alias("status_before"), F.max_by("status", "seq").alias("status_after"),
        F.count(F.lit(1)).alias("changes"),
    )


def next_bookings_after_status(changes: DataFrame, bookings: DataFrame) -> DataFrame:
    a = apply_status_changes(changes).select(F.col("booking_id").alias("id"), "status_after")
    return bookings.join(a, "id", "left").withColumn("status", F.coalesce("status_after", "status")).select(*bookings.columns)


def admit_reviews(log: DataFrame, bookings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews in seq order: rating 1-5, the customer's own booking, completed, one review per booking."""
    r = for_route(log, R.REVIEW_CREATE).select(
        "seq", "requested_at", "actor_id", F.col("target_id").alias("booking_id"),
        json_decimal(field("rating"), 20, 6).alias("_r"), field("comment").alias("comment"),
    )
    rating_ok = F.col("_r").isNotNull() & (F.col("_r") == F.floor(F.col("_r"))) & F.col("_r").between(1, 5)
    b = bookings.select(F.col("id").alias("booking_id"), F.col("customer_id").alias("_owner"), "salon_id", F.col("status").alias("_status"))
    stored = reviews.filter(F.col("booking_id").isNotNull()).select("booking_id").distinct().withColumn("_reviewed", F.lit(True))
    j = r.join(b, "booking_id", "left").join(stored, "booking_id", "left")
    pre = (
        F.when(~rating_ok, F.lit("bad_rating"))
        .when(F.col("_owner").isNull() | F.col("actor_id").isNull() | (F.col("_owner") != F.col("actor_id")), F.lit("not_found"))
        .when(F.col("_status") != "completed", F.lit("not_completed"))
        .when(F.col("_reviewed"), F.lit("already_reviewed"))
    )
    j = j.withColumn("_pre", pre)
    first = j.filter(F.col("_pre").isNull()).groupBy("booking_id").agg(F.min("seq").alias("_first"))
    j = j.join(first, "booking_id", "left")
    reason = F.when(F.col("_pre").isNotNull(), F.col("_pre")).when(F.col("seq") != F.col("_first"), F.lit("already_reviewed"))
    j = j.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    return j.select(
        "seq", "booking_id", "accepted", "reason",
        F.when(F.col("accepted"), F.col("salon_id")).alias("salon_id"),
        F.when(rating_ok, F.col("_r").cast("int")).alias("rating"),
        "comment", "actor_id", "requested_at",
    )


def new_reviews(admitted: DataFrame, reviews: DataFrame) -> DataFrame:
    """Rows to append to ``reviews`` for accepted requests."""
    return new_rows(admitted.filter("accepted").withColumns({
        "customer_id": F.col("actor_id"), "created_at": F.col("requested_at"),
    }), reviews)


# --- audit ------------------------------------------------------------------------------------


def audit_rows(write: str, changes: DataFrame) -> DataFrame:
    """Audit rows for one of the eight audited writes, from its valid requests, with their metadata as JSON text."""
    unknown, col = F.lit(None), F.col
    action, entity, entity_id, metadata = {
        "new salons": ("create", "salon", unknown, F.struct("name")),
        "salons": ("update", "salon", col("salon_id"), F.struct(F.array_sort(F.map_keys("fields")).alias("fields"))),
        "moderation": (F.concat(F.lit("salon_"), "status"), "salon", col("salon_id"), F.struct("salon_name", col("rejection_reason").alias("reason"))),
        "commission": ("update_commission", "salon", col("salon_id"), F.struct(col("commission_rate").alias("rate"))),
        "bookings": ("update", "booking", col("booking_id"), F.struct("status_from", "status_to")),
        "new services": ("create", "service", unknown, F.struct("name", "price")),
        "services": ("update", "service", col("service_id"), F.struct("old_price", "new_price")),
        "new staff": ("create", "staff", unknown, F.struct("name")),
    }[write]
    return changes.select(
        "seq", "actor_id", (action if isinstance(action, Column) else F.lit(action)).alias("action"),
        F.lit(entity).alias("entity_type"), entity_id.cast("long").alias("entity_id"),
        (col("client") if write == "moderation" else unknown).cast("string").alias("ip_address"),
        col("requested_at").alias("created_at"), F.to_json(metadata, {"ignoreNullFields": "false"}).alias("metadata_json"),
    )


def audit_events(log, salons, services, bookings, users) -> DataFrame:
    writes = {
        "new salons": register_salons(log, users).withColumn("actor_id", F.col("owner_id")),
        "salons": valid_salon_patches(log, salons, users),
        "moderation": valid_moderation(log, salons, users),
        "commission": valid_commission_changes(log, salons, users),
        "bookings": status_change_trail(valid_status_changes(log, bookings, salons, users)),
        "new services": add_services(log, salons),
        "services": service_price_trail(valid_service_patches(log, services, salons), services),
        "new staff": add_staff(log, salons, services),
    }
    return reduce(DataFrame.unionByName, [audit_rows(write, changes) for write, changes in writes.items()])


def new_audit_rows(events: DataFrame, users: DataFrame, audit_logs: DataFrame) -> DataFrame:
    """Rows to append to ``audit_logs``, with the names of their actors."""
    names = users.select(F.col("id").alias("actor_id"), F.col("name").alias("actor_name"))
    return new_rows(events.join(names, "actor_id", "left"), audit_logs)


def service_price_trail(changes: DataFrame, services: DataFrame) -> DataFrame:
    """Valid service updates with the price before and after each (old kept when the new is absent or 0)."""
    v = changes.join(
        services.select(F.col("id").alias("service_id"), F.col("price").alias("_stored")), "service_id"
    )
    given = F.when(F.coalesce(F.col("new_price") != 0, F.lit(False)), F.col("new_price"))
    v = v.withColumn("_given", given)
    w = Window.partitionBy("service_id").orderBy("seq")
    before = F.coalesce(F.last("_given", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.col("_stored"))
    return v.withColumn("old_price", before).withColumn("new_price", F.coalesce(F.col("_given"), F.col("old_price")))


# --- derived rows -----------------------------------------------------------------------------


def assign_all_services(staff: DataFrame, services: DataFrame) -> DataFrame:
    """Every staff member paired with every service of its salon (inactive included), once."""
    st = staff.filter(F.col("salon_id").isNotNull()).select(F.col("id").alias("staff_id"), "salon_id")
    sv = services.filter(F.col("salon_id").isNotNull()).select(F.col("id").alias("service_id"), "salon_id")
    return st.join(sv, "salon_id").select("staff_id", "service_id").distinct()


def backfill_booking_lines(bookings: DataFrame, lines: DataFrame, services: DataFrame) -> DataFrame:
    """A snapshot line of the salon's lowest-id service for each booking without lines."""
    bare = bookings.select(F.col("id").alias("booking_id"), "salon_id").join(lines.select("booking_id"), "booking_id", "left_anti")
    first = services.groupBy("salon_id").agg(
        F.min_by(F.struct(F.col("id").alias("service_id"), F.col("name").alias("service_name_snapshot"),
                          F.col("price").alias("price_snapshot"), F.col("duration_min").alias("duration_snapshot")), "id").alias("s")
    )
    return bare.join(first, "salon_id").select("booking_id", "s.*")


def expand_template(parents: DataFrame, template: DataFrame, key: str = "id", on: str | None = None) -> DataFrame:
    """Child rows from parents and a small template: every parent times every template row, or by ``on``.

    The template is a short fixed list (photos, a service menu, default
    reviews), so it is broadcast; each child gets the id
    ``parent id * template size + position``.
    """
    size = template.count()
    t = template.withColumn("_pos", F.row_number().over(Window.orderBy(F.monotonically_increasing_id())))
    if on is None:
        j = parents.crossJoin(F.broadcast(t))
    else:
        j = parents.join(F.broadcast(t), on)
    return j.withColumn("child_id", (F.col(key) * F.lit(size) + F.col("_pos")).cast("long")).drop("_pos")


# --- integrity ----------------------------------------------------------------------------------

NOT_NULL_RULES = {
    "users": ("name", "email", "role"),
    "salons": ("name", "slug", "status"),
    "salon_hours": ("day_of_week",),
    "services": ("name", "price", "duration_min"),
    "staff": ("name",),
    "staff_leaves": ("leave_date",),
    "bookings": ("booking_date", "start_min", "end_min", "status"),
    "reviews": ("rating",),
    "coupons": ("code", "discount_type"),
}
UNIQUE_RULES = {
    "users": ("email",),
    "salons": ("slug",),
    "salon_hours": ("salon_id", "day_of_week"),
    "reviews": ("booking_id",),
    "coupons": ("code",),
}
# Columns that refer to another table's id, wherever they occur.
REFERENCES = {
    "owner_id": "users",
    "customer_id": "users",
    "actor_id": "users",
    "salon_id": "salons",
    "service_id": "services",
    "staff_id": "staff",
    "booking_id": "bookings",
}


def _allowed_values() -> dict[tuple[str, str], Column]:
    """What a column may hold besides NULL."""
    return {
        ("users", "role"): F.col("role").isin(*USER_ROLES),
        ("salons", "status"): F.col("status").isin(*SALON_STATUSES),
        ("bookings", "status"): F.col("status").isin(*BOOKING_STATUSES),
        ("salon_hours", "day_of_week"): F.col("day_of_week").between(0, 6),
        ("reviews", "rating"): F.col("rating").between(1, 5),
        ("coupons", "discount_type"): F.col("discount_type").isin("percent", "fixed"),
    }


def _broken_rules(name: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Every rule that a row of one table breaks, from a single pass over its rows besides the lookups of keys."""
    rows = tables[name]
    broken = [F.when(F.col(c).isNull(), f"not_null:{c}") for c in NOT_NULL_RULES.get(name, ())]
    broken += [F.when(~allowed, f"check:{c}") for (table, c), allowed in _allowed_values().items() if table == name]
    if unique := list(UNIQUE_RULES.get(name, ())):
        shared = rows.dropna(subset=unique).groupBy(*unique).agg(F.count("*").alias("_times")).filter("_times > 1")
        rows = rows.join(shared, unique, "left")
        broken.append(F.when(F.col("_times").isNotNull(), "unique:" + "+".join(unique)))
    for c, parent in REFERENCES.items():
        if c in rows.columns and parent in tables:
            known = tables[parent].select(F.col("id").alias(c)).distinct().withColumn(f"_{c}_known", F.lit(True))
            rows = rows.join(known, c, "left")
            broken.append(F.when(F.col(c).isNotNull() & F.col(f"_{c}_known").isNull(), f"ref:{c}"))
    return rows.select(F.lit(name).alias("table_name"), F.explode(F.array_compact(F.array(*broken))).alias("rule"), F.col("id").alias("row_id"))


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, rule, row id) for every row that breaks a NOT NULL, UNIQUE, CHECK or reference rule.

    NULL values pass CHECK and reference rules, as in SQL. For UNIQUE every row sharing a repeated value is reported.
    References to tables that aren't given are not checked.
    """
    return reduce(DataFrame.unionByName, [_broken_rules(name, tables) for name in tables]).distinct()


# Delete rules of the schema: child table, column, parent, and what a parent delete does.
DELETE_RULES = (
    ("salons", "owner_id", "users", "set_null"),
    ("salon_hours", "salon_id", "salons", "cascade"),
    ("services", "salon_id", "salons", "cascade"),
    ("staff", "salon_id", "salons", "cascade"),
    ("staff_leaves", "staff_id", "staff", "cascade"),
    ("staff_services", "staff_id", "staff", "cascade"),
    ("staff_services", "service_id", "services", "cascade"),
    ("salon_photos", "salon_id", "salons", "cascade"),
    ("booking_services", "booking_id", "bookings", "cascade"),
    ("bookings", "customer_id", "users", "restrict"),
    ("bookings", "salon_id", "salons", "restrict"),
    ("bookings", "staff_id", "staff", "restrict"),
    ("booking_services", "service_id", "services", "restrict"),
    ("reviews", "booking_id", "bookings", "restrict"),
    ("reviews", "customer_id", "users", "restrict"),
    ("reviews", "salon_id", "salons", "restrict"),
    ("audit_logs", "actor_id", "users", "restrict"),
)


def cascade_delete(tables: dict[str, DataFrame], table: str, keys: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete ``keys`` (a one-column ``id`` frame) from ``table`` under the declared rules.

    Cascades follow the rules in dependency order (salon -> staff -> leaves,
    skills), each step a semi-join that carries the root key along. A root
    key is refused, as the database would refuse it, when any row it would
    delete is still referenced through a restricting rule; the second output
    lists those blockers (table, column, row id, root key). Set-null rules
    clear the reference instead.
    """
    def reach(roots: DataFrame) -> dict[str, DataFrame]:
        doomed = {table: roots.select("id", F.col("id").alias("root"))}
        frontier = [table]
        while frontier:
            parent = frontier.pop(0)
            for child, col, par, action in DELETE_RULES:
                if par != parent or action != "cascade" or child not in tables or "id" not in tables[child].columns:
                    continue
                hit = tables[child].join(doomed[parent].select(F.col("id").alias(col), "root"), col).select("id", "root")
                doomed[child] = doomed[child].unionByName(hit) if child in doomed else hit
                frontier.append(child)
        return doomed

    roots = keys.select("id").distinct()
    doomed = reach(roots)
    blockers = [
        tables[child].join(doomed[par].select(F.col("id").alias(col), "root"), col).select(
            F.lit(child).alias("table_name"), F.lit(col).alias("column"), F.col("id").alias("row_id"), "root"
        )
        for child, col, par, action in DELETE_RULES
        if action == "restrict" and par in doomed and child in tables
    ]
    block = reduce(DataFrame.unionByName, blockers) if blockers else None
    allowed = roots.join(block.select(F.col("root").alias("id")), "id", "left_anti") if block is not None else roots
    doomed = reach(allowed)
    nxt = dict(tables)
    for t, ids in doomed.items():
        nxt[t] = nxt[t].join(ids.select("id"), "id", "left_anti")
    for child, col, par, action in DELETE_RULES:
        if par not in doomed or child not in nxt:
            continue
        gone = doomed[par].select(F.col("id").alias("_k"), F.lit(True).alias("_hit")).distinct()
        if action == "cascade" and "id" not in nxt[child].columns:
            nxt[child] = nxt[child].join(gone, nxt[child][col] == F.col("_k"), "left_anti")
        elif action == "set_null":
            nxt[child] = nxt[child].join(gone, nxt[child][col] == F.col("_k"), "left").withColumn(
                col, F.when(F.col("_hit"), F.lit(None).cast("long")).otherwise(F.col(col))
            ).drop("_k", "_hit")
    return nxt, block
