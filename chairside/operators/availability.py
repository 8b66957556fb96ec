"""Slot availability for a whole table of slot requests.

A request names a salon, a date, a basket of services and maybe a staff
member. The basket sets the slot length; the salon's hours for that weekday
give 30-minute starts; each active staff member (or the one asked for) is
then free, on leave, or busy with an overlapping non-cancelled booking.

Busy intervals are gathered per (staff, date), so the overlap test is an
``exists`` over one staff member's day, never a pairwise join of requests with
bookings. A request goes through the joins with its first and last start only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.functions.expressions import non_cancelled, weekday_sun0
from chairside.operators.discovery import one_hours_row

DEFAULT_SLOT_MINUTES = 30
SLOT_STEP = 30


def basket_duration(slot_requests: DataFrame, services: DataFrame) -> DataFrame:
    """Minutes of each request's distinct listed services of the path salon, inactive included; 30 if none."""
    listed = slot_requests.select("seq", "salon_id", F.explode("service_ids").alias("service_id"))
    svc = services.select(F.col("id").alias("service_id"), "salon_id", "duration_min")
    sums = listed.join(svc, ["service_id", "salon_id"]).groupBy("seq").agg(F.sum("duration_min").alias("_m"))
    return slot_requests.select("seq", "salon_id").join(sums, "seq", "left").select(
        "seq", "salon_id",
        F.when(F.coalesce(F.col("_m"), F.lit(0)) == 0, F.lit(DEFAULT_SLOT_MINUTES)).otherwise(F.col("_m")).cast("int").alias("minutes"),
    )


def slot_starts(slot_requests: DataFrame, services: DataFrame, salons: DataFrame, salon_hours: DataFrame) -> DataFrame:
    """The list of starts for each request at an approved salon: every 30 minutes from opening while the basket fits.

    A closed, missing or incomplete hours row gives a single NULL start and ``closed`` true.
    """
    approved = salons.filter(F.col("status") == "approved").select(F.col("id").alias("salon_id"))
    req = (
        slot_requests.join(approved, "salon_id", "left_semi")
        .join(basket_duration(slot_requests, services).select("seq", "minutes"), "seq")
        .withColumn("day_of_week", weekday_sun0(F.col("date")))
    )
    hours = one_hours_row(salon_hours).select("salon_id", "day_of_week", "open_min", "close_min", "is_closed")
    j = req.join(hours, ["salon_id", "day_of_week"], "left")
    closed = (
        F.col("open_min").isNull() | F.col("close_min").isNull() | F.coalesce(F.col("is_closed"), F.lit(False))
    )
    last = F.col("close_min") - F.col("minutes")
    starts = (
        F.when(closed, F.array(F.lit(None).cast("int")))
        .when(last >= F.col("open_min"), F.sequence(F.col("open_min"), last, F.lit(SLOT_STEP)))
        .otherwise(F.array().cast("array<int>"))
    )
    return j.select("seq", "salon_id", "date", "staff_id", "minutes", starts.alias("starts"), closed.alias("closed"))


def slot_grid(slot_requests: DataFrame, services: DataFrame, salons: DataFrame, salon_hours: DataFrame) -> DataFrame:
    """One row per request and start; an open day where nothing fits gives no rows."""
    listed = slot_starts(slot_requests, services, salons, salon_hours)
    return listed.select("seq", "salon_id", "date", "staff_id", "minutes", F.explode("starts").alias("start_min"), "closed")


def leave_days(staff_leaves: DataFrame) -> DataFrame:
    """Distinct (staff, date) leave keys; repeated leave rows count once."""
    return staff_leaves.select("staff_id", F.col("leave_date").alias("date")).distinct()


def busy_intervals(bookings: DataFrame) -> DataFrame:
    """Non-cancelled booked intervals per (staff_id, date)."""
    b = bookings.filter(non_cancelled() & F.col("staff_id").isNotNull()).select(
        "staff_id", F.col("booking_date").alias("date"), F.struct(F.col("start_min").alias("s"), F.col("end_min").alias("e")).alias("iv")
    )
    return b.groupBy("staff_id", "date").agg(F.collect_list("iv").alias("busy"))


def slot_availability(
    slot_requests: DataFrame,
    services: DataFrame,
    salons: DataFrame,
    salon_hours: DataFrame,
    staff: DataFrame,
    staff_leaves: DataFrame,
    bookings: DataFrame,
) -> DataFrame:
    """Per open start and staff member: available, or not with reason 'on_leave' (leave) or NULL (busy)."""
    asked = slot_starts(slot_requests, services, salons, salon_hours).filter("not closed").select(
        "seq", "salon_id", "date", F.col("staff_id").alias("wanted"), "minutes", F.array_min("starts").alias("first"), F.array_max("starts").alias("last")
    )
    active = staff.filter(F.col("is_active")).select(F.col("id").alias("staff_id"), "salon_id")
    team = asked.join(active, "salon_id").filter(F.col("wanted").isNull() | (F.col("wanted") == F.col("staff_id")))
    leave = leave_days(staff_leaves).withColumn("_leave", F.lit(True))
    days = team.join(leave, ["staff_id", "date"], "left").join(busy_intervals(bookings), ["staff_id", "date"], "left")
    on_leave = F.coalesce("_leave", F.lit(False))

    def decided(start: Column) -> Column:
        clash = F.exists("busy", lambda iv: (iv["s"] < start + F.col("minutes")) & (iv["e"] > start))
        return F.struct(start.alias("start_min"), (~on_leave & ~F.coalesce(clash, F.lit(False))).alias("available"))

    starts = F.sequence("first", "last", F.lit(SLOT_STEP))
    slots = days.select("seq", "staff_id", F.explode(F.transform(starts, decided)).alias("slot"), F.when(on_leave, F.lit("on_leave")).alias("reason"))
    return slots.select("seq", "slot.start_min", "staff_id", "slot.available", "reason")


def slot_summary(availability: DataFrame) -> DataFrame:
    """Per request and start: is anyone free, and the lowest free staff id."""
    return availability.groupBy("seq", "start_min").agg(
        F.bool_or("available").alias("any_free"),
        F.min(F.when(F.col("available"), F.col("staff_id"))).alias("first_free_staff"),
    )


def slot_search_answers(slot_requests: DataFrame, salons: DataFrame, grid: DataFrame, availability: DataFrame) -> DataFrame:
    """One row per slot request: the free starts with the staff member offered, and whether the salon is closed.

    ``closed`` is NULL when the salon isn't an approved one or the date isn't a date.
    """
    # A request's slots come from many tasks, so grouping them there would only fill memory. Dealt out by request, they
    # are grouped by start and then into lists without being moved again.
    slots = availability.filter("available").repartition("seq")
    free = slot_summary(slots).groupBy("seq").agg(
        F.sort_array(F.collect_list(F.struct("start_min", F.col("first_free_staff").alias("staff_id")))).alias("free")
    )
    shut = grid.filter("closed").select("seq", F.lit(True).alias("_shut"))
    approved = salons.filter(F.col("status") == "approved").select(F.col("id").alias("salon_id"), F.lit(True).alias("_open"))
    j = slot_requests.join(approved, "salon_id", "left").join(shut, "seq", "left").join(free, "seq", "left")
    valid = F.col("_open").isNotNull() & F.col("date").isNotNull()
    nothing = F.array().cast(free.schema["free"].dataType)
    return j.select(
        "seq", "salon_id", F.col("staff_id").alias("staff_choice"),
        F.when(valid, F.col("_shut").isNotNull()).alias("closed"),
        F.when(valid, F.coalesce("free", nothing)).otherwise(nothing).alias("free"),
    )
