"""Booking histories, pages, calendars, exports, audit log views and directories.

Per-booking children (lines, reviews) are aggregated by ``booking_id``
first, so the booking row meets at most one row of each. Ranks whose order
starts with the booking date are computed in two levels (see
``two_level_row_number``), so a salon or customer holding a third of all
bookings never sorts them in a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairside.functions.expressions import DEFAULT_AS_OF, as_date, json_object, minutes_to_clock
from chairside.functions.ranking import global_rank, two_level_row_number

LINE_T = "array<struct<name:string,price:decimal(10,2)>>"


def _booking_order_inner() -> list[Column]:
    return [F.col("start_min").desc(), F.col("booking_id").asc()]


def rank_bookings(df: DataFrame, by: str, name: str = "rank") -> DataFrame:
    """Rank bookings per ``by`` by date descending, start descending, then id."""
    return two_level_row_number(df, [by], F.col("booking_date"), True, _booking_order_inner(), name).withColumn(name, F.col(name).cast("int"))


def review_of_booking(reviews: DataFrame) -> DataFrame:
    """At most one review per booking (the lowest review id if a booking has repeats)."""
    return (
        reviews.filter(F.col("booking_id").isNotNull())
        .groupBy("booking_id")
        .agg(F.min_by(F.struct("rating", "comment", F.col("id").alias("review_id")), F.col("id")).alias("review"))
    )


def lines_of_booking(lines: DataFrame) -> DataFrame:
    """Per booking: (name, price) lines by line id, their count, minutes and total."""
    return lines.groupBy("booking_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("id").alias("line_id"), F.col("service_name_snapshot").alias("name"),
                                              F.col("price_snapshot").alias("price")))).alias("_lines"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("duration_snapshot").alias("line_minutes"),
        F.sum("price_snapshot").alias("line_total"),
    )


def customer_bookings(bookings, salons, staff, lines, reviews) -> DataFrame:
    """Each customer's bookings with salon, staff name, service lines and review rating, ranked."""
    b = bookings.filter(F.col("customer_id").isNotNull()).select(
        F.col("id").alias("booking_id"), "customer_id", "salon_id", "staff_id", "booking_date", "start_min"
    )
    s = salons.select(F.col("id").alias("salon_id"), F.col("name").alias("salon_name"), "city")
    st = staff.select(F.col("id").alias("staff_id"), F.col("name").alias("staff_name"))
    j = (
        b.join(s, "salon_id")
        .join(st, "staff_id", "left")
        .join(lines_of_booking(lines).select("booking_id", "_lines"), "booking_id", "left")
        .join(review_of_booking(reviews), "booking_id", "left")
    )
    j = j.select(
        "booking_id", "customer_id", "salon_name", "city", "staff_name", "booking_date", "start_min",
        F.coalesce(F.transform("_lines", lambda x: F.struct(x["name"].alias("name"), x["price"].alias("price"))),
                   F.array().cast(LINE_T)).alias("services"),
        F.col("review.rating").alias("review_rating"),
    )
    return rank_bookings(j, "customer_id").select(
        "booking_id", "customer_id", "salon_name", "city", "staff_name", "services", "review_rating", "rank"
    )


CUSTOMER_BOOKINGS_SQL = """
WITH l AS (
  SELECT booking_id, list({'name': service_name_snapshot, 'price': price_snapshot} ORDER BY id) AS services
  FROM booking_services GROUP BY booking_id
), r AS (SELECT booking_id, arg_min(rating, id) AS rating FROM reviews WHERE booking_id IS NOT NULL GROUP BY booking_id)
SELECT b.id AS booking_id, b.customer_id, s.name AS salon_name, s.city, st.name AS staff_name,
       COALESCE(l.services, []) AS services, r.rating AS review_rating,
       CAST(ROW_NUMBER() OVER (PARTITION BY b.customer_id ORDER BY b.booking_date DESC, b.start_min DESC, b.id) AS INTEGER) AS rank
FROM bookings b JOIN salons s ON s.id = b.salon_id LEFT JOIN staff st ON st.id = b.staff_id
LEFT JOIN l ON l.booking_id = b.id LEFT JOIN r ON r.booking_id = b.id
WHERE b.customer_id IS NOT NULL
"""


def booking_filter(
    bookings: DataFrame,
    as_of=DEFAULT_AS_OF,
    date_from=None,
    date_to=None,
    status: str | None = None,
    staff_id: int | None = None,
) -> DataFrame:
    """Bookings in [date_from, date_to] (default as_of - 7 to as_of + 14), optionally by status and staff."""
    today = as_date(as_of)
    lo = as_date(date_from) if date_from is not None else today - dt.timedelta(days=7)
    hi = as_date(date_to) if date_to is not None else today + dt.timedelta(days=14)
    cond = F.col("booking_date").between(F.lit(lo), F.lit(hi))
    if status is not None:
        cond = cond & (F.col("status") == F.lit(status))
    if staff_id is not None:
        cond = cond & (F.col("staff_id") == F.lit(staff_id))
    return bookings.filter(cond)


BOOKING_FILTER_SQL = """
SELECT id AS booking_id FROM bookings WHERE booking_date BETWEEN DATE '2024-12-24' AND DATE '2025-01-14'
"""


def owner_bookings(bookings, users, staff, lines, as_of=DEFAULT_AS_OF, **filters) -> DataFrame:
    """Each salon's filtered bookings with customer, staff name and line totals, ranked per salon."""
    b = booking_filter(bookings, as_of, **filters).select(
        F.col("id").alias("booking_id"), "salon_id", "customer_id", "staff_id", "booking_date", "start_min"
    )
    u = users.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"), F.col("phone").alias("customer_phone"))
    st = staff.select(F.col("id").alias("staff_id"), F.col("name").alias("staff_name"))
    ln = lines_of_booking(lines).select("booking_id", "line_count", "line_minutes")
    j = b.join(u, "customer_id").join(st, "staff_id", "left").join(ln, "booking_id", "left").select(
        "booking_id", "salon_id", "customer_name", "customer_phone", "staff_name", "booking_date", "start_min",
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
        F.coalesce("line_minutes", F.lit(0)).cast("long").alias("line_minutes"),
    )
    return rank_bookings(j, "salon_id").select(
        "booking_id", "salon_id", "customer_name", "customer_phone", "staff_name", "line_count", "line_minutes", "rank"
    )


OWNER_BOOKINGS_SQL = """
WITH l AS (SELECT booking_id, COUNT(*) AS n, SUM(duration_snapshot) AS m FROM booking_services GROUP BY booking_id)
SELECT b.id AS booking_id, b.salon_id, u.name AS customer_name, u.phone AS customer_phone, st.name AS staff_name,
       CAST(COALESCE(l.n, 0) AS BIGINT) AS line_count, CAST(COALESCE(l.m, 0) AS BIGINT) AS line_minutes,
       CAST(ROW_NUMBER() OVER (PARTITION BY b.salon_id ORDER BY b.booking_date DESC, b.start_min DESC, b.id) AS INTEGER) AS rank
FROM bookings b JOIN users u ON u.id = b.customer_id LEFT JOIN staff st ON st.id = b.staff_id
LEFT JOIN l ON l.booking_id = b.id
WHERE b.booking_date BETWEEN DATE '2024-12-24' AND DATE '2025-01-14'
"""


def booking_tabs(bookings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Customer tabs: upcoming (confirmed, pending), completed, cancelled (cancelled, no_show), with the next action."""
    reviewed = reviews.filter(F.col("booking_id").isNotNull()).select("booking_id").distinct().withColumn("_rev", F.lit(True))
    b = bookings.select(F.col("id").alias("booking_id"), "status").join(reviewed, "booking_id", "left")
    tab = (
        F.when(F.col("status").isin("confirmed", "pending"), "upcoming")
        .when(F.col("status") == "completed", "completed")
        .when(F.col("status").isin("cancelled", "no_show"), "cancelled")
    )
    action = F.when(tab == "upcoming", "cancel").when((tab == "completed") & F.col("_rev").isNull(), "review")
    return b.select("booking_id", tab.alias("tab"), action.alias("next_action"))


BOOKING_TABS_SQL = """
SELECT b.id AS booking_id,
  CASE WHEN b.status IN ('confirmed','pending') THEN 'upcoming' WHEN b.status = 'completed' THEN 'completed'
       WHEN b.status IN ('cancelled','no_show') THEN 'cancelled' END AS tab,
  CASE WHEN b.status IN ('confirmed','pending') THEN 'cancel'
       WHEN b.status = 'completed' AND NOT EXISTS (SELECT 1 FROM reviews r WHERE r.booking_id = b.id) THEN 'review' END AS next_action
FROM bookings b
"""


def booking_detail(bookings, salons, staff, reviews, lines) -> DataFrame:
    """Every booking with salon name and city, staff name, line total and review rating (each optional)."""
    s = salons.select(F.col("id").alias("salon_id"), F.col("name").alias("salon_name"), F.col("city").alias("salon_city"))
    st = staff.select(F.col("id").alias("staff_id"), F.col("name").alias("staff_name"))
    return (
        bookings.select(F.col("id").alias("booking_id"), "salon_id", "staff_id")
        .join(s, "salon_id", "left")
        .join(st, "staff_id", "left")
        .join(lines_of_booking(lines).select("booking_id", "line_total"), "booking_id", "left")
        .join(review_of_booking(reviews), "booking_id", "left")
        .select(
            "booking_id", "salon_name", "salon_city", "staff_name",
            F.coalesce("line_total", F.lit(0)).cast("decimal(20,2)").alias("line_total"),
            F.col("review.rating").alias("review_rating"),
        )
    )


BOOKING_DETAIL_SQL = """
WITH l AS (SELECT booking_id, SUM(price_snapshot) AS t FROM booking_services GROUP BY booking_id),
r AS (SELECT booking_id, arg_min(rating, id) AS rating FROM reviews WHERE booking_id IS NOT NULL GROUP BY booking_id)
SELECT b.id AS booking_id, s.name AS salon_name, s.city AS salon_city, st.name AS staff_name,
       CAST(COALESCE(l.t, 0) AS DECIMAL(20,2)) AS line_total, r.rating AS review_rating
FROM bookings b LEFT JOIN salons s ON s.id = b.salon_id LEFT JOIN staff st ON st.id = b.staff_id
LEFT JOIN l ON l.booking_id = b.id LEFT JOIN r ON r.booking_id = b.id
"""


def booking_page(bookings: DataFrame, per_page: int = 10) -> DataFrame:
    """Page number of every booking in its salon's list, and the salon's page count."""
    b = bookings.select(F.col("id").alias("booking_id"), "salon_id", "booking_date", "start_min")
    ranked = rank_bookings(b, "salon_id")
    counts = b.groupBy("salon_id").agg(F.count(F.lit(1)).alias("_n"))
    return ranked.join(counts, "salon_id").select(
        "booking_id", "salon_id", "rank",
        F.ceil(F.col("rank") / F.lit(per_page)).cast("int").alias("page"),
        F.ceil(F.col("_n") / F.lit(per_page)).cast("int").alias("pages"),
    )


BOOKING_PAGE_SQL = """
SELECT id AS booking_id, salon_id,
  CAST(ROW_NUMBER() OVER w AS INTEGER) AS rank,
  CAST(CEIL(ROW_NUMBER() OVER w / 10.0) AS INTEGER) AS page,
  CAST(CEIL(COUNT(*) OVER (PARTITION BY salon_id) / 10.0) AS INTEGER) AS pages
FROM bookings WINDOW w AS (PARTITION BY salon_id ORDER BY booking_date DESC, start_min DESC, id)
"""


def upcoming_bookings(bookings: DataFrame, as_of=DEFAULT_AS_OF, k: int = 15) -> DataFrame:
    """Per salon the first k bookings of the coming week, furthest out first."""
    today = as_date(as_of)
    b = bookings.filter(F.col("booking_date").between(F.lit(today), F.lit(today + dt.timedelta(days=7))))
    w = Window.partitionBy("salon_id").orderBy(F.col("booking_date").desc(), F.col("start_min").desc(), F.col("id").asc())
    return b.select("salon_id", F.row_number().over(w).alias("rank"), F.col("id").alias("booking_id")).filter(F.col("rank") <= k)


UPCOMING_BOOKINGS_SQL = """
SELECT salon_id, CAST(ROW_NUMBER() OVER (PARTITION BY salon_id ORDER BY booking_date DESC, start_min DESC, id) AS INTEGER) AS rank,
       id AS booking_id
FROM bookings WHERE booking_date BETWEEN DATE '2024-12-31' AND DATE '2025-01-07' QUALIFY rank <= 15
"""


def week_calendar(salons: DataFrame, bookings: DataFrame, as_of=DEFAULT_AS_OF, week_offset: int = 0) -> DataFrame:
    """Monday-to-Sunday per salon, each day with its bookings (latest start first), empty days kept."""
    today = as_date(as_of)
    monday = today - dt.timedelta(days=today.weekday()) + dt.timedelta(days=7 * week_offset)
    sunday = monday + dt.timedelta(days=6)
    spine = salons.select(F.col("id").alias("salon_id"), F.explode(F.sequence(F.lit(monday), F.lit(sunday))).alias("day"))
    days = (
        bookings.filter(F.col("booking_date").between(F.lit(monday), F.lit(sunday)))
        .groupBy("salon_id", F.col("booking_date").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.array_sort(F.collect_list(F.struct((-F.col("start_min")).alias("k"), F.col("id").alias("id")))).alias("_ids"),
        )
    )
    return spine.join(days, ["salon_id", "day"], "left").select(
        "salon_id", "day",
        F.coalesce("bookings", F.lit(0)).cast("long").alias("bookings"),
        F.coalesce(F.transform("_ids", lambda x: x["id"]), F.array().cast("array<bigint>")).alias("booking_ids"),
    )


WEEK_CALENDAR_SQL = """
WITH spine AS (SELECT s.id AS salon_id, CAST(d AS DATE) AS day FROM salons s,
               generate_series(DATE '2024-12-30', DATE '2025-01-05', INTERVAL 1 DAY) g(d)),
d AS (SELECT salon_id, booking_date AS day, COUNT(*) AS n, list(id ORDER BY start_min DESC, id) AS ids
      FROM bookings WHERE booking_date BETWEEN DATE '2024-12-30' AND DATE '2025-01-05' GROUP BY ALL)
SELECT spine.salon_id, spine.day, CAST(COALESCE(d.n, 0) AS BIGINT) AS bookings,
       COALESCE(d.ids, CAST([] AS BIGINT[])) AS booking_ids
FROM spine LEFT JOIN d ON d.salon_id = spine.salon_id AND d.day = spine.day
"""


def booking_report(bookings: DataFrame, lines: DataFrame, staff: DataFrame) -> DataFrame:
    """Flat export: service names joined by ', ', staff label ('Any' without staff), 'HH:MM - HH:MM'."""
    names = lines.groupBy("booking_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("id").alias("i"), F.col("service_name_snapshot").alias("n")))).alias("_l")
    )
    st = staff.select(F.col("id").alias("staff_id"), F.col("name").alias("staff_name"))
    return (
        bookings.select(F.col("id").alias("booking_id"), "staff_id", "start_min", "end_min", "status")
        .join(names, "booking_id", "left")
        .join(st, "staff_id", "left")
        .select(
            "booking_id",
            F.coalesce(F.array_join(F.transform("_l", lambda x: x["n"]), ", "), F.lit("")).alias("services"),
            F.when(F.col("staff_id").isNull(), F.lit("Any")).otherwise(F.col("staff_name")).alias("staff_label"),
            F.concat(minutes_to_clock(F.col("start_min")), F.lit(" - "), minutes_to_clock(F.col("end_min"))).alias("time_range"),
            "status",
        )
    )


BOOKING_REPORT_SQL = """
WITH l AS (SELECT booking_id, string_agg(service_name_snapshot, ', ' ORDER BY id) AS names FROM booking_services GROUP BY booking_id)
SELECT b.id AS booking_id, COALESCE(l.names, '') AS services,
       CASE WHEN b.staff_id IS NULL THEN 'Any' ELSE st.name END AS staff_label,
       printf('%02d:%02d - %02d:%02d', b.start_min // 60, b.start_min % 60, b.end_min // 60, b.end_min % 60) AS time_range,
       b.status
FROM bookings b LEFT JOIN l ON l.booking_id = b.id LEFT JOIN staff st ON st.id = b.staff_id
"""


def scope_rows(bookings: DataFrame, users: DataFrame, salons: DataFrame) -> DataFrame:
    """(actor, booking) pairs each user may read: customers their own, owners their salons', admins all.

    The admin part is, by definition, every admin paired with every booking;
    the admin list is a small dimension and is broadcast to the bookings.
    """
    b = bookings.select(F.col("id").alias("booking_id"), "customer_id", "salon_id")
    customers = users.filter(F.col("role") == "customer").select(F.col("id").alias("actor_id"))
    own = customers.join(b, customers.actor_id == b.customer_id).select("actor_id", "booking_id")
    owners = users.filter(F.col("role") == "owner").select(F.col("id").alias("actor_id"))
    owned = owners.join(salons.select(F.col("owner_id").alias("actor_id"), F.col("id").alias("salon_id")), "actor_id")
    salon_rows = owned.join(b, "salon_id").select("actor_id", "booking_id").distinct()
    admins = users.filter(F.col("role") == "admin").select(F.col("id").alias("actor_id"))
    everything = b.select("booking_id").crossJoin(F.broadcast(admins)).select("actor_id", "booking_id")
    return own.unionByName(salon_rows).unionByName(everything)


SCOPE_ROWS_SQL = """
SELECT u.id AS actor_id, b.id AS booking_id FROM users u JOIN bookings b ON b.customer_id = u.id WHERE u.role = 'customer'
UNION
SELECT DISTINCT u.id, b.id FROM users u JOIN salons s ON s.owner_id = u.id JOIN bookings b ON b.salon_id = s.id WHERE u.role = 'owner'
UNION
SELECT u.id, b.id FROM users u, bookings b WHERE u.role = 'admin'
"""


def _audit_limit(limit: int | None) -> int:
    if not limit or limit <= 0:
        return 20
    return min(int(limit), 100)


def audit_page(
    audit_logs: DataFrame,
    actor_id: int | None = None,
    action: str | None = None,
    entity_type: str | None = None,
    limit: int | None = 20,
) -> DataFrame:
    """Filtered audit log, newest first, with page numbers and the filtered total."""
    d = audit_logs
    if actor_id is not None:
        d = d.filter(F.col("actor_id") == F.lit(actor_id))
    if action is not None:
        d = d.filter(F.col("action") == F.lit(action))
    if entity_type is not None:
        d = d.filter(F.col("entity_type") == F.lit(entity_type))
    per = _audit_limit(limit)
    d = d.select("id", "created_at")
    ranked = two_level_row_number(
        d, [], F.to_date("created_at"), True, [F.col("created_at").desc_nulls_last(), F.col("id").desc()], "rank"
    )
    total = d.agg(F.count(F.lit(1)).alias("total"))
    return ranked.crossJoin(F.broadcast(total)).select(
        "id",
        F.col("rank").cast("long").alias("rank"),
        F.ceil(F.col("rank") / F.lit(per)).cast("long").alias("page"),
        "total",
    )


AUDIT_PAGE_SQL = """
SELECT id, ROW_NUMBER() OVER w AS rank, CAST(CEIL(ROW_NUMBER() OVER w / 20.0) AS BIGINT) AS page,
       COUNT(*) OVER () AS total
FROM audit_logs WINDOW w AS (ORDER BY created_at DESC NULLS LAST, id DESC)
"""


def audit_metadata(audit_logs: DataFrame) -> DataFrame:
    """One (key, value) row per metadata entry; unparseable or NULL metadata gives one NULL row."""
    m = json_object(F.col("metadata_json"))
    entries = F.coalesce(
        F.map_entries(m), F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("value")))
    )
    return audit_logs.select(
        "id",
        F.explode(entries).alias("e"),
        F.upper(F.col("action")).alias("action_label"),
        F.coalesce(F.col("actor_name"), F.lit("System")).alias("actor_label"),
    ).select("id", F.col("e.key").alias("key"), F.col("e.value").alias("value"), "action_label", "actor_label")


def user_directory(users: DataFrame, role: str | None = None) -> DataFrame:
    """Users (optionally of one role), newest first, without any credential column."""
    u = users if role is None else users.filter(F.col("role") == F.lit(role))
    u = u.select("id", "name", "email", "role", "phone", "created_at")
    ranked = two_level_row_number(
        u, [], F.to_date("created_at"), True, [F.col("created_at").desc_nulls_last(), F.col("id").asc()], "rank"
    )
    return ranked.withColumn("rank", F.col("rank").cast("int"))


USER_DIRECTORY_SQL = """
SELECT id, name, email, role, phone, created_at,
       CAST(ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS LAST, id) AS INTEGER) AS rank
FROM users
"""


def staff_leave_list(staff_leaves: DataFrame, staff: DataFrame) -> DataFrame:
    """Leave rows of each salon's staff (repeats kept), ranked per salon by date then id."""
    st = staff.select(F.col("id").alias("staff_id"), "salon_id")
    j = staff_leaves.join(st, "staff_id").select(F.col("id").alias("leave_id"), "salon_id", "staff_id", "leave_date")
    ranked = two_level_row_number(j, ["salon_id"], F.col("leave_date"), False, [F.col("leave_id").asc()], "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


STAFF_LEAVE_LIST_SQL = """
SELECT l.id AS leave_id, st.salon_id, l.staff_id, l.leave_date,
       CAST(ROW_NUMBER() OVER (PARTITION BY st.salon_id ORDER BY l.leave_date, l.id) AS INTEGER) AS rank
FROM staff_leaves l JOIN staff st ON st.id = l.staff_id
"""


def plan_catalog(plans: DataFrame, salons: DataFrame | None = None) -> DataFrame:
    """All plans, inactive included, by ascending price; a limit of -1 reads as unlimited (NULL).

    With ``salons``, each plan also carries how many salons are on it.
    """
    p = plans.select(
        "id", "name", "price",
        F.when(F.col("max_staff") != -1, F.col("max_staff")).alias("max_staff"),
        F.when(F.col("max_services") != -1, F.col("max_services")).alias("max_services"),
        (F.col("max_staff") == -1).alias("unlimited_staff"),
        (F.col("max_services") == -1).alias("unlimited_services"),
        "features_json", "is_active",
    )
    if salons is not None:
        subs = salons.groupBy(F.col("subscription_plan").alias("name")).agg(F.count(F.lit(1)).alias("salons"))
        p = p.join(subs, "name", "left").withColumn("salons", F.coalesce("salons", F.lit(0)))
    w = Window.orderBy(F.col("price").asc_nulls_last(), F.col("id").asc())
    return p.withColumn("rank", F.row_number().over(w))


def admin_salon_overview(salons, users, bookings, reviews, status: str | None = None) -> DataFrame:
    """Salons newest first with owner name and email, all-time booking count and mean rating."""
    s = salons if status is None else salons.filter(F.col("status") == F.lit(status))
    owners = users.select(F.col("id").alias("owner_id"), F.col("name").alias("owner_name"), F.col("email").alias("owner_email"))
    nb = bookings.groupBy("salon_id").agg(F.count(F.lit(1)).alias("_n"))
    rv = reviews.groupBy("salon_id").agg(F.avg("rating").alias("avg_rating"))
    j = (
        s.select(F.col("id").alias("salon_id"), "owner_id", "created_at")
        .join(owners, "owner_id", "left")
        .join(nb, "salon_id", "left")
        .join(rv, "salon_id", "left")
        .withColumn("total_bookings", F.coalesce("_n", F.lit(0)).cast("long"))
    )
    return global_rank(j, [F.col("created_at").desc_nulls_last(), F.col("salon_id").asc()]).select(
        "salon_id", "owner_name", "owner_email", "total_bookings", "avg_rating", "rank"
    )


ADMIN_SALON_OVERVIEW_SQL = """
WITH nb AS (SELECT salon_id, COUNT(*) AS n FROM bookings GROUP BY salon_id),
rv AS (SELECT salon_id, AVG(rating) AS a FROM reviews GROUP BY salon_id)
SELECT s.id AS salon_id, u.name AS owner_name, u.email AS owner_email, CAST(COALESCE(nb.n, 0) AS BIGINT) AS total_bookings,
       rv.a AS avg_rating, CAST(ROW_NUMBER() OVER (ORDER BY s.created_at DESC NULLS LAST, s.id) AS INTEGER) AS rank
FROM salons s LEFT JOIN users u ON u.id = s.owner_id LEFT JOIN nb ON nb.salon_id = s.id LEFT JOIN rv ON rv.salon_id = s.id
"""


def admin_shortlists(salons: DataFrame, bookings: DataFrame, newest: int = 5, top: int = 6) -> DataFrame:
    """The newest pending salons and the highest-revenue approved salons, ranked within each list."""
    from chairside.operators.analytics import approved_salon_revenue

    pending = salons.filter(F.col("status") == "pending").select(F.col("id").alias("salon_id"), "created_at")
    wp = Window.orderBy(F.col("created_at").desc_nulls_last(), F.col("salon_id").asc())
    p = pending.select(F.lit("pending").alias("list"), F.row_number().over(wp).alias("rank"), "salon_id").filter(F.col("rank") <= newest)
    rev = approved_salon_revenue(salons, bookings)
    wr = Window.orderBy(F.col("revenue").desc(), F.col("salon_id").asc())
    r = rev.select(F.lit("top_revenue").alias("list"), F.row_number().over(wr).alias("rank"), "salon_id").filter(F.col("rank") <= top)
    return p.unionByName(r)


ADMIN_SHORTLISTS_SQL = """
(SELECT 'pending' AS list, CAST(ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS LAST, id) AS INTEGER) AS rank, id AS salon_id
 FROM salons WHERE status = 'pending' QUALIFY rank <= 5)
UNION ALL
(WITH rev AS (SELECT salon_id, SUM(total_price_snapshot) AS r FROM bookings WHERE status <> 'cancelled' GROUP BY salon_id)
 SELECT 'top_revenue', CAST(ROW_NUMBER() OVER (ORDER BY COALESCE(rev.r, 0) DESC, s.id) AS INTEGER) AS rank, s.id
 FROM salons s LEFT JOIN rev ON rev.salon_id = s.id WHERE s.status = 'approved' QUALIFY rank <= 6)
"""
