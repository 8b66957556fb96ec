"""Revenue, commission and utilisation reports for every salon at once.

Three meanings of revenue are kept apart on purpose:
* non-cancelled totals (commission, utilisation, platform revenue);
* completed and confirmed totals (daily and monthly revenue);
* non-cancelled booking lines before discount (top services).

Fact tables are aggregated per key before any join, so a join only ever
meets one row per salon or staff member, and Spark runs each aggregate as a
partial (map-side) plus a final step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from chairside.functions.expressions import (
    DEFAULT_AS_OF,
    as_date,
    half_up_int_ratio,
    non_cancelled,
    realised,
)
from chairside.functions.ranking import global_rank

REVENUE = DecimalType(20, 2)


def zero_revenue():
    return F.lit(0).cast(REVENUE)


def _since(as_of, days: int = 30) -> dt.date:
    return as_date(as_of) - dt.timedelta(days=days)


def salon_revenue(bookings: DataFrame) -> DataFrame:
    """Non-cancelled revenue per salon (salons without bookings absent)."""
    return (
        bookings.filter(non_cancelled())
        .groupBy("salon_id")
        .agg(F.sum("total_price_snapshot").alias("revenue"))
    )


def approved_salon_revenue(salons: DataFrame, bookings: DataFrame) -> DataFrame:
    """Every approved salon with its rate and non-cancelled revenue (0 when idle)."""
    approved = salons.filter(F.col("status") == "approved").select(
        F.col("id").alias("salon_id"), "commission_rate"
    )
    return approved.join(salon_revenue(bookings), "salon_id", "left").withColumn(
        "revenue", F.coalesce(F.col("revenue"), zero_revenue()).cast(REVENUE)
    )


def salon_commission(salons: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per approved salon: rate, non-cancelled revenue and unrounded commission, ranked by revenue."""
    rev = approved_salon_revenue(salons, bookings)
    out = rev.withColumn(
        "commission",
        F.coalesce(F.col("revenue") * F.col("commission_rate") / F.lit(100), F.lit(0)).cast(DecimalType(30, 6)),
    )
    return global_rank(out, [F.col("revenue").desc(), F.col("salon_id").asc()]).select(
        "salon_id", "commission_rate", "revenue", "commission", "rank"
    )


SALON_COMMISSION_SQL = """
WITH rev AS (
  SELECT salon_id, SUM(total_price_snapshot) AS revenue
  FROM bookings WHERE status <> 'cancelled' GROUP BY salon_id
), a AS (
  SELECT s.id AS salon_id, s.commission_rate,
         CAST(COALESCE(r.revenue, 0) AS DECIMAL(20,2)) AS revenue
  FROM salons s LEFT JOIN rev r ON r.salon_id = s.id
  WHERE s.status = 'approved'
)
SELECT salon_id, commission_rate, revenue,
       CAST(COALESCE(revenue * commission_rate * 0.01, 0) AS DECIMAL(30,6)) AS commission,
       CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, salon_id) AS INTEGER) AS rank
FROM a
"""


def commission_total(salons: DataFrame, bookings: DataFrame) -> DataFrame:
    """Commission owed by all approved salons, rounded half-up once at the end."""
    rev = approved_salon_revenue(salons, bookings)
    return rev.agg(
        F.round(
            F.coalesce(F.sum(F.col("revenue") * F.col("commission_rate") / F.lit(100)), F.lit(0)), 2
        ).cast(REVENUE).alias("commission_total")
    )


COMMISSION_TOTAL_SQL = """
WITH rev AS (
  SELECT salon_id, SUM(total_price_snapshot) AS revenue
  FROM bookings WHERE status <> 'cancelled' GROUP BY salon_id
)
SELECT CAST(ROUND(COALESCE(SUM(COALESCE(r.revenue, 0) * s.commission_rate * 0.01), 0), 2) AS DECIMAL(20,2))
       AS commission_total
FROM salons s LEFT JOIN rev r ON r.salon_id = s.id
WHERE s.status = 'approved'
"""


def platform_totals(salons: DataFrame, bookings: DataFrame) -> DataFrame:
    """One header row: salon counts by status, all bookings, non-cancelled revenue."""
    s = salons.agg(
        F.count(F.lit(1)).alias("total_salons"),
        F.count_if(F.col("status") == "approved").alias("approved_salons"),
        F.count_if(F.col("status") == "pending").alias("pending_salons"),
    )
    b = bookings.agg(
        F.count(F.lit(1)).alias("total_bookings"),
        F.coalesce(F.sum(F.when(non_cancelled(), F.col("total_price_snapshot"))), zero_revenue())
        .cast(REVENUE)
        .alias("total_revenue"),
    )
    return s.crossJoin(b)


PLATFORM_TOTALS_SQL = """
SELECT (SELECT COUNT(*) FROM salons) AS total_salons,
       (SELECT COUNT(*) FROM salons WHERE status = 'approved') AS approved_salons,
       (SELECT COUNT(*) FROM salons WHERE status = 'pending') AS pending_salons,
       (SELECT COUNT(*) FROM bookings) AS total_bookings,
       (SELECT CAST(COALESCE(SUM(total_price_snapshot), 0) AS DECIMAL(20,2))
          FROM bookings WHERE status <> 'cancelled') AS total_revenue
"""


def daily_revenue(bookings: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Per salon and date: completed and confirmed revenue from as_of - days on, future included."""
    return (
        bookings.filter(realised() & (F.col("booking_date") >= F.lit(_since(as_of, days))))
        .groupBy("salon_id", "booking_date")
        .agg(
            F.sum("total_price_snapshot").cast(REVENUE).alias("revenue"),
            F.count(F.lit(1)).alias("bookings"),
        )
    )


DAILY_REVENUE_SQL = """
SELECT salon_id, booking_date, CAST(SUM(total_price_snapshot) AS DECIMAL(20,2)) AS revenue,
       COUNT(*) AS bookings
FROM bookings
WHERE status IN ('completed', 'confirmed') AND booking_date >= DATE '2024-12-31' - INTERVAL 30 DAY
GROUP BY salon_id, booking_date
"""


def daily_bookings(bookings: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Platform bookings of any status per date from as_of - days on."""
    return (
        bookings.filter(F.col("booking_date") >= F.lit(_since(as_of, days)))
        .groupBy("booking_date")
        .agg(F.count(F.lit(1)).alias("bookings"))
    )


DAILY_BOOKINGS_SQL = """
SELECT booking_date, COUNT(*) AS bookings FROM bookings
WHERE booking_date >= DATE '2024-12-31' - INTERVAL 30 DAY GROUP BY booking_date
"""


def dense_daily_series(salons: DataFrame, bookings: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Every salon and each of the last ``days`` days ending at as_of, zero-filled."""
    end = as_date(as_of)
    start = end - dt.timedelta(days=days - 1)
    spine = salons.select(
        F.col("id").alias("salon_id"), F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day")
    )
    rev = (
        bookings.filter(realised() & F.col("booking_date").between(F.lit(start), F.lit(end)))
        .groupBy("salon_id", F.col("booking_date").alias("day"))
        .agg(F.sum("total_price_snapshot").alias("revenue"))
    )
    return spine.join(rev, ["salon_id", "day"], "left").select(
        "salon_id", "day", F.coalesce(F.col("revenue"), zero_revenue()).cast(REVENUE).alias("revenue")
    )


DENSE_DAILY_SERIES_SQL = """
WITH spine AS (
  SELECT s.id AS salon_id, CAST(d AS DATE) AS day
  FROM salons s, generate_series(DATE '2024-12-02', DATE '2024-12-31', INTERVAL 1 DAY) g(d)
), rev AS (
  SELECT salon_id, booking_date AS day, SUM(total_price_snapshot) AS revenue FROM bookings
  WHERE status IN ('completed', 'confirmed') GROUP BY ALL
)
SELECT spine.salon_id, spine.day, CAST(COALESCE(rev.revenue, 0) AS DECIMAL(20,2)) AS revenue
FROM spine LEFT JOIN rev ON rev.salon_id = spine.salon_id AND rev.day = spine.day
"""


def status_counts(bookings: DataFrame) -> DataFrame:
    """All-time bookings per salon and stored status."""
    return bookings.groupBy("salon_id", "status").agg(F.count(F.lit(1)).alias("bookings"))


STATUS_COUNTS_SQL = "SELECT salon_id, status, COUNT(*) AS bookings FROM bookings GROUP BY ALL"


def staff_utilization(staff: DataFrame, bookings: DataFrame) -> DataFrame:
    """Every staff row with its non-cancelled booking count and revenue (counts bookings, not time)."""
    load = (
        bookings.filter(non_cancelled() & F.col("staff_id").isNotNull())
        .groupBy("staff_id")
        .agg(F.count(F.lit(1)).alias("bookings"), F.sum("total_price_snapshot").alias("revenue"))
    )
    return (
        staff.select(F.col("id").alias("staff_id"), "salon_id")
        .join(load, "staff_id", "left")
        .select(
            "staff_id",
            "salon_id",
            F.coalesce(F.col("bookings"), F.lit(0)).cast("long").alias("bookings"),
            F.coalesce(F.col("revenue"), zero_revenue()).cast(REVENUE).alias("revenue"),
        )
    )


STAFF_UTILIZATION_SQL = """
WITH load AS (
  SELECT staff_id, COUNT(*) AS n, SUM(total_price_snapshot) AS revenue FROM bookings
  WHERE status <> 'cancelled' AND staff_id IS NOT NULL GROUP BY staff_id
)
SELECT st.id AS staff_id, st.salon_id, CAST(COALESCE(l.n, 0) AS BIGINT) AS bookings,
       CAST(COALESCE(l.revenue, 0) AS DECIMAL(20,2)) AS revenue
FROM staff st LEFT JOIN load l ON l.staff_id = st.id
"""


def owner_kpis(
    salons: DataFrame, bookings: DataFrame, staff: DataFrame, reviews: DataFrame, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Per salon: today's non-cancelled bookings, monthly revenue, active staff, rating to 1 decimal."""
    today = as_date(as_of)
    b = (
        bookings.filter(F.col("booking_date") >= F.lit(_since(today)))
        .groupBy("salon_id")
        .agg(
            F.count_if((F.col("booking_date") == F.lit(today)) & non_cancelled()).alias("today_bookings"),
            F.sum(F.when(realised(), F.col("total_price_snapshot"))).alias("monthly_revenue"),
        )
    )
    st = staff.filter(F.col("is_active")).groupBy("salon_id").agg(F.count(F.lit(1)).alias("active_staff"))
    rv = reviews.groupBy("salon_id").agg(
        F.sum("rating").alias("_rsum"), F.count("rating").alias("_rn")
    )
    out = (
        salons.select(F.col("id").alias("salon_id"))
        .join(b, "salon_id", "left")
        .join(st, "salon_id", "left")
        .join(rv, "salon_id", "left")
    )
    return out.select(
        "salon_id",
        F.coalesce(F.col("today_bookings"), F.lit(0)).cast("long").alias("today_bookings"),
        F.coalesce(F.col("monthly_revenue"), zero_revenue()).cast(REVENUE).alias("monthly_revenue"),
        F.coalesce(F.col("active_staff"), F.lit(0)).cast("long").alias("active_staff"),
        F.coalesce(half_up_int_ratio(F.col("_rsum"), F.col("_rn"), 1), F.lit(0.0)).alias("avg_rating"),
    )


OWNER_KPIS_SQL = """
WITH b AS (
  SELECT salon_id,
         COUNT(*) FILTER (WHERE booking_date = DATE '2024-12-31' AND status <> 'cancelled') AS today_bookings,
         SUM(total_price_snapshot) FILTER (WHERE status IN ('completed','confirmed')) AS monthly_revenue
  FROM bookings WHERE booking_date >= DATE '2024-12-01' GROUP BY salon_id
), st AS (SELECT salon_id, COUNT(*) AS n FROM staff WHERE is_active GROUP BY salon_id),
rv AS (SELECT salon_id, SUM(rating) AS s, COUNT(rating) AS n FROM reviews GROUP BY salon_id)
SELECT s.id AS salon_id, CAST(COALESCE(b.today_bookings, 0) AS BIGINT) AS today_bookings,
       CAST(COALESCE(b.monthly_revenue, 0) AS DECIMAL(20,2)) AS monthly_revenue,
       CAST(COALESCE(st.n, 0) AS BIGINT) AS active_staff,
       COALESCE(CAST(FLOOR((20 * rv.s + rv.n) / (2 * rv.n)) AS DOUBLE) / 10.0, 0.0) AS avg_rating
FROM salons s LEFT JOIN b ON b.salon_id = s.id LEFT JOIN st ON st.salon_id = s.id
LEFT JOIN rv ON rv.salon_id = s.id
"""


def status_share(bookings: DataFrame) -> DataFrame:
    """Each stored status as a whole-number percent of the salon's bookings."""
    counts = status_counts(bookings)
    total = F.sum("bookings").over(Window.partitionBy("salon_id"))
    return counts.select(
        "salon_id",
        "status",
        half_up_int_ratio(F.col("bookings") * 100, total).cast("int").alias("share_pct"),
    )


STATUS_SHARE_SQL = """
WITH c AS (SELECT salon_id, status, COUNT(*) AS n FROM bookings GROUP BY ALL)
SELECT salon_id, status,
       CAST(FLOOR((200 * n + SUM(n) OVER (PARTITION BY salon_id)) / (2 * SUM(n) OVER (PARTITION BY salon_id)))
            AS INTEGER) AS share_pct
FROM c
"""


def relative_to_max(df: DataFrame, value: str, by: list[str] | None = None, name: str = "pct") -> DataFrame:
    """``100 * value / max(group maximum, 1)`` for bar lengths; the whole table is one group by default."""
    v = F.col(value).cast("double")
    if by:
        peak = F.max(v).over(Window.partitionBy(*by))
        return df.withColumn(name, F.lit(100.0) * v / F.greatest(peak, F.lit(1.0)))
    peak = df.agg(F.max(v).alias("__peak"))
    return (
        df.crossJoin(F.broadcast(peak))
        .withColumn(name, F.lit(100.0) * v / F.greatest(F.coalesce(F.col("__peak"), F.lit(1.0)), F.lit(1.0)))
        .drop("__peak")
    )


def salon_revenue_share(salons: DataFrame, bookings: DataFrame) -> DataFrame:
    """Each approved salon's non-cancelled revenue relative to the best salon."""
    rev = approved_salon_revenue(salons, bookings).select("salon_id", "revenue")
    return relative_to_max(rev, "revenue")


RELATIVE_TO_MAX_SQL = """
WITH rev AS (
  SELECT salon_id, SUM(total_price_snapshot) AS revenue
  FROM bookings WHERE status <> 'cancelled' GROUP BY salon_id
), a AS (
  SELECT s.id AS salon_id, CAST(COALESCE(r.revenue, 0) AS DECIMAL(20,2)) AS revenue
  FROM salons s LEFT JOIN rev r ON r.salon_id = s.id WHERE s.status = 'approved'
)
SELECT salon_id, revenue,
       100.0 * CAST(revenue AS DOUBLE) / GREATEST(MAX(CAST(revenue AS DOUBLE)) OVER (), 1.0) AS pct
FROM a
"""


def peak_day(salons: DataFrame, bookings: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Highest-revenue day of the last 30 per salon; the earliest day wins a tie."""
    series = dense_daily_series(salons, bookings, as_of, 30)
    w = Window.partitionBy("salon_id").orderBy(F.col("revenue").desc(), F.col("day").asc())
    return series.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


PEAK_DAY_SQL = (
    "WITH series AS (" + DENSE_DAILY_SERIES_SQL + ") "
    "SELECT salon_id, day, revenue FROM series "
    "QUALIFY ROW_NUMBER() OVER (PARTITION BY salon_id ORDER BY revenue DESC, day) = 1"
)


def top_services(bookings: DataFrame, lines: DataFrame, k: int = 8) -> DataFrame:
    """Per salon the k most booked snapshot names over non-cancelled bookings, with pre-discount revenue."""
    live = bookings.filter(non_cancelled()).select(F.col("id").alias("booking_id"), "salon_id")
    grouped = (
        lines.select("booking_id", "service_name_snapshot", "price_snapshot")
        .join(live, "booking_id")
        .groupBy("salon_id", F.col("service_name_snapshot").alias("service_name"))
        .agg(F.count(F.lit(1)).alias("bookings"), F.sum("price_snapshot").cast(REVENUE).alias("revenue"))
    )
    w = Window.partitionBy("salon_id").orderBy(F.col("bookings").desc(), F.col("service_name").asc_nulls_last())
    return grouped.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


TOP_SERVICES_SQL = """
WITH g AS (
  SELECT b.salon_id, l.service_name_snapshot AS service_name, COUNT(*) AS bookings,
         CAST(SUM(l.price_snapshot) AS DECIMAL(20,2)) AS revenue
  FROM booking_services l JOIN bookings b ON b.id = l.booking_id
  WHERE b.status <> 'cancelled' GROUP BY ALL
)
SELECT salon_id, service_name, bookings, revenue,
       CAST(ROW_NUMBER() OVER (PARTITION BY salon_id ORDER BY bookings DESC, service_name NULLS LAST) AS INTEGER)
       AS rank
FROM g QUALIFY rank <= 8
"""


def owner_dashboard(
    salons: DataFrame,
    bookings: DataFrame,
    lines: DataFrame,
    staff: DataFrame,
    reviews: DataFrame,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """One analytics document per salon: KPIs with revenue by day, status counts, top services, staff load.

    Every nested list is bounded per salon (days in the window, five
    statuses, eight services, the salon's staff).
    """
    kpis = owner_kpis(salons, bookings, staff, reviews, as_of)
    daily = (
        daily_revenue(bookings, as_of)
        .groupBy("salon_id")
        .agg(F.array_sort(F.collect_list(F.struct(F.col("booking_date").alias("date"), "revenue", "bookings"))).alias("daily_revenue"))
    )
    statuses = (
        status_counts(bookings)
        .groupBy("salon_id")
        .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("status", "bookings")))).alias("status_counts"))
    )
    tops = (
        top_services(bookings, lines)
        .groupBy("salon_id")
        .agg(F.array_sort(F.collect_list(F.struct("rank", "service_name", "bookings", "revenue"))).alias("top_services"))
    )
    load = (
        staff_utilization(staff, bookings)
        .join(staff.select(F.col("id").alias("staff_id"), F.col("name").alias("staff_name")), "staff_id")
        .groupBy("salon_id")
        .agg(
            F.array_sort(
                F.collect_list(F.struct((-F.col("bookings")).alias("_order"), "staff_id", "staff_name", "bookings", "revenue"))
            ).alias("_load")
        )
        .select("salon_id", F.transform("_load", lambda s: s.dropFields("_order")).alias("staff_load"))
    )
    empty = F.array()
    return (
        kpis.join(daily, "salon_id", "left")
        .join(statuses, "salon_id", "left")
        .join(tops, "salon_id", "left")
        .join(load, "salon_id", "left")
        .select(
            "salon_id",
            F.struct("today_bookings", "monthly_revenue", "active_staff", "avg_rating").alias("stats"),
            F.coalesce("daily_revenue", empty.cast("array<struct<date:date,revenue:decimal(20,2),bookings:bigint>>")).alias("daily_revenue"),
            F.coalesce("status_counts", F.create_map().cast("map<string,bigint>")).alias("status_counts"),
            F.coalesce("top_services", empty.cast("array<struct<rank:int,service_name:string,bookings:bigint,revenue:decimal(20,2)>>")).alias("top_services"),
            F.coalesce("staff_load", empty.cast("array<struct<staff_id:bigint,staff_name:string,bookings:bigint,revenue:decimal(20,2)>>")).alias("staff_load"),
        )
    )


def admin_dashboard(salons: DataFrame, bookings: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Platform report: one row per approved salon's commission line, carrying the header totals.

    The header and the daily booking series are single rows, broadcast onto
    the salon rows; salons are never gathered into one array.
    """
    header = platform_totals(salons, bookings).crossJoin(commission_total(salons, bookings))
    series = daily_bookings(bookings, as_of).agg(
        F.array_sort(F.collect_list(F.struct(F.col("booking_date").alias("date"), "bookings"))).alias("daily_bookings")
    )
    lines = salon_commission(salons, bookings)
    return lines.crossJoin(F.broadcast(header.crossJoin(series)))
