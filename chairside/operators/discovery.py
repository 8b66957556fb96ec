"""Vendor discovery: listings, search, distance, profiles, hours and reviews.

Child tables (reviews, services, hours, staff, photos) are aggregated per
salon before they meet the salon row, so no join multiplies another.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairside.functions.expressions import DEFAULT_AS_OF, EARTH_RADIUS_KM, as_date, haversine_km
from chairside.functions.ranking import global_rank


def _approved(salons: DataFrame) -> DataFrame:
    return salons.filter(F.col("status") == "approved")


def review_stats(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("salon_id").agg(
        F.avg("rating").alias("avg_rating"), F.count("rating").alias("review_count")
    )


def active_min_price(services: DataFrame) -> DataFrame:
    return services.filter(F.col("is_active")).groupBy("salon_id").agg(F.min("price").alias("min_price"))


def salon_listing(salons: DataFrame, users: DataFrame, reviews: DataFrame, services: DataFrame) -> DataFrame:
    """Approved salons with owner name, rating, review count and lowest active price, by name."""
    owners = users.select(F.col("id").alias("owner_id"), F.col("name").alias("owner_name"))
    base = (
        _approved(salons)
        .select(F.col("id").alias("salon_id"), "name", "owner_id", "city", "category", "lat", "lng")
        .join(owners, "owner_id", "left")
        .join(review_stats(reviews), "salon_id", "left")
        .join(active_min_price(services), "salon_id", "left")
        .select(
            "salon_id",
            "name",
            "owner_name",
            "city",
            "category",
            "lat",
            "lng",
            F.coalesce(F.col("avg_rating"), F.lit(0.0)).alias("avg_rating"),
            F.coalesce(F.col("review_count"), F.lit(0)).cast("long").alias("review_count"),
            F.coalesce(F.col("min_price"), F.lit(0).cast("decimal(10,2)")).cast("decimal(10,2)").alias("min_price"),
        )
    )
    return base


def ranked_listing(salons, users, reviews, services) -> DataFrame:
    lst = salon_listing(salons, users, reviews, services)
    return global_rank(lst, [F.col("name").asc(), F.col("salon_id").asc()]).select(
        "salon_id", "name", "owner_name", "avg_rating", "review_count", "min_price", "rank"
    )


SALON_LISTING_SQL = """
WITH rv AS (SELECT salon_id, AVG(rating) AS avg_rating, COUNT(rating) AS n FROM reviews GROUP BY salon_id),
mp AS (SELECT salon_id, MIN(price) AS min_price FROM services WHERE is_active GROUP BY salon_id)
SELECT s.id AS salon_id, s.name, u.name AS owner_name, COALESCE(rv.avg_rating, 0.0) AS avg_rating,
       CAST(COALESCE(rv.n, 0) AS BIGINT) AS review_count,
       CAST(COALESCE(mp.min_price, 0) AS DECIMAL(10,2)) AS min_price,
       CAST(ROW_NUMBER() OVER (ORDER BY s.name, s.id) AS INTEGER) AS rank
FROM salons s LEFT JOIN users u ON u.id = s.owner_id LEFT JOIN rv ON rv.salon_id = s.id
LEFT JOIN mp ON mp.salon_id = s.id
WHERE s.status = 'approved'
"""


def text_match(q: str | None) -> Column:
    """Literal, case-insensitive substring test on name, city or category (NULL counts as empty)."""
    if not q:
        return F.lit(True)
    needle = F.lower(F.lit(q))
    cols = [F.lower(F.coalesce(F.col(c), F.lit(""))).contains(needle) for c in ("name", "city", "category")]
    return cols[0] | cols[1] | cols[2]


def category_match(category: str | None) -> Column:
    if not category or category == "All":
        return F.lit(True)
    return F.col("category") == F.lit(category)


def salon_text_search(salons: DataFrame, q: str | None) -> DataFrame:
    return _approved(salons).filter(text_match(q)).select(F.col("id").alias("salon_id"), "name")


def salon_category_filter(salons: DataFrame, category: str | None) -> DataFrame:
    return _approved(salons).filter(category_match(category)).select(F.col("id").alias("salon_id"), "category")


def distance_from(lat: float, lng: float) -> Column:
    return haversine_km(F.lit(float(lat)), F.lit(float(lng)), F.col("lat").cast("double"), F.col("lng").cast("double"))


def salon_radius_filter(salons: DataFrame, lat: float, lng: float, radius_km: float = 50.0) -> DataFrame:
    """Approved salons within ``radius_km`` of the point, with their great-circle distance."""
    return (
        _approved(salons)
        .select(F.col("id").alias("salon_id"), distance_from(lat, lng).alias("distance_km"))
        .filter(F.col("distance_km") <= F.lit(float(radius_km)))
    )


def salon_search(
    salons: DataFrame,
    users: DataFrame,
    reviews: DataFrame,
    services: DataFrame,
    search: str | None = None,
    category: str | None = None,
    lat: float | None = None,
    lng: float | None = None,
    radius_km: float = 50.0,
    sort: str | None = None,
) -> DataFrame:
    """The listing filtered by text, category and (with both coordinates) distance, then ranked."""
    lst = salon_listing(salons, users, reviews, services).filter(text_match(search) & category_match(category))
    located = lat is not None and lng is not None
    if located:
        lst = lst.withColumn("distance_km", distance_from(lat, lng)).filter(F.col("distance_km") <= F.lit(float(radius_km)))
    else:
        lst = lst.withColumn("distance_km", F.lit(None).cast("double"))
    tail = [F.col("name").asc(), F.col("salon_id").asc()]
    if sort == "rating":
        order = [F.col("avg_rating").desc(), *tail]
    elif sort == "nearest" and located:
        order = [F.col("distance_km").asc(), *tail]
    else:
        order = tail
    return global_rank(lst, order).select("salon_id", "avg_rating", "distance_km", "rank")


# --- searches for a whole table of requests -------------------------------------------

_MAX_LEVEL = 15  # cells of 2**15 km cover the whole sphere
_SHARES = 16  # tasks that can share the requests around one place or for one text
_TOGETHER = 1000  # equal requests answered in one row


def _cartesian(lat: Column, lng: Column) -> tuple[Column, Column, Column]:
    la, lo = F.radians(lat), F.radians(lng)
    r = F.lit(EARTH_RADIUS_KM)
    return r * F.cos(la) * F.cos(lo), r * F.cos(la) * F.sin(lo), r * F.sin(la)


def _cell(v: Column, level: Column) -> Column:
    return F.floor(v / F.pow(F.lit(2.0), level)).cast("long")


def _cells(lat: Column, lng: Column, level: Column) -> list[Column]:
    return [_cell(v, level).alias(c) for v, c in zip(_cartesian(lat, lng), ("cx", "cy", "cz"), strict=True)]


def _together(requests: DataFrame, *same: str) -> DataFrame:
    """Requests equal in the columns ``same`` as rows with up to 1,000 of them in ``asked``, dealt into shares."""
    alike = requests.groupBy(*same).agg(F.collect_list(F.struct("seq")).alias("_all"))
    parts = F.transform(F.sequence(F.lit(1), F.size("_all"), F.lit(_TOGETHER)), lambda i: F.slice("_all", i, _TOGETHER))
    return alike.select(*same, F.explode(parts).alias("asked")).withColumn("share", F.pmod(F.xxhash64(F.col("asked")[0]["seq"]), F.lit(_SHARES)))


def _with_salons(requests: DataFrame, wanted: DataFrame, placed: DataFrame, place: list[str], keys: list[str]) -> DataFrame:
    """``requests`` with the ``salons`` that ``wanted`` finds for their ``keys`` by ``place``, as one list; NULL if none.

    Only these lists and the requests move between tasks, never a row per request and salon.
    """
    lists = wanted.join(placed, place).groupBy(*keys).agg(F.collect_list("salon").alias("salons"))
    return requests.join(lists, keys, "left")


def _with_salons_around(points: DataFrame, salons: DataFrame) -> DataFrame:
    """``points`` with all ``salons`` that may lie within their radius.

    Each point picks a cell level whose edge (2**level km) is at least its
    radius, salons are placed in a cell at every level, and a cell with points
    probes the 27 cells around it in 3-D. A chord is never longer than its
    arc, so every salon within the radius lies in a probed cell.
    """
    level = F.greatest(F.lit(0), F.least(F.lit(_MAX_LEVEL), F.ceil(F.log2(F.greatest(F.col("radius_km"), F.lit(1.0)))).cast("int")))
    cell = ["level", "cx", "cy", "cz"]
    points = points.withColumn("level", level).select("*", *_cells(F.col("lat"), F.col("lng"), F.col("level")))
    wanted = points.select(*cell, "share").distinct()
    for c in cell[1:]:
        wanted = wanted.select("*", F.explode(F.array(*[F.col(c) + d for d in (-1, 0, 1)])).alias(f"near_{c}"))
    placed = salons.select("salon", F.explode(F.sequence(F.lit(0), F.lit(_MAX_LEVEL))).alias("level")).select(
        "salon", "level", *[c.alias(f"near_{n}") for c, n in zip(_cells(F.col("salon.lat"), F.col("salon.lng"), F.col("level")), cell[1:], strict=True)]
    )
    return _with_salons(points, wanted, placed, ["level", *[f"near_{c}" for c in cell[1:]]], [*cell, "share"])


def _km_to(salon: Column) -> Column:
    return haversine_km(F.col("lat"), F.col("lng"), salon["lat"], salon["lng"])


def _position() -> list[Column]:
    return [F.col(c).cast("double").alias(c) for c in ("lat", "lng")]


def salons_near(points: DataFrame, salons: DataFrame) -> DataFrame:
    """For every search point, the approved salons within its radius, ranked by distance.

    Exact, without a nested loop: a point meets the salons of the cells around
    it, and the great-circle distance filters and ranks them within its row.
    """
    s = _approved(salons).select(F.struct(F.col("id").alias("salon_id"), *_position()).alias("salon"))
    met = _with_salons_around(_together(points, "lat", "lng", "radius_km"), s)
    far = F.transform("salons", lambda s: F.struct(_km_to(s).alias("distance_km"), s["salon_id"].alias("salon_id")))
    near = F.sort_array(F.filter(far, lambda s: s["distance_km"] <= F.col("radius_km")))
    ranked = met.select("asked", F.posexplode_outer(near).alias("_place", "_near")).filter(F.col("_place").isNotNull())
    return ranked.select(F.explode("asked").alias("_asked"), "_place", "_near").select(
        "_asked.seq", "_near.salon_id", "_near.distance_km", (F.col("_place") + 1).alias("rank")
    )


def _beginnings(text: Column, length: int = 3) -> Column:
    """Every part of ``text`` of up to ``length`` characters, and the empty one."""
    text = F.lower(F.coalesce(text, F.lit("")))
    places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    return F.flatten(F.transform(places, lambda i: F.array(*[F.substring(text, i, F.lit(n)) for n in range(length + 1)])))


def salon_search_log(searches: DataFrame, salons: DataFrame, reviews: DataFrame) -> DataFrame:
    """The salons that each logged search finds, in the order asked for.

    Equal query strings are searched together. A search without a location
    meets only salons that contain the first three characters of its text; one
    with a location meets the salons around it. All conditions are then checked
    and the salons sorted within the search's row.
    """
    asked = _together(searches, *[c for c in searches.columns if c != "seq"]).withColumn("text", F.lower("search"))
    texts = ("name", "city", "category")
    s = _approved(salons).join(review_stats(reviews).withColumnRenamed("salon_id", "id"), "id", "left").select(
        F.struct(
            F.col("id").alias("salon_id"), *texts, *_position(), (-F.coalesce("avg_rating", F.lit(0.0))).alias("by_rating"),
            *[F.lower(F.coalesce(c, F.lit(""))).alias(f"{c}_text") for c in texts],
        ).alias("salon")
    )
    located = F.col("lat").isNotNull() & F.col("lng").isNotNull()
    by_text = asked.filter(~located).withColumn("part", F.substring("text", 1, 3))
    parts = F.array_distinct(F.concat(*[_beginnings(F.col(f"salon.{c}")) for c in texts]))
    by_text = _with_salons(by_text, by_text.select("part", "share").distinct(), s.withColumn("part", F.explode(parts)), ["part"], ["part", "share"])
    by_place = _with_salons_around(asked.filter(located), s)

    def found(near):
        def fits(s):
            right = F.col("category").isin("", "All") | (F.col("category") == s["category"])
            said = [s[f"{c}_text"].contains(F.col("text")) for c in texts]
            fine = right & (said[0] | said[1] | said[2])
            return fine & (_km_to(s) <= F.col("radius_km")) if near else fine

        def order(s):
            first = F.when(F.col("sort") == "rating", s["by_rating"])
            if near:
                first = first.when(F.col("sort") == "nearest", _km_to(s))
            return F.struct(first.otherwise(F.lit(0.0)).alias("first"), s["name"].alias("name"), s["salon_id"].alias("salon_id"))

        return F.sort_array(F.transform(F.filter("salons", fits), order))["salon_id"]

    lists = by_text.select("asked", found(False).alias("_found")).unionByName(by_place.select("asked", found(True).alias("_found")))
    return lists.select(F.explode("asked").alias("_asked"), F.coalesce("_found", F.array().cast("array<bigint>")).alias("salon_ids")).select(
        "_asked.seq", "salon_ids"
    )


# --- owners, hours, reviews ------------------------------------------------------------


def owner_salon(salons: DataFrame) -> DataFrame:
    """The salon each owner manages: the lowest id when they own several."""
    return salons.filter(F.col("owner_id").isNotNull()).groupBy("owner_id").agg(F.min("id").alias("salon_id"))


OWNER_SALON_SQL = "SELECT owner_id, MIN(id) AS salon_id FROM salons WHERE owner_id IS NOT NULL GROUP BY owner_id"


def one_hours_row(salon_hours: DataFrame) -> DataFrame:
    """At most one hours row per salon and weekday (the lowest id wins a repeat)."""
    w = Window.partitionBy("salon_id", "day_of_week").orderBy("id")
    return salon_hours.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def weekly_hours(salons: DataFrame, salon_hours: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Seven weekday rows per salon; a missing weekday is closed; open_today looks at the day only."""
    today = (as_date(as_of).isoweekday()) % 7
    spine = salons.select(F.col("id").alias("salon_id"), F.explode(F.sequence(F.lit(0), F.lit(6))).alias("day_of_week"))
    h = one_hours_row(salon_hours).select("salon_id", "day_of_week", "open_min", "close_min", "is_closed", F.lit(True).alias("_stored"))
    j = spine.join(h, ["salon_id", "day_of_week"], "left")
    is_closed = F.when(F.col("_stored").isNull(), F.lit(True)).otherwise(F.col("is_closed"))
    return j.select(
        "salon_id",
        "day_of_week",
        "open_min",
        "close_min",
        is_closed.alias("is_closed"),
        ((F.col("day_of_week") == F.lit(today)) & ~F.coalesce(is_closed, F.lit(False))).alias("open_today"),
    )


WEEKLY_HOURS_SQL = """
WITH h AS (SELECT * FROM salon_hours QUALIFY ROW_NUMBER() OVER (PARTITION BY salon_id, day_of_week ORDER BY id) = 1),
spine AS (SELECT s.id AS salon_id, CAST(d AS INTEGER) AS day_of_week FROM salons s, range(0, 7) r(d))
SELECT spine.salon_id, spine.day_of_week, h.open_min, h.close_min,
       CASE WHEN h.id IS NULL THEN TRUE ELSE h.is_closed END AS is_closed,
       (spine.day_of_week = 2 AND NOT COALESCE(CASE WHEN h.id IS NULL THEN TRUE ELSE h.is_closed END, FALSE)) AS open_today
FROM spine LEFT JOIN h ON h.salon_id = spine.salon_id AND h.day_of_week = spine.day_of_week
"""


def recent_reviews(reviews: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """Newest k reviews per salon with the reviewer's name; reviews without a user drop first."""
    names = users.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"))
    j = reviews.join(names, "customer_id")
    w = Window.partitionBy("salon_id").orderBy(F.col("created_at").desc_nulls_last(), F.col("id").desc())
    return (
        j.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("salon_id", "rank", F.col("id").alias("review_id"), "rating", "customer_name")
    )


RECENT_REVIEWS_SQL = """
SELECT r.salon_id, CAST(ROW_NUMBER() OVER (PARTITION BY r.salon_id ORDER BY r.created_at DESC NULLS LAST, r.id DESC) AS INTEGER) AS rank,
       r.id AS review_id, r.rating, u.name AS customer_name
FROM reviews r JOIN users u ON u.id = r.customer_id
QUALIFY rank <= 10
"""


def rating_histogram(salons: DataFrame, reviews: DataFrame, users: DataFrame, last_n: int | None = 10) -> DataFrame:
    """Zero-filled 1-5 star counts per salon over its newest ``last_n`` reviews (all when None)."""
    known = reviews.join(users.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    if last_n is not None:
        w = Window.partitionBy("salon_id").orderBy(F.col("created_at").desc_nulls_last(), F.col("id").desc())
        known = known.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= last_n)
    counts = known.groupBy("salon_id", F.col("rating").alias("stars")).agg(F.count(F.lit(1)).alias("reviews"))
    spine = salons.select(F.col("id").alias("salon_id"), F.explode(F.sequence(F.lit(1), F.lit(5))).alias("stars"))
    return spine.join(counts, ["salon_id", "stars"], "left").select(
        "salon_id", "stars", F.coalesce(F.col("reviews"), F.lit(0)).cast("long").alias("reviews")
    )


RATING_HISTOGRAM_SQL = """
WITH k AS (
  SELECT r.* FROM reviews r WHERE r.customer_id IN (SELECT id FROM users)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY r.salon_id ORDER BY r.created_at DESC NULLS LAST, r.id DESC) <= 10
), c AS (SELECT salon_id, rating AS stars, COUNT(*) AS n FROM k GROUP BY ALL),
spine AS (SELECT s.id AS salon_id, CAST(d AS INTEGER) AS stars FROM salons s, range(1, 6) r(d))
SELECT spine.salon_id, spine.stars, CAST(COALESCE(c.n, 0) AS BIGINT) AS reviews
FROM spine LEFT JOIN c ON c.salon_id = spine.salon_id AND c.stars = spine.stars
"""


# --- catalogue ---------------------------------------------------------------------------


def _catalog_order() -> list[Column]:
    return [F.col("category").asc_nulls_first(), F.col("name").asc_nulls_first(), F.col("id").asc()]


def service_catalog(services: DataFrame, active_only: bool = True) -> DataFrame:
    """Services per salon in catalogue order (category, name, id; binary, nulls first)."""
    s = services.filter(F.col("is_active")) if active_only else services
    w = Window.partitionBy("salon_id").orderBy(*_catalog_order())
    return s.select(F.col("id").alias("service_id"), "salon_id", F.row_number().over(w).alias("rank"))


SERVICE_CATALOG_SQL = """
SELECT id AS service_id, salon_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY salon_id ORDER BY category NULLS FIRST, name NULLS FIRST, id) AS INTEGER) AS rank
FROM services WHERE is_active
"""


def service_categories(services: DataFrame, active_only: bool = True) -> DataFrame:
    """Distinct categories per salon (as stored; NULL is a group) with counts and ascending ids."""
    s = services.filter(F.col("is_active")) if active_only else services
    return s.groupBy("salon_id", "category").agg(
        F.count(F.lit(1)).alias("services"), F.sort_array(F.collect_list("id")).alias("service_ids")
    )


SERVICE_CATEGORIES_SQL = """
SELECT salon_id, category, COUNT(*) AS services, list_sort(list(id)) AS service_ids
FROM services WHERE is_active GROUP BY ALL
"""


def staff_skills(skills: DataFrame, services: DataFrame) -> DataFrame:
    """Per staff member the sorted list of (service id, name) skills, inactive services included."""
    named = skills.join(services.select(F.col("id").alias("service_id"), F.col("name").alias("service_name")), "service_id")
    return named.groupBy("staff_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("service_id").alias("id"), F.col("service_name").alias("name")))).alias("services")
    )


def staff_roster(staff: DataFrame, services: DataFrame, skills: DataFrame, active_only: bool = False) -> DataFrame:
    """Staff per salon by name, each with its skills; no skills gives []."""
    st = staff.filter(F.col("is_active")) if active_only else staff
    empty = F.array().cast("array<struct<id:bigint,name:string>>")
    out = st.select(F.col("id").alias("staff_id"), "salon_id", "name", "is_active").join(
        staff_skills(skills, services), "staff_id", "left"
    )
    w = Window.partitionBy("salon_id").orderBy(F.col("name").asc_nulls_first(), F.col("staff_id").asc())
    return out.select(
        "staff_id", "salon_id", "name", "is_active",
        F.coalesce(F.col("services"), empty).alias("services"),
        F.row_number().over(w).alias("rank"),
    )


def primary_photo(photos: DataFrame, fallback: bool = True) -> DataFrame:
    """One photo per salon: the flagged one (lowest display order, then id).

    Without ``fallback`` a salon with no flagged photo has none (the listing);
    with it the first photo by display order stands in (the profile).
    """
    p = photos if fallback else photos.filter(F.col("is_primary"))
    w = Window.partitionBy("salon_id").orderBy(
        F.coalesce(F.col("is_primary"), F.lit(False)).desc(), F.col("display_order").asc_nulls_last(), F.col("id").asc()
    )
    return (
        p.withColumn("_rn", F.row_number().over(w))
        .filter("_rn = 1")
        .select("salon_id", F.col("id").alias("photo_id"), "url", F.coalesce(F.col("is_primary"), F.lit(False)).alias("is_primary"))
    )


def _photo_lists(photos: DataFrame | None) -> DataFrame | None:
    if photos is None:
        return None
    return photos.groupBy("salon_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    (~F.coalesce(F.col("is_primary"), F.lit(False))).alias("_not_primary"),
                    F.coalesce(F.col("display_order"), F.lit(0)).alias("display_order"),
                    "id", "url", "caption",
                )
            )
        ).alias("_photos")
    ).select("salon_id", F.transform("_photos", lambda p: p.dropFields("_not_primary")).alias("photos"))


_PHOTO_T = "array<struct<display_order:int,id:bigint,url:string,caption:string>>"


def profile_preview(
    salons: DataFrame, services: DataFrame, photos: DataFrame | None = None, n_services: int = 3, n_photos: int = 5
) -> DataFrame:
    """Per salon: the first active services in catalogue order, the first photos, the lowest active price.

    A salon without active services has an empty list and no price.
    """
    active = services.filter(F.col("is_active"))
    lists = active.groupBy("salon_id").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("category").alias("category"), F.col("name").alias("name"), F.col("id").alias("id"), F.col("price").alias("price")
        ))).alias("_svc"),
        F.min("price").alias("min_price"),
    )
    no_services = F.array().cast(lists.schema["_svc"].dataType)
    out = salons.select(F.col("id").alias("salon_id")).join(lists, "salon_id", "left").select(
        "salon_id",
        F.transform(F.slice(F.coalesce("_svc", no_services), 1, n_services), lambda s: F.struct(s["id"].alias("id"), s["name"].alias("name"), s["price"].alias("price"))).alias("popular_services"),
        F.col("min_price").cast("decimal(10,2)").alias("min_price"),
    )
    ph = _photo_lists(photos)
    if ph is None:
        return out.withColumn("photos", F.array().cast(_PHOTO_T))
    return out.join(ph, "salon_id", "left").withColumn(
        "photos", F.slice(F.coalesce(F.col("photos"), F.array().cast(_PHOTO_T)), 1, n_photos)
    )


def salon_profile(
    salons: DataFrame,
    users: DataFrame,
    reviews: DataFrame,
    salon_hours: DataFrame,
    services: DataFrame,
    staff: DataFrame,
    skills: DataFrame,
    photos: DataFrame | None = None,
    k_reviews: int = 10,
) -> DataFrame:
    """Full nested profile of every salon of any status.

    Owner, rating and review count, hours by weekday, active services in
    catalogue order, active staff with their skills, photos (primary first,
    then display order) and the newest reviews. Each list is built per salon
    with ``collect_list`` and sorted, then joined to the salon row.
    """
    owners = users.select(F.col("id").alias("owner_id"), F.struct(F.col("name"), F.col("email")).alias("owner"))
    hours = one_hours_row(salon_hours).groupBy("salon_id").agg(
        F.array_sort(F.collect_list(F.struct("day_of_week", "open_min", "close_min", "is_closed"))).alias("hours")
    )
    svc = services.filter(F.col("is_active")).groupBy("salon_id").agg(
        F.array_sort(F.collect_list(F.struct("category", "name", "id", "price", "duration_min", "description"))).alias("services")
    )
    roster = staff_roster(staff, services, skills, active_only=True).groupBy("salon_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "staff_id", "name", "services"))).alias("staff")
    )
    recent = recent_reviews(reviews, users, k_reviews).groupBy("salon_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "review_id", "rating", "customer_name"))).alias("recent_reviews")
    )
    out = (
        salons.select(F.col("id").alias("salon_id"), "owner_id", "name", "slug", "description", "address", "city", "lat", "lng",
                      "category", "phone", "email", "website", "status", "commission_rate")
        .join(owners, "owner_id", "left")
        .join(review_stats(reviews), "salon_id", "left")
        .join(hours, "salon_id", "left")
        .join(svc, "salon_id", "left")
        .join(roster, "salon_id", "left")
        .join(recent, "salon_id", "left")
    )
    ph = _photo_lists(photos)
    if ph is not None:
        out = out.join(ph, "salon_id", "left")
    else:
        out = out.withColumn("photos", F.lit(None).cast(_PHOTO_T))
    return out.select(
        "salon_id", "name", "slug", "status", "city", "category", "owner",
        F.coalesce("avg_rating", F.lit(0.0)).alias("avg_rating"),
        F.coalesce("review_count", F.lit(0)).cast("long").alias("review_count"),
        F.coalesce("hours", F.array().cast("array<struct<day_of_week:int,open_min:int,close_min:int,is_closed:boolean>>")).alias("hours"),
        F.coalesce("services", F.array().cast("array<struct<category:string,name:string,id:bigint,price:decimal(10,2),duration_min:int,description:string>>")).alias("services"),
        F.coalesce("staff", F.array().cast("array<struct<rank:int,staff_id:bigint,name:string,services:array<struct<id:bigint,name:string>>>>")).alias("staff"),
        F.coalesce("photos", F.array().cast(_PHOTO_T)).alias("photos"),
        F.coalesce("recent_reviews", F.array().cast("array<struct<rank:int,review_id:bigint,rating:int,customer_name:string>>")).alias("recent_reviews"),
    )
