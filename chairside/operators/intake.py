"""Booking intake for a whole table of requests: pricing, staff, coupons, admission.

``admit_bookings`` returns what the live service would answer if it handled
the requests one at a time in ``seq`` order, against the stored bookings and
the requests it accepted before. Two kinds of dependency make that order
matter:

* a request holds its staff member's interval, so later requests of the same
  (staff, date) can clash with it; a JVM-side ``aggregate`` over a group's
  requests keeps the disjoint intervals accepted so far;
* a coupon's remaining uses tie groups together. The fold first assumes no
  cap binds. The earliest acceptance that overshoots some code's cap is then
  the first wrong decision, and everything before it is final, so that code
  is closed from there on and the groups are folded again. This repeats once
  per code that runs out within the batch, with the static checks saved
  before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.functions.expressions import non_cancelled, non_empty
from chairside.functions.ranking import seq_block, two_level_row_number
from chairside.operators.availability import leave_days
from chairside.sources.files import cut

MONEY_T = "decimal(10,2)"


def _approved_ids(salons: DataFrame) -> DataFrame:
    return salons.filter(F.col("status") == "approved").select(F.col("id").alias("salon_id"))


def basket_quote(requests: DataFrame, salons: DataFrame, services: DataFrame) -> DataFrame:
    """Subtotal, minutes and end time over each request's distinct active services of an approved salon."""
    listed = requests.join(_approved_ids(salons), "salon_id", "left_semi").select(
        "seq", "salon_id", F.explode("service_ids").alias("service_id")
    )
    svc = services.filter(F.col("is_active")).select(F.col("id").alias("service_id"), "salon_id", "price", "duration_min")
    sums = listed.join(svc, ["service_id", "salon_id"]).groupBy("seq").agg(
        F.sum("price").alias("_sub"), F.sum("duration_min").alias("_min")
    )
    return sums.join(requests.select("seq", "start_min"), "seq").select(
        "seq",
        F.col("_sub").cast(MONEY_T).alias("subtotal"),
        F.col("_min").cast("int").alias("minutes"),
        (F.col("start_min") + F.col("_min")).cast("int").alias("end_min"),
    )


def first_active_staff(staff: DataFrame) -> DataFrame:
    return staff.filter(F.col("is_active")).groupBy("salon_id").agg(F.min("id").alias("_first_staff"))


def assign_staff(requests: DataFrame, staff: DataFrame) -> DataFrame:
    """The requested staff id, else the salon's lowest-id active staff member (busy or not), else NULL."""
    return (
        requests.filter(F.col("salon_id").isNotNull())
        .join(first_active_staff(staff), "salon_id", "left")
        .select("seq", F.coalesce(F.col("staff_id"), F.col("_first_staff")).alias("staff_id"))
    )


def leave_conflicts(requests: DataFrame, staff: DataFrame, staff_leaves: DataFrame) -> DataFrame:
    """Requests whose resolved staff member is on leave that date (repeated leave rows count once)."""
    assigned = assign_staff(requests, staff).join(requests.select("seq", F.col("booking_date").alias("date")), "seq")
    return assigned.join(leave_days(staff_leaves), ["staff_id", "date"], "left_semi").select("seq")


def stored_clashes(candidates: DataFrame, bookings: DataFrame) -> DataFrame:
    """Candidates (seq, staff_id, date, start_min, end_min) meeting a stored non-cancelled booking."""
    b = bookings.filter(non_cancelled() & F.col("staff_id").isNotNull()).select(
        F.col("staff_id").alias("b_staff"), F.col("booking_date").alias("b_date"),
        F.col("start_min").alias("b_start"), F.col("end_min").alias("b_end"),
    )
    cond = (
        (candidates.staff_id == b.b_staff)
        & (candidates.date == b.b_date)
        & (b.b_start < candidates.end_min)
        & (b.b_end > candidates.start_min)
    )
    return candidates.join(b, cond, "left_semi").select("seq")


def booking_overlaps(requests, salons, services, staff, bookings) -> DataFrame:
    """Requests whose [start, end) meets a stored non-cancelled booking of the same staff and date."""
    q = basket_quote(requests, salons, services).select("seq", "end_min")
    cand = (
        assign_staff(requests, staff)
        .filter(F.col("staff_id").isNotNull())
        .join(requests.select("seq", F.col("booking_date").alias("date"), "start_min"), "seq")
        .join(q, "seq")
    )
    return stored_clashes(cand, bookings)


def coupon_lookup(coupons: DataFrame) -> DataFrame:
    """Active coupons by exact code (the lowest id if a code repeats). Fixed-size, so broadcast."""
    active = coupons.filter(F.coalesce(F.col("is_active"), F.lit(False)))
    best = active.groupBy("code").agg(F.min_by(F.struct(*[c for c in coupons.columns if c != "code"]), F.col("id")).alias("c"))
    return F.broadcast(best.select(F.col("code").alias("c_code"), "c.*"))


def _coupon_reason(subtotal, requested_at) -> F.Column:
    uses = F.coalesce(F.col("uses_count"), F.lit(0))
    cap = F.coalesce(F.col("max_uses"), F.lit(0))
    return (
        F.when(F.col("c_code").isNull(), F.lit("invalid"))
        .when(uses >= cap, F.lit("limit"))
        .when(F.col("expires_at") < requested_at, F.lit("expired"))
        .when(subtotal < F.col("min_booking_amount"), F.lit("minimum"))
    )


def coupon_check(requests: DataFrame, quotes: DataFrame, coupons: DataFrame) -> DataFrame:
    """First coupon failure of each quoted request with a code: invalid, limit, expired or minimum."""
    q = (
        requests.filter(non_empty(F.col("coupon_code")))
        .select("seq", "requested_at", F.upper(F.col("coupon_code")).alias("code"))
        .join(quotes.select("seq", "subtotal"), "seq")
    )
    c = coupon_lookup(coupons)
    j = q.join(c, q.code == c.c_code, "left")
    return j.select("seq", "code", _coupon_reason(F.col("subtotal"), F.col("requested_at")).alias("reason"), "subtotal",
                    "discount_type", "discount_value", "uses_count", "max_uses")


def discount_amount(subtotal, discount_type, value) -> F.Column:
    """Percent: subtotal * value / 100; fixed: min(value, subtotal); half-up to cents."""
    v = F.coalesce(value, F.lit(0))
    raw = F.when(discount_type == "percent", subtotal * v / F.lit(100)).when(discount_type == "fixed", F.least(v, subtotal))
    return F.round(F.coalesce(raw, F.lit(0)), 2).cast(MONEY_T)


def net_total(subtotal, discount) -> F.Column:
    return F.greatest(F.lit(0).cast(MONEY_T), subtotal - discount).cast(MONEY_T)


def coupon_discount(checked: DataFrame) -> DataFrame:
    """Discount and total for checked requests whose coupon passed."""
    ok = checked.filter(F.col("reason").isNull())
    d = discount_amount(F.col("subtotal"), F.col("discount_type"), F.col("discount_value"))
    return ok.select("seq", d.alias("discount"), net_total(F.col("subtotal"), d).alias("total"))


def coupon_redemption(checked: DataFrame) -> DataFrame:
    """Grant uses in seq order per code while stored uses plus earlier grants stay below the cap."""
    cand = checked.filter(F.col("reason").isNull() | (F.col("reason") == "limit"))
    ranked = two_level_row_number(cand, ["code"], seq_block(F.col("seq")), False, [F.col("seq").asc()], "_n")
    room = F.coalesce(F.col("max_uses"), F.lit(0)) - F.coalesce(F.col("uses_count"), F.lit(0))
    return ranked.select("seq", "code", (F.col("reason").isNull() & (F.col("_n") <= room)).alias("granted"))


def coupon_uses(coupons: DataFrame, grants: DataFrame) -> DataFrame:
    """Next coupons table: each code's uses_count plus the uses granted."""
    g = grants.filter("granted").groupBy(F.col("code").alias("_code")).agg(F.count(F.lit(1)).alias("_g"))
    return coupons.join(g, coupons.code == g._code, "left").select(
        *[c for c in coupons.columns if c != "uses_count"],
        (F.coalesce(F.col("uses_count"), F.lit(0)) + F.coalesce(F.col("_g"), F.lit(0))).cast("int").alias("uses_count"),
    ).select(*coupons.columns)


# --- serial admission --------------------------------------------------------------------

# The requests of a group that get their interval, in seq order. They are disjoint, so a day holds few of them,
# however many requests there are.
_ACCEPTED = """
aggregate(
  filter(rs, r -> r.elig),
  cast(array() as array<struct<seq:bigint,s:int,e:int,elig:boolean>>),
  (taken, r) -> IF(exists(taken, a -> a.s < r.e AND a.e > r.s), taken, concat(taken, array(r))))
"""
# A request clashes with those accepted before it.
_DECIDED = """
transform(rs, r -> named_struct(
  'seq', r.seq,
  'elig', r.elig,
  'ov', exists(taken, a -> a.seq < r.seq AND a.s < r.e AND a.e > r.s)))
"""


def admission_checks(requests, salons, services, staff, staff_leaves, bookings, coupons) -> DataFrame:
    """Per request, every check that does not depend on other requests of the batch."""
    quote = basket_quote(requests, salons, services)
    known_staff = staff.select(F.col("id").alias("staff_id"), F.lit(True).alias("_known"))
    approved = _approved_ids(salons).withColumn("_approved", F.lit(True))
    leave = leave_days(staff_leaves).select(F.col("staff_id").alias("resolved_staff"), "date", F.lit(True).alias("_leave"))
    r = (
        requests.join(approved, "salon_id", "left")
        .join(quote, "seq", "left")
        .join(first_active_staff(staff), "salon_id", "left")
        .join(known_staff, "staff_id", "left")
        .withColumn("resolved_staff", F.coalesce(F.col("staff_id"), F.col("_first_staff")))
        .withColumn("date", F.col("booking_date"))
        .join(leave, ["resolved_staff", "date"], "left")
        .withColumn("has_code", non_empty(F.col("coupon_code")))
        .withColumn("code", F.when(F.col("has_code"), F.upper(F.col("coupon_code"))))
    )
    c = coupon_lookup(coupons)
    r = r.join(c, r.code == c.c_code, "left")
    missing = (
        F.col("salon_id").isNull() | F.col("booking_date").isNull() | F.col("start_min").isNull()
        | ~non_empty(F.col("start_time")) | (F.col("listed_services") == 0)
    )
    early = (
        F.when(missing, F.lit("missing_fields"))
        .when(F.col("_approved").isNull(), F.lit("salon_not_found"))
        .when(F.col("subtotal").isNull(), F.lit("no_services"))
        .when(F.col("resolved_staff").isNotNull() & F.col("_leave").isNotNull(), F.lit("on_leave"))
    )
    r = r.withColumn("early_reason", early)
    cand = r.filter(F.col("early_reason").isNull() & F.col("resolved_staff").isNotNull()).select(
        "seq", F.col("resolved_staff").alias("staff_id"), "date", "start_min", "end_min"
    )
    clashes = stored_clashes(cand, bookings).withColumn("stored_overlap", F.lit(True))
    r = r.join(clashes, "seq", "left")
    coupon_fail = F.col("has_code") & _coupon_reason(F.col("subtotal"), F.col("requested_at")).isNotNull()
    room = F.coalesce(F.col("max_uses"), F.lit(0)) - F.coalesce(F.col("uses_count"), F.lit(0))
    return r.select(
        "seq", "requested_at", "customer_id", "salon_id", "booking_date", "start_min", "end_min", "service_ids",
        "coupon_code", "code", "has_code", "notes", "payment_method", "subtotal", "resolved_staff",
        "early_reason", F.coalesce("stored_overlap", F.lit(False)).alias("stored_overlap"),
        coupon_fail.alias("coupon_static_fail"),
        F.when(F.col("has_code"), room).alias("room"),
        (F.col("staff_id").isNotNull() & F.col("_known").isNull()).alias("unknown_staff"),
        "discount_type", "discount_value",
    ).withColumn(
        "eligible",
        F.col("early_reason").isNull() & ~F.col("stored_overlap") & ~F.coalesce(F.col("coupon_static_fail"), F.lit(False))
        & ~F.col("unknown_staff"),
    )


def _fold(checks: DataFrame, cutoffs: dict[str, int]) -> DataFrame:
    """Decide every request given code cut-offs: (seq, ov, ok) for all rows that reached the slot checks."""
    elig = F.col("eligible")
    if cutoffs:
        cut = F.create_map(*[x for k, v in cutoffs.items() for x in (F.lit(k), F.lit(v))])
        elig = elig & ~F.coalesce(F.col("seq") >= F.try_element_at(cut, F.col("code")), F.lit(False))
    rows = checks.filter(F.col("early_reason").isNull()).withColumn("elig", elig)
    # a request without a staff member clashes with none, so it is a group of its own
    alone = F.when(F.col("resolved_staff").isNull(), F.col("seq"))
    groups = rows.groupBy("resolved_staff", "booking_date", alone.alias("alone")).agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("seq"), F.col("start_min").alias("s"), F.col("end_min").alias("e"), F.col("elig")
        ))).alias("rs")
    )
    decided = groups.withColumn("taken", F.expr(_ACCEPTED)).select(F.explode(F.expr(_DECIDED)).alias("d"))
    return decided.select("d.seq", "d.ov", (F.col("d.elig") & ~F.col("d.ov")).alias("ok"))


def _scarce_codes(checks: DataFrame) -> list[str]:
    """Codes whose otherwise eligible requests could take all their remaining uses; only these can run out."""
    demand = checks.filter(F.col("eligible") & F.col("has_code")).groupBy("code").agg(
        F.count(F.lit(1)).alias("_demand"), F.max("room").alias("_room")
    )
    return [r["code"] for r in demand.filter(F.col("_demand") >= F.col("_room")).select("code").collect()]


def _first_overshoot(checks: DataFrame, decided: DataFrame, scarce: list[str]):
    """The earliest accepted request that takes some code past its cap, as (code, seq), or None."""
    coded = checks.filter(F.col("has_code") & F.col("code").isin(*scarce)).select("seq", "code", "room")
    used = decided.filter("ok").join(coded, "seq")
    ranked = two_level_row_number(used, ["code"], seq_block(F.col("seq")), False, [F.col("seq").asc()], "_n")
    over = ranked.filter(F.col("_n") == F.col("room") + 1).select("code", "seq")
    rows = over.orderBy("seq").limit(1).collect()
    return (rows[0]["code"], rows[0]["seq"]) if rows else None


def admit_bookings_full(requests, salons, services, staff, staff_leaves, bookings, coupons, checkpoint: bool = True) -> DataFrame:
    """Every request with its decision and the columns the writers need."""
    checks = admission_checks(requests, salons, services, staff, staff_leaves, bookings, coupons)
    if checkpoint:
        checks = cut(checks)
    cutoffs: dict[str, int] = {}
    scarce = _scarce_codes(checks)
    if scarce:
        # A group's fold depends only on the cut-offs of the codes it holds, so groups (and unstaffed
        # requests) without a scarce code are decided once; only the others are refolded.
        touch = checks.filter(F.col("has_code") & F.col("code").isin(*scarce) & F.col("early_reason").isNull())
        keys = touch.filter(F.col("resolved_staff").isNotNull()).select("resolved_staff", "booking_date").distinct()
        loose = touch.filter(F.col("resolved_staff").isNull()).select("seq")
        in_groups = checks.join(keys, ["resolved_staff", "booking_date"], "left_semi")
        hot = in_groups.unionByName(checks.join(loose, "seq", "left_semi"))
        rest = checks.join(hot.select("seq"), "seq", "left_anti")
        if checkpoint:
            hot = cut(hot)
        while True:
            folded = _fold(hot, cutoffs)
            if checkpoint:
                folded = cut(folded)
            hit = _first_overshoot(hot, folded, scarce)
            if hit is None:
                break
            cutoffs[hit[0]] = hit[1]
        uses = folded.filter("ok").join(hot.filter(F.col("has_code") & F.col("code").isin(*scarce)).select("seq", "code"), "seq")
        spent = uses.groupBy("code").agg(F.count(F.lit(1)).alias("_used"), F.max("seq").alias("_last"))
        d = checks.join(_fold(rest, {}).unionByName(folded), "seq", "left").join(F.broadcast(spent), "code", "left")
        exhausted = F.col("has_code") & F.col("_used").isNotNull() & (F.col("_used") >= F.col("room")) & (F.col("seq") > F.col("_last"))
    else:
        d = checks.join(_fold(checks, cutoffs), "seq", "left")
        exhausted = F.lit(False)
    reason = (
        F.when(F.col("early_reason").isNotNull(), F.col("early_reason"))
        .when(F.col("stored_overlap") | F.coalesce(F.col("ov"), F.lit(False)), F.lit("overlap"))
        .when(F.col("coupon_static_fail") | exhausted, F.lit("coupon"))
        .when(F.col("unknown_staff"), F.lit("unknown_staff"))
    )
    d = d.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    disc = F.when(F.col("has_code"), discount_amount(F.col("subtotal"), F.col("discount_type"), F.col("discount_value"))).otherwise(
        F.lit(0).cast(MONEY_T)
    )
    reached_staff = ~F.coalesce(F.col("early_reason").isin("missing_fields", "salon_not_found", "no_services"), F.lit(False))
    return d.select(
        "seq", "accepted", "reason",
        F.when(reached_staff, F.col("resolved_staff")).alias("staff_id"),
        F.when(F.col("accepted"), F.col("subtotal")).alias("subtotal"),
        F.when(F.col("accepted"), disc).alias("discount"),
        F.when(F.col("accepted"), net_total(F.col("subtotal"), disc)).alias("total"),
        F.when(reached_staff, F.col("end_min")).alias("end_min"),
        "requested_at", "customer_id", "salon_id", "booking_date", "start_min", "service_ids", "coupon_code", "code",
        "notes", "payment_method",
    )


DECISION_COLUMNS = ("seq", "accepted", "reason", "staff_id", "subtotal", "discount", "total", "end_min")


def admit_bookings(requests, salons, services, staff, staff_leaves, bookings, coupons, checkpoint: bool = True) -> DataFrame:
    """Decision per booking request: accepted, or the first failing check, with amounts for accepted ones."""
    return admit_bookings_full(requests, salons, services, staff, staff_leaves, bookings, coupons, checkpoint).select(*DECISION_COLUMNS)


def snapshot_lines(decisions: DataFrame, services: DataFrame) -> DataFrame:
    """One frozen line per distinct active service of the salon for each accepted request."""
    acc = decisions.filter("accepted").select("seq", "salon_id", F.explode("service_ids").alias("service_id"))
    svc = services.filter(F.col("is_active")).select(
        F.col("id").alias("service_id"), "salon_id", F.col("name").alias("service_name_snapshot"),
        F.col("price").alias("price_snapshot"), F.col("duration_min").alias("duration_snapshot"),
    )
    return acc.join(svc, ["service_id", "salon_id"]).select(
        "seq", "service_id", "service_name_snapshot", "price_snapshot", "duration_snapshot"
    )


def append_bookings(decisions: DataFrame, bookings: DataFrame) -> DataFrame:
    """Accepted requests as new booking rows: ids after the largest stored id, in seq order."""
    top = bookings.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    acc = decisions.filter("accepted")
    ranked = two_level_row_number(acc, [], seq_block(F.col("seq")), False, [F.col("seq").asc()], "_n")
    method = F.when(non_empty(F.col("payment_method")), F.col("payment_method")).otherwise(F.lit("upi"))
    return ranked.crossJoin(F.broadcast(top)).select(
        (F.col("_top") + F.col("_n")).cast("long").alias("id"),
        "seq", "customer_id", "salon_id", "staff_id", "booking_date", "start_min", "end_min",
        F.lit("confirmed").alias("status"),
        F.lit("paid").alias("payment_status"),
        method.alias("payment_method"),
        F.col("total").alias("total_price_snapshot"),
        F.col("discount").alias("discount_amount"),
        "coupon_code", "notes",
        F.concat(F.lit("PAY"), F.unix_millis("requested_at").cast("string"), F.col("seq").cast("string")).alias("payment_ref"),
        F.col("requested_at").alias("created_at"),
    )


def booking_rejects(decisions: DataFrame) -> DataFrame:
    return decisions.filter(~F.col("accepted")).select("seq", "reason")


def admitted_coupon_uses(coupons: DataFrame, decisions: DataFrame) -> DataFrame:
    """Next coupons table after the accepted requests spent their uses."""
    grants = decisions.filter(F.col("accepted") & F.col("code").isNotNull()).select("code", F.lit(True).alias("granted"))
    return coupon_uses(coupons, grants)
