"""Each query with a reference SQL statement must return exactly what DuckDB returns."""

import pytest

from chairside.operators import analytics as A
from chairside.operators import discovery as D
from chairside.operators import reports as P
from oracle import assert_same, duck
from conftest import sf_dir

CASES = {
    "salon_commission": (lambda t: A.salon_commission(t.salons, t.bookings), A.SALON_COMMISSION_SQL),
    "commission_total": (lambda t: A.commission_total(t.salons, t.bookings), A.COMMISSION_TOTAL_SQL),
    "platform_totals": (lambda t: A.platform_totals(t.salons, t.bookings), A.PLATFORM_TOTALS_SQL),
    "daily_revenue": (lambda t: A.daily_revenue(t.bookings), A.DAILY_REVENUE_SQL),
    "daily_bookings": (lambda t: A.daily_bookings(t.bookings), A.DAILY_BOOKINGS_SQL),
    "dense_daily_series": (lambda t: A.dense_daily_series(t.salons, t.bookings), A.DENSE_DAILY_SERIES_SQL),
    "status_counts": (lambda t: A.status_counts(t.bookings), A.STATUS_COUNTS_SQL),
    "staff_utilization": (lambda t: A.staff_utilization(t.staff, t.bookings), A.STAFF_UTILIZATION_SQL),
    "owner_kpis": (lambda t: A.owner_kpis(t.salons, t.bookings, t.staff, t.reviews), A.OWNER_KPIS_SQL),
    "status_share": (lambda t: A.status_share(t.bookings), A.STATUS_SHARE_SQL),
    "relative_to_max": (lambda t: A.salon_revenue_share(t.salons, t.bookings), A.RELATIVE_TO_MAX_SQL),
    "peak_day": (lambda t: A.peak_day(t.salons, t.bookings), A.PEAK_DAY_SQL),
    "top_services": (lambda t: A.top_services(t.bookings, t.booking_services), A.TOP_SERVICES_SQL),
    "salon_listing": (lambda t: D.ranked_listing(t.salons, t.users, t.reviews, t.services), D.SALON_LISTING_SQL),
    "owner_salon": (lambda t: D.owner_salon(t.salons), D.OWNER_SALON_SQL),
    "weekly_hours": (lambda t: D.weekly_hours(t.salons, t.salon_hours), D.WEEKLY_HOURS_SQL),
    "recent_reviews": (lambda t: D.recent_reviews(t.reviews, t.users), D.RECENT_REVIEWS_SQL),
    "rating_histogram": (lambda t: D.rating_histogram(t.salons, t.reviews, t.users), D.RATING_HISTOGRAM_SQL),
    "service_catalog": (lambda t: D.service_catalog(t.services), D.SERVICE_CATALOG_SQL),
    "service_categories": (lambda t: D.service_categories(t.services), D.SERVICE_CATEGORIES_SQL),
    "customer_bookings": (lambda t: P.customer_bookings(t.bookings, t.salons, t.staff, t.booking_services, t.reviews), P.CUSTOMER_BOOKINGS_SQL),
    "booking_filter": (lambda t: P.booking_filter(t.bookings).select("id"), P.BOOKING_FILTER_SQL),
    "owner_bookings": (lambda t: P.owner_bookings(t.bookings, t.users, t.staff, t.booking_services), P.OWNER_BOOKINGS_SQL),
    "booking_tabs": (lambda t: P.booking_tabs(t.bookings, t.reviews), P.BOOKING_TABS_SQL),
    "booking_detail": (lambda t: P.booking_detail(t.bookings, t.salons, t.staff, t.reviews, t.booking_services), P.BOOKING_DETAIL_SQL),
    "booking_page": (lambda t: P.booking_page(t.bookings), P.BOOKING_PAGE_SQL),
    "upcoming_bookings": (lambda t: P.upcoming_bookings(t.bookings), P.UPCOMING_BOOKINGS_SQL),
    "week_calendar": (lambda t: P.week_calendar(t.salons, t.bookings), P.WEEK_CALENDAR_SQL),
    "booking_report": (lambda t: P.booking_report(t.bookings, t.booking_services, t.staff), P.BOOKING_REPORT_SQL),
    "scope_rows": (lambda t: P.scope_rows(t.bookings, t.users, t.salons), P.SCOPE_ROWS_SQL),
    "audit_page": (lambda t: P.audit_page(t.audit_logs), P.AUDIT_PAGE_SQL),
    "user_directory": (lambda t: P.user_directory(t.users), P.USER_DIRECTORY_SQL),
    "staff_leave_list": (lambda t: P.staff_leave_list(t.staff_leaves, t.staff), P.STAFF_LEAVE_LIST_SQL),
    "admin_salon_overview": (lambda t: P.admin_salon_overview(t.salons, t.users, t.bookings, t.reviews), P.ADMIN_SALON_OVERVIEW_SQL),
    "admin_shortlists": (lambda t: P.admin_shortlists(t.salons, t.bookings), P.ADMIN_SHORTLISTS_SQL),
}


@pytest.fixture(scope="module")
def con():
    return duck(sf_dir("sf0.01"))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(name, tables, con):
    build, sql = CASES[name]
    assert_same(build(tables), con, sql)
