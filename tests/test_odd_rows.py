"""The jobs run on the small copy with nulls, repeated rows and repeated keys, and keep their keys unique."""

import os

import pytest

from chairside.plans import jobs
from conftest import data_root

KEYED = {
    "salon_commission": ["salon_id"], "owner_kpis": ["salon_id"], "staff_utilization": ["staff_id"],
    "customer_bookings": ["booking_id"], "booking_page": ["booking_id"], "weekly_hours": ["salon_id", "day_of_week"],
    "booking_detail": ["booking_id"], "booking_tabs": ["booking_id"], "admit_bookings": ["seq"],
    "ingest_api_requests": ["seq"], "slot_summary": ["seq", "start_min"], "upsert_hours": ["salon_id", "day_of_week"],
    "request_quota": ["seq"], "admit_reviews": ["seq"], "audit_page": ["id"],
    "price_audit": ["line_id"], "booking_funnel": ["salon_id"], "rebooking_offers": ["seq"],
}


@pytest.mark.parametrize("name", sorted(KEYED))
def test_odd_rows_keep_keys_unique(spark, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root(), "odd"))
    keys = KEYED[name]
    assert df.count() == df.select(*keys).distinct().count()
