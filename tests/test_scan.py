"""Typed scans refuse a stored table whose types differ from the declared schema."""

import tempfile

import pytest

from chairside.sources.tables import SchemaMismatch, scan_table, scan_tables


def test_mismatch_is_refused(spark):
    folder = tempfile.mkdtemp(prefix="chairside-scan-")
    spark.createDataFrame([("1", "x")], "id string, code string").write.parquet(f"{folder}/coupons.parquet")
    with pytest.raises(SchemaMismatch):
        scan_table(spark, folder, "coupons")


def test_scan_report_counts_rows_and_null_keys(spark, tables):
    rep = {r.table_name: (r.rows, r.null_keys) for r in scan_tables({"bookings": tables.bookings, "users": tables.users}).collect()}
    assert rep["bookings"] == (tables.bookings.count(), 0)
    assert rep["users"][0] == tables.users.count()
