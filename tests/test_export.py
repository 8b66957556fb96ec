"""JSON export writes NULL fields as null and empty service lists as []."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from chairside.operators import reports as P
from chairside.sources.export import json_export


def test_nulls_and_empty_lists_are_written(spark, tables):
    df = P.customer_bookings(tables.bookings, tables.salons, tables.staff, tables.booking_services, tables.reviews)
    sample = df.filter((F.size("services") == 0) | F.col("staff_name").isNull())
    out = os.path.join(tempfile.mkdtemp(prefix="chairside-json-"), "out")
    json_export(sample, out)
    text = "".join(open(f).read() for f in glob.glob(os.path.join(out, "*.json")))
    assert '"services":[]' in text
    assert '"staff_name":null' in text
    back = spark.read.schema(df.schema).json(out)
    assert back.count() == sample.count()
