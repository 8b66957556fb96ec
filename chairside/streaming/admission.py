"""Booking admission as requests arrive, exactly as the whole-table job decides them.

Each micro-batch writes its decisions to a folder of its own, and these folders
are all that the next ones need: a request decided before is left out, accepted
bookings join the stored ones, and their coupons count as used. A replayed
batch reads the same earlier decisions, so it writes the same ones again.
Requests arrive in seq order, and the batch job is exact within a batch, so all
decisions together equal the whole-table answer. A request that arrives behind
later ones is decided when it comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.operators import intake as I
from chairside.session import checkpoint_dir
from chairside.sources import requests as R
from chairside.sources.files import cut, names_in
from chairside.sources.schemas import API_REQUESTS


def _decided(spark: SparkSession, work_dir: str, before: int | None = None) -> DataFrame | None:
    """Decisions of all micro-batches, or of those before one; None if there are none yet."""
    done = [n for n in names_in(spark, f"{work_dir}/decisions") if n.startswith("batch=") and (before is None or int(n[6:]) < before)]
    return spark.read.parquet(*[f"{work_dir}/decisions/{n}" for n in sorted(done)]) if done else None


def admission_batch(spark: SparkSession, batch: DataFrame, batch_id: int, tables: dict[str, DataFrame], work_dir: str) -> None:
    """Decide one micro-batch of the request log."""
    earlier, tables = _decided(spark, work_dir, batch_id), dict(tables)
    # saved, since every use of a micro-batch reads its files again
    requests = cut(R.booking_requests(R.request_log(batch.dropDuplicates(["seq"]))))
    first, last, from_day, to_day = requests.agg(F.min("seq"), F.max("seq"), F.min("booking_date"), F.max("booking_date")).first()
    asked_days = F.col("booking_date").between(F.lit(from_day), F.lit(to_day))
    tables["bookings"] = tables["bookings"].filter(asked_days)
    if earlier is not None:
        requests = requests.join(earlier.filter(F.col("seq").between(F.lit(first), F.lit(last))).select("seq"), "seq", "left_anti")
        taken = earlier.filter("accepted")
        slots = taken.filter(asked_days).select(
            F.lit(None).cast("long").alias("id"), "staff_id", "booking_date", "start_min", "end_min", F.lit("confirmed").alias("status")
        )
        tables["bookings"] = tables["bookings"].select(*slots.columns).unionByName(slots)
        tables["coupons"] = I.admitted_coupon_uses(tables["coupons"], taken)
    decided = I.admit_bookings_full(requests, *[tables[t] for t in ("salons", "services", "staff", "staff_leaves", "bookings", "coupons")])
    decided.write.mode("overwrite").parquet(f"{work_dir}/decisions/batch={batch_id}")


def run_admission_stream(spark: SparkSession, source_dir: str, tables: dict[str, DataFrame], work_dir: str, max_files: int = 1) -> None:
    """Decide the booking requests in all files of the request log that have come since the last run."""
    checkpoint_dir(spark)
    log = spark.readStream.schema(API_REQUESTS).option("maxFilesPerTrigger", max_files).parquet(source_dir)
    asked = log.filter((F.col("method") == "POST") & (F.split_part("path", F.lit("?"), F.lit(1)) == "/api/bookings"))
    query = asked.writeStream.foreachBatch(lambda batch, batch_id: admission_batch(spark, batch, batch_id, tables, work_dir))
    query.option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start().awaitTermination()


def admission_output(spark: SparkSession, work_dir: str) -> DataFrame:
    """All decisions so far."""
    return _decided(spark, work_dir).select(*I.DECISION_COLUMNS)
