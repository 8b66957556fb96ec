"""Per-client request quotas over the API log, in batch and as a stream.

The limiter counts every hit of a client (refused ones too) in a window
that opens at the first hit outside the current window and lasts 15
minutes, allowing 200. Login and register hits that pass it also count
against a second limiter of 20, with its own windows. Windows follow the
client's hits, not the clock, so ``F.window`` does not apply.

A gap of at least one window length between two hits of a client always
opens fresh windows in both limiters. The batch job splits each client's
hits at such gaps into bursts (found with two-level windows, so a hot
client is never sorted in one task) and goes from window to window within
those that have more hits than a window allows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

AUTH_PATHS = ("/api/auth/login", "/api/auth/register")
WINDOW_MINUTES = 15
GLOBAL_LIMIT = 200
AUTH_LIMIT = 20

FLAGS_SCHEMA = StructType([
    StructField("seq", LongType()),
    StructField("client", StringType()),
    StructField("refused", BooleanType()),
    StructField("limiter", StringType()),
])


def quota_hits(log: DataFrame) -> DataFrame:
    """Distinct API hits: seq, client, event time in microseconds, and whether it is a login or register."""
    bare = F.split_part(F.col("path"), F.lit("?"), F.lit(1))
    return log.dropDuplicates(["seq"]).filter(F.col("path").startswith("/api/")).select(
        "seq", "client", F.unix_micros("requested_at").alias("ts"), bare.isin(*AUTH_PATHS).alias("is_auth")
    )


def burst_ids(hits: DataFrame, gap_us: int, bucket_minutes: int = 60) -> DataFrame:
    """Tag each hit with its burst: the seq of the first hit after a gap of at least ``gap_us`` microseconds.

    Lags and running maxima are taken inside (client, hour bucket) windows;
    the carry between buckets comes from a small per-bucket summary.
    """
    h = hits.withColumn("_b", F.floor(F.col("ts") / F.lit(bucket_minutes * 60_000_000)))
    order = [F.col("ts").asc(), F.col("seq").asc()]
    w_in = Window.partitionBy("client", "_b").orderBy(*order)
    summary = h.groupBy("client", "_b").agg(F.max(F.struct("ts", "seq")).alias("_last"), F.min(F.struct("ts", "seq")).alias("_first"))
    w_b = Window.partitionBy("client").orderBy("_b")
    summary = summary.withColumn("_prev_ts", F.lag(F.col("_last.ts")).over(w_b))
    # First pass: which hits open a burst.
    j = h.join(summary.select("client", "_b", "_prev_ts"), ["client", "_b"])
    prev = F.coalesce(F.lag("ts").over(w_in), F.col("_prev_ts"))
    j = j.withColumn("_start", prev.isNull() | (F.col("ts") - prev >= F.lit(gap_us)))
    # Second pass: the latest burst start at or before each hit.
    starts = j.filter("_start").groupBy("client", "_b").agg(F.max(F.struct("ts", "seq")).alias("_s"))
    buckets = summary.select("client", "_b").join(starts, ["client", "_b"], "left")
    carry_all = buckets.withColumn(
        "_carry", F.max("_s").over(Window.partitionBy("client").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    ).select("client", "_b", "_carry")
    running = F.max(F.when(F.col("_start"), F.struct("ts", "seq"))).over(w_in.rowsBetween(Window.unboundedPreceding, 0))
    out = j.join(carry_all, ["client", "_b"]).withColumn("_seg", F.coalesce(running, F.col("_carry")).getField("seq"))
    return out.select("seq", "client", "ts", "is_auth", F.col("_seg").alias("burst"))


class Limits(NamedTuple):
    """How many hits, and how many logins and registrations, a client may send in a window."""

    window_us: int = WINDOW_MINUTES * 60_000_000
    hits: int = GLOBAL_LIMIT
    auth_hits: int = AUTH_LIMIT


class Windows(NamedTuple):
    """A client's open windows: when they began and how many hits they have counted."""

    start: int | None = None
    hits: int = 0
    auth_start: int | None = None
    auth_hits: int = 0


def _places(ts: np.ndarray, window_us: int, start: int | None, hits: int) -> tuple[np.ndarray, int | None, int]:
    """For hits in order, which one of its window each is, and the last window's start and size.

    Each step finds the end of a window by binary search and goes on from there.
    """
    out, at = np.zeros(len(ts), np.int64), 0
    while at < len(ts):
        if start is None or ts[at] >= start + window_us:
            start, hits = int(ts[at]), 0
        end = int(np.searchsorted(ts, start + window_us))
        out[at:end] = np.arange(hits + 1, hits + 1 + end - at)
        hits, at = hits + end - at, end
    return out, start, hits


def limit_hits(ts: np.ndarray, is_auth: np.ndarray, limits: Limits, windows: Windows) -> tuple[np.ndarray, Windows]:
    """Which limiter refuses each of a client's next hits (in time order), and the windows that they leave."""
    place, start, hits = _places(ts, limits.window_us, windows.start, windows.hits)
    limiter = np.where(place > limits.hits, "global", None).astype(object)
    passed = np.flatnonzero(is_auth & (place <= limits.hits))
    place, auth_start, auth_hits = _places(ts[passed], limits.window_us, windows.auth_start, windows.auth_hits)
    limiter[passed[place > limits.auth_hits]] = "auth"
    return limiter, Windows(start, hits, auth_start, auth_hits)


def _limit_bursts(limits: Limits):
    """Flags for hits sorted by (client, burst, ts, seq), one Arrow batch at a time; a burst may span several.

    Bursts with no more hits than the limits allow pass without a look at their windows.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, windows = None, Windows()
        for pdf in batches:
            limiter = np.full(len(pdf), None, object)
            client, burst, ts, is_auth = (pdf[c].to_numpy() for c in ("client", "burst", "ts", "is_auth"))
            crowded = np.flatnonzero(pdf["crowded"].to_numpy())
            new = np.flatnonzero((client[crowded][1:] != client[crowded][:-1]) | (burst[crowded][1:] != burst[crowded][:-1])) + 1
            for rows in np.split(crowded, new) if len(crowded) else []:
                key = client[rows[0]], burst[rows[0]]
                limiter[rows], windows = limit_hits(ts[rows], is_auth[rows], limits, windows if key == last else Windows())
                last = key
            refused = pd.notna(limiter)
            yield pd.DataFrame({"seq": pdf["seq"], "client": client, "refused": refused, "limiter": limiter})

    return run


def request_quota(
    log: DataFrame, window_minutes: int = WINDOW_MINUTES, limit: int = GLOBAL_LIMIT, auth_limit: int = AUTH_LIMIT
) -> DataFrame:
    """Per hit: refused by the global or the login/register limiter, or not.

    Bursts are hash-partitioned, so a busy client's bursts spread over many tasks.
    """
    limits = Limits(window_minutes * 60_000_000, limit, auth_limit)
    tagged = burst_ids(quota_hits(log), limits.window_us)
    parts = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    burst = Window.partitionBy("client", "burst")
    crowded = (F.count("*").over(burst) > limit) | (F.count_if("is_auth").over(burst) > auth_limit)
    ordered = tagged.repartition(parts, "client", "burst").withColumn("crowded", crowded).sortWithinPartitions("client", "burst", "ts", "seq")
    return ordered.mapInPandas(_limit_bursts(limits), FLAGS_SCHEMA)


def kept_in_stream(log: DataFrame, lateness_minutes: int = 60, block: int = 1 << 14) -> DataFrame:
    """Rows of the log a stream in seq order keeps: not more than ``lateness`` before the running maximum.

    The maximum over smaller seqs is a prefix maximum, computed in two
    levels over blocks of seq so that no task sees the whole log.
    """
    d = log.dropDuplicates(["seq"]).withColumn("_blk", F.floor(F.col("seq") / F.lit(block)))
    blocks = d.groupBy("_blk").agg(F.max("requested_at").alias("_bmax"))
    blocks = blocks.withColumn("_carry", F.max("_bmax").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)))
    w = Window.partitionBy("_blk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    j = d.join(F.broadcast(blocks.select("_blk", "_carry")), "_blk")
    j = j.withColumn("_before", F.greatest(F.max("requested_at").over(w), F.col("_carry")))
    late = F.col("_before").isNotNull() & (F.col("requested_at") < F.col("_before") - F.expr(f"INTERVAL {lateness_minutes} MINUTES"))
    return j.filter(~late).drop("_blk", "_carry", "_before")
