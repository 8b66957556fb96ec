"""Request quotas computed continuously over the request log.

The first query reads the log as it arrives and keeps hits that aren't too late:
a row is, when its time is more than an hour before the largest time of any row
with a smaller seq. The second keeps, for each client, the windows as they stood
an hour ago and all hits since, in Spark's keyed state. A hit is decided as soon
as it comes. If a slower one from before it turns up, the decisions that this
changes are given again, and the latest one for each hit counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from chairside.session import checkpoint_dir
from chairside.sources.files import names_in
from chairside.sources.schemas import API_REQUESTS
from chairside.streaming.quota import AUTH_LIMIT, FLAGS_SCHEMA, GLOBAL_LIMIT, WINDOW_MINUTES, Limits, Windows, limit_hits, quota_hits

HOUR_US = 3_600_000_000
HITS = "seq long, client string, ts long, is_auth boolean, time timestamp, clock long"


def _kept(rows: DataFrame, clock: int | None, lateness_us: int, block: int = 1 << 14) -> DataFrame:
    """Rows that aren't later than ``lateness_us`` behind the largest time before them, ``clock`` being that of earlier batches."""
    rows = rows.withColumns({"_ts": F.unix_micros("requested_at"), "_block": F.floor(F.col("seq") / block)})
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("_block").agg(F.max("_ts").alias("_most")).select("_block", F.max("_most").over(earlier).alias("_carry"))
    inside = Window.partitionBy("_block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    before = F.greatest(F.max("_ts").over(inside), F.col("_carry"), F.lit(clock).cast("long"))
    placed = rows.join(blocks, "_block").withColumn("_before", before)
    return placed.filter(F.coalesce(F.col("_ts") >= F.col("_before") - lateness_us, F.lit(True))).drop("_ts", "_block", "_carry", "_before")


def hits_batch(spark: SparkSession, batch: DataFrame, batch_id: int, work_dir: str, lateness_us: int = HOUR_US) -> None:
    """Write the hits of a micro-batch that aren't too late, and a row without a hit that has the largest time so far."""
    folder, clock = f"{work_dir}/hits", None
    if batch_id:
        clock = spark.read.schema(HITS).parquet(f"{folder}/batch={batch_id - 1}").agg(F.max("clock")).first()[0]
    rows = batch.dropDuplicates(["seq"])
    hits = quota_hits(_kept(rows, clock, lateness_us)).withColumns({"time": F.timestamp_micros("ts"), "clock": F.lit(None).cast("long")})
    latest = F.greatest(F.max(F.unix_micros("requested_at")), F.lit(clock).cast("long"))
    empty = {c: F.lit(None).cast(hits.schema[c].dataType) for c in hits.columns}
    marker = rows.agg(latest.alias("latest")).select(*[v.alias(c) if c != "clock" else F.col("latest").alias(c) for c, v in empty.items()])
    hits.unionByName(marker).write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


class ClientWindows(StatefulProcessor):
    """One client's windows and its hits that slower ones can still precede."""

    def __init__(self, limits: Limits):
        self.limits = limits

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.windows = handle.getValueState("windows", "start long, hits long, auth_start long, auth_hits long")
        self.open = handle.getListState("open", "ts long, seq long, is_auth boolean, limiter string")

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        known = {seq: limiter for _, seq, _, limiter in self.open.get()} if self.open.exists() else {}
        hits = {seq: (ts, seq, auth) for ts, seq, auth, _ in self.open.get()} if known else {}
        for batch in rows:
            for seq, ts, auth in zip(batch["seq"].tolist(), batch["ts"].tolist(), batch["is_auth"].tolist(), strict=True):
                hits.setdefault(seq, (ts, seq, auth))
        ts, seqs, auth = (np.array(c) for c in zip(*sorted(hits.values()), strict=True))
        final = int(np.searchsorted(ts, timerValues.getCurrentWatermarkInMs() * 1000, "right"))
        windows = Windows(*self.windows.get()) if self.windows.exists() else Windows()
        settled, windows = limit_hits(ts[:final], auth[:final], self.limits, windows)
        self.windows.update(tuple(windows))
        limiters = [*settled, *limit_hits(ts[final:], auth[final:], self.limits, windows)[0]]
        decided = list(zip(ts.tolist(), seqs.tolist(), auth.tolist(), limiters, strict=True))
        self.open.put(decided[final:])
        told = [(seq, key[0], limiter is not None, limiter) for _, seq, _, limiter in decided if seq not in known or known[seq] != limiter]
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        # once no kept hit can fall into the last windows, the client starts afresh
        self.handle.registerTimer(int(ts[-1] + self.limits.window_us) // 1000 + 1)
        yield pd.DataFrame(told, columns=FLAGS_SCHEMA.names)

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[pd.DataFrame]:
        self.windows.clear()
        self.open.clear()
        return iter([])


def _state_session(spark: SparkSession) -> SparkSession:
    """A session of the same application whose streams keep their state in RocksDB, as keyed state needs."""
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    for name in ("spark.sql.session.timeZone", "spark.sql.shuffle.partitions"):
        session.conf.set(name, spark.conf.get(name))
    return session


def run_quota_stream(
    spark: SparkSession, source_dir: str, work_dir: str, max_files: int = 1,
    window_minutes: int = WINDOW_MINUTES, limit: int = GLOBAL_LIMIT, auth_limit: int = AUTH_LIMIT,
) -> None:
    """Decide the hits in all files of the request log that have come since the last run."""
    checkpoint_dir(spark)
    log = spark.readStream.schema(API_REQUESTS).option("maxFilesPerTrigger", max_files).parquet(source_dir)
    query = log.writeStream.foreachBatch(lambda batch, batch_id: hits_batch(spark, batch, batch_id, work_dir))
    query.option("checkpointLocation", f"{work_dir}/checkpoint-hits").trigger(availableNow=True).start().awaitTermination()

    session = _state_session(spark)
    hits = session.readStream.schema(HITS).parquet(f"{work_dir}/hits/batch=*")
    # a hit exactly an hour late is kept
    timely = hits.filter("seq is not null").withWatermark("time", "1 hour 1 millisecond")
    flags = timely.groupBy("client").transformWithStateInPandas(
        ClientWindows(Limits(window_minutes * 60_000_000, limit, auth_limit)), FLAGS_SCHEMA, "Update", "EventTime"
    )
    query = flags.writeStream.outputMode("update").foreachBatch(lambda batch, batch_id: batch.write.mode("overwrite").parquet(f"{work_dir}/flags/batch={batch_id}"))
    query.option("checkpointLocation", f"{work_dir}/checkpoint-flags").trigger(availableNow=True).start().awaitTermination()


def quota_stream_output(spark: SparkSession, work_dir: str) -> DataFrame:
    """The latest decision for every hit so far."""
    if not names_in(spark, f"{work_dir}/flags"):
        return spark.createDataFrame([], FLAGS_SCHEMA)
    told = spark.read.option("basePath", f"{work_dir}/flags").schema(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in FLAGS_SCHEMA)}, batch long").parquet(f"{work_dir}/flags")
    return told.groupBy("seq").agg(F.max_by(F.struct("client", "refused", "limiter"), "batch").alias("last")).select("seq", "last.*")
