"""Write web pages as WARC archives and read archives back, in parallel inside files too.

Reading cuts files at every occurrence of the format's first line, also inside
payloads. Each piece is a candidate record that points to where its length says
the next one begins. Only candidates reached from the start of the file are
records: chains are followed inside each split first, then from split to split.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chairside.llm.storage import materialised

MAGIC = "WARC/1.0\r\n"
BLANK = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
MAX_BROADCAST_ROWS = 1_000_000


def _sized(df: DataFrame) -> DataFrame:
    """A written table, sent to every task if it has few rows."""
    df = materialised(df)
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 1000) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to ``path``.

    Of pages with equal html of at least ``min_revisit_bytes``, the largest
    page_id keeps it as a response; the others revisit that one. A null html is
    an empty payload, a null url is left out. Ids should be unique.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).alias("size"), F.sha1(html.cast("binary")).alias("digest"))
    copies = pages.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
    pages = pages.join(_sized(copies.where("n > 1").drop("n")), "digest", "left")
    revisit = F.col("original") != F.col("page_id")
    content = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("size").cast("string"),
        F.lit(BLANK),
        F.when(revisit, "").otherwise(F.col("html")),
    )
    fields = [
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _name(F.col("page_id"))),
        F.date_format(F.current_timestamp(), "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"\s", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _name(F.col("original")))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("content").cast("string")),
    ]
    record = F.concat(F.lit(MAGIC), F.concat_ws("\r\n", *fields), F.lit(BLANK), F.col("content"))
    # a record ends with a blank line, which the writer adds as the end of a row
    pages.withColumn("content", content).select(record.alias("value")).write.option("lineSep", BLANK).text(path)


def _name(page: Column) -> Column:
    return F.concat(F.lit("<urn:x-page:"), page.cast("string"), F.lit(">"))


def _field(head: Column, name: str) -> Column:
    found = F.regexp_extract(head, rf"(?im)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1)
    return F.when(found != "", found)


def _follow(at: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Index of the candidate each one points to, or its own where there is none; ``at`` is sorted."""
    place = np.minimum(np.searchsorted(at, to), len(at) - 1)
    return np.where(at[place] == to, place, np.arange(len(at)))


def _exits(rows: pd.DataFrame) -> pd.DataFrame:
    """Where the chain from each candidate of a split leaves it, by doubling jumps."""
    rows = rows.sort_values("at", ignore_index=True)
    jump = _follow(rows["at"].to_numpy(), rows["to"].to_numpy())
    while (jump[jump] != jump).any():
        jump = jump[jump]
    return rows.assign(to=rows["to"].to_numpy()[jump])[["file", "split", "at", "to"]]


def _reached(at: np.ndarray, to: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Marks of the candidates on a chain from ``starts``; each round doubles the length followed."""
    jump, reached = _follow(at, to), np.isin(at, starts)
    while True:
        reached[jump[reached]] = True
        if (jump[jump] == jump).all():
            return reached
        jump = jump[jump]


def _records(candidates: DataFrame) -> DataFrame:
    """Of (file, split, at, to, ...) those (file, at) reached from the start of their file."""
    narrow = candidates.select("file", "split", "at", F.coalesce("to", F.lit(-1)).alias("to"))
    schema = "file string, split long, at long, to long"
    exits = materialised(narrow.groupBy("file", "split").applyInPandas(_exits, schema))
    entries = exits.select("file", F.col("to").alias("at")).distinct().unionByName(exits.where("at = 0").select("file", "at")).distinct()

    def cross(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at", ignore_index=True)
        return rows[_reached(rows["at"].to_numpy(), rows["to"].to_numpy(), np.zeros(1, np.int64))]

    # one row or a few per split
    entries = exits.join(entries, ["file", "at"]).groupBy("file").applyInPandas(cross, schema)

    def mark(rows: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at", ignore_index=True)
        if len(rows):
            rows = rows[_reached(rows["at"].to_numpy(), rows["to"].to_numpy(), starts["at"].to_numpy())]
        return rows[["file", "at"]]

    both = narrow.groupBy("file", "split").cogroup(entries.groupBy("file", "split"))
    return both.applyInPandas(mark, "file string, at long")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the uncompressed archives in ``path``.

    Returns file, record_type, record_id, target_uri,
    refers_to, digest (as declared), payload_bytes (of the full payload, also
    for revisits) and payload (binary; null for revisits). What can't be
    reached from the start of a file, such as records after damage, is left out.
    """
    pieces = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.spark_partition_id().alias("task"),
        F.monotonically_increasing_id().alias("row"),
        "value",
    )
    head = F.substring_index("value", BLANK, 1)
    length = _field(head, "Content-Length").cast("long")
    narrow = pieces.select("file", "split", "task", "row", F.octet_length("value").cast("long").alias("size"), (F.octet_length(head) + length + 2 * len(BLANK)).alias("own"))
    narrow = materialised(narrow)
    totals = narrow.groupBy("file", "split", "task").agg(F.sum(F.col("size") + len(MAGIC)).alias("total"))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = materialised(totals.withColumn("base", F.coalesce(F.sum("total").over(before), F.lit(0))).drop("total"))
    upto = Window.partitionBy("file", "split").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum(F.col("size") + len(MAGIC)).over(upto), F.lit(0))
    placed = narrow.withColumn("inside", inside).join(splits.drop("task"), ["file", "split"])
    at = F.col("base") + F.col("inside") - len(MAGIC)
    candidates = placed.select("file", "split", "row", "size", "own", at.alias("at"), (at + len(MAGIC) + F.col("own")).alias("to")).where("at >= 0")
    candidates = materialised(candidates)

    known = _records(candidates).withColumn("record", F.col("at"))
    # pieces that aren't a whole record: those cut inside a payload, and the records they belong to
    odd = candidates.join(known, ["file", "at"], "left").where("record is null or own > size")
    last = F.last("record", ignorenulls=True).over(Window.partitionBy("file").orderBy("at"))
    odd = _sized(odd.select("file", "split", "row", "at", F.coalesce(last, F.lit(-1)).alias("record")))
    tasks = F.broadcast(splits.select("file", "split", "task", F.lit(True).alias("same")))
    # rows are found again by their place in the split, so the splits must be those of the first pass
    checked = F.when(F.col("same"), F.col("value")).otherwise(F.raise_error(F.lit("the splits of the archives changed while reading; read them again")))
    pieces = pieces.join(tasks, ["file", "split", "task"], "left").withColumn("value", checked).join(odd, ["file", "split", "row"], "left")
    whole = pieces.where("record is null and value != ''").select("file", "value")
    parts = pieces.where("record >= 0").groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("parts"))
    joined = parts.select("file", F.array_join("parts.value", MAGIC).alias("value"))
    return _parsed(whole.unionByName(joined))


def _parsed(records: DataFrame) -> DataFrame:
    head = F.substring_index("value", BLANK, 1)
    records = records.withColumn("head", head)
    start = F.octet_length("head") + len(BLANK) + 1
    content = F.substring(F.col("value").cast("binary"), start, _field(F.col("head"), "Content-Length").cast("int"))
    records = records.withColumn("content", content)
    http = F.substring_index(F.col("content").cast("string"), BLANK, 1)
    is_http = F.coalesce(_field(F.col("head"), "Content-Type").startswith("application/http"), F.lit(False))
    body = F.when(is_http, F.substring(F.col("content"), F.octet_length(http) + len(BLANK) + 1, F.octet_length("content"))).otherwise(F.col("content"))
    kind = _field(F.col("head"), "WARC-Type")
    return records.select(
        "file",
        kind.alias("record_type"),
        _field(F.col("head"), "WARC-Record-ID").alias("record_id"),
        _field(F.col("head"), "WARC-Target-URI").alias("target_uri"),
        _field(F.col("head"), "WARC-Refers-To").alias("refers_to"),
        _field(F.col("head"), "WARC-Payload-Digest").alias("digest"),
        F.when(kind == "revisit", _field(http, "Content-Length").cast("long")).otherwise(F.octet_length(body)).cast("long").alias("payload_bytes"),
        F.when(kind != "revisit", body).alias("payload"),
    )
