"""Rate limits: a hand-computed case and the whole log against a plain loop."""

import datetime as dt

import pandas as pd

from chairside.sources.schemas import API_REQUESTS
from chairside.streaming import quota as Q
from conftest import sf_dir

T0 = dt.datetime(2024, 12, 1, 0, 0, 0)


def _log(spark, minutes, path="/api/salons"):
    rows = [(i + 1, T0 + dt.timedelta(minutes=m), "10.0.0.9", "GET", path, None, None) for i, m in enumerate(minutes)]
    return spark.createDataFrame(rows, API_REQUESTS)


def test_window_opens_at_first_hit(spark):
    out = {r.seq: r.limiter for r in Q.request_quota(_log(spark, [10, 14, 16, 26]), limit=2).collect()}
    assert out == {1: None, 2: None, 3: "global", 4: None}


def test_auth_limit_counts_only_hits_the_global_limit_lets_through(spark):
    out = {r.seq: r.limiter for r in Q.request_quota(_log(spark, [0, 1, 2, 3], "/api/auth/login?x=1"), limit=3, auth_limit=2).collect()}
    assert out == {1: None, 2: None, 3: "auth", 4: "global"}


def _loop(path):
    r = pd.read_parquet(f"{path}/api_requests.parquet").drop_duplicates("seq")
    r = r[r.path.str.startswith("/api/")]
    r["ts"] = r.requested_at.astype("datetime64[us, UTC]").astype("int64")
    r["auth"] = r.path.str.split("?").str[0].isin(["/api/auth/login", "/api/auth/register"])
    out = {}
    span = 15 * 60 * 10**6
    for _, g in r.sort_values(["client", "ts", "seq"]).groupby("client", sort=False):
        w = aw = None
        n = an = 0
        for seq, t, a in zip(g.seq, g.ts, g.auth):
            if w is None or t >= w + span:
                w, n = t, 0
            n += 1
            lim = None
            if n > 200:
                lim = "global"
            elif a:
                if aw is None or t >= aw + span:
                    aw, an = t, 0
                an += 1
                lim = "auth" if an > 20 else None
            out[seq] = lim
    return out


def test_whole_log_equals_plain_loop(spark, tables):
    got = {r.seq: r.limiter for r in Q.request_quota(tables.api_requests).collect()}
    assert got == _loop(sf_dir("sf0.01"))
