"""Approximate queries against exact counts, within their stated error."""

from __future__ import annotations

import os

from cadence.plans import log_sql, sketches
from tests.conftest import data_dir
from tests.oracle import duck


def _dir():
    return os.path.join(data_dir(), "sf0.01")


def test_distinct_tracks_per_user(spark):
    got = dict(sketches.approx_distinct_tracks_per_user(spark, _dir()).collect())
    exact = dict(
        duck(_dir())
        .execute(
            "WITH " + log_sql.LISTENING_PLAYS_CTE
            + " SELECT user_id, count(DISTINCT track_id) FROM listening_plays GROUP BY 1"
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    within = 0
    for u, v in exact.items():
        err = abs(got[u] - v)
        assert err <= 0.15 * v
        if v <= 100:
            assert err <= 2
        within += err <= 0.05 * v
    assert within >= 0.95 * len(exact)


def test_total_and_daily_listeners(spark):
    con = duck(_dir())
    total = sketches.approx_total_listeners(spark, _dir()).first()[0]
    exact = con.execute(
        "WITH " + log_sql.LISTENING_PLAYS_CTE + " SELECT count(DISTINCT user_id) FROM listening_plays"
    ).fetchall()[0][0]
    assert abs(total - exact) <= max(2, 0.02 * exact)
    daily = dict(sketches.approx_daily_active_listeners(spark, _dir()).collect())
    exact_daily = dict(
        con.execute(
            "SELECT CAST(timezone('UTC', played_at) AS DATE), count(DISTINCT user_id) "
            "FROM scrobble_events WHERE played_at IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    assert set(daily) == set(exact_daily)
    for k, v in exact_daily.items():
        assert abs(daily[k] - v) <= (2 if v < 40 else 0.05 * v)


def test_session_size_quantiles(spark):
    got = {r.q: r.size_q for r in sketches.approx_session_size_quantiles(spark, _dir()).collect()}
    sizes = [
        r[0]
        for r in duck(_dir()).execute("WITH " + log_sql.SESSIONS_CTE + " SELECT size FROM sessions").fetchall()
    ]
    n = len(sizes)
    prev = 0
    for q in (0.5, 0.9, 0.99):
        v = got[q]
        assert sum(s < v for s in sizes) <= q * n + 0.01 * n
        assert sum(s <= v for s in sizes) >= q * n - 0.01 * n
        assert v >= prev
        prev = v


def test_heavy_hitters(spark):
    got = dict(sketches.approx_heavy_hitter_tracks(spark, _dir()).collect())
    rows = duck(_dir()).execute(
        "WITH " + log_sql.TRACK_PLAYS_CTE + " SELECT track_id, count(*) FROM track_plays GROUP BY 1"
    ).fetchall()
    n = sum(c for _, c in rows)
    for t, c in rows:
        if c > 0.01 * n:
            assert t in got
        if c <= 0.005 * n:
            assert t not in got
        if t in got:
            assert abs(got[t] - c) <= 0.001 * n


def test_sample_is_reproducible(spark):
    a = {r.line_id for r in sketches.sampled_plays(spark, _dir(), seed=7).collect()}
    b = {r.line_id for r in sketches.sampled_plays(spark, _dir(), seed=7).collect()}
    c = {r.line_id for r in sketches.sampled_plays(spark, _dir(), seed=8).collect()}
    assert a == b and a != c
    population = 19000
    assert abs(len(a) - 0.01 * population) <= 4 * (population * 0.01 * 0.99) ** 0.5 + 10
