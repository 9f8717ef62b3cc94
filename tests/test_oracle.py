"""Each query against DuckDB SQL stating the same result over the same tables."""

from __future__ import annotations

import os

import pytest

from cadence.plans import  log_jobs, sessions
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "query,sql",
    [
        (sessions.user_sessions, sessions.USER_SESSIONS_SQL),
        (sessions.sessions_long_gap, sessions.SESSIONS_LONG_GAP_SQL),
        (log_jobs.top_tracks_job, log_jobs.TOP_TRACKS_JOB_SQL),
    ],
)
def test_smallest_scale(spark, sf0001, query, sql):
    assert_same(query(spark, sf0001), sf0001, sql)
