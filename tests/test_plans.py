"""Queries that should read the log once do so."""

from __future__ import annotations

import pytest

from cadence.plans import sessions


@pytest.mark.parametrize("query", [sessions.user_sessions, sessions.play_session_ids, sessions.play_gap_histogram])
def test_log_is_scanned_once(spark, sf001, query):
    spark.catalog.clearCache()  # plays that another test has cached would take the place of the scan
    found = query(spark, sf001)
    found.collect()
    ran = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert ran.count("FileScan parquet") == 1
