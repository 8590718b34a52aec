"""Results are UTC-based whatever the session time zone is."""

from __future__ import annotations

import pytest

from loglens.plans import cell, clicks, game, topic
from tests.compare import normalise

JOBS = [cell.run_site_hourly_phones, cell.run_cell_log_late_lines, clicks.run_host_daily_hits,
        game.run_daily_active_users, game.run_game_event_day_bounds,
        game.run_game_events_in_range, topic.run_topic_lateness, topic.run_item_bursts_batch]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_in_any_session_zone(spark, odd, job):
    utc = normalise(job(spark, odd).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = normalise(job(spark, odd).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc
