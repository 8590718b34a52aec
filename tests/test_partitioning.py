"""Results do not depend on how many shuffle partitions a session uses."""

from __future__ import annotations

import pytest

from loglens.plans import cell, clicks, game
from tests.compare import normalise

JOBS = [cell.run_top_sites_with_coords, cell.run_site_visits_paired, clicks.run_url_hits,
        game.run_game_sessions, game.run_retention_curve]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_for_any_partition_count(spark, odd, job):
    results = []
    for partitions in ("1", "5", "23"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            results.append(normalise(job(spark, odd).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1] == results[2]
