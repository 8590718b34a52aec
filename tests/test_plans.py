"""Physical plans keep fact rows distributed and inside the JVM.

Fact-sized stages must not use nested-loop or cartesian joins, single-partition
exchanges or Python evaluation.
"""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from loglens.plans import cell, clicks, game, geoip, topic

FACT_JOBS = [cell.run_site_dwell, cell.run_site_visits_paired, cell.run_site_hourly_phones,
             clicks.run_url_hits, clicks.run_top_urls_per_host_folders, clicks.run_host_daily_hits,
             geoip.run_access_with_province, geoip.run_province_daily_hits,
             game.run_game_sessions, game.run_daily_active_users, game.run_dau_by_province,
             topic.run_item_bursts_batch, topic.run_topic_offset_audit]

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct",
             "BatchEvalPython", "ArrowEvalPython", "MapInPandas")


def plan_of(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    text = io.StringIO()
    with redirect_stdout(text):
        df.explain("formatted")
    return text.getvalue()


def single_partition_inputs(plan: str) -> list[str]:
    """Input lines of every exchange that gathers all rows into one partition."""
    sections = re.split(r"\n(?=\(\d+\) )", plan)
    return [next((ln for ln in sec.splitlines() if ln.startswith("Input")), "")
            for sec in sections if "Arguments: SinglePartition" in sec]


@pytest.mark.parametrize("job", FACT_JOBS, ids=[j.__name__ for j in FACT_JOBS])
def test_fact_plans_stay_distributed(spark, odd, job):
    plan = plan_of(job(spark, odd))
    for word in FORBIDDEN:
        assert word not in plan, word
    # A single-partition exchange may only carry a bridge table with one row
    # per (key, bucket) of a sequence, never fact rows.
    for inputs in single_partition_inputs(plan):
        assert "_bucket" in inputs and "_first" in inputs, inputs


def test_range_join_is_an_equi_join(spark, odd):
    plan = plan_of(geoip.run_access_with_province(spark, odd))
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan


def test_top_k_limits_before_the_shuffle(spark, odd):
    plan = plan_of(cell.top_sites_per_phone(cell.site_dwell(cell.cell_events(cell._lines(spark, odd)))))
    assert "WindowGroupLimit" in plan


def test_scans_read_only_needed_columns(spark, odd):
    plan = plan_of(cell.run_site_dwell(spark, odd))
    assert "ReadSchema: struct<line:string>" in plan


def test_heavy_hitters_run_no_python(spark, odd):
    result = plan_of(clicks.run_approx_top_urls(spark, odd))
    for word in ("MapInPandas", "BatchEvalPython", "ArrowEvalPython"):
        assert word not in result, word


@pytest.mark.parametrize("job", [cell.run_site_visits_paired, game.run_game_sessions, game.run_game_daily_kpis,
                                 game.run_next_day_retention, game.run_retention_curve], ids=lambda j: j.__name__)
def test_logs_are_read_once(spark, odd, job):
    result = job(spark, odd)
    result.collect()
    final = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan") == 1


def test_next_rows_need_no_join(spark, odd):
    result = cell.run_site_visits_paired(spark, odd)
    result.collect()
    final = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # One shuffle to drop copies, one of the rows by piece, and one of the last row of each piece.
    assert len(re.findall(r"(?<!Reused)Exchange hash", re.sub(r"ReusedExchange .*", "", final))) == 3
    assert "Join" not in final
