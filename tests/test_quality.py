"""The scorecard of the line logs."""

from __future__ import annotations

from loglens.plans import cell, people, quality
from loglens.sources.tables import read_lines
from tests.compare import duckdb_rows


def test_every_log_is_counted(spark, odd):
    report = {r.log: r for r in quality.run_log_quality_report(spark, odd).collect()}
    assert set(report) == set(quality.PARSERS)
    for log, row in report.items():
        counted = duckdb_rows(odd, f"SELECT count(*), count(DISTINCT (path, line_no)) FROM {log}")
        assert [(row.rows, row.lines)] == counted, log
    assert report["cell_log"].rejected == cell.cell_rejects(read_lines(spark, odd, "cell_log")).count() > 0
    assert report["person_lines"].rejected == people.person_rejects(read_lines(spark, odd, "person_lines")).count() > 0


def test_empty_log_has_a_row_of_zeros(spark):
    empty = spark.createDataFrame([], "path STRING, line_no BIGINT, line STRING")
    assert [tuple(r) for r in quality.line_quality(cell.parse_cell_lines(empty)).collect()] == [(0, 0, 0)]
