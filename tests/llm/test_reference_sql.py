"""Corpus queries against SQL over the same tables."""

import os

import duckdb
import pytest

from loglens.llm import exact_dedup, line_quality, warc


@pytest.mark.parametrize("run, sql", [
    (exact_dedup.run_exact_copies, exact_dedup.EXACT_COPIES_SQL),
    (line_quality.run_line_quality, line_quality.LINE_QUALITY_SQL),
    (warc.run_archive_pages, warc.ARCHIVE_PAGES_SQL),
])
def test_query_equals_sql(spark, run, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    with duckdb.connect() as db:
        for table in ("documents", "pages"):
            db.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
        found = db.execute(sql)
        columns = [c[0] for c in found.description]
        want = sorted(found.fetchall(), key=str)
    assert sorted(map(tuple, run(spark, folder).select(columns).collect()), key=str) == want
