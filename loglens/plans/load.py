"""The hourly network load report, exported as two column files that belong together by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators.ordinals import zip_by_position


def run_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site and hour with its load; fails when the two files differ in length."""
    labels = spark.read.parquet(f"{data_dir}/load_labels.parquet").select("label_no", "site", "hour")
    values = spark.read.parquet(f"{data_dir}/load_values.parquet").select("value_no", "mbits")
    return zip_by_position(labels, values, ["label_no"], ["value_no"])


LOAD_REPORT_SQL = """
SELECT label_no, site, hour, value_no, mbits
FROM (SELECT *, row_number() OVER (ORDER BY label_no) AS i FROM load_labels)
JOIN (SELECT *, row_number() OVER (ORDER BY value_no) AS i FROM load_values) USING (i)
"""
