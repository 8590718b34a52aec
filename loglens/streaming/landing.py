"""Landing plain text log files in a table, each file once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglens.sources.tables import ANY_AGE, arrow_location, list_files, number_lines, text_blocks
from loglens.streaming.jobs import start
from loglens.streaming.sinks import BatchLog


def land_text_files(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Add the lines of new files below ``folder`` to the table under ``out_dir`` and return it.

    Files lie in ``<folder>/<log>/<path>`` and count whatever their names and modification
    times; the table has log, path, line_no and line.  Each run saves a list of the
    files it finds.  A stream over these lists remembers every file it has met, so a
    further run adds only the lines of files that came since, and a repeated batch
    replaces itself.
    """
    root = arrow_location(folder)[1].rstrip("/") + "/"
    table = BatchLog(f"{out_dir}/output")
    found = list_files(spark, folder)
    found.write.parquet(f"{out_dir}/found/{uuid.uuid4().hex}")

    def land(batch: DataFrame, batch_id: int) -> None:
        below = F.substr("path", F.lit(len(root) + 1))
        log = F.substring_index(below, "/", 1)
        table.write(number_lines(text_blocks(batch, folder)).select(
            log.alias("log"), F.substr(below, F.length(log) + 2).alias("path"), "line_no", "line"), batch_id)

    lists = (spark.readStream.schema(found.schema).options(recursiveFileLookup="true", **ANY_AGE)
             .parquet(f"{out_dir}/found").dropDuplicates(["path"]))
    start(lists, "append", land, out_dir).awaitTermination()
    return table.read(spark, StructType.fromDDL(
        "log STRING, path STRING, line_no BIGINT, line STRING")).drop("batch_id")
