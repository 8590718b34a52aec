"""Readers for the raw tables: log lines, topic records, agent events and dimensions.

Raw log tables carry text lines exactly as the log files hold them:
``path`` (source file), ``line_no`` (1-based line number) and ``line``.
Each table is one Parquet dataset; a folder of files or a single file both work.
"""

from __future__ import annotations

import io
import os
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.session import materialize

# Python workers read text files with functions from here; they need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINE_TABLES = ("cell_log", "cell_sites", "url_log", "ip_rules", "access_log",
               "game_log", "person_lines")

# By default a file stream ignores new files that are a week older than the newest one it has read.
ANY_AGE = {"maxFileAge": "36500d"}


# Compressed text files, which Arrow unpacks by their extension.
PACKED = re.compile(r"\.(gz|bz2|zst|lz4)$")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(data_dir, name))


def read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw line table with just the ``path``, ``line_no`` and ``line`` columns."""
    return read_table(spark, data_dir, name).select("path", "line_no", "line")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, size)`` of every file in a folder and all folders below it, whatever its name.

    Spark's own readers skip names that start with ``_`` or ``.``, so the folder is listed
    here.  Only the checksums that Hadoop keeps beside a local file (``.x.crc`` for ``x``) are
    no files of their own.  ``folder`` is a local path or the URI of a store that Arrow reaches (HDFS,
    S3, GCS); a single file lists itself.
    """
    store, root = arrow_location(folder)
    found = store.get_file_info(root)
    if found.type == fs.FileType.NotFound:
        raise FileNotFoundError(folder)
    if found.type == fs.FileType.Directory:
        files = [f for f in store.get_file_info(fs.FileSelector(root, recursive=True)) if f.type == fs.FileType.File]
    else:
        files = [found]
    names = {f.path for f in files}
    own = [f for f in files if re.sub(r"\.([^/]+)\.crc$", r"\1", f.path) not in names - {f.path}]
    return spark.createDataFrame([(f.path, f.size) for f in own], "path string, size bigint")


def arrow_location(uri: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of a path or URI, and the path as that file system takes it."""
    local = re.sub(r"^file:/+", "/", uri)
    return (fs.LocalFileSystem(), os.path.abspath(local)) if "://" not in local else fs.FileSystem.from_uri(uri)


def block_lines(store: fs.FileSystem, path: str, start: int, end: int, chunk: int = 4 << 20) -> Iterator[list[bytes]]:
    """The lines that begin in bytes ``start`` to ``end`` of a file; only U+000A ends a line.

    A compressed file can't be entered in the middle, so all of it is read.
    """
    packed = PACKED.search(path)
    raw = store.open_input_stream(path) if packed else store.open_input_file(path)
    with io.BufferedReader(raw, 1 << 20) as file:
        at = start
        if start:  # a line that began before this part belongs to the part before
            file.seek(start - 1)
            at += len(file.readline()) - 1
        while packed or at < end:
            room = chunk if packed else min(chunk, end - at - 1)
            lines = file.readlines(room) if room else [file.readline()]
            if not lines:
                return
            at += sum(map(len, lines))
            yield [line.removesuffix(b"\n") for line in lines]


def text_blocks(files: DataFrame, folder: str, block_bytes: int | None = None) -> DataFrame:
    """Lines of the listed files as ``(path, block, line)``; ``block`` is the offset of the file part read.

    Large files are read in parts of ``block_bytes`` (by default Spark's own
    ``spark.sql.files.maxPartitionBytes``), each by one task.
    """
    spark = files.sparkSession
    step = block_bytes or int(spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes())
    packed = F.col("path").rlike(PACKED.pattern)
    parts = files.where("size > 0").select("path", F.explode(F.when(packed, F.array(F.lit(0).cast("bigint"))).otherwise(
        F.sequence(F.lit(0).cast("bigint"), F.col("size") - 1, F.lit(step).cast("bigint")))).alias("block"), "size")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = arrow_location(folder)
        for batch in batches:
            for path, block, size in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                for lines in block_lines(store, path, block, min(block + step, size)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([path] * len(lines)), pa.array([block] * len(lines)), pa.array(lines, pa.binary())],
                        ["path", "block", "line"])

    # Neighbouring parts go to different tasks.
    spread = parts.repartition(F.xxhash64("path", "block"))
    return spread.mapInArrow(read, "path string, block bigint, line binary").withColumn("line", F.col("line").cast("string"))


def number_lines(blocks: DataFrame) -> DataFrame:
    """``(path, line_no, line)`` of freshly read text blocks.

    One task reads a block from front to back, so a line's number is its place in the
    block plus the lines of the blocks before it.  The parts of a large file
    stay in their tasks; only a row per block is put in order.
    """
    rows = materialize(blocks.withColumn("_id", F.monotonically_increasing_id()), "text-lines")
    sizes = rows.groupBy("path", "block").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("path").orderBy("block")) - F.col("_n")
    starts = sizes.select("path", "block", (before + 1 - F.col("_first")).alias("_shift"))
    return rows.join(starts, ["path", "block"]).select(
        "path", (F.col("_id") + F.col("_shift")).cast("bigint").alias("line_no"), "line")


def scan_text(spark: SparkSession, folder: str) -> DataFrame:
    """All text files of a folder as ``(path, line_no, line)``, one row per line."""
    return number_lines(text_blocks(list_files(spark, folder), folder))


def stream_glob(path: str) -> str:
    """A glob matching exactly ``path``.

    The streaming file source needs a directory or a glob; a glob of a single
    file lets one Parquet file be replayed as a stream.
    """
    if os.path.isdir(path) or any(ch in path for ch in "*?["):
        return path
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


def read_stream(spark: SparkSession, data_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a Parquet table with the schema of its batch form.

    New files dropped into the table folder are picked up by later batches, however old they are.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).options(**ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_glob(path))
