"""Plain text files: line numbers, and landing each file once."""

from __future__ import annotations

import gzip
import os

from pyarrow import fs

from loglens.sources.tables import block_lines, read_stream, scan_text, table_path
from loglens.streaming.jobs import start
from loglens.streaming.landing import land_text_files
from loglens.streaming.sinks import BatchLog


def _store(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)
    return path


def test_line_numbers_run_on_over_file_parts(spark, scratch_dir):
    lines = [f"{i} " + "x" * (i % 50) for i in range(3000)]
    _store(scratch_dir, "big.log", "\n".join(lines))
    _store(scratch_dir, "below/small.log", "a\n\n")
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "4096")
    try:
        rows = scan_text(spark, scratch_dir).collect()
    finally:
        spark.conf.set(size, before)
    big = sorted((r.line_no, r.line) for r in rows if r.path.endswith("big.log"))
    assert big == list(enumerate(lines, 1))
    assert sorted((r.line_no, r.line) for r in rows if r.path.endswith("small.log")) == [(1, "a"), (2, "")]


def test_each_file_lands_once_and_lines_stay_as_stored(spark, scratch_dir):
    # Lines made up for the test.
    folder, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    odd = ["", " lead and trail ", "tab\there\r", "", "é % 日志", "same", "same"]
    _store(folder, "web/a b/100%25+é.log", "\n".join(odd) + "\n")
    want = {("web", "a b/100%25+é.log", i, line) for i, line in enumerate(odd, 1)}
    for _ in range(2):
        rows = [tuple(r) for r in land_text_files(spark, folder, out).collect()]
        assert len(rows) == len(want) and set(rows) == want
    _store(folder, "game/new.log", "one\n")
    rows = [tuple(r) for r in land_text_files(spark, folder, out).collect()]
    assert len(rows) == len(want) + 1 and set(rows) == want | {("game", "new.log", 1, "one")}


def test_every_file_counts_whatever_its_name(spark, scratch_dir):
    folder, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    names = ["_old/a.log", ".b.log", "c.log", "_d/.e/_f.log", "g._COPYING_"]
    for name in names:
        _store(folder, f"web/{name}", f"{name} 1\n{name} 2\n")
    with gzip.open(_store(folder, "web/_h.gz", ""), "wt") as file:
        file.write("packed\n\nlast")
    want = sorted([(name, i, f"{name} {i}") for name in names for i in (1, 2)]
                  + [("_h.gz", 1, "packed"), ("_h.gz", 2, ""), ("_h.gz", 3, "last")])
    for _ in range(2):
        assert sorted(tuple(r)[1:] for r in land_text_files(spark, folder, out).collect()) == want


def test_parts_of_a_file_hold_each_line_once(tmp_path):
    text = b"a\n\nbcd\r\n\n\nef\x85g\nlast"
    (tmp_path / "x").write_bytes(text)
    for step in range(1, len(text) + 2):
        for chunk in (1, 3, 100):
            parts = [line for at in range(0, len(text), step) for lines in block_lines(
                fs.LocalFileSystem(), str(tmp_path / "x"), at, min(at + step, len(text)), chunk) for line in lines]
            assert parts == text.split(b"\n")


def test_added_files_count_however_old_they_are(spark, scratch_dir):
    folder, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    _store(folder, "web/new.log", "new\n")
    assert land_text_files(spark, folder, out).count() == 1
    os.utime(_store(folder, "web/old.log", "old\n"), (10 ** 9, 10 ** 9))
    assert sorted(r.line for r in land_text_files(spark, folder, out).collect()) == ["new", "old"]


def test_added_table_files_count_however_old_they_are(spark, scratch_dir):
    def read():
        sink = BatchLog(f"{scratch_dir}/out/output")
        start(read_stream(spark, scratch_dir, "numbers"), "append", sink, f"{scratch_dir}/out").awaitTermination()
        return sorted(r.id for r in sink.read(spark, spark.range(0).schema).collect())

    table = table_path(scratch_dir, "numbers")
    spark.range(1).coalesce(1).write.parquet(table)
    assert read() == [0]
    before = set(os.listdir(table))
    spark.range(1, 2).coalesce(1).write.mode("append").parquet(table)
    for name in set(os.listdir(table)) - before:
        os.utime(os.path.join(table, name), (10 ** 9, 10 ** 9))
    assert read() == [0, 1]
