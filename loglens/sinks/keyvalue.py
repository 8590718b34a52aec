"""Key-value store sink.

Executors write straight to the store, one client per partition, so no rows
pass through the Spark driver.  The store is reached through a client factory:
any callable returning an object with ``set(key, value)``, ``delete(key)`` and ``close()``.
``SqliteKeyValue`` is a file-backed store in a folder that all executors mount; a Redis
client (``redis.Redis(...)``) fits the same interface when installed.
"""

from __future__ import annotations

import os
import sys
import sqlite3
import zlib
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark import cloudpickle

# Functions here run in Python workers; ship them by value so workers need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SqliteKeyValue:
    """A key-value table in a folder of SQLite files; the last write of a key wins.

    SQLite needs file locks to have several writers, and shared folders often don't pass
    locks on to other machines, which damages the file.  So each key belongs to one file by
    its hash, and ``write_key_value`` sends all keys of a file to one task.  A store that is
    a single file stays one.
    """

    def __init__(self, path: str):
        self.path = path
        self.files = sqlite_files(path)
        self._open: dict[int, sqlite3.Connection] = {}

    def _file(self, number: int) -> sqlite3.Connection:
        if number not in self._open:
            single = os.path.isfile(self.path)
            if not single:
                os.makedirs(self.path, exist_ok=True)
            file = sqlite3.connect(self.path if single else os.path.join(self.path, f"{number}.sqlite"), timeout=60)
            self._open[number] = file
            file.execute("CREATE TABLE IF NOT EXISTS kv (k TEXT PRIMARY KEY, v TEXT)")
        return self._open[number]

    def _file_of(self, key: str | None) -> sqlite3.Connection:
        return self._file(zlib.crc32((key or "").encode()) % self.files)

    def set(self, key: str, value: str | None) -> None:
        self._file_of(key).execute("INSERT OR REPLACE INTO kv (k, v) VALUES (?, ?)", (key, value))

    def set_many(self, pairs: list[tuple[str, str | None]]) -> None:
        for key, value in pairs:
            self.set(key, value)

    def delete(self, key: str) -> None:
        self._file_of(key).execute("DELETE FROM kv WHERE k = ?", (key,))

    def get(self, key: str) -> str | None:
        row = self._file_of(key).execute("SELECT v FROM kv WHERE k = ?", (key,)).fetchone()
        return None if row is None else row[0]

    def items(self) -> list[tuple[str, str | None]]:
        return sorted(self.slice(0, 1), key=lambda entry: entry[0] or "")

    def slice(self, part: int, parts: int) -> list[tuple[str, str | None]]:
        """One of ``parts`` disjoint shares of the entries."""
        return [entry for number in range(part, self.files, parts)
                for entry in self._file(number).execute("SELECT k, v FROM kv")]

    def close(self) -> None:
        for file in self._open.values():
            file.commit()
            file.close()


def sqlite_files(path: str) -> int:
    """The number of files in a SQLite store."""
    return 1 if os.path.isfile(path) else 16


class SqliteFactory:
    """Picklable factory for ``SqliteKeyValue`` clients on one store."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self) -> SqliteKeyValue:
        return SqliteKeyValue(self.path)

    def one_writer_per_file(self, pairs: DataFrame) -> DataFrame:
        """The entries with all keys ``k`` of a file in one task."""
        files = sqlite_files(self.path)
        return pairs.repartition(files, F.crc32(F.coalesce("k", F.lit(""))) % files)


def sqlite_store(spark: SparkSession, folder: str, name: str) -> SqliteFactory:
    """Clients of the SQLite store ``name`` in a job's folder, which is made if missing."""
    from loglens.session import mounted_path

    path = mounted_path(spark, folder, "the default SQLite key-value store")
    os.makedirs(path, exist_ok=True)
    return SqliteFactory(os.path.join(path, name))


def write_key_value(df: DataFrame, key: str, value: str,
                    client_factory: Callable[[], object], batch_size: int = 1000,
                    present: str | None = None) -> None:
    """Set one entry per row from the executors; re-running rewrites the same entries.

    A factory with ``one_writer_per_file`` decides which entries a task writes.
    ``present`` may name a boolean column; the keys of rows where it is false are deleted.
    """
    pairs = df.select(F.col(key).cast("string").alias("k"), F.col(value).cast("string").alias("v"),
                      (F.col(present) if present else F.lit(True)).alias("present"))
    if hasattr(client_factory, "one_writer_per_file"):
        pairs = client_factory.one_writer_per_file(pairs)

    def write_partition(rows):
        # The client is opened on the first row, so empty partitions (common
        # in streaming updates) never connect to the store.
        client = None
        try:
            batch = []
            for row in rows:
                if not row.present:
                    client = client or client_factory()
                    client.delete(row.k)
                    continue
                batch.append((row.k, row.v))
                if len(batch) >= batch_size:
                    client = client or client_factory()
                    _flush(client, batch)
                    batch = []
            if batch:
                client = client or client_factory()
                _flush(client, batch)
        finally:
            if client is not None:
                client.close()

    pairs.foreachPartition(write_partition)


def _flush(client, batch):
    if not batch:
        return
    if hasattr(client, "set_many"):
        client.set_many(batch)
    else:
        for k, v in batch:
            client.set(k, v)


def read_key_value(spark: SparkSession, client_factory: Callable[[], object], parts: int = 8) -> DataFrame:
    """Entries of a store whose clients offer ``slice``, one share per task: key, value."""
    def read(batches):
        client = client_factory()
        try:
            for batch in batches:
                for part in batch["id"]:
                    yield pd.DataFrame(client.slice(int(part), parts), columns=["key", "value"], dtype=object)
        finally:
            client.close()

    return spark.range(0, parts, numPartitions=parts).mapInPandas(read, "key STRING, value STRING")
