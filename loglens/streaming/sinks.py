"""Micro-batch outputs that survive restarts and replays.

Each micro-batch is written to its own folder ``<root>/batch_id=<n>``,
overwriting it.  A batch replayed after a failure (same id, same input
offsets) rewrites the same folder, so outputs stay exactly-once even though
delivery to the sink is at-least-once.  Three ways to read the folders back:

* ``Snapshots``: complete-mode results; the newest batch is the whole answer.
* ``UpsertLog``: update-mode results; the newest version of each key wins,
  which merges every batch into a keyed table (update or insert).  Every
  ``compact_every`` batches it is compacted, so reads stay proportional to the
  table and recent batches on long-running streams.
* ``BatchLog``: independent per-batch results (stateless counts); readers
  add them up.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from loglens.session import file_system

BATCH = "batch_id"


class _BatchFolders:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.write(batch, batch_id)

    def write(self, batch: DataFrame, batch_id: int, partition_by: Sequence[str] = ()) -> None:
        batch.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{self.root}/{BATCH}={batch_id}")

    def _read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        full = StructType([*schema.fields, StructField(BATCH, LongType())])
        try:
            return spark.read.schema(full).parquet(self.root)
        except Exception as err:  # no batch written yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return spark.createDataFrame([], full)
            raise


class Snapshots(_BatchFolders):
    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Rows of the newest batch.

        The newest batch id is looked up first, so the filter on it prunes the
        read to that batch's folder instead of scanning every snapshot.
        """
        all_rows = self._read(spark, schema)
        newest = all_rows.agg(F.max(BATCH)).first()[0]
        return all_rows.where(F.col(BATCH) == F.lit(newest)).drop(BATCH)


class UpsertLog(_BatchFolders):
    """Changed keys per batch; the newest version of each key wins on read.

    ``compact`` writes the newest version of every key as a base table stamped
    with the newest batch id.  Readers then take the newest base plus the
    batches after it, so partition pruning skips older batch folders.  This happens
    by itself every ``compact_every`` batches.  Folders that this object wrote go one
    compaction after a base replaced them, which leaves running readers time
    to finish; ``keep_batches`` leaves batch folders for ``current``.
    """

    def __init__(self, root: str, keys: Sequence[str], compact_every: int = 100, keep_batches: bool = False):
        super().__init__(root)
        self.keys = list(keys)
        self.base_root = f"{self.root}_base"
        self.compact_every, self.keep_batches = compact_every, keep_batches
        self._written: list[tuple[int, str]] = []  # (batch id, folder), by this object
        self._replaced: list[str] = []

    def write(self, batch: DataFrame, batch_id: int) -> None:
        super().write(batch, batch_id)
        if not self.keep_batches:
            self._written.append((batch_id, f"{self.root}/{BATCH}={batch_id}"))
        if (batch_id + 1) % self.compact_every == 0:
            self.compact(batch.sparkSession, batch.schema)

    def _newest_base(self, spark: SparkSession, schema: StructType) -> int | None:
        full = StructType([*schema.fields, StructField(BATCH, LongType())])
        try:
            row = spark.read.schema(full).parquet(self.base_root).agg(F.max(BATCH)).first()
        except Exception as err:  # no base written yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise
        return None if row is None else row[0]

    def _versions(self, spark: SparkSession, schema: StructType) -> DataFrame:
        rows = self._read(spark, schema)
        base_id = self._newest_base(spark, schema)
        if base_id is None:
            return rows
        full = StructType([*schema.fields, StructField(BATCH, LongType())])
        base = spark.read.schema(full).parquet(self.base_root).where(F.col(BATCH) == base_id)
        return base.unionByName(rows.where(F.col(BATCH) > base_id))

    def _newest(self, versions: DataFrame, schema: StructType) -> DataFrame:
        values = [c for c in schema.fieldNames() if c not in self.keys]
        newest = F.max_by(F.struct(*values, F.col(BATCH)), F.col(BATCH)).alias("_v")
        return versions.groupBy(*self.keys).agg(newest).select(
            *self.keys, *[F.col(f"_v.{c}").alias(c) for c in values + [BATCH]])

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """The newest version of every key."""
        return self._newest(self._versions(spark, schema), schema).drop(BATCH)

    def current(self, spark: SparkSession, schema: StructType, batch_id: int) -> DataFrame:
        """The newest version of every key that a batch changed.

        Only that batch and later ones are read: for the latest batch, just its own
        folder.  Publishing from here makes replays safe, as an old batch gives
        the values of today.
        """
        since = self._read(spark, schema).where(F.col(BATCH) >= batch_id)
        values = [c for c in schema.fieldNames() if c not in self.keys]
        return since.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"), F.min(BATCH).alias("_first")).where(
            F.col("_first") == batch_id).select(*self.keys, "_v.*")

    def compact(self, spark: SparkSession, schema: StructType) -> int | None:
        """Write the current table as a new base; returns its batch id (None if empty)."""
        newest = self._newest(self._versions(spark, schema), schema)
        top = newest.agg(F.max(BATCH)).first()[0]
        if top is None or top == self._newest_base(spark, schema):
            return top
        # The folder name carries the batch id; rows keep only keys and values.  Readers
        # skip the new base until it is complete and gets that name.
        base = f"{self.base_root}/{BATCH}={top}"
        unfinished = f"{self.base_root}/_{uuid.uuid4().hex}"
        newest.drop(BATCH).write.parquet(unfinished)
        files, folder = file_system(spark, unfinished)
        files.rename(folder, file_system(spark, base)[1])
        for old in self._replaced:
            files.delete(file_system(spark, old)[1], True)
        self._replaced = [path for n, path in self._written if n <= top]
        self._written = [(n, path) for n, path in self._written if n > top] + [(top, base)]
        return top


class BatchLog(_BatchFolders):
    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return self._read(spark, schema)
