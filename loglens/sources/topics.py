"""Streaming sources for topics, log agents and line logs.

Deployed, topic records come from Kafka; offline, the same records stored as a
Parquet table are replayed as a file stream.  Both give the columns
``topic, kafka_partition, offset, key, value, received``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.times import floor_div
from loglens.session import file_system
from loglens.sources.tables import ANY_AGE, read_stream
from loglens.streaming.sinks import BatchLog


def kafka_options(bootstrap_servers: str, topics: Sequence[str], starting_offsets: str = "earliest",
                  max_offsets_per_trigger: int | None = None, fail_on_data_loss: bool = False) -> dict[str, str]:
    """Settings of a Kafka reader.

    ``fail_on_data_loss=False`` lets a restart whose saved offsets have expired
    continue from the earliest offsets still available.
    """
    options = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": ",".join(topics),
               "startingOffsets": starting_offsets, "failOnDataLoss": str(fail_on_data_loss).lower()}
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def kafka_topic_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Records from Kafka, keys and values decoded as UTF-8 strings."""
    return spark.readStream.format("kafka").options(**options).load().select(
        "topic", F.col("partition").alias("kafka_partition"), "offset",
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("received"))


def rate_cap(records_per_second: int, trigger_seconds: float, partitions: int) -> int:
    """``maxOffsetsPerTrigger`` for a per-partition rate: a total over all partitions."""
    return max(1, int(records_per_second * trigger_seconds * partitions))


def stored_topic_stream(spark: SparkSession, data_dir: str, topics: Sequence[str] | None = None,
                        max_files_per_trigger: int | None = None, table: str = "game_topic") -> DataFrame:
    """Replay stored topic records as a stream, optionally limited to ``topics``."""
    df = read_stream(spark, data_dir, table, max_files_per_trigger)
    return df.where(F.col("topic").isin(list(topics))) if topics else df


def capped_topic_stream(spark: SparkSession, stored: DataFrame, out: str, per_batch: int) -> DataFrame:
    """Stored topic records as a stream whose batches hold at most ``per_batch`` of each partition.

    A file can hold any number of records, so a cap on files doesn't cap records.  New
    records are first cut into slices of ``per_batch`` offsets of every partition, one small
    file each under ``out``, and the stream takes one slice a batch.  Run it with a trigger of
    fixed length to hold a rate.  Redelivered records may come again in later slices.
    """
    slices = BatchLog(f"{out}/slices")

    def cut(batch: DataFrame, batch_id: int) -> None:
        key = ["topic", "kafka_partition"]
        records = batch.dropDuplicates([*key, "offset"])
        first = records.groupBy(*key).agg(F.min("offset").alias("_first"))
        number = floor_div(F.col("offset") - F.col("_first"), per_batch)
        cuts = records.join(first, key).withColumn("slice", number).drop("_first")
        # All rows of a slice are in one task, which writes them to one file.
        slices.write(cuts.repartition("slice"), batch_id, partition_by=["slice"])

    (stored.writeStream.foreachBatch(cut).option("checkpointLocation", f"{out}/slices_checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    files, folder = file_system(spark, slices.root)
    files.mkdirs(folder)
    return (spark.readStream.schema(stored.schema).options(maxFilesPerTrigger=1, recursiveFileLookup="true", **ANY_AGE)
            .parquet(slices.root))


def socket_lines_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a TCP server, as ``value``.

    The socket source cannot replay after a failure, so it suits trials only;
    production streams read files or Kafka, which resume from checkpoints.
    """
    return spark.readStream.format("socket").option("host", host).option("port", port).load()
