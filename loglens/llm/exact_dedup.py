"""Exact duplicates by a tree merge of digest runs.

Every document starts in one of ``runs`` runs.  A run holds one row per digest:
the document to keep and the number of copies.  In each round ``fan_in``
neighbouring runs merge into one, again with one row per digest, until a single
run, spread over all tasks by digest, is left.  However often a text occurs, no
task gets more than ``fan_in`` rows of it from the runs below.  The merged rows
hold a struct, so Spark sorts each run by digest and merges the sorted runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def merge_runs(digests: DataFrame, keep: str = "smallest", runs: int = 64, fan_in: int = 8) -> DataFrame:
    """(digest, keep_id, group_size) from rows (id, digest, n_bytes).

    Texts of unequal length under one digest fail the job instead of being merged.
    """
    best = F.min if keep == "smallest" else F.max
    level = digests.select(
        F.pmod(F.xxhash64("id"), F.lit(runs)).alias("run"), "digest",
        F.struct("id").alias("best"), F.lit(1).cast("bigint").alias("copies"),
        F.col("n_bytes").alias("short"), F.col("n_bytes").alias("long"))
    while True:
        level = level.groupBy("run", "digest").agg(
            best("best").alias("best"), F.sum("copies").alias("copies"),
            F.min("short").alias("short"), F.max("long").alias("long"))
        if runs == 1:
            break
        runs = -(-runs // fan_in)
        level = level.withColumn("run", F.floor(F.col("run") / fan_in) if runs > 1 else F.lit(0).cast("bigint"))
    verified = F.when(F.col("short") == F.col("long"), F.col("best.id")).otherwise(
        F.raise_error(F.lit("different texts have the same digest")))
    return level.select("digest", verified.alias("keep_id"), F.col("copies").alias("group_size"))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: str = "smallest") -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept, text_sha256.

    Texts are compared as they are; a null text counts as empty, and all empty
    texts are copies of each other.  ``keep`` names the id that stays, the
    smallest or the largest.  Rows with the same id are one document and share its
    verdict.  A row with a null id is dropped when a copy with an id exists and kept
    otherwise; ``group_size`` counts the rows with an id, and is 1 where there is none.  An empty table gives an empty result, and further columns are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    text = F.coalesce(F.col(text_col), F.lit(""))
    digests = docs.select(F.col(id_col).alias("id"), F.sha2(text.cast("binary"), 256).alias("digest"),
                          F.octet_length(text).alias("n_bytes"))
    survivors = merge_runs(digests.where("id is not null"), keep)
    return digests.join(survivors, "digest", "left").select(
        F.col("id").alias(id_col), "keep_id", F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def run_exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the newest (largest) id among its exact copies."""
    return find_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"), keep="largest")


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW w AS (PARTITION BY coalesce(text, ''))
"""
