"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of tables) and returns a table.  All but the
last return the columns of ``docs``; the first adds ``doc_row``, a number of its own for
every row.  ``run`` saves the result of every stage before the next one reads it, so a
lost executor never repeats an earlier stage, and the numbers stay.  The stages
that compare documents go by them, because a doc_id may be null or repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import exact_dedup, near_duplicates, packing, quality_model, repeated_passages
from loglens.session import materialize


def number_rows(docs: DataFrame) -> DataFrame:
    """Add ``doc_row``: unique, and ascending with doc_id, nulls last."""
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64(*docs.columns)]
    return docs.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "doc_row", F.monotonically_increasing_id())


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, learnt from the table of labels, doesn't reject, numbered."""
    model = quality_model.train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = quality_model.score(number_rows(docs), model, metadata=quality_model.METADATA, score_col="_score")
    return scored.where("_score >= 0.3").drop("_score")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text: the first by id."""
    copies = exact_dedup.find_copies(docs, "doc_row").where("NOT kept").select("doc_row")
    return docs.join(copies, "doc_row", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts: the first by id."""
    copies = near_duplicates.near_duplicates(docs, "doc_row").where("component_id <> doc_row").select("doc_row")
    return docs.join(copies, "doc_row", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier document has too."""
    left = repeated_passages.remove_repeats(docs, "doc_row")
    return left.withColumns({"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("bigint")}).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", drop_low_quality),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
