"""Product search index: documents by exact price, exported to a key-value store.

The index is read through a DataFrame source so the filter reaches the index
(Parquet row-group statistics offline; the search connector's pushdown when
deployed).  Matching is exact: 35.990001 and null never equal 35.99.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_PRICE = 35.99


def documents_where(docs: DataFrame, field: str, value, columns=("doc_id", "title")) -> DataFrame:
    """Documents whose ``field`` equals ``value`` exactly (a term filter on the index)."""
    return docs.where(F.col(field) == F.lit(value)).select(*columns)


def docs_with_price(docs: DataFrame, price: float = DEFAULT_PRICE) -> DataFrame:
    return documents_where(docs, "price", price)


def run_price_docs_to_kv(spark, data_dir, price=DEFAULT_PRICE, client_factory=None, out_dir=None):
    """Documents at ``price``; each sets key doc_id to its title in the store.

    Without a client factory the store is a SQLite file in the job's folder.
    """
    from loglens.session import run_dir
    from loglens.sinks.keyvalue import sqlite_store, write_key_value
    from loglens.sources.tables import read_table

    matches = docs_with_price(read_table(spark, data_dir, "shop_docs"), price)
    if client_factory is None:
        client_factory = sqlite_store(spark, out_dir or run_dir(spark, "price_docs_to_kv"), "kv.sqlite")
    write_key_value(matches, "doc_id", "title", client_factory)
    return matches


# SQL statement for DuckDB over the stored index; tests compare it with
# the DataFrame above.
PRICE_DOCS_SQL = "SELECT doc_id, title FROM shop_docs WHERE price = 35.99"
