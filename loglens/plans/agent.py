"""Log-agent events: decoded lines, words and word counts.

Events carry a binary body holding one text line in UTF-8.  Rows equal in
(agent, seq) are redeliveries of one event.  Words are split on single spaces
after removing trailing spaces; case, punctuation and all other characters are
kept, and the empty string is a word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.text import decode_utf8, tokens

EVENT_KEY = ["agent", "seq"]


def agent_lines(events: DataFrame) -> DataFrame:
    """One line per event: agent, seq, received, line (invalid bytes become U+FFFD)."""
    return (events.dropDuplicates(EVENT_KEY)
            .select("agent", "seq", "received", decode_utf8(F.col("body")).alias("line")))


def agent_tokens(lines: DataFrame) -> DataFrame:
    """One row per word occurrence: agent, seq, pos, word."""
    return lines.select("agent", "seq", F.posexplode(tokens(F.col("line"))).alias("pos", "word"))


def words(lines: DataFrame, text_col: str = "line") -> DataFrame:
    return lines.select(F.explode(tokens(F.col(text_col))).alias("word"))


def word_count(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Occurrences per exact word; partial counts are combined before the shuffle."""
    return words(lines, text_col).groupBy("word").agg(F.count("*").alias("n"))


def sorted_counts(counts: DataFrame) -> DataFrame:
    """Counts in ascending order of n, then word (code point order)."""
    return counts.orderBy(F.asc("n"), F.asc("word"))


def delivery_audit(events: DataFrame, seq_block: int = 10000) -> DataFrame:
    """Per agent: events, redeliveries, missing sequence numbers and late receipts.

    ``reordered`` counts events received earlier than the event before them in
    sequence order.  Sequences are followed with a bucketed ``lead`` (blocks of
    ``seq_block`` numbers), so an agent that sends a large share of the events
    is spread over many tasks.
    """
    from loglens.operators.sequence import with_next

    per_event = events.groupBy("agent", "seq").agg(F.count("*").alias("rows"),
                                                    F.min("received").alias("received"))
    paired = with_next(per_event, ["agent"], ["seq"],
                       F.floor(F.col("seq") / seq_block), ["received"])
    return paired.groupBy("agent").agg(
        F.count("*").alias("events"),
        (F.sum("rows") - F.count("*")).cast("bigint").alias("redelivered"),
        (F.max("seq") - F.min("seq") + 1 - F.count("*")).cast("bigint").alias("missing"),
        F.count_if(F.col("next.received") < F.col("received")).alias("reordered"))


# ---------------------------------------------------------------- jobs

def _events(spark, data_dir):
    from loglens.sources.tables import read_table
    return read_table(spark, data_dir, "agent_events")


def _out(spark, out_dir, name):
    from loglens.session import run_dir
    return out_dir or run_dir(spark, name)


def run_agent_delivery_audit(spark, data_dir):
    return delivery_audit(_events(spark, data_dir))


def run_agent_lines(spark, data_dir):
    return agent_lines(_events(spark, data_dir))


def run_agent_tokens(spark, data_dir):
    return agent_tokens(agent_lines(_events(spark, data_dir)))


def run_word_count_file(spark, data_dir, out_dir=None):
    """Word counts written as tab-delimited text lines ``word<TAB>n``.

    Words may themselves hold tabs, so the count is the text after the last tab
    of a line.  The counts are saved once as a table; the text is written from
    it and the table is returned, so the events are counted a single time.
    """
    from loglens.session import materialize
    from loglens.sinks.files import write_delimited

    out = _out(spark, out_dir, "word_count_file")
    counts = materialize(word_count(agent_lines(_events(spark, data_dir))), "word-counts")
    write_delimited(counts, f"{out}/text", "\t")
    return counts


def run_word_count_sorted(spark, data_dir, out_dir=None):
    """Counts ordered by n then word, written in that order as text."""
    from loglens.session import materialize
    from loglens.sinks.files import write_delimited

    out = _out(spark, out_dir, "word_count_sorted")
    counts = materialize(word_count(agent_lines(_events(spark, data_dir))), "word-counts")
    ordered = sorted_counts(counts)
    write_delimited(ordered, f"{out}/text", "\t")
    return ordered


# ---------------------------------------------------------------- SQL cross-check
# DuckDB statement over the raw table, written independently of the code above;
# tests compare the two.

AGENT_DELIVERY_AUDIT_SQL = """
WITH per_event AS (
  SELECT agent, seq, count(*) AS rows, min(received) AS received FROM agent_events GROUP BY 1, 2
), ordered AS (
  SELECT *, lead(received) OVER (PARTITION BY agent ORDER BY seq) AS next_received FROM per_event
)
SELECT agent, count(*) AS events, (sum(rows) - count(*))::BIGINT AS redelivered,
       (max(seq) - min(seq) + 1 - count(*))::BIGINT AS missing,
       count(*) FILTER (WHERE next_received < received) AS reordered
FROM ordered GROUP BY agent"""
