"""Line-first cleaning: drop bad lines, then reject documents that lose too much of their text.

Only built-in column expressions are used.  All work on a document happens in
its own row, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

# A line of prose has a punctuation mark somewhere.  Thai, Lao, Tibetan, Burmese and Khmer do without.
PUNCTUATION = r"[.!?,;:…。！？，、।؟،۔።\u0E00-\u0FFF\u1000-\u109F\u1780-\u17FF]"
# Menus: three or more entries between separators, or a lone call to click.
NAVIGATION = (r"(?i)[|»>•][^|»>•]+[|»>•]"
              r"|^\W*(?:home|menu|login|log in|sign in|sign up|search|next|previous|back to top|click here|read more)\W*$")
# Notices that sites put on every page.
BOILERPLATE = (r"(?i)\b(?:all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|"
               r"(?:uses?|accept) cookies|enable javascript|lorem ipsum|subscribe to our newsletter)\b")
# In any language, menus, link lists and adverts are full of separators, decoration, addresses and shouts.
CLUTTER = r"[#*$%&|<>»•=~^_]+|[!?]{2,}|https?://|www\."


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


def _good_line(line: Column) -> Column:
    short = F.length(line) < 200  # notices are short; prose that mentions one is not
    n_words = F.regexp_count(line, F.lit(WORD))
    cluttered = 4 * F.regexp_count(line, F.lit(CLUTTER)) > n_words
    shouted = (n_words >= 4) & (2 * F.regexp_count(line, F.lit(r"\p{Lu}")) > F.length(line))
    return (line.rlike(PUNCTUATION) & ~(short & line.rlike(NAVIGATION))
            & ~(short & line.rlike(BOILERPLATE)) & ~cluttered & ~shouted)


def clean_lines(docs: DataFrame, text_col: str = "text", repeat_words: int = 5,
                min_words: int = 10, max_repeat_percent: int = 20, min_left_percent: int = 50) -> DataFrame:
    """Add quality columns and the cleaned text to every row.

    A line passes when it has punctuation, is no menu or notice, is neither mostly
    capitals nor cluttered with separators, decoration or links, and doesn't repeat
    an earlier line.

    Added: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, n_words_left and clean_text (the lines that pass, null for
    rejected documents).  ``n_repeat_words`` counts the words in windows of
    ``repeat_words`` words that occur twice or more in the text.  A document is
    rejected when it has under ``min_words`` words, when over
    ``max_repeat_percent`` of them are repeated, or when under
    ``min_left_percent`` of them are left.  A null text counts as one without
    words.  Columns of the input with the names of added ones are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = repeat_words
    split = docs.withColumns({
        "_words": _words(text),
        "_lines": F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD)),
    }).withColumns({
        "n_words": F.size("_words").cast("bigint"),
        "word_chars": F.length(F.array_join("_words", "")).cast("bigint"),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
    })
    # Windows as hashes of word hashes: the list of hashes is laid beside itself, one word further each time.
    count = F.greatest(F.size("_hashes") - (size - 1), F.lit(0))
    rolled = F.slice("_hashes", 1, count)
    for j in range(1, size):
        rolled = F.zip_with(rolled, F.slice("_hashes", j + 1, count), lambda window, word: F.xxhash64(window, word))
    windows = split.withColumn("_windows", rolled)
    # Most texts repeat nothing, which a hash set tells.  For the others, hashes are sorted as
    # numbers with the position in the low bits, and neighbours are compared in full.
    ordered = windows.withColumn("_bits", F.ceil(F.log2(F.size("_words") + 1)).cast("int")).withColumn(
        "_ordered", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(F.transform(
            "_windows", lambda h, i: F.call_function("shiftleft", h, F.col("_bits")).bitwiseOR(i.cast("bigint"))))))
    low = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("_bits")) - 1

    def same(x: Column, y: Column) -> Column:
        return F.coalesce((F.call_function("shiftright", x.bitwiseXOR(y), F.col("_bits")) == 0)
                          & (F.get("_windows", x.bitwiseAND(low).cast("int"))
                             == F.get("_windows", y.bitwiseAND(low).cast("int"))), F.lit(False))

    again = ordered.withColumn("_at", F.sort_array(F.transform(
        F.filter("_ordered", lambda x, i: same(x, F.get("_ordered", i - 1)) | same(x, F.get("_ordered", i + 1))),
        lambda x: x.bitwiseAND(low))))
    # A repeated window covers its words up to the next repeated window.
    covered = F.aggregate(
        F.transform("_at", lambda x, i: F.least(F.lit(size), F.coalesce(F.get("_at", i + 1) - x, F.lit(size)))),
        F.lit(0).cast("bigint"), lambda total, n: total + n)
    counted = again.withColumns({
        "n_repeat_words": F.coalesce(covered, F.lit(0).cast("bigint")),
        "_good": F.filter(F.array_distinct("_lines"), _good_line),
    }).withColumns({
        "base_failed": (F.col("n_words") < min_words)
        | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")),
        "n_words_left": F.aggregate("_good", F.lit(0).cast("bigint"), lambda total, x: total + F.size(_words(x))),
    }).withColumn("kept", ~F.col("base_failed")
                  & (100 * F.col("n_words_left") >= min_left_percent * F.col("n_words")))
    return counted.withColumn("clean_text", F.when(
        F.col("kept"), F.array_join("_good", "\n"))).drop(
        "_words", "_lines", "_hashes", "_windows", "_bits", "_ordered", "_at", "_good")


def run_line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality figures and the verdict of line-first cleaning for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return clean_lines(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                    "n_repeat_words", "base_failed", "kept", "n_words_left")


LINE_QUALITY_SQL = r"""
WITH w AS (
  SELECT doc_id, coalesce(text, '') AS text,
         list_filter(regexp_split_to_array(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda x: x <> '') AS words,
         list_filter(string_split(coalesce(text, ''), chr(10)), lambda x: regexp_matches(x, '[^\x20\x09-\x0D]')) AS lines
  FROM documents),
positions AS (SELECT doc_id, words, unnest(range(1, len(words) - 3)) AS i FROM w WHERE len(words) >= 5),
windows AS (SELECT doc_id, i, count(*) OVER (PARTITION BY doc_id, words[i:i + 4]) AS n FROM positions),
repeated AS (
  SELECT doc_id, sum(least(5, coalesce(next_i - i, 5))) AS n_repeat_words
  FROM (SELECT doc_id, i, lead(i) OVER (PARTITION BY doc_id ORDER BY i) AS next_i FROM windows WHERE n > 1)
  GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       length(array_to_string(words, '')) AS word_chars,
       length(text) - length(regexp_replace(text, '[#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_repeat_words, 0)::BIGINT AS n_repeat_words,
       len(words) < 10 OR 100 * coalesce(n_repeat_words, 0) > 20 * len(words) AS base_failed
FROM w LEFT JOIN repeated USING (doc_id)
"""
