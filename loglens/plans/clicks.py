"""Click logs: hits per URL and host, rankings, and per-host outputs.

Input lines are ``ts<TAB>url<TAB>client_ip<TAB>status`` with ts as
``yyyyMMddHHmmss``.  URLs are counted exactly as written: case, port, query
and fragment variants are different URLs.  The host is taken from the URL with
its case kept and its port removed; a line whose URL has no host is rejected.

Host extraction is a regular expression, so counts are first reduced per
distinct URL and the host is derived once per URL, not once per click.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.fields import field, split_fields
from loglens.functions.net import url_host
from loglens.functions.times import parse_packed, utc_day, utc_hour
from loglens.operators.quarantine import distinct_lines, stage
from loglens.operators.ranking import top_k, top_k_per_group



def rank_order():
    """URL ranking order: hits descending, ties by URL ascending."""
    return [F.desc("hits"), F.asc("url")]


def parse_url_lines(lines: DataFrame) -> DataFrame:
    """Every line with ts, url, host and a ``valid`` flag (URL has a host)."""
    # The URL must be non-empty to have a host, so trailing empty fields never
    # change validity and the line is split as is, once.
    split = lines.select("path", "line_no", "line",
                         split_fields(F.col("line"), "\t", drop_trailing_empty=False).alias("_f"))
    fields = split.select("path", "line_no", "line", field(F.col("_f"), 0).alias("_ts"),
                          F.when(F.size("_f") >= 2, field(F.col("_f"), 1)).alias("url"))
    typed = fields.select("path", "line_no", "line", parse_packed(F.col("_ts")).alias("ts"), "url",
                          url_host(F.col("url")).alias("host"))
    return typed.withColumn("valid", F.col("host").isNotNull())


def clicks(lines: DataFrame) -> DataFrame:
    """Valid clicks, one per stored line: path, line_no, ts, url, host."""
    return (parse_url_lines(lines).where("valid")
            .select("path", "line_no", "ts", "url", "host")
            .dropDuplicates(["path", "line_no"]))


def url_rejects(lines: DataFrame) -> DataFrame:
    return distinct_lines(parse_url_lines(lines).where(~F.col("valid")))


def parse_url_log_staged(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    parsed = parse_url_lines(lines)
    accepted, rejected = stage(parsed, "valid")
    return (accepted.select("path", "line_no", "ts", "url", "host")
            .dropDuplicates(["path", "line_no"]), distinct_lines(rejected))


def _candidate_urls(lines: DataFrame) -> DataFrame:
    """(path, line_no, ts, url) of lines with a URL field, one per stored line."""
    split = lines.select("path", "line_no",
                         split_fields(F.col("line"), "\t", drop_trailing_empty=False).alias("_f"))
    return (split.select("path", "line_no", F.when(F.size("_f") >= 2, field(F.col("_f"), 1)).alias("url"),
                         field(F.col("_f"), 0).alias("ts_text"))
            .where(F.col("url").isNotNull()).dropDuplicates(["path", "line_no"]))


def url_hits_from_lines(lines: DataFrame) -> DataFrame:
    """Hits per exact URL, with its host; the host is parsed once per URL."""
    per_url = _candidate_urls(lines).groupBy("url").agg(F.count("*").alias("hits"))
    return (per_url.withColumn("host", url_host(F.col("url"))).where(F.col("host").isNotNull())
            .select("host", "url", "hits"))


def url_hits(valid_clicks: DataFrame) -> DataFrame:
    """Hits per exact URL string of parsed clicks."""
    return valid_clicks.groupBy("url", "host").agg(F.count("*").alias("hits")).select(
        "host", "url", "hits")


def top_urls_per_host(hits: DataFrame, k: int = 3) -> DataFrame:
    ranked = top_k_per_group(hits, ["host"], rank_order(), k)
    return ranked.select("host", "url", "hits", "rank")


def top_urls_for_hosts(hits: DataFrame, hosts: Sequence[str] | DataFrame, k: int = 3) -> DataFrame:
    """The ranking restricted to the given hosts (a list, or a one-column table)."""
    if isinstance(hosts, DataFrame):
        wanted = hosts.select(F.col(hosts.columns[0]).alias("host")).distinct()
        chosen = hits.join(wanted, "host", "left_semi")
    else:
        chosen = hits.where(F.col("host").isin(list(hosts))) if hosts else hits.where(F.lit(False))
    return top_urls_per_host(chosen, k)


def top_urls_overall(hits: DataFrame, k: int = 3) -> DataFrame:
    return top_k(hits.select("url", "hits"), rank_order(), k).select("url", "hits", "rank")


def distinct_hosts(hits: DataFrame) -> DataFrame:
    return hits.groupBy("host").agg(F.count("*").alias("urls"),
                                    F.sum("hits").cast("bigint").alias("hits"))


def host_daily_hits(lines: DataFrame) -> DataFrame:
    """Clicks per (host, UTC day) for lines with a readable time."""
    dated = (_candidate_urls(lines).withColumn("ts", parse_packed(F.col("ts_text")))
             .where(F.col("ts").isNotNull()).withColumn("day", utc_day(F.col("ts"))))
    per_url = dated.groupBy("url", "day").agg(F.count("*").alias("n"))
    with_host = per_url.withColumn("host", url_host(F.col("url"))).where(F.col("host").isNotNull())
    return with_host.groupBy("host", "day").agg(F.sum("n").cast("bigint").alias("hits"))


def hourly_url_hits(valid_clicks: DataFrame) -> DataFrame:
    return (valid_clicks.where(F.col("ts").isNotNull())
            .groupBy(utc_hour(F.col("ts")).alias("hour"), "host", "url")
            .agg(F.count("*").alias("hits")))


def hourly_top_urls(hourly_hits: DataFrame, k: int = 3) -> DataFrame:
    ranked = top_k_per_group(hourly_hits, ["hour", "host"], rank_order(), k)
    return ranked.select("hour", "host", "url", "hits", "rank")


def approx_top_urls(valid_clicks: DataFrame, support: float = 0.0075, tracked: int = 10_000) -> DataFrame:
    """URLs whose estimated share of clicks is at least ``support``.

    One pass keeps ``tracked`` counters per task.  With the defaults, estimates are
    off by less than 0.1% of all clicks, so every URL with 1% of clicks is reported
    and none under 0.5% is.
    """
    at_most = int(1 / support) + 1  # no more URLs can have that share
    found = valid_clicks.agg(F.expr(f"approx_top_k(url, {2 * at_most}, {tracked})").alias("top"),
                             F.count("*").alias("n"))
    return (found.select("n", F.explode("top").alias("t")).where(F.col("t.count") >= support * F.col("n"))
            .select(F.col("t.item").alias("url"), F.col("t.count").cast("double").alias("hits_est")))


def route_groups(valid_clicks: DataFrame, routes: Sequence[tuple[str, int]],
                 default: int = 0) -> DataFrame:
    """Distinct (bucket, host, url), the bucket taken from ``routes`` (host suffix, bucket).

    The first matching suffix wins; unmatched hosts go to ``default``.
    """
    bucket: Column = F.lit(default)
    for suffix, target in reversed(list(routes)):
        bucket = F.when(F.col("host").endswith(suffix), F.lit(target)).otherwise(bucket)
    return valid_clicks.select("host", "url").distinct().select(bucket.cast("int").alias("bucket"), "host", "url")


# ---------------------------------------------------------------- jobs

def _lines(spark, data_dir):
    from loglens.sources.tables import read_lines
    return read_lines(spark, data_dir, "url_log")


def _out(spark, out_dir, name):
    from loglens.session import run_dir
    return out_dir or run_dir(spark, name)


RANKED_SCHEMA = "host STRING, url STRING, hits BIGINT, rank INT"

# Routes used by the course-site report: learning sites to bucket 1, coding
# schools to bucket 2, everything else to 0.
COURSE_ROUTES = ((".learnpath.test", 1), (".kodeschool.test", 2))


def run_parse_url_log(spark, data_dir, out_dir=None):
    out = _out(spark, out_dir, "parse_url_log")
    valid, rejects = parse_url_log_staged(_lines(spark, data_dir))
    rejects.write.parquet(f"{out}/quarantine")
    return valid


def run_url_hits(spark, data_dir):
    return url_hits_from_lines(_lines(spark, data_dir))


def run_top_urls_per_host(spark, data_dir, out_dir=None, k=3):
    """Parse and quarantine the click log, rank, and write tab-delimited text."""
    from loglens.sinks.files import write_delimited

    out = _out(spark, out_dir, "top_urls_per_host")
    valid, rejects = parse_url_log_staged(_lines(spark, data_dir))
    rejects.write.parquet(f"{out}/quarantine")
    write_delimited(top_urls_per_host(url_hits(valid), k), f"{out}/text", "\t")
    return (spark.read.schema(RANKED_SCHEMA).option("sep", "\t").option("quote", "\u0000")
            .csv(f"{out}/text"))


def run_top_urls_per_host_folders(spark, data_dir, out_dir=None, k=3):
    """The ranking written with one folder per host, rows sorted by rank."""
    from loglens.sinks.files import write_per_key

    out = _out(spark, out_dir, "top_urls_per_host_folders")
    ranked = top_urls_per_host(url_hits_from_lines(_lines(spark, data_dir)), k)
    write_per_key(ranked, "host", ["rank"], f"{out}/by_host", "\t")
    back = spark.read.schema("value STRING, host STRING").text(f"{out}/by_host")
    parts = F.split("value", "\t", -1)
    return back.select("host", F.get(parts, 0).alias("url"),
                       F.get(parts, 1).cast("bigint").alias("hits"),
                       F.get(parts, 2).cast("int").alias("rank"))


def learnpath_hosts(spark, hits: DataFrame) -> DataFrame:
    """Hosts of the learnpath site family seen in the hits, plus one never seen."""
    seen = hits.where(F.col("host").endswith(".learnpath.test")).select("host")
    return seen.unionByName(spark.createDataFrame([("none.learnpath.test",)], "host STRING"))


def run_top_urls_for_hosts(spark, data_dir, hosts=None, k=3):
    hits = url_hits_from_lines(_lines(spark, data_dir))
    return top_urls_for_hosts(hits, learnpath_hosts(spark, hits) if hosts is None else hosts, k)


def run_top_urls_overall(spark, data_dir, k=3):
    return top_urls_overall(url_hits_from_lines(_lines(spark, data_dir)), k)


def run_distinct_hosts(spark, data_dir):
    return distinct_hosts(url_hits_from_lines(_lines(spark, data_dir)))


def run_host_daily_hits(spark, data_dir):
    return host_daily_hits(_lines(spark, data_dir))


def run_approx_top_urls(spark, data_dir):
    return approx_top_urls(clicks(_lines(spark, data_dir)))


def run_route_groups(spark, data_dir, out_dir=None, routes=COURSE_ROUTES):
    """Write each bucket's URLs to its own folder, sorted; return one row per host with its URLs.

    The folders hold one row per URL, so a host of any size can be written.
    """
    out = _out(spark, out_dir, "route_groups")
    routed = route_groups(clicks(_lines(spark, data_dir)), routes)
    (routed.repartitionByRange("bucket", "host", "url").sortWithinPartitions("bucket", "host", "url")
     .write.partitionBy("bucket").parquet(f"{out}/by_bucket"))
    return (spark.read.schema("host STRING, url STRING, bucket INT").parquet(f"{out}/by_bucket")
            .groupBy("bucket", "host").agg(F.sort_array(F.collect_list("url")).alias("urls")))


# ---------------------------------------------------------------- SQL cross-check
# DuckDB statements over the raw tables, written independently of the code
# above; tests compare the two.

CLICKS_SQL_CTE = r"""
url_parts AS (
  SELECT path, line_no, line, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
  FROM url_log
), url_typed AS (
  SELECT DISTINCT path, line_no, line, len(f) AS nf, f[1] AS ts_text, f[2] AS url,
         nullif(regexp_extract(
           regexp_replace(split_part(split_part(split_part(f[2], '/', 3), '?', 1), '#', 1), '^[^@]*@', ''),
           '^(\[[^\]]*\]|[^\[:][^:]*)', 1), '') AS host
  FROM url_parts
), clicks AS (
  SELECT path, line_no,
         CASE WHEN regexp_full_match(ts_text, '[0-9]{14}')
              THEN try_strptime(ts_text, '%Y%m%d%H%M%S') END AS ts, url, host
  FROM url_typed WHERE nf >= 2 AND host IS NOT NULL AND regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.\-]*://')
), hits AS (
  SELECT host, url, count(*) AS hits FROM clicks GROUP BY host, url
)"""

PARSE_URL_LOG_SQL = f"WITH {CLICKS_SQL_CTE} SELECT path, line_no, ts, url, host FROM clicks"

URL_HITS_SQL = f"WITH {CLICKS_SQL_CTE} SELECT host, url, hits FROM hits"

TOP_URLS_PER_HOST_SQL = f"""WITH {CLICKS_SQL_CTE}, ranked AS (
  SELECT host, url, hits, row_number() OVER (PARTITION BY host ORDER BY hits DESC, url) AS rank
  FROM hits)
SELECT host, url, hits, CAST(rank AS INTEGER) FROM ranked WHERE rank <= 3"""

TOP_URLS_FOR_HOSTS_SQL = f"""WITH {CLICKS_SQL_CTE}, ranked AS (
  SELECT host, url, hits, row_number() OVER (PARTITION BY host ORDER BY hits DESC, url) AS rank
  FROM hits WHERE host LIKE '%.learnpath.test' OR host = 'none.learnpath.test')
SELECT host, url, hits, CAST(rank AS INTEGER) FROM ranked WHERE rank <= 3"""

TOP_URLS_OVERALL_SQL = f"""WITH {CLICKS_SQL_CTE}
SELECT url, hits, CAST(row_number() OVER (ORDER BY hits DESC, url) AS INTEGER) AS rank
FROM hits ORDER BY hits DESC, url LIMIT 3"""

DISTINCT_HOSTS_SQL = f"""WITH {CLICKS_SQL_CTE}
SELECT host, count(DISTINCT url) AS urls, count(*) AS hits FROM clicks GROUP BY host"""

HOST_DAILY_HITS_SQL = f"""WITH {CLICKS_SQL_CTE}
SELECT host, CAST(ts AS DATE) AS day, count(*) AS hits
FROM clicks WHERE ts IS NOT NULL GROUP BY host, CAST(ts AS DATE)"""

ROUTE_GROUPS_SQL = f"""WITH {CLICKS_SQL_CTE}
SELECT CAST(CASE WHEN host LIKE '%.learnpath.test' THEN 1
                 WHEN host LIKE '%.kodeschool.test' THEN 2 ELSE 0 END AS INTEGER) AS bucket,
       host, list_sort(list_distinct(list(url))) AS urls
FROM clicks GROUP BY host"""

HOURLY_TOP_URLS_PER_HOST_SQL = f"""WITH {CLICKS_SQL_CTE}, hourly AS (
  SELECT date_trunc('hour', ts) AS hour, host, url, count(*) AS hits
  FROM clicks WHERE ts IS NOT NULL GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hour, host ORDER BY hits DESC, url) AS rank
  FROM hourly)
SELECT hour, host, url, hits, CAST(rank AS INTEGER) FROM ranked WHERE rank <= 3"""
