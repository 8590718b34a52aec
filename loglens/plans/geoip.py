"""IP geolocation: requests per province by inclusive address range.

The range database has lines of 14 ``|``-separated fields; fields 2 and 3 are
the inclusive start and end as unsigned 32-bit numbers and field 6 is the
province.  Access log lines are ``ts|ip|host|path|status|bytes|agent``.

Ranges must be disjoint.  The check runs inside the plan: ranges are ordered
by start with a bucketed ``lead`` (no single-task sort), and a range whose
successor starts before it ends raises an error the moment the rules are used.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.fields import field, split_fields, trim_spaces
from loglens.functions.net import IPV4_MAX, ipv4_number
from loglens.functions.times import floor_div, parse_iso, utc_day
from loglens.operators.joins import range_lookup
from loglens.operators.quarantine import distinct_lines, stage
from loglens.operators.ranking import top_k_per_group
from loglens.operators.sequence import with_next
from loglens.plans.clicks import CLICKS_SQL_CTE, parse_url_lines
from loglens.session import materialize

BLOCK_BITS = 16


# ---------------------------------------------------------------- rules

def parse_rule_lines(lines: DataFrame) -> DataFrame:
    f = split_fields(F.col("line"), "|", drop_trailing_empty=False)
    start_text, end_text = field(f, 2), field(f, 3)
    start = F.when(start_text.rlike(r"^[0-9]+\z"), start_text.try_cast("bigint"))
    end = F.when(end_text.rlike(r"^[0-9]+\z"), end_text.try_cast("bigint"))
    province = trim_spaces(field(f, 6))
    valid = F.coalesce((F.size(f) >= 7) & (start <= IPV4_MAX) & (end <= IPV4_MAX)
                       & (start <= end), F.lit(False))
    return lines.select("path", "line_no", "line", start.alias("ip_start"), end.alias("ip_end"),
                        F.when(province != "", province).alias("province"), valid.alias("valid"))


def with_successor(ranges: DataFrame) -> DataFrame:
    """Add ``next_start``: the start of the following range in address order."""
    blocked = with_next(ranges, [], ["ip_start", "ip_end"],
                        F.shiftright(F.col("ip_start"), BLOCK_BITS), ["ip_start"], "_succ")
    return blocked.withColumn("next_start", F.col("_succ.ip_start")).drop("_succ")


def checked_rules(ranges: DataFrame) -> DataFrame:
    """The ranges, failing the job if two of them share an address."""
    overlap = F.col("next_start").isNotNull() & (F.col("next_start") <= F.col("ip_end"))
    guard = F.when(overlap, F.raise_error(F.concat(
        F.lit("overlapping IP ranges at "), F.col("ip_start").cast("string"))))
    return (with_successor(ranges).where(F.coalesce(guard.cast("boolean"), F.lit(True)))
            .select("ip_start", "ip_end", "province"))


def ip_rules(rule_lines: DataFrame) -> DataFrame:
    """Valid, disjoint ranges: ip_start, ip_end, province (null when empty)."""
    parsed = parse_rule_lines(rule_lines).where("valid").select("ip_start", "ip_end", "province")
    return checked_rules(parsed)


def rule_rejects(rule_lines: DataFrame) -> DataFrame:
    return distinct_lines(parse_rule_lines(rule_lines).where(~F.col("valid")))


def parse_ip_rules_staged(rule_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    accepted, rejected = stage(parse_rule_lines(rule_lines), "valid")
    return checked_rules(accepted.select("ip_start", "ip_end", "province")), distinct_lines(rejected)


def range_gaps(ranges: DataFrame) -> DataFrame:
    """Maximal runs of 0..2**32-1 covered by no range."""
    succ = with_successor(ranges)
    after = (succ.select((F.col("ip_end") + 1).alias("gap_start"),
                         F.coalesce(F.col("next_start") - 1, F.lit(IPV4_MAX)).alias("gap_end"))
             .where((F.col("gap_start") <= F.col("gap_end")) & (F.col("gap_start") <= IPV4_MAX)))
    lowest = ranges.agg(F.min("ip_start").alias("first"))
    before = lowest.select(F.lit(0).cast("bigint").alias("gap_start"),
                           F.coalesce(F.col("first") - 1, F.lit(IPV4_MAX)).alias("gap_end")).where(
        F.col("gap_end") >= 0)
    return (after.unionByName(before)
            .select("gap_start", "gap_end",
                    (F.col("gap_end") - F.col("gap_start") + 1).alias("size")))


# ---------------------------------------------------------------- access log

def parse_access_lines(lines: DataFrame) -> DataFrame:
    split = lines.select("path", "line_no", "line",
                         split_fields(F.col("line"), "|", drop_trailing_empty=False).alias("_f"))
    fields = split.select("path", "line_no", "line", field(F.col("_f"), 0).alias("_ts"),
                          F.when(F.size("_f") >= 2, trim_spaces(field(F.col("_f"), 1))).alias("ip"))
    typed = fields.select("path", "line_no", "line", parse_iso(F.col("_ts")).alias("ts"), "ip",
                          ipv4_number(F.col("ip")).alias("ip_num"))
    return typed.withColumn("valid", F.col("ip_num").isNotNull())


def access_requests(lines: DataFrame) -> DataFrame:
    """Valid requests, one per stored line: path, line_no, ts, ip, ip_num."""
    return (parse_access_lines(lines).where("valid")
            .select("path", "line_no", "ts", "ip", "ip_num").dropDuplicates(["path", "line_no"]))


def access_rejects(lines: DataFrame) -> DataFrame:
    return distinct_lines(parse_access_lines(lines).where(~F.col("valid")))


def parse_access_log_staged(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    accepted, rejected = stage(parse_access_lines(lines), "valid")
    return (accepted.select("path", "line_no", "ts", "ip", "ip_num")
            .dropDuplicates(["path", "line_no"]), distinct_lines(rejected))


def with_province(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Each request with the province of the range holding its address (or null)."""
    return range_lookup(requests, "ip_num", rules, "ip_start", "ip_end", ["province"],
                        how="left", bucket_bits=BLOCK_BITS)


def province_hits(located: DataFrame) -> DataFrame:
    """Requests per province (null kept), largest first, then province, null last."""
    return (located.groupBy("province").agg(F.count("*").alias("hits"))
            .orderBy(F.desc("hits"), F.asc_nulls_last("province")))


def province_daily_hits(located: DataFrame) -> DataFrame:
    return (located.where(F.col("ts").isNotNull())
            .groupBy(utc_day(F.col("ts")).alias("day"), "province")
            .agg(F.count("*").alias("hits")))


def approx_distinct_ips(located: DataFrame, lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct addresses per province.

    A DataSketches HLL sketch of ``2**lg_k`` buckets per province (about 0.8%
    standard error at the default); small counts are kept as exact coupon
    lists, so they do not suffer bucket collisions.  Sketches merge across
    tasks, so memory per province stays bounded.
    """
    return located.groupBy("province").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("ip_num", lg_k)).cast("double").alias("ips_est"))


def host_daily_traffic(lines: DataFrame) -> DataFrame:
    """Per (UTC day, host): requests, response bytes and 5xx responses.

    Lines count once per (path, line_no); a line needs a real time, a host,
    a three-digit status and a byte count.  The client address is not needed.
    """
    split = lines.select("path", "line_no",
                         split_fields(F.col("line"), "|", drop_trailing_empty=False).alias("_f"))
    f = F.col("_f")
    fields = split.select("path", "line_no", parse_iso(field(f, 0)).alias("ts"),
                          field(f, 2).alias("host"), field(f, 4).alias("status"),
                          field(f, 5).alias("bytes"))
    ok = (fields.where(F.col("ts").isNotNull() & (F.col("host") != "")
                       & F.col("status").rlike(r"^[0-9]{3}\z") & F.col("bytes").rlike(r"^[0-9]+\z"))
          .dropDuplicates(["path", "line_no"]))
    return ok.groupBy(utc_day(F.col("ts")).alias("day"), "host").agg(
        F.count("*").alias("requests"), F.sum(F.col("bytes").cast("decimal(38,0)")).cast("decimal(38,0)").alias("bytes"),
        F.count_if(F.col("status").startswith("5")).alias("server_errors"))


def web_sessions(lines: DataFrame, silence_s: int = 1800) -> DataFrame:
    """Visits per address: requests at most ``silence_s`` apart, with their distinct pages.

    Requests of one address within one slot of ``silence_s`` always belong together,
    so they are reduced to a row per slot and page first.  Only the slots of an
    address are put in order, which keeps the busiest address small.
    """
    requests = (parse_access_lines(lines).where(F.col("valid") & F.col("ts").isNotNull())
                .select("path", "line_no", "ip_num", F.unix_seconds("ts").alias("s"),
                        field(split_fields(F.col("line"), "|", drop_trailing_empty=False), 3).alias("page"))
                .dropDuplicates(["path", "line_no"]))
    pages = materialize(requests.groupBy("ip_num", floor_div(F.col("s"), silence_s).alias("slot"), "page").agg(
        F.min("s").alias("first"), F.max("s").alias("last"), F.count("*").alias("n")), "request-slots")
    in_order = Window.partitionBy("ip_num").orderBy("slot")
    slots = pages.groupBy("ip_num", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    before = F.lag("last").over(in_order)
    starts = slots.withColumn("start", F.when(before.isNull() | (F.col("first") - before > silence_s), F.col("first")))
    sessions = starts.select("ip_num", "slot", F.last("start", ignorenulls=True).over(in_order).alias("start"))
    per_page = pages.join(sessions, ["ip_num", "slot"]).groupBy("ip_num", "start", "page").agg(
        F.max("last").alias("last"), F.sum("n").alias("n"))
    return per_page.groupBy("ip_num", "start").agg(
        F.max("last").alias("last"), F.sum("n").cast("bigint").alias("requests"), F.count("page").alias("pages")).select(
        "ip_num", F.timestamp_seconds("start").alias("session_start"), F.timestamp_seconds("last").alias("session_end"),
        "requests", "pages")


def province_top_hosts(click_lines: DataFrame, rules: DataFrame, k: int = 3) -> DataFrame:
    """The k hosts that visitors from each province click most; null is a province of its own.

    Clicks are counted per (address, host) before the lookup.
    """
    client = field(split_fields(F.col("line"), "\t", drop_trailing_empty=False), 2)
    per_client = (parse_url_lines(click_lines).where("valid")
                  .select("path", "line_no", "host", ipv4_number(trim_spaces(client)).alias("ip_num"))
                  .dropDuplicates(["path", "line_no"])
                  .groupBy("ip_num", "host").agg(F.count("*").alias("n")))
    clicks = with_province(per_client, rules).groupBy("province", "host").agg(F.sum("n").cast("bigint").alias("clicks"))
    return top_k_per_group(clicks, ["province"], [F.desc("clicks"), F.asc("host")], k)


# ---------------------------------------------------------------- jobs

def _lines(spark, data_dir, name):
    from loglens.sources.tables import read_lines
    return read_lines(spark, data_dir, name)


def _out(spark, out_dir, name):
    from loglens.session import run_dir
    return out_dir or run_dir(spark, name)


def _located(spark, data_dir):
    return with_province(access_requests(_lines(spark, data_dir, "access_log")),
                         ip_rules(_lines(spark, data_dir, "ip_rules")))


def run_parse_ip_rules(spark, data_dir, out_dir=None):
    out = _out(spark, out_dir, "parse_ip_rules")
    rules, rejects = parse_ip_rules_staged(_lines(spark, data_dir, "ip_rules"))
    rejects.write.parquet(f"{out}/quarantine")
    return rules


def run_parse_access_log(spark, data_dir, out_dir=None):
    out = _out(spark, out_dir, "parse_access_log")
    valid, rejects = parse_access_log_staged(_lines(spark, data_dir, "access_log"))
    rejects.write.parquet(f"{out}/quarantine")
    return valid


def run_access_with_province(spark, data_dir):
    return _located(spark, data_dir).select("path", "line_no", "ip_num", "province")


# Embedded in-memory database used when no database URL is given; it lives in
# the Spark driver's JVM, so it only serves local-mode sessions.
LOCAL_DB_URL = "jdbc:derby:memory:loglens;create=true"


def run_province_hits_to_db(spark, data_dir, out_dir=None, url=LOCAL_DB_URL,
                            table="province_hits", load_date: datetime.date | None = None):
    """Requests per province appended to a database table with a load date.

    Both inputs are parsed with quarantine; the appended rows are
    (location, count, create_time).  The returned rows are the counts, largest
    first.
    """
    from loglens.sinks.jdbc import append_with_load_date

    if url == LOCAL_DB_URL:
        from loglens.session import require_local

        require_local(spark, "the embedded in-memory database")
    out = _out(spark, out_dir, "province_hits_to_db")
    requests, access_bad = parse_access_log_staged(_lines(spark, data_dir, "access_log"))
    rules, rules_bad = parse_ip_rules_staged(_lines(spark, data_dir, "ip_rules"))
    access_bad.write.parquet(f"{out}/quarantine/access_log")
    rules_bad.write.parquet(f"{out}/quarantine/ip_rules")
    counts = province_hits(with_province(requests, rules))
    counts.write.parquet(f"{out}/counts")
    result = spark.read.parquet(f"{out}/counts").orderBy(
        F.desc("hits"), F.asc_nulls_last("province"))
    append_with_load_date(
        result.select(F.col("province").alias("location"), F.col("hits").alias("count")),
        url, table, load_date or datetime.date.today())
    return result


def run_web_sessions(spark, data_dir):
    return web_sessions(_lines(spark, data_dir, "access_log"))


def run_province_top_hosts(spark, data_dir, k=3):
    return province_top_hosts(_lines(spark, data_dir, "url_log"), ip_rules(_lines(spark, data_dir, "ip_rules")), k)


def run_province_daily_hits(spark, data_dir):
    return province_daily_hits(_located(spark, data_dir))


def run_approx_distinct_ips_per_province(spark, data_dir):
    return approx_distinct_ips(_located(spark, data_dir))


def run_host_daily_traffic(spark, data_dir):
    return host_daily_traffic(_lines(spark, data_dir, "access_log"))


def run_ip_range_gaps(spark, data_dir):
    return range_gaps(ip_rules(_lines(spark, data_dir, "ip_rules")))


# ---------------------------------------------------------------- SQL cross-check
# DuckDB statements over the raw tables, written independently of the code
# above; tests compare the two.

GEO_SQL_CTE = r"""
rule_parts AS (
  SELECT path, line_no, line, string_split(line, '|') AS f FROM ip_rules
), rules AS (
  SELECT CAST(f[3] AS BIGINT) AS ip_start, CAST(f[4] AS BIGINT) AS ip_end,
         nullif(trim(f[7], ' '), '') AS province
  FROM rule_parts
  WHERE len(f) >= 7 AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
    AND CAST(f[3] AS BIGINT) <= 4294967295 AND CAST(f[4] AS BIGINT) <= 4294967295
    AND CAST(f[3] AS BIGINT) <= CAST(f[4] AS BIGINT)
), access_parts AS (
  SELECT DISTINCT path, line_no, line FROM access_log
), access_typed AS (
  SELECT path, line_no, string_split(line, '|') AS f, trim(string_split(line, '|')[2], ' ') AS ip
  FROM access_parts
), access_ok AS (
  SELECT path, line_no, f, ip,
         CAST(string_split(ip, '.')[1] AS BIGINT) AS a, CAST(string_split(ip, '.')[2] AS BIGINT) AS b,
         CAST(string_split(ip, '.')[3] AS BIGINT) AS c, CAST(string_split(ip, '.')[4] AS BIGINT) AS d
  FROM access_typed
  WHERE len(f) >= 2 AND regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
), requests AS (
  SELECT path, line_no,
         CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(f[1], '%Y-%m-%d %H:%M:%S') END AS ts,
         ip, a * 16777216 + b * 65536 + c * 256 + d AS ip_num
  FROM access_ok WHERE a <= 255 AND b <= 255 AND c <= 255 AND d <= 255
), located AS (
  SELECT r.path, r.line_no, r.ts, r.ip_num, g.province
  FROM requests r LEFT JOIN rules g ON r.ip_num BETWEEN g.ip_start AND g.ip_end
)"""

PARSE_IP_RULES_SQL = f"WITH {GEO_SQL_CTE} SELECT ip_start, ip_end, province FROM rules"

PARSE_ACCESS_LOG_SQL = f"WITH {GEO_SQL_CTE} SELECT path, line_no, ts, ip, ip_num FROM requests"

ACCESS_WITH_PROVINCE_SQL = f"WITH {GEO_SQL_CTE} SELECT path, line_no, ip_num, province FROM located"

PROVINCE_HITS_SQL = f"""WITH {GEO_SQL_CTE}
SELECT province, count(*) AS hits FROM located GROUP BY province"""

PROVINCE_DAILY_HITS_SQL = f"""WITH {GEO_SQL_CTE}
SELECT CAST(ts AS DATE) AS day, province, count(*) AS hits
FROM located WHERE ts IS NOT NULL GROUP BY 1, 2"""

IP_RANGE_GAPS_SQL = f"""WITH {GEO_SQL_CTE}, bounds AS (
  SELECT ip_start, ip_end, lead(ip_start) OVER (ORDER BY ip_start) AS next_start FROM rules
), gaps AS (
  SELECT ip_end + 1 AS gap_start, coalesce(next_start - 1, 4294967295) AS gap_end FROM bounds
  UNION ALL
  SELECT 0, coalesce(min(ip_start) - 1, 4294967295) FROM rules
)
SELECT gap_start, gap_end, gap_end - gap_start + 1 AS size FROM gaps
WHERE gap_start <= gap_end AND gap_start <= 4294967295 AND gap_end >= 0"""

HOST_DAILY_TRAFFIC_SQL = r"""
WITH parts AS (
  SELECT DISTINCT path, line_no, string_split(line, '|') AS f FROM access_log
), typed AS (
  SELECT try_strptime(f[1], '%Y-%m-%d %H:%M:%S') AS ts, f[3] AS host, f[5] AS status, f[6] AS bytes
  FROM parts
  WHERE regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND f[3] <> '' AND regexp_full_match(f[5], '[0-9]{3}') AND regexp_full_match(f[6], '[0-9]+')
)
SELECT CAST(ts AS DATE) AS day, host, count(*) AS requests, sum(CAST(bytes AS BIGINT))::BIGINT AS bytes,
       count(*) FILTER (WHERE status LIKE '5%') AS server_errors
FROM typed WHERE ts IS NOT NULL GROUP BY 1, 2"""

WEB_SESSIONS_SQL = f"""WITH {GEO_SQL_CTE}, timed AS (
  SELECT r.ip_num, r.ts, o.f[4] AS page,
         epoch(r.ts) - epoch(lag(r.ts) OVER (PARTITION BY r.ip_num ORDER BY r.ts)) AS gap
  FROM requests r JOIN access_ok o USING (path, line_no) WHERE r.ts IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (WHERE gap > 1800) OVER (PARTITION BY ip_num ORDER BY ts) AS session FROM timed)
SELECT ip_num, min(ts), max(ts), count(*), count(DISTINCT page) FROM numbered GROUP BY ip_num, session"""

PROVINCE_TOP_HOSTS_SQL = f"""WITH {GEO_SQL_CTE}, {CLICKS_SQL_CTE}, client AS (
  SELECT DISTINCT path, line_no, trim(string_split(line, chr(9))[3], ' ') AS ip FROM url_log
), numbered AS (
  SELECT host, CASE WHEN regexp_full_match(ip, '([0-9]{{1,3}}\\.){{3}}[0-9]{{1,3}}')
                     AND list_max(list_transform(string_split(ip, '.'), lambda x: TRY_CAST(x AS BIGINT))) <= 255
                THEN list_reduce(list_transform(string_split(ip, '.'), lambda x: TRY_CAST(x AS BIGINT)), lambda a, b: a * 256 + b) END AS n
  FROM clicks JOIN client USING (path, line_no)
), per_host AS (
  SELECT province, host, count(*) AS clicks
  FROM numbered LEFT JOIN rules ON n BETWEEN ip_start AND ip_end GROUP BY ALL)
SELECT province, host, clicks, row_number() OVER (PARTITION BY province ORDER BY clicks DESC, host) AS rank
FROM per_host QUALIFY rank <= 3"""
