"""Cell-site visit logs: where phones stay, and for how long.

Input lines are ``phone,ts,site,kind`` (kind ``1`` enter, ``0`` leave, ts as
``yyyyMMddHHmmss``), one file per site and day.  The site directory lines are
``site,lon,lat,...``.

Dwell time is the sum of leave times minus the sum of enter times per
(phone, site), in seconds.  Enters and leaves are never paired for dwell; a
(phone, site) whose enter and leave counts differ is unbalanced and has no
dwell.  ``site_visits`` pairs events explicitly when individual visits matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.fields import field, split_fields, trim_spaces
from loglens.functions.times import parse_packed, utc_day, utc_hour
from loglens.operators.quarantine import distinct_lines, stage
from loglens.operators.ranking import top_k_per_group
from loglens.operators.sequence import with_next
from loglens.session import materialize

ENTER = "1"
LEAVE = "0"


# ---------------------------------------------------------------- parsing

def parse_cell_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and a ``valid`` flag.

    Fields are trimmed of spaces; phone is 11 digits, ts a real
    ``yyyyMMddHHmmss`` time, site 32 hex digits (upper-cased) and kind ``1`` or
    ``0``.  Fields after the fourth are ignored.  The four fields must be
    non-empty, so trailing empty fields never change validity and the line is
    split as is.  The split array is its own projection so that it is computed
    once per line, not once per use.
    """
    split = lines.select("path", "line_no", "line",
                         split_fields(F.col("line"), ",", drop_trailing_empty=False).alias("_f"))
    f = F.col("_f")
    fields = split.select(
        "path", "line_no", "line", (F.size(f) >= 4).alias("_n"),
        trim_spaces(field(f, 0)).alias("phone"), trim_spaces(field(f, 1)).alias("_ts"),
        trim_spaces(field(f, 2)).alias("_site"), trim_spaces(field(f, 3)).alias("kind"))
    typed = fields.select(
        "path", "line_no", "line", "phone", F.upper("_site").alias("site"),
        parse_packed(F.col("_ts")).alias("ts"), "kind",
        F.coalesce(F.col("_n") & F.col("phone").rlike(r"^[0-9]{11}\z")
                   & F.col("_site").rlike(r"^[0-9A-Fa-f]{32}\z")
                   & F.col("kind").isin(ENTER, LEAVE), F.lit(False)).alias("_shape"))
    return typed.select("path", "line_no", "line", "phone", "site", "ts", "kind",
                        (F.col("_shape") & F.col("ts").isNotNull()).alias("valid"))


def events_from_parsed(parsed: DataFrame) -> DataFrame:
    """Distinct events (phone, site, ts, kind) of the valid lines.

    Copies of a line and repeated lines of one event collapse here, in one
    aggregation keyed by the whole event, which spreads evenly over tasks.
    """
    return (parsed.where("valid").select("phone", "site", "ts", "kind")
            .dropDuplicates(["phone", "site", "kind", "ts"]))


def cell_events(lines: DataFrame) -> DataFrame:
    """Valid, de-duplicated enter and leave events: phone, site, ts, kind."""
    return events_from_parsed(parse_cell_lines(lines))


def cell_rejects(lines: DataFrame) -> DataFrame:
    """The quarantine of the cell log: every invalid line, once."""
    return distinct_lines(parse_cell_lines(lines).where(~F.col("valid")))


def parse_cell_log_staged(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse once; returns (events, rejects)."""
    parsed = parse_cell_lines(lines)
    accepted, rejected = stage(parsed, "valid")
    events = (accepted.select("phone", "site", "ts", "kind")
              .dropDuplicates(["phone", "site", "kind", "ts"]))
    return events, distinct_lines(rejected)


def parse_site_lines(site_lines: DataFrame) -> DataFrame:
    """Site directory lines with parsed fields and a ``valid`` flag."""
    f = split_fields(F.col("line"), ",")
    site = trim_spaces(field(f, 0))
    lon_text = trim_spaces(field(f, 1))
    lat_text = trim_spaces(field(f, 2))
    number = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
    valid = F.coalesce(
        (F.size(f) >= 3) & site.rlike(r"^[0-9A-Fa-f]{32}\z")
        & lon_text.rlike(number) & lat_text.rlike(number), F.lit(False))
    return site_lines.select(
        "path", "line_no", "line", F.upper(site).alias("site"),
        F.when(valid, lon_text.try_cast("double")).alias("lon"),
        F.when(valid, lat_text.try_cast("double")).alias("lat"),
        valid.alias("valid"))


def sites_from_parsed(parsed: DataFrame) -> DataFrame:
    """One row per site; a site listed on several lines takes its first line."""
    first = F.min_by(F.struct("lon", "lat"), F.struct("line_no", "path"))
    return (parsed.where("valid").groupBy("site").agg(first.alias("c"))
            .select("site", "c.lon", "c.lat"))


def cell_sites(site_lines: DataFrame) -> DataFrame:
    """The site directory: site, lon, lat."""
    return sites_from_parsed(parse_site_lines(site_lines))


def site_rejects(site_lines: DataFrame) -> DataFrame:
    return distinct_lines(parse_site_lines(site_lines).where(~F.col("valid")))


def parse_cell_sites_staged(site_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    parsed = parse_site_lines(site_lines)
    accepted, rejected = stage(parsed, "valid")
    return sites_from_parsed(accepted.withColumn("valid", F.lit(True))), distinct_lines(rejected)


# ---------------------------------------------------------------- dwell

def signed_time(kind: Column, ts: Column) -> Column:
    """Epoch seconds, negative for an enter and positive for a leave."""
    seconds = F.unix_seconds(ts)
    return F.when(kind == ENTER, -seconds).otherwise(seconds)


def packed_time(ts: Column) -> Column:
    """The UTC time written as the number yyyyMMddHHmmss."""
    day = utc_day(ts)
    of_day = F.unix_seconds(ts) - F.unix_date(day).cast("bigint") * 86400
    return (F.year(day).cast("bigint") * 10**10 + F.month(day) * 10**8 + F.dayofmonth(day) * 10**6
            + (of_day / 3600).cast("bigint") * 10**4 + ((of_day % 3600) / 60).cast("bigint") * 100
            + of_day % 60)


def signed_packed_time(kind: Column, ts: Column) -> Column:
    packed = packed_time(ts)
    return F.when(kind == ENTER, -packed).otherwise(packed)


def signed_events(events: DataFrame) -> DataFrame:
    return events.select("phone", "site", "kind", "ts",
                         signed_time(F.col("kind"), F.col("ts")).alias("signed_s"))


def site_dwell(events: DataFrame, basis: str = "seconds") -> DataFrame:
    """Per (phone, site): enters, leaves, balanced and dwell.

    ``basis="seconds"`` gives elapsed seconds, and null for unbalanced pairs.
    ``basis="packed"`` subtracts times written as yyyyMMddHHmmss numbers and
    keeps the sum for unbalanced pairs too: the figure older reports used,
    which is not a duration (08:59 to 09:01 scores 4200, 09:10 to 09:40 scores
    3000).  Either way it is a plain sum, so Spark combines partial sums before
    the shuffle and a phone with a large share of the events costs no more than
    its number of sites.
    """
    signed = (signed_packed_time if basis == "packed" else signed_time)(F.col("kind"), F.col("ts"))
    agg = (events.groupBy("phone", "site").agg(
        F.count_if(F.col("kind") == ENTER).alias("enters"),
        F.count_if(F.col("kind") == LEAVE).alias("leaves"),
        F.sum(signed).alias("_sum")))
    balanced = F.col("enters") == F.col("leaves")
    dwell = F.col("_sum") if basis == "packed" else F.when(balanced, F.col("_sum"))
    return agg.select("phone", "site", "enters", "leaves", balanced.alias("balanced"),
                      dwell.cast("bigint").alias("dwell"))


def balanced_dwell(dwell: DataFrame) -> DataFrame:
    return dwell.where("balanced").select("phone", "site", "dwell")


def top_sites_per_phone(dwell: DataFrame, k: int = 2) -> DataFrame:
    """Each phone's k balanced sites with the longest dwell (ties: site ascending)."""
    ranked = top_k_per_group(balanced_dwell(dwell), ["phone"],
                             [F.desc("dwell"), F.asc("site")], k)
    return ranked.select("phone", "site", "dwell", "rank")


def dwell_with_coords(dwell: DataFrame, sites: DataFrame) -> DataFrame:
    """Balanced dwell totals at listed sites, with the site coordinates."""
    directory = materialize(sites, "site-directory")
    return (balanced_dwell(dwell).join(directory, "site", "inner")
            .select("phone", "site", "dwell", "lat", "lon"))


def top_sites_with_coords(dwell: DataFrame, sites: DataFrame, k: int = 2) -> DataFrame:
    """Each phone's k longest-dwell listed sites with coordinates.

    The join comes before the ranking, so an unlisted site never takes a place.
    """
    ranked = top_k_per_group(dwell_with_coords(dwell, sites), ["phone"],
                             [F.desc("dwell"), F.asc("site")], k)
    return ranked.select("phone", "site", "dwell", "lat", "lon", "rank")


# ---------------------------------------------------------------- visits and audits

def phone_site_lists(events: DataFrame) -> DataFrame:
    """Per phone: its distinct sites (sorted) and its number of events."""
    per_site = events.groupBy("phone", "site").agg(F.count("*").alias("n"))
    return per_site.groupBy("phone").agg(
        F.sort_array(F.collect_list("site")).alias("sites"),
        F.sum("n").cast("bigint").alias("n_events"))


def site_visits(events: DataFrame) -> DataFrame:
    """Individual visits: an enter paired with the next event when it is a leave.

    Events of a (phone, site) are ordered by time, a leave (kind ``0``) before an
    enter (``1``) at the same second.  The sequence is cut into hours so a busy phone is spread
    over many tasks.
    """
    paired = with_next(events, ["phone", "site"], ["ts", "kind"], utc_hour(F.col("ts")), ["ts", "kind"])
    visits = paired.where((F.col("kind") == ENTER) & (F.col("next.kind") == LEAVE))
    return visits.select(
        "phone", "site", F.col("ts").alias("enter_ts"), F.col("next.ts").alias("leave_ts"),
        (F.unix_seconds(F.col("next.ts")) - F.unix_seconds(F.col("ts"))).alias("seconds"))


def site_dwell_quantiles(visits: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per site: exact visit count and approximate median and 90th percentile.

    ``percentile_approx`` keeps a mergeable summary per site, so memory per
    site is bounded whatever its number of visits; rank error is at most
    ``1 / accuracy`` of the count.
    """
    q = F.percentile_approx("seconds", [0.5, 0.9], accuracy)
    return (visits.groupBy("site").agg(F.count("*").alias("visits"), q.alias("q"))
            .select("site", "visits", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90")))


def file_day(path: Column) -> Column:
    """The ``yyyyMMdd`` folder of a log path, as a date."""
    text = F.regexp_extract(path, r"(?:^|/)([0-9]{8})/", 1)
    return F.when(text != "", F.try_to_date(text, "yyyyMMdd"))


def late_lines(lines: DataFrame) -> DataFrame:
    """Per file day: valid lines filed that day and those whose event day is earlier."""
    parsed = (parse_cell_lines(lines).where("valid")
              .select("path", "line_no", "ts").dropDuplicates(["path", "line_no"]))
    dated = parsed.select(file_day(F.col("path")).alias("day"), utc_day(F.col("ts")).alias("ev"))
    return (dated.where(F.col("day").isNotNull()).groupBy("day").agg(
        F.count("*").alias("lines"), F.count_if(F.col("ev") < F.col("day")).alias("late")))


def file_line_counts(lines: DataFrame) -> DataFrame:
    """Per source file: distinct lines, stored rows, extra copies and empty lines."""
    per_line = lines.groupBy("path", "line_no").agg(
        F.count("*").alias("rows"), F.max(F.col("line") == "").alias("empty"))
    return (per_line.groupBy("path").agg(
        F.count("*").alias("lines"), F.sum("rows").cast("bigint").alias("rows"),
        F.count_if("empty").alias("empty"))
        .select("path", "lines", "rows", (F.col("rows") - F.col("lines")).alias("copies"),
                "empty"))


def unlisted_sites(events: DataFrame, sites: DataFrame) -> DataFrame:
    """Event sites missing from the directory, with event and phone counts."""
    missing = events.join(materialize(sites.select("site"), "listed-sites"), "site", "left_anti")
    per_phone = missing.groupBy("site", "phone").agg(F.count("*").alias("n"))
    return per_phone.groupBy("site").agg(
        F.sum("n").cast("bigint").alias("events"), F.count("*").alias("phones"))


def site_hourly_phones(events: DataFrame) -> DataFrame:
    """Per (site, hour): distinct phones and events."""
    hourly = events.withColumn("hour", utc_hour(F.col("ts")))
    per_phone = hourly.groupBy("site", "hour", "phone").agg(F.count("*").alias("n"))
    return per_phone.groupBy("site", "hour").agg(
        F.count("*").alias("phones"), F.sum("n").cast("bigint").alias("events"))


def co_visit_components(events: DataFrame) -> DataFrame:
    """Phones grouped into components of co-presence (same site, same hour)."""
    from loglens.operators.components import connected_components

    memberships = events.select(
        "phone", F.concat_ws("|", "site", F.unix_seconds(utc_hour(F.col("ts"))).cast("string"))
        .alias("slot"))
    return connected_components(memberships, "phone", "slot")


# ---------------------------------------------------------------- jobs
# Each job reads the tables from ``data_dir`` and returns its result.  Jobs that
# write outputs put them under ``out_dir`` (a new folder in the shared folder
# when not given) and return the result read back from what they wrote.

def _out(spark, out_dir, name):
    from loglens.session import run_dir
    return out_dir or run_dir(spark, name)


def _lines(spark, data_dir, name="cell_log"):
    from loglens.sources.tables import read_lines
    return read_lines(spark, data_dir, name)


def run_parse_cell_log(spark, data_dir, out_dir=None):
    """Typed events of the cell log; rejected lines go to ``<out>/quarantine``."""
    out = _out(spark, out_dir, "parse_cell_log")
    events, rejects = parse_cell_log_staged(_lines(spark, data_dir))
    rejects.write.parquet(f"{out}/quarantine")
    return events.select("phone", "site", "ts", "kind")


def run_parse_cell_sites(spark, data_dir, out_dir=None):
    """The site directory; rejected lines go to ``<out>/quarantine``."""
    out = _out(spark, out_dir, "parse_cell_sites")
    sites, rejects = parse_cell_sites_staged(_lines(spark, data_dir, "cell_sites"))
    rejects.write.parquet(f"{out}/quarantine")
    return sites


def run_signed_cell_events(spark, data_dir):
    return signed_events(cell_events(_lines(spark, data_dir)))


def run_site_dwell(spark, data_dir):
    return site_dwell(cell_events(_lines(spark, data_dir)))


def _read_csv(spark, path, schema, sep=","):
    return spark.read.schema(schema).option("sep", sep).option("quote", "\u0000").csv(path)


def run_site_dwell_packed(spark, data_dir):
    """Dwell on the packed-digit basis, comparable with older reports."""
    return site_dwell(cell_events(_lines(spark, data_dir)), basis="packed")


def run_top_sites_per_phone(spark, data_dir, out_dir=None, k=2):
    """Top sites per phone, written as comma-delimited text and read back."""
    from loglens.sinks.files import write_delimited

    out = _out(spark, out_dir, "top_sites_per_phone")
    ranked = top_sites_per_phone(site_dwell(cell_events(_lines(spark, data_dir))), k)
    write_delimited(ranked, f"{out}/text", ",")
    return _read_csv(spark, f"{out}/text",
                     "phone STRING, site STRING, dwell BIGINT, rank INT")


def run_top_sites_with_coords(spark, data_dir, out_dir=None, k=2):
    """Flagship job: parse and quarantine both inputs, rank joined sites, write text."""
    from loglens.sinks.files import write_delimited

    out = _out(spark, out_dir, "top_sites_with_coords")
    events, event_rejects = parse_cell_log_staged(_lines(spark, data_dir))
    sites, site_rejects_ = parse_cell_sites_staged(_lines(spark, data_dir, "cell_sites"))
    event_rejects.write.parquet(f"{out}/quarantine/cell_log")
    site_rejects_.write.parquet(f"{out}/quarantine/cell_sites")
    ranked = top_sites_with_coords(site_dwell(events), sites, k)
    write_delimited(ranked, f"{out}/text", ",")
    return _read_csv(spark, f"{out}/text",
                     "phone STRING, site STRING, dwell BIGINT, lat DOUBLE, lon DOUBLE, rank INT")


def run_dwell_with_coords(spark, data_dir):
    return dwell_with_coords(site_dwell(cell_events(_lines(spark, data_dir))),
                             cell_sites(_lines(spark, data_dir, "cell_sites")))


def run_phone_site_lists(spark, data_dir):
    return phone_site_lists(cell_events(_lines(spark, data_dir)))


def run_site_visits_paired(spark, data_dir):
    return site_visits(cell_events(_lines(spark, data_dir)))


def run_cell_log_late_lines(spark, data_dir):
    return late_lines(_lines(spark, data_dir))


def run_file_line_counts(spark, data_dir):
    return file_line_counts(_lines(spark, data_dir))


def run_cell_log_rejects(spark, data_dir):
    return cell_rejects(_lines(spark, data_dir))


def run_unlisted_sites(spark, data_dir):
    return unlisted_sites(cell_events(_lines(spark, data_dir)),
                          cell_sites(_lines(spark, data_dir, "cell_sites")))


def run_site_hourly_phones(spark, data_dir):
    return site_hourly_phones(cell_events(_lines(spark, data_dir)))


def run_approx_site_dwell_quantiles(spark, data_dir):
    return site_dwell_quantiles(site_visits(cell_events(_lines(spark, data_dir))))


def run_co_visit_components(spark, data_dir):
    return co_visit_components(cell_events(_lines(spark, data_dir)))


# ---------------------------------------------------------------- SQL cross-check
# DuckDB statements over the raw tables (registered as views under their
# names), written independently of the DataFrame code above; tests compare the
# two.

CELL_EVENTS_SQL_CTE = r"""
cell_parts AS (
  SELECT path, line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM cell_log
), cell_typed AS (
  SELECT path, line_no, line, len(f) AS nf, trim(f[1], ' ') AS phone, trim(f[2], ' ') AS ts_text,
         upper(trim(f[3], ' ')) AS site, trim(f[4], ' ') AS kind
  FROM cell_parts
), cell_checked AS (
  SELECT *, CASE WHEN regexp_full_match(ts_text, '[0-9]{14}')
                 THEN try_strptime(ts_text, '%Y%m%d%H%M%S') END AS ts,
         coalesce(nf >= 4 AND regexp_full_match(phone, '[0-9]{11}')
                  AND regexp_full_match(site, '[0-9A-F]{32}') AND kind IN ('1', '0'), false) AS ok
  FROM cell_typed
), cell_events AS (
  SELECT DISTINCT phone, site, kind, ts FROM cell_checked WHERE ok AND ts IS NOT NULL
), site_parts AS (
  SELECT path, line_no, list_transform(string_split(regexp_replace(line, ',+$', ''), ','),
                                       lambda x: trim(x, ' ')) AS f
  FROM cell_sites
), site_rows AS (
  SELECT upper(f[1]) AS site, CAST(f[2] AS DOUBLE) AS lon, CAST(f[3] AS DOUBLE) AS lat,
         row_number() OVER (PARTITION BY upper(f[1]) ORDER BY line_no, path) AS pick
  FROM site_parts
  WHERE len(f) >= 3 AND regexp_full_match(f[1], '[0-9A-Fa-f]{32}')
    AND regexp_full_match(f[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
), sites AS (
  SELECT site, lon, lat FROM site_rows WHERE pick = 1
), dwell AS (
  SELECT phone, site, count(*) FILTER (WHERE kind = '1') AS enters,
         count(*) FILTER (WHERE kind = '0') AS leaves,
         sum(CASE WHEN kind = '1' THEN -epoch(ts) ELSE epoch(ts) END)::BIGINT AS s
  FROM cell_events GROUP BY phone, site
), balanced AS (
  SELECT phone, site, s AS dwell FROM dwell WHERE enters = leaves
)"""

PARSE_CELL_LOG_SQL = f"WITH {CELL_EVENTS_SQL_CTE} SELECT phone, site, ts, kind FROM cell_events"

SIGNED_CELL_EVENTS_SQL = f"""WITH {CELL_EVENTS_SQL_CTE}
SELECT phone, site, kind, ts,
       CAST(CASE WHEN kind = '1' THEN -epoch(ts) ELSE epoch(ts) END AS BIGINT) AS signed_s
FROM cell_events"""

SITE_DWELL_SQL = f"""WITH {CELL_EVENTS_SQL_CTE}
SELECT phone, site, enters, leaves, enters = leaves AS balanced,
       CASE WHEN enters = leaves THEN s END AS dwell
FROM dwell"""

TOP_SITES_PER_PHONE_SQL = f"""WITH {CELL_EVENTS_SQL_CTE}, ranked AS (
  SELECT phone, site, dwell,
         row_number() OVER (PARTITION BY phone ORDER BY dwell DESC, site) AS rank
  FROM balanced)
SELECT phone, site, dwell, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 2"""

DWELL_WITH_COORDS_SQL = f"""WITH {CELL_EVENTS_SQL_CTE}
SELECT b.phone, b.site, b.dwell, s.lat, s.lon FROM balanced b JOIN sites s USING (site)"""

TOP_SITES_WITH_COORDS_SQL = f"""WITH {CELL_EVENTS_SQL_CTE}, ranked AS (
  SELECT b.phone, b.site, b.dwell, s.lat, s.lon,
         row_number() OVER (PARTITION BY b.phone ORDER BY b.dwell DESC, b.site) AS rank
  FROM balanced b JOIN sites s USING (site))
SELECT phone, site, dwell, lat, lon, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 2"""

PHONE_SITE_LISTS_SQL = f"""WITH {CELL_EVENTS_SQL_CTE}
SELECT phone, list_sort(list_distinct(list(site))) AS sites, count(*) AS n_events
FROM cell_events GROUP BY phone"""

CELL_LOG_REJECTS_SQL = f"""WITH {CELL_EVENTS_SQL_CTE}
SELECT DISTINCT path, line_no, line FROM cell_checked WHERE NOT (ok AND ts IS NOT NULL)"""

UNLISTED_SITES_SQL = f"""WITH {CELL_EVENTS_SQL_CTE}
SELECT site, count(*) AS events, count(DISTINCT phone) AS phones
FROM cell_events WHERE site NOT IN (SELECT site FROM sites) GROUP BY site"""

SITE_HOURLY_PHONES_SQL = f"""WITH {CELL_EVENTS_SQL_CTE}
SELECT site, date_trunc('hour', ts) AS hour, count(DISTINCT phone) AS phones, count(*) AS events
FROM cell_events GROUP BY site, date_trunc('hour', ts)"""

FILE_LINE_COUNTS_SQL = """
SELECT path, count(DISTINCT line_no) AS lines, count(*) AS rows,
       count(*) - count(DISTINCT line_no) AS copies,
       count(DISTINCT line_no) FILTER (WHERE line = '') AS empty
FROM cell_log GROUP BY path"""

CELL_LOG_LATE_LINES_SQL = f"""WITH {CELL_EVENTS_SQL_CTE}, valid_lines AS (
  SELECT DISTINCT path, line_no, ts FROM cell_checked WHERE ok AND ts IS NOT NULL
), dated AS (
  SELECT strptime(regexp_extract(path, '(^|/)([0-9]{{8}})/', 2), '%Y%m%d')::DATE AS day, ts
  FROM valid_lines WHERE regexp_matches(path, '(^|/)[0-9]{{8}}/')
)
SELECT day, count(*) AS lines, count(*) FILTER (WHERE CAST(ts AS DATE) < day) AS late
FROM dated GROUP BY day"""

SITE_VISITS_PAIRED_SQL = f"""WITH {CELL_EVENTS_SQL_CTE}, ordered AS (
  SELECT phone, site, kind, ts,
         lead(kind) OVER w AS next_kind, lead(ts) OVER w AS next_ts
  FROM cell_events
  WINDOW w AS (PARTITION BY phone, site ORDER BY ts, CASE WHEN kind = '0' THEN 0 ELSE 1 END))
SELECT phone, site, ts AS enter_ts, next_ts AS leave_ts,
       CAST(epoch(next_ts) - epoch(ts) AS BIGINT) AS seconds
FROM ordered WHERE kind = '1' AND next_kind = '0'"""

SITE_DWELL_PACKED_SQL = f"""WITH {CELL_EVENTS_SQL_CTE}, packed AS (
  SELECT phone, site, kind, CAST(strftime(ts, '%Y%m%d%H%M%S') AS BIGINT) AS p FROM cell_events)
SELECT phone, site, count(*) FILTER (WHERE kind = '1') AS enters,
       count(*) FILTER (WHERE kind = '0') AS leaves,
       count(*) FILTER (WHERE kind = '1') = count(*) FILTER (WHERE kind = '0') AS balanced,
       sum(CASE WHEN kind = '1' THEN -p ELSE p END)::BIGINT AS dwell
FROM packed GROUP BY phone, site"""
