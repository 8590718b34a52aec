"""Game server logs: new users, active users, retention and sessions.

Lines are ``kind|ts|ip|user|role|level|gold|`` with kind 0..12 (``1``
register, ``2`` login, ``3`` logout, ``4`` upgrade) and ts written as
``yyyy年M月d日,星期X,H:m:s``.

New users and retention cohorts count register *lines*, not users: a user who
registers twice counts twice.  Only a login makes a user count as returning.
Days are UTC calendar days; a report covers every day with a valid event.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.fields import field, split_fields, trim_spaces
from loglens.functions.net import ipv4_number
from loglens.functions.times import day_start, parse_cn_weekday, utc_day, utc_hour
from loglens.operators.quarantine import distinct_lines, stage
from loglens.operators.sequence import with_next

REGISTER = "1"
LOGIN = "2"
LOGOUT = "3"
UPGRADE = "4"


def parse_game_lines(lines: DataFrame) -> DataFrame:
    split = lines.select("path", "line_no", "line",
                         split_fields(F.col("line"), "|", drop_trailing_empty=False).alias("_f"))
    f = F.col("_f")
    fields = split.select("path", "line_no", "line", (F.size(f) >= 4).alias("_n"),
                          trim_spaces(field(f, 0)).alias("_kind"), field(f, 1).alias("_ts"),
                          field(f, 2).alias("ip_text"), field(f, 3).alias("user"))
    kind_num = F.when(F.col("_kind").rlike(r"^[0-9]+\z"), F.col("_kind").try_cast("int"))
    typed = fields.select("path", "line_no", "line", "_n", kind_num.alias("_k"),
                          parse_cn_weekday(F.col("_ts")).alias("ts"), "user", "ip_text")
    valid = F.coalesce(F.col("_n") & (F.col("_k") <= 12) & F.col("ts").isNotNull()
                       & (F.col("user") != ""), F.lit(False))
    return typed.select("path", "line_no", "line", F.col("_k").cast("string").alias("kind"),
                        "ts", "user", "ip_text", valid.alias("valid"))


def game_events(lines: DataFrame) -> DataFrame:
    """Valid lines, once per (path, line_no): path, line_no, kind, ts, user, ip_text."""
    return (parse_game_lines(lines).where("valid").drop("line", "valid")
            .dropDuplicates(["path", "line_no"]))


def game_rejects(lines: DataFrame) -> DataFrame:
    return distinct_lines(parse_game_lines(lines).where(~F.col("valid")))


def parse_game_log_staged(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    accepted, rejected = stage(parse_game_lines(lines), "valid")
    return (accepted.drop("line").dropDuplicates(["path", "line_no"]), distinct_lines(rejected))


def events_of_kinds(events: DataFrame, kinds: Iterable[str]) -> DataFrame:
    """Events whose kind is in ``kinds``; an empty set selects nothing."""
    kinds = list(kinds)
    chosen = events.where(F.col("kind").isin(kinds)) if kinds else events.where(F.lit(False))
    return chosen.select("path", "line_no", "kind", "ts", "user")


def events_in_range(events: DataFrame, kind: str, start: str, end: str) -> DataFrame:
    """Events of one kind with ``start <= ts < end`` (half-open).

    Bounds are ``yyyy-MM-dd HH:mm:ss`` UTC wall-clock times, read the same way
    whatever the session time zone.
    """
    from loglens.functions.times import parse_iso

    start_ts = parse_iso(F.lit(start))
    end_ts = parse_iso(F.lit(end))
    return (events.where((F.col("kind") == kind) & (F.col("ts") >= start_ts)
                         & (F.col("ts") < end_ts))
            .select("path", "line_no", "user", "ts"))


def with_day_bounds(events: DataFrame, offset_days: int = 0) -> DataFrame:
    """Bounds of the UTC calendar day of ts shifted by ``offset_days``."""
    day = utc_day(F.col("ts"))
    return events.select("path", "line_no", "ts", day_start(day, offset_days).alias("day_start"),
                         day_start(day, offset_days + 1).alias("day_end"))


def _dated(events: DataFrame) -> DataFrame:
    return events.withColumn("day", utc_day(F.col("ts")))


def user_days(events: DataFrame) -> DataFrame:
    """Per (day, user): register lines, and whether the user logged in."""
    return _dated(events).groupBy("day", "user").agg(
        F.count_if(F.col("kind") == REGISTER).alias("regs"),
        F.max(F.col("kind") == LOGIN).alias("login"))


def daily_counts(events: DataFrame) -> DataFrame:
    """Per day with a valid event: dnu (register lines) and dau (distinct active users)."""
    return user_days(events).groupBy("day").agg(
        F.sum("regs").cast("bigint").alias("dnu"),
        F.count_if(F.col("login") | (F.col("regs") > 0)).alias("dau"))


def returning_users(events: DataFrame, max_n: int) -> DataFrame:
    """Per day: dnu, dau, and for n = 0..max_n the cohort of n days before and who returned.

    ``cohorts[n]`` counts the register lines of n days before and ``retained[n]`` those
    whose user logs in on the day.  Each (day, user) hands its register lines on to
    the following days, where they meet the user's own row in one aggregation: no
    join, and no user's days are ever paired with each other.  ``seen`` tells days with
    an event from days that only got lines handed on.
    """
    ages = F.when(F.col("regs") > 0, F.sequence(F.lit(0), F.lit(max_n))).otherwise(F.array(F.lit(0)))
    handed = user_days(events).withColumn("n", F.explode(ages))
    own = F.col("n") == 0
    met = handed.groupBy(F.date_add("day", F.col("n")).alias("day"), "user").agg(
        F.max(own).alias("seen"), F.max(own & F.col("login")).alias("login"),
        *[F.sum(F.when(F.col("n") == n, F.col("regs")).otherwise(0)).alias(f"_{n}") for n in range(max_n + 1)])
    counts = [F.sum(f"_{n}").cast("bigint") for n in range(max_n + 1)]
    kept = [F.sum(F.when(F.col("login"), F.col(f"_{n}")).otherwise(0)).cast("bigint") for n in range(max_n + 1)]
    return met.groupBy("day").agg(
        F.max("seen").alias("seen"), F.sum("_0").cast("bigint").alias("dnu"),
        F.count_if(F.col("login") | (F.col("_0") > 0)).alias("dau"),
        F.array(*counts).alias("cohorts"), F.array(*kept).alias("retained"))


def daily_new_users(events: DataFrame) -> DataFrame:
    return daily_counts(events).select("day", "dnu")


def daily_active_users(events: DataFrame) -> DataFrame:
    return daily_counts(events).select("day", "dau")


def _registrations(events: DataFrame) -> DataFrame:
    return (_dated(events).where(F.col("kind") == REGISTER)
            .select("path", "line_no", "user", F.col("day").alias("reg_day")))


def _login_days(events: DataFrame) -> DataFrame:
    return (_dated(events).where(F.col("kind") == LOGIN)
            .select("user", F.col("day").alias("login_day")).distinct())


def retained_cohort_rows(events: DataFrame) -> DataFrame:
    """Register lines of day-1 whose user logs in on day: day, path, line_no, user."""
    regs = _registrations(events).withColumn("day", F.date_add("reg_day", 1))
    logins = _login_days(events)
    kept = regs.join(logins, (regs["user"] == logins["user"]) & (regs["day"] == logins["login_day"]),
                     "left_semi")
    return kept.select("day", "path", "line_no", "user")


def game_daily_kpis(events: DataFrame, day=None) -> DataFrame:
    """The daily report: dnu, dau, cohort, retained and rate for every day (or one)."""
    cohort, kept = F.col("cohorts")[1], F.col("retained")[1]
    report = returning_users(events, 1).where("seen").select(
        "day", "dnu", "dau", cohort.alias("cohort"), kept.alias("retained"),
        F.when(cohort > 0, kept / cohort).cast("double").alias("rate"))
    if day is not None:
        report = report.where(F.col("day") == F.lit(day).cast("date"))
    return report


def next_day_retention(events: DataFrame) -> DataFrame:
    """Per day with a valid event: cohort (yesterday's register lines), retained, rate."""
    return game_daily_kpis(events).select("day", "cohort", "retained", "rate")


def retention_curve(events: DataFrame, max_n: int = 7) -> DataFrame:
    """N-day retention per registration day for n = 1..max_n (up to the last day)."""
    days = returning_users(events, max_n)
    # The last day of the log, from a window over one row per day.
    dated = days.withColumn("last", F.max(F.when(F.col("seen"), F.col("day"))).over(Window.partitionBy()))
    n = F.col("n")
    return (dated.where(F.col("day") <= F.col("last"))
            .withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(max_n))))
            .select(F.date_sub("day", n).alias("cohort_day"), "n", F.get("cohorts", n).alias("cohort"),
                    F.get("retained", n).alias("retained"))
            .where(F.col("cohort") > 0)
            .withColumn("rate", (F.col("retained") / F.col("cohort")).cast("double")))


def game_sessions(events: DataFrame) -> DataFrame:
    """Login-logout pairs per user, ordered by ts, then path and line_no."""
    moves = events.where(F.col("kind").isin(LOGIN, LOGOUT)).select("user", "ts", "path", "line_no", "kind")
    paired = with_next(moves, ["user"], ["ts", "path", "line_no"], utc_hour(F.col("ts")),
                       ["ts", "kind"])
    sessions = paired.where((F.col("kind") == LOGIN) & (F.col("next.kind") == LOGOUT))
    return sessions.select(
        "user", F.col("ts").alias("login_ts"), F.col("next.ts").alias("logout_ts"),
        (F.unix_seconds(F.col("next.ts")) - F.unix_seconds(F.col("ts"))).alias("seconds"))


def approx_daily_active_users(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of daily active users (a fixed-size sketch per day).

    DataSketches HLL: about 0.8% standard error at the default size, exact
    coupon lists for small days, and sketches that merge across tasks.
    """
    active = _dated(events).where(F.col("kind").isin(REGISTER, LOGIN))
    return active.groupBy("day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user", lg_k)).cast("double").alias("dau_est"))


def dau_by_province(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct active users per (day, province of the address they played from)."""
    from loglens.plans.geoip import with_province

    active = (_dated(events).where(F.col("kind").isin(REGISTER, LOGIN))
              .select("day", "user", ipv4_number(trim_spaces(F.col("ip_text"))).alias("ip_num")))
    # One row per (day, user, address) before the lookup: a busy player's
    # repeated lines collapse first.
    located = (active.groupBy("day", "user", "ip_num").agg(F.lit(1).alias("_n"))
               .transform(lambda df: with_province(df, rules)))
    return (located.select("day", "province", "user").distinct()
            .groupBy("day", "province").agg(F.count("*").alias("dau")))


# ---------------------------------------------------------------- jobs

def _lines(spark, data_dir, name="game_log"):
    from loglens.sources.tables import read_lines
    return read_lines(spark, data_dir, name)


def _events(spark, data_dir):
    return game_events(_lines(spark, data_dir))


def _out(spark, out_dir, name):
    from loglens.session import run_dir
    return out_dir or run_dir(spark, name)


def run_parse_game_log(spark, data_dir, out_dir=None):
    out = _out(spark, out_dir, "parse_game_log")
    valid, rejects = parse_game_log_staged(_lines(spark, data_dir))
    rejects.write.parquet(f"{out}/quarantine")
    return valid.select("path", "line_no", "kind", "ts", "user")


def run_game_events_of_kinds(spark, data_dir, kinds=(REGISTER, LOGIN)):
    return events_of_kinds(_events(spark, data_dir), kinds)


def run_game_events_in_range(spark, data_dir, kind=LOGIN, start="2025-10-10 00:00:00",
                             end="2025-10-11 00:00:00"):
    return events_in_range(_events(spark, data_dir), kind, start, end)


def run_game_event_day_bounds(spark, data_dir, offset_days=-1):
    return with_day_bounds(_events(spark, data_dir), offset_days)


def run_daily_new_users(spark, data_dir):
    return daily_new_users(_events(spark, data_dir))


def run_daily_active_users(spark, data_dir):
    return daily_active_users(_events(spark, data_dir))


def run_next_day_retention(spark, data_dir):
    return next_day_retention(_events(spark, data_dir))


def run_game_daily_kpis(spark, data_dir, out_dir=None, day=None):
    """Parse with quarantine, compute the report and write it as a table."""
    out = _out(spark, out_dir, "game_daily_kpis")
    events, rejects = parse_game_log_staged(_lines(spark, data_dir))
    rejects.write.parquet(f"{out}/quarantine")
    game_daily_kpis(events, day).write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def run_retained_cohort_rows(spark, data_dir):
    return retained_cohort_rows(_events(spark, data_dir))


def run_retention_curve(spark, data_dir):
    return retention_curve(_events(spark, data_dir))


def run_game_sessions(spark, data_dir):
    return game_sessions(_events(spark, data_dir))


def run_approx_daily_active_users(spark, data_dir):
    return approx_daily_active_users(_events(spark, data_dir))


def run_dau_by_province(spark, data_dir):
    from loglens.plans.geoip import ip_rules

    return dau_by_province(_events(spark, data_dir), ip_rules(_lines(spark, data_dir, "ip_rules")))


# ---------------------------------------------------------------- SQL cross-check
# DuckDB statements over the raw tables, written independently of the code
# above; tests compare the two.

GAME_SQL_CTE = r"""
game_parts AS (
  SELECT DISTINCT path, line_no, line, string_split(line, '|') AS f FROM game_log
), game_typed AS (
  SELECT path, line_no, len(f) AS nf, trim(f[1], ' ') AS kind_text, f[2] AS ts_text, f[4] AS user,
         regexp_extract(f[2], '^([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日,[^,]*,([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$',
                        ['y', 'mo', 'd', 'h', 'mi', 's']) AS p
  FROM game_parts
), game_events AS (
  SELECT path, line_no, CAST(CAST(kind_text AS INTEGER) AS VARCHAR) AS kind, user,
         try_strptime(printf('%s-%s-%s %s:%s:%s', p.y, lpad(p.mo, 2, '0'), lpad(p.d, 2, '0'),
                             lpad(p.h, 2, '0'), lpad(p.mi, 2, '0'), lpad(p.s, 2, '0')),
                      '%Y-%m-%d %H:%M:%S') AS ts
  FROM game_typed
  WHERE nf >= 4 AND regexp_full_match(kind_text, '[0-9]+') AND CAST(kind_text AS BIGINT) <= 12
    AND user <> '' AND p.y <> ''
), events AS (
  SELECT *, CAST(ts AS DATE) AS day FROM game_events WHERE ts IS NOT NULL
), days AS (
  SELECT DISTINCT day FROM events
), regs AS (
  SELECT path, line_no, user, day AS reg_day FROM events WHERE kind = '1'
), logins AS (
  SELECT DISTINCT user, day AS login_day FROM events WHERE kind = '2'
)"""

PARSE_GAME_LOG_SQL = f"WITH {GAME_SQL_CTE} SELECT path, line_no, kind, ts, user FROM events"

GAME_EVENTS_OF_KINDS_SQL = f"""WITH {GAME_SQL_CTE}
SELECT path, line_no, kind, ts, user FROM events WHERE kind IN ('1', '2')"""

GAME_EVENTS_IN_RANGE_SQL = f"""WITH {GAME_SQL_CTE}
SELECT path, line_no, user, ts FROM events
WHERE kind = '2' AND ts >= TIMESTAMP '2025-10-10 00:00:00' AND ts < TIMESTAMP '2025-10-11 00:00:00'"""

GAME_EVENT_DAY_BOUNDS_SQL = f"""WITH {GAME_SQL_CTE}
SELECT path, line_no, ts, CAST(day - 1 AS TIMESTAMP) AS day_start, CAST(day AS TIMESTAMP) AS day_end
FROM events"""

DAILY_NEW_USERS_SQL = f"""WITH {GAME_SQL_CTE}
SELECT day, count(*) FILTER (WHERE kind = '1') AS dnu FROM events GROUP BY day"""

DAILY_ACTIVE_USERS_SQL = f"""WITH {GAME_SQL_CTE}
SELECT day, count(DISTINCT user) FILTER (WHERE kind IN ('1', '2')) AS dau FROM events GROUP BY day"""

RETAINED_COHORT_ROWS_SQL = f"""WITH {GAME_SQL_CTE}
SELECT r.reg_day + 1 AS day, r.path, r.line_no, r.user FROM regs r
WHERE EXISTS (SELECT 1 FROM logins l WHERE l.user = r.user AND l.login_day = r.reg_day + 1)"""

NEXT_DAY_RETENTION_SQL = f"""WITH {GAME_SQL_CTE}, cohort AS (
  SELECT r.reg_day + 1 AS day, count(*) AS cohort,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM logins l
                                        WHERE l.user = r.user AND l.login_day = r.reg_day + 1)) AS retained
  FROM regs r GROUP BY 1)
SELECT d.day, coalesce(c.cohort, 0) AS cohort, coalesce(c.retained, 0) AS retained,
       CASE WHEN coalesce(c.cohort, 0) > 0 THEN c.retained / c.cohort END AS rate
FROM days d LEFT JOIN cohort c USING (day)"""

GAME_DAILY_KPIS_SQL = f"""WITH {GAME_SQL_CTE}, cohort AS (
  SELECT r.reg_day + 1 AS day, count(*) AS cohort,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM logins l
                                        WHERE l.user = r.user AND l.login_day = r.reg_day + 1)) AS retained
  FROM regs r GROUP BY 1
), base AS (
  SELECT day, count(*) FILTER (WHERE kind = '1') AS dnu,
         count(DISTINCT user) FILTER (WHERE kind IN ('1', '2')) AS dau
  FROM events GROUP BY day)
SELECT b.day, b.dnu, b.dau, coalesce(c.cohort, 0) AS cohort, coalesce(c.retained, 0) AS retained,
       CASE WHEN coalesce(c.cohort, 0) > 0 THEN c.retained / c.cohort END AS rate
FROM base b LEFT JOIN cohort c USING (day)"""

RETENTION_CURVE_SQL = f"""WITH {GAME_SQL_CTE}, ns AS (SELECT range AS n FROM range(1, 8))
SELECT r.reg_day AS cohort_day, CAST(ns.n AS INTEGER) AS n, count(*) AS cohort,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM logins l
                                      WHERE l.user = r.user AND l.login_day = r.reg_day + CAST(ns.n AS INTEGER))) AS retained,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM logins l
                                      WHERE l.user = r.user AND l.login_day = r.reg_day + CAST(ns.n AS INTEGER))) / count(*) AS rate
FROM regs r, ns
WHERE r.reg_day + CAST(ns.n AS INTEGER) <= (SELECT max(day) FROM days)
GROUP BY 1, 2"""

GAME_SESSIONS_SQL = f"""WITH {GAME_SQL_CTE}, moves AS (
  SELECT user, kind, ts, lead(kind) OVER w AS next_kind, lead(ts) OVER w AS next_ts
  FROM events WHERE kind IN ('2', '3')
  WINDOW w AS (PARTITION BY user ORDER BY ts, path, line_no))
SELECT user, ts AS login_ts, next_ts AS logout_ts, CAST(epoch(next_ts) - epoch(ts) AS BIGINT) AS seconds
FROM moves WHERE kind = '2' AND next_kind = '3'"""

USER_LAST_LOGIN_SQL = f"""WITH {GAME_SQL_CTE}
SELECT user, count(*) AS logins, min(ts) AS first_login, max(ts) AS last_login
FROM events WHERE kind = '2' GROUP BY user"""

STREAM_DAILY_ACTIVE_USERS_SQL = f"""WITH {GAME_SQL_CTE}
SELECT day, count(DISTINCT user) AS dau FROM events WHERE kind IN ('1', '2') GROUP BY day"""
