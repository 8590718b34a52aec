"""Where phones live, work and travel, from the visits and sightings of the cell log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.times import floor_div, utc_hour
from loglens.operators.sequence import with_next, with_running
from loglens.plans.cell import CELL_EVENTS_SQL_CTE, SITE_VISITS_PAIRED_SQL, cell_events, cell_sites, site_visits
from loglens.session import discard, materialize
from loglens.sources.tables import read_lines

HOUR = 3600
DAY = 24 * HOUR
EARTH_RADIUS_KM = 6371.0


def _night_until(seconds: Column) -> Column:
    """Night seconds (22:00 to 06:00) between the epoch and a time."""
    of_day = F.pmod(seconds, F.lit(DAY))
    return (floor_div(seconds, DAY) * 8 * HOUR + F.least(of_day, F.lit(6 * HOUR))
            + F.greatest(of_day - 22 * HOUR, F.lit(0)))


def _work_until(seconds: Column) -> Column:
    """Working seconds (09:00 to 17:00, Monday to Friday) since the Monday before the epoch."""
    since_monday = seconds + 3 * DAY
    of_week = F.pmod(since_monday, F.lit(7 * DAY))
    day = floor_div(of_week, DAY)
    today = F.least(F.greatest(F.pmod(of_week, F.lit(DAY)) - 9 * HOUR, F.lit(0)), F.lit(8 * HOUR))
    return (floor_div(since_monday, 7 * DAY) * 40 * HOUR + F.least(day, F.lit(5)) * 8 * HOUR
            + F.when(day < 5, today).otherwise(0))


def home_work_sites(visits: DataFrame) -> DataFrame:
    """Per phone: the site with most night seconds, and the one with most working seconds.

    A visit's share is the difference of two running totals, so a stay of many days
    needs no row per day.  Ties go to the smallest site; a phone without such seconds
    has a null site and 0.
    """
    enter, leave = F.unix_seconds("enter_ts"), F.unix_seconds("leave_ts")
    per_site = visits.groupBy("phone", "site").agg(
        F.sum(_night_until(leave) - _night_until(enter)).alias("night"),
        F.sum(_work_until(leave) - _work_until(enter)).alias("work"))

    def longest(col):
        return F.min(F.when(F.col(col) > 0, F.struct((-F.col(col)).alias("s"), "site"))).alias(col)

    def seconds(col):
        return F.coalesce(-F.col(f"{col}.s"), F.lit(0)).cast("bigint")

    return per_site.groupBy("phone").agg(longest("night"), longest("work")).select(
        "phone", F.col("night.site").alias("home_site"), seconds("night").alias("home_s"),
        F.col("work.site").alias("work_site"), seconds("work").alias("work_s"))


def site_moves(visits: DataFrame) -> DataFrame:
    """Per ordered pair of sites: moves between consecutive visits, and the phones that made them."""
    steps = with_next(visits, ["phone"], ["enter_ts", "leave_ts", "site"], utc_hour(F.col("enter_ts")), ["site"])
    per_phone = (steps.where(F.col("site") != F.col("next.site"))
                 .groupBy(F.col("site").alias("from_site"), F.col("next.site").alias("to_site"), "phone")
                 .agg(F.count("*").alias("n")))
    return per_phone.groupBy("from_site", "to_site").agg(
        F.sum("n").cast("bigint").alias("moves"), F.count("*").alias("phones"))


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance between two points given in degrees."""
    half_lat, half_lon = F.radians(lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2
    h = F.sin(half_lat) ** 2 + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(half_lon) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.greatest(h, F.lit(0.0)), F.lit(1.0))))


def impossible_trips(events: DataFrame, sites: DataFrame, top_speed_kmh: float = 300.0) -> DataFrame:
    """Consecutive sightings of a phone that no trip at ``top_speed_kmh`` explains.

    Only listed sites count.  Two sightings in the same second qualify as soon as
    their sites are apart.
    """
    directory = materialize(sites, "site-directory")
    seen = events.select("phone", "ts", "site").distinct().join(directory, "site")
    steps = with_next(seen, ["phone"], ["ts", "site"], utc_hour(F.col("ts")), ["ts", "site", "lat", "lon"])
    trips = steps.where(F.col("site") != F.col("next.site")).select(
        "phone", F.col("site").alias("from_site"), F.col("ts").alias("from_ts"),
        F.col("next.site").alias("to_site"), F.col("next.ts").alias("to_ts"),
        great_circle_km(F.col("lat"), F.col("lon"), F.col("next.lat"), F.col("next.lon")).alias("km"),
        (F.unix_seconds("next.ts") - F.unix_seconds("ts")).alias("seconds"))
    return trips.where(F.col("km") > F.col("seconds") * (top_speed_kmh / HOUR))


def site_peak_phones(visits: DataFrame) -> DataFrame:
    """Per site: the most phones present at once, and the first moment with that many.

    Every enter adds one phone and every leave takes one away; a running sum gives the phones
    present.  A phone that leaves in the second in which another enters is gone by then.
    The sum runs within each hour first.  Only an hour's total and its highest point go on to
    the sum over the hours, so a busy site is spread over its hours and then has a row for each.
    """
    steps = visits.select("site", F.explode(F.array(
        F.struct(F.col("enter_ts").alias("ts"), F.lit(1).alias("n")),
        F.struct(F.col("leave_ts").alias("ts"), F.lit(-1).alias("n")))).alias("step")).select(
        "site", floor_div(F.unix_seconds("step.ts"), HOUR).alias("hour"), "step.*")
    within = with_running(steps, ["site", "hour"], [F.asc("ts")], None, F.sum, F.col("n"), "present")
    hours = within.groupBy("site", "hour").agg(
        F.sum("n").alias("n"), F.min(F.struct((-F.col("present")).alias("less"), "ts")).alias("top"))
    present = with_running(hours, ["site"], [F.asc("hour")], None, F.sum, F.col("n"), "after")
    before = F.col("after") - F.col("n")
    return present.groupBy("site").agg(
        F.min(F.struct((F.col("top.less") - before).alias("less"), F.col("top.ts").alias("ts"))).alias("top")).select(
        "site", (-F.col("top.less")).cast("bigint").alias("peak"), F.col("top.ts").alias("peak_ts"))


def phone_contacts(visits: DataFrame, slot_s: int = HOUR) -> DataFrame:
    """Pairs of phones that were at a site at the same time: first time, total seconds, sites.

    Of two visits that meet, the later one begins during the earlier one.  So each visit is
    looked up in the slots of ``slot_s`` that it covers, and meets those that begin there:
    every meeting is found once, and a busy site is spread over its slots.
    """
    timed = visits.select("site", "phone", F.unix_seconds("enter_ts").alias("enter"), F.unix_seconds("leave_ts").alias("leave"))
    begun = timed.select("site", floor_div(F.col("enter"), slot_s).alias("slot"), F.col("phone").alias("late_phone"),
                         F.col("enter").alias("late_enter"), F.col("leave").alias("late_leave"))
    open_ = timed.withColumn("slot", F.explode(F.sequence(floor_div(F.col("enter"), slot_s), floor_div(F.col("leave") - 1, slot_s))))
    before = (F.col("enter") < F.col("late_enter")) | ((F.col("enter") == F.col("late_enter")) & (F.col("phone") < F.col("late_phone")))
    met = open_.join(begun, ["site", "slot"]).where(
        before & (F.col("late_enter") < F.col("leave")) & (F.col("phone") != F.col("late_phone")))
    per_site = met.groupBy(F.least("phone", "late_phone").alias("phone_a"), F.greatest("phone", "late_phone").alias("phone_b"), "site").agg(
        F.min("late_enter").alias("first"), F.sum(F.least("leave", "late_leave") - F.col("late_enter")).alias("seconds"))
    return per_site.groupBy("phone_a", "phone_b").agg(
        F.timestamp_seconds(F.min("first")).alias("first_met"), F.sum("seconds").cast("bigint").alias("seconds"),
        F.count("*").alias("sites"))


def central_sites(moves: DataFrame, damping: float = 0.85, error: float = 1e-4, steps: int = 5) -> DataFrame:
    """How much movement leads through each site: the weighted rank of a random traveller.

    The traveller follows the moves out of a site in proportion to their number, or, with
    probability ``1 - damping`` and from sites without a move out, starts again at any site.
    Starting again from dead ends only scales all scores alike, so it is left to the final
    division by their sum.  A round of ``steps`` steps is saved before the next; the rounds
    end when what may still change is below ``error`` of the smallest score.
    """
    out = moves.groupBy("from_site").agg(F.sum("moves").alias("out"))
    edges = materialize(moves.join(out, "from_site").select("from_site", "to_site", (F.col("moves") / F.col("out")).alias("share")),
                        "move-shares")
    sites = edges.select(F.explode(F.array("from_site", "to_site")).alias("site")).distinct()
    saved, scale = materialize(sites.withColumn("score", F.lit(1.0)), "site-scores"), 1.0
    while True:
        fresh = saved.select("site", F.lit(1 - damping).alias("score"))
        latest = saved.select("site", (F.col("score") * scale).alias("score"))
        for _ in range(steps):
            before = latest
            passed = edges.join(before, F.col("from_site") == F.col("site")).select(
                F.col("to_site").alias("site"), (damping * F.col("share") * F.col("score")).alias("score"))
            latest = passed.unionByName(fresh).groupBy("site").agg(F.sum("score").alias("score"))
        latest = materialize(latest.join(before.withColumnRenamed("score", "before"), "site"), "site-scores")
        discard(saved)
        saved = latest
        state = saved.agg(F.sum(F.abs(F.col("score") - F.col("before"))).alias("change"), F.min("score").alias("least"),
                          F.sum("score").alias("total"), F.sum("before").alias("before"), F.count("*").alias("n")).first()
        # Each further step changes the scores by at most ``damping`` times what the last one did.
        if not state.n or state.change * damping / (1 - damping) <= error / 2 * state.least:
            return saved.select("site", (F.col("score") / F.lit(state.total)).alias("score"))
        # The size at which starts and dead ends balance, which single steps approach slowly.
        started = (1 - damping) * state.n
        scale = started / (started + state.before - state.total)


# ---------------------------------------------------------------- jobs

def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return cell_events(read_lines(spark, data_dir, "cell_log"))


def run_home_work_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return home_work_sites(site_visits(_events(spark, data_dir)))


def run_site_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_moves(site_visits(_events(spark, data_dir)))


def run_impossible_trips(spark: SparkSession, data_dir: str, top_speed_kmh: float = 300.0) -> DataFrame:
    return impossible_trips(_events(spark, data_dir), cell_sites(read_lines(spark, data_dir, "cell_sites")),
                            top_speed_kmh)


def run_site_peak_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_peak_phones(site_visits(_events(spark, data_dir)))


def run_phone_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return phone_contacts(site_visits(_events(spark, data_dir)))


def run_central_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return central_sites(site_moves(site_visits(_events(spark, data_dir))))


# ---------------------------------------------------------------- SQL cross-check
# DuckDB statements over the raw tables; tests compare them with the code above.

HOME_WORK_SITES_SQL = f"""
WITH visits AS ({SITE_VISITS_PAIRED_SQL}), days AS (
  SELECT phone, site, enter_ts, leave_ts,
         unnest(generate_series(date_trunc('day', enter_ts) - INTERVAL 1 DAY, leave_ts, INTERVAL 1 DAY)) AS day
  FROM visits
), shares AS (
  SELECT phone, site,
         greatest(0, epoch(least(leave_ts, day + INTERVAL 30 HOUR)) - epoch(greatest(enter_ts, day + INTERVAL 22 HOUR))) AS night,
         CASE WHEN isodow(day) <= 5 THEN
           greatest(0, epoch(least(leave_ts, day + INTERVAL 17 HOUR)) - epoch(greatest(enter_ts, day + INTERVAL 9 HOUR)))
         ELSE 0 END AS work
  FROM days
), totals AS (
  SELECT phone, site, sum(night)::BIGINT AS night, sum(work)::BIGINT AS work FROM shares GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY phone ORDER BY night DESC, site) AS n,
         row_number() OVER (PARTITION BY phone ORDER BY work DESC, site) AS w
  FROM totals)
SELECT phone, max(site) FILTER (WHERE n = 1 AND night > 0), max(night),
       max(site) FILTER (WHERE w = 1 AND work > 0), max(work)
FROM ranked GROUP BY phone"""

SITE_MOVES_SQL = f"""
WITH visits AS ({SITE_VISITS_PAIRED_SQL}), steps AS (
  SELECT phone, site, lead(site) OVER (PARTITION BY phone ORDER BY enter_ts, leave_ts, site) AS next_site FROM visits)
SELECT site, next_site, count(*), count(DISTINCT phone) FROM steps WHERE site <> next_site GROUP BY ALL"""

IMPOSSIBLE_TRIPS_SQL = f"""WITH {CELL_EVENTS_SQL_CTE}, seen AS (
  SELECT DISTINCT phone, ts, site, lat, lon FROM cell_events JOIN sites USING (site)
), steps AS (
  SELECT *, lead(site) OVER w AS site2, lead(ts) OVER w AS ts2, lead(lat) OVER w AS lat2, lead(lon) OVER w AS lon2
  FROM seen WINDOW w AS (PARTITION BY phone ORDER BY ts, site)
), trips AS (
  SELECT phone, site, ts, site2, ts2,
         2 * 6371 * asin(sqrt(least(1, pow(sin(radians(lat2 - lat) / 2), 2)
           + cos(radians(lat)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon) / 2), 2)))) AS km,
         CAST(epoch(ts2) - epoch(ts) AS BIGINT) AS seconds
  FROM steps WHERE site <> site2)
SELECT * FROM trips WHERE km > 300 * seconds / 3600"""

SITE_PEAK_PHONES_SQL = f"""
WITH visits AS ({SITE_VISITS_PAIRED_SQL}), present AS (
  SELECT a.site, a.enter_ts AS ts, count(DISTINCT b.phone) AS n
  FROM visits a JOIN visits b ON a.site = b.site AND b.enter_ts <= a.enter_ts AND b.leave_ts > a.enter_ts GROUP BY ALL)
SELECT site, n, ts FROM present QUALIFY row_number() OVER (PARTITION BY site ORDER BY n DESC, ts) = 1"""

PHONE_CONTACTS_SQL = f"""
WITH visits AS ({SITE_VISITS_PAIRED_SQL}), met AS (
  SELECT a.phone AS phone_a, b.phone AS phone_b, a.site, greatest(a.enter_ts, b.enter_ts) AS since, least(a.leave_ts, b.leave_ts) AS until
  FROM visits a JOIN visits b ON a.site = b.site AND a.phone < b.phone AND a.enter_ts < b.leave_ts AND b.enter_ts < a.leave_ts)
SELECT phone_a, phone_b, min(since), sum(epoch(until) - epoch(since))::BIGINT, count(DISTINCT site) FROM met GROUP BY ALL"""
