"""What players do next: from registration to play, and logins before item uses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.times import parse_iso, utc_day
from loglens.operators.sequence import with_nearest
from loglens.plans.game import GAME_SQL_CTE, LOGIN, REGISTER, UPGRADE, game_events
from loglens.plans.topic import TOPIC_SQL_CTE, item_uses_of, parse_item_uses, records
from loglens.session import materialize
from loglens.sources.tables import read_lines, read_table

DAY_S = 24 * 3600


def signup_funnel(events: DataFrame, within_s: int = DAY_S) -> DataFrame:
    """Per registration day: registrations, those that logged in, and those that then upgraded.

    Both steps must follow within ``within_s`` of the registration.  The first login after it
    leaves the most time for an upgrade, so it alone decides.
    """
    def times(kind):
        return events.where(F.col("kind") == kind).groupBy("user", "ts").agg(F.count("*").alias("n"))

    logins = with_nearest(times(LOGIN).drop("n"), times(UPGRADE), ["user"], "ts", after=True, col="upgrade").select(
        "user", "ts", F.col("upgrade.ts").alias("upgrade_ts"))
    steps = with_nearest(times(REGISTER), logins, ["user"], "ts", ["upgrade_ts"], after=True, col="login")

    def in_time(ts):
        return F.coalesce(F.unix_seconds(ts) - F.unix_seconds("ts") < within_s, F.lit(False))

    def total(reached):
        return F.sum(F.when(reached, F.col("n")).otherwise(0)).cast("bigint")

    return steps.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.sum("n").cast("bigint").alias("registered"), total(in_time("login.ts")).alias("logged_in"),
        total(in_time("login.upgrade_ts")).alias("upgraded"))


def login_before_item_use(topic_rows: DataFrame, events: DataFrame) -> DataFrame:
    """Every use of the watched item with the player's last login before it, from either log."""
    recs = records(topic_rows)
    logins = item_uses_of(recs, kind=LOGIN, item=None).select("user", "ts").unionByName(
        events.where(F.col("kind") == LOGIN).select("user", "ts")).distinct()
    found = with_nearest(parse_item_uses(topic_rows), logins, ["user"], "ts", col="login")
    return found.select("topic", "kafka_partition", "offset", "user", "ts", F.col("login.ts").alias("login_ts"),
                        (F.unix_seconds("ts") - F.unix_seconds("login.ts")).alias("seconds"))


HABITS = ["days_away", "days_known", "days_active", "active_share", "away_by_habit", "lines_last_week", "days_last_week"]


def player_habits(events: DataFrame, cut: str, shifts: Sequence[int]) -> DataFrame:
    """Per player and shift: habits before ``cut`` minus the shift in days, and whether the player
    logged in within the seven days from then on (``returned``).

    Lines are first counted per player and day, so busy players stay small.
    """
    until_cut = F.unix_seconds(parse_iso(F.lit(cut))) - F.unix_seconds("ts")
    per_day = events.groupBy("user", F.ceil(until_cut / DAY_S).alias("age")).agg(
        F.count("*").alias("n"), F.max(F.col("kind") == LOGIN).alias("login"))
    seen = per_day.withColumn("shift", F.explode(F.array(*map(F.lit, shifts)))).withColumn("age", F.col("age") - F.col("shift"))
    before, last_week = F.col("age") >= 1, F.col("age").between(1, 7)
    habits = seen.groupBy("user", "shift").agg(
        F.min(F.when(before, F.col("age"))).alias("days_away"), F.max("age").alias("days_known"),
        F.count_if(before).alias("days_active"), F.count_if(last_week).alias("days_last_week"),
        F.log1p(F.sum(F.when(last_week, F.col("n")).otherwise(0))).alias("lines_last_week"),
        F.coalesce(F.max(F.when(F.col("age").between(-6, 0), F.col("login"))), F.lit(False)).alias("returned"))
    share = F.col("days_active") / F.col("days_known")
    return habits.where("days_away IS NOT NULL").withColumns(
        {"active_share": share, "away_by_habit": F.log1p("days_away") * share, "days_away": F.log1p("days_away")})


def player_return_scores(events: DataFrame, cut: str = "2025-10-24 00:00:00") -> DataFrame:
    """The probability that each player known at ``cut`` logs in within seven days, and whether it came true.

    A logistic regression learns from how the same players behaved at several earlier dates,
    whose following week was over by the cut.  So no line from the cut on changes a
    score.  Where those weeks had only one outcome or none, every score is its smoothed share.
    """
    past = materialize(player_habits(events, cut, range(7, 15)), "player-habits")
    now = player_habits(events, cut, [0])
    n, returned = past.agg(F.count("*"), F.count_if("returned")).first()
    if not 0 < returned < n:
        return now.select("user", F.lit((returned + 1) / (n + 2)).alias("score"), "returned")
    vectors = VectorAssembler(inputCols=HABITS, outputCol="habits")
    model = LogisticRegression(featuresCol="habits", labelCol="label", regParam=0.001).fit(
        vectors.transform(past.withColumn("label", F.col("returned").cast("double"))))
    scored = model.transform(vectors.transform(now))
    return scored.select("user", F.round(vector_to_array("probability")[1], 6).alias("score"), "returned")


# ---------------------------------------------------------------- jobs

def run_player_return_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_return_scores(game_events(read_lines(spark, data_dir, "game_log")))


def run_signup_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return signup_funnel(game_events(read_lines(spark, data_dir, "game_log")))


def run_login_before_item_use(spark: SparkSession, data_dir: str) -> DataFrame:
    return login_before_item_use(read_table(spark, data_dir, "game_topic"),
                                 game_events(read_lines(spark, data_dir, "game_log")))


# ---------------------------------------------------------------- SQL cross-check
# DuckDB statements over the raw tables; tests compare them with the code above.

SIGNUP_FUNNEL_SQL = f"""WITH {GAME_SQL_CTE}, steps AS (
  SELECT r.path, r.line_no, r.ts, min(l.ts) AS login_ts, min(u.ts) AS upgrade_ts
  FROM events r
  LEFT JOIN events l ON l.kind = '2' AND l.user = r.user AND l.ts >= r.ts AND l.ts < r.ts + INTERVAL 24 HOUR
  LEFT JOIN events u ON u.kind = '4' AND u.user = r.user AND u.ts >= l.ts AND u.ts < r.ts + INTERVAL 24 HOUR
  WHERE r.kind = '1' GROUP BY ALL)
SELECT CAST(ts AS DATE), count(*), count(login_ts), count(upgrade_ts) FROM steps GROUP BY 1"""

LOGIN_BEFORE_ITEM_USE_SQL = f"""WITH {GAME_SQL_CTE}, {TOPIC_SQL_CTE}, all_logins AS (
  SELECT user, ts FROM events WHERE kind = '2'
  UNION
  SELECT f[8], try_strptime(f[13], '%Y-%m-%d %H:%M:%S') FROM split
  WHERE len(f) = 13 AND f[4] = '2' AND regexp_full_match(f[13], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
), placed AS (
  SELECT u.topic, u.kafka_partition, u."offset", u.user, u.ts, max(l.ts) AS login_ts
  FROM uses u LEFT JOIN all_logins l ON l.user = u.user AND l.ts <= u.ts
  WHERE u.item = '强效太阳水' GROUP BY ALL)
SELECT *, CAST(epoch(ts) - epoch(login_ts) AS BIGINT) FROM placed"""
