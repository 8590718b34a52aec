"""Reports on web traffic by region, and the regions' addresses as CIDR blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.fields import field, split_fields
from loglens.functions.times import utc_day
from loglens.operators.sequence import with_next, with_running
from loglens.plans.geoip import BLOCK_BITS, GEO_SQL_CTE, ip_rules, parse_access_lines, with_province
from loglens.sources.tables import read_lines


def traffic_subtotals(access_lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Requests and distinct addresses by province, host and day, with all subtotals.

    A flag such as ``all_days`` tells a total over days from a group with a null.  Requests
    are first counted per address, host and day, so the lookup and the eight groupings work on
    those counts; within a grouping each address is one row before addresses are counted.
    """
    requests = (parse_access_lines(access_lines).where(F.col("valid") & F.col("ts").isNotNull())
                .select("path", "line_no", "ip_num", utc_day(F.col("ts")).alias("day"),
                        field(split_fields(F.col("line"), "|", drop_trailing_empty=False), 2).alias("host"))
                .dropDuplicates(["path", "line_no"]))
    counted = requests.groupBy("ip_num", "host", "day").agg(F.count("*").alias("n"))
    axes = ["province", "host", "day"]
    kept = [[axis for i, axis in enumerate(axes) if keep >> i & 1] for keep in range(8)]
    per_address = with_province(counted, rules).groupingSets(
        [[F.col(c) for c in ["ip_num", *axes]] for axes in kept], "ip_num", *axes).agg(
        *[F.grouping(axis).cast("boolean").alias(f"all_{axis}s") for axis in axes], F.sum("n").alias("n"))
    flags = [f"all_{axis}s" for axis in axes]
    return per_address.groupBy(*flags, *axes).agg(
        F.sum("n").cast("bigint").alias("requests"), F.count("*").alias("addresses"))


def province_ip_blocks(rules: DataFrame) -> DataFrame:
    """The fewest CIDR blocks that hold exactly each province's addresses.

    Touching ranges of one province first become one.  Such a range takes, for each power of
    two, at most one block at its start and one at its end: those whose next larger block
    would reach beyond the range.
    """
    order, part = [F.col("ip_start")], F.shiftright("ip_start", BLOCK_BITS)
    neighbours = with_next(rules, [], ["ip_start"], part, ["ip_start", "province"])
    last = ~F.coalesce((F.col("next.ip_start") == F.col("ip_end") + 1) & F.col("next.province").eqNullSafe(F.col("province")),
                       F.lit(False))
    # Counted from the highest address down, the latest end seen so far is the end of the own run.
    ended = with_running(neighbours.withColumn("run_end", F.when(last, F.col("ip_end"))).drop("next"), [],
                         [F.desc("ip_start")], -part, F.min, F.col("run_end"), "run_end")
    runs = ended.where("province IS NOT NULL").groupBy("province", "run_end").agg(F.min("ip_start").alias("start"))
    sized = runs.select("province", "start", (F.col("run_end") + 1).alias("stop"), F.explode(F.sequence(F.lit(0), F.lit(32))).alias("k"))
    size = F.expr("shiftleft(1L, k)")
    first, end = F.ceil(F.col("start") / size) * size, F.floor(F.col("stop") / size) * size
    inner = sized.select("province", "k", size.alias("size"), first.alias("first"), end.alias("end")).where("first < end")
    odd_first, odd_end = (F.col(c) % (2 * F.col("size")) != 0 for c in ("first", "end"))
    blocks = inner.select("province", "k", F.col("size").alias("addresses"), F.explode(F.array_compact(F.array(
        F.when(odd_first, F.col("first")), F.when(odd_end, F.col("end") - F.col("size"))))).alias("ip_start"))
    octets = [F.shiftright("ip_start", bits).bitwiseAND(255).cast("string") for bits in (24, 16, 8, 0)]
    return blocks.select("province", F.concat(F.concat_ws(".", *octets), F.lit("/"), (32 - F.col("k")).cast("string")).alias("cidr"),
                         "ip_start", "addresses")


# ---------------------------------------------------------------- jobs

def run_traffic_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_subtotals(read_lines(spark, data_dir, "access_log"), ip_rules(read_lines(spark, data_dir, "ip_rules"))).select(
        "all_provinces", "all_hosts", "all_days", "province", "host", "day", "requests", "addresses")


def run_province_ip_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return province_ip_blocks(ip_rules(read_lines(spark, data_dir, "ip_rules")))


# ---------------------------------------------------------------- SQL cross-check
# A DuckDB statement over the raw tables; tests compare it with the code above.

TRAFFIC_SUBTOTALS_SQL = f"""WITH {GEO_SQL_CTE}, hosts AS (
  SELECT l.province, o.f[3] AS host, CAST(l.ts AS DATE) AS day, l.ip_num
  FROM located l JOIN access_ok o USING (path, line_no) WHERE l.ts IS NOT NULL)
SELECT grouping(province) = 1, grouping(host) = 1, grouping(day) = 1, province, host, day, count(*), count(DISTINCT ip_num)
FROM hosts GROUP BY CUBE (province, host, day)"""
