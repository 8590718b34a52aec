"""The person file: a typed table from ``id,name,age`` lines.

The schema is declared up front and never inferred.  A line is valid with
exactly three fields (after dropping trailing empty ones): a decimal id that
fits 64 bits, written with no sign or spaces; a name trimmed of spaces and
tabs (possibly empty); and an age that is an optional ``-`` and digits fitting
32 bits, spaces around it allowed.  A name holding a comma gives four fields,
so its line is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from loglens.functions.fields import field, split_fields, trim_blank, trim_spaces
from loglens.operators.quarantine import distinct_lines

PERSON_SCHEMA = StructType([
    StructField("id", LongType(), False),
    StructField("name", StringType(), False),
    StructField("age", IntegerType(), True),
])

PREVIEW_ROWS = 20


def parse_person_lines(lines: DataFrame) -> DataFrame:
    f = split_fields(F.col("line"), ",")
    id_text = field(f, 0)
    age_text = trim_spaces(field(f, 2))
    pid = F.when(id_text.rlike(r"^[0-9]+\z"), id_text.try_cast("bigint"))
    age = F.when(age_text.rlike(r"^-?[0-9]+\z"), age_text.try_cast("int"))
    valid = F.coalesce((F.size(f) == 3) & pid.isNotNull() & age.isNotNull(), F.lit(False))
    return lines.select("path", "line_no", "line", pid.alias("id"),
                        trim_blank(field(f, 1)).alias("name"), age.alias("age"),
                        valid.alias("valid"))


def people(lines: DataFrame) -> DataFrame:
    """One typed row per valid stored line (repeated ids stay separate rows)."""
    parsed = parse_person_lines(lines).dropDuplicates(["path", "line_no"])
    return parsed.where("valid").select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in PERSON_SCHEMA.fields])


def person_rejects(lines: DataFrame) -> DataFrame:
    return distinct_lines(parse_person_lines(lines).where(~F.col("valid")))


def preview(df: DataFrame, view: str = "person", rows: int = PREVIEW_ROWS) -> DataFrame:
    """Register ``df`` as a SQL view and select its first rows by id, name, age."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(
        f"SELECT id, name, age FROM {view} ORDER BY id, name, age LIMIT {int(rows)}")


# ---------------------------------------------------------------- jobs

def _lines(spark, data_dir):
    from loglens.sources.tables import read_lines
    return read_lines(spark, data_dir, "person_lines")


def _out(spark, out_dir, name):
    from loglens.session import run_dir
    return out_dir or run_dir(spark, name)


def run_person_to_json(spark, data_dir, out_dir=None):
    """Write valid rows as JSON lines (nulls written out) and the quarantine as Parquet.

    Returns the rows read back from the JSON output with the declared schema.
    """
    from loglens.operators.quarantine import stage
    from loglens.sinks.files import write_json_lines

    out = _out(spark, out_dir, "person_to_json")
    accepted, rejected = stage(parse_person_lines(_lines(spark, data_dir)), "valid")
    distinct_lines(rejected).write.parquet(f"{out}/quarantine")
    typed = accepted.dropDuplicates(["path", "line_no"]).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in PERSON_SCHEMA.fields])
    write_json_lines(typed, f"{out}/json")
    return spark.read.schema(PERSON_SCHEMA).json(f"{out}/json")


def run_person_rejects(spark, data_dir):
    return person_rejects(_lines(spark, data_dir))


def run_person_preview(spark, data_dir):
    return preview(people(_lines(spark, data_dir)))


# ---------------------------------------------------------------- SQL cross-check
# DuckDB statements over the raw table, written independently of the code
# above; tests compare the two.

PERSON_SQL_CTE = r"""
person_parts AS (
  SELECT DISTINCT path, line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM person_lines
), person_checked AS (
  SELECT path, line_no, line, f,
         len(f) = 3 AND regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
         AND regexp_full_match(trim(f[3], ' '), '-?[0-9]+') AND TRY_CAST(trim(f[3], ' ') AS INTEGER) IS NOT NULL AS ok
  FROM person_parts
), people AS (
  SELECT CAST(f[1] AS BIGINT) AS id, regexp_replace(f[2], '^[ \t]+|[ \t]+$', '', 'g') AS name,
         CAST(trim(f[3], ' ') AS INTEGER) AS age
  FROM person_checked WHERE ok
)"""

PERSON_TO_JSON_SQL = f"WITH {PERSON_SQL_CTE} SELECT id, name, age FROM people"

PERSON_REJECTS_SQL = f"WITH {PERSON_SQL_CTE} SELECT path, line_no, line FROM person_checked WHERE NOT coalesce(ok, false)"

PERSON_PREVIEW_SQL = f"WITH {PERSON_SQL_CTE} SELECT id, name, age FROM people ORDER BY id, name, age LIMIT 20"
