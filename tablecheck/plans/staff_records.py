"""Jobs that tell staff records apart: their history over the weekly exports, one best record per person, and the
columns that identify a record."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecheck.functions.text import is_text_type
from tablecheck.operators.graph import connected_components
from tablecheck.operators.merge import micros
from tablecheck.plans.employee_suite import EMPLOYEES, NUMBERED_EMPLOYEES_SQL, SUITE_ALERTS_SQL, numbered_employees, suite_rules
from tablecheck.plans.profiling import DUPLICATE_PERSON_CLUSTERS_SQL, person_links
from tablecheck.plans.weekly_exports import EXPORTS
from tablecheck.session import file_fingerprint, path_exists, scratch_path, stable_path, table_path
from tablecheck.sources.tables import load_table

RECORD = ("FIRST_NAME", "LAST_NAME", "ADDRESS", "CITY", "STATE", "COUNTRY")
# Versions of staff records; ``through`` is the last export that was known when a row was written.
HISTORY_SCHEMA = f"EMP_ID bigint, {', '.join(f'{c} string' for c in RECORD)}, valid_from date, valid_to date, through date"
KEY_COLUMNS = ("EMP_ID", *RECORD)
# Columns identify a record when they have so many distinct combinations per 100 distinct rows.
LEAST_UNIQUE_PERCENT = 99
# Sets of columns whose combinations are estimated in one pass.
SKETCHES = 64


# ------------------------------------------------------------------ history

def listed_records(exports: DataFrame) -> DataFrame:
    """One row per export and staff id: its ``record``, or null when its rows there contradict each other."""
    record = F.struct(*RECORD)
    found = (exports.where("EMP_ID is not null").groupBy("EXPORT_DATE", "EMP_ID")
             .agg(F.min(record).alias("low"), F.max(record).alias("high")))
    return found.select("EXPORT_DATE", "EMP_ID", F.when(F.col("low") == F.col("high"), F.col("low")).alias("record"))


def versions(listed: DataFrame) -> DataFrame:
    """Versions of records from ``listed``: EMP_ID, record, number (consecutive over exports), valid_from (the
    export's date) and next_date (that of the export after it, null for the last).

    A version ends with the next export that has another record for the id or lacks it; contradictory
    rows end nothing. An id has one row per export here, so its window is short.
    """
    by_id = Window.partitionBy("EMP_ID").orderBy("number")
    absent = F.coalesce(F.col("number") - F.lag("number").over(by_id) > 1, F.lit(False))
    stays = listed.withColumn("_absent", absent.cast("int")).withColumn("stay", F.sum("_absent").over(by_id))
    one_stay = Window.partitionBy("EMP_ID", "stay")
    clear = stays.withColumn("left", F.max_by("next_date", "number").over(one_stay)).where("record is not null")
    in_order = one_stay.orderBy("number")
    begins = clear.withColumn("_before", F.lag("record").over(in_order)).where("_before is null or record != _before")
    return begins.select("EMP_ID", "record.*", "valid_from", F.coalesce(F.lead("valid_from").over(in_order), "left").alias("valid_to"))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Closed versions, and those still open after the last export taken in."""
    rows = spark.read.schema(HISTORY_SCHEMA).parquet(path)
    last = rows.agg(F.max("through")).first()[0]
    return rows.where(F.col("valid_to").isNotNull() | (F.col("through") == F.lit(last))).drop("through")


def take_in_exports(exports: DataFrame, path: str) -> None:
    """Continue the history at ``path`` with the exports dated after the last one it knows.

    Only the versions still open are carried on, so neither earlier exports nor closed versions are read
    again. Each call adds one partition, named after its last export.
    """
    spark = exports.sparkSession
    known = path_exists(spark, path)
    history = spark.read.schema(HISTORY_SCHEMA).parquet(path) if known else spark.createDataFrame([], HISTORY_SCHEMA)
    last = history.agg(F.max("through")).first()[0]
    new = exports.where(F.col("EXPORT_DATE") > F.lit(last)) if last else exports
    dates = sorted(r.EXPORT_DATE for r in new.select("EXPORT_DATE").distinct().collect())  # one per export
    if known and not dates:
        return
    calendar = spark.createDataFrame(list(zip(dates, range(1, len(dates) + 1), [*dates, None][1:], strict=True)),
                                     "EXPORT_DATE date, number int, next_date date")
    listed = (listed_records(new).join(F.broadcast(calendar), "EXPORT_DATE")
              .select("EMP_ID", "record", "number", F.col("EXPORT_DATE").alias("valid_from"), "next_date"))
    still_open = history.where(F.col("valid_to").isNull() & (F.col("through") == F.lit(last))).select(
        "EMP_ID", F.struct(*RECORD).alias("record"), F.lit(0).alias("number"), "valid_from",
        F.lit(dates[0] if dates else None).cast("date").alias("next_date"))
    (versions(listed.unionByName(still_open)).withColumn("through", F.lit(dates[-1] if dates else None).cast("date"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("through").parquet(path))


def staff_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each version of a staff record with the dates of the export that opened it and of the one that closed it.

    The history is a table of its own, continued with new exports only. When all exports are one file,
    a replaced file starts a new history; a corrected export in a folder of files isn't noticed.
    """
    source = table_path(data_dir, EXPORTS)
    path = stable_path(spark, "staff_history_table", source, file_fingerprint(spark, source))
    take_in_exports(load_table(spark, data_dir, EXPORTS), path)
    return read_history(spark, path)


# ------------------------------------------------------------ one per person

def person_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per person, each column from the person's latest row whose cell there passes all checks.

    Rows describe one person when they are linked through a staff id or mail address. The records are
    written as a table, beside a list of the rows that belong to each person.
    """
    path = scratch_path(spark, "person_golden_records")
    numbered = numbered_employees(spark, data_dir)
    columns = [c for c in numbered.columns if c != "row_number"]
    linked = connected_components(person_links(numbered), "row_number", "key")
    (numbered.select("row_number").join(linked, "row_number", "left")
     .select("row_number", F.coalesce("component", "row_number").alias("person_id")).write.parquet(f"{path}/source_rows"))
    rules = suite_rules(numbered.schema)

    def best(column: str) -> Column:
        usable = F.col(column).isNotNull()
        if is_text_type(numbered.schema[column].dataType):
            usable &= F.trim(column) != ""
        for rule in rules:
            if rule.column_name == column:
                usable &= ~rule.failing()
        latest_first = F.struct((-micros(F.col("UPDATED_AT"))).alias("age"), "row_number", F.col(column).alias("value"))
        return F.min(F.when(usable, latest_first))["value"].alias(column)

    (numbered.join(spark.read.parquet(f"{path}/source_rows"), "row_number").groupBy("person_id")
     .agg(F.count(F.lit(1)).alias("source_rows"), *map(best, columns)).write.parquet(f"{path}/persons"))
    return spark.read.parquet(f"{path}/persons")


# --------------------------------------------------------------------- keys

def combination(columns: Iterable[str], seed: int) -> Column:
    """A hash of the values of some columns; null is unlike any value."""
    return F.xxhash64(F.lit(seed), *columns, *(F.col(c).isNull() for c in columns))


def distinct_counts(df: DataFrame, sets: Sequence[Sequence[str]]) -> list[int]:
    """How many combinations of values each set of columns has, told apart by 128 bits instead of the values."""
    counts = [df.select(combination(s, 1).alias("a"), combination(s, 2).alias("b")).distinct().agg(F.lit(at).alias("at"), F.count("a").alias("n"))
              for at, s in enumerate(sets)]
    return [r.n for r in functools.reduce(DataFrame.unionByName, counts).orderBy("at").collect()]  # one row per set


def estimated_counts(df: DataFrame, sets: Sequence[Sequence[str]]) -> list[float]:
    """About as many as ``distinct_counts``, from sketches, without moving any rows."""
    hashed, found = df.select(*(combination([c], 1).alias(c) for c in df.columns)), []
    for at in range(0, len(sets), SKETCHES):
        found += hashed.agg(*(F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*s))).alias(str(i))
                              for i, s in enumerate(sets[at:at + SKETCHES]))).first()
    return found


def smallest_keys(df: DataFrame, percent: int = LEAST_UNIQUE_PERCENT) -> DataFrame:
    """The smallest sets of columns that identify the distinct rows of ``df``: key_columns, distinct_count, uniqueness.

    More columns never have fewer combinations. So all sets are settled by exact counts of the smallest that
    are keys and the largest that are not; estimates only tell which sets these probably are.
    """
    every = [s for size in range(1, len(df.columns) + 1) for s in combinations(df.columns, size)]
    total = distinct_counts(df, every[-1:])[0]
    counted, keys = {every[-1]: total}, []
    guesses = dict(zip(every, estimated_counts(df, every), strict=True)) if total else {}
    while total:
        keys = [s for s, n in counted.items() if 100 * n >= percent * total]
        others = [s for s in counted if s not in keys]
        unsettled = [s for s in every if s not in counted and not any(set(k) < set(s) for k in keys) and not any(set(s) < set(o) for o in others)]
        if not unsettled:
            break
        likely = [s for s in unsettled if 100 * guesses[s] >= percent * total]
        unlikely = [s for s in unsettled if s not in likely]
        border = [s for s in likely if not any(set(o) < set(s) for o in likely)] + [s for s in unlikely if not any(set(s) < set(o) for o in unlikely)]
        counted |= zip(border, distinct_counts(df, border), strict=True)
    smallest = [s for s in every if s in keys and not any(set(k) < set(s) for k in keys)]
    return df.sparkSession.createDataFrame([(",".join(s), counted[s], counted[s] / total) for s in smallest],
                                           "key_columns string, distinct_count bigint, uniqueness double")


def key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest sets of staff columns that identify a record."""
    return smallest_keys(load_table(spark, data_dir, EMPLOYEES).select(*KEY_COLUMNS))


# ------------------------------------------------------------ equivalent SQL

KEY_CANDIDATES_SQL = f"""
WITH records AS (SELECT DISTINCT {", ".join(KEY_COLUMNS)} FROM employees),
counts AS ({" UNION ALL ".join(
    f"SELECT {list(s)} AS cols, (SELECT count(*) FROM (SELECT DISTINCT {', '.join(s)} FROM records)) AS n"
    for size in range(1, len(KEY_COLUMNS) + 1) for s in combinations(KEY_COLUMNS, size))}),
keys AS (SELECT cols, n, n / (SELECT count(*) FROM records) AS uniqueness FROM counts
         WHERE n > 0 AND 100 * n >= {LEAST_UNIQUE_PERCENT} * (SELECT count(*) FROM records))
SELECT array_to_string(cols, ','), n, uniqueness FROM keys a
WHERE NOT EXISTS (SELECT 1 FROM keys b WHERE len(b.cols) < len(a.cols) AND list_has_all(a.cols, b.cols))"""

# Export by export: does the id have another record there, or none at all?
STAFF_HISTORY_TABLE_SQL = f"""
WITH days AS (SELECT EXPORT_DATE AS day, row_number() OVER (ORDER BY EXPORT_DATE) AS n FROM employee_exports GROUP BY 1),
rows AS (SELECT DISTINCT n, EMP_ID, {{{", ".join(f"'{c}': {c}" for c in RECORD)}}} AS r
         FROM employee_exports JOIN days ON day = EXPORT_DATE WHERE EMP_ID IS NOT NULL),
listed AS (SELECT n, EMP_ID, count(*) = 1 AS clear, any_value(r) AS r FROM rows GROUP BY n, EMP_ID),
ended AS (SELECT a.n, a.EMP_ID, a.r,
            (SELECT min(d.n) FROM days d WHERE d.n > a.n AND NOT EXISTS (
               SELECT 1 FROM listed b WHERE b.EMP_ID = a.EMP_ID AND b.n = d.n AND (NOT b.clear OR b.r IS NOT DISTINCT FROM a.r))) AS stop
          FROM listed a WHERE clear)
SELECT EMP_ID, {", ".join(f"r.{c}" for c in RECORD)}, min(f.day) AS valid_from, t.day AS valid_to
FROM ended JOIN days f ON f.n = ended.n LEFT JOIN days t ON t.n = stop
GROUP BY EMP_ID, r, t.day"""

STAFF_COLUMNS = ("EMP_ID", *RECORD, "DEPT_ID", "SALARY", "HIRE_DATE", "EMAIL", "UPDATED_AT")
PERSON_GOLDEN_RECORDS_SQL = f"""
WITH found AS (SELECT row_number, list(column_name) AS failing FROM ({SUITE_ALERTS_SQL}) GROUP BY row_number),
persons AS (SELECT n.*, coalesce(cluster_id, row_number) AS person_id, coalesce(failing, []) AS failing
            FROM ({NUMBERED_EMPLOYEES_SQL}) n LEFT JOIN ({DUPLICATE_PERSON_CLUSTERS_SQL}) USING (row_number) LEFT JOIN found USING (row_number))
SELECT person_id, count(*) AS source_rows, {", ".join(
    f"(array_agg({c} ORDER BY UPDATED_AT DESC, row_number) FILTER (trim(CAST({c} AS VARCHAR), ' ') <> '' AND NOT list_contains(failing, '{c}')))[1] AS {c}"
    for c in STAFF_COLUMNS)}
FROM persons GROUP BY person_id"""
