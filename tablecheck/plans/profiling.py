"""Profiles and relationship checks on the staff export.

Column profiles (counts, approximate distinct values, length quantiles),
candidate set rules from value frequencies, likely misspellings of allowed
states, repeated staff ids, clusters of rows describing the same person,
department references and a per-department quality score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecheck.functions.text import is_text_type
from tablecheck.operators.alerts import any_failure
from tablecheck.operators.graph import connected_components
from tablecheck.operators.joins import join_lookup
from tablecheck.operators.merge import micros
from tablecheck.operators.summary import text_columns
from tablecheck.plans.employee_suite import (
    ALLOWED_STATES,
    EMPLOYEES,
    NUMBERED_EMPLOYEES_SQL,
    numbered_employees,
    suite_conditions_sql,
    suite_rules,
)
from tablecheck.sources.tables import load_table

DEPARTMENTS = "departments"
# Size of the distinct-count sketch: 2^16 buckets, relative standard error about 0.4%.
HLL_LG_K = 16
# Columns whose sketch estimate is below this are counted exactly (cheap: few groups).
EXACT_DISTINCT_BELOW = 1000
# Rank accuracy of the length quantiles: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000
# A frequent value holds at least this share of a column's non-null rows ...
FREQUENT_SHARE = 0.01
# ... and a column gets a suggested set when its frequent values cover this share.
SUGGEST_COVERAGE = 0.9
# A wrong state within this edit distance of an allowed one is a likely misspelling.
TYPO_MAX_DISTANCE = 2


def _employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, EMPLOYEES)


def sketch_input(column: str, dtype: T.DataType) -> Column:
    """A value the HLL sketch accepts (integer, string or binary) that is equal exactly
    when the column values are equal: dates as day numbers, timestamps as
    microseconds, other scalars as their text (negative zero folded into zero)."""
    c = F.col(f"`{column}`")
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.StringType, T.BinaryType)):
        return c
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("bigint")
    if isinstance(dtype, T.TimestampNTZType):
        return micros(c)
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(c == F.lit(0.0), F.lit(0.0)).otherwise(c).cast("string")
    return F.to_json(F.struct(c)) if not is_text_type(dtype) else c


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: exact row and null counts and the number of distinct non-null values,
    estimated with a HyperLogLog sketch and counted exactly where the estimate is small.

    One aggregate gives counts and sketches (mergeable, fixed size per column); a
    second, over the low-cardinality columns only, counts their distinct values
    exactly (the sketch also ignores empty strings). Only one small row per column
    reaches the driver.
    """
    cols = df.columns
    first = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
        *[F.hll_sketch_estimate(F.hll_sketch_agg(sketch_input(f.name, f.dataType), HLL_LG_K)).alias(f"d{i}")
          for i, f in enumerate(df.schema.fields)],
    ).first()
    low = [i for i, _ in enumerate(cols) if first[f"d{i}"] < EXACT_DISTINCT_BELOW]
    exact = {}
    if low:
        row = df.agg(*[F.count_distinct(F.col(f"`{cols[i]}`")).alias(f"x{i}") for i in low]).first()
        exact = {i: row[f"x{i}"] for i in low}
    rows = [(c, first["_rows"], first[f"n{i}"], exact.get(i, first[f"d{i}"])) for i, c in enumerate(cols)]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, row_count bigint, null_count bigint, approx_distinct bigint")


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staff column: exact row and null counts and an approximate distinct count."""
    return column_profile(_employees(spark, data_dir))


def length_quantiles(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per text column: non-null count and maximum length (exact), median and 99th
    percentile length (approximate, rank error below 1%)."""
    aggs, rows = [], []
    for i, c in enumerate(columns):
        length = F.length(F.col(f"`{c}`"))
        aggs += [F.count(length).alias(f"n{i}"), F.max(length).alias(f"m{i}"),
                 F.percentile_approx(length, [0.5, 0.99], QUANTILE_ACCURACY).alias(f"q{i}")]
        rows.append(F.struct(F.lit(c).alias("column_name"),
                             F.col(f"n{i}").cast("bigint").alias("non_null_count"),
                             F.col(f"m{i}").cast("int").alias("max_length"),
                             F.col(f"q{i}")[0].cast("int").alias("p50"),
                             F.col(f"q{i}")[1].cast("int").alias("p99")))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staff text column: value count, maximum length, approximate median and 99th percentile length."""
    df = _employees(spark, data_dir)
    return length_quantiles(df, text_columns(df.schema))


def value_frequencies(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, value_count) over the non-null values of ``columns``;
    counts are combined per task before the shuffle."""
    cells = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in columns])))
    return (cells.where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("value_count")))


def suggest_sets(df: DataFrame, columns: list[str]) -> DataFrame:
    """Frequent values of the columns whose frequent values cover most non-null rows."""
    freq = value_frequencies(df, columns)
    totals = (df.agg(*[F.count(F.col(f"`{c}`")).alias(f"t{i}") for i, c in enumerate(columns)])
              .select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"t{i}").alias("non_null"))
                                         for i, c in enumerate(columns)]))))
    frequent = (freq.join(F.broadcast(totals), "column_name")
                .withColumn("share", F.col("value_count") / F.col("non_null"))
                .where(F.col("share") >= FREQUENT_SHARE))
    # At most 1 / FREQUENT_SHARE values per column are frequent: the coverage table is tiny.
    coverage = frequent.groupBy("column_name").agg(F.sum("share").alias("_covered"))
    chosen = coverage.where(F.col("_covered") >= SUGGEST_COVERAGE).select("column_name")
    return (frequent.join(F.broadcast(chosen), "column_name")
            .select("column_name", "value", F.col("value_count").cast("bigint"), "share"))


def suggest_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate allowed-value lists: frequent values of staff text columns that they mostly cover."""
    df = _employees(spark, data_dir)
    return suggest_sets(df, text_columns(df.schema))


def state_typo_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct wrong non-null STATE with its rows and the nearest allowed state
    (edit distance after stripping spaces and lower-casing), when within distance 2."""
    df = _employees(spark, data_dir)
    state = F.col("STATE")
    wrong = (df.where(state.isNotNull() & ~state.isin(list(ALLOWED_STATES)))
             .groupBy(state.alias("value")).agg(F.count(F.lit(1)).alias("row_count")))
    probe = F.lower(F.trim(F.col("value")))
    distances = [F.levenshtein(probe, F.lit(s.lower())) for s in ALLOWED_STATES]
    best = F.least(*distances)
    suggestion = F.lit(None).cast("string")
    for s, d in reversed(list(zip(ALLOWED_STATES, distances))):
        suggestion = F.when(d == best, F.lit(s)).otherwise(suggestion)
    return wrong.select("value", F.col("row_count").cast("bigint"),
                        F.when(best <= TYPO_MAX_DISTANCE, suggestion).alias("suggestion"),
                        best.cast("int").alias("distance"))


def duplicate_ids(df: DataFrame, key: str) -> DataFrame:
    """Keys found in two or more rows, with their distinct full-row versions (nulls equal)."""
    versions = (df.where(F.col(key).isNotNull())
                .groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")))
    return (versions.groupBy(key)
            .agg(F.sum("_n").cast("bigint").alias("row_count"),
                 F.count(F.lit(1)).cast("bigint").alias("distinct_versions"))
            .where(F.col("row_count") >= 2)
            .withColumn("conflicting", F.col("distinct_versions") > 1))


def duplicate_emp_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff ids found in two or more rows, with their distinct versions and whether they conflict."""
    return duplicate_ids(_employees(spark, data_dir), "EMP_ID")


def person_links(numbered: DataFrame) -> DataFrame:
    """(row_number, key) links: the staff id, and the mail address stripped of spaces and
    lower-cased (null and empty addresses link nothing)."""
    email = F.lower(F.trim(F.col("EMAIL")))
    return numbered.select("row_number", F.inline(F.array(
        F.struct(F.when(F.col("EMP_ID").isNotNull(), F.concat(F.lit("id:"), F.col("EMP_ID").cast("string")))
                 .alias("key")),
        F.struct(F.when(email != "", F.concat(F.lit("mail:"), email)).alias("key")),
    ))).where(F.col("key").isNotNull())


def duplicate_person_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows linked transitively through a shared staff id or mail address, in clusters
    of two or more: cluster_id is the smallest row number of the cluster."""
    components = connected_components(person_links(numbered_employees(spark, data_dir)), "row_number", "key")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (components.join(sizes, "component")
            .where(F.col("cluster_size") >= 2)
            .select("row_number", F.col("component").alias("cluster_id"),
                    F.col("cluster_size").cast("bigint")))


def orphan_department_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff rows whose non-null DEPT_ID matches no department."""
    numbered = numbered_employees(spark, data_dir)
    departments = load_table(spark, data_dir, DEPARTMENTS).select("DEPT_ID").distinct()
    return (join_lookup(numbered.where(F.col("DEPT_ID").isNotNull()), departments, "DEPT_ID", "left_anti")
            .select("row_number", "EMP_ID", "DEPT_ID"))


def department_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per DEPT_ID of the staff export (null as one group): rows, failing rows and alerts
    of the suite, with the department's name. Counts need no row numbers, so the
    rules are evaluated per row and summed per department in one aggregate."""
    df = _employees(spark, data_dir)
    rules = suite_rules(df.schema)
    alert_count = sum((r.failing().cast("int") for r in rules), F.lit(0))
    per_dept = df.groupBy("DEPT_ID").agg(
        F.count(F.lit(1)).cast("bigint").alias("employee_rows"),
        F.count_if(any_failure(rules)).cast("bigint").alias("failing_rows"),
        F.sum(alert_count).cast("bigint").alias("alert_count"))
    names = load_table(spark, data_dir, DEPARTMENTS).select("DEPT_ID", "DEPT_NAME")
    return (join_lookup(per_dept, names, "DEPT_ID", "left")
            .select("DEPT_ID", "DEPT_NAME", "employee_rows", "failing_rows", "alert_count"))


# ------------------------------------------------------------ equivalent SQL

STATE_TYPO_CANDIDATES_SQL = f"""
WITH w AS (SELECT STATE AS value, count(*) AS row_count FROM employees
           WHERE STATE IS NOT NULL AND STATE NOT IN ({", ".join(f"'{s}'" for s in ALLOWED_STATES)})
           GROUP BY STATE),
d AS (SELECT value, row_count, {", ".join(
    f"levenshtein(lower(trim(value, ' ')), '{s.lower()}') AS d{i}" for i, s in enumerate(ALLOWED_STATES))} FROM w),
b AS (SELECT *, least(d0, d1, d2) AS distance FROM d)
SELECT value, CAST(row_count AS BIGINT) AS row_count,
       CASE WHEN distance > {TYPO_MAX_DISTANCE} THEN NULL
            WHEN d0 = distance THEN '{ALLOWED_STATES[0]}' WHEN d1 = distance THEN '{ALLOWED_STATES[1]}'
            ELSE '{ALLOWED_STATES[2]}' END AS suggestion,
       CAST(distance AS INTEGER) AS distance
FROM b"""

DUPLICATE_EMP_IDS_SQL = """
WITH r AS (SELECT EMP_ID, count(*) AS row_count FROM employees WHERE EMP_ID IS NOT NULL GROUP BY EMP_ID),
d AS (SELECT EMP_ID, count(*) AS distinct_versions FROM (SELECT DISTINCT * FROM employees WHERE EMP_ID IS NOT NULL)
      GROUP BY EMP_ID)
SELECT r.EMP_ID, CAST(row_count AS BIGINT) AS row_count, CAST(distinct_versions AS BIGINT) AS distinct_versions,
       distinct_versions > 1 AS conflicting
FROM r JOIN d USING (EMP_ID) WHERE row_count >= 2"""

ORPHAN_DEPARTMENT_REFS_SQL = f"""
WITH n AS ({NUMBERED_EMPLOYEES_SQL})
SELECT row_number, EMP_ID, DEPT_ID FROM n
WHERE DEPT_ID IS NOT NULL AND DEPT_ID NOT IN (SELECT DEPT_ID FROM departments)"""

DEPARTMENT_SCORECARD_SQL = """
WITH a AS (SELECT DEPT_ID, {alerts} AS n FROM employees)
SELECT a.DEPT_ID, d.DEPT_NAME, CAST(count(*) AS BIGINT) AS employee_rows,
       CAST(count(*) FILTER (WHERE n > 0) AS BIGINT) AS failing_rows, CAST(sum(n) AS BIGINT) AS alert_count
FROM a LEFT JOIN departments d ON d.DEPT_ID = a.DEPT_ID
GROUP BY a.DEPT_ID, d.DEPT_NAME""".format(
    alerts=" + ".join(f"CAST(coalesce({cond}, false) AS INTEGER)" for _, _, cond in suite_conditions_sql()))

SUGGEST_ALLOWED_VALUES_SQL = "\nUNION ALL\n".join(f"""
SELECT * FROM (
  WITH f AS (SELECT '{c}' AS column_name, {c} AS value, count(*) AS value_count,
                    count(*) / (SELECT count({c}) FROM employees) AS share
             FROM employees WHERE {c} IS NOT NULL GROUP BY {c})
  SELECT column_name, value, CAST(value_count AS BIGINT) AS value_count, share FROM f
  WHERE share >= {FREQUENT_SHARE}
    AND (SELECT sum(share) FROM f WHERE share >= {FREQUENT_SHARE}) >= {SUGGEST_COVERAGE})"""
    for c in ("FIRST_NAME", "LAST_NAME", "ADDRESS", "CITY", "STATE", "COUNTRY", "EMAIL"))

_NUMBERED_LINKS_SQL = f"""
n AS ({NUMBERED_EMPLOYEES_SQL}),
links AS (SELECT row_number, 'id:' || CAST(EMP_ID AS VARCHAR) AS k FROM n WHERE EMP_ID IS NOT NULL
          UNION ALL
          SELECT row_number, 'mail:' || lower(trim(EMAIL, ' ')) FROM n WHERE trim(EMAIL, ' ') <> '')"""

DUPLICATE_PERSON_CLUSTERS_SQL = f"""
WITH RECURSIVE {_NUMBERED_LINKS_SQL},
pairs AS (SELECT DISTINCT a.row_number AS x, b.row_number AS y FROM links a JOIN links b USING (k)),
reach(x, y) AS (SELECT x, y FROM pairs UNION SELECT r.x, p.y FROM reach r JOIN pairs p ON p.x = r.y),
comp AS (SELECT x AS row_number, min(y) AS cluster_id FROM reach GROUP BY x),
sized AS (SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp)
SELECT row_number, cluster_id, CAST(cluster_size AS BIGINT) AS cluster_size FROM sized WHERE cluster_size >= 2"""
