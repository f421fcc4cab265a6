"""Value anomalies in the staff export that set rules cannot express.

* Salaries: missing, not positive, or far above their department's typical pay
  (a value entered in the wrong unit). The typical pay is an approximate median
  per department: a bounded sketch per group, so a department holding a large
  share of the rows costs no more memory than a small one. Departments too small
  for a median of their own are compared with that of all staff.
* Hire dates: missing, the 1900-01-01 placeholder, or later than the record's
  last update.
* Null tokens: text cells holding NA, N/A or null, which pass null checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.operators import rules as R
from tablecheck.operators.alerts import alerts
from tablecheck.operators.joins import join_lookup
from tablecheck.operators.summary import text_columns
from tablecheck.plans.employee_suite import NUMBERED_EMPLOYEES_SQL, numbered_employees

# A salary this many times its department's median is taken as a unit error.
SALARY_SCALE_FACTOR = 100
# Departments with fewer positive salaries than this are compared with the median of all staff.
SALARY_MIN_PEERS = 5
# Rank accuracy of the department medians.
MEDIAN_ACCURACY = 10000
# Placeholder some systems write for an unknown hire date.
PLACEHOLDER_HIRE_DATE = "1900-01-01"
# Texts that stand for a missing value, compared upper-cased after stripping spaces.
NULL_TOKEN_TEXTS = ("NA", "N/A", "NULL")
NULL_TOKEN_CHECK = "null_token_check"


def salary_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per staff row with a missing, non-positive or out-of-scale SALARY."""
    staff = numbered_employees(spark, data_dir)
    paid = staff.where(F.col("SALARY") > 0)
    median = F.percentile_approx("SALARY", 0.5, MEDIAN_ACCURACY)
    medians = (paid.groupBy("DEPT_ID").agg(median.alias("_own"), F.count(F.lit(1)).alias("_peers"))
               .crossJoin(F.broadcast(paid.agg(median.alias("_all"))))
               .select("DEPT_ID", F.when(F.col("_peers") >= SALARY_MIN_PEERS, F.col("_own")).otherwise(F.col("_all")).alias("_median")))
    reason = (F.when(F.col("SALARY").isNull(), F.lit("missing"))
              .when(F.col("SALARY") <= 0, F.lit("not_positive"))
              .when(F.col("SALARY") > F.col("_median") * SALARY_SCALE_FACTOR, F.lit("out_of_scale")))
    # One row per department id: joined with null-safe equality so the null department
    # is compared with its own median; broadcast only after counting it.
    lookup = medians.withColumnRenamed("DEPT_ID", "_dept")
    joined = join_lookup(staff, lookup, staff["DEPT_ID"].eqNullSafe(lookup["_dept"]), "left")
    return (joined.select("row_number", "EMP_ID", "DEPT_ID", "SALARY", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def hire_date_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per staff row whose HIRE_DATE is missing, the placeholder, or after its last update."""
    staff = numbered_employees(spark, data_dir)
    hire = F.col("HIRE_DATE")
    reason = (F.when(hire.isNull(), F.lit("missing"))
              .when(hire == F.lit(PLACEHOLDER_HIRE_DATE).cast("date"), F.lit("placeholder"))
              .when(hire > F.to_date("UPDATED_AT"), F.lit("after_update")))
    return (staff.select("row_number", "EMP_ID", "HIRE_DATE", "UPDATED_AT", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def null_token_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per staff text cell whose value is a textual stand-in for a missing value
    (NA, N/A or null in any case, with or without surrounding spaces): cells that pass
    null checks but carry no data."""
    staff = numbered_employees(spark, data_dir)
    rules = [R.Rule(NULL_TOKEN_CHECK, c, F.upper(F.trim(F.col(c))).isin(list(NULL_TOKEN_TEXTS)), F.col(c))
             for c in text_columns(staff.schema)]
    return alerts(staff, rules, with_values=True).select("row_number", "column_name", "value")


# ------------------------------------------------------------ equivalent SQL

HIRE_DATE_ANOMALIES_SQL = f"""
SELECT * FROM (
  SELECT row_number, EMP_ID, HIRE_DATE, UPDATED_AT,
         CASE WHEN HIRE_DATE IS NULL THEN 'missing'
              WHEN HIRE_DATE = DATE '{PLACEHOLDER_HIRE_DATE}' THEN 'placeholder'
              WHEN HIRE_DATE > CAST(UPDATED_AT AS DATE) THEN 'after_update' END AS reason
  FROM ({NUMBERED_EMPLOYEES_SQL})) WHERE reason IS NOT NULL"""

# Exact medians; the job's approximate medians agree unless a salary lies within the
# sketch's rank error of the threshold.
SALARY_ANOMALIES_SQL = f"""
WITH n AS ({NUMBERED_EMPLOYEES_SQL}),
m AS (SELECT DEPT_ID, CASE WHEN count(*) >= {SALARY_MIN_PEERS} THEN quantile_disc(SALARY, 0.5)
                           ELSE (SELECT quantile_disc(SALARY, 0.5) FROM n WHERE SALARY > 0) END AS med
      FROM n WHERE SALARY > 0 GROUP BY DEPT_ID)
SELECT * FROM (
  SELECT n.row_number, n.EMP_ID, n.DEPT_ID, n.SALARY,
         CASE WHEN n.SALARY IS NULL THEN 'missing'
              WHEN n.SALARY <= 0 THEN 'not_positive'
              WHEN n.SALARY > m.med * {SALARY_SCALE_FACTOR} THEN 'out_of_scale'
         END AS reason
  FROM n LEFT JOIN m ON n.DEPT_ID IS NOT DISTINCT FROM m.DEPT_ID) WHERE reason IS NOT NULL"""

_TOKENS_SQL = ", ".join(f"'{t}'" for t in NULL_TOKEN_TEXTS)
NULL_TOKEN_CELLS_SQL = f"WITH n AS ({NUMBERED_EMPLOYEES_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT row_number, '{c}' AS column_name, {c} AS value FROM n WHERE upper(trim({c}, ' ')) IN ({_TOKENS_SQL})"
    for c in ("FIRST_NAME", "LAST_NAME", "ADDRESS", "CITY", "STATE", "COUNTRY", "EMAIL"))
