"""Jobs that follow defects of the staff data: how long they stay open, which can be repaired at once, where they
gather, and values that contradict or look unlike the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.functions.text import is_text_type
from tablecheck.operators.alerts import failed_checks
from tablecheck.operators.joins import join_lookup
from tablecheck.operators.merge import MERGE_OPS
from tablecheck.operators.numbering import number_by_key, number_rows
from tablecheck.plans.change_feed import OP_CHECK, change_rules, deduped_changes
from tablecheck.plans.employee_suite import (
    ALLOWED_STATES,
    EMPLOYEES,
    NUMBERED_EMPLOYEES_SQL,
    REQUIRED_COUNTRY,
    suite_conditions_sql,
    suite_rules,
)
from tablecheck.session import scratch_path
from tablecheck.sources.tables import load_table

# A value this near to an allowed one (edits of one character, in any case) is a misspelling of it.
MOST_EDITS = 2
# Columns whose combinations may share a source of defects, and the smallest group judged.
PLACES = ("CITY", "STATE", "DEPT_ID")
LEAST_GROUP, SIGMAS = 30, 3.0
# A city has a dominant state when so many of its rows name one, and this share of them the same.
LEAST_CITY_ROWS, DOMINANT_SHARE = 10, 0.6
SHAPE_COLUMNS = ("FIRST_NAME", "LAST_NAME", "ADDRESS", "CITY", "STATE", "COUNTRY", "EMAIL")
# A shape is rare in a column when at most one value in so many has it.
RARE_ONE_IN = 100


def defect_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per defect of the change feed: an unbroken run of changes to one staff id that fail the same check on the
    same column, from the change that opened it to the next one, which closed it (null while it is open).

    Changes are numbered in the order of staff id and time by a distributed sort, and each is compared with the one
    before it. So a staff id with very many changes is spread over many tasks.
    """
    changes = deduped_changes(spark, data_dir).where(F.col("OP").isin(list(MERGE_OPS)))
    rules = [r for r in change_rules(changes.schema) if r.check_name != OP_CHECK]
    ordered = number_rows(changes.select("EMP_ID", "CHANGED_AT", "CHANGE_ID", F.array(*(r.failing() for r in rules)).alias("fails")),
                          ["EMP_ID", "CHANGED_AT", "CHANGE_ID"], tie_break=False, name="at")
    before = ordered.select((F.col("at") + 1).alias("at"), F.col("EMP_ID").alias("_id"), F.col("fails").alias("_fails"))
    both = ordered.join(before, "at", "full_outer")  # also the place after the last change
    same = F.coalesce(F.col("EMP_ID") == F.col("_id"), F.lit(False))
    edges = []
    for at, _ in enumerate(rules):
        now, earlier = (F.coalesce(F.get(c, F.lit(at)), F.lit(False)) for c in ("fails", "_fails"))
        for opens, edge in ((False, earlier & ~(same & now)), (True, now & ~(same & earlier))):
            known = F.lit(opens) | same
            edges.append(F.when(edge, F.struct(F.lit(at).alias("rule"), F.lit(opens).alias("opens"), F.when(known, F.col("CHANGE_ID")).alias("change"),
                                               F.when(known, F.col("CHANGED_AT")).alias("time"))))
    edges = both.select("at", F.col("EMP_ID"), F.inline(F.filter(F.array(*edges), lambda e: e.isNotNull())))
    # For each rule, openings and closings take turns, so every two in a row are one defect.
    edges = number_rows(edges, ["rule", "at", "opens"], tie_break=False, name="place")
    first, last = F.col("opens"), ~F.col("opens")
    defects = edges.groupBy(F.ceil(F.col("place") / 2)).agg(
        F.max(F.when(first, F.col("EMP_ID"))).alias("EMP_ID"), F.max("rule").alias("rule"),
        *(F.max(F.when(side, F.col(c))).alias(name) for side, c, name in (
            (first, "change", "opened_by"), (first, "time", "opened_at"), (last, "change", "closed_by"), (last, "time", "closed_at"))),
        (F.max("at") - F.min("at")).alias("change_count"))
    names = F.array(*(F.struct(F.lit(r.check_name).alias("check_name"), F.lit(r.column_name).alias("column_name")) for r in rules))
    return defects.withColumn("_rule", names[F.col("rule")]).select(
        "EMP_ID", "_rule.*", "opened_by", "opened_at", "closed_by", "closed_at", "change_count")


def nearest_allowed(value: Column, allowed: Sequence[str]) -> Column:
    """The allowed value that ``value`` misspells, or ``value`` itself."""
    near = [F.when(F.levenshtein(F.lower(value), F.lit(a.lower()), MOST_EDITS) >= 0, F.lit(a)) for a in allowed]
    return F.coalesce(*near, value)


def repair_staff(staff: DataFrame) -> DataFrame:
    """``staff`` with outer spaces removed from text and misspelt states and countries corrected, plus
    ``repairs``: column_name, old_value and new_value of each changed cell, in table order."""
    repaired = {f.name: F.trim(f.name) for f in staff.schema.fields if is_text_type(f.dataType)}
    for name, allowed in (("STATE", ALLOWED_STATES), ("COUNTRY", (REQUIRED_COUNTRY,))):
        repaired[name] = nearest_allowed(repaired[name], allowed)
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"), new.alias("new_value")) for c, new in repaired.items()))
    repairs = F.filter(cells, lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    return staff.select(*(repaired.get(c, F.col(c)).alias(c) for c in staff.columns), repairs.alias("repairs"))


def staff_repair_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staff table after obvious repairs: which columns were repaired, and which checks a row still fails. Written
    as a table, beside a log of all repaired cells with their old and new value."""
    path = scratch_path(spark, "staff_repair_recheck")
    fixed = repair_staff(number_by_key(load_table(spark, data_dir, EMPLOYEES), "EMP_ID"))
    checked = fixed.select("*", F.col("repairs.column_name").alias("repaired_columns"), failed_checks(suite_rules(fixed.schema)).alias("failed_checks"))
    checked.write.parquet(f"{path}/staff")
    staff = spark.read.parquet(f"{path}/staff")
    staff.select("row_number", "EMP_ID", F.inline("repairs")).write.parquet(f"{path}/repairs")
    return staff.drop("repairs")


def defect_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of rows with the same city, state or department (or two or all three) in which a check fails on a column
    more often than chance allows, given how often it fails in the whole table.

    Rows are counted once, for the finest groups; all wider groups are sums of those.
    """
    staff = load_table(spark, data_dir, EMPLOYEES)
    rules = suite_rules(staff.schema)
    counts = ["row_count", *(f"_{at}" for at in range(len(rules)))]
    finest = staff.groupBy(*PLACES).agg(F.count(F.lit(1)).alias("row_count"), *(F.count_if(r.failing()).alias(f"_{at}") for at, r in enumerate(rules)))
    total = finest.agg(*(F.sum(c).alias(c) for c in counts)).first()
    columns = [F.col(c) for c in PLACES]
    sets = [[c for at, c in enumerate(columns) if chosen >> at & 1] for chosen in range(1, 1 << len(columns))]
    groups = (finest.groupingSets(sets, *columns)
              .agg(*(F.sum(c).alias(c) for c in counts), F.array(*(F.grouping(c) == 0 for c in PLACES)).alias("_formed"))
              .where(F.col("row_count") >= LEAST_GROUP))
    n, found = F.col("row_count"), []
    for at, rule in enumerate(rules):
        rate = (total[f"_{at}"] or 0) / (total.row_count or 1)
        count, forms = F.col(f"_{at}"), F.col("_formed")[PLACES.index(rule.column_name)] if rule.column_name in PLACES else F.lit(False)
        unusual = count > n * rate + SIGMAS * F.sqrt(n * rate * (1 - rate))
        found.append(F.when(unusual & ~forms, F.struct(F.lit(rule.check_name).alias("check_name"), F.lit(rule.column_name).alias("column_name"),
                                                       count.alias("alert_count"), F.lit(rate).alias("overall_rate"))))
    names = F.concat_ws(",", *(F.when(F.col("_formed")[at], F.lit(c)) for at, c in enumerate(PLACES)))
    return (groups.select(names.alias("group_columns"), *PLACES, "row_count", F.inline(F.filter(F.array(*found), lambda x: x.isNotNull())))
            .select("group_columns", *PLACES, "check_name", "column_name", "row_count", "alert_count",
                    (F.col("alert_count") / F.col("row_count")).alias("alert_rate"), "overall_rate"))


def city_state_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff rows whose state differs from the one that most rows of their city name. Case and outer spaces don't count;
    cities without a clear majority give no rows."""
    numbered = number_by_key(load_table(spark, data_dir, EMPLOYEES), "EMP_ID")
    rows = (numbered.select("row_number", "CITY", "STATE", *(F.lower(F.trim(c)).alias(f"_{c}") for c in ("CITY", "STATE")))
            .where("_CITY <> '' and _STATE <> ''"))
    pairs = rows.groupBy("_CITY", "_STATE").count()
    cities = (pairs.groupBy("_CITY").agg(F.sum("count").alias("_rows"), F.max(F.struct("count", "_STATE")).alias("_most"))
              .select("_CITY", "_rows", F.col("_most._STATE").alias("dominant_state"), (F.col("_most.count") / F.col("_rows")).alias("dominant_share"))
              .where((F.col("_rows") >= LEAST_CITY_ROWS) & (F.col("dominant_share") >= DOMINANT_SHARE)))
    return (join_lookup(rows, cities, "_CITY").where("_STATE <> dominant_state")
            .select("row_number", "CITY", "STATE", "dominant_state", "dominant_share"))


def value_shape_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rare shapes of text values per column, with an example. A shape has one A for each run of letters and one 9 for
    each run of digits; all other characters stay."""
    staff = load_table(spark, data_dir, EMPLOYEES)
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in SHAPE_COLUMNS))
    shape = F.regexp_replace(F.regexp_replace("value", r"\p{Nd}+", "9"), r"\p{L}+", "A")
    shapes = (staff.select(F.inline(cells)).where("value is not null").groupBy("column_name", shape.alias("shape"))
              .agg(F.count(F.lit(1)).alias("row_count"), F.min("value").alias("example")))
    totals = shapes.groupBy("column_name").agg(F.sum("row_count").alias("_rows"))
    return (shapes.join(F.broadcast(totals), "column_name").where(F.col("row_count") * RARE_ONE_IN <= F.col("_rows"))  # one row per column
            .select("column_name", "shape", "row_count", (F.col("row_count") / F.col("_rows")).alias("share"), "example"))


# ------------------------------------------------------------ equivalent SQL

_STATES_SQL = ", ".join(f"'{s}'" for s in ALLOWED_STATES)
_LIFETIME_CHECKS = [("country_check", "COUNTRY", f"(COUNTRY IS NULL OR COUNTRY <> '{REQUIRED_COUNTRY}')"),
                    ("state_check", "STATE", f"(STATE IS NULL OR STATE NOT IN ({_STATES_SQL}))"),
                    *(("not_null_or_blank_check", c, f"({c} IS NULL OR trim({c}, ' ') = '')") for c in ("FIRST_NAME", "LAST_NAME"))]
DEFECT_LIFETIMES_SQL = """
WITH changes AS (SELECT DISTINCT ON (CHANGE_ID) * FROM employee_changes WHERE OP IN ('insert', 'update', 'delete')),
ordered AS (SELECT *, row_number() OVER w AS n, lead(CHANGE_ID) OVER w AS next_id, lead(CHANGED_AT) OVER w AS next_at
            FROM changes WINDOW w AS (PARTITION BY EMP_ID ORDER BY CHANGED_AT, CHANGE_ID)),
""" + ",\n".join(f"f{i} AS (SELECT *, n - row_number() OVER (PARTITION BY EMP_ID ORDER BY n) AS island FROM ordered WHERE OP <> 'delete' AND {cond})"
                 for i, (_, _, cond) in enumerate(_LIFETIME_CHECKS)) + "\n" + "\nUNION ALL\n".join(
    f"SELECT EMP_ID, '{check}' AS check_name, '{c}' AS column_name, arg_min(CHANGE_ID, n), min(CHANGED_AT), "
    f"max_by(struct_pack(x := next_id), n).x, max_by(struct_pack(x := next_at), n).x, count(*) FROM f{i} GROUP BY EMP_ID, island"
    for i, (check, c, _) in enumerate(_LIFETIME_CHECKS))

DEFECT_HOTSPOTS_SQL = """WITH grouped AS (SELECT CITY, STATE, DEPT_ID, grouping(CITY) AS gc, grouping(STATE) AS gs, grouping(DEPT_ID) AS gd, count(*) AS n,
""" + ", ".join(f"count(*) FILTER ({cond}) AS a{i}" for i, (_, _, cond) in enumerate(suite_conditions_sql())) + """
FROM employees GROUP BY CUBE (CITY, STATE, DEPT_ID)),
everything AS (SELECT * FROM grouped WHERE gc + gs + gd = 3)
""" + "\nUNION ALL\n".join(f"""
SELECT concat_ws(',', CASE WHEN g.gc = 0 THEN 'CITY' END, CASE WHEN g.gs = 0 THEN 'STATE' END, CASE WHEN g.gd = 0 THEN 'DEPT_ID' END),
       g.CITY, g.STATE, g.DEPT_ID, '{check}', '{c}', g.n, g.a{i}, g.a{i} / g.n, e.a{i} / e.n
FROM grouped g, everything e WHERE g.gc + g.gs + g.gd < 3 AND g.n >= {LEAST_GROUP}
 AND g.a{i} > g.n * (e.a{i} / e.n) + {SIGMAS} * sqrt(g.n * (e.a{i} / e.n) * (1 - e.a{i} / e.n))""" + (f" AND g.g{c[0].lower()} = 1" if c in PLACES else "")
                                for i, (check, c, _) in enumerate(suite_conditions_sql()))

CITY_STATE_CONFLICTS_SQL = f"""
WITH numbered AS ({NUMBERED_EMPLOYEES_SQL}),
rows AS (SELECT row_number, CITY, STATE, lower(trim(CITY, ' ')) AS c, lower(trim(STATE, ' ')) AS s FROM numbered
         WHERE trim(CITY, ' ') <> '' AND trim(STATE, ' ') <> ''),
shares AS (SELECT c, s AS best, count(*) / sum(count(*)) OVER (PARTITION BY c) AS share, sum(count(*)) OVER (PARTITION BY c) AS n FROM rows GROUP BY c, s)
SELECT row_number, CITY, STATE, best, share FROM rows JOIN shares USING (c) WHERE n >= {LEAST_CITY_ROWS} AND share >= {DOMINANT_SHARE} AND s <> best"""

VALUE_SHAPE_OUTLIERS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, shape, n, n / total, example
FROM (SELECT shape, count(*) AS n, min(value) AS example, sum(count(*)) OVER () AS total
      FROM (SELECT {c} AS value, regexp_replace(regexp_replace({c}, '\\p{{Nd}}+', '9', 'g'), '\\p{{L}}+', 'A', 'g') AS shape FROM employees WHERE {c} IS NOT NULL)
      GROUP BY shape) WHERE n * {RARE_ONE_IN} <= total""" for c in SHAPE_COLUMNS)
