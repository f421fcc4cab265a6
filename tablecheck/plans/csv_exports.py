"""Jobs over the raw lines of the staff CSV export files.

The lines table holds every export file as (file_name, line_no, line). Records
are the well-formed data lines bound to columns by their file's header; they
feed the typed reads, the malformed-line quarantine, header drift, the suite
per file and completeness over time.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.functions.text import INTEGER_TEXT_PATTERN, integer_or_null, is_invalid_integer_text
from tablecheck.operators.alerts import alerts
from tablecheck.operators.numbering import number_rows
from tablecheck.plans.employee_suite import BLANK, CHECK_NAMES, suite_conditions_sql, suite_rules
from tablecheck.session import scratch_path, stable_path
from tablecheck.sources.csv_lines import (
    EXPECTED_HEADER,
    NULL_TOKENS,
    FIELD_PATTERN,
    UNCLOSED_PATTERN,
    export_date,
    parse_lines,
    rejoin_spaced_fields,
    typed_records,
)
from tablecheck.sources.tables import load_table
from tablecheck.streaming.sinks import write_small_text

CSV_LINES = "employee_csv_lines"
STRICT_INTEGER = r"^[+-]?[0-9]+\z"
RECORD_COLUMNS = ["file_name", "line_no", *EXPECTED_HEADER]


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, CSV_LINES)


def scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed records bound by header name, EMP_ID cast to BIGINT by name."""
    return typed_records(parse_lines(csv_lines(spark, data_dir)).records).select(*RECORD_COLUMNS)


def scan_typed_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``scan_typed``, with the null tokens (NA, null, N/A; exact case) read as missing."""
    parsed = parse_lines(csv_lines(spark, data_dir), null_tokens=NULL_TOKENS)
    return typed_records(parsed.records).select(*RECORD_COLUMNS)


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines that do not parse against their header, with the reason. The
    quarantine is written where it can be inspected and read back from there."""
    malformed = parse_lines(csv_lines(spark, data_dir)).malformed
    path = scratch_path(spark, "csv_malformed_lines")
    malformed.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def csv_malformed_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of malformed lines whose only fault is unquoted commas inside text. They are written as a typed
    table; the other malformed lines stay in quarantine beside it. Each run writes both anew."""
    path = scratch_path(spark, "csv_malformed_recovery")
    rejoined = rejoin_spaced_fields(parse_lines(csv_lines(spark, data_dir)))
    rejoined.write.parquet(f"{path}/rejoined")
    lines = spark.read.parquet(f"{path}/rejoined")
    lines.where("record is null").drop("record").write.parquet(f"{path}/quarantine")
    typed_records(lines.where("record is not null").select("file_name", "line_no", "record.*")).write.parquet(f"{path}/recovered")
    return spark.read.parquet(f"{path}/recovered")


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's header against the expected seven names: missing, extra, reordered, case."""
    headers = parse_lines(csv_lines(spark, data_dir)).headers
    expected = F.array(*[F.lit(c) for c in EXPECTED_HEADER])
    upper = F.transform("names", lambda n: F.upper(n))
    # Expected names present (matched ignoring case), in the order the header has them.
    present_in_header_order = F.filter(upper, lambda n: F.array_contains(expected, n))
    present_in_expected_order = F.filter(expected, lambda e: F.array_contains(upper, e))
    return headers.select(
        "file_name",
        "header",
        F.filter(expected, lambda e: ~F.array_contains(upper, e)).alias("missing_columns"),
        F.filter("names", lambda n: ~F.array_contains(expected, F.upper(n))).alias("extra_columns"),
        (F.array_distinct(present_in_header_order) != present_in_expected_order).alias("reordered"),
        F.exists("names", lambda n: F.array_contains(expected, F.upper(n)) & ~F.array_contains(expected, n))
        .alias("case_differs"),
    )


def type_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose EMP_ID text is present but not a valid integer."""
    records = parse_lines(csv_lines(spark, data_dir)).records
    return records.where(is_invalid_integer_text(F.col("EMP_ID"))).select(
        "file_name", "line_no", F.col("EMP_ID").alias("value"))


def row_number_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed records numbered 1..n in file order (file name, then line)."""
    records = parse_lines(csv_lines(spark, data_dir)).records.select("file_name", "line_no")
    return number_rows(records, ["file_name", "line_no"], tie_break=False).select(
        "file_name", "line_no", "row_number")


def _csv_suite(spark: SparkSession, job: str, data_dir: str, prepare: Callable[[DataFrame], DataFrame],
               order_by: list[str], trim: bool) -> DataFrame:
    """Parse the lines once into a table of records and malformed lines, number the records that
    ``prepare`` makes of it and check them. The latest run's malformed lines and a small record of
    it (records read, lines set aside) are kept under the job's folder."""
    base = stable_path(spark, job, data_dir)
    parsed = parse_lines(csv_lines(spark, data_dir)).stored(scratch_path(spark, job))
    parsed.malformed.write.mode("overwrite").parquet(f"{base}/malformed")
    records = prepare(parsed.records)
    numbered = number_rows(records, order_by, tie_break=False)
    record = {"records_read": numbered.count(), "malformed_lines": parsed.malformed.count()}
    write_small_text(spark, f"{base}/run.json", json.dumps(record))
    rules = suite_rules(records.schema, trim=trim)
    return alerts(numbered, rules, id_cols=("file_name", "line_no", "row_number")).select(
        "file_name", "line_no", "row_number", "check_name", "column_name")


def csv_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four checks on every well-formed CSV record, text as read; rows numbered by
    EMP_ID as an integer (invalid text first), then file and line."""
    # Only an optional sign and digits make a number here, without the spaces that typed reads allow.
    digits = F.when(F.col("EMP_ID").rlike(STRICT_INTEGER), integer_or_null(F.col("EMP_ID")))
    return _csv_suite(spark, "csv_quality_suite", data_dir, lambda records: records.withColumn("_emp_key", digits),
                      ["_emp_key", "file_name", "line_no"], trim=True)


def typed_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed read (EMP_ID BIGINT by name), file-order numbering and the four checks with
    untrimmed blanks (values of spaces pass)."""
    return _csv_suite(spark, "typed_quality_suite", data_dir, typed_records, ["file_name", "line_no"], trim=False)


def suite_per_export_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of the CSV suite per file and check, with the file's record count; every
    file and all four checks appear."""
    lines = csv_lines(spark, data_dir)
    records = parse_lines(lines).records
    rules = suite_rules(records.schema)
    per_check = [F.sum(sum((r.failing().cast("int") for r in rules if r.check_name == name), F.lit(0)))
                 .alias(f"a{i}") for i, name in enumerate(CHECK_NAMES)]
    counts = records.groupBy("file_name").agg(F.count(F.lit(1)).alias("records"), *per_check)
    files = lines.select("file_name").distinct()
    rows = F.array(*[F.struct(F.lit(n).alias("check_name"),
                              F.coalesce(F.col(f"a{i}"), F.lit(0)).cast("bigint").alias("alert_count"))
                     for i, n in enumerate(CHECK_NAMES)])
    return (files.join(counts, "file_name", "left")
            .select("file_name", F.coalesce("records", F.lit(0)).cast("bigint").alias("record_count"),
                    F.inline(rows))
            .select("file_name", "check_name", "record_count", "alert_count"))


def completeness_by_export_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export date and column: records, null fields and blank fields."""
    records = parse_lines(csv_lines(spark, data_dir)).records
    aggs = [F.count(F.lit(1)).alias("records")]
    for i, c in enumerate(EXPECTED_HEADER):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"n{i}"),
                 F.count_if(F.col(c).isNotNull() & (F.trim(F.col(c)) == "")).alias(f"b{i}")]
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              F.col("records").cast("bigint").alias("record_count"),
                              F.col(f"n{i}").cast("bigint").alias("null_count"),
                              F.col(f"b{i}").cast("bigint").alias("blank_count"))
                     for i, c in enumerate(EXPECTED_HEADER)])
    return (records.groupBy(export_date(F.col("file_name")).alias("export_date")).agg(*aggs)
            .select("export_date", F.inline(rows)))


# ------------------------------------------------------------ equivalent SQL

# DuckDB's regular expressions need no possessive repeats and do not know them.
_FIELD_SQL, _UNCLOSED_SQL = (p.replace("*+", "*") for p in (FIELD_PATTERN, UNCLOSED_PATTERN))


def _unquote_sql(f: str) -> str:
    return (f"NULLIF(CASE WHEN starts_with({f}, '\"') THEN "
            f"replace(regexp_extract({f}, '^\"([^\"]*(?:\"\"[^\"]*)*)\"', 1), '\"\"', '\"') || "
            f"regexp_extract({f}, '^\"[^\"]*(?:\"\"[^\"]*)*\"(.*)$', 1) ELSE {f} END, '')")


def records_sql(null_tokens=()) -> str:
    cols = []
    for c in EXPECTED_HEADER:
        pos = f"coalesce(list_position(list_transform(names, lambda n: upper(n)), '{c}'), 0)"
        v = f"CASE WHEN {pos} > 0 THEN {_unquote_sql(f'fields[{pos}]')} END"
        if null_tokens:
            toks = ", ".join(f"'{t}'" for t in null_tokens)
            v = f"CASE WHEN ({v}) NOT IN ({toks}) THEN ({v}) END"
        cols.append(f"{v} AS {c}")
    return f"""
lines AS (SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS t FROM employee_csv_lines),
headers AS (SELECT file_name, t AS header,
                   list_transform(regexp_extract_all(',' || t, '{_FIELD_SQL}', 1), lambda f: coalesce({_unquote_sql('f')}, ''))
                     AS names
            FROM lines WHERE line_no = 1),
data AS (SELECT l.file_name, l.line_no, l.line, h.names, len(h.names) AS expected_fields,
                regexp_matches(l.t, '{_UNCLOSED_SQL}') AS unclosed,
                regexp_extract_all(',' || l.t, '{_FIELD_SQL}', 1) AS fields
         FROM lines l JOIN headers h USING (file_name) WHERE l.line_no > 1 AND l.t <> ''),
good AS (SELECT * FROM data WHERE NOT unclosed AND len(fields) = expected_fields),
records AS (SELECT file_name, line_no, {", ".join(cols)} FROM good)"""


def _int_sql(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '{INTEGER_TEXT_PATTERN}') THEN TRY_CAST(trim({c}, ' ') AS BIGINT) END"


SCAN_TYPED_SQL = (f"WITH {records_sql()}\nSELECT file_name, line_no, {_int_sql('EMP_ID')} AS EMP_ID, "
                  "FIRST_NAME, LAST_NAME, ADDRESS, CITY, STATE, COUNTRY FROM records")
SCAN_TYPED_NULL_TOKENS_SQL = (f"WITH {records_sql(NULL_TOKENS)}\nSELECT file_name, line_no, "
                              f"{_int_sql('EMP_ID')} AS EMP_ID, "
                              "FIRST_NAME, LAST_NAME, ADDRESS, CITY, STATE, COUNTRY FROM records")
CSV_MALFORMED_LINES_SQL = f"""WITH {records_sql()}
SELECT file_name, line_no,
       CASE WHEN unclosed THEN 'unclosed_quote' ELSE 'field_count' END AS reason,
       CAST(expected_fields AS INTEGER) AS expected_fields,
       CAST(CASE WHEN NOT unclosed THEN len(fields) END AS INTEGER) AS found_fields, line
FROM data WHERE unclosed OR len(fields) <> expected_fields"""
TYPE_CAST_FAILURES_SQL = (f"WITH {records_sql()}\nSELECT file_name, line_no, EMP_ID AS value FROM records "
                          f"WHERE EMP_ID IS NOT NULL AND ({_int_sql('EMP_ID')}) IS NULL")
ROW_NUMBER_BY_POSITION_SQL = (f"WITH {records_sql()}\nSELECT file_name, line_no, "
                              "row_number() OVER (ORDER BY file_name, line_no) AS row_number FROM records")


def _csv_suite_sql(order: str, typed: bool) -> str:
    emp = f"({_int_sql('EMP_ID')})" if typed else "EMP_ID"
    parts = []
    for k, c, cond in suite_conditions_sql():
        if typed and k == BLANK:
            cond = f"{c} IS NULL" if c == "EMP_ID" else f"({c} IS NULL OR {c} = '')"
        parts.append((k, c, cond))
    body = "\nUNION ALL\n".join(
        f"SELECT file_name, line_no, row_number, '{k}' AS check_name, '{c}' AS column_name FROM numbered WHERE {cond}"
        for k, c, cond in parts)
    return f"""WITH {records_sql()},
typed AS (SELECT file_name, line_no, {emp} AS EMP_ID, FIRST_NAME, LAST_NAME, ADDRESS, CITY, STATE, COUNTRY,
                 CASE WHEN regexp_matches(EMP_ID, '{STRICT_INTEGER}') THEN TRY_CAST(EMP_ID AS BIGINT) END AS emp_key
          FROM records),
numbered AS (SELECT row_number() OVER (ORDER BY {order}) AS row_number, * FROM typed)
{body}"""


CSV_QUALITY_SUITE_SQL = _csv_suite_sql("emp_key ASC NULLS FIRST, file_name, line_no", typed=False)
TYPED_QUALITY_SUITE_SQL = _csv_suite_sql("file_name, line_no", typed=True)

SUITE_PER_EXPORT_FILE_SQL = f"""WITH {records_sql()},
alerts AS (""" + "\nUNION ALL\n".join(
    f"SELECT file_name, '{k}' AS check_name FROM records WHERE {cond}" for k, c, cond in suite_conditions_sql()) + f"""),
files AS (SELECT DISTINCT file_name FROM employee_csv_lines),
checks AS (SELECT unnest([{", ".join(f"'{n}'" for n in CHECK_NAMES)}]) AS check_name),
rc AS (SELECT file_name, count(*) AS n FROM records GROUP BY file_name),
ac AS (SELECT file_name, check_name, count(*) AS n FROM alerts GROUP BY ALL)
SELECT f.file_name, c.check_name, CAST(coalesce(rc.n, 0) AS BIGINT) AS record_count,
       CAST(coalesce(ac.n, 0) AS BIGINT) AS alert_count
FROM files f CROSS JOIN checks c LEFT JOIN rc ON rc.file_name = f.file_name
LEFT JOIN ac ON ac.file_name = f.file_name AND ac.check_name = c.check_name"""

COMPLETENESS_BY_EXPORT_DATE_SQL = f"""WITH {records_sql()}
""" + "\nUNION ALL\n".join(
    f"SELECT strptime(regexp_extract(file_name, '\\d{{4}}/\\d{{2}}/\\d{{2}}', 0), '%Y/%m/%d')::DATE AS export_date, "
    f"'{c}' AS column_name, CAST(count(*) AS BIGINT) AS record_count, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
    f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, ' ') = '') AS BIGINT) AS blank_count "
    f"FROM records GROUP BY 1" for c in EXPECTED_HEADER)

_EXPECTED_LIST_SQL = "[" + ", ".join(f"'{c}'" for c in EXPECTED_HEADER) + "]"
CSV_HEADER_DRIFT_SQL = f"""WITH {records_sql()},
h AS (SELECT file_name, header, names, list_transform(names, lambda n: upper(n)) AS up FROM headers)
SELECT file_name, header,
  list_filter({_EXPECTED_LIST_SQL}, lambda x: NOT list_contains(up, x)) AS missing_columns,
  list_filter(names, lambda n: NOT list_contains({_EXPECTED_LIST_SQL}, upper(n))) AS extra_columns,
  list_filter(list_filter(up, lambda n: list_contains({_EXPECTED_LIST_SQL}, n)),
              lambda n, i: i = list_position(list_filter(up, lambda m: list_contains({_EXPECTED_LIST_SQL}, m)), n))
    <> list_filter({_EXPECTED_LIST_SQL}, lambda x: list_contains(up, x)) AS reordered,
  len(list_filter(names, lambda n: list_contains({_EXPECTED_LIST_SQL}, upper(n))
                               AND NOT list_contains({_EXPECTED_LIST_SQL}, n))) > 0 AS case_differs
FROM h"""
