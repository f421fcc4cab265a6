"""Results follow their input when it changes, and earlier results stay readable. Also CSV lines
of any size. All rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablecheck.operators.numbering import number_by_key
from tablecheck.plans import csv_exports as ce
from tablecheck.plans import employee_suite as es
from tablecheck.plans import results as rs
from tablecheck.sources.csv_lines import parse_lines, read_line_files
from tablecheck.sources.files import read_inferred
from tests.conftest import data_dir

HEADER = "EMP_ID,FIRST_NAME,LAST_NAME,ADDRESS,CITY,STATE,COUNTRY"


def line_table(spark, *lines: str):
    return spark.createDataFrame([("2024/01/02.csv", i, t) for i, t in enumerate((HEADER, *lines), start=1)],
                                 "file_name string, line_no bigint, line string")


def test_numbers_follow_an_added_file(spark, tmp_path):
    path = str(tmp_path / "staff.parquet")
    spark.range(5).write.parquet(path)
    assert number_by_key(spark.read.parquet(path)).count() == 5
    spark.range(5, 9).write.mode("append").parquet(path)
    assert sorted(r["row_number"] for r in number_by_key(spark.read.parquet(path)).collect()) == list(range(1, 10))


def test_earlier_result_stays_readable(spark):
    first = es.quarantine_split(spark, data_dir("sf0.001"))
    es.quarantine_split(spark, data_dir("sf0.001"))
    assert first.count() == es.record_count(spark, data_dir("sf0.001")).first()[0]


def test_very_long_csv_lines(spark):
    quotes = '1,"' + '""' * 50_000 + '",c,d,e,f,g'
    parsed = parse_lines(line_table(spark, ",".join(["x"] * 50_000), quotes, '2,"' + "a" * 50_000))
    assert [(r["line_no"], r["reason"]) for r in parsed.malformed.orderBy("line_no").collect()] == [(2, "field_count"), (4, "unclosed_quote")]
    assert parsed.records.select(F.length("FIRST_NAME")).first()[0] == 50_000


def test_carriage_return_inside_a_field(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'EMP_ID,CITY\r\n1,"a\rb"\r\n2,c\r\n')
    lines = read_line_files(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [(r["line_no"], r["line"]) for r in lines] == [(1, "EMP_ID,CITY"), (2, '1,"a\rb"'), (3, "2,c")]


def test_spaced_ids_sort_first_as_nulls(spark, tmp_path):
    lines = line_table(spark, "20,,b,c,d,Haryana,India", " 30,,b,c,d,Haryana,India", "10,,b,c,d,Haryana,India")
    lines.write.parquet(str(tmp_path / "employee_csv_lines.parquet"))
    found = ce.csv_quality_suite(spark, str(tmp_path)).where("column_name = 'FIRST_NAME'").orderBy("row_number").collect()
    assert [r["line_no"] for r in found] == [3, 4, 2]


def test_rerun_drops_alerts_of_checks_that_pass_now(spark, tmp_path):
    path, schema = str(tmp_path / "runs"), "row_number bigint, check_name string, column_name string"
    rs.persist_alerts(spark.createDataFrame([(1, "country_check", "COUNTRY"), (2, "state_check", "STATE")], schema), path, "2026-01-01")
    rs.persist_alerts(spark.createDataFrame([(3, "state_check", "STATE")], schema), path, "2026-01-01")
    assert [r["row_number"] for r in rs.read_run(spark, path, "2026-01-01").collect()] == [3]


def test_inferred_reads_bind_columns_by_name(spark, tmp_path):
    (tmp_path / "a b=1.csv").write_text("ID,CITY,STATE\n1,x,p\n")
    (tmp_path / "c.csv").write_text("state,ID,CITY\nq,2,y\n")
    rows = read_inferred(spark, str(tmp_path)).orderBy("ID").select("ID", "CITY", "STATE").collect()
    assert [tuple(r) for r in rows] == [(1, "x", "p"), (2, "y", "q")]
