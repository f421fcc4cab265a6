"""Jobs over the export series and those that follow defects: against DuckDB statements and hand-written rows."""

from __future__ import annotations

import datetime

import pytest

from tablecheck.operators.alerts import alerts
from tablecheck.operators.rules import not_match_regex
from tablecheck.functions.text import EMAIL_FORBIDDEN_PATTERN
from tablecheck.plans import catalog
from tablecheck.plans import defects as df
from tablecheck.plans import partner_files as pf
from tablecheck.plans import weekly_exports as we
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [
    (we.alert_trend_by_run, we.ALERT_TREND_BY_RUN_SQL),
    (we.column_drift_by_export, we.COLUMN_DRIFT_BY_EXPORT_SQL),
    (df.defect_lifetimes, df.DEFECT_LIFETIMES_SQL),
    (df.defect_hotspots, df.DEFECT_HOTSPOTS_SQL),
    (df.city_state_conflicts, df.CITY_STATE_CONFLICTS_SQL),
    (df.value_shape_outliers, df.VALUE_SHAPE_OUTLIERS_SQL),
    (pf.partner_file_exchange, pf.PARTNER_FILE_EXCHANGE_SQL),
    (catalog.rule_catalog_coverage, catalog.RULE_CATALOG_COVERAGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), duck(d), sql)


def staff_rows(spark, folder, name, rows, schema):
    """Made-up rows stored as table ``name``."""
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


EXPORT = "EXPORT_DATE date, EMP_ID bigint, FIRST_NAME string, LAST_NAME string, ADDRESS string, CITY string, STATE string, COUNTRY string"


def export(day, rows, foreign=0):
    """An export of so many sound rows, some of them with another country."""
    return [(datetime.date(2026, 1, day), i, "Asha", "Rao", "12 Lake Road", "Pune", "Maharashtra", "Nepal" if i < foreign else "India") for i in range(rows)]


def test_exports_are_compared_with_the_last_published_one(spark, tmp_path):
    rows = export(1, 100) + export(8, 89) + export(15, 90, 4) + export(22, 81, 9) + export(29, 85, 4)
    folder = staff_rows(spark, tmp_path, "employee_exports", rows, EXPORT)
    expected = {1: (100, None, True, []), 8: (89, 1, False, ["row_count"]), 15: (90, 1, True, []),
                22: (81, 15, False, ["country_check"]), 29: (85, 15, True, [])}
    for _ in range(2):  # a rerun publishes nothing twice
        found = we.export_publish_gate(spark, folder).collect()
        assert {r.EXPORT_DATE.day: (r.row_count, r.compared_with and r.compared_with.day, r.published, r.failed_conditions) for r in found} == expected
        path = we.stable_path(spark, "export_publish_gate", folder)
        assert spark.read.parquet(f"{path}/published").count() == 275
        held = spark.read.parquet(f"{path}/held").groupBy("EXPORT_DATE", "failed_conditions").count().collect()
        assert {(r.EXPORT_DATE.day, *r.failed_conditions): r["count"] for r in held} == {(8, "row_count"): 89, (22, "country_check"): 81}


def test_only_new_and_changed_exports_are_checked(spark, tmp_path, monkeypatch):
    checked, plain = [], we.alerts

    def watched(rows, *args, **options):
        checked.append(sorted(r.run_id for r in rows.select("run_id").distinct().collect()))
        return plain(rows, *args, **options)

    monkeypatch.setattr(we, "alerts", watched)

    def trend():
        rows = we.alert_trend_by_run(spark, folder).where("alert_count + cleared > 0").collect()
        return {(r.run_id[-2:], r.check_name): (r.alert_count, r.added, r.cleared) for r in rows}

    folder = staff_rows(spark, tmp_path, "employee_exports", export(1, 10, 3) + export(8, 10, 5), EXPORT)
    assert trend() == {("01", "country_check"): (3, 3, 0), ("08", "country_check"): (5, 2, 0)}
    staff_rows(spark, tmp_path, "employee_exports", export(1, 10, 3) + export(8, 10) + export(15, 10, 1), EXPORT)
    assert trend() == {("01", "country_check"): (3, 3, 0), ("08", "country_check"): (0, 0, 3), ("15", "country_check"): (1, 1, 0)}
    assert trend()
    assert checked == [["2026-01-01", "2026-01-08"], ["2026-01-08", "2026-01-15"]]


def test_defects_end_with_the_next_change(spark, tmp_path):
    changes = [(1, 7, "insert", 1, "Nepal"), (2, 7, "update", 2, "Nepal"), (3, 7, "update", 3, "India"), (4, 7, "update", 4, "IN"), (5, 7, "delete", 5, None),
               (6, 8, "insert", 2, "IN"), (6, 8, "insert", 2, "IN"), (7, 8, "upsert", 3, "India"), (8, 9, "insert", 1, "IN")]
    rows = [(i, emp, op, datetime.datetime(2026, 1, day), "Asha", "Rao", "Haryana", country) for i, emp, op, day, country in changes]
    folder = staff_rows(spark, tmp_path, "employee_changes", rows, "CHANGE_ID bigint, EMP_ID bigint, OP string, CHANGED_AT timestamp_ntz, FIRST_NAME string, LAST_NAME string, STATE string, COUNTRY string")
    found = df.defect_lifetimes(spark, folder).collect()
    assert {(r.EMP_ID, r.column_name, r.opened_by, r.closed_by, r.closed_at and r.closed_at.day, r.change_count) for r in found} == {
        (7, "COUNTRY", 1, 3, 3, 2), (7, "COUNTRY", 4, 5, 5, 1), (8, "COUNTRY", 6, None, None, 1), (9, "COUNTRY", 8, None, None, 1)}


def test_repairs_are_logged_and_final(spark):
    schema = "EMP_ID bigint, FIRST_NAME string, STATE string, COUNTRY string"
    rows = [(1, " Asha ", "hariyana", "INDIA"), (2, "  ", " Karnataka", "India "), (3, None, "KA", None), (4, "Ravi", "Goa", "Ind!a"), (5, "Ravi", "Haryana", "IN")]
    once = df.repair_staff(spark.createDataFrame(rows, schema))
    found = {r.EMP_ID: (r.FIRST_NAME, r.STATE, r.COUNTRY, [tuple(x) for x in r.repairs]) for r in once.collect()}
    assert found == {
        1: ("Asha", "Haryana", "India", [("FIRST_NAME", " Asha ", "Asha"), ("STATE", "hariyana", "Haryana"), ("COUNTRY", "INDIA", "India")]),
        2: ("", "Karnataka", "India", [("FIRST_NAME", "  ", ""), ("STATE", " Karnataka", "Karnataka"), ("COUNTRY", "India ", "India")]),
        3: (None, "KA", None, []), 4: ("Ravi", "Goa", "India", [("COUNTRY", "Ind!a", "India")]), 5: ("Ravi", "Haryana", "IN", [])}
    assert df.repair_staff(once.drop("repairs")).where("size(repairs) > 0").count() == 0


def test_staff_table_after_repairs(spark):
    found = df.staff_repair_recheck(spark, data_dir("odd"))
    staff = spark.read.parquet(data_dir("odd") + "/employees.parquet")
    assert found.columns == ["row_number", *staff.columns, "repaired_columns", "failed_checks"]
    assert found.count() == staff.count() == found.select("row_number").distinct().count()
    assert found.where("array_contains(failed_checks, 'country_check') <> (COUNTRY is null or COUNTRY <> 'India')").count() == 0


def test_partner_files_keep_every_character(spark, tmp_path):
    texts = ["a;b", "it's", "'", "''", "\\", "\\'", "a\\", "line\nbreak", "cr\rlf\r\n", " spaces ", "NA", "null", "\ttab", "日本 😀 é", "\u0085\u2028", '"', "#x", ",", None, "", "\x00nul"]
    moment = datetime.datetime(2026, 3, 4, 5, 6, 7, 891234)
    rows = [(i, t, 0.1 + i, datetime.date(1900, 1, 1), moment, t) for i, t in enumerate(texts)]
    staff = spark.createDataFrame(rows, "i bigint, t string, x double, d date, at timestamp_ntz, u string").repartition(3)
    for number, form in enumerate((pf.PARTNER, pf.FileFormat(), pf.FileFormat(delimiter="|", encoding="UTF-8", escape="\\"))):
        pf.write_delimited(staff, f"{tmp_path}/{number}", form, file_records=4)
        back = pf.read_delimited(spark, f"{tmp_path}/{number}", staff.schema, form)
        assert sorted(tuple(r) for r in back.collect()) == [(i, t or None, x, d, at, u or None) for i, t, x, d, at, u in rows]


def test_second_at_sign_is_found_behind_any_line_break(spark):
    mails = spark.createDataFrame([(1, "a@b\u0085c@d"), (2, "a@b\u2028c@d"), (3, "a@b.c")], "row_number bigint, EMAIL string")
    assert [r.row_number for r in alerts(mails, [not_match_regex(mails.schema, "EMAIL", EMAIL_FORBIDDEN_PATTERN, "email")]).collect()] == [1, 2]
