"""Staff history, best records per person, keys and recovered lines: against DuckDB statements and made-up rows."""

from __future__ import annotations

import datetime

import pytest

from tablecheck.plans import csv_exports as ce
from tablecheck.plans import staff_records as sr
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [
    (sr.staff_history_table, sr.STAFF_HISTORY_TABLE_SQL),
    (sr.person_golden_records, sr.PERSON_GOLDEN_RECORDS_SQL),
    (sr.key_candidates, sr.KEY_CANDIDATES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), duck(d), sql)


def day(number):
    return number and datetime.date(2026, 1, number)


def test_history_continues_with_new_exports_only(spark, tmp_path):
    """Ids: 1 stays, 2 moves, 3 leaves and returns, 4 is contradictory on day 2, 5 only ever is."""
    exports = {
        1: [(1, "Pune"), (1, "Pune"), (2, "Pune"), (3, None), (4, "Pune"), (None, "Pune")],
        2: [(1, "Pune"), (2, "Delhi"), (4, "Pune"), (4, "Delhi"), (5, "Pune"), (5, None)],
        3: [(1, "Pune"), (2, "Delhi"), (3, None), (4, "Pune")],
        4: [(1, "Pune"), (4, None)],
    }
    expected = {(1, "Pune", 1, None), (2, "Pune", 1, 2), (2, "Delhi", 2, 4), (3, None, 1, 2), (3, None, 3, 4), (4, "Pune", 1, 4), (4, None, 4, None)}

    def table(*days):
        rows = [(day(d), i, "Asha", None, "x", city, "x", "India") for d in days for i, city in exports[d]]
        return spark.createDataFrame(rows, f"EXPORT_DATE date, EMP_ID bigint, {', '.join(f'{c} string' for c in sr.RECORD)}")

    # The later calls see only the exports they name, so nothing can come from earlier ones.
    for name, calls in {"at once": [(1, 2, 3, 4)], "one by one": [(1,), (2,), (2,), (3,), (4,), (1, 4)]}.items():
        path = str(tmp_path / name)
        for days in calls:
            sr.take_in_exports(table(*days), path)
        found = [(r.EMP_ID, r.CITY, r.valid_from.day, r.valid_to and r.valid_to.day) for r in sr.read_history(spark, path).collect()]
        assert len(found) == len(expected) and set(found) == expected, name


def test_history_of_no_exports(spark, tmp_path):
    empty = spark.createDataFrame([], f"EXPORT_DATE date, EMP_ID bigint, {', '.join(f'{c} string' for c in sr.RECORD)}")
    sr.take_in_exports(empty, str(tmp_path / "history"))
    assert sr.read_history(spark, str(tmp_path / "history")).count() == 0


def test_smallest_keys(spark):
    rows = [(i, i // 2, i % 2, None) for i in range(10)] * 2
    found = sr.smallest_keys(spark.createDataFrame(rows, "a int, b int, c int, d int")).collect()
    assert {tuple(r) for r in found} == {("a", 10, 1.0), ("b,c", 10, 1.0)}
    assert sr.smallest_keys(spark.createDataFrame([], "a int, b int")).count() == 0


def test_only_sets_at_the_border_of_keys_are_counted(spark, monkeypatch):
    """Null and empty text differ, and so do the same values in other columns."""
    rows = [(i, i % 7, None if i % 2 else "", "" if i % 2 else None, i // 2) for i in range(100)]
    df, counted, plain = spark.createDataFrame(rows, "a int, b int, c string, d string, e int"), [], sr.distinct_counts
    monkeypatch.setattr(sr, "distinct_counts", lambda df, sets: counted.extend(sets) or plain(df, sets))
    assert {tuple(r) for r in sr.smallest_keys(df).collect()} == {("a", 100, 1.0), ("b,e", 100, 1.0), ("c,e", 100, 1.0), ("d,e", 100, 1.0)}
    assert len(counted) <= 10  # of 31
    assert plain(df, [("c", "d")]) == [2]


def test_lines_with_commas_in_text_are_recovered(spark, tmp_path):
    lines = [
        "CITY,emp_id,ADDRESS,OTHER",
        "Pune, 7,12 Lake Road, Flat 3, East,x",  # the id joins the city: one field too few
        "Pune,7,12 Lake Road, Flat 3, East,x\r",
        ' Pune,+8,"Lake ""A"", 1", Flat 3,',
        "Pune,9,Lake Road,Flat 3,x",  # no space: where the address ends is unknown
        "Pune,10,Lake Road",
        'Pune,11,"Lake Road, 1,x',
        "Pune,12,Lake Road,x",
        "Pune,none,, Flat 3,x",
    ]
    (spark.createDataFrame([("2026/01/01.csv", i, line) for i, line in enumerate(lines, start=1)], "file_name string, line_no bigint, line string")
     .write.parquet(str(tmp_path / "employee_csv_lines.parquet")))
    found = ce.csv_malformed_recovery(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [(r.line_no, r.EMP_ID, r.CITY, r.ADDRESS, r.STATE) for r in found] == [
        (3, 7, "Pune", "12 Lake Road, Flat 3, East", None),
        (4, 8, " Pune", 'Lake "A", 1, Flat 3', None),
        (9, None, "Pune", ", Flat 3", None),
    ]
